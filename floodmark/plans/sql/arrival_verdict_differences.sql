-- uses: judged_topic_queries
SELECT * EXCLUDE (by_arrival, by_log_time),
       CASE WHEN by_arrival THEN 'arrival' ELSE 'log_time' END AS flagged_by
FROM judged_topic_queries WHERE by_arrival != by_log_time
