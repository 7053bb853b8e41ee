-- uses: topic_queries
SELECT * EXCLUDE (minute) FROM topic_queries
