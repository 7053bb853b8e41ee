-- uses: topic_queries
SELECT minute, sld, count(*) FILTER (batch <= minute + 2) AS n_queries,
       count(*) FILTER (batch > minute + 2) AS n_late, ln(nullif(n_queries, 0)) AS gpm
FROM topic_queries GROUP BY minute, sld
