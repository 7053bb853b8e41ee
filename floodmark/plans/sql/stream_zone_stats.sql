-- uses: topic_queries
SELECT batch, sld, count(*) AS n_queries, ln(count(*)) AS gpm, ln(count(name)) AS nsp,
       ln(count(src_ip)) AS ipsp
FROM topic_queries GROUP BY batch, sld
