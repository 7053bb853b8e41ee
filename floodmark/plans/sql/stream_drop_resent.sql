-- uses: topic_queries
SELECT ts, src_ip, src_port, name, qtype, ns_ip, sld, min(batch) AS first_batch
FROM topic_queries GROUP BY ALL
