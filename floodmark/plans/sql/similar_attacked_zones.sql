-- uses: attack_links
WITH sized AS (
    SELECT *, count(*) OVER (PARTITION BY sld) AS size FROM attack_links QUALIFY size >= 10
)
SELECT a.sld AS sld_a, b.sld AS sld_b, count(*) AS n_shared,
       n_shared / (a.size + b.size - n_shared) AS similarity
FROM sized a JOIN sized b ON a.src_ip = b.src_ip AND a.sld < b.sld
GROUP BY a.sld, b.sld, a.size, b.size HAVING similarity >= 0.5
