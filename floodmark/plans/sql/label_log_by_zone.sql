-- uses: logged_queries
SELECT id, minute::DOUBLE AS min, floor(epoch(ts))::BIGINT AS sec, name, thirdld, sld, tld, src_ip,
       (EXISTS (SELECT 1 FROM attacked_zones a WHERE a.sld = q.sld))::DOUBLE AS label
FROM logged_queries q
