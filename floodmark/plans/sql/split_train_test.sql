SELECT id, name, label, (('0x' || md5('split:' || id)[1:8])::BIGINT % 100)::INT AS bucket,
       CASE WHEN bucket < 70 THEN 'train' ELSE 'test' END AS side
FROM labelled_queries
