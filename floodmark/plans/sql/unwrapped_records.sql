-- The topic's records with their arrival minute and the line inside, if the envelope is good.
SELECT shard, record_offset, floor(epoch(arrived_at) / 60)::BIGINT AS batch,
       CASE WHEN json_valid(value) THEN
           CASE WHEN json_type(value, '$.payload') = 'VARCHAR' THEN value ->> '$.payload' END
       END AS line
FROM topic_records
