SELECT row_number() OVER (ORDER BY md5(name), name) AS position, name
FROM known_names
QUALIFY position <= 100000
