-- uses: name_levels
SELECT DISTINCT k.name, tld, sld, thirdld, fourthld, fifthld
FROM known_names k JOIN name_levels l ON l.name = lower(k.name)
