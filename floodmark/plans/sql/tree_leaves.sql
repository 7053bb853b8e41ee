-- The attack leaves of the recorded tree, as ranges of the zone's rate and the name's shape.
SELECT * FROM (VALUES
    (97, 1e18, 0, 1e18, 1e18, false),
    (13, 96, 24, 27, 4, true),
    (8, 12, 24, 27, 1e18, true)
) AS leaves (min_rate, max_rate, min_length, max_length, max_depth, reverse_too)
