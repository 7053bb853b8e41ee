-- The non-null values of the seven features in both feature tables, one per row.
-- uses: feature_table, log_feature_table
UNPIVOT (
    SELECT 'labelled' AS source, * EXCLUDE (id) FROM feature_table
    UNION ALL
    SELECT 'log', * EXCLUDE (id) FROM log_feature_table
) ON gpm, ipc, name_len, name_lvl, is_arpa, is_ns, score INTO NAME feature VALUE x
