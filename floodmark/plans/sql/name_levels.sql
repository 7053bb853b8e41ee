-- The five levels of every lower-cased name in the tables.
-- The listed words are the registry labels: second labels that belong to the suffix.
-- uses: checked_lines
WITH names AS (
    SELECT lower(t[9]) AS name FROM checked_lines WHERE reason IS NULL
    UNION SELECT lower(name) FROM known_names
    UNION SELECT lower(name) FROM labelled_queries WHERE name IS NOT NULL
), labels AS (
    SELECT name, list_reverse(string_split(rtrim(name, '.'), '.')) AS r FROM names
), merged AS (
    SELECT name,
           CASE WHEN list_contains(string_split(
                    'ac ah bj com cq edu fj gd gov gs gx gz ha hb he hi hk hl hn jl js jx ln '
                    || 'mil mo net nm nx org qh sc sd sh sn sx tj tw xj xz yn zj', ' '), r[2])
                THEN list_prepend(r[1] || '.' || r[2], r[3:]) ELSE r END AS l
    FROM labels
)
SELECT name, coalesce(l[1], '') AS tld, coalesce(l[2], '') AS sld, coalesce(l[3], '') AS thirdld,
       coalesce(l[4], '') AS fourthld, coalesce(l[5], '') AS fifthld
FROM merged
