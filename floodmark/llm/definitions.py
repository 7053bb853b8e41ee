"""DuckDB SQL reference implementations, used to verify the corpus queries independently.

The statements read the input tables as views, and expect unique ids and vectors of equal dimension.
They favour readability and correctness over scalability.
"""

_FINITE_VECTORS = """
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
"""

TOP_NEIGHBOURS_SQL = f"""
WITH quantised AS (
    SELECT vec_id, list_transform(vector, lambda x: floor(1024 * x)) AS vector
    FROM ({_FINITE_VECTORS})
), scores AS (
    SELECT query.vec_id AS query_id, other.vec_id,
        list_dot_product(query.vector, other.vector)::BIGINT AS score
    FROM quantised query JOIN quantised other ON query.vec_id != other.vec_id
    WHERE query.vec_id % 100 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
    vec_id, score
FROM scores QUALIFY rank <= 10
"""

EMBEDDING_GROUPS_SQL = f"""
WITH RECURSIVE usable AS MATERIALIZED (
    FROM ({_FINITE_VECTORS}) WHERE len(list_filter(vector, lambda x: x != 0)) > 0
), links AS MATERIALIZED (
    SELECT own.vec_id, other.vec_id AS other_id
    FROM usable own JOIN usable other ON own.vec_id != other.vec_id
    WHERE list_cosine_similarity(own.vector, other.vector) >= 0.9
), reachable(vec_id, reached) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION
    SELECT other_id, reached FROM reachable JOIN links USING (vec_id)
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reachable.vec_id) AS n_links,
    min(reached) AS component_id, min(reached) = vec_id AS kept
FROM reachable GROUP BY vec_id
"""

REPEATED_PASSAGES_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM documents
), words AS (
    SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM texts
), windows AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS passage, count(*) OVER ahead = 35 AS is_whole
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
), counted AS (
    SELECT doc_id, place, word, is_whole AND count(*) OVER (PARTITION BY passage) > 1 AS repeats
    FROM windows
), judged AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS is_cut
    FROM counted
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (is_cut) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT is_cut), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id
"""
