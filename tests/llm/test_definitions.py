"""Tests that corpus queries match their reference SQL."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from floodmark.llm import definitions, queries
from tests.helpers import assert_matches_sql
from tests.llm.test_embedding_dedup import make_near_duplicate_vectors


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.top_neighbours, definitions.TOP_NEIGHBOURS_SQL),
        (queries.embedding_groups, definitions.EMBEDDING_GROUPS_SQL),
    ],
    ids=["top_neighbours", "embedding_groups"],
)
def test_vector_queries_match_reference_sql(spark, tmp_path, query, statement):
    invalid_rows = [
        (9000, None),
        (9001, [0.0] * 32),
        (9002, [None] * 32),
        (9003, [float("inf")] * 32),
    ]
    ids, vectors = zip(*make_near_duplicate_vectors(), *invalid_rows)
    table = pa.table(
        {"vec_id": ids, "embedding": pa.array(vectors, pa.list_(pa.float32()))}
    )
    pq.write_table(table, tmp_path / "embeddings.parquet")
    assert_matches_sql(query(spark, str(tmp_path)), statement, tmp_path)


def test_repeated_passages_match_reference_sql(spark, small_data):
    actual = queries.repeated_passages(spark, small_data)
    assert_matches_sql(actual, definitions.REPEATED_PASSAGES_SQL, small_data)
