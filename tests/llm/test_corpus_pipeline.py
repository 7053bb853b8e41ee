"""Tests for the corpus pipeline, validating each stage's output against its input."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from floodmark.llm.queries import load_multilingual_tokenizer, read_table
from floodmark.storage.scratch import materialize
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_DOCUMENTS,
    split_on_whitespace,
)


def test_each_stage_transforms_its_input(spark, small_data, tmp_path):
    source_table = pq.read_table(f"{small_data}/documents.parquet")
    base_doc = max(
        source_table.to_pylist(),
        key=lambda row: len(set(split_on_whitespace(row["text"]))),
    )
    # Synthetic rows: an exact duplicate, a near-duplicate, a fake email, and text without letters.
    synthetic_rows = [
        base_doc | {"doc_id": 5000},
        base_doc | {"doc_id": 5001, "text": base_doc["text"] + " and"},
        base_doc
        | {"doc_id": 5002, "text": base_doc["text"][:900] + " someone@mail.test"},
        base_doc | {"doc_id": 5003, "text": "12345 !!!"},
        *({"doc_id": doc_id, "text": text} for doc_id, text in EDGE_CASE_DOCUMENTS),
    ]
    table = pa.concat_tables(
        [source_table, pa.Table.from_pylist(synthetic_rows, source_table.schema)]
    )
    for name in CONFLICTING_COLUMN_NAMES:
        table = table.append_column(name, pa.repeat("extra", len(table)))
    pq.write_table(table, tmp_path / "documents.parquet")

    docs = read_table(spark, str(tmp_path), "documents")
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == table.column_names
        docs = materialize(stage(spark, docs, str(tmp_path)))
        stage_outputs.append(docs.collect())
    filtered, deduped, redacted, mixed, encoded = stage_outputs

    filtered_ids, deduped_ids = (
        {row.doc_id for row in rows} for rows in (filtered, deduped)
    )
    assert not filtered_ids & {900, 901, 902, 5003} and filtered_ids >= {
        5000,
        5001,
        5002,
    }
    assert len(filtered_ids & set(source_table["doc_id"].to_pylist())) >= 0.98 * len(
        source_table
    )
    assert not deduped_ids & {5000, 5001} and len(deduped) > 0.85 * len(filtered)
    texts = {row.doc_id: row.text for row in redacted}
    assert len(redacted) == len(deduped) and texts[5002].endswith(" [EMAIL]")
    assert all(row.n_chars == len(row.text) for row in redacted)

    text_counts = Counter(row.text for row in mixed)
    assert set(text_counts.values()) == {1, 2, 3} and len(text_counts) < len(redacted)
    words_before, words_after = (
        sum(len(split_on_whitespace(row.text)) for row in rows)
        for rows in (redacted, mixed)
    )
    assert abs(words_after - words_before) < 0.1 * words_before
    token_ids = pa.array([row.token_ids for row in encoded], pa.list_(pa.int32()))
    assert (
        Counter(
            load_multilingual_tokenizer()
            .decode(token_ids)
            .cast(pa.string())
            .to_pylist()
        )
        == text_counts
    )


def test_empty_input_produces_no_tokens(spark, small_data, tmp_path):
    empty_table = pq.read_table(f"{small_data}/documents.parquet")[:0]
    pq.write_table(empty_table, tmp_path / "documents.parquet")
    tokens = corpus_pipeline.run(spark, str(tmp_path))
    assert tokens.columns == ["doc_id", "lang", "source", "n_tokens", "token_ids"]
    assert tokens.isEmpty()
