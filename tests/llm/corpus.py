"""Small test corpora. All texts and vectors here are synthetic."""

import re
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

# Column names used internally by the operators, which could collide with a caller's columns.
CONFLICTING_COLUMN_NAMES = """
    address bundle choices copies count draw first fingerprint host index key leader n_tokens node
    own pass path position rate redacted root row rows score shard size target token_ids vector word
""".split()

EDGE_CASE_DOCUMENTS = [
    (900, None),
    (901, ""),
    (902, " \t\r\n\x0b\x0c"),
    (903, "one"),
    (904, "Two  WORDS\n"),
    (905, "no break space \x1c ÉCOLE école İ 😀 \x00 end"),
    (906, "a repeated row with several words"),
    (906, "a repeated row with several words"),
    (907, "one id with a first text"),
    (907, "and quite another under the same"),
    (None, "a row that has no id at all"),
    (None, None),
    (-3, "x" * 70_000),
    (908, " ".join(f"w{n}" for n in range(40_000))),
]


def split_on_whitespace(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def table(spark, rows, partitions=3, **types):
    """Create a DataFrame with the given column types, plus all `CONFLICTING_COLUMN_NAMES`."""
    arrow_table = pa.Table.from_pylist(
        [dict(zip(types, row)) for row in rows], pa.schema(types)
    )
    extra_cols = {name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES}
    return (
        spark.createDataFrame(arrow_table)
        .repartition(partitions)
        .withColumns(extra_cols)
    )


def documents(spark, rows, partitions=3, **extra_types):
    return table(
        spark, rows, partitions, doc_id=pa.int64(), text=pa.string(), **extra_types
    )


def embeddings(spark, rows, partitions=3):
    return table(
        spark, rows, partitions, vec_id=pa.int64(), embedding=pa.list_(pa.float32())
    )


def read_stored_rows(data_dir, table_name, *columns):
    records = pq.read_table(
        f"{data_dir}/{table_name}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(record.values()) for record in records]


def sort_rows(rows: Iterable):
    return sorted(map(tuple, rows), key=repr)


def reference_component_ids(ids, has_edge):
    """Return the smallest non-null id in each row's connected component."""
    component_ids = {}
    for start in range(len(ids)):
        if start not in component_ids:
            component, stack = {start}, [start]
            while stack:
                node = stack.pop()
                neighbours = [
                    n
                    for n in range(len(ids))
                    if n not in component and has_edge(node, n)
                ]
                component.update(neighbours)
                stack += neighbours
            non_null_ids = [ids[node] for node in component if ids[node] is not None]
            component_ids |= dict.fromkeys(component, min(non_null_ids, default=None))
    return [component_ids[node] for node in range(len(ids))]
