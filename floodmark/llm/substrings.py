"""Remove passages that occur more than once in a corpus.

A window is a fixed number of consecutive words. Nearly all windows are unique, so a count-min
sketch (Cormode and Muthukrishnan, 2005) filters most of them out before grouping:

1. Documents are stored in compressed bundles, and each bundle builds a sketch of its windows.
2. The sketches are merged per shard. The merged sketch grows with the corpus, so it is never
   collected or broadcast: each shard returns a bitmap to each bundle, one bit per entry, marking
   possible duplicates. The sketch never underestimates, so there are no false negatives.
3. Only those candidates are grouped, by their full 128-bit fingerprint. A group of one is a false
   positive. Reporting those rather than the duplicates avoids a skewed join on frequent windows.
4. Each bundle removes its candidate windows, except for the false positives.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floodmark.llm.arrays import (
    CHUNK_BYTES,
    Batches,
    binary_array,
    flatten_bytes,
    list_array,
    lengths_to_offsets,
    concat_ranges,
    struct_array,
    rebatch_by_text_size,
)
from floodmark.llm.frames import (
    prepare_for_kernels,
    materialize_with_row_key,
    text_bytes,
)
from floodmark.llm.hashing import splitmix64_finalize
from floodmark.llm.words import Words
from floodmark.operators.joins import estimate_input_bytes
from floodmark.storage.scratch import materialize

# Every bundle sends a row to every shard. To avoid many tiny rows, both sizes scale with the square
# root of the input size above `GROWTH_THRESHOLD_BYTES`, until a task needs about a gigabyte.
WINDOWS_PER_SHARD = 2**20
GROWTH_THRESHOLD_BYTES = 16 * 2**30
MAX_GROWTH = 16

_RESULT_SCHEMA = """
    doc_id long, text binary, n_words long, n_removed long,
    removed array<struct<start long, end long>>
"""


def remove_repeated_passages(
    docs: DataFrame,
    window_words: int = 35,
    sketch_depth: int = 3,
    counters_per_window: float = 8,
    windows_per_shard: int | None = None,
    bundle_bytes: int | None = None,
) -> DataFrame:
    """Remove all words covered by a duplicate window, within or across documents.

    Returns `doc_id`, `text` (the remaining words joined by single spaces), `n_words`, `n_removed`
    and `removed` (the removed spans as word offsets with exclusive ends). All occurrences are
    removed, including the first, and duplicates are detected on the original text only. Each input
    row produces one output row, so duplicate rows count as repeats of each other. Ids may be null,
    and null text has no words.

    The parameters after `window_words` affect only performance, never the result. By default,
    shard and bundle sizes scale with the input size.
    """
    windows_per_shard = windows_per_shard or int(WINDOWS_PER_SHARD * _growth(docs))
    bundle_bytes = bundle_bytes or int(CHUNK_BYTES * _growth(docs))
    texts = prepare_for_kernels(docs.select(F.col("doc_id").cast("long"), text_bytes()))
    serialize = partial(_serialize_bundles, window_words, bundle_bytes)
    bundles = materialize_with_row_key(
        texts.mapInArrow(serialize, "rows binary, n_windows long"), "bundle"
    )
    n_windows = bundles.agg(F.sum("n_windows")).first()[0] or 1
    n_shards = -(-n_windows // windows_per_shard)
    width = max(int(counters_per_window * n_windows / n_shards), 1)
    bundles = bundles.drop("n_windows")

    build_sketches = partial(_build_sketches, window_words, n_shards)
    estimates = materialize(
        bundles.mapInArrow(
            build_sketches, "bundle long, shard long, once binary, often binary"
        )
        .groupBy("shard")
        .applyInArrow(
            lambda sketches: _estimate_counts(sketches, sketch_depth, width),
            "bundle long, shard long, repeats binary",
        )
        .groupBy("bundle")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(shard, repeats))).repeats AS repeats"
            )
        )
    )
    estimated_bundles = bundles.join(estimates, "bundle", "left")

    emit_candidates = partial(_emit_duplicate_candidates, window_words, n_shards)
    false_positives = (
        estimated_bundles.mapInArrow(
            emit_candidates, "high long, low long, bundle long, window long"
        )
        .groupBy("high", "low")
        .agg(
            F.count("*").alias("n"),
            F.min("bundle").alias("bundle"),
            F.min("window").alias("at"),
        )
        .where("n = 1")
        .groupBy("bundle")
        .agg(F.collect_list("at").alias("false_alarms"))
    )
    verified_bundles = estimated_bundles.join(false_positives, "bundle", "left")
    deduplicated_df = verified_bundles.mapInArrow(
        partial(_remove_repeated_windows, window_words, n_shards), _RESULT_SCHEMA
    )
    return deduplicated_df.withColumn("text", F.col("text").cast("string"))


class _Bundle:
    """A deserialized bundle with its window hashes and sparse sketch.

    A sketch entry is a shard id and a 32-bit hash code that maps to one counter in each row of that
    shard. Entries are sorted, and only track whether they occur once or more than once.
    """

    def __init__(self, record: pa.StructScalar, window_words: int, n_shards: int):
        self.stored = record
        self.rows = pa.ipc.open_stream(record["rows"].as_buffer()).read_next_batch()
        self.words = Words(self.rows["text"])
        self.starts = self.words.window_starts(window_words)
        self.high, self.low = (
            _window_hashes(word_hashes, window_words)[self.starts]
            for word_hashes in self.words.hashes(2)
        )
        self.addresses = (self.high % n_shards << 32 | self.low >> 32).view(np.int64)

    def sketch(self) -> dict[str, np.ndarray | pa.Array]:
        """Return the singleton (`once`) and repeated (`often`) codes for each non-empty shard."""
        entries, counts = np.unique(self.addresses, return_counts=True)
        shards = np.unique(entries >> 32)
        singleton_codes, repeated_codes = (
            binary_array(subset.astype(np.uint32), _shard_offsets(subset, shards))
            for subset in (entries[counts == 1], entries[counts > 1])
        )
        return {"shard": shards, "once": singleton_codes, "often": repeated_codes}

    def suspects(self) -> np.ndarray:
        """Return a mask of the windows that the merged sketch counts more than once."""
        entries, entry_idx, counts = np.unique(self.addresses, False, True, True)
        is_candidate = counts > 1
        if len(entries):
            n_singletons = np.diff(
                _shard_offsets(entries[counts == 1], np.unique(entries >> 32))
            )
            bits, offsets = flatten_bytes(self.stored["repeats"].values)
            is_candidate[counts == 1] = np.unpackbits(bits)[
                concat_ranges(8 * offsets[:-1], n_singletons)
            ]
        return is_candidate[entry_idx]

    def key(self, n_rows: int) -> pa.Array:
        """Return the bundle key as a constant array of length `n_rows`."""
        return pa.repeat(self.stored["bundle"], n_rows)


def _growth(docs: DataFrame) -> float:
    input_bytes = estimate_input_bytes(docs) if docs.inputFiles() else 0
    return min(max(input_bytes / GROWTH_THRESHOLD_BYTES, 1) ** 0.5, MAX_GROWTH)


def _serialize_bundles(
    window_words: int, bundle_bytes: int, batches: Batches
) -> Batches:
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    for batch in rebatch_by_text_size(batches, bundle_bytes):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
            writer.write_batch(batch)
        n_windows = np.maximum(Words(batch["text"]).counts - window_words + 1, 0).sum()
        yield pa.record_batch(
            {"rows": [sink.getvalue().to_pybytes()], "n_windows": [n_windows]}
        )


def _deserialize_bundles(
    window_words: int, n_shards: int, batches: Batches
) -> Iterator[_Bundle]:
    for batch in batches:
        yield from (
            _Bundle(record, window_words, n_shards)
            for record in batch.to_struct_array()
        )


def _build_sketches(window_words: int, n_shards: int, batches: Batches) -> Batches:
    for bundle in _deserialize_bundles(window_words, n_shards, batches):
        sketch = bundle.sketch()
        yield pa.record_batch({"bundle": bundle.key(len(sketch["shard"])), **sketch})


def _estimate_counts(sketches: pa.Table, depth: int, width: int) -> pa.Table:
    """Merge one shard's sketches and flag which of each bundle's singleton codes may repeat."""
    singleton_bytes, offsets = flatten_bytes(sketches["once"].combine_chunks())
    repeated_bytes, _ = flatten_bytes(sketches["often"].combine_chunks())
    codes = (
        np.concatenate([singleton_bytes, repeated_bytes, repeated_bytes])
        .view(np.uint32)
        .astype(np.uint64)
    )
    is_candidate = np.ones(len(singleton_bytes) // 4, bool)
    for row in range(depth):
        buckets = (splitmix64_finalize(codes + (row << 32)) % width).view(np.int64)
        # Counters saturate at 2, which is enough to detect duplicates.
        counters = np.zeros(width, np.uint8)
        sorted_buckets = np.sort(buckets)
        counters[sorted_buckets] = 1
        counters[sorted_buckets[1:][sorted_buckets[1:] == sorted_buckets[:-1]]] = 2
        is_candidate &= counters[buckets[: len(is_candidate)]] > 1

    n_singletons = np.diff(offsets) // 4
    bitmap_offsets = lengths_to_offsets(-(-n_singletons // 8))
    bits = np.zeros(8 * bitmap_offsets[-1], bool)
    bits[concat_ranges(8 * bitmap_offsets[:-1], n_singletons)] = is_candidate
    bitmaps = binary_array(np.packbits(bits), bitmap_offsets)
    return sketches.select(["bundle", "shard"]).append_column("repeats", bitmaps)


def _emit_duplicate_candidates(
    window_words: int, n_shards: int, batches: Batches
) -> Batches:
    for bundle in _deserialize_bundles(window_words, n_shards, batches):
        window_idx = np.flatnonzero(bundle.suspects())
        yield pa.record_batch(
            {
                "high": bundle.high[window_idx].view(np.int64),
                "low": bundle.low[window_idx].view(np.int64),
                "bundle": bundle.key(len(window_idx)),
                "window": window_idx,
            }
        )


def _remove_repeated_windows(
    window_words: int, n_shards: int, batches: Batches
) -> Batches:
    for bundle in _deserialize_bundles(window_words, n_shards, batches):
        words = bundle.words
        is_duplicate = bundle.suspects()
        is_duplicate[bundle.stored["false_alarms"].as_py() or []] = False
        starts = bundle.starts[is_duplicate]
        doc_idx = np.searchsorted(words.offsets, starts, "right") - 1
        is_span_start = (np.diff(starts, prepend=0) > window_words) | (
            np.diff(doc_idx, prepend=-1) > 0
        )
        span_starts = starts[is_span_start]
        span_ends = starts[np.roll(is_span_start, -1)] + window_words
        doc_idx = doc_idx[is_span_start]

        keep_mask = np.ones(len(words), bool)
        keep_mask[concat_ranges(span_starts, span_ends - span_starts)] = False
        doc_starts = words.offsets[doc_idx]
        span_offsets = np.searchsorted(doc_idx, np.arange(len(words.offsets)))
        yield pa.record_batch(
            {
                "doc_id": bundle.rows["doc_id"],
                "text": words.joined(keep_mask),
                "n_words": words.counts,
                "n_removed": np.diff(
                    lengths_to_offsets(span_ends - span_starts)[span_offsets]
                ),
                "removed": list_array(
                    struct_array(
                        start=span_starts - doc_starts, end=span_ends - doc_starts
                    ),
                    span_offsets,
                ),
            }
        )


def _shard_offsets(entries: np.ndarray, shards: np.ndarray) -> np.ndarray:
    return np.append(np.searchsorted(entries, shards << 32), len(entries))


def _window_hashes(hashes: np.ndarray, window_words: int) -> np.ndarray:
    """Combine word hashes into sliding-window hashes by repeatedly doubling the window length."""
    current_length = 1
    while current_length < window_words:
        step = min(current_length, window_words - current_length)
        hashes = splitmix64_finalize(hashes[:-step]) + hashes[step:]
        hashes ^= hashes >> 29
        current_length += step
    return hashes
