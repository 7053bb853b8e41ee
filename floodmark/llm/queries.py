"""Predefined corpus queries that run each operator on a full table with production settings.

`data_dir` contains `documents.parquet`, `embeddings.parquet` and `pages.parquet`. Large outputs
(texts and token ids) are reported as SHA-256 digests, which makes runs easy to compare.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from floodmark.llm import (
    bpe,
    embedding_dedup,
    language_id,
    lm_scoring,
    mixing,
    pii,
    simhash,
    substrings,
    top_k,
    url_filters,
)

RANK_FILE = "byte_bpe_multi_50k.tiktoken"

URL_RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_multilingual_tokenizer(tokenizer_dir: str | None = None) -> bpe.Tokenizer:
    """Load the tokenizer from `RANK_FILE` in `tokenizer_dir`, which defaults to $TOKENIZER_DIR."""
    directory = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return bpe.Tokenizer.from_rank_file(os.path.join(directory, RANK_FILE))


def is_held_out() -> Column:
    """Flag the third of documents held out from classifier training; null if `doc_id` is null."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def rotating_weights(sources: mixing.Sources) -> list[int]:
    """Return one weight per source, cycling through 1, 2 and 3."""
    return [index % 3 + 1 for index in range(len(sources))]


def pseudo_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a masked language model fitted on the whole corpus."""
    docs = read_table(spark, data_dir, "documents")
    return lm_scoring.score_documents(docs, lm_scoring.fit_masked_model(docs))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and connected component at Hamming distance <= 2."""
    groups = simhash.group_near_duplicates(
        read_table(spark, data_dir, "documents"), 3, 2
    )
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's edges, group and keep flag at a cosine similarity threshold of 0.9."""
    return embedding_dedup.group_similar_vectors(
        read_table(spark, data_dir, "embeddings"), 0.9
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize PII per document: counts and a digest for the four main types, plus all spans."""
    base_kinds = [
        recognizer.kind for recognizer in pii.RECOGNIZERS if recognizer.always
    ]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("pii_spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        span_strings = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(span_strings, ",")

    return pii.detect_pii(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("pii_spans")).alias("spans"),
    )


def top_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all vectors for the top 10 neighbours of each vector whose id is divisible by 100."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return top_k.top_k_neighbours(
        embeddings.where("vec_id % 100 = 0"), embeddings, 10, 1024
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 35-word windows and return word counts and a digest of the remaining text."""
    deduplicated_df = substrings.remove_repeated_passages(
        read_table(spark, data_dir, "documents"), 35
    )
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark each page as allowed or blocked by `URL_RULES`, directly or through an alias."""
    rules = url_filters.build_rule_table(spark, URL_RULES)
    return url_filters.apply_url_rules(read_table(spark, data_dir, "pages"), rules)


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded bytes."""
    tokenizer = load_multilingual_tokenizer(tokenizer_dir)
    token_ids = F.col("token_ids")
    return bpe.encode(read_table(spark, data_dir, "documents"), tokenizer).select(
        "doc_id",
        "n_tokens",
        F.sha2(bpe.packed(token_ids), 256).alias("ids_sha256"),
        F.sha2(bpe.decode_token_ids(token_ids, tokenizer), 256).alias("decoded_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled per document for a corpus-sized mix using `rotating_weights`."""
    docs = read_table(spark, data_dir, "documents")
    assigned_df = mixing.assign_copies(
        docs, mixing.plan_mix(docs, rotating_weights, 1.0, 3)
    )
    return assigned_df.selectExpr(
        "doc_id", "size", "source_size", "target", "size * copies AS taken", "copies"
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a classifier trained without the held-out split."""
    docs = read_table(spark, data_dir, "documents")
    classifier = language_id.fit_language_classifier(docs.where(~is_held_out()))
    held_out = F.coalesce(is_held_out(), F.lit(False)).alias("held_out")
    predictions = language_id.identify_languages(docs, classifier)
    return predictions.select("doc_id", held_out, "lang_pred", "score")
