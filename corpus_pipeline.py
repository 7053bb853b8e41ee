"""Pipeline that converts raw documents into the token ids of a training mix.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All
but the last preserve the document schema. `run` materializes each result as Parquet in the shared
directory, so losing an executor requires recomputing at most one stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floodmark.llm import bpe, language_id, mixing, pii, simhash
from floodmark.llm.queries import (
    is_held_out,
    load_multilingual_tokenizer,
    read_table,
    rotating_weights,
)
from floodmark.storage.scratch import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or have no dominant known language."""
    classifier = language_id.fit_language_classifier(docs.where(~is_held_out()))
    return language_id.filter_by_language_score(docs, classifier)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per cluster, linking documents within a SimHash Hamming distance of 2."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders such as `[EMAIL]` and recompute `n_chars`."""
    return pii.redact(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents (up to three times) to match the target source weights."""
    return mixing.mix_sources(docs, mixing.plan_mix(docs, rotating_weights))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document's text as token ids."""
    encoded = bpe.encode(docs, load_multilingual_tokenizer())
    return encoded.select("doc_id", "lang", "source", "n_tokens", "token_ids")


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("pii", redact_personal_data),
    ("source_mix", mix_sources),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in `sf_dir`."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
