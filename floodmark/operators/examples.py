"""Synthetic labelled training examples, generated on the timeline of existing traffic.

Every random choice is a hash of the seed, the example kind and the row id, so a training set is
exactly reproducible on any cluster.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floodmark.functions.draws import Draw
from floodmark.operators.joins import lookup_join
from floodmark.operators.logs import label_by_zone, with_domain_levels
from floodmark.operators.names import rank_names_by_hash
from floodmark.operators.ordering import with_row_index
from floodmark.sources.schemas import LABELLED_QUERIES, column_names
from floodmark.storage.scratch import materialize

# Flood examples: the target zones, their suffix, and the weights (out of 32) of names with one to
# four random labels.
TARGET_ZONES = ("atk1", "atk2", "atk3")
TARGET_SUFFIX = "cn"
LABEL_COUNT_WEIGHTS = {1: 8, 2: 12, 3: 9, 4: 3}

# Amplification examples: victims in an address range reserved for documentation.
VICTIM_ADDRESSES = ("203.0.113.1", "203.0.113.2", "203.0.113.3")

_COLUMNS = column_names(LABELLED_QUERIES)


@dataclass(frozen=True)
class NamePool:
    """Benign names to sample from, indexed 1 to `size`. Duplicates are sampled more often."""

    names: DataFrame
    size: int

    @classmethod
    def of(cls, names: DataFrame) -> "NamePool":
        """Build a pool from all non-empty names."""
        indexed_names = with_domain_levels(
            rank_names_by_hash(names.where("name != ''"))
        )
        pool = materialize(
            indexed_names.select("position", "name", "thirdld", "sld", "tld")
        )
        return cls(pool, pool.count())

    def labelled(self, attacked_zones: DataFrame) -> "NamePool":
        """Return a copy of the pool with a `label` for each name, based on its zone."""
        return NamePool(label_by_zone(self.names, attacked_zones), self.size)

    def assign(self, df: DataFrame, draw: Draw) -> DataFrame:
        """Add a uniformly sampled name and its domain levels. An empty pool returns no rows."""
        with_position = df.withColumn("position", draw.below(max(self.size, 1)) + 1)
        return lookup_join(with_position, self.names, ["position"], "inner").drop(
            "position"
        )


def build_timeline(traffic: DataFrame) -> DataFrame:
    """Deduplicate traffic by `id`, keeping the earliest `sec` and deriving `min` from it."""
    earliest = traffic.groupBy("id").agg(F.min("sec").alias("sec"))
    return earliest.selectExpr("id", "double(sec DIV 60) AS min", "sec")


def generate_subdomain_examples(
    timeline: DataFrame, zones: Sequence[str] = TARGET_ZONES, seed: int = 0
) -> DataFrame:
    """Generate one query per timeline row for a random subdomain of a target zone."""
    draw = Draw(seed, "subdomain", F.col("id"))
    with_name_parts = timeline.withColumns(
        {
            "n_labels": draw.of("depth").weighted(LABEL_COUNT_WEIGHTS),
            "last_label": draw.of("label 1").label(),
            "sld": draw.of("zone").one_of(zones),
        }
    )
    extra_labels = (
        F.when(F.col("n_labels") >= depth, draw.of(f"label {depth}").label())
        for depth in range(2, max(LABEL_COUNT_WEIGHTS) + 1)
    )
    examples = with_name_parts.withColumns(
        {
            "name": F.concat_ws(
                ".", *extra_labels, "last_label", "sld", F.lit(TARGET_SUFFIX)
            ),
            "thirdld": F.lower("last_label"),
            "tld": F.lit(TARGET_SUFFIX),
            "src_ip": draw.of("source").ipv4_address(),
            "label": F.lit(1.0),
        }
    )
    return _select_labelled_columns(examples, timeline)


def generate_amplification_examples(
    timeline: DataFrame,
    pool: NamePool,
    victim_ips: Sequence[str] = VICTIM_ADDRESSES,
    seed: int = 0,
) -> DataFrame:
    """Generate one query per timeline row for a benign name, spoofing a victim's source IP."""
    draw = Draw(seed, "amplification", F.col("id"))
    examples = pool.assign(timeline, draw.of("name")).withColumns(
        _amplification_columns(draw, victim_ips)
    )
    return _select_labelled_columns(examples, timeline)


def generate_benign_examples(
    timeline: DataFrame, pool: NamePool, attacked_zones: DataFrame, seed: int = 0
) -> DataFrame:
    """Generate one query per timeline row for a name in `pool`, from a random source IP.

    The query is labelled benign unless the name belongs to one of the `attacked_zones`.
    """
    draw = Draw(seed, "benign", F.col("id"))
    with_names = pool.labelled(attacked_zones).assign(timeline, draw.of("name"))
    return _select_labelled_columns(
        with_names.withColumns(_benign_columns(draw)), timeline
    )


def training_mix(
    timeline: DataFrame,
    pool: NamePool,
    attacked_zones: DataFrame,
    amplification_rate: float = 0.5,
    subdomain_rate: float = 0.5,
    seed: int = 0,
) -> DataFrame:
    """Generate up to three examples per timeline row, one of each `kind`, sampled independently.

    A benign example has probability 1 - `amplification_rate` + `subdomain_rate`, capped at 1, so
    the default rates give 50% benign traffic. The timeline id becomes `base_id`, and every
    example gets a unique `id`.
    """
    if not (0 <= amplification_rate <= 1 and 0 <= subdomain_rate <= 1):
        raise ValueError("attack rates must lie between 0 and 1")
    # Sorting by time greatly improves compression in files and shuffles.
    timeline = _with_serial(materialize(timeline.sortWithinPartitions("sec", "id")))
    rates = {
        "amplification": amplification_rate,
        "benign": 1 - amplification_rate + subdomain_rate,
        "subdomain": subdomain_rate,
    }

    def sample_timeline(*kinds: str) -> DataFrame:
        rate = F.coalesce(
            *(F.when(F.col("kind") == kind, rates[kind]) for kind in kinds)
        )
        candidates = timeline.withColumn("kind", F.explode(F.lit(list(kinds))))
        return candidates.where(
            Draw(seed, "mix", F.col("kind"), F.col("id")).happens(rate)
        )

    # Both kinds that sample from the name pool share one pass and one join.
    draw = Draw(seed, F.col("kind"), F.col("id"))
    with_names = pool.labelled(attacked_zones).assign(
        sample_timeline("amplification", "benign"), draw.of("name")
    )
    benign = _benign_columns(draw)
    spoofed = _amplification_columns(draw, VICTIM_ADDRESSES)
    is_benign = F.col("kind") == "benign"
    columns = {
        name: F.when(is_benign, benign[name]).otherwise(spoofed[name])
        for name in benign
    }
    # Cluster rows by name so that repeated values compress well in files and shuffles.
    pool_examples = with_names.sortWithinPartitions(F.xxhash64("name")).withColumns(
        columns
    )

    offset = F.array_position(F.lit(list(rates)), F.col("kind")) - 1
    id_columns = {"base_id": F.col("id"), "id": F.col("serial") * len(rates) + offset}
    examples = pool_examples.unionByName(
        generate_subdomain_examples(sample_timeline("subdomain"), seed=seed)
    )
    return examples.withColumns(id_columns).select("base_id", "kind", *_COLUMNS)


def _amplification_columns(draw: Draw, victim_ips: Sequence[str]) -> dict[str, Column]:
    return {"src_ip": draw.of("victim").one_of(victim_ips), "label": F.lit(1.0)}


def _benign_columns(draw: Draw) -> dict[str, Column]:
    return {"src_ip": draw.of("source").ipv4_address(), "label": F.col("label")}


def _with_serial(timeline: DataFrame) -> DataFrame:
    """Add a unique `serial`: the id, or its rank if deriving three ids per row could overflow."""
    if timeline.where(~F.col("id").between(-(2**61), 2**61)).isEmpty():
        return timeline.withColumn("serial", F.col("id"))
    return materialize(with_row_index(timeline, ["id"], "serial"))


def _select_labelled_columns(examples: DataFrame, timeline: DataFrame) -> DataFrame:
    return examples.select(
        *_COLUMNS, *(name for name in timeline.columns if name not in _COLUMNS)
    )
