"""Test that generated examples match their expected distributions and are reproducible."""

import math
import string
from collections import Counter

import pytest

from floodmark.jobs.examples import TRAINING_MIX, write_training_mix
from floodmark.operators import examples
from floodmark.operators.examples import NamePool
from floodmark.plans import examples as plans
from floodmark.sources import schemas
from floodmark.sources.dataset import Dataset
from floodmark.sources.text import read_labelled_csv
from tests.helpers import assert_same_rows, make_df, collect_sorted_rows, write_parquet

IDS = [-(2**63), 2**63 - 1, *range(6000)]
NAME_LEVELS = {
    "WWW.Foo.com.test.": ("www", "foo", "test.com"),
    ' "x': ("", "", ' "x'),
    "victim.test": ("", "victim", "test"),
}
NAME_WEIGHTS = dict(zip(NAME_LEVELS, (2, 1, 1)))


@pytest.fixture(scope="module")
def data(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("examples")
    traffic = [
        (id_, 0.0, sec, *[None] * 6) for id_ in IDS for sec in (1709683259, 1709683300)
    ]
    names = ["", *Counter(NAME_WEIGHTS).elements()]
    write_parquet(
        data_dir / "labelled_queries.parquet", traffic, schemas.LABELLED_QUERIES
    )
    write_parquet(data_dir / "common_names.parquet", names, schemas.NAMES)
    write_parquet(
        data_dir / "attacked_zones.parquet", ["victim", "victim", "FOO"], schemas.ZONES
    )
    return str(data_dir)


def assert_matches_distribution(values, weights):
    """Assert that each category's count is within five standard deviations of its expected count."""
    counts = Counter(values)
    weights = weights if isinstance(weights, dict) else dict.fromkeys(weights, 1)
    assert counts.keys() <= weights.keys()
    for category, weight in weights.items():
        expected = counts.total() * weight / sum(weights.values())
        assert abs(counts[category] - expected) <= 5 * math.sqrt(expected)


def collect_examples(df):
    rows = df.collect()
    assert df.dtypes == list(schemas.column_types(schemas.LABELLED_QUERIES).items())
    assert sorted(row.id for row in rows) == sorted(IDS)
    assert {(row["min"], row.sec) for row in rows} == {(28494720.0, 1709683259)}
    return rows


def test_subdomain_examples(spark, data):
    rows = collect_examples(plans.subdomain_examples(spark, data))
    hosts = [row.name.split(".")[:-2] for row in rows]
    labels = [label for host in hosts for label in host]
    assert_matches_distribution(map(len, hosts), {1: 8, 2: 12, 3: 9, 4: 3})
    assert_matches_distribution(map(len, labels), range(1, 11))
    assert_matches_distribution("".join(labels), string.digits + string.ascii_letters)
    assert_matches_distribution((row.sld for row in rows), ["atk1", "atk2", "atk3"])
    assert_matches_distribution(
        (int(octet) for row in rows for octet in row.src_ip.split(".")), range(256)
    )
    for row in rows:
        assert row.name.lower().split(".")[-3:] == [row.thirdld, row.sld, "cn"]
        assert (row.tld, row.label) == ("cn", 1.0)


def test_amplification_examples(spark, data):
    rows = collect_examples(plans.amplification_examples(spark, data))
    victim_ips = [f"203.0.113.{octet}" for octet in (1, 2, 3)]
    joint_weights = {
        (name, ip): weight for name, weight in NAME_WEIGHTS.items() for ip in victim_ips
    }
    assert_matches_distribution(((row.name, row.src_ip) for row in rows), joint_weights)
    assert all((row.thirdld, row.sld, row.tld) == NAME_LEVELS[row.name] for row in rows)
    assert {row.label for row in rows} == {1.0}


def test_benign_examples(spark, data, as_if_large):
    rows = collect_examples(plans.benign_examples(spark, data))
    assert_matches_distribution((row.name for row in rows), NAME_WEIGHTS)
    assert all(row.label == (row.sld == "victim") for row in rows)
    assert len({row.src_ip for row in rows}) > 0.99 * len(rows)


def test_sampling_depends_on_seed_but_not_partitioning(spark, data):
    timeline_df = examples.build_timeline(Dataset(spark, data).labelled_queries())
    baseline_rows = collect_sorted_rows(
        examples.generate_subdomain_examples(timeline_df)
    )
    assert (
        collect_sorted_rows(
            examples.generate_subdomain_examples(timeline_df.repartition(5))
        )
        == baseline_rows
    )
    assert (
        collect_sorted_rows(examples.generate_subdomain_examples(timeline_df, seed=1))
        != baseline_rows
    )


def test_empty_name_pool_generates_no_examples(spark, data):
    timeline_df = examples.build_timeline(Dataset(spark, data).labelled_queries())
    pool = NamePool.of(make_df(spark, [""], schemas.NAMES))
    assert examples.generate_amplification_examples(timeline_df, pool).count() == 0


def test_training_mix_matches_sampling_rates_and_round_trips_through_csv(
    spark, data, warehouse
):
    rates = {"amplification_rate": 0.6, "subdomain_rate": 0.2}
    mix_df = plans.training_mix(spark, data, warehouse.root, **rates)
    rows = collect_sorted_rows(mix_df, "base_id", "kind", "id")
    assert len({row[:2] for row in rows}) == len({row[2] for row in rows}) == len(rows)
    assert_matches_distribution(
        (row[1] for row in rows), {"amplification": 6, "subdomain": 2, "benign": 6}
    )
    assert len(rows) == pytest.approx(1.4 * len(IDS), rel=0.05)

    csv_path = warehouse.table(TRAINING_MIX).version().notes["csv_path"]
    assert_same_rows(read_labelled_csv(spark, csv_path), mix_df.drop("base_id", "kind"))


def test_default_mix_has_one_benign_example_per_id(spark, small_data, warehouse):
    rows = collect_sorted_rows(
        plans.training_mix(spark, small_data, warehouse.root), "kind", "base_id", "id"
    )
    ids = collect_sorted_rows(
        Dataset(spark, small_data).labelled_queries().select("id").distinct()
    )
    assert [(base_id,) for kind, base_id, _ in rows if kind == "benign"] == ids
    assert len({id_ for *_, id_ in rows}) == len(rows)
    assert_matches_distribution(
        (kind for kind, *_ in rows), {"amplification": 1, "subdomain": 1, "benign": 2}
    )


def test_gzip_export_preserves_lineage_columns(spark, data, warehouse):
    mix_df = plans.training_mix(spark, data)
    lineage_columns = {"base_id": "bigint", "kind": "string"}
    write_training_mix(warehouse, mix_df, extra=lineage_columns, gzip=True)
    csv_path = warehouse.table(TRAINING_MIX).version().notes["csv_path"]
    loaded_df = read_labelled_csv(spark, csv_path, lineage_columns)
    assert {path.rpartition(".")[2] for path in loaded_df.inputFiles()} == {"gz"}
    assert_same_rows(loaded_df.select(mix_df.columns), mix_df)
    assert_same_rows(read_labelled_csv(spark, csv_path), mix_df.drop(*lineage_columns))
