"""A small, made-up set of input tables that is full of awkward rows, corrupted on purpose.

It spans a midnight and has floods at the tree's thresholds, late and resent lines, nulls, copies,
and names that are empty, mixed-case or outside the Basic Multilingual Plane.
"""

import os
import random
from datetime import UTC, datetime, timedelta

from floodmark.sources import schemas
from tests.helpers import envelope, make_log_line, write_parquet

START = datetime(2024, 2, 29, 23, 55, tzinfo=UTC)
EDGE_CASE_NAMES = [
    ".",
    "x",
    "localhost",
    "com.test",
    "a..test",
    "WWW.Foo.Test.",
    "www.foo.test",
    "ns1.foo.gov.test",
    "ns21.foo.test",
    "a/b.bar.test",
    '"q\\032.bar.test',
    "Ü🌿.bar.test",
    "ｚ.bar.test",
]
LEGITIMATE_NAMES = {"www.victim.test": "victim", "www.burst.test": "burst"}
# Queries per minute of four zones; minute 7 is silent.
ZONE_RATES = {
    "victim": [97, 120, 96, 130, 110, 140, 98, 0, 105, 99],
    "edge": [7, 8, 12, 13, 14, 3, 30, 0, 9, 2],
    "burst": [0, 9, 0, 2, 0, 0, 100, 0, 0, 0],
    "in-addr": [10, 0, 0, 100, 0, 0, 15, 0, 0, 0],
}
MALFORMED_LINES = [
    "",
    "general: notice: reloaded 3 zones",
    make_log_line() + " extra",
    make_log_line().replace("29-Feb", "30-Feb"),
    make_log_line(port="x"),
]


def generate_traffic(rng):
    """(time, name, zone, address, query type) of every query."""
    for minute in range(10):
        if minute == 7:
            continue

        def moment(minute=minute):
            return START + timedelta(minutes=minute, milliseconds=rng.randrange(60_000))

        for zone, rates in ZONE_RATES.items():
            for _ in range(rates[minute]):
                host = "".join(rng.choices("abcxyz019.", k=rng.randrange(10, 18)))
                yield moment(), f"h{host}.{zone}.test", zone, f"10.0.{rng.randrange(14)}.7", "A"
        for name in [*EDGE_CASE_NAMES, *LEGITIMATE_NAMES, *LEGITIMATE_NAMES] * (
            minute not in (0, 2)
        ):
            zone = LEGITIMATE_NAMES.get(name) or rng.choice(["foo", "Foo", "", "bar"])
            yield moment(), name, zone, rng.choice(
                ["2001:db8::1", "10.0.1.7", "foo"]
            ), "A"
        for _ in range(21 * (minute in (4, 5))):
            yield moment(), "big.foo.test", "foo", "203.0.113.1", rng.choice(
                ["ANY", "ANY", "A"]
            )


def topic_records(rng):
    """Records in order of arrival: some early, late, sent twice or damaged."""
    arrivals = []
    for at, name, _, address, qtype in generate_traffic(rng):
        value = envelope(make_log_line(name, at, address, qtype=qtype))
        delays = rng.choices([[0], [-2], [200], [0, 0], [0, 130]], [92, 1, 2, 2, 3])[0]
        arrivals += [(at + timedelta(seconds=delay), value) for delay in delays]
    faults = [
        None,
        "",
        '{"payload":7}',
        '{"payload":"cut',
        *map(envelope, MALFORMED_LINES),
    ]
    arrivals += [
        (START + timedelta(seconds=rng.randrange(400)), value) for value in faults
    ]
    end = START + timedelta(minutes=10)
    kept = sorted(
        (pair for pair in arrivals if pair[0] <= end), key=lambda pair: pair[0]
    )
    return [
        (rng.randrange(3), offset, at, value) for offset, (at, value) in enumerate(kept)
    ]


def labelled_queries(rng):
    rows = []
    for at, name, zone, address, _ in generate_traffic(rng):
        second = int(at.timestamp())
        label = float(
            (zone == "victim" or address == "203.0.113.1") != (rng.random() < 0.3)
        )
        fields = [name, name.split(".")[0], zone, "test", address, label]
        fields = [None if rng.random() < 0.02 else field for field in fields]
        clock = (float(second // 60), second + rng.choice([0, 0, 0, 5]))
        rows += [(rng.randrange(-2000, 2000), *clock, *fields)] * rng.choice(
            [1] * 30 + [3]
        )
    return rows + [(2**63 - 1, *rows[0][1:3], "", "", "", "", "", 1.0)]


def write_topic(folder, pieces):
    """One file per piece, which a stream reads in this order."""
    for number, piece in enumerate(pieces):
        path = folder / "topic_records.parquet" / f"piece-{number}.parquet"
        write_parquet(path, piece, schemas.TOPIC_RECORDS)
        os.utime(path, (1_700_000_000 + number,) * 2)


def write_edge_case_tables(folder, cut=lambda records: [records]):
    """Write all input tables. `cut` divides the topic's records into files."""
    rng = random.Random(7)
    lines = [
        make_log_line(name, at, address, qtype=qtype, port=rng.randrange(3))
        for at, name, _, address, qtype in generate_traffic(rng)
    ]
    sites = rng.choices(["north", "North", "east side"], [8, 1, 1], k=len(lines))
    placed = [*zip(sites, lines), *(("broken", line) for line in MALFORMED_LINES)]
    logs = [
        (f"{site}-{n % 2}.log", n, site, line) for n, (site, line) in enumerate(placed)
    ]
    second_set = [
        ",".join("" if field is None else str(field) for field in row)
        for row in labelled_queries(rng)
    ]
    tables = {
        "log_lines": (logs, schemas.LOG_LINES),
        "labelled_queries": (labelled_queries(rng), schemas.LABELLED_QUERIES),
        "labelled_lines": ([*second_set, "", " ", "id,min", "1,2"], schemas.TEXT_LINES),
        "known_names": (
            ["", " a b", *EDGE_CASE_NAMES, *["www.foo.test"] * 60],
            schemas.NAMES,
        ),
        "common_names": (
            ["", "WWW.Foo.Test.", "shop.victim.test", "x", "x"],
            schemas.NAMES,
        ),
        "attacked_zones": (
            ["victim", "victim", None, "EDGE", "nowhere"],
            schemas.ZONES,
        ),
    }
    for name, (rows, schema) in tables.items():
        write_parquet(folder / f"{name}.parquet", rows, schema)
    write_topic(folder, cut(topic_records(rng)))
    return str(folder)
