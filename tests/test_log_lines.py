"""Test parsing of log lines, JSON envelopes and domain levels. All malformed input is synthetic."""

import json
import random
import re
from datetime import datetime

from floodmark.functions.domain import LEVELS, nameserver_flag, source_network
from floodmark.functions.envelope import extract_payload
from floodmark.functions.log_line import MONTHS, reject_reason
from floodmark.operators.features import with_name_features
from floodmark.operators.logs import parse_log, rejected_lines, with_domain_levels
from floodmark.sources.schemas import NAMES, TEXT_LINES
from tests.helpers import envelope, make_df, make_log_line, collect_sorted_rows


def generate_mutations(text, alphabet, count):
    """Yield copies of `text`, some truncated, with up to two characters inserted, replaced or deleted."""
    rng = random.Random(1)
    for _ in range(count):
        mutated = text[: rng.randrange(len(text))] if rng.random() < 0.05 else text
        for _ in range(rng.randint(1, 2)):
            pos = rng.randint(0, len(mutated))
            mutated = (
                mutated[:pos]
                + rng.choice([*alphabet, ""])
                + mutated[pos + rng.randint(0, 1) :]
            )
        yield mutated


def reference_parse_timestamp(date, time):
    pattern = rf"[0-9]{{2}}-({MONTHS.replace(' ', '|')})-[0-9]{{4}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}"
    try:
        if re.fullmatch(pattern + r"\.[0-9]{3}", f"{date} {time}"):
            return datetime.strptime(f"{date} {time}", "%d-%b-%Y %H:%M:%S.%f")
    except ValueError:
        pass
    return None


def reference_rejection_reason(line):
    tokens = line.rstrip(" ").split(" ")
    if len(tokens) != 13 or "" in tokens:
        return "tokens"
    if reference_parse_timestamp(*tokens[:2]) is None:
        return "time"
    return None if re.fullmatch("[^#]+#[0-9]{1,9}", tokens[5]) else "endpoint"


def reference_extract_payload(text):
    try:
        record = json.loads(text, parse_constant=int)
    except ValueError:
        return None
    payload = record.get("payload") if isinstance(record, dict) else None
    return payload if isinstance(payload, str) else None


def test_parse_log_extracts_all_fields(spark):
    timestamp = datetime(2015, 3, 12, 15, 4, 5, 175_000)
    line = make_log_line(
        "A.b.c.Foo.com.cn.",
        timestamp,
        "2001:DB8::1",
        port="039185",
        server="2001:DB8::53",
    )
    parsed_df = parse_log(make_df(spark, [line + "  "], TEXT_LINES))
    assert dict(zip(parsed_df.columns, *collect_sorted_rows(parsed_df))) == {
        "id": "15:04:05.175A.b.c.Foo.com.cn.",
        "date": "12-Mar-2015",
        "time": "15:04:05.175",
        "msec": 3254875.0,
        "sec": 54245.0,
        "min": 904.0,
        "src_ip": "2001:DB8::1",
        "src_port": 39185,
        "infer_name": "a.b.c.foo.com.cn.",
        "name": "a.b.c.foo.com.cn.",
        "tld": "cn.com",
        "sld": "foo",
        "thirdld": "c",
        "fourthld": "b",
        "fifthld": "a",
        "ntype": "IN",
        "qtype": "A",
        "param": "-ED",
        "ns_ip": "2001:db8::53",
        "ts": timestamp,
        "minute": 23769544,
    }


def test_truncated_bracketed_tokens_parse_as_empty_strings(spark):
    line = "01-Jan-1969 00:00:59.999 a b c d#1 () e f g h i )"
    parsed_df = parse_log(make_df(spark, [line], TEXT_LINES))
    assert collect_sorted_rows(parsed_df, "infer_name", "ns_ip", "minute", "sec") == [
        ("", "", -525_600, 59.0)
    ]


def test_accepts_valid_dates_and_rejects_invalid_dates(spark):
    years = (
        "0000",
        "0001",
        "0400",
        "1582",
        "1900",
        "2000",
        "2023",
        "2024",
        "2100",
        "9999",
    )
    dates = [
        f"{d:02}-{month}-{y}"
        for d in range(33)
        for month in MONTHS.split()
        for y in years
    ]
    lines = [make_log_line().replace("29-Feb-2024", date) for date in dates]
    expected = [
        (date, ts)
        for date in dates
        if (ts := reference_parse_timestamp(date, "23:58:00.000"))
    ]
    assert collect_sorted_rows(
        parse_log(make_df(spark, lines, TEXT_LINES)), "date", "ts"
    ) == sorted(expected)


def test_reject_reason_reports_first_failed_validation(spark):
    lines = list(
        generate_mutations(make_log_line(port=123456789), " \t#09a:.-٣ ", 4000)
    )
    lines_df = make_df(spark, lines, TEXT_LINES)
    reasons_df = lines_df.select("value", reject_reason("value"))
    assert dict(collect_sorted_rows(reasons_df)) == {
        line: reference_rejection_reason(line) for line in lines
    }
    assert {reference_rejection_reason(line) for line in lines} == {
        None,
        "tokens",
        "time",
        "endpoint",
    }
    assert parse_log(lines_df).dropna().count() + rejected_lines(
        lines_df
    ).count() == len(lines)


def test_envelopes_are_parsed_as_strict_json(spark):
    texts = [
        *generate_mutations(envelope("some text"), '"\\{}[],: \t1né🌿', 3000),
        '{"payload":"forged"},{"payload":"end of envelope"}] junk',
        *generate_mutations(
            '{"a": [1, {"payload": 2}], "payload": "\\u00e9\\n"}', '"\\{}[],: 1', 3000
        ),
        '{"payload":"a"}{"payload":"b"}',
        '{"payload":"a"},{"payload":"b"}',
        '{"payload":"a"}]',
        '{"x":1,"x":2,"payload":"a"}',
        '{"x":NaN,"payload":"a"}',
        '[{"payload":"a"}]',
        "{'payload':'a'}",
        '{"payload":{"a":1}}',
        '{"payload":null}',
        '{"Payload":"a"}',
        "null",
    ]
    payloads_df = make_df(spark, texts, TEXT_LINES).select(
        "value", extract_payload("value")
    )
    assert dict(collect_sorted_rows(payloads_df)) == {
        text: reference_extract_payload(text) for text in texts
    }


def test_extracts_domain_levels_and_name_features(spark):
    expected = [
        ("www.Example.com", "com", "example", "www", "", "", 15, 3, 0.0, 1.0),
        ("ns1.foo.gov.cn", "cn.gov", "foo", "ns1", "", "", 14, 4, 1.0, 1.0),
        ("ns20.foo.cn", "cn", "foo", "ns20", "", "", 11, 3, 1.0, 1.0),
        ("ns21.foo.cn", "cn", "foo", "ns21", "", "", 11, 3, 0.0, 1.0),
        ("www.foo.ac.uk", "uk.ac", "foo", "www", "", "", 13, 4, 0.0, 1.0),
        ("com.cn", "cn.com", "", "", "", "", 6, 2, 0.0, 1.0),
        ("localhost", "localhost", "", "", "", "", 9, 1, 0.0, 1.0),
        (".", "", "", "", "", "", 1, 2, 0.0, 1.0),
        ("", "", "", "", "", "", 0, 1, 0.0, 1.0),
        ("a.com..", "com", "a", "", "", "", 7, 4, 0.0, 1.0),
        ("a..com", "com", "", "a", "", "", 6, 3, 0.0, 1.0),
        ("🌿Ü.com ", "com ", "🌿ü", "", "", "", 7, 2, 0.0, 1.0),
        ("4.3.2.1.in-addr.arpa", "arpa", "in-addr", "1", "2", "3", 20, 6, 0.0, 0.0),
    ]
    names_df = with_name_features(
        with_domain_levels(make_df(spark, [row[0] for row in expected], NAMES))
    )
    columns = ("name", *LEVELS, "name_len", "name_lvl", "is_ns", "is_arpa")
    assert collect_sorted_rows(names_df, *columns) == sorted(expected)


def test_registry_labels_can_be_overridden(spark):
    names_df = make_df(spark, ["foo.co.uk", "foo.com.cn"], NAMES)
    assert collect_sorted_rows(with_domain_levels(names_df, ["co", "it's"]), "sld") == [
        ("com",),
        ("foo",),
    ]
    assert collect_sorted_rows(with_domain_levels(names_df, []), "sld") == [
        ("co",),
        ("com",),
    ]


def test_nameserver_flag_supports_max_number_and_invert(spark):
    hosts_df = make_df(spark, ["ns10", "ns11", None], NAMES)
    flags_df = hosts_df.select(
        "name", nameserver_flag("name", max_number=10, invert=True)
    )
    assert collect_sorted_rows(flags_df) == [("ns10", 0.0), ("ns11", 1.0), (None, 1.0)]


def test_only_dotted_quad_addresses_map_to_subnets(spark):
    addresses_df = make_df(
        spark, ["010.2.3.999", "1.2.3", "1.2.3.4.5", "::ffff:1.2.3.4"], TEXT_LINES
    )
    networks = [
        network
        for (network,) in collect_sorted_rows(
            addresses_df.select(source_network("value"))
        )
    ]
    assert networks == ["010.2.3.0/24", "1.2.3", "1.2.3.4.5", "::ffff:1.2.3.4"]
