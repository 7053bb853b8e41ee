"""Tests for URL filter rules and block propagation to aliases. All pages are synthetic."""

import random
import re
from urllib.parse import urljoin

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from floodmark.llm import queries, urls
from floodmark.llm.url_filters import apply_url_rules, build_rule_table
from tests.helpers import make_df
from tests.llm.corpus import sort_rows, read_stored_rows, table

EDGE_CASE_URLS = [
    None,
    "",
    "example.com/en/",
    "http://",
    "http://example.com",
    "http://example.com?to=/en/",
    "HTTP://WWW.Example.COM/en/a#b",
    "http://example.com/EN/",
    "http://a.www.example.com/en/",
    "http://awww.example.com/en/",
    "http://notexample.com/en/",
    "http://example.com:80/en/",
    "http://net/es/",
    "http://planet/es/",
    "http://É.net/fr/\nline?u=http://other.com/",
    "x?y=://a.net/es/",
    "http://" + "a." * 20_000 + "net/fr/" + "b" * 50_000,
]


def pages(spark, rows):
    return table(spark, rows, page_id=pa.int64(), url=pa.string(), html=pa.string())


def reference_url_filter(page_id, url, rules=queries.URL_RULES):
    url_match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (
        (url_match[1].encode().lower().decode(), url_match[2])
        if url_match
        else ("", "")
    )
    matching_rules = [
        (len(rule), rule, verdict)
        for verdict, rule in rules
        for rule_host, slash, rule_path in [rule.partition("/")]
        if f".{host}".endswith(f".{rule_host}") and path.startswith(slash + rule_path)
    ]
    return (
        page_id,
        host,
        path,
        *max(matching_rules, default=(0, None, "allow"))[1:],
        None,
    )


def make_canonical_link_html(url):
    return f'<head><link href="{url}" rel="canonical"/></head>'


def test_applies_longest_matching_rule_to_edge_case_urls(spark):
    rows = [
        *enumerate(EDGE_CASE_URLS),
        (6, EDGE_CASE_URLS[6]),
        (None, EDGE_CASE_URLS[9]),
    ]
    rules_df = build_rule_table(spark, queries.URL_RULES)
    actual_df = apply_url_rules(pages(spark, [(*row, None) for row in rows]), rules_df)
    assert sort_rows(actual_df.collect()) == sort_rows(
        reference_url_filter(*row) for row in rows
    )


@pytest.mark.usefixtures("as_if_large")
def test_handles_host_skew_in_pages_and_rules(spark):
    rng = random.Random(0)

    def generate_address(min_path_length):
        host = rng.choice(["big.test"] * 4 + ["sub.big.test", "other.test"])
        return (
            f"{host}/{''.join(rng.choices('aé😀/', k=rng.randint(min_path_length, 5)))}"
        )

    # Derive the verdict from the rule length so that tied rules never conflict.
    patterns = sorted({generate_address(2) for _ in range(120)})
    rules = [("allow" if len(rule) % 2 else "block", rule) for rule in patterns]
    rows = [(page_id, f"http://{generate_address(0)}") for page_id in range(600)]
    actual_df = apply_url_rules(
        pages(spark, [(*row, None) for row in rows]), build_rule_table(spark, rules)
    )
    expected = [reference_url_filter(*row, rules) for row in rows]
    assert len({row[3] for row in expected}) > 50

    def extract_outcomes(result_rows):
        return sorted((row[0], len(row[3] or ""), row[4]) for row in result_rows)

    assert extract_outcomes(actual_df.collect()) == extract_outcomes(expected)


@pytest.mark.usefixtures("as_if_large")
def test_blocks_propagate_to_aliases_unless_explicitly_allowed(spark):
    blocked_link = make_canonical_link_html("https://BAD.test/x#top")
    meta_refresh = "<META HTTP-EQUIV=Refresh CONTENT=\"0; URL='../1'\">"
    cases = [
        ("http://a.test/1", blocked_link, "block"),
        ("http://a.test/deep/2", meta_refresh, "block"),
        ("http://bad.test/y", make_canonical_link_html("//b.test"), "block"),
        ("https://b.test/#part", "", "block"),
        ("http://good.test/1", blocked_link, "allow"),
        ("http://c.test/1", make_canonical_link_html("http://good.test/1"), "block"),
        ("http://c.test/2", make_canonical_link_html("http://good.test/2"), "allow"),
        ("http://tie.test/", None, "allow"),
        ("http://a.test/1?other", None, "allow"),
        (
            "http://d.test/1",
            f"<!-- {blocked_link} --><script>'{blocked_link}'</script><body>{blocked_link}",
            "allow",
        ),
        (
            "http://d.test/2",
            '<link rel="stylesheet" href="http://bad.test/x">',
            "allow",
        ),
        ("http://d.test/3", "<link " * 50_000, "allow"),
        (None, blocked_link, "allow"),
        ("http://hop.test/0", None, "block"),
        *((f"http://crowd.test/{i}", blocked_link, "block") for i in range(30)),
    ]
    redirects = [(f"http://hop.test/{i}", f"/{i + 1}") for i in range(4)]
    redirects += [
        ("http://hop.test/4", "http://bad.test/z"),
        ("http://hop.test/2", "/0"),
        (None, None),
    ]
    rules = [("block", "bad.test/"), ("allow", "good.test/")]
    rules += [("block", "tie.test/"), ("allow", "tie.test/")]
    actual = apply_url_rules(
        pages(
            spark,
            [(page_id, url, html) for page_id, (url, html, _) in enumerate(cases)],
        ),
        build_rule_table(spark, rules),
        make_df(spark, redirects, "url string, location string"),
    )
    actual = actual.orderBy("page_id").collect()
    assert [row.verdict for row in actual] == [verdict for _, _, verdict in cases]
    assert [row.blocked_alias for row in actual[1:5]] == [
        "bad.test/x",
        None,
        "bad.test/y",
        None,
    ]


def test_url_resolution_matches_browser_behaviour(spark):
    base_url = "http://a.test/b/c/d?q"
    references = "g ./g g/ /g //g/x ?y g?y/../z #s . .. ../g ../../../g g/../h https://x/y".split()
    rows = [(reference, urljoin(base_url, reference)) for reference in references]
    cases_df = make_df(
        spark, [*rows, ("mailto:a@b.test", None)], "reference string, expected string"
    )
    resolved = urls.address(urls.resolve_url(F.lit(base_url), F.col("reference")))
    assert (
        cases_df.where(~resolved.eqNullSafe(urls.address(F.col("expected")))).collect()
        == []
    )


def test_handles_empty_pages_and_rules(spark):
    assert apply_url_rules(pages(spark, []), build_rule_table(spark, [])).isEmpty()


def test_url_verdicts_query_matches_reference(spark, medium_data):
    rows = read_stored_rows(medium_data, "pages", "page_id", "url")
    actual = queries.url_verdicts(spark, medium_data).collect()
    assert sort_rows(actual) == sort_rows(reference_url_filter(*row) for row in rows)
