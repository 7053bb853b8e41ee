"""Allow and block web pages by URL, including the aliases of blocked pages.

URLs linked by a redirect or a canonical link are treated as the same page. They form connected
components, and a block on one member propagates to the others. The implementation uses only
built-in DataFrame functions.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floodmark.llm import urls
from floodmark.operators.graphs import connected_components
from floodmark.operators.joins import lookup_join, salted_join
from floodmark.sources.literals import create_literal_df
from floodmark.storage.scratch import materialize


def build_rule_table(
    spark: SparkSession, rules: Sequence[tuple[str, str]]
) -> DataFrame:
    """A few rules such as `("block", "example.com/en/")` as the table that `judge_urls` takes."""
    rows = [(verdict, *rule.partition("/")) for verdict, rule in rules]
    df = create_literal_df(
        spark, rows, "verdict string, host string, slash string, rest string"
    )
    return df.select("verdict", "host", F.concat("slash", "rest").alias("path"))


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Return `page_id`, `host`, `path`, `rule`, `verdict` and `blocked_alias` for every page.

    `rules` is a table of any size with `verdict` (allow or block), `host` and `path`. A rule
    matches its host and all subdomains if its path is a prefix of the page's path. The longest rule
    takes precedence; ties prefer allow, then the longer host. Rules with a null field are ignored.

    A direct match always applies, so an explicit allow is never overridden. An unmatched page is
    blocked if any of its aliases is blocked, even one absent from `pages`, and `blocked_alias`
    holds the first such alias in sort order. An allowed alias does not override that block, since
    any page could then bypass it by linking to one. Aliases come from canonical links and meta
    refresh tags in `html`, and from the optional `redirects` table of `url` and target `location`.

    A URL that is null or has no `://` has an empty host and path, has no alias, and is allowed.
    Null `html` adds no aliases. Each input row produces one row; IDs may be null or duplicated.
    """
    url = F.col("url").cast("string")
    references = urls.extract_url_aliases(F.col("html").cast("string")).alias(
        "references"
    )
    pages = materialize(pages.select("page_id", url, references))
    links = pages.select("url", F.explode("references").alias("location"))
    if redirects is not None:
        links = links.union(redirects.select("url", "location"))

    rules = rules.select(
        "verdict", urls.lower_ascii(F.col("host")).alias("host"), "path"
    )
    rules = materialize(rules.dropna().where("host != ''").distinct())
    blocked_aliases = _find_blocked_aliases(links, rules)
    evaluated = _with_matching_rule(pages.drop("references"), rules).withColumn(
        "address", urls.address(url)
    )
    return lookup_join(evaluated, blocked_aliases, ["address"]).selectExpr(
        "page_id",
        "host",
        "path",
        "rule",
        "coalesce(verdict, nvl2(blocked_alias, 'block', 'allow')) AS verdict",
        "if(rule IS NULL, blocked_alias, NULL) AS blocked_alias",
    )


def _find_blocked_aliases(links: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each `address` connected to a blocked URL, with the smallest such `blocked_alias`."""
    resolved = links.withColumn(
        "location", urls.resolve_url(F.col("url"), F.col("location"))
    )
    edges = resolved.select(urls.address(F.col("url")), urls.address(F.col("location")))
    components = connected_components(
        materialize(edges.toDF("source", "target")).dropna()
    )
    members = components.union(components.select("root", "root").distinct()).toDF(
        "url", "root"
    )
    blocked_components = materialize(
        _with_matching_rule(members, rules)
        .where("verdict = 'block'")
        .groupBy("root")
        .agg(F.expr("substr(min(url), length('://') + 1) AS blocked_alias"))
    )
    aliases = salted_join(members, blocked_components, ["root"], "inner")
    return materialize(aliases.selectExpr("url AS address", "blocked_alias"))


def _with_matching_rule(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the `host` and `path` of `url`, and the best matching `rule` and its `verdict`, if any.

    Matching runs once per distinct host and `stem` (the path truncated to the longest rule path).
    Each stem is truncated to every rule path length for its host and looked up with an equi-join.
    This avoids collecting or cross-joining the pages and rules of a host.
    """
    max_exprs = F.max(F.size(F.split("host", r"\."))), F.max(F.length("path"))
    max_labels, max_path_length = (
        value or 1 for value in rules.agg(*max_exprs).first()
    )
    df = df.withColumns(
        {"host": urls.host(F.col("url")), "path": urls.path(F.col("url"))}
    )
    with_stem = df.withColumn("stem", F.substring("path", 1, max_path_length))
    suffixes = F.array(
        *(F.substring_index("host", ".", -n) for n in range(1, max_labels + 1))
    )
    exploded_suffix = F.explode(F.array_distinct(suffixes))
    lookup_keys = (
        with_stem.select("host", "stem")
        .distinct()
        .withColumn("suffix", exploded_suffix)
    )

    prefix_lengths = rules.selectExpr(
        "host AS suffix", "length(path) AS n_chars"
    ).distinct()
    prefixes = (
        lookup_join(lookup_keys, prefix_lengths, ["suffix"], "inner")
        .where("n_chars <= length(stem)")
        .withColumn("prefix", F.left("stem", "n_chars"))
    )
    ranked_rules = rules.selectExpr(
        "host AS suffix",
        "path AS prefix",
        """struct(length(host || path), verdict = 'allow', length(host),
                  host || path AS rule, verdict) AS choice""",
    )
    best_matches = materialize(
        lookup_join(prefixes, ranked_rules, ["suffix", "prefix"], "inner")
        .groupBy("host", "stem")
        .agg(F.max("choice").alias("best"))
        .select("host", "stem", "best.rule", "best.verdict")
    )
    return lookup_join(with_stem, best_matches, ["host", "stem"]).select(
        *df.columns, "rule", "verdict"
    )
