"""Column expressions for domain levels, domain name features and source networks."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from floodmark.functions import ColumnOrName, as_column, to_sql_literals

LEVELS = ("tld", "sld", "thirdld", "fourthld", "fifthld")

# Second-level labels that are part of the public suffix, such as `com` in `foo.com.cn`. These are
# the generic and provincial labels under `cn`.
REGISTRY_LABELS = tuple(
    "ac ah bj com cq edu fj gd gov gs gx gz ha hb he hi hk hl hn jl js jx ln mil mo net nm nx "
    "org qh sc sd sh sn sx tj tw xj xz yn zj".split()
)

REVERSE_LOOKUP_ZONE = "in-addr"


def parse_domain_levels(
    name_col: str, registry_labels: Sequence[str] = REGISTRY_LABELS
) -> dict[str, Column]:
    """Split lowercase domain names into the five `LEVELS`, right to left; missing levels are empty.

    Trailing dots are ignored. A registry label is appended to the suffix in right-to-left order,
    so `www.foo.com.cn` has tld `cn.com`, sld (the zone) `foo` and thirdld `www`.
    """
    labels = rf"reverse(split(trim(TRAILING '.' FROM {name_col}), r'\.'))"
    registry_literals = to_sql_literals(*registry_labels) or "NULL"
    suffix_size = f"if(get({labels}, 1) IN ({registry_literals}), 2, 1)"
    lower_levels = {
        level: F.expr(f"nvl(get({labels}, {suffix_size} + {depth}), '')")
        for depth, level in enumerate(LEVELS[1:])
    }
    return {
        "tld": F.expr(f"concat_ws('.', slice({labels}, 1, {suffix_size}))"),
        **lower_levels,
    }


def name_depth(name: ColumnOrName) -> Column:
    """Count the dot-separated labels in a name, including empty ones."""
    return F.octet_length(name) - F.octet_length(F.replace(name, F.lit("."))) + 1


def nameserver_flag(
    thirdld_col: str, max_number: int = 20, invert: bool = False
) -> Column:
    """Return 1.0 for hosts `ns1` through `ns<max_number>`, else 0.0; `invert` swaps the values."""
    hosts = to_sql_literals(*(f"ns{number}" for number in range(1, max_number + 1)))
    return F.when(F.expr(f"{thirdld_col} IN ({hosts})"), float(not invert)).otherwise(
        float(invert)
    )


def forward_lookup_flag(sld: ColumnOrName) -> Column:
    """Return the `is_arpa` feature. Despite its name, it is 0.0 for reverse lookups, else 1.0."""
    return F.when(as_column(sld) == REVERSE_LOOKUP_ZONE, 0.0).otherwise(1.0)


def source_network(address: ColumnOrName) -> Column:
    """Return the /24 network of a dotted IPv4 address, or any other address unchanged."""
    return F.regexp_replace(address, r"\A([0-9]+\.[0-9]+\.[0-9]+)\.[0-9]+\z", "$1.0/24")
