"""Column expressions for parsing URLs and extracting URL aliases from HTML."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
# Comments, scripts and the body are matched only to skip them, as they may hold untrusted content.
_HEAD_TAGS_PATTERN = r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|body\b.*+|((?:link|meta)\s[^<>]*+)>)"
_META_REFRESH_PATTERN = r"""(?is)^[0-9.]+\s*[;,]\s*(?:url\s*=\s*)?['"]?([^'"]*)"""


def host(url: Column) -> Column:
    """Extract the ASCII-lowercased host (first `://` up to `/`, `?` or `#`); empty if absent."""
    return lower_ascii(_extract_url_part(url, 1))


def path(url: Column) -> Column:
    """Extract the path, from the end of the host up to `?` or `#`."""
    return _extract_url_part(url, 2)


def address(url: Column) -> Column:
    """Normalise a URL by removing the scheme and fragment and lowercasing the host.

    The result keeps the `://`, so `host` and `path` still work on it. Null if there is no host.
    """
    url_path = F.coalesce(F.nullif(path(url), F.lit("")), F.lit("/"))
    return F.concat(
        F.lit("://"),
        F.nullif(host(url), F.lit("")),
        url_path,
        _extract_url_part(url, 3),
    )


def lower_ascii(text: Column) -> Column:
    """Lowercase the ASCII letters in `text`, leaving other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def extract_url_aliases(html: Column) -> Column:
    """Extract the unresolved canonical link and meta refresh targets from a page's head."""

    def extract_target(tag: Column) -> Column:
        is_canonical = _extract_attribute(tag, "rel").rlike(
            r"(?i)(^|\s)canonical(\s|$)"
        )
        is_refresh = F.lower(_extract_attribute(tag, "http-equiv")) == "refresh"
        redirect = F.regexp_extract(
            _extract_attribute(tag, "content"), _META_REFRESH_PATTERN, 1
        )
        return F.when(is_canonical, _extract_attribute(tag, "href")).when(
            is_refresh, F.trim(redirect)
        )

    tags = F.array_remove(F.regexp_extract_all(html, F.lit(_HEAD_TAGS_PATTERN), 1), "")
    return F.array_distinct(
        F.filter(F.transform(tags, extract_target), lambda url: url != "")
    )


def resolve_url(base: Column, reference: Column) -> Column:
    """Resolve `reference` against the `base` URL; null if it has a scheme other than HTTP(S)."""
    reference = F.substring_index(reference, "#", 1)
    reference_path = F.substring_index(reference, "?", 1)
    base_dir = F.regexp_extract(path(base), "(?s)^(.*)/", 1)
    full_path = (
        F.when(reference_path == "", path(base))
        .when(reference_path.startswith("/"), reference_path)
        .otherwise(F.concat(base_dir, F.lit("/"), reference_path))
    )
    query = F.substr(reference, F.length(reference_path) + 1)
    return (
        F.when(reference.rlike("(?i)^https?://"), reference)
        .when(reference.rlike("(?i)^[a-z][a-z0-9+.-]*:"), None)
        .when(reference.startswith("//"), F.concat(F.lit(":"), reference))
        .when(reference == "", base)
        .otherwise(
            F.concat(F.lit("://"), host(base), _remove_dot_segments(full_path), query)
        )
    )


def _extract_url_part(url: Column, group_index: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PARTS_PATTERN, group_index)


def _extract_attribute(tag: Column, name: str) -> Column:
    value = F.regexp_extract(tag, rf"""(?i)\s{name}\s*=\s*("[^"]*"|'[^']*'|\S+)""", 1)
    return F.replace(F.btrim(value, F.lit("\"' \t\r\n")), F.lit("&amp;"), F.lit("&"))


def _remove_dot_segments(full_path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(1)))
        child = F.array_append(acc, segment)
        return (
            F.when(segment == "..", parent).when(segment == ".", acc).otherwise(child)
        )

    segments = F.split(F.regexp_replace(full_path, r"(/\.\.?)$", "$1/"), "/")
    return F.array_join(
        F.aggregate(segments, F.array().cast("array<string>"), apply_segment), "/"
    )
