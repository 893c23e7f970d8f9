"""URL parsing and extraction of canonical links and redirects."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    col,
    concat,
    explode,
    greatest,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    substr,
    substring_index,
    trim,
    when,
)

from loadbay.functions.columns import column
from loadbay.llm.expressions import lower_ascii, null_to_empty

# Also match comments and scripts so that any tags inside them are skipped.
LINK_OR_META_TAG = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*+)>)"
)
REFRESH_TARGET = r"""(?is)^\s*[\d.]*\s*[;,]\s*(?:url\s*=\s*)?["']?([^"']*)"""


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``."""
    return lower_ascii(regexp_extract(null_to_empty(url), "://([^/?#]*)", 1))


def url_path(url: Column) -> Column:
    return regexp_extract(null_to_empty(url), "://[^/?#]*([^?#]*)", 1)


def address(url: Column) -> Column:
    """Strip the scheme and fragment, which do not identify the page; null if there is no host."""
    path_and_query = regexp_extract(url, "://[^/?#]*/?([^#]*)", 1)
    return concat(lit("://"), nullif(url_host(url), lit("")), lit("/"), path_and_query)


def resolve_url(base_url: Column, href: Column) -> Column:
    """Resolve ``href`` against ``base_url``, returning null if it does not refer to a page."""
    origin = regexp_extract(base_url, "(?s)^.*?://[^/?#]*", 0)
    href_path = regexp_extract(href, "^[^?#]*", 0)
    base_dir = regexp_extract(url_path(base_url), "(?s)^(.*)/", 1)
    path = (
        when(href_path == "", url_path(base_url))
        .when(href_path.startswith("/"), href_path)
        .otherwise(concat(base_dir, lit("/"), href_path))
    )
    query_and_fragment = substr(href, length(href_path) + 1)
    has_scheme = href.rlike(r"^[A-Za-z][\w+.-]*:")
    return (
        when(has_scheme, when(href.rlike("^[^:]*://"), href))
        .when(href.startswith("#"), concat(substring_index(base_url, "#", 1), href))
        .when(href.startswith("//"), concat(substring_index(base_url, "//", 1), href))
        .otherwise(concat(origin, _remove_dot_segments(path), query_and_fragment))
    )


def extract_alias_links(
    pages: DataFrame, *, url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """Return ``url`` and ``target`` for each canonical link and meta refresh in the pages' HTML.

    Relative targets are resolved. A page with a null URL or HTML has no links.
    """
    tag = col("tag")
    is_canonical = tag.ilike("link%") & _extract_attribute(tag, "rel").rlike(
        r"(?i)(^|\s)canonical(\s|$)"
    )
    is_refresh = tag.ilike("meta%") & _extract_attribute(tag, "http-equiv").ilike(
        "refresh"
    )
    raw_href = when(is_canonical, _extract_attribute(tag, "href")).when(
        is_refresh,
        regexp_extract(_extract_attribute(tag, "content"), REFRESH_TARGET, 1),
    )
    tags = regexp_extract_all(null_to_empty(column(html_col)), lit(LINK_OR_META_TAG), 1)
    return (
        pages.select(
            column(url_col).cast("string").alias("url"), explode(tags).alias("tag")
        )
        .select("url", trim(replace(raw_href, lit("&amp;"), lit("&"))).alias("href"))
        .filter(col("url").isNotNull() & (col("href") != ""))
        .select("url", resolve_url(col("url"), col("href")).alias("target"))
    )


def _extract_attribute(tag: Column, name: str) -> Column:
    value = regexp_extract(tag, rf"""(?i)\s{name}\s*=\s*("[^"]*"|'[^']*'|\S*)""", 1)
    return regexp_replace(value, r"""(?s)^(["'])(.*)\1\z""", "$2")


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        return (
            when(segment == ".", acc)
            .when(segment == "..", F.slice(acc, 1, greatest(size(acc) - 1, lit(1))))
            .otherwise(concat(acc, array(segment)))
        )

    segments = split(regexp_replace(path, r"/\.\.?\z", "$0/"), "/")
    return array_join(
        aggregate(segments, array().cast("array<string>"), apply_segment), "/"
    )
