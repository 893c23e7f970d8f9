"""URL allowlist and blocklist filtering that propagates blocks to a page's aliases.

Redirects and canonical links connect URLs into alias groups. If a rule blocks one URL in a
group, the rest are also blocked unless a rule explicitly allows them.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    concat,
    left,
    length,
    lit,
    struct,
    substr,
    substring_index,
    when,
)

from loadbay.errors import ConfigError
from loadbay.functions.columns import column
from loadbay.llm.components import connected_components
from loadbay.llm.rows import AliasedRows
from loadbay.llm.urls import address, url_host, url_path
from loadbay.storage import materialize

ALLOW = "allow"
BLOCK = "block"


@dataclass(frozen=True)
class UrlRules:
    """Allow and block rules, each a lowercase host and a path prefix, e.g. ``example.com/en/``.

    A rule matches its host and all subdomains. The longest match takes precedence, and allow
    rules win ties.
    """

    allow: Collection[str] = ()
    block: Collection[str] = ()

    def __post_init__(self) -> None:
        for rule in (*self.allow, *self.block):
            host, slash, _ = rule.partition("/")
            if not host or not slash or host != host.lower():
                raise ConfigError(
                    f"the rule {rule!r} is not a lower-case host and a path"
                )

    def best_fit(self, host: Column, path: Column) -> Column:
        """Return the best-matching ``rule`` and its ``allows`` flag, or null if none matches.

        Among rules with the same host label count and path length, at most one can match a URL.
        Each URL therefore needs one set lookup per such shape, regardless of the number of rules.
        """
        rules_by_shape = defaultdict(list)
        for allows, rules in ((True, self.allow), (False, self.block)):
            for rule in rules:
                domain = rule.partition("/")[0]
                rules_by_shape[
                    allows, domain.count(".") + 1, len(rule) - len(domain)
                ].append(rule)
        matches = [lit(None).cast("struct<length: int, allows: boolean, rule: string>")]
        for (allows, num_labels, path_length), rules in rules_by_shape.items():
            rule = concat(
                substring_index(host, ".", -num_labels), left(path, lit(path_length))
            )
            candidate = struct(
                length(rule).alias("length"),
                lit(allows).alias("allows"),
                rule.alias("rule"),
            )
            matches.append(when(rule.isin(rules), candidate))
        return array_max(array(*matches))


def apply_url_rules(
    pages: DataFrame, rules: UrlRules, links: DataFrame, *, url_col: str = "url"
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``blocked_alias`` to every row.

    ``links`` holds the ``url`` and ``target`` of redirects and canonical links, from a crawl log or
    ``extract_alias_links``. Neither endpoint has to be in ``pages``, and chains and cycles can be
    any length. A URL's own matching rule determines its verdict. If none matches, the URL is
    allowed unless an alias is blocked; ``blocked_alias`` is then the smallest such alias.

    A URL that is null or lacks ``://`` has an empty host and path and no aliases, and is allowed.
    Duplicate rows are each evaluated, and duplicate links count once. Other columns pass through
    unless an output column overwrites them. Empty input returns an empty result.
    """
    aliased = AliasedRows(pages)
    url = column(url_col).cast("string")
    annotated = (
        aliased.working(node=address(url))
        .join(_find_blocked_aliases(links, rules), "node", "left")
        .withColumn("host", url_host(aliased.column(url_col)))
        .withColumn("path", url_path(aliased.column(url_col)))
        .withColumn("fit", rules.best_fit(col("host"), col("path")))
    )
    is_allowed = coalesce("fit.allows", col("blocked_alias").isNull())
    return aliased.restored(
        annotated,
        {
            "host": col("host"),
            "path": col("path"),
            "rule": col("fit.rule"),
            "verdict": when(is_allowed, ALLOW).otherwise(BLOCK),
            "blocked_alias": when(col("fit").isNull(), col("blocked_alias")),
        },
    )


def _find_blocked_aliases(links: DataFrame, rules: UrlRules) -> DataFrame:
    """Return each ``node`` whose component has a blocked address, with the smallest such address."""
    node = col("node")
    endpoints = (
        address(col(name).cast("string")).alias(name) for name in ("url", "target")
    )
    components = connected_components(materialize(links.select(*endpoints)))
    blocked_components = (
        components.withColumns({"host": url_host(node), "path": url_path(node)})
        .filter(~rules.best_fit(col("host"), col("path"))["allows"])
        .groupBy("component")
        .agg(F.min(substr(node, lit(len("://") + 1))).alias("blocked_alias"))
    )
    return materialize(
        components.join(materialize(blocked_components), "component").drop("component")
    )
