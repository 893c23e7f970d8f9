"""Small synthetic corpora and pure-Python reference implementations of shared steps."""

from __future__ import annotations

import random
import re
from collections.abc import Hashable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import create_map, lit

DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"
SYLLABLES = "ba ce di fo gu ha je ki lo mu na pé ri so tü".split()

# Intermediate and output column names used by operators, including mixed-case and dotted names.
CONFLICTING_COLUMN_NAMES = (
    "id key words lines digest size Score KEPT rank draw level node host fingerprint component"
    " places value matches encoded token_ids rejected_by lines_removed copies turns _caller_0 a.b"
).split()


def prose(seed: int, count: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def make_edge_case_documents() -> list[tuple]:
    """Cover nulls in every column, empty and very long texts, and duplicate IDs, texts and rows."""
    return [
        (1, None, "a"),
        (2, "", "a"),
        (3, " \t\r\n\x0b\x0c", None),
        (None, prose(1, 40), "b"),
        (None, prose(2, 30), None),
        (None, None, None),
        (4, prose(3, 60_000), "b"),
        (5, prose(4, 50), "c"),
        (5, prose(4, 50), "c"),
        (5, prose(5, 25), "c"),
        (6, prose(4, 50), "a"),
        (7, "ÄÖ\xa0\u2003 \x00 😀\x85 İ\x1c x", "é"),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_cols = (lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    return df.select("*", *extra_cols, create_map(lit(1), lit(2)).alias("notes"))


def assert_extra_columns_preserved(result_df: DataFrame, *replaced_cols: str) -> None:
    """Assert that column names are unique and conflicting columns are unchanged unless replaced."""
    assert len({name.lower() for name in result_df.columns}) == len(result_df.columns)
    preserved_cols = [
        f"`{name}`"
        for name in CONFLICTING_COLUMN_NAMES
        if name.lower() not in replaced_cols
    ]
    assert {
        value for row in result_df.select(*preserved_cols).collect() for value in row
    } == {"extra"}


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def has_no_python_udfs(df: DataFrame) -> bool:
    return not re.search("EvalPython|InPandas|InArrow", get_physical_plan(df))


def find_connected_components(
    edges: Iterable[tuple[Hashable, Hashable]],
) -> set[frozenset]:
    """Return the set of nodes in each connected component."""
    component_by_node: dict[Hashable, set] = {}
    for edge in edges:
        smaller, larger = sorted(
            (component_by_node.setdefault(node, {node}) for node in edge), key=len
        )
        if smaller is not larger:
            larger |= smaller
            component_by_node.update(dict.fromkeys(smaller, larger))
    return {
        frozenset(members)
        for members in {id(c): c for c in component_by_node.values()}.values()
    }
