"""Field discovery for schemaless JSON Lines data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_union,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    flatten,
    inline,
    lit,
    map_entries,
    map_keys,
    struct,
    transform,
    when,
    xxhash64,
)

from loadbay.frames import ObservedMetrics, with_column_computed_once, union_all
from loadbay.functions.json_text import elements, json_type, members, with_json_object
from loadbay.storage import materialize

LEVELS_PER_PASS = 4
OVERSAMPLING = 2
SAMPLE_GROWTH_FACTOR = 8


def discover_fields(lines_df: DataFrame) -> DataFrame:
    """Find every field path and JSON type, at any depth, in the lines that are JSON objects.

    Returns ``field_path`` (dot-separated keys, ``[]`` for array elements), ``json_type``,
    ``doc_count`` and ``type_conflict``, which is true for a path with multiple non-null types.

    Each document is flattened within its row, and documents with the same structure are aggregated
    before the shuffle. Only documents nested too deeply for one pass go through another.
    """
    empty_fields = array().cast("array<struct<field_path: string, json_type: string>>")
    root_node = _node(lit(None).cast("string"), col("_document"))
    pending_df = _parse_documents(lines_df).select(
        struct("file_name", "line_no").alias("line"),
        lit(1).alias("documents"),
        empty_fields.alias("fields"),
        array(root_node).alias("open"),
    )
    has_more_levels = F.size("open") > 0
    completed_dfs = []
    while True:
        for _ in range(LEVELS_PER_PASS):
            pending_df = _expand_one_level(pending_df)
        # The aggregation is sort-based, so a leading hash avoids most array comparisons.
        shape_key = [xxhash64("fields").alias("_hash"), "fields"]
        shapes_df = pending_df.groupBy(
            *shape_key, when(has_more_levels, col("line")).alias("line")
        ).agg(F.sum("documents").alias("documents"), any_value("open").alias("open"))
        metrics = ObservedMetrics()
        shapes_df = materialize(
            metrics.watch(shapes_df, deeper=count_if(has_more_levels))
        )
        completed_dfs.append(shapes_df.filter(~has_more_levels))
        if not metrics["deeper"]:
            break
        pending_df = shapes_df.filter(has_more_levels)

    non_null_type_count = count_if(col("json_type") != "null").over(
        Window.partitionBy("field_path")
    )
    return (
        union_all(completed_dfs)
        .select(inline("fields"), "documents")
        .groupBy("field_path", "json_type")
        .agg(F.sum("documents").alias("doc_count"))
        .withColumn("type_conflict", non_null_type_count > 1)
    )


def sample_documents(lines_df: DataFrame, size: int, seed: int = 0) -> DataFrame:
    """Uniformly sample ``size`` lines that are JSON objects, or return all if there are fewer.

    Each line gets a deterministic hash score, and the lowest scores are selected. Only lines
    within a score threshold are parsed; the threshold is raised if too few of them are objects.
    """
    score = xxhash64("file_name", "line_no", lit(seed)) / 2.0**64 + 0.5
    threshold = size * OVERSAMPLING / max(lines_df.count(), 1)
    while True:
        candidates_df = _parse_documents(lines_df.filter(score <= threshold)).drop(
            "_document"
        )
        metrics = ObservedMetrics()
        sample_df = materialize(
            metrics.watch(candidates_df.orderBy(score).limit(size), drawn=count("*"))
        )
        if metrics["drawn"] == size or threshold >= 1:
            return sample_df
        threshold *= SAMPLE_GROWTH_FACTOR


def profile_top_level_fields(lines_df: DataFrame) -> DataFrame:
    """Return each top-level key with the ``share`` of all ``documents`` (JSON objects) having it."""
    documents_df = _parse_documents(lines_df)
    document_count = documents_df.agg(count("*")).scalar()
    return (
        documents_df.select(
            explode(map_keys(members(col("_document")))).alias("field_name")
        )
        .groupBy("field_name")
        .count()
        .select(
            "field_name",
            document_count.alias("documents"),
            (col("count") / document_count).alias("share"),
        )
    )


def _parse_documents(lines_df: DataFrame) -> DataFrame:
    parsed_df = with_json_object(lines_df, "_document", col("raw_line"))
    return parsed_df.filter(col("_document").isNotNull())


def _node(path: Column, value: Column) -> Column:
    return struct(path.alias("path"), value.alias("value"))


def _children(node: Column) -> Column:
    def build_member_node(entry: Column) -> Column:
        return _node(concat_ws(".", node.path, entry.key), entry.value)

    def build_element_node(value: Column) -> Column:
        return _node(concat(node.path, lit("[]")), value)

    return coalesce(
        transform(map_entries(members(node.value)), build_member_node),
        transform(elements(node.value), build_element_node),
    )


def _expand_one_level(documents_df: DataFrame) -> DataFrame:
    """Add the children of ``open`` nodes to ``fields``, and queue nested objects and arrays."""
    children = flatten(transform("open", _children))
    typed_children = transform(
        children, lambda node: node.withField("kind", json_type(node.value))
    )
    child_fields = transform(
        "_level",
        lambda node: struct(
            node.path.alias("field_path"), node.kind.alias("json_type")
        ),
    )
    return with_column_computed_once(documents_df, "_level", typed_children).select(
        "line",
        "documents",
        array_union("fields", child_fields).alias("fields"),
        F.filter("_level", lambda node: node.kind.isin("object", "array")).alias(
            "open"
        ),
    )
