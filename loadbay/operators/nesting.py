"""Convert between nested documents and flat relational tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, collect_list, posexplode, sort_array
from pyspark.sql.types import ArrayType, DataType, StructType

from loadbay.errors import LoadError
from loadbay.functions.columns import column, quoted, build_struct
from loadbay.operators.sequences import with_row_number

MAX_DOCUMENT_BYTES = 16 * 1024 * 1024


def build_parent_table(documents_df: DataFrame) -> DataFrame:
    """Flatten each document to one row, with struct fields as columns like ``guest_address_city``.

    Top-level arrays are excluded; use ``build_child_table`` for those.
    """
    fields = [f for f in documents_df.schema if not isinstance(f.dataType, ArrayType)]
    return documents_df.select(
        *(
            leaf
            for f in fields
            for leaf in _flatten_fields(column(f.name), f.dataType, [f.name])
        )
    )


def build_child_table(
    documents_df: DataFrame, key: Sequence[str], name: str, position_column: str
) -> DataFrame:
    """Explode an array into one flat row per element, with its parent key and 1-based position.

    Non-struct elements are returned in the ``value`` column.
    """
    key_columns = [column(key_name) for key_name in key]
    indexed_elements = posexplode(column(name)).alias("_index", "_element")
    exploded_df = documents_df.select(*key_columns, indexed_elements)
    leaf_columns = _flatten_fields(
        col("_element"), documents_df.schema[name].dataType.elementType, []
    )
    return exploded_df.select(
        *key_columns, (col("_index") + 1).alias(position_column), *leaf_columns
    )


def nest_rows(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    array_column: str,
    page_length: int | None = None,
) -> DataFrame:
    """Build one document per key, collecting the other columns into an array sorted by ``order``.

    Raises ``LoadError`` before building any array if one cannot fit in a MongoDB document. With
    ``page_length``, longer arrays are paginated across documents with increasing ``page_no``.
    """
    element_fields = [
        *order,
        *(name for name in rows.columns if name not in (*key, *order)),
    ]
    group_columns = [quoted(name) for name in key]
    if page_length:
        page_no = ceil(col("page_no") / page_length).cast("int")
        rows = with_row_number(rows, key, order, "page_no").withColumn(
            "page_no", page_no
        )
        group_columns.append("page_no")
    else:
        # Field names plus BSON overhead give a lower bound on element size, regardless of values.
        max_elements = MAX_DOCUMENT_BYTES // sum(
            len(name) + 2 for name in element_fields
        )
        group_sizes_df = rows.groupBy(*group_columns).agg(F.count("*").alias("_rows"))
        for *oversized_key, count in group_sizes_df.filter(
            col("_rows") > max_elements
        ).take(1):
            raise LoadError(
                f"the {count} rows of {oversized_key} exceed one document; ask for pages"
            )
    sorted_elements = sort_array(collect_list(build_struct(element_fields)))
    return rows.groupBy(*group_columns).agg(sorted_elements.alias(array_column))


def _flatten_fields(
    value: Column, data_type: DataType, path: list[str]
) -> list[Column]:
    if not isinstance(data_type, StructType):
        return [value.alias("_".join(path) or "value")]
    return [
        leaf
        for f in data_type
        for leaf in _flatten_fields(value[f.name], f.dataType, [*path, f.name])
    ]
