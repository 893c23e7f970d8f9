"""Parse CSV lines whose field count is not known in advance."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    get,
    length,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    replace,
    split,
    transform,
    trim,
    when,
)

# Matches a quoted field (inner quotes doubled) or an unquoted field, plus its trailing comma.
# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD_PATTERN = '("(?:[^"]++|"")*+"|[^,]*+),'


def csv_fields(line: Column) -> Column:
    """Split a line into unquoted, untrimmed fields. Empty fields become empty strings."""
    raw_fields = regexp_extract_all(concat(line, lit(",")), lit(_FIELD_PATTERN))
    return when(line.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(line, ",")
    )


def csv_values(record: Column) -> Column:
    """Split a record into values using the export convention: unquoted empty fields are null."""
    raw_fields = regexp_extract_all(concat(record, lit(",")), lit(_FIELD_PATTERN))
    return transform(raw_fields, lambda field: when(field != "", _unquote(field)))


def ends_inside_quoted_field(line: Column, separator: str = ",") -> Column:
    """Return whether the first line of a record ends inside a quoted field."""
    escaped_sep = re.escape(separator)
    content_pattern = '(?:[^"]++|"")*+'
    complete_field = f'(?:"{content_pattern}"|(?!"))[^{escaped_sep}]*+{escaped_sep}'
    return line.contains('"') & line.rlike(
        rf'\A(?:{complete_field})*+"{content_pattern}\z'
    )


def get_field_at(fields: Column, position: Column | int) -> Column:
    """Return the field at a 1-based position, or null if it is empty or out of range."""
    return nullif(get(fields, position - 1), lit(""))


def header_name(field: Column) -> Column:
    """Normalize a header field for comparison by trimming and lowercasing it."""
    return lower(trim(field))


def _unquote(field: Column) -> Column:
    is_quoted = field.startswith('"') & field.endswith('"') & (field != '"')
    content = field.substr(lit(2), length(field) - 2)
    return when(is_quoted, replace(content, lit('""'), lit('"'))).otherwise(field)
