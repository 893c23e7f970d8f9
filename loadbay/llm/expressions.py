"""Text and array column expressions shared across operators."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    coalesce,
    get,
    greatest,
    length,
    lit,
    log2,
    lower,
    octet_length,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftrightunsigned,
    size,
    struct,
    transform,
    translate,
    when,
    xxhash64,
    zeroifnull,
)

WHITESPACE_CHARS = " \t\n\x0b\x0c\r"
# In Java regular expressions, \S matches any character except the six above.
WORD_PATTERN = r"\S+"


def null_to_empty(text: Column) -> Column:
    return coalesce(text.cast("string"), lit(""))


def words(text: Column) -> Column:
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def count_matches(text: Column, pattern: str) -> Column:
    return regexp_count(text, lit(pattern))


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters only, using Spark's much faster ``lower`` for pure ASCII text."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(text) == length(text), lower(text)).otherwise(translated)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it in a loop."""
    return transform(array(value), lambda x: body(x))[0]


def prefix_sums(numbers: Column) -> Column:
    """Compute an array's inclusive prefix sums in log2(n) passes, doubling the offset each time."""

    def scan_step(sums: Column, step: Column) -> Column:
        offset = call_function("shiftleft", lit(1), step)
        return transform(sums, lambda x, i: x + zeroifnull(get(sums, i - offset)))

    def scan(values: Column) -> Column:
        last_step = log2(greatest(size(values), lit(1))).cast("int")
        return aggregate(sequence(lit(0), last_step), values, scan_step)

    return let(numbers.cast("array<long>"), scan)


def uniform(*keys: Column) -> Column:
    """Hash the keys to a deterministic pseudorandom number in the open interval (0, 1)."""
    return (shiftrightunsigned(xxhash64(*keys), 12) + 0.5) / 2.0**52


def document_key(doc_id: Column, text: Column) -> Column:
    """Build a non-null key that distinguishes documents even when ids are null or duplicated."""
    return struct(doc_id.alias("id"), xxhash64(text).alias("text_hash"))
