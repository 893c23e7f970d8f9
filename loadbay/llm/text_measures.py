"""Text metrics used by quality rules, implemented as row-level SQL expressions."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    col,
    concat,
    get,
    least,
    length,
    lit,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from loadbay.llm.expressions import WORD_PATTERN, count_matches, let, words

SYMBOL = "[#*$%&|<>]"
# N-grams are built by repeatedly doubling the window, from 1 word to 2, 4 and 8.
WINDOW_HALVES = (1, 2, 4)
WINDOW_WORDS = 8


@dataclass(frozen=True)
class Measure:
    """A value computed from ``text`` or from other measures."""

    inputs: tuple[str, ...]
    compute: Callable[..., Column]
    data_type: str = "long"

    def column(self) -> Column:
        return self.compute(*map(col, self.inputs)).cast(self.data_type)


def _lines_with_words(text: Column) -> Column:
    return F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))


def _count_duplicates(values: Column) -> Column:
    return size(values) - size(array_distinct(values))


def _count_consecutive_duplicates(tokens: Column) -> Column:
    return size(F.filter(tokens, lambda word, index: word == get(tokens, index - 1)))


def _windows(tokens: Column, combine: Callable[[Column, Column], Column]) -> Column:
    def double_window(half_size: int, parts: Column) -> Column:
        return zip_with(parts, F.slice(parts, half_size + 1, size(parts)), combine)

    ngrams = tokens
    for half_size in WINDOW_HALVES:
        ngrams = let(ngrams, partial(double_window, half_size))
    return F.slice(ngrams, 1, size(tokens) - (WINDOW_WORDS - 1))


def _repeated_window_starts(ngrams: Column) -> Column:
    def with_start_index(ngram: Column, start: Column) -> Column:
        return struct(ngram.alias("words"), start.alias("start"))

    def find_adjacent_duplicates(sorted_ngrams: Column) -> Column:
        return F.filter(
            sorted_ngrams,
            lambda ngram, index: (
                ngram["words"] == get(sorted_ngrams, index - 1)["words"]
            )
            | (ngram["words"] == get(sorted_ngrams, index + 1)["words"]),
        )

    duplicates = let(
        sort_array(transform(ngrams, with_start_index)), find_adjacent_duplicates
    )
    return sort_array(duplicates["start"])


def _count_covered_words(starts: Column) -> Column:
    new_word_counts = transform(
        starts,
        lambda start, index: least(start - get(starts, index - 1), lit(WINDOW_WORDS)),
    )
    return aggregate(new_word_counts, lit(0), lambda total, count: total + count)


def _count_repeated_window_words(tokens: Column) -> Column:
    """Count words in duplicate n-grams. A hash precheck skips string comparison for most texts."""
    ngram_hashes = _windows(tokens, lambda left, right: xxhash64(left, right))
    ngrams = _windows(tokens, lambda left, right: concat(left, lit(" "), right))
    return (
        when(size(tokens) <= WINDOW_WORDS, 0)
        .when(let(ngram_hashes, _count_duplicates) == 0, 0)
        .otherwise(let(_repeated_window_starts(ngrams), _count_covered_words))
    )


MEASURES = {
    "words": Measure(("text",), words, "array<string>"),
    "lines": Measure(("text",), _lines_with_words, "array<string>"),
    "n_words": Measure(("words",), size),
    "n_lines": Measure(("lines",), size),
    "word_chars": Measure(("words",), lambda tokens: length(array_join(tokens, ""))),
    "n_symbols": Measure(("text",), lambda text: count_matches(text, SYMBOL)),
    "n_capitals": Measure(("text",), lambda text: count_matches(text, r"\p{Lu}")),
    "n_digits": Measure(("text",), lambda text: count_matches(text, "[0-9]")),
    "n_dup_lines": Measure(("lines",), _count_duplicates),
    "n_stutters": Measure(("words",), _count_consecutive_duplicates),
    "n_repeat_words": Measure(("words",), _count_repeated_window_words),
}


def resolve_dependencies(names: Iterable[str]) -> list[str]:
    """Return the named measures and their transitive dependencies in topological order."""
    required = (
        measure
        for name in names
        if name != "text"
        for measure in (*resolve_dependencies(MEASURES[name].inputs), name)
    )
    return list(dict.fromkeys(required))
