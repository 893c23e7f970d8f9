"""Test boilerplate removal against exact counts of distinct sites per line."""

import random
from collections import defaultdict

from pyspark.sql.functions import (
    col,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    sequence,
    xxhash64,
)

from loadbay.llm.expressions import WHITESPACE_CHARS
from loadbay.llm.line_dedup import remove_boilerplate_lines, find_boilerplate_lines
from tests.comparing import to_multiset
from tests.llm import corpus
from tests.llm.corpus import prose


def cleaned(rows, min_sites):
    sites_by_line = defaultdict(set)
    for _, text, site in rows:
        for line in (text or "").split("\n"):
            sites_by_line[line.strip(WHITESPACE_CHARS)].add(site)
    sites_by_line[""] = set()
    for doc_id, text, site in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if len(sites_by_line[line.strip(WHITESPACE_CHARS)]) < min_sites
        ]
        yield doc_id, text and "\n".join(retained_lines), site, len(lines) - len(
            retained_lines
        )


def test_removal_matches_exact_count_reference(documents, as_if_large):
    rng = random.Random(2)
    lines = [
        "",
        " ",
        *["on every page"] * 40,
        " on every page\r",
        *map(str, range(300)),
    ]
    sites = [None, *["hot"] * 5, *"abcdefgh"]
    rows = [
        (
            rng.choice([None, n, n // 2]),
            "\n".join(rng.choices(lines, k=6)),
            rng.choice(sites),
        )
        for n in range(400)
    ]
    rows += [
        *rows[:20],
        *corpus.make_edge_case_documents(),
        (9, "on every page\nown\n" * 30_000, "a"),
    ]
    result_df = remove_boilerplate_lines(
        corpus.with_conflicting_columns(documents(rows))
    )
    assert to_multiset(
        result_df.select("doc_id", "text", "source", "lines_removed")
    ) == to_multiset(cleaned(rows, 5))
    corpus.assert_extra_columns_preserved(result_df, "lines_removed")


def test_threshold_counts_distinct_sites_not_occurrences(documents):
    rows = [(n, "local footer\nshared", "a") for n in range(50)] + [
        (50, "shared\nown", None)
    ]
    result_df = remove_boilerplate_lines(documents(rows), min_sites=2)
    assert to_multiset(result_df.select("text")) == to_multiset(
        [("local footer",)] * 50 + [("own",)]
    )


def test_exact_counts_correct_hll_error_near_threshold(spark):
    site_index = explode(sequence(lit(1), "id")).alias("n")
    exploded_df = spark.range(1, 900, 3).select(
        col("id").alias("line_hash"), site_index
    )
    occurrences_df = exploded_df.withColumn("site", xxhash64("line_hash", "n"))
    estimate = hll_sketch_estimate(hll_sketch_agg("site", 6)).alias("sites")
    estimates_df = occurrences_df.groupBy("line_hash").agg(estimate)
    assert not estimates_df.filter("(sites >= 301) != (line_hash >= 301)").isEmpty()
    boilerplate_df = find_boilerplate_lines(
        occurrences_df, min_sites=301, sketch_bits=6
    )
    assert to_multiset(boilerplate_df) == to_multiset((n,) for n in range(301, 900, 3))


def test_max_removed_share_preserves_mirrored_documents(documents):
    mirrored_rows = [(n, f"{prose(0, 80)}\nmenu", f"site{n}") for n in range(5)]
    docs_df = documents([*mirrored_rows, (5, f"menu\n{prose(1, 80)}", "other")])
    unique_texts = [(prose(1, 80),)]
    assert to_multiset(remove_boilerplate_lines(docs_df).select("text")) == to_multiset(
        [("",)] * 5 + unique_texts
    )
    result_df = remove_boilerplate_lines(docs_df, max_removed_share=0.8)
    assert to_multiset(result_df.select("text")) == to_multiset(
        [(mirrored_rows[0][1],)] * 5 + unique_texts
    )


def test_mirrored_original_stays_intact_when_edited_copies_exist(documents):
    first_line = prose(0, 40)
    second_line = prose(1, 40)
    mirrored_rows = [(n, f"{first_line}\n{second_line}", f"site{n}") for n in range(5)]
    edited_rows = [
        (10 + n, f"{first_line}\n{prose(10 + n, 40)}", f"site{n}") for n in range(5)
    ]
    result_df = remove_boilerplate_lines(
        documents(mirrored_rows + edited_rows), max_removed_share=0.8
    )
    assert to_multiset(result_df.filter("doc_id < 10")) == to_multiset(
        (*row, 0) for row in mirrored_rows
    )


def test_handles_empty_input(documents):
    assert remove_boilerplate_lines(documents([])).collect() == []
