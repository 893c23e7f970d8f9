"""Test exact deduplication against pure-Python grouping, for heavy hitters and other keys."""

from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql.functions import col, when

from loadbay.llm.exact_dedup import (
    drop_exact_duplicates,
    find_heavy_hitters,
    mark_exact_duplicates,
)
from tests.comparing import to_multiset
from tests.llm import corpus

SKEWED_ROWS = [
    (n, "Hot Text" if n % 6 == 0 else "hot text" if n % 3 == 0 else f"t{n % 700}", "s")
    for n in range(10, 1500)
]


def compute_expected_dedup_rows(rows):
    ids_by_digest = defaultdict(list)
    for doc_id, text, _ in rows:
        ids_by_digest[sha256(corpus.lower_ascii(text).encode()).hexdigest()].append(
            doc_id
        )
    for digest, ids in ids_by_digest.items():
        retained_id = max(
            (doc_id for doc_id in ids if doc_id is not None), default=None
        )
        yield from (
            (doc_id, retained_id, len(ids), doc_id == retained_id, digest)
            for doc_id in ids
        )


@pytest.mark.parametrize("counters", [8, 10_000])
def test_marks_duplicates_regardless_of_detected_heavy_hitters(
    documents, as_if_large, counters
):
    rows = [
        *SKEWED_ROWS,
        *corpus.make_edge_case_documents(),
        (8, "É", "s"),
        (9, "é", "s"),
    ]
    marked_df = mark_exact_duplicates(
        corpus.with_conflicting_columns(documents(rows)), counters=counters
    )
    assert to_multiset(marked_df) == to_multiset(compute_expected_dedup_rows(rows))
    assert corpus.has_no_python_udfs(marked_df)


def test_finds_heavy_hitter_and_exact_count_with_few_counters(spark):
    digest = when(col("id") % 3 == 0, "hot").otherwise(col("id").cast("string"))
    digests_df = spark.range(30_000, numPartitions=70).withColumn("digest", digest)
    assert to_multiset(find_heavy_hitters(digests_df, counters=20)) == to_multiset(
        [("hot", 29_997, 10_000)]
    )


def test_keeps_exactly_one_full_row_per_text(documents):
    tied_rows = [
        (2000, "hot text", "b"),
        (2000, "HOT text", "a"),
        (2000, "HOT text", "a"),
    ]
    rows = [*SKEWED_ROWS, *tied_rows, *corpus.make_edge_case_documents()]
    deduped_df = drop_exact_duplicates(corpus.with_conflicting_columns(documents(rows)))
    expected = {
        (digest, retained_id)
        for _, retained_id, _, _, digest in compute_expected_dedup_rows(rows)
    }
    assert to_multiset(deduped_df.select("doc_id")) == to_multiset(
        (retained_id,) for _, retained_id in expected
    )
    assert deduped_df.filter("doc_id = 2000").first()[:3] == tied_rows[1]
    corpus.assert_extra_columns_preserved(deduped_df)


def test_handles_empty_input(documents):
    assert mark_exact_duplicates(documents([])).collect() == []
    assert drop_exact_duplicates(documents([])).collect() == []
