"""Test source targets against iterative reallocation, and sampling against a Pareto rank sort."""

import math
import random
from collections import Counter, defaultdict
from dataclasses import replace

import pytest
from pyspark.sql.functions import lit, xxhash64

from loadbay import ConfigError
from loadbay.llm import jobs, mixing
from loadbay.llm.expressions import uniform
from loadbay.llm.mixing import MixtureConfig, allocate_copies, mix_sources
from tests.comparing import to_multiset, fetch_sql_rows
from tests.llm import corpus


def make_skewed_rows(count):
    rng = random.Random(5)
    sources = ["hot"] * 4 + ["B", "a", "é", "😀", "\uffee", None]
    sizes = [int(rng.lognormvariate(3, 1) + 1) for _ in range(count)]
    return [(n, "w " * size, rng.choice(sources)) for n, size in enumerate(sizes)]


def compute_expected_targets(rows):
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(corpus.split_words(text))
    sources = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: (3, 1, 2)[index % 3] for index, name in enumerate(sources)}
    capped = {}
    while True:
        uncapped = [name for name in sources if name not in capped]
        scale = (1.5 * sizes.total() - sum(capped.values())) / sum(
            weights[name] for name in uncapped
        )
        newly_capped = {
            name: 2 * sizes[name]
            for name in uncapped
            if scale * weights[name] > 2 * sizes[name]
        }
        if not newly_capped:
            return capped | {name: scale * weights[name] for name in uncapped}
        capped |= newly_capped


def group_by_source(result_df, rows):
    source_by_id = {doc_id: source for doc_id, _, source in rows}
    groups = defaultdict(list)
    for row in result_df.collect():
        groups[source_by_id[row.doc_id]].append(row)
    return groups


def test_sampled_size_is_close_to_target_for_each_source(spark, larger_data_dir):
    rows = fetch_sql_rows(larger_data_dir, "SELECT doc_id, text, source FROM documents")
    mix_df = jobs.build_source_mix(spark, larger_data_dir)
    expected = compute_expected_targets(rows)
    assert mix_df.count() == len(rows) and corpus.has_no_python_udfs(mix_df)
    for source, docs in group_by_source(mix_df, rows).items():
        assert {doc.source_size for doc in docs} == {sum(doc.size for doc in docs)}
        assert docs[0].target == pytest.approx(expected[source])
        assert sum(doc.taken for doc in docs) == pytest.approx(
            expected[source], rel=0.04
        )
        assert all(doc.taken in (0, doc.size, 2 * doc.size) for doc in docs)


@pytest.mark.parametrize("histogram_bits", [3, 10])
def test_sample_matches_lowest_pareto_ranks_from_full_sort(
    documents, as_if_large, monkeypatch, histogram_bits
):
    monkeypatch.setattr(mixing, "BITS_PER_HISTOGRAM", histogram_bits)
    rows = make_skewed_rows(3000)
    docs_df = documents(rows)
    expected = compute_expected_targets(rows)
    draw_col = uniform(xxhash64(lit(0), "doc_id", "text"), lit(0))
    draw_by_id = dict(docs_df.select("doc_id", draw_col).collect())

    def odds(probability):
        return probability / (1 - probability)

    allocated_df = allocate_copies(docs_df, replace(jobs.MIXTURE, draws=1))
    for source, source_docs in group_by_source(allocated_df, rows).items():
        assert sum(d.size * d.expected_copies for d in source_docs) == pytest.approx(
            expected[source]
        )
        candidates = [d for d in source_docs if d.expected_copies % 1]
        candidates.sort(
            key=lambda d: odds(draw_by_id[d.doc_id]) / odds(d.expected_copies % 1)
        )
        sample = set(
            candidates[: round(sum(d.expected_copies % 1 for d in candidates))]
        )
        assert all(
            d.copies == math.floor(d.expected_copies) + (d in sample)
            for d in source_docs
        )


def test_computes_weighted_targets_for_thousands_of_sources(documents, as_if_large):
    rng = random.Random(8)
    sources = [None, "", *(f"{rng.choice('aZé😀')}{n}.example" for n in range(3000))]
    rows = [
        (n, "w " * int(rng.lognormvariate(2, 1.5)), source)
        for n, source in enumerate(sources)
    ]
    allocated_df = allocate_copies(documents(rows), replace(jobs.MIXTURE, draws=1))
    actual_targets = {sources[row.doc_id]: row.target for row in allocated_df.collect()}
    assert actual_targets == pytest.approx(compute_expected_targets(rows))


def test_samples_documents_in_proportion_to_priority(documents):
    priorities = [1.0, 2.0, 4.0, 1000.0, None]
    rows = [(n, "a b", "s", priorities[n % 5]) for n in range(10_000)]
    docs_df = documents(rows, f"{corpus.DOCUMENT_SCHEMA}, score double")
    mixed_df = mix_sources(
        docs_df, MixtureConfig({"s": 1}, total_share=0.48, priority_col="score")
    )
    sampling_rates = {
        score: count / 2000
        for score, count in mixed_df.groupBy("score").count().collect()
    }
    assert sampling_rates == pytest.approx({1: 0.2, 2: 0.4, 4: 0.8, 1000: 1}, abs=0.03)
    assert sampling_rates[1000] == 1 and mixed_df.count() == 4800


def test_mix_of_edge_case_rows_matches_allocation_after_repartition(documents):
    rows = [
        *corpus.make_edge_case_documents(),
        *make_skewed_rows(300)[10:],
        (8, None, "wordless"),
    ]
    docs_df = corpus.with_conflicting_columns(documents(rows))
    allocations = allocate_copies(docs_df, jobs.MIXTURE).collect()
    assert len(allocations) == len(rows)
    assert all(row.copies == 0 for row in allocations if row.size == 0)
    actual_targets = sorted({round(row.target, 6) for row in allocations})
    assert actual_targets == pytest.approx(
        sorted(set(compute_expected_targets(rows).values()))
    )
    mixed_df = mix_sources(docs_df.repartition(7), jobs.MIXTURE)
    expected = [(row.doc_id, n + 1) for row in allocations for n in range(row.copies)]
    assert to_multiset(mixed_df.select("doc_id", "copy_no")) == to_multiset(expected)
    corpus.assert_extra_columns_preserved(mixed_df)


def test_excludes_unweighted_sources_and_respects_max_repeats(documents):
    docs_df = documents([(1, "a b", "wanted"), (2, "c d", None), (3, "e f", "unnamed")])
    mixed_df = mix_sources(
        docs_df, MixtureConfig({"wanted": 1, None: 5}, total_share=9, max_repeats=3)
    )
    assert to_multiset(mixed_df.select("doc_id")) == to_multiset([(1,), (2,)] * 3)


def test_handles_empty_input_and_rejects_invalid_weights(documents):
    assert allocate_copies(documents([]), jobs.MIXTURE).collect() == []
    for weight in (-1, math.nan, math.inf):
        with pytest.raises(ConfigError):
            MixtureConfig([1, weight])
