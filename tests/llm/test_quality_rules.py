"""Tests for text metrics against a Python reference, rule ordering and short-circuiting."""

import random
from collections import Counter

from pyspark.sql.functions import length, raise_error, when

from loadbay.llm.jobs import REPORTED_MEASURES
from loadbay.llm.quality_rules import (
    DEFAULT_RULES,
    TOO_SHORT,
    RuleProfile,
    Rule,
    apply_quality_rules,
    profile_rules,
    run_cascade,
)
from loadbay.llm.text_measures import MEASURES, Measure
from tests.comparing import to_multiset
from tests.llm import corpus
from tests.llm.corpus import prose

RULES = {rule.name: rule for rule in DEFAULT_RULES}

# Synthetic low-quality texts, each keyed by the only rule it violates.
LOW_QUALITY_TEXTS = {
    "too_short": prose(1, 19),
    "repeated_passages": f"{prose(2, 16)} {prose(3, 68)} {prose(2, 16)}",
    "repeated_lines": prose(4, 90) + "\nmenu" * 5,
    "stuttering": " ".join(f"{word} {word}" for word in prose(5, 30).split()),
    "many_symbols": prose(6, 40).replace(" ", "# "),
    "mostly_capitals": prose(7, 40).upper(),
    "mostly_digits": " ".join(map(str, range(1000, 1040))),
    "tiny_words": " ".join("abcdefghijklmnopqrstuvwxyz"),
    "huge_words": " ".join(prose(n, 9).replace(" ", "") for n in range(25)),
}


def measures(text):
    words = corpus.split_words(text)
    lines = [line for line in (text or "").split("\n") if corpus.split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    covered = {
        start + n
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for n in range(8)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(covered),
    )


def test_measures_match_python_reference(documents):
    rng = random.Random(1)
    fragments = ["a ", "a ", "a ", "b ", "a\n", "\n", "\r\n", "é# ", "\t", "ab ", "😀"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(70))) for _ in range(300)]
    texts += ["a " * 8, "a " * 9, "a b " * 30_000]
    rows = [
        *corpus.make_edge_case_documents(),
        *((n, text, "s") for n, text in enumerate(texts)),
    ]
    result_df = apply_quality_rules(documents(rows), report=REPORTED_MEASURES)
    expected = [(doc_id, *measures(text)) for doc_id, text, _ in rows]
    assert to_multiset(result_df.select("doc_id", *REPORTED_MEASURES)) == to_multiset(
        expected
    )


def test_rules_reject_violations_in_any_order_and_thresholds_are_inclusive(documents):
    boundary_texts = [prose(1, 20), f"{prose(2, 15)} {prose(3, 70)} {prose(2, 15)}"]
    rows = [(0, text, name) for name, text in LOW_QUALITY_TEXTS.items()]
    rows += [(0, text, None) for text in boundary_texts]
    for rules in (DEFAULT_RULES, DEFAULT_RULES[::-1]):
        result_df = run_cascade(documents(rows), rules).select(
            "source", "rejected_by", "kept"
        )
        assert to_multiset(result_df) == to_multiset(
            (name, name, name is None) for _, _, name in rows
        )


def test_cascade_short_circuits_after_rejection(documents, monkeypatch):
    def fail_on_short_text(text):
        return when(length(text) < 10, raise_error("measured after all")).otherwise(0)

    monkeypatch.setitem(MEASURES, "trap", Measure(("text",), fail_on_short_text))
    rules = [TOO_SHORT, Rule("trapped", ("trap",), lambda value: value > 0)]
    result_df = run_cascade(
        documents([(1, "short", "s"), (2, prose(1, 30), "s")]), rules
    )
    assert to_multiset(result_df.filter("kept").select("doc_id")) == to_multiset([(2,)])


def test_rules_are_ordered_by_marginal_rejections_per_marginal_cost():
    names = ["too_short", "repeated_passages", "many_symbols", "stuttering"]
    costs = {
        "words": 50,
        "n_words": 1,
        "n_repeat_words": 400,
        "n_symbols": 10,
        "n_stutters": 20,
    }
    outcomes = {
        frozenset(["repeated_passages"]): 40,
        frozenset(["many_symbols", "stuttering"]): 30,
        frozenset(["too_short"]): 1,
    }

    def get_rule_order(*precomputed):
        ordered = RuleProfile(costs, outcomes).best_order(
            [RULES[name] for name in names], precomputed
        )
        return [rule.name for rule in ordered]

    assert get_rule_order() == [
        "many_symbols",
        "too_short",
        "repeated_passages",
        "stuttering",
    ]
    assert get_rule_order("n_repeat_words")[0] == "repeated_passages"


def test_profile_estimates_costs_and_rejections_from_sample(documents):
    rows = [(n, prose(n, 300 if n % 4 else 5), "s") for n in range(800)]
    profile = profile_rules(documents(rows), DEFAULT_RULES, sample_size=200)
    sample_count = sum(profile.outcomes.values())
    assert 140 < sample_count < 260
    assert 0.15 < profile.outcomes[frozenset(["too_short"])] / sample_count < 0.35
    assert set(profile.costs) == set(MEASURES) and min(profile.costs.values()) > 0


def test_handles_edge_cases_and_conflicting_columns_without_udfs_or_shuffle(documents):
    result_df = apply_quality_rules(
        corpus.with_conflicting_columns(documents(corpus.make_edge_case_documents()))
    )
    assert to_multiset(result_df.filter("NOT kept").select("doc_id")) == to_multiset(
        [(1,), (2,), (3,), (None,), (7,)]
    )
    corpus.assert_extra_columns_preserved(result_df, "kept", "rejected_by")
    assert corpus.has_no_python_udfs(
        result_df
    ) and "Exchange" not in corpus.get_physical_plan(result_df)


def test_handles_empty_input_and_empty_rule_list(documents):
    assert apply_quality_rules(documents([])).collect() == []
    assert apply_quality_rules(documents([(1, None, "s")]), rules=[]).first().kept
