"""Test each stage of the corpus pipeline on synthetic documents."""

import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from corpus_pipeline import DOCUMENT_COLUMNS, STAGES
from loadbay.llm.sentence_pieces import decode_ids, load_vocabulary
from loadbay.storage import materialize
from tests.comparing import to_multiset
from tests.llm import corpus
from tests.llm.corpus import prose

FOOTER = "\nAll rights reserved."


@pytest.fixture
def table(documents, model_path):
    extra_cols = {
        "lang": lit(None).cast("string"),
        "n_chars": length("text").cast("long"),
    }
    return (
        lambda rows: documents(rows).withColumns(extra_cols).select(*DOCUMENT_COLUMNS)
    )


def test_each_stage_processes_previous_stage_output(spark, table, tmp_path):
    clean = [(n, prose(n, 100) + FOOTER * (n % 2), f"site{n % 7}") for n in range(210)]
    low_quality = [(300, "too short", "site0"), (301, prose(301, 50).upper(), "site1")]
    mirrored = [(400 + n, prose(400, 100), f"site{n}") for n in range(6)]
    near_duplicates = [
        (500 + n, f"{prose(500, 1500)} edit{n}", "site2") for n in range(3)
    ]
    docs_df = input_df = table([*clean, *low_quality, *mirrored, *near_duplicates])
    outputs = []
    for _, stage in STAGES:
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)))
        outputs.append(docs_df)
    filtered_df, stripped_df, deduped_df, mixed_df, encoded_df = outputs

    assert all(output_df.dtypes == input_df.dtypes for output_df in outputs[:-1])
    assert to_multiset(filtered_df.select("doc_id", "text", "source")) == to_multiset(
        [*clean, *mirrored, *near_duplicates]
    )
    texts = {
        n: text.removesuffix(FOOTER)
        for n, text, _ in [*clean, *mirrored, *near_duplicates]
    }
    expected = [(n, text, len(text)) for n, text in texts.items()]
    assert to_multiset(stripped_df.select("doc_id", "text", "n_chars")) == to_multiset(
        expected
    )
    assert to_multiset(deduped_df.select("doc_id")) == to_multiset(
        (n,) for n in [*range(210), 400, 500]
    )
    assert set(to_multiset(mixed_df)) <= set(to_multiset(deduped_df)) and set(
        to_multiset(mixed_df).values()
    ) == {1, 2}
    word_counts = [
        sum(len(row.text.split()) for row in df.collect())
        for df in (deduped_df, mixed_df)
    ]
    assert word_counts[1] == pytest.approx(1.5 * word_counts[0], rel=0.02)
    decoded_df = decode_ids(encoded_df, load_vocabulary(spark))
    assert to_multiset(decoded_df.select("doc_id", "text")) == to_multiset(
        mixed_df.select("doc_id", "text")
    )

    input_df.write.parquet(f"{tmp_path}/documents.parquet")
    assert to_multiset(corpus_pipeline.run(spark, str(tmp_path))) == to_multiset(
        encoded_df
    )


EDGE_CASE_IDS = [doc_id for doc_id, *_ in corpus.make_edge_case_documents()]
EXPECTED_RETAINED_IDS = {
    "quality_rules": [None, None, 4, 5, 5, 5, 6],
    "line_dedup": EDGE_CASE_IDS,
    "simhash_near_dedup": [None, None, 1, 4, 5, 5, 7],
    "source_mixing": [None, None, None, 4, *[5, 5, 5, 6, 7] * 2],
    "sentencepiece": EDGE_CASE_IDS,
}


@pytest.mark.parametrize(("name", "stage"), STAGES)
def test_stage_handles_edge_cases_conflicting_columns_and_empty_input(
    spark, table, name, stage
):
    result_df = stage(
        spark,
        corpus.with_conflicting_columns(table(corpus.make_edge_case_documents())),
        "",
    )
    actual_ids = to_multiset(result_df.select("doc_id"))
    required_ids = to_multiset((n,) for n in EXPECTED_RETAINED_IDS[name])
    # Source mixing samples one extra copy from the source with the very long text.
    assert required_ids <= actual_ids and (actual_ids - required_ids).total() == (
        name == "source_mixing"
    )
    assert name == "sentencepiece" or tuple(result_df.columns) == DOCUMENT_COLUMNS
    assert stage(spark, table([]), "").collect() == []
