"""Tests for lattice encoder parity with the SentencePiece library and lossless round trips."""

import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from loadbay import ConfigError
from loadbay.llm import jobs, piece_lattice
from loadbay.llm.batches import split_by_byte_size
from loadbay.llm.piece_lattice import Decoder, Encoder, suffix_array
from loadbay.llm.sentence_pieces import decode_ids, encode_texts, load_vocabulary
from tests.comparing import to_multiset, fetch_sql_rows
from tests.llm import corpus


@pytest.fixture(scope="module")
def vocabulary(spark, model_path):
    return load_vocabulary(spark, model_path)


@pytest.fixture(scope="module")
def library(model_path):
    return SentencePieceProcessor(model_file=model_path)


@pytest.mark.parametrize("alphabet", [2, 5000])
def test_suffix_array_is_sorted_to_requested_depth(alphabet):
    text = np.tile(
        np.random.default_rng(0).integers(alphabet, size=700, dtype=np.uint32), 3
    )
    text[::97] = 0
    prefixes = [text[start : start + 40].tolist() for start in suffix_array(text, 40)]
    assert len(prefixes) == len(text) and prefixes == sorted(prefixes)


def test_edge_case_texts_match_sentencepiece_and_round_trip(
    vocabulary, library, monkeypatch
):
    monkeypatch.setattr(piece_lattice, "BYTES_OF_WORDS", 70_000)
    monkeypatch.setattr(piece_lattice, "LATTICE_CHARACTERS", 20_000)
    rng = random.Random(4)
    pieces = list(vocabulary.pieces.values())
    edge_cases = [
        " ",
        "  ",
        "\n",
        "\r",
        "\0",
        "\t",
        "😀",
        "\U0010ffff",
        "①",
        "<s>",
        "<0x41>",
        "=",
        "a",
    ]
    texts = ["".join(rng.choices(pieces, k=rng.randrange(9))) for _ in range(4000)]
    texts += [text.replace(" ", "") for text in texts]
    texts += [
        "".join(rng.choices(edge_cases, k=rng.randrange(30))) for _ in range(2000)
    ]
    texts += [
        pattern * count + "x"
        for pattern in (" ", "a", "-", "=", "ab")
        for count in range(70)
    ]
    texts += [" " * 50_001, "a" * 50_001, "".join(rng.choices("acgt", k=50_000))]
    encoded = Encoder(vocabulary).encode(pa.array(texts))
    assert encoded.to_pylist() == library.encode(texts, num_threads=1)
    assert [
        data.decode() for data in Decoder(vocabulary).decode(encoded).to_pylist()
    ] == texts


def test_document_token_ids_match_sentencepiece(spark, data_dir, library):
    rows = fetch_sql_rows(data_dir, "SELECT doc_id, coalesce(text, '') FROM documents")
    expected = [
        (doc_id, ids := library.encode(text), len(ids), True) for doc_id, text in rows
    ]
    assert to_multiset(jobs.encode_documents(spark, data_dir)) == to_multiset(expected)


def test_round_trip_handles_edge_cases_and_conflicting_columns(documents, vocabulary):
    rows = [
        *corpus.make_edge_case_documents(),
        (8, "a▁b ▁", "s"),
        (9, "acgt" * 10_000, "s"),
    ]
    encoded_df = encode_texts(
        corpus.with_conflicting_columns(documents(rows)), vocabulary
    )
    decoded_df = decode_ids(encoded_df, vocabulary)
    assert to_multiset(decoded_df.select("doc_id", "text")) == to_multiset(
        (doc_id, text or "") for doc_id, text, _ in rows
    )
    corpus.assert_extra_columns_preserved(decoded_df, "token_ids")
    assert "Exchange" not in corpus.get_physical_plan(decoded_df)


def test_handles_null_text_empty_text_and_empty_input(documents, vocabulary):
    encoded_df = encode_texts(
        documents([(1, None, "s"), (2, "", "s")]), vocabulary, verify=True
    )
    assert to_multiset(
        encoded_df.select("token_ids", "n_tokens", "round_trip")
    ) == to_multiset([([], 0, True)] * 2)
    assert (
        decode_ids(encode_texts(documents([]), vocabulary), vocabulary).collect() == []
    )


def test_invalid_utf8_and_token_ids_have_defined_fallbacks(
    spark, frame, vocabulary, library
):
    # The invalid UTF-8 byte and invalid token IDs are synthetic test data.
    invalid_df = spark.range(1).select(lit(b"a\xff").cast("string").alias("text"))
    assert encode_texts(invalid_df, vocabulary).first().token_ids == library.encode(
        "a\ufffd"
    )
    id_lists = [
        None,
        [],
        [1, *library.encode("hi"), 2],
        [vocabulary.byte_ids[0xFF]],
        [10**6],
        [None],
    ]
    decoded_df = decode_ids(
        frame([(ids,) for ids in id_lists], "token_ids array<int>"), vocabulary
    )
    assert [row.text for row in decoded_df.collect()] == [
        "",
        "",
        "hi",
        "\ufffd",
        "⁇ ",
        "⁇ ",
    ]


def test_rejects_lossy_model(spark, model_path, tmp_path):
    model = sentencepiece_model_pb2.ModelProto.FromString(Path(model_path).read_bytes())
    model.normalizer_spec.remove_extra_whitespaces = True
    (tmp_path / "lossy.model").write_bytes(model.SerializeToString())
    with pytest.raises(ConfigError, match="not a lossless"):
        load_vocabulary(spark, str(tmp_path / "lossy.model"))


def test_batches_are_size_bounded_and_preserve_all_texts():
    texts = ["", "x" * 500, "", *["abc"] * 100, "y" * 90, ""]
    batches = [batch.to_pylist() for batch in split_by_byte_size(pa.array(texts), 50)]
    assert sum(batches, []) == texts
    assert all(batch and len("".join(batch[:-1])) <= 50 for batch in batches)
