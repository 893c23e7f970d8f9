"""SentencePiece encoding and decoding of whole documents, without a shuffle.

Each task encodes its partition in batches of bounded size. See ``piece_lattice`` for the algorithm.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8, size
from sentencepiece import sentencepiece_model_pb2 as model_format

from loadbay.errors import ConfigError
from loadbay.functions.columns import column
from loadbay.llm.batches import split_by_byte_size
from loadbay.llm.expressions import null_to_empty
from loadbay.llm.piece_lattice import Decoder, Encoder, Vocabulary
from loadbay.llm.rows import AliasedRows
from loadbay.storage import Location

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
DEFAULT_MODEL = "piece_bpe_32k.model"
# The marker SentencePiece uses to represent a space within a piece.
SPACE_MARK = "▁"
BATCH_BYTES = 4 * 1024 * 1024
LISTS_PER_BATCH = 1000


def load_vocabulary(spark: SparkSession, path: str | None = None) -> Vocabulary:
    """Load a model's vocabulary from any Spark-accessible path, by default from ``TOKENIZER_DIR``.

    The model must be lossless: byte-pair encoding with byte fallback and no normalization.
    """
    if path is None:
        if TOKENIZER_DIR_ENV_VAR not in os.environ:
            raise ConfigError(
                f"name a SentencePiece model, or set {TOKENIZER_DIR_ENV_VAR}"
            )
        path = "file://" + os.path.abspath(
            os.path.join(os.environ[TOKENIZER_DIR_ENV_VAR], DEFAULT_MODEL)
        )
    model = model_format.ModelProto.FromString(Location(spark, path).read_bytes())
    if not _is_lossless_bpe(model):
        raise ConfigError(
            f"{path} is not a lossless byte-pair model with byte fallback"
        )
    pieces = {}
    scores = {}
    surfaces = []
    byte_ids = [0] * 256
    for piece_id, entry in enumerate(model.pieces):
        if entry.type == entry.NORMAL:
            pieces[piece_id] = entry.piece.replace(SPACE_MARK, " ")
            scores[pieces[piece_id]] = entry.score
            surfaces.append(pieces[piece_id].encode())
        elif entry.type == entry.BYTE:
            byte = int(entry.piece.strip("<>"), 16)
            byte_ids[byte] = piece_id
            surfaces.append(bytes([byte]))
        else:
            is_unknown = entry.type == entry.UNKNOWN
            surfaces.append(
                model.trainer_spec.unk_surface.encode() if is_unknown else b""
            )
    adds_space = model.normalizer_spec.add_dummy_prefix
    return Vocabulary(
        pieces, scores, surfaces, byte_ids, model.trainer_spec.unk_id, adds_space
    )


def encode_texts(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    verify: bool = False,
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each row's full text, adding ``token_ids`` and the token count ``n_tokens``.

    With ``verify``, the ids are decoded and ``round_trip`` records whether they match the text.
    The ids match SentencePiece's except for U+2581, which SentencePiece treats as a space; here it
    uses byte fallback so that it round-trips. Special tokens like ``<s>`` are encoded as plain text.

    Null and empty texts have no tokens. Invalid UTF-8 is replaced with U+FFFD. The batch size does
    not limit text length. Duplicate rows are encoded separately. Other columns are preserved unless
    a result column overwrites them. Empty input returns an empty DataFrame.
    """

    @arrow_udf("ids array<int>, round_trip boolean")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(vocabulary)
        decoder = Decoder(vocabulary)
        for batch in batches:
            for texts in split_by_byte_size(batch.cast(pa.large_binary()), BATCH_BYTES):
                ids = encoder.encode(texts)
                decoded = (
                    decoder.decode(ids) if verify else pa.nulls(len(ids), texts.type)
                )
                round_trip_ok = pc.equal(decoded, texts)
                yield pa.StructArray.from_arrays(
                    [ids, round_trip_ok], ["ids", "round_trip"]
                )
        # The Python worker is reused and would otherwise hold this memory during later stages.
        pa.default_memory_pool().release_unused()

    aliased = AliasedRows(docs)
    encoded = aliased.working(
        encoded=encode(make_valid_utf8(null_to_empty(column(text_col))))
    )
    result_cols = {
        "token_ids": col("encoded.ids"),
        "n_tokens": size("encoded.ids").cast("long"),
    }
    verification_cols = {"round_trip": col("encoded.round_trip")} if verify else {}
    return aliased.restored(encoded, result_cols | verification_cols)


def decode_ids(
    df: DataFrame,
    vocabulary: Vocabulary,
    *,
    ids_col: str = "token_ids",
    text_col: str = "text",
) -> DataFrame:
    """Decode each row's token ids into ``text_col``, overwriting any column of that name.

    A null or empty list decodes to an empty string. Control ids are skipped, null or unknown ids
    decode to the model's unknown-token string, and invalid UTF-8 is replaced with U+FFFD.
    """

    @arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = Decoder(vocabulary)
        for batch in batches:
            for start in range(0, len(batch), LISTS_PER_BATCH):
                yield decoder.decode(batch.slice(start, LISTS_PER_BATCH)).cast(
                    pa.binary()
                )

    aliased = AliasedRows(df)
    decoded = aliased.working(data=decode(column(ids_col).try_cast("array<int>")))
    return aliased.restored(
        decoded, {text_col: make_valid_utf8(col("data").cast("string"))}
    )


def _is_lossless_bpe(model: model_format.ModelProto) -> bool:
    trainer = model.trainer_spec
    normalizer = model.normalizer_spec
    return (
        trainer.model_type == trainer.BPE
        and trainer.byte_fallback
        and not trainer.treat_whitespace_as_suffix
        and not normalizer.precompiled_charsmap
        and not normalizer.remove_extra_whitespaces
        and not any(
            entry.type in (entry.USER_DEFINED, entry.UNUSED) for entry in model.pieces
        )
    )
