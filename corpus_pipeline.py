"""Five-stage pipeline that turns raw documents into token IDs for a training mixture.

Each stage is materialized to shared storage and read back by the next, so losing an executor
recomputes only part of one stage. Handling of null and empty values, very long texts, duplicate
rows and empty tables is left to each stage's operator. Columns outside the ``documents`` schema
are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from loadbay.llm.jobs import MIXTURE, read_table
from loadbay.llm.line_dedup import remove_boilerplate_lines
from loadbay.llm.mixing import mix_sources
from loadbay.llm.quality_rules import apply_quality_rules
from loadbay.llm.sentence_pieces import encode_texts, load_vocabulary
from loadbay.llm.simhash import drop_near_duplicates
from loadbay.storage import materialize

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
# A document sharing more than this fraction with many sites is a mirror, not boilerplate.
MIRRORED_FRACTION = 0.8


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including null and empty documents."""
    return apply_quality_rules(docs).filter("kept").select(*DOCUMENT_COLUMNS)


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many sources and recompute ``n_chars`` for modified documents.

    Mirrored documents are left intact so that the next stage keeps one copy rather than none.
    """
    cleaned_df = remove_boilerplate_lines(docs, max_removed_share=MIRRORED_FRACTION)
    n_chars = when(col("lines_removed") > 0, length("text")).otherwise(col("n_chars"))
    return cleaned_df.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest ID in each group."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its target weight. Upsampled documents appear as duplicate rows."""
    return mix_sources(docs, MIXTURE).select(*DOCUMENT_COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its SentencePiece token IDs and flag whether they round-trip."""
    encoded_df = encode_texts(docs, load_vocabulary(spark), verify=True)
    return encoded_df.select(
        "doc_id", "lang", "source", "token_ids", "n_tokens", "round_trip"
    )


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", strip_boilerplate),
    ("simhash_near_dedup", keep_one_of_near_copies),
    ("source_mixing", mix_to_weights),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
