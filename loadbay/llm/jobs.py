"""Predefined corpus jobs that take ``(spark, data_dir)`` and read a directory of Parquet tables.

Each job applies one operator with production settings to a full table: ``documents`` (doc_id,
text, lang, source, n_chars), ``labels`` (doc_id, quality) or ``pages`` (page_id, url, html). The
three report functions at the end do the same for caller-supplied DataFrames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from loadbay.llm.chat_format import (
    DEFAULT_TEMPLATE,
    MAX_PART_BYTES,
    format_conversations,
    extract_span_texts,
)
from loadbay.llm.exact_dedup import mark_exact_duplicates
from loadbay.llm.expressions import null_to_empty
from loadbay.llm.line_dedup import remove_boilerplate_lines
from loadbay.llm.mixing import MixtureConfig, allocate_copies
from loadbay.llm.quality_classifier import score_quality, train_quality_classifier
from loadbay.llm.quality_rules import REPEATED_PASSAGES, TOO_SHORT, apply_quality_rules
from loadbay.llm.secret_scan import scan_for_secrets, train_secret_model
from loadbay.llm.sentence_pieces import encode_texts, load_vocabulary
from loadbay.llm.simhash import mark_near_duplicates
from loadbay.llm.url_filter import UrlRules, apply_url_rules
from loadbay.llm.urls import extract_alias_links

REPORTED_MEASURES = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
MIXTURE = MixtureConfig(weights=(3, 1, 2), total_share=1.5, max_repeats=2)
URL_RULES = UrlRules(
    allow=("com/", "www.example.com/en/"),
    block=("example.com/en/", "net/es/", "net/fr/"),
)
FOLDS, HELD_OUT_FOLD = 4, 2
QUALITY_THRESHOLD = 0.7


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics, whether it fails either base rule, and whether it is kept."""
    verdicts = apply_quality_rules(
        read_table(spark, data_dir, "documents"), report=REPORTED_MEASURES
    )
    base_failed = TOO_SHORT.rejects() | REPEATED_PASSAGES.rejects()
    return verdicts.select(
        "doc_id", *REPORTED_MEASURES, base_failed.alias("base_failed"), "kept"
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retained id and the size of each document's exact-duplicate group."""
    return mark_exact_duplicates(read_table(spark, data_dir, "documents"))


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode documents as SentencePiece ids and check that they decode to the original text."""
    docs = read_table(spark, data_dir, "documents")
    encoded = encode_texts(docs, load_vocabulary(spark), verify=True)
    return encoded.select("doc_id", "token_ids", "n_tokens", "round_trip")


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines shared by five or more sources from each document."""
    cleaned = remove_boilerplate_lines(read_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "text", "lines_removed")


def build_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count each document contributes to a mixture 1.5 times the corpus size."""
    allocated = allocate_copies(read_table(spark, data_dir, "documents"), MIXTURE)
    sampled_words = (col("copies") * col("size")).alias("taken")
    return allocated.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def build_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page is allowed, based on its URL and the aliases that pages declare."""
    return build_url_report(read_table(spark, data_dir, "pages"))


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its near-duplicate group."""
    marked = mark_near_duplicates(read_table(spark, data_dir, "documents"))
    return marked.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def compute_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality classifier and score documents, holding out 25% of labels for evaluation."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = crc32(col("doc_id").cast("string")) % FOLDS == HELD_OUT_FOLD
    model = train_quality_classifier(docs, labels.filter(~held_out))
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int")
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def build_url_report(pages: DataFrame, redirects: DataFrame | None = None) -> DataFrame:
    """Apply URL rules to pages using HTML alias links and optional redirects (url, target)."""
    links = extract_alias_links(pages)
    if redirects is not None:
        links = links.unionByName(redirects.select("url", "target"))
    verdicts = apply_url_rules(pages, URL_RULES, links)
    return verdicts.select(
        "page_id", "host", "path", "rule", "verdict", "blocked_alias"
    )


def build_secret_report(docs: DataFrame, labelled_findings: DataFrame) -> DataFrame:
    """Return each candidate secret's span, score and verdict, with a digest instead of its value.

    The document's source is used as its path.
    """
    findings = scan_for_secrets(
        docs, train_secret_model(labelled_findings), path_col="source"
    )
    digest = sha2("value", 256).alias("value_sha256")
    return findings.select("doc_id", "start", "end", digest, "score", "is_secret")


def build_chat_report(
    turns: DataFrame, max_part_bytes: int = MAX_PART_BYTES
) -> DataFrame:
    """Format conversations, then hash the turns and loss-span text extracted from the output.

    Parts are parsed in parallel. Their texts are reassembled only for hashing, because SHA-256
    digests cannot be merged.
    """
    formatted = col("formatted")
    newline = lit("\n")
    lines = transform(
        "turns",
        lambda turn: concat(
            null_to_empty(turn["role"]), newline, turn["text"], newline
        ),
    )
    texts = {
        "transcript": lines,
        "trained": extract_span_texts(formatted, col("loss_spans")),
    }
    parts = (
        format_conversations(turns, max_part_bytes=max_part_bytes)
        .withColumn("turns", DEFAULT_TEMPLATE.parse(formatted))
        .withColumns(
            {name: array_join(segments, "") for name, segments in texts.items()}
        )
        .withColumns({"n_turns": size("turns"), "formatted_chars": length(formatted)})
    )
    ordered_texts = {
        name: sort_array(collect_list(struct("part", name)))[name] for name in texts
    }
    reassembled = (
        parts.filter("NOT is_whole")
        .groupBy("conv_id")
        .agg(
            *(
                array_join(segments, "").alias(name)
                for name, segments in ordered_texts.items()
            ),
            *(
                F.sum(name).alias(name)
                for name in ("n_turns", "formatted_chars", "escaped_turns")
            ),
        )
    )
    return reassembled.union(
        parts.filter("is_whole").select(*reassembled.columns)
    ).select(
        "conv_id",
        "n_turns",
        sha2("transcript", 256).alias("turns_sha256"),
        length("trained").cast("long").alias("loss_chars"),
        sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
        "escaped_turns",
    )
