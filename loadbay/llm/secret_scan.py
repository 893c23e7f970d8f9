"""Secret detection using regex candidate extraction and a random forest classifier.

The patterns favour recall, so they also match hashes, identifiers, placeholders and long words. A
random forest trained on labelled findings filters out these false positives. It is compiled to
SQL, so a scan is a single pass over the texts with no shuffle and no Python UDFs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    desc,
    explode,
    get,
    inline,
    left,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    right,
    size,
    split,
    struct,
    substr,
    transform,
)

from loadbay.frames import with_column_computed_once
from loadbay.functions.columns import column
from loadbay.llm.expressions import null_to_empty, prefix_sums
from loadbay.llm.forest import Forest, fit_forest
from loadbay.llm.rows import bounded_sample
from loadbay.llm.secret_features import CREDENTIAL_WORDS, secret_features
from loadbay.storage import materialize

CONTEXT_CHARS = 48
FINDING_COLUMNS = ("value", "before", "after", "path")

# Both password patterns anchor on a colon or equals sign, since those are rare, then look behind.
ASSIGNMENT_PREFIX = r"""[:=][ \t]*+["']?"""
ASSIGNED_VALUE = rf"""[:=](?<=(?i:{CREDENTIAL_WORDS})["']?[ \t]{{0,3}}.)[ \t]*+["']?[^\s"',;]{{6,}}+"""
URL_PASSWORD = r":(?<=://[^\s:/@]{1,64}:)[^\s/@]{4,}+(?=@)"
PRIVATE_KEY = r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[^-]*+-----END [A-Z ]{0,20}PRIVATE KEY-----"
JSON_WEB_TOKEN = r"eyJ[\w-]{8,}+\.[\w-]++\.[\w-]++"
# An equals sign followed by a value is an assignment, not Base64 padding.
LONG_TOKEN = r"""(?<![\w+/-])[\w+/-]{16,}+(?:={1,2}+(?!["']?[\w+/-]))?"""
CANDIDATE = "|".join(
    (ASSIGNED_VALUE, URL_PASSWORD, PRIVATE_KEY, JSON_WEB_TOKEN, LONG_TOKEN)
)


@dataclass(frozen=True)
class SecretModel:
    """A trained random forest and the dictionary used to compute its features."""

    forest: Forest
    dictionary: tuple[str, ...]


def find_candidates(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    path_col: str | None = None,
) -> DataFrame:
    """Extract candidate secrets: id, ``start``, ``value``, ``before``, ``after`` and ``path``.

    ``start`` is a zero-based code point offset. Add a boolean ``is_secret`` to label the findings.
    """
    matches = col("matches")
    gaps = col("gaps")
    match = col("match")

    def attach_context(end: Column, index: Column) -> Column:
        before = concat_ws("", get(matches, index - 1), gaps[index])
        return struct(
            end.alias("end"),
            matches[index].alias("match"),
            right(before, lit(CONTEXT_CHARS)).alias("before"),
            left(gaps[index + 1], lit(CONTEXT_CHARS)).alias("after"),
        )

    span_lengths = transform(
        matches, lambda item, index: length(gaps[index]) + length(item)
    )
    df = docs.select(
        column(id_col).alias("id"),
        null_to_empty(column(text_col)).alias("text"),
        (null_to_empty(column(path_col)) if path_col else lit("")).alias("path"),
    )
    return (
        with_column_computed_once(
            df, "matches", regexp_extract_all("text", lit(CANDIDATE), 0)
        )
        .filter(size(matches) > 0)
        .select("id", "path", matches, split("text", CANDIDATE).alias("gaps"))
        .select(
            "id", "path", inline(transform(prefix_sums(span_lengths), attach_context))
        )
        .withColumn("lead", regexp_extract(match, f"^{ASSIGNMENT_PREFIX}", 0))
        .withColumn("value", substr(match, length("lead") + 1))
        .select(
            col("id").alias(id_col),
            (col("end") - length("value")).alias("start"),
            "value",
            concat("before", "lead").alias("before"),
            "after",
            "path",
        )
    )


def train_secret_model(
    findings: DataFrame,
    *,
    max_examples: int = 20_000,
    dictionary_size: int = 1000,
    num_trees: int = 24,
    max_depth: int = 8,
    seed: int = 0,
) -> SecretModel:
    """Train on a random sample of up to ``max_examples`` findings labelled with ``is_secret``.

    The dictionary holds the sample's most frequent context words. Findings with a null label are
    ignored, and other nulls are treated as empty. With no training examples, the model classifies
    every candidate as a secret.
    """
    labelled = findings.select(
        *(null_to_empty(col(name)).alias(name) for name in FINDING_COLUMNS),
        col("is_secret").cast("boolean"),
    ).filter(col("is_secret").isNotNull())
    examples = materialize(
        bounded_sample(labelled, list(FINDING_COLUMNS), max_examples, seed)
    )
    if examples.isEmpty():
        return SecretModel(Forest(("1.0D",)), ())
    context = lower(concat_ws(" ", "before", "after"))
    word = explode(regexp_extract_all(context, lit("[a-z]{3,}"), 0)).alias("word")
    word_counts = (
        examples.select(word).groupBy("word").count().orderBy(desc("count"), "word")
    )
    dictionary = tuple(row["word"] for row in word_counts.take(dictionary_size))
    features = secret_features(dictionary)
    training_df = materialize(
        examples.withColumns(features).select(*features, "is_secret")
    )
    forest = fit_forest(
        training_df, list(features), "is_secret", num_trees, max_depth, seed
    )
    return SecretModel(forest, dictionary)


def scan_for_secrets(
    docs: DataFrame,
    model: SecretModel,
    *,
    threshold: float = 0.5,
    id_col: str = "doc_id",
    text_col: str = "text",
    path_col: str | None = None,
) -> DataFrame:
    """Return one row per candidate: id, ``start``, ``end``, ``value``, ``score``, ``is_secret``.

    Full texts are scanned in roughly linear time. Scores at or above ``threshold`` are classified
    as secrets. Null and empty texts have no candidates, and a null path is treated as empty. Null
    ids are preserved, and duplicate rows produce duplicate findings. Other columns are not read.
    Empty input returns an empty DataFrame.
    """
    candidates = find_candidates(
        docs, id_col=id_col, text_col=text_col, path_col=path_col
    )
    features_df = candidates.toDF("id", "start", *FINDING_COLUMNS).withColumns(
        secret_features(model.dictionary)
    )
    return with_column_computed_once(
        features_df, "score", model.forest.probability()
    ).select(
        col("id").alias(id_col),
        "start",
        (col("start") + length("value")).alias("end"),
        "value",
        "score",
        (col("score") >= threshold).alias("is_secret"),
    )
