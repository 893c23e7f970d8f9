"""Document quality scoring with a byte-level convolutional network.

The network is trained on a bounded sample of labelled documents. Its few thousand weights are then
serialized in the task closure, so every document is scored in full without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, octet_length

from loadbay.functions.columns import column
from loadbay.llm.batches import split_by_byte_size
from loadbay.llm.byte_network import ByteNetwork, fit_network, predict_proba
from loadbay.llm.expressions import null_to_empty
from loadbay.llm.rows import AliasedRows, bounded_sample

BATCH_BYTES = 8 * 1024 * 1024


def train_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 6000,
    max_bytes: int = 32 * 1024 * 1024,
    steps: int = 800,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> ByteNetwork:
    """Train the network on a random sample of full texts labelled 0 or 1.

    Only the sample is collected to the driver. It is capped at ``max_examples`` texts and
    ``max_bytes`` bytes; texts larger than ``max_bytes // 8`` are skipped. Text is the only feature.
    Null ids and null or non-binary labels are ignored. Duplicate and conflicting labels count as
    separate examples. With no examples, every text scores 0.5. Training is deterministic.
    """
    doc_id = column(id_col).alias("id")
    texts = docs.select(
        doc_id, null_to_empty(column(text_col)).cast("binary").alias("text")
    )
    numeric_labels = labels.select(
        doc_id, column(label_col).try_cast("double").alias("label")
    )
    labelled = texts.join(numeric_labels.filter(col("label").isin(0, 1)), "id")
    byte_length = octet_length("text")
    cumulative_window = Window.orderBy("draw", "label", "text").rowsBetween(
        Window.unboundedPreceding, 0
    )
    sample = (
        bounded_sample(labelled, ["id"], max_examples, seed)
        .filter(byte_length <= max_bytes // 8)
        .withColumn("bytes_so_far", F.sum(byte_length).over(cumulative_window))
        .filter(col("bytes_so_far") <= max_bytes)
        .select("text", "label")
        .toArrow()
    )
    return fit_network(
        sample["text"].combine_chunks(), sample["label"].to_numpy(), steps, seed
    )


def score_quality(
    docs: DataFrame, network: ByteNetwork, *, text_col: str = "text"
) -> DataFrame:
    """Add a ``score`` column with the predicted probability of label 1 for each full text.

    Null and empty texts are scored as one chunk of padding. Duplicate rows are scored separately.
    An existing ``score`` column is overwritten, and other columns are preserved. Empty input
    returns an empty DataFrame.
    """

    @arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for texts in split_by_byte_size(batch, BATCH_BYTES):
                yield pa.array(predict_proba(network, texts))

    aliased = AliasedRows(docs)
    scored = aliased.working(
        score=score(null_to_empty(column(text_col)).cast("binary"))
    )
    return aliased.restored(scored, {"score": col("score")})
