"""Conversation formatting for training, with round-trip validation.

Every turn is rendered and parsed back. If the parsed turn differs from the original, the escape
level is raised until they match. The full conversation is then parsed and compared with its source,
so no text can inject a fake turn or leak into the loss spans.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    decode,
    encode,
    floor,
    length,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    octet_length,
    raise_error,
    size,
    sort_array,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

from loadbay.functions.columns import column, null_safe_join
from loadbay.llm.chat_template import ChatTemplate
from loadbay.llm.expressions import let, null_to_empty, prefix_sums
from loadbay.operators.sequences import with_running_total
from loadbay.storage import materialize

DEFAULT_TEMPLATE = ChatTemplate()
MAX_PART_BYTES = 4 * 1024 * 1024
# Memory overhead of a turn within a task, excluding its text.
BYTES_PER_TURN = 64
TURN_ORDER = ("unnumbered", "number", "role", "text")
UTF32_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    *,
    trained_roles: Collection[str] = ("assistant",),
    max_part_bytes: int = MAX_PART_BYTES,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """Return each conversation's id, ``formatted``, ``loss_spans`` and ``escaped_turns`` count.

    Spans are zero-based, end-exclusive code point ranges covering the text of ``trained_roles``.
    Turns are round-trip checked map-side and shuffled once. No task collects much more than
    ``max_part_bytes``: a larger conversation is split at turn boundaries into rows with increasing
    ``part``, each well formed on its own and with ``is_whole`` set to false.

    Turns are ordered by number, nulls last, with ties broken by role and text. Duplicate rows are
    kept as separate turns. Null text is treated as empty. Null and unknown roles are preserved, and
    all null ids form one conversation. Other columns are ignored. Empty input gives empty output.
    """
    normalized_df = turns_df.select(
        column(id_col).alias("id"),
        column(turn_col).isNull().alias("unnumbered"),
        column(turn_col).alias("number"),
        make_valid_utf8(column(role_col).cast("string")).alias("role"),
        make_valid_utf8(null_to_empty(column(text_col))).alias("text"),
    )
    escape_level = _min_escape_level(template, col("role"), col("text"))
    conversations_df = (
        _split_into_parts(normalized_df, max_part_bytes)
        .withColumn("turn", struct(*TURN_ORDER, escape_level.alias("escape")))
        .groupBy("id", "part", "is_whole")
        .agg(sort_array(collect_list("turn")).alias("turns"))
        .withColumn(
            "frames",
            transform("turns", lambda turn: _build_turn_segments(template, turn)),
        )
        .withColumn("formatted", _render_conversation(template, col("frames")))
    )
    expected_turns = transform(
        "turns", lambda turn: _build_turn_struct(turn["role"], turn["text"])
    )
    error_message = concat_ws(" ", lit("this conversation does not read back:"), "id")
    validated_text = when(
        template.parse(col("formatted")) == expected_turns, col("formatted")
    )
    loss_spans = F.filter(
        _compute_body_spans(template, col("frames")),
        lambda _, index: col("turns")[index]["role"].isin(list(trained_roles)),
    )
    return conversations_df.select(
        col("id").alias(id_col),
        "part",
        "is_whole",
        validated_text.otherwise(raise_error(error_message)).alias("formatted"),
        loss_spans.alias("loss_spans"),
        size(F.filter("turns", lambda turn: turn["escape"] > 0)).alias("escaped_turns"),
    )


def extract_span_texts(
    formatted: Column, spans: Column, template: ChatTemplate = DEFAULT_TEMPLATE
) -> Column:
    """Return the unescaped text of each span."""

    def extract_span(data: Column, span: Column) -> Column:
        span_bytes = substr(
            data, 4 * span["start"] + 1, 4 * (span["end"] - span["start"])
        )
        text = decode(concat(lit(UTF32_BYTE_ORDER_MARK), span_bytes), "UTF-32")
        return let(text, template.unescape)

    # UTF-32 is fixed-width, so each span can be sliced without scanning from the start.
    utf32_bytes = encode(formatted, "UTF-32")
    return let(
        utf32_bytes,
        lambda data: transform(spans, lambda span: extract_span(data, span)),
    )


def _split_into_parts(turns_df: DataFrame, max_bytes: int) -> DataFrame:
    """Add ``part`` and ``is_whole``. Only the turns of oversized conversations are sorted."""
    turn_bytes = octet_length("text") + BYTES_PER_TURN
    sizes_df = turns_df.groupBy("id").agg(F.sum(turn_bytes).alias("size"))
    oversized_ids_df = materialize(
        sizes_df.filter(col("size") > max_bytes).select("id")
    )
    unsplit_df = turns_df.withColumns(
        {"part": lit(0).cast("long"), "is_whole": lit(True)}
    )
    if oversized_ids_df.isEmpty():
        return unsplit_df
    # A unique row id breaks ties, so even many identical turns can be spread across tasks.
    oversized_turns_df = null_safe_join(turns_df, oversized_ids_df, ["id"], "left_semi")
    indexed_df = materialize(
        oversized_turns_df.withColumn("row", monotonically_increasing_id())
    )
    running_total_df = with_running_total(
        indexed_df, ["id"], [*TURN_ORDER, "row"], turn_bytes
    )
    part_index = floor((col("running_total") - turn_bytes) / max_bytes)
    split_df = running_total_df.select(*turns_df.columns, part_index, lit(False))
    return null_safe_join(unsplit_df, oversized_ids_df, ["id"], "left_anti").union(
        split_df
    )


def _build_turn_struct(role: Column, text: Column) -> Column:
    return struct(role.alias("role"), text.alias("text"))


def _concat_turn_segments(segments: Column) -> Column:
    return concat(segments["head"], segments["body"], segments["tail"])


def _render_conversation(template: ChatTemplate, segmented_turns: Column) -> Column:
    return concat_ws(
        "", lit(template.begin), transform(segmented_turns, _concat_turn_segments)
    )


def _min_escape_level(template: ChatTemplate, role: Column, text: Column) -> Column:
    """Return the lowest escape level at which the turn round-trips unchanged."""
    candidates = []
    for level, escape in enumerate(template.escapes()):
        rendered = _render_conversation(
            template, array(template.frame(role, text, escape))
        )
        parsed = let(rendered, template.parse)
        candidates.append(when(parsed == array(_build_turn_struct(role, text)), level))
    return coalesce(*candidates)


def _build_turn_segments(template: ChatTemplate, turn: Column) -> Column:
    candidates = (
        when(
            turn["escape"] == level, template.frame(turn["role"], turn["text"], escape)
        )
        for level, escape in enumerate(template.escapes())
    )
    return coalesce(*candidates)


def _compute_body_spans(template: ChatTemplate, segmented_turns: Column) -> Column:
    def build_span(segments: Column, cumulative_length: Column) -> Column:
        end = (len(template.begin) + cumulative_length - length(segments["tail"])).cast(
            "int"
        )
        return struct((end - length(segments["body"])).alias("start"), end.alias("end"))

    lengths = transform(
        segmented_turns, lambda segments: length(_concat_turn_segments(segments))
    )
    return zip_with(segmented_turns, prefix_sums(lengths), build_span)
