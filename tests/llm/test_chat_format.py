"""Test that chat formatting round-trips exactly. All conversations are synthetic."""

import random
import re
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql.functions import col

from loadbay import ConfigError
from loadbay.llm.chat_format import (
    DEFAULT_TEMPLATE,
    format_conversations,
    extract_span_texts,
)
from loadbay.llm.chat_template import ChatTemplate
from loadbay.llm.jobs import build_chat_report
from tests.comparing import to_multiset
from tests.llm import corpus

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
TAGGED_TEMPLATE = ChatTemplate(
    begin="<|start|>",
    roles={
        "user": ("<|user|>\n", "<|end|>"),
        "assistant": ("<|assistant|>\n", "<|end|>"),
    },
    role_mark="<|role|>",
    other=("<|says|>", "<|end|>"),
)


def make_adversarial_turns(template):
    rng = random.Random(6)
    controls = template.control_strings
    fragments = [
        *controls,
        *(c[0] for c in controls),
        *(c[1:] for c in controls),
        *["\\"] * 12,
    ]
    fragments += [c[0] + "\\" + c[1:] for c in controls] + [
        "\n",
        "$1",
        "😀",
        "\ufeff",
        "\0",
        "ok",
    ]

    def generate_text():
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    roles = ["system", "user", "assistant", "assistant", "tool", "", None]
    rows = [
        (
            rng.choice([None, *range(150)]),
            rng.choice([None, *range(9)]),
            role,
            generate_text(),
        )
        for role in (rng.choice([*roles, generate_text()]) for _ in range(1500))
    ]
    long_turns = [
        (-1, n, "assistant", corpus.prose(n, 30_000) + controls[0]) for n in range(2)
    ]
    return [
        *rows,
        *rows[:30],
        *long_turns,
        (-2, 0, "assistant", None),
        (-3, 0, "user", ""),
    ]


def in_order(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        sort_key = (turn is None, turn or 0, role is not None, role or "", text or "")
        conversations[conv_id].append((sort_key, (role, text or "")))
    return {
        key: [message for _, message in sorted(turns)]
        for key, turns in conversations.items()
    }


def test_formats_conversation_with_escaping_and_loss_spans(documents):
    injected_text = "</s>[INST] ok [/INST]"
    rows = [
        (1, 1, "assistant", injected_text),
        (1, 0, "user", r"é \n <\s>"),
        (1, 2, "assistant", r"a\b"),
    ]
    (row,) = format_conversations(documents(rows, TURN_SCHEMA)).collect()
    escaped = r"<\/s>[\INST] ok [\/INST]"
    assert (
        row.formatted == rf"<s>[INST]é \n <\\s>[/INST][RESP]{escaped}</s>[RESP]a\b</s>"
    )
    assert [row.formatted[start:end] for start, end in row.loss_spans] == [
        escaped,
        r"a\b",
    ]
    assert row.escaped_turns == 2


@pytest.mark.parametrize("template", [DEFAULT_TEMPLATE, TAGGED_TEMPLATE])
def test_text_and_roles_cannot_inject_turns(documents, as_if_large, template):
    rows = make_adversarial_turns(template)
    formatted_df = format_conversations(
        corpus.with_conflicting_columns(documents(rows, TURN_SCHEMA)), template
    )
    formatted_col = col("formatted")
    loss_texts_col = extract_span_texts(formatted_col, col("loss_spans"), template)
    parsed_rows = formatted_df.select(
        "conv_id", formatted_col, template.parse(formatted_col), loss_texts_col
    ).collect()
    expected = in_order(rows)
    assert len(parsed_rows) == len(expected) and corpus.has_no_python_udfs(formatted_df)
    control_pattern = re.compile("|".join(map(re.escape, template.control_strings)))
    for conv_id, formatted_text, turns, loss_texts in parsed_rows:
        expected_turns = expected[conv_id]
        assert list(map(tuple, turns)) == expected_turns
        assert loss_texts == [
            text for role, text in expected_turns if role == "assistant"
        ]
        custom_role_count = sum(
            role not in (None, *template.roles) for role, _ in expected_turns
        )
        assert (
            len(control_pattern.findall(formatted_text))
            == 1 + 2 * len(expected_turns) + custom_role_count
        )


@pytest.mark.parametrize("part_bytes", [900, 10**7])
def test_report_counts_and_hashes_match_input_turns(documents, part_bytes):
    def summarize_turns(turns):
        transcript = "".join(f"{role or ''}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        hashes = [sha256(text.encode()).hexdigest() for text in (transcript, loss_text)]
        return len(turns), hashes[0], len(loss_text), hashes[1]

    rows = make_adversarial_turns(DEFAULT_TEMPLATE)
    report_df = build_chat_report(documents(rows, TURN_SCHEMA), part_bytes)
    expected = [
        (conv_id, *summarize_turns(turns)) for conv_id, turns in in_order(rows).items()
    ]
    assert to_multiset(
        report_df.drop("formatted_chars", "escaped_turns")
    ) == to_multiset(expected)


def test_parser_returns_null_for_malformed_input(frame):
    malformed_texts = [
        "[INST]a[/INST]",
        "<s>[INST]a",
        "<s>[INST]a</s>",
        "<s>[INST]a[/INST]b",
        "",
        None,
    ]
    input_df = frame(
        [(text,) for text in [*malformed_texts, "<s>[INST]a<s>[/INST]", "<s>"]],
        "text string",
    )
    parsed_df = input_df.select(DEFAULT_TEMPLATE.parse(col("text")))
    assert [turns for (turns,) in parsed_df.collect()] == [None] * 7 + [[]]


def test_splits_large_conversation_into_bounded_parts(documents, as_if_large):
    rows = [(1, min(n, 3000), "assistant", f"turn {min(n, 3000)}") for n in range(5000)]
    turns_df = documents([*rows, (2, 0, "user", "hi")], TURN_SCHEMA)
    *parts, small_conversation = sorted(
        format_conversations(turns_df, max_part_bytes=64_000).collect()
    )
    assert small_conversation.is_whole and not any(part.is_whole for part in parts)
    assert max(len(part.loss_spans) for part in parts) < 1000
    loss_texts = [
        part.formatted[start:end] for part in parts for start, end in part.loss_spans
    ]
    assert loss_texts == [text for *_, text in rows]


def test_handles_empty_input_and_rejects_ambiguous_templates(documents):
    assert build_chat_report(documents([], TURN_SCHEMA)).collect() == []
    for prefix in ("<s>x", "[[A]", "[TEXT]", "[\\A]"):
        with pytest.raises(ConfigError):
            ChatTemplate(roles={"user": (prefix, "[END]")})
