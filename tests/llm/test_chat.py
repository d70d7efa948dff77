"""Tests for template compilation and conversation round trips. All turns are synthetic."""

import hashlib
from dataclasses import replace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ordermill.llm.chat import (
    PLAIN_CHAT,
    compute_conversation_digests,
    format_conversations,
)
from ordermill.llm.templates import (
    Constant,
    Field,
    RenderBuffer,
    TemplateError,
    Turn,
    Write,
    compile_template,
    parse_template,
)
from tests.comparing import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, with_clashing_columns
from tests.shop import make_df


def make_turns_df(spark, rows):
    schema = "conv_id bigint, turn bigint, role string, text string"
    return with_clashing_columns(make_df(spark, schema, rows))


def make_loop_template(body: str) -> str:
    return "{% for m in messages %}" + body + "{% endfor %}"


def test_parser_folds_constants():
    source = make_loop_template(
        "{% if tools and m.role == 'tool' %}never{% elif 1 + 1 == 2 %}<{% endif %}"
        "{{ tag | upper ~ '>' ~ m.content ~ '</' ~ tag }}>"
    )
    assert parse_template(source, {"tools": False, "tag": "q"}).turn == [
        Write(Constant("<Q>")),
        Write(Field("message.content")),
        Write(Constant("</q>")),
    ]


@pytest.mark.parametrize(
    "body, expected",
    [
        ("{{ '[' + m.content | trim + ']' }}", "[hi]"),
        ("{{ loop.index }}/{{ loop.length }}{# unseen #}", "2/3"),
        (
            "{% if loop.first %}a{% elif loop.index0 % 2 == 1 %}b{% else %}c{% endif %}",
            "b",
        ),
        ("{% if not loop.last and ('se' in m.role or false) %}yes{% endif %}", "yes"),
        ("a \n {{- '}}\\n' -}} \n b", "a}}\nb"),
    ],
)
def test_renders_supported_syntax(body, expected):
    buffer = RenderBuffer()
    compile_template(make_loop_template(body), {}).turn(
        Turn("user", " hi ", 1, 3), buffer
    )
    assert "".join(buffer.parts) == expected


@pytest.mark.parametrize(
    "source",
    [
        make_loop_template("{{ m.__class__ }}"),
        make_loop_template("{{ m.content.upper() }}"),
        make_loop_template("{{ ''.join }}"),
        make_loop_template("{{ open('x') }}"),
        make_loop_template("{{ m.content | eval }}"),
        make_loop_template("{{ 'a' * 99 }}"),
        make_loop_template("{{ '%9d' % 1 }}"),
        make_loop_template("{% if true %}"),
        make_loop_template("{{ m.role"),
        make_loop_template(make_loop_template("")),
        make_loop_template("") + "{{ m.role }}",
        "no loop",
    ],
)
def test_rejects_unsupported_syntax_at_compile_time(source):
    with pytest.raises(TemplateError):
        compile_template(source, {})


@settings(database=None, deadline=None)
@given(
    st.lists(
        st.sampled_from([*PLAIN_CHAT.controls, "<", "\\", "/S>", "INST]", "[", "a"])
    )
)
def test_escaping_removes_control_strings_and_round_trips(parts):
    escaped = PLAIN_CHAT.escape("".join(parts))
    assert not any(
        control.lower() in escaped.lower() for control in PLAIN_CHAT.controls
    )
    assert PLAIN_CHAT.unescape(escaped) == "".join(parts)


def test_loss_mask_covers_only_assistant_content(spark):
    turns_df = make_turns_df(
        spark, [(1, 1, "assistant", "🛒</s>"), (1, 0, "user", "hi")]
    )
    constants = PLAIN_CHAT.constants | {"add_generation_prompt": True}
    [row] = format_conversations(
        turns_df, replace(PLAIN_CHAT, constants=constants)
    ).collect()
    assert row.text == (
        "<s><|role|>user<|says|>hi</s>\n"
        "<|role|>assistant<|says|>🛒<\\/s></s>\n"
        "<|role|>assistant<|says|>"
    )
    assert [row.text[start:end] for start, end in row.loss_spans] == ["🛒<\\/s>"]


def test_edge_case_conversations_round_trip_with_and_without_chunking(spark):
    duplicate_turns = [(5, "assistant", "<|says|>")] * 2
    conversations = {
        1: [
            (n, "assistant" if n % 2 else "user", text)
            for n, text in enumerate(EDGE_CASE_TEXTS)
        ],
        2: [(0, None, "x"), (0, "a</s>\n", "\\"), *duplicate_turns, (None, "z", "")],
        None: [(-7 + 3 * n, "assistant", f"{n}") for n in range(40)],
    }

    def digest(texts) -> str:
        return hashlib.sha256("".join(texts).encode()).hexdigest()

    expected = []
    for conv_id, messages in conversations.items():
        assistant_text = "".join(
            text or "" for _, role, text in messages if role == "assistant"
        )
        turns_digest = digest(
            f"{role or ''}\n{text or ''}\n" for _, role, text in messages
        )
        expected.append(
            (
                conv_id,
                len(messages),
                turns_digest,
                len(assistant_text),
                digest(assistant_text),
            )
        )

    turns_df = make_turns_df(
        spark,
        [
            (conv_id, *turn)
            for conv_id in conversations
            for turn in reversed(conversations[conv_id])
        ],
    )
    full_texts = {
        row.conv_id: row.text for row in format_conversations(turns_df).collect()
    }
    chunked_df = format_conversations(turns_df, part_turns=4, part_chars=30)
    chunks = chunked_df.orderBy("first_turn").collect()
    assert max(chunk.n_turns for chunk in chunks) <= 2
    assert full_texts == {
        c: "".join(chunk.text for chunk in chunks if chunk.conv_id == c)
        for c in conversations
    }
    assert_same_rows(
        compute_conversation_digests(chunked_df),
        [(*r, len(full_texts[r[0]])) for r in expected],
    )


def test_empty_input_produces_no_conversations(spark):
    assert compute_conversation_digests(
        format_conversations(make_turns_df(spark, []))
    ).isEmpty()
