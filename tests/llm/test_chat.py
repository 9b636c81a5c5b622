"""Tests for chat template formatting. All conversations are synthetic."""

import random
import re
from collections import defaultdict
from dataclasses import replace
from hashlib import sha256

import pytest

from tests.support import collect_sorted_rows
from wayfare.llm.chat import (
    INSTRUCT_TEMPLATE,
    Role,
    audit_conversations,
    format_conversations,
    parse_turns,
)

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def format_rows(spark, rows, template=INSTRUCT_TEMPLATE):
    turns = spark.createDataFrame(rows, TURNS_SCHEMA).selectExpr(
        "*", "1 AS state", "2 AS copies", "3 AS segments"
    )
    return format_conversations(turns, template)


def join_segment_text(turns):
    return "".join(
        segment.text
        for turn in sorted(turns, key=lambda turn: turn.turn_no)
        for segment in turn.segments
    )


def test_formats_conversation_with_loss_on_assistant_replies_only(spark):
    rows = [
        (1, 9, "assistant", "a\\b</s>"),
        (1, 0, "system", "Be brief."),
        (1, 4, "user", "[INST]?"),
    ]
    turns = sorted(format_rows(spark, rows).collect(), key=lambda turn: turn.turn_no)
    assert (
        join_segment_text(turns)
        == r"<s>[SYS]Be brief.[/SYS][INST][\INST]?[/INST][REPLY]a\\b<\/s></s>"
    )
    assert [
        segment.text for turn in turns for segment in turn.segments if segment.loss
    ] == [r"a\\b<\/s>"]
    assert [(turn.turn_no, turn.fault) for turn in turns] == [
        (1, None),
        (2, None),
        (3, None),
    ]


def test_state_machine_reports_each_fault_and_continues(spark):
    conversations = [
        [
            ("user", None),
            ("assistant", None),
            ("tool", None),
            ("tool", None),
            ("assistant", None),
        ],
        [("assistant", "out_of_order"), ("user", None), ("assistant", None)],
        [
            ("user", None),
            ("user", "out_of_order"),
            ("assistant", None),
            ("user", "unfinished"),
        ],
        [
            ("user", None),
            ("critic", "unknown_role"),
            (None, "unknown_role"),
            ("assistant", None),
        ],
        [("user", None), ("system", "out_of_order"), ("assistant", "out_of_order")],
    ]
    rows = [
        (conv_id, turn, *step)
        for conv_id, steps in enumerate(conversations)
        for turn, step in enumerate(steps)
    ]
    turns = format_rows(
        spark, [(conv_id, turn, role, "x") for conv_id, turn, role, _ in rows]
    )
    assert collect_sorted_rows(turns, "conv_id", "turn", "fault") == [
        (conv_id, turn, fault) for conv_id, turn, _, fault in rows
    ]


@pytest.mark.parametrize("session", ["spark", "slicing_spark"])
def test_long_conversation_with_control_strings_round_trips(request, session):
    fragments = [
        *INSTRUCT_TEMPLATE.control_strings,
        "\\",
        "\\\\",
        "[",
        "</",
        "s>",
        "INST]",
        "\n",
        "$0",
        "\xe9",
    ]
    rng = random.Random(1)
    roles = ["user", "assistant", "[SAYS]\\"]
    messages = [
        (roles[turn % 3], "".join(rng.choices(fragments, k=rng.randrange(6))))
        for turn in range(599)
    ]
    turns = format_rows(
        request.getfixturevalue(session),
        [(1, turn, *message) for turn, message in enumerate(messages)],
    ).collect()
    assert parse_turns(join_segment_text(turns)) == messages
    assert {turn.fault for turn in turns} == {None, "unknown_role"}
    assert not any(
        re.search(INSTRUCT_TEMPLATE.control_pattern, turn.segments[1].text)
        for turn in turns
    )


def test_audit_includes_all_edge_case_rows(spark):
    long_text = "\U0001f600\\" * 200_000
    rows = [
        (None, None, "assistant", "last"),
        (None, 1, "assistant", long_text),
        (None, 0, "user", "b"),
        (None, 0, "user", "a"),
        (None, 0, None, None),
        *[(2, 0, "assistant", "twice")] * 2,
    ]
    audit = audit_conversations(format_rows(spark, rows))

    def sha256_hex(text):
        return sha256(text.encode()).hexdigest()

    transcript = f"\n\nuser\na\nuser\nb\nassistant\n{long_text}\nassistant\nlast\n"
    assert collect_sorted_rows(audit.drop("formatted_chars")) == [
        (2, 2, sha256_hex("assistant\ntwice\n" * 2), 10, sha256_hex("twicetwice"), 2),
        (None, 5, sha256_hex(transcript), 400_004, sha256_hex(long_text + "last"), 3),
    ]
    assert audit_conversations(format_rows(spark, [])).collect() == []


def test_custom_template_defines_states_and_loss_mask(spark):
    role = Role(
        "<a>",
        "<end>",
        ("open", "said"),
        "said",
        loss_on_text=True,
        loss_on_closing=True,
    )
    template = replace(
        INSTRUCT_TEMPLATE, roles={"a": role}, first_state="open", final_states=("said",)
    )
    turns = format_rows(spark, [(1, 0, "a", "x"), (1, 1, "a", "<end>")], template)
    assert collect_sorted_rows(
        turns, "turn_no", "fault", "segments.text", "segments.loss"
    ) == [
        (1, None, ["<s><a>", "x", "<end>"], [False, True, True]),
        (2, None, ["<a>", "<\\end>", "<end>"], [False, True, True]),
    ]


@pytest.mark.parametrize("beginning", ["[INST", "x[", "<", "a\\b", "aa"])
def test_rejects_template_with_ambiguous_control_strings(beginning):
    with pytest.raises(ValueError, match="control strings"):
        replace(INSTRUCT_TEMPLATE, beginning=beginning)


def test_all_corpus_conversations_round_trip(spark, corpus):
    turns_df = spark.read.parquet(f"{corpus}/conversations.parquet")
    conversations = defaultdict(list)
    for conv_id, _, role, text in collect_sorted_rows(turns_df):
        conversations[conv_id].append((role, text))
    expected = []
    for conv_id, turns in conversations.items():
        replies = "".join(text for role, text in turns if role == "assistant")
        transcript_hash = sha256(
            "".join(f"{role}\n{text}\n" for role, text in turns).encode()
        )
        expected.append(
            (
                conv_id,
                len(turns),
                transcript_hash.hexdigest(),
                len(replies),
                sha256(replies.encode()).hexdigest(),
            )
        )
    assert [
        row[:5]
        for row in collect_sorted_rows(
            audit_conversations(format_conversations(turns_df))
        )
    ] == expected
