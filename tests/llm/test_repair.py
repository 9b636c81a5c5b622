"""Conversation repair tests. The conversations and their faults are synthetic."""

import random
import re
from collections import defaultdict
from functools import cache, partial
from hashlib import sha256
from itertools import pairwise, product

import pytest

from tests.support import collect_sorted_rows, run_concurrently
from wayfare.llm.jobs import repaired_conversations
from wayfare.llm.repair import repair_conversations
from wayfare.llm.survivors import EditCosts, ViterbiSearch

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
SPEAKERS = ("user", "assistant")
WELL_FORMED = re.compile("(s?(ua)+)?")
BEGINNING = re.compile("s?(ua)*u?")


def find_faults(rows):
    for pos, (role, text) in enumerate(rows):
        last_char = "".join(re.findall(r"[^\x20\x09-\x0D]", text)[-1:])
        checks = {
            "blank": not last_char,
            "duplicate": (role, text) in rows[:pos],
            "truncated": last_char not in ".!?",
        }
        yield next((fault for fault, detected in checks.items() if detected), None)


def cheapest(rows):
    """Return (cost, audit, turns) for the minimum-cost repair by trying every edit after every valid prefix."""
    faults = list(find_faults(rows))

    @cache
    def repair_suffix(pos, prefix, num_inserts):
        candidates = (
            [(0, "", ())] if pos == len(rows) and WELL_FORMED.fullmatch(prefix) else []
        )
        edits = [("I", 5, (role, "")) for role in SPEAKERS if num_inserts < 3]
        if pos < len(rows):
            penalty = 5 * (faults[pos] == "truncated")
            edits.append(("D", 2, None))
            if faults[pos] in (None, "truncated"):
                edits += [
                    ("K", penalty, rows[pos]),
                    *(("R", 1 + penalty, (role, rows[pos][1])) for role in SPEAKERS),
                ]
        for edit, cost, turn in edits:
            next_prefix = (prefix + (turn[0][:1] or "?" if turn else "")).replace(
                "uaua", "ua"
            )
            is_insert = edit == "I"
            if BEGINNING.fullmatch(next_prefix) and (
                suffix := repair_suffix(
                    pos + 1 - is_insert, next_prefix, (num_inserts + 1) * is_insert
                )
            ):
                candidates.append(
                    (
                        cost + suffix[0],
                        edit + suffix[1],
                        (turn,) * bool(turn) + suffix[2],
                    )
                )
        return min(candidates, default=None)

    return repair_suffix(0, "", 0)


def group_by_conversation(records):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in records:
        conversations[conv_id].append(
            (turn is not None, turn or 0, role or "", text or "")
        )
    return {conv_id: sorted(conv_rows) for conv_id, conv_rows in conversations.items()}


def brute_force_repair_summaries(records, expected_ids=()):
    summaries = []
    for conv_id, conv_rows in (
        {conv_id: [] for conv_id in expected_ids} | group_by_conversation(records)
    ).items():
        rows, turn_numbers = [row[2:] for row in conv_rows], {
            row[1] for row in conv_rows if row[0]
        }
        cost, audit, turns = cheapest(rows)
        summaries.append(
            (
                conv_id,
                (
                    max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
                    if turn_numbers
                    else 0
                ),
                *map(
                    list(find_faults(rows)).count, ("blank", "duplicate", "truncated")
                ),
                sum(
                    prev[0][:1] + curr[0][:1] not in ("su", "ua", "au")
                    for prev, curr in pairwise(rows)
                ),
                cost,
                audit,
                sha256(
                    "\n".join(f"{role}:{text}" for role, text in turns).encode()
                ).hexdigest(),
            )
        )
    return sorted(summaries, key=lambda row: (row[0] is None, row[0]))


def all_short_conversations():
    turn_templates = list(
        product(("system", "user", "assistant", "tool"), ("{}.", "{}", " "))
    )
    conv_templates = [
        template
        for size in range(1, 4)
        for template in product(turn_templates, repeat=size)
    ]
    return [
        (conv_id, turn, role, text.format(turn))
        for conv_id, template in enumerate(conv_templates)
        for turn, (role, text) in enumerate(template)
    ]


def make_messy_conversations():
    """Build random conversations with nulls and ties, plus long ones whose equal-cost repairs diverge at the first row."""
    rng, rows = random.Random(0), []
    roles = [*SPEAKERS * 4, "system", "agent", "User", "", None]
    texts = [
        *["Fine {}."] * 8,
        "Cut {}",
        "Really {}?\r\n",
        "{}!\xa0",
        "Again.",
        "",
        "\t\x0b",
    ]
    for conv_id in [None, *range(60)]:
        for turn in range(rng.choice((1, 4, 9, 60))):
            turn_number = rng.choice([2 * turn] * 8 + [2 * turn - 2, None])
            row = (
                conv_id,
                turn_number,
                rng.choice(roles),
                rng.choice(texts).format(turn),
            )
            rows += [row] * rng.choice([1] * 9 + [2])
    rows += [
        (100 + size, turn, "user", f"{turn}.")
        for size in (150, 151)
        for turn in range(size)
    ]
    rows += [
        (300, 0, "system", "Be brief."),
        *((300, turn, "user", " ") for turn in range(1, 140)),
    ]
    rows += [(301, turn, "system", f"{turn}." * (turn > 130)) for turn in range(136)]
    rows += [
        (302, turn, rng.choice(roles), rng.choice(texts).format(turn % 50))
        for turn in range(200)
    ]
    rows += [(7, 3, "user", None), (303, None, None, None)]
    return [
        *rows,
        (300, 200, "user", "word " * 100_000 + "?"),
        (300, 201, "assistant", "Yes."),
    ]


@pytest.fixture(scope="module")
def outcomes(spark, slicing_spark):
    def summarize(session, rows, expected_ids):
        turns_df = session.createDataFrame(rows, TURNS_SCHEMA).selectExpr(
            "*", "1 AS edit", "2 AS slice_no", "3 AS seen"
        )
        repairs = repair_conversations(turns_df)
        ids_df = (
            session.createDataFrame(
                [(conv_id,) for conv_id in expected_ids], "conv_id bigint"
            )
            if expected_ids
            else None
        )
        return (
            repairs.is_sliced,
            collect_sorted_rows(repairs.summary(ids_df)),
            brute_force_repair_summaries(rows, expected_ids),
        )

    cases = {
        "short": (spark, all_short_conversations(), ()),
        "messy": (spark, make_messy_conversations(), (None, 3, 999, 999)),
        "sliced": (slicing_spark, make_messy_conversations(), ()),
        "empty": (spark, [], ()),
    }
    return run_concurrently(lambda name: summarize(*cases[name]), cases)


@pytest.mark.parametrize("case", ["short", "messy", "sliced", "empty"])
def test_faults_and_repairs_match_brute_force(outcomes, case):
    is_sliced, actual, expected = outcomes[case].result()
    assert actual == expected and is_sliced == (case == "sliced")


def test_repair_matches_hand_computed_example(spark):
    rows = [
        (0, "system", "Help."),
        (1, "user", "Hi!"),
        (1, "user", "Hi!"),
        (2, "user", "Yes."),
        (5, "user", "And"),
    ]
    repairs = repair_conversations(
        spark.createDataFrame([(1, *row) for row in rows], TURNS_SCHEMA)
    )
    assert collect_sorted_rows(repairs.summary())[0][:-1] == (
        1,
        2,
        0,
        1,
        1,
        3,
        5,
        "KKDRD",
    )
    assert collect_sorted_rows(repairs.turns()) == [
        (1, 0, "system", "Help."),
        (1, 1, "user", "Hi!"),
        (1, 3, "assistant", "Yes."),
    ]


def test_low_insert_cost_prefers_inserts_over_deletes(spark):
    turns_df = spark.createDataFrame(
        [(1, 0, "assistant", "Yes."), (1, 1, "user", "Why?"), (2, 0, "system", "Go.")],
        TURNS_SCHEMA,
    )
    repairs = repair_conversations(turns_df, EditCosts(rerole=9, delete=9, insert=1))
    assert collect_sorted_rows(repairs.summary(), "conv_id", "cost", "audit") == [
        (1, 2, "IKKI"),
        (2, 2, "KII"),
    ]


def test_viterbi_search_emits_edits_with_bounded_lag():
    costs = EditCosts()
    rng = random.Random(0)
    num_emitted = 0
    viterbi = ViterbiSearch(costs)
    for turn_number in range(20_000):
        fault = rng.choice([None] * 17 + ["blank", "truncated"])
        num_emitted += len(
            viterbi.advance(
                turn_number,
                partial(costs.moves, initial="ua"[turn_number % 2], fault=fault),
            )
        )
        assert turn_number - num_emitted < 60


def test_job_produces_well_formed_conversations(spark, corpus):
    original = group_by_conversation(
        spark.read.parquet(f"{corpus}/conversations.parquet").collect()
    )
    repaired = group_by_conversation(repaired_conversations(spark, corpus).collect())
    for conv_id, conv_rows in original.items():
        assert (
            tuple(row[2:] for row in repaired.get(conv_id, []))
            == cheapest([row[2:] for row in conv_rows])[2]
        )
