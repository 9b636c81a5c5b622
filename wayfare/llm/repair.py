"""Repair conversation structure with minimum-cost edits: keep, rerole, delete or insert.

Conversations are shuffled once and streamed through the Viterbi search in `survivors`, which emits
edits as soon as they are final. Oversized conversations are split into slices. Each slice is first
searched from every entry state. A second Viterbi pass over those results selects the state at each
slice boundary, and the slices are then repaired in parallel.
"""

from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cache, partial
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfare.functions.columns import derive, aliased_columns
from wayfare.llm.batches import map_rows
from wayfare.llm.survivors import START, STATES, EditCosts, Transition, ViterbiSearch
from wayfare.operators.lookup import lookup_join
from wayfare.operators.ordered import prepare_ordered_scan
from wayfare.storage import materialize

_WHITE_SPACE = " \t\n\x0b\x0c\r"
_SENTENCE_ENDS = ".!?"
_VALID_ROLE_TRANSITIONS = ("su", "ua", "au")
_COUNT_COLUMNS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
_STEPS_PER_SLICE = 2**40

_SLICE_KEY = ["conversation", "slice_no"]
_EDITS_SCHEMA = "step_no bigint, edit string, cost bigint, turn bigint, role string, fault string, new_role string, text string"


@dataclass(frozen=True)
class RepairResult:
    """Result of conversation repair. `edits` has one row per input or inserted turn, ordered by `step_no`.

    Each row contains the `edit` and its `cost`; the `turn`, `role` and first `fault` of the input row,
    if any; the `new_role`, unless the turn is deleted; and the `text`.
    """

    edits: DataFrame
    is_sliced: bool

    def turns(self) -> DataFrame:
        """Return the repaired turns: `conv_id`, `role`, `text` and an increasing `turn` that may have gaps."""
        return self.edits.where("edit != 'delete'").selectExpr(
            "conv_id", "step_no AS turn", "new_role AS role", "text"
        )

    def summary(self, expected_df: DataFrame | None = None) -> DataFrame:
        """Return one summary row per conversation, including any `conv_id` in `expected_df` that has no turns.

        `gaps` counts missing turn numbers between the first and last turn. `blank`, `duplicate` and
        `truncated` count faults, and `illegal` counts invalid role transitions. `audit` holds the first
        letter of each edit, and `repaired_sha256` hashes the repaired turns as `role:text` lines.
        Hashing is sequential, so each conversation is streamed through a single task.
        """

        def summarize(edits: Iterator[dict]) -> Iterator[dict]:
            return (
                {"conv_id": conv_id, **_summarize_edits(group)}
                for conv_id, group in groupby(edits, itemgetter("conv_id"))
            )

        edits = self.edits
        if self.is_sliced:
            edits = edits.repartition("conv_id").sortWithinPartitions(
                "conv_id", "step_no"
            )
        count_fields = ", ".join(f"{name} bigint" for name in _COUNT_COLUMNS)
        schema = f"conv_id {dict(edits.dtypes)['conv_id']}, {count_fields}, audit string, repaired_sha256 string"
        summary_df = map_rows(edits, summarize, schema)
        if expected_df is None:
            return summary_df
        expected_ids = expected_df.selectExpr("conv_id AS expected_id").distinct()
        filled_columns = (
            F.coalesce(name, F.lit(value)).alias(name)
            for name, value in _summarize_edits([]).items()
        )
        joined_df = summary_df.join(
            expected_ids, F.expr("conv_id <=> expected_id"), "full"
        )
        return joined_df.select(
            F.coalesce("conv_id", "expected_id").alias("conv_id"), *filled_columns
        )


def repair_conversations(
    turns: DataFrame, costs: EditCosts | None = None
) -> RepairResult:
    """Find the minimum-cost edits that make each conversation (`conv_id`, `turn`, `role`, `text`) well formed.

    Roles are identified by their first letter. A row gets the first fault that applies: `blank` (whitespace
    only), `duplicate` (same role and text as an earlier row) or `truncated` (no trailing `.`, `!` or `?`).
    Blank and duplicate rows are always deleted. Cost ties go to the lexicographically smallest edit sequence.

    Null roles and texts are treated as empty, and texts are compared in full. Rows are sorted by `turn`
    (nulls first), role and text, and repeated rows count as duplicates. Rows with a null `conv_id` form
    one conversation. Other columns are ignored, and empty input produces no edits.
    """
    costs = costs or EditCosts()
    df = turns.selectExpr(
        "struct(conv_id) AS conversation",
        "bigint(turn) AS turn",
        "nvl(role, '') AS role",
        "nvl(text, '') AS text",
    )
    scan = prepare_ordered_scan(
        derive(df, opening="left(text, 64)"),
        ["conversation"],
        ["turn", "role", "opening"],
    )
    df = scan.rows_by_slice.drop("opening")
    prepared_df = derive(
        df.where("slice_no IS NULL"), seen="false", entry=str(START), exit="int(NULL)"
    )
    if scan.hot_slices:
        prepared_df = prepared_df.unionByName(
            _with_boundary_states(materialize(df.where("slice_no IS NOT NULL")), costs)
        )

    def repair_partition(rows: Iterator[dict]) -> Iterator[dict]:
        transition_fn = cache(costs.moves)
        for (conversation, slice_no, entry_state, exit_state), group in groupby(
            rows, itemgetter(*_SLICE_KEY, "entry", "exit")
        ):
            edits = _build_edit_rows(
                _find_min_cost_steps(
                    _flag_faults(group), costs, transition_fn, entry_state, exit_state
                ),
                costs,
            )
            for step_no, edit in enumerate(edits, (slice_no or 0) * _STEPS_PER_SLICE):
                yield {**conversation, "step_no": step_no, **edit}

    schema = f"conv_id {dict(turns.dtypes)['conv_id']}, {_EDITS_SCHEMA}"
    return RepairResult(
        map_rows(_partition_by_slice(prepared_df), repair_partition, schema),
        scan.hot_slices > 0,
    )


def _partition_by_slice(df: DataFrame) -> DataFrame:
    return df.repartition(*_SLICE_KEY).sortWithinPartitions(
        *_SLICE_KEY, "turn", "role", "text"
    )


def _flag_faults(rows: Iterable[dict]) -> Iterator[dict]:
    """Yield each row of a slice with its first `fault`. Duplicates of earlier slices' rows must be flagged `seen`."""
    seen_keys = set()
    for row in rows:
        content = row["text"].rstrip(_WHITE_SPACE)
        dedup_key = (row["role"], sha256(row["text"].encode()).digest())
        if not content:
            fault = "blank"
        elif row["seen"] or dedup_key in seen_keys:
            fault = "duplicate"
        else:
            fault = None if content[-1] in _SENTENCE_ENDS else "truncated"
        seen_keys.add(dedup_key)
        yield {
            "turn": row["turn"],
            "role": row["role"],
            "text": row["text"],
            "fault": fault,
        }


def _bind_row_transitions(
    row: dict, transition_fn: Callable[..., list[Transition]]
) -> Callable[[int], list[Transition]]:
    return partial(transition_fn, initial=row["role"][:1], fault=row["fault"])


def _find_min_cost_steps(
    rows: Iterable[dict],
    costs: EditCosts,
    transition_fn: Callable[..., list[Transition]],
    entry_state: int,
    exit_state: int | None,
) -> Iterator[tuple[dict | None, Transition]]:
    """Yield (row, transition) pairs on the minimum-cost path to `exit_state`, or to the conversation's end if None."""
    search = ViterbiSearch(costs, entry_state)
    for row in rows:
        yield from search.advance(row, _bind_row_transitions(row, transition_fn))
    yield from (
        search.advance(None, costs.closing)
        if exit_state is None
        else search.settle(exit_state)
    )


def _build_edit_rows(
    steps: Iterable[tuple[dict | None, Transition]], costs: EditCosts
) -> Iterator[dict]:
    for row, transition in steps:
        for edit, role in transition.edits:
            base_row = {"text": "", "fault": None} if edit == "insert" else row
            new_role = row["role"] if edit == "keep" else role
            yield {
                **base_row,
                "edit": edit,
                "cost": costs.of(edit, base_row["fault"]),
                "new_role": new_role,
            }


def _with_boundary_states(sliced_df: DataFrame, costs: EditCosts) -> DataFrame:
    """Add `seen` and each slice's optimal `entry` and `exit` states to materialized rows of sliced conversations."""

    def search_slices(rows: Iterator[dict]) -> Iterator[dict]:
        transition_fn = cache(costs.moves)
        for key, group in groupby(rows, itemgetter(*_SLICE_KEY)):
            searches = [ViterbiSearch(costs, state) for state in STATES]
            for row in _flag_faults(group):
                for search in searches:
                    search.advance(None, _bind_row_transitions(row, transition_fn))
            outcomes = [
                [
                    (transition.state, transition.cost)
                    for transition in search.outcomes()
                ]
                for search in searches
            ]
            yield {**dict(zip(_SLICE_KEY, key, strict=True)), "outcomes": outcomes}

    def select_boundary_states(slices: Iterator[dict]) -> Iterator[dict]:
        for _, group in groupby(slices, itemgetter("conversation")):
            search, steps = ViterbiSearch(costs), []
            for row in group:
                steps += search.advance(
                    row,
                    [
                        [Transition(**outcome) for outcome in outcomes]
                        for outcomes in row["outcomes"]
                    ].__getitem__,
                )
            *steps, _ = steps + search.advance(None, costs.closing)
            states = [START, *(transition.state for _, transition in steps[:-1]), None]
            yield from (
                {**row, "entry": states[i], "exit": states[i + 1]}
                for i, (row, _) in enumerate(steps)
            )

    dedup_keys = ["conversation", "identity"]
    sliced_df = derive(
        sliced_df, identity="unhex(sha2(concat(sha2(role, 256), text), 256))"
    )
    slice_ranges = sliced_df.groupBy(*dedup_keys).agg(
        *aliased_columns(first_slice="min(slice_no)", last_slice="max(slice_no)")
    )
    flagged_df = lookup_join(
        sliced_df,
        slice_ranges.where("first_slice < last_slice").drop("last_slice"),
        dedup_keys,
        "left",
    )
    flagged_df = derive(flagged_df, seen="(slice_no > first_slice) IS TRUE").drop(
        "identity", "first_slice"
    )

    key_schema = f"conversation {dict(sliced_df.dtypes)['conversation']}, slice_no int"
    outcomes_df = map_rows(
        _partition_by_slice(flagged_df),
        search_slices,
        f"{key_schema}, outcomes array<array<struct<state: int, cost: bigint>>>",
    )
    sorted_df = outcomes_df.repartition("conversation").sortWithinPartitions(
        *_SLICE_KEY
    )
    return lookup_join(
        flagged_df,
        map_rows(
            sorted_df, select_boundary_states, f"{key_schema}, entry int, exit int"
        ),
        _SLICE_KEY,
    )


def _summarize_edits(edits: Iterable[dict]) -> dict[str, int | str]:
    counts = Counter()
    audit = bytearray()
    hasher = sha256()
    prev_turn = None
    prev_initial = None
    separator = ""
    for edit in edits:
        audit += edit["edit"][0].upper().encode()
        counts["cost"] += edit["cost"]
        if edit["edit"] != "delete":
            hasher.update(f"{separator}{edit['new_role']}:{edit['text']}".encode())
            separator = "\n"
        if edit["edit"] != "insert":
            initial = edit["role"][:1]
            counts[edit["fault"]] += 1
            counts["illegal"] += (
                prev_initial is not None
                and prev_initial + initial not in _VALID_ROLE_TRANSITIONS
            )
            counts["gaps"] += (
                0 if prev_turn is None else max(edit["turn"] - prev_turn - 1, 0)
            )
            prev_turn, prev_initial = edit["turn"], initial
    return {name: counts[name] for name in _COUNT_COLUMNS} | {
        "audit": audit.decode(),
        "repaired_sha256": hasher.hexdigest(),
    }
