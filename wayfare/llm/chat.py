"""Conversation formatting for training: a state machine validates the turns and a chat template renders them.

Each turn is rendered as text segments, each with a loss mask flag.
Control strings inside a text are escaped, so the formatted text can be parsed back unambiguously.
"""

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from hashlib import sha256
from itertools import batched, groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfare.llm.batches import map_rows
from wayfare.operators.ordered import (
    prepare_ordered_scan,
    key_total,
    last_non_null_before,
    row_number,
)

_ESCAPE = "\\"


@dataclass(frozen=True)
class Role:
    """A role's delimiters, allowed states, next state and loss mask settings."""

    opening: str
    closing: str
    allowed_in: tuple[str, ...] = ()
    leads_to: str | None = None
    loss_on_text: bool = False
    loss_on_closing: bool = False


@dataclass(frozen=True)
class Template:
    """A chat template: the leading control string, the roles, and the initial and valid final states.

    Unknown roles are rendered using `stranger`, with the role name and `name_end` before the text.
    """

    beginning: str
    roles: Mapping[str, Role]
    first_state: str
    final_states: tuple[str, ...]
    stranger: Role = Role("[ROLE]", "[/ROLE]")
    name_end: str = "[SAYS]"

    def __post_init__(self):
        controls = self.control_strings
        openings = [role.opening for role in (*self.roles.values(), self.stranger)]
        has_overlap = any(
            other.startswith(control[offset:]) or control.startswith(other, offset)
            for control in controls
            for other in controls
            for offset in range(control == other, len(control))
        )
        if (
            has_overlap
            or len(set(openings)) < len(openings)
            or any(len(control) < 2 or _ESCAPE in control for control in controls)
        ):
            raise ValueError(
                "Openings must differ; control strings need two characters, no backslash and no overlap"
            )

    @property
    def control_strings(self) -> list[str]:
        """All distinct control strings in the template, sorted."""
        delimiters = {
            tag
            for role in (*self.roles.values(), self.stranger)
            for tag in (role.opening, role.closing)
        }
        return sorted({self.beginning, self.name_end, *delimiters})

    @property
    def control_pattern(self) -> str:
        """A regular expression that matches any control string."""
        return "|".join(map(re.escape, self.control_strings))


INSTRUCT_TEMPLATE = Template(
    beginning="<s>",
    roles={
        "system": Role("[SYS]", "[/SYS]", allowed_in=("start",), leads_to="instructed"),
        "user": Role(
            "[INST]",
            "[/INST]",
            allowed_in=("start", "instructed", "answered"),
            leads_to="asked",
        ),
        "assistant": Role(
            "[REPLY]",
            "</s>",
            allowed_in=("asked", "informed"),
            leads_to="answered",
            loss_on_text=True,
        ),
        "tool": Role(
            "[TOOL]",
            "[/TOOL]",
            allowed_in=("answered", "informed"),
            leads_to="informed",
        ),
    },
    first_state="start",
    final_states=("answered",),
)


def escape(text: Column, template: Template) -> Column:
    """Escape text by doubling backslashes and inserting one after the first character of each control string."""
    backslash_escaped = F.replace(text, F.lit(_ESCAPE), F.lit(2 * _ESCAPE))
    return F.regexp_replace(
        backslash_escaped, f"(?s)(?={template.control_pattern}).", f"$0{2 * _ESCAPE}"
    )


def unescape(text: str) -> str:
    """Reverse the escaping applied by `escape`."""
    return re.sub(r"(?s)\\(.)", r"\1", text)


def parse_turns(
    formatted: str, template: Template = INSTRUCT_TEMPLATE
) -> list[tuple[str, str]]:
    """Parse formatted text into one (role, text) pair per turn."""
    role_by_opening = {role.opening: name for name, role in template.roles.items()}
    _, *parts = re.split(f"({template.control_pattern})", formatted)
    turns, unknown_role = [], ""
    for control, text in batched(parts, 2):
        if control == template.stranger.opening:
            unknown_role = unescape(text)
        elif control in role_by_opening or control == template.name_end:
            turns.append((role_by_opening.get(control, unknown_role), unescape(text)))
    return turns


def _lookup_role_field(template: Template, field: str) -> Column:
    case_expr = F.lit(getattr(template.stranger, field))
    for name, role in template.roles.items():
        case_expr = F.when(
            F.col("role") == name, F.lit(getattr(role, field))
        ).otherwise(case_expr)
    return case_expr


def _with_states(turns: DataFrame, template: Template) -> DataFrame:
    """Add `turn_no`, `state` (before the turn), `next_state` and `is_last` to each turn.

    A role always transitions to the same state, so the state machine runs as a scan, which splits a very
    large conversation across tasks. Only identical rows tie in the sort order, and they are interchangeable.
    """
    normalized = turns.selectExpr(
        "conv_id", "turn", "nvl(role, '') AS role", "nvl(text, '') AS text"
    ).withColumns(
        {
            "unnumbered": F.isnull("turn"),
            "text_start": F.substring("text", 1, 64),
            "text_hash": F.xxhash64("text"),
            "left_state": _lookup_role_field(template, "leads_to").cast("string"),
        }
    )
    scanned = prepare_ordered_scan(
        normalized,
        ["conv_id"],
        ["unnumbered", "turn", "role", "text_start", "text_hash"],
    ).scan(
        turn_no=row_number(),
        n_turns=key_total("1"),
        earlier_state=last_non_null_before("left_state"),
    )
    state = F.coalesce("earlier_state", F.lit(template.first_state))
    return scanned.rows.withColumns(
        {
            "state": state,
            "next_state": F.coalesce("left_state", state),
            "is_last": F.expr("turn_no = n_turns"),
        }
    )


def format_conversations(
    turns: DataFrame, template: Template = INSTRUCT_TEMPLATE
) -> DataFrame:
    """Compute `turn_no` (1-based), `fault` and `segments` for each row of `conv_id`, `turn`, `role` and `text`.

    Concatenating the segments' `text` in order gives the formatted conversation; `loss` marks those to train on.
    `fault` is `unknown_role`, `out_of_order`, `unfinished` (last turn only) or null. Invalid turns are
    still formatted: a known role transitions to its usual next state, and an unknown role leaves the
    state unchanged.

    Null roles and texts are treated as empty, and rows with a null `conv_id` form one conversation. Rows
    with a null `turn` sort last. Ties are broken by role and text prefix, and duplicate rows are kept.
    Long texts are not truncated, other columns are not read, and empty input gives empty output.
    """
    role = F.col("role")
    is_known_role = F.col("role").isin(*template.roles)
    transition_checks = [
        (role == name) & F.col("state").isin(*spec.allowed_in)
        for name, spec in template.roles.items()
    ]
    fault = (
        F.when(~is_known_role, "unknown_role")
        .when(~F.array_contains(F.array(*transition_checks), True), "out_of_order")
        .when(
            F.col("is_last") & ~F.col("next_state").isin(*template.final_states),
            "unfinished",
        )
    )
    opening = F.concat_ws(
        "",
        F.when(F.col("turn_no") == 1, template.beginning),
        _lookup_role_field(template, "opening"),
        F.when(
            ~is_known_role, F.concat(escape(role, template), F.lit(template.name_end))
        ),
    )
    segments = (
        (opening, F.lit(False)),
        (escape(F.col("text"), template), _lookup_role_field(template, "loss_on_text")),
        (
            _lookup_role_field(template, "closing"),
            _lookup_role_field(template, "loss_on_closing"),
        ),
    )
    return _with_states(turns, template).select(
        "conv_id",
        "turn",
        "turn_no",
        "role",
        fault.alias("fault"),
        F.array(
            *(
                F.struct(text.alias("text"), loss.alias("loss"))
                for text, loss in segments
            )
        ).alias("segments"),
    )


def audit_conversations(
    formatted: DataFrame, template: Template = INSTRUCT_TEMPLATE
) -> DataFrame:
    """Parse formatted turns back and checksum each conversation, to verify that nothing was lost or mislabelled.

    Returns `conv_id`, `n_turns`, `turns_sha256` (of role and text, each terminated by a line feed),
    `loss_chars` and `loss_sha256` (of the unescaped text included in the loss), `formatted_chars` and
    `n_faults`. Hashing is sequential, so a conversation streams through one task but is never fully buffered.
    """
    schema = (
        f"conv_id {dict(formatted.dtypes)['conv_id']}, n_turns bigint, turns_sha256 string, "
        "loss_chars bigint, loss_sha256 string, formatted_chars bigint, n_faults bigint"
    )

    def audit_partition(rows: Iterator[dict]) -> Iterator[dict]:
        return (
            _digest_conversation(conv_id, turns, template)
            for conv_id, turns in groupby(rows, itemgetter("conv_id"))
        )

    sorted_turns = formatted.repartition("conv_id").sortWithinPartitions(
        "conv_id", "turn_no"
    )
    return map_rows(
        sorted_turns.select("conv_id", "fault", "segments"), audit_partition, schema
    )


def _digest_conversation(
    conv_id: object, turns: Iterator[dict], template: Template
) -> dict[str, object]:
    turns_hash, loss_hash = sha256(), sha256()
    counts = {"n_turns": 0, "loss_chars": 0, "formatted_chars": 0, "n_faults": 0}
    for turn in turns:
        formatted = "".join(segment["text"] for segment in turn["segments"])
        for role, text in parse_turns(formatted, template):
            turns_hash.update(f"{role}\n{text}\n".encode())
            counts["n_turns"] += 1
        loss_text = "".join(
            unescape(segment["text"]) for segment in turn["segments"] if segment["loss"]
        )
        loss_hash.update(loss_text.encode())
        counts["loss_chars"] += len(loss_text)
        counts["formatted_chars"] += len(formatted)
        counts["n_faults"] += turn["fault"] is not None
    return {
        "conv_id": conv_id,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
        **counts,
    }
