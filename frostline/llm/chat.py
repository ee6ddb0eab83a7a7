"""Format conversations for training with a declarative template, and validate role order with a finite-state machine.

Input columns are ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Turns are ordered by ``turn``
with nulls last, then by role and text. Duplicate rows are separate turns. A null text or role is treated as empty, and
rows with a null ``conv_id`` form one conversation. Texts are never truncated, and empty input returns an empty result.
A conversation with an invalid role order is flagged but still formatted, so the caller decides what to drop.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame

from frostline.functions.literals import sql_literal, sql_literal_list
from frostline.operators.rows import summarise

# Maps state -> role -> next state. The first key is the initial state.
ROLE_TRANSITIONS = {
    "opening": {"system": "briefed", "user": "asked"},
    "briefed": {"user": "asked"},
    "asked": {"assistant": "answered"},
    "answered": {"user": "asked", "tool": "consulted"},
    "consulted": {"tool": "consulted", "assistant": "answered"},
}

_TURNS_PER_CHUNK = 1024
_REJECT_STATE = -1


@dataclass(frozen=True)
class ChatTemplate:
    """The turn format, allowed role transitions and loss mask settings for a chat model.

    A turn is ``turn_start``, role, ``role_end``, text, ``turn_end``, ``separator``. Inside roles and texts, the turn
    markers, any ``controls`` and ``escape`` itself are each replaced by ``escape``, an index and a semicolon.
    """

    turn_start: str
    role_end: str
    turn_end: str
    separator: str = ""
    controls: tuple[str, ...] = ()
    escape: str = "\N{SYMBOL FOR ESCAPE}"
    transitions: Mapping[str, Mapping[str, str]] = field(
        default_factory=lambda: ROLE_TRANSITIONS
    )
    final_states: tuple[str, ...] = ("answered",)
    loss_roles: tuple[str, ...] = ("assistant",)
    loss_on_turn_end: bool = False

    def __post_init__(self) -> None:
        target_states = {
            state for edges in self.transitions.values() for state in edges.values()
        }
        if not target_states or not (target_states | set(self.final_states)) <= set(
            self.transitions
        ):
            raise ValueError(
                "the transitions must have a move, and list every state that is reached or final"
            )
        if not re.fullmatch("[^0-9;]", self.escape):
            raise ValueError(
                "the escape must be one character other than a digit or a semicolon"
            )
        for reserved in self.reserved_in_roles[1:]:
            if not re.match("[^0-9;]", reserved) or self.escape in reserved:
                raise ValueError(
                    f"escaping could itself produce the control string {reserved!r}"
                )
        if any(
            self.turn_start.startswith(self.turn_start[i:])
            for i in range(1, len(self.turn_start))
        ):
            raise ValueError("turn_start must not end the way it begins")

    @property
    def reserved_in_texts(self) -> tuple[str, ...]:
        """Strings to escape in a text, ordered by escape index."""
        return (self.escape, self.turn_start, self.turn_end, *self.controls)

    @property
    def reserved_in_roles(self) -> tuple[str, ...]:
        """Strings to escape in a role: ``reserved_in_texts`` plus the first character of ``role_end``."""
        return (*self.reserved_in_texts, self.role_end[:1])


CHATML = ChatTemplate(
    "<|im_start|>", "\n", "<|im_end|>", separator="\n", controls=("<|endoftext|>",)
)


def turn_segments(turns: DataFrame, template: ChatTemplate = CHATML) -> DataFrame:
    """Return the ``segments`` (``text``, ``loss``) and sort key ``order`` of each turn, without a shuffle."""
    is_loss_role = f"array_contains(CAST(array({sql_literal_list(template.loss_roles)}) AS array<string>), role)"
    role = _escape("role", template.reserved_in_roles)
    segment_exprs = (
        (
            f"concat({sql_literal(template.turn_start)}, {role}, {sql_literal(template.role_end)})",
            "false",
        ),
        (_escape("text", template.reserved_in_texts), is_loss_role),
        (
            sql_literal(template.turn_end),
            is_loss_role if template.loss_on_turn_end else "false",
        ),
        (sql_literal(template.separator), "false"),
    )
    segments = ", ".join(
        f"named_struct('text', {text}, 'loss', {loss})" for text, loss in segment_exprs
    )
    return _fill_nulls(turns).selectExpr(
        "conv_id",
        "struct(turn IS NULL AS unnumbered, turn, role) AS order",
        f"array({segments}) AS segments",
    )


def check_turn_order(turns: DataFrame, template: ChatTemplate = CHATML) -> DataFrame:
    """Validate each conversation's role order, returning ``conv_id``, ``accepted_turns`` and ``problem``.

    ``problem`` is ``out_of_order`` if the state machine rejects a turn, ``unfinished`` if it doesn't end in a final
    state, and null otherwise. No task needs a whole conversation: each chunk of turns is evaluated from every possible
    start state, and the chunk results are then composed in order.
    """
    states = list(template.transitions)
    roles = sorted({role for edges in template.transitions.values() for role in edges})

    def next_states(role: str) -> str:
        state_edges = template.transitions.values()
        return sql_literal_list(
            states.index(edges[role]) if role in edges else _REJECT_STATE
            for edges in state_edges
        )

    def state_struct(state: str, accepted: str) -> str:
        return f"named_struct('state', {state}, 'accepted', {accepted})"

    transition_map = f"map({', '.join(f'{sql_literal(role)}, array({next_states(role)})' for role in roles)})"
    next_state = f"coalesce(get(try_element_at({transition_map}, spoken.role), run.state), {_REJECT_STATE})"
    turn_step = state_struct(
        next_state, f"run.accepted + int({next_state} != {_REJECT_STATE})"
    )
    chunks = summarise(
        _fill_nulls(turns),
        ["conv_id", f"turn DIV {_TURNS_PER_CHUNK} AS stretch"],
        "sort_array(collect_list(struct(turn, role))) AS speakers",
    ).selectExpr(
        "conv_id",
        "stretch",
        f"""transform(sequence(0, {len(states) - 1}),
            entry -> aggregate(speakers, {state_struct("entry", "0L")}, (run, spoken) -> {turn_step})) AS outcomes""",
    )

    sorted_chunks = "sort_array(collect_list(struct(stretch IS NULL AS unnumbered, stretch, outcomes)))"
    outcome = "next.outcomes[run.state]"
    chunk_step = f"if(run.state = {_REJECT_STATE}, run, {state_struct(f'{outcome}.state', f'run.accepted + {outcome}.accepted')})"
    final_states = f"CAST(array({sql_literal_list(map(states.index, template.final_states))}) AS array<int>)"
    result_expr = f"aggregate({sorted_chunks}, {state_struct('0', '0L')}, (run, next) -> {chunk_step}) AS run"
    return summarise(chunks, ["conv_id"], result_expr).selectExpr(
        "conv_id",
        "run.accepted AS accepted_turns",
        f"""CASE WHEN run.state = {_REJECT_STATE} THEN 'out_of_order'
            WHEN NOT array_contains({final_states}, run.state) THEN 'unfinished' END AS problem""",
    )


def format_chats(turns: DataFrame, template: ChatTemplate = CHATML) -> DataFrame:
    """Build one example per conversation: ``conv_id``, ``text``, ``segments``, ``accepted_turns``, ``problem``.

    Each example is a single row, so it must fit in a task's memory. For larger conversations, use ``turn_segments`` and
    ``check_turn_order``, which have no such limit.
    """
    raw_text = _unescape("part.segments[1].text", template.reserved_in_texts)
    sorted_parts = f"sort_array(transform(collect_list(part), part -> struct(part.order, {raw_text} AS said, part.segments)))"
    parts = turn_segments(turns, template).selectExpr(
        "conv_id", "struct(order, segments) AS part"
    )
    examples = summarise(
        parts.unionByName(check_turn_order(turns, template), allowMissingColumns=True),
        ["conv_id"],
        f"flatten({sorted_parts}.segments) AS segments",
        "max(accepted_turns) AS accepted_turns",
        "max(problem) AS problem",
    )
    return examples.selectExpr(
        "conv_id",
        "array_join(segments.text, '') AS text",
        "segments",
        "accepted_turns",
        "problem",
    )


def parse_chats(examples: DataFrame, template: ChatTemplate = CHATML) -> DataFrame:
    """Parse the output of ``format_chats``, adding ``turns`` (``role``, ``text``) and ``loss_text``."""
    role = f"substring_index(written, {sql_literal(template.role_end)}, 1)"
    header_length = f"length({role}) + {len(template.role_end)}"
    suffix_length = len(template.turn_end + template.separator)
    body = f"substring(written, {header_length} + 1, length(written) - ({header_length}) - {suffix_length})"
    turn = f"""named_struct('role', {_unescape(role, template.reserved_in_roles)},
        'text', {_unescape(body, template.reserved_in_texts)})"""
    formatted_turns = f"filter(split(text, {sql_literal(re.escape(template.turn_start))}), (piece, place) -> place > 0)"
    loss_text = "array_join(filter(segments, segment -> segment.loss).text, '')"
    return examples.selectExpr(
        "*",
        f"transform({formatted_turns}, written -> {turn}) AS turns",
        f"{_unescape(loss_text, template.reserved_in_texts)} AS loss_text",
    )


def _fill_nulls(turns: DataFrame) -> DataFrame:
    return turns.selectExpr(
        "conv_id", "turn", "coalesce(role, '') AS role", "coalesce(text, '') AS text"
    )


def _escape_pairs(reserved: tuple[str, ...]) -> list[tuple[str, str]]:
    return [
        (sql_literal(token), sql_literal(f"{reserved[0]}{index};"))
        for index, token in enumerate(reserved)
    ]


def _escape(text: str, reserved: tuple[str, ...]) -> str:
    return reduce(
        lambda acc, pair: f"replace({acc}, {pair[0]}, {pair[1]})",
        _escape_pairs(reserved),
        text,
    )


def _unescape(text: str, reserved: tuple[str, ...]) -> str:
    return reduce(
        lambda acc, pair: f"replace({acc}, {pair[1]}, {pair[0]})",
        reversed(_escape_pairs(reserved)),
        text,
    )
