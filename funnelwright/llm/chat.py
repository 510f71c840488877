"""Format conversations for training with a declarative chat template, validating role order with a state machine."""

import re
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelwright.llm.frames import join_results
from funnelwright.sources.workspace import materialize

# Conversations are validated in chunks of this many turn numbers, so that a very long one is split across many tasks.
TURNS_PER_STRETCH = 1024

_ROLE_AND_TEXT = re.compile(r"((?:[^\\\n]++|\\.)*+)\n?(.*)", re.S)
_ESCAPED = re.compile(r"\\(.)", re.S)


@dataclass(frozen=True)
class ChatTemplate:
    """Defines how turns are serialized and which role transitions are valid.

    A turn is serialized as ``opening``, the role, a newline, the text, ``closing`` and a newline. Text from the
    ``learned`` roles contributes to the loss, as does its closing marker if ``learn_closing`` is set.

    The state machine's state is the previous turn's role, or None at the start. ``transitions`` maps each state to
    the roles allowed next, and a conversation is complete if it ends in one of the ``final`` states.

    Roles and texts are escaped by doubling backslashes and inserting a backslash after the first character of any
    marker or ``reserved`` string. This prevents text from injecting a turn and makes serialization reversible.
    """

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<|endoftext|>",)
    learned: tuple[str, ...] = ("assistant",)
    learn_closing: bool = False
    final: tuple[str, ...] = ("assistant",)
    transitions: Mapping[str | None, tuple[str, ...]] = field(
        default_factory=lambda: {
            None: ("system", "user"),
            "system": ("user",),
            "user": ("assistant",),
            "assistant": ("user", "tool"),
            "tool": ("assistant", "tool"),
        }
    )

    def __post_init__(self) -> None:
        first_chars = {control[:1] for control in self.controls} | {"\\"}
        if any(
            len(control) < 2 or control[0] in "\\\n" or first_chars & set(control[1:])
            for control in self.controls
        ):
            raise ValueError(
                "a control string needs two characters, no backslash and a first that recurs in none"
            )

    @property
    def controls(self) -> tuple[str, ...]:
        return self.opening, self.closing, *self.reserved

    def escaped(self, text: Column) -> Column:
        control_pattern = "|".join(rf"\Q{control}\E" for control in self.controls)
        return F.regexp_replace(text, rf"(?s)(?=\\|{control_pattern}).", r"$0\\")

    def unescaped(self, text: Column) -> Column:
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def segments(self, role: Column, text: Column) -> Column:
        """Serialize one turn as an array of structs with ``text`` and ``loss`` fields."""
        escaped_role = F.replace(self.escaped(role), F.lit("\n"), F.lit("\\\n"))
        in_loss = role.isin(*self.learned)
        parts = [
            (F.concat(F.lit(self.opening), escaped_role, F.lit("\n")), F.lit(False)),
            (self.escaped(text), in_loss),
            (F.lit(self.closing), in_loss & F.lit(self.learn_closing)),
            (F.lit("\n"), F.lit(False)),
        ]
        return F.array(
            *(F.struct(part.alias("text"), loss.alias("loss")) for part, loss in parts)
        )

    def read(self, chunks: Iterable[str]) -> Iterator[tuple[str, str]]:
        """Parse a serialized conversation into (role, text) pairs, regardless of where chunk boundaries fall."""
        marker_pattern = re.compile(
            f"({re.escape(self.opening)}|{re.escape(self.closing)})"
        )
        buffer = ""
        in_turn = False
        for chunk in chunks:
            *complete_parts, buffer = marker_pattern.split(buffer + chunk)
            for content, marker in zip(complete_parts[::2], complete_parts[1::2]):
                if in_turn:
                    yield tuple(
                        _ESCAPED.sub(r"\1", part)
                        for part in _ROLE_AND_TEXT.match(content).groups()
                    )
                in_turn = marker == self.opening

    def allows(self, state: Column, role: Column) -> Column:
        """Whether the transition from ``state`` to ``role`` is valid."""
        is_allowed = F.lit(False)
        for from_state, next_roles in self.transitions.items():
            is_allowed |= state.eqNullSafe(from_state) & role.isin(*next_roles)
        return is_allowed


DEFAULT_TEMPLATE = ChatTemplate()


def format_turns(
    conversations_df: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Format each turn, keeping ``conv_id``, ``turn`` and ``role`` and replacing ``text`` with ``segments``.

    Concatenating a conversation's segments in turn order gives its training text. The added ``in_order`` column is
    false for an invalid transition; that turn is still formatted, and validation continues from its role. Texts are
    never sorted and no conversation is collected into a single row, so conversations and texts can be of any length.

    Null roles and texts are treated as empty strings. Null turn numbers sort last, and ties are broken by role and
    then text. Rows with the same turn number and role, including duplicates, are separate turns but are flagged
    together. Rows with a null ``conv_id`` form one conversation. Other columns are ignored, and empty input gives an
    empty result.
    """
    role, text = (F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    turns_df = conversations_df.select(
        F.struct("conv_id", "turn", role).alias("step"), text
    )
    return join_results(
        turns_df, _find_invalid_transitions(turns_df, template), ["step"]
    ).select(
        "step.*",
        F.col("is_violation").isNull().alias("in_order"),
        template.segments(F.col("step.role"), F.col("text")).alias("segments"),
    )


def filter_valid_conversations(
    turns_df: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Return the ``conv_id`` of each formatted conversation that has only valid transitions and ends in a final state.

    Turns are ordered as in ``format_turns``, and those with a null ``conv_id`` are validated as one conversation. Texts
    and other columns are not read, and empty input gives an empty result.
    """
    last_role = F.max(F.struct(F.col("turn").isNull(), "turn", "role"))["role"]
    is_accepted = F.min("in_order") & last_role.isin(*template.final)
    return (
        turns_df.groupBy("conv_id")
        .agg(is_accepted.alias("accepted"))
        .filter("accepted")
        .select("conv_id")
    )


def _find_invalid_transitions(turns_df: DataFrame, template: ChatTemplate) -> DataFrame:
    """Run the state machine over every conversation and return each ``step`` with an invalid transition.

    Chunks are validated in parallel, each starting from the last state of the preceding chunk.
    """
    role = F.col("step.role")
    chunk_id = F.coalesce(
        F.floor(F.col("step.turn") / TURNS_PER_STRETCH), F.lit((1 << 63) - 1)
    )
    steps_df = (
        turns_df.groupBy("step")
        .count()
        .withColumn("stretch", F.struct("step.conv_id", chunk_id.alias("number")))
    )
    chunk_window = Window.partitionBy("stretch").orderBy("step")
    transitions_df = steps_df.withColumns(
        {
            "state": F.lag(role).over(chunk_window),
            "is_exit": F.lead(role).over(chunk_window).isNull(),
        }
    )
    is_allowed = template.allows(F.col("state"), role) & (
        (F.col("count") == 1) | template.allows(role, role)
    )
    transitions_df = materialize(
        transitions_df.filter(F.col("state").isNull() | F.col("is_exit") | ~is_allowed),
        "steps",
    )

    boundaries_df = transitions_df.filter(F.col("state").isNull() | F.col("is_exit"))
    previous_role = F.lag(role).over(
        Window.partitionBy("step.conv_id").orderBy("stretch", "step")
    )
    chunk_starts_df = (
        boundaries_df.withColumn("entry", previous_role)
        .filter(F.col("state").isNull())
        .withColumn("state", F.col("entry"))
    )
    candidates_df = transitions_df.filter(F.col("state").isNotNull()).unionByName(
        chunk_starts_df.drop("entry")
    )
    return candidates_df.filter(~is_allowed).select(
        "step", F.lit(True).alias("is_violation")
    )
