"""Chat formatting: turns of conversations become training text with a loss flag for every segment.

A ``ChatTemplate`` declares the control strings around a turn and a finite-state machine whose states are
the roles.  Each turn moves the machine from the role before it to its own, and emits three segments: the
turn's header, its text and its end.  Only the text of learned roles counts for the loss.

Control strings that occur inside texts are escaped, so the formatted text can always be read back.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from types import MappingProxyType

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: State of the machine before the first turn.
START = ""


@dataclass(frozen=True)
class ChatTemplate:
    """Control strings, learned roles and the allowed order of turns.

    ``follows`` names the states from which a turn of each role may come; ``last`` the roles that may end
    a conversation.  Both control strings begin with the same character, which occurs in them once.
    """

    turn_start: str = "<|im_start|>"
    turn_end: str = "<|im_end|>"
    learned: tuple[str, ...] = ("assistant",)
    follows: Mapping[str, tuple[str, ...]] = field(default_factory=lambda: MappingProxyType({
        "system": (START,), "user": (START, "system", "assistant"), "assistant": ("user",)}))
    last: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        first = self.turn_start[0]
        if any(s[0] != first or s.count(first) > 1 or len(s) < 2 for s in (self.turn_start, self.turn_end)):
            raise ValueError("control strings must begin with one character that they hold only once")

    def _inside(self) -> str:
        return "|".join(re.escape(s[1:]) for s in (self.turn_start, self.turn_end))

    def escape(self, text: Column) -> Column:
        """Put one more backslash into every control string, behind its first character."""
        first = self.turn_start[0]
        return F.regexp_replace(text, rf"{re.escape(first)}(\\*)({self._inside()})", rf"{first}\\$1$2")

    def unescape(self, text: Column) -> Column:
        """The opposite of ``escape``."""
        first = self.turn_start[0]
        return F.regexp_replace(text, rf"{re.escape(first)}\\(\\*)({self._inside()})", rf"{first}$1$2")

    def header(self, role: Column) -> Column:
        """Start of a turn; line breaks and control characters in odd role names are percent-encoded."""
        for char in ("%", "\n", self.turn_start[0]):
            role = F.replace(role, F.lit(char), F.lit(f"%{ord(char):02X}"))
        return F.concat(F.lit(self.turn_start), role, F.lit("\n"))

    def role_of(self, header: Column) -> Column:
        """The role named by a turn's first line."""
        role = F.substring(header, len(self.turn_start) + 1, 1 << 30)
        for char in (self.turn_start[0], "\n", "%"):
            role = F.replace(role, F.lit(f"%{ord(char):02X}"), F.lit(char))
        return role

    def allows(self, before: Column, role: Column) -> Column:
        """Whether the machine has a step from state ``before`` to ``role``."""
        steps = [(before == b) & (role == r) for r, states in self.follows.items() for b in states]
        allowed = F.lit(False)
        for step in steps:
            allowed = allowed | step
        return allowed


CHATML = ChatTemplate()


def format_chats(turns: DataFrame, template: ChatTemplate = CHATML) -> DataFrame:
    """One row per conversation: ``conv_id, n_turns, segments, formatted, first_wrong_turn``.

    ``turns`` has ``conv_id, turn, role, text``.  Turns are ordered by ``turn`` (null first), then role and
    text; repeated rows stay, and a null role or text counts as empty.  ``segments`` are the parts of
    ``formatted`` in order, each with its ``loss`` flag.  ``first_wrong_turn`` is the place, from 1, of the
    first turn that the machine does not allow; one more than ``n_turns`` if the conversation ends too
    early; null if the order is right.  Conversations in a wrong order are formatted like any other.
    Other columns are ignored; an empty table gives no rows.  A conversation must fit into one value.
    """
    said = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    chats = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(said)).alias("turns"))

    def segments(turn: Column) -> Column:
        parts = [(template.header(turn["role"]), F.lit(False)),
                 (template.escape(turn["text"]), turn["role"].isin(*template.learned)),
                 (F.lit(template.turn_end + "\n"), F.lit(False))]
        return F.array(*[F.struct(text.alias("text"), loss.alias("loss")) for text, loss in parts])

    roles = F.col("turns.role")
    wrong = F.transform("turns", lambda turn, k: ~template.allows(
        F.when(k == 0, START).otherwise(F.get(roles, k - 1)), turn["role"]))
    wrong = F.concat(wrong, F.array(~F.element_at(roles, -1).isin(*template.last)))
    return (chats.select("conv_id", F.size("turns").alias("n_turns"),
                         F.flatten(F.transform("turns", segments)).alias("segments"),
                         F.nullif(F.array_position(wrong, True), F.lit(0)).alias("first_wrong_turn"))
            .select("conv_id", "n_turns", "segments", F.array_join("segments.text", "").alias("formatted"),
                    "first_wrong_turn"))


def read_turns(formatted: Column, template: ChatTemplate = CHATML) -> Column:
    """Roles and texts of a formatted conversation, as an array of structs."""
    parts = F.split(formatted, re.escape(template.turn_end + "\n"))

    def turn(part: Column) -> Column:
        header = F.substring_index(part, "\n", 1)
        text = F.substring(part, F.char_length(header) + 2, F.lit(1 << 30))
        return F.struct(template.role_of(header).alias("role"), template.unescape(text).alias("text"))

    return F.transform(F.slice(parts, F.lit(1), F.size(parts) - 1), turn)


def learned_text(segments: Column, template: ChatTemplate = CHATML) -> Column:
    """All text that counts for the loss, joined and without escapes."""
    learned = F.filter(segments, lambda s: s["loss"])
    return F.array_join(F.transform(learned, lambda s: template.unescape(s["text"])), "")
