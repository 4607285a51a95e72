"""A declarative chat template: the role state machine, turn markers, and marker escaping."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_replace, replace

_ESCAPE = "\\"


@dataclass(frozen=True)
class Role:
    """A state in the role state machine: its allowed next roles and the segments to train on.

    ``loss`` lists any of ``header``, ``content`` and ``footer``.
    """

    followed_by: tuple[str, ...]
    may_start: bool = False
    may_end: bool = False
    loss: tuple[str, ...] = ()


ROLES = {
    "system": Role(followed_by=("user",), may_start=True),
    "user": Role(followed_by=("assistant",), may_start=True),
    "assistant": Role(followed_by=("user", "tool"), may_end=True, loss=("content",)),
    "tool": Role(followed_by=("assistant", "tool")),
}


@dataclass(frozen=True)
class ChatTemplate:
    """The format of a conversation: ``begin``, then its turns, then ``end``.

    A turn is a header (``turn_start``, the role, ``role_end``), its content, and the footer
    ``turn_end``. These markers and the ``reserved`` strings never occur in an escaped role or text.
    """

    roles: Mapping[str, Role] = field(default_factory=ROLES.copy)
    begin: str = "<s>"
    turn_start: str = "<|im_start|>"
    role_end: str = "<|im_sep|>"
    turn_end: str = "<|im_end|>"
    end: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]", "<|endoftext|>")

    def __post_init__(self):
        if not (self.turn_start and self.role_end and self.turn_end):
            raise ValueError("a turn needs all three of its markers")
        if any(len(control) < 2 or _ESCAPE in control for control in self.controls):
            raise ValueError(
                "control strings need two characters or more, and no backslash"
            )
        if unknown := {n for role in self.roles.values() for n in role.followed_by} - {
            *self.roles
        }:
            raise ValueError(
                f"roles that are followed but not declared: {sorted(unknown)}"
            )

    @property
    def controls(self) -> list[str]:
        markers = (self.begin, self.turn_start, self.role_end, self.turn_end, self.end)
        return [control for control in (*markers, *self.reserved) if control]

    def escape(self, text: Column) -> Column:
        """Double each backslash, then insert one after the first character of each control string.

        A control string prefix at the end of the text is also escaped, since the marker that
        follows might complete it.
        """
        prefixes = {
            control[:n] for control in self.controls for n in range(1, len(control))
        }
        control_pattern = "|".join(map(re.escape, self.controls))
        prefix_pattern = "|".join(map(re.escape, sorted(prefixes)))
        first_chars = "".join(
            sorted({re.escape(control[0]) for control in self.controls})
        )
        backslashes_escaped = replace(text, lit(_ESCAPE), lit(2 * _ESCAPE))
        pattern = (
            rf"(?s)(?=[{first_chars}])(?={control_pattern}|(?:{prefix_pattern})\z)."
        )
        return regexp_replace(backslashes_escaped, pattern, r"$0\\")

    def unescape(self, text: str) -> str:
        return re.sub(r"\\(\\?)", r"\1", text)

    def parse(self, formatted: str) -> tuple[list[tuple[str, str]], str]:
        """Return the (role, text) pair of each complete turn, and the unparsed remainder."""
        turns, offset = [], 0
        while (start := formatted.find(self.turn_start, offset)) >= 0:
            role_start = start + len(self.turn_start)
            role_end = formatted.find(self.role_end, role_start)
            text_start = role_end + len(self.role_end)
            if (
                role_end < 0
                or (text_end := formatted.find(self.turn_end, text_start)) < 0
            ):
                break
            role = formatted[role_start:role_end]
            text = formatted[text_start:text_end]
            turns.append((self.unescape(role), self.unescape(text)))
            offset = text_end + len(self.turn_end)
        return turns, formatted[offset:]
