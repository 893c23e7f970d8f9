"""A chat template as a grammar, with its renderer and its parser as SQL expressions.

    conversation = begin, turn*
    turn         = opener, body, closer                      for a role that the template knows
                 | [role_mark, body], opener, body, closer   for any other role, or none
    body         = any text without a control string

A backslash after its first character breaks a control string inside a body: ``<\\/s>``. Reading
takes one such backslash away, so text that already looks escaped must be given one more.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from itertools import permutations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

from loadbay.errors import ConfigError
from loadbay.llm.expressions import let

DEFAULT_ROLES = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[RESP]", "</s>"),
}


@dataclass(frozen=True)
class ChatTemplate:
    """The control strings of a format: an opener and a closer for each role."""

    begin: str = "<s>"
    roles: Mapping[str, tuple[str, str]] = field(default_factory=DEFAULT_ROLES.copy)
    role_mark: str = "[ROLE]"
    other: tuple[str, str] = ("[TEXT]", "[/TEXT]")

    def __post_init__(self) -> None:
        controls = self.control_strings
        openers = [
            self.role_mark,
            self.other[0],
            *(pair[0] for pair in self.roles.values()),
        ]
        if min(map(len, controls)) < 2 or any("\\" in control for control in controls):
            raise ConfigError(
                "a control string needs two characters or more, and no backslash"
            )
        firsts = {control[0] for control in controls}
        if (
            len(set(openers)) < len(openers)
            or any(firsts & set(control[1:]) for control in controls)
            or any(one.startswith(other) for one, other in permutations(controls, 2))
        ):
            raise ConfigError(
                "the template is ambiguous: control strings repeat or can overlap"
            )

    @property
    def control_strings(self) -> list[str]:
        marks = [mark for pair in (*self.roles.values(), self.other) for mark in pair]
        return list(dict.fromkeys([self.begin, self.role_mark, *marks]))

    def escapes(self) -> list[Callable[[Column], Column]]:
        """Ever stronger treatments of a body: none, control strings, also their look-alikes."""
        controls = self._any_control("{first}(?={rest})")
        look_alikes = self._any_control(r"{first}(?=\\*+{rest})")
        return [
            lambda body: body,
            lambda body: regexp_replace(body, controls, r"$0\\"),
            lambda body: regexp_replace(body, look_alikes, r"$0\\"),
        ]

    def unescape(self, body: Column) -> Column:
        escaped = self._any_control(r"{first}(?=\\++{rest})")
        plain = regexp_replace(body, rf"({escaped})\\", "$1")
        return when(body.contains("\\"), plain).otherwise(body)

    def frame(
        self, role: Column, text: Column, escape: Callable[[Column], Column]
    ) -> Column:
        """A turn's ``head``, ``body`` and ``tail``, which side by side are its rendering."""
        named = concat_ws(
            "", concat(lit(self.role_mark), escape(role)), lit(self.other[0])
        )
        heads = [when(role == name, opener) for name, (opener, _) in self.roles.items()]
        tails = [when(role == name, closer) for name, (_, closer) in self.roles.items()]
        return struct(
            coalesce(*heads, named).alias("head"),
            escape(text).alias("body"),
            coalesce(*tails, lit(self.other[1])).alias("tail"),
        )

    def parse(self, rendered: Column) -> Column:
        """The ``role`` and ``text`` of each turn; null if the text is not in the grammar.

        One pass from left to right: each turn starts where the last ended, and a body ends at the
        first control string, which must be the right closer.
        """
        body = f"(?>.*?(?={self._any_control('{first}{rest}')}))"
        pairs = (*self.roles.values(), self.other)
        turns = [
            re.escape(opener) + body + re.escape(closer) for opener, closer in pairs
        ]
        turns[-1] = f"(?:{re.escape(self.role_mark)}{body})?{turns[-1]}"
        content = substr(rendered, lit(len(self.begin) + 1))
        found = regexp_extract_all(content, lit(rf"(?s)\G(?:{'|'.join(turns)})"), 0)

        def read(parts: Column) -> Column:
            is_whole = concat_ws("", lit(self.begin), parts) == rendered
            return when(is_whole, transform(parts, lambda part: self._read_turn(part)))

        return let(found, read)

    def _read_turn(self, part: Column) -> Column:
        def turn(role: Column, head_length: Column, closer: str) -> Column:
            body = substr(
                part, head_length + 1, length(part) - head_length - len(closer)
            )
            return struct(role.alias("role"), let(body, self.unescape).alias("text"))

        known = [
            when(part.startswith(opener), turn(lit(name), lit(len(opener)), closer))
            for name, (opener, closer) in self.roles.items()
        ]
        opener, closer = self.other
        naming = substring_index(part, opener, 1)
        name = let(substr(naming, lit(len(self.role_mark) + 1)), self.unescape)
        role = when(part.startswith(self.role_mark), name)
        return coalesce(*known, turn(role, length(naming) + len(opener), closer))

    def _any_control(self, form: str) -> str:
        controls = self.control_strings
        firsts = re.escape("".join(sorted({control[0] for control in controls})))
        forms = (
            form.format(first=re.escape(c[0]), rest=re.escape(c[1:])) for c in controls
        )
        return f"(?=[{firsts}])(?:{'|'.join(forms)})"
