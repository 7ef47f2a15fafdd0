"""Chat template grammar, with a turn renderer and a deterministic parser.

    conversation = turn*
    turn         = opening role separator text closing newline

Within a role or text, a backslash, `u` and four hex digits encode a character. A control string is
escaped by encoding its first character this way, so it no longer appears literally in the field.
"""

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

_ESCAPE = re.compile(r"\\u([0-9a-f]{4})")


class Turn(NamedTuple):
    """The role and text of one conversation turn."""

    role: str
    text: str


class ParsedTurn(NamedTuple):
    """A parsed turn and the offsets of its text in the rendered string."""

    turn: Turn
    start: int
    end: int


class ChatSyntaxError(ValueError):
    """Raised when a string does not match the template's grammar."""


class ChatTemplate(NamedTuple):
    """The control strings that open a turn, separate its role from its text, and close it."""

    opening: str = "### "
    separator: str = ":\n"
    closing: str = "</turn>"

    def parse(self, rendered: str) -> Iterator[ParsedTurn]:
        """Parse turns from left to right without backtracking."""
        pos = 0
        while pos < len(rendered):
            role_start = self._expect(rendered, pos, self.opening)
            role_end = self._field_end(rendered, role_start, self.separator)
            start = role_end + len(self.separator)
            end = self._field_end(rendered, start, self.closing)
            pos = self._expect(rendered, end, f"{self.closing}\n")
            turn = Turn(
                unescape(rendered[role_start:role_end]), unescape(rendered[start:end])
            )
            yield ParsedTurn(turn, start, end)

    def render(self, turn: Turn) -> tuple[str, ParsedTurn]:
        """Render a turn with the least escaping needed to round-trip through the parser.

        Tries no escaping, then escapes the turn markers, then also anything that looks like an
        escape sequence or would terminate the role.
        """
        markers = (self.opening, self.closing)
        escape_levels = (
            ((), ()),
            (markers, markers),
            ((*markers, "\\u", self.separator[0]), (*markers, "\\u")),
            (
                ("\\", *(control[0] for control in self)),
                ("\\", self.opening[0], self.closing[0]),
            ),
        )
        for role_conflicts, text_conflicts in escape_levels:
            role = _escape(turn.role, role_conflicts)
            text = _escape(turn.text, text_conflicts)
            rendered = f"{self.opening}{role}{self.separator}{text}{self.closing}\n"
            try:
                parsed_turns = list(self.parse(rendered))
            except ChatSyntaxError:
                continue
            if [parsed.turn for parsed in parsed_turns] == [turn]:
                return rendered, parsed_turns[0]
        raise ValueError(f"the control strings of {self} clash with its escapes")

    def _field_end(self, rendered: str, start: int, terminator: str) -> int:
        end = rendered.find(terminator, start)
        if end < 0:
            raise ChatSyntaxError(f"no {terminator!r} after position {start}")
        if any(
            rendered.find(marker, start, end) >= 0
            for marker in (self.opening, self.closing)
        ):
            raise ChatSyntaxError(f"a marker within the field at position {start}")
        return end

    @staticmethod
    def _expect(rendered: str, pos: int, expected: str) -> int:
        if not rendered.startswith(expected, pos):
            raise ChatSyntaxError(f"no {expected!r} at position {pos}")
        return pos + len(expected)


CHATML = ChatTemplate("<|im_start|>", "\n", "<|im_end|>")


def unescape(field: str) -> str:
    """Decode the escape sequences in a rendered role or text."""
    return _ESCAPE.sub(lambda match: chr(int(match[1], 16)), field)


def _escape(field: str, conflicts: Sequence[str]) -> str:
    if not conflicts:
        return field
    first_char_pattern = f"(?s)(?={'|'.join(map(re.escape, conflicts))})."
    return re.sub(first_char_pattern, lambda match: f"\\u{ord(match[0]):04x}", field)
