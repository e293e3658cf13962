"""Chat template grammar, with a renderer and a parser that validates the rendered output.

    conversation = turn*
    turn         = opening(role) content closing(role)
                 | ROLE content TEXT content END          for roles without dedicated markers
    content      = (backslash escapable | any character that does not start a control string)*

The escapable characters are the backslash and the first character of each control string.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence
from itertools import accumulate, chain
from typing import NamedTuple

# Opening and closing control strings per role, and the three fallback markers for any other role.
MARKERS = {
    "system": ("<<SYS>>", "<</SYS>>"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("<s>", "</s>"),
}
OTHER_MARKERS = ("<<ROLE>>", "<<TEXT>>", "<</ROLE>>")


class Turn(NamedTuple):
    """A single message in a conversation."""

    role: str
    text: str


class ParsedTurn(NamedTuple):
    """A turn with the ``span`` of its escaped text and the ``end`` offset of its closing marker."""

    turn: Turn
    span: tuple[int, int]
    end: int


class GrammarError(ValueError):
    """Raised when text does not conform to the template's grammar."""


class ChatTemplate:
    """Renders and parses conversations. Control strings must not contain backslashes or each other."""

    def __init__(
        self,
        markers: Mapping[str, tuple[str, str]] = MARKERS,
        other_markers: tuple[str, str, str] = OTHER_MARKERS,
    ) -> None:
        self._markers = dict(markers)
        self._other = other_markers
        self._roles = {opening: role for role, (opening, _) in markers.items()}
        control_strings = sorted({*chain(*markers.values()), *other_markers})
        if (
            len({*self._roles, other_markers[0]}) <= len(markers)
            or any("\\" in control for control in control_strings)
            or any(a != b and a in b for a in control_strings for b in control_strings)
        ):
            raise ValueError("the template's control strings are ambiguous")

        control_pattern = "|".join(map(re.escape, control_strings))
        escapable_pattern = (
            "["
            + re.escape("".join(sorted({"\\", *(c[0] for c in control_strings)})))
            + "]"
        )
        self._token = re.compile(rf"\\{escapable_pattern}|({control_pattern})")
        self._escaped = re.compile(rf"\\({escapable_pattern})")
        # Escape levels: nothing, backslashes and control strings, or every escapable character.
        self._levels = [
            re.compile(p)
            for p in ("^(?!)", rf"(?=\\|{control_pattern})", f"(?={escapable_pattern})")
        ]

    def unescape(self, content: str) -> str:
        """Return a turn's content with backslash escapes resolved."""
        return self._escaped.sub(r"\1", content)

    def parse(self, formatted: str) -> Iterator[ParsedTurn]:
        """Yield the turns in one left-to-right pass. Raises ``GrammarError`` on malformed input."""
        control_tokens = (
            token for token in self._token.finditer(formatted) if token[1]
        )

        def parse_content(start: int, closing: str) -> tuple[str, tuple[int, int], int]:
            token = next(control_tokens, None)
            if not token or token[1] != closing:
                raise GrammarError(
                    f"the content at {start} does not end with {closing}"
                )
            end = token.start()
            return self.unescape(formatted[start:end]), (start, end), token.end()

        pos = 0
        while pos < len(formatted):
            opening = next(control_tokens, None)
            if not opening or opening.start() != pos:
                raise GrammarError(f"text outside any turn at {pos}")
            if opening[1] in self._roles:
                role, pos = self._roles[opening[1]], opening.end()
                closing = self._markers[role][1]
            elif opening[1] == self._other[0]:
                (role, _, pos), closing = (
                    parse_content(opening.end(), self._other[1]),
                    self._other[2],
                )
            else:
                raise GrammarError(f"{opening[1]} at {pos} opens no turn")
            text, span, pos = parse_content(pos, closing)
            yield ParsedTurn(Turn(role, text), span, pos)

    def render(self, turns: Sequence[Turn]) -> tuple[str, list[ParsedTurn], int]:
        """Return the formatted text, its parsed turns (matching ``turns``) and the escaped turn count.

        Turns are first rendered without escaping. Whenever a turn fails to round-trip through the
        parser, it is rendered again at the next escape level and parsing resumes from that turn.
        """
        escape_levels = [0] * len(turns)
        rendered_turns = [self._written(turn, 0) for turn in turns]
        n_valid = 0
        while (
            n_valid := n_valid
            + self._recovered(rendered_turns[n_valid:], turns[n_valid:])
        ) < len(turns):
            escape_levels[n_valid] += 1
            rendered_turns[n_valid] = self._written(
                turns[n_valid], escape_levels[n_valid]
            )
        formatted = "".join(rendered_turns)
        return (
            formatted,
            list(self.parse(formatted)),
            len(turns) - escape_levels.count(0),
        )

    def _written(self, turn: Turn, escape_level: int) -> str:
        role, text = (
            self._levels[escape_level].sub(r"\\", content) for content in turn
        )
        if turn.role in self._markers:
            return text.join(self._markers[turn.role])
        return f"{self._other[0]}{role}{self._other[1]}{text}{self._other[2]}"

    def _recovered(self, rendered_turns: Sequence[str], turns: Sequence[Turn]) -> int:
        """Count the leading turns that round-trip with the expected content and end offset."""
        count = 0
        expected = zip(turns, accumulate(map(len, rendered_turns)))
        try:
            for parsed, (turn, end) in zip(
                self.parse("".join(rendered_turns)), expected
            ):
                if (parsed.turn, parsed.end) != (turn, end):
                    break
                count += 1
        except GrammarError:
            return count
        return count
