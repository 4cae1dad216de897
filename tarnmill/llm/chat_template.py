r"""A chat template and its deterministic parser.

    conversation = { "<|im_start|>" role "\n" text "<|im_end|>" "\n" }

Roles and texts must not contain a control token (any `<|name|>`), and roles must not contain a
newline. A backslash after the `<` escapes a control token; the parser removes one such backslash.
In a role, `\n` encodes a newline and `\\` a backslash.
"""

import re
from collections.abc import Sequence
from typing import NamedTuple

START, END = "<|im_start|>", "<|im_end|>\n"
CONTROL_TOKEN_PATTERN = re.compile(r"<\|\w+\|>")
ESCAPE_PATTERN = re.compile(r"<(?=\\*\|\w+\|>)")
UNESCAPE_PATTERN = re.compile(r"<\\(?=\\*\|\w+\|>)")
ROLE_ESCAPES = {"\\\\": "\\", "\\n": "\n"}


class Turn(NamedTuple):
    role: str
    text: str


class RenderedChat(NamedTuple):
    """The rendered `text`, the span of each turn's text, and the number of escaped fields."""

    text: str
    spans: list[tuple[int, int]]
    n_escaped: int


class ChatParseError(ValueError):
    """Raised when text cannot be parsed as a sequence of turns."""


def render(turns: Sequence[Turn]) -> RenderedChat:
    """Render turns so that they round-trip through `parse`, escaping only where needed."""
    parts, spans, length, n_escaped = [], [], 0, 0
    for turn in turns:
        escaped = _escape_turn_if_needed(turn)
        parts.append(_format_turn(escaped))
        length += len(parts[-1])
        spans.append((length - len(END) - len(escaped.text), length - len(END)))
        n_escaped += (escaped.role != turn.role) + (escaped.text != turn.text)
    text = "".join(parts)
    if not _parses_to(text, turns):
        raise ChatParseError(
            "the formatted conversation does not read back as its turns"
        )
    return RenderedChat(text, spans, n_escaped)


def parse(text: str) -> list[Turn]:
    """Parse rendered text into unescaped turns."""
    turns, position = [], 0
    while position < len(text):
        end_match = CONTROL_TOKEN_PATTERN.search(text, position + len(START))
        if not (text.startswith(START, position) and end_match):
            raise ChatParseError(f"no whole turn starts at {position}")
        role, line_break, content = text[
            position + len(START) : end_match.start()
        ].partition("\n")
        if not (line_break and text.startswith(END, end_match.start())):
            raise ChatParseError(f"the turn that starts at {position} is malformed")
        role = re.sub(r"\\[\\n]", lambda match: ROLE_ESCAPES[match[0]], role)
        turns.append(Turn(unescape(role), unescape(content)))
        position = end_match.start() + len(END)
    return turns


def escape(text: str) -> str:
    return ESCAPE_PATTERN.sub(r"<\\", text)


def unescape(text: str) -> str:
    return UNESCAPE_PATTERN.sub("<", text)


def _escape_turn_if_needed(turn: Turn) -> Turn:
    """Return the turn unchanged if it round-trips; otherwise escape as few fields as possible."""
    if _parses_to(_format_turn(turn), [turn]):
        return turn
    role = escape(turn.role).replace("\\", "\\\\").replace("\n", "\\n")
    text = escape(turn.text)
    variants = Turn(turn.role, text), Turn(role, turn.text), Turn(role, text)
    return next(
        variant for variant in variants if _parses_to(_format_turn(variant), [turn])
    )


def _format_turn(turn: Turn) -> str:
    return f"{START}{turn.role}\n{turn.text}{END}"


def _parses_to(text: str, turns: Sequence[Turn]) -> bool:
    try:
        return parse(text) == list(turns)
    except ChatParseError:
        return False
