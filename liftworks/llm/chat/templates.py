"""Chat templates: functions that render a conversation's turns as text."""

import re
from collections.abc import Callable, Sequence
from typing import NamedTuple


class Turn(NamedTuple):
    role: str
    text: str


Template = Callable[[Sequence[Turn]], str]

BEGIN = "<s>"

# Opening and closing markers. Other roles are named explicitly and close like an assistant turn.
_ROLE_MARKERS = {
    "system": ("[SYSTEM]", "[/SYSTEM]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("", "</s>"),
}
CONTROL_STRINGS = (
    BEGIN,
    "</s>",
    "[SYSTEM]",
    "[/SYSTEM]",
    "[INST]",
    "[/INST]",
    "[ROLE]",
    "[/ROLE]",
)

_CONTROL_PATTERN = re.compile(f"({'|'.join(map(re.escape, CONTROL_STRINGS))})")
_ROLE_BY_CLOSING_MARKER = {
    closing: role for role, (_, closing) in _ROLE_MARKERS.items()
}

# Matches the first character of a control string, plus any backslashes between it and the rest.
_ESCAPABLE_PATTERN = re.compile(
    "|".join(
        rf"{re.escape(text[0])}\\*+(?={re.escape(text[1:])})"
        for text in CONTROL_STRINGS
    )
)


def escape(text: str) -> str:
    r"""Escape control strings with a backslash, as in ``<\/s>``. Already escaped ones get another
    backslash so that escaping is reversible. All other text is unchanged."""
    return (
        _ESCAPABLE_PATTERN.sub(r"\g<0>\\", text) if "<" in text or "[" in text else text
    )


def unescape(text: str) -> str:
    return _ESCAPABLE_PATTERN.sub(lambda match: match[0].removesuffix("\\"), text)


def instruction_template(turns: Sequence[Turn]) -> str:
    """Render ``<s>[SYSTEM]...[/SYSTEM][INST]...[/INST]...</s>``, escaped to prevent injection."""
    parts = [BEGIN]
    for role, text in turns:
        opening, closing = _ROLE_MARKERS.get(role) or (
            f"[ROLE]{escape(role)}[/ROLE]",
            "</s>",
        )
        parts += opening, escape(text), closing
    return "".join(parts)


def parse_instructions(formatted: str) -> list[Turn]:
    """Parse turns from a slice of ``instruction_template`` output made up of complete turns."""
    parts = _CONTROL_PATTERN.split(formatted)
    turns, custom_role = [], None
    for text, marker in zip(parts[::2], parts[1::2]):
        if marker == "[/ROLE]":
            custom_role = unescape(text)
        elif marker in _ROLE_BY_CLOSING_MARKER:
            role = (
                _ROLE_BY_CLOSING_MARKER[marker] if custom_role is None else custom_role
            )
            turns.append(Turn(role, unescape(text)))
            custom_role = None
    return turns
