"""Locate each turn in a template's output, treating the template as a black box.

The conversation is rendered incrementally: the first turn, then the first two, and so on. If each
output extends the previous one, the appended part is that turn's span. Otherwise the template
rewrites history (e.g. by dropping earlier reasoning), and turns are located in the final output.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from os.path import commonprefix
from typing import NamedTuple

from liftworks.llm.chat.templates import Template, Turn

# Two private-use characters, substituted for a turn's text to detect where a template places it.
_PROBES = "", ""


class Span(NamedTuple):
    """Code point ranges of a turn (including markers) and of its text (excluding them)."""

    start: int
    end: int
    text_start: int
    text_end: int


@dataclass(frozen=True)
class Rendering:
    text: str
    spans: list[Span]
    rewrites_history: bool


def render(
    template: Template, turns: Sequence[Turn], history: Sequence[Turn] = ()
) -> Rendering:
    """Render ``turns`` after ``history``, returning the added text and spans relative to it."""
    all_turns = [*history, *turns]
    output = template(history) if history else ""
    spans, rewrites_history = [], False
    for count in range(len(history) + 1, len(all_turns) + 1):
        previous = output
        output = template(all_turns[:count])
        rewrites_history |= not output.startswith(previous)
        if not rewrites_history:
            text_range = _find_text_range(
                template, all_turns[:count], count - 1, output, len(previous)
            )
            spans.append(Span(len(previous), len(output), *text_range))
    if rewrites_history:
        spans = _find_spans_in_final_output(template, all_turns, output)[len(history) :]
    base_offset = spans[0].start
    relative_spans = [
        Span(*(offset - base_offset for offset in span)) for span in spans
    ]
    return Rendering(output[base_offset:], relative_spans, rewrites_history)


def _find_spans_in_final_output(
    template: Template, turns: Sequence[Turn], output: str
) -> list[Span]:
    """Return contiguous spans, each ending with its turn's text; the last ends with ``output``."""
    spans, start = [], 0
    for index in range(len(turns)):
        text_start, text_end = _find_text_range(template, turns, index, output, start)
        spans.append(Span(start, text_end, text_start, text_end))
        start = text_end
    return [*spans[:-1], spans[-1]._replace(end=len(output))]


def _find_text_range(
    template: Template,
    turns: Sequence[Turn],
    index: int,
    output: str,
    search_start: int,
) -> tuple[int, int]:
    """Return the range of ``output`` at or after ``search_start`` that depends on the given turn's
    text, or an empty range if there is none."""
    first, second = (
        template(
            [*turns[:index], turns[index]._replace(text=probe), *turns[index + 1 :]]
        )
        for probe in _PROBES
    )
    if first == second:
        return search_start, search_start
    variants = [variant[search_start:] for variant in (output, first, second)]
    prefix_len = len(commonprefix(variants))
    suffix_len = len(commonprefix([variant[prefix_len:][::-1] for variant in variants]))
    return search_start + prefix_len, len(output) - suffix_len
