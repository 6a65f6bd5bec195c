"""Format a table of chat turns with any template, and parse the result for verification.

Each conversation is rendered in segments with a bounded number of turns, so even a skewed one with
a third of all rows is spread across many tasks. Later segments are rendered with the conversation's
first two turns and the two preceding turns as history. The segments therefore concatenate to the
full rendering for any template that needs no more context; for others, increase ``segment_turns``.
"""

from collections.abc import Callable, Collection, Iterator
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col

from liftworks.functions.expressions import derive_columns, to_aliased_columns
from liftworks.llm.chat.spans import render
from liftworks.llm.chat.templates import (
    Template,
    Turn,
    instruction_template,
    parse_instructions,
    unescape,
)
from liftworks.llm.common.documents import sanitize_text
from liftworks.llm.common.numbering import (
    materialize_with_row_key,
    with_global_row_number,
)
from liftworks.llm.common.tasks import Chunks, Columns, map_chunks, map_stream
from liftworks.sources.scratch import store

_HISTORY_TURNS = 2

_SEGMENTS_SCHEMA = (
    "conv_id long, segment long, text string, spans array<struct<role string, start long,"
    " end long, text_start long, text_end long, in_loss boolean>>, rewrites_history boolean"
)
_DIGESTS_SCHEMA = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string,"
    " formatted_chars long, rewrites_history boolean"
)


def format_conversations(
    turns_df: DataFrame,
    template: Template = instruction_template,
    loss_roles: Collection[str] = ("assistant",),
    segment_turns: int = 64,
) -> DataFrame:
    """Render conversations into one row per ``conv_id`` and ``segment``, with its ``text``, the
    ``spans`` of its turns in code points, and whether the template ``rewrites_history``.

    The loss mask covers ``text_start`` to ``text_end`` of each span flagged ``in_loss``. Turns are
    ordered by ``turn`` (nulls last), with ties broken by role and text. Duplicate rows are kept as
    repeated turns. A null role or text is treated as empty, rows with a null ID form a single
    conversation, and other columns are ignored.
    """
    if segment_turns % 2 or segment_turns < 2 * _HISTORY_TURNS:
        raise ValueError(
            f"segment_turns must be even and at least {2 * _HISTORY_TURNS}"
        )

    def format_segments(chunk: pa.RecordBatch) -> Columns:
        rows = []
        for entries in chunk["turns"].to_pylist():
            history, turns = (
                [
                    Turn(entry["role"], entry["text"])
                    for entry in entries
                    if entry["is_own"] == is_own
                ]
                for is_own in (False, True)
            )
            rendering = render(template, turns, history)
            spans = [
                (turn.role, *span, turn.role in loss_roles)
                for turn, span in zip(turns, rendering.spans)
            ]
            rows.append((rendering.text, spans, rendering.rewrites_history))
        return [chunk["conv_id"], chunk["segment"], *map(list, zip(*rows))]

    return map_chunks(
        _group_turns_by_segment(turns_df, segment_turns),
        format_segments,
        _SEGMENTS_SCHEMA,
    )


def _group_turns_by_segment(turns_df: DataFrame, segment_turns: int) -> DataFrame:
    """Collect each segment's ``turns`` into a sorted array, starting with its history turns."""
    df = turns_df.select(
        col("conv_id").cast("long"),
        "turn",
        *(sanitize_text(col(name)).alias(name) for name in ("role", "text")),
    )
    order_by = ["conv_id", asc_nulls_last("turn"), "role", "text", "row_key"]
    df = derive_columns(
        with_global_row_number(materialize_with_row_key(df), order_by),
        key="struct(conv_id)",
    )
    bounds_df = store(
        df.groupBy("key").agg(
            *to_aliased_columns(first="min(number)", last="max(number)")
        )
    )
    positioned_df = derive_columns(
        df.join(bounds_df, "key"),
        position="number - first",
        own=f"position div {segment_turns}",
        final=f"(last - first) div {segment_turns}",
        needed_until=f"""CASE WHEN position < {_HISTORY_TURNS} THEN final
            ELSE least((position + {_HISTORY_TURNS}) div {segment_turns}, final) END""",
    )
    exploded_df = derive_columns(
        positioned_df, segment="explode(sequence(own, needed_until))"
    )
    entry_expr = "struct(position, own = segment AS is_own, role, text)"
    return exploded_df.groupBy("conv_id", "segment").agg(
        *to_aliased_columns(turns=f"sort_array(collect_list({entry_expr}))")
    )


def compute_transcript_digests(
    segments_df: DataFrame,
    parse_fn: Callable[[str], list[Turn]] = parse_instructions,
    unescape_fn: Callable[[str], str] = unescape,
) -> DataFrame:
    """Parse and hash formatted conversations to verify no turn was lost, injected or mis-masked.

    Returns, per ``conv_id``: ``n_turns`` and ``turns_sha256`` over the newline-terminated role and
    text of each turn found by ``parse_fn``; ``loss_chars`` and ``loss_sha256`` over the unescaped
    text in the loss mask; ``formatted_chars``; and ``rewrites_history``. Hashing is inherently
    sequential, so a conversation's segments stream through a single task without being buffered.
    """

    def hash_conversations(stream: Chunks) -> Iterator[Columns]:
        rows = (row for chunk in stream for row in chunk.to_pylist())
        for conv_id, segments in groupby(rows, itemgetter("conv_id")):
            turns_hash, loss_hash = sha256(), sha256()
            n_turns, loss_chars, formatted_chars, rewrites_history = 0, 0, 0, False
            for segment in segments:
                text, turns = segment["text"], parse_fn(segment["text"])
                loss_spans = (span for span in segment["spans"] if span["in_loss"])
                loss_text = "".join(
                    unescape_fn(text[s["text_start"] : s["text_end"]])
                    for s in loss_spans
                )
                turns_hash.update(
                    "".join(f"{turn.role}\n{turn.text}\n" for turn in turns).encode()
                )
                loss_hash.update(loss_text.encode())
                n_turns = n_turns + len(turns)
                loss_chars = loss_chars + len(loss_text)
                formatted_chars, rewrites_history = (
                    formatted_chars + len(text),
                    rewrites_history or segment["rewrites_history"],
                )
            digests = n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest()
            yield [
                [value]
                for value in (conv_id, *digests, formatted_chars, rewrites_history)
            ]

    sorted_df = segments_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "segment"
    )
    return map_stream(sorted_df, hash_conversations, _DIGESTS_SCHEMA)
