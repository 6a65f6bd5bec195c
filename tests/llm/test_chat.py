"""Round-trip tests for chat formatting. All conversations here are synthetic."""

from collections import Counter, defaultdict
from hashlib import sha256

import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st

from liftworks.llm.chat.formatting import (
    format_conversations,
    compute_transcript_digests,
)
from liftworks.llm.chat.spans import render
from liftworks.llm.chat.templates import (
    CONTROL_STRINGS,
    Turn,
    escape,
    instruction_template,
    parse_instructions,
    unescape,
)
from liftworks.llm.queries import read_corpus_table
from tests.llm.corpus import collect_multiset, table, with_conflicting_columns

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
FRAGMENTS = [*CONTROL_STRINGS, *"<[\\ a\n😀", "/s>", "INST]"]
TEXTS = st.lists(st.sampled_from(FRAGMENTS)).map("".join)
ROLES = st.sampled_from(["system", "user", "assistant"]) | TEXTS


def digests(conv_id, turns: list[Turn]) -> tuple:
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    loss_text = "".join(text for role, text in turns if role == "assistant")
    transcript_digest, loss_digest = (
        sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
    )
    n_chars = len(instruction_template(turns))
    return (
        conv_id,
        len(turns),
        transcript_digest,
        len(loss_text),
        loss_digest,
        n_chars,
        False,
    )


def extract_span_texts(rendering) -> list[str]:
    return [rendering.text[span.text_start : span.text_end] for span in rendering.spans]


@settings(deadline=None, max_examples=300)
@given(st.lists(st.builds(Turn, ROLES, TEXTS), min_size=1))
def test_control_string_injection_cannot_alter_turns_or_spans(turns):
    rendering = render(instruction_template, turns)
    assert parse_instructions(rendering.text) == turns
    assert list(map(unescape, extract_span_texts(rendering))) == [
        turn.text for turn in turns
    ]
    assert not any(
        control in text
        for text in extract_span_texts(rendering)
        for control in CONTROL_STRINGS
    )
    assert (
        "".join(rendering.text[s.start : s.end] for s in rendering.spans)
        == rendering.text
    )
    assert not rendering.rewrites_history


def test_ordinary_text_is_not_escaped():
    assert escape(r"a[i] < b\n <b>") == r"a[i] < b\n <b>"


def test_spans_for_custom_template_that_trims_text_and_skips_turns():
    def template(turns):
        return "".join(
            f"## {role}\n{text.strip()}\n" for role, text in turns if role != "tool"
        )

    rendering = render(
        template, [Turn("user", " user "), Turn("tool", "x"), Turn("bot", "## bot")]
    )
    assert (extract_span_texts(rendering), rendering.rewrites_history) == (
        ["user", "", "## bot"],
        False,
    )


def test_detects_template_that_drops_earlier_reasoning(spark):
    def template(turns):
        texts = [turn.text.rpartition("</think>")[2] for turn in turns[:-1]] + [
            turns[-1].text
        ]
        return "".join(f"<{turn.role}>{text}</>" for turn, text in zip(turns, texts))

    messages = ["why?", "hmm</think>because", "sure?", "well</think>yes"]
    rows = [
        (1, n, ("user", "assistant")[n % 2], text) for n, text in enumerate(messages)
    ]
    (row,) = format_conversations(table(spark, rows, TURNS_SCHEMA), template).collect()
    assert row.rewrites_history
    loss_texts = [
        row.text[span.text_start : span.text_end] for span in row.spans if span.in_loss
    ]
    assert loss_texts == ["because", "well</think>yes"]


def test_segments_concatenate_to_full_text_for_context_dependent_template(spark):
    def template(turns):
        return "".join(
            f"{turns[0].text}/{n % 2}/{turns[max(n - 1, 0)].role}: {turn.text}\n"
            for n, turn in enumerate(turns)
        )

    sizes = (1, 4, 5, 8, 11, 500)
    turns = [Turn(f"role{n % 3}", f"text {n}") for n in range(max(sizes))]
    rows = [(size, 10 * n, *turns[n]) for size in sizes for n in range(size)]
    segments = format_conversations(
        table(spark, rows, TURNS_SCHEMA), template, segment_turns=4
    ).collect()
    assert max(len(segment.spans) for segment in segments) == 4
    for size in sizes:
        segment_texts = (
            segment.text for segment in sorted(segments) if segment.conv_id == size
        )
        assert "".join(segment_texts) == template(turns[:size])


def test_edge_case_rows(spark):
    long_text = "</s>é" * 50_000
    rows = [
        (1, None, "assistant", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 1, "assistant", long_text),
        (1, 1, "assistant", long_text),
        (1, 2, None, None),
        (None, 0, "assistant", ""),
    ]
    expected_turns = [
        ("user", "a"),
        ("user", "b"),
        *[("assistant", long_text)] * 2,
        ("", ""),
        rows[0][2:],
    ]
    segments_df = format_conversations(
        with_conflicting_columns(table(spark, rows, TURNS_SCHEMA))
    )
    expected = [digests(1, expected_turns), digests(None, [("assistant", "")])]
    assert collect_multiset(compute_transcript_digests(segments_df)) == Counter(
        expected
    )


def test_empty_input(spark):
    assert (
        compute_transcript_digests(
            format_conversations(table(spark, [], TURNS_SCHEMA))
        ).collect()
        == []
    )


def test_sample_conversations_match_reference_digests(spark, sample_dir):
    conversations = defaultdict(list)
    for row in (
        pq.read_table(f"{sample_dir}/conversations.parquet").sort_by("turn").to_pylist()
    ):
        conversations[row["conv_id"]].append(Turn(row["role"], row["text"]))
    segments_df = format_conversations(
        read_corpus_table(spark, sample_dir, "conversations")
    )
    expected = Counter(digests(*conversation) for conversation in conversations.items())
    assert collect_multiset(compute_transcript_digests(segments_df)) == expected
