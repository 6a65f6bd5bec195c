"""Quality filtering with weak supervision, using only built-in SQL functions.

Each rule is a labeling function that votes good or bad, or abstains, based on a document's signals.
A label model estimates the accuracy of each rule. Filtering uses the model's posterior, so no
single rule can reject a document.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from liftworks.functions.expressions import (
    derive_columns,
    derive_column_without_pushdown,
    double,
    concat_matching_names,
    text,
    sql_string_list,
)
from liftworks.llm.common.common_words import COMMON_WORDS
from liftworks.llm.common.documents import filter_by_doc_keys, text_digest, select_texts
from liftworks.llm.filters.label_model import ABSTAIN, BAD, GOOD, LabelModel
from liftworks.sources.scratch import store

# A rule either casts its fixed vote or abstains, so at most 2 ** MAX_RULES patterns are collected.
MAX_RULES = 18

_WINDOW_WORDS = 5
_NOT_SPACE = r"[^\x20\x09-\x0D]"
_PLAIN_WORD_PATTERN = (
    r"\p{P}?\p{L}[a-z]*+[\p{Ll}\p{Lo}\p{M}'’-]*+[.,;:!?)\x22»”…。]{0,2}+"
)
_IRREGULAR_WORD_PATTERN = rf"\s(?!{_PLAIN_WORD_PATTERN}\s)(\S++)"
_HAS_TERMINAL_PUNCTUATION = (
    rf"""right(btrim(line, ' \t\r'), 1) IN ({sql_string_list('.!?"»”。！？')})"""
)


@dataclass(frozen=True)
class Rule:
    """A labeling function that emits ``vote`` if the SQL ``condition`` holds, or else abstains."""

    name: str
    vote: int
    condition: str


RULES = (
    Rule("many_symbols", BAD, "n_symbols > 0.1 * n_words"),
    Rule("few_letters", BAD, "n_letters < 0.7 * word_chars"),
    Rule("words_without_letters", BAD, "n_letterless_words > 0.3 * n_words"),
    Rule("few_plain_words", BAD, "n_plain_words < 0.6 * n_words"),
    Rule("shouting", BAD, "n_capitals > 0.4 * n_letters"),
    Rule("odd_word_length", BAD, "word_chars NOT BETWEEN 3 * n_words AND 12 * n_words"),
    Rule("few_common_words", BAD, "n_words >= 30 AND n_common_words < 0.05 * n_words"),
    Rule("unfinished_lines", BAD, "n_finished_lines < 0.12 * n_lines"),
    Rule("repeated_lines", BAD, "n_dup_lines > 0.3 * n_lines"),
    Rule("repeated_passages", BAD, "n_repeat_words > 0.2 * n_words"),
    Rule("small_vocabulary", BAD, "n_distinct_words < pow(n_words, 0.75)"),
    Rule("plain_words", GOOD, "n_plain_words > 0.75 * n_words"),
    Rule(
        "fresh_sentences",
        GOOD,
        "n_finished_lines > 0.5 * n_lines AND n_plain_words - n_repeat_words > 0.6 * n_words",
    ),
    Rule(
        "running_prose",
        GOOD,
        "n_common_words > 0.1 * n_words AND n_letters - n_capitals > 0.9 * word_chars",
    ),
)


def compute_quality_signals(docs: DataFrame) -> DataFrame:
    """Return each document's ``doc_id``, text ``digest`` and the counts used by the rules.

    Words are split on ASCII whitespace, and blank lines are ignored. All signals are computed per
    row, in O(n log n) for n words.
    """
    df = select_texts(docs)
    n_windows = f"greatest(size(words) - {_WINDOW_WORDS - 1}, 0)"
    word_slices = (f"slice(words, {n + 1}, {n_windows})" for n in range(_WINDOW_WORDS))
    for name, expr in {
        "words": r"array_remove(split(text, r'[\x20\x09-\x0D]'), '')",
        "lines": rf"filter(split(text, '\n'), line -> line RLIKE {text(_NOT_SPACE)})",
        "odd_words": f"regexp_extract_all(concat(' ', text, ' '), {text(_IRREGULAR_WORD_PATTERN)})",
        # A struct casts to "{a, b, c}", which is unambiguous because words contain no spaces.
        # Unlike a lambda, arrays_zip and cast support codegen.
        "windows": f"cast(arrays_zip({', '.join(word_slices)}) AS array<string>)",
        # Skip the sort when there are no duplicate windows, which is the common case.
        "sorted": """if(size(array_distinct(windows)) = size(windows), array(), sort_array(
            cast(arrays_zip(windows, sequence(1, size(windows)))
                 AS array<struct<words: string, start: int>>)))""",
        "repeats": """sort_array(filter(sorted, (this, i) ->
            this.words = get(sorted, i - 1).words
            OR this.words = get(sorted, i + 1).words).start)""",
    }.items():
        df = derive_column_without_pushdown(df, name, expr)

    # Cut each repeated window off at the start of the next so overlapping words count only once.
    coverage = f"transform(repeats, (at, i) -> least(get(repeats, i + 1) - at, {_WINDOW_WORDS}))"
    signal_exprs = {
        "n_words": "size(words)",
        "word_chars": "length(concat_ws('', words))",
        "n_symbols": "regexp_count(text, '[#*$%&|<>]')",
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_repeat_words": f"aggregate({coverage}, 0, (total, n) -> total + n)",
        "n_lines": "size(lines)",
        "n_finished_lines": f"size(filter(lines, line -> {_HAS_TERMINAL_PUNCTUATION}))",
        "n_letters": r"length(regexp_replace(text, r'[^\p{L}\p{M}]+', ''))",
        "n_capitals": r"regexp_count(text, r'\p{Lu}')",
        "n_plain_words": "size(words) - size(odd_words)",
        "n_letterless_words": r"size(filter(odd_words, word -> NOT word RLIKE r'\p{L}'))",
        "n_common_words": f"size(filter(words, word -> word IN ({sql_string_list(COMMON_WORDS)})))",
        "n_distinct_words": "size(array_distinct(words))",
    }
    columns = (
        F.expr(expr).cast("long").alias(name) for name, expr in signal_exprs.items()
    )
    return df.select("doc_id", *columns, text_digest(col("text")).alias("digest"))


def fit_label_model(signals: DataFrame, rules: Sequence[Rule] = RULES) -> LabelModel:
    """Estimate the accuracies of ``rules`` from their votes on all rows."""
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"give 1 to {MAX_RULES} rules")
    patterns = (
        signals.groupBy(F.expr(f"array({', '.join(map(_vote_expr, rules))})"))
        .count()
        .collect()
    )
    return LabelModel.fit(
        {tuple(votes): count for votes, count in patterns}, len(rules)
    )


def score_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, threshold: float = 0.5
) -> DataFrame:
    """Return the signals, posterior ``quality``, rules that voted ``against``, and ``kept`` flag.

    A text with fewer than ten words, or with over 20% of its words in repeated five-word windows,
    is flagged ``base_failed`` and never kept. This includes null and empty texts, whose signals are
    0. Other texts are kept if their quality is at least ``threshold``. Each input row produces one
    output row and votes once, even if its id is null or duplicated. Other columns are ignored.
    """
    return _classify_documents(docs, rules, threshold).drop("digest")


def drop_low_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that ``score_quality`` marks as ``kept``, with all columns unchanged."""
    return filter_by_doc_keys(
        docs, _classify_documents(docs, rules, threshold).filter("NOT kept"), "anti"
    )


def _vote_expr(rule: Rule) -> str:
    return f"if({rule.condition}, {rule.vote}, {ABSTAIN})"


def _classify_documents(
    docs: DataFrame, rules: Sequence[Rule], threshold: float
) -> DataFrame:
    signals = store(compute_quality_signals(docs))
    model = fit_label_model(signals, rules)
    weighted_votes = (
        f"{double(weight)} * {_vote_expr(rule)}"
        for weight, rule in zip(model.weights, rules)
    )
    return derive_columns(
        signals,
        base_failed="n_words < 10 OR 100 * n_repeat_words > 20 * n_words",
        quality=f"1 / (1 + exp(-({double(model.bias)} + {' + '.join(weighted_votes)})))",
        kept=f"NOT base_failed AND quality >= {double(threshold)}",
        against=concat_matching_names(
            {rule.name: rule.condition for rule in rules if rule.vote == BAD}
        ),
    )
