"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections import Counter
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_SYLLABLES = "ba do ki lu me no pra sti vo zu ché rüm fen gal hor wip".split()
_COMMON_WORDS = "the of and to a in is that".split()

# Names that the operators use for output and intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "row_key number doc ids digest id text_digest node score kept n_words words n_tokens length"
    " offset class_id fingerprint shard slot position segment"
).split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate sentences that mix synthetic words with English stop words."""
    rng = random.Random(seed)
    words = []
    for i in range(n_words):
        synthetic_word = "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 3)))
        word = rng.choice(_COMMON_WORDS) if rng.random() < 0.3 else synthetic_word
        word = word.capitalize() if i % 12 == 0 else word
        word += "." * (i % 12 == 11 or i == n_words - 1)
        words.append(word + ("\n" if i % 48 == 47 else " "))
    return "".join(words).strip()


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Replace ``n_edits`` random words with tokens unique to the seed and word position."""
    words = text.split(" ")
    for i in random.Random(seed).sample(range(len(words)), n_edits):
        words[i] = f"edit{seed}x{i}"
    return " ".join(words)


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n "),
    (4, "one"),
    (5, generate_text(5, 60)),
    (5, generate_text(5, 60)),
    (5, generate_text(6, 70)),
    (None, generate_text(7, 50)),
    (None, generate_text(8, 40)),
    (None, None),
    (
        -6,
        "It's 12,345 € — naïve 👩‍💻 日本語の文。\x00 <s> <|endoftext|>  ▁x\n\n y\x1c\x85 z ",
    ),
    (2**62, generate_text(9, 30_000)),
    (8, "a" * 20_000),
    (9, "ha " * 5_000),
]


def table(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    columns = [[row[i] for row in rows] for i in range(len(arrow_schema))]
    return spark.createDataFrame(pa.table(columns, schema=arrow_schema))


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return table(spark, list(rows), "doc_id long, text string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = {name: lit("extra") for name in CONFLICTING_COLUMN_NAMES}
    return df.withColumns({**extra_columns, "lang": lit(None).cast("string")})


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect rows as a multiset of tuples."""
    return Counter(
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in df.select(*columns or "*").collect()
    )
