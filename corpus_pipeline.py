"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and processes
the full output of the previous stage. Filter stages drop rows and leave every column unchanged.
"""

from pyspark.sql import DataFrame, SparkSession

from liftworks.llm.filters.quality import drop_low_quality
from liftworks.llm.filters.toxicity import drop_toxic, train_toxicity
from liftworks.llm.queries import END_ID, PACKING_TOKENIZER, read_corpus_table
from liftworks.llm.similarity.near_duplicates import drop_near_duplicates
from liftworks.llm.tokens.files import resolve_tokenizer_path
from liftworks.llm.tokens.packing import pack_documents
from liftworks.sources.scratch import store


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the labelled corpus and drop toxic documents. Null texts are kept."""
    training_tables = read_corpus_table(spark, sf_dir), read_corpus_table(
        spark, sf_dir, "labels"
    )
    return drop_toxic(docs, train_toxicity(*training_tables))


def remove_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the combined quality rules, including null and empty texts."""
    return drop_low_quality(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep exactly one row per near-duplicate cluster, choosing the smallest document ID."""
    return drop_near_duplicates(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return every document chunk with its token IDs and position in a 2,048-token sequence."""
    return pack_documents(docs, resolve_tokenizer_path(PACKING_TOKENIZER), END_ID)


STAGES = [
    ("toxicity", remove_toxic),
    ("quality_rules", remove_low_quality),
    ("near_duplicates", remove_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus, materializing each filter's output in shared storage."""
    docs = read_corpus_table(spark, sf_dir)
    *filter_stages, (_, final_stage) = STAGES
    for _, stage in filter_stages:
        docs = store(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)
