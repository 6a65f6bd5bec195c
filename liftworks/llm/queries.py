"""Predefined queries that run the corpus operators on a data directory with production settings."""

from pyspark.sql import DataFrame, SparkSession

from liftworks.llm.filters.quality import score_quality
from liftworks.llm.filters.toxicity import THRESHOLD, score_toxicity, train_toxicity
from liftworks.llm.language_model.model import NgramModel
from liftworks.llm.sharding import assign_shards
from liftworks.llm.similarity.near_duplicates import cluster_near_duplicates
from liftworks.llm.tokens.byte_bpe import ByteBpe, encode_documents
from liftworks.llm.tokens.counts import count_tokens
from liftworks.llm.tokens.files import resolve_tokenizer_path
from liftworks.llm.tokens.packing import pack_documents
from liftworks.session import create_temp_dir
from liftworks.sources.readers import table_path

PACKING_TOKENIZER = "byte_bpe_50k.json"
END_ID = 1
SHARDS = 24


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``conversations`` table from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def _in_fold(fold: int) -> str:
    """Return a SQL predicate for one of five deterministic folds. Null ids never match."""
    return f"(crc32(string(doc_id)) % 5 <=> {fold})"


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests of its token ids and decoded bytes."""
    bpe = ByteBpe.from_rank_file(resolve_tokenizer_path("byte_bpe_50k.tiktoken"))
    return encode_documents(
        read_corpus_table(spark, data_dir), bpe, decode=True
    ).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(concat_ws(' ', cast(ids AS array<string>)), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a trigram model trained on an 80% split of the corpus."""
    docs = read_corpus_table(spark, data_dir)
    held_out_expr = _in_fold(1)
    _, scores = NgramModel.train(
        docs, create_temp_dir(spark, "model"), where=f"NOT {held_out_expr}"
    )
    return scores.selectExpr(
        "doc_id", f"{held_out_expr} AS held_out", "* EXCEPT (doc_id)"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality signals, probability of good quality and ``kept`` flag."""
    leading_columns = "doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept"
    scores = score_quality(read_corpus_table(spark, data_dir))
    return scores.selectExpr(
        *leading_columns.split(", "), f"* EXCEPT ({leading_columns})"
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and SentencePiece tokens per document, flagging those over 4,096 tokens."""
    return count_tokens(
        read_corpus_table(spark, data_dir),
        resolve_tokenizer_path("piece_bpe_32k.model"),
    )


def packing_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document segment after packing into 2,048-token sequences."""
    docs = read_corpus_table(spark, data_dir)
    return pack_documents(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER), END_ID, with_ids=False
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and offending sentences, training on 80% of labels."""
    docs = read_corpus_table(spark, data_dir)
    held_out_expr = _in_fold(0)
    train_labels = read_corpus_table(spark, data_dir, "labels").filter(
        f"NOT {held_out_expr}"
    )
    return score_toxicity(docs, train_toxicity(docs, train_labels)).selectExpr(
        "doc_id",
        f"{held_out_expr} AS held_out",
        "score",
        f"int(score >= {THRESHOLD}) AS predicted",
        "n_sentences",
        "offending",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near duplicates at a similarity of 0.8 and mark one document per cluster to keep."""
    return cluster_near_duplicates(read_corpus_table(spark, data_dir))


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size, checksum and position in 24 shuffled, row-balanced shards."""
    doc_metadata = read_corpus_table(spark, data_dir).selectExpr(
        "doc_id",
        "octet_length(coalesce(text, '')) + 8L AS size",
        "crc32(coalesce(text, '')) AS text_crc32",
    )
    return assign_shards(doc_metadata, SHARDS).selectExpr(
        *doc_metadata.columns,
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )
