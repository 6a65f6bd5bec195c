"""Document toxicity scoring and toxic sentence detection."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from liftworks.functions.expressions import derive_columns, to_aliased_columns
from liftworks.llm.common import arrays
from liftworks.llm.common.documents import filter_by_doc_keys, text_digest, select_texts
from liftworks.llm.common.tasks import Columns, map_chunks
from liftworks.llm.filters.noisy_or import SentenceModel, split_sentences
from liftworks.sources.scratch import store, temporary_tables

THRESHOLD = 0.5

_SCORES_SCHEMA = (
    "score double, n_sentences long,"
    " offending array<struct<start long, end long, score double, text string>>"
)


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 10_000,
    max_bytes: int = 24 * 2**20,
) -> SentenceModel:
    """Fit the sentence model to a random sample of documents labeled 0 or 1 in ``labels.toxic``.

    The sample is deterministic and limited to ``max_rows`` complete texts and ``max_bytes`` in
    total, with up to half of each limit per label. Null labels, null ids and empty texts are
    ignored. Duplicate texts count once and are treated as toxic if any copy is labeled toxic.
    Without toxic examples, nothing scores as toxic.
    """
    doc_labels = (
        labels.filter("toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(*to_aliased_columns(toxic="max(toxic = 1)"))
    )
    texts = select_texts(docs).withColumn("digest", text_digest(col("text")))
    sizes = texts.selectExpr("doc_id", "digest", "octet_length(text) AS size")
    examples = sizes.join(doc_labels, "doc_id").groupBy("digest", "size")
    with temporary_tables(docs.sparkSession) as materialize:
        examples = materialize(
            examples.agg(*to_aliased_columns(toxic="max(toxic)", doc_id="min(doc_id)"))
        )
        class_counts = dict(examples.groupBy("toxic").count().collect())
        toxic, non_toxic = (
            _sample_examples(examples.filter(predicate), max_rows // 2, max_bytes // 2)
            for predicate in ("toxic", "NOT toxic")
        )
        sampled_df = texts.join(
            broadcast(materialize(toxic.union(non_toxic))), ["doc_id", "digest"]
        )
        sample = (
            sampled_df.select("digest", "text", "toxic")
            .distinct()
            .toArrow()
            .sort_by("digest")
        )

    # Reweight to correct for class-balanced sampling, keeping toxic examples at weight 1.
    is_toxic = sample["toxic"].to_numpy()
    toxic_sample_rate, non_toxic_sample_rate = (
        max(np.count_nonzero(is_toxic == label), 1) / class_counts.get(label, 1)
        for label in (True, False)
    )
    sample_weights = np.where(is_toxic, 1, toxic_sample_rate / non_toxic_sample_rate)
    return SentenceModel.fit(sample["text"].combine_chunks(), is_toxic, sample_weights)


def _sample_examples(examples: DataFrame, max_rows: int, max_bytes: int) -> DataFrame:
    """Take examples in pseudorandom digest order, up to the row and byte limits."""
    candidates = (
        examples.filter(f"size BETWEEN 1 AND {max_bytes}")
        .orderBy("digest")
        .limit(max_rows)
    )
    with_totals = derive_columns(
        candidates, total="sum(size) OVER (PARTITION BY toxic ORDER BY digest)"
    )
    return with_totals.filter(f"total <= {max_bytes}").select(
        "doc_id", "digest", "toxic"
    )


def score_toxicity(docs: DataFrame, model: SentenceModel) -> DataFrame:
    """Return each document's ``doc_id``, ``score``, ``n_sentences`` and ``offending`` sentences.

    Offending sentences are those scoring at least 0.5. If the document scores at least 0.5, its
    highest-scoring sentence is always included. Their ``start`` and ``end`` offsets are in code
    points. Each input row produces one output row, even if its id is null or duplicated. Null and
    empty texts get the minimum score, set by the model's leak term. Other columns are ignored.
    """
    return _score_texts(select_texts(docs), model)


def drop_toxic(
    docs: DataFrame, model: SentenceModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, with all columns unchanged."""
    scores = _score_texts(
        select_texts(docs).withColumn("digest", text_digest(col("text"))), model
    )
    rejected = scores.filter(col("score") >= threshold).select("doc_id", "digest")
    return filter_by_doc_keys(docs, store(rejected), "anti")


def _score_texts(texts: DataFrame, model: SentenceModel) -> DataFrame:
    key_schema = texts.drop("text").schema

    def score_chunk(chunk: pa.RecordBatch) -> Columns:
        sentences, offsets = split_sentences(chunk["text"])
        doc_indices = arrays.offsets_to_row_indices(offsets)
        hazards = model.hazards(sentences)
        scores = -np.expm1(-hazards)
        doc_scores = 1 - np.exp(
            -model.leak - np.bincount(doc_indices, hazards, len(chunk))
        )

        max_scores = np.zeros(len(chunk))
        np.maximum.at(max_scores, doc_indices, scores)
        thresholds = np.where(
            doc_scores >= THRESHOLD, np.minimum(max_scores, THRESHOLD), THRESHOLD
        )
        flagged = np.flatnonzero(scores >= thresholds[doc_indices])
        char_offsets = arrays.lengths_to_offsets(pc.utf8_length(sentences).to_numpy())
        doc_starts = char_offsets[offsets[doc_indices[flagged]]]
        starts = char_offsets[flagged] - doc_starts
        ends = char_offsets[flagged + 1] - doc_starts
        spans = pa.StructArray.from_arrays(
            [starts, ends, scores[flagged], sentences.take(flagged)],
            ["start", "end", "score", "text"],
        )
        spans_by_doc = arrays.build_list_array(spans, np.searchsorted(flagged, offsets))
        return [
            *chunk.select(key_schema.names).columns,
            doc_scores,
            np.diff(offsets),
            spans_by_doc,
        ]

    return map_chunks(texts, score_chunk, f"{key_schema.toDDL()}, {_SCORES_SCHEMA}")
