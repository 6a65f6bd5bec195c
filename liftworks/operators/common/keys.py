"""Deduplication and membership tests by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from liftworks.functions.expressions import derive_columns, to_aliased_columns

BROADCAST_BYTES = 64 * 2**20
_ROW_OVERHEAD_BYTES = 32

# Bloom filter size in 64-bit words; must be a power of two. Only non-zero words are broadcast.
FILTER_WORDS = 2**22


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the measured size of ``rows`` is within the broadcast limit."""
    size_expr = (
        f"coalesce(sum(octet_length(to_json(struct(*))) + {_ROW_OVERHEAD_BYTES}), 0)"
    )
    return rows.selectExpr(size_expr).collect()[0][0] <= BROADCAST_BYTES


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint if the measured size of ``rows`` is within the broadcast limit."""
    return broadcast(rows) if fits_broadcast(rows) else rows


def deduplicate_by_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Keep the first row for each key when sorted by ``order``.

    Spark applies the rank limit in every input partition before the shuffle, so a heavily
    duplicated key shuffles only one row per partition.
    """
    rank_expr = (
        f"row_number() OVER (PARTITION BY {', '.join(key)} ORDER BY {', '.join(order)})"
    )
    return derive_columns(rows, _rank=rank_expr).filter("_rank = 1").drop("_rank")


def prefilter_by_batch_keys(
    stored: DataFrame, batch: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return all stored rows whose key appears in ``batch``, possibly with false positives.

    To avoid shuffling the full history for each batch, a Bloom filter of the batch keys is
    broadcast to the scan. The filter has at most ``FILTER_WORDS`` rows regardless of batch
    size. Its false positive rate is under 1% at ten million keys, and about a third at a
    hundred million.
    """
    key_hash = f"xxhash64({', '.join(key)})"
    # The masked hash is never null. With ``pmod``, Spark would add a null check that rehashes every key.
    word_index = f"({key_hash} & {FILTER_WORDS - 1})"
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {n}) & 63))" for n in (40, 46, 52)
    )
    bloom = batch.groupBy(*to_aliased_columns(_word=word_index)).agg(
        *to_aliased_columns(_bits=f"bit_or({bitmask})")
    )
    may_match = expr(f"{word_index} = _word AND (({bitmask}) & ~_bits) = 0")
    return stored.join(broadcast(bloom), may_match, "left_semi")


def join_null_safe(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    """Perform an inner or left join that treats null keys as equal."""
    key_struct = f"struct({', '.join(key)})"
    keyed_right = derive_columns(right, _key=key_struct).drop(*key)
    return (
        derive_columns(left, _key=key_struct)
        .join(keyed_right, "_key", how)
        .drop("_key")
    )
