"""Joins of a large fact table to a dimension-sized table.

The dimension side is broadcast only after a bounded count proves it small;
otherwise both sides are shuffled on the key, and keys that hold a large share
of the fact rows are salted so that no single task receives them all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Row limit below which a dimension side is broadcast.
MAX_BROADCAST_ROWS = 2_000_000
# A key holding at least this share of the large side's rows is salted.
HOT_KEY_SHARE = 0.01
SALT_BUCKETS = 32


def fits_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; stops counting past the limit."""
    return df.limit(max_rows + 1).count() <= max_rows


def checked_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when its size is proven under the limit, else ``df`` unchanged."""
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df


def frequent_keys(df: DataFrame, key: str, min_share: float = HOT_KEY_SHARE) -> list:
    """Keys whose estimated share of the non-null rows is at least ``min_share``."""
    return rows_and_frequent_keys(df, key, min_share)[1]


def rows_and_frequent_keys(df: DataFrame, key: str, min_share: float = HOT_KEY_SHARE) -> tuple[int, list]:
    """The number of rows, and the keys that ``frequent_keys`` finds.

    One pass with a bounded-memory frequent-items sketch; at most ``1 / min_share``
    keys can qualify, so the list brought to the driver is bounded.
    """
    capacity = int(2 / min_share) + 1
    row = df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.col(key)).alias("n"),
        F.call_function("approx_top_k", F.col(key), F.lit(capacity), F.lit(max(10_000, 10 * capacity))).alias(
            "top"
        ),
    ).first()
    n = row["n"] or 0
    if n == 0 or not row["top"]:
        return row["rows"], []
    return row["rows"], [t[0] for t in row["top"] if t[1] >= min_share * n]


def _salt_large(df: DataFrame, key: str, hot: list, salt: str, buckets: int) -> DataFrame:
    spread = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(buckets))
    return df.withColumn(salt, F.when(F.col(key).isin(hot), spread).otherwise(F.lit(0)))


def _salt_small(df: DataFrame, key: str, hot: list, salt: str, buckets: int) -> DataFrame:
    copies = F.when(F.col(key).isin(hot), F.sequence(F.lit(0), F.lit(buckets - 1))).otherwise(F.array(F.lit(0)))
    return df.withColumn(salt, F.explode(copies))


def dimension_join(
    large: DataFrame,
    small: DataFrame,
    key: str,
    how: str = "inner",
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
    hot_share: float = HOT_KEY_SHARE,
    salt_buckets: int = SALT_BUCKETS,
    small_rows_bound: int | None = None,
) -> DataFrame:
    """Equi-join ``large`` to ``small`` on ``key`` (``inner`` or ``left``).

    Broadcast when ``small`` is proven small (by ``small_rows_bound`` when the
    caller knows one, else by a bounded count); otherwise a shuffle join where
    each hot key of ``large`` is spread over ``salt_buckets`` tasks and the
    matching ``small`` rows are copied to each of them.  Null keys never match.
    """
    if how not in ("inner", "left"):
        raise ValueError("dimension_join supports inner and left joins")
    if small_rows_bound is not None and small_rows_bound <= max_broadcast_rows:
        return large.join(F.broadcast(small), key, how)
    if fits_broadcast(small, max_broadcast_rows):
        return large.join(F.broadcast(small), key, how)
    hot = frequent_keys(large, key, hot_share)
    if not hot:
        return large.join(small, key, how)
    salt = "__salt"
    joined = _salt_large(large, key, hot, salt, salt_buckets).join(
        _salt_small(small, key, hot, salt, salt_buckets), [key, salt], how
    )
    return joined.drop(salt)


def null_safe_anti_join(df: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose ``key`` does not occur in ``other``; two nulls count as equal.

    ``df`` is only shuffled when ``other`` has too many keys to broadcast.
    """
    right = checked_broadcast(other.select(F.col(key).alias("__anti_key")).distinct())
    cond: Column = df[key].eqNullSafe(right["__anti_key"])
    return df.join(right, cond, "left_anti")
