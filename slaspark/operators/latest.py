"""Keep one row of every key: its latest version, or one of its copies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slaspark.operators.joins import rows_and_frequent_keys
from slaspark.operators.shuffles import dealt_by


def _first_rows(df: DataFrame, keys: Sequence[str], order: Sequence[Column], rank: Column) -> DataFrame:
    return df.withColumn("__rank", rank.over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("__rank") == 1).drop("__rank")


def _reduced(df: DataFrame, keys: Sequence[str], order: Sequence[Column], rank: Column | None = None) -> DataFrame:
    """The rows of each of ``keys`` that ``rank``, by default the row number, puts first by ``order``.

    Rows are shuffled as they come and sorted once, behind the shuffle: sorting each task's
    input before it would take memory for all of it, to drop few rows.  Only keys that hold
    a large share of the rows, found by a pass over the first key alone, are also reduced before
    the shuffle, so each of them crosses it as at most one row per task.  The number of tasks
    behind the shuffle grows with the rows.
    """
    rank = F.row_number() if rank is None else rank
    rows, hot = rows_and_frequent_keys(df, keys[0])
    if not hot:
        return _first_rows(dealt_by(df, keys[0], rows), keys, order, rank)
    is_hot = F.coalesce(F.col(keys[0]).isin(hot), F.lit(False))
    rest = _first_rows(dealt_by(df.where(~is_hot), keys[0], rows), keys, order, rank)
    return rest.unionByName(_first_rows(df.where(is_hot), keys, order, rank))


def latest_per_key(df: DataFrame, key: str, order: str, ties: Sequence[str] = ()) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order`` value.

    Rows that tie on ``order`` are ordered by the columns in ``ties``; without them any one
    is kept, which suits ties that are copies.  No other column takes part, so those that the
    caller drops are never read.
    """
    return _reduced(df, [key], [F.col(order).desc_nulls_last(), *[F.col(c).asc_nulls_first() for c in ties]])


def latest_rows_per_key(df: DataFrame, key: str, order: str) -> DataFrame:
    """All rows of each ``key`` that have its greatest ``order`` value."""
    return _reduced(df, [key], [F.col(order).desc_nulls_last()], F.rank())


def latest_per_part(df: DataFrame, key: str, part: str, order: str) -> DataFrame:
    """One row with the greatest ``order`` value for each pair of ``key`` and ``part``."""
    return _reduced(df, [key, part], [F.col(order).desc_nulls_last()])


def one_per_version(df: DataFrame, key: str, version: str) -> DataFrame:
    """Any one row for each pair of ``key`` and ``version``, which suits rows that are copies then."""
    return _reduced(df, [key, version], [F.col(version)])
