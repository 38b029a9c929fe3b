"""Category shares per group: one-hot counts divided by the group size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slaspark.functions.rounding import rounded_ratio
from slaspark.sources.storage import ensure_checkpoint_dir


def pair_counts(df: DataFrame, group_col: str, category_col: str) -> DataFrame:
    """Rows per (group, category), null categories included: the only pass over ``df``.

    The result has one row per group and level seen, so it is small next to
    ``df``; it is checkpointed into the session's shared folder, and the levels
    and shares are then read from it without touching ``df`` again.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.groupBy(group_col, category_col).agg(F.count(F.lit(1)).alias("__n")).checkpoint()


def levels_of(counts: DataFrame, category_col: str) -> list[str]:
    """Sorted non-null levels in a pair-count table."""
    return sorted(r[0] for r in counts.where(F.col(category_col).isNotNull()).select(category_col).distinct().collect())


def _group_totals(counts: DataFrame, group_col: str, category_col: str) -> DataFrame:
    """One row per group: its rows as ``tickets`` and a map from each of its levels to that level's rows."""
    hit = F.when(F.col(category_col).isNotNull(), F.struct(category_col, "__n"))
    return counts.groupBy(group_col).agg(F.sum("__n").alias("tickets"), F.map_from_entries(F.collect_list(hit)).alias("__hits"))


def _matches(level: Column) -> Column:
    return F.coalesce(F.try_element_at("__hits", level), F.lit(0))


def category_shares_long(counts: DataFrame, group_col: str, category_col: str, levels: Sequence[str], digits: int = 3) -> DataFrame:
    """One row per (group, level), unseen levels included, with counts and rounded share."""
    wanted = F.array(*[F.lit(level) for level in levels]).cast("array<string>")
    long = _group_totals(counts, group_col, category_col).select("*", F.explode(wanted).alias("__level"))
    matches = _matches(F.col("__level"))
    return long.select(
        group_col,
        F.col("__level").alias(category_col),
        F.col("tickets").cast("long").alias("tickets"),
        matches.cast("long").alias("matches"),
        rounded_ratio(matches, F.col("tickets"), digits).alias("share"),
    )


def category_shares_wide(
    counts: DataFrame, group_col: str, category_col: str, columns: Mapping[str, str], digits: int = 3
) -> DataFrame:
    """One row per group with a share column per level; ``columns`` maps levels to column names."""
    totals = _group_totals(counts, group_col, category_col)
    return totals.select(
        group_col,
        *[rounded_ratio(_matches(F.lit(level)), F.col("tickets"), digits).alias(name) for level, name in columns.items()],
    )


def share_columns(levels: Sequence[str], prefix: str) -> dict[str, str]:
    """``<prefix><level>`` for each level; names that differ from an earlier one only in case get a number."""
    names: dict[str, str] = {}
    taken: set[str] = set()
    for level in levels:
        name, n = f"{prefix}{level}", 1
        while name.lower() in taken:
            n += 1
            name = f"{prefix}{level}_{n}"
        taken.add(name.lower())
        names[level] = name
    return names
