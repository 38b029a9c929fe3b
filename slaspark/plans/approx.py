"""Approximate answers in bounded memory, for inventories and exports too large to count exactly.

All three use sketches that Spark builds per task and merges across tasks:
HyperLogLog++ for distinct counts and a frequent-items sketch for heavy
hitters.  Memory per group is fixed by the requested accuracy, not by the
data volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slaspark.functions.dates import utc_day
from slaspark.functions.text import robot_nickname
from slaspark.plans.tickets import current_tickets
from slaspark.sources.tables import Tables, read_table

# HyperLogLog++ relative standard deviation: about 1%, so 3% is three deviations.
DISTINCT_RSD = 0.01


def approx_hosts_per_robot(roles: DataFrame, machines: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    hosts = machines.where(F.col("machine").isNotNull()).select("role_id", F.upper("machine").alias("host"))
    linked = hosts.join(roles.select("role_id", "assistant_id"), "role_id")
    return linked.groupBy("assistant_id").agg(F.approx_count_distinct("host", rsd).alias("machines_estimate"))


def approx_distinct_machines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct (case-insensitive) hosts per robot."""
    t = Tables(spark, tables_dir)
    return approx_hosts_per_robot(t.robot_roles, t.role_machines)


def daily_distinct_tickets(export: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    return export.groupBy(utc_day("exported_at").alias("export_day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("nro_caso", rsd).alias("tickets_estimate"),
    )


def approx_daily_distinct_tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact rows and approximate distinct tickets exported per UTC day."""
    return daily_distinct_tickets(read_table(spark, tables_dir, "ticket_export"))


def heavy_hitters(
    values: DataFrame, col: str, min_share: float = 0.01, floor_share: float = 0.005, tracked: int = 20_000
) -> DataFrame:
    """Values holding at least ``min_share`` of the non-null rows, in one pass.

    The frequent-items sketch keeps ``tracked`` counters per task and merges
    them; its count error is far below ``(min_share - floor_share) / 2`` of the
    rows, so reporting estimates at or above the midpoint of the two shares
    returns every value at ``min_share`` or more and none under ``floor_share``.
    """
    capacity = int(1 / floor_share) + 1
    top = F.call_function("approx_top_k", F.col(col), F.lit(capacity), F.lit(tracked))
    summary = values.where(F.col(col).isNotNull()).agg(F.count(F.lit(1)).alias("__n"), top.alias("__top"))
    items = summary.select("__n", F.explode("__top").alias("__t")).select(
        F.col("__t").getField("item").alias(col),
        F.col("__t").getField("count").cast("long").alias("tickets_estimate"),
        "__n",
    )
    cut = (min_share + floor_share) / 2
    return items.where(F.col("tickets_estimate") >= F.lit(cut) * F.col("__n")).select(
        col, "tickets_estimate", (F.col("tickets_estimate") / F.col("__n")).alias("share_estimate")
    )


def approx_robot_heavy_hitters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Robot nicknames named in at least one percent of current tickets."""
    tickets = current_tickets(read_table(spark, tables_dir, "ticket_export"))
    nicknames = tickets.select(robot_nickname("summary").alias("assistant_nickname")).where(
        F.col("assistant_nickname").isNotNull()
    )
    return heavy_hitters(nicknames, "assistant_nickname")
