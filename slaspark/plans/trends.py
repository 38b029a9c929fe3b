"""How compliance moves over time, per assignee and per robot."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slaspark.plans.report import report_from_tables

LAST_PERIOD = (dt.date(2022, 10, 1), dt.date(2022, 12, 31))
PREVIOUS_PERIOD = (dt.date(2022, 7, 1), dt.date(2022, 9, 30))


def assignee_breach_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Breached tickets per assignee and resolution week, and the breach rate of four weeks, to spot overload early."""
    week = F.trunc("resolved_date", "week").alias("week_start")
    breached = F.count_if(F.col("compliance") == 0).alias("breached")
    weeks = report_from_tables(spark, tables_dir).groupBy("assignee", week).agg(F.count(F.lit(1)).alias("tickets"), breached)
    four_weeks = Window.partitionBy("assignee").orderBy(F.unix_date("week_start")).rangeBetween(-21, 0)
    rolling = weeks.select("*", F.sum("tickets").over(four_weeks).alias("rolling_tickets"), F.sum("breached").over(four_weeks).alias("rolling_breached"))
    return rolling.withColumn("breach_rate", F.col("rolling_breached") / F.col("rolling_tickets"))


def robot_compliance_change(
    spark: SparkSession, tables_dir: str, last: tuple[dt.date, dt.date] = LAST_PERIOD, previous: tuple[dt.date, dt.date] = PREVIOUS_PERIOD
) -> DataFrame:
    """Each robot's compliance in the last period against the one before; null where a period has no tickets."""
    within = lambda period: F.col("resolved_date").between(*map(F.lit, period))
    met = F.col("compliance") == 1
    rows = report_from_tables(spark, tables_dir).where(within(last) | within(previous))
    counts = rows.groupBy("assistant_id", "assistant_nickname").agg(
        F.count_if(within(previous)).alias("previous_tickets"), F.count_if(within(last)).alias("last_tickets"),
        F.count_if(within(previous) & met).alias("previous_met"), F.count_if(within(last) & met).alias("last_met"),
    )
    rate: dict[str, Column] = {f"{p}_rate": F.try_divide(f"{p}_met", f"{p}_tickets") for p in ("previous", "last")}
    # Compared as fractions of whole numbers, so equal rates give exactly 0.
    rise = F.col("last_met") * F.col("previous_tickets") - F.col("previous_met") * F.col("last_tickets")
    both = (F.col("previous_tickets") > 0) & (F.col("last_tickets") > 0)
    rated = counts.withColumns(rate | {"change_sign": F.when(both, F.signum(rise).cast("int"))}).withColumn("change", F.col("last_rate") - F.col("previous_rate"))
    return rated.select("assistant_id", "assistant_nickname", "previous_tickets", "last_tickets", "previous_rate", "last_rate", "change", "change_sign")
