"""Summaries of the SLA report for service managers.

Each summary is one aggregation over report rows, grouped by a robot, a
support group, an urgency level or an agent.  Aggregates combine on the map
side, so a robot named by a large share of tickets costs no single task more
than its partial counts.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slaspark.functions.dates import week_start
from slaspark.plans.report import REPORT_SQL_CTES, _map_lookup, profile_from_tables, report_from_tables, sla_days_for
from slaspark.sources.storage import stored
from slaspark.sources.tables import Tables

# Allowed business days under the proposed policy of the what-if comparison.
PROPOSED_SLA_DAYS: dict[str, int] = {"Inmediata": 3, "Media": 5, "Puede Esperar": 10}


def _rate(num: str, den: str):
    return F.when(F.col(den) > 0, F.col(num) / F.col(den))


def compliance_by_robot(report: DataFrame) -> DataFrame:
    counts = report.groupBy("assistant_id").agg(
        F.max("assistant_nickname").alias("assistant_nickname"),
        F.count(F.lit(1)).alias("tickets"),
        F.count_if(F.col("compliance") == 1).alias("compliant"),
        F.avg("business_days").alias("mean_business_days"),
    )
    return counts.select(
        "assistant_id",
        "assistant_nickname",
        "tickets",
        "compliant",
        _rate("compliant", "tickets").alias("compliance_rate"),
        "mean_business_days",
    )


def robot_compliance_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per robot: reported tickets, compliant tickets, compliance rate and mean business days."""
    return compliance_by_robot(report_from_tables(spark, tables_dir))


def compliance_by_group_month(report: DataFrame) -> DataFrame:
    counts = report.groupBy("group", F.trunc("open_date", "month").alias("open_month")).agg(
        F.count(F.lit(1)).alias("tickets"),
        F.count_if(F.col("compliance") == 1).alias("compliant"),
        F.count_if(F.col("sla_days").isNull()).alias("no_sla"),
    )
    return counts.select(
        "group",
        "open_month",
        "tickets",
        "compliant",
        (F.col("tickets") - F.col("compliant")).alias("breached"),
        "no_sla",
        _rate("compliant", "tickets").alias("compliance_rate"),
    )


def group_month_compliance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compliance per support group and opening month."""
    return compliance_by_group_month(report_from_tables(spark, tables_dir))


def compliance_by_urgency(report: DataFrame) -> DataFrame:
    return report.groupBy("urgency").agg(
        sla_days_for(F.first("urgency")).alias("sla_days"),
        F.count(F.lit(1)).alias("tickets"),
        F.count_if(F.col("compliance") == 1).alias("compliant"),
        F.avg("business_days").alias("mean_business_days"),
        F.min("business_days").alias("min_business_days"),
        F.max("business_days").alias("max_business_days"),
    )


def urgency_compliance_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compliance and elapsed business days per recoded urgency level."""
    return compliance_by_urgency(report_from_tables(spark, tables_dir))


def symptom_counts(report: DataFrame) -> DataFrame:
    counts = report.groupBy("assistant_id", "symptom_category").agg(
        F.count(F.lit(1)).alias("tickets"), F.count_if(F.col("compliance") == 1).alias("compliant")
    )
    # The window runs over the aggregated rows: one per robot and category.
    robot_total = F.sum("tickets").over(Window.partitionBy("assistant_id"))
    return counts.select(
        "assistant_id", "symptom_category", "tickets", "compliant", (F.col("tickets") / robot_total).alias("share_of_robot")
    )


def symptom_category_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reported tickets per robot and symptom category, with the category's share of the robot."""
    return symptom_counts(report_from_tables(spark, tables_dir))


def top_robots(report: DataFrame, k: int = 10) -> DataFrame:
    """Robots whose competition rank by ticket count is at most ``k`` (ties kept).

    The counts are stored once.  The k-th largest comes from a bounded top-k; the ranks are computed
    on the distinct counts at or above it (at most k values), so no step
    gathers all robots into one task.
    """
    counts = report.groupBy("assistant_id").agg(
        F.max("assistant_nickname").alias("assistant_nickname"), F.count(F.lit(1)).alias("tickets")
    )
    counts = stored(counts, "robot-counts")
    top = counts.select("tickets").orderBy(F.desc("tickets")).limit(k).collect()
    if not top:
        return counts.select("assistant_id", "assistant_nickname", "tickets", F.lit(None).cast("long").alias("rank")).limit(0)
    threshold = top[-1]["tickets"]
    kept = counts.where(F.col("tickets") >= threshold)
    per_count = kept.groupBy("tickets").agg(F.count(F.lit(1)).alias("__robots"))
    above = Window.orderBy(F.desc("tickets")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = per_count.select(
        "tickets", (F.lit(1) + F.coalesce(F.sum("__robots").over(above), F.lit(0))).cast("long").alias("rank")
    )
    ranked = kept.join(F.broadcast(ranks), "tickets")
    return ranked.where(F.col("rank") <= k).select("assistant_id", "assistant_nickname", "tickets", "rank")


def top_robots_by_tickets(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k robots with the most reported tickets, ties at the boundary included."""
    return top_robots(report_from_tables(spark, tables_dir), k)


def workload_by_assignee(report: DataFrame) -> DataFrame:
    return report.groupBy("assignee").agg(
        F.count(F.lit(1)).alias("tickets"),
        F.count_distinct("assistant_id").alias("robots"),
        F.count_if(F.col("compliance") == 1).alias("compliant"),
        F.avg("business_days").alias("mean_business_days"),
    )


def assignee_workload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per assignee: reported tickets, robots served, compliant tickets and mean business days."""
    return workload_by_assignee(report_from_tables(spark, tables_dir))


def tickets_per_fte(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reported tickets per full-time equivalent for every profiled robot."""
    tables = Tables(spark, tables_dir)
    profile = profile_from_tables(tables)
    counts = report_from_tables(spark, tables_dir).groupBy("assistant_id").agg(F.count(F.lit(1)).alias("tickets"))
    joined = profile.join(counts, "assistant_id", "left")
    tickets = F.coalesce(F.col("tickets"), F.lit(0)).cast("long")
    return joined.select(
        "assistant_id",
        "assistant_nickname",
        tickets.alias("tickets"),
        "ftes",
        F.when(F.col("ftes").isNotNull() & (F.col("ftes") != 0), tickets / F.col("ftes")).alias("tickets_per_fte"),
    )


def rolling_compliance(report: DataFrame, weeks: int = 4) -> DataFrame:
    """Weekly compliance per robot and over the trailing ``weeks`` calendar weeks."""
    weekly = report.groupBy("assistant_id", week_start("resolved_date").alias("week_start")).agg(
        F.count(F.lit(1)).alias("tickets"), F.count_if(F.col("compliance") == 1).alias("compliant")
    )
    # A range frame over day numbers counts empty weeks as zero without generating them.
    trailing = (
        Window.partitionBy("assistant_id")
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-7 * (weeks - 1), 0)
    )
    rolled = weekly.select(
        "assistant_id",
        "week_start",
        "tickets",
        "compliant",
        F.sum("tickets").over(trailing).alias("rolling_tickets"),
        F.sum("compliant").over(trailing).alias("rolling_compliant"),
    )
    return rolled.withColumn("rolling_rate", _rate("rolling_compliant", "rolling_tickets"))


def rolling_robot_compliance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per robot and resolution week: compliance that week and over the trailing four weeks."""
    return rolling_compliance(report_from_tables(spark, tables_dir))


def policy_what_if(report: DataFrame, proposed: Mapping[str, int] = PROPOSED_SLA_DAYS) -> DataFrame:
    """Current against proposed compliance per urgency value."""
    proposed_days = _map_lookup(F.col("urgency"), dict(proposed)).cast("long")
    marked = report.withColumn("__proposed", proposed_days)
    return marked.groupBy("urgency").agg(
        F.count(F.lit(1)).alias("tickets"),
        sla_days_for(F.first("urgency")).alias("current_sla"),
        F.first("__proposed").alias("proposed_sla"),
        F.count_if(F.col("compliance") == 1).alias("current_compliant"),
        F.count_if(F.col("business_days") <= F.col("__proposed")).alias("proposed_compliant"),
    )


def sla_policy_what_if(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compliance under the current service levels against a proposed set."""
    return policy_what_if(report_from_tables(spark, tables_dir))


def business_day_quantiles(report: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of business days per support group.

    ``percentile_approx`` keeps a bounded summary per group whose rank error is
    at most ``1 / accuracy`` of the group size.
    """
    q = F.percentile_approx("business_days", [0.5, 0.9, 0.99], accuracy)
    agg = report.groupBy("group").agg(F.count(F.lit(1)).alias("tickets"), q.alias("__q"))
    return agg.select(
        "group",
        "tickets",
        F.col("__q")[0].cast("long").alias("p50"),
        F.col("__q")[1].cast("long").alias("p90"),
        F.col("__q")[2].cast("long").alias("p99"),
    )


def approx_business_day_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of business days per support group."""
    return business_day_quantiles(report_from_tables(spark, tables_dir))


# ---- DuckDB statements of the same results, used to test the jobs ---------------------

ROBOT_COMPLIANCE_SUMMARY_SQL = f"""WITH {REPORT_SQL_CTES}
SELECT assistant_id, max(assistant_nickname) AS assistant_nickname, count(*) AS tickets,
       count(*) FILTER (WHERE compliance = 1) AS compliant,
       count(*) FILTER (WHERE compliance = 1) / count(*) AS compliance_rate,
       avg(business_days) AS mean_business_days
FROM report GROUP BY assistant_id"""

GROUP_MONTH_COMPLIANCE_SQL = f"""WITH {REPORT_SQL_CTES}
SELECT "group", CAST(date_trunc('month', open_date) AS DATE) AS open_month, count(*) AS tickets,
       count(*) FILTER (WHERE compliance = 1) AS compliant,
       count(*) - count(*) FILTER (WHERE compliance = 1) AS breached,
       count(*) FILTER (WHERE sla_days IS NULL) AS no_sla,
       count(*) FILTER (WHERE compliance = 1) / count(*) AS compliance_rate
FROM report GROUP BY ALL"""

URGENCY_COMPLIANCE_SUMMARY_SQL = f"""WITH {REPORT_SQL_CTES}
SELECT urgency, max(sla_days) AS sla_days, count(*) AS tickets,
       count(*) FILTER (WHERE compliance = 1) AS compliant, avg(business_days) AS mean_business_days,
       min(business_days) AS min_business_days, max(business_days) AS max_business_days
FROM report GROUP BY urgency"""

SYMPTOM_CATEGORY_COUNTS_SQL = f"""WITH {REPORT_SQL_CTES},
counts AS (
    SELECT assistant_id, symptom_category, count(*) AS tickets, count(*) FILTER (WHERE compliance = 1) AS compliant
    FROM report GROUP BY assistant_id, symptom_category
)
SELECT *, tickets / sum(tickets) OVER (PARTITION BY assistant_id) AS share_of_robot FROM counts"""

TOP_ROBOTS_BY_TICKETS_SQL = f"""WITH {REPORT_SQL_CTES},
counts AS (SELECT assistant_id, max(assistant_nickname) AS assistant_nickname, count(*) AS tickets
           FROM report GROUP BY assistant_id),
ranked AS (SELECT *, CAST(rank() OVER (ORDER BY tickets DESC) AS BIGINT) AS rank FROM counts)
SELECT * FROM ranked WHERE rank <= 10"""

ASSIGNEE_WORKLOAD_SQL = f"""WITH {REPORT_SQL_CTES}
SELECT assignee, count(*) AS tickets, count(DISTINCT assistant_id) AS robots,
       count(*) FILTER (WHERE compliance = 1) AS compliant, avg(business_days) AS mean_business_days
FROM report GROUP BY assignee"""

TICKETS_PER_FTE_SQL = f"""WITH {REPORT_SQL_CTES},
counts AS (SELECT assistant_id, count(*) AS tickets FROM report GROUP BY assistant_id)
SELECT p.assistant_id, p.assistant_nickname, CAST(coalesce(c.tickets, 0) AS BIGINT) AS tickets, p.ftes,
       CASE WHEN p.ftes IS NOT NULL AND p.ftes <> 0 THEN coalesce(c.tickets, 0) / p.ftes END AS tickets_per_fte
FROM profile p LEFT JOIN counts c ON c.assistant_id = p.assistant_id"""

ROLLING_ROBOT_COMPLIANCE_SQL = f"""WITH {REPORT_SQL_CTES},
weekly AS (
    SELECT assistant_id, CAST(resolved_date - CAST(isodow(resolved_date) - 1 AS INTEGER) AS DATE) AS week_start,
           count(*) AS tickets, count(*) FILTER (WHERE compliance = 1) AS compliant
    FROM report GROUP BY ALL
)
SELECT w.assistant_id, w.week_start, w.tickets, w.compliant,
       sum(p.tickets) AS rolling_tickets, sum(p.compliant) AS rolling_compliant,
       sum(p.compliant) / sum(p.tickets) AS rolling_rate
FROM weekly w JOIN weekly p ON p.assistant_id = w.assistant_id
     AND p.week_start BETWEEN w.week_start - 21 AND w.week_start
GROUP BY w.assistant_id, w.week_start, w.tickets, w.compliant"""

SLA_POLICY_WHAT_IF_SQL = f"""WITH {REPORT_SQL_CTES},
proposed AS (
    SELECT *, CAST(CASE urgency WHEN 'Inmediata' THEN 3 WHEN 'Media' THEN 5 WHEN 'Puede Esperar' THEN 10 END AS BIGINT) AS proposed_sla
    FROM report
)
SELECT urgency, count(*) AS tickets, max(sla_days) AS current_sla, max(proposed_sla) AS proposed_sla,
       count(*) FILTER (WHERE compliance = 1) AS current_compliant,
       count(*) FILTER (WHERE business_days <= proposed_sla) AS proposed_compliant
FROM proposed GROUP BY urgency"""
