"""Deadlines: the last compliant resolution day of a ticket and the open backlog's age."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slaspark.functions.business_days import BusinessCalendar
from slaspark.functions.text import robot_nickname
from slaspark.plans.calendar import load_calendar
from slaspark.plans.report import recoded_urgency, scoped_tickets, sla_days_for
from slaspark.plans.tickets import ingested_tickets
from slaspark.settings import DEFAULT_REPORT, ReportSettings
from slaspark.sources.tables import read_table

EPOCH = dt.date(1970, 1, 1)


def add_due_dates(df: DataFrame, calendar: BusinessCalendar, open_col: str, days_col: str, out: str = "due_date") -> DataFrame:
    """Add the ``(days + 1)``-th business day on or after ``open_col``.

    A ticket resolved on or before that day has used at most ``days`` business days.
    """
    due = calendar.business_day(calendar.business_index(F.unix_date(F.col(open_col))) + F.col(days_col))
    return df.withColumn(out, F.date_from_unix_date(due.cast("int")))


def sla_due_dates(spark: SparkSession, tables_dir: str, settings: ReportSettings = DEFAULT_REPORT) -> DataFrame:
    """Last compliant resolution date of every scoped ticket with a service level."""
    scoped = scoped_tickets(read_table(spark, tables_dir, "ticket_export"), settings)
    with_sla = scoped.withColumn("sla_days", sla_days_for("urgency", settings)).where(
        F.col("open_date").isNotNull() & F.col("sla_days").isNotNull()
    )
    dated = add_due_dates(with_sla.select("case_id", "urgency", "open_date", "sla_days"), load_calendar(spark, tables_dir), "open_date", "sla_days")
    return dated.select("case_id", "urgency", "open_date", "sla_days", "due_date")


# States of a ticket still being worked on.
OPEN_STATES = ("Proceso Solucion", "Abierto")


def open_ticket_backlog(
    spark: SparkSession,
    tables_dir: str,
    as_of: dt.date = dt.date(2022, 12, 31),
    settings: ReportSettings = DEFAULT_REPORT,
) -> DataFrame:
    """Unresolved in-scope tickets opened by ``as_of`` with their business-day age and due status."""
    return _backlog(spark, tables_dir, as_of, settings).drop("summary")


def open_backlog_by_robot(
    spark: SparkSession,
    tables_dir: str,
    as_of: dt.date = dt.date(2022, 12, 31),
    settings: ReportSettings = DEFAULT_REPORT,
) -> DataFrame:
    """The open backlog's tickets and overdue tickets per robot and urgency, for daily triage.

    Tickets that name no robot of the inventory are counted under a null nickname.
    """
    named = _backlog(spark, tables_dir, as_of, settings).withColumn("nickname", robot_nickname("summary", settings.separator))
    counts = named.groupBy("nickname", "urgency").agg(F.count(F.lit(1)).alias("tickets"), F.count_if("past_due").alias("past_due"))
    known = read_table(spark, tables_dir, "robots").select(F.upper("assistant_nickname").alias("assistant_nickname")).distinct()
    joined = counts.join(known, counts["nickname"] == known["assistant_nickname"], "left")
    return joined.groupBy("assistant_nickname", "urgency").agg(F.sum("tickets").alias("tickets"), F.sum("past_due").alias("past_due"))


def _backlog(spark: SparkSession, tables_dir: str, as_of: dt.date, settings: ReportSettings) -> DataFrame:
    unresolved = (
        F.col("group").isin(list(settings.scope_groups))
        & F.col("state").isin(list(OPEN_STATES))
        & (F.col("open_date") <= F.lit(as_of))
    )
    backlog = ingested_tickets(read_table(spark, tables_dir, "ticket_export"), unresolved).select(
        "case_id",
        "group",
        recoded_urgency("urgency", settings).alias("urgency"),
        "open_date",
        "summary",
        F.lit(as_of).alias("__as_of"),
    )
    aged = load_calendar(spark, tables_dir).with_business_days(backlog, "open_date", "__as_of", "age_business_days")
    with_sla = aged.withColumn("sla_days", sla_days_for("urgency", settings))
    return with_sla.select(
        "case_id",
        "group",
        "urgency",
        "open_date",
        "age_business_days",
        "sla_days",
        F.when(F.col("sla_days").isNotNull(), F.col("age_business_days") > F.col("sla_days")).alias("past_due"),
        "summary",
    )
