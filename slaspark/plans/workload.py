"""How the backlog moves, which fixes did not hold, and what unresolved tickets cost.

Tickets are first reduced to counts or ranges per day, so the ordered steps see at
most one row per day of a robot or group, however many tickets it has.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slaspark.functions.business_days import BusinessCalendar
from slaspark.plans.calendar import load_calendar
from slaspark.plans.deadlines import EPOCH, OPEN_STATES
from slaspark.plans.report import recoded_urgency, report_from_tables, sla_days_for
from slaspark.plans.tickets import ingested_tickets
from slaspark.settings import DEFAULT_REPORT, ReportSettings
from slaspark.sources.storage import stored
from slaspark.sources.tables import read_table


def backlog_trend(tickets: DataFrame, calendar: BusinessCalendar, first: dt.date, last: dt.date, settings: ReportSettings = DEFAULT_REPORT) -> DataFrame:
    """Opened, resolved, open and past-due tickets per scope group and day from ``first`` to ``last``.

    A ticket changes the counts on at most three days: when it opens, when it becomes
    past due and when it is resolved.  The running sums of these changes are the backlog.
    """
    start, end = (first - EPOCH).days, (last - EPOCH).days
    days = tickets.sparkSession.range(start, end + 1).select(F.col("id").cast("int").alias("day"))
    overdue_from = days.groupBy(calendar.business_index(F.col("day")).alias("index")).agg(F.min("day").alias("overdue"))

    opened, resolved = F.unix_date("open_date"), F.unix_date("resolved_date")
    working = F.col("state").isin(list(OPEN_STATES))
    index = calendar.business_index(opened) + sla_days_for(recoded_urgency("urgency", settings), settings) + 1
    counts = (
        tickets.where(F.col("group").isin(list(settings.scope_groups)))
        .groupBy(
            "group",
            opened.alias("opened"),
            F.coalesce(resolved, F.when(working, F.lit(end + 1)), opened).alias("closed"),
            resolved.isNotNull().alias("resolved"),
            F.greatest(index, F.when(index.isNotNull(), calendar.business_index(F.lit(start)))).alias("index"),
        )
        .agg(F.count(F.lit(1)).alias("n"))
        .join(F.broadcast(overdue_from), "index", "left")  # one row per day of the range
    )
    n, none = F.col("n"), F.lit(0).cast("long")
    was_open = F.when(F.col("closed") > F.col("opened"), n).otherwise(none)
    was_overdue = F.when(F.col("closed") > F.col("overdue"), n).otherwise(none)

    def change(day: str, opened=none, resolved=none, open_at_end=none, past_due=none):
        return F.struct(
            F.col(day).alias("day"), opened.alias("opened"), resolved.alias("resolved"), open_at_end.alias("open_at_end"), past_due.alias("past_due")
        )

    changes = counts.select(
        "group",
        F.inline(
            F.array(
                change("opened", opened=n, open_at_end=was_open),
                change("overdue", past_due=was_overdue),
                change("closed", resolved=F.when(F.col("resolved"), n).otherwise(none), open_at_end=-was_open, past_due=-was_overdue),
            )
        ),
    )
    measures = ("opened", "resolved", "open_at_end", "past_due")
    every_day = days.select(F.explode(F.array(*map(F.lit, settings.scope_groups))).alias("group"), "day", *[none.alias(m) for m in measures])
    # All days before the range count as one.
    daily = changes.where(F.col("day") <= end).withColumn("day", F.greatest("day", F.lit(start - 1))).unionByName(every_day)
    daily = daily.groupBy("group", "day").agg(*[F.sum(m).alias(m) for m in measures])
    so_far = Window.partitionBy("group").orderBy("day")
    running = daily.withColumns({m: F.sum(m).over(so_far) for m in ("open_at_end", "past_due")})
    return running.where(F.col("day") >= start).select("group", F.date_from_unix_date("day").alias("day"), *measures)


def daily_backlog_trend(
    spark: SparkSession,
    tables_dir: str,
    first: dt.date = dt.date(2022, 1, 1),
    last: dt.date = dt.date(2022, 12, 31),
    settings: ReportSettings = DEFAULT_REPORT,
) -> DataFrame:
    """Each support group's backlog on every day from ``first`` to ``last``, to see whether it grows."""
    tickets = ingested_tickets(read_table(spark, tables_dir, "ticket_export"))
    return backlog_trend(tickets, load_calendar(spark, tables_dir), first, last, settings)


def recurrences(report: DataFrame, window_days: int = 7) -> DataFrame:
    """For each report row, the next ticket opened after its resolution for the same robot and symptom category.

    The row's own ticket is no follow-up, even where its dates are reversed.
    """
    kind = ["assistant_id", "symptom_category"]
    opened = report.where(F.col("symptom_category").isNotNull()).groupBy(*kind, F.col("open_date").alias("day"))
    opened = opened.agg(F.min("case_id").alias("low"), F.max("case_id").alias("high"))
    following = F.lead("day").over(Window.partitionBy(*kind).orderBy("day"))
    only_ticket = F.when(F.col("low") == F.col("high"), F.col("low"))
    opened = opened.select(*kind, "day", F.struct(F.col("day").alias("date"), only_ticket.alias("only_ticket"), following.alias("following")).alias("opening"))

    resolved = report.select(*kind, F.col("resolved_date").alias("day"), F.lit(None).cast(opened.schema["opening"].dataType).alias("opening"))
    days = opened.unionByName(resolved.distinct()).groupBy(*kind, "day").agg(F.max("opening").alias("opening"))
    later = Window.partitionBy(*kind).orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    openings = days.select(*kind, F.col("day").alias("resolved_date"), F.last("opening", ignorenulls=True).over(later).alias("next"))

    joined = report.join(openings, [*kind, "resolved_date"], "left")
    own = F.coalesce(F.col("next.only_ticket") == F.col("case_id"), F.lit(False))
    dated = joined.withColumn("next_open_date", F.when(own, F.col("next.following")).otherwise(F.col("next.date")))
    dated = dated.withColumn("days_to_next", F.date_diff("next_open_date", "resolved_date").cast("long"))
    recurred = F.coalesce(F.col("days_to_next") <= window_days, F.lit(False)).alias("recurred")
    return dated.select("case_id", *kind, "resolved_date", "next_open_date", "days_to_next", recurred)


def ticket_recurrence(spark: SparkSession, tables_dir: str, window_days: int = 7) -> DataFrame:
    """Resolved tickets and whether another of the same kind followed within days, to find fixes that did not hold."""
    columns = ["case_id", "assistant_id", "symptom_category", "open_date", "resolved_date"]
    return recurrences(stored(report_from_tables(spark, tables_dir).select(*columns), "recurrence"), window_days)


def fte_impact(report: DataFrame, ftes: DataFrame, calendar: BusinessCalendar) -> DataFrame:
    """Business days with an unresolved ticket per robot and month, and the FTEs exposed on them.

    Overlapping tickets are merged: each range only adds the days after all earlier ones.
    """
    ranges = report.where("open_date < resolved_date").groupBy("assistant_id", F.unix_date("open_date").alias("start"))
    ranges = ranges.agg(F.max(F.unix_date("resolved_date")).alias("end"))
    earlier = Window.partitionBy("assistant_id").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    added = ranges.withColumn("start", F.greatest("start", F.max("end").over(earlier))).where("start < end")

    month_of = lambda day: F.trunc(F.date_from_unix_date(day), "month")
    months = F.sequence(month_of(F.col("start")), month_of(F.col("end") - 1), F.expr("interval 1 month"))
    split = added.withColumn("month", F.explode(months))
    month_start, month_end = F.unix_date("month"), F.unix_date(F.add_months("month", 1))
    business_days = lambda start, end: calendar.business_index(end) - calendar.business_index(start)
    days = business_days(F.greatest("start", month_start), F.least("end", month_end))
    affected = split.groupBy("assistant_id", "month").agg(F.sum(days).cast("long").alias("affected_days")).where("affected_days > 0")

    month = F.try_make_timestamp("anio", "mes", F.lit(1), F.lit(0), F.lit(0), F.lit(0)).cast("date")
    monthly = ftes.groupBy(F.col("id_componente").alias("assistant_id"), month.alias("month")).agg(F.avg("ftes").alias("ftes"))
    joined = affected.join(monthly, ["assistant_id", "month"], "left")
    return joined.select(
        "assistant_id", "month", "affected_days", business_days(month_start, month_end).cast("long").alias("business_days"), "ftes", (F.col("affected_days") * F.col("ftes")).alias("fte_days")
    )


def robot_fte_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Robots' business days with an unresolved ticket and the full-time equivalents exposed, to rank them by impact."""
    return fte_impact(report_from_tables(spark, tables_dir), read_table(spark, tables_dir, "robot_ftes"), load_calendar(spark, tables_dir))
