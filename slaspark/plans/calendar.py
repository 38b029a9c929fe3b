"""Holidays, the business-day calendar and per-ticket business-day measures."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slaspark.functions.business_days import BusinessCalendar
from slaspark.functions.dates import is_weekday, parse_day_first
from slaspark.plans.tickets import TICKETS_SQL_CTES, ingested_tickets
from slaspark.sources.tables import read_table


def holiday_dates(calendar: DataFrame, date_col: str = "date") -> DataFrame:
    """Distinct parsed holidays with whether they fall Monday to Friday."""
    parsed = calendar.select(parse_day_first(date_col).alias("holiday")).where(F.col("holiday").isNotNull())
    return parsed.distinct().withColumn("is_weekday", is_weekday("holiday"))


def load_calendar(spark: SparkSession, tables_dir: str) -> BusinessCalendar:
    """Read the holiday file once and build the business calendar from it."""
    return BusinessCalendar.from_holidays(holiday_dates(read_table(spark, tables_dir, "holiday_calendar")))


def holiday_calendar_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct holiday dates parsed from the holiday file, marking weekday ones."""
    return holiday_dates(read_table(spark, tables_dir, "holiday_calendar"))


def calendar_days(
    spark: SparkSession, calendar: BusinessCalendar, first: dt.date, last: dt.date
) -> DataFrame:
    """Date dimension from ``first`` to ``last`` inclusive with a running business-day index."""
    start = (first - dt.date(1970, 1, 1)).days
    end = (last - dt.date(1970, 1, 1)).days
    day = F.col("id").cast("int")
    days = spark.range(start, end + 1).select(day.alias("__x"), calendar.business_index(day).alias("__bx"), calendar.business_index(day + 1).alias("__bx_next"))
    date = F.date_from_unix_date(F.col("__x"))
    business = (F.col("__bx_next") - F.col("__bx")) == 1
    return days.select(
        date.alias("date"),
        is_weekday(date).alias("is_weekday"),
        (is_weekday(date) & ~business).alias("is_holiday"),
        business.alias("is_business_day"),
        (F.col("__bx") - calendar.business_index(F.lit(start))).cast("long").alias("business_day_index"),
    )


def business_day_calendar(
    spark: SparkSession,
    tables_dir: str,
    first: dt.date = dt.date(2021, 1, 1),
    last: dt.date = dt.date(2023, 12, 31),
) -> DataFrame:
    """Every date of the range with weekday, holiday and business-day flags and index.

    ``is_holiday`` marks any listed holiday, weekend ones included.
    """
    holidays = holiday_dates(read_table(spark, tables_dir, "holiday_calendar"))
    calendar = BusinessCalendar.from_holidays(holidays)
    days = calendar_days(spark, calendar, first, last)
    listed = holidays.select(F.col("holiday").alias("date"), F.lit(True).alias("__listed"))
    return (
        days.join(F.broadcast(listed), "date", "left")
        .withColumn("is_holiday", F.coalesce(F.col("__listed"), F.lit(False)))
        .select("date", "is_weekday", "is_holiday", "is_business_day", "business_day_index")
    )


def case_business_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Signed business days from opening to resolution of every ingested ticket with both dates."""
    calendar = load_calendar(spark, tables_dir)
    tickets = ingested_tickets(read_table(spark, tables_dir, "ticket_export"))
    both = tickets.where(F.col("open_date").isNotNull() & F.col("resolved_date").isNotNull())
    return calendar.with_business_days(
        both.select("case_id", "open_date", "resolved_date"), "open_date", "resolved_date"
    )


# ---- DuckDB statements of the same results, used to test the jobs ---------------------

# holidays: distinct parsed dates; bidx: business days before each day since 1900,
# counted by listing every day (independently of the closed form used by the jobs).
CALENDAR_SQL_CTES = """
holidays AS (
    SELECT DISTINCT h AS holiday FROM (
        SELECT CASE WHEN regexp_full_match(date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                    THEN try_strptime(date, '%d/%m/%Y')::DATE END AS h
        FROM holiday_calendar) WHERE h IS NOT NULL
),
all_days AS (
    SELECT CAST(d AS DATE) AS d FROM range(DATE '1900-01-01', DATE '2101-01-01', INTERVAL 1 DAY) t(d)
),
bidx AS (
    SELECT d, coalesce(sum(CASE WHEN isodow(d) <= 5 AND d NOT IN (SELECT holiday FROM holidays) THEN 1 ELSE 0 END)
               OVER (ORDER BY d ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS idx
    FROM all_days
)"""

HOLIDAY_CALENDAR_LOAD_SQL = f"""WITH {CALENDAR_SQL_CTES}
SELECT holiday, isodow(holiday) <= 5 AS is_weekday FROM holidays"""

CASE_BUSINESS_DAYS_SQL = f"""WITH {TICKETS_SQL_CTES}, {CALENDAR_SQL_CTES},
shifted AS (
    SELECT case_id, open_date, resolved_date,
           CASE WHEN resolved_date < open_date THEN 1 ELSE 0 END AS s
    FROM ingested WHERE open_date IS NOT NULL AND resolved_date IS NOT NULL
)
SELECT t.case_id, t.open_date, t.resolved_date, CAST(b.idx - a.idx AS BIGINT) AS business_days
FROM shifted t JOIN bidx a ON a.d = t.open_date + t.s JOIN bidx b ON b.d = t.resolved_date + t.s"""

BUSINESS_DAY_CALENDAR_SQL = f"""WITH {CALENDAR_SQL_CTES}
SELECT d AS date, isodow(d) <= 5 AS is_weekday, d IN (SELECT holiday FROM holidays) AS is_holiday,
       isodow(d) <= 5 AND d NOT IN (SELECT holiday FROM holidays) AS is_business_day,
       CAST(idx - (SELECT idx FROM bidx WHERE d = DATE '2021-01-01') AS BIGINT) AS business_day_index
FROM bidx WHERE d BETWEEN DATE '2021-01-01' AND DATE '2023-12-31'"""
