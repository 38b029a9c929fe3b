"""Backlog, recurrence and impact jobs against plain Python that looks at every ticket and day."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from functools import cache

import pytest

from slaspark.plans.calendar import holiday_calendar_load
from slaspark.plans.report import report_from_tables
from slaspark.plans.tickets import ingested_tickets
from slaspark.plans.workload import daily_backlog_trend, recurrences, robot_fte_impact, ticket_recurrence
from slaspark.settings import DEFAULT_REPORT
from slaspark.sources.tables import read_table

DAY = dt.timedelta(days=1)


@pytest.fixture(params=["sf0.001", "odd"])
def tables_dir(request, data_root) -> str:
    return str(data_root / request.param)


def _days(first, last):
    return [first + i * DAY for i in range((last - first).days)]


def test_backlog_trend_equals_a_daily_count(spark, tables_dir):
    holidays = {r[0] for r in holiday_calendar_load(spark, tables_dir).collect()}
    business = cache(lambda a, b: sum(d.weekday() < 5 and d not in holidays for d in _days(a, b)))
    first, last = dt.date(2022, 4, 1), dt.date(2022, 5, 15)
    tickets = ingested_tickets(read_table(spark, tables_dir, "ticket_export")).collect()
    want = {}
    for group in DEFAULT_REPORT.scope_groups:
        rows = [r for r in tickets if r["group"] == group]
        for day in _days(first, last + DAY):
            left = [r for r in rows if r["open_date"] <= day and (r["resolved_date"] > day if r["resolved_date"] else r["state"] in ("Proceso Solucion", "Abierto"))]
            limit = lambda r: DEFAULT_REPORT.sla_map.get(DEFAULT_REPORT.recode_map.get(r["urgency"], r["urgency"]), 10**9)
            late = sum((day - r["open_date"]).days > limit(r) and business(r["open_date"], day) > limit(r) for r in left)
            want[group, day] = (sum(r["open_date"] == day for r in rows), sum(r["resolved_date"] == day for r in rows), len(left), late)
    assert {(r[0], r[1]): tuple(r)[2:] for r in daily_backlog_trend(spark, tables_dir, first, last).collect()} == want


def test_backlog_trend_covers_every_day_of_its_period(spark, tables_dir):
    tickets = [r for r in ingested_tickets(read_table(spark, tables_dir, "ticket_export")).collect() if r["group"] in DEFAULT_REPORT.scope_groups]
    in_2022 = lambda column: sum(r[column] is not None and r[column].year == 2022 for r in tickets)
    got = daily_backlog_trend(spark, tables_dir).collect()
    assert len({(r["group"], r["day"]) for r in got}) == len(got) == 3 * 365
    assert (sum(r["opened"] for r in got), sum(r["resolved"] for r in got)) == (in_2022("open_date"), in_2022("resolved_date"))


def test_recurrence_equals_a_search_of_all_tickets(spark, tables_dir):
    rows = report_from_tables(spark, tables_dir).collect()
    kinds = defaultdict(list)
    for r in rows:
        kinds[r["assistant_id"], r["symptom_category"]].append(r)
    want = set()
    for r in rows:
        kind = (r["assistant_id"], r["symptom_category"])
        later = [o["open_date"] for o in kinds[kind] if kind[1] is not None and o["case_id"] != r["case_id"] and o["open_date"] > r["resolved_date"]]
        gap = (min(later) - r["resolved_date"]).days if later else None
        want.add((r["case_id"], *kind, r["resolved_date"], min(later, default=None), gap, gap is not None and gap <= 7))
    got = [tuple(r) for r in ticket_recurrence(spark, tables_dir).collect()]
    assert len(got) == len(rows) and set(got) == want


def test_a_ticket_with_reversed_dates_does_not_follow_itself(spark):
    day = lambda n: dt.date(2022, 3, n)
    rows = [(1, 7, "Red", day(9), day(2)), (2, 7, "Red", day(20), day(20)), (3, 7, None, day(1), day(1)), (4, 7, "red", day(3), day(3))]
    report = spark.createDataFrame(rows, "case_id long, assistant_id long, symptom_category string, open_date date, resolved_date date")
    got = {r["case_id"]: (r["next_open_date"], r["recurred"]) for r in recurrences(report).collect()}
    assert got == {1: (day(20), False), 2: (None, False), 3: (None, False), 4: (None, False)}


def test_fte_impact_equals_a_set_of_days(spark, tables_dir):
    holidays = {r[0] for r in holiday_calendar_load(spark, tables_dir).collect()}
    works = lambda d: d.weekday() < 5 and d not in holidays
    affected, ftes = defaultdict(set), defaultdict(list)
    for r in report_from_tables(spark, tables_dir).collect():
        for d in filter(works, _days(r["open_date"], r["resolved_date"])):
            affected[r["assistant_id"], d.replace(day=1)].add(d)
    for r in read_table(spark, tables_dir, "robot_ftes").where("ftes is not null").collect():
        ftes[r["id_componente"], r["anio"], r["mes"]].append(r["ftes"])
    want = {}
    for (robot, month), days in affected.items():
        found = ftes.get((robot, month.year, month.month))
        mean = sum(found) / len(found) if found else None
        in_month = sum(map(works, _days(month, (month + 31 * DAY).replace(day=1))))
        want[robot, month] = (len(days), in_month, mean, None if mean is None else len(days) * mean)
    assert {(r[0], r[1]): tuple(r)[2:] for r in robot_fte_impact(spark, tables_dir).collect()} == want
