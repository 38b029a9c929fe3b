"""Trend and backlog summaries against plain Python over the rows they summarise."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from slaspark.plans.deadlines import open_backlog_by_robot, open_ticket_backlog
from slaspark.plans.report import report_from_tables
from slaspark.plans.trends import LAST_PERIOD, PREVIOUS_PERIOD, assignee_breach_trend, robot_compliance_change


def test_trends_equal_brute_force(spark, sf001):
    rows = report_from_tables(spark, sf001).select("assignee", "assistant_id", "resolved_date", "compliance").collect()
    monday = lambda day: day - dt.timedelta(days=day.weekday())
    n, bad = Counter((r[0], monday(r[2])) for r in rows), Counter((r[0], monday(r[2])) for r in rows if not r[3])
    four = lambda counts, key: sum(counts[key[0], key[1] - dt.timedelta(weeks=k)] for k in range(4))
    want = {(*key, n[key], bad[key], four(n, key), four(bad, key), four(bad, key) / four(n, key)) for key in set(n)}
    assert {tuple(r) for r in assignee_breach_trend(spark, sf001).collect()} == want

    got = {r["assistant_id"]: r for r in robot_compliance_change(spark, sf001).collect()}
    seen = lambda robot, period: [r[3] for r in rows if r[1] == robot and period[0] <= r[2] <= period[1]]
    assert set(got) == {r[1] for r in rows if seen(r[1], LAST_PERIOD) or seen(r[1], PREVIOUS_PERIOD)}
    for robot, row in got.items():
        last, before = seen(robot, LAST_PERIOD), seen(robot, PREVIOUS_PERIOD)
        a, b = (sum(x) / len(x) if x else None for x in (last, before))
        sign = None if a is None or b is None else (a > b) - (a < b)
        assert (row["last_tickets"], row["previous_tickets"], row["last_rate"], row["previous_rate"], row["change_sign"]) == (len(last), len(before), a, b, sign)


def test_backlog_by_robot_counts_every_ticket_once(spark, sf001):
    rows, backlog = open_backlog_by_robot(spark, sf001).collect(), open_ticket_backlog(spark, sf001).collect()
    assert sum(r["tickets"] for r in rows) == len(backlog) and sum(r["past_due"] for r in rows) == sum(bool(r["past_due"]) for r in backlog)
    known = {r[0].upper() for r in spark.read.parquet(f"{sf001}/robots.parquet").select("assistant_nickname").collect()}
    assert len({(r[0], r[1]) for r in rows}) == len(rows) and {r[0] for r in rows} - {None} <= known
