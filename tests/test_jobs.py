"""History, snapshot diff, due dates and heavy hitters checked by brute force.

Export rows are built here; ticket numbers, states and text are invented for
the tests.  They include copies of a version, versions with equal timestamps
across tickets and null fields.
"""

import datetime as dt
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from slaspark.functions.business_days import BusinessCalendar
from slaspark.plans.approx import heavy_hitters
from slaspark.plans.deadlines import add_due_dates
from slaspark.plans.history import distinct_versions, state_as_of, state_transitions, version_history, with_validity
from slaspark.plans.snapshots import diff_rows
from slaspark.streaming.tickets import version_table
from slaspark.schemas import TICKET_EXPORT

UTC = dt.timezone.utc
STATES = ["Abierto", "Proceso Solucion", "Resuelto", "Cerrado"]


def _export_rows(seed=5, tickets=25):
    rnd = random.Random(seed)
    rows = []
    base = dt.datetime(2022, 3, 1, 12, 0, tzinfo=UTC)
    for case in range(tickets):
        for v in range(rnd.randint(1, 5)):
            ts = base + dt.timedelta(days=rnd.randint(0, 60), minutes=v)
            row = (
                1000 + case,
                rnd.choice(STATES),
                rnd.choice(["agente.a", None]),
                "Mesa Soporte Automatizacion Nivel 1",
                rnd.choice(["Alta", "Media", None]),
                "ACIS - Credenciales",
                f"RPAROBOT{case % 4} - error",
                "1/3/2022",
                rnd.choice(["5/3/2022", None]),
                ts,
            )
            rows.append(row)
            if rnd.random() < 0.3:
                rows.append(row)  # a repeated copy of the same version
    return rows


def _versions_brute(rows):
    by_case = defaultdict(dict)
    for r in rows:
        by_case[r[0]].setdefault(r[9], r)
    out = {}
    for case, versions in by_case.items():
        stamps = sorted(versions)
        for i, ts in enumerate(stamps):
            nxt = stamps[i + 1] if i + 1 < len(stamps) else None
            out[(case, ts)] = (versions[ts][1], nxt)
    return out


def _as_utc(ts):
    return ts.replace(tzinfo=UTC) if ts is not None and ts.tzinfo is None else ts


def _history_map(df):
    return {
        (r["case_id"], _as_utc(r["valid_from"])): (r["state"], _as_utc(r["valid_to"])) for r in df.collect()
    }


def test_version_history_matches_brute_force(spark):
    rows = _export_rows()
    export = spark.createDataFrame(rows, TICKET_EXPORT)
    history = version_history(export)
    expected = _versions_brute(rows)
    assert _history_map(history) == expected
    current = {r["case_id"] for r in history.where("is_current").collect()}
    assert current == {r[0] for r in rows} and history.where("is_current").count() == len(current)


def test_merged_history_ignores_batch_order_and_replays(spark, scratch_dir):
    rows = _export_rows(seed=9)
    rnd = random.Random(2)
    batches = [[], [], []]
    for r in rows:
        batches[rnd.randrange(3)].append(r)
    expected = _versions_brute(rows)
    for order in ([0, 1, 2], [2, 0, 1], [1, 1, 2, 0, 2]):
        table = version_table(spark, f"{scratch_dir}/{len(order)}-{order[0]}")
        for i, b in enumerate(order):
            table.append(distinct_versions(spark.createDataFrame(batches[b], TICKET_EXPORT)), i)
        assert _history_map(with_validity(table.read())) == expected


def test_state_as_of_and_transitions(spark):
    rows = _export_rows(seed=13)
    export = spark.createDataFrame(rows, TICKET_EXPORT)
    cut = dt.datetime(2022, 4, 1, tzinfo=UTC)
    expected = {}
    for r in sorted({r for r in rows if r[9] <= cut}, key=lambda r: r[9]):
        expected[r[0]] = r[1]
    got = {r["case_id"]: r["state"] for r in state_as_of(export, cut).collect()}
    assert got == expected

    versions = _versions_brute(rows)
    pairs = Counter()
    by_case = defaultdict(list)
    for (case, ts), (state, _) in versions.items():
        by_case[case].append((ts, state))
    for seq in by_case.values():
        seq.sort()
        prev = None
        for _, state in seq:
            pairs[(prev, state)] += 1
            prev = state
    got_pairs = {(r["from_state"], r["to_state"]): r["transitions"] for r in state_transitions(version_history(export)).collect()}
    assert got_pairs == dict(pairs)


def test_diff_rows_matches_brute_force(spark):
    old = [(1, "a", 1.0), (2, "b", None), (3, "c", 3.0), (4, None, 4.0)]
    new = [(1, "a", 1.0), (2, "b", 2.0), (4, None, 4.0), (5, "e", 5.0), (3, "C", 3.0)]
    schema = "k long, s string, x double"
    got = {
        r["k"]: (r["change"], list(r["changed_columns"]))
        for r in diff_rows(spark.createDataFrame(old, schema), spark.createDataFrame(new, schema), ["k"], ["k", "s", "x"]).collect()
    }
    assert got == {2: ("changed", ["x"]), 3: ("changed", ["s"]), 5: ("added", [])}
    removed = diff_rows(spark.createDataFrame(old, schema), spark.createDataFrame(new[:2], schema), ["k"], ["s", "x"])
    assert {r["k"]: r["change"] for r in removed.collect()} == {2: "changed", 3: "removed", 4: "removed"}


HOLIDAYS = [dt.date(2022, 1, 3), dt.date(2022, 1, 10), dt.date(2022, 3, 21), dt.date(2022, 4, 14), dt.date(2022, 4, 15)]


def _due_brute(open_day, days):
    """The (days + 1)-th business day on or after ``open_day``."""
    busy = np.busdaycalendar(holidays=np.array(HOLIDAYS, dtype="datetime64[D]"))
    start = np.datetime64(open_day)
    first = np.busday_offset(start, 0, roll="forward", busdaycal=busy)
    return np.busday_offset(first, days, busdaycal=busy).astype(dt.date)


def test_due_dates_match_numpy(spark):
    cal_df = spark.createDataFrame([(d,) for d in HOLIDAYS] + [(None,), (HOLIDAYS[0],)], "holiday date")
    calendar = BusinessCalendar.from_holidays(cal_df)
    rnd = random.Random(4)
    rows = [(i, dt.date(2022, 1, 1) + dt.timedelta(days=rnd.randint(0, 120)), rnd.choice([0, 1, 4, 6, 8])) for i in range(300)]
    rows.append((999, None, 4))
    df = spark.createDataFrame(rows, "id long, open_date date, sla_days int")
    got = {r["id"]: r["due_date"] for r in add_due_dates(df, calendar, "open_date", "sla_days").collect()}
    for i, open_day, days in rows:
        assert got[i] == (None if open_day is None else _due_brute(open_day, days)), (i, open_day, days)


def test_due_date_is_the_last_compliant_day(spark):
    calendar = BusinessCalendar.from_holidays(spark.createDataFrame([(d,) for d in HOLIDAYS], "holiday date"))
    rows = [(i, dt.date(2022, 1, 1) + dt.timedelta(days=i), 1 + i % 8) for i in range(0, 110, 3)]
    df = spark.createDataFrame(rows, "id long, open_date date, sla_days int")
    due = add_due_dates(df, calendar, "open_date", "sla_days")
    # The next business day after the due date is one day too late.
    late = add_due_dates(due.withColumn("one_more", F.col("sla_days") + 1), calendar, "open_date", "one_more", "late_date")
    timed = calendar.with_business_days(late, "open_date", "due_date")
    timed = calendar.with_business_days(timed, "open_date", "late_date", "late_days")
    for r in timed.collect():
        assert r["business_days"] <= r["sla_days"] < r["late_days"], r


def test_heavy_hitters_return_every_heavy_value(spark):
    rows = [("big",)] * 300 + [("mid",)] * 30 + [("edge",)] * 10 + [(f"v{i}",) for i in range(660)] + [(None,)] * 40
    df = spark.createDataFrame(rows, "nickname string").repartition(4)
    got = {r["nickname"]: r["tickets_estimate"] for r in heavy_hitters(df, "nickname", min_share=0.01, floor_share=0.005).collect()}
    assert set(got) == {"big", "mid", "edge"}
    assert got["big"] == 300 and got["mid"] == 30


def test_business_days_read_only_the_columns_they_need(spark, sf001):
    from slaspark.plans.calendar import case_business_days

    plan = case_business_days(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    scan = next(line for line in plan.splitlines() if "ReadSchema" in line and "nro_caso" in line)
    assert not any(column in scan.split("ReadSchema")[1] for column in ("resumen", "sintoma", "estado", "grupo", "urgencia", "asignatario"))


def test_version_history_shuffles_the_export_once(spark):
    texts = [f"'1/2/2022' AS {f.name}" for f in TICKET_EXPORT.fields[1:-1]]
    export = spark.range(500).selectExpr("id AS nro_caso", *texts, "timestamp_seconds(id) AS exported_at")
    plan = version_history(export)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
