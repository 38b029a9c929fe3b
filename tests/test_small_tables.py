"""Jobs over small tables written for the tests, with their results worked out by hand or by brute force."""

import datetime as dt
import random
from collections import defaultdict

import numpy as np
import pytest

from slaspark.functions.business_days import BusinessCalendar
from slaspark.plans.approx import approx_daily_distinct_tickets, approx_distinct_machines
from slaspark.plans.checks import robot_inventory_checks, ticket_export_quality_checks
from slaspark.plans.deadlines import add_due_dates, open_ticket_backlog
from slaspark.plans.models import symptom_category_classifier
from slaspark.plans.summaries import approx_business_day_quantiles, top_robots
from slaspark.schemas import TABLES
from slaspark.settings import DEFAULT_REPORT
from slaspark.sources import storage
from slaspark.streaming.tickets import run_export_volume_stream

GROUP = DEFAULT_REPORT.scope_groups[0]
EXPORTED = dt.datetime(2023, 2, 1, 10, 30, tzinfo=dt.timezone.utc)


def exported(case, state="Abierto", group=GROUP, urgency="Media", opened="1/12/2022", resolved=None, symptom="ACIS - Red", summary="RPAX - error", at=EXPORTED):
    return (case, state, "agente.a", group, urgency, symptom, summary, opened, resolved, at)


def tables(spark, folder, **rows):
    for name, schema in TABLES.items():
        spark.createDataFrame(rows.get(name, []), schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_open_backlog(spark, scratch_dir):
    rows = [
        exported(1, opened="27/12/2022", urgency="Alta"),  # 4 working days: just in time
        exported(2, opened="23/12/2022", urgency="Alta"),  # 5, as the 26th is a holiday
        exported(3, "Proceso Solucion", opened="31/12/2022", urgency="No es urgente"),
        exported(4, opened="1/1/2021", urgency="Otra"),
        exported(5, opened="1/1/2023"),
        exported(6, "abierto"),
        exported(7, "Resuelto"),
        exported(8, group=f"{GROUP} "),
        exported(9, at=EXPORTED - dt.timedelta(days=1)),  # closed by its next export
        exported(9, "Cerrado"),
        exported(10, opened="30/2/2022"),
        exported(11, opened="2/12/2022", summary=None, symptom=None, resolved=" "),
    ]
    got = open_ticket_backlog(spark, tables(spark, scratch_dir, ticket_export=rows, holiday_calendar=[("26/12/2022",)]))
    assert sorted(map(tuple, got.collect())) == [
        (1, GROUP, "Inmediata", dt.date(2022, 12, 27), 4, 4, False),
        (2, GROUP, "Inmediata", dt.date(2022, 12, 23), 5, 4, True),
        (3, GROUP, "Puede Esperar", dt.date(2022, 12, 31), 0, 8, False),
        (4, GROUP, "Otra", dt.date(2021, 1, 1), 520, None, None),
        (11, GROUP, "Media", dt.date(2022, 12, 2), 20, 6, True),
    ]


def test_inventory_checks(spark, scratch_dir):
    robot = lambda i, name, state="Activo", kind="RPA": (i, name, "SI", state, kind, "NO")
    folder = tables(
        spark,
        scratch_dir,
        robots=[robot(1, "RPAx"), robot(1, "RPAy"), robot(2, "rpaX"), robot(3, " RPAx"), robot(4, "RPAz", "Inactivo"), robot(5, "RPAw", kind="EUC")],
        robot_roles=[(10, 1), (11, 2), (12, 99), (13, 3)],
        role_machines=[(10, "h1"), (10, "h1"), (10, "H1"), (11, None), (11, None), (50, "h2")],
        robot_ftes=[(1, 2022, 1, 0.5), (1, 2022, 1, 0.25), (1, 2022, 1, 0.25), (2, 2022, 1, None), (98, 2022, 1, 1.0)],
    )
    assert {r["check"]: r["rows"] for r in robot_inventory_checks(spark, folder).collect()} == {
        "robots_duplicate_id": 2,
        "nickname_collision": 2,
        "roles_unknown_robot": 1,
        "machines_unknown_role": 1,
        "machines_null": 2,
        "machines_repeated": 2,
        "ftes_unknown_robot": 1,
        "ftes_null": 1,
        "ftes_repeated_month": 2,
        "active_without_machine": 2,
    }


def test_export_checks(spark, scratch_dir):
    rows = [
        exported(1, "Resuelto", opened="5/1/2022", resolved="4/1/2022"),
        exported(1, "Resuelto", opened="5/1/2022", resolved="4/1/2022"),
        exported(1, at=EXPORTED - dt.timedelta(days=1)),
        exported(2, "resuelto", opened=" ", summary="RPAX error"),
        exported(3, "Cerrado", opened="2022-01-05", summary=None, symptom=None),
        exported(4, "Resuelto", resolved="31/2/2022", group=None, urgency=None),
    ]
    got = {r["check"]: r["rows"] for r in ticket_export_quality_checks(spark, tables(spark, scratch_dir, ticket_export=rows)).collect()}
    assert got == {
        "rows_total": 6,
        "exact_repeat_rows": 1,
        "superseded_versions": 1,
        "tickets": 4,
        "open_date_missing": 1,
        "open_date_unparseable": 1,
        "resolved_date_unparseable": 1,
        "resolved_before_open": 1,
        "resolved_state_without_date": 2,
        "state_unknown": 1,
        "summary_null": 1,
        "summary_no_separator": 1,
        "symptom_null": 1,
        "group_null": 1,
        "urgency_null": 1,
    }


def test_categories_are_learned_from_telling_summaries(spark, scratch_dir):
    rng = random.Random(2)
    words = {"Red": "cable", "Credenciales": "clave", "Datos": "tabla", "Pantalla": "ventana"}
    rows = []
    for case in range(1200):
        category = rng.choice(list(words))
        text = [rng.choice(["error", "falla", "robot", "hoy", "otra"]) for _ in range(4)] + [words[category]]
        rng.shuffle(text)
        rows.append(exported(case, "Resuelto", resolved="5/12/2022", symptom="ACIS" if case % 6 == 0 else f"ACIS - {category}", summary=f"RPAX - {' '.join(text)}"))
    folder = tables(spark, scratch_dir, ticket_export=rows)
    told = {row[0]: next(c for c, word in words.items() if word in row[6]) for row in rows}
    got = symptom_category_classifier(spark, folder).collect()
    assert {r["case_id"] for r in got} == {case for case in told if case % 6 == 0}
    assert np.mean([told[r["case_id"]] == r["predicted_category"] for r in got]) >= 0.9
    measured = storage.read_latest(spark, f"{storage.dataset_dir(spark, folder, 'models')}/symptom_category/held_out_accuracy").first()
    assert measured["accuracy"] >= 0.9 > measured["majority_baseline"]


def test_sketches_stay_close_to_exact_counts(spark, scratch_dir):
    rng = random.Random(4)
    hosts = [(rng.randint(0, 9), f"{rng.choice('hH')}{int(rng.random() ** 2 * 3000)}") for _ in range(20_000)]
    days = [exported(rng.randint(0, 2000), at=EXPORTED + dt.timedelta(days=rng.randint(0, 3))) for _ in range(9000)]
    folder = tables(spark, scratch_dir, robot_roles=[(i, i // 2) for i in range(10)], role_machines=hosts, ticket_export=days)
    exact = defaultdict(set)
    for role, host in hosts:
        exact["robot", role // 2].add(host.upper())
    for row in days:
        exact["day", row[9].date()].add(row[0])
    for kind, df in (("robot", approx_distinct_machines(spark, folder)), ("day", approx_daily_distinct_tickets(spark, folder))):
        got = {(kind, r[0]): r[-1] for r in df.collect()}
        assert got.keys() == {key for key in exact if key[0] == kind}
        assert all(abs(n - len(exact[key])) <= 0.1 * len(exact[key]) for key, n in got.items())


def test_quantiles_lie_near_the_exact_ranks(spark, sf001):
    from slaspark.plans.report import report_from_tables

    days = defaultdict(list)
    for r in report_from_tables(spark, sf001).collect():
        days[r["group"]].append(r["business_days"])
    got = approx_business_day_quantiles(spark, sf001).collect()
    assert {r["group"] for r in got} == days.keys()
    for r in got:
        values = sorted(days[r["group"]])
        for name, share in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            rank = share * len(values)
            assert np.searchsorted(values, r[name]) - 1 <= rank <= np.searchsorted(values, r[name], side="right") + 1


def test_exported_rows_count_in_their_hour_however_late(spark, scratch_dir):
    hour = EXPORTED.replace(minute=0)
    first = [exported(1), exported(1), exported(2, "Cerrado"), exported(2, at=hour + dt.timedelta(hours=1))]
    late = [exported(1, "Resuelto", at=hour), exported(3, "resuelto", at=hour + dt.timedelta(minutes=59, seconds=59))]
    source = f"{scratch_dir}/source"
    for rows in (first, late):
        spark.createDataFrame(rows, TABLES["ticket_export"]).coalesce(1).write.mode("append").parquet(source)
        for _ in range(2):  # a second run finds nothing new
            got = run_export_volume_stream(spark, source, f"{scratch_dir}/counts", f"{scratch_dir}/checkpoint", 1)
    utc = lambda ts: ts if ts.tzinfo else ts.astimezone(dt.timezone.utc)
    assert sorted((utc(r[0]), r["rows"], r["tickets"], r["resolved_versions"]) for r in got.collect()) == [(hour, 5, 3, 2), (hour + dt.timedelta(hours=1), 1, 1, 0)]


@pytest.mark.parametrize("holidays", [[], [dt.date(2022, 3, 4)], [dt.date(1995, 1, 2) + dt.timedelta(days=d) for d in (*range(0, 90), *range(200, 9000, 17))]])
def test_due_dates_invert_the_business_days(spark, holidays):
    calendar = BusinessCalendar.from_holidays(spark.createDataFrame([(d,) for d in holidays], "holiday date"))
    rows = [(dt.date(1994, 12, 1) + dt.timedelta(days=d), n) for d in range(0, 11_000, 37) for n in (0, 1, 8, 60)]
    got = add_due_dates(spark.createDataFrame(rows, "opened date, days int"), calendar, "opened", "days").collect()
    for opened, days, due in got:
        assert due == np.busday_offset(np.busday_offset(opened, 0, "forward", holidays=holidays), days, holidays=holidays).astype(object)


def test_top_robots_keep_ties(spark):
    report = spark.createDataFrame([(robot, f"RPA{robot}") for robot, n in ((1, 5), (2, 3), (3, 3), (4, 3), (5, 1)) for _ in range(n)], "assistant_id long, assistant_nickname string")
    assert sorted(tuple(r) for r in top_robots(report, 2).collect()) == [(1, "RPA1", 5, 1), (2, "RPA2", 3, 2), (3, "RPA3", 3, 2), (4, "RPA4", 3, 2)]
    assert top_robots(report.limit(0), 2).count() == 0
