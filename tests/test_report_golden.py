"""The SLA report on a small hand-written example that covers every drop reason."""

import datetime as dt
from types import SimpleNamespace

from pyspark.sql import functions as F

from slaspark.functions.business_days import BusinessCalendar
from slaspark.plans.report import ENRICHED_COLUMNS, build_report, urgency_share_report
from slaspark.settings import ReportSettings

SETTINGS = ReportSettings(scope_groups=("G1", "G2", "G3"))
NBSP = " "


def d(s):
    return dt.date.fromisoformat(s) if s else None


CASES = [
    (1, "Cerrado", "a1", "G1", "Alta", "ACIS - Ejecuci?n - x", "RPAuno - falla", "2022-12-05", "2022-12-12"),
    (2, "Resuelto", "a1", "G2", "Inmediata", "ACIS - Datos", 'RPAUNO - "lento"', "2022-12-05", "2022-12-13"),
    (3, "Cerrado", "a2", "G3", "No es urgente", "ACIS", "RPAUNO", "2022-12-10", "2022-12-11"),
    (4, "Cerrado", "a2", "G1", "Media", "ACIS - Conexión", "RPADOS - x", "2022-11-11", "2022-11-15"),
    (5, "Cerrado", "a2", "G1", "Baja", "ACIS - Datos", "RPADOS - x", "2022-12-01", "2022-12-01"),
    (6, "Cerrado", "a2", "G1", None, "ACIS - Datos", "RPADOS - x", "2022-12-23", "2022-12-27"),
    (7, "Cerrado", "a3", "G1", "Media", "ACIS - Datos", "RPANUL - x", "2022-12-05", "2022-12-03"),
    (8, "Abierto", "a3", "G1", "Media", "ACIS - Datos", "RPAUNO - unresolved", "2022-12-05", None),
    (9, "Cerrado", "a3", "Otro", "Media", "ACIS - Datos", "RPAUNO - other group", "2022-12-05", "2022-12-06"),
    (10, "Cerrado", "a3", "G1", "Media", "ACIS - Datos", "rpaUNO - lower-case prefix", "2022-12-05", "2022-12-06"),
    (11, "Cerrado", "a3", "G1", "Media", "?ACIS - Datos", "RPAUNO - symptom prefix", "2022-12-05", "2022-12-06"),
    (12, "Cerrado", "a3", "G1", "Media", "ACIS - Datos", "RPAOFF - inactive", "2022-12-05", "2022-12-06"),
    (13, "Cerrado", "a3", "G1", "Media", "ACIS - Datos", "RPAEUC - wrong type", "2022-12-05", "2022-12-06"),
    (14, "Cerrado", "a3", "G1", "Media", "ACIS - Datos", "RPANOM - no machine", "2022-12-05", "2022-12-06"),
    (15, "Cerrado", "a3", "G1", "Media", "ACIS - Datos", "RPANOF - no FTE in period", "2022-12-05", "2022-12-06"),
    (16, "Cerrado", "a3", "G1", "Media", "ACIS - Datos", "RPANBS - padded nickname", "2022-12-05", "2022-12-06"),
    (17, "Cerrado", "a3", "G1", "Rara", "ACIS - Datos", "RPAUNO-no separator", "2022-12-05", "2022-12-06"),
]

ROBOTS = [
    (1, "rpaUno", "NO", "Activo", "RPA", "NO"),
    (2, "RPADOS", "SI", "Activo", "RPA", "SI"),
    (3, "RPAOFF", "NO", "Inactivo", "RPA", "NO"),
    (4, "RPAEUC", "NO", "Activo", "EUC", "NO"),
    (5, "RPANOM", "NO", "Activo", "RPA", "NO"),
    (6, "RPANOF", "NO", "Activo", "RPA", "NO"),
    (7, NBSP + "RPANBS", "NO", "Activo", "RPA", "NO"),
    (8, "RPANUL", "NO", "Activo", "RPA", "NO"),
]
ROLES = [(10, 1), (11, 1), (20, 2), (30, 3), (40, 4), (50, 5), (60, 6), (70, 7), (80, 8)]
MACHINES = [
    (10, "vm1"), (10, "VM1"), (11, "vm1"), (11, "vm2"), (11, None), (20, "vm1"), (30, "vm3"),
    (40, "vm4"), (50, None), (60, "vm6"), (70, "vm7"), (80, "vm8"), (99, "vm9"),
]
FTES = [
    (1, 2022, 10, 1.0), (1, 2022, 11, 2.0), (1, 2022, 12, None), (1, 2022, 9, 9.0), (1, 2021, 10, 9.0),
    (2, 2022, 12, 0.5), (3, 2022, 10, 1.0), (4, 2022, 10, 1.0), (5, 2022, 10, 1.0), (6, 2022, 9, 1.0),
    (7, 2022, 10, 1.0), (8, 2022, 10, None),
]
HOLIDAYS = ["2022-11-14", "2022-12-08", "2022-12-08", "2022-12-25"]

EXPECTED = [
    (1, "Inmediata", "RPAUNO", "Ejecucin", 2, 1.5, 0.0, 0.667, 0.0, 0.333, 4, 4, 1),
    (2, "Inmediata", "RPAUNO", "Datos", 2, 1.5, 0.0, 0.667, 0.0, 0.333, 4, 5, 0),
    (3, "Puede Esperar", "RPAUNO", None, 2, 1.5, 0.0, 0.667, 0.0, 0.333, 8, 0, 1),
    (4, "Media", "RPADOS", "Conexión", 1, 0.5, 0.333, 0.0, 0.333, 0.0, 6, 1, 1),
    (5, "Baja", "RPADOS", "Datos", 1, 0.5, 0.333, 0.0, 0.333, 0.0, None, 0, 0),
    (6, None, "RPADOS", "Datos", 1, 0.5, 0.333, 0.0, 0.333, 0.0, None, 2, 0),
    (7, "Media", "RPANUL", "Datos", 1, None, 0.0, 0.0, 1.0, 0.0, 6, -1, 1),
]


def _inputs(spark):
    cases = spark.createDataFrame(
        [c[:7] + (d(c[7]), d(c[8]), dt.datetime(2023, 1, 1)) for c in CASES],
        "case_id long, state string, assignee string, group string, urgency string, symptom string, "
        "summary string, open_date date, resolved_date date, exported_at timestamp",
    )
    tables = SimpleNamespace(
        robots=spark.createDataFrame(
            ROBOTS,
            "assistant_id long, assistant_nickname string, assistant_bia string, assistant_state string, "
            "assistant_type string, assistant_advantage string",
        ),
        robot_roles=spark.createDataFrame(ROLES, "role_id long, assistant_id long"),
        role_machines=spark.createDataFrame(MACHINES, "role_id long, machine string"),
        robot_ftes=spark.createDataFrame(FTES, "id_componente long, anio long, mes long, ftes double"),
    )
    holidays = spark.createDataFrame([(d(h),) for h in HOLIDAYS], "holiday date")
    return cases, tables, BusinessCalendar.from_holidays(holidays)


def test_golden_report(spark):
    cases, tables, calendar = _inputs(spark)
    report = urgency_share_report(build_report(cases, tables, calendar, SETTINGS))
    assert report.columns == list(ENRICHED_COLUMNS) + [
        "urgency_Baja",
        "urgency_Inmediata",
        "urgency_Media",
        "urgency_Puede Esperar",
        "sla_days",
        "business_days",
        "compliance",
    ]
    got = report.select(
        "case_id", "urgency", "assistant_nickname", "symptom_category", "machine", "ftes",
        "urgency_Baja", "urgency_Inmediata", "urgency_Media", "urgency_Puede Esperar",
        "sla_days", "business_days", "compliance",
    ).orderBy("case_id")
    assert [tuple(r) for r in got.collect()] == EXPECTED


def test_symptom_loses_question_marks(spark):
    cases, tables, calendar = _inputs(spark)
    report = build_report(cases, tables, calendar, SETTINGS)
    first = report.where(F.col("case_id") == 1).first()
    assert first["symptom"] == "ACIS - Ejecucin - x"
    assert first["summary"] == "RPAuno - falla"
