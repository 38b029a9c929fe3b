"""Share columns of the report, FTE coverage and the archive on rows made up for the test."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

from slaspark.operators.shares import category_shares_long, levels_of, pair_counts
from slaspark.plans.checks import fte_period_coverage
from slaspark.plans.history import append_to_archive
from slaspark.plans.report import REPORT_COLUMNS, urgency_share_report


def test_share_columns_take_any_urgency(spark):
    values = {c: "x" for c in REPORT_COLUMNS if c not in ("assistant_nickname", "urgency")}
    urgencies = ["Media", "media", "muy.alta", "a`b", "Media", None]
    rows = [values | {"assistant_nickname": "RPA1", "urgency": u} for u in urgencies]
    schema = ", ".join(f"`{c}` string" for c in REPORT_COLUMNS)
    report = spark.createDataFrame([tuple(r[c] for c in REPORT_COLUMNS) for r in rows], schema)
    row = urgency_share_report(report).first().asDict()
    assert {k: v for k, v in row.items() if k.startswith("urgency_")} == {"urgency_Media": 0.333, "urgency_media_2": 0.167, "urgency_muy.alta": 0.167, "urgency_a`b": 0.167}
    fixed = urgency_share_report(report, ["Media", "Inmediata"]).first()
    assert (fixed["urgency_Media"], fixed["urgency_Inmediata"]) == (0.333, 0.0)


def test_shares_of_over_a_thousand_levels(spark):
    counts = pair_counts(spark.createDataFrame([("g", f"level{i}") for i in range(1001)], "g string, c string"), "g", "c")
    assert category_shares_long(counts, "g", "c", levels_of(counts, "c")).where("matches = 1 and tickets = 1001").count() == 1001


def test_coverage_lists_robots_without_fte_rows(spark, scratch_dir):
    robots = "assistant_id long, assistant_nickname string, assistant_bia string, assistant_state string, assistant_type string, assistant_advantage string"
    spark.createDataFrame([(1, "RPA1", "SI", "Activo", "RPA", "NO"), (2, "RPA2", "SI", "Activo", "RPA", "NO"), (3, "RPA3", "SI", "Inactivo", "RPA", "NO")], robots).write.parquet(f"{scratch_dir}/robots.parquet")
    ftes = [(1, 2022, 10, 1.0), (1, 2022, 10, 2.0), (1, 2022, 12, None), (1, 2021, 10, 1.0), (2, 2022, 9, 1.0)]
    spark.createDataFrame(ftes, "id_componente long, anio long, mes long, ftes double").write.parquet(f"{scratch_dir}/robot_ftes.parquet")
    assert {tuple(r) for r in fte_period_coverage(spark, scratch_dir).collect()} == {(1, 3, 2, 1, 1), (2, 0, 0, 0, 0)}


def test_archive_survives_a_first_write_that_stopped(spark, scratch_dir):
    texts = ("estado", "asignatario", "grupo", "urgencia", "sintoma", "resumen", "fecha_apertura", "fecha_resuelto")
    schema = f"nro_caso long, {', '.join(f'{c} string' for c in texts)}, exported_at timestamp"
    day = dt.datetime(2022, 3, 5, 12)
    export = spark.createDataFrame([(1, *["1/3/2022"] * 8, day), (1, *["1/3/2022"] * 8, day), (2, *["x"] * 8, day)], schema)
    archive = Path(scratch_dir) / "archive"
    (archive / "_temporary" / "0").mkdir(parents=True)  # all that a stopped write leaves
    for _ in range(2):
        append_to_archive(spark, export, str(archive))
        assert spark.read.parquet(str(archive)).count() == 2
