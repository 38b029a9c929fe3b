"""Streaming sinks: out-of-order, late and replayed files, and restarts from the checkpoint.

The export rows are invented for the tests.  Files are written one per "day"
into folders that reach the stream out of time order, and one day is
delivered twice.  A second run on the same checkpoint must change nothing,
and a run after a new file arrives must pick up only that file.
"""

import datetime as dt

from pyspark.sql import functions as F

from slaspark.plans.history import version_history
from slaspark.plans.tickets import current_tickets
from slaspark.schemas import TICKET_EXPORT
from slaspark.plans.report import report_from_tables
from slaspark.streaming.changes import ChangeTable
from slaspark.streaming.tickets import run_breach_alert_stream, run_current_ticket_stream, run_history_stream, run_quarantine_stream, run_report_stream

UTC = dt.timezone.utc


def _row(case, state, ts, opened="1/3/2022", resolved=None):
    return (case, state, "agente.b", "Mesa Soporte Automatizacion Nivel 1", "Alta", "ACIS - Credenciales",
            f"RPAROBOT{case % 3} - falla", opened, resolved, ts)


def _day(d, hour=9):
    return dt.datetime(2022, 3, d, hour, 0, tzinfo=UTC)


# Each entry is one delivered file; the order of the list is the arrival order.
DELIVERIES = [
    ("wave=0", [_row(1, "Resuelto", _day(5), resolved="5/3/2022"), _row(2, "Abierto", _day(5), opened="31/2/2022")]),
    ("wave=1", [_row(1, "Abierto", _day(1)), _row(3, "Abierto", _day(1), opened="2022-03-01")]),
    # A late copy of an old version of ticket 1, and an exact repeat inside the file.
    ("wave=2", [_row(1, "Proceso Solucion", _day(3)), _row(2, "Abierto", _day(2)), _row(2, "Abierto", _day(2))]),
    # The first file delivered a second time.
    ("wave=3", [_row(1, "Resuelto", _day(5), resolved="5/3/2022"), _row(2, "Abierto", _day(5), opened="31/2/2022")]),
]
LATE = ("wave=4", [_row(3, "Resuelto", _day(6), resolved=" 6/3/2022"), _row(1, "Cerrado", _day(4))])


def _deliver(spark, source, name, rows):
    spark.createDataFrame(rows, TICKET_EXPORT).coalesce(1).write.parquet(f"{source}/{name}")


def _collect(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda row: tuple((v is None, str(v)) for v in row))


def _all_rows(batches):
    return [r for _, rows in batches for r in rows]


def test_current_state_stream_equals_batch_and_survives_restart(spark, scratch_dir):
    source, table, ckpt = f"{scratch_dir}/in", f"{scratch_dir}/current", f"{scratch_dir}/ckpt"
    for name, rows in DELIVERIES:
        _deliver(spark, source, name, rows)
    first = run_current_ticket_stream(spark, source, table, ckpt, max_files_per_trigger=1)
    expected = current_tickets(spark.createDataFrame(_all_rows(DELIVERIES), TICKET_EXPORT))
    assert first.columns == expected.columns
    assert _collect(first) == _collect(expected)

    again = run_current_ticket_stream(spark, source, table, ckpt, max_files_per_trigger=1)
    assert _collect(again) == _collect(first)

    _deliver(spark, source, *LATE)
    later = run_current_ticket_stream(spark, source, table, ckpt, max_files_per_trigger=1)
    expected = current_tickets(spark.createDataFrame(_all_rows(DELIVERIES + [LATE]), TICKET_EXPORT))
    assert _collect(later) == _collect(expected)
    # Ticket 1's late "Cerrado" row is older than its stored version and changes nothing.
    assert {r["case_id"]: r["state"] for r in later.collect()}[1] == "Resuelto"


def test_history_stream_equals_batch_history(spark, scratch_dir):
    source, table, ckpt = f"{scratch_dir}/in", f"{scratch_dir}/history", f"{scratch_dir}/ckpt"
    for name, rows in DELIVERIES:
        _deliver(spark, source, name, rows)
    run_history_stream(spark, source, table, ckpt, max_files_per_trigger=1)
    _deliver(spark, source, *LATE)
    got = run_history_stream(spark, source, table, ckpt, max_files_per_trigger=2)
    expected = version_history(spark.createDataFrame(_all_rows(DELIVERIES + [LATE]), TICKET_EXPORT))
    assert got.columns == expected.columns
    assert _collect(got) == _collect(expected)
    current = got.where("is_current").groupBy("case_id").count().where(F.col("count") != 1).count()
    assert current == 0


def test_quarantine_stream_judges_every_version_once(spark, scratch_dir):
    source, table, ckpt = f"{scratch_dir}/in", f"{scratch_dir}/quarantine", f"{scratch_dir}/ckpt"
    for name, rows in DELIVERIES + [LATE]:
        _deliver(spark, source, name, rows)
    got = run_quarantine_stream(spark, source, table, ckpt, max_files_per_trigger=1)
    rows = {(r["case_id"], r["exported_at"].astimezone(UTC) if r["exported_at"].tzinfo else r["exported_at"].replace(tzinfo=UTC)): r["reason"]
            for r in got.collect()}
    assert got.count() == len(rows)
    assert rows == {
        (2, _day(5)): "open_date",  # 31 February is no calendar date
        (3, _day(1)): "open_date",  # ISO text is not day-first
        (3, _day(6)): "resolved_date",  # a leading space makes the date unusable
    }
    again = run_quarantine_stream(spark, source, table, ckpt, max_files_per_trigger=1)
    assert again.count() == got.count()


def test_report_stream_equals_the_batch_report(spark, data_root, scratch_dir):
    tables_dir, source = str(data_root / "odd"), f"{scratch_dir}/in"
    export = spark.read.parquet(f"{tables_dir}/ticket_export.parquet")
    want = report_from_tables(spark, tables_dir)
    # Newer versions arrive first, and the first half arrives twice.
    middle = export.selectExpr("percentile(unix_micros(exported_at), 0.5)").first()[0]
    newer, older = (export.where(f"unix_micros(exported_at) {sign} {middle}") for sign in (">", "<="))
    run = lambda: run_report_stream(spark, source, tables_dir, f"{scratch_dir}/report", f"{scratch_dir}/ckpt", max_files_per_trigger=1)
    for i, rows in enumerate((newer, older, newer)):
        rows.coalesce(1).write.parquet(f"{source}/part={i}")
        got = run()
    assert got.columns == want.columns and _collect(got) == _collect(want) and want.count() > 0

    # The tickets are reopened: their rows are withdrawn.
    reopened = export.where("estado in ('Resuelto', 'Cerrado')").selectExpr(*[f"'Abierto' as {c}" if c == "estado" else "exported_at + interval 900 days as exported_at" if c == "exported_at" else c for c in export.columns])
    reopened.coalesce(1).write.parquet(f"{source}/part=3")
    assert run().count() == 0


def test_breach_alerts_equal_a_count_of_the_report(spark, data_root, scratch_dir):
    tables_dir, source = str(data_root / "sf0.001"), f"{scratch_dir}/in"
    spark.read.parquet(f"{tables_dir}/ticket_export.parquet").repartition(2, "exported_at").write.parquet(source)
    weeks = {}
    for r in report_from_tables(spark, tables_dir).collect():
        key = (r["assistant_id"], r["resolved_date"] - dt.timedelta(days=r["resolved_date"].weekday()))
        breaches, tickets = weeks.get(key, (0, 0))
        weeks[key] = (breaches + (r["compliance"] == 0), tickets + 1)
    got = run_breach_alert_stream(spark, source, tables_dir, f"{scratch_dir}/alerts", threshold=2, max_files_per_trigger=1)
    assert {(r[0], r[1]): tuple(r)[2:] for r in got.collect()} == {key: counts for key, counts in weeks.items() if counts[0] >= 2}


def test_compacting_changes_no_rows(spark, scratch_dir):
    table = ChangeTable(spark, f"{scratch_dir}/t", lambda rows: rows.groupBy("k").agg(F.max("v").alias("v")), compact_every=2)
    for batch, rows in enumerate([[(1, 5), (2, 1)], [(1, 3)], [(2, 4)], [(3, 1)], [(1, 9)]]):
        for _ in range(2):  # a replay
            table.append(spark.createDataFrame(rows, "k long, v long"), batch)
    assert _collect(table.read()) == [(1, 9), (2, 4), (3, 1)] and _collect(table.read(before=2)) == [(1, 5), (2, 1)]
