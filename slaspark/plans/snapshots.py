"""Differences between two versions of the SLA report.

A report snapshot is the report built from the tickets as they were exported
at some instant.  Comparing two snapshots row by row shows which tickets
entered or left the report and which of their values changed, which is how a
team audits a rerun or explains a moved figure.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slaspark.operators.latest import latest_per_part
from slaspark.plans.calendar import load_calendar
from slaspark.plans.report import build_report, full_report, sla_case_report
from slaspark.plans.tickets import latest_export_rows, split_valid
from slaspark.sources.csv import read_replaced_csv, read_unquoted_csv, replace_unquoted_csv, write_landing_snapshot
from slaspark.sources.storage import dataset_dir, stored
from slaspark.sources.tables import Tables

REPORT_KEY = ("case_id", "assistant_id")


def diff_rows(old: DataFrame, new: DataFrame, key: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """One row per key whose presence or values differ between ``old`` and ``new``.

    ``change`` is ``added``, ``removed`` or ``changed``; ``changed_columns``
    lists the differing columns in the given order (nulls equal each other,
    values compared exactly) and is empty unless the row changed.
    """
    key = list(key)
    values = [c for c in columns if c not in key]
    o = old.select(*key, F.struct(*values).alias("__old"))
    n = new.select(*key, F.struct(*values).alias("__new"))
    joined = o.join(n, key, "full_outer")
    differing = F.filter(
        F.array(*[F.when(~F.col(f"__old.{c}").eqNullSafe(F.col(f"__new.{c}")), F.lit(c)) for c in values]),
        lambda x: x.isNotNull(),
    )
    change = (
        F.when(F.col("__old").isNull(), F.lit("added"))
        .when(F.col("__new").isNull(), F.lit("removed"))
        .when(F.size(differing) > 0, F.lit("changed"))
    )
    marked = joined.withColumn("change", change).where(F.col("change").isNotNull())
    empty = F.array().cast("array<string>")
    return marked.select(
        *key, "change", F.when(F.col("change") == "changed", differing).otherwise(empty).alias("changed_columns")
    )


def report_as_of(spark: SparkSession, tables_dir: str, as_of_ts: dt.datetime) -> DataFrame:
    """The report built from the tickets as last exported at or before ``as_of_ts``."""
    tables = Tables(spark, tables_dir)
    valid, _ = split_valid(latest_export_rows(tables.ticket_export.where(F.col("exported_at") <= F.lit(as_of_ts))))
    return full_report(build_report(valid, tables, load_calendar(spark, tables_dir)))


def tickets_at(export: DataFrame, old_ts: dt.datetime, new_ts: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """Each ticket's raw row as last exported by ``old_ts``, and by ``new_ts``, which is not earlier.

    One pass finds each ticket's last row up to ``old_ts`` and its last one after that.  The
    rows are stored and serve both instants.
    """
    rows = export.where(F.col("exported_at") <= F.lit(new_ts)).withColumn("later", F.col("exported_at") > F.lit(old_ts))
    newest = F.max("later").over(Window.partitionBy("nro_caso"))
    last = stored(latest_per_part(rows, "nro_caso", "later", "exported_at").withColumn("newest", F.col("later") == newest), "tickets-at")
    return last.where("not later").drop("later", "newest"), last.where("newest").drop("later", "newest")


def report_snapshot_diff(
    spark: SparkSession,
    tables_dir: str,
    old_ts: dt.datetime = dt.datetime(2023, 1, 1, tzinfo=dt.timezone.utc),
    new_ts: dt.datetime = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc),
) -> DataFrame:
    """Rows added, removed or changed between the reports as of two export instants.

    A row also changes when its robot's mix of urgencies does.
    """
    tables, calendar = Tables(spark, tables_dir), load_calendar(spark, tables_dir)
    first, last = tickets_at(tables.ticket_export, min(old_ts, new_ts), max(old_ts, new_ts))
    snapshots = (first, last) if old_ts <= new_ts else (last, first)
    old, new = [full_report(build_report(split_valid(rows)[0], tables, calendar)) for rows in snapshots]
    return diff_rows(old, new, REPORT_KEY, new.columns)


def report_landing(spark: SparkSession, tables_dir: str, landing_dir: str | None = None, run_ts: dt.datetime | None = None) -> DataFrame:
    """Land the SLA report as CSV in a folder named by the run's time, for downstream loaders; return what was landed.

    Earlier snapshots are kept, and a second one for the same time is an error.  The
    landing folder defaults to one under the shared folder.  Empty texts come back null.
    """
    report = sla_case_report(spark, tables_dir)
    landing_dir = landing_dir or dataset_dir(spark, tables_dir, "landing")
    path = write_landing_snapshot(report, landing_dir, "sla_report_", run_ts or dt.datetime.now(dt.timezone.utc))
    return read_unquoted_csv(spark, path, report.schema)


def report_csv_export(spark: SparkSession, tables_dir: str, export_dir: str | None = None) -> DataFrame:
    """Export the SLA report as CSV in place of the last export; return what readers of the folder now get.

    Readers see the last export until the new one is complete.  The folder defaults to one
    under the shared folder.  Empty texts come back null.
    """
    report = sla_case_report(spark, tables_dir)
    export_dir = export_dir or dataset_dir(spark, tables_dir, "report-export")
    replace_unquoted_csv(report, export_dir)
    return read_replaced_csv(spark, export_dir, report.schema)
