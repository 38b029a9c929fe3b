"""Ticket versions over time: point-in-time state, validity intervals, transitions, archive.

Every export row is a version of a ticket identified by ``(nro_caso,
exported_at)``; rows that share both are copies.  The functions here keep
versions so that the result depends only on the set of versions seen,
never on the order or repetition of the batches that delivered them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slaspark.functions.dates import parse_day_first, utc_month_start
from slaspark.operators.latest import one_per_version
from slaspark.plans.tickets import RAW_COLUMNS, current_tickets, typed_tickets
from slaspark.schemas import EXPORT_RENAMES, TICKET_COLUMNS
from slaspark.sources import storage
from slaspark.sources.tables import read_table

HISTORY_COLUMNS = TICKET_COLUMNS[:-1] + ("valid_from", "valid_to", "is_current")
ARCHIVE_COLUMNS = TICKET_COLUMNS + ("fecha_apertura", "fecha_resuelto", "export_month")


def state_as_of(export: DataFrame, as_of_ts: dt.datetime) -> DataFrame:
    """Each ticket as last exported at or before ``as_of_ts``; later rows are ignored."""
    return current_tickets(export.where(F.col("exported_at") <= F.lit(as_of_ts)))


def ticket_state_as_of_export(
    spark: SparkSession,
    tables_dir: str,
    as_of_ts: dt.datetime = dt.datetime(2023, 1, 1, tzinfo=dt.timezone.utc),
) -> DataFrame:
    """Point-in-time view of the tickets as exported by ``as_of_ts`` (a UTC instant)."""
    return state_as_of(read_table(spark, tables_dir, "ticket_export"), as_of_ts)


def distinct_versions(export: DataFrame) -> DataFrame:
    """One typed row per ``(case_id, exported_at)``: copies collapse to one."""
    raw = one_per_version(export.select(*RAW_COLUMNS), "nro_caso", "exported_at")
    return typed_tickets(raw)


def with_validity(versions: DataFrame) -> DataFrame:
    """Close each version's interval at the next version of the same ticket."""
    nxt = Window.partitionBy("case_id").orderBy("exported_at")
    return versions.select(
        *TICKET_COLUMNS[:-1],
        F.col("exported_at").alias("valid_from"),
        F.lead("exported_at").over(nxt).alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to").isNull())


def version_history(export: DataFrame) -> DataFrame:
    """Every distinct version of every ticket with its validity interval."""
    return with_validity(distinct_versions(export))


def ticket_state_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History of all ticket versions with non-overlapping validity intervals."""
    return version_history(read_table(spark, tables_dir, "ticket_export"))


def state_transitions(history: DataFrame) -> DataFrame:
    """Counts of (previous state, state) pairs over consecutive versions of each ticket."""
    prev = Window.partitionBy("case_id").orderBy("valid_from")
    pairs = history.select(F.lag("state").over(prev).alias("from_state"), F.col("state").alias("to_state"))
    return pairs.groupBy("from_state", "to_state").agg(F.count(F.lit(1)).alias("transitions"))


def ticket_state_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How tickets move between states from one exported version to the next."""
    return state_transitions(version_history(read_table(spark, tables_dir, "ticket_export")))


def archive_rows(export: DataFrame) -> DataFrame:
    """Typed distinct export rows keeping the raw date text and the UTC export month."""
    raw = one_per_version(export.select(*RAW_COLUMNS), "nro_caso", "exported_at")
    renamed = [F.col(src).alias(dst) for src, dst in EXPORT_RENAMES.items()]
    return raw.select(
        *renamed,
        parse_day_first("fecha_apertura").alias("open_date"),
        parse_day_first("fecha_resuelto").alias("resolved_date"),
        "exported_at",
        "fecha_apertura",
        "fecha_resuelto",
        utc_month_start("exported_at").alias("export_month"),
    )


def append_to_archive(spark: SparkSession, export: DataFrame, archive_dir: str) -> None:
    """Append the export rows not yet archived to a table partitioned by export month.

    Rows already present (same ``case_id`` and ``exported_at``) are skipped, so
    rerunning after a stop, or loading the same rows again in any batching,
    leaves the archive unchanged, also where the first write was stopped half way.  Only the export months present in the batch
    are read back for the comparison, thanks to partition pruning.
    """
    rows = archive_rows(export)
    if storage.path_exists(spark, archive_dir):
        months = [r[0] for r in rows.select("export_month").distinct().collect()]
        existing = spark.read.schema(rows.schema).parquet(archive_dir).where(F.col("export_month").isin(months)).select(
            "case_id", "exported_at"
        )
        rows = rows.join(existing, ["case_id", "exported_at"], "left_anti")
    rows.write.mode("append").option("compression", storage.CODEC).partitionBy("export_month").parquet(archive_dir)


def ticket_export_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every distinct export row by export month and return the archive."""
    archive_dir = f"{storage.dataset_dir(spark, tables_dir, 'archive')}/ticket_export"
    export = read_table(spark, tables_dir, "ticket_export")
    append_to_archive(spark, export, archive_dir)
    return spark.read.schema(archive_rows(export).schema).parquet(archive_dir).select(*ARCHIVE_COLUMNS)
