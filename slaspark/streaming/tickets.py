"""Streaming jobs over the ticket export delivered as a stream of Parquet files.

Files may arrive in any order; rows may repeat, arrive late, or arrive after
a newer version of their ticket.  Every job keeps a streaming checkpoint and
writes through an exactly-once sink, so a restart neither loses nor repeats
rows, and each final result depends only on the rows delivered.

The jobs run with ``trigger(availableNow=True)``: they process what has
arrived, in micro-batches bounded by ``max_files_per_trigger``, then stop;
scheduled again, they resume from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slaspark.functions.business_days import BusinessCalendar
from slaspark.functions.dates import week_start
from slaspark.operators.latest import latest_rows_per_key, one_per_version
from slaspark.plans.calendar import load_calendar
from slaspark.plans.history import HISTORY_COLUMNS, with_validity
from slaspark.plans.report import REPORT_COLUMNS, build_report
from slaspark.plans.tickets import RAW_COLUMNS, date_problem, latest_whole_rows, split_valid, typed_tickets
from slaspark.schemas import TICKET_COLUMNS, TICKET_EXPORT
from slaspark.settings import DEFAULT_REPORT, ReportSettings
from slaspark.sources.tables import Tables
from slaspark.streaming.changes import ChangeTable
from slaspark.streaming.sinks import BatchVersionedTable

RESOLVED_STATES = ("Resuelto", "Cerrado")


def export_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The export files under ``source_dir`` (searched recursively) as a streaming DataFrame."""
    reader = spark.readStream.schema(TICKET_EXPORT)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(source_dir).select(*RAW_COLUMNS)


def _run(query_writer, checkpoint_dir: str) -> None:
    query = query_writer.option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def run_current_ticket_stream(
    spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Keep the latest version of every ticket up to date; return the current-ticket table.

    A ticket's row is replaced only by a row with a later ``exported_at``, so an old
    row arriving late changes nothing.  A batch's rows are added as they are; its repeats
    and older versions give way when the table is read or compacted.
    """
    table = ChangeTable(spark, table_dir, latest_whole_rows)
    upsert = table.append
    _run(export_stream(spark, source_dir, max_files_per_trigger).writeStream.foreachBatch(upsert), checkpoint_dir)
    latest = table.read()
    if latest is None:
        latest = spark.createDataFrame([], TICKET_EXPORT)
    return typed_tickets(latest).select(*TICKET_COLUMNS)


def version_table(spark: SparkSession, table_dir: str) -> ChangeTable:
    """Every distinct version of every ticket, whatever the order and repetition of batches."""
    return ChangeTable(spark, table_dir, lambda versions: one_per_version(versions, "case_id", "exported_at"))


def run_history_stream(
    spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Merge each micro-batch of export rows into the ticket version history.

    A new version closes the interval of the version it follows when the history is
    read; a version that is present several times counts once, so replayed or repeated files
    change nothing and the final table does not depend on arrival order.
    """
    table = version_table(spark, table_dir)
    merge = lambda batch, batch_id: table.append(typed_tickets(batch), batch_id)
    _run(export_stream(spark, source_dir, max_files_per_trigger).writeStream.foreachBatch(merge), checkpoint_dir)
    versions = table.read()
    if versions is None:
        versions = typed_tickets(spark.createDataFrame([], TICKET_EXPORT))
    return with_validity(versions).select(*HISTORY_COLUMNS)


def run_quarantine_stream(
    spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Append export rows with unusable dates to a quarantine, with a reason.

    A batch never reads the earlier ones; rows that were delivered again are dropped on reading.
    """
    table = BatchVersionedTable(spark, table_dir)

    def route(batch: DataFrame, batch_id: int) -> None:
        bad = (
            batch.dropDuplicates(["nro_caso", "exported_at"])
            .withColumn("reason", date_problem())
            .where(F.col("reason").isNotNull())
            .select(F.col("nro_caso").alias("case_id"), "exported_at", "fecha_apertura", "fecha_resuelto", "reason")
        )
        table.write(bad, batch_id)

    _run(export_stream(spark, source_dir, max_files_per_trigger).writeStream.foreachBatch(route), checkpoint_dir)
    rows = table.read_all()
    schema = "case_id bigint, exported_at timestamp, fecha_apertura string, fecha_resuelto string, reason string"
    return spark.createDataFrame([], schema) if rows is None else rows.dropDuplicates(["case_id", "exported_at"])


def run_export_volume_stream(
    spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Hourly counts of exported rows, distinct tickets and resolved versions.

    Each micro-batch appends its own counts per hour and ticket under its number, and
    reading adds them up.  So no state is kept, a replayed batch counts once, and a row is
    counted in its hour however late its file arrives.
    """
    table = BatchVersionedTable(spark, table_dir)

    def count(batch: DataFrame, batch_id: int) -> None:
        per_ticket = batch.groupBy(F.window("exported_at", "1 hour").alias("w"), "nro_caso").agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("estado").isin(list(RESOLVED_STATES))).alias("resolved_versions"),
        )
        table.write(per_ticket.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "nro_caso", "rows", "resolved_versions"), batch_id)

    _run(export_stream(spark, source_dir, max_files_per_trigger).writeStream.foreachBatch(count), checkpoint_dir)
    counts = table.read_all()
    if counts is None:
        return spark.createDataFrame([], "window_start timestamp, window_end timestamp, rows bigint, tickets bigint, resolved_versions bigint")
    totals = {"rows": F.sum("rows"), "tickets": F.count_distinct("nro_caso"), "resolved_versions": F.sum("resolved_versions")}
    return counts.groupBy("window_start", "window_end").agg(*[total.alias(name) for name, total in totals.items()])


def report_changes(batch: DataFrame, tables: Tables, calendar: BusinessCalendar, settings: ReportSettings = DEFAULT_REPORT) -> DataFrame:
    """The report rows of the ticket versions in a batch, with the version they come from.

    Each ticket's latest version in the batch also has one row without a robot, which
    withdraws the rows of earlier versions when it has none itself.
    """
    rows = build_report(split_valid(batch)[0], tables, calendar, settings, also=["exported_at"])
    versions = batch.groupBy(F.col("nro_caso").alias("case_id")).agg(F.max("exported_at").alias("exported_at"))
    return rows.unionByName(versions, allowMissingColumns=True)


def latest_report_rows(changes: DataFrame) -> DataFrame:
    """The rows of each ticket's latest version, once for each robot."""
    return latest_rows_per_key(changes, "case_id", "exported_at").dropDuplicates(["case_id", "assistant_id"])


def report_table(spark: SparkSession, table_dir: str) -> ChangeTable:
    """The streamed report with its withdrawn tickets; may be read while the stream runs."""
    return ChangeTable(spark, table_dir, latest_report_rows)


def run_report_stream(
    spark: SparkSession,
    source_dir: str,
    tables_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    settings: ReportSettings = DEFAULT_REPORT,
) -> DataFrame:
    """Keep the SLA report up to date as ticket exports arrive, so that dashboards need no full rerun.

    A micro-batch joins only its own tickets to the robots.  A ticket's newer version
    replaces or withdraws its rows; an older one arriving late changes nothing.
    """
    table, tables, calendar = report_table(spark, table_dir), Tables(spark, tables_dir), load_calendar(spark, tables_dir)
    step = lambda batch, batch_id: table.append(report_changes(batch, tables, calendar, settings), batch_id)
    _run(export_stream(spark, source_dir, max_files_per_trigger).writeStream.foreachBatch(step), checkpoint_dir)
    rows = table.read()
    if rows is None:
        rows = report_changes(spark.createDataFrame([], TICKET_EXPORT), tables, calendar, settings)
    return rows.where(F.col("assistant_id").isNotNull()).select(*REPORT_COLUMNS)


def breach_alerts(report: DataFrame, threshold: int = 5) -> DataFrame:
    """Robots and resolution weeks with at least ``threshold`` non-compliant report rows."""
    weekly = report.groupBy("assistant_id", week_start("resolved_date").alias("week_start")).agg(
        F.count_if(F.col("compliance") == 0).alias("breaches"), F.count(F.lit(1)).alias("tickets")
    )
    return weekly.where(F.col("breaches") >= threshold)


def run_breach_alert_stream(
    spark: SparkSession,
    source_dir: str,
    tables_dir: str,
    work_dir: str,
    threshold: int = 5,
    max_files_per_trigger: int | None = None,
    settings: ReportSettings = DEFAULT_REPORT,
) -> DataFrame:
    """Maintain the SLA report on the streamed tickets and the robot-week breach alerts.

    Per micro-batch: add its report rows, count the alerts again, and append the alert changes (raised, updated, withdrawn) to a log.
    Returns the alerts after the last batch; a withdrawn alert is absent.
    """
    report = report_table(spark, f"{work_dir}/report")
    alerts = BatchVersionedTable(spark, f"{work_dir}/alerts")
    changes = BatchVersionedTable(spark, f"{work_dir}/alert_changes")
    tables = Tables(spark, tables_dir)
    calendar = load_calendar(spark, tables_dir)
    key = ["assistant_id", "week_start"]

    def step(batch: DataFrame, batch_id: int) -> None:
        report.append(report_changes(batch, tables, calendar, settings), batch_id)
        if alerts.committed_attempt(batch_id) is None:
            in_force = report.read(before=batch_id + 1).where(F.col("assistant_id").isNotNull())
            alerts.write(breach_alerts(in_force, threshold), batch_id)
        if changes.committed_attempt(batch_id) is None:
            new = spark.read.parquet(alerts.committed_attempt(batch_id))
            old = alerts.read_latest(before=batch_id)
            if old is None:
                old = new.limit(0)
            raised = new.exceptAll(old).withColumn("change", F.lit("raised"))
            gone = old.join(new.select(*key), key, "left_anti").withColumn("change", F.lit("withdrawn"))
            changes.write(raised.unionByName(gone), batch_id)

    _run(export_stream(spark, source_dir, max_files_per_trigger).writeStream.foreachBatch(step), f"{work_dir}/checkpoint")
    final = alerts.read_latest()
    schema = "assistant_id bigint, week_start date, breaches bigint, tickets bigint"
    return final if final is not None else spark.createDataFrame([], schema)
