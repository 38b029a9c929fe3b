"""From the raw ticket export to typed, validated current tickets.

The export lists a ticket once per export, with repeats and later versions.
The current state of a ticket is its row with the greatest ``exported_at``;
renaming and day-first date parsing happen after that reduction, on one row
per ticket.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slaspark.functions.dates import is_blank, parse_day_first
from slaspark.operators.latest import latest_per_key
from slaspark.operators.shuffles import with_packed_texts
from slaspark.schemas import EXPORT_RENAMES, TICKET_COLUMNS, TICKET_EXPORT
from slaspark.sources import storage
from slaspark.sources.tables import read_table

RAW_COLUMNS = tuple(f.name for f in TICKET_EXPORT.fields)


def typed_tickets(export_rows: DataFrame) -> DataFrame:
    """Rename the export's Spanish columns and parse its day-first dates."""
    renamed = [F.col(src).alias(dst) for src, dst in EXPORT_RENAMES.items()]
    return export_rows.select(
        *renamed,
        parse_day_first("fecha_apertura").alias("open_date"),
        parse_day_first("fecha_resuelto").alias("resolved_date"),
        F.col("exported_at"),
    )


def latest_export_rows(export: DataFrame) -> DataFrame:
    """The latest exported row of every ticket, raw columns unchanged."""
    return latest_per_key(export.select(*RAW_COLUMNS), "nro_caso", "exported_at")


def latest_whole_rows(export: DataFrame) -> DataFrame:
    """As ``latest_export_rows``, with smaller shuffles for callers that need every column."""
    return with_packed_texts(export.select(*RAW_COLUMNS), lambda rows: latest_per_key(rows, "nro_caso", "exported_at"))


def latest_rows_among(export: DataFrame, condition: Column) -> DataFrame:
    """The latest exported rows that fulfil ``condition``, which is on the columns of the typed tickets.

    Tickets whose latest row does not fulfil it are left out.  A row that does not is only needed
    to tell that an older one is out of date, so it is shuffled without its texts.
    """
    typed = {**{dst: F.col(src) for src, dst in EXPORT_RENAMES.items()}, "open_date": parse_day_first("fecha_apertura"), "resolved_date": parse_day_first("fecha_resuelto")}
    judged = export.select(*RAW_COLUMNS, *[column.alias(name) for name, column in typed.items()]).withColumn("__kept", F.coalesce(condition, F.lit(False)))
    always = ("nro_caso", "exported_at")
    rows = judged.select("__kept", *[c if c in always else F.when(F.col("__kept"), F.col(c)).alias(c) for c in RAW_COLUMNS])
    return latest_per_key(rows, "nro_caso", "exported_at").where("__kept").select(*RAW_COLUMNS)


def current_tickets(export: DataFrame) -> DataFrame:
    """One typed row per ticket: its latest exported version."""
    return typed_tickets(latest_export_rows(export))


def date_problem(open_text: Column | str = "fecha_apertura", resolved_text: Column | str = "fecha_resuelto") -> Column:
    """Which date makes a row unusable: ``open_date``, ``resolved_date`` or null when none.

    The opening date must parse.  The resolved date may be null or blank (the
    ticket is unresolved) but otherwise must parse.
    """
    bad_open = parse_day_first(open_text).isNull()
    bad_resolved = ~is_blank(resolved_text) & parse_day_first(resolved_text).isNull()
    return F.when(bad_open, F.lit("open_date")).when(bad_resolved, F.lit("resolved_date"))


def split_valid(latest_rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split latest raw rows into typed valid tickets and a raw quarantine with a reason."""
    judged = latest_rows.withColumn("reason", date_problem())
    valid = typed_tickets(judged.where(F.col("reason").isNull()))
    quarantine = judged.where(F.col("reason").isNotNull())
    return valid, quarantine


def ingested_tickets(export: DataFrame, among: Column | None = None) -> DataFrame:
    """Current tickets whose latest version has usable dates, as a lazy plan.

    A caller that keeps only those ``among`` which a condition holds saves most of the shuffle by naming it here.
    """
    return split_valid(latest_export_rows(export) if among is None else latest_rows_among(export, among))[0]


def current_ticket_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest exported version of every ticket, renamed and with parsed dates."""
    return current_tickets(read_table(spark, tables_dir, "ticket_export"))


def ingest_export(spark: SparkSession, export: DataFrame, out_dir: str) -> tuple[str, str]:
    """Validate ``export`` and publish the typed table and the quarantine under ``out_dir``.

    Each table is written as a new committed version, so a stopped run leaves the
    previous versions intact and a rerun publishes a complete new one.  Returns
    the paths of the two versions written.
    """
    latest = latest_export_rows(export).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        valid, quarantine = split_valid(latest)
        valid_path = storage.publish(valid.select(*TICKET_COLUMNS), f"{out_dir}/tickets")
        quarantine_path = storage.publish(quarantine, f"{out_dir}/quarantine")
    finally:
        latest.unpersist()
    return valid_path, quarantine_path


def ticket_export_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate the export, publish typed current tickets and a quarantine; return the table."""
    out_dir = storage.dataset_dir(spark, tables_dir, "ingest")
    valid_path, _ = ingest_export(spark, read_table(spark, tables_dir, "ticket_export"), out_dir)
    return spark.read.parquet(valid_path)


def ticket_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quarantine of the latest ingest of ``tables_dir`` (raw values and reason)."""
    out_dir = storage.dataset_dir(spark, tables_dir, "ingest")
    df = storage.read_latest(spark, f"{out_dir}/quarantine")
    if df is None:
        raise FileNotFoundError("no ingest has been published for this dataset yet")
    return df


# ---- DuckDB statements of the same results, used to test the jobs ---------------------

# A day-first date: the text must be d/M/yyyy, then it must name a real date.
DAY_FIRST_SQL = (
    "CASE WHEN regexp_full_match({0}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
    "THEN try_strptime({0}, '%d/%m/%Y')::DATE END"
)

# latest_rows: one raw row per ticket; current_tickets: renamed and parsed;
# ingested: current tickets whose dates are usable.
TICKETS_SQL_CTES = f"""
latest_rows AS (
    SELECT * FROM ticket_export
    QUALIFY row_number() OVER (PARTITION BY nro_caso ORDER BY exported_at DESC) = 1
),
current_tickets AS (
    SELECT nro_caso AS case_id, estado AS state, asignatario AS assignee, grupo AS "group",
           urgencia AS urgency, sintoma AS symptom, resumen AS summary,
           {DAY_FIRST_SQL.format('fecha_apertura')} AS open_date,
           {DAY_FIRST_SQL.format('fecha_resuelto')} AS resolved_date,
           exported_at, fecha_apertura, fecha_resuelto
    FROM latest_rows
),
ingested AS (
    SELECT case_id, state, assignee, "group", urgency, symptom, summary, open_date, resolved_date, exported_at
    FROM current_tickets
    WHERE open_date IS NOT NULL
      AND (fecha_resuelto IS NULL OR regexp_full_match(fecha_resuelto, '\\s*') OR resolved_date IS NOT NULL)
)"""

CURRENT_TICKET_STATE_SQL = f"""WITH {TICKETS_SQL_CTES}
SELECT case_id, state, assignee, "group", urgency, symptom, summary, open_date, resolved_date, exported_at
FROM current_tickets"""

TICKET_EXPORT_INGEST_SQL = f"""WITH {TICKETS_SQL_CTES}
SELECT * FROM ingested"""
