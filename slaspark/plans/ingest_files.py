"""Ingest of the delivered CSV files into typed tables.

The ticket export arrives as Latin-1 unquoted CSV with Spanish headers, one or
more files per delivery; the robot inventory, roles, machines, FTEs and
holidays arrive as UTF-8 CSV with a byte-order mark.  Both are read by header
name, typed, and published as new committed table versions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slaspark.functions.dates import parse_utc_timestamp
from slaspark.plans.tickets import latest_whole_rows, typed_tickets
from slaspark.schemas import TABLES, TICKET_COLUMNS
from slaspark.sources import storage
from slaspark.sources.csv import NULL_TOKENS, read_bom_csv, read_unquoted_by_header

# Header of each column in the ticket system's CSV export, by export column.
EXPORT_HEADERS: dict[str, str] = {
    "Nro Caso": "nro_caso",
    "Estado": "estado",
    "Asignatario": "asignatario",
    "Grupo": "grupo",
    "Urgencia": "urgencia",
    "Sintoma": "sintoma",
    "Resumen": "resumen",
    "Fecha Apertura": "fecha_apertura",
    "Fecha Resuelto": "fecha_resuelto",
    "Exportado": "exported_at",
}

DIMENSION_TABLES = ("robots", "robot_roles", "role_machines", "robot_ftes", "holiday_calendar")


def read_export_csv(spark: SparkSession, path: str | Sequence[str], null_tokens: Sequence[str] = NULL_TOKENS) -> DataFrame:
    """The raw export rows of Latin-1 unquoted CSV files, with the export's column names and types."""
    text = read_unquoted_by_header(spark, path, EXPORT_HEADERS, null_tokens=null_tokens)
    return text.withColumn("nro_caso", F.col("nro_caso").cast("long")).withColumn(
        "exported_at", parse_utc_timestamp("exported_at")
    )


def ingest_export_csv(spark: SparkSession, path: str | Sequence[str], out_dir: str) -> DataFrame:
    """Read the delivered export files and publish the typed current-ticket table; return it."""
    current = typed_tickets(latest_whole_rows(read_export_csv(spark, path))).select(*TICKET_COLUMNS)
    return spark.read.parquet(storage.publish(current, f"{out_dir}/current_tickets"))


def ingest_dimension_csvs(spark: SparkSession, paths: Mapping[str, str], out_dir: str) -> DataFrame:
    """Read each dimension file, publish it as a typed table and report its shape.

    One row per table: row count (repeats included), first column name as read
    (the byte-order mark removed) and the number of null cells.
    """
    rows = []
    for name in DIMENSION_TABLES:
        typed = read_bom_csv(spark, paths[name], TABLES[name])
        version = storage.publish(typed, f"{out_dir}/{name}")
        written = spark.read.parquet(version)
        stats = written.agg(
            F.count(F.lit(1)).alias("rows"),
            sum((F.count_if(F.col(c).isNull()) for c in written.columns), F.lit(0)).alias("nulls"),
        ).first()
        rows.append((name, int(stats["rows"]), written.columns[0], int(stats["nulls"])))
    return spark.createDataFrame(rows, "table_name string, rows bigint, first_column string, null_cells bigint")
