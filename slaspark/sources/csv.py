"""CSV sources and sinks of the help-desk systems.

The ticket system exports Latin-1 text, comma-separated and *unquoted*: a
double quote is an ordinary character and a field can never hold a comma or a
line break.  Files of one delivery may list their columns in different orders,
so columns are matched by header name.  The inventory systems
deliver UTF-8 CSV with a byte-order mark, a header and standard double-quote
quoting.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slaspark.sources.storage import latest_version, new_version

BOM = "﻿"
# Text that the export uses for a missing value, besides an empty field.
NULL_TOKENS = ("NA", "N/A", "NULL", "null", "NaN", "nan", "None", "#N/A")


class MissingHeaderError(ValueError):
    """A delivered file lacks a column the job needs."""


def _null_tokens(c: Column, tokens: Sequence[str]) -> Column:
    return F.when(c.isin(list(tokens)), F.lit(None).cast("string")).otherwise(c)


def _text_lines(spark: SparkSession, paths: str | list[str], encoding: str) -> DataFrame:
    lines = spark.read.option("recursiveFileLookup", "true").text(paths)
    return lines.select(F.decode(F.col("value").cast("binary"), encoding).alias("line"), F.col("_metadata.file_path").alias("file"))


def header_layouts(spark: SparkSession, paths: str | list[str], names: Sequence[str], encoding: str) -> list[tuple[tuple[int, ...], list[str]]]:
    """The distinct column orders of the files, each as the positions of ``names`` and the files that have it.

    Only the driver's list of input files, which Spark needs for any scan, grows with their number.
    """
    files = _text_lines(spark, paths, encoding).where("line != ''").groupBy("file")
    at = [F.min(F.when(_is_header(names), F.array_position(F.split("line", ",", -1), F.lit(name)))).alias(f"at{i}") for i, name in enumerate(names)]
    columns = [f"at{i}" for i in range(len(names))]
    layouts = files.agg(*at).groupBy(*columns).agg(F.collect_list("file").alias("files")).collect()
    for layout in layouts:
        if layout["at0"] is None:
            raise MissingHeaderError(f"{layout['files'][0]} lacks one of the headers {list(names)}")
    return [(tuple(layout[c] for c in columns), [unquote(file) for file in layout["files"]]) for layout in layouts]


def _is_header(names: Sequence[str]) -> Column:
    """True for a line with all names as fields; hardly any other line is split to find out."""
    named = reduce(Column.__and__, [F.col("line").contains(name) for name in names])
    fields = F.split("line", ",", -1)
    return F.when(named, reduce(Column.__and__, [F.array_contains(fields, F.lit(name)) for name in names])).otherwise(False)


def read_unquoted_by_header(
    spark: SparkSession,
    path: str | Sequence[str],
    columns: Mapping[str, str],
    encoding: str = "ISO-8859-1",
    null_tokens: Sequence[str] = NULL_TOKENS,
) -> DataFrame:
    """Read unquoted CSV files whose header names the columns, in any order per file.

    ``columns`` maps header names to output names; every file must have them all (extra
    columns are ignored).  Values stay untrimmed text; an empty field or a null token
    becomes null.  The headers are looked for first.  Then all files of one column order
    are read together, so no data row has to look up its file's header.
    """
    paths = path if isinstance(path, str) else list(path)
    parts = []
    for positions, files in header_layouts(spark, paths, list(columns), encoding):
        data = _text_lines(spark, files, encoding).where(F.col("line") != "").where(~_is_header(list(columns)))
        values = data.select(F.split("line", ",", -1).alias("values"))
        fields = [F.nullif(F.get("values", F.lit(at - 1)), F.lit("")) for at in positions]
        parts.append(values.select(*[_null_tokens(field, null_tokens).alias(name) for field, name in zip(fields, columns.values())]))
    if not parts:
        return spark.createDataFrame([], T.StructType([T.StructField(name, T.StringType()) for name in columns.values()]))
    return reduce(DataFrame.unionByName, parts)


def read_bom_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a UTF-8 CSV with header, optional byte-order mark and standard quoting.

    Columns are taken by header name and cast to ``schema``; text is untrimmed
    and an empty field is null.  The byte-order mark never reaches a column name.  Quoted
    text may hold line breaks, so each file is read by one task: use it for small tables.
    """
    raw = (
        spark.read.option("header", "true")
        .option("encoding", "UTF-8")
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", "true")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("inferSchema", "false")
        .csv(path)
    )
    raw = raw.toDF(*[c.lstrip(BOM) for c in raw.columns])
    absent = [f.name for f in schema.fields if f.name not in raw.columns]
    if absent:
        raise MissingHeaderError(f"{path} lacks the headers {absent}")
    return raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def unquoted_guard(df: DataFrame, encoding: str = "ISO-8859-1") -> DataFrame:
    """Fail on values an unquoted CSV cannot hold: commas, line breaks, unencodable text."""
    checked = []
    for f in df.schema.fields:
        c = F.col(f.name).cast("string")
        bad = (
            c.contains(",")
            | c.contains("\n")
            | c.contains("\r")
            | (F.decode(F.encode(c, encoding), encoding) != c)
        )
        checked.append(
            F.when(bad, F.raise_error(F.concat(F.lit(f"{f.name} cannot be written unquoted: "), c)))
            .otherwise(F.col(f.name))
            .alias(f.name)
        )
    return df.select(*checked)


def write_unquoted_csv(
    df: DataFrame,
    path: str,
    encoding: str = "ISO-8859-1",
    mode: str = "errorifexists",
    partition_by: Sequence[str] = (),
    compression: str = "none",
) -> None:
    """Write unquoted CSV with a header; nulls become empty fields and nothing is trimmed.

    Values an unquoted file cannot hold make the job fail rather than be
    silently corrupted.  ``partition_by`` columns become folder names.
    """
    writer = unquoted_guard(df, encoding).write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    (
        writer.option("header", "true")
        .option("encoding", encoding)
        .option("compression", compression)
        .option("quote", "")
        .option("escape", "")
        .option("nullValue", "")
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("timestampFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS")
        .csv(path)
    )


def read_unquoted_csv(spark: SparkSession, path: str, schema: T.StructType, encoding: str = "ISO-8859-1") -> DataFrame:
    """Read what ``write_unquoted_csv`` wrote with columns of ``schema``; empty fields are null."""
    reader = spark.read.schema(schema).option("header", "true").option("encoding", encoding).option("quote", "").option("escape", "")
    return reader.option("mode", "FAILFAST").option("maxCharsPerColumn", "-1").option("timestampFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS").csv(path)


def write_landing_snapshot(df: DataFrame, landing_root: str, prefix: str, run_ts) -> str:
    """Write ``df`` as a new timestamped snapshot under ``landing_root``; earlier ones are kept.

    The folder name carries the run time to the second; writing twice with the
    same ``run_ts`` fails instead of replacing the earlier snapshot.
    """
    stamp = run_ts.strftime("%Y-%m-%d_%H_%M_%S")
    target = f"{landing_root.rstrip('/')}/{prefix}{stamp}"
    write_unquoted_csv(df, target, mode="errorifexists")
    return target


def replace_unquoted_csv(df: DataFrame, table_dir: str, encoding: str = "ISO-8859-1") -> str:
    """Write ``df`` as CSV in place of what ``table_dir`` held, and return the new files' folder.

    The files go to a folder of their own, which counts once it is complete.  So readers
    see the old table or the new one, but never a part, and a write that fails changes
    nothing.  Old versions are kept.
    """
    version = new_version(table_dir)
    write_unquoted_csv(df, version, encoding)
    return version


def read_replaced_csv(spark: SparkSession, table_dir: str, schema: T.StructType, encoding: str = "ISO-8859-1") -> DataFrame:
    """The table that ``replace_unquoted_csv`` last completed in ``table_dir``."""
    version = latest_version(spark, table_dir)
    if version is None:
        raise FileNotFoundError(f"no table was completed in {table_dir} yet")
    return read_unquoted_csv(spark, version, schema, encoding)
