"""Where jobs keep the tables they write, and how they publish them safely.

Output tables live under the shared folder the cluster names in
``spark.checkpoint.dir`` (falling back to the SQL warehouse folder), never in a
machine-local temporary folder.  Each write goes to a fresh directory and
counts as published only once Spark's commit protocol has written its
``_SUCCESS`` marker, so a job stopped half way leaves no partial table behind
and a rerun simply writes again.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PACKAGE_DIR = "slaspark"
#: Codec of the tables written: repetitive ticket texts take a fraction of the space that the default needs.
CODEC = "zstd"


def shared_root(spark: SparkSession) -> str:
    """The shared folder for work tables: ``spark.checkpoint.dir``, else the warehouse.

    On a cluster a warehouse on a local disk is refused: each machine would keep its own part.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
        if root.startswith(("file:", "/")) and not spark.sparkContext.master.startswith("local"):
            raise ValueError(f"{root} may not be shared between machines: set spark.checkpoint.dir to a folder that is")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Give ``DataFrame.checkpoint`` a shared folder when the session has none."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(f"{shared_root(spark)}/{PACKAGE_DIR}/rdd-checkpoints")


def dataset_dir(spark: SparkSession, source: str, name: str) -> str:
    """A stable folder for outputs derived from one input location."""
    tag = hashlib.sha1(source.encode("utf-8")).hexdigest()[:12]
    return f"{shared_root(spark)}/{PACKAGE_DIR}/{name}/{tag}"


def input_identity(spark: SparkSession, path: str) -> str:
    """A digest of the names, sizes and times of the files under ``path``; changes when the input does."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    # The files' contents are not read, as the column is not selected.
    each = F.xxhash64("path", "length", "modificationTime")
    return "{}-{}".format(*files.agg(F.count(F.lit(1)), F.bit_xor(each)).first())


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A folder no earlier run used, for one run's outputs and streaming checkpoints."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_root(spark)}/{PACKAGE_DIR}/runs/{name}/{stamp}-{uuid.uuid4().hex[:8]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once under the shared folder and read back.

    Cuts the lineage like a checkpoint, but computes ``df`` once instead of twice
    and keeps the columns compressed.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.option("compression", CODEC).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def is_committed(spark: SparkSession, table_dir: str) -> bool:
    """True once a Spark write into ``table_dir`` has committed."""
    return path_exists(spark, f"{table_dir.rstrip('/')}/_SUCCESS")


def list_subdirs(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p) if s.isDirectory())


def new_version(table_dir: str) -> str:
    """A folder for the next version of a table; the names sort by age and never collide."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{table_dir.rstrip('/')}/v={stamp}-{uuid.uuid4().hex[:8]}"


def rename_parts(spark: SparkSession, path: str, ending: str) -> None:
    """Give the files that a job has just written to ``path`` the ending that their readers look for."""
    fs, folder = _fs_path(spark, path)
    new_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    for status in fs.listStatus(folder):
        name = status.getPath().getName()
        if name.startswith("part-"):
            fs.rename(status.getPath(), new_path(folder, name.split(".")[0] + ending))


def publish(df: DataFrame, table_dir: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new version of the table in ``table_dir`` and return its path.

    Readers take the newest committed version (``latest_version``).
    """
    version = new_version(table_dir)
    writer = df.write.mode("errorifexists").option("compression", CODEC)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(version)
    return version


def latest_version(spark: SparkSession, table_dir: str) -> str | None:
    """The newest committed version of a published table, or None."""
    for name in reversed(list_subdirs(spark, table_dir)):
        if name.startswith("v=") and is_committed(spark, f"{table_dir}/{name}"):
            return f"{table_dir.rstrip('/')}/{name}"
    return None


def read_latest(spark: SparkSession, table_dir: str, schema=None) -> DataFrame | None:
    version = latest_version(spark, table_dir)
    if version is None:
        return None
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(version)
