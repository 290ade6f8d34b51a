"""Session helpers: table loading, the shared scratch folder and materialisation."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` under the folder ``base``."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def read_with_row_identity(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read a table and add ``copy_id``: a hash of the file and the row's index in it.

    The identity is fixed by where the row is stored, so it survives any later reordering,
    repartitioning or recomputation; it tells identical copies of a record apart.
    """
    df = read_table(spark, base, name)
    return df.withColumn("copy_id", F.xxhash64(F.col("_metadata.file_path"), F.col("_metadata.row_index")))


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for intermediate tables, as ``spark.checkpoint.dir`` names it.

    In local mode, where one machine does all the work, an unset folder is replaced by a new
    temporary one. On a cluster it must be set: a machine's own folder is not visible to other
    executors and is lost with the machine.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not found and not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a shared folder")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(found or tempfile.mkdtemp(prefix="curata-checkpoints-"))
    return found or sc.getCheckpointDir()


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh folder name under the shared folder, for tables a job writes."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


@contextmanager
def shuffle_files_freed(spark: SparkSession) -> Iterator[None]:
    """What is written meanwhile leaves no shuffle files behind; otherwise they stay until the driver collects its garbage."""
    before = spark.conf.get(CLEAN_UP, "false")
    spark.conf.set(CLEAN_UP, "true")
    try:
        yield
    finally:
        spark.conf.set(CLEAN_UP, before)


def materialize(df: DataFrame, label: str = "intermediate", distinct: tuple[str, ...] = ()) -> DataFrame:
    """Compute ``df`` once, now, so several outputs see the same rows.

    The rows are written as Parquet to the shared folder and read back, so later readers scan only
    the columns they use, and the loss of an executor costs nothing already written. Columns named
    in ``distinct`` hardly repeat a value, so Parquet need not try a dictionary for them first.
    """
    spark, path = df.sparkSession, scratch_path(df.sparkSession, label)
    with shuffle_files_freed(spark):
        df.write.options(compression="zstd", **{f"parquet.enable.dictionary#{name}": "false" for name in distinct}).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def input_state(spark: SparkSession, base: str, *names: str) -> tuple:
    """What tells one state of some tables from another: their files' number, names, sizes and times of change.

    Files are listed, not read, so this costs the same however many rows they hold.
    """
    facts = []
    for name in names:
        files = spark.read.format("binaryFile").load(f"{base.rstrip('/')}/{name}.parquet").select("path", "length", "modificationTime")
        row = files.agg(F.count(F.lit(1)), F.sum(F.xxhash64("*").cast("decimal(38,0)"))).first()
        facts.append((name, *row))
    return tuple(facts)
