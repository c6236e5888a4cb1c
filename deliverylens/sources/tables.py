"""Reading canonical and raw tables stored as Parquet.

A table ``name`` lives at ``<root>/<name>.parquet``. Reads are lazy, so the
column pruning and filters of each job reach the Parquet scan.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deliverylens.session import checkpoint_root


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one table."""
    return spark.read.parquet(table_path(root, name))


def read_tables(spark: SparkSession, root: str, *names: str) -> dict[str, DataFrame]:
    """Scan several tables into a name-to-DataFrame mapping."""
    return {name: read_table(spark, root, name) for name in names}


def write_table(df: DataFrame, path: str, mode: str = "overwrite",
                partition_by: list[str] | None = None) -> str:
    """Materialise a result as a Parquet table and return its path."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def save_tables(spark: SparkSession, tables: dict[str, DataFrame], output: str | None = None) -> dict[str, DataFrame]:
    """Write tables to a new folder (default: one in the shared folder) and return them reread."""
    output = output or new_folder(spark, "tables")
    with ThreadPoolExecutor(8) as pool:  # most tables are small, so several jobs run at once
        list(pool.map(lambda name: write_table(tables[name], table_path(output, name), "errorifexists"), tables))
    return {name: spark.read.schema(table.schema).parquet(table_path(output, name)) for name, table in tables.items()}


def append_batch(rows: DataFrame, path: str, batch: str | None = None) -> DataFrame:
    """Append rows to a table as one batch, and return the batch reread.

    Each batch has a partition of its own, so earlier files stay as they are and a
    repeated batch replaces itself. Without a name the batch is named by its content:
    the same rows, in any order, are the same batch.
    """
    if batch is None:
        found = rows.agg(F.count("*").alias("n"), F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)")).alias("sum")).first()
        batch = f"{found.n}-{int(found.sum or 0) % (1 << 64):016x}"
    folder = os.path.join(path, f"batch={quote(batch, safe='-_.')}")
    rows.write.mode("overwrite").parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def materialise(df: DataFrame, label: str, rows_at_once: int | None = None, codec: str | None = None) -> tuple[DataFrame, str]:
    """Write an intermediate result once into the shared folder and return it reread, with its path.

    Unlike a cached frame it survives lost executors, and it cuts the lineage. Tasks
    write and read row groups whole: where single rows take megabytes, ``rows_at_once``
    keeps these groups small, however many rows a task has. ``codec`` compresses the
    files otherwise than the session does.
    """
    spark = df.sparkSession
    path = new_folder(spark, label)
    writer = df.write if rows_at_once is None else df.write.option("parquet.block.row.count.limit", rows_at_once)
    writer.parquet(path, compression=codec)
    return spark.read.schema(df.schema).parquet(path), path


def new_folder(spark: SparkSession, label: str) -> str:
    """A path in the shared folder that no other run uses."""
    return os.path.join(checkpoint_root(spark), f"{label}-{uuid.uuid4().hex}")


def has_table(spark: SparkSession, root: str, name: str) -> bool:
    """Whether a folder of tables holds one of this name."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(root, name))
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)


def stored_tables(spark: SparkSession, *folders: str | None) -> Callable[[str], DataFrame | None]:
    """Looks a table up in several folders: the first that holds it counts; None where none does."""

    def find(name: str) -> DataFrame | None:
        return next((read_table(spark, f, name) for f in folders if f and has_table(spark, f, name)), None)

    return find


def table_names(spark: SparkSession, root: str) -> list[str]:
    """The names of all tables in a folder."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    entries = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(path)
    names = [entry.getPath().getName() for entry in entries]
    return sorted(name.removesuffix(".parquet") for name in names if name.endswith(".parquet"))


def make_folder(spark: SparkSession, path: str) -> None:
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(target)


def discard(spark: SparkSession, path: str) -> None:
    """Remove an intermediate table that ``materialise`` wrote in this run."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether a path (local, HDFS or object store) is a folder, asked through Hadoop's FileSystem."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def stream_reader(spark: SparkSession, path: str, schema):
    """A Parquet stream reader over a table path.

    A table stored as a folder streams that folder (new files are new
    input). A table stored as one file streams its parent folder, filtered
    to that file name.
    """
    reader = spark.readStream.schema(schema)
    if is_directory(spark, path):
        return reader, path
    parent, name = os.path.split(path.rstrip("/"))
    return reader.option("pathGlobFilter", name), parent
