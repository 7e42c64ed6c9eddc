"""Batch and streaming readers for the tables a job starts from."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``tables_dir`` (``<name>.parquet``)."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a Parquet table; Catalyst prunes its columns and pushes filters."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text scan: one row per line of a file or of all files in a folder, in
    the single column ``value``.  Lines end at LF, CR LF or CR."""
    return spark.read.option("recursiveFileLookup", "true").text(path)


def stream_table(spark: SparkSession, tables_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a Parquet table as a stream of the files that land in it.

    A table stored as a folder of files is watched as it is.  A table stored
    as one file is watched through its parent folder, filtered to that file
    name.  Files are taken oldest first, so appends arrive in write order.
    A file counts however old it is: by default Spark would pass over files a
    week older than the newest.
    """
    path = table_path(tables_dir, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_single_file(spark, path):
        folder, file_name = path.rsplit("/", 1)
        stream = reader.option("pathGlobFilter", file_name).parquet(folder)
    else:
        stream = reader.parquet(path)
    return stream


def _is_single_file(spark: SparkSession, path: str) -> bool:
    if "://" not in path:
        return os.path.isfile(path)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hpath).isFile()


def query_view(df: DataFrame, name: str, sql: str) -> DataFrame:
    """Register ``df`` as the session view ``name`` and run ``sql`` on it."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.sql(sql)
