"""Writers for result tables and named bundles of results."""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, Row, SparkSession

from wardcast.session import read_parquet_if_exists

# What is known of each published set of tables; the highest number is the current one.
PUBLISHED = "number BIGINT, folder STRING, tables ARRAY<STRING>"


def write_table(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "errorifexists",
                partition_by: list[str] | None = None, encoding: str = "UTF-8") -> str:
    """Write one table; CSV output carries a header in the chosen encoding."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "parquet":
        writer.parquet(path)
    elif fmt == "csv":
        writer.option("header", "true").option("encoding", encoding).csv(path)
    else:
        raise ValueError(f"unsupported format {fmt!r}")
    return path


def write_bundle(results: Mapping[str, DataFrame], root: str,
                 partition_by: Mapping[str, list[str]] | None = None) -> dict[str, str]:
    """Save a named set of result tables, one Parquet folder per name."""
    written = {}
    for name, df in results.items():
        cols = (partition_by or {}).get(name)
        written[name] = write_table(df, f"{root.rstrip('/')}/{name}", partition_by=cols)
    return written


def read_bundle(spark: SparkSession, root: str, names: list[str]) -> dict[str, DataFrame]:
    """Load tables written by :func:`write_bundle`."""
    return {n: spark.read.parquet(f"{root.rstrip('/')}/{n}") for n in names}


def _current_set(spark: SparkSession, root: str) -> Row | None:
    entries = read_parquet_if_exists(spark, f"{root.rstrip('/')}/published/*", PUBLISHED)
    return None if entries is None else entries.orderBy("number", "folder", ascending=False).first()


def publish_bundle(results: Mapping[str, DataFrame], root: str, partition_by: Mapping[str, list[str]] | None = None) -> str:
    """Publish a named set of tables under ``root``, in place of the set published there before.

    The tables are written to a new folder.  They replace the earlier set all at
    once, when the one-row file that names this folder appears; a run that fails
    before that leaves the earlier set in place.  Earlier sets stay on disk, since
    readers may still use them.  Returns the folder of the new set.
    """
    spark = next(iter(results.values())).sparkSession
    root, name = root.rstrip("/"), uuid.uuid4().hex
    write_bundle(results, f"{root}/sets/{name}", partition_by)
    current = _current_set(spark, root)
    entry = (current.number + 1 if current else 1, name, list(results))
    spark.createDataFrame([entry], PUBLISHED).coalesce(1).write.parquet(f"{root}/published/{name}")
    return f"{root}/sets/{name}"


def read_published(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The tables of the set published last, all from the same run."""
    current = _current_set(spark, root)
    if current is None:
        raise FileNotFoundError(f"nothing is published under {root}")
    return read_bundle(spark, f"{root.rstrip('/')}/sets/{current.folder}", current.tables)
