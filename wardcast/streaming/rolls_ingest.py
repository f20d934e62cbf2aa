"""Load insurer roll exports with a declared schema, validate, quarantine bad rows.

Columns are matched by name (Parquet natively, CSV through one scan per
header layout), so an export with reordered columns loads the same values.
Validated rows are appended to the target only when their ``roll_line_id``
is not there yet, so loading the same export twice adds nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardcast.functions.text import strip_ws
from wardcast.session import read_parquet_if_exists
from wardcast.sources.tables import column_names, read_csv_set, schema_of

ROLL_COLUMNS = column_names("insured_rolls")


def failure_reason() -> F.Column:
    stamp = F.col("month_stamp").cast("string")
    region = F.upper(strip_ws("region"))
    return (
        F.when(F.col("month_stamp").isNull() | ~stamp.rlike(r"^\d{4}(0[1-9]|1[0-2])$"), "month_stamp not YYYYMM")
        .when(F.col("beneficiaries").isNull() | (F.col("beneficiaries") < 1), "beneficiaries below 1")
        .when(F.col("region").isNull() | (region == "DESCONOCIDA"), "unknown region")
    )


def read_exports(spark: SparkSession, paths: list[str], fmt: str = "parquet", encoding: str = "UTF-8") -> DataFrame:
    schema = schema_of("insured_rolls")
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(*paths)
    return read_csv_set(spark, paths, schema, encoding=encoding)


def ingest_rolls(spark: SparkSession, paths: list[str], target_dir: str, quarantine_dir: str,
                 staging_dir: str, fmt: str = "parquet", encoding: str = "UTF-8") -> DataFrame:
    """Validate exports, append new good rows to the target and bad rows to quarantine."""
    rows = read_exports(spark, paths, fmt, encoding).withColumn("reason", failure_reason())
    good = rows.where(F.col("reason").isNull()).select(
        "roll_line_id", F.floor(F.col("month_stamp") / 100).cast("int").alias("year"),
        *[c for c in ROLL_COLUMNS if c != "roll_line_id"],
    ).dropDuplicates(["roll_line_id"])
    bad = rows.where(F.col("reason").isNotNull()).select(*ROLL_COLUMNS, "reason")
    target_schema = good.schema
    known = read_parquet_if_exists(spark, target_dir, target_schema)
    if known is not None:
        good = good.join(known.select("roll_line_id"), "roll_line_id", "left_anti")
    seen = read_parquet_if_exists(spark, quarantine_dir, bad.schema)
    if seen is not None:
        bad = bad.join(seen.select("roll_line_id", "reason"), ["roll_line_id", "reason"], "left_anti")
    # Stage the new rows before appending: the anti-joins read the tables
    # being appended to, so the lineage is cut first.
    load = uuid.uuid4().hex
    for df, dest, name in ((good, target_dir, "good"), (bad, quarantine_dir, "bad")):
        staged = f"{staging_dir.rstrip('/')}/{load}/{name}"
        df.write.parquet(staged)
        spark.read.schema(df.schema).parquet(staged).write.mode("append").parquet(dest)
    return spark.read.schema(target_schema).parquet(target_dir)
