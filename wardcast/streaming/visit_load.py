"""Merge the outpatient visit feed into a current visits table, one row per visit.

Each micro-batch is split into quarantined rows (no patient or no visit
date) and good rows, and both are appended.  The target keeps every version of a
visit that arrived, and reading it gives the latest by ``recorded_at``.  So a
batch writes no more than it brought, nothing that is there is ever rewritten,
and replaying a batch after a stop, even one between or during its writes, leaves
the same visits.  A replayed batch may repeat its rows in quarantine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardcast.sources.tables import column_names, schema_of

VISIT_COLUMNS = column_names("visits")


def _latest(df: DataFrame) -> DataFrame:
    w = Window.partitionBy("visit_id").orderBy(F.col("recorded_at").desc_nulls_last())
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def append_batch(batch: DataFrame, target_dir: str, quarantine_dir: str) -> None:
    """Add one batch of visits to the target; rows without patient or date go to quarantine."""
    reason = F.when(F.col("patient_id").isNull(), "null patient_id").when(F.col("visit_date").isNull(), "null visit_date")
    checked = batch.select(*VISIT_COLUMNS, reason.alias("reason"))
    checked.where("reason is not null").write.mode("append").parquet(quarantine_dir)
    checked.where("reason is null").drop("reason").write.mode("append").parquet(target_dir)


def run_visit_load(spark: SparkSession, feed_dir: str, target_dir: str, quarantine_dir: str, checkpoint_dir: str,
                   files_per_batch: int | None = None,
                   timeout_s: float | None = None) -> DataFrame:
    """Process everything now in the feed and return the current target table.

    ``files_per_batch`` caps the files one micro-batch takes (no cap by
    default); the result is the same whatever the batching.
    """
    reader = spark.readStream.schema(schema_of("visits"))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    feed = reader.parquet(feed_dir)
    query = (
        feed.writeStream.foreachBatch(lambda batch, _: append_batch(batch, target_dir, quarantine_dir))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination(timeout_s)
    if query.isActive:
        query.stop()
    return read_target(spark, target_dir)


def read_target(spark: SparkSession, target_dir: str) -> DataFrame:
    """The latest version of each visit."""
    return _latest(spark.read.schema(schema_of("visits")).parquet(target_dir))
