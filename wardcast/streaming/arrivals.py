"""Daily emergency arrivals by triage category, kept current as the feed arrives.

The feed is read as a file stream with the declared schema.  Records may arrive
up to the lateness bound after the arrival they describe; the watermark on
``arrived_at`` keeps them in play for that long, and a repeated visit id is
dropped while its arrival is inside the watermark.  The aggregate state is one
row per (day, category), so it stays small however long the feed runs; each
micro-batch rewrites the result table whole (complete mode), which makes a
replayed batch harmless.  Progress and state live in the checkpoint folder, so
a restarted query resumes where it stopped without losing or double-counting
rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardcast.functions.dates import utc_date
from wardcast.params import PlanningParams
from wardcast.plans.emergency import triage_category
from wardcast.sources.tables import schema_of


def arrivals_query(events: DataFrame, p: PlanningParams) -> DataFrame:
    """The streaming aggregate: distinct visit ids per arrival day and category."""
    deduped = events.withWatermark("arrived_at", p.arrival_lateness).dropDuplicates(["er_visit_id", "arrived_at"])
    return deduped.groupBy(
        utc_date("arrived_at").alias("arrival_date"), triage_category(p).alias("category")
    ).agg(F.count(F.lit(1)).cast("bigint").alias("arrivals"))


def run_arrivals_stream(spark: SparkSession, feed_dir: str, result_dir: str, checkpoint_dir: str,
                        params: PlanningParams | None = None, files_per_batch: int | None = None,
                        timeout_s: float | None = None) -> DataFrame:
    """Process everything now in the feed folder and return the current result table.

    The watermark is only sound when each micro-batch holds records no older
    (in ``recorded_at``) than those of earlier batches.  Files of one drop can
    be listed in any order, so by default a run takes all new files as one
    batch; cap ``files_per_batch`` only for a feed whose files are each in
    recorded order.
    """
    p = params or PlanningParams()
    reader = spark.readStream.schema(schema_of("emergency_visits"))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    events = reader.parquet(feed_dir)

    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(result_dir)

    query = (
        arrivals_query(events, p).writeStream.outputMode("complete")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination(timeout_s)
    if query.isActive:
        query.stop()
    return read_arrivals(spark, result_dir)


def read_arrivals(spark: SparkSession, result_dir: str) -> DataFrame:
    return spark.read.schema("arrival_date date, category string, arrivals bigint").parquet(result_dir)
