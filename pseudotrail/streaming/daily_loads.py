"""Streaming count of cells landing per subject and UTC day, late rows included.

Cells are read as a stream, exact repeats are dropped by streaming deduplication, and rows are
counted in event-time daily windows on ``loaded_at``. No watermark is set: a row that lands weeks
after the rest of its subject still counts on its own day, so no row is ever dropped for lateness.
(The state is one small row per subject and day plus the de-duplication keys.) Changed windows of
each micro-batch are written to ``updates/epoch=<id>``; the latest value per window is current.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pseudotrail.sources.tables import CELLS


def cell_stream(spark: SparkSession, folder: str, glob: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(CELLS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{folder.rstrip('/')}/{glob}" if glob else folder)


def daily_counts(stream: DataFrame) -> DataFrame:
    """Distinct cells, first and last load per subject and daily event-time window.

    Repeats of a cell are exact copies (same load time), so after de-duplication on
    (subject, cell_id, loaded_at) the row count of a window is its number of distinct cells.
    """
    return (stream.dropDuplicates(["subject", "cell_id", "loaded_at"])
            .groupBy("subject", F.window("loaded_at", "1 day").alias("day"))
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.min("loaded_at").alias("first_loaded"), F.max("loaded_at").alias("last_loaded")))


def run_daily(stream: DataFrame, out: str, checkpoint: str) -> None:
    def write(batch: DataFrame, epoch: int) -> None:
        batch.select("subject", F.col("day.start").alias("day_start"), "n_rows", "first_loaded", "last_loaded") \
            .write.mode("overwrite").parquet(f"{out}/updates/epoch={epoch}")
    query = (daily_counts(stream).writeStream.outputMode("update").foreachBatch(write)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def current_daily(spark: SparkSession, out: str) -> DataFrame:
    """One row per subject and UTC load date with the latest counts."""
    updates = spark.read.schema("subject string, day_start timestamp, n_rows long, first_loaded timestamp, "
                                "last_loaded timestamp, epoch long").parquet(f"{out}/updates")
    latest = Window.partitionBy("subject", "day_start").orderBy(F.col("epoch").desc())
    day = F.date_from_unix_date(F.floor(F.unix_seconds("day_start") / 86400).cast("int"))
    return (updates.withColumn("_r", F.row_number().over(latest)).where(F.col("_r") == 1)
            .select("subject", day.alias("load_date"), F.col("n_rows").alias("n_cells"), "first_loaded", "last_loaded"))


DAILY_CELL_LOADS_SQL = """
SELECT subject, CAST(loaded_at AT TIME ZONE 'UTC' AS DATE) AS load_date, count(DISTINCT cell_id) AS n_cells,
       min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded
FROM cells GROUP BY 1, 2
"""
