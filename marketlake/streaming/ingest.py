"""The collection pass over payloads read as a stream.

``readStream`` watches a landing folder of payload Parquet files. Each
micro-batch runs the steps of the batch pass on its rows, dimensions before
facts. State lives in the store tables, so no watermark or state store is
needed; every write is idempotent, so a replayed micro-batch changes nothing,
and the newest ``fetched_at`` wins whatever the arrival order. The stream's
checkpoint records which files were read, so a restart resumes without
re-reading any file.

After its writes a micro-batch logs its responses in ``write_log``. One that
was stopped and replayed logs them again, later, under the same ``batch_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake import schemas
from marketlake.plans.ingest import Job, collection_pass
from marketlake.sources.tables import Tables


def ingest_stream(
    spark: SparkSession,
    landing_dir: str,
    runs_dir: str,
    store_dir: str,
    checkpoint_location: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Bring the store up to date with every payload file landed so far.

    Runs with an ``availableNow`` trigger: all files present at start are
    processed in micro-batches (``max_files_per_trigger`` each), then the
    query stops. ``runs_dir`` holds ``collection_runs``. Returns candles.
    """
    reader = spark.readStream.schema(schemas.PAYLOADS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(landing_dir)
    runs = Tables(spark, runs_dir).read("collection_runs")

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            with Job(spark, None, store_dir, payloads=batch, runs=runs, keep_newer_configs=True) as job:
                collection_pass(job)
                written = batch.select(F.lit(batch_id).cast("bigint").alias("batch_id"), "payload_id", F.current_timestamp().alias("written_at"))
                job.store.append("write_log", written)
        finally:
            batch.unpersist()

    query = (
        stream.writeStream.foreachBatch(run_batch)
        .option("checkpointLocation", checkpoint_location)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return Tables(spark, store_dir).read("candles")
