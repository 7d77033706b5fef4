"""Health of the collection: outages of requests, and the lag of the stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.functions import utc_day
from marketlake.sources import payloads as pl
from marketlake.sources.tables import Tables

REQUEST = ["exchange", "endpoint", "base", "quote", "period"]


def collection_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every unbroken streak of failed polls per request, with its recovery.

    A poll is all responses to one request captured at the same time; it
    succeeds if one of them is valid. ``recovered_at`` is the next successful
    poll; where it is NULL the data must still be fetched again.

    Polls since the same success form one outage. Streaks are found within each
    day first, and only then is one row per request and day put in order, so a
    request polled very often doesn't gather in one task.
    """
    responses = pl.decode(Tables(spark, tables_dir).read_payloads()).select(*REQUEST, "fetched_at", "payload_id", "error")
    polls = responses.groupBy(*REQUEST, "fetched_at").agg(
        F.bool_or(F.col("error").isNull()).alias("ok"), F.min_by("error", "payload_id").alias("error")
    ).select("*", utc_day("fetched_at").alias("day"), F.when(F.col("ok"), F.col("fetched_at")).alias("ok_at"))

    before, after = (Window.unboundedPreceding, -1), (1, Window.unboundedFollowing)
    in_day = Window.partitionBy(*REQUEST, "day").orderBy("fetched_at")
    streaks = polls.select(
        "*",
        F.when(~F.col("ok"), F.max("ok_at").over(in_day.rowsBetween(*before))).alias("last_ok"),
        F.min("ok_at").over(in_day.rowsBetween(*after)).alias("next_ok"),
    ).groupBy(*REQUEST, "day", "ok", "last_ok").agg(
        F.min("ok_at").alias("first_ok"), F.max("ok_at").alias("final_ok"),
        F.struct(
            F.min(F.struct("fetched_at", "error")).alias("first"), F.max("fetched_at").alias("failed_to"), F.count(F.lit(1)).alias("polls"),
            F.col("last_ok"), F.max("next_ok").alias("next_ok"),
        ).alias("streak"),
    )
    by_day = Window.partitionBy(*REQUEST).orderBy("day")
    days = streaks.groupBy(*REQUEST, "day").agg(
        F.min("first_ok").alias("first_ok"), F.max("final_ok").alias("final_ok"),
        F.collect_list(F.when(~F.col("ok"), F.col("streak"))).alias("streaks"),
    ).withColumns({
        "ok_before": F.max("final_ok").over(by_day.rowsBetween(*before)), "ok_after": F.min("first_ok").over(by_day.rowsBetween(*after)),
    })
    parts = days.select(*REQUEST, "ok_before", "ok_after", F.inline("streaks"))
    return parts.groupBy(*REQUEST, F.coalesce("last_ok", "ok_before").alias("since")).agg(
        F.min("first").alias("first"), F.max("failed_to").alias("failed_to"), F.sum("polls").alias("polls"),
        F.min(F.coalesce("next_ok", "ok_after")).alias("recovered_at"),
    ).select(*REQUEST, F.col("first.fetched_at").alias("failed_from"), "failed_to", "polls", F.col("first.error").alias("error"), "recovered_at")


def stream_lag(spark: SparkSession, tables_dir: str, share: int = 95) -> DataFrame:
    """Per micro-batch, the seconds between capture and first write of its responses.

    A response counts once, at its earliest write; later writes are replays.
    ``p95_lag`` is the smallest lag that at least ``share`` percent of the
    batch's lags don't exceed. It is exact at any batch size: lags are counted
    per whole second first, and only those of the second that holds the
    percentile are ranked.
    """
    t = Tables(spark, tables_dir)
    first = t.read("write_log").groupBy("payload_id").agg(F.min(F.struct("written_at", "batch_id")).alias("first"))
    fetched = t.read("payloads").select("payload_id", "fetched_at").distinct()
    lags = first.join(fetched, "payload_id", "inner").select(
        F.col("first.batch_id").alias("batch_id"), F.col("first.written_at").alias("written_at"),
        (F.unix_micros("first.written_at") - F.unix_micros("fetched_at")).alias("lag"),
    ).withColumn("second", F.floor(F.col("lag") / 1_000_000))
    of_batch = Window.partitionBy("batch_id")
    so_far = of_batch.orderBy("second").rowsBetween(Window.unboundedPreceding, 0)
    seconds = lags.groupBy("batch_id", "second").agg(
        F.count(F.lit(1)).alias("n"), F.max("written_at").alias("written_at"),
        F.min("lag").alias("low"), F.max("lag").alias("high"), F.sum("lag").alias("total"),
    ).select("*", F.sum("n").over(so_far).alias("up_to"), F.ceil(F.sum("n").over(of_batch) * share / 100).alias("wanted"))
    place = F.when(F.col("up_to") >= F.col("wanted"), F.struct("second", (F.col("wanted") - F.col("up_to") + F.col("n")).alias("rank")))
    batches = seconds.groupBy("batch_id").agg(
        F.max("written_at").alias("written_at"), F.sum("n").alias("responses"),
        F.min("low").alias("low"), F.max("high").alias("high"), F.sum("total").alias("total"), F.min(place).alias("place"),
    ).select("*", "place.*")
    rank = F.row_number().over(Window.partitionBy("batch_id", "second").orderBy("lag")).alias("rank")
    held = lags.join(batches.select("batch_id", "second"), ["batch_id", "second"]).select("batch_id", "second", "lag", rank)

    def in_seconds(micros):
        return micros / F.lit(1e6)

    return batches.join(held, ["batch_id", "second", "rank"]).select(
        "batch_id", "written_at", "responses",
        in_seconds(F.col("low")).alias("min_lag"), in_seconds(F.col("total") / F.col("responses")).alias("avg_lag"),
        in_seconds(F.col("lag")).alias("p95_lag"), in_seconds(F.col("high")).alias("max_lag"),
    )


STREAM_LAG_SQL = """
WITH writes AS (
  SELECT payload_id, batch_id, written_at FROM write_log
  QUALIFY row_number() OVER (PARTITION BY payload_id ORDER BY written_at, batch_id) = 1
),
lags AS (
  SELECT batch_id, written_at, (epoch_us(written_at) - epoch_us(fetched_at)) / 1e6 AS lag
  FROM writes JOIN (SELECT DISTINCT payload_id, fetched_at FROM payloads) USING (payload_id)
)
SELECT batch_id, max(written_at) AS written_at, count(*) AS responses, min(lag) AS min_lag, avg(lag) AS avg_lag,
       quantile_disc(lag, 0.95) AS p95_lag, max(lag) AS max_lag
FROM lags GROUP BY batch_id
"""
