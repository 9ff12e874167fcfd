"""Streaming versions of the log checks and the daily profile.

The log arrives as Parquet files in a landing folder, read in arrival order with the log's
declared schema. Every job keeps its progress in a checkpoint folder and writes each
micro-batch idempotently (a batch's output folder is replaced when the batch is replayed),
so a stop and restart at any point gives the same final tables: no row lost, none written
twice. Late rows are never dropped: daily windows stay open, and their state is bounded by
the number of windows x models.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigilo.functions.scalars import safe_div, utc_day, valid_double
from vigilo.operators.hygiene import validate_rows


def read_arrivals(spark: SparkSession, landing_dir: str, schema: T.StructType, files_per_batch: int = 1) -> DataFrame:
    """The landing folder as a stream, oldest file first."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .option("latestFirst", "false").parquet(landing_dir))


def _batch_path(base: str, batch_id: int) -> str:
    return f"{base}/batch_id={batch_id}"


def _drain(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def ingest_validated(stream: DataFrame, registry: DataFrame, clean_dir: str, quarantine_dir: str,
                     checkpoint: str, run: bool = True):
    """Validate each arriving row; append good rows to ``clean_dir`` and the rest, with a
    reason, to ``quarantine_dir``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        # The checks are cheap, so each output reads the batch again; kept in memory, its rows take many times their size on disk.
        checked = validate_rows(batch, registry)
        cols = [c for c in batch.columns]
        checked.where(F.col("valid")).select(*cols).write.mode("overwrite").parquet(_batch_path(clean_dir, batch_id))
        checked.where(~F.col("valid")).select(*cols, "reason").write.mode("overwrite").parquet(
            _batch_path(quarantine_dir, batch_id))

    q = (stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    if run:
        _drain(q)
    return q


def window_profile_state(stream: DataFrame, ts: str = "event_timestamp", model: str = "model_version") -> DataFrame:
    """Running per-window, per-model sums; late rows update their window's state."""
    p, y = F.col("predicted_caught"), F.col("actual_caught")
    both = p.isNotNull() & y.isNotNull()
    speed = valid_double("launch_speed")
    return (stream.where(F.col(ts).isNotNull())
            .groupBy(utc_day(ts).alias("window_start"), F.col(model))
            .agg(F.count(F.lit(1)).alias("rows"), F.sum(speed).alias("_speed_sum"), F.count(speed).alias("_speed_n"),
                 F.sum(p.cast("double")).alias("_pred_sum"), F.count(p).alias("_pred_n"),
                 F.count_if(both).alias("_labelled"), F.count_if(both & (p == y)).alias("_correct")))


def finish_window_profile(state: DataFrame) -> DataFrame:
    return state.select("window_start", "model_version", F.col("rows").cast("long"),
                        safe_div(F.col("_speed_sum"), F.col("_speed_n")).alias("avg_launch_speed"),
                        safe_div(F.col("_pred_sum"), F.col("_pred_n")).alias("pred_rate"),
                        safe_div(F.col("_correct"), F.col("_labelled")).alias("accuracy"))


def accuracy_state(stream: DataFrame, ts: str = "event_timestamp") -> DataFrame:
    """Running pooled per-window labelled and correct counts."""
    p, y = F.col("predicted_caught"), F.col("actual_caught")
    both = p.isNotNull() & y.isNotNull()
    return (stream.where(F.col(ts).isNotNull() & both)
            .groupBy(utc_day(ts).alias("window_start"))
            .agg(F.count(F.lit(1)).alias("labelled"), F.count_if(p == y).alias("_correct")))


def finish_accuracy_alert(state: DataFrame, threshold: float = 0.85) -> DataFrame:
    acc = F.col("_correct") / F.col("labelled")
    return state.select("window_start", F.col("labelled").cast("long"), acc.alias("accuracy"),
                        (acc < F.lit(threshold)).alias("triggered"))


def keep_current(state: DataFrame, out_dir: str, checkpoint: str, run: bool = True):
    """Maintain an aggregate in complete mode; each batch replaces the stored result."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_batch_path(out_dir, batch_id))

    q = (state.writeStream.outputMode("complete").foreachBatch(write)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    if run:
        _drain(q)
    return q


def latest_result(spark: SparkSession, out_dir: str, schema: str | T.StructType) -> DataFrame:
    """The newest batch's stored result of a complete-mode aggregate."""
    import os

    from pyspark.errors import AnalysisException

    try:
        listing = spark.read.format("binaryFile").load(out_dir).select("path")
    except AnalysisException:
        return spark.createDataFrame([], schema)
    ids = [int(p.split("batch_id=")[1].split("/")[0]) for (p,) in listing.distinct().collect()
           if "batch_id=" in p]
    if not ids:
        return spark.createDataFrame([], schema)
    return spark.read.parquet(os.path.join(out_dir, f"batch_id={max(ids)}"))


def dedup_first_arrival(stream: DataFrame, key: str, ts: str, out_dir: str, checkpoint: str, run: bool = True):
    """Emit each key once: its least-``ts`` row among the first batch that holds it.

    Arrival order follows ``ts``, so later re-scores and retries are dropped whenever they
    arrive. The keys written by earlier batches are the job's memory: a batch that is replayed
    looks only at those before it. Rows without ``ts`` come last; a null key counts as a key.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        row = F.struct(F.col(ts).isNull(), F.col(ts), F.struct("*").alias("row"))
        first = batch.groupBy(F.col(key).alias("_key")).agg(F.min(row)["row"].alias("row")).select("row.*")
        earlier = read_batches(batch.sparkSession, out_dir, batch.schema, before=batch_id).select(F.col(key).alias("_seen"))
        fresh = first.join(earlier, F.col(key).eqNullSafe(F.col("_seen")), "left_anti")
        fresh.write.mode("overwrite").parquet(_batch_path(out_dir, batch_id))

    q = (stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    if run:
        _drain(q)
    return q


def read_batches(spark: SparkSession, out_dir: str, schema: T.StructType, before: int | None = None) -> DataFrame:
    """Outputs of an append-mode job without the batch id column: all, or those of batches ``before`` one."""
    from pyspark.errors import AnalysisException

    try:
        df = spark.read.schema(T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())])).parquet(out_dir)
    except AnalysisException:
        return spark.createDataFrame([], schema)
    return (df if before is None else df.where(F.col("batch_id") < before)).drop("batch_id")
