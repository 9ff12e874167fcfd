"""Arriving rows are checked and written without being held in memory."""

from __future__ import annotations

from pyspark.sql.classic.dataframe import DataFrame

from vigilo.sources.tables import read_table, run_dir
from vigilo.streaming import jobs


def test_batches_are_not_kept_in_memory(spark, sf001, monkeypatch):
    kept = []
    monkeypatch.setattr(DataFrame, "cache", lambda df: kept.append(df) or df)
    log, out = read_table(spark, sf001, "play_inference"), run_dir(spark, "arrivals")
    log.repartition(3).write.parquet(f"{out}/landing")
    jobs.ingest_validated(jobs.read_arrivals(spark, f"{out}/landing", log.schema, 2), read_table(spark, sf001, "model_versions"), f"{out}/clean", f"{out}/rest", f"{out}/checkpoint")
    good, rest = (spark.read.parquet(f"{out}/{side}").count() for side in ("clean", "rest"))
    assert not kept and good and rest and good + rest == log.count()
