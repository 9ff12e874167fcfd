"""Scans, sinks and namespaces.

Source tables are Parquet files or catalog tables. Metric tables are written as Parquet
tables under the shared folder the cluster names in ``spark.checkpoint.dir`` (a folder every
executor can reach), and registered in the session catalog under their monitor name.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` (column pruning and filters push into the scan)."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared work folder, from ``spark.checkpoint.dir``.

    Executors can be lost at any time, so anything a job writes to reuse later goes here,
    never to a machine-local temporary folder.
    """
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(d)
    return d.rstrip("/")


def materialize(df: DataFrame) -> DataFrame:
    """Compute a frame once, write it to the shared folder and read it back.

    Used for aggregates that several later steps read: the source is scanned once, later
    plans stay small (the lineage is cut), a lost executor does not force a re-scan of the
    source, and adaptive execution sees the frame's real size when it plans joins.
    """
    spark = df.sparkSession
    path = run_dir(spark, "frames")
    df.write.parquet(path)
    return spark.read.parquet(path)


def run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{purpose}/{uuid.uuid4().hex}"


def table_location(spark: SparkSession, name: str) -> str:
    """Stable location of a named metric or state table in the shared folder."""
    safe = name.replace("`", "").replace("/", "_")
    return f"{shared_dir(spark)}/tables/{safe}"


#: Metric tables hold the rows of several monitors, with one partition for each monitor,
#: window size and day on which windows begin.
PARTITIONS = ["monitor_id", "granularity", "window_date"]


def with_partitions(df: DataFrame, monitor_id: int) -> DataFrame:
    """A monitor's metric rows with the partition columns of metric tables."""
    if "granularity" not in df.columns:
        df = df.withColumn("granularity", F.lit(None).cast("string"))
    return df.withColumns({"monitor_id": F.lit(monitor_id).cast("long"), "window_date": F.col("window_start").cast("date")})


def replace_monitors(rows: DataFrame, name: str, monitor_ids: list[int]) -> DataFrame:
    """Put ``rows`` in place of all rows that these monitors have in a metric table; other monitors keep theirs.

    Every writer of a metric table uses this layout, so a refresh can replace single days. Each save
    gets a fresh folder, so no day of an earlier save shows up again. The table keeps the overwrite
    mode as an option of its own: later inserts replace only the partitions they write.
    """
    spark = rows.sparkSession
    if spark.catalog.tableExists(name) and "monitor_id" in spark.table(name).columns:
        others = materialize(spark.table(name).where(~F.col("monitor_id").isin(monitor_ids)))
        rows = rows.unionByName(others, allowMissingColumns=True)
    (rows.repartition(*PARTITIONS).write.mode("overwrite").format("parquet")
     .option("path", f"{table_location(spark, name)}/v_{uuid.uuid4().hex}").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*PARTITIONS).saveAsTable(name))
    return spark.table(name)


def save_windows(df: DataFrame, name: str, monitor_id: int = 0) -> DataFrame:
    """Replace one monitor's rows in a metric table and return them as ``df`` had them."""
    saved = replace_monitors(with_partitions(df, monitor_id), name, [monitor_id])
    return saved.where(F.col("monitor_id") == monitor_id).select(df.columns)


def source_id(data_dir: str) -> str:
    """Short stable name of a data folder, so that state kept for two folders never mixes."""
    return hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:12]


def note_origin(spark: SparkSession, names: Iterable[str], data_dir: str) -> None:
    """Note on finished tables which data folder they were computed from. Replacing a table removes the note."""
    for name in names:
        spark.sql(f"ALTER TABLE IDENTIFIER(:n) SET TBLPROPERTIES ('origin' = '{source_id(data_dir)}')", args={"n": name})


def come_from(spark: SparkSession, names: Iterable[str], data_dir: str) -> bool:
    """True if all these tables exist and were finished from this data folder."""
    def origins(name: str) -> list[str]:
        rows = spark.sql("SHOW TBLPROPERTIES IDENTIFIER(:n)", args={"n": name}).where("key = 'origin'").collect()
        return [r["value"] for r in rows]

    return all(spark.catalog.tableExists(n) and origins(n) == [source_id(data_dir)] for n in names)


def table_overwrite(df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Replace a table's rows and schema, then return the read-back.

    The table is external, stored at :func:`table_location`, so its files sit in the
    shared folder and survive the session.
    """
    spark = df.sparkSession
    path = table_location(spark, name)
    w = df.write.mode("overwrite").format("parquet").option("path", path)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.saveAsTable(name)
    return spark.table(name)


def drop_table_if_exists(spark: SparkSession, name: str) -> None:
    """Drop a table by name; a missing table is not an error."""
    spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:n)", args={"n": name})


def catalog_exists(spark: SparkSession, catalog: str) -> bool:
    """True for the session catalog and for catalogs configured on this session."""
    if catalog.lower() == "spark_catalog":
        return True
    return spark.conf.get(f"spark.sql.catalog.{catalog}", None) is not None


def create_schema(spark: SparkSession, catalog: str, schema: str) -> str:
    """Create a schema if absent and return its qualified name.

    Names are passed as identifiers, never pasted into SQL text. A catalog that the session
    does not know maps to the session catalog (schema name kept).
    """
    qualified = f"{quote(catalog)}.{quote(schema)}" if catalog_exists(spark, catalog) else quote(schema)
    spark.sql("CREATE SCHEMA IF NOT EXISTS IDENTIFIER(:n)", args={"n": qualified})
    return qualified


def use_schema(spark: SparkSession, catalog: str, schema: str) -> None:
    """Create a schema if absent and make it the session's current one."""
    create_schema(spark, catalog, schema)
    if catalog_exists(spark, catalog):
        spark.catalog.setCurrentCatalog(catalog)
    spark.catalog.setCurrentDatabase(quote(schema))


def session_table_name(spark: SparkSession, catalog: str, schema: str, table: str) -> str:
    """The quoted name a session uses for ``catalog.schema.table`` (see :func:`create_schema`)."""
    if catalog_exists(spark, catalog):
        return f"{quote(catalog)}.{quote(schema)}.{quote(table)}"
    return f"{quote(schema)}.{quote(table)}"


def quote(identifier: str) -> str:
    """Back-quote one identifier part, doubling embedded back-quotes."""
    return "`" + identifier.replace("`", "``") + "`"
