"""Reading and writing the encounter tables.

Tables live as Parquet, either as files under a folder (`<folder>/<name>.parquet`) or as catalog
tables. Writes that replace a table go to a new folder first and switch over only once the
write has committed, so a failed job leaves the previous table readable.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardstat.schema import ENCOUNTER_COLUMNS, ENCOUNTER_SCHEMA


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """All rows and columns of one table stored as `<tables_dir>/<name>.parquet`."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_encounters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored encounter table, columns in table order."""
    return read_table(spark, tables_dir, "encounters").select(*ENCOUNTER_COLUMNS)


def ensure_database(spark: SparkSession, name: str) -> None:
    """Creates the catalog database if missing and makes it current."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}`")
    spark.catalog.setCurrentDatabase(name)


def drop_table(spark: SparkSession, name: str) -> None:
    """Drops the catalog table or view `name` if there is one."""
    if spark.catalog.tableExists(name):
        kind = "VIEW" if spark.catalog.getTable(name).tableType == "VIEW" else "TABLE"
        spark.sql(f"DROP {kind} {name}")


def reset_table(spark: SparkSession, name: str, schema: T.StructType = ENCOUNTER_SCHEMA) -> None:
    """Drops a catalog table and recreates it empty with the given schema, as Parquet in a new folder."""
    drop_table(spark, name)
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet LOCATION '{new_run_dir(spark, 'table')}'")


def append_table(df: DataFrame, name: str) -> None:
    """Appends rows to a catalog table, binding columns by name, case ignored."""
    df.select(*df.sparkSession.table(name).columns).write.insertInto(name)


def materialize(df: DataFrame, name: str) -> None:
    """Replaces a catalog table with the rows of `df`, which are written in full before the switch."""
    spark = df.sparkSession
    folder = new_run_dir(spark, "table")
    df.write.parquet(folder)
    drop_table(spark, name)
    spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{folder}'")


def run_sql(spark: SparkSession, text: str, views: dict[str, DataFrame]) -> DataFrame:
    """Runs ad hoc Spark SQL after registering `views` as temporary views under their names."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(text)


def describe(df: DataFrame) -> DataFrame:
    """Column position, name and type of a frame's schema, in order. Reads no rows."""
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    return df.sparkSession.createDataFrame(
        rows, "column_position int, column_name string, data_type string"
    )


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared work folder: the session's `spark.checkpoint.dir`.

    Jobs write intermediate and output tables below it, since every executor can reach it. In
    local mode a missing setting is filled with a fresh folder; on a cluster it must be set.
    """
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if d:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(d)
        return d.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder all executors can reach")
    import tempfile

    d = tempfile.mkdtemp(prefix="wardstat-")
    spark.conf.set("spark.checkpoint.dir", d)
    spark.sparkContext.setCheckpointDir(d)
    return d


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder below the shared work folder for one run of one job."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
