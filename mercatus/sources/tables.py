"""Landed tables, one Parquet dataset per table under a base folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Tables the jobs read: the marketplace landing area and the ERP tables.
LANDED_TABLES = (
    "instances", "products", "listings", "stock_moves", "settlement_rows",
    "marketplace_orders", "fba_report_rows", "inventory_pages", "inbound_lines",
    "receiving_polls", "api_calls", "payouts", "jobs", "market_notes", "landed_files",
    "seller_records",
)


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one landed table; Parquet keeps pushdown and column pruning."""
    return spark.read.parquet(table_path(base, name))


def _exists(spark: SparkSession, path: str) -> bool:
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jpath)


def write_version(df: DataFrame, path: str, version: str, partition_by: str | None = "instance_id",
                  fmt: str = "parquet") -> str:
    """Write a result as a new version folder ``<path>/version=<version>``.

    Nothing existing is overwritten or removed: rerunning with the same
    version finds the committed folder (its ``_SUCCESS`` marker) and writes
    nothing, so a job restarted after a stop adds no second copy. Readers
    take the newest committed version (:func:`read_latest_version`).
    """
    target = f"{path.rstrip('/')}/version={version}"
    if _exists(df.sparkSession, f"{target}/_SUCCESS"):
        return target
    writer = df.write.mode("append").format(fmt)
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.save(target)
    return target


def read_latest_version(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The newest committed version folder written by :func:`write_version`."""
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    versions = sorted(st.getPath().getName() for st in fs.listStatus(jpath)
                      if st.getPath().getName().startswith("version=")
                      and fs.exists(spark._jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")))
    if not versions:
        raise FileNotFoundError(f"no committed version under {path}")
    return spark.read.format(fmt).load(f"{path.rstrip('/')}/{versions[-1]}")

