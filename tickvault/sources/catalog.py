"""Layer namespaces and tables in the Spark catalog.

For deployments that address layers by name (``<namespace>.<table>``) rather
than by path: the namespace is created with an explicit location, tables are
written with ``saveAsTable`` by overwrite or append, and read back by name.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession


def _identifier(name: str) -> str:
    if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", name):
        raise ValueError(f"not a plain identifier: {name!r}")
    return name


def create_namespace(spark: SparkSession, namespace: str, location: str) -> None:
    """Create the namespace at ``location`` if it is absent."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_identifier(namespace)} LOCATION '{location}'")


def table_exists(spark: SparkSession, namespace: str, table: str) -> bool:
    return spark.catalog.tableExists(f"{_identifier(namespace)}.{_identifier(table)}")


def write_table(df: DataFrame, namespace: str, table: str, mode: str) -> None:
    """Write ``df`` to ``namespace.table`` by ``overwrite`` or ``append``."""
    if mode not in ("overwrite", "append"):
        raise ValueError(mode)
    df.write.format("parquet").mode(mode).saveAsTable(f"{_identifier(namespace)}.{_identifier(table)}")


def read_table(spark: SparkSession, namespace: str, table: str) -> DataFrame:
    return spark.table(f"{_identifier(namespace)}.{_identifier(table)}")


def layer_roundtrip(spark: SparkSession, bronze: DataFrame, location: str,
                    namespace: str | None = None, table: str = "bronze") -> DataFrame:
    """Create the namespace, then overwrite, append and overwrite the table and
    read it back by name.  The existence test must be false before the first
    write and true after it; after the append every row is present twice."""
    namespace = namespace or "layers_" + re.sub(r"[^A-Za-z0-9_]", "_", location.rstrip("/").split("/")[-1])
    create_namespace(spark, namespace, location)
    if table_exists(spark, namespace, table):
        raise RuntimeError(f"{namespace}.{table} exists before its first write")
    write_table(bronze, namespace, table, "overwrite")
    if not table_exists(spark, namespace, table):
        raise RuntimeError(f"{namespace}.{table} missing after its first write")
    base = read_table(spark, namespace, table).count()
    write_table(bronze, namespace, table, "append")
    doubled = read_table(spark, namespace, table).count()
    if doubled != 2 * base:
        raise RuntimeError(f"append gave {doubled} rows, expected {2 * base}")
    write_table(bronze, namespace, table, "overwrite")
    return read_table(spark, namespace, table)
