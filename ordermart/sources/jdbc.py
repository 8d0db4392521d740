"""Relational database connector: copy a table into a database over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None, num_partitions: int | None = None) -> None:
    """Empty ``table`` and fill it with ``df``'s rows.

    ``truncate`` keeps the existing table definition and empties it instead of
    dropping it; when the table does not exist yet it is created. Each Spark task
    writes its partition over its own connection, so ``num_partitions`` bounds the
    number of concurrent connections the database sees.
    """
    props = {"truncate": "true", **(properties or {})}
    out = df.coalesce(num_partitions) if num_partitions else df
    out.write.jdbc(url=url, table=table, mode="overwrite", properties=props)


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None) -> DataFrame:
    return spark.read.jdbc(url=url, table=table, properties=properties or {})
