"""Tables and queries of a relational database over JDBC.

``jdbc_scan`` reads a whole table with parallel range reads on a numeric
column: the bounds come from the database, and Spark splits
[lower, upper] into ``num_partitions`` ranges (nulls go to the first one),
so every row is read exactly once whatever the number of reads.
``source_query`` hands SQL written in the database's own dialect to the
database and reads back its result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _reader(spark: SparkSession, url: str, properties: dict[str, str] | None):
    reader = spark.read.format("jdbc").option("url", url).option("preferTimestampNTZ", "true")
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader


def source_query(spark: SparkSession, url: str, sql: str, properties: dict[str, str] | None = None) -> DataFrame:
    """Run ``sql`` inside the database and read back its result."""
    return _reader(spark, url, properties).option("query", sql).load()


def jdbc_scan(spark: SparkSession, url: str, table: str, partition_column: str, num_partitions: int = 8,
              properties: dict[str, str] | None = None, schema: T.StructType | None = None,
              quote: str = '"') -> DataFrame:
    """Read ``table`` with ``num_partitions`` parallel range reads over ``partition_column``.

    With ``schema`` the columns are renamed and cast to it by position
    (databases may fold identifier case), keeping the declared names and
    types.  ``quote`` quotes the column in the bounds query (ANSI double
    quotes by default; a backtick for MySQL).
    """
    col = f"{quote}{partition_column}{quote}"
    bounds = source_query(spark, url, f"SELECT MIN({col}) AS lo, MAX({col}) AS hi FROM {table}",
                          properties).first()
    lo, hi = bounds[0], bounds[1]
    reader = _reader(spark, url, properties).option("dbtable", table)
    if lo is None:
        df = reader.load()
    else:
        df = (reader.option("partitionColumn", partition_column).option("lowerBound", str(lo))
                    .option("upperBound", str(int(hi) + 1)).option("numPartitions", str(num_partitions)).load())
    if schema is None:
        return df
    return df.select(*[F.col(c).cast(f.dataType).alias(f.name) for c, f in zip(df.columns, schema.fields)])


def write_table(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                mode: str = "overwrite") -> None:
    """Copy ``df`` into ``table`` of the database."""
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table).mode(mode)
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()
