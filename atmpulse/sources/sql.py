"""SQL sources: read a query's result, or run a multi-statement script.

``read_query`` takes its rows either from a JDBC database (when a URL is
given) or from Spark SQL over the session's tables and views. A JDBC read
with a ``partition_column`` is split into ``num_partitions`` range queries
run in parallel by the executors; without one it is a single query.
Timestamps come back without a zone shift (``preferTimestampNTZ``).

``run_script`` runs a script of several statements in one Spark SQL
session, as a ``BEGIN ... END`` compound statement, and returns the rows of
its last statement.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_query(spark: SparkSession, query: str, url: str | None = None,
               properties: dict | None = None, partition_column: str | None = None,
               lower_bound=None, upper_bound=None, num_partitions: int | None = None) -> DataFrame:
    """Rows of ``query`` with the query's column names and types."""
    if url is None:
        return spark.sql(query)
    reader = spark.read.format("jdbc").option("url", url).option("preferTimestampNTZ", "true")
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is None:
        return reader.option("query", query).load()
    # A partitioned read needs a table expression rather than a query.
    return (reader.option("dbtable", f"({query}) q")
                  .option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions or 8))
                  .load())


def run_script(spark: SparkSession, script: str) -> DataFrame:
    """Run ``script`` (statements separated by ``;``) and return the last result."""
    body = script.strip().rstrip(";")
    if not body.upper().startswith("BEGIN"):
        body = f"BEGIN {body}; END"
    return spark.sql(body)
