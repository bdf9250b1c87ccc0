"""Jobs that prepare transaction rows for loading elsewhere, and SQL sources.

* ``conform_to_target`` - raw rows laid out as a target table.
* ``sanitize_values`` - first copies with the narrow-target value rules.
* ``balanced_chunks`` - all transaction ids split into contiguous chunks.
* ``lookup_settings`` - the settings table folded into one map per group.
* ``source_sql_query`` / ``source_sql_script`` - rows read through SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from atmpulse.operators.chunks import balanced_chunks
from atmpulse.operators.conform import conform_to_target, sanitize_values
from atmpulse.operators.settings import lookup_settings
from atmpulse.plans.common import transactions
from atmpulse.sources.sql import read_query, run_script
from atmpulse.sources.tables import load_table

# Columns of the narrow load target of raw transactions, in its order.
LOAD_TARGET = T.StructType([
    T.StructField("TANGGAL", T.TimestampNTZType()),
    T.StructField("Fitur", T.StringType()),
    T.StructField("isocode", T.IntegerType()),
    T.StructField("responcode", T.StringType()),
    T.StructField("amount", T.DecimalType(18, 2)),
    T.StructField("branch_code", T.StringType()),
])

SANITIZED_COLUMNS = ["trx_id", "tanggal", "ingested_at", "terminal_id", "fitur", "responcode",
                     "remark", "amount"]

DEFAULT_SOURCE_QUERY = ("SELECT tanggal, fitur, isocode, responcode, amount "
                        "FROM atm_trx WHERE isocode = 210")

DEFAULT_SOURCE_SCRIPT = (
    "CREATE OR REPLACE TEMPORARY VIEW t AS "
    "SELECT * FROM atm_trx WHERE tanggal >= TIMESTAMP_NTZ'2026-03-01 00:00:00' "
    "AND tanggal < TIMESTAMP_NTZ'2026-03-02 00:00:00'; "
    "SELECT fitur, COUNT(*) AS n FROM t GROUP BY fitur")


def run_conform_to_target(spark: SparkSession, source_dir: str,
                          target: T.StructType = LOAD_TARGET) -> DataFrame:
    return conform_to_target(load_table(spark, source_dir, "atm_trx"), target)


def run_sanitize_values(spark: SparkSession, source_dir: str, max_chars: int = 50) -> DataFrame:
    rows = transactions(spark, source_dir, SANITIZED_COLUMNS).select(*SANITIZED_COLUMNS)
    return sanitize_values(rows, ["tanggal", "ingested_at"],
                           ["terminal_id", "fitur", "responcode", "remark"], max_chars)


def run_balanced_chunks(spark: SparkSession, source_dir: str, n: int = 16) -> DataFrame:
    ids = load_table(spark, source_dir, "atm_trx").select("trx_id").where(F.col("trx_id").isNotNull()).distinct()
    return balanced_chunks(ids, "trx_id", n)


def run_lookup_settings(spark: SparkSession, source_dir: str) -> DataFrame:
    return lookup_settings(load_table(spark, source_dir, "app_settings"))


def run_source_sql_query(spark: SparkSession, source_dir: str, query: str = DEFAULT_SOURCE_QUERY,
                         url: str | None = None, properties: dict | None = None) -> DataFrame:
    """Rows of ``query`` over the transaction log.

    With a JDBC ``url`` the query runs in that database; otherwise the log is
    registered as the view ``atm_trx`` and Spark SQL runs it.
    """
    if url is None:
        load_table(spark, source_dir, "atm_trx").createOrReplaceTempView("atm_trx")
    return read_query(spark, query, url=url, properties=properties)


def run_source_sql_script(spark: SparkSession, source_dir: str,
                          script: str = DEFAULT_SOURCE_SCRIPT) -> DataFrame:
    load_table(spark, source_dir, "atm_trx").createOrReplaceTempView("atm_trx")
    return run_script(spark, script)
