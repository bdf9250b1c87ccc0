"""Declared schemas of the switch tables and how to load them.

Tables live as Parquet under a base folder, one ``<name>.parquet`` each.
They are read with their declared schema, so a file written with other types
fails loudly instead of changing the results silently.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ATM_TRX = T.StructType([
    T.StructField("trx_id", T.LongType()),
    T.StructField("tanggal", T.TimestampNTZType()),
    T.StructField("terminal_id", T.StringType()),
    T.StructField("fitur", T.StringType()),
    T.StructField("isocode", T.IntegerType()),
    T.StructField("responcode", T.StringType()),
    T.StructField("amount", T.DecimalType(18, 2)),
    T.StructField("card_token", T.StringType()),
    T.StructField("issuer_bank", T.StringType()),
    T.StructField("stan", T.StringType()),
    T.StructField("rrn", T.StringType()),
    T.StructField("ingested_at", T.TimestampNTZType()),
    T.StructField("remark", T.StringType()),
])

SWITCH_MESSAGES = T.StructType([
    T.StructField("msg_id", T.LongType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("source_node", T.StringType()),
    T.StructField("payload", T.StringType()),
])

TERMINALS = T.StructType([
    T.StructField("terminal_id", T.StringType()),
    T.StructField("bank_code", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("province", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("location_type", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("installed_at", T.TimestampNTZType()),
    T.StructField("cash_capacity", T.LongType()),
])

# Layout shared by the realtime snapshot, the stopgap table of yesterday and
# the long-term summary.
ROLLUP = T.StructType([
    T.StructField("trx_date", T.TimestampNTZType()),
    T.StructField("fitur", T.StringType()),
    T.StructField("isocode", T.IntegerType()),
    T.StructField("responcode", T.StringType()),
    T.StructField("total_trx", T.LongType()),
    T.StructField("total_amount", T.DecimalType(28, 2)),
    T.StructField("is_success", T.StringType()),
])

PREDICTION_JOBS = T.StructType([
    T.StructField("job_id", T.LongType()),
    T.StructField("is_active", T.StringType()),
    T.StructField("predict_desc", T.StringType()),
    T.StructField("query", T.StringType()),
    T.StructField("column_ds", T.StringType()),
    T.StructField("column_to_predict", T.StringType()),
    T.StructField("fitur", T.StringType()),
    T.StructField("isocode", T.IntegerType()),
    T.StructField("is_success", T.StringType()),
    T.StructField("updated_at", T.TimestampNTZType()),
])

FORECAST_STORE = T.StructType([
    T.StructField("trx_date", T.TimestampNTZType()),
    T.StructField("fitur", T.StringType()),
    T.StructField("isocode", T.IntegerType()),
    T.StructField("is_success", T.StringType()),
    T.StructField("total_trx", T.DoubleType()),
    T.StructField("total_amount", T.DoubleType()),
])

APP_SETTINGS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("key_name", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("key_group", T.StringType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "atm_trx": ATM_TRX,
    "switch_messages": SWITCH_MESSAGES,
    "terminals": TERMINALS,
    "summary_30m": ROLLUP,
    "prediction_jobs": PREDICTION_JOBS,
    "forecast_store": FORECAST_STORE,
    "app_settings": APP_SETTINGS,
}


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def load_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` under ``base_dir`` with its declared schema."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base_dir, name))


def register_views(spark: SparkSession, base_dir: str, names=None) -> None:
    """Register the tables under ``base_dir`` as temporary views of their names."""
    for name in names or SCHEMAS:
        load_table(spark, base_dir, name).createOrReplaceTempView(name)
