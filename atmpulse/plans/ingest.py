"""Loading the raw feeds into clean tables.

* ``ingest_atm_trx`` keeps one row per transaction (its first copy) and writes
  it once, into a table partitioned by state and transaction day: accepted
  rows, of which every later job reads only the days it needs, and the
  quarantine of rows without a time or message type.
* ``load_arrivals`` does the same for one window of arrival times, beside
  what earlier windows have brought.
* ``ingest_switch_messages`` parses the JSON messages of the second switch
  feed into the same transaction shape, validating each message and
  quarantining the ones that fail with the first failed check.

JSON is parsed once per message into a ``VARIANT`` and read with
``variant_get``, all inside the JVM.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from atmpulse.functions.buckets import ntz_literal, parse_time
from atmpulse.functions.json_paths import flatten_json_column
from atmpulse.operators.dedup import first_copies, first_copies_of_wide_rows
from atmpulse.operators.rollup import TRX_COLUMNS, rollup_30m
from atmpulse.operators.sinks import overwrite_table, read_or_empty, read_table, split_rejects, table_exists
from atmpulse.plans.common import transactions
from atmpulse.session import run_dir
from atmpulse.sources.tables import ATM_TRX, load_table

ATM_COLUMNS = [f.name for f in ATM_TRX.fields]

# The loaded log: a row's state (accepted or rejected), its day, and the load that brought it.
LOG_TABLE = "atm_trx_log"
LOG_PARTITIONS = ["state", "trx_day", "loaded"]
LOG_ROW = T.StructType([*ATM_TRX.fields, T.StructField("reject_reason", T.StringType()),
                        T.StructField("trx_day", T.DateType()), T.StructField("loaded", T.StringType())])
MESSAGE_COLUMNS = ["msg_id", "tanggal", "terminal_id", "fitur", "isocode", "responcode",
                   "amount", "stan", "rrn", "received_at"]

# Reasons a switch message is rejected, in the order they are checked.
MESSAGE_CHECKS = ("bad_json", "bad_mti", "bad_ts", "missing_term", "bad_amount")

_INTEGER_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT")


# --------------------------------------------------------------------------
# The transaction log


def atm_reject_reason() -> Column:
    return (F.when(F.col("tanggal").isNull(), F.lit("missing_tanggal"))
             .when(F.col("isocode").isNull(), F.lit("missing_isocode")))


def classify_atm_rows(raw: DataFrame) -> DataFrame:
    """First copies of the log with ``trx_day`` and a ``reject_reason`` (NULL if accepted)."""
    return (first_copies_of_wide_rows(raw, ATM_COLUMNS)
            .withColumn("trx_day", F.to_date("tanggal"))
            .withColumn("reject_reason", atm_reject_reason()))


def accepted_path(log_path: str) -> str:
    """The folder of the log's accepted rows, itself a table partitioned by day."""
    return os.path.join(log_path, "state=accepted")


def read_log(spark: SparkSession, log_path: str, state: str = "accepted") -> DataFrame:
    """The loaded log's rows of one state, with their day and load."""
    return read_or_empty(spark, os.path.join(log_path, f"state={state}"), LOG_ROW)


def _log_rows(classified: DataFrame, load: str) -> DataFrame:
    """Classified rows as the log holds them; large days are dealt to several files."""
    state = F.when(F.col("reject_reason").isNull(), "accepted").otherwise("rejected")
    return classified.withColumn("loaded", F.lit(load)).select(*LOG_ROW.names, state.alias("state")).hint("rebalance", *LOG_PARTITIONS)


def ingest_atm_trx(raw: DataFrame, log_path: str) -> tuple[DataFrame, DataFrame]:
    """Replace the loaded log with all transactions of ``raw``.

    Returns (accepted, rejected) rows. A rerun on the same input gives the
    same table, and a failed run leaves the old one.
    """
    overwrite_table(_log_rows(classify_atm_rows(raw), "all"), log_path, LOG_PARTITIONS)
    spark = raw.sparkSession
    return (read_log(spark, log_path).select(*ATM_COLUMNS, "trx_day"),
            read_log(spark, log_path, "rejected").select("trx_id", "reject_reason", "ingested_at"))


def load_arrivals(raw: DataFrame, log_path: str, from_time: str | None, to_time: str) -> str:
    """Add the transactions that arrived from ``from_time`` until before ``to_time``; return the load's name.

    A transaction that an earlier load has seen, accepted or rejected, adds
    nothing. Load windows in order of time. Every row names the load that
    brought it, and a load overwrites only its own rows, so repeating one,
    after a stop or by mistake, neither loses nor repeats anything.
    """
    end = parse_time(to_time)
    arrived = F.col("ingested_at") < ntz_literal(end)
    load = f"until-{end:%Y%m%dT%H%M%S%f}"
    if from_time is not None:
        begin = parse_time(from_time)
        arrived &= F.col("ingested_at") >= ntz_literal(begin)
        load = f"from-{begin:%Y%m%dT%H%M%S%f}-{load}"
    window = raw.where(arrived)
    new = classify_atm_rows(window)
    if table_exists(raw.sparkSession, log_path):
        # Earlier ids that arrive again are few: the long table is only looked through for them.
        held = raw.sparkSession.read.schema(LOG_ROW).parquet(log_path).where(F.col("loaded") != load).select("trx_id")
        again = held.join(window.select("trx_id").distinct(), "trx_id", "left_semi")
        new = new.join(again, "trx_id", "left_anti")
    _log_rows(new, load).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*LOG_PARTITIONS).parquet(log_path)
    return load


def run_ingest_atm_trx(spark: SparkSession, source_dir: str, tables_dir: str | None = None) -> DataFrame:
    tables_dir = tables_dir or run_dir(spark, source_dir, "ingest_atm_trx")
    accepted, _ = ingest_atm_trx(load_table(spark, source_dir, "atm_trx"), os.path.join(tables_dir, LOG_TABLE))
    return accepted


def run_quarantine_atm_trx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transactions the load rejects, with the reason (computed without writing)."""
    _, rejected = split_rejects(classify_atm_rows(load_table(spark, source_dir, "atm_trx")))
    return rejected.select("trx_id", "reject_reason", "ingested_at")


# --------------------------------------------------------------------------
# Switch messages


def _kind(v: Column) -> Column:
    return F.schema_of_variant(v)


def _field(doc: Column, path: str) -> Column:
    return F.try_variant_get(doc, path, "variant")


def _text(doc: Column, path: str) -> Column:
    """Value at ``path`` as text, NULL when absent or JSON null."""
    node = _field(doc, path)
    return F.when(node.isNull() | F.is_variant_null(node), F.lit(None).cast("string")) \
            .otherwise(F.try_variant_get(node, "$", "string"))


def _is_text(node: Column) -> Column:
    return node.isNotNull() & (_kind(node) == F.lit("STRING"))


def parse_messages(messages: DataFrame) -> DataFrame:
    """One row per message id with parsed fields and ``reject_reason``.

    Checks in order: the payload is a JSON object; ``mti`` is text of four
    digits; ``ts`` is text ``yyyy-MM-dd HH:mm:ss`` (or with a ``T``) naming a
    real time; ``term`` is non-empty text; ``de."4"`` is absent, text of
    digits or a non-negative integer, and fits the amount column. An object that
    repeats a key is ambiguous and counts as ``bad_json``.
    """
    msgs = first_copies(messages, ["received_at", "source_node", "payload"],
                        key="msg_id", order="received_at")
    doc = F.try_parse_json("payload")
    parsed = msgs.withColumn("_doc", doc)
    d = F.col("_doc")
    mti = _field(d, "$.mti")
    ts = _field(d, "$.ts")
    term = _field(d, "$.term")
    amount = _field(d, '$.de["4"]')
    mti_text = F.try_variant_get(mti, "$", "string")
    ts_text = F.try_variant_get(ts, "$", "string")
    ts_ok_shape = ts_text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-5][0-9]\z")
    tanggal = F.try_make_timestamp_ntz(
        F.substring(ts_text, 1, 4).cast("int"), F.substring(ts_text, 6, 2).cast("int"),
        F.substring(ts_text, 9, 2).cast("int"), F.substring(ts_text, 12, 2).cast("int"),
        F.substring(ts_text, 15, 2).cast("int"), F.substring(ts_text, 18, 2).cast("decimal(16,6)"))
    amount_kind = _kind(amount)
    amount_text = F.try_variant_get(amount, "$", "string")
    amount_is_int = amount_kind.isin(*_INTEGER_KINDS) | amount_kind.rlike(r"^DECIMAL\([0-9]+,0\)$")
    cents = F.try_variant_get(amount, "$", "decimal(38,0)")
    rupiah = F.try_divide(cents, F.lit(100)).try_cast("decimal(18,2)")
    amount_ok = (amount.isNull() | rupiah.isNotNull()
                 & (((amount_kind == "STRING") & amount_text.rlike(r"^[0-9]+\z"))
                 | (amount_is_int & (F.try_variant_get(amount, "$", "decimal(38,0)") >= 0))))
    reason = (F.when(d.isNull() | ~_kind(d).startswith("OBJECT"), F.lit("bad_json"))
               .when(~(_is_text(mti) & mti_text.rlike(r"^[0-9]{4}\z")), F.lit("bad_mti"))
               .when(~(_is_text(ts) & ts_ok_shape & tanggal.isNotNull()), F.lit("bad_ts"))
               .when(~(_is_text(term) & (F.length(F.try_variant_get(term, "$", "string")) > 0)),
                     F.lit("missing_term"))
               .when(~amount_ok, F.lit("bad_amount")))
    # The row is built as one struct and unpacked with a generator, so a
    # later filter on ``reject_reason`` stays above it: pushed below, the
    # optimizer would substitute the whole validation, JSON parse included,
    # into the filter once per reference.
    return parsed.select(F.inline(F.array(F.struct(
        "msg_id",
        tanggal.alias("tanggal"),
        F.try_variant_get(term, "$", "string").alias("terminal_id"),
        _text(d, "$.fitur").alias("fitur"),
        mti_text.try_cast("int").alias("isocode"),
        _text(d, '$.de["39"]').alias("responcode"),
        rupiah.alias("amount"),
        _text(d, '$.de["11"]').alias("stan"),
        _text(d, '$.de["37"]').alias("rrn"),
        "received_at",
        reason.alias("reject_reason")))))


def run_ingest_switch_messages(spark: SparkSession, source_dir: str,
                               tables_dir: str | None = None) -> DataFrame:
    """Parse and validate the messages, write accepted rows and the quarantine.

    Returns the accepted table as written.
    """
    tables_dir = tables_dir or run_dir(spark, source_dir, "ingest_switch_messages")
    accepted_path = os.path.join(tables_dir, "switch_trx")
    write_switch_messages(load_table(spark, source_dir, "switch_messages"), accepted_path,
                          os.path.join(tables_dir, "switch_quarantine"))
    return read_table(spark, accepted_path).select(*MESSAGE_COLUMNS)


def run_quarantine_switch_messages(spark: SparkSession, source_dir: str) -> DataFrame:
    _, rejected = split_rejects(parse_messages(load_table(spark, source_dir, "switch_messages")))
    return rejected.select("msg_id", "reject_reason", "received_at")


def write_switch_messages(messages: DataFrame, table_path: str, quarantine_path: str) -> None:
    """Write accepted messages and the quarantine (both replaced on every run).

    The parsed messages are written once next to the quarantine, so the JSON
    is parsed a single time for both outputs.
    """
    spark = messages.sparkSession
    staged_path = quarantine_path.rstrip("/") + "._parsed"
    parse_messages(messages).write.mode("overwrite").parquet(staged_path)
    accepted, rejected = split_rejects(spark.read.parquet(staged_path))
    accepted.select(*MESSAGE_COLUMNS).write.mode("overwrite").parquet(table_path)
    rejected.select("msg_id", "reject_reason", "received_at").write.mode("overwrite").parquet(quarantine_path)


def run_node_latency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hops through every switch node and their latency, from the trace data."""
    msgs = first_copies(load_table(spark, source_dir, "switch_messages"), ["received_at", "payload"],
                        key="msg_id", order="received_at")
    doc = F.try_parse_json("payload")
    objects = msgs.select(doc.alias("d")).where(F.col("d").isNotNull() & _kind(F.col("d")).startswith("OBJECT"))
    hops = objects.select(F.explode(F.try_variant_get("d", "$.trace.hops", "array<variant>")).alias("h"))
    node = _field(F.col("h"), "$.node")
    ms = _field(F.col("h"), "$.ms")
    good = hops.where(_kind(F.col("h")).startswith("OBJECT") & _is_text(node) & _kind(ms).isin(*_INTEGER_KINDS))
    return (good.select(F.try_variant_get(node, "$", "string").alias("node"),
                        F.try_variant_get(ms, "$", "bigint").alias("ms"))
                .groupBy("node")
                .agg(F.count(F.lit(1)).alias("hops"), F.avg("ms").alias("avg_ms"),
                     F.max("ms").alias("max_ms")))


def run_flatten_json(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every message's JSON as (msg_id, path, value) leaf rows."""
    msgs = first_copies(load_table(spark, source_dir, "switch_messages"), ["received_at", "payload"],
                        key="msg_id", order="received_at")
    return flatten_json_column(msgs, "msg_id", "payload")


def run_combined_rollup_30m(spark: SparkSession, source_dir: str) -> DataFrame:
    """Half-hour rollup over the log and the accepted switch messages together."""
    atm = transactions(spark, source_dir, TRX_COLUMNS).select(*TRX_COLUMNS)
    switch, _ = split_rejects(parse_messages(load_table(spark, source_dir, "switch_messages")))
    both = atm.unionByName(switch.select(*TRX_COLUMNS))
    return rollup_30m(both.where((F.col("isocode") == 210) & F.col("tanggal").isNotNull()))
