"""Telling broken terminals from faults that many share.

* ``concurrent_outages`` - when how many terminals of a province were down at once.
* ``failure_excess`` - terminals that fail more often than others do at the same time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from atmpulse.config import GAGAL_SISTEM
from atmpulse.operators.sinks import null_safe_equal
from atmpulse.plans.common import financial_rows
from atmpulse.plans.monitoring import run_terminal_outages
from atmpulse.session import materialize
from atmpulse.sources.tables import load_table


def _joined(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """A join on ``keys`` in which NULL equals NULL."""
    return left.join(right, null_safe_equal(left, right, keys), how).select(left["*"], *[right[c] for c in right.columns if c not in keys])


def concurrent_outages(outages: DataFrame, terminals: DataFrame) -> DataFrame:
    """Per province the periods in which one number of terminals, above 0, was down.

    ``outages`` has terminal_id, gap_start and gap_end (not included). The
    number changes where outages start and end. Changes are summed inside
    each province's days, and a day begins with the sum of those before, so
    no task goes through a province's whole history.
    """
    down = outages.join(terminals.select("terminal_id", "province"), "terminal_id")
    changes = down.select("province", F.inline(F.array(F.struct(F.col("gap_start").alias("started_at"), F.lit(1).alias("change")),
                                                       F.struct(F.col("gap_end").alias("started_at"), F.lit(-1).alias("change")))))
    moments = materialize(changes.groupBy("province", "started_at").agg(F.sum("change").alias("change")).where("change <> 0").withColumn(
        "day", F.to_date("started_at")), "outage-changes")

    calendar = Window.partitionBy("province").orderBy("day")
    days = moments.groupBy("province", "day").agg(F.sum("change").alias("sum"), F.min("started_at").alias("first")).select(
        "province", "day", (F.sum("sum").over(calendar) - F.col("sum")).alias("before"), F.lead("first").over(calendar).alias("next_day"))
    inside = Window.partitionBy("province", "day").orderBy("started_at")
    counted = _joined(moments.withColumn("so_far", F.sum("change").over(inside)).withColumn("next", F.lead("started_at").over(inside)),
                      days, ["province", "day"])
    periods = counted.select("province", "started_at", F.coalesce("next", "next_day").alias("ended_at"),
                             (F.col("before") + F.col("so_far")).alias("terminals_down")).where("terminals_down > 0")
    sizes = terminals.groupBy("province").agg(F.count("*").alias("terminals"))
    return _joined(periods, sizes, ["province"]).withColumn("share", F.col("terminals_down") / F.col("terminals")).drop("terminals")


def run_concurrent_outages(spark: SparkSession, source_dir: str, gap_minutes: int = 720) -> DataFrame:
    return concurrent_outages(run_terminal_outages(spark, source_dir, gap_minutes), load_table(spark, source_dir, "terminals"))


def failure_excess(rows: DataFrame, terminals: DataFrame) -> DataFrame:
    """Per terminal its system failures against what its peers' rates let expect.

    Peers are the other terminals' transactions of the same type and half
    hour. ``score`` is the excess in standard deviations of that expectation.
    The log is summed per terminal, type and half hour first, and peers are
    the group's total less the terminal's own part.
    """
    peers = ["trx_date", "fitur"]
    own = materialize(rows.where(F.col("terminal_id").isNotNull()).groupBy("terminal_id", *peers).agg(
        F.count("*").alias("n"), F.count_if(F.col("is_success") == GAGAL_SISTEM).alias("failures")), "terminal-buckets")
    everyone = own.groupBy(*peers).agg(F.sum("n").alias("all_n"), F.sum("failures").alias("all_failures"))
    rate = (F.col("all_failures") - F.col("failures")) / (F.col("all_n") - F.col("n"))
    compared = _joined(own, everyone, peers).where("all_n > n").withColumn("rate", rate)
    per_terminal = compared.groupBy("terminal_id").agg(
        F.sum("n").alias("n"), F.sum("failures").alias("failures"), F.sum(F.col("n") * F.col("rate")).alias("expected"),
        F.sum(F.col("n") * F.col("rate") * (1 - F.col("rate"))).alias("variance"))
    excess = F.col("failures") - F.col("expected")
    return per_terminal.join(terminals.select("terminal_id"), "terminal_id").select(
        "terminal_id", "n", "failures", "expected", excess.alias("excess"),
        F.when(F.col("variance") > 0, excess / F.sqrt("variance")).alias("score"))


def run_terminal_failure_excess(spark: SparkSession, source_dir: str) -> DataFrame:
    return failure_excess(financial_rows(spark, source_dir, ["fitur", "terminal_id"]), load_table(spark, source_dir, "terminals"))
