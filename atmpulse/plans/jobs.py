"""Forecast job definitions and the training history of every job.

A job row names a transaction type, message type and outcome class to
forecast, the measures to forecast (a list written as text, such as
``['total_trx','total_amount']``) and a SQL template of its history.

* ``select_active_jobs`` decides which jobs run and parses the measure list
  as data (it is never evaluated as code).
* ``job_history`` assembles every active job's history in one plan: the
  long-term summary for the days it covers, the raw log's rollup for the
  other days, joined with the job table, so all jobs share
  one scan of each source.
* ``templated_history`` runs the jobs' stored templates over views of the
  same two sources, jobs that share a template in one query.
"""

from __future__ import annotations

import logging
import re

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from atmpulse.config import DEFAULT_AS_OF, FINANCIAL_RESPONSE, KNOWN_MEASURES
from atmpulse.functions.buckets import RunWindow, ntz_literal
from atmpulse.operators.rollup import TRX_COLUMNS, rollup_30m
from atmpulse.operators.sinks import read_or_empty
from atmpulse.plans.common import transactions
from atmpulse.plans.rollups import coverage_counts
from atmpulse.session import materialize, stage_path
from atmpulse.sources.tables import ROLLUP, load_table

# A bracketed list of quoted names: ['a','b'] or ["a", "b"].
_QUOTED = r"""(?:'[^']*'|"[^"]*")"""
MEASURE_LIST = rf"^\s*\[\s*{_QUOTED}(?:\s*,\s*{_QUOTED})*\s*\]\s*$"

# A template's :name markers; quoted text and comments match too, so that what looks like a marker there is left alone.
_MARKER = re.compile(r"""'(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*"|`[^`]*`|--[^\n]*|/\*.*?\*/|:(\w+)""", re.DOTALL)

HISTORY = "job_id bigint, measure string, ds timestamp_ntz, y double"

logger = logging.getLogger(__name__)


def parse_jobs(jobs: DataFrame) -> DataFrame:
    """One row per job with its status and parsed measure list."""
    text = F.col("column_to_predict")
    parses = F.coalesce(text.rlike(MEASURE_LIST), F.lit(False))
    quoted = F.regexp_extract_all(text, F.lit(_QUOTED), 0)
    measures = F.when(parses, F.transform(quoted, lambda name: F.substring(name, F.lit(2), F.length(name) - 2)))
    known = F.array(*[F.lit(m) for m in KNOWN_MEASURES])
    unknown = F.size(F.array_except(measures, known)) > 0
    status = (F.when(~F.coalesce(F.col("is_active") == "Y", F.lit(False)), F.lit("inactive"))
               .when(~parses, F.lit("bad_measures"))
               .when(unknown, F.lit("unknown_measure"))
               .otherwise(F.lit("active")))
    return jobs.select("job_id", status.alias("status"), measures.alias("measures"),
                       "fitur", "isocode", "is_success", "column_ds")


def active_jobs(jobs: DataFrame) -> DataFrame:
    """The jobs that run."""
    return parse_jobs(jobs).where(F.col("status") == "active")


def run_select_active_jobs(spark: SparkSession, source_dir: str) -> DataFrame:
    return parse_jobs(load_table(spark, source_dir, "prediction_jobs"))


def covered_days(summary: DataFrame, isocode: int = FINANCIAL_RESPONSE) -> DataFrame:
    """The days (``_day``) with any summary row of ``isocode``."""
    return summary.where(F.col("isocode") == F.lit(int(isocode))).select(F.to_date("trx_date").alias("_day")).distinct()


def raw_rollup(spark: SparkSession, source_dir: str, summary: DataFrame | None = None) -> DataFrame:
    """The half-hour rollup of the raw log over every message type, without the days that ``summary`` covers."""
    trx = transactions(spark, source_dir, TRX_COLUMNS)
    if summary is not None:
        trx = trx.withColumn("_day", F.to_date("tanggal")).join(covered_days(summary), "_day", "left_anti")
    return rollup_30m(trx)


def history_rollup(summary: DataFrame, raw: DataFrame, window: RunWindow,
                   covered_isocode: int = FINANCIAL_RESPONSE) -> DataFrame:
    """Rollup rows a forecast may learn from at ``window``.

    A day with any summary row of ``covered_isocode`` takes its rows from the
    summary (exact repeats once, before today); every other day takes the
    raw log's rollup, buckets before the cutoff.
    """
    covered = covered_days(summary, covered_isocode)
    from_summary = (summary.where(F.col("trx_date") < ntz_literal(window.day_start))
                           .dropDuplicates())
    from_raw = (raw.where(F.col("trx_date") < ntz_literal(window.cutoff))
                   .withColumn("_day", F.to_date("trx_date"))
                   .join(covered, "_day", "left_anti").drop("_day"))
    summary_days = from_summary.withColumn("_day", F.to_date("trx_date")).join(covered, "_day", "left_semi").drop("_day")
    return summary_days.unionByName(from_raw)


def job_series(history: DataFrame, jobs: DataFrame) -> DataFrame:
    """Long series ``(job_id, measure, ds, y)`` of every job in ``jobs``.

    ``jobs`` is the parsed job table. Per job and bucket the measures are
    summed over response codes, and buckets where a measure's sum is NULL are
    left out.
    """
    matched = history.join(jobs.select("job_id", "fitur", "isocode", "is_success"), ["fitur", "isocode", "is_success"])
    per_bucket = (matched.groupBy("job_id", "trx_date")
                         .agg(F.sum("total_trx").cast("double").alias("total_trx"),
                              F.sum("total_amount").cast("double").alias("total_amount")))
    long = per_bucket.unpivot(["job_id", "trx_date"], list(KNOWN_MEASURES), "measure", "y")
    wanted = jobs.select("job_id", F.explode("measures").alias("measure"))
    return (long.where(F.col("y").isNotNull()).join(wanted, ["job_id", "measure"], "left_semi")
                .select("job_id", "measure", F.col("trx_date").alias("ds"), "y"))


def run_job_history(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    window = RunWindow(as_of)
    jobs = active_jobs(load_table(spark, source_dir, "prediction_jobs"))
    summary = load_table(spark, source_dir, "summary_30m")
    return job_series(history_rollup(summary, raw_rollup(spark, source_dir, summary), window), jobs)


# --------------------------------------------------------------------------
# Stored templates


def template_parameters(job: dict, window: RunWindow, coverage: tuple[int, int] = (0, 0)) -> dict:
    """Values for a job template's ``:name`` markers: the job's own fields, the run's times and coverage counts.

    Times are bound as text and compared with ``TIMESTAMP_NTZ`` columns, so
    no session time zone applies.
    """
    fields = {name: value for name, value in job.items() if not isinstance(value, list)}
    return fields | {
        "day_start": RunWindow.text(window.day_start), "cutoff": RunWindow.text(window.cutoff),
        "total_in_summary_daily": int(coverage[0]), "total_in_summary_h1": int(coverage[1]),
    }


def _long_series(wide: DataFrame, job_id: Column, column_ds: str, measures: list[str]) -> DataFrame:
    """A template's rows as ``(job_id, measure, ds, y)``, without missing values."""
    measures = list(dict.fromkeys(measures))
    named = wide.select(job_id.cast("bigint").alias("job_id"), F.col(f"`{column_ds}`").cast("timestamp_ntz").alias("ds"),
                        *[F.col(f"`{m}`").cast("double").alias(m) for m in measures])
    return named.unpivot(["job_id", "ds"], measures, "measure", "y").where("y is not null").select("job_id", "measure", "ds", "y")


def templated_series(spark: SparkSession, job: dict, window: RunWindow, coverage: tuple[int, int] = (0, 0)) -> DataFrame:
    """One job's series ``(job_id, measure, ds, y)`` by its template (whose views must exist)."""
    template = job["query"] or ""
    markers = set(re.findall(r":(\w+)", template))
    args = {k: v for k, v in template_parameters(job, window, coverage).items() if k in markers}
    return _long_series(spark.sql(template, args=args), F.lit(job["job_id"]), job["column_ds"], job["measures"])


def shared_template_series(jobs: DataFrame, template: str, column_ds: str, measures: list[str], window: RunWindow,
                           coverage: tuple[int, int] = (0, 0)) -> DataFrame:
    """The series of all ``jobs``, which share a template, by one query.

    The template becomes a lateral subquery of the job table, its markers for
    job fields that table's columns, so the plan is the same for any number
    of jobs. Spark refuses templates that it cannot correlate.
    """
    run = template_parameters({}, window, coverage)
    columns = set(jobs.columns) - set(run)
    correlated = _MARKER.sub(lambda found: f"_job.`{found[1]}`" if found[1] in columns else found[0], template)
    used = {found[1] for found in _MARKER.finditer(template)}
    jobs.createOrReplaceTempView("jobs_of_template")
    wide = jobs.sparkSession.sql(f"SELECT _job.job_id AS _job_id, _series.* FROM jobs_of_template _job, LATERAL (\n{correlated}\n) _series",
                                 args={name: value for name, value in run.items() if name in used})
    return _long_series(wide, F.col("_job_id"), column_ds, measures)


def templated_history(job_table: DataFrame, summary: DataFrame, raw: DataFrame, window: RunWindow,
                      coverage: tuple[int, int] = (0, 0)) -> DataFrame:
    """Every active job's series by its stored template, over the views ``summary_30m`` and ``trx_rollup_30m``.

    Jobs with the same template, time column and measures run as one query.
    If that fails, they run one by one; a job whose template fails then is
    logged and gives no rows. Each query appends to one table in the shared
    folder, so no plan grows with the number of jobs or templates.
    """
    spark = summary.sparkSession
    summary.createOrReplaceTempView("summary_30m")
    raw.createOrReplaceTempView("trx_rollup_30m")
    path = stage_path(spark, "templated-history")
    spark.createDataFrame([], HISTORY).write.parquet(path)
    jobs = materialize(job_table.join(active_jobs(job_table).select("job_id", "measures"), "job_id"), "template-jobs")
    for shared in jobs.select("query", "column_ds", "measures").distinct().toLocalIterator():
        alike = jobs.where(F.col("query").eqNullSafe(shared["query"]) & F.col("column_ds").eqNullSafe(shared["column_ds"])
                           & (F.col("measures") == F.array(*[F.lit(m) for m in shared["measures"]])))
        try:
            shared_template_series(alike, shared["query"] or "", shared["column_ds"], shared["measures"], window, coverage).write.mode(
                "append").parquet(path)
            continue
        except (PySparkException, Py4JJavaError) as error:
            logger.info("jobs with a common template run one by one: %s", error)
        for row in alike.toLocalIterator():
            try:
                templated_series(spark, row.asDict(), window, coverage).write.mode("append").parquet(path)
            except (PySparkException, Py4JJavaError) as error:
                logger.warning("template of job %s failed: %s", row["job_id"], error)
    return spark.read.schema(HISTORY).parquet(path)


def run_templated_history(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF,
                          stopgap_path: str | None = None) -> DataFrame:
    """Every active job's stored template, run with its parameters bound.

    The log is deduplicated and rolled up once for all templates. Without
    ``stopgap_path`` there is no stopgap table, and its count is 0.
    """
    window = RunWindow(as_of)
    summary = load_table(spark, source_dir, "summary_30m")
    stopgap = read_or_empty(spark, stopgap_path, ROLLUP) if stopgap_path else spark.createDataFrame([], ROLLUP)
    coverage = tuple(coverage_counts(summary, stopgap, window).first())
    return templated_history(load_table(spark, source_dir, "prediction_jobs"), summary,
                             materialize(raw_rollup(spark, source_dir), "raw-rollup"), window, coverage)
