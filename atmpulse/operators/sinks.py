"""Writing results: append, replace a snapshot, replace days, upsert, quarantine.

Tables are Parquet folders addressed by path. A result that reads the table
it replaces is first written to a staging folder next to it, which cuts the
lineage before the target is overwritten (overwriting a path while reading it
would destroy it). Staging folders are made per call and removed by the call
that made them.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


# A table's old version while its new one takes its place, and once it has.
MOVED_ASIDE, PREVIOUS = "._moved-", "._previous-"


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def _recover_table(spark: SparkSession, path: str) -> None:
    """Bring a table back whose replacement stopped after the old version had moved aside."""
    fs, target = _hadoop_path(spark, path)
    if fs.exists(target) or not fs.exists(target.getParent()):
        return
    begins = f"{target.getName()}{MOVED_ASIDE}"
    aside = [s for s in fs.listStatus(target.getParent()) if s.getPath().getName().startswith(begins)]
    if aside:
        fs.rename(max(aside, key=lambda s: s.getModificationTime()).getPath(), target)


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a written Parquet table (data files or partitions).

    A plain write leaves a ``_SUCCESS`` marker; a dynamic partition overwrite
    leaves only partition folders, so either counts. A table whose
    replacement was interrupted is restored first.
    """
    _recover_table(spark, path)
    fs, hpath = _hadoop_path(spark, path)
    if not fs.exists(hpath):
        return False
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if name == "_SUCCESS" or not (name.startswith("_") or name.startswith(".")):
            return True
    return False


def _remove_own(spark: SparkSession, path: str) -> None:
    """Remove a staging folder this module created in the same call."""
    fs, hpath = _hadoop_path(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


def _staging_path(path: str) -> str:
    return f"{path.rstrip('/')}._staging-{uuid.uuid4().hex[:12]}"


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The table at ``path``, or an empty frame of ``schema`` if it does not exist yet."""
    if table_exists(spark, path):
        return read_table(spark, path, schema)
    return spark.createDataFrame([], schema)


def append_rows(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> int:
    """Append ``df`` to the table at ``path``; return the number of rows written."""
    obs = Observation("appended")
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    writer = observed.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return int(obs.get.get("rows", 0))


def _swap_in(spark: SparkSession, staging: str, path: str) -> None:
    """Put the complete table at ``staging`` in the place of the one at ``path``.

    The old table moves aside first and comes back if the new one cannot take
    its place, or after a stop when the table is next looked for. It is kept
    as ``<path>._previous-<id>``, for its owner to remove.
    """
    _recover_table(spark, path)
    fs, target = _hadoop_path(spark, path)
    _, new = _hadoop_path(spark, staging)
    name = uuid.uuid4().hex[:12]
    _, aside = _hadoop_path(spark, f"{path.rstrip('/')}{MOVED_ASIDE}{name}")
    _, previous = _hadoop_path(spark, f"{path.rstrip('/')}{PREVIOUS}{name}")
    had_old = fs.exists(target)
    if had_old and not fs.rename(target, aside):
        raise OSError(f"cannot move the table at {path} aside")
    if not fs.rename(new, target):
        if had_old:
            fs.rename(aside, target)
        raise OSError(f"cannot move the new table to {path}")
    if had_old:
        fs.rename(aside, previous)
    spark.catalog.refreshByPath(path)


def overwrite_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Replace the table at ``path`` with ``df``, which may read that table.

    The new table is written in full next to the old one and then takes its
    place, so a failed write leaves the old table as it was.
    """
    staging = _staging_path(path)
    writer = df.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    try:
        writer.parquet(staging)
        _swap_in(df.sparkSession, staging, path)
    finally:
        _remove_own(df.sparkSession, staging)


def replace_snapshot(df: DataFrame, path: str) -> int:
    """Replace the snapshot at ``path`` with ``df`` unless ``df`` is empty.

    An empty result or a failed write leaves the previous snapshot in place.
    Returns the number of rows of the new snapshot (0 when nothing was replaced).
    """
    staging, written = _staging_path(path), Observation("snapshot")
    try:
        df.observe(written, F.count(F.lit(1)).alias("rows")).write.parquet(staging)
        rows = int(written.get.get("rows", 0))
        if rows:
            _swap_in(df.sparkSession, staging, path)
        return rows
    finally:
        _remove_own(df.sparkSession, staging)


def replace_partitions(df: DataFrame, path: str, partition_col: str) -> None:
    """Overwrite only the partitions of ``path`` that ``df`` has rows for.

    Other partitions are left as they are. A dynamic partition overwrite
    writes every new file to a staging folder of the job and moves whole
    partitions into place only when all tasks have finished, so ``df`` may
    read the partitions it replaces (a retried task still finds the old
    files).
    """
    (df.write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(partition_col).parquet(path))


def null_safe_equal(left: DataFrame, right: DataFrame, keys: Sequence[str]):
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


def upsert(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``old`` whose key no new row has, plus the new rows.

    Keys compare NULL-safely. Repeated new rows go in once; untouched old rows
    keep their repeats. Only the distinct new keys are shuffled against the
    old table.
    """
    new = new.dropDuplicates()
    new_keys = new.select(*keys).dropDuplicates()
    kept = old.join(new_keys, null_safe_equal(old, new_keys, keys), "left_anti")
    return kept.unionByName(new.select(*old.columns))


def split_rejects(df: DataFrame, reason: str = "reject_reason") -> tuple[DataFrame, DataFrame]:
    """Split rows on a reason column: (accepted rows, rejected rows)."""
    accepted = df.where(F.col(reason).isNull()).drop(reason)
    rejected = df.where(F.col(reason).isNotNull())
    return accepted, rejected


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None,
                batch_size: int = 100, num_partitions: int | None = None) -> int:
    """Append ``df`` to a database table over JDBC; return the rows written.

    Each partition writes in one transaction with statements sent in batches of
    ``batch_size``; ``num_partitions`` caps the concurrent connections.
    """
    obs = Observation("jdbc_appended")
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    writer = (observed.write.format("jdbc").mode("append").option("url", url)
                      .option("dbtable", table).option("batchsize", str(int(batch_size))))
    if num_partitions:
        writer = writer.option("numPartitions", str(int(num_partitions)))
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()
    return int(obs.get.get("rows", 0))


def replace_jdbc_snapshot(df: DataFrame, url: str, table: str, properties: dict | None = None,
                          batch_size: int = 100) -> int:
    """Replace a database snapshot table with ``df`` unless ``df`` is empty.

    The table is truncated and reloaded in place (its definition is kept);
    an empty result leaves the old rows. The rows are counted from a copy in
    the shared folder, so the result is computed once.
    """
    from atmpulse.session import materialize
    staged = materialize(df, "jdbc-snapshot")
    rows = staged.count()
    if rows == 0:
        return 0
    writer = (staged.write.format("jdbc").mode("overwrite").option("truncate", "true")
                    .option("url", url).option("dbtable", table).option("batchsize", str(int(batch_size))))
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()
    return rows
