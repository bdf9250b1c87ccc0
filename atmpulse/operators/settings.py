"""Fold key/value settings into one map per group.

A key that was set more than once takes the value of its row with the
highest ``seq`` (the newest). Groups and keys compare exactly; NULL groups
and NULL keys are ignored; a NULL value stays NULL in the map.

The fold is two aggregates: ``max_by(value, seq)`` per (group, key), then
``map_from_entries`` per group. A group holds one entry per distinct key, so
the map is as small as the group's key set, whatever the table's size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup_settings(settings: DataFrame) -> DataFrame:
    """``(key_group, settings MAP<STRING,STRING>)``, one row per group."""
    newest = (settings.where(F.col("key_group").isNotNull() & F.col("key_name").isNotNull())
                      .groupBy("key_group", "key_name")
                      .agg(F.max_by("value", "seq").alias("value")))
    return (newest.groupBy("key_group")
                  .agg(F.map_from_entries(
                      F.array_sort(F.collect_list(F.struct("key_name", "value")))).alias("settings")))


def setting(settings: DataFrame, group: str, key: str) -> DataFrame:
    """The newest value of one key in one group (no row when it is not set)."""
    return (settings.where((F.col("key_group") == F.lit(group)) & (F.col("key_name") == F.lit(key)))
                    .groupBy("key_group", "key_name")
                    .agg(F.max_by("value", "seq").alias("value")))
