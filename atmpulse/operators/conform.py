"""Shaping rows for a narrow load target.

* ``conform_to_target`` keeps the source columns a target table has, in the
  target's order and under its names (matched without regard to case), and
  fills the target columns the source lacks with NULL.
* ``sanitize_values`` normalises values the way a narrow SQL target accepts
  them: whole seconds, text cut to a maximum number of characters, times
  outside the target's range turned into NULL.

Both are a single projection, so they stay inside whole-stage code
generation and need no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from atmpulse.config import MAX_LOADABLE_TIME, MIN_LOADABLE_TIME


def conform_to_target(df: DataFrame, target: T.StructType) -> DataFrame:
    """Rows of ``df`` laid out as ``target``: its columns, order and names.

    A target column takes the source column of the same name ignoring case,
    cast to the target type (a no-op when the types already agree); target
    columns without a source column are NULL; other source columns drop.
    """
    by_lower: dict[str, str] = {}
    for name in df.columns:
        by_lower.setdefault(name.lower(), name)
    cols = []
    for field in target.fields:
        source = by_lower.get(field.name.lower())
        if source is None:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        elif df.schema[source].dataType == field.dataType:
            cols.append(F.col(f"`{source}`").alias(field.name))
        else:
            cols.append(F.col(f"`{source}`").cast(field.dataType).alias(field.name))
    return df.select(*cols)


def whole_seconds(ts: Column) -> Column:
    """Drop fractional seconds of a ``TIMESTAMP_NTZ`` (truncation, not rounding)."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts),
                                F.minute(ts), F.second(ts))


def loadable_time(ts: Column, lo: str = MIN_LOADABLE_TIME, hi: str = MAX_LOADABLE_TIME) -> Column:
    """Whole-second time, NULL when outside ``[lo, hi]``."""
    secs = whole_seconds(ts)
    in_range = (ts >= F.lit(lo).cast("timestamp_ntz")) & (ts <= F.lit(hi).cast("timestamp_ntz"))
    return F.when(in_range, secs)


def cut_text(text: Column, max_chars: int = 50) -> Column:
    """The first ``max_chars`` characters (not bytes); white space is kept."""
    return F.substring(text, 1, int(max_chars))


def sanitize_values(df: DataFrame, time_columns: Sequence[str], text_columns: Sequence[str],
                    max_chars: int = 50) -> DataFrame:
    """Apply the load rules to the named columns; other columns pass unchanged."""
    times, texts = set(time_columns), set(text_columns)
    cols = []
    for name in df.columns:
        if name in times:
            cols.append(loadable_time(F.col(name)).alias(name))
        elif name in texts:
            cols.append(cut_text(F.col(name), max_chars).alias(name))
        else:
            cols.append(F.col(name))
    return df.select(*cols)


def sanitize_for_load(df: DataFrame, max_chars: int = 50) -> DataFrame:
    """Apply the narrow-target load rules to every column, chosen by its type.

    * times: whole seconds, NULL outside the target's range; dates: NULL
      outside the range;
    * text: the first ``max_chars`` characters;
    * floating point: NaN becomes 0 and an infinity NULL;
    * booleans: the text ``True`` / ``False``; intervals: their text;
    * arrays, maps and structs: JSON text, uncut;
    * everything else (integers, decimals, binary) unchanged. NULL stays NULL.
    """
    cols = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        t = field.dataType
        if isinstance(t, T.TimestampNTZType):
            out = loadable_time(c)
        elif isinstance(t, T.TimestampType):
            out = loadable_time(c.cast("timestamp_ntz")).cast("timestamp")
        elif isinstance(t, T.DateType):
            lo = F.lit(MIN_LOADABLE_TIME[:10]).cast("date")
            hi = F.lit(MAX_LOADABLE_TIME[:10]).cast("date")
            out = F.when((c >= lo) & (c <= hi), c)
        elif isinstance(t, T.StringType):
            out = cut_text(c, max_chars)
        elif isinstance(t, (T.DoubleType, T.FloatType)):
            out = F.when(F.isnan(c), F.lit(0.0)).when(F.abs(c) == F.lit(float("inf")), F.lit(None)).otherwise(c)
        elif isinstance(t, T.BooleanType):
            out = F.when(c, F.lit("True")).when(~c, F.lit("False"))
        elif isinstance(t, (T.DayTimeIntervalType, T.YearMonthIntervalType)):
            out = c.cast("string")
        elif isinstance(t, (T.ArrayType, T.MapType, T.StructType)):
            out = F.to_json(c)
        else:
            out = c
        cols.append(out.alias(field.name))
    return df.select(*cols)
