"""JSON documents as path and leaf rows.

Flattening turns each document into one row per leaf: the path joins object
keys and 0-based list positions with a separator (``de.4``,
``trace.hops.1.ms``), a bare scalar document has the path ``''``, empty
objects and lists give no row, a JSON null stays as a row with a NULL value,
and leaves with equal paths (repeated keys included) all stay.

Documents are flattened in one pass where they lie, Arrow batch by Arrow
batch inside the executors (``mapInArrow``); the per-document walk is the
small helper ``flatten_document``. A single pass matters here: taking a
document apart level by level with ``variant_explode`` would re-read the
input once per nesting level.
"""

from __future__ import annotations

import copy
import json
import sys
from collections.abc import Iterator
from json.scanner import py_make_scanner

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T


def _reject_constant(token: str):
    raise ValueError(f"not JSON: {token}")


def _integer(digits: str):
    """The number, or its digits where Python refuses to convert that many."""
    return int(digits) if len(digits) < 4000 else digits


_DECODER = json.JSONDecoder(object_pairs_hook=lambda pairs: ("obj", pairs), parse_constant=_reject_constant, parse_int=_integer)
# The same decoder with the standard library's scanner in Python, whose depth only the interpreter's limit bounds.
_DEEP_DECODER = copy.copy(_DECODER)
_DEEP_DECODER.scan_once = py_make_scanner(_DEEP_DECODER)


def _decode_nested(text: str):
    """The parsed ``text``, for documents nested deeper than the compiled scanner reaches."""
    usual = sys.getrecursionlimit()
    # A level takes two calls.
    sys.setrecursionlimit(usual + 2 * (text.count("[") + text.count("{")))
    try:
        return _DEEP_DECODER.decode(text)
    finally:
        sys.setrecursionlimit(usual)


def parse_document(text: str | None):
    """Parse JSON text keeping repeated keys; None for NULL or invalid text.

    Objects come back as lists of (key, value) pairs, so a key given twice
    yields two leaves.
    """
    if text is None:
        return None
    try:
        try:
            return ("ok", _DECODER.decode(text))
        except RecursionError:
            return ("ok", _decode_nested(text))
    except ValueError:
        return None


def _storable(text: str | None) -> str | None:
    """``text`` with half surrogate pairs, which UTF-8 cannot hold, as replacement characters."""
    if text is None or text.isascii():
        return text
    return text.encode("utf-16-le", "surrogatepass").decode("utf-16-le", "replace")


def _leaf_text(value) -> str | None:
    if value is None:
        return None
    if value is True:
        return "true"
    if value is False:
        return "false"
    if isinstance(value, str):
        return value
    return json.dumps(value) if isinstance(value, float) else str(value)


def flatten_document(doc, sep: str = ".") -> list[tuple[str, str | None]]:
    """Leaves of a parsed document as (path, text) pairs, in document order."""
    out: list[tuple[str, str | None]] = []
    stack: list = [(None, doc)]
    while stack:
        path, node = stack.pop()
        if isinstance(node, tuple) and len(node) == 2 and node[0] == "obj":
            children = [(k, v) for k, v in node[1]]
        elif isinstance(node, list):
            children = [(str(i), v) for i, v in enumerate(node)]
        else:
            out.append((_storable(path or ""), _storable(_leaf_text(node))))
            continue
        for key, child in reversed(children):
            stack.append((key if path is None else f"{path}{sep}{key}", child))
    return out


def flatten_json_column(df: DataFrame, id_col: str, text_col: str, sep: str = ".") -> DataFrame:
    """``(id, path, value)`` per leaf of the JSON text in ``text_col``.

    NULL or invalid JSON gives no rows. The id column keeps its type.
    """
    id_type = df.schema[id_col].dataType
    out_schema = T.StructType([
        T.StructField(id_col, id_type),
        T.StructField("path", T.StringType()),
        T.StructField("value", T.StringType()),
    ])
    arrow_schema = pa.schema([
        pa.field(id_col, pa.int64() if isinstance(id_type, T.LongType) else pa.string()),
        pa.field("path", pa.string()),
        pa.field("value", pa.string()),
    ])

    def flatten_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_pylist()
            texts = batch.column(1).to_pylist()
            out_ids, paths, values = [], [], []
            for ident, text in zip(ids, texts):
                parsed = parse_document(text)
                if parsed is None:
                    continue
                for path, value in flatten_document(parsed[1], sep):
                    out_ids.append(ident)
                    paths.append(path)
                    values.append(value)
            yield pa.RecordBatch.from_arrays(
                [pa.array(out_ids, type=arrow_schema.field(0).type),
                 pa.array(paths, type=pa.string()), pa.array(values, type=pa.string())],
                schema=arrow_schema)

    return df.select(id_col, text_col).mapInArrow(flatten_batches, out_schema)
