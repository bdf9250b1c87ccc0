"""JSON flattening, chunks, value cleaning, target shaping and settings maps."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import types as T

from atmpulse.functions.json_paths import flatten_json_column
from atmpulse.operators.chunks import balanced_chunks
from atmpulse.operators.conform import conform_to_target, sanitize_values
from atmpulse.operators.settings import lookup_settings
from atmpulse.plans import ingest, loading, monitoring
from conftest import data_dir


def brute_flatten(text):
    """Recursive walk over Python's own parse, for comparison."""
    try:
        doc = json.loads(text, object_pairs_hook=lambda p: ("o", p))
    except (TypeError, ValueError):
        return []
    out = []

    def walk(node, path):
        if isinstance(node, tuple):
            for k, v in node[1]:
                walk(v, k if path is None else f"{path}.{k}")
        elif isinstance(node, list):
            for i, v in enumerate(node):
                walk(v, str(i) if path is None else f"{path}.{i}")
        else:
            if node is None:
                out.append((path or "", None))
            elif isinstance(node, bool):
                out.append((path or "", "true" if node else "false"))
            else:
                out.append((path or "", node if isinstance(node, str) else json.dumps(node)))
    walk(doc, None)
    return out


def test_flatten_edge_documents(spark):
    # Made-up documents, including a deliberately cut-off one.
    docs = [
        (1, '{"a":{"b":1,"c":[10,{"d":null}]},"e":[],"f":{}}'),
        (2, "5"),
        (3, '{"a":1,"a":2}'),
        (4, None),
        (5, '{"cut": '),
        (6, '[true, "x", 1.5]'),
        (7, '""'),
    ]
    df = spark.createDataFrame(docs, "id bigint, doc string")
    got = sorted((r["id"], r["path"], r["value"]) for r in flatten_json_column(df, "id", "doc").collect())
    assert got == sorted([
        (1, "a.b", "1"), (1, "a.c.0", "10"), (1, "a.c.1.d", None),
        (2, "", "5"), (3, "a", "1"), (3, "a", "2"),
        (6, "0", "true"), (6, "1", "x"), (6, "2", "1.5"), (7, "", ""),
    ], key=str)


def test_flatten_extreme_documents(spark):
    """Deep nesting, long integers, half surrogate pairs and empty keys. Made-up documents."""
    depth, digits = 20_000, "7" * 5000
    docs = [(1, "[" * depth + '{"k": [1, "]"], "e": {}}' + "]" * depth), (2, f'{{"n": {digits}}}'), (3, '{"s\\ud800": "a\\ud800b"}'),
            (4, '{"":{"a":1},"b":{"":2}}'), (5, "[" * depth + "1" + "]" * (depth - 1)), (6, "[" * depth + "1,]" + "]" * (depth - 1))]
    df = spark.createDataFrame(docs, "id bigint, doc string")
    got = sorted((r["id"], r["path"], r["value"]) for r in flatten_json_column(df, "id", "doc").collect())
    deep = ".".join(["0"] * depth)
    assert got == [(1, f"{deep}.k.0", "1"), (1, f"{deep}.k.1", "]"), (2, "n", digits), (3, "s\ufffd", "a\ufffdb"), (4, ".a", "1"), (4, "b.", "2")]


def test_message_validation(spark):
    """Made-up messages that look valid at first sight."""
    good = '{"mti":"0210","ts":"2026-02-02 12:00:59","term":"T1","de":{"4":"150"}}'
    changes = {None: None, "0:59": ("0:60", "bad_ts"), '"0210"': ('"0210\\n"', "bad_mti"), '"150"': ('"' + "9" * 23 + '"', "bad_amount"),
               '"term"': ('"mti":"0210","term"', "bad_json"), '{"4":"150"}': ("{}", None), ':59"': (':59\\n"', "bad_ts"), '"4":"150"': ('"4":' + "9" * 37, "bad_amount")}
    rows = [(i, good if old is None else good.replace(old, new[0])) for i, (old, new) in enumerate(changes.items())]
    table = spark.createDataFrame(rows, "msg_id bigint, payload string").selectExpr(
        "msg_id", "timestamp_ntz'2026-02-02 12:01:00' received_at", "'n' source_node", "payload")
    got = [r["reject_reason"] for r in ingest.parse_messages(table).orderBy("msg_id").collect()]
    assert got == [new and new[1] for new in changes.values()]


def test_flatten_matches_brute_force_on_messages(spark):
    path = data_dir("odd")
    got = sorted(((r["msg_id"], r["path"], r["value"]) for r in ingest.run_flatten_json(spark, path).collect()),
                 key=str)
    raw = spark.read.parquet(f"{path}/switch_messages.parquet").dropDuplicates(["msg_id"]).collect()
    want = sorted(((r["msg_id"], p, v) for r in raw for p, v in brute_flatten(r["payload"])), key=str)
    assert got == want


@pytest.mark.parametrize("n_items,n", [(10, 3), (2, 4), (7, 1), (16, 16), (1, 5)])
def test_chunk_sizes(spark, n_items, n):
    items = spark.createDataFrame([(i * 7 + 3,) for i in range(n_items)], "trx_id bigint")
    rows = sorted((r["trx_id"], r["chunk"]) for r in balanced_chunks(items, "trx_id", n).collect())
    q, rem = divmod(n_items, n)
    expected, k = [], 0
    for c in range(1, n + 1):
        size = q + 1 if c <= rem else q
        expected += [c] * size
        k += size
    assert [c for _, c in rows] == expected


def test_chunks_reject_zero(spark):
    items = spark.createDataFrame([(1,)], "trx_id bigint")
    with pytest.raises(ValueError):
        balanced_chunks(items, "trx_id", 0)


def test_sanitize_rules(spark):
    schema = T.StructType([T.StructField("t", T.TimestampNTZType()), T.StructField("s", T.StringType()),
                           T.StructField("a", T.DecimalType(18, 2))])
    rows = [(dt.datetime(2024, 1, 30, 14, 47, 13, 999000), "x" * 51, Decimal("1.50")),
            (dt.datetime(1700, 1, 1), "O'Neil", None),
            (None, None, None),
            (dt.datetime(2024, 1, 1), " padded  ", Decimal("2.00"))]
    out = sanitize_values(spark.createDataFrame(rows, schema), ["t"], ["s"]).collect()
    assert out[0]["t"] == dt.datetime(2024, 1, 30, 14, 47, 13) and out[0]["s"] == "x" * 50
    assert out[1]["t"] is None and out[1]["s"] == "O'Neil"
    assert out[2]["t"] is None and out[2]["s"] is None
    assert out[3]["s"] == " padded  " and out[3]["a"] == Decimal("2.00")


def test_conform_matches_names_without_case(spark):
    df = spark.createDataFrame([("b", "z")], "B string, z string")
    target = T.StructType([T.StructField("a", T.StringType()), T.StructField("b", T.StringType())])
    out = conform_to_target(df, target)
    assert out.columns == ["a", "b"] and tuple(out.first()) == (None, "b")


def test_settings_newest_wins(spark):
    # Made-up settings rows.
    rows = [(1, "k", "x", "g"), (2, "k", "y", "g"), (3, "n", None, "g"), (4, "k", "z", "G"),
            (5, "k", "w", None), (6, None, "v", "g")]
    df = spark.createDataFrame(rows, "seq bigint, key_name string, value string, key_group string")
    out = {r["key_group"]: dict(r["settings"]) for r in lookup_settings(df).collect()}
    assert out == {"g": {"k": "y", "n": None}, "G": {"k": "z"}}


def test_approximate_reports_within_tolerance(spark):
    path = data_dir("sf0.01")
    trx = spark.read.parquet(f"{path}/atm_trx.parquet").dropDuplicates(["trx_id"]).toPandas()
    trx = trx[trx["tanggal"].notna()]
    # Distinct cards per terminal and day.
    exact = (trx[trx["terminal_id"].notna()].assign(day=trx["tanggal"].dt.date)
             .groupby(["terminal_id", "day"])["card_token"].nunique())
    approx = {(r["terminal_id"], r["trx_day"]): r["cards"]
              for r in monitoring.run_approx_distinct_cards(spark, path).collect()}
    assert len(approx) == len(exact)
    within = 0
    for key, e in exact.items():
        a = approx[key]
        assert abs(a - e) <= (3 if e < 10 else 0.3 * e)
        within += abs(a - e) <= 0.1 * max(e, 1)
    assert within >= 0.99 * len(exact)
    # Heavy hitters.
    counts = trx[trx["terminal_id"].notna()].groupby("terminal_id").size()
    total = counts.sum()
    hh = {r["terminal_id"]: r["est_trx"] for r in monitoring.run_approx_top_terminals(spark, path).collect()}
    assert set(counts[counts >= 0.01 * total].index) <= set(hh)
    assert all(counts[t] >= 0.009 * total and abs(hh[t] - counts[t]) <= 0.001 * total for t in hh)
    # Quantiles of approved amounts.
    fin = trx[(trx["isocode"] == 210) & (trx["responcode"] == "00") & trx["amount"].notna()]
    for r in monitoring.run_approx_amount_quantiles(spark, path).collect():
        grp = fin[fin["fitur"] == r["fitur"]] if r["fitur"] is not None else fin[fin["fitur"].isna()]
        vals = grp["amount"].astype(float)
        n = len(vals)
        assert r["n"] == n
        for q, v in ((0.5, r["p50"]), (0.95, r["p95"]), (0.99, r["p99"])):
            v = float(v)
            assert (vals < v).sum() <= (q + 0.01) * n and (vals <= v).sum() >= (q - 0.01) * n


def test_sql_script_returns_last_result(spark):
    from atmpulse.sources.sql import run_script
    out = run_script(spark, "CREATE OR REPLACE TEMPORARY VIEW t1 AS SELECT 1 AS a; SELECT a + 1 AS b FROM t1")
    assert [tuple(r) for r in out.collect()] == [(2,)]


def test_sanitize_for_load_by_type(spark):
    from atmpulse.operators.conform import sanitize_for_load
    rows = spark.sql(
        "SELECT double('NaN') AS d, CAST(NULL AS DOUBLE) AS dn, double('Infinity') AS di, true AS b, "
        "INTERVAL '1 02:03:04' DAY TO SECOND AS i, array('a', 'b') AS arr, named_struct('k', 1) AS st, "
        "timestamp_ntz'2024-01-30 14:47:13.999' AS t, DATE'1700-01-01' AS old_day, repeat('x', 60) AS s, "
        "CAST(7 AS BIGINT) AS n")
    r = sanitize_for_load(rows).first()
    assert r["d"] == 0.0 and r["dn"] is None and r["di"] is None and r["b"] == "True"
    assert r["i"] == "INTERVAL '1 02:03:04' DAY TO SECOND"
    assert r["arr"] == '["a","b"]' and r["st"] == '{"k":1}'
    assert str(r["t"]) == "2024-01-30 14:47:13" and r["old_day"] is None
    assert r["s"] == "x" * 50 and r["n"] == 7
