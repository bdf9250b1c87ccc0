"""URL parts, rule precedence and the character model. Hosts are made up for the test."""

from math import isclose, log

from pyspark.sql import functions as F

from atmpulse.llm.url_filter import ORDER, SMOOTHING, Rule, host_and_path, judge_urls, log_ratios

RULES = [Rule("net", "/", "block"), Rule("example.net", "/en/", "allow"), Rule("example.com", "/de/", "block"), Rule("org", "/fr/", "allow")]


def test_host_and_path(spark):
    cases = {
        "http://WWW.Example.com/A/b?x=1#y": ("www.example.com", "/A/b"), "https://a.net": ("a.net", ""), "x://h#/p": ("h", ""),
        "http://h?u=http://other/z": ("h", ""), "no scheme/path": ("", ""), "": ("", ""), None: ("", ""), "://": ("", ""),
        "http://h/a://b?": ("h", "/a://b"), "http://h/line\nbreak#": ("h", "/line\nbreak"), "http://É.COM/": ("É.com", "/"),
    }
    table = spark.createDataFrame([(u,) for u in cases], "url string")
    got = {r.url: (r.host, r.path) for r in table.select("url", *(c.alias(n) for c, n in zip(host_and_path(F.col("url")), ("host", "path")))).collect()}
    assert got == cases


def test_rules(spark):
    """The longest fitting rule wins; hosts match whole labels only; repeated and null rows stay."""
    cases = [("http://a.example.net/en/1", "example.net/en/", "allow"), ("http://a.example.net/de/1", "net/", "block"),
             ("http://example.com/de/", "example.com/de/", "block"), ("http://badexample.com/de/", None, None),
             ("http://x.org/fr/1", "org/fr/", "allow"), ("http://x.net", None, None), (None, None, None), (None, None, None)]
    pages = spark.createDataFrame([(i, u, "old") for i, (u, _, _) in enumerate(cases)], "page_id long, url string, verdict string")
    out = judge_urls(pages, "url", RULES).orderBy("page_id").collect()
    assert [r.rule for r in out] == [c[1] for c in cases]
    assert all(r.verdict == (c[2] or r.verdict) and r.verdict in ("allow", "block") for r, c in zip(out, cases))
    assert judge_urls(pages.limit(0), "url", RULES).count() == 0


def test_smoothed_probabilities(spark):
    trained = [("aab", 3, 0), ("ab", 0, 2), ("b", 0, 0)]
    got = {r.gram: r.log_ratio for r in log_ratios(spark.createDataFrame(trained, "spelling string, accepted long, rejected long")).collect()}
    grams = [("^" * (ORDER - 1) + s + "$", n) for s, *n in trained]

    def probability(gram, side):
        if not gram:
            return 1 / 33
        ends = [(t[:i + 1], n[side]) for t, n in grams for i in range(ORDER - 1, len(t))]
        hits = sum(n for t, n in ends if t.endswith(gram))
        total = sum(n for t, n in ends if t[:-1].endswith(gram[:-1]))
        return (hits + SMOOTHING * probability(gram[1:], side)) / (total + SMOOTHING)
    assert "^^^b" in got
    for gram, ratio in got.items():
        assert isclose(ratio, log(probability(gram, 1) / probability(gram, 0)), abs_tol=1e-9)


def test_model_judges_what_rules_leave(spark):
    good = [f"http://{w}{i}.org/fr/{w}" for i in range(60) for w in ("garden", "library", "museum", "history")]
    bad = [f"http://{w}{i}.net/{w}" for i in range(60) for w in ("cheap-pills", "casino-win", "pills-casino")]
    unknown = {"http://cheap-casino.example/pills": "block", "http://museum-garden.example/history": "allow"}
    pages = spark.createDataFrame([(u,) for u in [*good, *bad, *unknown]], "url string")
    out = {r.url: r.verdict for r in judge_urls(pages, "url", RULES).collect()}
    assert {u: out[u] for u in unknown} == unknown


def test_query_string_counts(spark):
    """The same page is judged by what its query string says."""
    good = [f"http://site.org/fr/?topic={a}-{b}" for a in ("garden", "library", "museum", "history") for b in ("tour", "guide", "hours", "map", "news")]
    bad = [f"http://site.net/fr/?topic={a}-{b}" for a in ("casino", "pills", "jackpot", "viagra") for b in ("cheap", "win", "bonus", "buy", "xxx")]
    unknown = {"http://site.example/fr/?topic=pills-casino": "block", "http://site.example/fr/?topic=museum-garden": "allow"}
    pages = spark.createDataFrame([(u,) for u in [*good, *bad, *unknown] for _ in range(5)], "url string")
    out = {r.url: r.verdict for r in judge_urls(pages, "url", RULES).collect()}
    assert {u: out[u] for u in unknown} == unknown
