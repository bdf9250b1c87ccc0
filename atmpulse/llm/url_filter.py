"""URL filter: host and path rules first, a character model for the rest.

The URLs that the rules accept and reject train one character model each. A
character's probability is interpolated over contexts of 0 to ``ORDER - 1``
characters (Witten and Bell's idea with a fixed weight): long contexts count
where they were seen often, short ones elsewhere. A URL's score is the mean
log-likelihood difference per character, rejected minus accepted. A URL that
no rule decides is blocked when it scores above nearly all accepted URLs that
were held out from training.

Everything is DataFrame expressions. URLs are reduced to distinct spellings
(digits folded) before any character is looked at, so a host with a large
share of all pages weighs little.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from atmpulse.session import materialize

ORDER = 4
SMOOTHING = 4.0
HELD_OUT = 5  # one spelling in so many calibrates the threshold instead of training
FALSE_BLOCKS = 0.01


@dataclass(frozen=True)
class Rule:
    """``host`` with all its subdomains, for paths that start with ``path``."""

    host: str
    path: str
    verdict: str  # allow or block

    def __str__(self) -> str:
        return self.host + self.path


def _after_scheme(url: Column) -> Column:
    start = F.locate("://", url)
    return F.when(start > 0, F.substring(url, start + 3, F.length(url))).otherwise("")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for null or without ``://``."""
    rest = _after_scheme(url)
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), ascii_uppercase, ascii_lowercase)
    return host, F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def _first_fit(rules: Sequence[Rule], value) -> Column:
    """``value(rule)`` of the longest rule that fits the columns host and path, else null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(str(r))):
        host = (F.col("host") == rule.host) | F.endswith(F.col("host"), F.lit("." + rule.host))
        found = F.when(host & F.startswith(F.col("path"), F.lit(rule.path)), value(rule)).otherwise(found)
    return found


def _spelling(url: Column) -> Column:
    """All after ``://``, query and fragment included, in few characters: letters, 0 for a number, ``.``, ``-``, ``/`` and ``_`` for anything else."""
    text = F.lower(_after_scheme(url))
    return F.regexp_replace(F.regexp_replace(text, "[0-9]+", "0"), "[^a-z0./-]", "_")


def _grams(spelling: str) -> Column:
    """For every character and the end: the character with the ``ORDER - 1`` before it."""
    padded = F.concat(F.lit("^" * (ORDER - 1)), F.col(spelling), F.lit("$"))
    # Cut into characters once: taking substrings would count from the start each time.
    return F.transform(F.array(F.split(padded, "")), lambda characters: F.transform(
        F.sequence(F.lit(0), F.size(characters) - ORDER), lambda i: F.concat(*(characters[i + k] for k in range(ORDER)))))[0]


def log_ratios(spellings: DataFrame) -> DataFrame:
    """(gram, log_ratio): log of the rejecting over the accepting model's probability of a gram's last character.

    ``spellings`` has spelling, accepted and rejected (training weights, 0 for
    none). Every gram of the table gets a row, also those never trained on.
    """
    counts = spellings.select(F.explode(_grams("spelling")).alias("gram"), "accepted", "rejected") \
        .groupBy("gram").agg(F.sum("accepted").alias("accepted"), F.sum("rejected").alias("rejected"))
    counts = materialize(counts, "url-grams")
    model = None
    for size in range(1, ORDER + 1):
        seen = counts.groupBy(F.right("gram", F.lit(size)).alias("gram")).agg(
            F.sum("accepted").alias("accepted"), F.sum("rejected").alias("rejected")) if size < ORDER else counts
        seen = seen.withColumn("context", F.substring("gram", 1, size - 1))
        totals = seen.groupBy("context").agg(F.sum("accepted").alias("all_accepted"), F.sum("rejected").alias("all_rejected"))
        seen = seen.join(totals, "context")
        if model is None:
            shorter = seen.withColumns({"p_accepted": F.lit(1 / 33), "p_rejected": F.lit(1 / 33)})  # 33 possible characters
        else:
            shorter = seen.withColumn("shorter", F.right("gram", F.lit(size - 1))).join(
                model.withColumnRenamed("gram", "shorter"), "shorter")
        smoothed = {side: (F.col(side) + SMOOTHING * F.col(f"p_{side}")) / (F.col(f"all_{side}") + SMOOTHING)
                    for side in ("accepted", "rejected")}
        model = shorter.select("gram", *(p.alias(f"p_{side}") for side, p in smoothed.items()))
    return model.select("gram", F.log(F.col("p_rejected") / F.col("p_accepted")).alias("log_ratio"))


def judge_urls(pages: DataFrame, url_column: str, rules: Sequence[Rule], false_blocks: float = FALSE_BLOCKS) -> DataFrame:
    """``pages`` with host, path, rule, verdict and score (existing columns of these names are replaced).

    ``rule`` is null where none fits. ``score`` is the model's, for every URL.
    The threshold lets through all but ``false_blocks`` of the held-out
    accepted URLs and is never below 0; without such URLs it is 0.
    """
    host, path = host_and_path(F.col(url_column))
    judged = pages.withColumns({"host": host, "path": path, "_spelling": _spelling(F.col(url_column))})
    judged = judged.withColumns({"rule": _first_fit(rules, lambda r: F.lit(str(r))),
                                 "verdict": _first_fit(rules, lambda r: F.lit(r.verdict))})
    spellings = materialize(judged.groupBy(F.col("_spelling").alias("spelling")).agg(
        F.count_if(F.col("verdict") == "allow").alias("allowed"), F.count_if(F.col("verdict") == "block").alias("blocked")), "url-spellings")
    trains = F.pmod(F.xxhash64("spelling"), F.lit(HELD_OUT)) > 0
    ratios = log_ratios(spellings.select("spelling", F.when(trains, F.col("allowed")).otherwise(0).alias("accepted"),
                                         F.when(trains, F.col("blocked")).otherwise(0).alias("rejected")))
    scores = materialize(
        spellings.select("spelling", "allowed", F.explode(_grams("spelling")).alias("gram"))
        # Broadcast: 33 characters make 33^4 grams at most, and some of them stand in nearly every URL.
        .join(F.broadcast(ratios), "gram")
        .groupBy("spelling").agg(F.avg("log_ratio").alias("score"), F.first("allowed").alias("allowed")), "url-scores")
    held_out = scores.where(~F.coalesce(trains, F.lit(True)) & (F.col("allowed") > 0))
    threshold = held_out.select(F.greatest(F.lit(0.0), F.percentile_approx("score", 1 - false_blocks, 10_000))).scalar()
    return judged.drop("score").join(scores.select(F.col("spelling").alias("_spelling"), "score"), "_spelling").withColumn(
        "verdict", F.coalesce("verdict", F.when(F.col("score") > threshold, "block").otherwise("allow"))).drop("_spelling")
