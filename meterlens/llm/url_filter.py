"""Accept or reject URLs: by host and path rules, else by how their characters read.

URLs that the rules allow and those they block train one character language
model each.  A URL that no rule fits is judged by the difference of its
log-likelihoods per character, against a limit calibrated on hosts that the
models have not seen.  The models never see what the rules go by: the part of a
URL that its rule matched is cut off, and so are the last part of every host and
the first folder of every path.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlens.llm.char_model import Alphabet, count_grams, grams, log_chances

# (host and path, verdict); the longest rule that fits wins.
RULES = (
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
)

ORDER = 4
LETTERS = Alphabet("abcdefghijklmnopqrstuvwxyz0/.-_%")
STEP = 0.02  # width of the bins in which scores are counted
FOLDS = 4  # one host in so many is kept for the calibration
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def split_url(url: Column) -> tuple[Column, Column]:
    """Host and path; both empty for a missing URL or one without ``://``."""
    part = lambda i: F.coalesce(F.regexp_extract(url, r"://([^/?#]*)([^?#]*)", i), F.lit(""))
    return F.translate(part(1), UPPER, LOWER), part(2)


def fitting_rule(host: Column, path: Column, rules=RULES) -> Column:
    """The longest rule for this host or a domain above it whose path begins the URL's, or NULL."""
    cases = []
    for rule, _ in sorted(rules, key=lambda r: -len(r[0])):
        domain, _, start = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith("/" + start)
        cases.append(F.when(fits, F.lit(rule)))
    return F.coalesce(*cases, F.lit(None).cast("string"))


def unseen_by_rules(host: Column, path: Column, rule: Column) -> Column:
    """The host and path without what rules can tell by, in small letters and with every number as 0."""
    domain, start = F.substring_index(rule, "/", 1), F.regexp_extract(rule, "/(.*)$", 1)
    rest = F.when(rule.isNotNull(), F.left(host, F.length(host) - F.length(domain))).otherwise(host)
    rest = F.regexp_replace(rest, r"\.$|(^|\.)[^.]*$", "")
    after = F.when(rule.isNotNull(), F.substr(path, F.length(start) + 2)).otherwise(path)
    # A rule with a folder has taken the first one.
    after = F.when(F.coalesce(start, F.lit("")) == "", F.regexp_replace(after, "^/?[^/]*/", "")).otherwise(after)
    return F.regexp_replace(F.lower(F.concat(rest, F.lit("/"), F.ltrim(after, F.lit("/")))), "[0-9]+", "0")


def score_urls(judged: DataFrame, model: dict[str, np.ndarray]) -> DataFrame:
    """Add ``score``: log-likelihood per character as an allowed URL less that as a blocked one."""
    difference = judged.sparkSession.sparkContext.broadcast((model["allow"] - model["block"]).ravel())

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([
                float(difference.value[grams(LETTERS.encode(t), ORDER, LETTERS.size)].mean()) if t else 0.0 for t in batch])

    return judged.withColumn("score", score("_text"))


def calibrate(scored: DataFrame) -> float:
    """The limit that misjudges the smallest share of allowed and of blocked URLs, added up.

    It lies midway between the scores seen on its two sides.  If no limit does
    better than to allow all, all are allowed.
    """
    bins = scored.where("_known is not null and _kept_back").groupBy(F.floor(F.col("score") / STEP).alias("bin")).agg(
        F.sum((F.col("_known") == "allow").cast("long")).alias("allow"),
        F.sum((F.col("_known") == "block").cast("long")).alias("block")).orderBy("bin").collect()
    allow, block = (max(1, sum(b[k] for b in bins)) for k in ("allow", "block"))
    best, limit, lost, caught = 1.0, -np.inf, 0, 0
    for b, above in zip(bins, [*bins[1:], bins[-1]] if bins else []):
        lost, caught = lost + b["allow"], caught + b["block"]
        if (error := lost / allow + 1 - caught / block) < best:
            best, limit = error, (b["bin"] + 1 + above["bin"]) / 2 * STEP
    return limit


def judge_urls(pages: DataFrame, rules=RULES) -> DataFrame:
    """``page_id, host, path, rule, verdict, score`` for every row of ``pages``.

    ``rule`` is NULL where none fits; then the models decide.  If the rules allow or block nothing at all, there
    is nothing to tell URLs apart by, and the rest is allowed.
    """
    host, path = split_url(F.col("url"))
    judged = pages.select("page_id", host.alias("host"), path.alias("path")).withColumn(
        "rule", fitting_rule(F.col("host"), F.col("path"), rules)).withColumn(
        "_text", unseen_by_rules(F.col("host"), F.col("path"), F.col("rule"))).withColumn(
        "_kept_back", F.pmod(F.xxhash64("host"), F.lit(FOLDS)) == 0)
    verdicts = F.create_map(*(F.lit(x) for rule in rules for x in rule)) if rules else F.lit(None)
    judged = judged.withColumn("_known", verdicts[F.col("rule")] if rules else F.lit(None).cast("string"))
    counts = count_grams(judged.where("not _kept_back"), F.col("_text"), LETTERS, ORDER, F.col("_known"))
    if len(counts) < 2:
        return judged.select("page_id", "host", "path", "rule", F.coalesce("_known", F.lit("allow")).alias("verdict"),
                             F.lit(0.0).alias("score"))
    scored = score_urls(judged, {k: log_chances(n) for k, n in counts.items()})
    own = F.when(F.col("score") >= calibrate(scored), "allow").otherwise("block")
    return scored.select("page_id", "host", "path", "rule", F.coalesce("_known", own).alias("verdict"), "score")


def url_report(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on the URL of every page of ``pages``."""
    return judge_urls(spark.read.parquet(f"{folder}/pages.parquet"))
