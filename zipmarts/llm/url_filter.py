"""Accept or block URLs by rules, and by a character language model where no rule fits.

URLs that a rule decides teach two Markov models of up to two characters of
context, one for accepted and one for blocked URLs. Any other URL is judged by
the difference of its log-likelihoods, divided by its length and compared with
a threshold midway between the means of the two groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ALPHABET = "abcdefghijklmnopqrstuvwxyz0-./_?=&%:#"
_SIZE = len(ALPHABET) + 1  # 0 is any other character
_BACKOFF = 2.0


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty if the URL is NULL or has no ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, url.substr(at + 3, F.length(url))).otherwise("")
    host = F.translate(F.regexp_extract(rest, "^([^/?#]*)", 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    path = F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def apply_rules(urls: DataFrame, rules: list[tuple[str, str, str]]) -> DataFrame:
    """Add the longest fitting rule and its verdict, both NULL if none fits.

    A rule (verdict, host, path) fits a URL on its host or a subdomain of it
    whose path begins with the rule's path.
    """
    rule = verdict = F.lit(None).cast("string")
    for says, host, path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((F.col("host") == host) | F.col("host").endswith(f".{host}")) & F.col("path").startswith(path)
        rule = F.when(fits, host + path).otherwise(rule)
        verdict = F.when(fits, says).otherwise(verdict)
    return urls.withColumn("rule", rule).withColumn("ruled", verdict)


def _trigrams(url: Column) -> Column:
    """Each three characters in a row as one number below _SIZE ** 3."""
    folded = F.regexp_replace(F.lower(url), "[0-9]", "0")
    codes = F.transform(F.split(folded, ""), lambda c: F.when(c == "", 0).otherwise(F.instr(F.lit(ALPHABET), c)))
    last = F.size(codes) - 1
    triples = F.zip_with(
        F.zip_with(F.slice(codes, 1, F.greatest(last - 1, F.lit(0))), F.slice(codes, 2, F.greatest(last - 1, F.lit(0))), lambda a, b: a * _SIZE + b),
        F.slice(codes, 3, F.greatest(last - 1, F.lit(0))),
        lambda ab, c: ab * _SIZE + c,
    )
    return F.coalesce(F.when(F.length(url) >= 3, triples), F.array().cast("array<int>"))


def log_ratios(ruled: DataFrame) -> DataFrame:
    """For every three characters, how much likelier the last one is in accepted URLs.

    The table has _SIZE ** 3 rows (number, ratio), whatever the number of URLs.
    """
    seen = (
        ruled.where("ruled is not null")
        .select("ruled", F.explode("trigrams").alias("number"))
        .groupBy("number")
        .agg(*[F.count_if(F.col("ruled") == says).alias(says) for says in ("allow", "block")])
    )
    grid = ruled.sparkSession.range(_SIZE**3).select(
        F.col("id").cast("int").alias("number"),
        (F.col("id") % _SIZE).alias("c"),
        (F.floor(F.col("id") / _SIZE) % _SIZE).alias("b"),
        F.floor(F.col("id") / _SIZE**2).alias("a"),
    )
    table = grid.join(seen, "number", "left").fillna(0, ["allow", "block"])
    logs = []
    for says in ("allow", "block"):
        total = lambda *by, says=says: F.sum(says).over(Window.partitionBy(*by))
        last = (total("c") + 1) / (F.sum(says).over(Window.partitionBy(F.lit(0))) + _SIZE)
        pair = (total("b", "c") + _BACKOFF * last) / (total("b") + _BACKOFF)
        logs.append(F.log((F.col(says) + _BACKOFF * pair) / (total("a", "b") + _BACKOFF)))
    return table.select("number", (logs[0] - logs[1]).alias("ratio"))


def judge(pages: DataFrame, rules: list[tuple[str, str, str]], url_col: str = "url") -> DataFrame:
    """Add host, path, rule, score and verdict (allow or block) to the rows.

    ``score`` is the mean log-likelihood ratio per character; URLs of less than
    three characters and NULL score 0. A score at the threshold is allowed.
    Existing columns of these names are replaced.
    """
    host, path = host_and_path(F.col(url_col))
    ruled = apply_rules(pages.withColumns({"host": host, "path": path}), rules).withColumn("trigrams", _trigrams(F.col(url_col)))
    # One number for each three characters of the alphabet, read by position.
    ordered = F.transform(F.sort_array(F.collect_list(F.struct("number", "ratio"))), lambda x: F.round(x["ratio"], 6).cast("string"))
    table = log_ratios(ruled).agg(F.array_join(ordered, ",")).first()[0]
    ratios = F.split(F.lit(table), ",").cast("array<double>")
    total = F.aggregate("trigrams", F.lit(0.0), lambda sum_, i: sum_ + F.get(ratios, i))
    scored = ruled.withColumn("score", total / F.greatest(F.size("trigrams"), F.lit(1)))
    means = scored.agg(*[F.avg(F.when(F.col("ruled") == says, F.col("score"))).alias(says) for says in ("allow", "block")])
    threshold = means.select(F.coalesce((F.col("allow") + F.col("block")) / 2, F.lit(0.0))).first()[0]
    verdict = F.coalesce("ruled", F.when(F.col("score") >= threshold, "allow").otherwise("block"))
    return scored.withColumn("verdict", verdict).drop("ruled", "trigrams")
