"""Pattern rules for URLs, found through the rarest literal token of each rule.

Every rule names literal tokens that any URL it matches must hold.  It is filed under the
one that is rarest in the URLs at hand; a URL's own tokens then fetch the few candidate
rules, and only those run their regular expression.  Rule lists may hold many thousand
entries without each URL meeting each rule.

A null URL, or one without ``://``, has an empty host and path and meets no rule.  Rows
with the same id and URL are judged once and give one row.  Other columns are not used.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierboard.llm.tables import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class UrlRule:
    """``pattern`` is searched in host and path; ``tokens`` must all stand in what it matches.

    ``name`` is reported with the verdict; a rule without one only decides where no named
    rule fits.  Of several rules the one with the longest name wins.
    """

    pattern: str
    verdict: str
    tokens: tuple[str, ...]
    name: str | None = None


def site_rule(verdict: str, host: str, path: str) -> UrlRule:
    """A rule for ``host`` with all its subdomains, where the path starts with ``path``."""
    closed = re.findall(r"[a-z0-9]+(?=[^A-Za-z0-9])", f"{host}{path}".lower())
    return UrlRule(rf"^(?:[^/]*\.)?{re.escape(host)}{re.escape(path)}", verdict, tuple(closed), f"{host}{path}")


def word_rule(word: str) -> UrlRule:
    """Block URLs that hold ``word`` between characters that aren't letters or digits."""
    return UrlRule(rf"(?i)(?<![a-z0-9]){re.escape(word)}(?![a-z0-9])", "block", (word,))


SITE_RULES = (
    site_rule("allow", "org", "/"),
    site_rule("block", "example.org", "/es/"),
    site_rule("block", "example.org", "/en/1"),
    site_rule("allow", "com", "/fr/"),
    site_rule("block", "com", "/de/"),
)
# Words in addresses of sign-in, shopping, betting, advertising, spam and adult pages.
BLOCKED_WORDS = ("login", "signup", "cart", "checkout", "casino", "betting", "bets", "ads", "spam", "pills", "adult",
                 "porn", "xxx")
RULES = SITE_RULES + tuple(word_rule(w) for w in BLOCKED_WORDS)


def host_of(url: Column) -> Column:
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER)


def path_of(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _tokens(place: Column) -> Column:
    """Distinct tokens of host and path, and the empty one, which every URL has."""
    return F.array_distinct(F.concat(F.split(F.translate(place, UPPER, LOWER), "[^a-z0-9]+"), F.array(F.lit(""))))


def rule_index(urls: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """The rules, each under the one of its tokens that fewest of ``urls`` hold."""
    spark = urls.sparkSession
    rows = [(i, r.pattern, r.verdict, r.name, sorted(set(r.tokens)) or [""]) for i, r in enumerate(rules)]
    table = spark.createDataFrame(rows, "id int, pattern string, verdict string, name string, tokens array<string>")
    wanted = table.select(F.explode("tokens").alias("token")).distinct()
    seen = urls.select(F.explode(_tokens(F.concat("host", "path"))).alias("token"))
    counts = seen.groupBy("token").agg(F.count(F.lit(1)).alias("n")).join(wanted, "token")  # frequent tokens shrink first
    options = table.select("*", F.explode("tokens").alias("token")).join(counts, "token", "left")
    rarest = options.groupBy("id").agg(F.min(F.struct(F.coalesce("n", F.lit(0)), "token")).alias("best"))
    chosen = {r.id: r.best.token for r in rarest.collect()}  # one row for each rule given
    return stored(spark.createDataFrame([(chosen[i], p, v, n) for i, p, v, n, _ in rows],
                                        "token string, pattern string, rule_verdict string, rule_name string"))


def judge_urls(pages: DataFrame, rules: Sequence[UrlRule] = RULES, default: str = "allow",
               key: str = "page_id") -> DataFrame:
    """``key``, ``host``, ``path``, ``rule`` and ``verdict`` for every URL of ``pages``."""
    urls = pages.select(F.col(key).alias("key"), "url", host_of(F.col("url")).alias("host"),
                        path_of(F.col("url")).alias("path"))
    if not rules:
        return urls.distinct().select(F.col("key").alias(key), "host", "path", F.lit(None).cast("string").alias("rule"),
                                      F.lit(default).alias("verdict"))
    place = F.concat("host", "path")
    candidates = urls.select("*", F.explode(_tokens(place)).alias("token")).join(
        rule_index(urls, rules), "token", "left")
    fits = F.expr("concat(host, path) rlike pattern")
    judged = candidates.where((F.col("token") == "") | F.col("pattern").isNotNull()).select(
        "key", "url", "host", "path", F.when(fits, F.struct(
            F.coalesce(F.length("rule_name"), F.lit(-1)).alias("size"), F.col("rule_name").alias("name"),
            F.col("rule_verdict").alias("verdict"))).alias("hit"))
    best = judged.groupBy("key", "url", "host", "path").agg(F.max("hit").alias("hit"))
    return best.select(F.col("key").alias(key), "host", "path", F.col("hit.name").alias("rule"),
                       F.coalesce("hit.verdict", F.lit(default)).alias("verdict"))


def judged_pages(spark, tables: str) -> DataFrame:
    """The verdict of the standing rules on the URL of every page."""
    return judge_urls(spark.read.parquet(f"{tables}/pages.parquet"))
