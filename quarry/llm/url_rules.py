"""URL filtering by many pattern rules, of which each URL meets only the few it could match.

A rule is indexed by the literal token in it that the fewest URLs contain. A URL looks up
its own tokens in that index, and only the rules it finds there run their regular
expression.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
TOKEN = "[a-z0-9]+"


class Rule(NamedTuple):
    """``site`` rules are a host and a path prefix: they fit the host and its subdomains.
    Other rules are patterns anywhere in host and path, where ``*`` stands for any text."""

    text: str
    verdict: str
    site: bool = False


SITES = [Rule("net/", "block", True), Rule("example.net/en/", "allow", True), Rule("example.com/de/", "block", True),
         Rule("org/fr/", "allow", True)]
# Host words of advertising, gambling, adult and link-farm sites, and paths that hold no content of their own.
PATTERNS = [Rule(p, "block") for p in (
    "ads-*.", "adserver.", "casino-*.", ".casino.", "free-bets.", "poker-*.", "adult-*.", ".porn.", "cheap-*.",
    "spam-*.", "*-farm.*/tag/", "/wp-login.", "/cart/", "/checkout/", "/logout/")]


def address(url: Column) -> tuple[Column, Column]:
    """Host, in lower case, and path of a URL; both empty if it is null or has no ``://``."""
    def part(group: int) -> Column:
        return F.coalesce(F.regexp_extract(url, "(?s)://([^/?#]*)([^?#]*)", group), F.lit(""))
    return F.translate(part(1), UPPER, LOWER), part(2)


def _expression(rule: Rule) -> str:
    """The rule as a regular expression over host and path; quoting suits both Java and Python."""
    text = ".*".join(re.sub(r"([^A-Za-z0-9/])", r"\\\1", x) for x in rule.text.split("*"))
    return rf"^(?:[^/]*\.)?{text}" if rule.site else f"(?:^|(?<=[^A-Za-z0-9])){text}" if rule.text[0].isalnum() else text


def _tokens(rule: Rule) -> list[str]:
    """Literal tokens that every address the rule matches must contain as whole tokens."""
    whole = re.finditer(TOKEN, rule.text.lower())
    start = (lambda m: m.start() == 0 or rule.text[m.start() - 1] != "*")
    return [m[0] for m in whole if start(m) and m.end() < len(rule.text) and rule.text[m.end()] != "*"]


def _url_tokens(text: Column) -> Column:
    """The distinct tokens of an address, and the empty token, under which rules without one are found."""
    return F.explode(F.array_distinct(F.concat(
        F.regexp_extract_all(F.translate(text, UPPER, LOWER), F.lit(TOKEN), F.lit(0)), F.array(F.lit("")))))


def rule_index(addresses: DataFrame, rules: list[Rule]) -> DataFrame:
    """(token, text, verdict, site, expression): each rule under its token that the fewest addresses contain."""
    spark = addresses.sparkSession
    tokens = spark.createDataFrame([(r.text, t) for r in rules for t in _tokens(r) or [""]], "text string, token string")
    table = spark.createDataFrame([(r.text, r.verdict, r.site, _expression(r)) for r in rules],
                                  "text string, verdict string, site boolean, expression string")
    used = (addresses.select(_url_tokens(F.col("address")).alias("token"))
            .join(tokens.select("token").distinct(), "token").groupBy("token").count())
    rarest = (tokens.join(used, "token", "left").groupBy("text")
              .agg(F.min_by("token", F.struct(F.coalesce("count", F.lit(0)), "token")).alias("token")))
    return table.join(rarest, "text")


def judged_urls(pages: DataFrame, rules: list[Rule], default: str = "allow", id_col: str = "page_id",
                url_col: str = "url") -> DataFrame:
    """One row per input row: its id, host, path, rule, verdict and pattern.

    The longest site rule that fits decides. Without one, any matching pattern decides
    (``pattern`` names the longest), and without that ``default`` does. Each distinct
    address is judged once, however many rows hold it. Null urls and those without
    ``://`` have an empty host and path and get ``default``; other columns are ignored.
    """
    host, path = address(F.col(url_col))
    rows = pages.select(F.col(id_col), host.alias("host"), path.alias("path"))
    addresses = rows.select(F.concat("host", "path").alias("address")).distinct()
    found = (addresses.select("address", _url_tokens(F.col("address")).alias("token"))
             .join(rule_index(addresses, rules), "token").where("address rlike expression"))

    def longest(site: bool, column: str) -> Column:
        order = F.when(F.col("site") == site, F.struct(F.length("text"), "text"))
        return F.max_by(column, order)
    decided = found.groupBy("address").agg(
        longest(True, "text").alias("rule"), longest(True, "verdict").alias("by_rule"),
        longest(False, "text").alias("pattern"), longest(False, "verdict").alias("by_pattern"))
    return (rows.join(decided, F.concat("host", "path") == F.col("address"), "left")
            .select(id_col, "host", "path", "rule",
                    F.coalesce("by_rule", "by_pattern", F.lit(default)).alias("verdict"), "pattern"))


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's url, judged by the site rules and the patterns."""
    return judged_urls(spark.read.parquet(f"{data_dir}/pages.parquet"), SITES + PATTERNS)
