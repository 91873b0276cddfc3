"""Allowing and blocking URLs by pattern rules.

Rules are indexed by their rarest literal token, counted over the URLs that
are judged. The tokens of a URL fetch the few rules that can fit, and only
their regular expressions run.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TOKEN = r"[0-9A-Za-z]+"


class Rule(NamedTuple):
    """``pattern`` is a host and the beginning of a path, such as
    ``example.com/en/``. It fits that host and its subdomains; ``*`` in the
    path stands for any characters."""

    verdict: str
    pattern: str

    def expression(self) -> str:
        host, slash, path = self.pattern.partition("/")
        return rf"(?:[^/]*\.)?{re.escape(host)}" + re.escape(slash + path).replace(r"\*", ".*")

    def tokens(self) -> list[str]:
        """The tokens that every URL of this rule has as a whole: none that
        touches a wildcard or the open end of the path."""
        return re.findall(rf"(?<![*0-9A-Za-z]){TOKEN}(?=[^*0-9A-Za-z])", self.pattern)


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def token_counts(addresses: DataFrame, tokens: set[str]) -> dict[str, int]:
    """How often each of ``tokens`` occurs in the column ``address``."""
    found = F.explode(F.regexp_extract_all("address", F.lit(f"({TOKEN})"), 1)).alias("token")
    counts = addresses.select(found).where(F.col("token").isin(*tokens)).groupBy("token").count()
    return {row["token"]: row["count"] for row in counts.collect()}


def rule_index(rules: Sequence[Rule], counts: dict[str, int]) -> dict[str, list[tuple[int, str]]]:
    """Rules, as their number and expression, by their rarest token; those
    without a token stand under the empty one, which every URL has."""
    index = defaultdict(list)
    for number, rule in enumerate(rules):
        index[min(rule.tokens(), key=lambda t: (counts.get(t, 0), t), default="")].append((number, rule.expression()))
    return dict(index)


def judge_urls(pages: DataFrame, rules: Sequence[Rule], default: str = "allow", key: str = "page_id", url: str = "url") -> DataFrame:
    """One row per page: ``key``, ``host``, ``path``, ``rule`` (the pattern of
    the longest rule that fits, else null) and ``verdict`` (the rule's, else
    ``default``). Of rules of equal length the first in ``rules`` wins.

    A URL that is null or has no ``://`` has an empty host and path, which no
    rule with a host fits. The rules are configuration and go to every task.
    """
    parts = pages.select(F.col(key), url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    tokens = {token for rule in rules for token in rule.tokens()}
    counts = token_counts(parts.select(F.concat("host", "path").alias("address")), tokens) if tokens else {}
    index = rule_index(rules, counts)
    lengths = [len(rule.pattern) for rule in rules]
    tokenize = re.compile(TOKEN)

    @F.pandas_udf("int")
    def longest(host: pd.Series, path: pd.Series) -> pd.Series:
        compiled = {token: [(n, re.compile(x, re.DOTALL)) for n, x in own] for token, own in index.items()}

        def best(address: str) -> int | None:
            fitting = [
                (-lengths[number], number)
                for token in {"", *tokenize.findall(address)} & compiled.keys()
                for number, expression in compiled[token]
                if expression.match(address)
            ]
            return min(fitting)[1] if fitting else None

        return pd.Series([best(x) for x in host + path], dtype="Int32")

    patterns = F.array(*(F.lit(rule.pattern) for rule in rules)) if rules else F.array().cast("array<string>")
    verdicts = F.array(*(F.lit(rule.verdict) for rule in rules)) if rules else F.array().cast("array<string>")
    return parts.withColumn("_rule", longest("host", "path")).select(
        key,
        "host",
        "path",
        F.get(patterns, F.col("_rule")).alias("rule"),
        F.coalesce(F.get(verdicts, F.col("_rule")), F.lit(default)).alias("verdict"),
    )
