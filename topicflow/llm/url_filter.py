"""Allow and block rules for urls, found by their rarest token before any pattern runs.

Every rule holds some tokens that each url it fits must have: host labels and whole path
segments. A rule is indexed by the one that the fewest urls have. A url's own tokens then
fetch its few candidate rules, and only their regular expressions run. The index is a hash
table in a constant of the plan; all work is done by built-in functions, without a shuffle.
"""

from __future__ import annotations

import json
import re
import zlib
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, functions as F


class UrlRule(NamedTuple):
    """Fits urls on `host` and its subdomains whose path starts with `path` (such as / or /es/)."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def text(self) -> str:
        return self.host + self.path

    @property
    def tokens(self) -> list[str]:
        return [t for t in [*self.host.split("."), *self.path.split("/")[:-1]] if t]

    @property
    def pattern(self) -> str:
        return r"^([^/]*\.)?" + re.sub(r"([^\w/])", r"\\\1", self.text, flags=re.ASCII)


def url_host(url: Column) -> Column:
    """From the first :// up to /, ?, # or the end, A-Z in lower case; empty without ://."""
    host = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """From the host's end up to ?, # or the end."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def _tokens(host: Column, path: Column) -> Column:
    return F.array_distinct(F.concat(F.split(host, r"\."), F.split(path, "/")))


def judge_urls(pages: DataFrame, rules: list[UrlRule], url_col: str = "url", default: str = "allow") -> DataFrame:
    """`pages` with the columns host, path, rule and verdict.

    The longest rule that fits decides; `rule` is its text. Where none fits, `rule` is null
    and the verdict is `default`. Null urls and urls without :// have an empty host and
    path. Columns with these four names are replaced; all others pass through. The url may
    itself be in a column of one of these names. An empty table stays empty.
    """
    keep = [F.col(c) for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    split = pages.select(*keep, url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))
    wanted = sorted({token for rule in rules for token in rule.tokens})
    found = split.select(F.explode(_tokens(F.col("host"), F.col("path"))).alias("token")).where(F.col("token").isin(wanted))
    uses = dict(found.groupBy("token").count().collect()) if wanted else {}  # at most the rules' own tokens

    size = 1 << max(len(rules), 1).bit_length()
    buckets: list[list[dict]] = [[] for _ in range(size)]
    for rule in rules:
        rarest = min(rule.tokens, key=lambda token: (uses.get(token, 0), token))
        buckets[zlib.crc32(rarest.encode()) % size].append(
            {"token": rarest, "pattern": rule.pattern, "length": len(rule.text), "rule": rule.text, "verdict": rule.verdict})
    index = F.from_json(F.lit(json.dumps(buckets)),
                        "array<array<struct<token: string, pattern: string, length: int, rule: string, verdict: string>>>")

    candidates = F.flatten(F.transform(
        _tokens(F.col("host"), F.col("path")),
        lambda token: F.filter(F.get(index, (F.crc32(token) % size).cast("int")), lambda rule: rule.token == token)))
    fitting = F.filter(candidates, lambda rule: F.rlike(F.concat("host", "path"), rule.pattern))
    best = F.array_max(F.transform(fitting, lambda rule: F.struct(rule.length, rule.rule, rule.verdict)))
    names = [c for c in split.columns]
    return split.withColumn("rule", best).select(
        *[F.col(c) for c in names], F.col("rule")["rule"].alias("rule"),
        F.coalesce(F.col("rule")["verdict"], F.lit(default)).alias("verdict"))
