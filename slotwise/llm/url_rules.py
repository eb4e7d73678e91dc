"""Allow and block urls by host and path rules; the longest fitting rule decides.

Rules are kept in a trie. Its upper part follows host labels from the right
(`net`, `example`, ...), so a rule also fits every subdomain; below each host it
follows path segments. A url walks down both once, whatever the number of
rules. The trie is broadcast: its size is that of the rule list, a parameter,
and does not grow with the urls.
"""

from __future__ import annotations

import string
from collections.abc import Iterable
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotwise.session import ship_package


class Rule(NamedTuple):
    """`host` and its subdomains, for paths that start with `path`; verdict is "allow" or "block"."""

    host: str
    path: str
    verdict: str


class RuleTrie:
    """Finds the longest rule for a host and path (host and path length together).

    Between rules of one length the longer host wins, then block wins over allow.
    """

    def __init__(self, rules: Iterable[Rule]):
        self.root: dict = {"below": {}, "paths": None}
        for rule in rules:
            node = self.root
            for label in reversed(rule.host.split(".")):
                node = node["below"].setdefault(label, {"below": {}, "paths": None})
            node["paths"] = place = node["paths"] or {"below": {}, "ends": []}
            *segments, rest = rule.path.split("/")
            for segment in segments:
                place = place["below"].setdefault(segment, {"below": {}, "ends": []})
            # The last segment may be unfinished: "/fr" also fits "/french".
            place["ends"].append((rest, rule))

    def find(self, host: str, path: str) -> Rule | None:
        fits = []
        node, segments = self.root, path.split("/")
        for label in reversed(host.split(".")):
            node = node["below"].get(label)
            if node is None:
                break
            place = node["paths"]
            for segment in segments:
                if place is None:
                    break
                fits += [rule for rest, rule in place["ends"] if segment.startswith(rest)]
                place = place["below"].get(segment)
        return max(fits, key=lambda r: (len(r.host) + len(r.path), len(r.host), r.verdict == "block"), default=None)


def url_host(url: Column) -> Column:
    """What follows the first `://` up to `/`, `?`, `#` or the end, with A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, "://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to `?`, `#` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(df: DataFrame, rules: Iterable[Rule], url: str = "url", default: str = "allow") -> DataFrame:
    """`df` with columns host, path, rule (text like `net/`, null if none fits) and verdict.

    Urls that are null or hold no `://` have an empty host and path and get
    `default`. Repeated urls are judged alike. Columns of `df` with one of the
    four names are replaced.
    """
    spark = df.sparkSession
    ship_package(spark)
    trie = spark.sparkContext.broadcast(RuleTrie(rules))

    @F.arrow_udf("struct<rule string, verdict string>")
    def judge(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        found = [trie.value.find(h, p) for h, p in zip(hosts.to_pylist(), paths.to_pylist())]
        return pa.StructArray.from_arrays(
            [
                pa.array([r and r.host + r.path for r in found], pa.string()),
                pa.array([r.verdict if r else default for r in found], pa.string()),
            ],
            ["rule", "verdict"],
        )

    judged = df.withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url))}).withColumn(
        "_judged", judge("host", "path")
    )
    return judged.withColumns({"rule": F.col("_judged.rule"), "verdict": F.col("_judged.verdict")}).drop("_judged")
