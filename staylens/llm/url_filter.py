"""URL filtering by the longest matching allow or block entry.

Entries name a host and a path prefix. They form a trie over the host's labels
from the last to the first, then over the characters of the path, so one walk
along a URL's reversed host and its path meets every entry that fits; the
deepest one decides.
"""

from __future__ import annotations

from collections.abc import Iterable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_ENTRIES = 1_000_000


def url_host(url: Column) -> Column:
    """The host with A-Z lower-cased; empty without ``://`` or for a null URL."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """The path as written, up to a query or fragment; empty where there is none."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


class RuleTrie:
    """Entries such as ``example.net/en/``: a host with all its subdomains, and the
    path that a URL's path must start with.

    A node is a dict from the next host label, or ``/`` and the next path segment,
    to a node. ``None`` leads to the node's entries by the start of a segment that
    they ask for last: ``example.net/en`` also fits ``/english``.
    """

    def __init__(self, rules: Iterable[tuple[str, str]]) -> None:
        self.root: dict = {}
        for rule, verdict in rules:
            host, slash, path = rule.partition("/")
            *segments, start = (slash + path).split("/")
            node = self.root
            for key in [*reversed(host.split(".")), *(f"/{segment}" for segment in segments)]:
                node = node.setdefault(key, {})
            if node.setdefault(None, {}).setdefault(start, (rule, verdict)) != (rule, verdict):
                raise ValueError(f"{rule} is both allowed and blocked")

    def match(self, host: str, path: str) -> tuple[str, str] | None:
        """The longest fitting entry: the most host labels, then the longest path."""
        node, found = self.root, None
        for label in reversed(host.split(".")):
            node = node.get(label)
            if node is None:
                break
            found = self._along(node, path.split("/")) or found
        return found

    @staticmethod
    def _along(node: dict, segments: list[str]) -> tuple[str, str] | None:
        found = None
        for segment in segments:
            if entries := node.get(None):
                starts = (segment[:length] for length in range(len(segment), -1, -1))
                found = next((entries[start] for start in starts if start in entries), found)
            node = node.get(f"/{segment}")
            if node is None:
                break
        return found


def judge_urls(
    pages: DataFrame, allow: Iterable[str], block: Iterable[str], url: str = "url", otherwise: str = "allow",
) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` of each URL.

    ``rule`` is the longest fitting entry, or null; then ``verdict`` is
    ``otherwise``. Columns of ``pages`` with one of these names are replaced. A
    null or malformed URL has an empty host and path and fits no entry. The trie
    is broadcast, so at most ``MAX_ENTRIES`` entries are taken.
    """
    rules = [(rule, "allow") for rule in allow] + [(rule, "block") for rule in block]
    if len(rules) > MAX_ENTRIES:
        raise ValueError(f"more than {MAX_ENTRIES} entries to broadcast")
    trie = pages.sparkSession.sparkContext.broadcast(RuleTrie(rules))

    @F.pandas_udf("rule string, verdict string")
    def judge(hosts: pd.Series, paths: pd.Series) -> pd.DataFrame:
        found = [trie.value.match(host, path) or (None, otherwise) for host, path in zip(hosts, paths, strict=True)]
        return pd.DataFrame(found, columns=["rule", "verdict"], dtype=object)

    return (
        pages.withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url))})
        .withColumn("rule", judge("host", "path"))
        .withColumns({"verdict": F.col("rule.verdict"), "rule": F.col("rule.rule")})
    )
