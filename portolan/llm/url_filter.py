"""Allow and block lists for URLs, looked up in a trie of reversed host labels and path segments.

An entry such as ``example.net/en/`` covers that host and its subdomains where the URL's path starts with the
entry's path. The entry with the most host labels wins, then the one with the longest path; where an allow and a
block entry name the same place, block wins. Lists too long for a trie in every task are tables, and are joined.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

#: The trie travels to every task, so its size is checked: some 200 MB in each worker.
MAX_ENTRIES = 500_000


class UrlTrie:
    """Entries by reversed host labels; below each host, entries by whole path segments.

    The part of an entry's path after its last slash may end inside a segment, so a node keeps these open ends apart.
    """

    def __init__(self, rules: Iterable[tuple[str, str]]):
        self.root: dict = {}
        for number, (entry, verdict) in enumerate(rules, 1):
            if number > MAX_ENTRIES:
                raise ValueError(f"more than {MAX_ENTRIES} entries; judge_urls_by_table takes such a list")
            if verdict not in ("allow", "block"):
                raise ValueError(f"verdict of {entry!r} must be allow or block")
            host, slash, path = entry.partition("/")
            node = self.root
            for label in reversed(host.lower().split(".")):
                node = node.setdefault(label, {})
            *whole, end = (slash + path).split("/")
            node = node.setdefault("/", {})  # no host label holds a slash
            for segment in whole:
                node = node.setdefault(segment, {})
            ends = node.setdefault("/", {})
            if ends.get(end, ("", "allow"))[1] == "allow":
                ends[end] = (entry, verdict)

    def match(self, host: str, path: str) -> tuple[str, str] | None:
        """The winning entry and its verdict, or None."""
        hosts, node = [], self.root
        for label in reversed(host.split(".")):
            node = node.get(label)
            if node is None:
                break
            if "/" in node:
                hosts.append(node["/"])
        segments = path.split("/")
        for node in reversed(hosts):
            best = None
            for segment in segments:
                fitting = [end for end in node.get("/", ()) if segment.startswith(end)]
                if fitting:
                    best = node["/"][max(fitting, key=len)]
                node = node.get(segment)
                if node is None:
                    break
            if best:
                return best
        return None


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both are empty for null and for text without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract(url, pattern, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(url, pattern, 2), F.lit(""))


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str]], url: str = "url", default: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, the winning ``rule`` (null: none) and the ``verdict``.

    ``default`` is the verdict where no entry fits. Columns of these four names are replaced. Nothing is shuffled.
    """
    trie = pages.sparkSession.sparkContext.broadcast(UrlTrie(rules))

    @pandas_udf("rule string, verdict string")
    def look_up(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for hosts, paths in batches:
            found = [trie.value.match(h, p) or (None, default) for h, p in zip(hosts, paths)]
            yield pd.DataFrame(found, columns=["rule", "verdict"])

    host, path = host_and_path(F.col(url))
    parts = pages.withColumns({"host": host, "path": path})
    return parts.withColumn("_found", look_up("host", "path")).withColumns(
        {"rule": F.col("_found.rule"), "verdict": F.col("_found.verdict")}).drop("_found")


def judge_urls_by_table(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """``judge_urls`` for a list of any length: ``rules`` is a table of ``entry`` and ``verdict`` (allow or block).

    Each distinct URL looks up its host's suffixes together with the leading whole segments of its path, as deep as the list goes.
    """
    entry_host = F.substring_index("entry", "/", 1)
    known = rules.where("entry is not null").select(
        "entry", F.when(F.col("verdict").isin("allow", "block"), F.col("verdict")).otherwise(
            F.raise_error(F.concat(F.lit("verdict must be allow or block: "), "entry"))).alias("decision"),
        F.lower(entry_host).alias("suffix"), F.expr("substr(entry, length(substring_index(entry, '/', 1)) + 1)").alias("start"),
    ).withColumn("folder", F.regexp_extract("start", "(?s)^.*/", 0))
    n_labels, n_segments = known.agg(F.max(F.size(F.split("suffix", r"\."))), F.max(F.size(F.split("folder", "/")))).first()

    host, path = host_and_path(F.col(url))
    parts = pages.withColumns({"host": host, "path": path})
    labels, segments = F.split("host", r"\."), F.split("path", "/")
    suffixes = F.transform(
        F.sequence(F.lit(1), F.least(F.size(labels), F.lit(n_labels or 1))), lambda n: F.array_join(F.slice(labels, -n, n), "."))
    folders = F.transform(
        F.sequence(F.lit(0), F.least(F.size(segments), F.lit(n_segments or 1)) - 1),
        lambda n: F.when(n > 0, F.concat(F.array_join(F.slice(segments, 1, n), "/"), F.lit("/"))).otherwise(""))
    places = parts.select("host", "path").distinct().select("host", "path", F.explode(suffixes).alias("suffix"), folders.alias("folders"))
    best = F.max(F.struct(F.length("suffix"), F.length("start"), F.col("decision") == "block", "entry", "decision"))
    found = (
        places.select("host", "path", "suffix", F.explode("folders").alias("folder"))
        .join(known, ["suffix", "folder"]).where(F.startswith("path", "start"))
        .groupBy("host", "path").agg(best.alias("_found")))
    columns = [*parts.columns, *(c for c in ("rule", "verdict") if c not in parts.columns)]
    return parts.join(found, ["host", "path"], "left").withColumns(
        {"rule": F.col("_found.entry"), "verdict": F.coalesce("_found.decision", F.lit(default))}).select(columns)
