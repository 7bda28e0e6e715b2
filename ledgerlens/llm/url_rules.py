"""Allow and block rules for urls, looked up in a memory-mapped array of digests.

A rule is a host and the start of a path, such as ``example.com/en/``; it fits the host, all its
subdomains and every path with that start. The rules' 64-bit digests lie sorted in one file, and
verdicts and full strings in a second one in the same order. Tasks map both into memory, so a list
may be far larger than a Python worker, and executors share one copy. Every part of a url that
could be a rule is digested and found by vectorised binary search; the stored string then decides,
so two strings with the same digest are never confused.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid
from collections.abc import Iterable, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgerlens.llm.columns import with_columns

ALLOW, BLOCK = "allow", "block"
_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
_parts = re.compile(r"://([^/?#]*)([^?#]*)", re.DOTALL).search
#: Folders of the index files; each goes when this process ends.
_folders: list[tempfile.TemporaryDirectory] = []


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A-Z in lower case) and path of a url; both are empty without a ``://``."""
    found = _parts(url) if url else None
    return (found[1].translate(_LOWER), found[2]) if found else ("", "")


def write_index(rules: Iterable[tuple[str, str]], folder: str) -> str:
    """Write (verdict, rule) pairs as index files into ``folder`` and return their common name.

    A rule given twice with different verdicts blocks.
    """
    verdicts: dict[bytes, bool] = {}
    for verdict, rule in rules:
        if verdict not in (ALLOW, BLOCK) or "/" not in rule:
            raise ValueError(f"not a rule: {verdict} {rule}")
        key = rule.encode()
        verdicts[key] = verdicts.get(key, True) and verdict == ALLOW
    keys = np.array([xxhash.xxh64_intdigest(r) for r in verdicts], np.uint64)
    order = np.argsort(keys, kind="stable")
    width = max(map(len, verdicts), default=1)
    entries = np.array(list(verdicts.items()), [("rule", f"S{width}"), ("allow", "?")])
    name = f"urls-{uuid.uuid4().hex}"
    np.save(os.path.join(folder, f"{name}-keys.npy"), keys[order])
    np.save(os.path.join(folder, f"{name}-rules.npy"), entries[order])
    return name


class RuleIndex:
    """The index files, mapped into memory."""

    def __init__(self, keys_path: str, rules_path: str):
        self.keys = np.load(keys_path, mmap_mode="r")
        self.entries = np.load(rules_path, mmap_mode="r")

    def find(self, candidates: Sequence[bytes]) -> np.ndarray:
        """Place of each candidate among the rules, or -1."""
        out = np.full(len(candidates), -1, np.int64)
        if not len(self.keys) or not candidates:
            return out
        digests = np.fromiter(map(xxhash.xxh64_intdigest, candidates), np.uint64, len(candidates))
        at = np.searchsorted(self.keys, digests)
        todo = np.arange(len(candidates))
        while len(todo):
            near = at < len(self.keys)
            todo, at = todo[near], at[near]
            same = self.keys[at] == digests[todo]
            todo, at = todo[same], at[same]
            right = np.array([candidates[i] == r for i, r in zip(todo, self.entries["rule"][at], strict=True)], bool)
            out[todo[right]] = at[right]
            todo, at = todo[~right], at[~right] + 1  # another string with the same digest may follow
        return out

    def judge(self, urls: Iterable[str | None], path_lengths: Sequence[int], default: str) -> list[list]:
        """Host, path, longest fitting rule and verdict of each url."""
        hosts, paths = map(list, zip(*map(split_url, urls), strict=True))
        candidates, owners = [], []
        for i, (host, path) in enumerate(zip(hosts, paths, strict=True)):
            starts = [path[:n] for n in path_lengths if n <= len(path)]
            at = 0
            while starts and host:
                candidates += [(host[at:] + start).encode() for start in starts]
                owners += [i] * len(starts)
                at = host.find(".", at) + 1
                if not at:
                    break
        rules: list[str | None] = [None] * len(hosts)
        verdicts = [default] * len(hosts)
        found = self.find(candidates)
        for k in np.flatnonzero(found >= 0):
            rule, i = candidates[k].decode(), owners[k]
            if len(rule) > len(rules[i] or ""):
                rules[i] = rule
                verdicts[i] = ALLOW if self.entries["allow"][found[k]] else BLOCK
        return [hosts, paths, rules, verdicts]


@lru_cache(maxsize=4)
def _open(name: str) -> RuleIndex:
    return RuleIndex(SparkFiles.get(f"{name}-keys.npy"), SparkFiles.get(f"{name}-rules.npy"))


def publish(spark: SparkSession, rules: Iterable[tuple[str, str]]) -> str:
    """Index the rules and have Spark copy the files to every executor; returns their name."""
    folder = tempfile.TemporaryDirectory(prefix="url-rules-")
    _folders.append(folder)
    name = write_index(rules, folder.name)
    for part in ("keys", "rules"):
        spark.sparkContext.addFile(os.path.realpath(os.path.join(folder.name, f"{name}-{part}.npy")))
    return name


def judge_urls(
    df: DataFrame, rules: Sequence[tuple[str, str]], url: str = "url", default: str = ALLOW
) -> DataFrame:
    """``df`` with ``host``, ``path``, ``rule`` and ``verdict`` of each url.

    ``rules`` are pairs of ``allow`` or ``block`` and a rule. The longest fitting rule decides;
    without one ``rule`` is null and ``default`` decides. Null urls and urls without ``://`` have an
    empty host and path, which no rule fits. Existing columns with those names are replaced.
    """
    lengths = sorted({len(rule) - rule.index("/") for _, rule in rules if "/" in rule})
    name = publish(df.sparkSession, rules)

    def compute(urls: pa.Array) -> list[pa.Array]:
        return [pa.array(x, pa.string()) for x in _open(name).judge(urls.to_pylist(), lengths, default)]

    fields = [T.StructField(c, T.StringType()) for c in ("host", "path", "rule", "verdict")]
    return with_columns(df, url, fields, compute)
