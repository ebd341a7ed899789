"""URL rules matched by one bit-parallel automaton.

Every rule is a glob (``*`` any run of characters, ``?`` any one). All globs are
packed side by side into machine words, one bit for each literal character. A URL
is read once, character by character: a shift moves every partial match one
character on, a mask keeps those that the character allows, and a second mask
holds the bits that stand before a ``*``. All rules thus advance together, and an
Arrow batch of URLs advances as one numpy array.

A URL is judged by the longest host-and-path rule that fits it, else by the
general globs, else it is allowed. A null URL, or one without ``://``, has an
empty host and path and is allowed.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import packed, read_corpus

# A URL is matched as ".host#path". Neither part can hold "#", so a glob can tell
# where the host ends, and the leading dot lets "*.example.com#" fit the bare host.
BETWEEN = "#"


class SiteRule(NamedTuple):
    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path

    @property
    def glob(self) -> str:
        return f"*.{self.host}{BETWEEN}{self.path}*"


SITE_RULES = (
    SiteRule("com", "/", "allow"),
    SiteRule("example.com", "/en/", "block"),
    SiteRule("www.example.com", "/en/", "allow"),
    SiteRule("net", "/es/", "block"),
    SiteRule("net", "/fr/", "block"),
)

# Pages without prose wherever they are: sign-in, baskets, scripts, binaries, and common spam hosts.
BLOCKED_GLOBS = (
    "*#*/login*", "*#*/signin*", "*#*/cart/*", "*#*/checkout*", "*#*/cgi-bin/*", "*#*/wp-admin/*",
    "*#*.exe", "*#*.zip", "*#*.apk", "*casino*#*", "*viagra*#*", "*-pills.*#*", "*spam-*#*",
)


class GlobAutomaton:
    """Shift-And over several machine words for a list of globs."""

    def __init__(self, globs: Sequence[str]):
        literals, loops, starts, ends, self.always = [], [], [], [], []
        self.owner, self.open_start = [], []
        for number, glob in enumerate(globs):
            first = len(literals)
            floating = False
            for byte in glob.encode():
                if byte == ord("*"):
                    if len(literals) > first:
                        loops.append(len(literals) - 1)
                    floating = floating or len(literals) == first
                else:
                    literals.append(byte)
            if len(literals) == first:
                if glob:
                    self.always.append(number)
                continue
            starts.append(first)
            self.open_start.append(floating)
            ends.append(len(literals) - 1)
            self.owner.append(number)
        self.words = max(1, -(-len(literals) // 64))
        self.allowed = np.zeros((256, self.words), np.uint64)
        for place, byte in enumerate(literals):
            chars = slice(None) if byte == ord("?") else byte
            self.allowed[chars, place // 64] |= np.uint64(1 << place % 64)
        self.loops = self._mask(loops)
        self.starts = self._mask(starts)
        self.floating = self._mask([s for s, is_open in zip(starts, self.open_start, strict=True) if is_open])
        self.ends = np.array(ends, np.int64)
        self.count = len(globs)

    def _mask(self, places: list[int]) -> np.ndarray:
        mask = np.zeros(self.words, np.uint64)
        for place in places:
            mask[place // 64] |= np.uint64(1 << place % 64)
        return mask

    def fits(self, values: Sequence[str]) -> np.ndarray:
        """A boolean for each value and glob."""
        encoded = [v.encode() for v in values]
        lengths = np.array([len(v) for v in encoded], np.int64)
        order = np.argsort(-lengths, kind="stable")
        begins = np.concatenate(([0], np.cumsum(lengths)))[:-1][order]
        chars, lengths = np.frombuffer(b"".join(encoded), np.uint8), lengths[order]
        state = np.zeros((len(values), self.words), np.uint64)
        one, top = np.uint64(1), np.uint64(63)
        for step in range(int(lengths[0]) if len(lengths) else 0):
            reading = int(np.searchsorted(-lengths, -step, side="left"))  # the longer values come first
            old = state[:reading]
            moved = old << one
            moved[:, 1:] |= old[:, :-1] >> top
            moved = moved & ~self.starts | (self.floating if step else self.starts)
            state[:reading] = moved & self.allowed[chars[begins[:reading] + step]] | old & self.loops
        found = np.zeros((len(values), self.count), bool)
        if len(self.ends):
            found[np.ix_(order, self.owner)] = state[:, self.ends // 64] >> (self.ends % 64).astype(np.uint64) & one != 0
        found[:, self.always] = True
        return found


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path, both empty where there is no ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    part = lambda group: F.coalesce(F.regexp_extract(url, pattern, group), F.lit(""))
    return F.translate(part(1), upper, upper.lower()), part(2)


def judge_urls(pages: DataFrame, rules: Sequence[SiteRule] = SITE_RULES,
               blocked: Sequence[str] = BLOCKED_GLOBS) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` (null if none fits) and ``verdict`` to each
    page's own columns, which are returned as the struct ``row``."""
    longest_first = sorted(rules, key=lambda r: (-len(r.name), r.name))
    automaton = GlobAutomaton([r.glob for r in longest_first] + list(blocked))
    names = [r.name for r in longest_first] + [None, None]
    verdicts = [r.verdict for r in longest_first] + ["block", "allow"]
    known = len(longest_first)

    @F.pandas_udf("rule string, verdict string")
    def judge(hosts: pd.Series, paths: pd.Series) -> pd.DataFrame:
        found = automaton.fits([f".{h}{BETWEEN}{p}" for h, p in zip(hosts, paths, strict=True)])
        choices = np.column_stack([found[:, :known], found[:, known:].any(axis=1), np.ones(len(found), bool)])
        first = choices.argmax(axis=1)
        return pd.DataFrame({"rule": [names[i] for i in first], "verdict": [verdicts[i] for i in first]})

    host, path = url_parts(F.col("row.url").cast("string"))
    return (packed(pages).select("row", host.alias("host"), path.alias("path"))
            .withColumn("judged", judge("host", "path"))
            .select("row", "host", "path", "judged.rule", "judged.verdict"))


def page_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each stored page may be used, by its URL."""
    pages = read_corpus(spark, base_dir, "pages").select("page_id", "url")
    return judge_urls(pages).select("row.page_id", "host", "path", "rule", "verdict")
