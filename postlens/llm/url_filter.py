"""URL filter: glob rules packed into one bit-parallel automaton.

Every character of every rule is one bit of a multiword state.  Reading a byte of a URL
shifts the state by one and masks it with the byte's table entry (Shift-And), which moves
all rules ahead at once; wildcards are bits that may stay.  NumPy does each step for a
whole batch of URLs.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class UrlRule(NamedTuple):
    """A verdict for a host with all its subdomains, below a path prefix.  Host and path
    may hold wildcards: ``*`` for any run without a slash, ``**`` for any run, ``?`` for
    one byte other than a slash."""

    verdict: str
    host: str
    path: str = "/"


class GlobAutomaton:
    """Matches whole byte strings against many glob patterns simultaneously."""

    def __init__(self, patterns: Sequence[str]):
        moves, stays, starts, ends = [], [], [], []  # one entry per state
        not_slash = [b for b in range(256) if b != ord("/")]
        for pattern in patterns:
            starts.append(len(moves))
            moves.append([])
            stays.append([])
            rest = pattern.encode()
            while rest:
                if rest.startswith(b"**"):
                    stays[-1], rest = range(256), rest[2:]
                elif rest.startswith(b"*"):
                    stays[-1], rest = stays[-1] or not_slash, rest[1:]
                else:
                    moves.append(not_slash if rest[:1] == b"?" else [rest[0]])
                    stays.append([])
                    rest = rest[1:]
            ends.append(len(moves) - 1)
        self.words = max(1, -(-len(moves) // 64))
        self.move, self.stay = (np.zeros((256, self.words), np.uint64) for _ in range(2))
        for table, entries in ((self.move, moves), (self.stay, stays)):
            for state, accepted in enumerate(entries):
                table[list(accepted), state // 64] |= np.uint64(1 << state % 64)
        self.start = self._mask(starts)
        self.ends = np.array(ends, np.int64)
        self.settled = self._mask([e for e in ends if len(stays[e]) == 256])

    def _mask(self, states: Sequence[int]) -> np.ndarray:
        mask = np.zeros(self.words, np.uint64)
        for state in states:
            mask[state // 64] |= np.uint64(1 << state % 64)
        return mask

    def matches(self, data: np.ndarray, begins: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Boolean matrix (string, pattern) for strings at ``begins`` in the byte array."""
        state = np.tile(self.start, (len(begins), 1))
        open_rows, at = np.flatnonzero(lengths > 0), 0
        while len(open_rows):
            byte, now = data[begins[open_rows] + at], state[open_rows]
            ahead = now << np.uint64(1)
            ahead[:, 1:] |= now[:, :-1] >> np.uint64(63)
            now = (ahead & self.move[byte]) | (now & self.stay[byte])
            state[open_rows] = now
            at += 1
            # Done: at the end, or nothing but trailing ** left to follow.
            open_rows = open_rows[(lengths[open_rows] > at) & (now & ~self.settled).any(axis=1)]
        return (state[:, self.ends // 64] >> (self.ends % 64).astype(np.uint64)) & np.uint64(1) != 0


def rule_automaton(rules: Sequence[UrlRule]) -> GlobAutomaton:
    """Two patterns per rule: the host itself and its subdomains."""
    return GlobAutomaton([p for r in rules for p in (f"{r.host}{r.path}**", f"*.{r.host}{r.path}**")])


def _longest_rule(canonical: Column, rules: Sequence[UrlRule]) -> Column:
    """Position of the longest rule that fits ``host + path``, or NULL."""
    automaton = rule_automaton(rules)

    @F.arrow_udf("int")
    def of_batch(urls: pa.Array) -> pa.Array:
        urls = urls.cast(pa.large_binary())
        _, offsets, data = urls.buffers()
        ends = np.frombuffer(offsets, np.int64)[urls.offset : urls.offset + len(urls) + 1]
        fits = automaton.matches(np.frombuffer(data or b"", np.uint8), ends[:-1], np.diff(ends))
        fits = fits.reshape(len(urls), len(rules), 2).any(axis=2)
        return pa.array(fits.argmax(axis=1), pa.int32(), mask=~fits.any(axis=1))

    return of_batch(canonical)


def judge_urls(pages: DataFrame, rules: Sequence[UrlRule], default: str = "allow") -> DataFrame:
    """``(page_id, host, path, rule, verdict)`` per page.

    The host is what follows the first ``://`` up to a slash, question mark, hash or the
    end, with A-Z in lower case; the path goes on up to a question mark, a hash or the
    end.  Both are empty for NULL or other texts.  Of the rules that fit, the longest
    wins (of equally long ones the one named first); without one, rule is NULL and the
    verdict is ``default``.
    """
    rules = sorted(rules, key=lambda r: -len(r.host + r.path))
    part = lambda n: F.coalesce(F.regexp_extract("url", r"(?s)^.*?://([^/?#]*)([^?#]*)", n), F.lit(""))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    parts = pages.select("page_id", F.translate(part(1), upper, upper.lower()).alias("host"), part(2).alias("path"))
    if not rules:
        return parts.select("*", F.lit(None).cast("string").alias("rule"), F.lit(default).alias("verdict"))
    judged = parts.withColumn("n", _longest_rule(F.concat("host", "path"), rules))
    pick = lambda values: F.get(F.array(*map(F.lit, values)), F.col("n"))
    return judged.select("page_id", "host", "path", pick([r.host + r.path for r in rules]).alias("rule"),
                         F.coalesce(pick([r.verdict for r in rules]), F.lit(default)).alias("verdict"))
