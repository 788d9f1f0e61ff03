"""Find passages that repeat themselves over and over, and cut them to one turn.

A run is a stretch of words with a period: the words one period apart are equal.
All runs of a text come from its maximal pairs, that is, from two occurrences of
the same words that neither the word before nor the word after prolongs.  Two
such occurrences ``q`` words apart that share ``m`` words are a run of period ``q``
and length ``m + q``, already at its full extent.

The pairs are found in the tree of LCP intervals over the text's sorted
suffixes, from the longest common prefixes to the shortest.  Every interval
keeps the places where its words occur, each in the class of the word before it;
two places of one class can be prolonged to the left and make no pair.  Where a
run repeats at least three times, its pair lies next to each other among the
places of its interval: a place in between would mean a shorter period.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canopy.functions.shipping import ship_by_value
from canopy.llm.common import map_arrow, text_slices
from canopy.llm.words import word_codes

ship_by_value(__name__)

MIN_LENGTH = 6
MIN_TURNS = 4


def suffix_ranks(codes: np.ndarray, text: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Suffixes of all texts in order, and for k = 0, 1, ... their ranks by the first 2**k words.

    Suffixes of different texts never count as equal.  Each step sorts only the
    suffixes that are still tied, by the ranks of what follows.
    """
    n = len(codes)
    keys = text * (codes.max(initial=0) + 1) + codes
    order = np.argsort(keys)
    tied, group, ranks, width = order, np.zeros(n, np.int64), [], 1
    next_keys = keys[order]
    rank = np.zeros(n, np.int64)
    while len(tied):
        # Equal keys share the position of the first of them.
        new = np.ones(len(tied), bool)
        new[1:] = (next_keys[1:] != next_keys[:-1]) | (group[1:] != group[:-1])
        first_of_group = np.ones(len(tied), bool)
        first_of_group[1:] = group[1:] != group[:-1]
        at = np.arange(len(tied))
        place = group + at - np.maximum.accumulate(np.where(first_of_group, at, 0))
        order[place] = tied
        value = place[np.maximum.accumulate(np.where(new, at, 0))]
        rank = rank.copy()
        rank[tied] = value
        ranks.append(rank.astype(np.int32))
        same = ~new
        same[:-1] |= ~new[1:]
        tied, group = tied[same], value[same]
        after = tied + width
        inside = after < ends[tied]
        next_keys = np.where(inside, rank[np.where(inside, after, 0)], -1)
        by = np.argsort(group * (n + 1) + next_keys)
        tied, group, next_keys = tied[by], group[by], next_keys[by]
        width *= 2
    return order, ranks


def common_prefixes(left: np.ndarray, right: np.ndarray, ranks: list[np.ndarray], ends: np.ndarray) -> np.ndarray:
    """Number of words that the suffixes at ``left`` and ``right`` share at their start."""
    shared = np.zeros(len(left), np.int64)
    for k in range(len(ranks) - 1, -1, -1):
        a, b = left + shared, right + shared
        inside = np.maximum(a, b) < np.minimum(ends[left], ends[right])
        equal = inside & (ranks[k][np.where(inside, a, 0)] == ranks[k][np.where(inside, b, 0)])
        shared += equal * (1 << k)
    return shared


class Interval:
    """An LCP interval: how many words its suffixes share, and where they start.

    ``joined`` lists the places that came from smaller children; only these can
    form pairs that do not lie within one child.
    """

    __slots__ = ("shared", "places", "joined")

    def __init__(self, shared: int, places: list[int]):
        self.shared, self.places, self.joined = shared, places, []

    def take(self, places: list[int]) -> None:
        """Add a child's places, moving those of the smaller side."""
        if len(places) > len(self.places):
            self.places, places = places, self.places
        for place in places:
            insort(self.places, place)
        self.joined += places


def runs_in(order: list[int], shared: list[int], before: np.ndarray, codes: np.ndarray, end: int,
            min_length: int, min_turns: int) -> set[tuple[int, int, int]]:
    """``(start, length, period)`` of the runs among suffixes in order.

    ``shared[i]`` tells how many words suffix i shares with the one before it;
    ``before`` holds the class of the word before each place.
    """
    found: set[tuple[int, int, int]] = set()

    def close(node: Interval) -> None:
        places, words = node.places, node.shared
        for place in node.joined:
            at = bisect_left(places, place)
            for i in (at - 1, at):
                if 0 <= i < len(places) - 1:
                    a, b = places[i], places[i + 1]
                    period = b - a
                    if (words >= (min_turns - 1) * period and words + period >= min_length and before[a] != before[b]
                            and (b + words == end or codes[a + words] != codes[b + words])):
                        found.add((a, words + period, period))

    stack: list[Interval] = []
    for place, ahead in zip(order, shared[1:] + [0]):
        child = [place]
        while stack and stack[-1].shared > ahead:
            node = stack.pop()
            node.take(child)
            close(node)
            child = node.places
        if stack and stack[-1].shared == ahead:
            stack[-1].take(child)
        elif ahead:
            stack.append(Interval(ahead, child))
    return found


def text_runs(texts: list[bytes], min_length: int = MIN_LENGTH, min_turns: int = MIN_TURNS):
    """The texts' words, and for each text its runs ``(start, length, period)`` in order."""
    words = word_codes(texts)
    starts, codes = words.starts, words.codes
    runs: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    if not len(codes):
        return words, runs
    ends = np.repeat(starts[1:], words.sizes)
    order, ranks = suffix_ranks(codes, words.text, ends)
    # A run's two occurrences share at least this many words.
    least = min(max((min_turns - 1) * q, min_length - q) for q in range(1, min_length + 1))
    near = np.flatnonzero(np.diff(ranks[min(len(ranks), least.bit_length()) - 1][order]) == 0) + 1
    shared = common_prefixes(order[near - 1], order[near], ranks, ends)
    near, shared = near[shared >= least], shared[shared >= least]
    before = np.concatenate([[-1], codes[:-1]])
    before[starts[:-1][words.sizes > 0]] = -1
    # Neighbouring suffixes with enough words in common form one tree.
    for at in np.split(np.arange(len(near)), np.flatnonzero(np.diff(near) > 1) + 1):
        if len(at):
            suffixes = order[near[at[0]] - 1: near[at[-1]] + 1].tolist()
            text = int(np.searchsorted(starts, suffixes[0], side="right")) - 1
            found = runs_in(suffixes, [0, *shared[at].tolist()], before, codes, int(starts[text + 1]), min_length, min_turns)
            runs[text] += [(a - int(starts[text]), length, period) for a, length, period in found]
    return words, [sorted(r) for r in runs]


def collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words without those that lie in a run after its first turn."""
    if runs:
        change = np.zeros(len(words) + 1, np.int64)
        for start, length, period in runs:
            change[start + period] += 1
            change[start + length] -= 1
        words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()]
    return b" ".join(words)


def periodic_runs(docs: DataFrame, key: str = "doc_id", text: str = "text", min_length: int = MIN_LENGTH,
                  min_turns: int = MIN_TURNS) -> DataFrame:
    """``key, n_words, runs, collapsed`` for every row of ``docs``.

    ``runs`` lists every stretch of at least ``min_length`` words in which a
    passage repeats ``min_turns`` times or more (at least 3; the last turn may be cut short
    beyond that), as ``start, length, period`` in words, by start, then period;
    the period is the smallest one and no neighbouring word continues the run.
    ``collapsed`` is the text's words with single spaces, where every run keeps
    only its first turn.

    A null or blank text has no words, no runs and an empty result.  Rows do not
    affect each other, so repeated rows and missing keys need no care; other
    columns are left out.
    """
    if min_turns < 3:
        raise ValueError("a run must repeat at least three times")
    place = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def work(batch: pa.RecordBatch):
        for part, texts in text_slices(batch, text):
            words, runs = text_runs([t.encode() for t in texts], min_length, min_turns)
            spans = [[dict(zip(("start", "length", "period"), r)) for r in found] for found in runs]
            yield pa.RecordBatch.from_arrays(
                [part.column(key), pa.array(words.sizes), pa.array(spans, pa.list_(place)),
                 pa.array([collapsed(w, r).decode() for w, r in zip(words.texts, runs)], pa.string())],
                ["key", "n_words", "runs", "collapsed"])
    kind = docs.schema[key].dataType.simpleString()
    found = map_arrow(docs.select(key, text), work,
                      f"key {kind}, n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string")
    return found.withColumnRenamed("key", key)


def run_digests(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: how many runs it has, its longest one, and digests to compare results by.

    ``start, length, period`` and ``exponent_milli`` (turns, in thousandths) are
    those of the longest run, the first of equals, and null without a run.
    ``runs_sha256`` covers all runs, one line of text each; ``collapsed_sha256``
    the text that is left.
    """
    listed = F.transform("runs", lambda r: F.concat_ws(",", r.start, r.length, r.period))
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r.length.alias("length"), (-r.start).alias("start"), (-r.period).alias("period"))))
    found = periodic_runs(docs, key, text).withColumn("longest", longest)
    length, period = F.col("longest.length"), -F.col("longest.period")
    return found.select(
        key, F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"), length.alias("length"), period.alias("period"),
        F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(listed, lambda r: F.concat(r, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
