"""Runs of words that repeat with a fixed period, found with a suffix automaton.

Every state of the automaton stands for word sequences that end at the same places. When a text's
next word is read, the states on the way from its prefix to the root are exactly the suffixes that
end there now, and they take the new place as their last one. That way is kept as a link-cut
forest does: states with the same last place form a segment in a splay tree, so few segments change
at each word. A segment that last ended ``d`` words before and whose longest sequence has at least
``d`` words is a square: the text repeats with period ``d`` from the start of its earlier
occurrence. Squares with the same start and period are one run.

Only stretches covered by repeated word groups can hold a run, so the automaton reads only those.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from warehouse_etl.llm.text_batches import split_words, text_slices

MIN_WORDS = 12
_BASE = np.uint64(0x9E3779B97F4A7C15)
_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def _automaton(words: list[int]) -> tuple[list[int], list[int], list[int]]:
    """Suffix link and longest length of each state, and the state of each prefix; state 1 is the root."""
    steps, link, longest = [{}, {}], [0, 0], [0, 0]
    last, prefixes = 1, []
    for word in words:
        new = len(steps)
        steps.append({})
        link.append(1)
        longest.append(longest[last] + 1)
        at = last
        while at and word not in steps[at]:
            steps[at][word] = new
            at = link[at]
        if at:
            old = steps[at][word]
            if longest[old] != longest[at] + 1:
                copy = len(steps)
                steps.append(steps[old].copy())
                link.append(link[old])
                longest.append(longest[at] + 1)
                link[old] = copy
                while at and steps[at].get(word) == old:
                    steps[at][word] = copy
                    at = link[at]
                old = copy
            link[new] = old
        last = new
        prefixes.append(new)
    return link, longest, prefixes


def runs_of(words: list[int], min_words: int = MIN_WORDS) -> list[tuple[int, int, int]]:
    """All runs of ``words`` as ``(start, length, period)``: at least two periods and ``min_words`` long."""
    up, longest, prefixes = _automaton(words)
    up = [0 if state == 1 else state for state in up]  # the empty sequence is of no use
    upper, lower, last_end = [0] * len(up), [0] * len(up), [0] * len(up)  # the root of a splay tree holds its last end

    def lift(state: int) -> None:
        """Make ``state`` the root of its splay tree."""
        while True:
            parent = up[state]
            if not parent or (upper[parent] != state and lower[parent] != state):
                return
            above = up[parent]
            inner = above and (upper[above] == parent or lower[above] == parent)
            turns = (parent, state) if inner and (upper[above] == parent) == (upper[parent] == state) else (state, state)
            for node in turns if inner else (state,):
                old = up[node]
                top = up[old]
                if upper[old] == node:
                    moved = upper[old] = lower[node]
                    lower[node] = old
                else:
                    moved = lower[old] = upper[node]
                    upper[node] = old
                if moved:
                    up[moved] = old
                up[old], up[node] = node, top
                if top and upper[top] == old:
                    upper[top] = node
                elif top and lower[top] == old:
                    lower[top] = node
                else:
                    last_end[node] = last_end[old]

    ends: dict[tuple[int, int], int] = {}
    for end, state in enumerate(prefixes, 1):
        below = 0
        while state:
            lift(state)
            before = last_end[state]
            if before and end - before <= longest[state]:
                ends[before - longest[state], end - before] = end
            if lower[state]:
                last_end[lower[state]] = before
            lower[state] = below
            below, state = state, up[state]
        last_end[below] = end
    return sorted((start, end - start, period) for (start, period), end in ends.items() if end - start >= min_words)


def _repeating_stretches(codes: np.ndarray, owner: np.ndarray, size: int) -> np.ndarray:
    """Starts and ends of the stretches covered by groups of ``size`` words that occur twice in the same stretch.

    A run of ``2 * size - 1`` words or more agrees with itself, moved by its period, in at least
    ``size`` words in a row, so each run lies in one stretch. Groups are compared by hash; equal
    hashes of different groups only leave a few more words to read.
    """
    places = np.arange(len(codes))
    while True:
        begins = np.concatenate([[True], (np.diff(places) != 1) | (np.diff(owner[places]) != 0)])[: len(places)]
        stretch = np.cumsum(begins)
        n = len(places) - size + 1
        covered = np.zeros(len(places) + 1, np.int64)
        if n > 0:
            groups = np.zeros(n, np.uint64)
            for i in range(size):
                groups = (groups ^ (groups >> np.uint64(29))) * _BASE + codes[places[i : i + n]].astype(np.uint64)
            groups = (groups ^ (groups >> np.uint64(32))) * _BASE + stretch[:n].astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
            whole = np.flatnonzero(stretch[:n] == stretch[size - 1 :])
            order = np.argsort(groups[whole])
            same = np.diff(groups[whole][order]) == 0
            again = whole[order[np.concatenate([same, [False]]) | np.concatenate([[False], same])]] if len(order) else whole
            covered[again] += 1
            covered[again + size] -= 1
        kept = places[np.cumsum(covered[:-1]) > 0]
        if len(kept) >= 0.9 * len(places):
            return np.stack([places[begins], places[np.concatenate([begins[1:], [True]])[: len(places)]] + 1], 1)
        places = kept


def periodic_runs(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """Find all runs of each text and collapse them.

    A run is a longest stretch of at least ``min_words`` words and two periods in which words one
    period apart are equal; its period is the smallest such distance. Words are cut at ASCII white
    space and compared as they are. Returns one row per input row: ``doc_id``, ``n_words``, ``runs``
    (``start, length, period`` by start, then period) and ``collapsed`` (the text's words without
    those that lie in a run after its first period, joined by one space).

    Null and empty texts have no words and no runs; rows with a repeated or null id each get their
    own row. Memory follows the longest repeating stretch of one text, about half a kilobyte a word.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                words, offsets = split_words(part.column("text"))
                codes = words.dictionary_encode().indices.to_numpy(zero_copy_only=False)
                owner = np.repeat(np.arange(part.num_rows), np.diff(offsets))
                found: list[tuple[int, int, int, int]] = []
                dropped = np.zeros(len(words) + 1, np.int64)
                for low, high in _repeating_stretches(codes, owner, (min_words + 1) // 2).tolist():
                    for start, length, period in runs_of(codes[low:high].tolist(), min_words):
                        found.append((int(owner[low]), low + start - int(offsets[owner[low]]), length, period))
                        dropped[low + start + period] += 1
                        dropped[low + start + length] -= 1
                doc, *columns = np.array(sorted(found, key=lambda r: (r[0], r[1], r[3])), np.int64).reshape(-1, 4).T
                runs = pa.StructArray.from_arrays([pa.array(c) for c in columns], fields=list(_RUNS.value_type))
                kept = np.cumsum(dropped[:-1]) == 0
                left = np.concatenate([[0], np.cumsum(kept)])[offsets]
                lists = pa.ListArray.from_arrays(pa.array(left, pa.int32()), words.filter(pa.array(kept)))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(np.diff(offsets)),
                     pa.ListArray.from_arrays(pa.array(np.searchsorted(doc, np.arange(part.num_rows + 1)), pa.int32()), runs),
                     pc.binary_join(lists, " ")],
                    ["doc_id", "n_words", "runs", "collapsed"],
                )

    return rows.mapInArrow(find, "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def run_digests(found: DataFrame) -> DataFrame:
    """One fixed-width row per text of ``periodic_runs``: its longest run and digests of all runs and of what is left.

    Of equally long runs the first counts, then that with the smallest period; without runs the
    four columns that describe it are null.
    """
    order = F.transform("runs", lambda r: F.struct(r["length"], (-r["start"]).alias("start"), (-r["period"]).alias("period")))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("longest", F.array_max(order)).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"), F.col("longest.length").alias("length"),
        (-F.col("longest.period")).alias("period"), F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
