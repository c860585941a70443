"""Finds stretches of words that repeat with a period, such as looping text, and collapses them.

A suffix automaton knows all stretches of words seen so far. Each appended word
is one access to the tree of suffix links: the path from the new prefix to the
root is recoloured with the new place, segment by segment. A segment still has
the place where its stretches ended before. If the two places are no further
apart than a stretch is long, that stretch stands twice in a row: a square,
which is then extended to the whole run. The segments are kept as stacks along
the heavy paths of the tree, so that n words change O(n log n) of them.

Most text repeats nothing. Words that can't lie in a run, as the words around
them don't recur soon enough, are left out before (:func:`_dense_stretches`).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsewatch.llm import tables
from pulsewatch.session import ship_by_value

ship_by_value(__name__)

REPEATS = 4  # a run holds its period this often
SHORTEST = 6  # words of a run, at least
PART = 1 << 20  # words whose neighbours are looked at together

Run = tuple[int, int, int]  # first word, length, period


def _shortest(period: int) -> int:
    return max(SHORTEST, REPEATS * period)


def _dense_stretches(codes: np.ndarray, borders: np.ndarray) -> list[tuple[int, int]]:
    """Stretches (start, end) of words outside which no run can lie; each run lies within one of them.

    In a run of period q, all but the last q words recur within q words. So for
    each power of two, stretches are looked for in which every word recurs that
    soon and which are long enough for such a period. ``borders`` are the places where texts begin.
    """
    n = len(codes)
    text = np.searchsorted(borders, np.arange(n), "right")
    order = np.lexsort((codes, text))
    equal = (codes[order][1:] == codes[order][:-1]) & (text[order][1:] == text[order][:-1])
    recurs = np.full(n, n + 1)
    recurs[order[:-1][equal]] = np.diff(order)[equal]
    ends = np.append(borders[1:], n)
    longest = (ends - borders).max()
    late, found, within = np.arange(n), [], 1
    while within <= longest:
        late = late[recurs[late] > within]  # the last word of a text never recurs
        period = within // 2 + 1
        starts = np.append(-1, late[:-1]) + 1
        long = late - starts >= _shortest(period) - period
        if long.any():
            found.append(np.stack([starts[long], np.minimum(late[long] + within, ends[text[late[long]] - 1])], 1))
        within *= 2
    if not found:
        return []
    spans = np.concatenate(found)
    spans = spans[spans[:, 0].argsort()]
    reached = np.maximum.accumulate(spans[:, 1])
    first = np.flatnonzero(np.append(True, spans[1:, 0] >= reached[:-1]))
    return list(zip(spans[first, 0].tolist(), np.maximum.reduceat(spans[:, 1], first).tolist()))


def _automaton(words: list[int]) -> tuple[list[int], list[int], list[int]]:
    """The suffix automaton's states: length of the longest stretch, suffix link; and the state of each prefix."""
    length, link, steps, prefixes, last = [0], [-1], [{}], [], 0
    for i, w in enumerate(words):
        new = len(length)
        length.append(i + 1)
        link.append(0)
        steps.append({})
        at = last
        while at >= 0 and w not in steps[at]:
            steps[at][w] = new
            at = link[at]
        if at >= 0:
            to = steps[at][w]
            if length[to] > length[at] + 1:
                copy = len(length)
                length.append(length[at] + 1)
                link.append(link[to])
                steps.append(steps[to].copy())
                link[to] = copy
                while at >= 0 and steps[at].get(w) == to:
                    steps[at][w] = copy
                    at = link[at]
                to = copy
            link[new] = to
        prefixes.append(new)
        last = new
    return length, link, prefixes


def _heads(length: list[int], link: list[int]) -> list[int]:
    """The top state of the heavy path that each state lies on; the root is apart."""
    order = np.argsort(length, kind="stable").tolist()
    size, heavy, most = [1] * len(length), [0] * len(length), [0] * len(length)
    for v in reversed(order[1:]):
        up = link[v]
        size[up] += size[v]
        if size[v] > most[up]:
            most[up], heavy[up] = size[v], v
    head = list(range(len(length)))
    for v in order[1:]:
        up = link[v]
        if up and heavy[up] == v:
            head[v] = head[up]
    return head


def _squares(words: list[int]) -> Iterator[tuple[int, int]]:
    """(last word, period) of squares; among them the first square of every run."""
    length, link, prefixes = _automaton(words)
    head = _heads(length, link)
    # Along each heavy path, from the bottom up: length at the segment's lower end, and where its stretches ended last.
    segments: list[list[tuple[int, int]]] = [[] for _ in length]
    for i, at in enumerate(prefixes):
        while at:
            path, long = segments[head[at]], length[at]
            while path and path[-1][0] <= long:
                lower, before = path.pop()
                if i - before <= lower:
                    yield i, i - before
            if path and i - path[-1][1] <= long:
                yield i, i - path[-1][1]
            path.append((long, i))
            at = link[head[at]]


def _equal(words: list[int], a: int, b: int, most: int) -> int:
    """How many words from ``a`` on equal those from ``b`` on, up to ``most``."""
    n, step = 0, 1
    while n < most:
        step = min(step, most - n)
        if words[a + n : a + n + step] == words[b + n : b + n + step]:
            n, step = n + step, step * 2
        elif step == 1:
            break
        else:
            step //= 2
            most = min(most, n + 2 * step)
    return n


def find_runs(words: list[int]) -> list[Run]:
    """All runs of a text, given as numbers for its words, by first word and period."""
    n, backwards, known, found = len(words), words[::-1], {}, {}
    for last, period in _squares(words):
        if last < known.get(period, 0):
            continue
        first = last + 1 - 2 * period
        end = last + 1 + _equal(words, last + 1 - period, last + 1, n - last - 1)
        start = first - _equal(backwards, n - first, n - first - period, first)
        known[period] = end
        # A square of a longer period than the smallest gives the same stretch again.
        found[start, end] = min(period, found.get((start, end), period))
    runs = ((start, end - start, period) for (start, end), period in found.items() if end - start >= _shortest(period))
    return sorted(runs, key=lambda r: (r[0], r[2]))


def runs_of_texts(texts: list[str | None]) -> Iterator[tuple[list[Run], str]]:
    """Runs of each text, and its words without the repetitions; a NULL text has no words."""
    split = [(t or "").encode("utf-8", "surrogatepass").split() for t in texts]  # of bytes: ASCII white space only
    first = 0
    while first < len(split):
        end, size = first + 1, len(split[first])
        while end < len(split) and size + len(split[end]) <= PART:
            size += len(split[end])
            end += 1
        yield from _runs_of_words(split[first:end])
        first = end


def _runs_of_words(split: list[list[bytes]]) -> Iterator[tuple[list[Run], str]]:
    numbers: dict[bytes, int] = {}
    sizes = np.array([len(words) for words in split])
    codes = np.fromiter((numbers.setdefault(w, len(numbers)) for words in split for w in words), np.int64, sizes.sum())
    borders = (np.cumsum(sizes) - sizes)[sizes > 0]
    owners = np.flatnonzero(sizes > 0)
    runs: dict[int, list[Run]] = {}
    for start, end in _dense_stretches(codes, borders) if len(codes) else []:
        text = np.searchsorted(borders, start, "right") - 1
        offset = start - int(borders[text])
        runs.setdefault(int(owners[text]), []).extend((s + offset, n, p) for s, n, p in find_runs(codes[start:end].tolist()))
    for i, words in enumerate(split):
        mine = runs.get(i, [])
        if mine:
            kept = np.ones(len(words), bool)
            for start, length, period in mine:
                kept[start + period : start + length] = False
            words = [w for w, k in zip(words, kept.tolist()) if k]
        yield mine, b" ".join(words).decode("utf-8", "surrogatepass")


def collapse_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``runs`` (start, length, period in words, by start and period) and ``collapsed``, the text without repetitions.

    A run is a stretch of at least six words that holds its smallest period four
    times or more, as long as it can be. In ``collapsed`` each run keeps its
    first period, and words are joined by one space. A NULL text has no runs and
    an empty ``collapsed``. Rows are handled one by one, so NULL or repeated keys
    do no harm; input columns called runs or collapsed are replaced.
    """

    @F.pandas_udf("runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string")
    def found(texts: pd.Series) -> pd.DataFrame:
        names = ("start", "length", "period")
        rows = [([dict(zip(names, r)) for r in runs], words) for runs, words in runs_of_texts(texts.tolist())]
        return pd.DataFrame(rows, columns=["runs", "collapsed"])

    kept = [c for c in docs.columns if c not in ("runs", "collapsed", "_found")]
    return tables.small_batches(docs).select(*kept, found(F.col(text)).alias("_found")).select(*kept, "_found.runs", "_found.collapsed")



def run_report(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document its number of runs, its longest run, and digests of all runs and of the collapsed text.

    Of runs of equal length the first one counts, then the one with the smaller
    period; without runs start, length, period and exponent_milli (how often the
    period fits, in thousandths) are NULL.
    """
    found = collapse_runs(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))).drop("text")
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("length"), r["start"].alias("start"), r["period"].alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    length, period = -longest["length"], longest["period"]
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        longest["start"].alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.floor(length * 1000 / period).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
