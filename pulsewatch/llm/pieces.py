"""SentencePiece encoding with sampled segmentations, and decoding without loss.

A text can be cut into pieces of the vocabulary in many ways; all of them form
a lattice. Forward filtering sums up the weight of all ways to reach each
position, and backward sampling then draws one way with its exact probability.
The random numbers are seeded by the row's key, so a rerun, or another cluster,
cuts every row the same way. Pieces are looked for within words, numbers and
runs of signs or spaces, of any length. The sums of a word are the same wherever
it stands, so they are made once; the draws are made for all words of a text together.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import sentencepiece
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsewatch.llm import tables
from pulsewatch.session import share_file, ship_by_value

ship_by_value(__name__)

MODEL = "piece_bpe_32k.model"
WORD = re.compile(r" +(?= [^ ])| ?[^\W\d_]+| ?\d+| ?(?:[^\w ]|_)+| +")  # a word takes the last space before it
PART = 200_000  # characters worked on at once; no word is cut there
KNOWN = 8_000_000  # pieces in the lattices of known words; beyond that they are made anew


class Pieces:
    """A vocabulary, the lattices of words seen so far, and draws from them."""

    def __init__(self, path: str, sharpness: float):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.size = size = model.get_piece_size()
        of_bytes = {i: int(model.id_to_piece(i)[1:-1], 16) for i in range(size) if model.is_byte(i)}
        special = {i for i in range(size) if model.is_control(i) or model.is_unknown(i) or model.is_unused(i)}
        texts = {i: model.id_to_piece(i).replace("▁", " ") for i in range(size) if i not in of_bytes and i not in special}
        self.data = [bytes([of_bytes[i]]) if i in of_bytes else texts.get(i, "").encode() for i in range(size)]
        self.bytes = np.array(sorted(of_bytes, key=of_bytes.get), np.int64)
        # Scores are ranks in the order the pieces were merged; by Zipf's law a rank gives a frequency.
        rank = np.array([2 - model.get_score(i) for i in range(size)] + [float(size) ** 2])
        self.weight = np.append(rank**-sharpness, 0.0)
        self.none = size + 1  # instead of an id: no piece; ``size`` is a character spelled in bytes
        self.vocabulary = {t: i for i, t in texts.items()}
        self.longest = max(map(len, self.vocabulary))
        nodes = {"": 0}
        for t in self.vocabulary:
            for n in range(1, len(t) + 1):
                nodes.setdefault(t[:n], len(nodes))
        steps = sorted((nodes[t[:-1]] << 21 | ord(t[-1]), n) for t, n in nodes.items() if t)
        self.steps, self.to = np.array([k for k, _ in steps]), np.array([n for _, n in steps])
        self.piece = np.full(len(nodes), self.none, np.int32)
        self.piece[[nodes[t] for t in self.vocabulary]] = list(self.vocabulary.values())
        self.forget(KNOWN)

    def forget(self, room: int) -> None:
        """Start the lattices anew, with room for this many pieces.

        Each place in a known word has a number, and ``first`` says where the
        pieces that end there begin, longest first: ``bounds`` is the summed chance
        up to a piece in 32 bits, ``ids`` and ``sizes`` the piece and its characters.
        """
        self.known: dict[str, int] = {}  # the number of the place at a word's end
        self.places = self.filled = 0
        self.first, self.bounds = np.empty(room, np.int32), np.empty(room, np.int64)
        self.ids, self.sizes = np.empty(room, np.int32), np.empty(room, np.int8)

    def lattice(self, chars: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """For each character, the pieces that end with it, within its word; the longest possible stands first."""
        found = np.full((len(chars), self.longest), self.none, np.int32)
        at, node = np.arange(len(chars)), np.zeros(len(chars), np.int64)
        limit = np.repeat(ends, np.diff(ends, prepend=0))
        for n in range(self.longest):
            inside = at + n < limit[at]
            at, node = at[inside], node[inside]
            step = node << 21 | chars[at + n]
            k = np.minimum(np.searchsorted(self.steps, step), len(self.steps) - 1)
            known = self.steps[k] == step
            at, node = at[known], self.to[k[known]]
            found[at + n, -1 - n] = self.piece[node]
        found[found[:, -1] == self.none, -1] = self.size
        return found

    def learn(self, words: list[str]) -> None:
        """Make the sums of new words."""
        chars = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64)
        size = np.array([len(w) for w in words])
        ends = np.cumsum(size)
        found = self.lattice(chars, ends)
        chance = np.zeros(found.shape)
        # Forward: the weight of all ways to each of the last places, in proportion to that of the newest.
        order = np.argsort(-size, kind="stable")
        starts, size = (ends - size)[order], size[order]
        reached = np.zeros((len(words), self.longest))
        reached[:, -1] = 1.0
        for t in range(size[0]):
            n = np.searchsorted(-size, -t)  # words that are longer than t
            at, reached = starts[:n] + t, reached[:n]
            sums = np.cumsum(self.weight[found[at]] * reached, 1)
            total = sums[:, -1:]
            chance[at] = sums / total
            reached = np.hstack([reached[:, 1:] / total, np.ones((n, 1))])
        at, n = np.nonzero(found != self.none)
        new = slice(self.filled, self.filled + len(at))
        self.first[self.places : self.places + len(chars)] = self.filled + np.searchsorted(at, np.arange(len(chars)))
        self.bounds[new] = (chance[at, n] * 2**32).astype(np.int64)
        ids = found[at, n]
        self.ids[new], self.sizes[new] = np.where(ids == self.size, self.size + chars[at], ids), self.longest - n
        self.known.update(zip(words, (ends - 1 + self.places).tolist()))
        self.places, self.filled = self.places + len(chars), new.stop

    def sample(self, parts: list[tuple[list[str], int, int]]) -> list[np.ndarray]:
        """Ids of parts of texts: words, the text's seed, and the place of the first character in it."""
        which, distinct = pd.factorize(np.array([w for part, _, _ in parts for w in part], object))
        new = [w for w in distinct if w not in self.known]
        if self.filled + (most := sum(map(len, distinct)) * self.longest) > len(self.bounds):
            self.forget(max(KNOWN, most))
            new = distinct.tolist()
        if new:
            self.learn(new)
        place = np.array([self.known[w] for w in distinct])[which]
        size = np.array([len(w) for w in distinct])[which]
        counts = [len(part) for part, _, _ in parts]
        end = np.cumsum(size)
        borders = np.append(0, end)[np.cumsum(counts)]
        shift = np.repeat(np.array([first for _, _, first in parts]) - np.append(0, borders[:-1]), counts)
        seed = np.repeat(np.array([seed for _, seed, _ in parts], np.uint64), counts)
        # From each word's end, draw the piece that ends there, then the one before.
        chosen = np.full(end[-1], -1, np.int64)
        at, begin = end, end - size
        while len(at):
            k, draw = self.first[place], _draw(seed, at + shift)
            later = np.flatnonzero(self.bounds[k] <= draw)
            while len(later):
                k[later] += 1
                later = later[self.bounds[k[later]] <= draw[later]]
            at, place = at - self.sizes[k], place - self.sizes[k]
            chosen[at] = self.ids[k]
            more = at > begin
            at, begin, place, seed, shift = at[more], begin[more], place[more], seed[more], shift[more]
        return self.spell(chosen, borders)

    def spell(self, chosen: np.ndarray, borders: np.ndarray) -> list[np.ndarray]:
        """The chosen ids of each part in order, with UTF-8 byte pieces for characters outside the vocabulary."""
        at = np.flatnonzero(chosen >= 0)
        ids = chosen[at]
        rare, code = ids >= self.size, ids - self.size
        n = np.where(rare, 1 + (code > 0x7F) + (code > 0x7FF) + (code > 0xFFFF), 1)
        out, place = np.repeat(ids, n), np.cumsum(n) - n
        for size, lead in ((1, 0), (2, 0xC0), (3, 0xE0), (4, 0xF0)):
            some = np.flatnonzero(rare & (n == size))
            for k in range(size):
                bits = code[some] >> 6 * (size - 1 - k)
                out[place[some] + k] = self.bytes[bits | lead if k == 0 else bits & 0x3F | 0x80]
        return np.split(out.astype(np.int32), np.append(place, len(out))[np.searchsorted(at, borders[:-1])])

    def encode(self, texts: list[str | None], keys: list[object]) -> list[np.ndarray | None]:
        """Ids of each text; short texts are worked on together and long ones in parts."""
        ids: list = [None if t is None else [] for t in texts]
        parts, owners, size = [], [], 0
        for i, (text, key) in enumerate(zip(texts, keys)):
            seed = xxhash.xxh64_intdigest(repr(key).encode())
            for first, words in _parts(text or ""):
                parts.append((words, seed, first))
                owners.append(i)
                size += sum(map(len, words))
                if size >= PART:
                    for k, found in zip(owners, self.sample(parts)):
                        ids[k].append(found)
                    parts, owners, size = [], [], 0
        if parts:
            for k, found in zip(owners, self.sample(parts)):
                ids[k].append(found)
        return [None if x is None else np.concatenate([np.empty(0, np.int32), *x]) for x in ids]

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.data.__getitem__, ids.tolist())).decode("utf-8", "replace")


def _parts(text: str) -> Iterator[tuple[int, list[str]]]:
    """The words of a text in parts of about PART characters, each with the place where it begins."""
    first, size = 0, PART
    while first < len(text):
        words = WORD.findall(text, first, first + size)
        if first + size < len(text):
            words.pop()  # it may go on
        if not words:
            size *= 2
            continue
        yield first, words
        first, size = first + sum(map(len, words)), PART


def _draw(seeds: np.ndarray, at: np.ndarray) -> np.ndarray:
    """A number of 32 bits for each position, decided by seed and position alone."""
    x = at.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + seeds
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return ((x ^ x >> np.uint64(31)) >> np.uint64(32)).astype(np.int64)


@lru_cache(maxsize=2)
def _pieces(name: str, sharpness: float) -> Pieces:
    return Pieces(SparkFiles.get(name), sharpness)


def _shared(spark: SparkSession, model: str | None) -> str:
    with open(model or os.path.join(os.environ["TOKENIZER_DIR"], MODEL), "rb") as f:
        return share_file(spark, "pieces.model", f.read())


def encode(docs: DataFrame, key: str = "doc_id", text: str = "text", model: str | None = None, sharpness: float = 1.0, seed: int = 0) -> DataFrame:
    """Add ``pieces`` (ids of the vocabulary), ``n_pieces`` and ``lossless``: decoding gives the text again.

    ``model`` is a file on the driver, by default the one in the folder that
    TOKENIZER_DIR names. A higher ``sharpness`` prefers common and few pieces
    more. A NULL text has NULL in all three; equal keys with equal texts are cut alike.
    """
    name = _shared(docs.sparkSession, model)

    @F.pandas_udf("pieces array<int>, lossless boolean")
    def cut(keys: pd.Series, texts: pd.Series) -> pd.DataFrame:
        p = _pieces(name, sharpness)
        ids = p.encode(texts.tolist(), [(seed, k) for k in keys])
        same = [None if x is None else p.decode(x) == t for x, t in zip(ids, texts)]
        return pd.DataFrame({"pieces": pd.Series(ids, dtype="object"), "lossless": pd.Series(same, dtype="object")})

    kept = [c for c in docs.columns if c not in ("pieces", "n_pieces", "lossless", "_cut")]
    found = tables.small_batches(docs).select(*kept, cut(F.col(key).cast("string"), F.col(text)).alias("_cut"))
    size = F.when(F.col("_cut.pieces").isNotNull(), F.size("_cut.pieces").cast("long"))
    return found.select(*kept, "_cut.pieces", size.alias("n_pieces"), "_cut.lossless")


def decode(encoded: DataFrame, pieces: str = "pieces", into: str = "text", model: str | None = None) -> DataFrame:
    """Add the text that an array of piece ids spells; NULL for NULL."""
    name = _shared(encoded.sparkSession, model)
    joined = F.pandas_udf(lambda s: s.map(lambda x: None if x is None else _pieces(name, 1.0).decode(x)).astype("object"), "string")
    return encoded.withColumn(into, joined(F.col(pieces)))


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text in pieces."""
    return encode(tables.read(spark, tables_dir, "documents").select("doc_id", "text")).drop("text")
