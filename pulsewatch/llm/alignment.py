"""Which tokens of two tokenizers end at the same places, and how often each pair does so in the whole corpus.

The first pass aligns all documents and keeps each task's counts. The distinct
pairs get a minimal perfect hash, so that counts become dense vectors, which
are summed up as a tree. The second pass aligns the documents again and looks
their pairs up. Of two tokens that end together the bytes of one end with those
of the other, so there are no more distinct pairs than bytes in both
vocabularies, about half a million: hash, keys and counts fit every worker.

No token of either kind reaches over a space into the word before. Texts are
therefore aligned word by word, and each word once for its many occurrences.
"""

from __future__ import annotations

import json
import os
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, compress
from typing import NamedTuple

import numpy as np
import pandas as pd
import sentencepiece
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsewatch.llm import perfect_hash, tables
from pulsewatch.session import share_file, ship_by_value, store

ship_by_value(__name__)

BYTE_MODEL, PIECE_MODEL = "byte_bpe_50k.json", "piece_bpe_32k.model"
# How byte-level tokenizers of this kind split a text before they merge bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WORD = re.compile(r" (?<=\S )")  # the space before a word; more of them belong to the word
VECTORS, BRANCHES = 512, 16  # count vectors at the leaves of the tree, and how many are summed at a time


class Words(NamedTuple):
    """Aligned words: numbers of tokens of both kinds and of links, and the tokens and links of all words."""

    n_a: np.ndarray
    n_b: np.ndarray
    n_links: np.ndarray
    tokens: tuple[np.ndarray, np.ndarray]  # of each kind
    last: tuple[np.ndarray, np.ndarray]  # whether they end a group
    links: np.ndarray  # a << 32 | b
    spelled: np.ndarray  # whether tokens of both kinds spell the word; if not, the rest is zero


def _byte_letters() -> dict[str, int]:
    """The letter that a byte-level vocabulary writes for each byte: visible ones as they are, the others from U+0100 on."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(others)}


class Vocabulary:
    """Sizes of the tokens' bytes, and ids written out, followed by a sign: one inside a group, another at its end."""

    def __init__(self, data: list[bytes], end: str):
        self.data = data
        self.size = np.array([len(d) for d in data])
        self.text = np.array([f"{i}{sign}" for sign in ("," + end) for i in range(len(data))], object)
        self.text_size = np.array([len(t) for t in self.text])

    def spell(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self.data.__getitem__, ids))


class Aligner:
    """Both tokenizers."""

    def __init__(self, byte_model: str, piece_model: str):
        with open(byte_model, encoding="utf-8") as f:
            vocabulary, letters = json.load(f)["model"]["vocab"], _byte_letters()
        # Ids follow the order of the merges, so they serve as ranks.
        ranks = {bytes(map(letters.__getitem__, t)): i for t, i in vocabulary.items() if letters.keys() >= set(t)}
        ranks.pop(b"<|endoftext|>", None)  # ordinary text here
        self.a = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.of_a = Vocabulary([d for d, _ in sorted(ranks.items(), key=lambda r: r[1])], "|")
        self.b = sentencepiece.SentencePieceProcessor(model_file=piece_model)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.of_b = Vocabulary([bytes([int(p[1:-1], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)], ";")

    def align(self, words: list[str]) -> Words:
        """Align words, each with a space before it."""
        words = [" " + w for w in words]
        data = [w.encode("utf-8", "surrogatepass") for w in words]
        a = list(map(self.a.encode_ordinary, words))
        # The tokenizer puts a space before any text but the empty one.
        b = [ids or [self.b.piece_to_id("▁")] for ids in self.b.encode([w[1:] for w in words], num_threads=1)]
        # Bytes always spell the word. Pieces only lose bytes, where a text has the sign that they write for a space.
        spelled = np.ones(len(words), bool)
        if self.of_b.spell(chain.from_iterable(b)) != b"".join(data):
            spelled[:] = [self.of_b.spell(ids) == d for ids, d in zip(b, data)]
        n_a, n_b = (np.array([len(x) for x in ids], np.int64) * spelled for ids in (a, b))
        ids_a, ids_b = (np.fromiter(chain.from_iterable(compress(ids, spelled)), np.int64) for ids in (a, b))
        # Both kinds spell the same bytes, so that equal ends in all words together are equal ends in a word.
        ends_a, ends_b = np.cumsum(self.of_a.size[ids_a]), np.cumsum(self.of_b.size[ids_b])
        both = np.zeros(ends_a[-1] + 1 if len(ends_a) else 1, np.int8)
        both[ends_a] += 1
        both[ends_b] += 1
        last_a, last_b = both[ends_a] == 2, both[ends_b] == 2
        n_links = np.diff(np.append(0, np.cumsum(last_a))[np.cumsum(n_a)], prepend=0)
        return Words(n_a, n_b, n_links, (ids_a, ids_b), (last_a, last_b), ids_a[last_a] << 32 | ids_b[last_b], spelled)

    def groups(self, words: Words) -> list[str]:
        """The groups of each word, written out."""
        (ids_a, ids_b), (last_a, last_b) = words.tokens, words.last
        order = np.argsort(np.append(2 * (np.cumsum(last_a) - last_a), 2 * (np.cumsum(last_b) - last_b) + 1), kind="stable")
        at_a, at_b = ids_a + last_a * len(self.of_a.size), ids_b + last_b * len(self.of_b.size)
        text = "".join(np.append(self.of_a.text[at_a], self.of_b.text[at_b])[order].tolist())
        sizes = np.append(0, np.cumsum(np.append(self.of_a.text_size[at_a], self.of_b.text_size[at_b])[order]))
        ends = sizes[np.cumsum(words.n_a + words.n_b)].tolist()
        return [text[start : end - 1] if end > start else "" for start, end in zip([0, *ends], ends)]


class Batch:
    """Texts as numbers of their distinct words, which are aligned."""

    def __init__(self, aligner: Aligner, texts: list[str | None]):
        numbers: dict[str, int] = defaultdict(lambda: len(numbers))
        split = [WORD.split(t) if t else [] for t in texts]
        self.sizes = np.array([len(words) for words in split], np.int64)
        self.at = np.fromiter(map(numbers.__getitem__, chain.from_iterable(split)), np.int64, self.sizes.sum())
        self.words = aligner.align(list(numbers))
        # A text that has a word without tokens has none at all.
        self.has = self.sizes > 0
        self.has[self.has] = self.sum(~self.words.spelled) == 0

    def sum(self, values: np.ndarray) -> np.ndarray:
        """Per text with words, the sum of a value of its words."""
        starts = (np.cumsum(self.sizes) - self.sizes)[self.sizes > 0]
        return np.add.reduceat(values[self.at], starts, dtype=np.int64) if len(starts) else np.empty(0, np.int64)

    def counts(self) -> np.ndarray:
        """How often the texts hold each of the words' links."""
        times = np.bincount(self.at[np.repeat(self.has, self.sizes)], minlength=len(self.words.n_links))
        return np.repeat(times, self.words.n_links)


@lru_cache(maxsize=1)
def _aligner(byte_model: str, piece_model: str) -> Aligner:
    return Aligner(SparkFiles.get(byte_model), SparkFiles.get(piece_model))


def _shared(spark: SparkSession, model: str | None, default: str) -> str:
    with open(model or os.path.join(os.environ["TOKENIZER_DIR"], default), "rb") as f:
        return share_file(spark, default, f.read())


def _sums(at: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """Exact sums of the values at each place; floats would round large ones."""
    out = np.zeros(size, np.int64)
    np.add.at(out, at, values)
    return out


def _grouped(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    distinct, at = np.unique(keys, return_inverse=True)
    return distinct, _sums(at, counts, len(distinct))


# Links of the corpus: their perfect hash, by its numbers the links and their counts, and the highest count of each b.
Counts = tuple[perfect_hash.Levels, np.ndarray, np.ndarray, np.ndarray]


def _numbers(levels: perfect_hash.Levels, links: np.ndarray) -> np.ndarray:
    return perfect_hash.numbers(levels, links.view(np.uint64)[:, None])


def count_links(docs: DataFrame, text: str, models: tuple[str, str]) -> Counts:
    """First pass: count the links of all documents."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        links, counts = np.empty(0, np.int64), np.empty(0, np.int64)
        for b in batches:
            batch = Batch(_aligner(*models), b["text"].tolist())
            links, counts = _grouped(np.append(links, batch.words.links), np.append(counts, batch.counts()))
        yield pd.DataFrame({"link": links[counts > 0], "n": counts[counts > 0]})

    texts = tables.small_batches(docs).select(F.col(text).alias("text"))
    parts = store(texts.mapInPandas(count, "link bigint, n bigint"), "link-counts")
    links = parts.select("link").distinct().toPandas()["link"].to_numpy(np.int64)
    levels = perfect_hash.build(links.view(np.uint64)[:, None])
    size, shared = len(links), docs.sparkSession.sparkContext.broadcast(levels)

    def to_vector(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(size, np.int64)
        for b in batches:
            np.add.at(total, _numbers(shared.value, b["link"].to_numpy(np.int64)), b["n"].to_numpy(np.int64))
        yield pd.DataFrame({"counts": [total.tobytes()]})

    def add(vectors: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"node": vectors["node"][:1], "counts": [sum(np.frombuffer(v, np.int64) for v in vectors["counts"]).tobytes()]})

    sums, width = parts.coalesce(VECTORS).mapInPandas(to_vector, "counts binary").withColumn("node", F.spark_partition_id()), VECTORS
    while width > BRANCHES:
        width = -(-width // BRANCHES)
        sums = sums.select(F.floor(F.col("node") / BRANCHES).cast("int").alias("node"), "counts").groupBy("node").applyInPandas(add, "node int, counts binary")
    counts = sum((np.frombuffer(r.counts, np.int64) for r in sums.collect()), np.zeros(size, np.int64))
    ordered = np.empty(size, np.int64)
    ordered[_numbers(levels, links)] = links
    highest = np.zeros(int((ordered & 0xFFFFFFFF).max(initial=0)) + 1, np.int64)
    np.maximum.at(highest, ordered & 0xFFFFFFFF, counts)
    return levels, ordered, counts, highest


FOUND = "n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, groups string"


def align_tokenizers(docs: DataFrame, text: str = "text", byte_model: str | None = None, piece_model: str | None = None) -> DataFrame:
    """Add the alignment of each text's tokens by a byte-level (a) and a piece (b) tokenizer.

    ``groups`` lists the tokens between places where both kinds end, as in
    ``a1,a2|b1;a3|b2``. A link joins the two tokens that end at such a place;
    its count is how often the corpus links the same two. ``n_best`` counts links
    that no other link of their b exceeds, ``count_sum`` adds up the counts.
    Texts are read with a space before them. NULL and empty texts, and those that
    the tokens of one kind don't spell, have zeros and no groups. Models are
    files on the driver, by default in the folder that TOKENIZER_DIR names.
    Rows may repeat; input columns named like the new ones are replaced.
    """
    spark = docs.sparkSession
    models = _shared(spark, byte_model, BYTE_MODEL), _shared(spark, piece_model, PIECE_MODEL)
    shared = spark.sparkContext.broadcast(count_links(docs, text, models))

    @F.pandas_udf(FOUND)
    def aligned(texts: pd.Series) -> pd.DataFrame:
        (levels, known, count, highest), batch = shared.value, Batch(_aligner(*models), texts.tolist())
        words, links = batch.words, batch.words.links
        at, owners = _numbers(levels, links), np.repeat(np.arange(len(words.n_links)), words.n_links)
        # A link that only texts without tokens have is not known, and not used.
        counts = np.where((at >= 0) & (known[at] == links), count[at], 0) if len(known) else np.zeros(len(links), np.int64)
        best = counts == highest[np.minimum(links & 0xFFFFFFFF, len(highest) - 1)]
        of_word = {
            "n_a": words.n_a,
            "n_b": words.n_b,
            "n_groups": words.n_links,
            "n_links": words.n_links,
            "n_best": np.bincount(owners[best], minlength=len(words.n_links)),
            "count_sum": _sums(owners, counts, len(words.n_links)),
        }
        out = pd.DataFrame(0, index=texts.index, columns=list(of_word), dtype="int64")
        for name, values in of_word.items():
            out.loc[batch.sizes > 0, name] = batch.sum(values)
        out.loc[~batch.has] = 0
        groups, ends = list(map(_aligner(*models).groups(words).__getitem__, batch.at.tolist())), np.cumsum(batch.sizes).tolist()
        out["groups"] = [";".join(groups[end - n : end]) if ok else "" for end, n, ok in zip(ends, batch.sizes.tolist(), batch.has.tolist())]
        return out

    new = [c.split()[0] for c in FOUND.split(", ")]
    kept = [c for c in docs.columns if c not in (*new, "_aligned")]
    return docs.select(*kept, aligned(F.col(text)).alias("_aligned")).select(*kept, *[f"_aligned.{c}" for c in new])


def document_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The alignment of every document, its groups as a digest."""
    found = align_tokenizers(tables.read(spark, tables_dir, "documents").select("doc_id", "text"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", digest.alias("groups_sha256"))
