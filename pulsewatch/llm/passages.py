"""Passages that repeat across documents: MinHash banding of paragraphs, verified exactly.

Long paragraphs are compared as sets of 5-word shingles. MinHash signatures are
cut into bands; the number of bands follows from the similarity and recall
asked for. Paragraphs that collide in a band are verified by exact Jaccard
similarity, and connected components of the verified pairs decide what goes:
the first occurrence stays, the others are removals. Runs of equal words in
text that differs otherwise are found by winnowed hashes, whatever its lines.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain
from math import ceil, log

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsewatch.llm import tables
from pulsewatch.operators.graph import connected_components
from pulsewatch.session import Workspace, ship_by_value, store

ship_by_value(__name__)

SHINGLE = 5
ROWS = 4  # hashes of a band
RUN = 40  # words of a run that is looked up
SHARED = 50  # equal words in a row that are always found
BLOCK = 1 << 17  # hashes of shingles held at once, or those of one document
SIZE_STEP = 1.5  # ratio of the sizes of difference lists that are told apart
PACK = 1 << 17  # characters of short texts that are read together
MIX = np.uint64(0x9E3779B97F4A7C15)  # an odd factor that keeps the order of words in a shingle


def bands_for(similarity: float, recall: float = 0.999, rows: int = ROWS) -> int:
    """The fewest bands in which two sets of this similarity collide with this probability."""
    return ceil(log(1 - recall) / log(1 - similarity**rows))


def shingles(text: str) -> np.ndarray:
    """Distinct hashes of the 5-word shingles, in lower case; a shorter text is one shingle."""
    words = np.array([xxhash.xxh64_intdigest(w) for w in text.encode("utf-8", "replace").lower().split()], np.uint64)
    grams = np.zeros(max(len(words) - SHINGLE + 1, 1), np.uint64)
    for i in range(min(SHINGLE, len(words))):
        grams = grams * MIX + words[i : i + len(grams)]
    return np.unique(grams)


def hash_family(bands: int) -> np.ndarray:
    """Odd factors and shifts of the hash functions that all bands need."""
    return np.random.default_rng(1).integers(1, 1 << 31, (2, bands * ROWS), dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def signatures(words: np.ndarray, starts: np.ndarray, ends: np.ndarray, family: np.ndarray) -> np.ndarray:
    """One digest per band of minimum hashes, for each of the paragraphs that start and end at these words."""
    if not len(starts):
        return np.empty((0, family.shape[1] // ROWS), np.int64)
    grams = np.zeros(len(words) - SHINGLE + 2, np.uint64)  # one more, so that each end is a place
    for i in range(SHINGLE):
        grams[:-1] = grams[:-1] * MIX + words[i : i + len(grams) - 1]
    grams = ((grams ^ grams >> np.uint64(31)) * MIX >> np.uint64(32)).astype(np.uint32)
    bounds, least = np.stack([starts, ends - SHINGLE + 1], 1).ravel(), []
    step = max(BLOCK // len(grams), 1)
    for i in range(0, family.shape[1], step):
        factor, shift = family[:, i : i + step, None]
        mixed = grams * factor
        mixed += shift
        least.append(np.minimum.reduceat(mixed, bounds, axis=1)[:, ::2])
    rows = np.concatenate(least).astype(np.uint64).reshape(-1, ROWS, len(starts))
    digest = np.arange(1, len(rows) + 1, dtype=np.uint64)[:, None] * MIX
    for i in range(ROWS):
        digest = (digest ^ digest >> np.uint64(29)) * MIX + rows[:, i]
    return (digest ^ digest >> np.uint64(32)).T.view(np.int64)


def _with_texts(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Add the texts ``a`` and ``b`` of both ends to pairs (src, dst)."""
    a = texts.select(F.col("paragraph_key").alias("src"), F.col("paragraph").alias("a"))
    b = texts.select(F.col("paragraph_key").alias("dst"), F.col("paragraph").alias("b"))
    return pairs.distinct().join(a, "src").join(b, "dst")


def _verified(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """The pairs (src, dst) whose texts are similar enough."""

    @F.pandas_udf("double")
    def jaccard(a: pd.Series, b: pd.Series) -> pd.Series:
        once = {x: shingles(x) for x in {*a, *b}}
        made = [(once[x], once[y]) for x, y in zip(a, b)]
        shared = [len(np.intersect1d(x, y, assume_unique=True)) for x, y in made]
        return pd.Series([n / (len(x) + len(y) - n) for n, (x, y) in zip(shared, made)], dtype="float64")

    both = _with_texts(pairs, texts).withColumn("similarity", jaccard("a", "b"))
    return both.where(F.col("similarity") >= similarity).select("src", "dst")


def _differ_alike(members: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """Pairs (src, dst) of different groups that may be similar, among members (src, dst, group) compared with a text ``src``.

    Sets of n and m shingles have similarity s if at most (n + m)(1 - s) / (1 + s)
    shingles are in only one of them. So if two members are similar, they differ
    from ``src`` in shingles that they have in common, or so little that both are
    similar to it and in its group. How many they must have in common follows
    from how many there are; with the rarest first, one of them is then among the
    first of both. Edits of one text at different places have none, so a
    large group of near copies is not compared with itself.
    """

    @F.pandas_udf("n int, differ array<long>")
    def compare(a: pd.Series, b: pd.Series) -> pd.DataFrame:
        once = {x: shingles(x) for x in {*a, *b}}
        differ = [np.setxor1d(once[x], once[y], assume_unique=True).view(np.int64) for x, y in zip(a, b)]
        return pd.DataFrame({"n": [len(once[y]) for y in b], "differ": differ})

    found = _with_texts(members, texts).select("src", "dst", "group", compare("a", "b").alias("x"))
    found = store(found.select("src", "dst", "group", "x.*"), "passage-differences")
    single = found.select("src", "dst", "group", "n", F.size("differ").alias("size"), F.explode("differ").alias("shingle"))
    spread = single.groupBy("src", "shingle").agg(F.min("group").alias("low"), F.max("group").alias("high"), F.count(F.lit(1)).alias("times"))
    shared = single.join(spread.where("low < high").select("src", "shingle", "times"), ["src", "shingle"])
    ordered = F.sort_array(F.collect_list(F.struct("times", "shingle")))["shingle"]
    held = shared.groupBy("src", "dst", "group", "n", "size").agg(ordered.alias("shared"))

    # Members are listed by their shingles and by the sizes, in steps, of both lists of differences.
    unlike = (1 - similarity) / (1 + similarity)
    most = unlike * (1 + 1 / similarity) * F.col("n")  # differences from a similar set, which may be larger
    step = lambda size: F.floor(F.log(SIZE_STEP, size))
    alone = F.col("size") - F.size("shared")  # come first, as no other group has them

    def firsts(other: Column) -> Column:
        common = F.greatest(F.ceil((F.col("size") + F.pow(F.lit(SIZE_STEP), other) - most) / 2 - 1e-6), F.lit(1))
        listed = F.slice("shared", 1, F.greatest(F.col("size") - common + 1 - alone, F.lit(0)).cast("int"))
        return F.transform(listed, lambda x, i: F.struct(other.alias("other"), x.alias("shingle"), (alone + i).alias("at")))

    others = F.sequence(step(F.greatest(F.col("size") - most, F.lit(1))), step(F.col("size") + most))
    lists = held.select("src", "dst", "group", "n", "size", step(F.col("size")).alias("own"), F.explode(F.flatten(F.transform(others, firsts))).alias("x"))
    lists = store(lists.select("src", "dst", "group", "n", "size", "own", "x.*"), "passage-differences")
    a, b = lists.alias("a"), lists.alias("b")
    same = [F.col(f"a.{x}") == F.col(f"b.{y}") for x, y in (("src", "src"), ("shingle", "shingle"), ("own", "other"), ("other", "own"))]
    common = (F.col("a.size") + F.col("b.size") - unlike * (F.col("a.n") + F.col("b.n"))) / 2 - 1e-6
    early = (F.col("a.at") <= F.col("a.size") - common) & (F.col("b.at") <= F.col("b.size") - common)
    alike = F.least("a.n", "b.n") >= F.greatest("a.n", "b.n") * similarity - 1e-6
    met = a.join(b, [*same, F.col("a.group") < F.col("b.group"), early, alike])
    return met.select(F.col("a.dst").alias("src"), F.col("b.dst").alias("dst"))


def similar_paragraphs(signed: DataFrame, read_texts: Callable[[DataFrame], DataFrame], similarity: float = 0.8) -> DataFrame:
    """Components (vertex, component) of similar texts among distinct (paragraph_key, bands).

    ``read_texts`` gives the (paragraph_key, paragraph) of the keys that it is
    handed; only texts that collide in a band are asked for. All members of a
    band's bucket are first compared with its most central one, which collides
    with the most others; this joins most groups of copies. Members still in
    different components are compared with each other if they differ from the
    central one in the same shingles, as all similar pairs do.
    """
    spark = signed.sparkSession
    members = signed.select("paragraph_key", F.explode("bands").alias("band"))
    members = members.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("band")))
    met = store(members.where("n > 1"), "passage-buckets")
    texts = read_texts(met.select("paragraph_key").distinct())
    central = met.groupBy("paragraph_key").agg(F.sum("n").alias("met"))
    hubs = met.join(central, "paragraph_key").groupBy("band").agg(F.max(F.struct("met", "paragraph_key"))["paragraph_key"].alias("src"))
    star = met.join(hubs, "band").where("src <> paragraph_key").select("src", F.col("paragraph_key").alias("dst"))
    star = store(star.distinct(), "passage-stars")
    groups = store(connected_components(spark, store(_verified(star, texts, similarity), "passage-links")), "passage-groups")
    placed = star.join(groups.withColumnRenamed("vertex", "dst"), "dst", "left").select("src", "dst", F.coalesce("component", "dst").alias("group"))
    split = placed.groupBy("src").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high").select("src")
    rest = _differ_alike(placed.join(split, "src"), texts, similarity)
    more = store(_verified(rest, texts, similarity), "passage-links")
    if more.isEmpty():
        return groups
    return connected_components(spark, more.unionByName(groups.select(F.col("vertex").alias("src"), F.col("component").alias("dst"))))


def winnow(words: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and hashes of chosen runs of RUN words: any SHARED words in a row that two texts share hold a common choice.

    ``text`` numbers the text of each word; no run reaches from one into the next.
    """
    if len(words) < SHARED:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    runs, width = words, 1
    while width < RUN:  # a run's hash, from those of its two ends
        step = min(width, RUN - width)
        runs = (runs[:-step] * MIX + (runs[step:] ^ runs[step:] >> np.uint64(31))) * MIX
        width += step
    # The place of the least hash in each span of runs, from spans of half the width.
    at, width = np.arange(len(runs)), 1
    while width <= SHARED - RUN:
        step = min(width, SHARED - RUN + 1 - width)
        at = np.where(runs[at[:-step]] <= runs[at[step:]], at[:-step], at[step:])
        width += step
    at = np.unique(at[text[: len(at)] == text[SHARED - 1 :]])
    return at, runs[at].view(np.int64)


def packs(rows: pd.Series, texts: pd.Series) -> Iterator[tuple[np.ndarray, list[list[bytes]]]]:
    """Texts cut into lines, in lower case, some at a time: numpy takes as long for a short array as for a longer one."""
    held, lines, size = [], [], 0
    for row, text in zip(rows, texts):
        held.append(row)
        lines.append(text.lower().encode("utf-8", "replace").split(b"\n"))
        size += len(text)
        if size > PACK:
            yield np.array(held), lines
            held, lines, size = [], [], 0
    if held:
        yield np.array(held), lines


def scan(docs: DataFrame, family: np.ndarray, exact_words: int, min_words: int) -> DataFrame:
    """Read each (row, text) once: all that later steps need of it, as numbers.

    One row for each line of at least ``exact_words`` words (``line``,
    ``n_words``, ``paragraph_key`` and, from ``min_words`` on, ``bands``), and
    one for each text of at least SHARED words: the first word of each line and
    the one after its last (``starts``, ``ends``), and the chosen runs (``at``,
    ``run``) with the line in which each begins.
    """

    def read_lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            lines, texts = [], []
            for rows, cut in packs(b["row"], b["text"]):
                split = [x.split() for text in cut for x in text]
                sizes = np.array([len(x) for x in split])
                ends = np.cumsum(sizes)
                starts = ends - sizes
                words = np.fromiter(map(xxhash.xxh64_intdigest, chain.from_iterable(split)), np.uint64, ends[-1])
                after = np.cumsum([len(text) for text in cut])  # the line after each text
                first = np.r_[0, after[:-1]]
                text = np.repeat(np.arange(len(cut)), after - first)
                signed, kept = np.flatnonzero(sizes >= min_words), np.flatnonzero(sizes >= exact_words)
                bands = dict(zip(signed.tolist(), signatures(words, starts[signed], ends[signed], family)))
                keys = [xxhash.xxh64_intdigest(words[i:j].tobytes()) for i, j in zip(starts[kept].tolist(), ends[kept].tolist())]
                found = {"row": rows[text[kept]], "line": kept - first[text[kept]], "n_words": sizes[kept], "paragraph_key": np.array(keys, np.uint64).view(np.int64)}
                lines.append(pd.DataFrame(found).assign(bands=[bands.get(i) for i in kept.tolist()]))
                at, run = winnow(words, np.repeat(text, sizes))
                line = np.searchsorted(starts, at, "right") - 1
                borders = np.searchsorted(text[line], np.arange(len(cut) + 1))
                for i in np.flatnonzero(np.diff(borders)).tolist():
                    mine, own, origin = slice(*borders[i : i + 2]), slice(first[i], after[i]), starts[first[i]]
                    texts.append((rows[i], starts[own] - origin, ends[own] - origin, at[mine] - origin, run[mine], line[mine] - first[i]))
            if lines:
                yield pd.concat(lines).assign(starts=None, ends=None, at=None, run=None, run_line=None)
            layout = pd.DataFrame(texts, columns=["row", "starts", "ends", "at", "run", "run_line"])
            yield layout.assign(line=None, n_words=None, paragraph_key=None, bands=None)

    kinds = "row long, line int, n_words long, paragraph_key long, bands array<long>, starts array<long>, ends array<long>, at array<long>, run array<long>, run_line array<long>"
    return tables.small_batches(docs.select("row", F.coalesce("text", F.lit("")).alias("text"))).mapInPandas(read_lines, kinds)


def texts_of(docs: DataFrame, places: DataFrame) -> DataFrame:
    """The (paragraph_key, paragraph) that stand at these (paragraph_key, row, line)."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            made = []
            for text, wanted in zip(b["text"], b["wanted"]):
                lines = text.lower().split("\n")
                made += [(x["paragraph_key"], lines[x["line"]]) for x in wanted]
            yield pd.DataFrame(made, columns=["paragraph_key", "paragraph"])

    wanted = places.groupBy("row").agg(F.collect_list(F.struct("paragraph_key", "line")).alias("wanted"))
    return tables.small_batches(docs.join(wanted, "row").select("text", "wanted")).mapInPandas(cut, "paragraph_key long, paragraph string")


def shared_runs(docs: DataFrame, scanned: DataFrame, gone: DataFrame) -> DataFrame:
    """Runs of at least SHARED equal words that stand in two places, over line ends too.

    Takes (row, doc_id), what ``scan`` found and the lines (row, line) that are
    removed as a whole. A run that reaches into those counts as an earlier copy
    only for places that lose the same words anyway. Columns: ``place``,
    ``from_word``, ``n_words``, ``first`` (the earliest copy) and ``removed``,
    one row per line.
    """

    def weigh(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names, bits = ["row", "at", "line", "last", "run", "lost"], np.int64(1) << np.arange(RUN)
        for b in batches:
            made = [[np.empty(0, np.int64)] * len(names)]
            for row, starts, ends, at, run, gone in zip(b["row"], b["starts"], b["ends"], b["at"], b["run"], b["gone"]):
                lost = np.zeros(len(at), np.int64)
                if gone is not None:
                    words = np.zeros(ends[-1], bool)
                    for i in gone:
                        words[starts[i] : ends[i]] = True
                    lost = np.lib.stride_tricks.sliding_window_view(words, RUN)[at] @ bits
                line, last = (np.searchsorted(starts, x, "right") - 1 for x in (at, at + RUN - 1))
                made.append([np.full(len(at), row), at, line, last, run, lost])
            found = pd.DataFrame({name: np.concatenate(x) for name, x in zip(names, zip(*made))})
            yield found[found["lost"] != bits.sum()]

    def repeated(runs: DataFrame) -> DataFrame:
        spot = F.xxhash64("row", "line")
        often = runs.groupBy("run").agg(F.min(spot).alias("low"), F.max(spot).alias("high")).where("low < high")
        return runs.join(often.select("run"), "run")

    whole = scanned.where("at is not null")
    runs = whole.select("row", F.explode(F.arrays_zip("at", "run", "run_line")).alias("x")).select("row", "x.at", "x.run", F.col("x.run_line").alias("line"))
    runs = repeated(runs).groupBy("row").agg(F.collect_list(F.struct("at", "run")).alias("runs"))
    lost = gone.groupBy("row").agg(F.collect_list("line").alias("gone"))
    runs = whole.select("row", "starts", "ends").join(runs, "row").join(lost, "row", "left").select("row", "starts", "ends", "runs.at", "runs.run", "gone")
    runs = store(tables.small_batches(runs).mapInPandas(weigh, "row long, at long, line long, last long, run long, lost long"), "passage-runs")
    place = F.struct("doc_id", "row", F.col("line").cast("int").alias("line"))
    met = repeated(runs).join(docs.select("row", "doc_id"), "row").withColumn("place", place)
    met = store(met.drop("doc_id"), "passage-runs")
    firsts = met.groupBy("run", "lost").agg(F.min("place").alias("place")).groupBy("run").agg(F.collect_list(F.struct("place", "lost")).alias("firsts"))
    earlier = F.filter("firsts", lambda x: (x["place"] < F.col("place")) & (x["lost"].bitwiseAND(F.bitwise_not("lost")) == 0))
    held = met.join(firsts, "run").withColumn("first", F.array_min(F.transform(earlier, lambda x: x["place"])))
    held = held.select("row", "at", F.explode(F.sequence("line", "last")).alias("line"), F.coalesce("first", "place").alias("first"), F.col("first").isNotNull().alias("removed"))
    # The part of each run in each of its lines.
    lines = whole.select("row", F.posexplode(F.arrays_zip("starts", "ends")).alias("line", "x")).select("row", F.col("line").cast("long").alias("line"), "x.*")
    held = held.join(lines.where("starts < ends"), ["row", "line"]).join(gone, ["row", "line"], "left_anti")
    held = held.withColumn("from", F.greatest("at", "starts") - F.col("starts")).withColumn("to", F.least(F.col("at") + RUN, "ends") - F.col("starts"))
    # Words of a run that stood earlier go; a first occurrence that overlaps one of those is not listed beside it.
    line = Window.partitionBy("row", "line")
    before = F.max(F.when(F.col("removed"), F.col("to"))).over(line.orderBy("from"))
    after = F.min(F.when(F.col("removed"), F.col("from"))).over(line.orderBy(F.desc("from")))
    near = F.coalesce(before > F.col("from"), F.lit(False)) | F.coalesce(after < F.col("to"), F.lit(False))
    held = held.withColumn("near", near).where(F.col("removed") | ~F.col("near"))
    along = Window.partitionBy("row", "line", "removed").orderBy("from", "to")
    reached = F.max("to").over(along.rowsBetween(Window.unboundedPreceding, -1))
    held = held.withColumn("starts", F.coalesce(F.col("from") > reached, F.lit(True)).cast("int")).withColumn("part", F.sum("starts").over(along))
    found = held.groupBy("row", "line", "removed", "part").agg(F.min("first").alias("first"), F.min("from").alias("from_word"), (F.max("to") - F.min("from")).alias("n_words"))
    return found.join(docs.select("row", "doc_id"), "row").select(place.alias("place"), "from_word", "n_words", "first", "removed")


def repeated_passages(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_words: int = 30, similarity: float = 0.8, exact_words: int = 8, recall: float = 0.999
) -> DataFrame:
    """Every occurrence of a passage that repeats exactly or nearly, within or across documents.

    Columns: ``doc_id``, ``line`` and ``from_word`` (both from 0), ``n_words``,
    ``first_doc_id`` and ``first_line`` (the occurrence that stays, the same for
    a whole group) and ``removed``. Passages are paragraphs and runs of 50 equal
    words or more in the rest of the text, of which up to 10 words at each end may
    be missing; some runs of 40 to 49 words are found too. Paragraphs are lines: those of at
    least ``min_words`` words (5 or more) repeat if they are similar, those of
    at least ``exact_words`` if their words are equal but for upper case. A run
    may extend over lines of any length and has one row for each. Documents
    without any have no rows; NULL ids sort first.
    """
    spark = docs.sparkSession
    with Workspace(spark) as work:
        with Workspace(spark) as early:
            # Ids may repeat: each row has a number of its own, stored so that it stays the same.
            numbered = docs.select(F.monotonically_increasing_id().alias("row"), F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
            numbered = early.store(numbered, "passage-documents")
            ids = work.store(numbered.select("row", "doc_id"), "passage-ids")
            family = hash_family(bands_for(similarity, recall))
            scanned = work.store(scan(numbered, family, min(exact_words, min_words), min_words), "passage-scan")
            lines = scanned.where("line is not null")

            def read_texts(keys: DataFrame) -> DataFrame:
                one = lines.join(keys, "paragraph_key").groupBy("paragraph_key").agg(F.min(F.struct("row", "line")).alias("x"))
                return early.store(texts_of(numbered, one.select("paragraph_key", "x.*")), "passage-texts")

            signed = lines.where("bands is not null").select("paragraph_key", "bands").dropDuplicates(["paragraph_key"])
            groups = store(similar_paragraphs(early.store(signed, "passage-bands"), read_texts, similarity), "passage-groups")
        place = F.struct("doc_id", "row", "line")
        placed = lines.join(ids, "row").select(place.alias("place"), "n_words", "paragraph_key")
        placed = placed.join(groups.withColumnRenamed("vertex", "paragraph_key"), "paragraph_key", "left")
        placed = placed.withColumn("group", F.coalesce("component", "paragraph_key"))
        firsts = placed.groupBy("group").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
        whole = placed.join(firsts, "group").withColumn("removed", F.col("place") != F.col("first"))
        columns = ["place", "from_word", "n_words", "first", "removed"]
        whole = work.store(whole.withColumn("from_word", F.lit(0).cast("long")).select(columns), "passages-found")
        found = whole.unionByName(shared_runs(ids, scanned, whole.where("removed").select("place.row", "place.line"))).select(
            "place.doc_id", "place.line", "from_word", "n_words", F.col("first.doc_id").alias("first_doc_id"), F.col("first.line").alias("first_line"), "removed"
        )
        return store(found, "passages")


def document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated passages in the documents of the corpus."""
    return repeated_passages(tables.read(spark, tables_dir, "documents"))
