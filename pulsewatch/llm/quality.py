"""Quality rules whose limits follow the data: quantile sketches per language and source.

A fixed cutoff ("at most 10 % symbols") is wrong for some language or source.
Here every document is measured once; mergeable KLL quantile sketches describe
how each measure is distributed among the usable documents of one language and
source; and a document is rejected where it lies far outside that distribution
(Tukey's fences). Everything runs in the JVM as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsewatch.llm import tables
from pulsewatch.session import store

WORD_BREAK = r"[\x20\x09-\x0D]+"
WHITE_SPACE = "\x20\t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
WINDOW = 8  # words of a window that counts as repeated text

# Each measure with the smallest spread its limits assume: differences below it
# are noise, also in a source whose documents are all alike.
MEASURES = {
    "symbol_share": ("try_divide(n_symbols, word_chars)", 0.02),
    "capital_share": ("try_divide(n_capitals, word_chars)", 0.05),
    "dup_line_share": ("try_divide(n_dup_lines, n_lines)", 0.1),
    "repeat_share": ("try_divide(n_repeat_words, n_words)", 0.1),
    "word_length": ("try_divide(word_chars, n_words)", 1.0),
}
TWO_SIDED = ["word_length"]


def split_words(text: Column) -> Column:
    """Words between ASCII white space; other spaces are part of a word."""
    return F.array_remove(F.split(text, WORD_BREAK), "")


def _without(text: Column, chars: str) -> Column:
    return F.length(F.translate(text, chars, ""))


def measure(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Counts per document, beside the columns ``keep`` (all by default).

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_capitals`` (A-Z), ``n_lines`` and ``n_dup_lines`` (lines with a word,
    and those equal to an earlier one), ``n_repeat_words`` (words inside
    8-word windows that occur twice or more in the text, the first occurrence
    included) and ``base_failed``. A NULL text counts as empty. Input columns
    of the same names are replaced.
    """
    made = ["n_words", "word_chars", "n_symbols", "n_capitals", "n_lines", "n_dup_lines", "n_repeat_words", "base_failed"]
    kept = [c for c in (docs.columns if keep is None else keep) if c not in made]
    long = lambda c: c.cast("long")
    t = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(F.col("_t"), "\n"), lambda x: F.length(F.translate(x, WHITE_SPACE, "")) > 0)
    d = docs.select(*kept, t.alias("_t")).select("*", split_words(F.col("_t")).alias("_w"), lines.alias("_l"))
    d = d.select(
        *kept,
        long(F.size("_w")).alias("n_words"),
        long(_without(F.col("_t"), WHITE_SPACE)).alias("word_chars"),
        long(F.length("_t") - _without(F.col("_t"), SYMBOLS)).alias("n_symbols"),
        long(F.length("_t") - _without(F.col("_t"), CAPITALS)).alias("n_capitals"),
        long(F.size("_l")).alias("n_lines"),
        long(F.size("_l") - F.size(F.array_distinct("_l"))).alias("n_dup_lines"),
        F.transform("_w", lambda w: F.xxhash64(w)).alias("_h"),
    )
    # Digests of 1, then 2, 4 and 8 words from each position on.
    others = [c for c in d.columns if c != "_h"]
    joined = lambda step: F.transform("_h", lambda h, i: F.xxhash64(h, F.get("_h", i + step)))
    for step in (1, 2, 4):
        d = d.select(*others, joined(step).alias("_h"))
    whole = F.slice("_h", F.lit(1), F.greatest(F.size("_h") - (WINDOW - 1), F.lit(0)))
    d = d.select(*others, whole.alias("_h"))
    # Only texts with a repeated window are sorted: equal windows then stand side by side.
    at = F.sort_array(F.transform("_h", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    some = F.size(F.array_distinct("_h")) < F.size("_h")
    d = d.select(*others, F.when(some, at).alias("_s"))
    same = lambda x, k: (x["h"] == F.get("_s", k - 1)["h"]) | (x["h"] == F.get("_s", k + 1)["h"])
    d = d.select(*others, F.sort_array(F.transform(F.filter("_s", same), lambda x: x["i"])).alias("_s"))
    reach = F.transform("_s", lambda i, k: F.coalesce(F.least(F.get("_s", k + 1) - i, F.lit(WINDOW)), F.lit(WINDOW)))
    covered = F.coalesce(F.aggregate(reach, F.lit(0), lambda a, b: a + b), F.lit(0))
    d = d.select(*others, long(covered).alias("n_repeat_words"))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return d.withColumn("base_failed", failed)


def limits(measured: DataFrame, group: list[str], min_docs: int = 200, reach: float = 3.0, k: int = 400) -> DataFrame:
    """Lower and upper limit of every measure for each ``group`` (language, source).

    The limits lie ``reach`` interquartile ranges outside the quartiles. A
    group of fewer than ``min_docs`` documents takes those of its first column
    (the language), whose sketch is merged from the sketches of its groups.
    """
    usable = measured.where(~F.col("base_failed"))
    sketch = [F.kll_sketch_agg_double(F.expr(x), k).alias(m) for m, (x, _) in MEASURES.items()]
    by_group = usable.groupBy(*group).agg(F.count(F.lit(1)).alias("n"), *sketch)
    first = group[0]
    merged = [F.kll_merge_agg_double(m, k).alias(f"all_{m}") for m in MEASURES]
    by_first = by_group.groupBy(F.col(first).alias("_first")).agg(*merged)
    both = by_group.join(by_first, F.col(first).eqNullSafe(F.col("_first")))
    found = []
    for m, (_, least) in MEASURES.items():
        own = F.when(F.col("n") >= min_docs, F.col(m)).otherwise(F.col(f"all_{m}"))
        q1, q3 = (F.kll_sketch_get_quantile_double(own, F.lit(q)) for q in (0.25, 0.75))
        room = reach * F.greatest(q3 - q1, F.lit(least))
        found += [(q3 + room).alias(f"{m}_max")] + ([(q1 - room).alias(f"{m}_min")] if m in TWO_SIDED else [])
    return both.select(*[F.col(g).alias(f"_{g}") for g in group], *found)


def judge(docs: DataFrame, text: str = "text", group: tuple[str, str] = ("lang", "source"), keep: list[str] | None = None,
          min_docs: int = 200) -> DataFrame:
    """Every document with its counts and ``kept``: false if ``base_failed`` or beyond a limit of its group.

    NULL languages and sources are groups of their own. An empty table gives
    an empty result; repeated rows are judged alike.
    """
    columns = list(docs.columns if keep is None else keep)
    measured = store(measure(docs, text, [*columns, *[g for g in group if g not in columns]]), "quality")
    # A stored table has a known size, so Spark broadcasts it only while it is small.
    bounds = store(limits(measured, list(group), min_docs), "quality-limits")
    fits = F.lit(True)
    for m, (x, _) in MEASURES.items():
        fits = fits & F.coalesce(F.expr(x) <= F.col(f"{m}_max"), F.lit(True))
        if m in TWO_SIDED:
            fits = fits & F.coalesce(F.expr(x) >= F.col(f"{m}_min"), F.lit(True))
    same = [F.col(g).eqNullSafe(F.col(f"_{g}")) for g in group]
    judged = measured.join(bounds, same, "left").withColumn("kept", F.when(F.col("base_failed"), False).otherwise(fits))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judged.select(*[c for c in columns if c not in counts], *counts)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict for every document of the corpus."""
    return judge(tables.read(spark, tables_dir, "documents"), keep=["doc_id"])
