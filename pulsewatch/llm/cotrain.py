"""Quality classifier by co-training: one model reads the text, the other only the metadata.

Both start from the labelled documents. In every round each model labels the
unlabelled documents that it is sure about, and the other one learns from
them. Labelled documents kept aside then calibrate the two views together, and
all documents get the combined score.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsewatch.llm import tables
from pulsewatch.session import store

VIEWS = {"text_view": 1 << 14, "page_view": 1 << 10}  # with the number of hashed features
SURE = 0.95
TRAINING_PARTS = 8  # the training set is bounded; every part sends a whole gradient in each iteration


def _text_terms(text: Column) -> Column:
    """Words, their shapes (``word***`` gives ``a***``) and how varied the words are."""
    words = lambda t: F.array_distinct(F.split(t, r"\s+"))
    shapes = F.transform(words(F.regexp_replace(text, r"\p{L}+", "a")), lambda s: F.concat(F.lit("shape "), s))
    upper = F.regexp_count(text, F.lit(r"\p{Lu}{2}")) * 20 > F.length(text)
    varied = F.size(words(text)) * 40 / (F.length(text) + 1)
    extra = F.array(F.concat(F.lit("upper "), upper.cast("string")), F.concat(F.lit("varied "), F.least(F.floor(varied), F.lit(8)).cast("string")))
    return F.concat(words(F.lower(text)), shapes, extra)


def with_views(docs: DataFrame, text: str, metadata: list[str]) -> DataFrame:
    """Add one vector of hashed features for each view."""
    t = F.coalesce(F.col(text), F.lit(""))
    named = [F.concat(F.lit(f"{c} "), F.coalesce(F.col(c).cast("string"), F.lit("none"))) for c in metadata]
    named.append(F.concat(F.lit("length "), F.floor(F.log2(F.length(t) + F.lit(1.0)) * 2).cast("string")))
    out = docs.withColumns({"_text_view": _text_terms(t), "_page_view": F.array(*named)})
    for view, size in VIEWS.items():
        out = HashingTF(inputCol=f"_{view}", outputCol=view, numFeatures=size, binary=True).transform(out)
    return out.drop("_text_view", "_page_view")


def _sample(ids: DataFrame, n: int) -> DataFrame:
    """At most n rows, always the same ones."""
    return store(ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(n), "cotrain-sample")


def _chance(model: LogisticRegressionModel, df: DataFrame, view: str, into: str) -> DataFrame:
    m = model.copy().setFeaturesCol(view).setPredictionCol("").setRawPredictionCol("").setProbabilityCol("_p")
    return m.transform(df).withColumn(into, F.get(vector_to_array("_p"), F.lit(1))).drop("_p")


def _log_odds(df: DataFrame) -> DataFrame:
    bounded = [F.least(F.greatest(F.col(c), F.lit(1e-6)), F.lit(1 - 1e-6)) for c in ("text_score", "page_score")]
    return df.withColumn("_odds", array_to_vector(F.array(*[F.ln(p / (1 - p)) for p in bounded])))


def score_documents(docs: DataFrame, labels: DataFrame, text: str = "text", metadata: tuple[str, ...] = ("lang", "source"),
                    rounds: int = 2, max_labelled: int = 20_000, max_unlabelled: int = 20_000) -> DataFrame:
    """(doc_id, text_score, page_score, score, kept) for every document; ``kept`` from a score of one half.

    ``labels`` has ``doc_id`` and ``good`` (0 or 1). The models learn from at
    most ``max_labelled`` labelled documents, a fifth of them for calibration,
    and ``max_unlabelled`` others; all documents are scored. NULL texts count
    as empty. Without labels of both kinds scores are NULL and all are kept.
    """
    keep = [F.col(c) for c in dict.fromkeys(["doc_id", text, *metadata])]
    docs = docs.select(*keep)
    known = _sample(labels.where("doc_id IS NOT NULL AND good IS NOT NULL").select("doc_id", F.col("good").cast("double").alias("label")), max_labelled)
    others = _sample(docs.where("doc_id IS NOT NULL").select("doc_id").join(known, "doc_id", "left_anti"), max_unlabelled)
    chosen = with_views(docs.join(known.unionByName(others.withColumn("label", F.lit(None).cast("double"))), "doc_id"), text, list(metadata))
    chosen = store(chosen.select("doc_id", "label", *VIEWS).withColumn("aside", F.pmod(F.xxhash64("doc_id"), F.lit(5)) == 0), "cotrain-features")
    labelled = chosen.where("label IS NOT NULL")
    kinds = [labelled.where(part).select("label").distinct().count() for part in ("aside", "NOT aside")]
    if min(kinds) < 2:
        nothing = [F.lit(None).cast("double").alias(c) for c in ("text_score", "page_score", "score")]
        return docs.select("doc_id", *nothing, F.lit(True).alias("kept"))

    learner = LogisticRegression(maxIter=30, regParam=0.01)
    seed, pool = labelled.where("NOT aside"), chosen.where("label IS NULL")
    given = {view: seed for view in VIEWS}
    models: dict[str, LogisticRegressionModel] = {}
    for turn in range(rounds + 1):
        models = {v: learner.copy().setFeaturesCol(v).fit(given[v].select(v, "label").coalesce(TRAINING_PARTS)) for v in VIEWS}
        if turn < rounds:
            for teacher, pupil in zip(VIEWS, reversed(VIEWS)):
                sure = _chance(models[teacher], pool, teacher, "_s").where((F.col("_s") >= SURE) | (F.col("_s") <= 1 - SURE))
                given[pupil] = seed.unionByName(sure.withColumn("label", F.round("_s")).drop("_s"))

    def both(df: DataFrame) -> DataFrame:
        return _log_odds(_chance(models["page_view"], _chance(models["text_view"], df, "text_view", "text_score"), "page_view", "page_score"))

    calibration = LogisticRegression(featuresCol="_odds", regParam=0.001).fit(both(labelled.where("aside")).select("_odds", "label"))
    scored = _chance(calibration, both(with_views(docs, text, list(metadata))), "_odds", "score")
    return scored.select("doc_id", "text_score", "page_score", "score", (F.col("score") >= 0.5).alias("kept"))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document; good ones are of high quality and not toxic."""
    good = F.when(F.col("quality").isNotNull(), ((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)).cast("int"))
    labels = tables.read(spark, tables_dir, "labels").select("doc_id", good.alias("good"))
    return score_documents(tables.read(spark, tables_dir, "documents"), labels)
