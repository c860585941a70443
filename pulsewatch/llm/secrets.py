"""Secret scans: candidates by pattern, false positives removed by a random forest.

Long strings without spaces are candidates, and so is whatever is assigned to
the name of a credential or stands as the password in a url. Most are harmless:
checksums, identifiers, paths, long words. A random forest trained on labelled
findings tells them apart by length, changes between kinds of characters, words
inside, path signs and the words before.
"""

from __future__ import annotations

import base64
import random
import re
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsewatch.llm import tables
from pulsewatch.session import ship_by_value, store

ship_by_value(__name__)

CANDIDATE = re.compile(r"[A-Za-z0-9_+/.!@$%~-]{16,}={0,2}")
ASSIGNED = re.compile(r"[=:]+>?\s*[\"']?(?=([^\s\"']+))")
NEAR = 40  # characters before a candidate that are looked at
CREDENTIAL = "token secret password passwd pwd key apikey auth bearer credential credentials private access".split()
NAMED = re.compile(rf"(?:{'|'.join(CREDENTIAL)})[\w-]*[\"'\]]*\s*\Z", re.IGNORECASE)
IN_URL = re.compile(r"://[^\s/:@]*:(?=([^\s/@]+)@)")
URL_USER = re.compile(r"://[^\s/:@]*:\Z")
# How keys of common services look.
SERVICE = re.compile(
    r"A[KS]IA[A-Z0-9]{16}(?![A-Za-z0-9])|gh[a-z]_[A-Za-z0-9]{20}|github_pat_|glpat-|npm_[A-Za-z0-9]{20}|xox[a-z]-[A-Za-z0-9]|AIza[\w-]{30}|"
    r"[sr]k[-_][\w-]{16}|eyJ[\w-]{8,}\.eyJ"
)
HARMLESS = "commit sha sha1 sha256 md5 checksum hash digest uuid id version revision etag build file path image see url ref example".split()
DICTIONARY = (
    "about after also api app build class code com config content data default demo doc example file first from get home html http "
    "image index info internal item lib list local main model more name new node number org other page path public query release report "
    "sample server service set share site src static system table temp test text that the this time type update user util value version "
    "view web with world your"
).split()
FEATURES = ["length", "digits", "changes", "distinct", "dictionary", "path_signs", "after_path", "assigned", "credential", "harmless", "service", "upper", "signs", "in_url"]


def features(before: str, found: str) -> list[float]:
    """Numbers describing a candidate and the text before it."""
    n, low = len(found), found.lower()
    kinds = ["d" if c.isdigit() else "u" if c.isupper() else "l" if c.isalpha() else "s" for c in found]
    covered = sum(len(w) * low.count(w) for w in DICTIONARY)
    words = re.findall(r"[a-z0-9]+", before.lower())[-3:]
    return [
        float(min(n, 500)),
        sum(k == "d" for k in kinds) / n,
        sum(a != b for a, b in zip(kinds, kinds[1:])) / n,
        len(set(found)) / min(n, 64),
        min(covered / n, 1.0),
        sum(c in "/." for c in found) / n,
        float(before[-1:] in ("/", "\\", "#", "?", "&")),
        float(bool(re.search(r"[=:]\s*[\"']?$", before))),
        float(any(w in CREDENTIAL for w in words)),
        float(any(w in HARMLESS for w in words)),
        float(bool(SERVICE.match(found))),
        sum(k == "u" for k in kinds) / n,
        sum(k == "s" for k in kinds) / n,
        float(bool(URL_USER.search(before)) and "/" not in found),
    ]


def candidates(text: str) -> list[tuple[int, str]]:
    """Start and string of all that may be a secret; one may lie inside another."""
    found = {(m.start(), m[0]) for m in CANDIDATE.finditer(text)} | {(m.start(1), m[1]) for m in IN_URL.finditer(text)}
    return sorted(found | {(m.start(1), m[1]) for m in ASSIGNED.finditer(text) if NAMED.search(text, max(0, m.start() - NEAR), m.start())})


def labelled_findings(n: int = 4000, seed: int = 0) -> list[tuple[str, str, int]]:
    """(text before, candidate, 1 if a secret): a starting set, to be replaced by reviewed findings.

    All credentials in it are drawn at random in the formats of common services.
    """
    r = random.Random(seed)
    chars = lambda k, among="abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789": "".join(r.choice(among) for _ in range(k))
    hexed = lambda k: chars(k, "0123456789abcdef") if r.random() < 0.8 else chars(k, "0123456789ABCDEF")
    words = lambda k, sep: sep.join(r.choice(DICTIONARY) for _ in range(k))
    syllables = lambda k: "".join(r.choice("bcdfghklmnprstvw") + r.choice("aeiou") + r.choice(["", "", "n", "r", "s"]) for _ in range(k))
    spoken = lambda k, sep: sep.join(syllables(r.randrange(1, 5)) for _ in range(k))
    password = lambda: chars(r.randrange(8, 16), "abcdefghijkmnopqrstuvwxyzABCDEFGHJKLMNPQRSTUVWXYZ23456789!@$%~:#&*")
    services = [
        lambda: "AKIA" + chars(16, "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"), lambda: "ghp_" + chars(36), lambda: "sk-" + chars(48),
        lambda: "xoxb-" + chars(12, "0123456789") + "-" + chars(24), lambda: "AIza" + chars(35), lambda: f"eyJ{chars(17)}.eyJ{chars(r.randrange(20, 90))}.{chars(43)}",
    ]
    secrets = [
        lambda: hexed(r.choice([32, 40, 64])), lambda: chars(r.randrange(20, 60)), *services, lambda: base64.b64encode(r.randbytes(r.randrange(16, 50))).decode(),
        password, lambda: syllables(r.randrange(2, 4)) + r.choice("!@$%_-") * r.randrange(2) + str(r.randrange(10, 9999)) + r.choice(["", "!", "$"]),
    ]
    others = [
        lambda: ("commit ", hexed(40)), lambda: ("md5: ", hexed(32)), lambda: ("id = ", str(uuid.UUID(int=r.getrandbits(128)))),
        lambda: ("/", words(4, "/") + str(r.randrange(99))), lambda: (r.choice(["", "see ", "key "]), words(4, "_") + str(r.randrange(99))),
        lambda: ("https:/", "/" + words(3, ".") + "/" + chars(12)), lambda: ("", str(r.randrange(10**15, 10**20))),
        lambda: ("api key = ", "your-" + words(2, "-") + "-key-1234"), lambda: ("token: ", r.choice("x0") * 20 + "1234"), lambda: ("version ", "1.2.3-" + words(2, ".") + ".20250301"),
        lambda: (r.choice(["", "see ", "key "]), syllables(r.randrange(7, 20))), lambda: (r.choice(["", "/", "https:/"]), spoken(r.randrange(4, 9), r.choice("/-_."))),
        lambda: ("", spoken(2, ".") + "@" + spoken(2, ".") + ".com"), lambda: ("", r.choice("-_.~!/+") * r.randrange(16, 80)),
        *[lambda: ("", r.choice([str.capitalize, str.upper, str])(syllables(r.randrange(5, 14))) + r.choice(["", ".", "!!", "%%", ","]))] * 3,
        lambda: (r.choice(CREDENTIAL) + r.choice([": ", " = ", "="]), r.choice([syllables(r.randrange(1, 5)), r.choice(DICTIONARY), str(r.randrange(99))]) + r.choice(["", ".", ",", ";"])),
        lambda: ("", spoken(4, r.choice("/-_.")).upper()), lambda: (f"http://{spoken(2, '.')}:", f"{r.randrange(80, 9999)}/{spoken(4, '/')}"),
    ]
    rows = []
    for i in range(n):
        if i % 8 == 1:  # keys of services are secrets whatever stands before them
            rows.append((f"{words(3, ' ')} ", r.choice(services)() + r.choice(["", "", ".", ","]), 1))
        elif i % 8 == 3 and r.random() < 0.5:
            rows.append((f"{words(2, ' ')} {r.choice(['https', 'postgres', 'ftp'])}://{syllables(2)}:", r.choice([password, secrets[-1]])().replace("@", "!"), 1))
        elif i % 2:
            name = r.choice(CREDENTIAL)
            mark = r.choice([' = "', "=", ": ", ": '", " "])
            rows.append((f"{words(2, ' ')} {name.upper() if r.random() < 0.3 else name}{mark}", r.choice(secrets)(), 1))
        else:
            before, found = r.choice(others)()
            rows.append((f"{words(2, ' ')} {before}", found, 0))
    return rows


def train(spark: SparkSession, findings: list[tuple[str, str, int]], trees: int = 30, depth: int = 6) -> RandomForestClassificationModel:
    """A forest from labelled findings; a few thousand, as reviewed by people, pass through the driver."""
    rows = spark.createDataFrame([(features(b, f), float(y)) for b, f, y in findings], "x array<double>, label double")
    forest = RandomForestClassifier(featuresCol="v", numTrees=trees, maxDepth=depth, seed=1)
    return forest.fit(rows.select(array_to_vector("x").alias("v"), "label").coalesce(1))


def find_secrets(docs: DataFrame, model: RandomForestClassificationModel, key: str = "doc_id", text: str = "text", threshold: float = 0.5) -> DataFrame:
    """(key, start, length, score, digest): one row per secret in the text; the secret itself isn't returned.

    ``start`` counts characters from 0. If a part of a secret is one by itself, both have a row. NULL texts have no secrets; repeated
    rows are reported each time.
    """
    kind = docs.schema[key].dataType.simpleString()

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            rows = [
                (k, at, len(found), features(t[max(0, at - NEAR) : at], found), found)
                for k, t in zip(b["key"].astype("object"), b["text"]) if t for at, found in candidates(t)
            ]
            yield pd.DataFrame(rows, columns=["key", "start", "length", "x", "found"])

    found = tables.small_batches(docs).select(F.col(key).alias("key"), F.col(text).alias("text"))
    found = found.mapInPandas(scan, f"key {kind}, start long, length long, x array<double>, found string")
    scored = model.transform(found.withColumn("v", array_to_vector("x"))).withColumn("score", F.get(vector_to_array("probability"), F.lit(1)))
    return scored.where(F.col("score") >= threshold).select(
        F.col("key").alias(key), "start", "length", "score", F.substring(F.sha2("found", 256), 1, 16).alias("digest")
    )


def redact(docs: DataFrame, model: RandomForestClassificationModel, text: str = "text", mark: str = "[secret]") -> DataFrame:
    """The same documents, with each secret in ``text`` replaced by ``mark``."""
    keyed = docs.withColumn("_key", F.xxhash64(text))
    found = find_secrets(keyed, model, "_key", text).select("_key", "start", "length").distinct()
    # From the last to the first, so that earlier places stay valid. Few texts have any: a stored table's size tells Spark whether to broadcast.
    places = found.groupBy("_key").agg(F.sort_array(F.collect_list(F.struct("start", "length")), False).alias("_places"))
    cut = lambda t, p: F.concat(F.substring(t, F.lit(1), p["start"].cast("int")), F.lit(mark), F.substring(t, (p["start"] + p["length"] + 1).cast("int"), F.length(t)))
    # A secret inside another goes with it.
    end = lambda p: p["start"] + p["length"]
    around = lambda p: F.exists("_places", lambda q: (q["start"] <= p["start"]) & (end(q) >= end(p)) & (q["length"] > p["length"]))
    places = places.withColumn("_places", F.filter("_places", lambda p: ~around(p)))
    joined = keyed.join(store(places, "secrets"), "_key", "left")
    clean = F.when(F.col("_places").isNull(), F.col(text)).otherwise(F.aggregate("_places", F.col(text), cut))
    return joined.withColumn(text, clean).select(*docs.columns)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in the documents of the corpus."""
    return find_secrets(tables.read(spark, tables_dir, "documents"), train(spark, labelled_findings()))
