"""URL filters: a memory-mapped, sorted array of digests, probed by binary search.

Rules name a host with its subdomains and the start of a path. Their 64-bit
xxhash digests lie sorted in one file that every executor fetches once and
maps into memory, so that its workers share it. A url is tested with all its
parent domains and path starts at once by a vectorised binary search, and a hit
counts only if the stored rule is equal to the text probed for.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsewatch.llm import tables
from pulsewatch.session import share_file, ship_by_value

ship_by_value(__name__)

# Language editions of the example sites to keep or leave out.
EDITION_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}
VERDICTS = ["allow", "block"]


def pack(rules: dict[str, str]) -> bytes:
    """The index file: count, sorted digests, where each rule's text starts, verdicts, texts."""
    made = sorted((xxhash.xxh64_intdigest(r.encode()), r.encode(), VERDICTS.index(v)) for r, v in rules.items())
    starts = np.cumsum([0, *(len(r) for _, r, _ in made)]).astype("<u8")
    digests = np.array([d for d, _, _ in made], "<u8")
    verdicts = np.array([v for _, _, v in made], "<u8")
    return np.array([len(made)], "<u8").tobytes() + digests.tobytes() + starts.tobytes() + verdicts.tobytes() + b"".join(r for _, r, _ in made)


class Index:
    """The index file, mapped into memory."""

    def __init__(self, path: str):
        n = int(np.memmap(path, "<u8", "r", shape=1)[0])
        numbers = np.memmap(path, "<u8", "r", shape=3 * n + 2)
        self.digests, self.starts, self.verdicts = np.split(numbers[1:], [n, 2 * n + 1])
        self.texts = np.memmap(path, "u1", "r", offset=8 * (3 * n + 2)) if self.starts[-1] else np.empty(0, "u1")

    def find(self, texts: list[bytes]) -> np.ndarray:
        """The rule equal to each text, or -1."""
        if not texts or not len(self.digests):
            return np.full(len(texts), -1)
        keys = np.array([xxhash.xxh64_intdigest(t) for t in texts], "<u8")
        at = np.searchsorted(self.digests, keys)
        found = np.full(len(texts), -1)
        for i in np.flatnonzero(self.digests[np.minimum(at, len(self.digests) - 1)] == keys):
            k = at[i]
            while k < len(self.digests) and self.digests[k] == keys[i]:  # rules whose digests collide lie side by side
                if self.texts[self.starts[k] : self.starts[k + 1]].tobytes() == texts[i]:
                    found[i] = k
                k += 1
        return found


@lru_cache(maxsize=4)
def _index(name: str) -> Index:
    return Index(SparkFiles.get(name))


def split_url(url: str | None) -> tuple[str, str]:
    """Host, with A-Z in lower case, and path; both empty without ``://``."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host) :])[0]
    return re.sub("[A-Z]+", lambda m: m[0].lower(), host), path


def filter_urls(pages: DataFrame, rules: dict[str, str], url: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` (the longest that fits, else NULL) and ``verdict``.

    ``rules`` maps a host and path start, such as ``example.org/es/``, to
    ``allow`` or ``block``. Urls that no rule fits get ``default``. The list
    passes through the driver once; a hundred million rules take some GB.
    """
    name = share_file(pages.sparkSession, "url-rules", pack(rules))
    # No rule has more labels in its host, or another length of path: nothing else needs a probe.
    labels = max((r.partition("/")[0].count(".") + 1 for r in rules), default=0)
    lengths = sorted({len(r) - len(r.partition("/")[0]) for r in rules})

    @F.pandas_udf("host string, path string, rule string, verdict string")
    def judge(urls: pd.Series) -> pd.DataFrame:
        index, rows, owner, probes = _index(name), [], [], []
        for i, u in enumerate(urls):
            host, path = split_url(u)
            rows.append([host, path, None, default])
            parts = host.rsplit(".", labels)[-labels:] if host and labels else []
            for k in range(len(parts)):
                for n in lengths:
                    if n <= len(path):
                        owner.append(i)
                        probes.append((".".join(parts[k:]) + path[:n]).encode("utf-8", "replace"))
        for i, text, k in zip(owner, probes, index.find(probes)):
            if k >= 0 and len(text) > len((rows[i][2] or "").encode()):
                rows[i][2:] = [text.decode(), VERDICTS[int(index.verdicts[k])]]
        return pd.DataFrame(rows, columns=["host", "path", "rule", "verdict"])

    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict", "_judged")]
    return pages.select(*kept, judge(F.col(url)).alias("_judged")).select(*kept, "_judged.*")


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict of the edition rules on every page's url."""
    found = filter_urls(tables.read(spark, tables_dir, "pages").select("page_id", "url"), EDITION_RULES)
    return found.select("page_id", "host", "path", "rule", "verdict")
