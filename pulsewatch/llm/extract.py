"""Main text of web pages by consensus: pages of one host agree on where their text stands.

Each page's containers are scored by the text they hold outside links. The best
one, or the one around it that holds clearly more, votes under its generalised
path of tags and classes, and the path with the most votes becomes the host's. All pages of the host are then extracted
along that path; a page that lacks it falls back on its own best container.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsewatch.llm import tables
from pulsewatch.session import ship_by_value, store

ship_by_value(__name__)

CONTAINERS = set("body main article section div td form".split())
BLOCKS = CONTAINERS | set("html p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table tr th blockquote pre figure figcaption br hr address details summary".split())
VOID = set("area base br col embed hr img input link meta source track wbr".split())
# Parts of a page that are never its main text, by tag or by a word of class, id or role.
DROPPED_TAGS = set("head title script style noscript template nav header footer aside label legend button select textarea iframe svg object canvas dialog menu".split())
DROPPED_WORDS = set(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer header "
    "menu modal nav navbar navigation newsletter notice popup promo promoted related replies share sharing sidebar social sponsor "
    "sponsored subscribe toolbar widget".split()
)
KEPT_WORDS = set("has have no not non with without free hide hidden after before".split())  # has-sidebar and ad-free are not about the part itself
FORM = re.compile(r".*?/form(?![^./])[^/]*")
MORE = 0.1  # the share of text by which a container must exceed one inside it to take its place
KEPT_TAGS = {"html", "body", "main", "article"}  # classes of these describe the page, not a part of it
CLOSED_BY = {"p": BLOCKS - {"br"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}}


class Page(HTMLParser):
    """Text blocks of a page with the path of the containers around them."""

    def __init__(self, html: str | None):
        super().__init__(convert_charrefs=True)
        self.stack: list[tuple[str, str, bool]] = []  # tag, path, dropped
        self.blocks: list[tuple[str, str]] = []  # path, text
        self.scores: dict[str, float] = defaultdict(float)
        self.own: dict[str, int] = defaultdict(int)
        self.parts: list[str] = []
        self.at = ""
        # A tag cut off by the end of the page is not text.
        self.feed(re.sub(r"<[a-zA-Z/!][^<>]*\Z", "", html or ""))
        self.close()
        self.end_block()
        self.drop_forms()

    def drop_forms(self) -> None:
        """Leave out forms, but for one around the page's text."""
        held: dict[str, int] = defaultdict(int)
        for path, n in self.own.items():
            if form := FORM.match(path):
                held[form[0]] += n
        whole = sum(self.own.values())
        for form in [f for f, n in held.items() if n * 2 < whole]:
            inside = lambda p: p == form or p.startswith(f"{form}/")
            self.scores[form.rpartition("/")[0]] -= self.own.get(form, 0) / 2
            self.blocks = [b for b in self.blocks if not inside(b[0])]
            self.own = defaultdict(int, {p: n for p, n in self.own.items() if not inside(p)})
            self.scores = defaultdict(float, {p: n for p, n in self.scores.items() if not inside(p)})

    def end_block(self) -> None:
        if text := " ".join("".join(self.parts).split()):
            self.blocks.append((self.at, text))
        self.parts.clear()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.end_block()
            while self.stack and tag in CLOSED_BY.get(self.open_item(), ()):
                self.handle_endtag(self.open_item())
        if tag in VOID:
            return
        above, dropped = (self.stack[-1][1:]) if self.stack else ("", False)
        said = {k: v or "" for k, v in attrs if k in ("class", "id", "role")}
        if not dropped:
            names = [set(re.split(r"[^a-z]+", name)) for name in " ".join(said.values()).lower().split()] if said else []
            dropped = tag in DROPPED_TAGS or tag not in KEPT_TAGS and any(w & DROPPED_WORDS and not w & KEPT_WORDS for w in names)
        if tag in CONTAINERS and not dropped:
            named = sorted(re.sub(r"\d+", "#", c) for c in said.get("class", "").split())
            above = f"{above}/{'.'.join([tag, *named])}"
        self.stack.append((tag, above, dropped))

    def open_item(self) -> str:
        """The innermost open element whose end tag may be left out, within its container."""
        for tag, _, _ in reversed(self.stack):
            if tag in CLOSED_BY:
                return tag
            if tag in BLOCKS or tag in DROPPED_TAGS:
                break
        return ""

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.end_block()
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i][0] == tag:
                del self.stack[i:]
                return
            if self.stack[i][0] in CONTAINERS and tag not in CONTAINERS | DROPPED_TAGS:
                return

    def handle_data(self, data: str) -> None:
        _, path, dropped = self.stack[-1] if self.stack else ("", "", False)
        if dropped:
            return
        if path != self.at:
            self.end_block()
            self.at = path
        self.parts.append(data)
        if not any(tag == "a" for tag, _, _ in self.stack[-4:]):
            n = len(data.strip())
            self.own[path] += n
            self.scores[path] += n
            self.scores[path.rpartition("/")[0]] += n / 2

    def best(self) -> tuple[str, float]:
        """The container with the most text of its own, or the article, main part or fuller container that it lies in."""
        path, score = max(self.scores.items(), key=lambda x: (x[1], x[0]), default=("", 0.0))
        for kind in ("article", "main"):
            if found := re.match(rf"(.*?/{kind}\b[^/]*)", path):
                return found[1], score
        held = lambda p: sum(n for at, n in self.own.items() if at == p or at.startswith(f"{p}/"))
        above, most = path.rpartition("/")[0], held(path)
        while above:
            if (n := held(above)) > most * (1 + MORE):
                path, most, score = above, n, float(n)
            above = above.rpartition("/")[0]
        return path, score

    def text(self, path: str | None) -> str:
        """Text below a container path; without any there, below the page's own best one."""
        below = lambda p: " ".join(t for at, t in self.blocks if at == p or at.startswith(f"{p}/"))
        return (below(path) if path else "") or below(self.best()[0])


def host_paths(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """(_host, _path): the container path that most text of a host's pages votes for.

    A container around it that a good share votes for as well takes its place:
    those pages have text in other parts of it.
    """

    def vote(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            votes = [(h, *Page(x).best()) for h, x in zip(b["_host"], b["_html"])]
            yield pd.DataFrame(votes, columns=["_host", "_path", "score"]).groupby(["_host", "_path"], as_index=False)["score"].sum()

    cut = tables.small_batches(pages).select(_host(url), F.col(html).alias("_html"))
    votes = cut.mapInPandas(vote, "_host string, _path string, score double").groupBy("_host", "_path").agg(F.sum("score").alias("score"))
    votes = votes.withColumn("top", F.max(F.struct("score", "_path")).over(Window.partitionBy("_host")))
    around = F.startswith("top._path", F.concat("_path", F.lit("/"))) & (F.col("_path") != "") & (F.col("score") >= F.col("top.score") * MORE)
    votes = votes.where(around | (F.col("_path") == F.col("top._path")))
    return votes.groupBy("_host").agg(F.min_by("_path", F.length("_path")).alias("_path"))


def _host(url: str):
    return F.lower(F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"://([^/?#]*)", 1)).alias("_host")


def extract_text(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """Add ``text`` (empty if there is none) and ``n_chars``, its code points.

    White space inside a block becomes one space, and so do block borders.
    Pages without a host vote together; a NULL page has no text.
    """
    # Stored, the paths have a known size: Spark broadcasts them only while they are small.
    paths = store(host_paths(pages, url, html), "host-paths")
    main_text = F.pandas_udf(lambda h, p: pd.Series([Page(x).text(y) for x, y in zip(h, p)], dtype="object"), "string")
    kept = [c for c in pages.columns if c not in ("text", "n_chars")]
    found = pages.select("*", _host(url)).join(paths, "_host", "left")
    found = found.select(*kept, main_text(F.col(html), F.col("_path")).alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract_text(tables.read(spark, tables_dir, "pages")).select("page_id", "url", "text", "n_chars")
