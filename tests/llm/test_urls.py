"""URL rules against trying each rule on each url."""

from __future__ import annotations

from pulsewatch.llm import urls

URLS = [
    None, "", "nothing", "://", "http://", "http://Example.ORG", "https://example.org/es/1?x", "http://a.example.org/en/12#t",
    "http://example.org/en/2", "http://badexample.org/es/", "ftp://x.com/fr/a", "http://com/de/", "http://x.com:80/de/", "http://x.com?/de/",
    "http://org/", "http://x.ÖRG/", "http://a..org/es/", "http://" + "a." * 5000 + "com/de/" + "x" * 9000, "x://y://z.com/fr/", "http://x.com/de",
]


def plain(url):
    rest = (url or "").split("://", 1)[1] if "://" in (url or "") else ""
    cut = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    host = "".join(c.lower() if c.isascii() else c for c in rest[:cut])
    path = rest[cut:].split("?")[0].split("#")[0]
    fit = []
    for rule, verdict in urls.EDITION_RULES.items():
        h, p = rule.split("/", 1)
        if (host == h or host.endswith("." + h)) and path.startswith("/" + p):
            fit.append((len(rule), rule, verdict))
    return (host, path, *(max(fit)[1:] if fit else (None, "allow")))


def test_verdicts(spark):
    df = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(URLS)], "page_id long, url string, rule string")
    got = {x.page_id: (x.host, x.path, x.rule, x.verdict) for x in urls.filter_urls(df, urls.EDITION_RULES).collect()}
    assert got == {i: plain(u) for i, u in enumerate(URLS)}
    assert urls.filter_urls(df.limit(0), urls.EDITION_RULES).count() == 0
    assert {x.verdict for x in urls.filter_urls(df, {}).collect()} == {"allow"}


def test_colliding_digests_are_told_apart(monkeypatch, tmp_path):
    monkeypatch.setattr(urls.xxhash, "xxh64_intdigest", lambda text: len(text))
    path = tmp_path / "index"
    path.write_bytes(urls.pack({"a.b/": "allow", "c.d/": "block", "e/": "block"}))
    index = urls.Index(str(path))
    found = index.find([b"c.d/", b"x.y/", b"a.b/", b"e/", b"longer/"])
    assert [urls.VERDICTS[index.verdicts[k]] if k >= 0 else None for k in found] == ["block", None, "allow", "block", None]
