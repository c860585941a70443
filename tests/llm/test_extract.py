"""Main text of pages whose text is known."""

from __future__ import annotations

from pulsewatch.llm import extract

FRAME = """<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>if (a<b) x="</p>";</script></head>
<body class="no-sidebar"><nav><ul><li><a href="/">Home</a></ul></nav><div class="cookie-notice">We use cookies</div>
<div id="post-{0}" class="entry e{0}">{1}</div><div class="comments"><p>{2}</p></div><aside>Other news</aside><footer>&copy; x</footer></body></html>"""
LONG = "Nobody agrees with this at all, and here is why at great length. " * 20  # a made-up reader comment


def test_known_pages(spark):
    pages = [
        (1, "http://a.b/1", FRAME.format(1, "<h1>A &amp; B</h1><p>One\n <b>t</b>wo&nbsp;<br>three<p>four", LONG), "A & B One two three four"),
        (2, "http://A.b/2", FRAME.format(22, "<p>x &lt; y<form>Name</form><!-- note --></p><table><tr><td>c<td>d</table>", LONG), "x < y c d"),
        (3, "http://a.b/3", "<article><p>Only this</article><p", "Only this"),
        (4, None, None, ""),
        (5, "no url", "", ""),
        (6, "http://c.d", "plain text &am", "plain text &am"),
        (7, "http://e.f", "<article><h1>T</h1><p><b>T<br><p>Text &amp more</p></article><footer>&copy; e.f", "T T Text & more"),
        (8, "http://e.f", "<p>" * 3000 + "deep" + "<div>" * 3000 + "er", None),
    ]
    df = spark.createDataFrame([(i, u, h, "clash") for i, u, h, _ in pages], "page_id long, url string, html string, text string")
    got = {x.page_id: (x.text, x.n_chars) for x in extract.extract_text(df).collect()}
    assert len(got) == len(pages)
    for i, _, _, text in pages:
        if text is not None:
            assert got[i] == (text, len(text)), i
    assert extract.extract_text(df.limit(0)).count() == 0


def test_host_outvotes_a_page(spark):
    """A page with little text and a long list of notes is read where its host's pages have their text."""
    page = lambda i, text, notes: (i, "http://a.b/x", f"<body><div class='story'><p>{text}</p></div><div class='notes'><p>{notes}</p></div></body>")
    rows = [page(i, "Long story. " * 30, "n") for i in range(5)] + [page(9, "Short.", "Notes on this. " * 9)]
    got = {x.page_id: x.text for x in extract.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[9] == "Short."


def test_text_in_several_containers(spark):
    """Pages without an article have their text in parts of different classes; some pages have only one."""
    part = lambda name, n: f"<div class='{name}'><p>{' '.join(f'{name}{i}' for i in range(n))}</p></div>"
    page = lambda *parts: f"<html><body><div class='menu'>Home</div><div class='post'>{''.join(parts)}</div><div class='legal'>All rights</div></body></html>"
    full, short = page(part("intro", 60), "<div class='in'>" + part("text", 90) + "</div>", part("end", 50)), page(part("text", 90))
    rows = [(i, "http://a.example/x", full if i < 2 else short) for i in range(6)]
    got = {x.page_id: x.text for x in extract.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    words = lambda name, n: [f"{name}{i}" for i in range(n)]
    assert all(got[i].split() == words("intro", 60) + words("text", 90) + words("end", 50) for i in (0, 1))
    assert all(got[i].split() == words("text", 90) for i in range(2, 6))


def test_text_inside_forms_and_layout_classes(spark):
    """One form may hold the whole page, and a class may say what a page has beside its text."""
    text = "<h1>Title</h1><p>" + "Some words of the text. " * 9 + "</p>"
    search = "<form class='find'><p>Search the site</p><label>Words</label><input name=q></form>"
    pages = [
        f"<body><form id=f1 action=x><div class=nav>Home</div><div class=text>{text}</div><label>Name</label></form></body>",
        f"<body><div class='page has-sidebar'><div class='no-comments ad-free-content'>{text}</div><div class=sidebar>More</div></div></body>",
        f"<body>{search}<div class=text>{text}{search}</div></body>",
        f"<body><article>{text}{search}</article></body>",
    ]
    rows = [(i, f"http://{i}.example/", p) for i, p in enumerate(pages)]
    got = extract.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {x.text for x in got} == {("Title " + "Some words of the text. " * 9).strip()} and len(got) == len(pages)
