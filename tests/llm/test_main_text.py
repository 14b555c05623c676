"""Main text of made-up pages, and of every page of the table against its article."""

from __future__ import annotations

import html
import re
import time

from sensorlake.llm import main_text as M

LONG = "The river rose again in the night and the lower path stayed under water until noon. " * 3
PAGE = f"""<!DOCTYPE html><html><head><title>Title</title><style>p{{}}</style></head><body class="has-sidebar">
<header><a href=/>Site</a> Tagline</header><nav><ul><li><a href=/a>A</a></li></ul></nav>
<div class="cookie-notice">We use cookies on this site for many reasons that take a sentence.</div>
<article><header><h1>High&nbsp;water</h1></header><p>{LONG}</p><p>Yes.<br>It&#39;s &lt;so&gt;</p><script>var t="</p>";</script>
<form>Your name <input></form><div class="ad">Buy boots</div><aside>See also</aside><p>un<b>bel</b>ievable
<p>open</article><!-- <p>hidden</p> --><section id="comments"><p>{LONG}</p></section>
<footer>&copy; Someone</footer></body></html>"""


def test_made_up_page():
    tree = M.grow_tree(M.LABELLED)
    assert all(M.is_text(tree, row[:-1]) == row[-1] for row in M.LABELLED)
    assert all(M.is_text(tree, (1, *rest)) and not M.is_text(tree, (-1, *rest)) for _, *rest, _ in M.LABELLED)
    assert M.main_text(PAGE, tree) == f"High water {LONG}Yes. It's <so> unbelievable open"
    bare = PAGE.replace("article>", "div>")
    assert LONG.strip() in M.main_text(bare, tree) and "boots" not in M.main_text(bare, tree)


def test_wrappers_with_misleading_names():
    """Made-up pages whose text lies in elements named after what stands beside it, or in a form around the page."""
    tree = M.grow_tree(M.LABELLED)
    body = PAGE[PAGE.index("<header>"):PAGE.index("</body>")]
    want = M.main_text(PAGE, tree)
    article = f"<article><h1>High water</h1><p>{LONG}</p><p>Yes.</p></article>"
    aside = f"<div class='sidebar'><p>{LONG[:85]}</p></div>"
    for start, end in (("<div class='content-sidebar-wrap'>", "</div>"), ("<form id='page'>", "</form>"),
                       ("<form><div class='share-enabled comments-open'>", "</div></form>")):
        assert M.main_text(start + body + end, tree) == want
        for main in ("{}", "<main>{}</main>", "<main><p>Short lead.</p></main>{}"):
            got = M.main_text(start + main.format(article) + aside + end, tree)
            assert got.endswith(f"High water {LONG}Yes.")
        plain = f"<ul><li><a href=/a>A</a><li><a href=/b>B</a></ul><div><p>{LONG}</p><p>{LONG}</p></div>"
        assert M.main_text(start + plain + aside + end, tree) == f"{LONG}{LONG}".strip()
        assert M.main_text(f"<main><h1>High water</h1>{start}<p>{LONG}</p>{end}</main>", tree) == f"High water {LONG}".strip()
    nested = "<div class=ad><form>" * 30_000 + f"<p>{LONG}</p>"
    assert M.main_text(nested, tree) == LONG.strip()
    assert M.main_text(f"<article>Short.</article><div class='ad'>{LONG}</div><footer><p>{LONG}</p></footer>", tree) == "Short."


def test_broken_markup():
    """Made-up pages with markup that is unknown or has no end."""
    tree = M.grow_tree(M.LABELLED)
    for mark in ("<![ ]>", "<![foo[x]]>", "<![endif]-->", "<![CDATA[x]]>", "<!x>", "<?x>", "<!>", "</>", "<![if !IE]>"):
        assert M.main_text(f"<article>{mark}<p>{LONG}</p>{mark}</article>", tree).startswith(LONG.strip()), mark
    page = f"<article><p>{LONG}</p>"
    for open_end in ("<a ", "<a href='x", "<!-- ", "<![", "</a", "<a b=\"", "<"):
        assert M.main_text(page + open_end, tree).rstrip("< ") == LONG.strip(), open_end
        began = time.perf_counter()
        assert M.main_text(page + open_end * 100_000, tree).startswith(LONG.strip())
        assert time.perf_counter() - began < 10, open_end
    quote = f"<article><a href='x>one</a><p class=\"lead\">{LONG}</p><p>It\"s here</p></article>"
    assert M.main_text(quote, tree) == f"one {LONG}It\"s here"


def test_page_table(spark, sf001):
    pages = spark.read.parquet(f"{sf001}/pages.parquet")
    got = {r.page_id: r for r in M.extract_text(pages).collect()}
    for page in pages.collect():
        article = re.search(r"(?s)<article>(.*?)</article>", page.html)[1]
        want = " ".join(html.unescape(re.sub(r"<[^>]*>", " ", article)).split())
        assert got[page.page_id].text == want and got[page.page_id].n_chars == len(want)


def test_odd_rows(spark):
    rows = [(1, None, None, 1), (None, "u", "", 1), (2, "u", "<p>" * 50_000 + "word " * 30 + "</b>" * 50_000, 1), (3, "", "<<a>&#xZ;", 1), (3, "", "<<a>&#xZ;", 1)]
    got = M.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string, n_chars int")).collect()
    assert len(got) == 5 and {r.page_id: r.text for r in got}[2] == ("word " * 30).strip()
    assert M.extract_text(spark.createDataFrame([], "page_id long, url string, html string")).collect() == []
