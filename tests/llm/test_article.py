"""Article text of made-up web pages."""

from tidewater.llm.article import main_text, with_main_text

STORY = ["A long first paragraph tells at length what happened by the river that day.", "Yes.", "Another paragraph, with a <a href='/x'>link</a>, goes on about the boats &amp; the rain, and ends late."]
WANT = "\n\n".join([STORY[0], STORY[1], "Another paragraph, with a link, goes on about the boats & the rain, and ends late."])
AROUND = """<header class="site"><h2>The Daily Stone</h2></header><nav><a href="/a">News</a> <a href="/b">Sport</a></nav>
<div class="cookie-consent">We use cookies to make this site work and for many other things you may read about.</div>{}
<div id="sideBar"><div class=widget>Read this too, a rather long note about something else entirely, written by others.</div></div>
<section class="comments"><article><p>I was there as well and must say that it was nothing like this at all, honestly.</p></article></section>
<form><label>Search the whole site for words</label><input name=q></form><footer>&copy; all rights reserved</footer>"""


def paragraphs():
    return "".join(f"<p>{p}</p>" for p in STORY)


def test_only_the_article_stays():
    for story in (f"<article>{paragraphs()}</article>", f"<div class='post with-sidebar'>{paragraphs()}</div>", f"<main><div>{paragraphs()}</div></main>"):
        assert main_text(f"<html><head><title>T</title><script>var a = '<p>no</p>';</script></head><body>{AROUND.format(story)}</body></html>") == WANT


def test_sections_of_an_article_stay_together():
    long = "".join(f"<p>Sentence {i} of a text that runs on for quite some time and has no links.</p>" for i in range(6))
    page = f"<body><div class=menu><a>x</a></div><div><div class=part>{long}</div><div class=part>{long}</div></div><div>short note</div></body>"
    assert main_text(page).count("Sentence") == 12 and "short note" not in main_text(page)


def test_adverts_and_notes_within_an_article_go():
    page = "<article><h1>Title</h1><p>One <b>two\n  three<br>four<p>Five<div class='ad'>Buy!</div>six<aside>Also</aside><ul><li>a<li>b</ul><button>Share</button></article>"
    assert main_text(page) == "Title\n\nOne two three four\n\nFive\n\nsix\n\na\n\nb"


def test_pages_that_are_broken_or_hold_little():
    assert main_text(None) == main_text("") == main_text("<html><body></body></html>") == main_text("<nav>Home</nav>") == ""
    assert main_text("only &lt;words&gt;\n here") == "only <words> here"
    assert main_text("<article><p>cut in the mid") == "cut in the mid"
    assert main_text("</p></div><article></b><p>stray <i>ends</p></i></article>") == "stray ends"
    assert main_text("<div>" * 20_000 + "deep") == "deep"
    assert main_text("<form id=all><div id=menu>Menu</div><h1>All in a form</h1><p>Some text that is here.</p></form>") == "All in a form\n\nSome text that is here."


def test_columns_are_kept_or_replaced(spark):
    pages = spark.createDataFrame([(1, "<p>a b</p>", "old"), (1, "<p>a b</p>", None), (None, None, "x")], "page_id long, html string, text string")
    rows = with_main_text(pages).collect()
    assert [(r.page_id, r.text, r.n_chars) for r in rows] == [(1, "a b", 3), (1, "a b", 3), (None, "", 0)]
    assert with_main_text(pages.limit(0)).count() == 0
