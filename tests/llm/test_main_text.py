"""Main text of pages whose parts are known; all pages are made up for the tests."""

import pytest

from ratecraft.llm.main_text import best_path, extract_main_text, main_text

STORY = "The river rose again in the night, and by morning the lower road was under water."
PAGES = "page_id long, url string, html string"


def blog(body, number=1):
    """A page without semantic tags, as many blogs have."""
    return (
        f"<!doctype html><html><head><title>Blog</title><style>p{{}}</style></head><body class='with-sidebar'>"
        f"<div id=top class='site-header'>The blog</div><div class=menu><ul><li><a href='/'>Home</a><li><a href=/b>All</a></ul></div>"
        f"<div class='post post-{number}'>{body}</div><div class=widgets><p>Popular posts of this week and last week</p></div>"
        f"<div id='comments'><p>I liked this one very much indeed, thank you for it.</p></div><footer>&copy; 2020</footer></body>"
    )


def test_only_the_article_stays():
    page = f"""<html><body><header><h1>The Daily</h1></header><nav><a href="/">Home</a></nav>
      <div class="cookie-notice"><p>{STORY} We use cookies.</p></div>
      <article class="story has-comments"><header><h1>High&nbsp;water &amp; low &lt;roads&gt;</h1></header>
      <script>var a = "<p>no</p>";</script><!-- <p>no</p> -->
      <p>{STORY}<br>Nobody was <b>hu</b>rt.<p title="a > b">Second
         paragraph<div class="ad"><p>Buy boats</p></div><form><p>Sign up</p><input></form>
      <ul><li>one<li>two</ul><aside>See also</aside>
      <section class="comments"><p>First!</p></section></article>
      <footer><p>Imprint</p></footer></body></html>"""
    expected = ["High water & low <roads>", STORY + " Nobody was hurt.", "Second paragraph", "one", "two"]
    assert main_text(page, best_path(page)) == "\n\n".join(expected)


def test_short_pages_follow_their_host(spark):
    long = "".join(f"<p>{STORY} ({i})</p>" for i in range(3))
    rows = [(i, f"https://www.Example.org:80/{i}", blog(long, i)) for i in range(4)]
    rows += [
        (10, "https://user@www.example.org/short", blog("<p>Closed today.</p>", 10)),
        (11, "https://www.example.org/other", f"<body><article><p>{STORY}</article>"),
        (12, None, f"<p>{STORY}"),
        (13, "no address", None),
        (14, "https://www.example.org/", ""),
        (15, "https://www.example.org/", "<div"),
        (15, "https://www.example.org/", "<div"),
    ]
    pages = spark.createDataFrame([(*r, "x", 1) for r in rows], PAGES + ", _path string, text int")
    found = extract_main_text(pages).collect()
    assert len(found) == len(rows)
    texts = {r.page_id: r.text for r in found}
    for i in range(4):
        assert texts[i] == "\n\n".join(f"{STORY} ({n})" for n in range(3))
    # Alone, the short page would have been taken for its list of popular posts.
    assert texts[10] == "Closed today." != main_text(rows[4][2], None)
    assert texts[11] == texts[12] == STORY
    assert texts[13] == texts[14] == texts[15] == ""
    assert all(r.n_chars == len(r.text) for r in found)
    assert extract_main_text(pages.limit(0)).collect() == []


@pytest.mark.parametrize("page", ["</div></p>" * 9, "<div>" * 20_000 + "x", "<p" * 50_000, "<a href='" * 2_000, "<script>" * 9])
def test_broken_and_deep_pages_are_read(page):
    main_text(page, best_path(page))
