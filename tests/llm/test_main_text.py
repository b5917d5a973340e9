import html
import re

from cardwatch.llm.main_text import best_run, extract, main_texts, page_texts

WEIGHTS = {"word": 1.0, "p": -0.1, "/p": -0.1, "div": -2.0, "/div": -2.0, "a": -1.0, "/a": -1.0}


def article(page):
    found = re.search(r"<article>(.*?)(</article>|\Z)", page or "", re.S)
    parts = re.split(r"<[^>]*>", re.sub(r"</?b>", "", found.group(1))) if found else []
    return "\n".join(x for x in (" ".join(html.unescape(p).split()) for p in parts) if x)


def test_articles_are_extracted_whole(spark, data_dir, odd_dir):
    for folder in (data_dir, odd_dir):
        pages = {r.page_id: r for r in spark.read.parquet(f"{folder}/pages.parquet").collect()}
        rows = page_texts(spark, folder).collect()
        assert len(rows) == len(pages)
        for r in rows:
            assert (r.url, r.text, r.n_chars) == (pages[r.page_id].url, article(pages[r.page_id].html), len(r.text))


def test_pages_without_an_article_element():
    page = """<body><div class="menu"><a href=x>Home</a></div><div><a>one</a></div><div><p>The first &amp; second
      <i>word</i>s of it<p>and more text here</div><div id='comments'><p>nice one indeed I say</div><form>Name <input></form></body>"""
    assert extract(page, WEIGHTS) == "The first & second words of it\nand more text here"


def test_side_parts_inside_an_article_are_left_out():
    page = """<article><header><h1>Title</h1></header><p>Text<script>var a = "</p>";</script> goes on<aside>See also</aside>
      <div class="cookie-notice">We use cookies</div><p>End<section class="comments"><p>First!</section></article><footer>x</footer>"""
    assert extract(page, WEIGHTS) == "Title\nText goes on\nEnd"


def test_article_tags_are_one_sign_among_others():
    long, other = "The long main text " * 20, "Its second part " * 20
    card = "<article><h3>Teaser</h3><p>Read this too</article>"
    assert extract(f"<body>{card}<div><p>{long}</p></div>{card}</body>", WEIGHTS) == long.strip()
    assert extract(f"<article>{long}</article><article>{other}</article><p>Bye", WEIGHTS) == f"{long.strip()}\n{other.strip()}"
    assert extract(f"<p>By me</p><main><h1>Title</h1><article>{long}</article></main><p>Bye", WEIGHTS) == f"Title\n{long.strip()}"


def test_side_words_do_not_hide_the_article_or_its_parts():
    text = "The long main text " * 20
    body = f"<article><h2 id='related-work'>Related work</h2><section id=notice-of-change>{text}</section></article>"
    want = f"Related work\n{text.strip()}"
    for wrapper in ('div class="layout with-sidebar"', "div class=sidebar", "form id=login"):
        assert extract(f"<body><{wrapper}><div class=ad>Buy</div><p>{body}</{wrapper.split()[0]}><div id=site-footer>Bye", WEIGHTS) == want
    titled = f"<article><div class=header><h1>Title</h1></div><p>{text}</p></article><div class=comments><article>{text}</article></div>"
    assert extract(titled, WEIGHTS) == f"Title\n{text.strip()}"
    assert extract("<div class=ad><div class=ad>" * 20_000 + body, WEIGHTS) == want


def test_inline_elements_and_closed_drawings_do_not_split_or_end_a_text():
    page = """<article><p>One <img src=x> <del>two</del> <ins>three</ins> <label>four</label> <svg width="1"/>five
      <svg><path d="M0"/><text>drawn</text></svg>six</p><p>Seven</article>"""
    assert extract(page, WEIGHTS) == "One two three four five six\nSeven"


def test_best_run_is_the_best_of_all():
    for scores in ([], [-1.0], [2.0, -1.0, 3.0, -5.0, 4.0], [1.0, -2.0, 1.0], [0.5, -0.25, -0.25, 1.0]):
        spans = [(sum(scores[i:j]), i, j) for i in range(len(scores)) for j in range(i + 1, len(scores) + 1)]
        i, j = best_run(scores)
        assert sum(scores[i:j]) == max([0.0, *(s[0] for s in spans)])


def test_odd_pages(spark):
    pages = [None, "", "plain words", "<", "<p", "<!-- never closed", "<article>x" * 3, "<b>" * 50_000 + "deep", '<p title="open>text</p>']
    df = spark.createDataFrame([(i, None, p, "clash") for i, p in enumerate(pages)], "page_id long, url string, html string, text string")
    rows = {r.page_id: r.text for r in main_texts(df).collect()}
    assert len(rows) == len(pages) and rows[0] == rows[1] == "" and rows[2] == "plain words" and rows[7] == "deep"
    assert main_texts(df.limit(0)).collect() == []
