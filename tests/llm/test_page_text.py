import time

from innsight.llm.page_text import extract_pages, read_blocks
from tests.llm.conftest import prose

PAGE = """<!doctype html><html><head><title>T</title><style>p {{}}</style></head><body>
<header><h1>Site</h1></header><nav><ul><li><a href="/">Home</a></li></ul></nav>
<div class="wrap"><div class="body-{n}"><h2>Head &amp; tail</h2>{article}</div>
<div class="sidebar"><p>{other}</p></div><div class="comments"><p>{other}</p></div></div>
<script>var a = "<p>no</p>";</script><form><p>Mail</p></form><footer><p>{other}</p></footer></body></html>"""


def page(n, article, other=3):
    return PAGE.format(n=n, article=article, other=prose(other, 60))


def test_articles_without_their_surroundings(spark):
    first, second = prose(1, 40), prose(2, 40)
    pages = [
        (1, "https://a.example/1", page(1, f"<p>{first}</p><p>{second} &eacute;&#33;</p>")),
        (2, "https://a.example/2", page(2, f"<p>{first}\n  <b>bold</b>\t<i>x</i>y<p>{second}")),  # unclosed paragraphs
        (3, "https://a.example/3", page(3, "<p>Short.</p>")),  # found by its host's path alone
    ]
    found = {r.page_id: r.text for r in extract_pages(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert found == {
        1: f"Head & tail\n\n{first}\n\n{second} é!",
        2: f"Head & tail\n\n{first} bold xy\n\n{second}",
        3: "Head & tail\n\nShort.",
    }


def texts_of(spark, *html):
    """Texts of pages that each have a host of their own."""
    pages = [(i, f"https://{i}.example/", h) for i, h in enumerate(html)]
    found = extract_pages(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    return [r.text for r in sorted(found, key=lambda r: r.page_id)]


def test_articles_of_several_containers_are_whole(spark):
    lead, long, short = prose(1, 30), prose(2, 300), prose(3, 40)
    menu = "".join(f'<div><a href="/{i}">{prose(i, 4)}</a></div>' for i in range(9))
    parts = f"""<header><h1>Title</h1></header><div class="lead">{lead}</div>
        <div class="content"><p>{long}</p></div><section id="more"><p>{short}</p></section>"""
    whole = f"Title\n\n{lead}\n\n{long}\n\n{short}"
    assert texts_of(spark, f"<body><div>{menu}</div><article>{parts}</article></body>",
                    f"<body><div>{menu}</div><div class='post'>{parts.replace('header>', 'div>')}</div></body>") == [whole] * 2


def test_layout_names_do_not_hide_the_article(spark):
    text, other = prose(1, 60), prose(2, 90)
    side = f'<div class="sidebar"><p>{other}</p></div><div id="comments"><div class="comment-list"><p>{other}</p></div></div>'
    article = f"<article><p>{text}</p></article>"
    assert texts_of(
        spark,
        f'<body><div id="page" class="has-comments-open right-sidebar">{article}{side}</div></body>',
        f'<body><div class="site no-sidebar"><div class="content no-sidebar"><p>{text}</p></div>{side}</div></body>',
        f'<body><div class="widget"><main><p>{text}</p></main></div>{side}</body>',
        f'<body><div class="post"><p>{text}</p></div>{side}</body>',
        f'<body><div class="post"><p>{text}</p></div><div class="comments-area"><p>{prose(3, 900)}</p></div></body>',
    ) == [text] * 5


def test_odd_pages(spark):
    long = " ".join(f"<p>{prose(i % 50, 40)}</p>" for i in range(3000))
    html = [None, "", "plain words", "<", "<p", "</p></div>", "<div><p>a<p>b</div", "<!-- never closed", f"<body><div>{long}</div>"]
    pages = spark.createDataFrame([(i if i else None, None, h, "x") for i, h in enumerate(html)],
                                  "page_id long, url string, html string, host string")
    found = {r.page_id: r.text for r in extract_pages(pages).collect()}
    assert len(found) == len(html) and None not in found.values()
    assert found[None] == found[1] == ""
    assert found[8].count("\n\n") == 2999
    assert extract_pages(pages.limit(0)).count() == 0


def test_valid_pages_that_leave_tags_out(spark):
    text, other = prose(1, 60), prose(2, 8)
    assert texts_of(
        spark,
        f"<title>T</title><p>{text}</p><p>{text}</p><div>{other}.</div>",  # no body tag
        f"<body><article><p>{text}</p><p>&lt; 3 grams</p><p>< 3 grams {other}",  # text that begins with <, and no end tags
        f'<body><article><p>{text}</p><div class="share-price">{other}.</div><div class="share-buttons">Send</div></article></body>',
    ) == [f"{text}\n\n{text}\n\n{other}.", f"{text}\n\n< 3 grams\n\n< 3 grams {other}", f"{text}\n\n{other}."]


def test_time_grows_with_the_number_of_unclosed_tags():
    def seconds(n):
        page = "<body><div><p>" + "<span>word <i>x</i>" * n
        began = time.process_time()
        assert read_blocks(page)
        return time.process_time() - began

    seconds(1000)
    assert seconds(40_000) < 40 * max(seconds(4000), 0.01)
