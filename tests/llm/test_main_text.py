import random
from itertools import product

from pyspark.sql import functions as F

from marginwatch.llm.main_text import main_text, main_text_column, source_side

PARAGRAPH = "This is a paragraph of the article, long enough to say something about its subject."
#: Made-up page with the usual surroundings of an article.
PAGE = f"""<!DOCTYPE html><html><head><title>Site</title><style>p{{margin:0}}</style><script>var t="</p><p>no</p>";</script></head>
<body class="post content"><header><a href="/">Home</a> Daily news</header><nav><ul><li><a href="/a">One</a></li></ul></nav>
<div id="cookie-notice"><p>{PARAGRAPH} We use cookies.</p></div><!-- <p>old</p> -->
<article><header><h1>Title &amp; more</h1></header><p><b>{PARAGRAPH}<br>Second&nbsp;line<p>Short.<ul><li>Point 1 &lt; 2</ul>
<div class="advert">Buy {PARAGRAPH}</div><p title="a > b">{PARAGRAPH} <a href="x">link</a> end</p>
<section class="comments"><h2>Comments</h2><p>{PARAGRAPH}</p></section></article>
<aside class="sidebar"><p>{PARAGRAPH}</p></aside><form><label>Name</label></form><footer>&copy; us {PARAGRAPH}</footer></body></html>"""


def test_keeps_the_article_only():
    expected = ["Title & more", f"{PARAGRAPH} Second line", "Short.", "Point 1 < 2", f"{PARAGRAPH} link end"]
    assert main_text(PAGE).split("\n") == expected


def test_page_without_an_article_element():
    page = f"<body><div class='menu'><a>Home</a></div><div><h1>Title of it</h1><p>{PARAGRAPH} {PARAGRAPH}</p></div><div class=footer>x</div>"
    assert main_text(page) == f"Title of it\n{PARAGRAPH} {PARAGRAPH}"


def test_cut_is_minimal():
    rng = random.Random(1)
    for _ in range(200):
        supply = [rng.randrange(-5, 6) for _ in range(6)]
        edges = [(a, b, rng.randrange(0, 4)) for a in range(6) for b in range(a) if rng.random() < 0.5]

        def cost(side, supply=supply, edges=edges):
            apart = sum(c for a, b, c in edges if side[a] != side[b])
            return apart + sum(s for s, kept in zip(supply, side, strict=True) if (s > 0) != kept and s > 0) - sum(
                s for s, kept in zip(supply, side, strict=True) if s < 0 and kept
            )

        assert cost(source_side(supply, edges)) == min(cost(s) for s in product([False, True], repeat=6))


def test_odd_pages(spark):
    long = "<article>" + f"<p>{PARAGRAPH}</p>" * 5000
    rows = [(1, None), (2, ""), (3, "<"), (4, "<p"), (5, "plain &am"), (6, long), (6, long), (7, "<p a='" * 2000), (8, "</p></div>")]
    pages = spark.createDataFrame(rows, "page_id long, html string")
    got = [r.text for r in pages.select(main_text_column(F.col("html")).alias("text")).collect()]
    assert got[:2] == ["", ""] and got[5] == got[6] == "\n".join([PARAGRAPH] * 5000)
    assert pages.limit(0).select(main_text_column(F.col("html"))).count() == 0


def test_marked_containers_around_the_main_text():
    article, comment = f"<p>{PARAGRAPH} {PARAGRAPH}</p>" * 2, f"<p>{PARAGRAPH}</p>"
    text = "\n".join([f"{PARAGRAPH} {PARAGRAPH}"] * 2)
    beside = f"<nav><a href='/'>Home</a></nav><div class='comments'><div class='reply'><article>{comment}</article></div></div><footer>{PARAGRAPH}</footer>"
    for page in (
        f"<body><form id='page'><article>{article}</article>{beside}</form>",
        f"<body><form id='page'><div>{article}</div>{beside}</form>",
        f"<body><article class='post has-sidebar'>{article}</article>{beside}",
        f"<body><form><main class='has-sidebar'>{article}</main>{beside}</form>",
        f"<body><div class='has-sidebar'><div>{article}</div></div><footer>{PARAGRAPH}</footer>",
        f"<body><div class='widget'><article>{article}</article></div>{beside}{f'<div class=promo>{PARAGRAPH}</div>' * 9}",
        f"<body><div>{article}</div><div class='comments'>{comment * 9}</div>",
        f"<body><div>{article}</div><aside><article>{comment}</article></aside>",
    ):
        assert main_text(page) == text, page


def test_head_without_an_end():
    page = f"<html><head><meta charset=utf-8><title>Site</title><style>p{{}}</style><body><article><p>{PARAGRAPH}</p></article>"
    assert main_text(page) == PARAGRAPH
    assert main_text(page.replace("<body>", "")) == PARAGRAPH
