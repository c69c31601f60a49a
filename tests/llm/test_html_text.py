"""Main text of made-up and stored pages."""

import random
import re
from html import unescape

import pytest

from sheaf.llm.html_text import block_classifier, extract_text, main_text, text_blocks

# A made-up page with the usual parts around an article.
PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var a="</p><article>";</script></head><body class="page">
<header><p>Site name</p></header><nav><ul><li><a href="/a">Home</a></li></ul></nav><!-- <p>no</p> -->
<div class='cookie-notice'>We use cookies for many good reasons that take a long sentence to explain to you.</div>
<main><article><h1>The &lt;title&gt;</h1><p>First&nbsp;paragraph with <a href="x>y">a link</a> and<br>a   break.<p>Short.
<div class="ad">Buy now</div><aside>See also</aside><form><p>Your mail</p><button>Send</button></form>
<p id="last">Caf&eacute; &amp; more &#x1F600;</p><section id="comments"><article><p>A reader says that this was long and very interesting to read.</p></article></section>
</article></main><footer>&copy; 2024</footer></body></html>"""


def test_parts_around_the_article_go(spark):
    rows = [(1, PAGE, "old"), (2, None, None), (3, "", "x"), (4, "<div>", "x"), (4, "<p>" * 50_000, "x"), (5, "a < b " * 9 + "<", "x")]
    got = extract_text(spark.createDataFrame(rows, "page_id int, html string, text string")).collect()
    assert [r.text for r in got][:5] == ["The <title>\nFirst paragraph with a link and a break.\nShort.\nCafé & more 😀", "", "", "", ""]
    assert got[0].html == PAGE


def test_page_without_an_article_element():
    blocks = text_blocks("<body><a href=x>one</a> <i>two</i><td>three<td>four</body>")
    assert blocks == [("one two", 2, 1, 0), ("three", 1, 0, 0), ("four", 1, 0, 0)]


def test_stored_pages(spark, data_root):
    pages = extract_text(spark.read.parquet(f"{data_root}/sf0.01/pages.parquet")).collect()
    for page in pages:
        article = re.search(r"<article>(.*)</article>", page.html, re.S)[1]
        blocks = [" ".join(unescape(re.sub(r"</?b>", "", x)).split()) for x in re.split(r"</?(?:p|h1)>|<br>", article)]
        assert page.text == "\n".join(x for x in blocks if x)


def words(n, start=0):
    return " ".join(f"word{i}" for i in range(start, start + n))


@pytest.mark.parametrize("n", [20, 40, 80, 200])
@pytest.mark.parametrize("part", [
    "<footer>{}</footer>", '<div class="cookie-notice">{}</div>', '<div id="sidebar"><p>{}</p></div>', '<div class="advert">{}</div>',
    '<section class="comments"><article><p>{}</p></article></section>', "<aside>{}</aside>", "<form><p>{}</p></form>", "<header>{}</header>"])
def test_long_parts_around_an_article_go(part, n):
    article = f"<h1>Title</h1><p>{words(60)}</p><p><a href='x'>link</a></p><p>Short.</p>"
    expected = f"Title\n{words(60)}\nlink\nShort."
    around = part.format(words(n, 1000))
    tree = block_classifier()
    for page in (f"{around}<article>{article}</article>{around}", f"<main>{article}{around}</main>", f'<div class="has-sidebar"><article>{article}</article></div>{around}'):
        assert main_text(f"<body>{page}</body>", tree) == expected


def test_counts_and_links_decide_without_an_article_element():
    rng = random.Random(5)
    right = total = 0
    for _ in range(50):
        links = lambda k, low, high: [(f'<a href="x">{words(rng.randint(low, high), 500)}</a>', False) for _ in range(k)]
        blocks = links(6, 1, 3) + [(words(8), True)] + [(words(rng.randint(25, 120)), True) for _ in range(4)] + [("A few words.", True)]
        blocks += [(words(rng.randint(25, 120)), True) for _ in range(2)] + links(5, 6, 15)
        got = main_text("".join(f"<div>{text}</div>" for text, _ in blocks), block_classifier()).split("\n")
        plain = [re.sub("<.*?>", "", text) for text, main in blocks if main]
        right += sum(a in got for a in plain) - sum(g not in plain for g in got)
        total += len(plain)
    assert right >= 0.97 * total
    assert main_text(f"<body>{words(60)}</body>", block_classifier()) == words(60)
    assert main_text("<ul>" + "<li><a href=x>menu item</a>" * 9 + "</ul>", block_classifier()) == ""


def test_empty_table(spark):
    assert extract_text(spark.createDataFrame([], "html string, text string, kind int")).count() == 0
