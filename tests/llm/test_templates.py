"""Main text of made-up pages, and of pages whose article is marked."""

import html as entities
import re

import pytest

from wellspring.llm import markup, templates

MENU = "<div><a href=/>Home</a> <a href=/about>About</a></div>"


def texts(spark, pages):
    rows = [(n, url, html, "old", 7) for n, (url, html) in enumerate(pages)]
    frame = spark.createDataFrame(rows, "page_id long, url string, html string, Text string, host int").repartition(3)
    found = sorted(templates.extract_text(frame).select("page_id", "text", "n_chars", "host").collect())
    assert all(r["n_chars"] == len(r["text"]) and r["host"] == 7 for r in found) and len(found) == len(pages)
    return [r["text"] for r in found]


def read(html):
    return [b.text for b in markup.Page(html).text_blocks()]


@pytest.mark.parametrize("html, expected", [
    ("<p>One<p>Two &amp; <b>th</b>ree<br>four &lt;x&gt;\n five&nbsp;", ["One", "Two & three four <x> five"]),
    ("<title>T</title><nav>Menu</nav><header>Site</header><article><header><h1>Head</h1></header>Text"
     "<aside>Side</aside><form><input>Name</form></article><footer>End</footer>", ["Head", "Text"]),
    ("<main><h1>A</h1><div class='post-comments'><article><p>I agree</p></article></div><p>B</main>tail", ["A", "B"]),
    ("<body class='has-sidebar'><div class='cookieNotice'>We use cookies</div><div id='content'>Story</div>", ["Story"]),
    ("<form id=all><div class=banner>Buy</div><article>Kept<div class='ad'>Buy</div></article></form>", ["Kept"]),
    ("<article>A<script>var x='</p>';</script><style>p{}</style><!-- no --><ul><li>B<li>C</ul></b></div>D", ["A", "B", "C", "D"]),
    ("<div hidden>H</div><div style='display: none'>N</div><div role=navigation>R</div>T", ["T"]),
    (MENU + "<p>See <a href=x>this</a>.</p>", ["See this."]),
    ("<table><tr><td>1<td>2<tr><th>3</table>", ["1", "2", "3"]),
    ("", []), ("<", ["<"]), ("<article></article>rest", []), ("Cut off <p class='x", ["Cut off"]),
])
def test_blocks_of_a_page(html, expected):
    assert read(html) == expected


def test_common_blocks_of_a_host_are_its_template(spark):
    made = [("http://A.test/%d" % n, f"<div>Our daily list of news</div><div><p>Story {n} of many words, told in full length."
             f"<p>More of {n}</p></div><div>All rights are ours</div>") for n in range(5)]
    other = [("http://b.test/1", "<div>Our daily list of news</div>"), (None, "<p>No address"), ("http://a.test/9", None)]
    found = texts(spark, made + made[:1] + other)
    assert found == [f"Story {n} of many words, told in full length.\nMore of {n}" for n in (0, 1, 2, 3, 4, 0)] + [
        "Our daily list of news", "No address", ""]


def test_copies_of_an_article_are_no_template(spark):
    pages = [("http://a.test/", f"<article><h1>Same</h1><p>The same long story everywhere.</p></article><p>{n}") for n in range(6)]
    assert texts(spark, pages) == ["Same\nThe same long story everywhere."] * 6


def test_text_that_changes_place_is_no_template(spark):
    parts = ["<div id=a>Read more of this</div>", "<div id=b>Seen before and after</div>"]
    pages = [("http://a.test/", f"{parts[n % 2]}<p>Story {n}, which is longer than the rest of the page taken together.</p>"
              f"{parts[1 - n % 2]}") for n in range(6)]
    assert all("Read more of this" in text and "Seen before" in text for text in texts(spark, pages))


def test_empty_table(spark):
    assert texts(spark, []) == []


def test_marked_articles_come_out_whole(spark, odd_dir):
    found = {r["page_id"]: r for r in templates.page_texts(spark, odd_dir).collect()}
    for page in spark.read.parquet(f"{odd_dir}/pages.parquet").collect():
        article = re.search("<article>(.*)</article>", page["html"] or "", re.S)
        blocks = re.split("</?(?:h1|p)>", article[1]) if article else []
        blocks = [" ".join(entities.unescape(re.sub("<[^>]*>", "", b)).split()) for b in blocks]
        assert found[page["page_id"]]["text"] == "\n".join(filter(None, blocks))
