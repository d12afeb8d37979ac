"""Main text: marked articles, template lines shared with the nearest page, damaged markup."""

import pyarrow as pa
import pytest

from strata.llm.main_text import _packed, _packed_lines, extract_main_text, main_text, page_lines, shared_lines


def test_marked_article():
    html = (
        "<html><head><title>T</title><style>p{}</style></head><body><header>Site</header><nav><a>Home</a></nav>"
        "<div class='cookie-notice'>We use cookies</div><article><header><h1>Ti&amp;tle</h1></header><p>One <b>two</b>\n three"
        "<p>Four&nbsp;&#233;<div class='ad'>Buy</div><form>Name <input></form><script>var a='</p>';</script>"
        "<ul><li>a<li>b</ul><section id='comments'><p>Nice!</p></section></article><aside>More</aside><footer>(c)</footer>"
    )
    assert main_text(page_lines(html), None) == "Ti&tle\nOne two three\nFour é\na\nb"


def test_articles_win_over_names_of_furniture():
    def text(html):
        return main_text(page_lines(html), None)

    article = "<header class='entry-header'><h1>Title</h1></header><p>Text</p>"
    assert text(f"<div class='content no-sidebar'><article>{article}</article></div>") == "Title\nText"
    assert text(f"<article class='post comments-open'>{article}</article>") == "Title\nText"
    assert text(f"<article class='widget'>{article}</article>") == "Title\nText"
    assert text(f"<div class='sidebar'><div class='menu'>Home</div><article>{article}</article></div>") == "Title\nText"
    assert text("<main><div class='widget'><div class='menu'>Home</div><h1>A</h1><article>B</article>C</div></main>") == "A\nB\nC"
    assert text("<main>A<div id='comments'><article class='comment'>Nice!</article></div></main>") == "A"
    assert text("<div>A</div><div class='site-header'>B</div><div class='content no-sidebar'>C</div>") == "A\nC"


def test_marked_articles_are_compared_too():
    def page(*sentences):
        body = "".join(f"<p>{s}</p>" for s in sentences)
        return page_lines(f"<article><div><a>Politics</a> <a>Share</a></div>{body}<p>See <a>here</a></p><p><a>Own {sentences[0]}</a></p></article>")

    first = page("One", "Two", "Three")
    assert main_text(first, None) == "Politics Share\nOne\nTwo\nThree\nSee here\nOwn One"
    assert main_text(first, page("Four", "Two", "Five")) == "One\nTwo\nThree\nSee here\nOwn One"
    assert main_text(first, page_lines("<nav><div><a>Politics</a> <a>Share</a></div></nav>")) == "One\nTwo\nThree\nSee here\nOwn One"
    assert main_text(first, page("One", "Two", "Six")) == main_text(first, first) == main_text(first, None)


def test_damaged_and_empty_pages():
    assert main_text(page_lines(None), None) == main_text(page_lines(""), None) == main_text(page_lines("<div"), None) == ""
    assert main_text(page_lines("plain <b>text"), None) == "plain text"


def test_pages_are_sorted_in_compressed_form():
    pages = [None, "", "<p>Four &#233; é</p>" * 50]
    (packed,) = _packed(iter([pa.RecordBatch.from_pydict({"page_id": [1, 2, 3], "html": pages})]))
    html = packed.column("html").to_pylist()
    assert [_packed_lines(page) for page in html] == [page_lines(page) for page in pages]
    assert len(html[2]) < len(pages[2]) / 10


def test_longest_common_subsequence():
    assert shared_lines(list("abcab"), list("cabx")) in ({2, 3, 4}, {0, 1, 4})
    assert shared_lines([], ["a"]) == shared_lines(["a"], []) == set()
    assert len(shared_lines(list("abracadabra"), list("alacazam"))) == 5


@pytest.mark.parametrize("partitions", [1, 2, 3, 8])
def test_template_lines_go_by_comparison_with_the_nearest_page(spark, partitions):
    def page(body):
        return f"<div>Welcome to the site</div><div>{body}</div><div>Read us daily</div>"

    rows = [
        (1, "http://x.org/news/1", page("First story"), "clash"),
        (2, "http://x.org/news/2?q=1", page("Second story"), None),
        (3, "http://x.org/about", page("About us"), None),
        (4, "http://y.org/news/1", page("Another host"), None),
        (5, None, page("No address"), None),
        (6, "http://z.org/a", page("Copy"), None),
        (7, "http://z.org/b", page("Copy"), None),
        (None, "http://z.org/c", None, None),
    ]
    frame = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    settings = {"spark.sql.shuffle.partitions": str(partitions), "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        found = extract_main_text(frame).collect()
        nothing = extract_main_text(frame.limit(0)).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    whole = "Welcome to the site\n{}\nRead us daily"
    assert nothing == [] and len(found) == len(rows)
    assert {r.page_id: r.text for r in found} == {
        1: "First story", 2: "Second story", 3: "About us", 4: whole.format("Another host"), 5: whole.format("No address"),
        6: whole.format("Copy"), 7: whole.format("Copy"), None: "",
    }
