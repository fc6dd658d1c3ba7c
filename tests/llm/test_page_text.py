"""Main text of web pages. All pages are made up for the tests."""

import random

import pytest

from churnmart.llm.page_text import extract_text, page_host, parse_page

WORDS = "river stone lamp garden window paper music winter harbour letter".split()


def main_text(html):
    page = parse_page(html)
    return [block for block, good in zip(page.blocks, page.main) if good]


@pytest.mark.parametrize("html, blocks", [
    ("", []),
    ("no markup &amp; two\n lines", ["no markup & two lines"]),
    ("<p>a<p>b<br>c</p>d", ["a", "b c", "d"]),
    ("<article><header><h1>T</h1></header><p><b>x<br><p>y &lt;z&gt;</article><footer>f</footer>", ["T", "x", "y <z>"]),
    ("<nav>n</nav><script>var t='</p>'</script><div>x<!-- <p>c</p> --></div><form>f</form>", ["x"]),
    ("<div class='site-header'>s</div><div id=main>x</div><div class=\"user comments\">c</div><p hidden>h</p>", ["x"]),
    ("<div class='has sidebar'><h1>Title</h1>long running text of the page</div>", ["Title", "long running text of the page"]),
    ("<main><article>one</article><article class=comment>two</article></main>", ["one"]),
    ("<ul><li>a<ul><li>b<li>c</ul><li>d</ul>", ["a", "b", "c", "d"]),
    ("<table><tr><td>a<td>b<tr><td>c</table>", ["a b", "c"]),
    ("a < b <p title='x>y'>c</p", ["a < b", "c"]),
])
def test_blocks_of_a_page(html, blocks):
    assert main_text(html) == blocks


@pytest.mark.parametrize("html", ["<div>x" * 20_000, "<ul>" + "<div>" * 20_000 + "<li>x</li>" * 20_000, "<!--" * 99_999, "<a =\"" * 99_999])
def test_very_long_broken_pages_end(html):
    parse_page(html)


def test_what_a_site_repeats_is_deleted(spark):
    draw = random.Random(3)
    words = lambda n: " ".join(draw.choice(WORDS) for _ in range(n))
    rows, want = [], {}
    for i in range(40):
        article, quote = words(30), "a passage that all articles quote"
        # Nothing but repetition tells the first and last element apart from text; the quote stands in an article.
        tagged = i % 2 == 0
        body = f"<article><p>{article}</p><p>{quote}</p></article>" if tagged else f"<div>{article}</div>"
        rows.append((i, f"http://Site.example/{i}", f"<div><span>Our site</span></div>{body}<div>All rights <b>reserved</b></div>"))
        want[i] = f"{article}\n{quote}" if tagged else article
    copy = "<div>Our site</div><div>" + words(30) + "</div><div>same end</div>"
    rows += [(100 + i, "http://copies.example/", copy) for i in range(20)]  # copies of one page are no template
    rows += [(200, None, copy), (201, "http://x.example/", None), (None, "http://[", ""), (203, "http://alone.example", copy)]
    pages = spark.createDataFrame([(*row, "extra", 1) for row in rows], "page_id long, url string, html string, text string, row int")
    found = extract_text(pages).collect()
    texts = {row["page_id"]: row["text"] for row in found}
    assert len(found) == len(rows)
    assert {i: texts[i] for i in want} == want
    whole = "\n".join(main_text(copy))
    assert all(texts[i] == whole for i in [*range(100, 120), 200, 203])
    assert texts[201] == texts[None] == ""
    assert all(row["n_template"] == 2 for row in found if row["page_id"] in want)
    assert extract_text(pages.limit(0)).count() == 0


def test_hosts():
    assert [page_host(u) for u in ("https://A.b:80/c", "http://[", None, "x")] == ["a.b", "", "", ""]
