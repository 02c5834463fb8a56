"""All pages in this module are synthetic test data."""

import html
import re
from collections import Counter

import pytest

from footfall.llm import queries
from footfall.llm.corpus import read_table
from footfall.llm.dom import TreeShapeIndex, parse
from footfall.llm.wrappers import PageTemplate, extract_main_text
from tests.llm.corpora import collect_multiset, make_text, with_conflicting_columns


def texts(*pages):
    return list(PageTemplate(list(map(parse, pages))).texts())


def story(seed):
    return [
        make_text(4, seed),
        *(make_text(30, 100 * seed + part) for part in range(1 + seed % 4)),
    ]


def unmarked_page(seed):
    """Build a page with no semantic markup to distinguish the article from boilerplate."""
    title, *paragraphs = story(seed)
    banner = "<div><div>Sale</div><div>ends soon</div></div>" if seed % 3 == 0 else ""
    body = "".join(f"<p>{paragraph}" for paragraph in paragraphs)
    return (
        f"<div><ul><li>Home<li>Shop</ul></div>{banner}"
        f"<div><h1>{title}</h1><section>{body}</section></div>"
        f"<div>Tip {seed % 2}: {make_text(40, -1 - seed % 2)}</div><div>All rights reserved</div>"
    )


def make_pages_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, url string, html string")
    )


def test_tree_matching_skips_inserted_sibling():
    shapes = TreeShapeIndex()
    base_html = "<div><ul><li>a</ul></div><div><table><tr><td>b</table></div>"
    left = shapes.number(parse(base_html))
    right = shapes.number(parse("<div>new</div>" + base_html))
    assert shapes.match(left, right) == (9, {0: 1, 1: 2})


@pytest.mark.parametrize(
    "page, expected",
    [
        ("<p> a &amp;\n\t<b>b</b>c&#33;&nbsp;&lt;i&gt; <p>d<br>e", "a & bc! <i>\nd\ne"),
        (
            "<title>t</title><style>p{}</style><script>x='</p>'</script><!-- c -->text",
            "text",
        ),
        (
            "<header>site</header><article><header><h1>T</h1></header><p>x</article>",
            "T\nx",
        ),
        (
            "<nav>a</nav><main><p>x<form>f</form><div class='ad-slot'>b</div><p>y</main>",
            "x\ny",
        ),
        (
            "<article><p>x</article><div id=comments><article><p>a remark</article></div>",
            "x",
        ),
        (
            "<div class=cookieNotice>c</div><p>x</p><aside>s</aside><footer>f</footer>",
            "x",
        ),
        ("<form><nav>a</nav><h1>T</h1><p>all in a form</p></form>", "T\nall in a form"),
        (
            "<ul><li><a>Home</a><li><a>Shop</a></ul><p>See <a>this</a> and more",
            "See this and more",
        ),
        (
            "<article><p>same<p>same<table><tr><td>1<td>2</table></article>",
            "same\nsame\n1\n2",
        ),
        ("<nav>a</nav><div class=ad>b</div><article></article><footer>f</footer>", ""),
        ("</div><![bad]]>a <p hidden>h</p> < b <p", "a\n< b"),
        (
            "<p>hi</p><div class='wide has-sidebar'><article class=tag-ads>story</article>",
            "story",
        ),
        ("<div>deep" * 3000, "\n".join(["deep"] * 3000)),
    ],
    ids=range(13),
)
def test_single_page_uses_markup_heuristics(page, expected):
    assert texts(page) == [expected]


def test_learns_template_without_semantic_markup():
    assert "All rights reserved" in texts(unmarked_page(1))[0]
    assert texts(*map(unmarked_page, range(1, 9))) == [
        "\n".join(story(i)) for i in range(1, 9)
    ]


def test_removes_unmarked_ads_and_comments_that_vary_by_page():
    pages = [
        f"<div><p>{make_text(6, 500 + i)}</div>{unmarked_page(i)}<div><p>{make_text(20, 600 + i)}</div>"
        for i in range(11, 19)
    ]
    assert texts(*pages) == ["\n".join(story(i)) for i in range(11, 19)]


def test_preserves_text_of_page_with_different_layout():
    outlier_page = "<table><tr><td><h1><a>Title</a></h1><td>first<td>second</table>"
    assert (
        texts(*map(unmarked_page, range(1, 9)), outlier_page)[-1]
        == "Title\nfirst\nsecond"
    )


def test_preserves_article_split_across_containers():
    articles = [
        [make_text(4, i), make_text(40, 20 + i), make_text(40, 40 + i)]
        for i in range(8)
    ]
    layout = "<div><h1>{}</h1><p>{}</div><div><p>{}</div>"
    assert texts(*(layout.format(*blocks) for blocks in articles)) == list(
        map("\n".join, articles)
    )


def test_removes_constant_lines_but_keeps_frequent_lines():
    articles = [
        story(seed) + ["A popular saying."] * (seed % 2) for seed in range(1, 11)
    ]
    pages = [
        f"<article><p>{'<p>'.join(blocks)}<p>Tell a friend!</article>"
        for blocks in articles
    ]
    assert texts(*pages) == list(map("\n".join, articles))


def test_duplicate_articles_are_not_treated_as_boilerplate():
    pages = [
        f"<div class=ad>{i}</div><article><p>{make_text(50, 1)}<p>v{i % 9}</article>"
        for i in range(20)
    ]
    assert texts(*pages) == [f"{make_text(50, 1)}\nv{i % 9}" for i in range(20)]


def test_handles_large_hosts_and_edge_case_rows(spark):
    long_text = make_text(100_000, 1)
    cases = [
        (i, f"https://Big.example/{i}", unmarked_page(i), "\n".join(story(i)))
        for i in range(1, 200)
    ]
    cases += [
        cases[0],
        (None, "http://big.example:80/none", None, ""),
        (301, None, "<p>no address", "no address"),
        (302, "not an address", "", ""),
        (302, "https://long.example/", f"<p>{long_text}", long_text),
    ]
    result = extract_main_text(
        make_pages_df(spark, [case[:3] for case in cases]), cohort_pages=30
    )
    assert collect_multiset(result, "*") == Counter(
        (i, url, text) for i, url, _, text in cases
    )


def test_empty_input_returns_empty_output(spark):
    assert extract_main_text(make_pages_df(spark, [])).isEmpty()


def test_query_extracts_article_from_each_page(spark, large_dir):
    expected = Counter()
    for page in read_table(spark, large_dir, "pages").collect():
        parts = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(part).split()) for part in parts))
        )
        expected[page.page_id, page.url, text, len(text)] += 1
    assert collect_multiset(queries.main_texts(spark, large_dir), "*") == expected
