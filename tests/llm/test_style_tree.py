"""Tests for boilerplate removal with site style trees. All pages are synthetic."""

import re
from html import unescape

import pytest

from tests.llm.samples import random_text, read_parquet_rows, with_conflicting_columns
from tests.support.compare import assert_same_rows
from tidewatch.llm import queries
from tidewatch.llm.style_tree import extract_main_text, build_site_style_trees


def pages(spark, rows):
    pages_df = spark.createDataFrame(rows, "url string, html string, text string")
    return with_conflicting_columns(pages_df)


def assert_extracted(spark, rows, **options):
    result = extract_main_text(
        pages(spark, [(url, html, "") for url, html, _ in rows]), **options
    )
    assert_same_rows(result, pages(spark, rows))


def make_non_semantic_page(article: str) -> str:
    """Build a page with no semantic markup to identify the article."""
    return (
        "<div><div>Daily Paper</div><div>Home News Sport</div></div>"
        f"<div><div><p>{article}</p></div><div><p>Tell a friend</p></div></div>"
        "<table><tr><td>Imprint<td>Privacy</table>"
    )


def full_page_text(article: str) -> str:
    return f"Daily Paper Home News Sport {article} Tell a friend Imprint Privacy"


@pytest.mark.parametrize("max_broadcast_nodes", [0, 1000])
def test_learns_template_per_host(spark, max_broadcast_nodes):
    articles = [random_text(seed, 30) for seed in range(12)]
    rows = [
        (f"https://Big.example/{n}", make_non_semantic_page(text), text)
        for n, text in enumerate(articles)
    ]
    rows += [rows[0]] * 30
    for url in ("http://lone.example/", None, "no host"):
        rows.append(
            (url, make_non_semantic_page(articles[0]), full_page_text(articles[0]))
        )
    rows += [
        (
            "http://mirror.example",
            make_non_semantic_page(articles[1]),
            full_page_text(articles[1]),
        )
    ] * 5
    assert_extracted(spark, rows, max_broadcast_nodes=max_broadcast_nodes)


def test_removes_unmarked_low_cardinality_blocks_as_boilerplate(spark):
    def make_page(n: int) -> str:
        return f"<div>{random_text(n % 5, 4)}</div><div><p>{random_text(100 + n, 30)}</div>"

    assert_extracted(
        spark,
        [("//a.example", make_page(n), random_text(100 + n, 30)) for n in range(40)],
    )


def test_keeps_article_and_removes_nested_boilerplate_in_near_duplicates(spark):
    def make_page(n: int) -> str:
        return f"<article><h1>Same</h1><p>Lead<p>{random_text(n, 9)}<p class=plug>Follow us</article>"

    rows = [
        ("//a.example", make_page(n), f"Same Lead {random_text(n, 9)}")
        for n in range(9)
    ]
    assert_extracted(spark, rows)


def test_importance_is_entropy_of_content_and_presentation(spark):
    def make_page(n: int) -> str:
        layout = f"<section>{'<hgroup></hgroup>' * (1 + n % 2)}</section>"
        return f"<h2>fixed</h2><h3>one of two: {n % 2}</h3><p>{random_text(n, 20)}</p>{layout}"

    tree = build_site_style_trees(
        pages(spark, [("//a.example", make_page(n), "") for n in range(4)])
    )
    importances = sorted(row.importance for row in tree.filter("depth = 1").collect())
    assert importances == pytest.approx([0, (1 - 0.9**2) * 0.5, 0.5, 1])


def class_name(class_id: int) -> str:
    return "".join(chr(ord("a") + int(digit)) for digit in f"{class_id:04}")


def make_page_with_class(class_id: int, article: str) -> str:
    return f"<div>Daily Paper</div><div class=content><div class={class_name(class_id)}>{article}"


@pytest.mark.parametrize("max_broadcast_nodes", [0, 1000])
def test_learns_separate_template_for_small_section_of_large_host(
    spark, max_broadcast_nodes
):
    def make_page(n: int, article: str) -> str:
        section_page = f"<section>Chess corner</section><section>{article}</section>"
        return section_page if n < 4 else make_non_semantic_page(article)

    rows = [
        ("//a.example", make_page(n, random_text(n, 20)), random_text(n, 20))
        for n in range(1000)
    ]
    assert_extracted(spark, rows, max_broadcast_nodes=max_broadcast_nodes)


@pytest.mark.parametrize(("kinds", "count"), [(210, 2520), (4, 4), (3, 6)])
def test_articles_in_rare_blocks_are_not_pruned_with_common_parent(spark, kinds, count):
    articles = [random_text(seed, 20) for seed in range(count)]
    rows = [
        ("//a.example", make_page_with_class(n % kinds, text), text)
        for n, text in enumerate(articles)
    ]
    assert_extracted(spark, rows)


@pytest.mark.parametrize("max_task_nodes", [2, 12])
def test_style_tree_is_independent_of_task_count(spark, max_task_nodes):
    htmls = [
        make_non_semantic_page(random_text(n, 20))
        + make_page_with_class(n % 9, f"{n % 2}")
        for n in range(36)
    ]
    pages_df = pages(
        spark, [(f"//{host}.example", html, "") for host in "ab" for html in htmls]
    )
    tree = build_site_style_trees(pages_df, max_task_nodes=max_task_nodes)
    assert_same_rows(tree, build_site_style_trees(pages_df))


def test_handles_deeply_nested_template(spark):
    articles = [random_text(seed, 20) for seed in range(3)]
    rows = [
        ("//a.example", "<div>" * 5000 + make_non_semantic_page(text), text)
        for text in articles
    ]
    assert_extracted(spark, rows)


@pytest.mark.parametrize("tag", ["footer", "section"])
def test_pages_sharing_long_disclaimer_are_not_duplicates(spark, tag):
    disclaimer = f"<{tag}>{random_text(99, 200)}</{tag}>"
    articles = [random_text(seed, 20) for seed in range(6)]
    rows = [
        ("//a.example", make_non_semantic_page(text) + disclaimer, text)
        for text in articles
    ]
    assert_extracted(spark, rows)


def test_keeps_article_in_duplicates_differing_only_by_ad_or_counter(spark):
    articles = [random_text(seed, 30) for seed in range(4)]
    rows = [("//a.example", make_non_semantic_page(text), text) for text in articles]
    for n in range(40):
        page_with_counter = make_non_semantic_page(f"{articles[0]}<p>Visit {n}")
        rows.append(("//a.example", page_with_counter, f"{articles[0]} Visit {n}"))
        page_with_ad = f"{make_non_semantic_page(articles[0])}<div class=ad>{random_text(50 + n, 90)}</div>"
        rows.append(("//mirror.example", page_with_ad, full_page_text(articles[0])))
    assert_extracted(spark, rows)


def test_extracts_text_from_markup_on_single_page_hosts(spark):
    long_text = random_text(22, 100_000)
    expected = {
        None: "",
        "": "",
        "plain\n text, 1 < 2": "plain text, 1 < 2",
        "<title>T</title><script>x='</p><p>'</script><style>p{}</style><!-- <p>c -->a": "a",
        "<p>in<b>line</b> x<br>y<p title='a>b'>z": "inline x y z",
        "&amp;lt; &#233;&euro;&nbsp;x": "&lt; é€ x",
        "<header>site</header><article><header><h1>H</h1></header>a<div class='ad-slot'>buy</div>"
        "b<section id=comments><article>nice</article></section></article><p>loose": "H a b",
        "<nav>m</nav><aside>s</aside><form>f</form><div hidden>h</div><p>a<footer>c": "a",
        "<form><div class=has-sidebar><main><p>a <a href=x>link</a></main></div></form>": "a link",
        "<ul><li><a href=/a>Home</a><li><a href=/b>News</a></ul><div>story</div>": "story",
        "</div></p><svg/>a<div>b</span><a href='unclosed": "a b",
        f"&#{'0' * 5000}65;&#{'9' * 5000};": "A\ufffd",
        "a<script>never closed": "a",
        "<div>" * 20_000 + "deep": "deep",
        "<a " * 50_000: "",
        f"<article><p>{long_text}": long_text,
    }
    assert_extracted(
        spark, [(f"//{n}.example", *page) for n, page in enumerate(expected.items())]
    )


def test_empty_table(spark):
    assert_extracted(spark, [])


def test_query_extracts_articles_from_stored_pages(spark, large_dir):
    expected = []
    for page in read_parquet_rows(large_dir, "pages"):
        article = re.search("(?s)<article>(.*)</article>", page.pop("html"))[1]
        text = " ".join(unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append({**page, "text": text, "n_chars": len(text)})
    assert_same_rows(queries.html_extraction(spark, large_dir), expected)
