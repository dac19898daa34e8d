"""Tests for HTML main-text extraction. All sites and pages are synthetic."""

import random
import re
from html import unescape
from itertools import product
from os.path import commonprefix

import pytest

from tests.compare import to_multiset, settings
from tests.llm.corpora import PAGES_SCHEMA, generate_prose, table
from tillroll.llm.html_extraction import (
    find_lcs_indices,
    extract_main_text,
    strip_boilerplate,
)
from tillroll.llm.html_lines import extract_page_lines
from tillroll.llm.jobs import main_texts, read_corpus_table


def test_lcs_indices_form_longest_common_subsequence():
    rng = random.Random(12)
    for _ in range(500):
        left, right = (
            [rng.randint(0, 5) for _ in range(rng.randint(0, 14))] for _ in range(2)
        )
        row = [0] * (len(right) + 1)
        for left_value in left:
            prev_row, row = row, [0]
            for j, right_value in enumerate(right):
                row.append(
                    max(
                        prev_row[j] + (left_value == right_value),
                        prev_row[j + 1],
                        row[-1],
                    )
                )
        indices, right_iter = find_lcs_indices(left, right), iter(right)
        assert len(indices) == row[-1] and indices == sorted(set(indices))
        assert all(left[i] in right_iter for i in indices)


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<title>t</title><script>a='</p>'</script><!-- <p>c --><P>a &amp;\n <b>b</b>c<br>d<p>&lt;",
            "a & bc d\n\n<",
        ),
        (
            "<header>h</header>x<article><header><h1>T</h1></header><p>a<footer>f</footer></article>",
            "T\n\na",
        ),
        (
            '<main><p class="ad">x<p title="a>b">1 < 2 <button>Go</button><div id="comments"><p>y</div></main>',
            "1 < 2",
        ),
        (
            '<body class="sidebar"><ul><li>a<li class="share-bar">b<li>c</ul><form><p>d</form><svg/>e',
            "a\n\nc\n\ne",
        ),
        ("a<div " + "<a " * 50_000, "a"),
    ],
    ids=["text", "article", "furniture", "lists", "broken"],
)
def test_strips_boilerplate_using_markup(html, text):
    assert strip_boilerplate(extract_page_lines(html), set()) == text


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ('<article class="post comments-open"><p>Body</article>', "Body"),
        ('<div class="sidebar-layout"><article><p>Body</article></div>', "Body"),
        (
            '<form><div class="sidebar"><article class="promo"><p>Body<p class="ad">Buy</article></div></form>',
            "Body",
        ),
        (
            '<article><p>Body<section id="related-work"><p>Others</section></article>',
            "Body\n\nOthers",
        ),
        (
            "<div>The unmarked body</div><article>Teaser</article>",
            "The unmarked body\n\nTeaser",
        ),
        (
            '<p>The unmarked body<div class="sidebar"><article>Teaser</article></div>',
            "The unmarked body",
        ),
        (
            '<p>Body<div id="comments"><article>A much longer comment</article></div>',
            "Body",
        ),
    ],
)
def test_keeps_main_content_despite_misleading_attributes_or_teasers(html, text):
    assert strip_boilerplate(extract_page_lines(html), set()) == text


def test_page_diff_resolves_block_with_ambiguous_class_name():
    lines = extract_page_lines(
        '<article><p>Quoted<div class="share-this-story"><p>Tell a friend</div></article>'
    )
    assert (strip_boilerplate(lines, set()), strip_boilerplate(lines, {0, 1})) == (
        "Quoted\n\nTell a friend",
        "Quoted",
    )


def test_strips_long_menu_from_short_articles_and_keeps_near_duplicate_text(spark):
    menu = [f"Menu entry {n}" for n in range(60)]
    articles = [[f"Short article {n}"] for n in range(6)]
    articles[3:3] = [
        [*articles[2], "Updated on Monday"],
        [*articles[2], "Updated on Friday"],
    ]
    rows = [
        (n, f"http://a.test/{n}", "<div>".join(menu + article))
        for n, article in enumerate(articles)
    ]
    expected = [(n, "\n\n".join(article)) for n, article in enumerate(articles)]
    assert to_multiset(
        extract_main_text(table(spark, rows, PAGES_SCHEMA)).select("page_id", "text")
    ) == to_multiset(expected)


def test_neighbour_selection_and_page_diff_match_per_host_reference(spark):
    rng, rows, expected = random.Random(15), [], []
    for host, n_pages in (("a.test", 60), ("b.test", 2), ("c.test", 1), ("d.test", 7)):
        paths = sorted(
            rng.sample(["".join(path) for path in product("xyz", repeat=4)], n_pages)
        )
        # Lines are always in the same order, so the longest common subsequence of two pages is their intersection.
        pages = [
            {bit for bit in range(8) if mask >> bit & 1}
            for mask in rng.sample(range(1, 256), n_pages)
        ]
        for page_idx, (path, line_ids) in enumerate(zip(paths, pages, strict=True)):
            neighbours = [
                n
                for n in range(n_pages)
                if abs(n - page_idx) <= 2
                and line_ids & pages[n] not in (set(), line_ids, pages[n])
            ]
            neighbours.sort(
                key=lambda n: (
                    -len(commonprefix([path, paths[n]])),
                    abs(n - page_idx),
                    n,
                )
            )
            if len(neighbours) == 1 and max(line_ids) in pages[neighbours[0]]:
                neighbours = []
            content_line_ids = (
                line_ids - line_ids.intersection(*(pages[n] for n in neighbours))
                if neighbours
                else line_ids
            )
            url = f"http://{host}/{path}"
            neighbour_url = (
                f"http://{host}/{paths[neighbours[0]]}" if neighbours else None
            )
            rows.append(
                (
                    len(rows),
                    url,
                    "<p>".join("w" * (bit + 1) for bit in sorted(line_ids)),
                )
            )
            expected.append(
                (
                    url,
                    neighbour_url,
                    "\n\n".join("w" * (bit + 1) for bit in sorted(content_line_ids)),
                )
            )
    assert to_multiset(
        extract_main_text(table(spark, rows, PAGES_SCHEMA)).select(
            "url", "neighbour_url", "text"
        )
    ) == to_multiset(expected)


def test_page_diff_removes_templates_without_markup_hints(spark):
    rng, rows, expected = random.Random(13), [], []
    for host in ("a.test", "b.test"):
        for section in ("news", "shop"):
            header, footer = (
                f"<div>{host} {section} {part}</div><div>{generate_prose(rng, 1)}</div>"
                for part in ("top", "end")
            )
            for page_idx in range(15):
                lines = generate_prose(rng, 3).split("\n")
                rows.append(
                    (
                        len(rows),
                        f"http://{host}/{section}/{page_idx}",
                        header + "<div>".join(["", *lines]) + footer,
                    )
                )
                expected.append((len(expected), "\n\n".join(lines)))
    duplicate_page = (100, rows[5][1] + "?print", rows[5][2])
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        extracted_df = extract_main_text(
            table(spark, [*rows, duplicate_page], PAGES_SCHEMA), use_markup=False
        )
    assert to_multiset(extracted_df.select("page_id", "text")) == to_multiset(
        [*expected, (100, expected[5][1])]
    )


def test_handles_edge_cases_and_empty_table(spark):
    lines = generate_prose(random.Random(14), 5000).split("\n")
    article_template = "<article><div>Share this</div><p>Quoted by both.<p>{}</article>"
    cases = [
        (1, None, None, ""),
        (None, "no url", "plain 🙂", "plain 🙂"),
        (2, "http://a.test/1", "", ""),
        (
            3,
            "http://b.test/1",
            article_template.format("First."),
            "Quoted by both.\n\nFirst.",
        ),
        (
            3,
            "http://b.test/1",
            article_template.format("First."),
            "Quoted by both.\n\nFirst.",
        ),
        (
            4,
            "http://b.test/1",
            article_template.format("Second."),
            "Quoted by both.\n\nSecond.",
        ),
        (5, "http://c.test/", "<p>".join(lines), "\n\n".join(lines)),
    ]
    extracted_df = extract_main_text(
        table(spark, [case[:3] for case in cases], PAGES_SCHEMA, clashing=True)
    )
    expected = ((page_id, url, text, len(text)) for page_id, url, _, text in cases)
    assert to_multiset(
        extracted_df.select("page_id", "url", "text", "n_chars")
    ) == to_multiset(expected)
    assert extract_main_text(table(spark, [], PAGES_SCHEMA)).collect() == []


def test_extracts_articles_from_full_table(spark, small_dir):
    def extract_article_text(html):
        blocks = re.split(
            r"</?(?:p|h1)>", re.search("<article>(.*)</article>", html, re.S)[1]
        )
        return "\n\n".join(
            filter(
                None,
                (
                    " ".join(unescape(re.sub("<.*?>", " ", block)).split())
                    for block in blocks
                ),
            )
        )

    pages = read_corpus_table(spark, small_dir, "pages").collect()
    expected = ((page.page_id, extract_article_text(page.html)) for page in pages)
    assert to_multiset(
        main_texts(spark, small_dir).select("page_id", "text")
    ) == to_multiset(expected)
