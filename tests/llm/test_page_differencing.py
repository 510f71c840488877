"""Test HTML parsing, line alignment and boilerplate removal. All pages and hosts are synthetic."""

import random
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from funnelwright.llm.html_lines import text_lines
from funnelwright.llm.page_differencing import (
    find_common_lines,
    extract_main_text,
    remove_boilerplate,
)
from tests.llm.corpus import generate_words
from tests.support.results import in_order, rows
from tests.support.tables import make_df

PAGES_SCHEMA = "page_id long, url string, html string"


def main_text(html: str, *neighbours: str) -> str:
    return " ".join(
        line.text
        for line in remove_boilerplate(
            text_lines(html), map(text_lines, neighbours)
        ).kept
    )


def make_non_semantic_page(section: str, story: str) -> str:
    """Build a page with no semantic markup to distinguish content from boilerplate."""
    return f"<p>Welcome to the {section} desk</p><div><p>{story}</p></div><p>Printed by the {section} desk</p>"


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        (None, ""),
        (f"a&#{'9' * 5000};b", "a\ufffdb"),
        (
            "bare  &lt;text&gt;\n&amp;amp; 1 < 2 &#233;&nbsp;x",
            "bare <text> &amp; 1 < 2 é x",
        ),
        ("<p>in<b>line</b><br>next<p>open<li>item</i></span>", "inline next open item"),
        (
            "<title>t</title><style>p{}</style><SCRIPT>a='</p>'</SCRIPT>x<!-- <p>no -->y<script>never closed",
            "xy",
        ),
        (
            '<p title="a > b" data-x=it\'s>kept</p><p hidden>no</p><div style="display: none">no</div><p',
            "kept",
        ),
        (
            "<header>h</header><nav>n</nav><p>text</p><aside>a</aside><form>f</form><footer>f</footer>",
            "text",
        ),
        (
            "<div class='cookie-notice'>c</div><p>text</p><div id=comments><p>c</div><div class=ad>a</div>",
            "text",
        ),
        (
            "<div>teaser</div><article><header><h1>Title</h1><p>by X</header><p>text</article>",
            "Title text",
        ),
        (
            "<article class=tag-cookies><div class=entry-header><h1><a href=/>T</a></h1></div>x</article>",
            "T x",
        ),
        (
            "<article><h1>T</h1><p>text</p><article>a reply</article></article><article>teaser</article>",
            "T text",
        ),
        (
            "<div>Offer of the day</div><div><p>A paragraph of text.</p>more</div>",
            "A paragraph of text. more",
        ),
        (
            "<form><div class='page has-sidebar'><article><p>text</article></div></form>",
            "text",
        ),
        (
            "<article><p>text</p><section class=comments><article><p>c</article></section></article>",
            "text",
        ),
        (
            "<div><a href=/>Home</a> | <a href=/b>Us</a></div><div><p>see <a href=/c>this</a> too</div>",
            "see this too",
        ),
        ("<div>" * 50_000 + "deep" + "</p>" * 50_000, "deep"),
    ],
    ids=lambda value: str(value)[:20],
)
def test_extracts_visible_content_without_neighbours(html, expected):
    assert main_text(html) == expected


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/=\"' a&;!-",
                "<p",
                "<div>",
                "</div>",
                "<article>",
                "<header>",
                "<script",
            ]
        )
    )
)
def test_text_lines_accepts_malformed_html(fragments):
    assert all(
        line.text == line.text.strip() != "" for line in text_lines("".join(fragments))
    )


@settings(deadline=None, database=None, max_examples=300)
@given(st.text("abcd", max_size=25), st.text("abce", max_size=25))
def test_alignment_is_longest_common_subsequence(left, right):
    lengths = [0] * (len(right) + 1)
    for left_char in left:
        previous, lengths = lengths, [0]
        for j, right_char in enumerate(right):
            lengths.append(
                previous[j] + 1
                if left_char == right_char
                else max(previous[j + 1], lengths[-1])
            )
    indices = sorted(find_common_lines(left, right))
    remaining = iter(right)
    assert len(indices) == lengths[-1] and all(left[i] in remaining for i in indices)


def test_removes_shared_lines_but_ignores_duplicate_neighbours():
    page = make_non_semantic_page("news", "A story of its own.")
    neighbour = make_non_semantic_page("news", "Quite another story.")
    assert main_text(page).startswith("Welcome")
    assert (
        main_text(page, neighbour)
        == main_text(page, page, neighbour)
        == "A story of its own."
    )
    assert main_text(make_non_semantic_page("news", "Hi"), neighbour, page) == "Hi"


def test_near_duplicate_neighbours_do_not_remove_content():
    paragraphs = [f"<p>Paragraph {i}." for i in range(30)]
    assert (
        main_text(
            "".join(paragraphs), "".join(paragraphs[1:]), "".join(paragraphs[:-1])
        ).count("Paragraph")
        == 30
    )
    page = "<div>Site</div><div><h1>{}</h1><p>{}</div><div>Replies</div><div class=r>{}</div>"
    story = ("Title", "The story itself.")
    pages = (
        page.format(*story, "First reply."),
        page.format(*story, "Second."),
        page.format("Other", "Else.", ""),
    )
    assert main_text(*pages) == "Title The story itself."


def test_removes_unmarked_comment_section_and_keeps_text_around_ad():
    page = (
        "<div class=a1><p>{0} opens at length.</div><div>Buy now</div><div class=a2><p>{0} closes.</div>"
        "<div class=b><h3>Readers say</h3><div>Bravo {0}</div></div>"
    )
    assert (
        main_text(page.format("Ann"), page.format("Bo"))
        == "Ann opens at length. Ann closes."
    )


def test_article_keeps_shared_sentence_and_drops_shared_widget():
    page = "<article><p>{} wrote all of this.</p><p>All rights reserved.</p><div>Tell a friend</div></article>"
    assert (
        main_text(page.format("Ann"), page.format("Bo"))
        == "Ann wrote all of this. All rights reserved."
    )


@pytest.mark.parametrize(
    "layout",
    [
        "<div class=k1>{menu}</div><div class=k2>{notice}</div><div class=q>{article}</div>"
        "<div class=z><h4>Replies</h4><div><p>{remark}</div></div><div class=k3>{notice} {links}</div>",
        "<table><tr><td>{menu}{links}<td>{article}<td>{notice}<p>{remark}</table>",
        "<body>{menu}<p>{notice}</p>{article}{links}<p>{notice}</p></body>",
        "<header>{menu}</header><main>{article}<section><h2>Replies</h2><p class=reply>{remark}</section></main>",
    ],
)
def test_extracts_article_without_article_tag(layout):
    rng = random.Random(3)

    def random_text(length):
        return " ".join(generate_words(rng, length))

    def random_links():
        return (
            "<ul>"
            + "".join(f"<li><a href=/>{random_text(3)}</a>" for _ in range(5))
            + "</ul>"
        )

    boilerplate = {"menu": random_links(), "notice": random_text(40)}
    articles = [[random_text(5), random_text(60), random_text(30)] for _ in range(3)]
    pages = [
        layout.format(
            **boilerplate,
            article="<h1>{}</h1><p>{}</p><p>{}</p>".format(*parts),
            remark=random_text(150),
            links=random_links(),
        )
        for parts in articles
    ]
    assert main_text(*pages) == " ".join(articles[0])


@pytest.mark.parametrize("title", ["", "<h1>{}</h1>"])
@pytest.mark.parametrize(
    "layout",
    [
        "<div>{story}</div><article><p>{teaser}</p></article>",
        "<form><div>{site}</div><div>{story}</div></form>",
        "<div class=content-sidebar-wrap><div>{story}</div><div class=sidebar><p>{remark}</div></div>",
        "<article class='post comments-open'>{story}<div class=comments><p>{remark}</div></article>",
        "<article>{story}<p>{advert}</p><div class=share-links>{teaser}</div></article>",
        "<article><section id=market-share>{story}</section></article><form><p>{teaser}</form>",
    ],
)
def test_keeps_unique_body_despite_misleading_markup_and_removes_shared_ad(
    layout, title
):
    rng = random.Random(6)

    def random_text(length):
        return " ".join(generate_words(rng, length))

    boilerplate = {"site": random_text(3), "advert": random_text(20)}
    body = title + "<p>{}</p><h2 id=market-share>{}</h2><p>{}</p>"
    articles = [
        [random_text(size) for size in (5, 30, 3, 20)[not title :]] for _ in range(3)
    ]
    template = f"<div>{{site}}</div>{layout}<div><p>{{site}}</div>"
    pages = [
        template.format(
            **boilerplate,
            story=body.format(*parts),
            teaser=random_text(15),
            remark=random_text(200),
        )
        for parts in articles
    ]
    assert main_text(*pages) == " ".join(articles[0])


def test_recovers_titled_article_from_boilerplate_but_not_ads():
    page = "<div>Site</div><nav><a href=/>Home</a><div><h1>{0}</h1><p>All about {0}.</div><div class=ad>Buy {0}</div>"
    assert main_text(page.format("Ann"), page.format("Bo")) == "Ann All about Ann."
    empty_page = (
        "<header><h1>Site</h1></header><div class=ad>Buy {}</div><article></article>"
    )
    assert (
        main_text(empty_page.format("this"), empty_page.format("that"))
        == main_text(empty_page)
        == ""
    )


def test_keeps_duplicate_article_when_boilerplate_varies():
    page = "<div><p>{}</p></div><article><h1>Title</h1><p>Short.</p></article>"
    assert (
        main_text(*(page.format(f"Offer number {i} of the day") for i in range(4)))
        == "Title Short."
    )


def test_sentence_shared_only_by_adjacent_articles_is_not_boilerplate(spark):
    pages, expected = [], []
    for page_id in range(30):
        content_lines = [
            f"Story {page_id} is told here at some length.",
            *["A well-known saying."] * (10 <= page_id < 17),
        ]
        paragraphs = "".join(
            f"<p>{line}" for line in [*content_lines, "Subscribe today."]
        )
        pages.append(
            (
                page_id,
                f"//site.example/{page_id:02}",
                f"<article>{paragraphs}</article>",
            )
        )
        expected.append((page_id, " ".join(content_lines)))
    assert (
        rows(extract_main_text(make_df(spark, PAGES_SCHEMA, pages)), "page_id", "text")
        == expected
    )


def test_non_semantic_pages_match_reference_differencing(spark):
    def lcs_indices(left, right):
        @cache
        def lcs_from(i, j):
            if i == len(left) or j == len(right):
                return frozenset()
            if left[i] == right[j]:
                return lcs_from(i + 1, j + 1) | {i}
            return max(lcs_from(i + 1, j), lcs_from(i, j + 1), key=len)

        return lcs_from(0, 0)

    rng, lines_by_url = random.Random(8), {}
    for host in range(5):
        template = [" ".join(generate_words(rng, 8)) for _ in range(8)]
        for _ in range(3**host // 2 + 1):
            lines = [line for line in template if rng.random() < 0.9]
            for _ in range(3):
                lines.insert(
                    rng.randint(0, len(lines)), " ".join(generate_words(rng, 20))
                )
            lines_by_url[f"site{host}.example", f"/{rng.random()}"] = lines

    pages = []
    expected = []
    urls = sorted(lines_by_url)
    for page_id, (host, path) in enumerate(urls):
        adjacent_urls = (
            urls[max(0, page_id - 2) : page_id] + urls[page_id + 1 : page_id + 3]
        )
        neighbours = [url for url in adjacent_urls if url[0] == host]
        lines, alignments = lines_by_url[host, path], [
            lcs_indices(lines_by_url[host, path], lines_by_url[url])
            for url in neighbours
        ]
        shared = frozenset.intersection(*alignments) if alignments else ()
        pages.append((page_id, host + path, "".join(f"<p>{line}" for line in lines)))
        expected.append(
            (
                page_id,
                " ".join(line for i, line in enumerate(lines) if i not in shared),
                len(shared),
                0,
            )
        )
    result_df = extract_main_text(make_df(spark, PAGES_SCHEMA, pages).repartition(3))
    assert rows(result_df, "page_id", "text", "n_shared", "n_set_apart") == expected
    assert sum(row[2] for row in expected) > 3 * len(pages)


@pytest.mark.parametrize("partitions", [1, 23])
def test_pairs_pages_by_nearest_path_across_partitions_but_not_hosts(
    spark, configure, partitions
):
    configure({"spark.sql.shuffle.partitions": partitions})
    pages, expected = [], []
    for page_id in range(40):
        section = f"topic{page_id // 2}"
        story = f"Story number {page_id} is told here."
        url = f"{'http' if page_id % 2 else 'https'}://{'BIG' if page_id % 3 else 'big'}.example/{section}/{page_id}#top"
        pages.append((page_id, url, make_non_semantic_page(section, story)))
        expected.append((page_id, url, story))
    unpaired_page = make_non_semantic_page("topic0", "Alone.")
    full_text = "Welcome to the topic0 desk Alone. Printed by the topic0 desk"
    long_text = " ".join(["word"] * 100_000)
    pages += [
        pages[0],
        (50, "//a.example/", unpaired_page),
        (51, None, unpaired_page),
        (52, None, make_non_semantic_page("topic0", "")),
    ]
    pages += [(None, "z.example", None), (53, "y.example", f"<p>{long_text}")]
    expected += [
        expected[0],
        (50, "//a.example/", full_text),
        (51, None, full_text),
        (52, None, full_text.replace(" Alone.", "")),
    ]
    expected += [(None, "z.example", ""), (53, "y.example", long_text)]

    pages_df = (
        make_df(spark, PAGES_SCHEMA, pages)
        .repartition(3)
        .selectExpr("*", "'rubbish' AS text", "'rubbish' AS key")
    )
    assert rows(extract_main_text(pages_df), "page_id", "url", "text") == in_order(
        expected
    )
