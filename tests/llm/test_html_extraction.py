"""Test wrapper induction and article extraction. All pages, including the malformed ones, are synthetic."""

import json
import random
from functools import reduce

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.rows import collect_by_key, create_df, collect_sorted_tuples
from zonepulse.llm import wrappers
from zonepulse.llm.html_extraction import extract_text, infer_wrappers
from zonepulse.llm.html_tree import parse_page
from zonepulse.llm.main_text import extract_main_text
from zonepulse.llm.wrappers import Term
from zonepulse.schemas import LONG, STRING, build_schema

PAGE_SCHEMA = build_schema(page_id=LONG, url=STRING, html=STRING)

# One site marks its sections with semantic tags, one with class names, and one not at all.
TEMPLATES = {
    "tags": (
        "<html><head><title>{title}</title><script>if (a < b) write('</p>')</script></head><body>"
        "<header><h1>The site</h1></header><nav>{links}</nav><main><article><header><h1>{title}</h1></header>{body}"
        "<div class='x ad-slot'>{advert}</div><div class=k>Please share this story</div></article>"
        "<section id=comments>{comments}</section></main><aside><p>{advert}</aside>"
        "<form><p>Your name <input></form><footer>{advert}</footer>"
    ),
    "classes": (
        "<div class='page has-sidebar'><div id=cookieNotice>{advert}</div><div class=top-menu>{links}</div>"
        "<div class=head><h1>{title}</h1></div><div class='post-{number} entry'>{body}<ul>{links}</ul></div>"
        "<div class=sidebar>{advert}</div><div class=comment-list>{comments}</div></div>"
    ),
    "bare": (
        "<form><div>{links}</div><div>{advert}</div><div><h1>{title}</h1>{body}<div>All rights reserved.</div></div>"
        "<div><h3>Readers say</h3>{comments}</div><table><tr><td>Imprint and contact</table></form>"
    ),
}


def generate_site_pages(template: str, num_pages: int = 12) -> list[tuple[str, str]]:
    """Generate pairs of page HTML and expected article text."""
    samples = []
    for page_index in range(num_pages):
        rng = random.Random(page_index)
        title, advert, *blocks = (
            generate_text(rng.random(), count)
            for count in [4, 12, *[40] * rng.randrange(1, 9)]
        )
        comments = [
            f"<div><h4>reader{n}</h4><p>{generate_text(rng.random(), 40)}</div>"
            for n in range(rng.randrange(14))
        ]
        parts = {
            "links": "".join(
                f"<li><a href='/{n}'>{generate_text(rng.random(), 2)}</a>"
                for n in range(rng.randrange(2, 6))
            ),
            "body": "".join(
                rng.choice(("<p>{}</p>", "<p><b>{}<br>", "<h2>{}</h2>")).format(text)
                for text in blocks
            ),
            "comments": "".join(comments),
        }
        samples.append(
            (
                template.format(title=title, advert=advert, number=page_index, **parts),
                "\n".join([title, *blocks]),
            )
        )
    return samples


def infer_wrapper(pages: list[str]) -> Term:
    return reduce(
        lambda wrapper, term: wrapper.absorb(term) or wrapper,
        map(Term.of, map(parse_page, pages)),
    )


def extract_single_page(html: str) -> str:
    return extract_main_text(parse_page(html), infer_wrapper([html]))


def infer_round_tripped_wrapper(pages: list[str], tasks: int = 1) -> Term:
    partial_wrappers = [
        Term.from_json(infer_wrapper(pages[task::tasks]).to_json())
        for task in range(tasks)
    ]
    return Term.from_json(
        reduce(
            lambda wrapper, term: wrapper.absorb(term) or wrapper, partial_wrappers
        ).to_json()
    )


def extract_site_pages(pages: list[str], tasks: int = 1) -> list[str]:
    wrapper = infer_round_tripped_wrapper(pages, tasks)
    return [extract_main_text(parse_page(html), wrapper) for html in pages]


def name(number: int) -> str:
    """Return a unique CSS class name for the given number."""
    return "x" + "".join(chr(ord("a") + int(digit)) for digit in str(number))


def test_mismatches_generalize_to_text_optional_and_repeated_terms():
    pages = [
        "<h2>Books</h2><p>Ann<dl><dt>A<dd>1",
        "<h2>Books</h2><pre>new</pre><p>Bo<dl><dt>B<dd>2<dt>C<dd>3",
    ]
    expected = "<body><h2>#fixed</>(<pre>#fixed</>)?<p>#text</><dl>(<dt>#text</><dd>#text</>)+</></>"
    assert (
        str(infer_wrapper(pages))
        == str(Term.from_json(infer_wrapper(pages[::-1]).to_json()))
        == expected
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(["p", "h2", "pre", "ul"]), min_size=1, max_size=14),
        min_size=2,
        max_size=8,
    )
)
def test_wrapper_matches_all_training_pages(tag_lists):
    pages = ["".join(f"<{tag}>x</{tag}>" for tag in tags) for tags in tag_lists]
    wrapper = infer_wrapper(pages[::2])
    wrapper.absorb(infer_wrapper(pages[1::2]))
    assert all(wrappers._match(wrapper.children, tags) for tags in tag_lists)
    assert sum(term.plain_chars for term in wrapper.walk()) == sum(map(len, tag_lists))


def test_wrapper_size_is_bounded_for_site_without_template():
    rng = random.Random(0)
    pages = [
        "".join(f"<div class={generate_text(rng.random(), 1)}>x" for _ in range(30))
        for _ in range(300)
    ]
    assert len(list(Term.from_json(infer_wrapper(pages).to_json()).walk())) <= 600


LINK_LISTS = "".join(
    f"<ul>{f'<li><a href=/{n}>Topic {n}</a>' * 31}</ul>" for n in range(10)
)
LARGE_PARTS = {
    "menu": f"<nav>{LINK_LISTS}</nav>",
    "unmarked menu": f"<div>{LINK_LISTS}</div>",
    "long list": f"<div class=z><ul>{''.join(f'<li>{generate_text(n, 4)}' for n in range(400))}</ul></div>",
    "named boxes": "".join(
        f"<div class={name(n)}><p>{generate_text(n, 9)}</div>" for n in range(1200)
    ),
}


@pytest.mark.parametrize("tasks", [1, 12])
@pytest.mark.parametrize("template", TEMPLATES)
@pytest.mark.parametrize("part", LARGE_PARTS)
def test_removes_all_boilerplate_from_large_template(part, template, tasks):
    pages, articles = zip(
        *generate_site_pages(
            TEMPLATES[template].replace(">", f">{LARGE_PARTS[part]}", 1)
        )
    )
    assert extract_site_pages(pages, tasks) == list(articles)


def test_removes_repeated_boilerplate_next_to_optional_element():
    boilerplate = "".join(f"<div><p>{generate_text(n, 9)}</div>" for n in range(300))
    pages, articles = zip(*generate_site_pages(boilerplate + TEMPLATES["tags"]))
    assert extract_site_pages(
        ["<div class=ad>Buy</div>" * (n % 2) + html for n, html in enumerate(pages)], 3
    ) == list(articles)


@pytest.mark.parametrize("tasks", [1, 4])
def test_generalizes_rare_terms_and_learns_template_from_later_pages(tasks):
    irregular_pages = [
        "".join(f"<div class={name(30 * page + n)}>x</div>" for n in range(30))
        for page in range(100)
    ]
    pages, articles = zip(*generate_site_pages(TEMPLATES["tags"], 120))
    wrapper = infer_round_tripped_wrapper([*irregular_pages, *pages], tasks)
    trees = list(map(parse_page, [*irregular_pages, *pages]))
    assert len(list(wrapper.walk())) <= 600
    assert all(
        wrappers._match(wrapper.children, [block.label for block in tree.children])
        for tree in trees
    )
    assert sum(term.plain_chars for term in wrapper.walk()) == sum(
        tree.plain_chars for tree in trees
    )
    assert [extract_main_text(tree, wrapper) for tree in trees] == [
        "\n".join("x" * 30)
    ] * 100 + list(articles)


def test_extracts_articles_from_all_sites(either_spark):
    samples = [
        (host, *page)
        for host, template in TEMPLATES.items()
        for page in generate_site_pages(template)
    ]
    rows = [
        {"page_id": n, "url": f"//{host}.example/{n}", "html": html}
        for n, (host, html, _) in enumerate(samples)
    ]
    actual = collect_by_key(
        extract_text(create_df(either_spark, PAGE_SCHEMA, rows).repartition(3)),
        "page_id",
        "text",
    )
    assert actual == {n: article for n, (_, _, article) in enumerate(samples)}


def test_single_page_extraction_keeps_unmarked_boilerplate():
    html, article = generate_site_pages(TEMPLATES["tags"])[0]
    assert extract_single_page(html) == f"{article}\nPlease share this story"


def test_duplicate_pages_keep_article_text():
    html = "<nav>Home</nav><article><h1>Title</h1><p>Body</article>"
    assert (
        extract_main_text(parse_page(html), infer_wrapper([html] * 9)) == "Title\nBody"
    )


@pytest.mark.parametrize(
    "block",
    ["<blockquote>{}</blockquote>", "<pre>{}</pre>", "<table><tr><td>{}</table>"],
)
@pytest.mark.parametrize(("copies", "others"), [(3, 40), (3, 4), (40, 4)])
@pytest.mark.parametrize("exact", [True, False])
def test_keeps_block_found_only_in_duplicate_pages(block, copies, others, exact):
    samples = generate_site_pages(TEMPLATES["tags"], others)
    for copy_index in range(copies):
        texts = [
            generate_text(1, 40),
            generate_text(2, 40),
            generate_text(3, 30),
            generate_text(4 if exact else 4 + copy_index, 20),
        ]
        body = f"<p>{{}}<p>{{}}{block}<p>{{}}".format(*texts)
        html = TEMPLATES["tags"].format(
            title="Title",
            body=body,
            advert=generate_text(copy_index, 9),
            links="",
            comments="",
        )
        samples.append((html, "\n".join(["Title", *texts])))
    pages, articles = zip(*samples)
    assert extract_site_pages(pages) == extract_site_pages(pages, 3) == list(articles)


def test_keeps_repeated_text_with_low_document_frequency():
    samples = generate_site_pages(TEMPLATES["tags"], 40)
    for index, (html, article) in enumerate(samples[:3]):
        samples[index] = (
            html.replace("</article>", "<pre>Chorus</pre>" * 9 + "</article>"),
            article + "\nChorus" * 9,
        )
    pages, articles = zip(*samples)
    assert extract_site_pages(pages, 3) == list(articles)


@pytest.mark.parametrize(
    "layout",
    [
        "<div>Welcome</div><article><h1>Title</h1>{body}</article><div>Imprint</div>",
        "<div class=a>{advert}</div><div class=b><h1>Title</h1>{body}</div><div>Imprint</div>",
        "<div class=a><h1>Title</h1></div><div class=b>{body}</div><div>Imprint</div>",
    ],
    ids=["article", "advert", "headline apart"],
)
@pytest.mark.parametrize("paragraph", ["<p>{}</p>", "<div><p>{}</p></div>"])
@pytest.mark.parametrize("copies", [3, 30])
def test_near_duplicate_pages_keep_shared_paragraphs(layout, paragraph, copies):
    texts = [
        [
            generate_text(1, 40),
            generate_text(2, 40),
            generate_text(9 + copy_index, 40),
            generate_text(3, 40),
        ]
        for copy_index in range(copies)
    ]
    pages = [
        layout.format(
            body="".join(map(paragraph.format, page_texts)), advert=generate_text(n, 9)
        )
        for n, page_texts in enumerate(texts)
    ]
    assert extract_site_pages(pages, 3) == [
        "\n".join(["Title", *page_texts]) for page_texts in texts
    ]


@pytest.mark.parametrize(
    "texts",
    [
        [[generate_text(1, 40), generate_text(9 + page, 40)] for page in range(6)],
        [
            [
                generate_text(1, 20),
                generate_text(2, 20),
                generate_text(3, 20),
                generate_text(9 + page, 90),
            ]
            for page in range(6)
        ],
        [
            [
                generate_text(9 + page if position == page else position, 40)
                for position in range(6)
            ]
            for page in range(5)
        ],
    ],
    ids=["half changes", "most changes", "each changes another"],
)
def test_article_versions_with_same_headline_keep_shared_text(texts):
    pages = [
        "<p>".join(["<article><h1>Title</h1>", *page_texts]) for page_texts in texts
    ]
    assert extract_site_pages(pages, 2) == [
        "\n".join(["Title", *page_texts]) for page_texts in texts
    ]


def test_removes_boilerplate_from_distinct_articles_with_same_headline():
    pages, articles = zip(
        *generate_site_pages(TEMPLATES["tags"].replace("{title}", "News"))
    )
    assert extract_site_pages(pages) == [
        "News\n" + article.partition("\n")[2] for article in articles
    ]


@pytest.mark.parametrize("template", TEMPLATES)
def test_removes_boilerplate_longer_than_articles(template):
    pages, articles = zip(
        *generate_site_pages(
            TEMPLATES[template].replace(
                ">", f"><div class=z><p>{generate_text(5, 900)}</div>", 1
            )
        )
    )
    assert extract_site_pages(pages, 3) == list(articles)


def test_removes_boilerplate_from_site_with_multiple_layouts():
    pages, articles = zip(
        *generate_site_pages(TEMPLATES["tags"], 20)[:12],
        *generate_site_pages(TEMPLATES["bare"], 20)[12:],
    )
    assert extract_site_pages(pages, 3) == list(articles)


def test_deserializes_legacy_wrapper_without_page_counts():
    def strip_page_counts(label, children, *rest):
        return [label, [strip_page_counts(*child) for child in children], *rest[:5]]

    pages, articles = zip(*generate_site_pages(TEMPLATES["tags"]))
    wrapper = Term.from_json(
        json.dumps(strip_page_counts(*json.loads(infer_wrapper(pages).to_json())))
    )
    assert [extract_main_text(parse_page(html), wrapper) for html in pages] == list(
        articles
    )


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<p>a &amp;amp; b&nbsp;&#x1F600;&lt;p&gt;\n\t c</p>", "a &amp; b 😀<p> c"),
        (
            "<P title='a>b'>in<I>li</I>ne<BR/>next<!-- <p>not this --></P><p> </p><p>1 < 2",
            "inline next\n1 < 2",
        ),
        (
            "<ul><li>one<li>two</ul></div></p><p hidden>no<p>three<script>never closed",
            "one\ntwo\nthree",
        ),
        ("no markup at all", "no markup at all"),
        ("<p>cut <a href='", "cut"),
        ("<h1>title</h1>" + "<p>again" * 60, "title" + "\nagain" * 60),
        ("<nav>only furniture</nav>", ""),
        ("<div>" * 5000 + "deep" + "</div>" * 5000, "deep"),
    ],
    ids=[
        "references",
        "inline",
        "unclosed",
        "plain",
        "cut",
        "repeats",
        "furniture",
        "deep",
    ],
)
def test_parses_markup_leniently(html, text):
    assert extract_single_page(html) == text


@pytest.mark.parametrize("depth", [58, 59, 60, 70, 5000])
@pytest.mark.parametrize(
    "html",
    [
        "<nav>{divs}Home</nav><article><h1>Title</h1><p>Body</article>",
        "{divs}<h1>Title</h1><div class=ad><p>Buy</div><p>Body<div id=comments><p>First</div><footer>Imprint</footer>",
        "{divs}<article><header><h1>Title</h1></header><aside></section></li>More</aside><p hidden>No<p>Body",
        "{divs}<form><h1>Title</h1><ul><li class=ad>Buy<li>Body</ul><nav>Home</nav></form>",
    ],
    ids=["unclosed menu", "furniture", "stray and implied ends", "frame"],
)
def test_closes_tags_and_removes_boilerplate_at_any_depth(html, depth):
    assert extract_single_page(html.format(divs="<div>" * depth)) == "Title\nBody"


@pytest.mark.parametrize("depth", [70, 500])
@pytest.mark.parametrize("template", TEMPLATES)
def test_extracts_articles_from_deeply_nested_pages(template, depth):
    pages, articles = zip(*generate_site_pages("<div>" * depth + TEMPLATES[template]))
    assert extract_site_pages(pages, 3) == list(articles)


def test_extracts_text_from_edge_case_rows_with_precomputed_wrappers(spark):
    paragraphs = [generate_text(n, 50) for n in range(3000)]
    rows = [(1, None, None), (2, "", ""), (3, "no url", "<p>x"), (3, "no url", "<p>x")]
    rows += [(None, "HTTP://user@Long.example:80/", "<p>".join(["", *paragraphs]))]
    pages = with_conflicting_columns(
        create_df(
            spark, PAGE_SCHEMA, [dict(zip(PAGE_SCHEMA.names, row)) for row in rows]
        )
    )
    wrappers_df = infer_wrappers(pages)
    assert collect_sorted_tuples(wrappers_df, "host") == [("",), ("long.example",)]
    extracted_df = extract_text(
        pages.selectExpr("*", "'theirs' AS text"), wrappers_df.filter("host != ''")
    )
    assert collect_sorted_tuples(extracted_df, "page_id", "text") == [
        (None, "\n".join(paragraphs)),
        (1, ""),
        (2, ""),
        (3, "x"),
        (3, "x"),
    ]
    assert extracted_df.columns == [*pages.drop("html").columns, "text"]
    assert extract_text(pages.limit(0)).isEmpty()
