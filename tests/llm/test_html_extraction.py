"""Test wrapper inference and text extraction on synthetic sites with known article text."""

import html
import random
from functools import reduce

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from bibliomill.llm import wrappers
from bibliomill.llm.html_extraction import (
    extract_main_text,
    infer_wrappers,
    extract_page_text,
)
from bibliomill.llm.markup import parse_html
from bibliomill.session import create_small_dataframe
from tests.llm.corpus import generate_text
from tests.support import assert_same_rows, collect_sorted_rows

PAGE_SCHEMA = "page_id bigint, url string, html string"
LAYOUTS = {
    "semantic": "<head><title>{title}</title><script>var end='</p>';</script></head><header><h1>Site</h1></header>"
    "<nav><ul>{menu}</ul></nav><main><article><header><h1>{title}</h1></header>{body}<aside>{blurb}</aside>"
    "<form><label>Mail</label><input></form></article><section id=comments>{comments}</section></main>"
    "<footer>{blurb}</footer>",
    "named": "<body class=has-sidebar><div class=cookieBanner>{blurb}</div><div class='post tag-{tag}'><h1>{title}</h1>"
    "<div class=ad-slot>{blurb}</div>{body}<p hidden>{blurb}</p></div><div class=sidebar><p>{blurb}</p></div>",
    "opaque": "<div class=k1><ul>{menu}</ul></div><div class=q><div class=zz><h1>{title}</h1>{body}<div class=y>Tell"
    " your friends about us</div><div class=w>{comments}</div></div><div class=v>{blurb}</div></div><div>{blurb}</div>",
    "bare": "<div><ul>{menu}</ul></div><div><h1>{title}</h1><div>{body}</div></div><div>{comments}</div>"
    "<div><p>All rights in this site and in everything on it are reserved.</p></div>",
    "numbered": "<div class=c1><p>{blurb}</p></div><div class=c2><h1>{title}</h1>{body}<div class=c7>{blurb}</div>"
    "<div class=c8><h3>Readers write</h3><p>{blurb}</p></div></div><div class=c3>{comments}</div>",
    "nested": "<article><h1>{title}</h1><div class=t>{body}</div><section class=z>{comments}</section></article>",
    "tables": "<form><table><tr><td><ul>{menu}</ul><td><h1>{title}</h1>{body}<tr><td>{blurb}</table></form>",
}


def generate_page(layout, seed, blocks=None):
    """Return a synthetic HTML page and its expected article text."""
    rng = random.Random(f"{layout} {seed}")

    def random_text(max_words):
        return generate_text(rng.random(), rng.randint(max_words // 2, max_words))

    title = random_text(6)
    body = ""
    article_parts = []
    for i in range(blocks or rng.randint(1, 7)):
        link_text = random_text(4)
        bold_text = f"{random_text(40)} <&> é"
        tag = rng.choice(["p", "p", "p", "h2", "blockquote", "ul"]) if i else "p"
        inner_html = f"<a href='/x?a>b'>{link_text}</a>\n <b>{html.escape(bold_text).replace('é', '&#233;')}</b>"
        body += (
            f"<ul><li>{inner_html}</ul>"
            if tag == "ul"
            else f"<{tag}>{inner_html}</{tag}>"
        )
        article_parts += [link_text, bold_text]
    page = LAYOUTS[layout].format(
        title=title,
        body=body,
        tag=rng.choice(["news", "social"]),
        blurb=random_text(10),
        menu="".join(
            f"<li><a href=/{i}>{random_text(2)}</a>" for i in range(rng.randint(1, 6))
        ),
        comments="".join(
            f"<div><b>{random_text(2)}</b><p>{random_text(50)}</p></div>"
            for _ in range(rng.randrange(7))
        ),
    )
    return page, " ".join([title, *article_parts])


def induce_wrapper(*pages):
    return reduce(wrappers.generalize, (parse_html(page)[0] for page in pages))


def test_mismatches_generalize_to_slots_optionals_and_repetitions():
    wrapper = induce_wrapper(
        "<h1>Books</h1><dl><dt>a<dd>1</dl><ul><li>x</ul>",
        "<h1>Books</h1><p>New!</p><dl><dt>b<dd>2<dt>c<dd>3</dl><ul><li>y<li>z</ul>",
    )
    assert (
        wrapper.pattern()
        == "page[h1[#text] p[#text]? dl[(dt[#text] dd[#text])+] ul[li[#text]+]]"
    )
    assert [term.digest is None for term in wrapper.walk() if not term.items] == [
        False,
        False,
        True,
        True,
        True,
    ]
    assert wrappers.loads(wrappers.dumps(wrapper)).pattern() == wrapper.pattern()


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_articles_from_every_layout(layout):
    pages, articles = zip(*(generate_page(layout, i) for i in range(40)))
    wrapper = wrappers.loads(wrappers.dumps(induce_wrapper(*pages)))
    assert tuple(extract_page_text(page, wrapper) for page in pages) == articles


def test_text_shared_only_by_duplicate_pages_is_not_boilerplate():
    pages = [
        f"<article><p>{generate_text(i, 30)}</p><h6>Thanks</h6></article>"
        for i in range(8)
    ]
    duplicate_page = (
        "<article><p>Said:</p><blockquote>once</blockquote><h6>Thanks</h6></article>"
    )
    assert (
        extract_page_text(duplicate_page, induce_wrapper(*pages, *[duplicate_page] * 4))
        == "Said: once"
    )


def test_extracts_articles_from_divs_and_sections():
    assert (
        extract_page_text(
            "<div><h1>a</h1><div>b b</div><div>c</div><h2>d</h2><div>e e</div></div>"
        )
        == "a b b c d e e"
    )
    assert (
        extract_page_text(
            "<main><section><p>a a</section><nav>x</nav><section><h2>b</h2><p>c</section></main>"
        )
        == "a a b c"
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 10**6])
def test_infers_separate_wrapper_per_host(spark, as_on_a_cluster, broadcast_bytes):
    rows = [
        (n, f"https://{layout}.example:80/{n}", *generate_page(layout, n))
        for layout in LAYOUTS
        for n in range(15)
    ]
    pages_df = create_small_dataframe(
        spark, rows, f"{PAGE_SCHEMA}, article string"
    ).repartition(3)
    assert all(
        row.text == row.article
        for row in extract_main_text(
            pages_df, broadcast_bytes=broadcast_bytes
        ).collect()
    )


def test_wrappers_are_independent_of_partitioning(spark):
    pages_df = create_small_dataframe(
        spark,
        [(n, "//one.example", generate_page("opaque", n)[0]) for n in range(30)],
        PAGE_SCHEMA,
    )
    assert collect_sorted_rows(
        infer_wrappers(pages_df.coalesce(1))
    ) == collect_sorted_rows(infer_wrappers(pages_df.repartition(4)))


def test_handles_edge_case_pages(spark):
    duplicate_page, article = generate_page("semantic", 0)
    paragraphs = [generate_text(i, 20) for i in range(5000)]
    rows = [
        *[(1, "http://copies.example", duplicate_page, article)] * 4,
        (
            None,
            None,
            "just <i>te</i>xt<br>and&nbsp;more < less",
            "just text and more < less",
        ),
        (2, "not a url", None, ""),
        (3, "http://empty.example", "", ""),
        (4, "http://menu.example", "<nav>Home</nav><!-- unfinished <p>x", ""),
        (
            5,
            "http://long.example",
            "<p>" + "<p>".join(paragraphs),
            " ".join(paragraphs),
        ),
        (6, "http://deep.example", "<div>" * 5000 + "bottom", "bottom"),
        (7, "http://number.example", f"&#{'9' * 5000};", "\ufffd"),
        (
            8,
            "http://framed.example",
            "<div class=widget><h1>a</h1><p>b<p>c</div><div class=widget>d</div>",
            "a b c",
        ),
    ]
    pages_df = create_small_dataframe(
        spark, rows, f"{PAGE_SCHEMA}, wrapper string"
    ).withColumns({"text": F.lit(0), "key": F.lit(1)})
    assert_same_rows(
        extract_main_text(pages_df).collect(), [(*row, row[-1], 1) for row in rows]
    )


def test_site_without_template_has_bounded_wrapper_and_loses_no_text():
    names = [generate_text(i, 1) for i in range(3000)]
    page = "<article>" + "".join(f"<p class={name}>{name}" for name in names)
    wrapper = wrappers.limit_sequence_lengths(parse_html(page)[0])
    optional_terms = " ".join(f"p.{name}[#text]?" for name in sorted(set(names)))
    assert wrapper.pattern().replace("+?", "?") == f"page[article[({optional_terms})+]]"
    assert sum(term.chars for term in wrapper.walk()) == sum(map(len, names))
    assert extract_page_text(page, wrapper) == " ".join(names)


def test_extracted_text_is_independent_of_host_page_count(spark):
    site = [generate_page("numbered", i, blocks=30) for i in range(2000)]
    rows = [
        (n, f"//of{n_pages}.example", *site[n])
        for n_pages in (40, 2000)
        for n in range(n_pages)
    ]
    actual = extract_main_text(
        create_small_dataframe(
            spark, rows, f"{PAGE_SCHEMA}, article string"
        ).repartition(4)
    ).collect()
    assert len(actual) == 2040 and sum(row.text != row.article for row in actual) == 0


def induce_bounded_wrapper(*pages):
    expressions = (
        wrappers.limit_sequence_lengths(parse_html(page)[0]) for page in pages
    )
    wrapper = reduce(
        lambda acc, expr: wrappers.limit_sequence_lengths(
            wrappers.generalize(acc, expr)
        ),
        expressions,
    )
    return wrappers.loads(wrappers.dumps(wrapper))


@pytest.mark.parametrize("layout", LAYOUTS)
def test_very_long_article_does_not_affect_other_pages(layout):
    pages, articles = zip(
        *(generate_page(layout, i, 400 if i == 7 else None) for i in range(40))
    )
    wrapper = induce_bounded_wrapper(*pages)
    assert tuple(extract_page_text(page, wrapper) for page in pages) == articles


def test_removes_boilerplate_paragraph_from_long_articles():
    pages, articles = zip(
        *(generate_page("numbered", i, blocks=200) for i in range(10))
    )
    pages = [
        page.replace("<div class=c8>", "<p>Printed on request.</p><div class=c8>")
        for page in pages
    ]
    wrapper = induce_bounded_wrapper(*pages)
    assert tuple(extract_page_text(page, wrapper) for page in pages) == articles


def test_text_repeated_within_one_long_page_is_not_boilerplate():
    repetitive_page = "<article>" + "".join(
        f"<p class=v{i}>verse<h6>again</h6>" for i in range(100)
    )
    wrapper = induce_bounded_wrapper(
        repetitive_page, *(f"<article><p>{generate_text(i, 30)}" for i in range(5))
    )
    assert extract_page_text(repetitive_page, wrapper) == " ".join(
        ["verse again"] * 100
    )


def test_wrapper_size_is_bounded_with_page_specific_classes(spark):
    site = [(i, *generate_page("numbered", i)) for i in range(300)]
    rows = [
        (n, "//one.example", page.replace("<p><a", f"<p class=x{n}><a", 1), text)
        for n, page, text in site
    ]
    pages_df = create_small_dataframe(spark, rows, f"{PAGE_SCHEMA}, article string")
    wrappers_df = infer_wrappers(pages_df.repartition(4))
    assert collect_sorted_rows(wrappers_df) == collect_sorted_rows(
        infer_wrappers(pages_df.coalesce(1))
    )
    assert wrappers_df.first().wrapper.count("p.x") <= wrappers.MAX_ITEMS
    assert all(
        row.text == row.article
        for row in extract_main_text(pages_df, wrappers_df).collect()
    )


@pytest.mark.parametrize("depth", [0, 57, 58, 59, 100, 5000])
@pytest.mark.parametrize(
    "content",
    [
        "<h1>a</h1><p>b</p><aside><p>x</aside><p>c <span class=ad>x</span></p><form>x</form><footer>x</footer>",
        "<article><header><h1>a</h1>x</header><p>b<p>c</p><div id=comments><div><p>x</div></div></article>",
        "<form><h1>a</h1><p>b</p><div class=advert>x</div><p>c</p></form>",
        "<div class=widget><h1>a</h1><p>b<p>c</p><div class=widget>x</div></div>",
        "<p>a<ul><li>b<li class=promo><ul><li>x</ul>x<li>c</ul>",
        "<p>a b c</p>" + "<div class=comment>x<article><p>x</p>" * 1000,
    ],
    ids=["boxes", "header", "form", "frame", "list", "thread"],
)
def test_removes_boilerplate_and_keeps_article_at_any_depth(content, depth):
    page = "<div>" * depth + content
    assert (
        extract_page_text(page)
        == extract_page_text(page, induce_bounded_wrapper(page, page))
        == "a b c"
    )


TAG_SOUP_STRATEGY = st.lists(
    st.sampled_from(
        "<p> </p> <div> </div> <li> <a> </a> <h1> <nav> <td> <article> < x y &amp".split()
    )
)


@settings(deadline=None, max_examples=300, database=None)
@given(TAG_SOUP_STRATEGY, TAG_SOUP_STRATEGY, TAG_SOUP_STRATEGY)
def test_any_tag_soup_aligns_with_any_wrapper(
    first_tokens, second_tokens, target_tokens
):
    text = extract_page_text(
        "".join(target_tokens),
        induce_wrapper("".join(first_tokens), "".join(second_tokens)),
    )
    assert text == " ".join(text.split())
