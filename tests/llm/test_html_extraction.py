"""Test wrapper induction and main text extraction on synthetic sites with known articles."""

from __future__ import annotations

import html
import random
import re
from functools import reduce

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import collect_tuples
from tests.llm.corpus import (
    assert_extras_unchanged,
    make_df,
    prose,
    with_clashing_columns,
)
from threadmill.llm import html_extraction, queries, wrappers
from threadmill.llm.html_tokens import tokenize
from threadmill.llm.main_slots import find_main_blocks

PAGE_SCHEMA = "page_id bigint, url string, html string"
TOKENS = st.sampled_from("<p> <div> </div> <li> <h2> </h2> a b".split())
TEMPLATES = {
    "semantic": """<header><h1>Site</h1></header><nav>{menu}</nav><main><article><header><h1>{title}
        </h1><p class=byline>{noise}</header>
        {body}<aside>{noise}</aside><form>{noise}</form><section
        id=comments>{replies}</section></article></main><footer>{noise}</footer>""",
    "nameless": """<div class=a>{menu}</div><div class=b>We use cookies on this site.</div><div
        class=c><div class=d><h1>{title}</h1>{body}<div class=e>Tell your friends</div></div>
        <div class=f>{noise}</div></div><div class=g>{replies}</div><div class=h>{noise}</div>""",
    "numbered": """<div class=c1>{menu}</div><div class=c2>{noise}</div><div class=c3><h2>{title}
        </h2>{body}</div><div class=c4>{replies}</div><div class=c5>{noise}</div>""",
    "bare": """<div><div><ul><li>{menu}</ul></div>{sometimes}<div><h1>{title}</h1>{body}</div><div>
        {replies}</div><div>{noise}</div></div>""",
    "inner replies": """<div>{menu}</div><article><h1>{title}</h1>{body}<div class=q><h3>Readers
        say</h3>{replies}</div></article><div>{noise}</div>""",
    "tables": """<form><table><tr><td>{menu}<td><h1>{title}</h1><div>{body}</div><td>{noise}
        <tr><td>All rights reserved, and many more words that never change.</table></form>""",
}


# Common article layouts. Uppercase placeholders are main text; lowercase ones are boilerplate.
NOTICE = "<div class=x>" + "These made-up terms never change. " * 40 + "</div>"
STEP = "<div><h4>{H}</h4><p>{P}</div>"
LAYOUTS = {
    "open comments": '<article class="post comments-open"><h2>{H}</h2>{B}</article>',
    "advertising topic": "<div class=category-digital-advertising><h2>{H}</h2>{B}</div>",
    "sidebar layout": """<div class="layout right-sidebar"><div class=m><h2>{H}</h2>{B}</div>
        <div class=sidebar><p>{p}</div></div>""",
    "chapter names": """<div class=m><h1>{H}</h1>{B}<section id=related-work><h2>{F}</h2>{B}
        </section><section id=market-share>{B}</section><h2 id=social-impact>{H}</h2>{B}</div>""",
    "lead": "<article><header><h1>{H}</h1><p>{P}</p></header>{B}<footer>{p}</footer></article>",
    "lead in a box": "<div class=m><header><h1>{H}</h1><p>{P}</header><div class=n>{B}</div></div>",
    "two boxes": "<h2>{H}</h2><div class=m><p>{P}</div><div class=n>{B}{B}</div>",
    "title in first box": "<div class=m><h2>{H}</h2><p>{P}</div><div class=n>{B}{B}{B}</div>",
    "steps": "<article><h1>{H}</h1>{B}<div class=m><h3>{F}</h3><p>{P}</p>{S}</div></article>",
    "long notice": "<div class=m><h2>{H}</h2>{B}</div>" + NOTICE,
    "notice inside": "<article><h1>{H}</h1>{B}"
    + NOTICE.replace("x>", "x><p>")
    + "</article>",
    "related links": "<div><h1>{H}</h1>{B}<h3>More</h3><ul><li><a href=/>{p}</a></ul></div>",
    "long comments": "<div><h2>{H}</h2>{B}</div><div id=comments>"
    + "<p>{p}" * 30
    + "</div>",
    "unclosed boxes": "<div>" * 101
    + "<div class=ad>{p}</div><div class=m><h1>{H}</h1>{B}</div>",
    "huge menu": "<ul>"
    + "".join(f"<li class=i{n}><a href=/>item {n}</a>" for n in range(1_100))
    + "</ul><div class=m><h1>{H}</h1>{B}<div class=x>A notice that never changes.</div></div>",
}


def make_article(rng, layout):
    expected_blocks = []

    def expand_placeholder(match):
        if (kind := match[1]) in "BS":
            fragment = (
                "<p>{P}</p>" * rng.randint(2, 5)
                if kind == "B"
                else STEP * rng.randrange(5)
            )
            return re.sub(r"\{(\w)\}", expand_placeholder, fragment)
        word_count = 3 if kind == "H" else rng.randint(15, 40)
        text = "A usual heading" if kind == "F" else " ".join(prose(rng, word_count))
        expected_blocks.extend([text] * kind.isupper())
        return text

    template = f"<nav><a href=/>home</a></nav><div class=ad>{{p}}</div>{layout}<footer>{{p}}</footer>"
    return re.sub(r"\{(\w)\}", expand_placeholder, template), " ".join(expected_blocks)


def make_page(rng, template):
    def make_text(word_count):
        return " ".join(prose(rng, word_count))

    title = make_text(4)
    paragraphs = [make_text(rng.randint(1, 60)) for _ in range(rng.randint(1, 6))]
    replies = (
        f"<div><h4>{make_text(1)}</h4><p>{make_text(25)}</div>"
        for _ in range(rng.randrange(9))
    )
    page = template.format(
        title=title,
        body="".join(f"<p>{paragraph}" for paragraph in paragraphs),
        menu="".join(f"<a href=/>{make_text(2)}</a> " for _ in range(30)),
        noise=make_text(8),
        sometimes=rng.choice(["", f"<div>{make_text(5)}</div>"]),
        replies="".join(replies),
    )
    return page, " ".join([title, *paragraphs])


def extract_without_wrapper(page):
    tokens, blocks = tokenize(page)
    return " ".join(blocks[i] for i in find_main_blocks(tokens, blocks))


def build_wrapper(pages):
    def merge_page(wrapper, page_tokens):
        return wrappers.prune_rare_nodes(wrappers.generalise(wrapper, page_tokens))

    inferred = reduce(merge_page, (tokenize(page)[0] for page in pages))
    return wrappers.from_json(wrappers.to_json(inferred))


def extract_with_wrapper(wrapper, page):
    tokens, blocks = tokenize(page)
    return " ".join(
        blocks[i]
        for i in find_main_blocks(wrappers.generalise(wrapper, tokens), blocks)
    )


def wrapper_matches(wrapper, page):
    """Check a page against a wrapper by naively tracking reachable positions among siblings."""

    def match_sequence(nodes, siblings, positions):
        for node in nodes:
            reachable, frontier = set(), positions
            while frontier := match_once(node, siblings, frontier) - reachable:
                reachable |= frontier
                frontier = frontier if node.is_repeated else set()
            positions = reachable | positions if node.is_optional else reachable
        return positions

    def match_once(node, siblings, positions):
        if node.is_group:
            return match_sequence(node.parts, siblings, positions)
        return {
            i + 1
            for i in positions
            if i < len(siblings) and node_matches(node, siblings[i])
        }

    def node_matches(node, element):
        if node.label != element.label or node.text not in (
            wrappers.VARIES,
            element.text,
        ):
            return node.label == wrappers.ANYTHING
        return len(element.parts) in match_sequence(node.parts, element.parts, {0})

    return node_matches(wrapper, tokenize(page)[0])


def test_mismatches_generalise_to_slots_optionals_and_repeats():
    pages = [
        "<h1>A</h1><div>Fixed</div><p>a<p>b<dl><dt>x<dd>1</dl>",
        "<h1>B</h1><h2>Sub</h2><div>Fixed</div><p>c<dl><dt>y<dd>2<dt>z<dd>3</dl>",
    ]
    wrapper = reduce(wrappers.generalise, (tokenize(page)[0] for page in pages))
    assert wrappers.from_json(wrappers.to_json(wrapper)).pattern() == (
        "<html><h1>#slot</>(<h2>#fixed</>)?<div>#fixed</>(<p>#slot</>)+"
        "<dl>(<dt>#slot</><dd>#slot</>)+</></>"
    )


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("plain &amp; simple, 1 < 2", "plain & simple, 1 < 2"),
        (
            "<p>un<b>broken</b><br>word\n\t&#233;&nbsp;&lt;p&gt;<p>next",
            "unbroken word é <p> next",
        ),
        (
            "<title>t</title><script>'</p>'</script><!-- <p>c --><p title='a>b'>kept<style>x",
            "kept",
        ),
        ("<nav>menu</nav><article></article><div>elsewhere</div>", ""),
        (
            "<article>a<div hidden>b</div><div class='ad-slot'>c</div><ul><li>d<li>e</ul>",
            "a d e",
        ),
        (
            "<div class='has-sidebar'><p>story</p><div id=sidebar>links</div></div>",
            "story",
        ),
        (
            "<h1>a</h1><section><h2>b</h2><p>long</section><section><h2>c</h2><p>d",
            "a b long c d",
        ),
        (
            "<article><h1>a</h1><p>the story<article><p>reply</article></article>",
            "a the story",
        ),
        ("<div class=a>first</div><div class=b>other</div><nav>menu</nav>", "first"),
        ("<div>" * 30_000 + "<aside>advert</aside>deep", "deep"),
        ("<p>" + "long " * 200_000, "long " * 199_999 + "long"),
    ],
    ids=range(11),
)
def test_extracts_main_text_without_wrapper(page, text):
    assert extract_without_wrapper(page) == text


@pytest.mark.parametrize("name", LAYOUTS)
def test_extracts_exact_article_from_common_layouts(name):
    rng = random.Random(0)
    pages, articles = zip(*(make_article(rng, LAYOUTS[name]) for _ in range(12)))
    wrapper = build_wrapper(pages)
    assert [extract_with_wrapper(wrapper, page) for page in pages] == list(articles)
    assert all(
        wrapper_matches(wrapper, page) for page in pages
    ) and not wrapper_matches(wrapper, "<p>another site")


def test_unlabelled_boilerplate_is_retained_without_wrapper():
    page, article = make_article(random.Random(0), LAYOUTS["notice inside"])
    assert extract_without_wrapper(page).startswith(f"{article} These made-up terms")


def test_infers_repeated_groups_of_any_length():
    record = "".join(f"<div class=f{n}>x</div>" for n in range(9))
    fields = "".join(f"<div f{n}>#fixed</>" for n in range(9))
    assert build_wrapper([record, record * 3]).pattern() == f"<html>({fields})+</>"


@settings(deadline=None)
@given(st.lists(st.lists(TOKENS), min_size=1))
def test_wrapper_matches_all_training_pages(token_lists):
    pages = ["".join(tokens * repeats) for tokens in token_lists for repeats in (1, 3)]
    wrapper = build_wrapper(pages)
    assert all(wrapper_matches(wrapper, page) for page in pages)
    assert set("".join(extract_with_wrapper(wrapper, page) for page in pages)) <= set(
        "ab "
    )


def test_page_specific_nodes_become_wildcards_without_losing_text(monkeypatch):
    monkeypatch.setattr(wrappers, "SPARE_PARTS", 0)
    rng = random.Random(0)
    layout = (
        "<div class=m><h1>{H}</h1>{B}<h2 id=c%d>{H}</h2>"
        + NOTICE
        + "<pre>{P}</pre></div>"
    )
    pages, articles = zip(*(make_article(rng, layout % n) for n in range(300)))
    wrapper = build_wrapper(pages)
    assert len(list(wrapper.walk())) < 200 and "(#any)*" in wrapper.pattern()
    assert all(wrapper_matches(wrapper, page) for page in pages)
    assert [extract_with_wrapper(wrapper, page) for page in pages] == list(articles)


@pytest.mark.parametrize("broadcast_bytes", [2**25, 0])
def test_infers_wrapper_per_host_and_extracts_articles(
    spark, like_a_cluster, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(html_extraction, "MAX_BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(html_extraction, "hot_keys", lambda _df, _key: {"nameless": 5})
    monkeypatch.setattr(html_extraction, "_HOSTS_IN_MEMORY", 2)
    rng = random.Random(0)
    cases = [
        (f"http://{host}/", *make_page(rng, TEMPLATES[host]))
        for host in [*TEMPLATES] * 25
    ]
    cases += [("http://copies/", *make_page(rng, TEMPLATES["numbered"]))] * 5
    cases += [
        (None, "<p>no host", "no host"),
        ("http://tables/", None, ""),
        ("odd", "", ""),
    ]
    cases += [
        ("http://tables/", "<article><p>another layout</article>", "another layout")
    ]
    cases += [("http://deep/", "<div>" * 2_000 + word, word) for word in ("one", "two")]
    rows = [(page_id, url, page) for page_id, (url, page, _) in enumerate(cases)]
    pages_df = with_clashing_columns(make_df(spark, rows, PAGE_SCHEMA), "host", "text")

    wrappers_df = html_extraction.infer_wrappers(pages_df)
    expected_counts = dict.fromkeys(TEMPLATES, 25) | {
        "tables": 26,
        "copies": 5,
        "deep": 2,
    }
    assert sorted(collect_tuples(wrappers_df, "host", "pages")) == sorted(
        expected_counts.items()
    )
    extracted_df = html_extraction.extract_main_text(pages_df, wrappers_df)
    actual = extracted_df.orderBy("page_id").collect()
    assert [row.text for row in actual] == [text for *_, text in cases]
    assert_extras_unchanged(extracted_df, actual[0])
    assert "Join" not in extracted_df._jdf.queryExecution().executedPlan().toString()


def test_extracts_articles_from_sample_pages(spark, sample_archive):
    def get_article_text(page):
        source = re.sub(
            "</?b>", "", page.partition("<article>")[2].partition("</article>")[0]
        )
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", source)).split())

    pages = collect_tuples(
        queries.read_table(spark, sample_archive, "pages"), "page_id", "html"
    )
    actual = dict(
        collect_tuples(queries.page_texts(spark, sample_archive), "page_id", "text")
    )
    assert actual == {page_id: get_article_text(page) for page_id, page in pages}


def test_empty_input_returns_no_rows(spark):
    pages_df = make_df(spark, [], PAGE_SCHEMA)
    assert html_extraction.extract_main_text(
        pages_df, html_extraction.infer_wrappers(pages_df)
    ).isEmpty()
