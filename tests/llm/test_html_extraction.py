"""Test main text extraction on hand-written HTML pages. All page content is fictional."""

import random
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from metricworks.llm.html_extraction import extract_main_text, main_text, score_blocks
from tests.frames import make_df
from tests.llm.corpus import with_conflicting_columns

FIRST_PARAGRAPH = "The river rose overnight, and by morning the lower town was cut off. Boats came at noon."
SECOND_PARAGRAPH = "Engineers say the bridge, built long ago, will hold. Repairs, however, may take weeks."
BODY = f"<p>{FIRST_PARAGRAPH}</p><h2>Repairs</h2><p>{SECOND_PARAGRAPH}</p><ul><li>Sand</li><li>Rope</li></ul>"
ARTICLE = f"Flood\n{FIRST_PARAGRAPH}\nRepairs\n{SECOND_PARAGRAPH}\nSand\nRope"
MENU = (
    "<ul><li><a href='/'>Home</a><li><a href='/news'>All the news, every day.</a></ul>"
)
READER_COMMENT = (
    "I was there, and it was worse. Nobody, not one person, came to help us. Shame! "
    * 3
)

LAYOUTS = {
    "semantic": f"""<!DOCTYPE html><html><head><title>Site</title><style>p {{}}</style>
        <script>var a = "</p><p>no";</script></head><body><header><h1>Site</h1>{MENU}</header>
        <div role=dialog><p>We use cookies, as all do.</p></div>
        <main><article><header><h1>Flood</h1><p>By A. Writer</p></header>{BODY}
        <div class="ad-slot">Buy boats, now!</div><form><p>Sign up, today.</p></form>
        <footer>Filed under weather.</footer></article>
        <section id="comments"><article><p>{READER_COMMENT}</p></article></section></main>
        <aside><p>{READER_COMMENT}</p></aside><footer>&copy; Site</footer></body></html>""",
    "unnamed divs": f"""<div class=a>{MENU}</div><div class=b><h1>Flood</h1><div class=c>{BODY}
        </div></div><div class=d>{"<div><p>So sad, really.</p></div>" * 4}</div>
        <div class=e><p>All rights reserved.</p></div>""",
    "table": f"""<table><tr><td class=l>{MENU}<td class=m><h1>Flood</h1>{BODY}
        <td class=r><p>Weather: rain.</p></table>""",
    "table without classes": f"""<table><tr><td>{MENU}<td><h1>Flood</h1>{BODY}
        <td>Weather: rain.<tr><td>All rights reserved.</table>""",
    "marked wrappers": f"""<form><div class="page-sidebar-layout"><div class=sidebar>{READER_COMMENT}</div>
        <article class="post tag-social"><h1 id=header>Flood</h1>{BODY}</article></div></form>""",
    "wrapper named sidebar": f"""<div class="content-sidebar-wrap"><div><h2>Flood</h2>{BODY}</div>
        <div class=sidebar>{READER_COMMENT}</div></div><p>All rights reserved.</p>""",
    "article open for comments": f"""{MENU}<article class="post comments-open"><h2>Flood</h2>
        {BODY}</article><div class=comments><p>{READER_COMMENT}</p></div>""",
    "page in a form": f"<form>{MENU}<div><h2>Flood</h2>{BODY}</div><div>Legal.</div></form>",
    "shareable body": f"""<article><h1>Flood</h1><div class="article-body share-enabled">{BODY}
        </div><div class="share-buttons">Tell a friend, now.</div></article>""",
    "inline furniture": f"""<article><h1>Flood</h1><ins class="adsbygoogle">Buy boats.</ins>
        {BODY.replace("built", '<span class="ad">Buy rope, today! </span>built')}
        <cookie-notice class="cookie"><p>{READER_COMMENT}</cookie-notice>
        <share-this>Tell all.</share-this></article>""",
    "remarks as articles": f"""<article><h1>Flood</h1>{BODY}<section><h2>Remarks</h2>
        {f"<article><h3>Ann</h3><p>{READER_COMMENT}</p></article>" * 30}</section></article>""",
    "named by ids": f"""<div class=post><h1>Flood</h1>{BODY}<div id=cookie-law-info>{READER_COMMENT}</div>
        <div id=related-posts>{READER_COMMENT}</div></div>
        <div id=disqus_thread>{f"<div><p>{READER_COMMENT}</p></div>" * 20}</div>""",
    "remarks after the article": f"""<article><h1>Flood</h1>{BODY}</article>
        <section>{f"<article><p>{READER_COMMENT}</p></article>" * 5}</section>""",
    "distant headline": f"""<div><h1>Site</h1></div><div><div><h1>Flood</h1></div>
        {"<div>Monday</div>" * 9}<div class=text>{BODY}</div></div>""",
    "lesser title in a header": f"""<article><div class=entry-header><h2>Flood</h2><p>Monday</p>
        </div>{BODY}</article>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert main_text(LAYOUTS[layout]) == ARTICLE


def test_keeps_lead_and_sections_with_boilerplate_like_names():
    page = f"""<article><header><h1>Flood</h1><p>{SECOND_PARAGRAPH}</p></header>{f"<p>{FIRST_PARAGRAPH}</p>" * 50}
        <section id="side-effects"><h2>Side effects</h2><ul><li>Mud</li></ul></section>
        <section class="related-work"><h2>Related work</h2><p>{SECOND_PARAGRAPH}</p></section>
        <pre><span class="comment"># sandbags</span></pre></article>"""
    sections = ["Side effects", "Mud", "Related work", SECOND_PARAGRAPH, "# sandbags"]
    assert main_text(page).split("\n") == [
        "Flood",
        SECOND_PARAGRAPH,
        *[FIRST_PARAGRAPH] * 50,
        *sections,
    ]


@pytest.mark.parametrize(
    "name, times", [("article-body share-enabled", 1), ("share-enabled", 5)]
)
def test_body_with_boilerplate_class_outweighs_byline(name, times):
    page = f"""<article><h1>Flood</h1><p class=by>By Ann Writer, 3 May.</p>
        <div class="{name}">{f"<p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>" * times}</div></article>"""
    assert (
        main_text(page).split("\n")[2:] == [FIRST_PARAGRAPH, SECOND_PARAGRAPH] * times
    )


def test_zero_threshold_keeps_all_visible_text():
    lines = main_text(LAYOUTS["semantic"], threshold=0).split("\n")
    assert {"Site", "Home", "Buy boats, now!", READER_COMMENT.strip(), "© Site"} < set(
        lines
    )


def test_keeps_all_paths_tied_for_top_score():
    page = f"<div class=a><p>{FIRST_PARAGRAPH}</p></div><div>Menu</div><div class=b><p>{FIRST_PARAGRAPH}</p></div>"
    assert main_text(page, threshold=1) == f"{FIRST_PARAGRAPH}\n{FIRST_PARAGRAPH}"


@pytest.mark.parametrize("seed", range(40))
def test_block_scores_match_reference(seed):
    rng, leaves = random.Random(seed), []

    def generate_children(node, classes):
        """Yield a div's inner HTML. `node` is its path of sibling indices from the root."""
        for index in range(rng.randint(1, 4)):
            if len(node) < 3 and rng.random() < 0.5:
                name = rng.choice("xy")
                yield f"<div class={name}>{''.join(generate_children((*node, index), classes + name))}</div>"
            else:
                tag = rng.choice(["p", "pre"])
                text = "ab,"[: rng.randint(1, 3)]
                leaves.append((node, classes + tag, text := text * rng.randint(1, 30)))
                yield f"<{tag}>{text}</{tag}>"

    page = "".join(generate_children((), ""))
    paths = defaultdict(list)
    for node, path, text in leaves:
        paths[path].append((node, text))

    def score_node(node, blocks):
        parents = {parent for parent, _ in blocks}
        text = "".join(text for _, text in blocks)
        ratio = ((1 + len(text)) * (1 + text.count(",")) / len(parents)) ** 0.5
        ancestors = [node[:depth] for depth in range(len(node) + 1)]
        shared = set.intersection(
            *({parent[:depth] for depth in range(4)} for parent in parents)
        )
        spans = [span for span in (*parents, max(shared, key=len)) if span in ancestors]
        return max((ratio / 4 ** (len(node) - len(span)) for span in spans), default=0)

    scores = [
        max(score_node(node, blocks) for blocks in paths.values())
        for node, _, _ in leaves
    ]
    assert [score for _, score in score_blocks(page)] == pytest.approx(
        [score / max(scores) for score in scores]
    )


@pytest.mark.parametrize(
    "page, text",
    [
        (
            "<article><p><b>a<br><p>b</article><footer>Far longer, this.</footer>",
            "a\nb",
        ),
        (
            "<p>un<i>bro</i>ken \n\t &amp;lt; caf&eacute;&nbsp;&#x41;</p>",
            "unbroken &lt; café A",
        ),
        ('<p title="a > b">1 < 2<!-- <p>no --></p></div></p><p hidden>no</p>', "1 < 2"),
        (
            "<P>a<SCRIPT>no</SCRIPT >b<span style='display: none'>no</span><svg/>c",
            "abc",
        ),
        ("<article><p><a href=x>Only a link</a></p></article>", "Only a link"),
        ("plain text", "plain text"),
        ("<p>cut off<a href='", "cut off"),
        (f"<nav>{MENU}</nav><footer>All rights reserved.</footer>", ""),
    ],
)
def test_handles_markup_edge_cases(page, text):
    assert main_text(page) == text


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            """<p> </p> <div> </div> <article> </article> <header> </header> <h1> </h2> <li> <td>
            <tr> <a\thref> </a> <b> </b> <svg> </svg> <script> <!-- --> < > " = & x. <br>""".split()
        )
    )
)
def test_malformed_html_yields_stripped_nonempty_lines(parts):
    text = main_text("".join(parts))
    assert not text or all(line and line == line.strip() for line in text.split("\n"))


def test_handles_edge_case_rows(spark):
    nested_html = "<div>" * 30_000 + "<p>Deep."
    long_html = f"<p>{FIRST_PARAGRAPH}" * 30_000
    rows = [
        (1, None),
        (2, ""),
        (None, "<p>é😀"),
        (3, nested_html),
        (3, nested_html),
        (4, long_html),
    ]
    pages = with_conflicting_columns(
        make_df(spark, "page_id bigint, html string", rows), "text", "n_chars"
    )
    result = (
        extract_main_text(pages).select("page_id", "text", "n_chars", "row").collect()
    )
    texts = ["", "", "é😀", "Deep.", "Deep.", "\n".join([FIRST_PARAGRAPH] * 30_000)]
    assert result == [
        (row[0], text, len(text), "extra") for row, text in zip(rows, texts)
    ]
    assert extract_main_text(pages.limit(0)).isEmpty()
