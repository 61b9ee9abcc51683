"""Tests for HTML article extraction. All pages are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pairscope.llm.html.extraction import extract_article

FIRST_PARAGRAPH = "The river rose overnight, and by morning the lower town was cut off. Nobody was hurt."
SECOND_PARAGRAPH = "Crews worked until dusk, clearing drains, moving cars and handing out water. More is due."
ASIDE = "I grew up there, and I must say that this was bound to happen. What a shame, really!"
BODY = f"<p>{FIRST_PARAGRAPH}</p><p>Yes.</p><p>{SECOND_PARAGRAPH}</p>"
ARTICLE = ["Flood", FIRST_PARAGRAPH, "Yes.", SECOND_PARAGRAPH]
MENU = "<ul><li><a href=/>Home</a><li><a href=/news>All the news, every day.</a></ul>"
MARKUP_FRAGMENTS = "< </ > <! <![ <? -- p a h1 li td article svg & &# x = ' .".split()

LAYOUTS = {
    "semantic tags": f"""
        <header><h1>The Paper</h1><p>{ASIDE}</p></header><nav>{MENU}</nav>
        <main><article><header><h1>Flood</h1></header>{BODY}<footer>{ASIDE}</footer></article>
        <section id=comments>{f"<article><p>{ASIDE * 4}</p></article>" * 9}</section></main>
        <aside><p>{ASIDE * 9}</p></aside><form><label>{ASIDE}</label></form>""",
    "class names": f"""
        <body class="has-sidebar"><div class="cookieNotice">{ASIDE * 3}</div>
        <div class="page with-sidebar"><div class=post><h1>Flood</h1>
        <p>{FIRST_PARAGRAPH}<div class="ad-slot">{ASIDE}</div><p>Yes.<p>{SECOND_PARAGRAPH}</div>
        <div class=sidebar><p>{ASIDE * 5}</div></div>""",
    "meaningless names": f"""
        <div class=a>{MENU}</div><div class=b>{ASIDE}</div>
        <div class=c><div class=d><h1>Flood</h1>{BODY}<div class=e>Buy now!</div>{MENU}</div>
        <div class=f>{f"<div class=g><b>Sam</b><p>{ASIDE * 2}</p></div>" * 20}</div></div>
        <div class=h>&copy; The Paper. All rights reserved.</div>""",
    "headline above the body": f"""
        <div><h1>Flood</h1><div class=x>{BODY}</div></div><div class=y><p>{ASIDE}</p></div>""",
    "headline in its own box": f"""
        <div><div id=a><h1>Flood</h1></div><div id=b><div>{BODY}</div></div></div>
        <div id=c><div><p>{ASIDE}</div></div>""",
    "no names at all": f"""
        <div><p>{ASIDE}</div><div><h1>Flood</h1>{BODY}</div><div><p>{ASIDE}<p>{ASIDE}</div>""",
    "comments in the same box": f"""
        <div><h1>Flood</h1>{BODY}<div>{f"<div><p>{ASIDE}</p></div>" * 9}</div></div>""",
    "boxes as paragraphs": f"""
        <div id=a>{ASIDE}</div><div><h1>Flood</h1>
        <div id=b>{FIRST_PARAGRAPH}</div><div id=c>Yes.</div><div id=d>{SECOND_PARAGRAPH}</div></div>""",
    "body in several boxes": f"""
        <div><h1>Flood</h1><div id=a><p>{FIRST_PARAGRAPH}</div><div id=b>Buy now!</div>
        <div id=c><p>Yes.</div><div id=d><p>{SECOND_PARAGRAPH}</div></div>""",
    "layout table": f"""
        <table><tr><td class=l>{MENU}<td class=m><h1>Flood</h1>{BODY}<td class=r>{ASIDE}</table>""",
    "a form around everything": f"""
        <form><div class=menu>{ASIDE}</div><div><h1>Flood</h1>{BODY}</div></form>""",
    "line breaks": f"<nav>{MENU}</nav><div><h1>Flood</h1>{FIRST_PARAGRAPH}<br>Yes.<br/><br>{SECOND_PARAGRAPH}</div>",
    "unread elements": f"""
        <title>{ASIDE}</title><style>p {{}}</style><script>let a = "</p><p>{ASIDE}";</script>
        <h1>Flood</h1><!-- <p>{ASIDE} -->{BODY}<p hidden>{ASIDE}<p style="display: none">{ASIDE}</p>
        <noscript><p>{ASIDE}</noscript><select><option>{ASIDE}</select><![if x]>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_content(layout):
    assert extract_article(LAYOUTS[layout]).split("\n") == ARTICLE


def test_smoothing_keeps_short_blocks_adjacent_to_paragraphs():
    page = f"""
        <div class=x><p>{FIRST_PARAGRAPH}<h2>Next</h2><ul><li>one<li>two</ul><blockquote>Oh</blockquote>
        <table><tr><td>1<td>2</table><p>{SECOND_PARAGRAPH}</div><div class=y><h2>Elsewhere</h2></div>"""
    assert extract_article(page).split("\n") == [
        FIRST_PARAGRAPH,
        "Next",
        "one",
        "two",
        "Oh",
        "1",
        "2",
        SECOND_PARAGRAPH,
    ]


def test_decodes_entities_and_joins_inline_text():
    page = "<p> Caf&eacute;\n\t&amp;&nbsp;<b>b<i>ar</b></i> &#x1F600; &lt;p&gt; <a href=x>here</a>."
    assert extract_article(page) == "Café & bar 😀 <p> here."


def test_keeps_short_article_next_to_long_unmarked_boilerplate():
    page = f"<div><div><h1>Flood</h1></div><div><div>{BODY}</div></div></div><div>"
    assert extract_article(page + f"<p>{ASIDE}" * 9).split("\n")[:4] == ARTICLE


def test_keeps_both_paths_when_scores_tie():
    assert (
        extract_article(
            f"<div id=a>{FIRST_PARAGRAPH}</div><div id=b>{FIRST_PARAGRAPH}</div>"
        )
        == f"{FIRST_PARAGRAPH}\n{FIRST_PARAGRAPH}"
    )


@pytest.mark.parametrize(
    "page", ["", " ", "<html>", MENU, f"<article></article><footer>{ASIDE}"]
)
def test_page_without_article_returns_empty_string(page):
    assert extract_article(page) == ""


def test_long_and_deeply_nested_pages_are_not_truncated():
    assert (
        extract_article(f"<p>{FIRST_PARAGRAPH}" * 20_000).split("\n")
        == [FIRST_PARAGRAPH] * 20_000
    )
    assert extract_article("<div><span>" * 20_000 + FIRST_PARAGRAPH) == FIRST_PARAGRAPH


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(st.lists(st.sampled_from(MARKUP_FRAGMENTS)))
def test_malformed_markup_does_not_raise(fragments):
    assert all(
        line == line.strip() for line in extract_article("".join(fragments)).split("\n")
    )
