"""Tests for main-text extraction from synthetic HTML pages, both well-formed and malformed."""

import random

import pytest

from ledgerloom.llm import html_extraction
from ledgerloom.llm.html_extraction import find_best_region, extract_page_text
from tests.comparing import assert_same_rows
from tests.llm.texts import PAGES_SCHEMA, pages, text

BODY_TEXT = text(1, 30)
MENU_HTML = "<ul><li><a href='/'>Home</a><li><a href='/a'>About us</a></ul>"

CASES = {
    f"<head><title>T</title><script>s='<p>no</p>'</script><body><nav>{MENU_HTML}</nav><article><h1>Title</h1><p>{BODY_TEXT}"
    "<div class='ad-slot'><p>Buy now</div><form><p>Sign up</form><p>End.</article><footer>Legal</footer>": (
        f"Title\n{BODY_TEXT}\nEnd."
    ),
    f"<div id=cookieNotice>{text(2, 80)}</div><main><p>{BODY_TEXT}</p>"
    f"<section class=comments><article><p>{text(3, 90)}": BODY_TEXT,
    f"<header>Site</header><div>{MENU_HTML}</div><div><div><h2>A b c d</h2><p>{BODY_TEXT}</p></div></div><div>More</div>": (
        f"A b c d\n{BODY_TEXT}"
    ),
    "<article><p title='a > b'>x &lt;b&gt; &amp;amp;&nbsp; caf&#233;\n\t1 < 2<!-- <p>no --></p></article>": (
        "x <b> &amp; café 1 < 2"
    ),
    "<ARTICLE><P>un<B>bro</B>ken<BR>line<UL><LI>one<LI><A HREF=/x/>two</A></UL><p hidden>no<p>last<a href='": (
        "unbroken line\none\ntwo\nlast"
    ),
    f"<body class='has-sidebar'><form><div class='with-nav'><p>{BODY_TEXT}</p></div><aside>no</aside></form>": BODY_TEXT,
    f"<div>{MENU_HTML}</div><div><h1>T</h1><p><b>{BODY_TEXT}<br><p>End.</p></div><div>All rights kept.</div>": f"T\n{BODY_TEXT}\nEnd.",
    f"<nav>{MENU_HTML}</nav><div class=ad>{BODY_TEXT}</div><article><h1></h1></article><footer>Legal</footer>": "",
    f"<div class=cookie-notice><p>{BODY_TEXT}</div><form><p>Sign up</p><input></form><div id=sidebar>More</div>": "",
    f"<a href=#top>Skip</a><div class=content-sidebar-wrap><article><p>{BODY_TEXT}<div class=ad>Buy</div><p>End.": (
        f"{BODY_TEXT}\nEnd."
    ),
    f"Welcome<form id=page><nav>{MENU_HTML}</nav><article><p>{BODY_TEXT}</article></form>": BODY_TEXT,
    f"<main><div><h1>T</h1><p>{BODY_TEXT}</p></div></main><article><a href=/next>Another story</a></article>": f"T\n{BODY_TEXT}",
    "just words": "just words",
    f"<p>&#{'9' * 5000};": "�",
    "<div><script>never closed": "",
}


@pytest.mark.parametrize("html", CASES, ids=range(len(CASES)))
def test_extracts_main_text_from_varied_layouts(html):
    assert extract_page_text(html, {}) == CASES[html]


@pytest.mark.parametrize(
    "fragment",
    ["<div>", "</p>", "<b>", "<a b='", "<!--", "<", "<li><b>", "<p a=b ", "<form>"],
)
def test_parses_malformed_markup_in_linear_time(fragment):
    assert extract_page_text("word " + fragment * 50_000, {}).startswith("word")


def test_best_region_matches_brute_force_maximum_subarray():
    rng = random.Random(1)
    for _ in range(200):
        scores = [rng.randint(-5, 4) for _ in range(rng.randrange(15))]
        max_sum = max(
            sum(scores[start:end])
            for end in range(len(scores) + 1)
            for start in range(end + 1)
        )
        assert sum(scores[index] for index in find_best_region(scores)) == max_sum


def test_learned_weights_override_markup_heuristics(extract):
    def make_html(seed):
        return f"<div>{text(seed, 60)}</div><table><tr><td>{text(-seed, 20)}<td>ok</table><div>{text(seed, 9)}</div>"

    labelled_rows = [
        (seed, None, make_html(seed), f"{text(-seed, 20)}\nok") for seed in range(1, 40)
    ]
    weights = html_extraction.learn_weights(
        extract.table(f"{PAGES_SCHEMA}, truth string", labelled_rows), "truth"
    )
    assert all(
        (weight < 0) == feature.startswith("<")
        for (_, feature), weight in weights.items()
    )
    assert (
        extract_page_text(make_html(99), weights)
        == f"{text(-99, 20)}\nok"
        != extract_page_text(make_html(99), {})
    )


@pytest.mark.parametrize("is_empty", [False, True])
def test_handles_edge_case_rows(extract, is_empty):
    paragraphs = [text(seed, 20) for seed in range(5000)]
    cases = [
        (1, None, None, ""),
        (None, "u", "", ""),
        (2, "u", "<p>a", "a"),
        (2, "u", "<p>a", "a"),
    ]
    cases = (
        []
        if is_empty
        else [
            *cases,
            (3, "u", f"<article><p>{'<p>'.join(paragraphs)}", "\n".join(paragraphs)),
        ]
    )
    pages_df = pages(extract, [case[:3] for case in cases])
    result_df = html_extraction.extract_main_text(
        pages_df, html_extraction.learn_weights(pages_df)
    )
    assert_same_rows(
        result_df.collect(),
        [(page_id, url, expected) for page_id, url, _, expected in cases],
    )
