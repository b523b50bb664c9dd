"""Tests for main text extraction. The pages are synthetic, and some are deliberately malformed."""

from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stitchplan.llm.web.main_text import extract_main_text, extract_article_text
from tests.llm.support import table, with_conflicting_columns

FIRST_PARAGRAPH = "The mill wove linen, wool and hemp for a century, and sold the cloth in every town nearby."
SECOND_PARAGRAPH = "When the river was dammed, the looms fell silent, and the weavers moved to the coast."
BOILERPLATE_TEXT = "Buy now, pay later, save more, win prizes, tell friends, and come back, again and again."
MENU_HTML = (
    "<ul>"
    + "<li><a href='/x'>A section of the site, with a long name</a>" * 9
    + "</ul>"
)
ARTICLE_HTML = f"<p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"

BOILERPLATE_CASES = {
    "by tags": f"""<header><h1>Site</h1></header><nav>{MENU_HTML}</nav><article>{ARTICLE_HTML}</article>
        <aside><p>{BOILERPLATE_TEXT}</aside><footer>{BOILERPLATE_TEXT}</footer>""",
    "by classes": f"""<div id=cookieNotice>{BOILERPLATE_TEXT}</div><div class='post'>{ARTICLE_HTML}</div>
        <div class='right sidebar'><p>{BOILERPLATE_TEXT}</div>""",
    "by links alone": f"<div>{MENU_HTML}</div><div>{ARTICLE_HTML}</div><div>Imprint</div>",
    "in a table": f"<table><tr><td>{MENU_HTML}<td>{FIRST_PARAGRAPH}<br><br>{SECOND_PARAGRAPH}</table>",
    "by longer comments": f"<div>{ARTICLE_HTML}</div><div id=comments>{f'<article><p>{BOILERPLATE_TEXT}' * 30}</div>",
    "and interrupted": f"""<article><p>{FIRST_PARAGRAPH}<span class=ad>{BOILERPLATE_TEXT}</span></p>{MENU_HTML}
        <form><p>{BOILERPLATE_TEXT}<input></form><div hidden>{BOILERPLATE_TEXT}</div><p style='display: none'>{BOILERPLATE_TEXT}
        <div role=dialog>{BOILERPLATE_TEXT}</div><script>let x = '</p>{BOILERPLATE_TEXT}'</script><style>p {{}}</style>
        <!-- <p>{BOILERPLATE_TEXT} --><p>{SECOND_PARAGRAPH}</article><div>{BOILERPLATE_TEXT}</div>""",
    "and split in two": f"""<div class=part><div><p>{FIRST_PARAGRAPH}</div></div><div class=ad>{BOILERPLATE_TEXT}</div>
        <div class=part><div><p>{SECOND_PARAGRAPH}</div></div>{MENU_HTML}""",
    "inside a page-wide form": f"""<body class=sidebar><form><main class='has-comments'>{ARTICLE_HTML}
        </main><footer>{BOILERPLATE_TEXT}</footer></form>""",
    "in a layout named for its sidebar": f"""<div class='layout sidebar-left'>
        <div class=content>{ARTICLE_HTML}</div><div class='left sidebar'><p>{BOILERPLATE_TEXT}</div></div>""",
    "and open to comments": f"""<article class='post comments-open'>{ARTICLE_HTML}
        <div class=comments><p class=text>{BOILERPLATE_TEXT}</div></article>""",
    "by empty comments and icons": f"<!--><svg><title/><style/></svg><!-- x --!><div>{ARTICLE_HTML}</div>",
}

EXACT_TEXT_CASES = {
    "<p>a &amp; b&nbsp;&lt;p&gt; &#233;&#x1F9F5; &copy</p>": "a & b <p> é\U0001f9f5 ©",
    "<p>  one\n\t two<br>three <b>fo</b>ur </p><p> </p>": "one two three four",
    "<article><h1>Title</h1><p><b>open<br><p>next": "Title\n\nopen\n\nnext",
    "<div>before<p>within</p>after<hr>last</div>": "before\n\nwithin\n\nafter\n\nlast",
    "<article><ul><li>a<li>b</ul><table><td>c<td>d</table>": "a\n\nb\n\nc\n\nd",
    "<article><header><h1><i>Title</i></h1>By someone</header><p>x": "Title\n\nx",
    f"<article><section>{ARTICLE_HTML}</section><section>End": f"{FIRST_PARAGRAPH}\n\n{SECOND_PARAGRAPH}\n\nEnd",
    "<P title='a > b'>1 < 2, see <A href=x>this</A></span></P>": "1 < 2, see this",
    f"<main><p>Intro</p><div>{ARTICLE_HTML * 2}</div><ol><li>End": "\n\n".join(
        [
            "Intro",
            FIRST_PARAGRAPH,
            SECOND_PARAGRAPH,
            FIRST_PARAGRAPH,
            SECOND_PARAGRAPH,
            "End",
        ]
    ),
    "<a name=top><b><article><p>one</b> <a href=x>two</a> three": "one two three",
    "<article><h2 id=related-work>Related work</h2><p>x": "Related work\n\nx",
    "<main><header><h1>Title</h1>By someone</header><p>x": "Title\n\nx",
    "<pre><code>x = 1 <span class=code-comment># why</span></code></pre>": "x = 1 # why",
    "<p>See the <a class=related-link href=x>report</a>, then go.": "See the report, then go.",
    "<article><table><tr class=header><th>Name<tr><td>Linen</table>": "Name\n\nLinen",
    f"<p>a &#{'9' * 5000}; &#{'0' * 5000}66; &#{'0' * 5000};": "a \ufffd B \ufffd",
    f"<article></article><div id=comments><p class=text>{BOILERPLATE_TEXT}</div>": "",
    "no markup": "no markup",
    "<div><div>aa</div>-</div><div><div>bb</div>-</div>": "aa",
    f"<title>Title</title><nav>{MENU_HTML}</nav><div class=ad>{BOILERPLATE_TEXT}</div><article></article>": "",
    "<script>never closed <p>text": "",
    MENU_HTML: "",
}


@pytest.mark.parametrize("case", BOILERPLATE_CASES)
def test_extracts_article_surrounded_by_boilerplate(case):
    assert (
        extract_article_text(BOILERPLATE_CASES[case])
        == f"{FIRST_PARAGRAPH}\n\n{SECOND_PARAGRAPH}"
    )


@pytest.mark.parametrize("html", EXACT_TEXT_CASES, ids=range(len(EXACT_TEXT_CASES)))
def test_handles_blocks_character_references_and_whitespace(html):
    assert extract_article_text(html) == EXACT_TEXT_CASES[html]


@pytest.mark.parametrize(
    "opening", ["<div>", "<b>", "<a x='", "</i>", "<li><ul>", "<!"]
)
def test_parses_deep_nesting_and_unclosed_markup_in_linear_time(opening):
    assert (
        extract_article_text(f"<p>{FIRST_PARAGRAPH}</p>" + opening * 50_000)
        == FIRST_PARAGRAPH
    )


TAGS = "p div li td h1 a br article header form nav table svg script html".split()
HTML_FRAGMENTS = [
    "text, ",
    "<",
    "&",
    "'",
    *(f"<{tag}>" for tag in TAGS),
    *(f"</{tag}>" for tag in TAGS),
]


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=40))
def test_malformed_html_yields_trimmed_blocks(fragments):
    text = extract_article_text("".join(fragments))
    assert text == "" or all(
        block == " ".join(block.split()) != "" for block in text.split("\n\n")
    )


def test_extract_main_text_handles_edge_case_rows(spark):
    expected_by_html = {
        None: "",
        "": "",
        ARTICLE_HTML
        * 20_000: "\n\n".join([FIRST_PARAGRAPH, SECOND_PARAGRAPH] * 20_000),
        "<p>x": "x",
    }
    rows = [(None, html, "old") for html in expected_by_html] * 2
    pages_df = with_conflicting_columns(
        table(spark, rows, "page_id bigint, html string, text string")
    )
    actual = Counter(
        (r.page_id, r.text, r.score) for r in extract_main_text(pages_df).collect()
    )
    assert actual == Counter(
        [(None, text, "mine") for text in expected_by_html.values()] * 2
    )
