"""Test that the full article text is extracted from a range of page layouts. All pages are synthetic."""

import pytest
from pyspark.sql.functions import avg, col, regexp_replace

from tabweave.llm.html_text import extract_main_text

LONG_SENTENCE = "The river rose for three days and the town moved its market up the hill, stall by stall."
MENU_HTML = "".join(f'<li><a href="/{i}">Section {i}</a></li>' for i in range(8))
BODY_HTML = f"<p>{LONG_SENTENCE}</p><p>Yes.</p><h2>Later</h2><ul><li>One<li>Two</ul><p>{LONG_SENTENCE} See <a href=/x>this</a>.</p>"
EXPECTED_TEXT = f"{LONG_SENTENCE}\nYes.\nLater\nOne\nTwo\n{LONG_SENTENCE} See this."
COMMENTS_HTML = f"<p>{'I remember that flood well. ' * 12}</p>" * 3

PAGES = {
    "semantic markup": (
        f"<head><title>T</title><style>p{{}}</style><script>a='</p>'</script></head><header><h1>Site</h1></header>"
        f"<nav><ul>{MENU_HTML}</ul></nav><main><article><header><h1>Flood</h1></header>{BODY_HTML}<aside>{LONG_SENTENCE}</aside>"
        f"<div class='adSlot'>{LONG_SENTENCE}</div><form><label>Mail</label></form><article>{COMMENTS_HTML}</article></article>"
        f"<section>{COMMENTS_HTML}</section></main><footer>{LONG_SENTENCE}</footer>",
        f"Flood\n{EXPECTED_TEXT}",
    ),
    "class names only": (
        f"<div class='page has-sidebar'><div id=cookie-notice>{LONG_SENTENCE}</div><div><h1>Flood</h1><div>{BODY_HTML}</div></div>"
        f"<div class=sidebar><p>{LONG_SENTENCE}</p></div><div id=comments>{COMMENTS_HTML}</div></div>",
        f"Flood\n{EXPECTED_TEXT}",
    ),
    "no hints at all": (
        f"<div><ul>{MENU_HTML}</ul></div><div>Buy boots today, half price.</div><div><ul>{MENU_HTML}</ul></div>"
        f"<div><h1>Flood</h1>{BODY_HTML}</div><div><ul>{MENU_HTML}</ul><p>All rights reserved.</p></div>",
        f"Flood\n{EXPECTED_TEXT}",
    ),
    "a table inside a form": (
        f"<form><table><tr><td><ul>{MENU_HTML}</ul><td><h1>Flood</h1>{BODY_HTML}<tr><td>Imprint</table></form>",
        f"Flood\n{EXPECTED_TEXT}",
    ),
    "an article in two pieces": (
        f"<div class=text>{BODY_HTML}{BODY_HTML}</div><div class=promo>{LONG_SENTENCE}</div><div class=text><p>{LONG_SENTENCE}<p>End.</div>",
        f"{EXPECTED_TEXT}\n{EXPECTED_TEXT}\n{LONG_SENTENCE}\nEnd.",
    ),
    "sections under one headline": (
        f"<div><ul>{MENU_HTML}</ul></div><div><h1>Flood</h1><div>{f'<p>{LONG_SENTENCE}' * 5}</div><div><h2>Later</h2><p>Yes.</div>"
        f"<div><p>End.</div></div><div>All rights reserved.</div>",
        "\n".join(["Flood", *[LONG_SENTENCE] * 5, "Later", "Yes.", "End."]),
    ),
    "comments that only their heading marks": (
        f"<article>{BODY_HTML}<section><h2>Comments on the flood</h2><p>Few.</section>"
        f"<section><div><h2>Comments (3)</h2></div>{COMMENTS_HTML}</section></article>",
        f"{EXPECTED_TEXT}\nComments on the flood\nFew.",
    ),
    "names without separators": (
        f"<div id=cookiebar>{COMMENTS_HTML}</div><div id=download>{BODY_HTML}<div class=commentlist>{COMMENTS_HTML}</div></div>",
        EXPECTED_TEXT,
    ),
    "adverts inside a line": (
        f"<html class=ads><p>{LONG_SENTENCE} <a class=sponsored>Buy boots.</a><pre>x = 1 <span class=comment># one</span></pre>",
        f"{LONG_SENTENCE}\nx = 1 # one",
    ),
    "a tiny article": (
        f"<div>{LONG_SENTENCE}</div><article><h1>Hi</h1><p><b>Hi<br></article><footer>{LONG_SENTENCE}",
        "Hi\nHi",
    ),
    "references and white space": (
        "<p> a&amp;b \n\t &lt;i&gt; &#233;<b>t</b>&eacute; </p>",
        "a&b <i> été",
    ),
    "hidden and broken markup": (
        "</div><![x y><!-- c --><p>seen <i hidden>un</i></b>text<p hidden>no",
        "seen text",
    ),
    "no markup": ("just words", "just words"),
    "no article": (f"<nav>{LONG_SENTENCE}</nav><ul>{MENU_HTML}</ul>", ""),
    "null": (None, ""),
    "empty": ("", ""),
    "very long": (
        f"<p>{LONG_SENTENCE}</p>" * 15_000,
        "\n".join([LONG_SENTENCE] * 15_000),
    ),
    "very deep": ("<div>" * 20_000 + BODY_HTML, EXPECTED_TEXT),
}


@pytest.fixture(scope="module")
def extracted(spark):
    pages = spark.createDataFrame(
        [(name, html) for name, (html, _) in PAGES.items()], "text string, html string"
    )
    return dict(pages.select("text", extract_main_text(col("html"))).collect())


@pytest.mark.parametrize("name", PAGES)
def test_extracts_article_without_boilerplate(extracted, name):
    assert extracted[name] == PAGES[name][1]


def test_ratio_heuristics_find_article_without_semantic_tags_or_attributes(
    spark, data_dir
):
    generic_html = regexp_replace(
        "html", r"<(/?)(?:article|aside|footer|header|main|nav)\b", "<$1div"
    )
    stripped_html = regexp_replace(generic_html, r' (?:class|id|role)="[^"]*"', "")
    is_same = (
        (extract_main_text(stripped_html) == extract_main_text(col("html")))
        .cast("int")
        .alias("is_same")
    )
    assert (
        spark.read.parquet(f"{data_dir}/pages.parquet")
        .select(is_same)
        .agg(avg("is_same"))
        .first()[0]
        > 0.97
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        spark.createDataFrame([], "html string")
        .select(extract_main_text(col("html")))
        .collect()
        == []
    )
