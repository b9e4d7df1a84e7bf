"""Test main text extraction on synthetic HTML pages."""

import pytest

from hangarcast.llm.html_text import extract_main_text, fit_block_tree
from hangarcast.llm.kernels.html_blocks import extract_text_blocks
from hangarcast.llm.seeds.pages import generate_seed_pages
from hangarcast.sources.storage import create_small_dataframe

LONG_PARAGRAPH = " ".join(["The harbour opened again after the storm had passed"] * 6)
MENU = '<ul><li><a href="/">Home</a><li><a href="/a">About us</a><li><a href="/n">News</a></ul>'
PAGES = {
    None: "",
    "": "",
    f"<nav>{MENU}</nav><footer>{LONG_PARAGRAPH}</footer>": "",
    f"""<html><head><title>Tab</title><script>var t="</p>";</script><style>p{{}}</style></head>
        <header><h1>Site</h1>{MENU}</header><!-- note --><div class="ad">Buy now</div>
        <article><h1>Fish &amp; chips</h1><p><b>Un<i>closed</i><br>line\n  two<p>No.</p>
        <div class="share-bar">Share this</div><p>{LONG_PARAGRAPH}<script>x()</script> &#233;&lt;</p>
        <form><label>Your mail</label></form><p>End.</p></article><aside>{LONG_PARAGRAPH}</aside>
        <section id="comments"><article><p>{LONG_PARAGRAPH}</p></article></section><footer>&copy; Us""": (
        f"Fish & chips Unclosed line two No. {LONG_PARAGRAPH} é< End."
    ),
    f'{MENU}<div><p>{LONG_PARAGRAPH}</p><p>{LONG_PARAGRAPH} <a href="/">more</a></div>{MENU}': f"{LONG_PARAGRAPH} {LONG_PARAGRAPH} more",
    f'<div class="has-sidebar"><main><p>{LONG_PARAGRAPH}<p hidden>Not this</main><div>{LONG_PARAGRAPH}</div>': LONG_PARAGRAPH,
    "<article>"
    + "<div>" * 5000
    + f"<p>{LONG_PARAGRAPH}" * 3000: " ".join([LONG_PARAGRAPH] * 3000),
}


@pytest.fixture(scope="module")
def tree(spark):
    return fit_block_tree(generate_seed_pages(spark))


def test_extracts_main_text_without_boilerplate(spark, tree):
    pages_df = create_small_dataframe(
        spark, [(html, "mine") for html in PAGES] * 2, "html string, text string"
    )
    rows = extract_main_text(pages_df, tree).collect()
    assert {row.html: row.text for row in rows} == PAGES and len(rows) == 2 * len(PAGES)
    assert all(row.n_chars == len(row.text) for row in rows)


def test_tree_is_accurate_on_held_out_pages(spark, tree):
    is_correct = [
        (f" {block['text']} " in f" {page.text} ")
        == (block["text"] in page.main_blocks)
        for page in extract_main_text(
            generate_seed_pages(spark, seed=1), tree
        ).collect()
        for block in extract_text_blocks(page.html)
    ]
    assert sum(is_correct) / len(is_correct) > 0.95


def test_link_density_is_fraction_of_linked_characters():
    (block,) = extract_text_blocks('<p>abc <a href="/">d</a></p></span><a')
    assert (block["n_words"], block["link_density"]) == (2, 0.25)


def test_empty_table(spark, tree):
    assert (
        extract_main_text(
            create_small_dataframe(spark, [], "html string"), tree
        ).collect()
        == []
    )
