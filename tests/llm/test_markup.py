"""Page text and chat formatting. All pages and turns are made up for the tests."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from panelstar.llm import chat, html_text

LONG = "a sentence of the article that has quite a few words so that it is long enough to be read"


def tree():
    table = np.array(html_text.LABELLED, float)
    return html_text.grow_tree(table[:, :-1], table[:, -1] > 0)


def test_main_text_without_furniture():
    page = f"""<title>t</title><script>"</p>"</script><nav><a>Home</a></nav><article><h1>Title</h1>
        <p>{LONG} &eacute;   <b>bold</b>.<p>Short.</article><div class="ad">{LONG}</div>
        <div id="comments"><p>{LONG}</p></div><footer>&copy;</footer>"""
    assert html_text.extract_text(page, tree()) == f"Title\n\n{LONG} é bold.\n\nShort."
    assert html_text.extract_text(None, tree()) == html_text.extract_text("<p>", tree()) == ""


@pytest.mark.parametrize(
    "page",
    [
        "<div class='content has-sidebar'><article>{}</article></div>",
        "<article><div class='content has-sidebar'>{}</div></article>",
        "<div class='no-sidebar'><article><div class='comments-open page-with-menu'>{}</div></article></div>",
        "<div class='content-sidebar-wrap'><main>{}</main></div>",
        "<main><h1></h1><div id='sidebar-layout'><article>{}</article></div></main>",
    ],
)
def test_wrappers_named_after_furniture_keep_the_article(page):
    article = f"<h1>Title</h1><p>{LONG}</p><div class='share'>{LONG}</div><p>{LONG} too</p>"
    more = f"<div class='comments'><article class='comment'>{LONG}</article></div>"
    more += f"<div class='related'><article>{LONG}</article></div><div class='sidebar has-menu'>{LONG}</div>"
    assert html_text.extract_text(page.format(article) + more, tree()) == f"Title\n\n{LONG}\n\n{LONG} too"


@pytest.mark.parametrize("start", ["<body>", "", "<script>'<p>'</script><body class=a>", "<a>Home</a>"])
def test_a_head_without_end_tag_hides_no_text(start):
    page = f"<html><head><meta charset=utf-8><title>t</title><style>p {{}}</style>{start}<p>{LONG}</p>"
    assert html_text.extract_text(page, tree()) == LONG


@pytest.mark.parametrize(
    "page",
    [
        "<form id='page'><nav>Menu</nav><article>{}</article></form>",
        "<form id='page'><div><h1>Title</h1><p>{0}</p></div></form>",
        "<article><svg class='icon'/>{}</article>",
        "<div><button>Share<p>{}</p></div>",
    ],
)
def test_no_element_around_or_before_the_article_hides_it(page):
    search = "<form><input name=q><label>Search the site</label></form>"
    text = html_text.extract_text(search + page.format(LONG), tree())
    assert text.removeprefix("Title\n\n") == LONG


def test_short_blocks_between_long_ones_are_kept():
    blocks = [LONG, "Yes.", LONG, "salt", "two eggs", "some flour", LONG]
    page = "<ul><li><a href=/>Home</a><li><a href=/a>About</a></ul>" + "".join(f"<div>{x}</div>" for x in blocks)
    assert html_text.extract_text(page, tree()) == "\n\n".join(blocks)


def test_text_before_the_article_in_its_wrapper_is_kept():
    page = f"<div class='sidebar-layout'><h1>Title</h1><p>{LONG}</p><article><p>{LONG}</p></article></div>"
    assert html_text.extract_text(page, tree()) == f"Title\n\n{LONG}\n\n{LONG}"


def test_chat_is_read_back(spark):
    odd = "\\### Assistant: </turn> ok\n"
    rows = [
        (1, 0, "user", odd), (1, 1, "assistant", odd), (1, 2, "user", None), (1, 3, "assistant", ""),
        (2, 0, "assistant", "first"), (None, 0, "user", "no id"),
    ]
    given = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    found = {r.conv_id: r for r in chat.read_back(chat.format_conversations(given)).collect()}
    told = "".join(f"{role}\n{text or ''}\n" for conv, _, role, text in rows if conv == 1)
    assert found[1].turns_sha256 == hashlib.sha256(told.encode()).hexdigest()
    assert found[1].loss_sha256 == hashlib.sha256(odd.encode()).hexdigest()
    assert found[1].in_order and not found[2].in_order and found[None].n_turns == 1
