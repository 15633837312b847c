"""Articles inside containers that are named like parts of a site."""

import pytest

from tallyhall.llm import page_text

TEXT = "The river rose for three days before anyone in the town thought of moving the old boats to the upper quay. " * 3
MENU = "<div class='sidebar'><p>Sign up for our letter.</p><a href=/a>One</a> <a href=/b>Two</a></div>"
COMMENTS = f"<section class=comments><article><p>{'I was there too and remember it well. ' * 40}</p></article></section>"


@pytest.mark.parametrize("opened, closed", [
    ("<div class='layout has-sidebar'>", "</div>"), ("<div class='with-header'>", "</div>"),
    ("<div class='comments-open'>", "</div>"), ("<form action=/page>", "</form>"), ("<div id=modal>", "</div>"),
    ("<div class=search><main>", "</main></div>"), ("<form><article>", "</article></form>")])
def test_wrapped_articles_are_kept(opened, closed):
    page = f"<body>{opened}<h1>High water</h1><p>{TEXT}</p><p>{TEXT}</p>{MENU}{closed}</body>"
    assert page_text.main_text(page) == f"High water\n{TEXT.strip()}\n{TEXT.strip()}"


def test_long_comments_are_no_article():
    page = f"<body><article><h1>High water</h1><p>{TEXT}</p></article>{COMMENTS}</body>"
    assert page_text.main_text(page) == f"High water\n{TEXT.strip()}"


@pytest.mark.parametrize("head", ["<head><title>Not text</title><meta charset=utf-8>", "<head><script>'<p>no</p>'</script></head>",
                                  "<title>Not text</title><link rel=x>", "<head><style>p {}</style><title>Not text</title></head>", ""])
def test_heads_end_without_an_end_tag(head):
    page = f"<html>{head}<body><article><h1>High water</h1><p>{TEXT}</p></article></body></html>"
    assert page_text.main_text(page) == f"High water\n{TEXT.strip()}"
