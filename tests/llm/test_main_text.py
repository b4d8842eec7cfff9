"""Main text of made-up pages whose names mislead, that have no names, or that never end."""

import time

import pytest

from userlens.llm import main_text

TREE = main_text.grow_tree(*main_text.labelled_blocks())
ARTICLE = "<h1>The title</h1>" + "".join(f"<p>{'word ' * n}end</p>" for n in (40, 3, 60))
TEXT = " ".join(["The title", *("word " * n + "end" for n in (40, 3, 60))])


@pytest.mark.parametrize("name", ["content-with-sidebar", "header-image-on", "social-history"])
def test_a_misleading_name_keeps_the_article(name):
    page = f'<body><div class="{name}">{ARTICLE}<div class="comments"><p>{"nice " * 30}</p></div></div><div class=footer>the end</div>'
    assert main_text.main_text(page, TREE) == TEXT


def test_neighbours_decide_without_names():
    """The same short block is text between paragraphs, and none among links."""
    link, long = "<div><a href=x>Go there</a></div>", f"<div>{'word ' * 50}</div>"
    short = "<div>two words</div>"
    assert "two words" in main_text.main_text(long + short + long, TREE)
    assert "two words" not in main_text.main_text(long + link * 3 + short + link * 3, TREE)


def test_deep_and_broken_markup_takes_linear_time():
    start = time.process_time()
    page = "<div class=a>" * 20_000 + "<p>" + "word " * 40 + "</b></span></section>" * 20_000
    assert main_text.main_text(page, TREE) == ("word " * 40).strip()
    assert time.process_time() - start < 5
