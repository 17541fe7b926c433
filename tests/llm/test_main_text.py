"""What counts as the main text of a page, on pages made up for the tests."""

from __future__ import annotations

import pytest

from jobgrid.llm.main_text import Page

LONG = "<p>" + "Nobody asked, but here is what I think of it. " * 40 + "</p>"


def text(body):
    return Page(f"<html><head><title>T</title></head><body><nav>Home</nav>{body}<footer>(c)</footer></body></html>").text(set())


@pytest.mark.parametrize("name", ["comments", "reader-comments", "comment-list"])
def test_reader_comments_go_however_long(name):
    assert text(f"<article><p>A short story</p></article><div class='{name}'><h2>Comments</h2>{LONG}</div>") == "A short story"
    assert text(f"<article><p>A short story</p><section id='{name}'><article>{LONG}</article></section></article>") == "A short story"


def test_a_page_inside_one_form_keeps_its_story():
    fields = "<input name=q><button>Send</button><select><option>a</select>"
    assert text(f"<form id=page><h1>Head</h1><p>The story</p>{fields}</form>") == "Head\nThe story"
    assert text(f"<form id=page><article><p>The story</p></article>{fields}</form><p>Tail</p>").startswith("The story")
    assert text(f"<p>The story</p><form><p>Join our list</p>{fields}</form>") == "The story"


def test_an_article_keeps_its_headline():
    assert text("<header><h1>Site</h1></header><article><header class='entry-header'><h1>Head</h1></header><p>The story</p>"
                "<footer>Tags</footer></article>") == "Head\nThe story"


def test_frames_named_like_asides_keep_the_article():
    assert text("<div class='site-header'><article><p>The story</p></article></div><p>x</p>").startswith("The story")
    assert text("<div class='header'>Logo</div><p>The <b>whole</b> <i>story</i></p>") == "The whole story"
