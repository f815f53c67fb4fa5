"""Articles with linked paragraphs, references, verse or no element of their own keep all their text; made-up pages."""

import pytest

from clipmetrics.llm import pages
from clipmetrics.llm.page_samples import labelled_pages

WORDS = "Some words of an article that someone wrote for readers to read at length."
LINK = f'<p><a href="/x">{WORDS}</a></p>'
BODIES = {
    "one linked paragraph": f"<article><p>{WORDS} {WORDS}</p>{LINK}<p>{WORDS}</p></article>",
    "three linked paragraphs": f"<article><p>{WORDS}</p>{LINK}<p>{WORDS}</p>{LINK}<p>{WORDS}</p>{LINK}</article>",
    "references": f"<article><h1>Title</h1><p>{WORDS}</p><p>{WORDS}</p><ol>{'<li><a href=/r>Reference</a></li>' * 6}</ol></article>",
    "bare body": f"<h1>Title</h1><p>{WORDS} {WORDS}</p><p>{WORDS}</p><p>{WORDS}</p>",
    "verse": f"<div id=content>{'<p>A short line.</p>' * 80}</div>",
}


@pytest.fixture(scope="module")
def model():
    return pages.ContentModel(labelled_pages())


@pytest.mark.parametrize("body", BODIES.values(), ids=BODIES.keys())
@pytest.mark.parametrize("framed", [False, True])
def test_articles_stay_whole(model, body, framed):
    want = "\n".join(text for _, text in pages.Page(body).runs)
    around = ("<nav><ul><li><a href=/>Home</a></li></ul></nav>", "<footer>&copy; 2020 Site</footer>") if framed else ("", "")
    assert model.extract(f"<html><body>{around[0]}{body}{around[1]}</body></html>") == want


def test_menus_alone_are_no_article(model):
    assert model.extract("<html><body><nav><ul><li><a href=/>Home</a></li></ul></nav><footer>&copy; 2020</footer></body></html>") == ""
