"""Labelled pages to train the content model from, composed by rule from parts that web pages are made of.

The text is filler: only tags, names, lengths and links matter to the model. Elements inside the one with the id
``labelled`` are content, except those with the class ``skipped`` and all inside them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import cycle

#: Names that sites give to what surrounds an article, by the kind of part.
SURROUNDINGS = {
    "menu": "menu navigation nav navbar breadcrumb breadcrumbs toc tabs pagination pager skip",
    "notice": "cookie cookies consent notice banner alert popup modal overlay newsletter subscribe signup paywall disclaimer",
    "advert": "ad ads advert adverts advertisement sponsor sponsored promo promoted promotion",
    "aside": "sidebar aside widget related recommended recommendations trending popular share sharing social tags meta",
    "comments": "comment comments reply replies discussion respond disqus reviews",
    "frame": "footer header masthead copyright toolbar topbar legal login search",
}
CONTAINERS = ["article", "main", "div", "section"]
CONTENT_NAMES = "content article post entry story body text main"
SENTENCE = "Filler words stand here in place of a sentence that a reader came for. "


def paragraphs(k: int) -> str:
    """Headings, paragraphs, lists, quotes, tables and code of many lengths, a different choice for each ``k``."""
    kinds = ["p", "p", "h2", "p", "blockquote", "p", "pre", "p", "h3", "p", "figcaption", "p"]
    parts = [f"<{t}>{(SENTENCE * (1 + (i * k) % 9))[: 4 + 37 * ((i * 5 + k) % 17)]}</{t}>" for i, t in enumerate(kinds)]
    table = "<table><tr><th>Year<td>1</tr><tr><td>Filler words<td>23</tr></table>"
    lists = f"<ul><li>{SENTENCE}</li><li>Short</li></ul><ol><li>One<li>{SENTENCE}</ol><dl><dt>Term<dd>{SENTENCE}</dl>"
    if k % 4 == 1:  # paragraphs that are one link, and references
        parts[1::2] = [f"<p><a href=/{i}>{SENTENCE[: 9 + 12 * (i % 6)]}</a></p>" for i in range(len(parts[1::2]))]
    if k % 4 == 2:
        lists += "<ol>" + "".join(f"<li><a href=/{i}>{SENTENCE[:30]}</a></li>" for i in range(2 + k % 9)) + "</ol>"
    if k % 5 == 3:  # many short lines, as in verse
        lists += "".join(f"<p>{SENTENCE[: 4 + i % 12]}</p>" for i in range(10 * (k % 7)))
    return "".join(parts[: 3 + k % 10]) + (lists if k % 3 == 0 else "") + (table if k % 4 == 0 else "") + f"<div>{SENTENCE}</div>" * (k % 5 == 0)


def surrounding(kind: str, name: str, k: int, skipped: str = "") -> str:
    """A part that is not content, as tag and names of its kind suggest."""
    links = "".join(f'<li><a href="/{i}">Item {i}</a></li>' for i in range(3 + k % 5))
    said = SENTENCE * (1 + k % 6)
    inner = {
        "menu": f"<ul>{links}</ul>", "notice": f"<p>{said}</p><button>OK</button>", "advert": said if k % 2 else f"<p>{said}</p>",
        "aside": f"<h3>More</h3><ul>{links}</ul><p>{said}</p>", "comments": f"<h3>Comments</h3><div><p>{said}</p></div><p>{said}</p>",
        "frame": f"&copy; {said}" if k % 2 else f"<p>{said}</p><form><label>Name</label><input></form>",
    }[kind]
    tag = {"menu": "nav", "aside": "aside", "frame": "footer" if k % 4 < 2 else "header"}.get(kind, "div") if k % 2 else "div" if k % 3 else "section"
    return f'<{tag} class="{name}{skipped}">{inner}</{tag}>'


def labelled_pages() -> Iterator[tuple[str, frozenset[str]]]:
    """Pages, each with the names of the elements that are content."""
    names, kinds = cycle(CONTENT_NAMES.split()), [(kind, name) for kind, all_names in SURROUNDINGS.items() for name in all_names.split()]
    for k in range(2 * len(kinds)):
        before, after, within = (kinds[(k * step + 1) % len(kinds)] for step in (1, 5, 7))
        tag, name = CONTAINERS[(k // 2) % 4 if k % 2 else 0], f' {next(names)}' if k % 3 == 0 else ""
        inside = surrounding(*within, k, " skipped") + f"<form class=skipped><p>{SENTENCE}</p></form>" if k % 2 else ""
        yield (
            f"<html><head><title>Page</title></head><body><nav><ul><li><a href=/>Home</a></li></ul></nav><header><a href=/>Site</a></header>"
            f'{surrounding(*before, k)}<{tag} class="labelled{name}"><h1>Filler title</h1>{paragraphs(k)}{inside}{paragraphs(k + 3)}</{tag}>'
            f"{surrounding(*after, k + 1)}<aside>{SENTENCE}</aside><footer>&copy; {SENTENCE * (k % 3)}</footer></body></html>"
        ), frozenset(["labelled"])
        if k % 4 == 0:  # an article without any element of its own
            yield (
                f'<html><body class="labelled">{surrounding(*before, k, " skipped") if k % 8 else ""}<h1>Filler title</h1>{paragraphs(k + 1)}'
                f"{surrounding(*after, k + 1, ' skipped') if k % 8 else ''}</body></html>"
            ), frozenset(["labelled"])
