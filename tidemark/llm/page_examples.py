"""Labelled example pages for training the main-text model, made from rules.

Every page is a random arrangement of the parts that web pages have. Attributes
``data-label="main"`` and ``data-label="other"`` mark an element and all below it; the model never
sees them.
"""

from __future__ import annotations

import random

WORDS = "river stone under light garden letter morning seven paper window quiet road harbour winter table music".split()
#: Class names that sites give to the parts around an article.
AROUND = {
    "nav": "nav menu navbar navigation breadcrumb breadcrumbs toc",
    "header": "header masthead topbar banner logo",
    "footer": "footer copyright legal imprint",
    "aside": "sidebar aside widget related recommended popular trending",
    "div": "ad ads advert advertisement sponsored promo notice cookie consent alert popup modal share social newsletter subscribe pagination",
    "section": "comments comment replies discussion respond disqus",
    "form": "form login search signup contact",
}
MAIN = "article content post entry main story body text post-content article-body entry-content".split()


def _words(rng: random.Random, low: int, high: int) -> str:
    found = " ".join(rng.choice(WORDS) for _ in range(rng.randint(low, high)))
    return found[:1].upper() + found[1:] + rng.choice((".", ".", ""))


def _around(rng: random.Random, tag: str) -> str:
    name = rng.choice(AROUND[tag].split())
    kind = rng.choice(("list", "links", "line", "text")) if tag != "section" else "text"
    if kind == "list":
        inner = "<ul>" + "".join(f'<li><a href="/{i}">{_words(rng, 1, 3)}</a></li>' for i in range(rng.randint(2, 8))) + "</ul>"
    elif kind == "links":
        inner = " ".join(f'<a href="/{i}">{_words(rng, 1, 3)}</a>' for i in range(rng.randint(2, 6)))
    elif kind == "line":
        inner = _words(rng, 2, 14)
    else:
        inner = "".join(f"<p>{_words(rng, 4, 40)}</p>" for _ in range(rng.choice((1, 2, 4, 20))))
    plain = tag if tag != "div" and rng.random() < 0.7 else "div"
    label = "" if plain != "div" and rng.random() < 0.5 else f' {rng.choice(("class", "id"))}="{name}"'
    return f'<{plain}{label} data-label="other">{inner}</{plain}>'


def _article(rng: random.Random) -> str:
    parts = [f"<h1>{_words(rng, 2, 9)}</h1>"] if rng.random() < 0.8 else []
    for _ in range(rng.choice((1, 3, 8, 25, 80))):
        parts.append(rng.choice((
            "<p>{}</p>", "<p>{}</p>", "<p>{}</p>", "<h2>{}</h2>", "<blockquote>{}</blockquote>", "<ul><li>{}</li></ul>",
            "<p><b>{}", "<div>{}</div>", "<pre>{}</pre>", "<table><tr><td>{}</td></tr></table>"))
            .format(_words(rng, 1, rng.choice((3, 12, 40, 90, 250)))))
    if rng.random() < 0.35:
        parts.insert(rng.randint(1, len(parts)), _around(rng, rng.choice(("div", "aside", "section", "nav", "form", "footer"))))
    if rng.random() < 0.15:  # no element of its own: the parts stand in the body beside what is around them
        return "".join(part if "data-label" in part else part.replace(">", ' data-label="main">', 1) for part in parts)
    tag = rng.choice(("article", "article", "main", "div", "section", "td"))
    name = f' class="{rng.choice(MAIN)}"' if tag in ("div", "td", "section") or rng.random() < 0.3 else ""
    made = f'<{tag}{name} data-label="main">{"".join(parts)}</{tag}>'
    if tag == "td":
        return f"<table><tr>{made}</tr></table>"
    return f"<div>{made}</div>" if rng.random() < 0.3 else made


def example_pages(count: int = 300, seed: int = 11) -> list[str]:
    """HTML of ``count`` labelled pages."""
    rng = random.Random(seed)
    pages = []
    for _ in range(count):
        before = [_around(rng, tag) for tag in ("header", "nav", "div") if rng.random() < 0.6]
        after = [_around(rng, tag) for tag in ("aside", "section", "form", "div", "footer") if rng.random() < 0.5]
        pages.append(f"<html><body>{''.join(before)}{_article(rng)}{''.join(after)}</body></html>")
    return pages
