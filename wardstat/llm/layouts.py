"""Page layouts with known main text, to train the main-text classifier on.

Pages are drawn at random from the ways in which sites build them: semantic elements or named
divisions, wrappers, sidebars before or after the article, adverts and forms inside it, comments below it.
The words are made up; the classifier never sees them.
"""

from __future__ import annotations

import random

BOILERPLATE = {
    "nav": ["nav", "menu", "navbar", "breadcrumb", "navigation", "topnav", "menü"],
    "header": ["header", "masthead", "site-header", "banner", "top-bar"],
    "footer": ["footer", "site-footer", "copyright", "bottom", "legal", "fusszeile", "pied", "rodape"],
    "aside": ["sidebar", "widget", "related", "recommended", "aside", "trending", "author-box", "seitenleiste", "barra-lateral"],
    "ad": ["ad", "ads", "advert", "sponsor", "promo", "advertisement", "banner-ad", "werbung", "anzeige", "publicidad", "publicite", "c7"],
    "notice": ["cookie", "notice", "consent", "gdpr", "alert", "popup", "modal", "hinweis", "aviso"],
    "form": ["newsletter", "subscribe", "search-form", "login", "signup", "contact-form", "suche"],
    "comments": ["comments", "comment-list", "disqus", "replies", "responses", "kommentare", "commentaires", "comentarios"],
    "share": ["share", "social", "tags", "meta", "byline", "pagination"],
}
#: Names that sites give to whole pages and articles, though they speak of something else on the page.
STATES = """has-sidebar with-sidebar no-sidebar sidebar-right top has-tags tag-news tags modal-open has-ads nav-open menu-closed with-comments
    header-fixed single single-post category-social login-page share-enabled page-header-large form-horizontal logged-in notice-off""".split()
MAIN = ["article", "content", "main", "post", "entry-content", "story", "article-body", "post-content", "text", "page"]


def words(rng: random.Random, low: int, high: int) -> str:
    return " ".join("x" * rng.randint(1, 9) for _ in range(rng.randint(low, high))) + rng.choice(["", ".", "."])


def stated(rng: random.Random) -> str:
    """Attributes of an element around the main text, half of the time with names of other parts."""
    if rng.random() < 0.5:
        return ""
    names = " ".join(rng.sample(STATES, rng.randint(1, 3)))
    return f' id="{names.split()[0]}"' if rng.random() < 0.3 else f' class="{names}"'


def named(rng: random.Random, names: list[str], inside: str, tags: list[str]) -> str:
    tag = rng.choice(tags)
    name = rng.choice(names)
    given = rng.choice([f' class="{name}"', f' id="{name}"', f' class="{name} {rng.choice(["row", "box", "clearfix", "c1"])}"'])
    return f"<{tag}{given if tag in ('div', 'section', 'ul') or rng.random() < 0.4 else ''}>{inside}</{tag}>"


def boilerplate(rng: random.Random, kind: str) -> str:
    links = "".join(f'<li><a href="/x">{words(rng, 1, 4)}</a></li>' for _ in range(rng.randint(2, 9)))
    prose = "".join(f"<p>{words(rng, 3, 45)}</p>" for _ in range(rng.randint(1, 4)))
    inside = {
        "nav": f"<ul>{links}</ul>",
        "header": rng.choice([f"<h2>{words(rng, 1, 4)}</h2>", f'<a href="/">{words(rng, 1, 3)}</a>', f"<ul>{links}</ul>"]),
        "footer": rng.choice([words(rng, 3, 20), f"<p>{words(rng, 3, 20)}</p><ul>{links}</ul>"]),
        "aside": rng.choice([f"<h3>{words(rng, 1, 4)}</h3><ul>{links}</ul>", prose]),
        "ad": rng.choice([words(rng, 2, 25), prose, f'<a href="/x">{words(rng, 2, 12)}</a>']),
        "notice": f"{rng.choice([words(rng, 4, 30), prose])}<button>{words(rng, 1, 2)}</button>",
        "form": f'<label>{words(rng, 1, 6)}</label><input name="q"><p>{words(rng, 2, 15)}</p>',
        "comments": f"<h3>{words(rng, 1, 3)}</h3>" + "".join(named(rng, ["comment", "reply", "comment-body"], f"<p>{words(rng, 3, 60)}</p>", ["div", "li"]) for _ in range(rng.randint(1, 6))),
        "share": f"<ul>{links}</ul>" if rng.random() < 0.5 else words(rng, 1, 8),
    }[kind]
    tags = {"nav": ["nav", "div", "ul"], "header": ["header", "div"], "footer": ["footer", "div"], "aside": ["aside", "div", "section"], "form": ["form", "div"]}
    return named(rng, BOILERPLATE[kind], inside, tags.get(kind, ["div", "section"]))


def page(seed: int) -> tuple[str, str]:
    """(html, mark): a page whose main text stands between elements of the attribute `mark`."""
    rng, mark = random.Random(seed), "data-main"
    blocks = [f"<h1 {mark}>{words(rng, 2, 12)}</h1>"] if rng.random() < 0.85 else []
    for _ in range(rng.choice([0, 1, 2, 4, 8, 16])):
        roll = rng.random()
        if roll < 0.75:
            link = f'<a href="/x">{words(rng, 1, 5)}</a>' if rng.random() < 0.25 else ""
            blocks.append(f"<p {mark}>{words(rng, 1, 110)} {link}</p>")
        elif roll < 0.82:
            blocks.append(f"<h2 {mark}>{words(rng, 1, 9)}</h2>")
        elif roll < 0.9:
            blocks.append("<ul>" + "".join(f"<li {mark}>{words(rng, 1, 25)}</li>" for _ in range(rng.randint(1, 7))) + "</ul>")
        elif roll < 0.95:
            blocks.append(f"<blockquote {mark}>{words(rng, 5, 50)}</blockquote>")
        else:
            blocks.append("<table>" + f"<tr><td {mark}>{words(rng, 1, 5)}</td><td {mark}>{words(rng, 1, 5)}</td></tr>" * rng.randint(1, 5) + "</table>")
    if rng.random() < 0.15:  # text on its own, as feeds and print views give it
        return "".join(blocks[rng.randint(0, 1) :] or blocks), mark
    for kind in ("ad", "form", "share", "aside", "notice"):
        if rng.random() < 0.15:
            blocks.insert(rng.randint(0, len(blocks)), boilerplate(rng, kind))
    if rng.random() < 0.15:
        blocks.append(boilerplate(rng, "comments"))
    main = named(rng, MAIN, "".join(blocks), ["article", "main", "div", "section", "article"])
    if rng.random() < 0.3:
        tag = rng.choice(["article", "article", "main", "div"])
        main = f"<{tag}{stated(rng)}>{''.join(blocks)}</{tag}>" if rng.random() < 0.7 else "".join(blocks)
    around = [boilerplate(rng, kind) for kind in BOILERPLATE if rng.random() < 0.55]
    rng.shuffle(around)
    cut = rng.randint(0, len(around))
    body = "".join(around[:cut]) + main + "".join(around[cut:])
    for _ in range(rng.randint(0, 2)):
        name = stated(rng) or f' class="{rng.choice(["wrap", "container", "page", "site", "row"])}"'
        body = f"<div{name}>{body}</div>"
    if rng.random() < 0.15:  # a fragment, or a page that leaves these tags out
        return body, mark
    return f"<html><head><title>{words(rng, 2, 8)}</title></head><body{stated(rng)}>{body}</body></html>", mark
