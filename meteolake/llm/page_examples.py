"""Labelled web pages for training: made-up pages put together from common layouts.

``data-label`` says where main text begins (``main``) and where something else
does (``other``); elements without it are like the one that holds them.
"""

from __future__ import annotations

from random import Random

# Ways to hold an article, from the most telling to none at all.
HOLDERS = ["<article {}>", "<main {}>", "<main><article {}>", '<div class="content" {}>', '<div id="main-content" {}>', '<div class="post" {}>',
           '<div class="entry-content" {}>', '<section class="story" {}>', '<div class="article-body" {}>', "<div {}>", "<section {}>", ""]
HOLDER_WEIGHTS = [8, 3, 5, 2, 1, 1, 1, 1, 1, 1, 1, 3]
OUTSIDE = ["nav", "header", "sidebar", "footer", "notice", "advert", "comments", "search", "links", "login"]
INSIDE = ["advert", "related", "share", "newsletter", "comments", "links", "contents"]


WORDS = [a + b + c for a in ("", "ti", "lo", "mane", "resu") for b in "aeiou" for c in ("l", "m", "nes", "r", "tal")]


def _text(rng: Random, words: int, end: str = ".") -> str:
    text = " ".join(rng.choices(WORDS, k=words))
    if words > 8 and rng.random() < 0.3:
        text = text.replace(" ", f' {rng.choice(["<a href=x>", "<b>", "<em>", "<span>"])}', 1)
    return text.capitalize() + end


def _links(rng: Random, n: int) -> str:
    items = "".join(f'<li><a href="/{i}">{_text(rng, rng.randint(1, 6), "")}</a></li>' for i in range(n))
    return f"<ul>{items}</ul>" if rng.random() < 0.8 else items.replace("li>", "span>")


def _other(rng: Random, kind: str) -> str:
    """A part of a page that isn't main text."""
    some = lambda: "".join(f"<p>{_text(rng, rng.randint(3, 30))}</p>" for _ in range(rng.randint(1, 3)))
    links = _links(rng, rng.randint(2, 9))
    fields = f'<label>{_text(rng, 2, "")}</label><input name=q>'
    return {
        "nav": f"<nav {{}}>{links}</nav>",
        "header": f'<header {{}}><div class="{rng.choice(["logo", "brand", "title"])}">{_text(rng, 3, "")}</div>{rng.choice(["", links, some()])}</header>',
        "sidebar": f'<{rng.choice(["aside", "div"])} class="sidebar" {{}}><h3>{_text(rng, 2, "")}</h3>{rng.choice([links, some()])}</div></aside>',
        "footer": rng.choice([f"<footer {{}}>{some()}{links}</footer>", f'<div class="footer" {{}}>{some()}</div>', f"<footer {{}}>&copy; {_text(rng, 6)}</footer>"]),
        "notice": f'<div class="{rng.choice(["cookie-notice", "alert", "consent", "modal"])}" {{}}>{some()}<button>OK</button></div>',
        "advert": f'<{rng.choice(["div", "aside", "section", "p"])} class="{rng.choice(["ad", "advert", "sponsored", "promo", "banner"])}" {{}}>{_text(rng, rng.randint(3, 25))}</div></aside></section></p>',
        "comments": f'<{rng.choice(["section", "div"])} {rng.choice(["class", "id"])}="comments" {{}}><h3>{_text(rng, 2, "")}</h3>' + "".join(
            f'<{tag} class="comment"><p>{_text(rng, rng.randint(3, 40))}</p></{tag}>' for tag in rng.choices(["article", "div", "li"], [1, 40, 40], k=rng.randint(1, 5))) + "</section></div>",
        "search": f"<form {{}}>{fields}</form>",
        "login": f"<form class=login {{}}><p>{_text(rng, 6)}</p>{fields}</form>",
        "newsletter": f'<form {rng.choice(["", "class=newsletter"])} {{}}><p>{_text(rng, rng.randint(4, 20))}</p>{fields}</form>',
        "links": f"<{rng.choice(['div', 'section'])} {{}}>{links}</div></section>",
        "related": f'<{rng.choice(["aside", "div"])} class="related" {{}}><h4>{_text(rng, 2, "")}</h4>{rng.choice([links, some()])}</aside></div>',
        "share": f"<ul class=share {{}}>{links}</ul>",
        "contents": f"<nav class=toc {{}}>{links}</nav>",
    }[kind].format("data-label=other")


def _main(rng: Random) -> str:
    """A block of an article; ``{}`` is the place of its label."""
    kind = rng.choices(["p", "h2", "ul", "quote", "table", "pre", "figure", "div", "dl", "bare"], [60, 8, 7, 5, 4, 3, 4, 6, 2, 4])[0]
    rows = range(rng.randint(2, 5))
    return {
        "p": f"<p {{}}>{_text(rng, rng.choice([3, 10, 30, 60, 90]))}</p>",
        "h2": f"<h{(level := rng.choice([2, 2, 3, 4]))} {{}}>{_text(rng, rng.randint(1, 6), '')}</h{level}>",
        "ul": f"<ul {{}}>{''.join(f'<li>{_text(rng, rng.randint(2, 20))}</li>' for _ in rows)}</ul>",
        "quote": f"<blockquote {{}}><p>{_text(rng, 25)}</p></blockquote>",
        "table": f"<table {{}}>{''.join(f'<tr><th>{_text(rng, 1, str())}</th><td>{_text(rng, 2, str())}</td></tr>' for _ in rows)}</table>",
        "pre": f"<pre {{}}>{_text(rng, 15, ';')}</pre>",
        "figure": f"<figure {{}}><img src=x><figcaption>{_text(rng, 8)}</figcaption></figure>",
        "div": f"<div {{}}>{_text(rng, 40)}</div>",
        "bare": _text(rng, rng.choice([3, 30, 60])),
        "dl": f"<dl {{}}><dt>{_text(rng, 2, '')}</dt><dd>{_text(rng, 12)}</dd></dl>",
    }[kind]


def example_page(rng: Random) -> str:
    """A made-up page with its labels."""
    [holder] = rng.choices(HOLDERS, HOLDER_WEIGHTS)
    title = f"<h1 {{}}>{_text(rng, rng.randint(2, 9), '')}</h1>"
    blocks = [rng.choice([title, title, f"<header {{}}>{title.replace(' {}', '')}</header>"]), *(_main(rng) for _ in range(rng.randint(1, 12)))]
    blocks = [b.format("") for b in blocks]
    for kind in rng.sample(INSIDE, rng.choice([0, 0, 1, 2, 3])):
        blocks.insert(rng.randint(1, len(blocks)), _other(rng, kind))
    article = holder.format("data-label=main") + "".join(blocks) + "</article></main></section></div>" * bool(holder)
    around = rng.sample(OUTSIDE, rng.choice([0, 1, 3, 5, 7]))
    place = rng.randint(0, len(around))
    page = "".join(_other(rng, kind) for kind in around[:place]) + article + "".join(_other(rng, kind) for kind in around[place:])
    page = f"<div class={rng.choice(['wrapper', 'container', 'page'])}>{page}</div>" if rng.random() < 0.4 else page
    # Without a holder the whole page is the article.
    return f"<html><head><title>{_text(rng, 4)}</title></head><body {'' if holder else 'data-label=main'}>{page}</body></html>"


def example_pages(n: int = 600, seed: int = 1) -> list[str]:
    rng = Random(seed)
    return [example_page(rng) for _ in range(n)]
