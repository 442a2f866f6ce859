"""Page layouts put together at random, with each block's label, to train a labeller on."""

from __future__ import annotations

import random

#: Parts of a page beside its main text: their tags, names in class or id, and typical words.
BESIDE = {
    "menu": ("nav ul header div", "nav menu navbar navigation breadcrumb breadcrumbs links tabs", "home about contact news products"),
    "header": ("header div", "header masthead topbar logo banner branding", "welcome site search sign in"),
    "footer": ("footer div", "footer copyright legal bottom colophon", "© · all rights reserved privacy terms imprint"),
    "sidebar": ("aside div section", "sidebar aside related widget trending popular recommended more", "related most read more stories"),
    "notice": ("div section aside", "cookie cookies consent notice gdpr alert popup modal overlay", "we use cookies accept settings"),
    "advert": ("div aside ins section", "ad ads advert advertisement sponsored promo sponsor adsense", "advertisement sponsored buy now"),
    "form": ("form div", "form newsletter subscribe signup login search subscription", "email subscribe sign up submit password"),
    "comments": ("section div ol", "comments comment replies reply discussion respond disqus", "comments reply says posted by"),
    "sharing": ("div ul", "share social sharing follow tools", "share tweet follow us print"),
}
MAIN = "article main div section", "article content post entry story main body text page"
WRAPPERS = "wrapper container page site row col inner outer layout grid wrap".split()


def _word(rng: random.Random) -> str:
    return "".join(rng.choices("thaeionrsdlumcpgbfvéäöñ", k=rng.randrange(1, 11)))


WORDS = [_word(random.Random(k)) for k in range(5000)]


def _text(rng: random.Random, size: int, typical: str = "") -> str:
    words = rng.choices(WORDS, k=size)
    if rng.random() < 0.15:  # some texts repeat a few words
        words = rng.choices(words[: rng.choice([1, 2, 5])], k=size)
    if typical and rng.random() < 0.7:
        words[: rng.randrange(1, 4)] = rng.sample(typical.split(), min(3, len(typical.split())))
    return " ".join(words).capitalize() + rng.choice([".", ""])


def _names(rng: random.Random, tag: str, names: str, certain: bool) -> list[str]:
    """A tag, mostly with one of the names, and at times with others that say nothing."""
    found = [tag]
    if certain or rng.random() < 0.6:
        found.append("." + rng.choice(names.split()))
    return found + ["." + _word(rng) for _ in range(rng.choice([0, 0, 0, 1, 2]))]


def _beside(rng: random.Random, kind: str, outer: list[str]) -> list[tuple]:
    tags, names, typical = BESIDE[kind]
    tag = rng.choice(tags.split())
    path = outer + _names(rng, tag, names, certain=tag in ("div", "section", "ul", "ol"))
    linked = kind in ("menu", "sharing") or (kind == "sidebar" and rng.random() < 0.7)
    inner = rng.choice([["ul", "li"], ["li"], ["p"], [], ["div"]]) if not linked else rng.choice([["ul", "li"], ["li"], []])
    longest = 60 if kind in ("comments", "advert", "footer", "sidebar") and not linked else 12
    count = rng.randrange(1, 9) if linked or kind == "comments" else rng.randrange(1, 4)
    blocks = [(tuple(path + inner), _text(rng, rng.randrange(1, 4 if linked else longest), typical), float(linked), 0) for _ in range(count)]
    if rng.random() < 0.3:
        blocks.insert(0, (tuple([*path, rng.choice(["h2", "h3", "h4"])]), _text(rng, rng.randrange(1, 5), typical), 0.0, 0))
    return blocks


def random_page(rng: random.Random) -> list[tuple]:
    """The blocks of one page: (path, text, share of links, 1 for main text)."""
    outer = ["html", "body"] if rng.random() < 0.9 else []
    for _ in range(rng.choice([0, 0, 1, 2])):
        outer = [*outer, "div", "." + rng.choice(WRAPPERS)]
    tags, names = MAIN
    tag = rng.choice(tags.split())
    path = outer + _names(rng, tag, names, certain=tag in ("div", "section"))
    main = []
    if rng.random() < 0.85:
        main.append((tuple([*path, "h1"]), _text(rng, rng.randrange(1, 16)), 0.0, 1))
    for _ in range(rng.choice([1, 2, 3, 4, 5, 6, 8, 10, 14, 60])):
        inner = rng.choices([["p"], ["h2"], ["ul", "li"], ["blockquote", "p"], [], ["table", "tr", "td"]], [20, 2, 2, 1, 1, 1])[0]
        size = rng.choice([1, 2, 4, 10, 30, 80, 150])
        main.append((tuple(path + inner), _text(rng, size), rng.choice([0.0, 0.0, 0.0, 0.1, 0.3]), 1))
    if rng.random() < 0.25:
        at = rng.randrange(1, len(main) + 1)
        main[at:at] = _beside(rng, rng.choice(["advert", "sharing", "sidebar", "form"]), path)
    before = [k for k in ("notice", "header", "menu", "advert", "form") if rng.random() < 0.5]
    after = [k for k in ("sharing", "comments", "sidebar", "advert", "form", "footer", "notice") if rng.random() < 0.4]
    rng.shuffle(before)
    page = [b for kind in before for b in _beside(rng, kind, outer)] + main
    return page + [b for kind in after for b in _beside(rng, kind, outer)]
