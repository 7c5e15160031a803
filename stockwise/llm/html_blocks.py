"""Cutting HTML into its text blocks, and made-up pages to learn from."""

from __future__ import annotations

import re
from html import unescape
from random import Random
from typing import NamedTuple

_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)"
    # A drawing closed by its own tag holds nothing; the names of others end there (<title-bar> is no title).
    r"""|<svg(?=[\s/])(?:[^>"']|"[^"]*"|'[^']*')*+(?<=/)>"""
    r"|<(script|style|noscript|template|title|svg|iframe|textarea|select)(?=[\s/>])[^>]*>.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][\w:-]*+)((?:[^>"']|"[^"]*"|'[^']*')*+)>"""
    r"|</?[a-z][^>]*>|<[!?][^>]*>",
    re.I | re.S,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+")
#: Elements that run on within a line of text.
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span "
    "strike strong sub sup time tt u var wbr br button input".split()
)
_EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that end an open one of the same kind when they start again.
_REPEATED = frozenset("p li dt dd tr td th option".split())


class Block(NamedTuple):
    text: str
    #: Names of the elements around the text and the words of their classes.
    path: tuple[str, ...]
    linked: float  # the share of the text inside links


def blocks(html: str | None) -> list[Block]:
    """The text blocks of a page in order, character references decoded and
    white space turned into single blanks. Damaged markup is read as far as it
    goes; a NULL page has no blocks."""
    found: list[Block] = []
    stack: list[tuple[str, tuple[str, ...]]] = []
    parts: list[str] = []
    links = linked = 0
    at, html = 0, html or ""

    def finish() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(parts)).split())
        if text:
            path = tuple(name for _, names in stack for name in names)
            found.append(Block(text, path, min(1.0, linked / len(text))))
        parts.clear()
        linked = 0

    def close(tag: str) -> None:
        for k in range(len(stack) - 1, -1, -1):
            if stack[k][0] == tag:
                del stack[k:]
                return

    for match in _TAG.finditer(html):
        text = html[at : match.start()]
        at = match.end()
        if text:
            parts.append(text)
            linked += len(text) if links else 0
        tag = (match[3] or "").lower()
        if not tag:
            continue
        if tag in _INLINE:
            if tag == "a":
                links = 0 if match[2] else 1
            elif tag == "br":
                parts.append(" ")
            continue
        finish()
        links = 0
        if match[2]:
            close(tag)
        elif tag not in _EMPTY:
            if stack and (tag in _REPEATED and stack[-1][0] == tag or stack[-1][0] == "p"):
                stack.pop()
            names = " ".join(filter(None, (n for m in _NAMES.findall(match[4]) for n in m))) if match[4] else ""
            stack.append((tag, (f"<{tag}>", *(p.lower() for p in _NAME_PARTS.findall(names)))))
    parts.append(html[at:])
    finish()
    return found


#: What page authors call the parts of a page.
_ARTICLE = ["article", "main", "content", "post", "entry", "story", "body", "text", "page", "article content", "post body"]
_OTHER = {
    "nav": ["menu", "nav", "navigation", "navbar", "breadcrumb", "top menu", "links", "pagination", "tabs"],
    "header": ["header", "masthead", "banner", "logo", "site header", "top bar", "branding"],
    "footer": ["footer", "copyright", "legal", "site footer", "bottom", "imprint"],
    "aside": ["sidebar", "related", "widget", "popular", "tags", "share", "social", "recommended", "author box"],
    "div": [
        "ad", "ads", "advert", "sponsored", "promo", "cookie notice", "consent", "notice", "alert", "popup",
        "newsletter", "subscribe", "modal", "disclaimer", "advertisement", "sponsor", "cookie banner",
    ],
    "section": ["comments", "comment", "reply", "discussion", "responses", "reader comments", "comment list"],
    "form": ["form", "search", "login", "signup", "contact form", "comment form"],
}
_PHRASES = {
    "nav": ["Home", "About us", "Contact", "News", "Next page", "Products"],
    "header": ["Welcome to our site", "Your daily news"],
    "footer": ["© 2021 All rights reserved", "Privacy policy", "Terms of use", "Copyright"],
    "aside": ["Related articles", "Most read", "Share this", "Follow us"],
    "div": [
        "We use cookies", "Accept all", "Advertisement", "Sponsored", "Subscribe to our newsletter", "Buy now",
        "This site uses cookies to improve your experience", "We and our partners store data on your device",
        "Manage cookie settings", "Advertisement: order now and save", "Special offer", "Sign up for our newsletter",
    ],
    "section": ["Great article, thanks!", "I do not agree with this", "Reply", "3 comments", "posted 2 days ago"],
    "form": ["Search", "Your name", "Send", "E-mail address", "Password"],
}
_FIELDS = ["E-mail", "Name", "Your message", "Password", "Search", "Phone"]
_BUTTONS = ["Subscribe", "Send", "Sign up", "Log in", "Search", "Submit", "OK"]


def made_up_page(random: Random) -> tuple[str, list[bool]]:
    """A page of invented words in one of many layouts, and for each of its
    blocks whether it belongs to the article."""
    letters = random.choice(["etaoinshr", "enirstadu", "esaitnrul", "eaosrnidl", "абвгдеион"])
    word = lambda: "".join(random.choices(letters, k=random.randint(1, 9)))
    prose = lambda low, high: " ".join(word() for _ in range(random.randint(low, high))).capitalize() + "."
    attribute = lambda names: random.choice(["class", "id"]) + f'="{random.choice(names).replace(" ", random.choice("- _"))}"'
    truth: list[bool] = []

    def heading(most: int) -> str:
        return prose(1, most)[: random.choice([-1, -1, None])]

    def other(kind: str) -> str:
        tag = kind if random.random() < 0.6 and kind != "div" else "div"
        named = random.random() < (0.8 if tag == "div" else 0.5)
        if kind == "form" and random.random() < 0.6:  # fields and a button on one line
            fields = "".join(f"<label>{text}</label><input name={word()}>" for text in random.sample(_FIELDS, random.randint(0, 2)))
            truth.append(False)
            return f"<form action=/{word()}>{fields}<button>{random.choice(_BUTTONS)}</button></form>"
        inner = []
        for _ in range(random.randint(1, 7 if kind in ("nav", "section", "aside") else 3)):
            long = kind in ("section", "div", "aside", "footer") and random.random() < 0.6
            phrase = random.choice(_PHRASES[kind])
            text = phrase if random.random() < 0.5 else prose(4, 60) if long else prose(1, 4)
            if tag == "div" and not named or long and random.random() < 0.1:  # words tell, at any place
                text = " ".join(random.sample([phrase, random.choice(_PHRASES[kind]), *[prose(3, 30)] * random.randint(0, 2)], k=2))
            if kind in ("nav", "aside", "footer") and random.random() < (0.9 if kind == "nav" else 0.4):
                text = f'<a href="/{word()}">{text}</a>'
            wrap = "li" if kind == "nav" else random.choice(["p", "div", "p", "h3"])
            inner.append(f"<{wrap}>{text}</{wrap}>")
            truth.append(False)
        return f"<{tag}{' ' + attribute(_OTHER[kind]) if named else ''}>{''.join(inner)}</{tag}>"

    def table() -> str:
        """A table with a caption and headings, or a list of definitions."""
        cells = lambda tag, n: "".join(f"<{tag}>{random.choice([prose(1, 3)[:-1], str(random.randint(1, 9999))])}</{tag}>" for _ in range(n))
        if random.random() < 0.3:
            pairs = random.randint(1, 6)
            truth.extend([True] * 2 * pairs)
            return f"<dl>{''.join(f'<dt>{prose(1, 3)}</dt><dd>{prose(2, 20)}</dd>' for _ in range(pairs))}</dl>"
        columns, rows, caption = random.randint(1, 5), random.randint(1, 6), random.random() < 0.5
        truth.extend([True] * (columns * (rows + 1) + caption))
        head = f"<caption>{prose(1, 6)}</caption>" if caption else ""
        return f"<table>{head}<tr>{cells('th', columns)}</tr>{''.join(f'<tr>{cells("td", columns)}</tr>' for _ in range(rows))}</table>"

    def article() -> str:
        tag = random.choice(["article", "article", "main", "div", "div", "section"])
        named = tag in ("div", "section") and random.random() < 0.85 or random.random() < 0.3
        inner = []
        if random.random() < 0.85:
            inner.append(f"<h1>{heading(14)}</h1>")
            truth.append(True)
        for _ in range(random.choice([1, 2, 3, 5, 8, 14])):
            kind = random.choices(["p", "h2", "li", "blockquote", "td", "pre", "div"], [20, 2, 2, 1, 1, 1, 1])[0]
            text = heading(9) if kind == "h2" else prose(1, 6) if random.random() < 0.2 else prose(5, 90)
            if random.random() < 0.1:
                text += f' <a href="/{word()}">{word()}</a>'
            inner.append(f"<{kind}>{text}</{kind}>")
            truth.append(True)
            if random.random() < 0.05:  # verses, refrains and other runs of short lines
                lines = [prose(1, 4)] * random.randint(3, 25)
                inner += [f"<p>{line}</p>" for line in lines]
                truth.extend([True] * len(lines))
            if random.random() < 0.06:
                inner.append(other(random.choice(["div", "aside", "form", "form"])))
            if random.random() < 0.04:
                inner.append(table())
        if random.random() < 0.1:
            return "".join(inner)
        return f"<{tag}{' ' + attribute(_ARTICLE) if named else ''}>{''.join(inner)}</{tag}>"

    if random.random() < 0.08:  # no frame, or hardly any markup at all
        return (article(), truth) if random.random() < 0.5 else (prose(2, 60), [True])
    before = random.sample(["header", "nav", "div", "aside", "form"], random.randint(0, 4))
    after = random.sample(["footer", "aside", "section", "div", "form", "nav"], random.randint(0, 5))
    page = "".join([*map(other, before), article(), *map(other, after)])
    if random.random() < 0.3:
        page = f'<div {attribute(["wrapper", "container", "page", "site", "layout"])}>{page}</div>'
    return f"<html><body>{page}</body></html>", truth
