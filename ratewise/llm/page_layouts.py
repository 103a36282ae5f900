"""Labelled web pages to learn main-text extraction from.

No labelled pages come with a corpus, so the extractor learns from pages made
here: an article in one of many layouts, among the menus, notices, adverts,
forms and comments that sites put around it.  Text blocks of the article
carry MARK.  The words are invented, as only their lengths and punctuation
matter.
"""

from __future__ import annotations

import random
import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

MARK = "\ue000"

LETTERS = ("etaoinshrdlucmfwyp", "enirsatdhulcgmobwfkzü", "aeiouñlsrndcmtpbgáéó", "есаинтоврлкмдпуя")

MENU_NAMES = ("menu", "nav", "navigation", "topnav", "breadcrumbs", "site-links", "navbar", "tabs")
SIDE_NAMES = ("sidebar", "side", "widget", "related", "related-posts", "promo", "popular", "recommended", "teaser")
ADVERT_NAMES = ("ad", "ads", "advert", "banner", "sponsored", "ad-slot", "promo", "advertisement")
NOTICE_NAMES = ("cookie-notice", "notice", "consent", "alert", "gdpr", "popup", "cookie", "message", "paywall")
FOOTER_NAMES = ("footer", "site-footer", "bottom", "copyright", "legal", "colophon")
HEADER_NAMES = ("header", "site-header", "masthead", "top", "branding", "logo")
COMMENT_NAMES = ("comments", "comment-list", "responses", "discussion", "replies", "disqus", "reader-comments")
SHARE_NAMES = ("share", "social", "share-buttons", "tools", "tags", "follow")
ARTICLE_NAMES = ("article", "content", "post", "entry-content", "story", "article-body", "main", "text", "post-body",
                 "page-content", "body")
NEUTRAL_NAMES = ("container", "wrapper", "row", "col", "inner", "box", "grid", "block", "section", "x1", "left")


class PageMaker:
    """Makes one page after another from a seed."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.letters = self.random.choice(LETTERS)

    def words(self, low: int, high: int) -> str:
        return " ".join("".join(self.random.choices(self.letters, k=min(14, 1 + int(self.random.expovariate(0.22)))))
                        for _ in range(self.random.randint(low, high)))

    def sentences(self, low: int, high: int, mark: str = "") -> str:
        return " ".join(mark + self.words(1 if self.random.random() < 0.2 else 4, 24).capitalize()
                        + self.random.choice("....?!") for _ in range(self.random.randint(low, high)))

    def named(self, tag: str, names: tuple[str, ...], inner: str, sure: bool = False) -> str:
        """An element that mostly carries one of ``names`` as class or id, or none unless ``sure``."""
        draw = self.random.random()
        if draw < 0.15 and not sure:
            return f"<{tag}>{inner}</{tag}>"
        name = self.random.choice(names)
        if draw < 0.3:
            name += " " + self.random.choice(NEUTRAL_NAMES)
        return f'<{tag} {self.random.choice(("class", "class", "id"))}="{name}">{inner}</{tag}>'

    def links(self, low: int, high: int) -> str:
        items = [f'<a href="/{k}">{self.words(1, 4)}</a>' for k in range(self.random.randint(low, high))]
        if self.random.random() < 0.6:
            return "<ul>" + "".join(f"<li>{x}</li>" for x in items) + "</ul>"
        return self.random.choice((" | ", " ", " &gt; ")).join(items)

    def article(self) -> str:
        pick, parts = self.random.random, []
        if pick() < 0.85:
            parts.append(f"<h1>{MARK}{self.words(1, 12)}</h1>")
        for _ in range(1 + int(self.random.expovariate(0.2))):
            text = self.sentences(1, self.random.choice((1, 3, 9, 20)), MARK)
            if pick() < 0.15:
                text = text.replace(" ", f' <a href="/x">{MARK}{self.words(1, 3)}</a> ', 1)
            draw = pick()
            if draw < 0.72:
                parts.append(f"<p>{text}" + "</p>" * (pick() < 0.9))
            elif draw < 0.78:
                parts.append(f"<p><b>{text}<br>")
            elif draw < 0.82:
                parts.append(f"<h2>{MARK}{self.words(1, 7)}</h2>")
            elif draw < 0.87:
                items = "".join(f"<li>{MARK}{self.words(1, 18)}</li>" for _ in range(self.random.randint(2, 7)))
                parts.append(f"<ul>{items}</ul>")
            elif draw < 0.91:
                parts.append(f"<blockquote><p>{text}</p></blockquote>")
            elif draw < 0.94:
                rows = "".join(f"<tr><td>{MARK}{self.words(1, 4)}</td><td>{MARK}{k}</td></tr>" for k in range(4))
                parts.append(f"<table>{rows}</table>")
            elif draw < 0.97:
                parts.append(f"<div>{text}</div>")
            else:
                parts.append(text)
        for extra, chance in ((self.advert, 0.2), (self.share, 0.2), (self.aside, 0.15), (self.form, 0.1)):
            if pick() < chance:
                parts.insert(self.random.randint(0, len(parts)), "</p>" + extra())
        if pick() < 0.15:
            parts.append("</p>" + self.comments())
        return "".join(parts)

    def advert(self) -> str:
        text = self.sentences(1, 4) if self.random.random() < 0.7 else self.links(1, 3)
        return self.named("div", ADVERT_NAMES, text, sure=True)

    def share(self) -> str:
        return self.named("div", SHARE_NAMES, self.links(1, 6), sure=True)

    def aside(self) -> str:
        inner = f"<h3>{self.words(1, 4)}</h3>" + self.links(2, 9)
        if self.random.random() < 0.5:
            inner += f"<p>{self.sentences(1, 3)}</p>"
        if self.random.random() < 0.5:
            return self.named("aside", SIDE_NAMES, inner)
        return self.named("div", SIDE_NAMES, inner, sure=True)

    def form(self) -> str:
        return self.named("form", ("search", "newsletter", "subscribe", "login", "contact"),
                          f'<p>{self.sentences(1, 2)}</p><label>{self.words(1, 3)}</label><input type="text">')

    def comments(self) -> str:
        tag = self.random.choice(("div", "li", "p", "article"))
        each = "".join(f'<{tag}{self.random.choice(("", chr(32) + "class=comment"))}>'
                       f"<b>{self.words(1, 2)}</b> {self.sentences(1, 5)}</{tag}>"
                       for _ in range(self.random.randint(1, 8)))
        title = f"<h3>{self.words(1, 3)}</h3>" * (self.random.random() < 0.6)
        return self.named(self.random.choice(("div", "section", "ol")), COMMENT_NAMES, title + each, sure=True)

    def notice(self) -> str:
        return self.named("div", NOTICE_NAMES, self.sentences(1, 3) + " <button>OK</button>", sure=True)

    def page(self) -> str:
        """One whole page; most have menus and a footer, the rest of the furniture comes and goes."""
        pick = self.random.random
        body = self.article()
        wrap = pick()
        if wrap < 0.45:
            body = f"<article>{body}</article>"
        elif wrap < 0.6:
            body = f"<main>{body}</main>"
        elif wrap < 0.9:
            body = self.named(self.random.choice(("div", "section")), ARTICLE_NAMES, body)
        else:
            body = self.named("div", NEUTRAL_NAMES, body)
        before = [self.named("nav", MENU_NAMES, self.links(2, 12)) if pick() < 0.6
                  else self.named("div", MENU_NAMES, self.links(2, 12), sure=True)]
        if pick() < 0.5:
            brand = f"<p>{self.words(1, 8)}</p>"
            before.append(self.named("header", HEADER_NAMES, brand) if pick() < 0.6
                          else self.named("div", HEADER_NAMES, brand, sure=True))
        after = []
        for part, chance in ((self.advert, 0.5), (self.notice, 0.3), (self.aside, 0.4), (self.form, 0.25)):
            if pick() < chance:
                self.random.choice((before, after)).append(part())
        if pick() < 0.35:
            after.insert(0, self.comments())
        foot = f"&copy; {self.words(1, 2)} &middot; {self.sentences(1, 3)}" + self.links(0, 5) * (pick() < 0.5)
        after.append(self.named("footer", FOOTER_NAMES, foot) if pick() < 0.7
                     else self.named("div", FOOTER_NAMES, foot, sure=True))
        self.random.shuffle(before)
        whole = "".join(before) + body + "".join(after)
        for _ in range(self.random.choice((0, 0, 0, 1, 2))):
            whole = self.named("div", NEUTRAL_NAMES, whole)
        return (f"<!DOCTYPE html><html><head><title>{self.words(1, 9)}</title><style>p{{}}</style></head>"
                f"<body>{whole}</body></html>")
