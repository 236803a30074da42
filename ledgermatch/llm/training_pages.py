"""Labelled web pages to train main-text extraction on.

The pages are made up: common page layouts filled with random words. Elements
that belong to the main text carry the attribute ``data-main``; real pages
labelled in the same way can be added to them.
"""

from __future__ import annotations

import random

_SYLLABLES = "ka lo mi ru ten sol var ne pi dra bel on is ut em gra fi".split()
#: Class names that sites give to the parts around an article.
_ASIDE = ("sidebar", "widget", "related", "recommended", "popular", "toc")
_ADVERT = ("ad", "ads", "advert", "advertisement", "sponsored", "promo", "banner", "ad-slot")
_NOTICE = ("cookie", "notice", "alert", "consent", "gdpr", "newsletter", "subscribe", "popup", "modal", "paywall")
_MENU = ("menu", "nav", "navbar", "navigation", "breadcrumb", "breadcrumbs", "pagination", "tags", "share", "social")
_COMMENTS = ("comments", "comment", "comment-list", "replies", "discussion", "disqus")
_HEADER, _FOOTER = ("header", "masthead", "site-header", "topbar"), ("footer", "site-footer", "copyright", "legal")
_MAIN = ("content", "post", "entry", "article", "story", "post-body", "entry-content", "article-body", "text")


def _page(r: random.Random) -> str:
    word = lambda: "".join(r.choices(_SYLLABLES, k=r.randint(1, 4)))
    words = lambda low, high: " ".join(word() for _ in range(r.randint(low, high)))
    sentence = lambda: words(3, 25).capitalize() + "."
    prose = lambda: " ".join(sentence() for _ in range(r.choice((1, 1, 2, 3, 6))))
    links = lambda: "".join(f'<li><a href="/{word()}">{words(1, 3)}</a></li>' for _ in range(r.randint(2, 9)))

    def named(names, inside, tags=("div", "section")):
        tag = r.choice(tags)
        return f'<{tag} {r.choice(("class", "id"))}="{r.choice(names)}">{inside}</{tag}>'

    def plain(tag, inside):
        return f"<{tag}>{inside}</{tag}>"

    text = lambda: r.choice((prose(), plain("p", prose()), words(2, 8)))
    menu = lambda: r.choice((plain("nav", f"<ul>{links()}</ul>"), named(_MENU, f"<ul>{links()}</ul>", ("div", "ul"))))
    advert = lambda: named(_ADVERT, text(), ("div", "aside", "section"))
    notice = lambda: named(_NOTICE, text() + r.choice(("", "<button>OK</button>")))
    aside = lambda: r.choice((plain("aside", text()), named(_ASIDE, plain("h3", words(1, 4)) + text(), ("div", "aside"))))
    form = lambda: plain("form", f"<label>{words(1, 4)}</label><input><button>{word()}</button>" + r.choice(("", text())))
    comments = lambda: named(_COMMENTS, plain("h3", words(1, 3)) + "".join(
        r.choice((plain("p", prose()), plain("article", plain("p", prose())), named(_COMMENTS, plain("p", prose()))))
        for _ in range(r.randint(1, 4))), ("div", "section", "ol"))

    def paragraph():
        kind = r.random()
        if kind < 0.08:
            return f"<p data-main>{words(1, 6)}</p>"
        if kind < 0.75:
            return f"<p data-main>{prose()}" + r.choice(("</p>", "</p>", ""))
        if kind < 0.82:
            return f"<h2 data-main>{words(1, 8)}</h2>"
        if kind < 0.88:
            return "<ul data-main>" + "".join(plain("li", sentence()) for _ in range(r.randint(2, 4))) + "</ul>"
        if kind < 0.94:
            return f"<blockquote data-main>{prose()}</blockquote>"
        return f"<p data-main><b>{prose()}<br>" if r.random() < 0.5 else f"<div data-main>{prose()}</div>"

    body = [f"<h1 data-main>{words(2, 12)}</h1>"] if r.random() < 0.9 else []
    for _ in range(r.choice((1, 2, 4, 8, 14))):
        body.append(paragraph())
        if r.random() < 0.12:
            body.append(r.choice((advert, notice, aside, form, menu))())
    if r.random() < 0.15:
        body.append(comments())
    inner = "".join(body)
    main = r.choice((plain("article", inner), plain("main", inner), named(_MAIN, inner),
                     plain("main", plain("article", inner)), plain("article", named(_MAIN, inner))))
    before = [plain("header", words(1, 5) + r.choice(("", menu()))), named(_HEADER, text()), menu(), notice(), advert(), form()]
    after = [plain("footer", text()), named(_FOOTER, text()), aside(), advert(), comments(), form(), menu(), notice()]
    before, after = (r.sample(parts, r.randint(0, 4)) for parts in (before, after))
    return f"<html><head><title>{words(2, 8)}</title></head><body>{''.join(before)}{main}{''.join(after)}</body></html>"


def labelled_pages(count: int = 250, seed: int = 3) -> list[str]:
    r = random.Random(seed)
    return [_page(r) for _ in range(count)]
