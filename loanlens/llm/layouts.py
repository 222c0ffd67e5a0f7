"""Invented web pages with their main text marked, to train the article model on.

Each page puts an article, written in one of the usual ways, among the parts
that usually surround one.  Parts that are no main text carry ``data-main="no"``;
everything else is main text or leads to it.
"""

from __future__ import annotations

import random

#: What stands around articles: the elements it comes in, the names it is given, and what it holds.
PARTS = {
    "menu": ("nav div ul header section", "nav menu navigation navbar topnav main-menu breadcrumb breadcrumbs toc tabs pagination pager skip links categories tags", "links"),
    "header": ("header div section", "header masthead site-header top topbar branding logo banner page-header hero tagline", "links short"),
    "footer": ("footer div section", "footer site-footer page-footer bottom colophon copyright legal imprint credits", "links short prose"),
    "sidebar": ("aside div section", "sidebar aside secondary widget widgets rail right-column related recommended popular trending more-stories read-next teaser archive author-bio profile", "links short prose"),
    "notice": ("div section aside p dialog", "cookie cookies cookie-banner consent gdpr notice alert warning message popup modal overlay toast privacy paywall disclaimer announcement flash", "short prose"),
    "advert": ("div aside section p", "ad ads advert advertisement adsense sponsored sponsor promo promotion banner-ad commercial outbrain taboola affiliate", "short prose links"),
    "form": ("form div section", "form search search-form newsletter subscribe signup login register contact feedback poll", "fields"),
    "comments": ("section div ol aside", "comments comment-list discussion responses replies disqus thread comment-area reviews", "comments"),
    "share": ("div ul aside p", "share sharing social social-links toolbar tools print byline-links meta-links follow buttons actions", "links"),
}
ARTICLES = "article main section div td div div"
ARTICLE_NAMES = "article content post entry entry-content post-content article-body story story-body main main-content text body-text blog-post hentry page-content"
WRAPPERS = "wrapper container page site layout row column inner outer wrap grid app root"


class Layout:
    """Draws one page after the other."""

    def __init__(self, seed: int):
        self.draw = random.Random(seed)

    def words(self, least: int, most: int) -> str:
        size = self.draw.randint(least, most)
        return " ".join("".join(self.draw.choices("abcdefghijklmnoprstuvwz", k=self.draw.randint(1, 9))) for _ in range(size))

    def prose(self) -> str:
        return " ".join(self.words(3, 20).capitalize() + self.draw.choice(".....?!") for _ in range(self.draw.choice([1, 1, 2, 3, 5])))

    def names(self, names: str, always: bool = False) -> str:
        """A class or id, which some pages leave out."""
        if not always and self.draw.random() < 0.3:
            return ""
        return f' {self.draw.choice(["class", "class", "id"])}="{self.draw.choice(names.split())}"'

    def links(self) -> str:
        link = '<a href="/x">{}</a>'
        items = [link.format(self.words(1, 4)) for _ in range(self.draw.randint(1, 8))]
        return self.draw.choice(["<ul>" + "".join(f"<li>{i}</li>" for i in items) + "</ul>", " | ".join(items), "".join(f"<p>{i}</p>" for i in items)])

    def holds(self, kind: str) -> str:
        if kind == "links":
            return self.links()
        if kind == "short":
            return self.words(1, 9) + self.draw.choice(["", "."])
        if kind == "fields":
            return f'<label>{self.words(1, 4)}</label><input name="q"><button>{self.words(1, 2)}</button>' + self.draw.choice(["", f"<p>{self.prose()}</p>"])
        if kind == "comments":
            one = self.draw.choice(['<div class="comment"><b>{}</b><p>{}</p></div>', "<li>{}<p>{}</p></li>", '<article class="comment"><h4>{}</h4><p>{}</p></article>'])
            return f"<h3>{self.words(1, 3)}</h3>" + "".join(one.format(self.words(1, 2), self.prose()) for _ in range(self.draw.randint(1, 6)))
        return self.draw.choice(["{}", "<p>{}</p>", "<h4>x</h4><p>{}</p>"]).format(self.prose())

    def part(self, kind: str) -> str:
        tags, names, holds = PARTS[kind]
        tag = self.draw.choice(tags.split())
        # A bare div or list is told by its name alone.
        named = self.names(names, always=tag in ("div", "section", "p", "ul", "ol"))
        return f'<{tag}{named} data-main="no">{self.holds(self.draw.choice(holds.split()))}</{tag}>'

    def block(self) -> str:
        kind = self.draw.choice(["p"] * 12 + ["h2", "h3", "ul", "ol", "blockquote", "pre", "figure", "div", "table"])
        if kind in ("ul", "ol"):
            return f"<{kind}>" + "".join(f"<li>{self.words(2, 20)}</li>" for _ in range(self.draw.randint(2, 6))) + f"</{kind}>"
        if kind in ("h2", "h3"):
            return f"<{kind}>{self.words(1, 8)}</{kind}>"
        if kind == "figure":
            return f'<figure><img src="/i.png"><figcaption>{self.words(2, 12)}</figcaption></figure>'
        if kind == "table":
            return "<table>" + "".join(f"<tr><td>{self.words(1, 4)}</td><td>{self.words(1, 4)}</td></tr>" for _ in range(3)) + "</table>"
        text = self.prose()
        if self.draw.random() < 0.3:
            text += f' <a href="/y">{self.words(1, 3)}</a> {self.words(1, 9)}.'
        return f"<{kind}>{text}</{kind}>"

    def article(self) -> str:
        blocks = [self.block() for _ in range(self.draw.choice([1, 2, 4, 8, 16, 30]))]
        for kind in self.draw.sample(list(PARTS), self.draw.choice([0, 0, 1, 2])):
            blocks.insert(self.draw.randint(0, len(blocks)), self.part(kind))
        title = f"<h1>{self.words(2, 10)}</h1>"
        if self.draw.random() < 0.3:
            title = f"<header>{title}<p>{self.words(2, 8)}</p></header>"
        inner = self.draw.choice([title, title, ""]) + "".join(blocks)
        style = self.draw.random()
        if style < 0.12:
            return inner
        if style < 0.2:
            return self.prose() + "<br>" + self.prose()
        tag = self.draw.choice(ARTICLES.split())
        inner = f"<{tag}{self.names(ARTICLE_NAMES)}>{inner}</{tag}>"
        return f"<table><tr>{inner}</tr></table>" if tag == "td" else inner

    def page(self) -> str:
        kinds = self.draw.sample(list(PARTS), self.draw.choice([0, 2, 4, 6, 8]))
        cut = self.draw.randint(0, len(kinds))
        body = "".join(map(self.part, kinds[:cut])) + self.article() + "".join(map(self.part, kinds[cut:]))
        for _ in range(self.draw.choice([0, 0, 1, 2])):
            tag = self.draw.choice(["div", "div", "main", "section", "form"])
            body = f"<{tag}{self.names(WRAPPERS)}>{body}</{tag}>"
        return f"<html><head><title>{self.words(2, 8)}</title></head><body>{body}</body></html>"


def labelled_pages(count: int = 600, seed: int = 11) -> list[str]:
    """``count`` pages, the same for the same seed."""
    layout = Layout(seed)
    return [layout.page() for _ in range(count)]
