"""Synthetic HTML training pages with ground-truth main text.

A single crawl covers few site layouts. These pages vary the markup style (semantic elements,
descriptive class names, opaque class names, layout tables) and the type and position of the
boilerplate, so that the classifier learns structure instead of overfitting to one template. The
text consists of random pseudo-words.
"""

import random
import re

# Boilerplate type -> (semantic tag, or div if there is none; commonly used class names).
_BOILERPLATE_ELEMENTS = {
    "header": ("header", "header site-header masthead topbar"),
    "menu": ("nav", "nav menu main-menu navbar breadcrumbs pagination"),
    "footer": ("footer", "footer site-footer copyright bottom post-footer"),
    "sidebar": ("aside", "sidebar widget related related-posts side-content popular"),
    "notice": ("div", "cookie-notice consent popup alert cookie-text"),
    "advert": ("div", "ad ads advert sponsored promo ad-banner sponsored-content"),
    "comments": ("section", "comments comment-list discussion post-comments"),
    "extra": ("div", "share social-links tags post-meta byline"),
    "form": ("form", "newsletter subscribe search login-form"),
}
_IN_ARTICLE_BOILERPLATE = (
    "advert",
    "advert",
    "extra",
    "sidebar",
    "form",
    "notice",
    "menu",
)
_CONTENT_CLASSES = (
    "content post entry-content article-body story main post-text".split()
)
_WRAPPER_CLASSES = "page wrapper container row col inner".split() * 3 + [
    "main-content",
    "sidebar-layout",
    "below-header",
]
# Fraction of pages that contain only a short main text, with no boilerplate.
_BARE_PAGE_FRACTION = 0.05
_SYLLABLES = [
    onset + vowel for onset in "bdklmnprst" for vowel in ("a", "en", "i", "or", "u")
]


class _SyntheticPage:
    """Builder for one random page. ``_markup`` is its markup style: semantic, named or opaque."""

    def __init__(self, rng: random.Random, vocabulary: list[str]):
        self._chance, self._vocabulary = rng, vocabulary
        self._markup = rng.choice(["semantic", "semantic", "named", "named", "opaque"])
        self._typical_words = rng.choice([4, 15, 40, 40, 80])
        self._sentence_words = rng.choice([3, 8, 15, 1000])
        self.blocks: list[str] = []

    def _some(self, options: tuple[str, ...], max_count: int) -> str:
        kinds = self._chance.sample(options, self._chance.randint(0, max_count))
        return "".join(map(self._clutter, kinds))

    def _words(self, min_words: int, max_words: int) -> str:
        count = self._chance.randint(min_words, max_words)
        return " ".join(self._chance.choices(self._vocabulary, k=count))

    def _prose(self, mean_words: int) -> str:
        n_words = 1 + int(self._chance.expovariate(1 / mean_words))
        words = self._words(n_words, n_words).split()
        step = self._sentence_words
        sentences = (
            " ".join(words[start : start + step]) for start in range(0, n_words, step)
        )
        return ". ".join(sentences) + self._chance.choice(["", ".", "."])

    def _link(self, max_words: int = 2) -> str:
        return f'<a href="/">{self._words(1, max_words)}</a>'

    def _links(self, max_words: int) -> str:
        links = [self._link(max_words) for _ in range(self._chance.randint(3, 7))]
        if self._chance.random() < 0.3:
            return " | ".join(links)
        return "<ul>" + "".join(f"<li>{link}</li>" for link in links) + "</ul>"

    def _maybe(self, html: str, probability: float = 0.5) -> str:
        return html if self._chance.random() < probability else ""

    def _box(
        self, content: str, tag: str = "div", names: list[str] | None = None
    ) -> str:
        """Wrap content in an element whose tag and class or id follow the page's markup style."""
        tag = tag if self._markup == "semantic" else "div"
        named = self._markup != "opaque" and (
            tag in ("div", "section") or self._maybe("yes")
        )
        name = (
            self._chance.choice(names)
            if names and named
            else f"c{self._chance.randrange(99)}"
        )
        return (
            f'<{tag} {self._chance.choice(["class", "id"])}="{name}">{content}</{tag}>'
        )

    def _wrapped(self, content: str) -> str:
        for _ in range(self._chance.choice([0, 0, 0, 1, 2])):
            content = self._box(content, names=_WRAPPER_CLASSES)
        return content

    def _remark(self, mean_words: int) -> str:
        text = self._prose(mean_words) + self._maybe(" " + self._link(), 0.4)
        return self._chance.choice(
            [text, f"<p>{text}</p>", f"<div><p>{text}</p></div>"]
        )

    def _form(self) -> str:
        return (
            f"<form>{self._maybe(self._remark(8))}<input><button>Send</button></form>"
        )

    def _comment(self) -> str:
        author = self._chance.choice([self._words(1, 3), self._link()])
        body = f"<p>{self._prose(self._chance.choice([10, 30, 60]))}</p>"
        body = self._chance.choice(
            [body, self._box(body, names=["comment-body", "text"])]
        )
        content = self._maybe(f"<div>{author}</div>", 0.8) + body
        return self._box(
            content, self._chance.choice(["div", "article"]), ["comment", "item"]
        )

    def _clutter(self, kind: str) -> str:
        if (
            kind in ("advert", "extra")
            and self._markup != "opaque"
            and self._maybe("yes", 0.15)
        ):
            name = self._chance.choice(_BOILERPLATE_ELEMENTS[kind][1].split())
            return f'<span class="{name}">{self._prose(8)}</span><br>'
        heading = self._maybe(f"<h3>{self._words(1, 3)}</h3>")
        if kind == "header":
            name = self._chance.choice([self._link(), self._words(1, 3)])
            tag = self._chance.choice(["div", "div", "p", "h1"])
            content = f"<{tag}>{name}</{tag}>{self._maybe(self._remark(8), 0.3)}"
            content += self._maybe(self._clutter("menu"))
        elif kind in ("menu", "extra"):
            content = (
                self._links(2)
                if kind == "menu" or self._maybe("yes")
                else self._remark(4)
            )
        elif kind in ("footer", "sidebar"):
            teaser = self._box(
                f"<h4>{self._link(8)}</h4><p>{self._prose(20)}</p>", "article"
            )
            parts = [self._links(8), self._remark(12), self._remark(40), teaser]
            content = "".join(
                self._chance.sample(parts, self._chance.choice([1, 1, 2, 3]))
            )
            content = self._maybe(heading) + content
        elif kind == "comments":
            n_comments = self._chance.choice([1, 2, 3, 5, 10])
            content = heading + "".join(self._comment() for _ in range(n_comments))
            content += self._maybe(self._form())
        elif kind == "form":
            content = f"{heading}{self._remark(10)}<input><button>Send</button>"
        else:
            content = self._remark(18) + self._maybe(
                "<button>OK</button>", 0.6 * (kind == "notice")
            )
        tag, names = _BOILERPLATE_ELEMENTS[kind]
        return self._box(content, tag, names.split())

    def _main(self, tag: str, html: str) -> str:
        """Render a main-content element and record its plain text in ``blocks``."""
        self.blocks.append(re.sub("<[^>]*>", "", html))
        return f"<{tag}>{html}</{tag}>" if tag else f"{html}<br><br>"

    def _passage(self, para_tag: str) -> str:
        kind = self._chance.choices(range(7), [24, 3, 2, 1, 1, 3, 0.3])[0]
        prose = self._prose(self._typical_words)
        indices = range(self._chance.randint(2, 4))
        if kind == 1:
            return self._main("h2", self._words(1, 8)) + self._main(para_tag, prose)
        if kind == 2:
            return (
                "<ul>"
                + "".join(self._main("li", self._prose(8)) for _ in indices)
                + "</ul>"
            )
        if kind == 3:
            rows = (
                "".join(self._main("td", self._words(1, 4)) for _ in indices)
                for _ in indices
            )
            return "<table>" + "".join(f"<tr>{row}</tr>" for row in rows) + "</table>"
        if kind == 4:
            return f"<blockquote>{self._main(self._chance.choice(['p', '']), prose)}</blockquote>"
        if kind == 5:
            return self._main(para_tag, f"{prose} {self._link(5)} {self._prose(8)}")
        return self._main(
            para_tag, self._link(8) if kind == 6 and para_tag == "p" else prose
        )

    def _article(self) -> str:
        title = self._chance.choices(["h1", "h2", None], [8, 1, 1])[0]
        title = self._main(title, self._words(1, 12)) if title else ""
        if title and self._chance.random() < 0.2:
            title += self._some(("extra",), 1)
            title = self._box(title, "header", ["entry-header", "title"])
        para_tag = self._chance.choices(["p", "div", ""], [8, 1, 1])[0]
        sections = []
        for _ in range(self._chance.choice([1, 1, 2, 3])):
            n_passages = self._chance.choice([1, 2, 3, 5, 12])
            passages = "".join(self._passage(para_tag) for _ in range(n_passages))
            boilerplate = (
                ("menu", "form")
                if self._markup == "opaque"
                else _IN_ARTICLE_BOILERPLATE
            )
            sections.append(passages + self._maybe(self._some(boilerplate, 1)))
        if self._chance.random() < 0.2:
            sections = [self._box(section, "section") for section in sections]
        body = "".join(sections)
        if self._chance.random() < 0.3:
            body = self._box(body, names=_CONTENT_CLASSES)
        if self._markup != "opaque":
            body += self._maybe(
                self._some(("footer", "comments", "extra", "sidebar"), 2)
            )
        tag = self._chance.choice(["article", "article", "article", "main", "div"])
        if tag != "article" and self._chance.random() < 0.2:
            return title + self._box(body, tag, _CONTENT_CLASSES)
        return self._box(title + body, tag, _CONTENT_CLASSES)

    def html(self) -> str:
        """Render the page and record its main text in ``blocks``."""
        if self._chance.random() < _BARE_PAGE_FRACTION:
            para_tag = self._chance.choice(["p", ""])
            n_passages = self._chance.choice([1, 1, 4])
            return "".join(self._passage(para_tag) for _ in range(n_passages))
        column = self._some(("menu", "advert"), 1) + self._article()
        column += self._some(
            ("comments", "comments", "sidebar", "advert", "extra", "form"), 2
        )
        if self._chance.random() < 0.4:
            column = self._box(column, "main", ["main", "content", "primary"])
        columns = [
            self._wrapped(column),
            self._some(("sidebar", "sidebar", "menu", "advert"), 2),
        ]
        self._chance.shuffle(columns)
        if self._markup != "semantic" and self._chance.random() < 0.2:
            columns = [
                "<table><tr>",
                *(f"<td>{cell}</td>" for cell in columns),
                "</tr></table>",
            ]
        top = self._some(("header", "header", "menu", "notice", "advert"), 3)
        bottom = self._maybe(self._clutter("footer"), 0.9)
        bottom += self._maybe(self._clutter("notice"), 0.2)
        return f"<html><body>{self._wrapped(top + self._wrapped(''.join(columns)) + bottom)}"


def generate_pages(n_pages: int, seed: int = 0) -> list[tuple[str, str]]:
    """Generate random ``(html, main_text)`` pairs, deterministically for a given seed."""
    rng = random.Random(seed)
    lengths = (rng.randint(2, 3) for _ in range(20_000))
    vocabulary = ["".join(rng.choices(_SYLLABLES, k=length)) for length in lengths]
    pages = (_SyntheticPage(rng, vocabulary) for _ in range(n_pages))
    return [(page.html(), "\n".join(page.blocks)) for page in pages]
