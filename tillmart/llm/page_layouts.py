"""Synthetic labelled pages in common site layouts, for training an extractor without manual labels.

Pages labelled from their own markup do not help a model generalise to pages without such markup.
Synthetic pages fill that gap. Placeholder text is sufficient because the model has no lexical features.
"""

from random import Random

# An HTML fragment and one label per text block, True if the block belongs to the article.
Fragment = tuple[str, list[bool]]

# Tags and class names commonly used for each kind of boilerplate.
_BOILERPLATE_MARKUP = {
    "menu": (("nav",), ("menu", "navbar", "main-nav", "breadcrumbs")),
    "header": (("header",), ("header", "masthead", "site-header", "topbar")),
    "footer": (("footer",), ("footer", "site-footer", "post-footer", "legal")),
    "sidebar": (("aside",), ("sidebar", "widget", "related", "related-content")),
    "notice": (
        ("dialog", "aside"),
        ("cookie-notice", "alert", "consent", "notice-text"),
    ),
    "advert": (("aside",), ("ad", "sponsored", "promo", "article-ad")),
    "form": (("form",), ("newsletter", "signup", "search")),
    "comments": ((), ("comments", "discussion", "post-comments")),
}
_SECTIONS_ABOVE_ARTICLE = ("notice", "header", "menu", "advert")
_SECTIONS_BELOW_ARTICLE = (
    "advert",
    "form",
    "comments",
    "sidebar",
    "menu",
    "footer",
    "notice",
)
_SECTIONS_WITHIN_ARTICLE = ("advert", "sidebar", "form", "notice", "menu")


def generate_page(seed: int) -> Fragment:
    """Generate a labelled page deterministically from ``seed``."""
    return _SiteGenerator(Random(seed)).page()


def _render_element(start_tag: str, *children: Fragment) -> Fragment:
    html = "".join(html for html, _ in children)
    labels = [label for _, labels in children for label in labels]
    return (
        f"<{start_tag}>{html}</{start_tag.split()[0]}>" if start_tag else html
    ), labels


class _SiteGenerator:
    """Page generator with per-site probabilities of using semantic elements and descriptive class names."""

    def __init__(self, rng: Random) -> None:
        self._random = rng
        self._semantic = rng.choice((0, 0, 0.5, 1))
        self._named = rng.choice((0, 0.7, 1, 1))

    def page(self) -> Fragment:
        content = self._article()
        for _ in range(self._random.randrange(4)):
            before, after = self._some(("sidebar", "advert", "menu"), 0.12), self._some(
                _SECTIONS_BELOW_ARTICLE[:4], 0.2
            )
            if self._chance(0.1):
                cells = [
                    _render_element("td", cell) for cell in (*before, content, *after)
                ]
                content = _render_element("table", _render_element("tr", *cells))
            else:
                start_tag = self._opening(
                    ("main", "section", "div"),
                    ("content", "page", "row", "content-sidebar"),
                )
                content = _render_element(start_tag, *before, content, *after)
        section_prob = self._random.choice((0, 0.3, 0.6, 0.6, 0.9))
        wrapper_tag = self._random.choice(
            ("", "", "", "", "div", "div", "form", "div class=nav-closed")
        )
        return _render_element(
            wrapper_tag,
            *self._some(_SECTIONS_ABOVE_ARTICLE, section_prob),
            content,
            *self._some(_SECTIONS_BELOW_ARTICLE, section_prob * 0.7),
        )

    def _article(self) -> Fragment:
        rng = self._random
        tag = rng.choice(("p", "p", "p", "p", "div"))
        max_words = rng.choice((4, 30, 60, 120))
        parts = [
            self._article_part(tag, max_words)
            for _ in range(rng.choice((1, 1, 2, 3, 5, 8, 14)))
        ]
        if self._chance(0.08):
            parts = [
                _render_element(
                    "div",
                    ("<br>".join(f"{self._words(max_words)}." for _ in parts), [True]),
                )
            ]
        elif self._chance(0.25):
            size = rng.choice((1, 3))
            sections = [
                parts[start : start + size] for start in range(0, len(parts), size)
            ]
            parts = [
                _render_element(self._opening(("section",), ("part",)), *section)
                for section in sections
            ]
        for boilerplate in self._some(_SECTIONS_WITHIN_ARTICLE, 0.1, marked=True):
            parts.insert(rng.randint(0, len(parts)), boilerplate)
        if self._chance(0.3):
            parts = [
                _render_element(
                    self._opening((), ("entry-content", "text", "inner")), *parts
                )
            ]
        if self._chance(0.85):
            title = self._text(
                rng.choice(("h1", "h1", "h1", "h1", "h2")), 12, main=True, stop=0.2
            )
            if self._chance(0.2):
                title = _render_element(
                    self._opening(("header",), ("post-header",)), title
                )
            parts.insert(0, title)
        parts += self._some(("menu", "footer", "comments"), 0.15, marked=True)
        start_tag = self._opening(
            ("article", "article", "main"),
            ("post", "story", "content", "article-body", "column"),
        )
        return _render_element("" if self._chance(0.12) else start_tag, *parts)

    def _article_part(self, tag: str, max_words: int) -> Fragment:
        def generate_items(item_tag: str, max_item_words: int) -> list[Fragment]:
            return [
                self._text(item_tag, max_item_words, main=True, stop=0.3)
                for _ in range(self._random.randint(2, 5))
            ]

        match self._random.randrange(24):
            case 0 | 1:
                return self._text(
                    self._random.choice(("h2", "h3", "h4")), 8, main=True, stop=0.1
                )
            case 2 | 3:
                return _render_element(
                    self._random.choice(("ul", "ol")),
                    *generate_items("li", self._random.choice((3, 20))),
                )
            case 4:
                return _render_element(
                    "table",
                    *(
                        _render_element("tr", *generate_items(cell_tag, 3))
                        for cell_tag in ("th", "td", "td")
                    ),
                )
            case 5:
                outer_tag, inner_tag = self._random.choice(
                    (("blockquote", "p"), ("figure", "figcaption"), ("dl", "dd"))
                )
                return _render_element(outer_tag, self._text(inner_tag, 30, main=True))
            case 6:
                return self._text(
                    self._random.choice(("pre", "blockquote")), 30, main=True, stop=0.3
                )
        return self._text(tag, max_words, main=True)

    def _some(
        self, kinds: tuple[str, ...], probability: float, marked: bool = False
    ) -> list[Fragment]:
        return [
            self._furniture(kind, marked) for kind in kinds if self._chance(probability)
        ]

    def _furniture(self, kind: str, marked: bool) -> Fragment:
        rng = self._random
        start_tag = self._opening(*_BOILERPLATE_MARKUP[kind], marked)
        if kind in ("advert", "notice", "footer") and self._chance(0.5):
            start_tag = (
                start_tag.replace("div", "p")
                if marked and self._chance(0.3)
                else start_tag
            )
            return self._text(
                start_tag,
                rng.choice((12, 40)),
                lead="© " * (kind == "footer" and self._chance(0.7)),
            )
        if kind == "header" and self._chance(0.3):
            return self._text(start_tag, 5, stop=0)
        if kind == "menu" and self._chance(0.3):
            return self._links(2, start_tag)
        heading = [
            self._text(rng.choice(("h2", "h3", "h4")), 3, stop=0)
        ] * self._chance(0.6)
        paragraphs = [
            self._text("p", rng.choice((12, 60)))
            for _ in range(rng.choice((0, 1, 1, 3)))
        ]
        match kind:
            case "menu":
                parts = [self._links(2)]
            case "header":
                site_name = self._text(rng.choice(("h1", "div", "p")), 3, stop=0)
                parts = [site_name, *paragraphs[:1], *self._some(("menu",), 0.6)]
            case "footer":
                links = [self._links(2)] * self._chance(0.5)
                parts = [
                    *paragraphs,
                    *links,
                    self._text("p", 8, lead="© " * self._chance(0.7)),
                ]
            case "sidebar":
                parts = [*heading, *paragraphs, *[self._links(8)] * self._chance(0.7)]
            case "form":
                parts = [
                    *heading,
                    *paragraphs[:1],
                    _render_element(
                        "div", self._text("label", 4, stop=0), ("<input>", [])
                    ),
                ]
            case "comments":
                comment_tag = self._opening(
                    ("article",), ("comment", "comment-body", "item")
                )
                max_words = rng.choice((15, 60, 150))
                parts = [
                    *heading,
                    *(
                        self._comment(comment_tag, max_words)
                        for _ in range(rng.choice((1, 2, 4, 12)))
                    ),
                ]
            case _:
                parts = [
                    self._text("p", 40),
                    rng.choice((("<button>OK</button>", []), ("", []), self._links(2))),
                ]
        return _render_element(start_tag, *parts)

    def _comment(self, start_tag: str, max_words: int) -> Fragment:
        author = [self._text("div", 3, stop=0)] * self._chance(0.7)
        return _render_element(
            start_tag,
            *author,
            *(
                self._text("p", max_words)
                for _ in range(self._random.choice((1, 1, 2)))
            ),
        )

    def _links(self, max_words: int, row_tag: str = "") -> Fragment:
        links = [
            f"<a href=/>{self._words(max_words)}</a>"
            for _ in range(self._random.randint(2, 8))
        ]
        if row_tag or self._chance(0.3):
            return _render_element(row_tag or "div", (" | ".join(links), [False]))
        return _render_element(
            "ul", *(_render_element("li", (link, [False])) for link in links)
        )

    def _text(
        self,
        start_tag: str,
        max_words: int,
        main: bool = False,
        stop: float = 0.85,
        lead: str = "",
    ) -> Fragment:
        link = f" <a href=/>{self._words(4)}</a>" * self._chance(0.2)
        return _render_element(
            start_tag,
            (f"{lead}{self._words(max_words)}{link}{'.' * self._chance(stop)}", [main]),
        )

    def _opening(
        self,
        semantic_tags: tuple[str, ...],
        class_names: tuple[str, ...],
        marked: bool = False,
    ) -> str:
        if semantic_tags and self._chance(self._semantic):
            return self._random.choice(semantic_tags)
        tag = self._random.choice(("div", "div", "div", "section"))
        return (
            f'{tag} class="{self._random.choice(class_names)}"'
            if marked or self._chance(self._named)
            else tag
        )

    def _words(self, max_words: int) -> str:
        return " ".join(["words"] * self._random.randint(1, max_words))

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability
