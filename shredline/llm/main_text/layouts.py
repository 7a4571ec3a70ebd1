"""Generate synthetic labelled pages in common web layouts to bootstrap the content model.

The model relies on page structure rather than language, so the text is random filler. Each page
identifies its sections with HTML5 elements, with descriptive class names, or not at all.
"""

import random
import string
from collections.abc import Callable

from shredline.llm.main_text.markup import (
    CONTENT_NAMES,
    BOILERPLATE_CUES,
    BOILERPLATE_NAMES,
    HEADER_NAMES,
)

_MARKUP_CONVENTIONS = ("elements", "names", "obscure names", "none")


def compose_page(seed: int) -> tuple[str, str]:
    """Generate a random page and return its HTML and main text."""
    generator = _PageGenerator(seed)
    return generator.page(), "\n".join(generator.main_text)


def _render_tag(name: str, inner: str, attributes: str = "") -> str:
    return f"<{name}{attributes}>{inner}</{name}>"


class _PageGenerator(random.Random):
    def __init__(self, seed: int) -> None:
        super().__init__(seed)
        self.main_text: list[str] = []
        self._convention = self.choice(_MARKUP_CONVENTIONS)

    def page(self) -> str:
        top = self._some(
            {self._notice: 0.3, self._masthead: 0.7, self._menu: 0.6, self._advert: 0.3}
        )
        main_column = (
            self._some({self._menu: 0.15, self._advert: 0.1}) + self._article()
        )
        main_column += self._some(
            {
                self._advert: 0.15,
                self._widget: 0.25,
                self._comments: 0.45,
                self._form: 0.15,
            }
        )
        left = self._some({self._sidebar: 0.25})
        right = self._some({self._sidebar: 0.45})
        bottom = self._some(
            {
                self._comments: 0.1,
                self._form: 0.1,
                self._footer: 0.85,
                self._notice: 0.2,
            }
        )
        if self.random() < 0.12:
            rows = [[top], [left, main_column, right], [bottom]]
            return _render_tag(
                "table",
                "".join(
                    _render_tag("tr", "".join(_render_tag("td", cell) for cell in row))
                    for row in rows
                ),
            )
        middle = (
            left + self._perhaps_in(main_column, 0.5, "main", CONTENT_NAMES) + right
        )
        page = (
            top
            + self._perhaps_in(
                middle, 0.4, "div", ["columns", "wrapper", "main", "has-sidebar"]
            )
            + bottom
        )
        return (
            _render_tag("form", page)
            if self.random() < 0.03
            else self._perhaps_in(page, 0.3, "div", ["page"])
        )

    def _article(self) -> str:
        title = self._some(
            {
                lambda: _render_tag(
                    self.choice(["h1"] * 6 + ["h2"]), self._kept(self._line())
                ): 0.85
            }
        )
        title = self._perhaps_in(title, 0.2, "header", HEADER_NAMES)
        rare_styles = [
            ("p", self._obscure()),
            ("div", ""),
            ("div", self._obscure()),
            ("br", ""),
        ]
        style = self.choice([("p", "")] * 6 + rare_styles)
        section = self.choice([None] * 4 + [("section", ""), ("div", self._obscure())])
        passages = [self._passage(*style) for _ in range(self.choice([1, 1, 2, 3, 5]))]
        body = "".join(
            _render_tag(section[0], passage, section[1]) if section else passage
            for passage in passages
        )
        body = self._perhaps_in(body, 0.35, "div", CONTENT_NAMES)
        boilerplate = self._some(
            {
                self._menu: 0.15,
                self._widget: 0.1,
                self._footer: 0.03,
                self._comments: 0.08,
            }
        )
        if self.random() < 0.1:
            return title + body + boilerplate
        return self._part(
            title + body + boilerplate,
            self.choice(["article", "article", "main", "section"]),
            CONTENT_NAMES,
        )

    def _passage(self, tag: str, attributes: str) -> str:
        html = self._some({lambda: _render_tag("h2", self._kept(self._line())): 0.3})
        for _ in range(self.choice([1, 1, 2, 3, 4, 6])):
            text = self._kept(self._line() if self.random() < 0.15 else self._prose(5))
            html += f"{text}<br>" if tag == "br" else _render_tag(tag, text, attributes)
            html += self._some(
                {
                    self._insert: 0.15,
                    self._advert: 0.05,
                    self._widget: 0.02,
                    self._form: 0.01,
                }
            )
        return html

    def _insert(self) -> str:
        """Generate a list, table, quotation or code block that is part of the main text."""
        tag_paths = [
            "ul li",
            "ol li",
            "dl dd",
            "table tr td",
            "blockquote p",
            "blockquote",
            "pre",
            "figure figcaption",
        ]
        outer_tag, *inner_tags = self.choice(tag_paths).split()
        generate_text = self.choice([self._line, self._prose, self._words])
        items = [
            self._kept(generate_text())
            for _ in range(self.randint(1, 4) if inner_tags else 1)
        ]
        for tag in reversed(inner_tags):
            items = [_render_tag(tag, item) for item in items]
        return _render_tag(outer_tag, "".join(items))

    def _masthead(self) -> str:
        site_name = _render_tag(
            self.choice(["div", "div", "h1", "h2"]),
            self.choice([self._link, self._words])(),
        )
        extras = self._some({self._paragraph: 0.4, self._menu: 0.6, self._form: 0.1})
        return self._part(site_name + extras, "header", HEADER_NAMES)

    def _menu(self) -> str:
        return self._part(self._links(self._words), "nav")

    def _notice(self) -> str:
        text = self.choice([str, lambda inner: _render_tag("p", inner)])(
            self._cued(self._prose(), 0.6)
        )
        return self._part(
            text + self._some({lambda: "<button>OK</button>": 0.5, self._link: 0.3}),
            "div",
        )

    def _advert(self) -> str:
        text = self._cued(self._prose(), 0.3)
        return self._part(
            self.choice(
                [
                    text,
                    _render_tag("p", text),
                    self._link(text),
                    f"{text} {self._link()}",
                ]
            ),
            "div",
        )

    def _widget(self) -> str:
        def generate_teasers() -> str:
            tag = self.choice(["div", "article"])
            return "".join(
                _render_tag(tag, _render_tag("h3", self._link()) + self._paragraph())
                for _ in range(self.randint(2, 4))
            )

        inner = self.choice(
            [
                lambda: self._links(self._line),
                lambda: self._links(self._words),
                generate_teasers,
            ]
        )()
        return self._part(self._some({self._heading: 0.7}) + inner, "aside")

    def _sidebar(self) -> str:
        inner = self._some(
            {
                self._heading: 0.5,
                self._paragraph: 0.5,
                self._widget: 0.7,
                self._advert: 0.3,
            }
        )
        return self._part(
            inner + self._some({self._paragraph: 0.2, self._form: 0.15}), "aside"
        )

    def _form(self) -> str:
        inner = (
            self._some({self._heading: 0.4, self._paragraph: 0.5})
            + _render_tag("label", self._line())
            + "<input>"
        )
        return self._perhaps_in(
            _render_tag("form", inner), 0.3, "div", BOILERPLATE_NAMES
        )

    def _comments(self) -> str:
        template = self._part("{}", self.choice(["article", "div", "li"]), ["comment"])
        author_tag = self.choice(["b", "div", "h4", "p", "span", ""])
        body_tag = self.choice(["p", "p", "div"])
        generate_author = self.choice([self._link, self._words])
        reply_link = self._some({lambda: self._link("Reply"): 0.4})
        cue = self._some({lambda: " says:": 0.4})
        comments = "".join(
            template.format(
                (author_tag and _render_tag(author_tag, generate_author() + cue))
                + _render_tag(body_tag, self._prose(5))
                + reply_link
            )
            for _ in range(self.choice([1, 2, 3, 4, 8]))
        )
        comment_list = (
            _render_tag("ol", comments)
            if template.startswith("<li")
            else self._perhaps_in(comments, 0.3, "div", ["list"])
        )
        return self._part(
            self._some({self._heading: 0.7})
            + comment_list
            + self._some({self._form: 0.3}),
            "section",
        )

    def _footer(self) -> str:
        text = self._cued(self._prose(), 0.7)
        return self._part(
            self._some({self._menu: 0.4}) + self.choice([text, _render_tag("p", text)]),
            "footer",
        )

    def _part(
        self, inner: str, tag: str, class_names: list[str] = BOILERPLATE_NAMES
    ) -> str:
        """Wrap a page section in an element, usually following the page's markup convention."""
        convention = (
            self._convention
            if self.random() < 0.85
            else self.choice(_MARKUP_CONVENTIONS)
        )
        class_attr = f' class="{self.choice(class_names)}"'
        if convention == "elements":
            return _render_tag(
                tag,
                inner,
                (
                    class_attr
                    if tag in ("div", "li", "section") or self.random() < 0.3
                    else ""
                ),
            )
        return _render_tag(
            "div",
            inner,
            {"names": class_attr, "obscure names": self._obscure(), "none": ""}[
                convention
            ],
        )

    def _perhaps_in(
        self, inner: str, probability: float, tag: str, class_names: list[str]
    ) -> str:
        return (
            self._part(inner, tag, class_names)
            if self.random() < probability
            else inner
        )

    def _some(self, probabilities: dict[Callable[[], str], float]) -> str:
        return "".join(
            generate()
            for generate, probability in probabilities.items()
            if self.random() < probability
        )

    def _kept(self, text: str) -> str:
        """Record a block as main text and return it, occasionally with its first word as a link."""
        self.main_text.append(text := self._cued(text, 0.04))
        first_word, _, rest = text.partition(" ")
        return (
            f"{self._link(first_word)} {rest}" if rest and self.random() < 0.2 else text
        )

    def _links(self, generate_label: Callable[[], str]) -> str:
        links = [self._link(generate_label()) for _ in range(self.randint(2, 6))]
        return self.choice(
            [
                " | ".join(links),
                _render_tag("ul", "".join(_render_tag("li", link) for link in links)),
            ]
        )

    def _link(self, text: str = "") -> str:
        return _render_tag("a", text or self._words(), ' href="/"')

    def _heading(self) -> str:
        return _render_tag(self.choice(["h2", "h3"]), self._cued(self._words(), 0.5))

    def _paragraph(self) -> str:
        return _render_tag("p", self._prose(3))

    def _cued(self, text: str, probability: float) -> str:
        return (
            f"{self.choice(BOILERPLATE_CUES)} {text}"
            if self.random() < probability
            else text
        )

    def _obscure(self) -> str:
        return f' class="x{self.randrange(1000)}"'

    def _prose(self, max_sentences: int = 2) -> str:
        return " ".join(
            f"{self._words(3, 22)}." for _ in range(self.randint(1, max_sentences))
        )

    def _line(self) -> str:
        return self._words(1, 12) + self.choice(["", "", "."])

    def _words(self, min_words: int = 1, max_words: int = 3) -> str:
        lengths = self.choices(range(2, 10), k=self.randint(min_words, max_words))
        return " ".join(
            "".join(self.choices(string.ascii_lowercase, k=length))
            for length in lengths
        )
