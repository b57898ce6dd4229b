"""Generate labelled training pages by filling random layouts with the text of a real page.

Crawl data is unlabelled, and training on pages with clear markup does not generalize to the rest.
The layouts range from semantic tags and descriptive class names to anonymous divs and tables,
where a block can only be classified from its context.
"""

from collections.abc import Callable
from html import escape
from random import Random

from gaugehouse.llm.html import regions
from gaugehouse.llm.html.blocks import Page, parse_page
from gaugehouse.llm.html.regions import Region

# Generic class names that do not identify a region, followed by stock boilerplate phrases.
_NEUTRAL_NAMES = (
    "area block box col container grid inner item layout page row site wrap".split()
)
_NOTICES = (
    "We use cookies to improve your visit.",
    "By using this site you accept our terms.",
)
_FOOTERS = ("© 2024 All rights reserved.", "Copyright ©", "Privacy Terms Contact")
_PROMPTS = (
    "Subscribe to our newsletter",
    "Search",
    "Your email address",
    "Leave a reply",
)
_LIST_TITLES = ("Related articles", "Most read", "See also", "About the author")
_LABEL_ATTRIBUTE = "data-label"
_MAIN_TEXT_ATTRIBUTE = f"{_LABEL_ATTRIBUTE}=1"


def generate_example(source: Page, seed: int) -> tuple[Page, list[int]]:
    """Return a page with a random layout and the words of `source`, along with its block labels."""
    page = parse_page(_LayoutGenerator(source, Random(seed)).page())
    path_labels = (
        [element.attributes.get(_LABEL_ATTRIBUTE) for element in block.path]
        for block in page.blocks
    )
    return page, [int([0, *filter(None, labels)][-1]) for labels in path_labels]


class _LayoutGenerator:
    def __init__(self, source: Page, rng: Random):
        self._random = rng
        self._words = escape(" ".join(block.text for block in source.blocks)).split()
        self._words = self._words or " ".join(_NOTICES + _PROMPTS).split()
        self._semantic, self._named = rng.choice(
            [(1, 0), (1, 0.7), (0, 1), (0, 1), (0.5, 0.6), (0, 0), (0, 0)]
        )
        self._classy = rng.choice([0, 0.5, 1])

    def page(self) -> str:
        headline = self._phrase(3, 12)
        title = self._pick(
            headline, headline, f"{headline} | {self._phrase(1, 2)}", self._phrase()
        )
        above = self._some(
            self._notice, self._header, self._menu, self._menu, self._advert
        )
        below = self._some(
            self._form, self._advert, self._menu, self._notice, chance=0.2
        )
        below += self._some(self._footer, chance=0.9) + self._some(
            self._notice, chance=0.15
        )
        columns = self._columns(headline)
        if self._chance(0.25 * (1 - self._semantic)):
            top = self._pick(self._menu(), self._header(), self._links(2))
            bottom = self._pick(self._footer(), self._sentence(2, 20))
            body = self._table([top], columns, [bottom])
        elif self._chance(0.12 * (1 - self._semantic)):
            body = above + self._table(columns) + below
        else:
            content = "".join(columns)
            content = (
                f"<div{self._page_class()}>{content}</div>"
                if self._chance(0.15)
                else content
            )
            body = self._wrapped(above + self._wrapped(content) + below)
        if self._chance(0.08):
            body = self._pick(
                f"<form>{body}</form>", self._article(headline), self._article_body()
            )
        head = f"<title>{title}</title><body{self._some(self._page_class, chance=0.2)}>"
        return head + body if self._chance(0.93) else body

    def _columns(self, headline: str) -> list[str]:
        before = self._some(self._menu, self._advert, self._notice, chance=0.12)
        after = self._some(
            self._tools, self._advert, self._sidebar, self._form, chance=0.2
        )
        after += self._some(self._comments) + self._some(self._sidebar, chance=0.1)
        # A page with no article can only be recognized from its markup.
        omit_article = self._chance(0.06 * max(self._semantic, self._named))
        content = before + ("" if omit_article else self._article(headline)) + after
        use_main = self._chance(0.6 * self._semantic)
        return [
            self._some(self._sidebar, self._menu, chance=0.2),
            f"<main>{content}</main>" if use_main else self._wrapped(content),
            self._some(self._sidebar) + self._some(self._advert, chance=0.25),
        ]

    def _table(self, *rows: list[str]) -> str:
        cells = ("".join(map(self._cell, row)) for row in rows)
        return f"<table><tr>{'</tr><tr>'.join(cells)}</tr></table>"

    def _cell(self, inner: str) -> str:
        """Wrap `inner` in a table cell, replacing its outer div if that is its only div."""
        if (
            inner.startswith("<div")
            and inner.count("<div") == 1
            and inner.endswith("</div>")
        ):
            return f"<td{inner.removeprefix('<div').removesuffix('</div>')}</td>"
        return f"<td>{inner}</td>"

    def _article(self, headline: str) -> str:
        level = self._pick(1, 1, 1, 1, 2)
        head = (
            f"<h{level} {_MAIN_TEXT_ATTRIBUTE}>{headline}</h{level}>"
            if self._chance(0.85)
            else ""
        )
        head += self._some(self._byline, chance=0.3 * self._named)
        if self._chance(0.2):
            head = self._region(
                regions.HEADER, head, qualifier=self._pick(*regions.ARTICLE.names)
            )
        body = self._article_body()
        if self._chance(0.35):
            body = self._region(regions.ARTICLE, body, label=1, tag="div")
        tail = self._some(
            self._tools, self._sidebar, self._form, self._comments, chance=0.12
        )
        tag = self._pick("article", "article", "article", "main", "section")
        if self._chance(0.08):
            return head + self._region(regions.ARTICLE, body + tail, label=1, tag=tag)
        if self._chance(0.06):
            return head + body + tail
        return self._region(regions.ARTICLE, head + body + tail, label=1, tag=tag)

    def _article_body(self) -> str:
        tag = self._pick(*["p"] * 7, "div", "div", "br")
        start_tag = (
            f"<{tag}{self._some(self._plain_class, chance=0.2)} {_MAIN_TEXT_ATTRIBUTE}>"
        )
        insert_rate = self._pick(0, 0.1, 0.25)
        boilerplate_rate = self._pick(0, 0, 0.04, 0.12)
        parts = []
        for _ in range(self._length(1, 8) + self._length(1, 8) - 1):
            text = self._paragraph()
            parts.append(
                f"{text}<br><br>" if tag == "br" else f"{start_tag}{text}</{tag}>"
            )
            parts[-1] += self._some(self._subheading, self._insert, chance=insert_rate)
            parts[-1] += self._some(self._advert, self._advert, chance=boilerplate_rate)
            parts[-1] += self._some(
                self._sidebar, self._form, self._notice, chance=boilerplate_rate / 3
            )
        if self._chance(0.15):
            size = self._length(1, 4)
            wrapper_tag = self._pick("section", "div")
            groups = (
                "".join(parts[start : start + size])
                for start in range(0, len(parts), size)
            )
            parts = [f"<{wrapper_tag}>{group}</{wrapper_tag}>" for group in groups]
        return (
            f"<div {_MAIN_TEXT_ATTRIBUTE}>{''.join(parts)}</div>"
            if tag == "br"
            else "".join(parts)
        )

    def _paragraph(self) -> str:
        if self._chance(0.15):
            return self._sentence(1, 10)
        text_with_links = f"{self._phrase(3, 30)} {self._link()} " * self._pick(
            0, 0, 0, 0, 1, 1, 3
        )
        return text_with_links + self._sentence(12, 140)

    def _subheading(self) -> str:
        tag = self._pick("h2", "h2", "h3")
        return f"<{tag} {_MAIN_TEXT_ATTRIBUTE}>{self._phrase()}</{tag}><p {_MAIN_TEXT_ATTRIBUTE}>{self._paragraph()}</p>"

    def _insert(self) -> str:
        row = (
            f"<tr>{self._several(lambda: f'<td>{self._phrase(1, 4)}</td>', 2, 3)}</tr>"
        )
        items = self._several(lambda: f"<li>{self._sentence(2, 25)}</li>", 2, 5)
        tag, inner = self._pick(
            ("ul", items),
            ("ol", items),
            ("blockquote", self._pick("{}", "<p>{}</p>").format(self._sentence(5, 60))),
            ("pre", self._phrase(3, 40)),
            ("table", row * self._length(2, 3)),
            ("figure", f"<img><figcaption>{self._sentence(3, 15)}</figcaption>"),
        )
        return f"<{tag} {_MAIN_TEXT_ATTRIBUTE}>{inner}</{tag}>"

    def _menu(self) -> str:
        return self._region(regions.MENU, self._links(2))

    def _header(self) -> str:
        tag = self._pick("h1", "h2", "div", "p")
        name = self._pick(self._link(), self._phrase(1, 3))
        extras = self._some(
            lambda: self._line(3, 18), self._menu, self._form, chance=0.35
        )
        return self._region(regions.HEADER, f"<{tag}>{name}</{tag}>{extras}")

    def _footer(self) -> str:
        extras = self._some(
            lambda: self._links(2), lambda: self._line(5, 50), chance=0.4
        )
        return self._region(regions.FOOTER, extras + self._line(1, 30, *_FOOTERS))

    def _sidebar(self) -> str:
        def render_teaser() -> str:
            tag = (
                "article"
                if self._chance(0.3 * self._semantic)
                else self._pick("div", "li")
            )
            return f"<{tag}><h3>{self._link(9)}</h3>{self._line(6, 40)}</{tag}>"

        def render_widget() -> str:
            prose = self._several(lambda: self._line(8, 150), 1, 4)
            inner = self._pick(
                self._links(9),
                self._links(3),
                self._several(render_teaser, 1, 4),
                prose,
            )
            return self._wrapped(self._heading(*_LIST_TITLES) + inner)

        return self._region(regions.SIDEBAR, self._several(render_widget, 1, 2))

    def _notice(self) -> str:
        return self._region(
            regions.NOTICE, self._line(4, 50, *_NOTICES) + self._some(self._link)
        )

    def _advert(self) -> str:
        if self._named == 1 and self._chance(0.15):
            return self._region(regions.ADVERT, self._sentence(1, 30), plain_tag="p")
        ad_copy = self._line(3, 30, "Advertisement", "Sponsored") + self._link()
        inner = self._pick(self._sentence(1, 30), self._link(40), ad_copy)
        return self._region(regions.ADVERT, inner)

    def _form(self) -> str:
        fields = self._several(
            lambda: f"<label>{self._phrase(1, 3)}</label> <input>", 1, 3
        )
        inner = (
            self._heading(*_PROMPTS)
            + self._some(lambda: self._line(4, 30, *_PROMPTS))
            + fields
        )
        return self._region(
            regions.FORM, inner, plain_tag=self._pick("form", "form", "div")
        )

    def _comments(self) -> str:
        tag = (
            "article"
            if self._chance(0.3 * self._semantic)
            else self._pick("div", "div", "li")
        )
        wrapper = (
            f"<{tag}{self._class(regions.COMMENTS)}>{{}}</{tag}>"
            if self._chance(0.7)
            else "{}"
        )
        template = self._pick(
            "<div>{author}</div><p>{text}</p>",
            "<p>{author}</p><p>{text}</p>",
            "<h4>{author}</h4><div>{text}</div>",
            "<b>{author}</b><p>{text}</p><a href=#>Reply</a>",
            "<p><a href=#>{author}</a> {text}</p>",
            *["<p>{text}</p>"] * 3,
        )
        # A long comment thread can contain more text than the article itself.
        count_range, word_range = (
            ((4, 12), (30, 200)) if self._chance(0.35) else ((1, 5), (6, 90))
        )

        def render_comment() -> str:
            return wrapper.format(
                template.format(
                    author=self._phrase(1, 4), text=self._sentence(*word_range)
                )
            )

        inner = self._heading("Comments", "Responses") + self._several(
            render_comment, *count_range
        )
        return self._region(
            regions.COMMENTS, inner + self._some(self._form, chance=0.2)
        )

    def _tools(self) -> str:
        if self._chance(0.25):
            return f"<ul {_LABEL_ATTRIBUTE}=0>{self._several(lambda: f'<li>{self._link(8)}', 3, 7)}</ul>"
        return self._region(
            regions.TOOLS, self._pick("", "Share: ", "Tags: ") + self._links(2)
        )

    def _byline(self) -> str:
        tag = self._pick("p", "div")
        name = self._pick("author", "byline", "meta")
        return (
            f'<{tag} class="{name}" {_LABEL_ATTRIBUTE}=0>{self._phrase(2, 7)}</{tag}>'
        )

    def _region(
        self,
        region: Region,
        inner: str,
        *,
        label: int = 0,
        tag: str = "",
        plain_tag: str = "div",
        qualifier: str = "",
    ) -> str:
        # Even sites that use semantic tags usually mark these regions with a class or id instead.
        prefers_class = region in (regions.NOTICE, regions.ADVERT, regions.COMMENTS)
        use_semantic_tag = self._chance(self._semantic * (0.3 if prefers_class else 1))
        tag = (tag or region.tag) if use_semantic_tag else plain_tag
        attribute = self._class(
            region,
            qualifier,
            named=prefers_class and self._chance(0.8 * self._semantic),
        )
        return f"<{tag}{attribute} {_LABEL_ATTRIBUTE}={label}>{inner}</{tag}>"

    def _class(
        self, region: Region, qualifier: str = "", *, named: bool = False
    ) -> str:
        if not (named or self._chance(self._named)):
            return self._plain_class()
        qualifier = qualifier or self._pick(
            "", "", self._pick(*_NEUTRAL_NAMES), self._pick(*regions.ARTICLE.names)
        )
        return f' {self._pick("class", "class", "id")}="{self._pick(*region.names)} {qualifier}"'

    def _plain_class(self) -> str:
        name = self._pick("", self._pick(*_NEUTRAL_NAMES))
        return f' class="{name}"' if self._chance(self._classy) else ""

    def _page_class(self) -> str:
        region = self._pick(
            regions.ARTICLE, regions.SIDEBAR, *regions.BOILERPLATE_REGIONS
        )
        return f' class="{self._pick(*region.names)}-layout"'

    def _wrapped(self, inner: str) -> str:
        while self._chance(0.35):
            inner = f"<div{self._plain_class()}>{inner}</div>"
        return inner

    def _heading(self, *stock_phrases: str) -> str:
        tag = self._pick("h2", "h3", "h4")
        text = self._pick(self._phrase(1, 4), self._pick(*stock_phrases))
        return f"<{tag}>{text}</{tag}>" if self._chance(0.6) else ""

    def _line(self, min_words: int, max_words: int, *stock_phrases: str) -> str:
        prefix = (
            self._pick(*stock_phrases) if stock_phrases and self._chance(0.4) else ""
        )
        template = self._pick("<p>{}</p>", "<p>{}</p>", "<div>{}</div>", "{} ")
        return template.format(f"{prefix} {self._sentence(min_words, max_words)}")

    def _links(self, max_words: int) -> str:
        template = self._pick(
            *["<li>{}</li>"] * 2, "{} ", "{} | ", "<div>{}</div>", "<p>{}</p>"
        )
        links = self._several(lambda: template.format(self._link(max_words)), 2, 7)
        return f"<ul>{links}</ul>" if template.startswith("<li>") else links

    def _link(self, max_words: int = 3) -> str:
        return f"<a href=#>{self._phrase(1, max_words)}</a>"

    def _sentence(self, min_words: int, max_words: int) -> str:
        return self._phrase(min_words, max_words) + self._pick(".", ".", ".", "")

    def _phrase(self, min_words: int = 1, max_words: int = 8) -> str:
        start = self._random.randrange(len(self._words))
        length = self._length(min_words, max_words)
        return " ".join(
            self._words[(start + i) % len(self._words)] for i in range(length)
        )

    def _several(
        self, render: Callable[[], str], min_count: int, max_count: int
    ) -> str:
        return "".join(render() for _ in range(self._length(min_count, max_count)))

    def _some(self, *renderers: Callable[[], str], chance: float = 0.5) -> str:
        return "".join(render() for render in renderers if self._chance(chance))

    def _length(self, low: int, high: int) -> int:
        """Sample an integer log-uniformly from [low, high], favouring small values."""
        return int(low * ((high + 1) / low) ** self._random.random())

    def _pick(self, *options):
        return self._random.choice(options)

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability
