"""Synthetic labelled training pages: generated text in common website layouts.

These pages bootstrap the extractor, so it works without hand-labelled data and generalises to
sites unlike those in its training set. There are four markup styles: semantic tags,
descriptive class names, opaque class names, and layout tables.
"""

from collections.abc import Callable
from random import Random

STYLES = ("semantic", "semantic", "named", "named", "opaque", "opaque", "table")
PARAGRAPH_FORMS = (
    *["<p>{}</p>"] * 5,
    "<div>{}</div>",
    "<div><p>{}</p></div>",
    "{}<br><br>",
)

# Maps each page section to its semantic tag and commonly used class names.
PARTS = {
    "article": ("article", "post entry-content article-body story main-content"),
    "main": ("main", "main content page-content"),
    "header": ("header", "header site-header masthead"),
    "menu": ("nav", "nav main-menu breadcrumbs"),
    "sidebar": ("aside", "sidebar related-posts widget"),
    "footer": ("footer", "footer site-footer copyright"),
    "form": ("form", "newsletter subscribe-box search"),
    "notice": (None, "cookie-banner notice consent"),
    "advert": (None, "ad advert sponsored promo"),
    "comments": (None, "comments comment-list discussion"),
    "byline": (None, "byline post-meta share tags"),
}


def starter_page(seed: int) -> tuple[str, str]:
    """Return the HTML and main text of a synthetic page. Deterministic for a given seed."""
    generator = _PageGenerator(Random(seed))
    return generator.html(), "\n\n".join(generator.main_blocks)


class _PageGenerator:
    def __init__(self, rng: Random):
        self._random = rng
        self._style = rng.choice(STYLES)
        self._clutter = rng.choice((0.05, 0.5, 0.5, 0.7))
        self._plainness = rng.choice((0, 0, 1))
        self._paragraph_form = rng.choice(PARAGRAPH_FORMS)
        self.main_blocks: list[str] = []

    def html(self) -> str:
        top = self._some(self._header, self._menu, self._notice, self._advert)
        middle = self._article()
        middle += self._some(self._advert, self._previews, self._comments, self._form)
        if self._chance(0.4):
            middle = self._part(
                "main", middle + self._some(self._sidebar, self._teaser)
            )
        columns = [self._some(self._sidebar), middle, self._some(self._sidebar)]
        if self._style == "table":
            columns = [self._aside(6), *columns, self._aside(30)]
            columns = [
                "<table><tr>",
                *(f"<td>{cell}</td>" for cell in columns),
                "</tr></table>",
            ]
        bottom = self._some(self._teaser, self._footer, self._footer, self._notice)
        body = top + "".join(columns) + bottom
        wrapper = self._random.choice(
            ("{}", "{}", '<div id="page">{}</div>', "<form>{}</form>")
        )
        return f"<html><title>{self._text(6)}</title><body>{wrapper.format(body)}</body></html>"

    def _article(self) -> str:
        headline = (
            self._main("h1" if self._chance(0.85) else "h2", 12)
            if self._chance(0.92)
            else ""
        )
        if self._style != "opaque" and self._chance(0.25):
            headline = self._part("header", headline + self._some(self._byline))
        body = self._stretch()
        if self._chance(0.15):
            body = (
                f"<div>{body}</div>{self._some(self._plug)}<div>{self._stretch()}</div>"
            )
        elif self._chance(0.25):
            body = f"<div>{body}</div>"
        if self._chance(0.4):
            builders = (
                (self._byline, self._footer)
                if self._style in ("semantic", "named")
                else ()
            )
            body += self._some(*builders, self._previews, self._comments)
        if self._chance(0.12):
            return f"<div>{headline}</div>{self._part('article', body)}"
        return self._part(
            self._random.choice(("article", "article", "main")), headline + body
        )

    def _stretch(self) -> str:
        extra_passages = range(self._random.choice((0, 1, 2, 4, 8, 14)))
        return self._paragraph() + "".join(self._passage() for _ in extra_passages)

    def _paragraph(self) -> str:
        return self._paragraph_form.format(self._main("span", 90))

    def _passage(self) -> str:
        draw = self._random.random() + self._plainness
        if draw < 0.1 and self._style in ("semantic", "named"):
            boilerplate_builders = (
                self._advert,
                self._sidebar,
                self._form,
                self._menu,
                self._notice,
            )
            return self._random.choice(boilerplate_builders)()
        if draw < 0.14:
            return self._links() if self._chance(0.4) else self._plug()
        if draw < 0.2:
            heading = self._main(self._random.choice(("h2", "h3")), 8)
            outer_tag = self._random.choice(("section", "section", "div"))
            return f"<{outer_tag}>{heading}{self._several('p', 90, 3)}</{outer_tag}>"
        if draw < 0.34:
            content_builders = (
                self._list,
                self._list,
                self._table,
                self._definitions,
                self._inset,
            )
            return self._random.choice(content_builders)()
        if draw < 0.46:
            tag = self._random.choice(("h2", "h3", "h4", "h5", "pre", "blockquote"))
            if tag.startswith("h"):
                return self._main(tag, 8) + self._paragraph()
            return self._main(tag, 90)
        return self._paragraph()

    def _list(self, max_depth: int = 2) -> str:
        def build_item() -> str:
            content = self._main("span", max_words)
            sublist = (
                self._list(max_depth - 1) if max_depth and self._chance(0.12) else ""
            )
            return f"<li>{content}{sublist}</li>"

        tag = self._random.choice(("ul", "ol"))
        max_words = self._random.choice((5, 20))
        return f"<{tag}>{''.join(build_item() for _ in range(self._random.randint(2, 4)))}</{tag}>"

    def _table(self) -> str:
        def build_row(cell_tag: str) -> str:
            return f"<tr>{''.join(self._main(cell_tag, max_words) for _ in range(n_columns))}</tr>"

        n_columns = self._random.randint(2, 3)
        max_words = self._random.choice((3, 3, 20))
        caption = self._main("caption", 8) if self._chance(0.3) else ""
        head = build_row("th") if self._chance(0.7) else ""
        body = "".join(build_row("td") for _ in range(self._random.randint(1, 3)))
        if self._chance(0.5):
            head = f"<thead>{head}</thead>"
            body = f"<tbody>{body}</tbody>"
        return f"<table>{caption}{head}{body}</table>"

    def _definitions(self) -> str:
        entries = range(self._random.randint(1, 3))
        return f"<dl>{''.join(self._main('dt', 4) + self._main('dd', 20) for _ in entries)}</dl>"

    def _inset(self) -> str:
        outer_tag = self._random.choice(("blockquote", "details", "figure"))
        if outer_tag == "figure":
            return f"<figure><img>{self._main('figcaption', 15)}</figure>"
        summary = self._main("summary", 6) if outer_tag == "details" else ""
        return f"<{outer_tag}>{summary}{self._several('p', 40, 2)}</{outer_tag}>"

    def _several(self, tag: str, max_words: int, limit: int) -> str:
        return "".join(
            self._main(tag, max_words) for _ in range(self._random.randint(1, limit))
        )

    def _main(self, tag: str, max_words: int) -> str:
        self.main_blocks.append(text := self._text(max_words))
        first_word, _, rest = text.partition(" ")
        if rest and self._chance(0.2):
            text = f'<a href="/more">{first_word}</a> {rest}'
        return f"<{tag}>{text}</{tag}>"

    def _header(self) -> str:
        template = self._random.choice(
            ('<h1><a href="/">{}</a></h1>', "<div>{}</div>", '<a href="/">{}</a>')
        )
        template = (
            "<h1>{}</h1>"
            if self._style == "semantic" and self._chance(0.3)
            else template
        )
        return self._part(
            "header",
            template.format(self._text(3)) + self._some(self._teaser, self._menu),
        )

    def _menu(self) -> str:
        return self._part("menu", self._links())

    def _sidebar(self) -> str:
        contents = (
            self._links(),
            self._links() + self._aside(50),
            self._aside(60),
            self._previews(),
        )
        heading = f"<h3>{self._text(3)}</h3>" * self._chance(0.6)
        return self._part("sidebar", heading + self._random.choice(contents))

    def _previews(self) -> str:
        tag = "article" if self._style == "semantic" else "div"
        previews = (
            f'<{tag}><h3><a href="/next">{self._text(8)}</a></h3>{self._aside(30)}</{tag}>'
            for _ in range(self._random.randint(1, 3))
        )
        return f"<div>{''.join(previews)}</div>"

    def _comments(self) -> str:
        tag = self._random.choice(
            ("div", "li", "article" if self._style == "semantic" else "div")
        )
        author = self._random.choice(("<b>{0}</b>", "<div>{0}</div>", "<h4>{0}</h4>"))
        template = (
            f"<{tag}>{author}<p>{{1}}</p></{tag}>"
            if self._chance(0.75)
            else "<p>{1}</p>"
        )
        count = self._random.randint(1, 5)
        comments = "".join(
            template.format(self._text(3), self._text(70)) for _ in range(count)
        )
        return self._part(
            "comments", f"<h3>{self._text(3)}</h3>" * self._chance(0.6) + comments
        )

    def _plug(self) -> str:
        prefix = self._text(12) * self._chance(0.5)
        return f'<div class="x">{prefix} <a href="/offer">{self._text(6)}</a></div>'

    def _footer(self) -> str:
        return self._part(
            "footer",
            self._some(self._links) + self._aside(30, "&copy; " * self._chance(0.6)),
        )

    def _form(self) -> str:
        return self._part(
            "form", f"{self._aside(15)}<label>{self._text(2)}</label><input>"
        )

    def _notice(self) -> str:
        return self._part("notice", self._aside(40))

    def _advert(self) -> str:
        return self._part("advert", self._aside(30))

    def _byline(self) -> str:
        return self._part("byline", self._aside(6))

    def _teaser(self) -> str:
        return f"<div>{self._aside(15)}</div>"

    def _links(self) -> str:
        links = [
            f'<a href="/{n}">{self._text(6)}</a>'
            for n in range(self._random.randint(2, 5))
        ]
        if self._chance(0.3):
            return f"<div>{' | '.join(links)}</div>"
        return f"<ul>{''.join(f'<li>{link}</li>' for link in links)}</ul>"

    def _aside(self, max_words: int, prefix: str = "") -> str:
        return self._random.choice(("{}", "<p>{}</p>")).format(
            prefix + self._text(max_words)
        )

    def _part(self, section: str, content: str) -> str:
        tag, names = PARTS[section]
        if self._style == "semantic" and tag:
            return f"<{tag}>{content}</{tag}>"
        is_named = self._chance(0.85 if self._style in ("semantic", "named") else 0.1)
        name = (
            self._random.choice(names.split())
            if is_named
            else f"x{self._random.randrange(99)}"
        )
        return f'<div class="{name}">{content}</div>'

    def _some(self, *builders: Callable[[], str]) -> str:
        return "".join(build() for build in builders if self._chance(self._clutter))

    def _text(self, max_words: int) -> str:
        count = 1 + int(max_words * self._random.random() ** 1.5)
        words = f"w{self._random.getrandbits(32)}" + " word" * (count - 1)
        return words + "." * self._chance(0.85 if max_words > 12 else 0.3)

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability
