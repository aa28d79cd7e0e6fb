"""Generate labelled pages in common web layouts to train an extractor without manual labels.

The text is synthetic, so the training signal is the page structure: the position of the article
relative to menus, notices, adverts and comments. The markup may use semantic tags, descriptive
class names, or neither.
"""

from __future__ import annotations

import random
from collections.abc import Callable

from tillhouse.llm.html_features import SECTION_KEYWORDS, SECTION_TAGS


def generate_example_pages(count: int, seed: int = 0) -> list[tuple[str, str]]:
    """Return ``count`` synthetic pages as (HTML, main text) pairs."""
    rng = random.Random(seed)
    return [_PageGenerator(rng).page() for _ in range(count)]


class _PageGenerator:
    """Generates a single page with a randomly chosen layout and markup style."""

    def __init__(self, rng: random.Random) -> None:
        self.chance = rng
        self.semantic = rng.choice([0.0, 0.0, 0.6, 1.0])
        self.descriptive = rng.choice([0.0, 0.7, 1.0])
        self.paragraph_tag = rng.choice(["p"] * 6 + ["div", "div", "br"])
        self.full_stop = rng.choice(["."] * 7 + [""])
        self.main_text: list[str] = []

    def page(self) -> tuple[str, str]:
        if self.often(0.03):
            fragment = self.chance.choice([self.passage, self.loose_text])()
            return fragment, "\n\n".join(self.main_text)
        top = self.some(self.notice, self.header, self.menu, self.menu, self.advert)
        centre = self.article() + self.some(
            self.tools, self.teasers, self.form, self.comments
        )
        columns = [self.part("article", centre) if self.often(0.5) else centre]
        columns.insert(self.chance.randrange(2), self.some(self.sidebar))
        bottom = self.some(self.advert, self.footer, self.footer, self.notice)
        if self.often(0.12):
            banner = self.chance.choice([top, self.words(1, 5)])
            table_rows = (
                f"<tr><td>{'<td>'.join(row)}" for row in ([banner], columns, [bottom])
            )
            body = f"<table>{''.join(table_rows)}</table>"
        else:
            body = self.wrapped(top + self.wrapped("".join(columns)) + bottom)
        return f"<html><body>{body}</body></html>", "\n\n".join(self.main_text)

    def article(self) -> str:
        tag = self.chance.choice(["h1"] * 6 + ["h2"])
        intro = self.content(tag, self.words(1, 11)) if self.often(0.8) else ""
        if self.often(0.2):
            intro = self.part("header", intro + self.some(self.tools), "")
        if self.often(0.15):
            intro += self.content("p", self.prose())
        tag, class_attr = self.chance.choice(["div", "section"]), self.name("article")
        sections = [
            self.passage() for _ in range(self.chance.choice([1, 1, 1, 1, 2, 4]))
        ]
        if self.often(0.4):
            sections = [f"<{tag}{class_attr}>{section}</{tag}>" for section in sections]
        trailer = self.some(
            self.tools, self.teasers, self.footer, self.comments, share=0.3
        )
        body = "".join(sections) + (trailer if self.descriptive == 1 else "")
        if self.often(0.1):
            return intro + self.part("article", body)
        return intro + body if self.often(0.1) else self.part("article", intro + body)

    def passage(self) -> str:
        n_blocks = self.chance.choice([0, 1, 2, 3, 5, 8, 12, 30])
        return self.paragraph() + "".join(self.block() for _ in range(n_blocks))

    def block(self) -> str:
        kind = self.chance.randrange(30)
        if kind < 2:
            return self.content(self.chance.choice(["h2", "h3"]), self.words(1, 7))
        if kind < 4:
            tag = self.chance.choice(["ul", "ol"])
            return f"<{tag}>{self.several(lambda: self.content('li', self.words(1, 14)))}</{tag}>"
        if kind == 4:
            return f"<blockquote>{self.content('p', self.prose())}</blockquote>"
        if kind == 5:
            return self.content(self.chance.choice(["pre", "blockquote"]), self.prose())
        if kind == 6:
            return (
                f"<figure><img>{self.content('figcaption', self.words(3, 12))}</figure>"
            )
        if kind == 7:
            cells = self.several(lambda: self.content("td", self.words(1, 3)))
            return f"<table><tr>{cells}</tr></table>"
        if kind == 8 and self.descriptive == 1:
            return self.chance.choice(
                [self.advert, self.advert, self.notice, self.sidebar]
            )()
        if kind == 9:
            widgets = [self.tools, self.form, self.menu] + [self.sidebar] * 2 * (
                self.semantic == 1
            )
            return self.chance.choice(widgets)()
        if kind == 10 and self.often(0.3):
            return self.part(
                "advert", self.chance.choice(["Advertisement", self.link(3, 8)])
            )
        if kind == 11:
            return self.content(
                "p", self.chance.choice(["© ", "On cookies: "]) + self.prose(1)
            )
        return self.paragraph()

    def paragraph(self) -> str:
        if self.paragraph_tag == "br":
            return self.loose_text()
        text, link_text = self.prose(), self.words(1, 3)
        if self.often(0.85) or len(text) < 2 * len(link_text):
            return self.content(self.paragraph_tag, text)
        self.main_text.append(f"{link_text} {text}")
        return f'<{self.paragraph_tag}><a href="/">{link_text}</a> {text}</{self.paragraph_tag}>'

    def loose_text(self) -> str:
        self.main_text.append(self.prose())
        return f"{self.main_text[-1]}<br><br>"

    def header(self) -> str:
        tag = self.chance.choice(["h1", "div"])
        title = self.link(1, 3) if self.often(0.5) else self.words(1, 3)
        tagline = f"<p>{self.words(3, 10)}</p>" * self.often(0.4)
        return self.part(
            "header", f"<{tag}>{title}</{tag}>{tagline}{self.some(self.menu)}"
        )

    def menu(self) -> str:
        if self.often(0.4):
            return self.part("menu", self.several(lambda: self.link(1, 2) + " | "))
        return self.part(
            "menu", f"<ul>{self.several(lambda: f'<li>{self.link(1, 2)}</li>')}</ul>"
        )

    def notice(self) -> str:
        text = "We use cookies. " * self.often(0.5) + self.prose(2)
        text = f"<p>{text}</p>" if self.often(0.5) else text
        return self.part(
            "notice", text + self.chance.choice(["", "<button>OK</button>"])
        )

    def advert(self) -> str:
        variants = [
            "Advertisement",
            self.link(2, 9),
            self.prose(2),
            f"<p>{self.prose(3)}</p>",
        ]
        return self.part("advert", self.chance.choice(variants))

    def sidebar(self) -> str:
        title = f"<h3>{self.words(1, 3)}</h3>" * self.often(0.6)
        about = "".join(
            f"<p>{self.prose(3)}</p>" for _ in range(self.chance.randrange(3))
        )
        return self.part(
            "sidebar", title + about + self.some(self.menu, self.teasers, share=0.4)
        )

    def teasers(self) -> str:
        title = self.chance.choice(["Related articles", self.words(1, 3)])
        has_summaries = self.often(0.5)

        def make_teaser() -> str:
            return (
                f"<li>{self.link(3, 9)}{f'<p>{self.prose(2)}</p>' * has_summaries}</li>"
            )

        return self.part(
            "teasers", f"<h3>{title}</h3><ul>{self.several(make_teaser)}</ul>"
        )

    def tools(self) -> str:
        return self.part(
            "tools", self.words(0, 2) + self.several(lambda: " " + self.link(1, 2))
        )

    def form(self) -> str:
        description = f"<p>{self.prose(2)}</p>" * self.often(0.6)
        return self.part(
            "form", f"{description}<label>{self.words(1, 4)}</label><input><input>"
        )

    def comments(self) -> str:
        title = self.chance.choice(
            ["", "<h3>Comments</h3>", f"<h3>{self.words(1, 2)}</h3>"]
        )
        has_section_marker = self.descriptive == 1 or "Comments" in title
        tag = self.chance.choice(
            ["div", "div", "li", "article"] + ["p", "p"] * has_section_marker
        )
        class_attr = self.name("comments") * self.often(0.6)
        has_author = self.often(0.7)
        has_link = self.often(0.4)

        def make_comment() -> str:
            author = (
                f"<div>{self.link(1, 2) if has_link else self.words(1, 4)}</div>"
                * has_author
            )
            text = f"<p>{self.prose()}</p>"
            return text if tag == "p" else f"<{tag}{class_attr}>{author}{text}</{tag}>"

        n_comments = self.chance.choice([1, 2, 3, 5, 8, 100 if tag == "p" else 20])
        thread = "".join(make_comment() for _ in range(n_comments))
        return self.part(
            "comments", title + (f"<ol>{thread}</ol>" if tag == "li" else thread)
        )

    def footer(self) -> str:
        text = "© " * self.often(0.6) + self.prose(4)
        text = self.chance.choice([text, f"<p>{text}</p>"])
        return self.part("footer", self.some(self.menu) + text)

    def part(self, section: str, inner: str, class_attr: str | None = None) -> str:
        tags = [
            tag for tag, tag_section in SECTION_TAGS.items() if tag_section == section
        ]
        if tags and self.often(self.semantic):
            tag, class_attr = self.chance.choice(tags), ""
        else:
            tag = self.chance.choice(["div"] * 7 + ["section"])
        return f"<{tag}{self.name(section) if class_attr is None else class_attr}>{inner}</{tag}>"

    def name(self, section: str) -> str:
        if self.often(self.descriptive):
            return f' class="{self.chance.choice(SECTION_KEYWORDS[section].split())}"'
        return self.chance.choice(["", f' class="x{self.chance.randrange(999)}"'])

    def wrapped(self, inner: str) -> str:
        """Optionally wrap HTML in a container. Real containers are often named after a child."""
        wrappers = ["{}"] * 6 + ["<div>{}</div>"] * 6
        wrappers += [
            '<div class="has-sidebar">{}</div>',
            "<form>{}</form>",
            "<main>{}</main>",
        ]
        return self.chance.choice(wrappers).format(inner)

    def content(self, tag: str, text: str) -> str:
        self.main_text.append(text)
        return f"<{tag}>{text}</{tag}>"

    def link(self, min_words: int, max_words: int) -> str:
        return f'<a href="/">{self.words(min_words, max_words)}</a>'

    def prose(self, max_sentences: int = 7) -> str:
        sentences = range(self.chance.randint(1, self.chance.randint(1, max_sentences)))
        return " ".join(self.words(1, 22) + self.full_stop for _ in sentences)

    def words(self, min_words: int, max_words: int) -> str:
        count = self.chance.randint(min_words, max_words)
        return " ".join(f"w{self.chance.randrange(99999)}" for _ in range(count))

    def some(self, *factories: Callable[[], str], share: float = 0.5) -> str:
        return "".join(factory() for factory in factories if self.often(share))

    def several(self, factory: Callable[[], str]) -> str:
        return "".join(factory() for _ in range(self.chance.randint(2, 5)))

    def often(self, share: float) -> bool:
        return self.chance.random() < share
