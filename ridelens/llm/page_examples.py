"""Synthetic labelled web pages for bootstrapping a main-text extractor.

The markup varies as it does on real sites: pages use semantic tags, descriptive class names, neither, or table layouts.
"""

import random
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ridelens.llm import filler
from ridelens.llm.dom_features import WEB_JARGON_TOKENS, NAME_GROUPS

_SEMANTIC_TAGS = {
    "article": ["article", "article", "main"],
    "menu": ["nav"],
    "header": ["header"],
    "footer": ["footer"],
    "sidebar": ["aside"],
    "comments": ["section", "div"],
    "advert": ["div", "div", "aside"],
    "extras": ["div", "footer"],
}
_NEUTRAL_NAMES = "wrapper container row col inner box block grid page layout clearfix section panel item".split()
_NON_JARGON_NAMES = [
    token
    for tokens in NAME_GROUPS.values()
    for token in tokens.split()
    if token not in WEB_JARGON_TOKENS
]


def generate_labelled_pages(
    spark: SparkSession, count: int = 1500, seed: int = 0
) -> DataFrame:
    """Generate pages of filler text, each with its ``html`` and expected main ``text``."""
    rng = random.Random(seed)
    return spark.createDataFrame(
        pa.Table.from_pylist([_PageGenerator(rng).labelled() for _ in range(count)])
    )


class _PageGenerator:
    def __init__(self, rng: random.Random) -> None:
        self.draw = rng
        self.semantic, self.named = rng.choice(
            [(1, 0), (1, 1), (0, 1), (0, 1), (0.5, 0.7), (0.9, 0.5), (0, 0)]
        )
        self.busy = rng.choice([0.2, 0.5, 0.8])
        self.paragraph = rng.choice(
            ["<p>{}</p>"] * 7 + ["<p>{}", "<div>{}</div>", "{}<br><br>"]
        )
        self.main: list[str] = []

    def labelled(self) -> dict:
        main_column = (
            self.maybe(self.advert, 0.5)
            + self.article()
            + self.some(self.comments, self.sidebar, self.form)
        )
        columns = [main_column, *([self.sidebar()] if self.chance(self.busy) else [])]
        self.draw.shuffle(columns)
        if not self.semantic and self.chance(0.25):
            content = (
                "<table><tr>"
                + "".join(f"<td>{cell}</td>" for cell in columns)
                + "</tr></table>"
            )
        else:
            content = self.wrapped("".join(map(self.wrapped, columns)))
        if self.chance(0.3):
            content = self.part(
                "article", content, tag="main" if self.chance(self.semantic) else "div"
            )
        top = (
            self.maybe(self.notice)
            + self.draw.choice([self.header, self.header, self.menu, self.menu, str])()
        )
        bottom = (
            self.maybe(self.advert)
            + (self.footer() if self.chance(0.85) else "")
            + self.maybe(self.notice, 0.5)
        )
        body = self.wrapped(top + self.maybe(self.advert) + content + bottom)
        if self.chance(0.08):
            tag, element_id = self.draw.choice(
                [("form", "page-form"), ("div", "has-sidebar"), ("div", "menu-closed")]
            )
            body = f'<{tag} id="{element_id}">{body}</{tag}>'
        if self.chance(0.04):
            self.main = []
            body = self.draw.choice([self.article, self.article_body])()
        return {
            "html": f"<html><body>{body}</body></html>",
            "text": "\n\n".join(self.main),
        }

    def article(self) -> str:
        title = ""
        if self.chance(0.9):
            level = self.draw.choice([1, 1, 1, 1, 2])
            title = f"<h{level}>{self.kept(self.phrase(12))}</h{level}>"
            title += (
                self.part("extras", self.phrase(3) + " " + self.link())
                if self.chance(0.15 * self.named)
                else ""
            )
            title = self.part("header", title) if self.chance(0.15) else title
        body = self.sections() if self.chance(0.25) else self.article_body()
        body = self.part("article", body, tag="div") if self.chance(0.3) else body
        boilerplate = (
            self.some(self.share_links, self.sidebar, self.comments, self.form)
            if self.chance(0.3)
            else ""
        )
        return self.part("article", title + body + boilerplate)

    def sections(self) -> str:
        """Generate titled sections. Titles, and the IDs derived from them, may include page component keywords."""
        tag = "section" if self.semantic else "div"
        template = self.draw.choice(
            ['<{0} id="{1}"><h2>'] * 3 * bool(self.semantic)
            + ['<{0}><h2 id="{1}">', "<{0}><h2>"]
        )

        def generate_section() -> str:
            topic = (
                self.draw.choice(_NON_JARGON_NAMES)
                if self.chance(0.5)
                else filler.random_word(self.draw)
            )
            title = self.kept(
                f"{topic} {filler.words(self.draw, 0, 3)}".strip().capitalize()
            )
            opening_tags = template.format(tag, title.lower().replace(" ", "-"))
            return f"{opening_tags}{title}</h2>{self.article_body([0, 0, 1, 2, 4])}</{tag}>"

        intro = self.article_body([0, 1, 3]) if self.chance(0.6) else ""
        return intro + "".join(
            generate_section() for _ in range(self.draw.randint(1, 4))
        )

    def article_body(
        self, block_counts: Sequence[int] = (0, 1, 2, 3, 4, 6, 8, 12, 25)
    ) -> str:
        blocks = [self.paragraph.format(self.prose())]
        for _ in range(self.draw.choice(block_counts)):
            random_value = self.draw.random()
            if random_value < 0.74:
                blocks.append(self.paragraph.format(self.prose()))
            elif random_value < 0.8:
                blocks.append(f"<h2>{self.kept(self.phrase(8))}</h2>")
            elif random_value < 0.84:
                blocks.append(
                    self.listed("ul", "li", lambda: self.kept(self.phrase(14)))
                )
            elif random_value < 0.88:
                quote_templates = [
                    "<blockquote><p>{}</p></blockquote>",
                    "<blockquote>{}</blockquote>",
                    "<pre>{}</pre>",
                ]
                blocks.append(self.draw.choice(quote_templates).format(self.prose()))
            elif random_value < 0.89:
                blocks.append(
                    self.listed("table", "tr", lambda: self.cell() + self.cell())
                )
            elif random_value < 0.92:
                blocks.append(
                    self.listed(self.draw.choice(["section", "div"]), "p", self.prose)
                )
            if self.chance(0.45 * self.busy**2):
                blocks.append(self.intruder())
        return "".join(blocks)

    def intruder(self) -> str:
        aside = f"<aside>{self.maybe(self.heading)}{self.blurb()}</aside>"
        return self.draw.choice(
            [self.advert, self.share_links, self.form, self.hidden, lambda: aside]
        )()

    def prose(self) -> str:
        text = filler.random_sentences(
            self.draw, 1, self.draw.choice([1, 2, 3, 5, 8, 30])
        )
        words = self.kept(
            self.draw.choices([text, text[:-1], self.phrase(6)], [5, 1, 1])[0]
        ).split()
        if len(words) > 8 and self.chance(0.25):
            start = self.draw.randrange(len(words) - 3)
            words[start], words[start + 2] = (
                f'<a href="/x">{words[start]}',
                f"{words[start + 2]}</a>",
            )
        return " ".join(words)

    def cell(self) -> str:
        return f"<td>{self.kept(self.phrase(4))}</td>"

    def header(self) -> str:
        brand = self.draw.choice(
            ["<h1>{}</h1>", "<div>{}</div>", "<div>{}</div>", "<p>{}</p>"]
        )
        brand = brand.format(self.link() if self.chance(0.6) else self.phrase(3))
        return self.part(
            "header", brand + self.some(self.menu, self.menu, self.form, self.blurb)
        )

    def menu(self) -> str:
        links = self.draw.choice([" ", " | ", " › "]).join(
            self.link() for _ in range(self.draw.randint(2, 7))
        )
        return self.part(
            "menu", self.listed("ul", "li", self.link) if self.chance(0.6) else links
        )

    def sidebar(self) -> str:
        def generate_teasers() -> str:
            return self.listed(
                "div", "div", lambda: f"<h4>{self.link(8)}</h4>{self.blurb()}"
            )

        content = self.draw.choice(
            [
                generate_teasers,
                self.blurb,
                lambda: self.listed("ul", "li", lambda: self.link(9)),
            ]
        )()
        return self.part(
            "sidebar",
            self.maybe(self.heading, 1.5)
            + content
            + self.some(self.blurb, self.advert),
        )

    def comments(self) -> str:
        tag = "article" if self.chance(0.3 * self.semantic) else "div"
        attrs = self.names("comments") if self.chance(0.7) else ""
        text_attrs = ' class="content"' if self.chance(0.3 * self.named) else ""
        max_sentences = self.draw.choice([3, 6, 15])
        has_author = self.chance(0.8) or not self.named

        def generate_comment() -> str:
            author = (
                f"<div>{self.link() if self.chance(0.5) else self.phrase(3)}</div>"
                if has_author
                else ""
            )
            text = f"<div{text_attrs}><p>{filler.random_sentences(self.draw, 1, max_sentences)}</p></div>"
            return f"<{tag}{attrs}>{author}{text}{self.maybe(self.link)}</{tag}>"

        thread = "".join(generate_comment() for _ in range(self.draw.randint(1, 5)))
        return self.part(
            "comments", self.maybe(self.heading, 1.5) + thread + self.maybe(self.form)
        )

    def form(self) -> str:
        label = self.draw.choice(["", f"<label>{self.phrase(4)}</label>"])
        form_html = f"<form>{self.maybe(self.blurb, 1.5)}{label}{'<input>' * self.draw.randint(1, 3)}</form>"
        return (
            self.part("form", self.maybe(self.heading) + form_html)
            if self.chance(0.5)
            else form_html
        )

    def notice(self) -> str:
        return self.part(
            "notice",
            self.blurb() + self.draw.choice(["", "<button>OK</button>", self.link()]),
        )

    def advert(self) -> str:
        """Generate a text or link ad. Text ads always get an ad class, as nothing else separates them from content."""
        if self.chance(0.7):
            tag = self.draw.choice(["div", "div", "div", "p"])
            content = self.blurb() if tag == "div" else self.phrase(12)
            return f'<{tag} class="{self.draw.choice(NAME_GROUPS["advert"].split())}">{content}</{tag}>'
        return self.part("advert", self.link(10))

    def share_links(self) -> str:
        return self.part(
            "extras",
            self.maybe(lambda: self.phrase(2))
            + " ".join(self.link() for _ in range(3)),
        )

    def hidden(self) -> str:
        text = filler.random_sentences(self.draw, 1, 6)
        return self.draw.choice(
            ['<div style="display:none">{}</div>', "<p hidden>{}</p>"]
        ).format(text)

    def footer(self) -> str:
        template = self.draw.choice(
            ["&copy; {}", "<p>&copy; {}</p>", "<p>{}</p>", "{}"]
        )
        return self.part(
            "footer",
            self.some(self.menu, self.blurb)
            + template.format(filler.random_sentences(self.draw, 1, 2)),
        )

    def part(self, role: str, content: str, tag: str | None = None) -> str:
        tag = tag or (
            self.draw.choice(_SEMANTIC_TAGS.get(role, ["div"]))
            if self.chance(self.semantic)
            else "div"
        )
        return f"<{tag}{self.names(role)}>{self.wrapped(content)}</{tag}>"

    def names(self, role: str) -> str:
        if not self.chance(self.named):
            return self.draw.choice(["", f' class="c{self.draw.randrange(99)}"'])
        prefix = self.draw.choice(["", "", "", "", "site-", "main-", "post-"])
        return f' {self.draw.choice(["class", "id"])}="{prefix}{self.draw.choice(NAME_GROUPS[role].split())}"'

    def wrapped(self, content: str) -> str:
        while self.chance(0.22):
            content = f'<div class="{self.draw.choice(_NEUTRAL_NAMES)}">{content}</div>'
        return content

    def listed(
        self, list_tag: str, item_tag: str, item_factory: Callable[[], str]
    ) -> str:
        items = "".join(
            f"<{item_tag}>{item_factory()}</{item_tag}>"
            for _ in range(self.draw.randint(2, 5))
        )
        return f"<{list_tag}>{items}</{list_tag}>"

    def heading(self) -> str:
        return "<h{0}>{1}</h{0}>".format(self.draw.randint(2, 4), self.phrase(3))

    def blurb(self) -> str:
        text = filler.random_sentences(self.draw, 1, self.draw.choice([2, 3, 8]))
        return self.draw.choice(["<p>{}</p>", "<p>{}</p>", "{} "]).format(text)

    def link(self, max_words: int = 2) -> str:
        return f'<a href="/x">{filler.words(self.draw, 1, max_words)}</a>'

    def phrase(self, max_words: int) -> str:
        return filler.words(self.draw, 1, max_words).capitalize() + self.draw.choice(
            ["", "."]
        )

    def kept(self, text: str) -> str:
        self.main.append(text)
        return text

    def some(self, *factories: Callable[[], str]) -> str:
        return "".join(
            self.maybe(factory)
            for factory in self.draw.sample(factories, len(factories))
        )

    def maybe(self, factory: Callable[[], str], weight: float = 0.8) -> str:
        return factory() if self.chance(weight * self.busy) else ""

    def chance(self, probability: float) -> bool:
        return self.draw.random() < probability
