"""Synthetic labelled pages for training the extractor when no other labelled data is available.

Pages contain random words in common site layouts, marked up with semantic tags, descriptive class
names, or neither.
"""

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Semantic tags and common class names for each page section.
MARKUP_VARIANTS = {
    "article": (
        "article article article main",
        "content post entry-content story article-body",
    ),
    "wrapper": ("main div div", "container main page wrap content"),
    "header": ("header", "header masthead site-header"),
    "menu": ("nav", "menu navbar main-nav breadcrumbs pagination"),
    "sidebar": ("aside", "sidebar widget related related-posts"),
    "footer": ("footer", "footer site-footer copyright"),
    "form": ("form", "newsletter signup search share"),
    "notice": ("", "cookie-notice notice consent modal alert"),
    "advert": ("", "ad ads advert banner promo sponsored"),
    "comments": ("", "comments discussion comment-list replies"),
}
# Elements that some sites wrap around the entire page body.
PAGE_WRAPPERS = (
    "<form>{}</form>",
    '<div class="has-sidebar">{}</div>',
    '<div id="with-ads">{}</div>',
)
PASSAGE_WEIGHTS = {"p": 16, "line": 5, "h2": 2, "ul": 1, "table": 1, "blockquote": 1}
SEMANTIC = "semantic"
NAMED = "named"
BARE = "bare"
SYLLABLES = "an be co da el fi go hu is ka lo me nu or pa ri so tu ve wy".split()


def generate_synthetic_pages(spark: SparkSession, count: int = 1_000) -> DataFrame:
    """Generate ``count`` deterministic rows of ``html`` and its expected ``main_text``."""
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [SyntheticPageBuilder(seed).page() for seed in range(count)]
        )
    )


class SyntheticPageBuilder(random.Random):
    """Builds one random page and records its article blocks as the ground truth."""

    def __init__(self, seed: int):
        super().__init__(seed)
        self.style = self.choice([SEMANTIC, SEMANTIC, SEMANTIC, NAMED, NAMED, BARE])
        self.wanted: list[str] = []

    def page(self) -> dict[str, str]:
        """Generate the page's HTML and its expected main text."""
        # Without markup, comments and sidebars are indistinguishable from the article.
        markup_only_builders = (
            [] if self.style == BARE else [self.comments, self.comments, self.sidebar]
        )
        top = self.some(4, self.header, self.menu, self.menu, self.notice, self.advert)
        article = self.article() if self.random() < 0.95 else ""
        afterword_builders = (
            [self.afterword] if article.startswith(("<article>", "<main>")) else []
        )
        after_article = self.some(
            3,
            self.menu,
            self.advert,
            self.form,
            *markup_only_builders,
            *afterword_builders,
        )
        middle = (
            self.some(1, self.menu, *markup_only_builders[2:]) + article + after_article
        )
        if self.random() < 0.5:
            middle = self.part("wrapper", middle)
        bottom = self.some(2, self.footer, self.footer, self.notice, self.stray)
        body = self.choice([*PAGE_WRAPPERS, *["{}"] * 20]).format(top + middle + bottom)
        html = f"<html><head><title>{self.words(2, 8)}</title></head><body>{body}"
        return {"html": html, "main_text": "\n".join(self.wanted)}

    def article(self) -> str:
        title = self.main("h1", self.line()) if self.random() < 0.9 else ""
        if self.style == SEMANTIC and self.random() < 0.15:
            title = f"<header>{title}</header>"
        boilerplate_builders = [
            self.advert,
            self.form,
            self.sidebar,
            self.notice,
            self.menu,
        ]
        body = ""
        boilerplate_rate = 0 if self.style == BARE else self.choice([0, 0.1, 0.1, 0.7])
        has_sections = self.style != BARE and self.random() < 0.2
        for _ in range(
            self.choice([0, 1, 1, 2, 3, 5, 8, 12]) + 2 * (self.style == BARE)
        ):
            if self.random() < boilerplate_rate:
                body += self.choice(boilerplate_builders)()
            passage = self.passage()
            body += (
                f"<section><div>{passage}</div></section>" if has_sections else passage
            )
        if self.style != BARE and self.random() < 0.2:
            body += self.choice([self.comments, self.footer])()
        template = self.choice(
            ["{}", "{}", "{}", "<div>{}</div>", "<section>{}</section>"]
        )
        html = title + template.format(body)
        return (
            html
            if self.random() < 0.1 and not has_sections
            else self.part("article", html)
        )

    def passage(self) -> str:
        (kind,) = self.choices(list(PASSAGE_WEIGHTS), list(PASSAGE_WEIGHTS.values()))
        if kind == "ul":
            return f"<ul>{''.join(self.main('li', self.line()) for _ in range(3))}</ul>"
        if kind == "table":
            return f"<table><tr>{''.join(self.main('td', self.line()) for _ in range(3))}</table>"
        if kind == "blockquote":
            return f"<blockquote>{self.main('p', self.prose())}</blockquote>"
        if kind == "h2":
            return self.main(self.choice(["h2", "h3", "h4"]), self.line())
        tag = self.choices(["p", "div", "pre", "figcaption"], [20, 3, 1, 1])[0]
        return self.main(tag, self.prose() if kind == "p" else self.line())

    def header(self) -> str:
        template = self.choice(["<h1>{}</h1>", "<a href=/>{}</a>", "<p>{}</p>"])
        site_name = template.format(self.words(1, 4))
        return self.part("header", site_name + self.some(1, self.menu, self.stray))

    def menu(self) -> str:
        links = [f"<a href=/>{self.words(1, 3)}</a>" for _ in range(self.randint(2, 6))]
        list_html = "<ul><li>" + "<li>".join(links) + "</ul>"
        return self.part("menu", self.choice([list_html, list_html, " | ".join(links)]))

    def sidebar(self) -> str:
        teasers = (
            f"<ul><li><a href=/>{self.line()}</a><li><a href=/>{self.line()}</a></ul>"
        )
        template = self.choice(
            ["{}", "<p>{}</p>", "<article><h3><a>More</a></h3><p>{}</p></article>"]
        )
        body = self.choice(
            [teasers, template.format(self.prose()), template.format(self.prose())]
        )
        return self.part(
            "sidebar", self.choice(["", f"<h3>{self.words(1, 3)}</h3>"]) + body
        )

    def comments(self) -> str:
        wrappers = [
            '<div class="comment">{}</div>',
            "<article>{}</article>",
            "<li>{}</li>",
            "{}",
        ]
        wrapper = self.choice(wrappers)
        body = self.choice(["<p>{}</p>", '<div class="content">{}</div>'])
        posts = [
            wrapper.format(body.format(self.prose())) for _ in range(self.randint(1, 4))
        ]
        return self.part(
            "comments", self.choice(["", f"<h2>{self.line()}</h2>"]) + "".join(posts)
        )

    def form(self) -> str:
        fields = f"<label>{self.words(1, 3)}</label><input><button>{self.words(1, 2)}</button>"
        return self.part(
            "form", self.choice(["", self.line(), f"<p>{self.line()}</p>"]) + fields
        )

    def notice(self) -> str:
        return self.part(
            "notice", self.remark() + self.choice(["", "<button>OK</button>"])
        )

    def advert(self) -> str:
        return self.part("advert", self.remark())

    def footer(self) -> str:
        legal = self.choice(["&copy; {}", "<p>&copy; {}</p>", "<p>{}</p>"]).format(
            self.line()
        )
        return self.part("footer", self.some(1, self.menu, self.remark) + legal)

    def stray(self) -> str:
        return f"<div>{self.line()}</div>"

    def afterword(self) -> str:
        return f"<div><p>{self.prose()}</p></div>"

    def remark(self) -> str:
        template = self.choice(["{}", "{}", "<p>{}</p>", "<a href=/>{}</a>"])
        return template.format(self.choice([self.line(), self.words(5, 35) + "."]))

    def part(self, section: str, inner_html: str) -> str:
        tags, classes = (variants.split() for variants in MARKUP_VARIANTS[section])
        if self.style == SEMANTIC and tags:
            tag = self.choice(tags)
            return f"<{tag}>{inner_html}</{tag}>"
        if self.style == BARE and self.random() < 0.25:
            return f"<table><tr><td>{inner_html}</td></tr></table>"
        tag = self.choice(["div", "div", "section"])
        attribute = self.choice(["class", "id"])
        attribute_value = (
            f"x{self.randrange(99)}" if self.style == BARE else self.choice(classes)
        )
        return f'<{tag} {attribute}="{attribute_value}">{inner_html}</{tag}>'

    def main(self, tag: str, text: str) -> str:
        self.wanted.append(re.sub("<.*?>", "", text))
        return f"<{tag}>{text}</{tag}>"

    def some(self, max_count: int, *builders) -> str:
        return "".join(
            builder() for builder in self.sample(builders, self.randint(0, max_count))
        )

    def prose(self) -> str:
        link = self.choice(["", "", "", f" <a href=/>{self.words(1, 6)}</a>"])
        return (
            f"{self.words(3, 50)}{link} {self.words(1, 40)}{self.choice('......?:a')}"
        )

    def line(self) -> str:
        return self.words(1, self.choice([2, 12])) + self.choice(["", "."])

    def words(self, min_count: int, max_count: int) -> str:
        count = self.randint(min_count, max_count)
        return " ".join(
            map(str.__add__, *(self.choices(SYLLABLES, k=count) for _ in range(2)))
        )
