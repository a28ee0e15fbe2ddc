"""Generate labelled synthetic pages to train the extractor when a crawl has no annotated pages.

Passages from the crawl are inserted into random layouts in common markup styles: semantic elements, named `div`s, and
plain markup with no hints. The same passages serve as both main content and boilerplate, so the model must rely on
structure.
"""

from __future__ import annotations

import random
import textwrap
from collections.abc import Iterator, Sequence
from html import escape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earlytally.llm.batches import with_batch_columns
from earlytally.llm.page_blocks import page_blocks

# The semantic tag and common class or id names for each type of boilerplate.
_PAGE_PARTS = {
    "menu": (
        "nav",
        "nav navbar navigation menu main-menu topnav breadcrumbs pagination pager toc toolbar skip-link",
    ),
    "masthead": (
        "header",
        "header site-header masthead topbar top-bar banner branding logo",
    ),
    "footer": (
        "footer",
        "footer site-footer page-footer foot bottom copyright legal colophon contentinfo",
    ),
    "sidebar": (
        "aside",
        "sidebar side aside widget related related-posts popular recommended trending rail complementary",
    ),
    "notice": (
        "dialog",
        "notice cookie cookie-banner consent gdpr alert popup modal overlay disclaimer paywall notification",
    ),
    "advert": (
        "aside",
        "ad ads ad-slot adbox advert advertisement adsbygoogle sponsor sponsored promo promotion",
    ),
    "form": ("form", "form search newsletter subscribe signup login"),
    "sharing": ("footer", "share sharing social tags byline meta author-bio"),
    "comments": (
        "",
        "comments comment-list comments-area discussion replies responses respond thread disqus reviews",
    ),
}
_ARTICLE_NAMES = "article article-body content main main-content post post-body entry entry-content story text body".split()
_NEUTRAL_NAMES = "container wrapper wrap page row col inner box layout grid section block site item".split()
_ARTICLE_PART_WEIGHTS = {
    "text": 12,
    "short": 3,
    "heading": 2,
    "list": 1,
    "table": 1,
    "quote": 2,
    "clutter": 4,
}
_PASSAGE_CHARS, _PASSAGES_PER_PAGE = 600, 8


def generate_synthetic_pages(
    pages: DataFrame, num_pages: int = 2_000, max_source_pages: int = 100
) -> DataFrame:
    """Generate `num_pages` rows of `html` and `main_text` using passages from up to `max_source_pages` of `pages`."""

    def extract_passages(batch: pa.Array) -> list[list[list[str]]]:
        texts = (
            sorted((block.text for block in page_blocks(html, ())), key=len)
            for html in batch.to_pylist()
        )
        return [
            [
                [text[:_PASSAGE_CHARS].strip() for text in page[-_PASSAGES_PER_PAGE:]]
                for page in texts
            ]
        ]

    sample = pages.select("html").orderBy(F.xxhash64("html")).limit(max_source_pages)
    passage_rows = (
        with_batch_columns(sample, "html", "passages array<string>", extract_passages)
        .select(F.explode("passages"))
        .collect()
    )
    passages = sorted(
        {
            "Lorem ipsum dolor sit amet, consectetur adipiscing elit.",
            *(row[0] for row in passage_rows),
        }
    )

    def render_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                [_Layout(passages, seed).page() for seed in batch["id"].to_pylist()]
            )

    return pages.sparkSession.range(num_pages).mapInArrow(
        render_pages, "html string, main_text string"
    )


class _Layout:
    """Builder for one random page. Generates parts in document order and records article content as the main text."""

    def __init__(self, passages: Sequence[str], seed: int):
        self._passages = passages
        self._random = random.Random(seed)
        self._main = []
        self._style = self._random.choices(("semantic", "named", "plain"), (5, 4, 1))[0]
        self._headed = self._chance(0.85)

    def page(self) -> dict[str, str]:
        header = self._clutter(
            masthead=0.6, menu=0.8, notice=0.3, advert=0.4, form=0.2, sidebar=0.2
        )
        content = self._clutter(menu=0.15, notice=0.1, advert=0.15) + self._article()
        content += self._clutter(
            sharing=0.2, comments=0.4, sidebar=0.2, form=0.15, advert=0.15
        )
        if self._chance(0.4):
            content = self._wrap(
                "main" if self._style == "semantic" else "div",
                content,
                _ARTICLE_NAMES + _NEUTRAL_NAMES,
            )
        body = (
            header
            + content
            + self._clutter(
                sidebar=0.4, advert=0.2, comments=0.1, footer=0.85, notice=0.2
            )
        )
        if self._chance(0.4):
            body = self._wrap("div", body, _NEUTRAL_NAMES)
        return {
            "html": f"<html><body>{body}</body></html>",
            "main_text": "\n".join(self._main),
        }

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability

    def _text(self, max_chars: int = _PASSAGE_CHARS) -> str:
        passage = self._random.choice(self._passages)
        return (
            passage
            if len(passage) <= max_chars
            else textwrap.wrap(passage[: max_chars + 1], max_chars)[0]
        )

    def _wrap(
        self, tag: str, inner_html: str, names: Sequence[str] = (), always: bool = False
    ) -> str:
        add_name = names and (always or self._style != "plain" and self._chance(0.6))
        attribute = (
            f' {self._random.choice(("class", "id"))}="{self._random.choice(names)}"'
            if add_name
            else ""
        )
        return f"<{tag}{attribute}>{inner_html}</{tag}>"

    def _kept(self, tag: str, max_chars: int = _PASSAGE_CHARS) -> str:
        self._main.append(text := self._text(max_chars))
        link_chars = (
            self._random.choice((len(text) // 5, len(text) // 5, min(len(text), 60)))
            if self._chance(0.2)
            else 0
        )
        return f'<{tag}><a href="/">{escape(text[:link_chars])}</a>{escape(text[link_chars:])}</{tag}>'

    def _article(self) -> str:
        headline = self._kept("h1", 70) if self._headed else ""
        if self._style == "semantic" and self._chance(0.15):
            headline = f"<header>{headline}<p>{escape(self._text(30))}</p></header>"
        body = "".join(
            self._article_part()
            for _ in range(self._random.choice((0, 1, 1, 2, 3, 5, 8, 12)))
        )
        body += self._stray_text(0.1, " hidden")
        if self._chance(0.3):
            body = self._wrap(
                self._random.choice(("div", "section")),
                body,
                _ARTICLE_NAMES + _NEUTRAL_NAMES,
            )
        inner_html = (
            headline
            + self._clutter(sharing=0.2)
            + body
            + self._clutter(sharing=0.2, comments=0.2, footer=0.1)
        )
        tag = (
            self._random.choice(("article", "article", "article", "main"))
            if self._style == "semantic"
            else "div"
        )
        if tag == "article":
            return (
                self._stray_text(0.15)
                + self._wrap(tag, inner_html, _ARTICLE_NAMES)
                + self._stray_text(0.25)
            )
        if tag == "div" and self._chance(0.15):
            return f"<table><tr>{self._wrap('td', inner_html, _ARTICLE_NAMES)}</tr></table>"
        return (
            inner_html
            if self._style == "plain" and self._chance(0.4)
            else self._wrap(tag, inner_html, _ARTICLE_NAMES)
        )

    def _article_part(self) -> str:
        kind = self._random.choices(
            list(_ARTICLE_PART_WEIGHTS), _ARTICLE_PART_WEIGHTS.values()
        )[0]
        if kind == "heading":
            return self._kept(self._random.choice(("h2", "h3", "h4")), 50) + self._kept(
                "p"
            )
        if kind in ("list", "table"):
            list_templates = (
                ("<ul>{}</ul>", "li"),
                ("<ol>{}</ol>", "li"),
                ("<dl>{}</dl>", "dd"),
            )
            template, item_tag = (
                self._random.choice(list_templates)
                if kind == "list"
                else ("<table><tr>{}</tr></table>", "td")
            )
            return template.format(
                "".join(
                    self._kept(item_tag, self._random.choice((10, 80)))
                    for _ in range(3)
                )
            )
        if kind == "quote":
            quote_templates = (
                ("<blockquote>{}</blockquote>", "p"),
                ("<figure>{}</figure>", "figcaption"),
                ("{}", "pre"),
                ("{}", "div"),
            )
            template, item_tag = self._random.choice(quote_templates)
            return template.format(self._kept(item_tag))
        if kind == "clutter":
            part = self._random.choice(
                ("advert", "advert", "sidebar", "form", "notice", "menu")
            )
            return "" if self._style == "plain" else self._clutter(**{part: 1.0})
        return self._kept(
            "p", self._random.choice((3, 12, 30)) if kind == "short" else _PASSAGE_CHARS
        )

    def _clutter(self, **probabilities: float) -> str:
        return "".join(
            self._part(part)
            for part, probability in probabilities.items()
            if self._chance(probability)
        )

    def _part(self, part: str) -> str:
        tag, names = _PAGE_PARTS[part]
        if self._style == "plain":
            plain_parts = {
                "menu": self._links(),
                "sidebar": self._links(),
                "footer": f"© {escape(self._text(50))}",
            }
            return f"<div>{plain_parts[part]}</div>" if part in plain_parts else ""
        if (
            tag
            and self._style == "semantic"
            and self._chance(0.2 if part in ("notice", "advert", "sharing") else 0.7)
        ):
            return self._wrap(
                tag, self._filling(part), names.split() if self._chance(0.3) else ()
            )
        tag = self._random.choices(("div", "section", "td", "p"), (6, 2, 1, 1))[0]
        inner_html = escape(self._text(80)) if tag == "p" else self._filling(part)
        element = self._wrap(tag, inner_html, names.split(), always=True)
        return f"<table><tr>{element}</tr></table>" if tag == "td" else element

    def _stray_text(self, probability: float, attribute: str = "") -> str:
        """Generate boilerplate prose identifiable only by its position outside an `<article>` or a hidden attribute."""
        paragraphs = "".join(
            f"<p>{escape(self._text())}</p>" for _ in range(self._random.randint(1, 3))
        )
        return (
            f"<div{attribute}>{paragraphs}</div>" if self._chance(probability) else ""
        )

    def _line(self, tags: Sequence[str], max_chars: int) -> str:
        return self._wrap(self._random.choice(tags), escape(self._text(max_chars)))

    def _filling(self, part: str) -> str:
        heading = self._line(("h2", "h3", "h4"), 25) if self._chance(0.4) else ""
        if part == "masthead":
            return self._line(("h1", "div", "p"), 40) + self._links() * self._chance(
                0.4
            )
        if part == "form" and self._chance(0.6):
            return f"{heading}<label>{escape(self._text(30))}</label><input><button>{escape(self._text(10))}</button>"
        if part != "comments" and self._chance(0.8 if part == "menu" else 0.25):
            return heading + self._links()
        texts = [
            escape(self._text(self._random.choice((30, 120, _PASSAGE_CHARS))))
            for _ in range(self._random.randint(1, 3))
        ]
        if part == "comments":
            tag = self._random.choice(("div", "article", "li"))
            subject = (
                self._line(("h1", "h3"), 25)
                if self._headed and self._chance(0.3)
                else ""
            )
            return heading + "".join(
                self._wrap(
                    tag,
                    f"{subject}<p>{text}</p>",
                    ("comment", "reply", "item", "content"),
                )
                for text in texts
            )
        texts[0] = "© " * (part == "footer" and self._chance(0.5)) + texts[0]
        return (
            texts[0]
            if self._chance(0.4)
            else heading + "".join(f"<p>{text}</p>" for text in texts)
        )

    def _links(self) -> str:
        links = [
            f'<a href="/">{escape(self._text(self._random.choice((10, 40))))}</a>'
            for _ in range(self._random.randint(1, 4))
        ]
        return (
            " | ".join(links)
            if self._chance(0.3)
            else f"<ul><li>{'<li>'.join(links)}</ul>"
        )
