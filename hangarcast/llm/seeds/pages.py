"""Labelled seed pages: synthetic HTML articles in three markup styles."""

import random

from pyspark.sql import DataFrame, SparkSession

from hangarcast.llm.seeds.dictionary import DICTIONARY
from hangarcast.sources.storage import create_small_dataframe

# Opening tag of each page section, by style: semantic elements, class names, or no hint.
_STYLES = {
    "masthead": ("header", 'div id="header"', "div"),
    "menu": ("nav", 'div class="menu"', "div"),
    "notice": ('div class="cookie-notice"', "div", "div"),
    "advert": ('div class="ad"', "div", "div"),
    "article": ("article", 'div class="post"', "div"),
    "comments": ('section id="comments"', "div", 'div class="comments"'),
    "sidebar": ("aside", "div", "div"),
    "footer": ("footer", 'div class="footer"', "div"),
}


def generate_seed_pages(
    spark: SparkSession, count: int = 90, seed: int = 0
) -> DataFrame:
    """Generate ``count`` rows of ``html`` and ``main_blocks``."""
    rng = random.Random(seed)
    pages = [_PageBuilder(rng, style=index % 3).labelled() for index in range(count)]
    return create_small_dataframe(
        spark, pages, "html string, main_blocks array<string>"
    )


class _PageBuilder:
    def __init__(self, rng: random.Random, style: int):
        self._dice = rng
        self._style = style
        self._n_texts = 0
        self._main_blocks: list[str] = []

    def labelled(self) -> tuple[str, list[str]]:
        comments = "".join(
            f"<p>{self._text(3, 70)}</p>" for _ in range(self._dice.randint(1, 4))
        )
        sections = {
            "masthead": self._text(1, 5),
            "notice": f"{self._text(6, 16)} {self._link(2, 3)}",
            "menu": self._links(1, 2),
            "advert": self._text(3, 12),
            "article": self._article(),
            "comments": f"<h3>{self._text(1, 2)}</h3>{comments}",
            "sidebar": f"<h3>{self._text(1, 3)}</h3>{self._links(3, 9)}<p>{self._text(4, 14)}</p>",
            "footer": f"{self._links(1, 2)}<p>{self._text(3, 16)}</p>",
        }
        included = (
            name for name in sections if name == "article" or self._dice.random() < 0.65
        )
        html = "".join(self._wrapped(name, sections[name]) for name in included)
        return f"<html><body>{html}</body></html>", self._main_blocks

    def _article(self) -> str:
        blocks = [self._main("h1", 1, 14)]
        for _ in range(self._dice.randint(1, 14)):
            draw = self._dice.random()
            if draw < 0.05:
                blocks.append(f'<div class="ad">{self._text(3, 30)}</div>')
            elif draw < 0.08:
                blocks.append(self._links(2, 8))
            elif draw < 0.16:
                blocks.append(self._main("h2", 1, 8))
            else:
                blocks.append(
                    self._main("p", *self._dice.choice([(1, 12), (13, 40), (20, 160)]))
                )
        return "".join(blocks)

    def _main(self, tag: str, min_words: int, max_words: int) -> str:
        self._main_blocks.append(self._text(min_words, max_words))
        words = self._main_blocks[-1].split()
        n_linked = (
            self._dice.randint(0, len(words) * 3 // 5)
            if self._dice.random() < 0.25
            else 0
        )
        link_text = " ".join(words[:n_linked])
        plain_text = " ".join(words[n_linked:])
        return f'<{tag}><a href="/">{link_text}</a> {plain_text}</{tag}>'

    def _wrapped(self, section: str, html: str) -> str:
        opening_tag = _STYLES[section][self._style]
        return f"<{opening_tag}>{html}</{opening_tag.split()[0]}>"

    def _links(self, min_words: int, max_words: int) -> str:
        items = (
            f"<li>{self._link(min_words, max_words)}</li>"
            for _ in range(self._dice.randint(2, 5))
        )
        return f"<ul>{''.join(items)}</ul>"

    def _link(self, min_words: int, max_words: int) -> str:
        return f'<a href="/">{self._text(min_words, max_words)}</a>'

    def _text(self, min_words: int, max_words: int) -> str:
        """Generate random words with a counter suffix, so every block on the page is unique."""
        self._n_texts += 1
        words = self._dice.choices(
            DICTIONARY, k=self._dice.randint(min_words, max_words)
        )
        return f"{' '.join(words)}{self._n_texts}"
