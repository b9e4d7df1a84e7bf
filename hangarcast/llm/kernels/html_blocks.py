"""Extract text blocks from HTML, annotated with link density and page region."""

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

BLOCK_TYPE = (
    "struct<text: string, n_words: int, link_density: double, heading: boolean, "
    "furniture: boolean, region: int>"
)

# Inline tags do not end a block, void tags have no end tag, and hidden tags have no visible text.
_INLINE_TAGS = set(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HIDDEN_TAGS = set(
    "audio canvas iframe noscript object script style svg template title video".split()
)
_HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Tag names and class, id or role keywords that identify boilerplate.
_BOILERPLATE_TAGS = set(
    "aside button dialog footer form label menu nav select textarea".split()
)
_BOILERPLATE_KEYWORDS = set(
    "ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies footer masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo related replies share sidebar social "
    "sponsor sponsored subscribe widget".split()
)
# Tag names and keywords that identify main content. Higher scores are more specific.
_REGION_SCORES = {
    "main": 1,
    "content": 1,
    "article": 2,
    "entry": 2,
    "post": 2,
    "story": 2,
}
# Modifier classes such as "has-sidebar" or "tag-social" describe an element's content, not its role.
_MODIFIER_CLASS_PATTERN = re.compile(r"\b(?:has|with|no|tag|category)-\S+")
_TAG_START = re.compile("<[!/a-zA-Z]")


class _ElementContext(NamedTuple):
    """Text properties derived from an open element and its ancestors.

    ``unseen`` marks hidden content and ``furniture`` marks boilerplate.
    """

    tag: str = ""
    unseen: bool = False
    link: bool = False
    heading: bool = False
    furniture: bool = False
    region: int = 0


def extract_text_blocks(html: str) -> list[dict]:
    """Return the visible blocks in order as ``BLOCK_TYPE`` values. Tolerates malformed HTML."""
    parser = _BlockParser()
    truncated_tag = _TAG_START.search(html, html.rfind(">") + 1)
    parser.feed(html[: truncated_tag.start()] if truncated_tag else html)
    if not parser.rawdata.startswith("<!--"):
        parser.close()
    parser.end_block()
    return parser.blocks


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[dict] = []
        self._open = [_ElementContext()]
        self._open_tags = Counter()
        self._pieces: list[str] = []
        self._linked_characters = 0
        self._block_setting = _ElementContext()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.handle_data(" ")
        elif tag == "a":
            self._close("a")
        elif (
            tag not in _INLINE_TAGS
            and tag not in _HIDDEN_TAGS
            and not self._open[-1].unseen
        ):
            self.end_block()
            self._close("p")
            if tag in ("li", "dt", "dd", "td", "th") and self._open[-1].tag == tag:
                self._close(tag)
        if tag not in _VOID_TAGS:
            self._open.append(_child_context(self._open[-1], tag, dict(attrs)))
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        was_visible = not self._open[-1].unseen
        self._close(tag)
        if tag not in _INLINE_TAGS and was_visible:
            self.end_block()

    def handle_data(self, data: str) -> None:
        context = self._open[-1]
        if context.unseen:
            return
        if context.furniture != self._block_setting.furniture:
            self.end_block()
        self._block_setting = context
        self._pieces.append(data)
        if context.link:
            self._linked_characters += sum(map(len, data.split()))

    def end_block(self) -> None:
        """Flush the text buffer, emitting a block if it contains any words."""
        words = "".join(self._pieces).split()
        context = self._block_setting
        if words:
            self.blocks.append(
                {
                    "text": " ".join(words),
                    "n_words": len(words),
                    "link_density": self._linked_characters / sum(map(len, words)),
                    "heading": context.heading,
                    "furniture": context.furniture,
                    "region": context.region,
                }
            )
        self._pieces, self._linked_characters = [], 0

    def _close(self, tag: str) -> None:
        """Close the innermost open element with this tag, along with its open descendants."""
        while self._open_tags[tag]:
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1
            if closed_tag == tag:
                return


def _child_context(
    parent: _ElementContext, tag: str, attributes: dict[str, str | None]
) -> _ElementContext:
    keywords: set[str] = set()
    if attributes and tag not in ("html", "body"):
        names = " ".join(attributes.get(name) or "" for name in ("class", "id", "role"))
        keywords = set(
            map(
                str.lower,
                re.findall(
                    "[A-Z]?[a-z]+|[A-Z]+", _MODIFIER_CLASS_PATTERN.sub("", names)
                ),
            )
        )
    is_main = tag == "main" or attributes.get("role") == "main"
    # A header inside an article holds its title; treat any other header as a site header.
    is_site_header = (
        tag == "header" or "header" in keywords
    ) and parent.region < _REGION_SCORES["article"]
    is_boilerplate = (
        tag in _BOILERPLATE_TAGS
        or is_site_header
        or bool(keywords & _BOILERPLATE_KEYWORDS)
    )
    style = (attributes.get("style") or "").replace(" ", "")
    is_hidden = "hidden" in attributes or "display:none" in style
    return _ElementContext(
        tag,
        parent.unseen or is_hidden or tag in _HIDDEN_TAGS,
        parent.link or (tag == "a" and "href" in attributes),
        parent.heading or tag in _HEADING_TAGS,
        (parent.furniture or is_boilerplate) and not is_main,
        max(
            parent.region,
            _REGION_SCORES.get(tag, 0),
            *(_REGION_SCORES.get(keyword, 0) for keyword in keywords)
        ),
    )
