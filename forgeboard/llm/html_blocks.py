"""Flatten a web page into blocks of visible text, with features derived from the markup."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from html.parser import HTMLParser
from itertools import groupby
from typing import NamedTuple

# HTML tags, grouped by their effect on text flow.
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_TEXT_BLOCKS = _HEADINGS | frozenset(
    "p pre blockquote address ul ol li dl dt dd figure figcaption caption summary legend".split()
)
_CONTAINERS = frozenset(
    """html body div section article main nav aside header footer hgroup form fieldset center
    details dialog menu table thead tbody tfoot tr td th hr""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_CONTENT_TAGS = frozenset(
    """title script style noscript template svg canvas iframe object audio video select textarea
    button""".split()
)
_ROOT_TAGS = frozenset(["", "html", "body"])
_IMPLICITLY_CLOSED_TAGS = frozenset("a li dt dd td th tr".split())

# Tags, ARIA roles and class name tokens that identify the boilerplate around an article.
_BOILERPLATE_TAGS = frozenset("nav aside footer form dialog menu".split())
_ADVERT_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo".split()
)
_BOILERPLATE_WORDS = _ADVERT_WORDS | frozenset(
    """nav navbar navigation menu menubar breadcrumb breadcrumbs pagination pager toolbar topbar
    masthead banner footer foot contentinfo copyright legal sidebar side aside complementary widget
    related recommended share sharing social cookie cookies consent gdpr notice alert dialog
    alertdialog modal popup newsletter subscribe signup login search comment comments reply replies
    discussion""".split()
)
_HEADER_WORDS = frozenset(["header", "head"])
_TITLE_WORDS = _HEADER_WORDS | {"title", "headline", "meta"}
_ARTICLE_WORDS = frozenset("article post entry story".split())
_CONTENT_WORDS = _ARTICLE_WORDS | frozenset(
    "main content body text continued chapter".split()
)

# Class name modifiers that describe an element's topic or state rather than its purpose.
_QUALIFIERS = re.compile(
    r"""(?<![a-z]) (?:has|with|without|no|tag|category) [-_] \S*
        | (?<!\S) \S*? [-_] (?:open|closed|enabled|disabled|free) (?!\S)""",
    re.VERBOSE,
)
_COMMENTS_HEADING = re.compile(
    r"(\d+|reader) (comments?|repl(y|ies))|comments \(\d+\)|leave a (comment|reply)",
    re.IGNORECASE,
)

# Minimum words around an h1 to treat it as an article headline, not a site name and tagline.
_STORY_WORD_THRESHOLD = 30
# Minimum words to treat a block as a paragraph, not a byline or a caption.
_PARAGRAPH_WORD_THRESHOLD = 15

_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class Block(NamedTuple):
    text: str
    n_words: int
    link_density: float
    is_headline: bool
    in_furniture: bool
    in_body: bool


BLOCK_TYPE = """struct<text string, n_words long, link_density double, is_headline boolean,
                       in_furniture boolean, in_body boolean>"""


@dataclass(eq=False, slots=True)
class _Element:
    tag: str
    parent: _Element | None = None
    container: _Element | None = None
    article: _Element | None = None
    unseen: bool = False
    kind: str = ""
    furniture: bool = False
    in_body: bool = False
    has_headline: bool = False
    has_main: bool = False
    has_article: bool = False
    may_wrap: bool = False
    is_post: bool = False
    named_text: bool = False
    plain_words: float = 0
    words_so_far: int = 0
    n_blocks: int = 0


class _TextBlock(NamedTuple):
    text: str
    n_words: int
    links: float
    owner: _Element


def extract_blocks(html: str) -> list[Block]:
    """Return text blocks in document order, with entities decoded and whitespace collapsed.

    ``in_furniture`` marks blocks inside boilerplate elements such as menus, adverts and comments.
    ``in_body`` marks blocks inside the element with the most non-boilerplate text, or its enclosing
    article, and in any other section of the page where that article begins or continues.
    ``is_headline`` marks the first h1 in that body or, failing that, the last one before it.
    """
    page = _PageParser()
    # Browsers treat a marked section as a comment; HTMLParser rejects it in some Python versions.
    page.feed(html.replace("<![", "<!-["))
    page.close()
    page.end_block()
    _propagate_boilerplate(page)
    body = _mark_body(page)
    headline = _find_headline(page)
    if body:
        _extend_body(page, body, headline)
    return [
        Block(
            text,
            n_words,
            link_density,
            owner is headline,
            owner.furniture,
            owner.in_body,
        )
        for text, n_words, link_density, owner in page.blocks
    ]


class _PageParser(HTMLParser):
    def __init__(self):
        super().__init__()
        root = _Element("")
        root.container = root
        self.elements, self.blocks = [root], []
        self._open, self._open_tags = [root], Counter()
        self._parts = []
        self._link_chars = 0
        self._owner = root

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        is_block = _is_block(tag)
        if is_block:
            self._close("p")
            self.end_block()
        elif tag == "br":
            self.handle_data(" ")
        if tag in _VOID_TAGS or (tag == "a" and "href" not in dict(attrs)):
            return
        if tag in _IMPLICITLY_CLOSED_TAGS and self._open[-1].tag == tag:
            self._close(tag)
        element = _create_child(self._open[-1], tag, dict(attrs), is_block)
        self.elements.append(element)
        self._open.append(element)
        self._open_tags[tag] += 1
        if is_block:
            self._owner = element

    def handle_endtag(self, tag: str) -> None:
        if _is_block(tag):
            self.end_block()
        self._close(tag)

    def handle_data(self, data: str) -> None:
        if not self._open[-1].unseen:
            self._parts.append(data)
            if self._open_tags["a"]:
                self._link_chars += sum(map(len, data.split()))

    def end_block(self) -> None:
        if words := "".join(self._parts).split():
            text = " ".join(words)
            link_density = self._link_chars / (len(text) - len(words) + 1)
            self.blocks.append(_TextBlock(text, len(words), link_density, self._owner))
            _record_block(self._owner, text, len(words))
        self._parts, self._link_chars = [], 0

    def _close(self, tag: str) -> None:
        """Close the innermost ``tag`` and its open descendants; ignore unmatched end tags."""
        while self._open_tags[tag]:
            element = self._open.pop()
            self._open_tags[element.tag] -= 1
            if element is self._owner:
                self.end_block()
                self._owner = self._open[-1]
            if element.tag == tag:
                return


@lru_cache(maxsize=1024)
def _is_block(tag: str) -> bool:
    """Return whether the tag is block-level.

    Custom elements are inline unless named like ``site-header`` or ``comment-list``.
    """
    if "-" in tag:
        return bool(_tokenize_names(tag) & (_BOILERPLATE_WORDS | _HEADER_WORDS))
    return tag in _TEXT_BLOCKS or tag in _CONTAINERS


def _create_child(
    parent: _Element, tag: str, attrs: dict[str, str | None], is_block: bool
) -> _Element:
    element = _Element(tag, parent, parent.container, parent.article, parent.unseen)
    names = tag if "-" in tag else ""
    if attrs:
        names += " " + _get_element_names(attrs, tag)
        hidden = "hidden" in attrs or _HIDING_STYLE.search(attrs.get("style") or "")
        element.unseen |= bool(hidden)
    element.unseen |= tag in _NON_CONTENT_TAGS
    if not is_block:
        element.unseen |= tag != "a" and not _ADVERT_WORDS.isdisjoint(
            _tokenize_names(names)
        )
    elif tag not in _ROOT_TAGS:
        element.has_main = "main" in (tag, attrs.get("role"))
        _classify_element(element, names)
    if tag in _CONTAINERS:
        element.container = element
        element.kind = attrs.get("class") or ("section" if tag == "section" else "")
    return element


def _get_element_names(attrs: dict[str, str | None], tag: str) -> str:
    """Join the attribute values that indicate an element's purpose.

    Heading ids and long ARIA labels are skipped because they only repeat the text.
    """
    names = [attrs.get("class"), attrs.get("role"), attrs.get("itemprop")]
    if tag not in _HEADINGS:
        names.append(attrs.get("id"))
    if (label := attrs.get("aria-label")) and tag != "article" and label.count(" ") < 2:
        names.append(label)
    return " ".join(filter(None, names))


def _classify_element(element: _Element, names: str) -> None:
    """Set a block element's boilerplate and content flags from its tag and names."""
    tag = element.tag
    article = element.parent.article
    words = _tokenize_names(names)
    is_header = tag == "header" or words & _HEADER_WORDS
    is_site_header = is_header and not (article or words & _ARTICLE_WORDS)
    # Treat a nested article as a comment once the enclosing article has enough text of its own.
    is_reply = (
        article
        and tag == article.tag == "article"
        and article.words_so_far >= _STORY_WORD_THRESHOLD
    )
    has_boilerplate_hint = tag in _BOILERPLATE_TAGS or words & _BOILERPLATE_WORDS
    element.furniture = bool(has_boilerplate_hint or is_site_header or is_reply)
    element.has_headline, element.has_article = tag == "h1", tag == "article"
    element.may_wrap = tag == "form" or (tag == "div" and "sidebar" in words)
    element.is_post = not _ARTICLE_WORDS.isdisjoint(names.split())
    element.named_text = tag in ("article", "main") or bool(words & _CONTENT_WORDS)
    has_article_hint = (
        words & _ARTICLE_WORDS or "main" in words
    ) and not words & _TITLE_WORDS
    if tag in ("article", "main") or (has_article_hint and not article):
        element.article = element


@lru_cache(maxsize=4096)
def _tokenize_names(names: str) -> frozenset[str]:
    return frozenset(
        part.lower() for part in _NAME_PARTS.findall(_QUALIFIERS.sub("", names))
    )


def _record_block(owner: _Element, text: str, n_words: int) -> None:
    """Update word and block counts for a completed block.

    A container that starts with a heading like "3 comments" is marked as boilerplate.
    """
    container = owner.container
    starts_section = (
        not container.n_blocks
        and container.tag in ("div", "section")
        and owner.tag != "h1"
    )
    if starts_section and owner.tag in _HEADINGS and _COMMENTS_HEADING.fullmatch(text):
        container.furniture = True
    if owner.article:
        owner.article.words_so_far += n_words
    # Only counts of 0, 1 and 2+ matter, so stop early to avoid walking all ancestors per block.
    while container and container.n_blocks < 2:
        container.n_blocks += 1
        container = container.parent and container.parent.container


def _propagate_boilerplate(page: _PageParser) -> None:
    """Propagate boilerplate flags to descendants, exempting page wrappers like ``has-sidebar``."""
    for _, n_words, link_density, owner in page.blocks:
        owner.plain_words += n_words * (1 - link_density)
    root, *elements = page.elements
    for element in reversed(elements):
        element.parent.plain_words += element.plain_words
        element.parent.has_headline |= element.has_headline
        element.parent.has_main |= element.has_main
        element.parent.has_article |= element.has_article
    for element in elements:
        has_story = element.has_headline or (element.may_wrap and element.has_article)
        has_most_content = has_story and 2 * element.plain_words > root.plain_words
        wraps_page = element.has_main or (has_most_content and element.tag != "header")
        element.furniture = element.parent.furniture or (
            element.furniture and not wraps_page
        )


def _mark_body(page: _PageParser) -> _Element | None:
    """Find, mark and return the main content element, or None if there is no candidate.

    Containers are scored by word count, weighted up inside a marked article and again for an h1.
    """
    word_counts, h1_containers = Counter(), set()
    for _, n_words, link_density, owner in page.blocks:
        if owner.furniture or link_density >= 0.5:
            continue
        container = owner.container
        # A div with direct text, or with a single block, counts as a paragraph of its parent.
        wraps_single_block = (
            container.n_blocks == 1 and container is not container.article
        )
        is_paragraph = container.tag == "div" and (
            owner is container or wraps_single_block
        )
        if is_paragraph and not container.has_headline:
            parent_container = container.parent.container
            container = (
                container if parent_container.tag in _ROOT_TAGS else parent_container
            )
        word_counts[container] += n_words
        if owner.tag == "h1":
            h1_containers.add(container)
    if not word_counts:
        return None

    def score_container(container: _Element) -> tuple[bool, bool, int]:
        article = container.article
        has_heading = container in h1_containers
        is_story = has_heading and word_counts[container] >= _STORY_WORD_THRESHOLD
        weight = (
            word_counts[container] * (4 if article else 1) * (4 if has_heading else 1)
        )
        return bool(article and article.has_headline), is_story, weight

    best = max(word_counts, key=score_container)
    body = _find_enclosing_post(best) or best.article or best
    body.in_body = True
    for element in page.elements[1:]:
        # An unmarked article may continue in sibling sections of the same kind.
        if body.kind and not best.article:
            element.in_body |= (
                element.parent is body.parent and element.kind == body.kind
            )
        # If the body is a root element, its child containers do not inherit the flag.
        inherits_body = (
            element.parent.tag not in _ROOT_TAGS or element.tag not in _CONTAINERS
        )
        element.in_body |= element.parent.in_body and inherits_body
    return body


def _extend_body(page: _PageParser, body: _Element, headline: _Element | None) -> None:
    """Extend the body with sections, from the headline onwards, that contain more of the article.

    A section qualifies if it contains the lead paragraph or its markup hints at content. Any other
    section must not follow unrelated text, and must be longer than a lead-only body, start with a
    subheading, or match the previous section's markup and the body's paragraph length.
    """
    body_stats = _ProseStats()
    body_stats.add(
        _prose_word_counts([block for block in page.blocks if block.owner.in_body])
    )
    prev = body
    contiguous = True
    started = headline is None
    reached_body = False
    for section, has_content_hint, blocks in _parts(page, body):
        candidates = [block for block in blocks if not block.owner.furniture]
        headline_idx = next(
            (i for i, block in enumerate(candidates) if block.owner is headline), None
        )
        reached_body |= section is body
        started |= reached_body or headline_idx is not None
        if section is body or not started:
            prev, contiguous = body, True
            continue
        candidates, stats = candidates[headline_idx:], _ProseStats()
        stats.add(word_counts := _prose_word_counts(candidates))
        same_markup = (section.tag, section.kind, section.parent) == (
            prev.tag,
            prev.kind,
            prev.parent,
        )
        if not word_counts or _is_listing(candidates):
            include = False
        elif headline_idx is not None:
            include = stats.words >= _PARAGRAPH_WORD_THRESHOLD
        elif stats.words < _STORY_WORD_THRESHOLD:
            include = section.named_text and same_markup
        else:
            follows_lead = (
                reached_body
                and body_stats.paragraphs < 2
                and stats.words > body_stats.words
            )
            has_heading = candidates[0].owner.tag in _HEADINGS
            continues_body = not prev.article and (
                has_heading or (same_markup and stats.reads_like(body_stats))
            )
            include = has_content_hint or (
                contiguous and (follows_lead or continues_body)
            )
        if include:
            for block in candidates:
                block.owner.in_body = True
            body_stats.add(word_counts)
            prev, contiguous = section, True
        else:
            n_paragraphs = sum(
                block.n_words >= _PARAGRAPH_WORD_THRESHOLD for block in blocks
            )
            contiguous &= n_paragraphs < 2 and stats.words < _STORY_WORD_THRESHOLD


def _parts(
    page: _PageParser, body: _Element
) -> list[tuple[_Element, bool, list[_TextBlock]]]:
    """Group consecutive blocks into sections: the body and the outermost containers beside it.

    Return each section's element, whether its markup hints at content, and its blocks.
    """
    body_path, element = set(), body
    while element:
        body_path.add(element)
        element = element.parent
    section_of = {}
    content_elements = set()
    sidebar_elements = set()
    for element in page.elements:
        is_section = element.parent in body_path and element.tag in _CONTAINERS
        section_of[element] = (
            element
            if element in body_path or is_section
            else section_of[element.parent]
        )
        if element in body_path:
            continue
        # A sidebar or form that lacks the body is not a page wrapper, so ignore its content hints.
        if element.may_wrap or element.parent in sidebar_elements:
            sidebar_elements.add(element)
        elif element.named_text or element.parent in content_elements:
            content_elements.add(element)
    groups = groupby(
        page.blocks,
        lambda block: body if block.owner.in_body else section_of[block.owner],
    )
    sections = []
    for section, group in groups:
        blocks = list(group)
        has_content_hint = any(
            block.owner in content_elements and not block.owner.furniture
            for block in blocks
        )
        sections.append((section, has_content_hint, blocks))
    return sections


@dataclass(slots=True)
class _ProseStats:
    words: int = 0
    squares: int = 0
    paragraphs: int = 0

    def add(self, word_counts: list[int]) -> None:
        for n_words in word_counts:
            self.words += n_words
            self.squares += n_words * n_words
            self.paragraphs += n_words >= _PARAGRAPH_WORD_THRESHOLD

    def reads_like(self, other: _ProseStats) -> bool:
        """Check for multiple paragraphs and a weighted mean block length within 2x of ``other``."""
        self_scaled = self.squares * other.words
        other_scaled = other.squares * self.words
        return self.paragraphs > 1 and max(self_scaled, other_scaled) <= 2 * min(
            self_scaled, other_scaled
        )


def _is_prose(block: _TextBlock) -> bool:
    return (
        block.links < 0.5
        and not block.owner.furniture
        and block.owner.tag not in _HEADINGS
    )


def _prose_word_counts(blocks: list[_TextBlock]) -> list[int]:
    return [block.n_words for block in blocks if _is_prose(block)]


def _is_listing(blocks: list[_TextBlock]) -> bool:
    """Detect teaser or comment lists, where most prose directly follows a linked title or name."""
    blocks_after_link = [
        block for prev, block in zip(blocks, blocks[1:]) if prev.links >= 0.5
    ]
    return 2 * len(_prose_word_counts(blocks_after_link)) > len(
        _prose_word_counts(blocks)
    )


def _find_enclosing_post(container: _Element) -> _Element | None:
    """Return the enclosing post with the headline, if the page marks only a broad main region."""
    region = container.article
    while region and region.tag != "article" and container is not region:
        if container.is_post and container.has_headline:
            return container
        container = container.parent
    return None


def _find_headline(page: _PageParser) -> _Element | None:
    preceding_h1, reached_body = None, False
    for *_, owner in page.blocks:
        reached_body |= owner.in_body
        if owner.tag == "h1" and not owner.furniture:
            if owner.in_body:
                return owner
            preceding_h1 = preceding_h1 if reached_body else owner
    return preceding_h1
