"""Markup-based heuristics for separating article content from page boilerplate."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

from yardlake.llm.dom import Element, Page, TextBlock

# Tags, and keywords in a class, id or role, that mark an element as boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies footer header masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo related replies reply share sidebar "
    "social sponsor sponsored subscribe widget".split()
)
# Keywords that distinguish an article header from the site header, as in "entry-header".
ARTICLE_NAMES = frozenset("article entry post story".split())


def candidates(page: Page) -> tuple[list[TextBlock], bool]:
    """Return the non-boilerplate blocks and whether they were restricted to ``article`` elements.

    An ``article`` element is used only if it contains the headline or most of the text, because
    teasers often use the same tag.
    """
    boilerplate = set()
    article_of = {}
    layout_wrappers = _find_layout_wrappers(page)
    for element in page.elements[1:]:
        article = article_of.get(element.parent)
        is_boilerplate = (
            _is_boilerplate(element, article is not None)
            and element not in layout_wrappers
        )
        if is_boilerplate or element.parent in boilerplate:
            boilerplate.add(element)
        elif article or element.tag == "article":
            article_of[element] = article or element
    blocks = [block for block in page.blocks if block.element not in boilerplate]
    article_blocks = [block for block in blocks if block.element in article_of]
    if with_headline := {
        article_of[block.element]
        for block in article_blocks
        if block.element.tag == "h1"
    }:
        return [
            block
            for block in article_blocks
            if article_of[block.element] in with_headline
        ], True
    return (
        (article_blocks, True)
        if 2 * _count_chars(article_blocks) > _count_chars(blocks)
        else (blocks, False)
    )


def records(page: Page) -> Iterator[Element]:
    """Yield small multi-field elements that repeat among siblings, such as comments and teasers."""
    text_elements = {block.element for block in page.blocks}
    for parent in page.elements:
        items = [
            child
            for child in parent.children
            if len(child.shape.children) + (child in text_elements) > 1
            and (child.tag == "div" or (child.tag == "li" and child.names))
            and not any(
                node.children or node.tag in ("h1", "h2", "h3")
                for node in child.children
            )
        ]
        if len(items) > 1:
            shape_counts = Counter(item.shape for item in items)
            yield from (item for item in items if shape_counts[item.shape] > 1)


def find_containers(page: Page) -> dict[Element, Element]:
    """Map each element to its nearest non-repeating container, which could hold an article."""
    containers = {page.elements[0]: page.elements[0]}
    for parent in page.elements:
        if parent.children:
            counts = Counter(map(_element_signature, parent.children))
            for child in parent.children:
                is_container = (
                    child.tag in ("article", "div", "main", "td")
                    and counts[_element_signature(child)] == 1
                )
                containers[child] = child if is_container else containers[parent]
    return containers


def _element_signature(element: Element) -> object:
    """Return the element's label, or its shape if it has neither a class nor an id."""
    return element.shape if element.label.endswith(".") else element.label


def _is_boilerplate(element: Element, in_article: bool) -> bool:
    """Return whether the element's markup identifies it as boilerplate.

    An article's own header is kept because it holds the headline. Nested articles are treated as
    comments.
    """
    markers = (element.names & BOILERPLATE_NAMES) | ({element.tag} & BOILERPLATE_TAGS)
    if markers == {"header"}:
        in_main = any(ancestor.tag == "main" for ancestor in element.lineage())
        return not (in_article or in_main or element.names & ARTICLE_NAMES)
    return bool(markers) or (in_article and element.tag == "article")


def _find_layout_wrappers(page: Page) -> set[Element]:
    """Return the elements that contain an ``h1`` or ``main`` and most of the page's text.

    These are treated as layout wrappers even if their names suggest boilerplate.
    """
    landmarks = [element for element in page.elements if element.tag in ("h1", "main")]
    ancestors = {element for landmark in landmarks for element in landmark.lineage()}
    char_counts = Counter()
    for block in page.blocks:
        char_counts[block.element] += len(block.text)
    for element in page.elements[:0:-1]:
        char_counts[element.parent] += char_counts[element]
    return {
        element
        for element in ancestors
        if 2 * char_counts[element] > char_counts[page.elements[0]]
    }


def _count_chars(blocks: Iterable[TextBlock]) -> int:
    return sum(len(block.text) for block in blocks)
