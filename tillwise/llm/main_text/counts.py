"""Per-element subtree statistics: character, tag and link counts, and flags for the element types present."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from tillwise.llm.main_text.tree import BLOCK_TAGS, HEADING_TAGS, Element


@dataclass
class ElementStats:
    """Statistics for an element's subtree. ``density_sum`` is the sum of its children's ``density`` values."""

    chars: int = 0
    link_chars: int = 0
    tags: int = 0
    links: int = 0
    has_blocks: bool = False
    has_title: bool = False
    has_main: bool = False
    has_signature: bool = False
    density: float = 0.0
    density_sum: float = 0.0

    def add(self, child: ElementStats, is_link: bool) -> None:
        self.chars += child.chars
        self.link_chars += child.link_chars
        self.tags += child.tags + 1
        self.links += child.links + is_link
        self.has_blocks |= child.has_blocks
        self.has_title |= child.has_title
        self.has_main |= child.has_main
        self.has_signature |= child.has_signature


StatsByElement = dict[Element, ElementStats]


def count(elements: Iterable[Element]) -> StatsByElement:
    """Compute subtree statistics for ``elements``, which must be in document order and include every parent."""
    stats = {
        element: ElementStats(element.own_chars, has_blocks=element.tag in BLOCK_TAGS)
        for element in elements
    }
    for element, element_stats in reversed(stats.items()):
        element_stats.has_title |= element.tag == "h1"
        element_stats.has_main |= is_main(element) or (
            element.tag == "article" and element_stats.has_title
        )
        element_stats.has_signature |= element.tag in ("cite", "time")
        if is_link(element):
            element_stats.link_chars = element_stats.chars
        if element.parent:
            stats[element.parent].add(element_stats, is_link(element))
    return stats


def collect_subtrees(
    elements: Iterable[Element], is_root: Callable[[Element], object]
) -> set[Element]:
    """Return the elements matching ``is_root`` and all their descendants. Parents must precede their children."""
    collected = set()
    for element in elements:
        if element.parent in collected or is_root(element):
            collected.add(element)
    return collected


def children_with_text(element: Element, stats: StatsByElement) -> list[Element]:
    """Return the children that contain text."""
    return [
        child for child in element.children if child in stats and stats[child].chars
    ]


def starts_with_heading(element: Element, stats: StatsByElement) -> bool:
    while (
        element.tag not in HEADING_TAGS
        and not element.own_chars
        and (children := children_with_text(element, stats))
    ):
        element = children[0]
    return element.tag in HEADING_TAGS


def is_main(element: Element) -> bool:
    return element.tag == "main" or element.attributes.get("role") == "main"


def is_declared(element: Element) -> bool:
    return (
        element.tag == "article"
        or is_main(element)
        or has_itemprop(element, "articleBody")
    )


def has_itemprop(element: Element, name: str) -> bool:
    """Return whether the element has the given schema.org microdata property."""
    return name in element.attributes.get("itemprop", "").split()


def is_link(element: Element) -> bool:
    return element.tag == "a" and "href" in element.attributes
