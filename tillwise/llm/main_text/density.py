"""Composite text density.

See Sun, Song and Liao, "DOM Based Content Extraction via Text Density" (SIGIR 2011). Article content has many
characters per tag and little link text. So do reader comments and cookie notices, so density alone cannot separate
them from the article. Boilerplate detected by the ``furniture`` module is excluded from the statistics.
"""

from __future__ import annotations

import math
import re

from tillwise.llm.main_text.counts import (
    StatsByElement,
    ElementStats,
    count,
    is_link,
    collect_subtrees,
)
from tillwise.llm.main_text.furniture import find_boilerplate
from tillwise.llm.main_text.tree import HIDDEN_TAGS, Element, Page

_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


def composite_density(stats: ElementStats, page_link_density: float) -> float:
    """Return characters per tag, scaled by a log factor that is 0 when all text and tags are links.

    Zero counts are treated as 1 to avoid division by zero.
    """
    chars = stats.chars
    link_chars = stats.link_chars or 1
    tags = stats.tags or 1
    links = stats.links or 1
    if not chars:
        return 0.0
    base = math.log(
        chars / (chars - stats.link_chars or 1) * link_chars
        + page_link_density * chars
        + math.e
    )
    return chars / tags * math.log(chars / link_chars * tags / links, base)


def measure(page: Page) -> StatsByElement:
    """Compute statistics and densities for each element in document order, skipping hidden and boilerplate subtrees."""
    hidden = collect_subtrees(page.elements, _is_hidden)
    visible_stats = count(element for element in page.elements if element not in hidden)
    page_stats = visible_stats[page.elements[0]]
    link_density = page_stats.link_chars / (page_stats.chars or 1)
    boilerplate = find_boilerplate(page, visible_stats)
    stats = count(element for element in visible_stats if element not in boilerplate)
    for element, element_stats in reversed(stats.items()):
        # Treat direct text and inline elements as one extra child: an implicit paragraph with no tag of its own.
        inline_stats = ElementStats(element.own_chars)
        for child in filter(stats.__contains__, element.children):
            if stats[child].has_blocks:
                element_stats.density_sum += stats[child].density
            else:
                inline_stats.add(stats[child], is_link(child))
        element_stats.density = composite_density(element_stats, link_density)
        element_stats.density_sum += composite_density(inline_stats, link_density)
    return stats


def _is_hidden(element: Element) -> bool:
    attrs = element.attributes
    hidden = (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or _HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))
    )
    return element.tag in HIDDEN_TAGS or bool(hidden)
