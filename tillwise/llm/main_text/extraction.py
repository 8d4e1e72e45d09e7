"""Extract the main content of each page using composite text density.

1. The *best candidate* is the container with the highest sum of child densities.
2. The *threshold* is the minimum density on the path from that candidate up to the body.
3. The selection is expanded along that path to include the headline, as well as siblings that continue the article if
   enough of them reach the threshold. Link lists inside the selection that fall below the threshold are removed.

An inline ad with no links, identifying name or label is kept, since it is indistinguishable from a caption. Pages are
processed independently, so there is no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from tillwise.llm.corpus import sanitize_text
from tillwise.llm.main_text.counts import (
    StatsByElement,
    ElementStats,
    is_declared,
    is_main,
    starts_with_heading,
    children_with_text,
    collect_subtrees,
)
from tillwise.llm.main_text.density import measure
from tillwise.llm.main_text.tree import (
    BLOCK_TAGS,
    CONTAINER_TAGS,
    HEADING_TAGS,
    PARAGRAPH_TAGS,
    Element,
    Page,
)

# Density sum multiplier, applied once per hint: being within article or main markup, and having an h1 child.
HINT_WEIGHT = 4
# Siblings are included if together they add at least this fraction of the best candidate's density sum.
MIN_SIBLING_RATIO = 0.2
# A block is a link list if more than this fraction of its characters is link text.
MAX_LINK_DENSITY = 0.7


def extract_main_text(
    pages: DataFrame, html_col: str = "html", text_col: str = "text"
) -> DataFrame:
    """Add ``text_col`` with each page's main content as plain text, replacing any existing column of that name.

    Character references are decoded, whitespace within a block is collapsed to a single space, and blocks are joined
    with newlines in document order. ``<br>`` ends a block. Pages that are null, empty or contain only boilerplate and
    links produce an empty string. If containers tie, the first is selected. Rows are processed independently, so ids
    and duplicates have no effect, and empty input produces empty output. Pages are never truncated; the parsed tree
    uses about a kilobyte per element.
    """

    def extract_batch(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            (extract_page_text(page.as_py()) for page in html_batch), pa.string()
        )

    return pages.withColumn(
        text_col, arrow_udf(extract_batch, "string")(sanitize_text(html_col))
    )


def extract_page_text(html: str) -> str:
    """Extract the main content of a single page. See ``extract_main_text`` for details."""
    page = Page(html)
    stats = measure(page)
    path = [_find_best_candidate(stats)]
    while path[-1].parent:
        path.append(path[-1].parent)
    threshold = min(stats[element].density for element in path)

    fragments: list[str | None] = []
    for root in sorted(
        _expand_candidate(path, stats, threshold), key=lambda element: element.start
    ):
        cursor = root.start
        for excluded in _find_excluded_elements(root, stats, threshold):
            fragments += page.pieces[cursor : excluded.start]
            cursor = excluded.end
        fragments += [*page.pieces[cursor : root.end], None]
    blocks = (
        "".join(group).split()
        for is_break, group in groupby(fragments, lambda fragment: fragment is None)
        if not is_break
    )
    return "\n".join(" ".join(words) for words in blocks if words)


def _find_best_candidate(stats: StatsByElement) -> Element:
    semantic_content = collect_subtrees(stats, is_declared)
    scores = {}
    for element, element_stats in stats.items():
        if element.tag in CONTAINER_TAGS or (
            element_stats.has_blocks and element.tag not in BLOCK_TAGS
        ):
            num_hints = (element in semantic_content) + any(
                child.tag == "h1" for child in element.children
            )
            scores[element] = element_stats.density_sum * HINT_WEIGHT**num_hints
    return max(scores, key=scores.get)


def _expand_candidate(
    path: list[Element], stats: StatsByElement, threshold: float
) -> set[Element]:
    """Return the subtree roots that make up the article. An ``<article>`` enclosing the candidate is selected whole."""
    if article := next((element for element in path if element.tag == "article"), None):
        has_heading = stats[article].has_title or starts_with_heading(article, stats)
        return {
            article,
            *(
                _find_lead_elements(article, stats)
                if article.parent.parent and not has_heading
                else ()
            ),
        }
    selected = {path[0]}
    min_density_sum = MIN_SIBLING_RATIO * stats[path[0]].density_sum
    for element in path[:-1]:
        if is_main(element):
            break
        siblings = [
            child
            for child in element.parent.children
            if child is not element and child in stats
        ]
        signature = _sibling_signature(element, stats)
        content_siblings = [
            other
            for other in siblings
            if other.tag in PARAGRAPH_TAGS
            or (signature and _sibling_signature(other, stats) == signature)
        ]
        if (
            sum(
                stats[sibling].density_sum
                for sibling in content_siblings
                if stats[sibling].density >= threshold
            )
            >= min_density_sum
        ):
            selected.update(content_siblings)
        if not stats[element].has_title:
            selected.update(_find_lead_elements(element, stats))
    return selected


def _sibling_signature(
    element: Element, stats: StatsByElement
) -> tuple[str, ...] | None:
    """Return a key for matching siblings that belong to the same article.

    A ``div`` without a class is ambiguous, so it only gets a key if it consists entirely of paragraphs.
    """
    if element.tag == "section":
        return (element.tag,)
    if class_name := element.attributes.get("class"):
        return element.tag, class_name
    child_tags = [child.tag for child in children_with_text(element, stats)]
    return (
        (element.tag,)
        if child_tags.count("p") > 1
        and PARAGRAPH_TAGS.issuperset(child_tags)
        and "h1" not in child_tags
        else None
    )


def _find_lead_elements(element: Element, stats: StatsByElement) -> list[Element]:
    """Return the siblings from the headline up to ``element``, or else a lower-level heading directly before it.

    A heading followed by a navigation menu is treated as the site name and excluded.
    """
    siblings, lead = element.parent.children, []
    for sibling in reversed(siblings[: siblings.index(element)]):
        if sibling.tag == "nav" or (
            sibling in stats and _is_link_list(sibling, stats[sibling])
        ):
            break
        if sibling in stats:
            lead.append(sibling)
            if stats[sibling].has_title:
                return lead
    follows_heading = lead and lead[0].tag in HEADING_TAGS and element.parent.parent
    return (
        lead[:1] if follows_heading and not starts_with_heading(element, stats) else []
    )


def _is_link_list(element: Element, element_stats: ElementStats) -> bool:
    is_group = element.tag in ("ul", "ol") or (
        element.tag in CONTAINER_TAGS and element.tag != "td"
    )
    return (
        is_group
        and element_stats.link_chars > MAX_LINK_DENSITY * element_stats.chars
        and not (element_stats.has_title and element_stats.links == 1)
    )


def _find_excluded_elements(
    root: Element, stats: StatsByElement, threshold: float
) -> list[Element]:
    """Return the outermost elements to exclude from a selected subtree, in document order."""

    def is_excluded(element: Element) -> bool:
        element_stats = stats.get(element)
        return element_stats is None or (
            _is_link_list(element, element_stats)
            and (element is root or element_stats.density < threshold)
        )

    excluded = []
    stack = [root]
    orphaned_headings = set()
    seen_text = False
    while stack:
        element = stack.pop()
        if is_excluded(element) or (seen_text and element in orphaned_headings):
            excluded.append(element)
            continue
        seen_text |= element.own_chars > 0
        stack += reversed(element.children)
        if element.tag in CONTAINER_TAGS and not element.own_chars:
            orphaned_headings.add(_find_orphaned_heading(element, stats, is_excluded))
    return excluded


def _find_orphaned_heading(
    container: Element, stats: StatsByElement, is_excluded: Callable[[Element], bool]
) -> Element | None:
    """Return the container's last heading if only link lists follow it, or if boilerplate removal left nothing else."""
    children = children_with_text(container, stats)
    retained = [child for child in children if not is_excluded(child)]
    if not retained or retained[-1].tag not in HEADING_TAGS - {"h1"}:
        return None
    boilerplate = [
        child
        for child in container.children
        if child not in stats and child.tag in BLOCK_TAGS
    ]
    return (
        retained[-1]
        if children[-1] is not retained[-1]
        or (len(retained) == 1 and len(boilerplate) > 1)
        else None
    )
