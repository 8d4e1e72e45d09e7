"""Detect boilerplate: the parts of a page that are not main content, regardless of their text density.

Detection uses three signals: *markup* such as tags, roles and class names, short visible *labels*, and series of
*posts* that each start with a byline. Timestamped entries after an introduction, as in a live blog, look the same as
such a series and are also removed unless their microdata identifies them.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

from tillwise.llm.main_text.counts import (
    StatsByElement,
    ElementStats,
    has_itemprop,
    is_declared,
    starts_with_heading,
    children_with_text,
    collect_subtrees,
)
from tillwise.llm.main_text.tree import CONTAINER_TAGS, HEADING_TAGS, Element, Page

# Tags, ARIA roles and class name or id tokens that indicate boilerplate.
BOILERPLATE_TAGS = frozenset("aside footer form header menu nav".split())
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
BOILERPLATE_WORDS = frozenset(
    """ad ads aside banner consent copyright disqus gdpr header login masthead modal nav navbar navigation notice pager
    pagination popup promo recommended related replies reply respond share sharing signup social subscribe toolbar
    topbar topnav""".split()
)
# These also match within longer tokens, such as "commentlist".
BOILERPLATE_STEMS = re.compile(
    "^ad(?:box|sby|slot|unit)|advert|breadcrumb|comment(?!ar)|cookie|footer|menu|newsletter|sidebar|sponsor"
)
ARTICLE_WORDS = frozenset("article entry post story".split())

# English, French, German and Spanish labels for ads and for sections that follow an article.
AD_LABEL_PATTERN = re.compile(
    r"(?:advertisement|anzeige|publicidad|publicité|sponsored(?: content)?|werbung) ?:?"
)
TRAILING_LABEL_PATTERN = re.compile(
    r"(?:\d+ )?(?:comentarios?|commentaires?|(?:reader )?comments?|kommentare?|replies)(?: \(\d+\))? ?:?"
    r"|\d+ responses?|leave a (?:comment|reply)|related (?:articles|posts|stories)|you (?:may|might) also like"
)
# Maximum label length, maximum byline length, and minimum number of posts in a series.
LABEL_CHARS = 24
BYLINE_CHARS = 80
SERIES_POSTS = 3

# Modifier classes such as "has-sidebar", "tag-cookies" and "comments-open" do not describe the element's role.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"(?<![A-Za-z])(?:(?:category|has|no|tag|with|without)[-_]|comments[-_](?:closed|open)|content[-_]sidebar[-_])\S*"
)
_AD_ATTRIBUTE_PATTERN = re.compile("data-ad(?:-?(?:client|slot|unit))?")
_NAME_TOKEN_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_GROUP_TAGS = CONTAINER_TAGS | {"ol", "ul"}


def find_boilerplate(page: Page, stats: StatsByElement) -> set[Element]:
    """Return the boilerplate elements in ``stats``, including their descendants."""
    boilerplate = collect_subtrees(
        stats,
        {
            *_find_named_boilerplate(stats),
            *_find_ads(stats),
            *_find_labeled_boilerplate(page, stats),
        }.__contains__,
    )
    posts = set(_find_comments_and_teasers(stats, boilerplate))
    return (
        boilerplate | collect_subtrees(stats, posts.__contains__)
        if posts
        else boilerplate
    )


def _tokenize_names(element: Element) -> set[str]:
    names = " ".join(
        element.attributes.get(attr, "") for attr in ("class", "id", "itemprop")
    )
    return {
        token.lower()
        for token in _NAME_TOKEN_PATTERN.findall(_MODIFIER_CLASS_PATTERN.sub("", names))
    }


def _find_named_boilerplate(stats: StatsByElement) -> Iterator[Element]:
    """Find elements whose markup indicates boilerplate, except for the article's own header and wrappers.

    An untitled ``article`` nested in a titled one is treated as a comment.
    """
    page_stats = next(iter(stats.values()))
    in_code = collect_subtrees(stats, lambda element: element.tag in ("pre", "code"))
    # Skip headings, whose ids mirror their text, and code blocks, whose classes are for syntax highlighting.
    candidates = (
        element
        for element in stats
        if element.attributes and element.tag not in HEADING_TAGS
    )
    tokens = defaultdict(
        set,
        {
            element: _tokenize_names(element)
            for element in candidates
            if element not in in_code
        },
    )
    in_article = collect_subtrees(
        stats, lambda element: is_declared(element) or tokens[element] & ARTICLE_WORDS
    )
    in_titled_article = collect_subtrees(
        stats, lambda element: element.tag == "article" and stats[element].has_title
    )
    header_exempt = in_article | _find_headline_wrappers(stats)

    def has_boilerplate_marker(element: Element) -> bool:
        markers = {
            token
            for token in tokens[element]
            if token in BOILERPLATE_WORDS or BOILERPLATE_STEMS.search(token)
        }
        markers |= ({element.tag} & BOILERPLATE_TAGS) | (
            {element.attributes.get("role")} & BOILERPLATE_ROLES
        )
        is_comment = (
            element.tag == "article"
            and element in in_titled_article
            and not stats[element].has_title
        )
        return is_comment or bool(
            markers - {"header"} if element in header_exempt else markers
        )

    def wraps_article(element: Element, element_stats: ElementStats) -> bool:
        has_most_text = (
            2 * (element_stats.chars - element_stats.link_chars)
            > page_stats.chars - page_stats.link_chars
        )
        is_whole_page_form = element.tag == "form" and (
            element_stats.has_title or element_stats.links > 1
        )
        may_wrap = is_whole_page_form or (
            element_stats.has_title and element.tag not in BOILERPLATE_TAGS
        )
        return element_stats.has_main or (
            has_most_text
            and may_wrap
            and (element in in_article or not page_stats.has_main)
        )

    return (
        element
        for element, element_stats in stats.items()
        if has_boilerplate_marker(element) and not wraps_article(element, element_stats)
    )


def _find_ads(stats: StatsByElement) -> Iterator[Element]:
    """Adverts that are declared to machines: to screen readers, to an advert server, or to search engines.

    A sponsored link within a sentence is part of the article. Only a block that is nothing but that link goes.
    """
    page_stats = next(iter(stats.values()))
    for element, element_stats in stats.items():
        attrs = element.attributes
        if (
            not attrs
            or element_stats.has_title
            or 2 * element_stats.chars > page_stats.chars
        ):
            continue
        if AD_LABEL_PATTERN.fullmatch(attrs.get("aria-label", "").lower()) or any(
            map(_AD_ATTRIBUTE_PATTERN.fullmatch, attrs)
        ):
            yield element
        elif (
            element_stats.chars
            and "sponsored" in attrs.get("rel", "").lower().split()
            and element.tag == "a"
        ):
            while (
                not stats[element].has_blocks
                and stats[element.parent].chars == element_stats.chars
            ):
                element = element.parent
            if stats[element].has_blocks:
                yield element


def _find_headline_wrappers(stats: StatsByElement) -> set[Element]:
    """Return the page's last ``h1`` and its wrappers, if a menu precedes it and body text without a heading follows.

    These conditions rule out a site name, which either comes first on the page or is followed by a menu or by the
    article's own heading.
    """
    title = next((element for element in reversed(stats) if element.tag == "h1"), None)
    if not title or stats[title].links:
        return set()
    wrappers = [title]
    while (
        wrappers[-1].parent.parent
        and stats[wrappers[-1].parent].chars == stats[title].chars
    ):
        wrappers.append(wrappers[-1].parent)
    next_sibling = next(
        (
            child
            for child in children_with_text(wrappers[-1].parent, stats)
            if child.start >= title.end
        ),
        None,
    )
    precedes_body_text = (
        next_sibling
        and 2 * stats[next_sibling].link_chars < stats[next_sibling].chars
        and not starts_with_heading(next_sibling, stats)
    )
    follows_menu = any(
        element_stats.links > 1 and element.end <= title.start
        for element, element_stats in stats.items()
    )
    return (
        set(wrappers)
        if precedes_body_text and follows_menu and wrappers[-1].parent.parent
        else set()
    )


def _find_labeled_boilerplate(page: Page, stats: StatsByElement) -> Iterator[Element]:
    """Find labels such as "Advertisement" and "12 comments", along with the content they introduce."""
    labels = _find_labels(page, stats)
    page_stats = next(iter(stats.values()))
    for parent in {label.parent for label in labels}:
        children = children_with_text(parent, stats)
        ad_labels = [
            child
            for child in children
            if child.tag not in HEADING_TAGS
            and AD_LABEL_PATTERN.fullmatch(labels.get(child, ""))
        ]
        is_ad_container = (
            ad_labels[:1] == children[:1]
            and len(children) <= 3
            and 2 * stats[parent].chars < page_stats.chars
        )
        yield from (
            [parent] if is_ad_container and not stats[parent].has_title else ad_labels
        )
        yield from _find_trailing_sections(children, labels)


def _find_labels(page: Page, stats: StatsByElement) -> dict[Element, str]:
    """Map each container child that consists only of a label to its lowercased text."""
    labels = {}
    for element, element_stats in stats.items():
        if 0 < element.own_chars and element_stats.chars <= LABEL_CHARS:
            text = " ".join(
                "".join(filter(None, page.pieces[element.start : element.end]))
                .lower()
                .split()
            )
            if AD_LABEL_PATTERN.fullmatch(text) or TRAILING_LABEL_PATTERN.fullmatch(
                text
            ):
                while (
                    element.parent
                    and stats[element.parent].chars == element_stats.chars
                ):
                    element = element.parent
                is_plain_text = not (
                    stats[element].has_title or stats[element].link_chars
                )
                if (
                    is_plain_text
                    and element.parent
                    and element.parent.tag in CONTAINER_TAGS
                    and not element.parent.own_chars
                ):
                    labels[element] = text
    return labels


def _find_trailing_sections(
    children: list[Element], labels: dict[Element, str]
) -> Iterator[Element]:
    """Find sections at the end of a container whose heading matches ``TRAILING_LABEL_PATTERN``.

    An article may itself end with paragraphs under "Comments", so those are removed only if the heading has a count.
    """
    section_body: list[Element] = []
    for child in reversed(children):
        if child.tag not in HEADING_TAGS:
            section_body.append(child)
            continue
        label = labels.get(child, "")
        is_removable = any(map(str.isdigit, label)) or all(
            element.tag in _GROUP_TAGS for element in section_body
        )
        if not (TRAILING_LABEL_PATTERN.fullmatch(label) and is_removable):
            return
        yield from (child, *section_body)
        section_body = []


def _find_comments_and_teasers(
    stats: StatsByElement, known_boilerplate: set[Element]
) -> Iterator[Element]:
    """Find series of comments or teasers. A series with no body text before it is kept as main content, as in a forum."""
    paragraphs = (
        element
        for element in stats
        if element.tag == "p"
        and stats[element].chars
        and element not in known_boilerplate
    )
    first_paragraph = next(paragraphs, None)
    for parent in stats if first_paragraph else ():
        if len(parent.children) >= SERIES_POSTS and parent not in known_boilerplate:
            children = [
                child
                for child in children_with_text(parent, stats)
                if child.start >= first_paragraph.end
            ]
            posts = [child for child in children if _is_comment_or_teaser(child, stats)]
            if len(posts) >= SERIES_POSTS and not any(
                _is_comment_or_teaser(child, stats)
                for child in _find_child_containing(first_paragraph, parent)
            ):
                tag_counts = Counter(child.tag for child in children)
                yield from (
                    post for post in posts if 2 * len(posts) > tag_counts[post.tag]
                )


def _find_child_containing(element: Element, ancestor: Element) -> Iterator[Element]:
    """Yield the child of ``ancestor`` that contains ``element``, if any."""
    return (
        child for child in ancestor.children if child.start <= element.start < child.end
    )


def _is_comment_or_teaser(element: Element, stats: StatsByElement) -> bool:
    """Return whether the element looks like a comment or a teaser.

    A comment starts with a short byline containing a date, author name or author link. A teaser starts with a link.
    """
    if element.tag not in ("article", "div", "li") or stats[element].has_title:
        return False
    if has_itemprop(element, "liveBlogUpdate"):
        return False
    children = children_with_text(element, stats)
    if (
        len(children) < 2
        or element.own_chars
        or not any(stats[child].has_blocks for child in children)
    ):
        return False
    byline_stats = stats[children[0]]
    if starts_with_heading(element, stats):
        return (
            element.tag == "article" and byline_stats.link_chars == byline_stats.chars
        )
    has_author_link = (
        element.tag != "li" and 3 * byline_stats.link_chars >= byline_stats.chars
    )
    return byline_stats.chars <= BYLINE_CHARS and (
        byline_stats.has_signature or has_author_link
    )
