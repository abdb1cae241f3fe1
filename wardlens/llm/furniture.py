"""Detect HTML boilerplate (navigation, ads and comments) from tags, ARIA roles, classes and ids."""

import re
from collections import defaultdict

from wardlens.llm.html_tree import HEADING_TAGS, Element, HtmlTree

# Tags, ARIA roles and class/id keywords that identify boilerplate, comments and article content.
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas datalist dialog footer label menu nav object search select svg template video".split()
)
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split()
)
BOILERPLATE_WORDS = frozenset(
    """ad ads adsense advert advertisement advertising adverts aside banner breadcrumb breadcrumbs consent cookie
    cookies copyright disclaimer foot footer gdpr header login masthead menu modal nav navbar navigation newsletter
    notice overlay pager pagination paywall popup promo recommended related share sharing side sidebar signup social
    sponsor sponsored subscribe toolbar topbar widget""".split()
)
COMMENT_WORDS = frozenset(
    "comment commentlist comments discussion disqus replies reply respond responses".split()
)
ARTICLE_WORDS = frozenset("article body content entry main post story text".split())

# Classes such as "has-sidebar" or "tag-cookies" describe the surrounding layout or topic, not the element's role.
_DESCRIPTIVE_CLASS = re.compile(
    r"(?<![a-zA-Z])(?:has|no|with|without)[-_]\S*|(?<!\S)(?:category|tag)-\S*"
)
_COMMENT_HEADING = re.compile(
    r"[\W\d]*+(readers?'? |user )?(comments?|replies|responses|kommentare|commentaires|comentarios)[\W\d]*+",
    re.IGNORECASE,
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# Minimum text outside its nested articles for an <article> to count as content rather than a listing.
_MIN_OWN_PROSE_CHARS = 100


def get_class_and_id_words(element: Element) -> set[str]:
    """Return the lowercase words in the class and id. Headings are skipped, as their ids usually repeat their text."""
    if not element.attributes or element.tag in HEADING_TAGS:
        return set()
    names = _DESCRIPTIVE_CLASS.sub(
        "", f"{element.attributes.get('class', '')} {element.attributes.get('id', '')}"
    )
    return {word.lower() for word in _NAME_WORD.findall(names)}


def has_tag_or_role(element: Element, *names: str) -> bool:
    """Return whether the element's tag or ARIA role is one of ``names``."""
    return element.tag in names or element.attributes.get("role") in names


def find_boilerplate(tree: HtmlTree) -> list[bool]:
    """Return a mask of the boilerplate elements and their descendants.

    Some pages wrap their whole layout in a form or an element with a boilerplate-like class or id. These
    wrappers are recognized by containing most of the text, along with a main heading or an article.
    """
    char_counts = tree.totals((run.element, len(run.text.strip())) for run in tree.runs)
    landmarks = tree.totals(
        enumerate(
            has_tag_or_role(element, "h1", "article", "main")
            for element in tree.elements
        )
    )
    comment_indices = _find_unmarked_comments(tree, char_counts)
    is_boilerplate = [False]
    in_article = [False]
    for index, element in enumerate(tree.elements[1:], start=1):
        names = get_class_and_id_words(element) | {element.tag}
        is_article = has_tag_or_role(element, "article", "main")
        if in_article[element.parent] and landmarks[index]:
            # Keep an article's own header, since it contains the title.
            names.discard("header")
        is_page_wrapper = 2 * char_counts[index] > char_counts[0] and landmarks[index]
        is_boilerplate.append(
            is_boilerplate[element.parent]
            or _is_definite_boilerplate(element)
            or index in comment_indices
            or (bool(names & COMMENT_WORDS) and not (is_page_wrapper and is_article))
            or (
                bool(names & BOILERPLATE_WORDS or element.tag == "form")
                and not is_page_wrapper
            )
        )
        in_article.append(in_article[element.parent] or is_article)
    return is_boilerplate


def _find_unmarked_comments(tree: HtmlTree, char_counts: list[int]) -> set[int]:
    """Find containers that start with a heading like "3 comments", and articles nested in one with its own prose."""
    blocks = ((tree.elements[run.element].block, run.text) for run in tree.runs)
    subheading_tags = HEADING_TAGS - {"h1"}
    headings = (
        (block, text)
        for block, text in blocks
        if tree.elements[block].tag in subheading_tags
    )
    leading_headings = (
        (block - 1, text)
        for block, text in headings
        if 0 < tree.container(block) == block - 1
    )
    comment_indices = {
        container
        for container, text in leading_headings
        if _COMMENT_HEADING.fullmatch(text)
    }

    outermost_article = [0]
    nested_articles = defaultdict(list)
    for index, element in enumerate(tree.elements[1:], start=1):
        outermost_article.append(
            outermost_article[element.parent] or index * (element.tag == "article")
        )
        if element.tag == "article" and outermost_article[index] != index:
            nested_articles[outermost_article[index]].append(index)
    for outer_index, inner_indices in nested_articles.items():
        if (
            char_counts[outer_index]
            - sum(char_counts[index] for index in inner_indices)
            >= _MIN_OWN_PROSE_CHARS
        ):
            comment_indices.update(inner_indices)
    return comment_indices


def _is_definite_boilerplate(element: Element) -> bool:
    attributes = element.attributes
    return element.tag in BOILERPLATE_TAGS or bool(
        attributes
        and (
            "hidden" in attributes
            or attributes.get("aria-hidden") == "true"
            or attributes.get("role") in BOILERPLATE_ROLES
            or _HIDDEN_STYLE.search(attributes.get("style", ""))
        )
    )
