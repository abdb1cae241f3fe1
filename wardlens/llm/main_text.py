"""Extract the main text of web pages by scoring their element trees.

Elements marked as boilerplate (menus, footers, ads, comments) are removed first. Each remaining
paragraph is scored by its length and comma count, and the score is propagated to its ancestors with
decreasing weight. A container's score is discounted by its link density. The highest-scoring
container is selected, along with any siblings that appear to be part of the same content.
"""

from collections.abc import Sequence
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from wardlens.llm import tasks
from wardlens.llm.furniture import (
    ARTICLE_WORDS,
    find_boilerplate,
    has_tag_or_role,
    get_class_and_id_words,
)
from wardlens.llm.html_tree import HEADING_TAGS, HtmlTree

PARAGRAPH_TAGS = HEADING_TAGS | frozenset(
    "address blockquote caption dd dt figcaption li p pre summary".split()
)
PROSE_TAGS = PARAGRAPH_TAGS | frozenset("dl figure ol table ul".split())
LIST_TAGS = frozenset("div ol section table ul".split())
COMMAS = ",，、،"

# Fraction of a paragraph's points given to its container, the container's parent, and so on.
ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
FULL_PARAGRAPH_CHARS = 25
CHARS_PER_POINT = 100
MAX_LENGTH_POINTS = 3

# Bonus for a container whose tag, role, class or id marks it as the article.
ARTICLE_BONUS = 25

# A sibling needs SIBLING_SHARE of the best container's points. Without a matching tag and class, it also
# needs half of those points or SIBLING_POINTS, whichever is lower.
SIBLING_SHARE, SIBLING_POINTS = 0.2, 10

# Link densities above which part of an article is treated as a menu, and a container is ruled out as the article.
MENU_LINK_DENSITY, MAX_LINK_DENSITY = 0.5, 0.9


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add a ``text`` column with the main text of each full ``html`` page, overwriting any existing one.

    Character references are decoded, whitespace is collapsed, and blocks are joined with spaces in
    document order. Pages that are null, empty or all boilerplate yield an empty string. Ties go to the
    first container. All rows, including duplicates, and all other columns are preserved.
    """
    return pages.withColumn(
        "text",
        tasks.make_text_udf(pages.sparkSession, _extract_batch_texts, "string")("html"),
    )


def extract_page_text(page: str) -> str:
    return _ScoredPage(HtmlTree(page.removeprefix("\N{BYTE ORDER MARK}"))).text()


def _extract_batch_texts(pages: Sequence[bytes]) -> pa.Array:
    return pa.array(
        [extract_page_text(page.decode(errors="replace")) for page in pages],
        pa.string(),
    )


class _Paragraph(NamedTuple):
    block: int
    text: str
    link_chars: int

    @property
    def points(self) -> float:
        """Score from length and comma count. Short fragments are down-weighted so they only decide as a last resort."""
        length = len(self.text)
        points = (
            1
            + sum(map(self.text.count, COMMAS))
            + min(length // CHARS_PER_POINT, MAX_LENGTH_POINTS)
        )
        return points * min(length / FULL_PARAGRAPH_CHARS, 1) ** 2


def _extract_paragraphs(tree: HtmlTree) -> list[_Paragraph]:
    paragraphs = []
    is_boilerplate = find_boilerplate(tree)
    for _, line in groupby(
        (run for run in tree.runs if not is_boilerplate[run.element]),
        attrgetter("line"),
    ):
        runs = list(line)
        if text := " ".join("".join(run.text for run in runs).split()):
            link_chars = sum(
                len(" ".join(run.text.split()))
                for run in runs
                if tree.elements[run.element].in_link
            )
            paragraphs.append(
                _Paragraph(tree.elements[runs[0].element].block, text, link_chars)
            )
    return paragraphs


class _ScoredPage:
    """Content scores for a page, stored in lists indexed by element.

    An element's ``wrapper`` is its outermost container with no additional text, or the element itself.
    A wrapper's ``own_points`` exclude points propagated from smaller nested containers.
    """

    def __init__(self, tree: HtmlTree):
        self.tree = tree
        self.elements = tree.elements
        self.paragraphs = _extract_paragraphs(tree)
        char_counts = tree.totals(
            (paragraph.block, len(paragraph.text)) for paragraph in self.paragraphs
        )
        link_chars = tree.totals(
            (paragraph.block, paragraph.link_chars) for paragraph in self.paragraphs
        )
        self.link_density = [
            min(linked / length, 1) if length else 1
            for linked, length in zip(link_chars, char_counts)
        ]

        self.wrapper = [0]
        for index in range(1, len(char_counts)):
            container = tree.container(index)
            self.wrapper.append(
                self.wrapper[container]
                if char_counts[container] == char_counts[index]
                else index
            )

        self.points = [0.0] * len(char_counts)
        self.own_points = [0.0] * len(char_counts)
        for paragraph in self.paragraphs:
            self._pass_up(paragraph)

    def text(self) -> str:
        best_index = max(range(len(self.elements)), key=self._score)
        if not self._score(best_index):
            return ""
        article_index = self._whole_article(best_index)
        selected = {
            best_index,
            article_index,
            *self._siblings(article_index, best_index),
        }
        is_content = [0 in selected]
        for index, element in enumerate(self.elements[1:], start=1):
            is_menu = (
                element.tag in LIST_TAGS
                and self.link_density[index] > MENU_LINK_DENSITY
            )
            is_content.append(
                index in selected or (is_content[element.parent] and not is_menu)
            )
        return " ".join(
            paragraph.text
            for paragraph in self.paragraphs
            if is_content[paragraph.block]
        )

    def _pass_up(self, paragraph: _Paragraph) -> None:
        """Propagate a paragraph's points to its ancestors. Text without a paragraph tag starts from its own block."""
        has_paragraph_tag = self.elements[paragraph.block].tag in PARAGRAPH_TAGS
        points = paragraph.points
        ancestor = (
            self.tree.container(paragraph.block)
            if has_paragraph_tag
            else paragraph.block
        )
        self.own_points[self.wrapper[ancestor]] += points * (
            1 - self.link_density[ancestor]
        )
        for weight in ANCESTOR_WEIGHTS:
            self.points[ancestor] += points * weight * (1 - self.link_density[ancestor])
            if not ancestor:
                break
            ancestor = self.tree.container(ancestor)

    def _score(self, index: int) -> float:
        """Score an element. Layout wrappers also use names like "main", so that bonus scales with ``own_points``."""
        points = self.points[index]
        density = self.link_density[index]
        if not points or density > MAX_LINK_DENSITY:
            return 0.0
        bonus_weight = has_tag_or_role(self.elements[index], "article")
        bonus_weight += self._is_named(index) * min(
            self.own_points[self.wrapper[index]] / points, 1
        )
        return points + ARTICLE_BONUS * bonus_weight * (1 - density)

    def _is_named(self, index: int) -> bool:
        return has_tag_or_role(self.elements[index], "main") or bool(
            get_class_and_id_words(self.elements[index]) & ARTICLE_WORDS
        )

    def _whole_article(self, best_index: int) -> int:
        """Return the article enclosing the best container, falling back to the container's outermost wrapper."""
        ancestor = best_index
        while ancestor and not has_tag_or_role(self.elements[ancestor], "article"):
            ancestor = self.tree.container(ancestor)
        while self.elements[best_index].tag in PROSE_TAGS:
            best_index = self.tree.container(best_index)
        return ancestor or self.wrapper[best_index]

    def _siblings(self, article_index: int, best_index: int) -> list[int]:
        """Return the siblings to include: high-scoring containers, and unwrapped headings and prose.

        Only a sibling's ``own_points`` count, since comment and teaser lists spread theirs over many containers.
        If the container is marked as the article, sibling containers must be of the same kind. Prose directly
        under the body is excluded unless it lies between the main heading and the article.
        """
        element = self.elements[article_index]
        container = self.tree.container(article_index)
        siblings = [
            index
            for index in range(1, len(self.elements))
            if self.tree.container(index) == container
        ]
        title_index = max(
            (i for i in siblings if i < article_index and self.elements[i].tag == "h1"),
            default=article_index,
        )
        is_article = has_tag_or_role(element, "article")
        tag_and_class = (element.tag, element.attributes.get("class"))

        def should_include(index: int) -> bool:
            sibling = self.elements[index]
            points = self.own_points[index]
            if sibling.tag in PROSE_TAGS - {element.tag}:
                return not is_article and (
                    container > 0 or title_index <= index < article_index
                )
            if sibling.tag == element.tag == "section":
                return points > 0
            is_similar = (is_article or tag_and_class[1]) and (
                sibling.tag,
                sibling.attributes.get("class"),
            ) == tag_and_class
            must_be_similar = is_article or self._is_named(best_index) > self._is_named(
                index
            )
            qualifies_by_score = not must_be_similar and points >= min(
                self.points[best_index] / 2, SIBLING_POINTS
            )
            return (
                bool(is_similar or qualifies_by_score)
                and points >= SIBLING_SHARE * self.points[best_index]
            )

        return [
            index
            for index in siblings
            if self.link_density[index] < MENU_LINK_DENSITY and should_include(index)
        ]
