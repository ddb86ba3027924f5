"""Split a web page into leaf text blocks and extract features for classifying them."""

import math
import re
from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple

from yearmark.functions import markup

# Tags that delimit text blocks, and tags whose content is not rendered as text.
BLOCK_BOUNDARY_TAGS = markup.BLOCK_TAGS | {
    *markup.TABLE_PARENTS,
    "body",
    "button",
    "label",
    "legend",
}
IGNORED_TAGS = (
    markup.HIDDEN_TAGS | markup.RAW_TEXT_TAGS | {"head", "noscript", "select", "svg"}
)

# Keywords in tag names and class, id and role attributes, grouped by the page role they indicate.
ROLE_WORDS = {
    "content": "article main content post entry story",
    "header": "header masthead topbar",
    "footer": "footer colophon copyright",
    "menu": "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar",
    "sidebar": "aside sidebar complementary widget related recommended popular trending",
    "notice": "dialog notice cookie cookies consent gdpr alert modal popup disclaimer paywall",
    "advert": "ad ads advert advertisement banner promo sponsor sponsored",
    "form": "form button label newsletter subscribe signup login search share social",
    "comments": "comment comments reply replies discussion",
}
ROLE_BY_WORD = {
    word: role for role, words in ROLE_WORDS.items() for word in words.split()
}
BOILERPLATE_ROLES = ROLE_WORDS.keys() - {"content"}
ROLE_ATTRIBUTE_PATTERN = re.compile(
    r"""\s(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
ATTRIBUTE_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# Transition types between consecutive blocks: same parent, directly nested parents, or neither.
SIBLING, NESTED, APART = STEPS = range(3)

# Adjustments to a container's log text length when scoring article candidates.
MARKING_BONUS = 2
HEADLINE_BONUS = 2
SIDE_PENALTY = 4


@dataclass(eq=False, slots=True)
class Box:
    """A block-level element. ``ancestry`` maps enclosing tags and roles to their innermost depth."""

    tag: str
    parent: "Box | None"
    depth: int
    ancestry: dict[str, int]
    nearest_role: str

    def enter(self, element: markup.Element) -> "Box":
        """Create the box for a child element. Roles such as "comments" override "content"."""
        attribute_words = ATTRIBUTE_WORD_PATTERN.findall(
            " ".join(ROLE_ATTRIBUTE_PATTERN.findall(element.attributes))
        )
        roles = {
            ROLE_BY_WORD.get(word.lower()) for word in (element.name, *attribute_words)
        } - {None}
        role = min(roles - {"content"} or roles, default=self.nearest_role)
        depth = self.depth + 1
        child_entries = dict.fromkeys([f"in={element.name}", *roles], depth)
        return Box(element.name, self, depth, self.ancestry | child_entries, role)

    def marking(self) -> int:
        """Score the content markup: 2 in an article tag, 1 in other content markup, otherwise 0."""
        if "comments" in self.ancestry or "in=aside" in self.ancestry:
            return 0
        return 2 if "in=article" in self.ancestry else int("content" in self.ancestry)


class TextBlock(NamedTuple):
    """A run of text between block boundaries."""

    text: str
    linked_share: float
    box: Box


def leaf_blocks(page: str) -> list[TextBlock]:
    """Return the non-empty text blocks in document order, with whitespace normalised."""
    blocks, fragments, link_chars = [], [], 0
    box = Box("html", None, 0, {}, "none")
    # Unclosed tags nest too deeply for recursion. Popping a Box makes it the current container.
    stack = [(markup.parse_html(page), False)]
    while stack:
        node, in_link = stack.pop()
        if isinstance(node, str):
            fragments.append(node)
            link_chars += len(node.strip()) if in_link else 0
        elif isinstance(node, Box):
            if text := " ".join("".join(fragments).split()):
                blocks.append(TextBlock(text, min(link_chars / len(text), 1), box))
            box, fragments, link_chars = node, [], 0
        elif node and node.name == "br":
            fragments.append(" ")
        elif node and node.name not in IGNORED_TAGS:
            children = [
                (child, in_link or node.name == "a")
                for child in reversed(node.children)
            ]
            is_boundary = node.name in BLOCK_BOUNDARY_TAGS
            stack += (
                [(box, False), *children, (box.enter(node), False)]
                if is_boundary
                else children
            )
    return blocks


def extract_block_features(blocks: list[TextBlock]) -> list[list[str]]:
    """Return the names of the active features for each block.

    Only ancestors below the lowest common ancestor of the block and the likely article are used,
    so page-level wrappers such as ``<div class="has-sidebar">`` do not add misleading features.
    """
    article = _find_article_container(blocks)
    article_markup_score = article.marking() if article else -1
    has_headline = any(
        block.box.tag == "h1" and block.box.parent is article for block in blocks
    )
    has_boilerplate_wrapper = bool(article) and not BOILERPLATE_ROLES.isdisjoint(
        article.ancestry
    )
    features = []
    for (text, link_density, box), common_depth in zip(
        blocks, _common_ancestor_depths(blocks, article)
    ):
        ancestor_features = [
            name for name, depth in box.ancestry.items() if depth > common_depth
        ]
        is_boilerplate = not BOILERPLATE_ROLES.isdisjoint(ancestor_features)
        article_distance = min(article.depth - common_depth, 2) if article else 2
        markup_feature = (
            "side"
            if is_boilerplate
            else f"marking={box.marking()}/{article_markup_score}"
        )
        features.append(
            [
                *ancestor_features,
                markup_feature,
                f"outside={article_distance},{markup_feature}",
                f"outside={article_distance},side={is_boilerplate}",
                f"outside={article_distance},side={is_boilerplate},headed={has_headline},framed={has_boilerplate_wrapper}",
                f"tag={box.tag},outside={article_distance}",
                f"tag={box.tag},marking={box.marking()}",
                f"nearest={box.nearest_role}",
                f"words={min(text.count(' ').bit_length(), 6)},marked={article_markup_score > 0}",
                f"linked={round(3 * link_density)},marked={article_markup_score > 0}",
                f"sentence={text[-1] in '.!?。'}",
                f"copyright={'©' in text}",
            ]
        )
    return features


def get_block_transitions(blocks: list[TextBlock]) -> list[int]:
    """Return each block's transition type relative to the previous block."""
    transitions, prev_parent = [], None
    for block in blocks:
        parent = block.box.parent
        is_nested = (
            parent
            and prev_parent
            and (parent.parent is prev_parent or prev_parent.parent is parent)
        )
        transitions.append(
            SIBLING if parent is prev_parent else NESTED if is_nested else APART
        )
        prev_parent = parent
    return transitions


def _find_article_container(blocks: list[TextBlock]) -> Box | None:
    """Return the most likely article container, scored by non-link text length and markup."""
    text_lengths = Counter()
    headline_containers = set()
    informative_roles = {
        role
        for role in BOILERPLATE_ROLES
        if not all(role in b.box.ancestry for b in blocks)
    }
    for text, link_density, box in blocks:
        if box.parent and (box.marking() or informative_roles.isdisjoint(box.ancestry)):
            container = box if box.ancestry.get("content") == box.depth else box.parent
            text_lengths[container] += len(text) * (1 - link_density)
            if box.tag == "h1":
                headline_containers.add(container)

    def score_container(box: Box) -> float:
        bonus = MARKING_BONUS * box.marking() + HEADLINE_BONUS * (
            box in headline_containers
        )
        penalty = 0 if BOILERPLATE_ROLES.isdisjoint(box.ancestry) else SIDE_PENALTY
        return math.log1p(text_lengths[box]) + bonus - penalty

    return max(text_lengths, key=score_container, default=None)


def _common_ancestor_depths(blocks: list[TextBlock], article: Box | None) -> list[int]:
    """Return the depth of each block's lowest common ancestor with the article."""
    depth_cache = {None: 0}
    while article:
        depth_cache[article], article = article.depth, article.parent
    for block in blocks:
        box, path = block.box, []
        while box not in depth_cache:
            path.append(box)
            box = box.parent
        depth_cache |= dict.fromkeys(path, depth_cache[box])
    return [depth_cache[block.box] for block in blocks]
