"""CRF features for a page's blocks: DOM ancestry, text and transition from the previous block."""

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

from caremart.llm.crf import EDGE
from caremart.llm.html_blocks import Block, Element, parse

# A container's first block counts as a label (e.g. a commenter's name) up to this many words.
LABEL_WORDS = 4


def extract_block_features(html: str) -> tuple[list[str], list[list[str]]]:
    """Return the text and the features of each block in a page."""
    blocks, elements = parse(html)
    return [block.text for block in blocks], list(
        _PageOutline(blocks, elements).features()
    )


class _AncestorContext(NamedTuple):
    """Features accumulated along the path from the root to an element."""

    names: frozenset[str] = frozenset()
    region: str | None = None
    # The number of multi-block elements on the path, and the outermost single-block element.
    depth: int = 0
    sleeve: Element | None = None


class _PageOutline:
    """A page's structure: its text distribution, headline, and enclosing section and article."""

    def __init__(self, blocks: list[Block], elements: list[Element]):
        self._blocks, self._root = blocks, elements[0]
        # Per element: block count, link and non-link character counts, and first block index.
        self._counts = Counter()
        self._links = Counter()
        self._prose = Counter()
        self._firsts = dict.fromkeys(elements, len(blocks))
        for idx, (text, element, link_density, _) in enumerate(blocks):
            self._add(
                element,
                1,
                len(text) * link_density,
                len(text) * (1 - link_density),
                idx,
            )
        for node in reversed(elements[1:]):
            self._add(
                node.parent,
                self._counts[node],
                self._links[node],
                self._prose[node],
                self._firsts[node],
            )

        self._headline = self._find_headline(elements)
        headline_path = (
            list(_iter_self_and_ancestors(self._headline.element))
            if self._headline
            else []
        )
        self._spine = set(headline_path)
        headline_chars = len(self._headline.text) if self._headline else 0
        sections = (
            node
            for node in headline_path
            if self._prose[node] > headline_chars and node.region != "header"
        )
        self._section = next(sections, None)
        articles = [
            node for node in elements if node.tag == "article" and self._counts[node]
        ]
        enclosing_articles = [node for node in headline_path if node.tag == "article"]
        self._article = next(
            iter(enclosing_articles or (articles if len(articles) == 1 else ())), None
        )

        self._ancestries = {self._root: _AncestorContext()}
        for element in filter(self._counts.get, elements[1:]):
            self._ancestries[element] = self._ancestry(element)

    def features(self) -> Iterator[list[str]]:
        placements = [self._place(block.element) for block in self._blocks]
        weights = Counter()
        for block, placement in zip(self._blocks, placements):
            weights[placement] += len(block.text) * (1 - block.link_share)
        dominant_signatures = {
            container: signature
            for (container, signature), _ in reversed(weights.most_common())
        }
        densest = max(weights, key=weights.get, default=(None,))[0]
        marked = any(
            "in:article" in context.names for context in self._ancestries.values()
        )
        branches = self._branches(densest)

        position = "before" if self._headline else "no"
        previous = None
        for block, (container, signature) in zip(self._blocks, placements):
            text, tag = block.text, block.element.tag
            path_features, region, depth, _ = self._ancestries[block.element]
            region = block.region or region
            position = (
                "at"
                if block is self._headline
                else "after" if position == "at" else position
            )
            inside = "in:article" in path_features
            in_section = "in:headline_section" in path_features
            category = "boilerplate" if region not in ("article", None) else region
            if previous is None:
                transition = "first"
            elif container is previous[0]:
                transition = "twin" if signature == previous[1] else "sibling"
            else:
                cousin = (
                    container.parent is previous[0].parent and signature == previous[1]
                )
                transition = f"step:{max(-2, min(2, depth - previous[2]))}:{cousin=}"
            yield [
                *sorted(path_features),
                "bias",
                f"tag:{tag}",
                f"box:{container.tag}",
                f"branch:{branches.get(block.element)}:{category == 'boilerplate'}",
                f"nearest:{region}",
                f"side:{category}:{marked=}:{inside=}",
                f"lead:{self._article and 'in:lead_article' in path_features}",
                f"{position}_headline:{in_section=}:densest={container is densest}",
                f"{position}_headline:{category}:{inside=}",
                f"beside_headline:{container is self._section}:usual={signature == dominant_signatures[container]}",
                (
                    f"odd:{signature[0]}:{block.link_share > 0}"
                    if signature != dominant_signatures[container]
                    else "usual"
                ),
                f"words:{min(7, text.count(' ').bit_length())}",
                f"links:{round(3 * block.link_share)}",
                f"box_links:{round(3 * self._links[container] / (self._links[container] + self._prose[container]))}",
                f"sentence:{text[-1] in '.!?…。'}",
                f"copyright:{'©' in text}",
                EDGE + transition,
            ]
            previous = container, signature, depth

    def _add(
        self,
        element: Element,
        n_blocks: int,
        link_chars: float,
        non_link_chars: float,
        first_idx: int,
    ) -> None:
        self._counts[element] += n_blocks
        self._links[element] += link_chars
        self._prose[element] += non_link_chars
        self._firsts[element] = min(self._firsts[element], first_idx)

    def _branches(self, container: Element | None) -> dict[Element, str]:
        """Map each descendant of `container` to the tag of the direct child whose subtree it is in.

        This ties table cells and nested list items to the surrounding paragraphs at any depth.
        """
        branches = {}
        for element in self._ancestries:
            if element.parent is container or element.parent in branches:
                branches[element] = branches.get(element.parent, element.tag)
        return branches

    def _find_headline(self, elements: list[Element]) -> Block | None:
        """Return the first article <h1>, else the last <h1> (after any site name), else an <h2>."""
        regions = {None: None}
        for element in elements:
            region = None if element.region == "header" else element.region
            regions[element] = region or regions[element.parent]
        candidates = [
            block
            for block in self._blocks
            if block.link_share < 0.5
            and regions[block.element] in ("article", "form", None)
        ]
        h1_blocks, h2_blocks = (
            [block for block in candidates if block.element.tag == tag]
            for tag in ("h1", "h2")
        )
        article_titles = [
            block for block in h1_blocks if regions[block.element] == "article"
        ]
        return next(iter(article_titles or h1_blocks[-1:] or h2_blocks), None)

    def _place(self, element: Element) -> tuple[Element, tuple]:
        """Return the container a block shares with other blocks, and the block's tag signature."""
        if block_wrapper := self._ancestries[element].sleeve:
            return block_wrapper.parent, (
                block_wrapper.tag,
                element.tag,
                block_wrapper.tag == "div" and block_wrapper.classes,
            )
        return element, ("text",)

    def _ancestry(self, element: Element) -> _AncestorContext:
        path_features, parent_region, depth, block_wrapper = self._ancestries[
            element.parent
        ]
        if element.tag in ("html", "body"):
            return _AncestorContext(path_features, parent_region, depth)
        # A form or "sidebar" containing the headline and most of the text is just a layout wrapper.
        contains_headline = element in self._spine
        is_layout_wrapper = (
            contains_headline and self._prose[element] > 0.8 * self._prose[self._root]
        )
        region = (
            None
            if is_layout_wrapper and element.region != "article"
            else element.region
        )
        new_features = [f"under:{element.tag}"]
        if region:
            new_features += (
                [f"in:{region}"]
                if region == "article"
                else [f"in:{region}", "in:boilerplate"]
            )
        if element is self._section:
            new_features.append("in:headline_section")
        if element.tag == "article":
            new_features.append(
                "in:lead_article" if element is self._article else "in:other_article"
            )

        is_multi_block = self._counts[element] > 1
        first_block = self._blocks[self._firsts[element]]
        if (
            is_multi_block
            and not contains_headline
            and element.tag in ("div", "li", "section", "article", "td")
        ):
            if first_block.link_share > 0.5:
                new_features.append("in:box_led_by:link")
            elif (
                first_block.element.tag != "p"
                and first_block.text.count(" ") < LABEL_WORDS
            ):
                is_heading = first_block.element.tag.startswith("h")
                new_features.append(
                    f"in:box_led_by:{'heading' if is_heading else 'label'}"
                )
        block_wrapper = None if is_multi_block else block_wrapper or element
        return _AncestorContext(
            path_features.union(new_features),
            region or parent_region,
            depth + is_multi_block,
            block_wrapper,
        )


def _iter_self_and_ancestors(element: Element | None) -> Iterator[Element]:
    while element:
        yield element
        element = element.parent
