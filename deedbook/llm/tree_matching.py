"""Simple tree matching (Yang, 1991): the largest top-down alignment of two ordered, labelled trees.

A tree's *shape* is its root label plus the shapes of the root's children. Shapes are interned as integer ids, so that
trees of any depth can be compared, serialised and matched without recursion.
"""

import json
from collections import Counter
from collections.abc import Iterable

from xxhash import xxh3_64_intdigest

from deedbook.llm.dom import Element

# The number of matched node pairs, and a map from child index in the left root to child index in the right root.
Matching = tuple[int, dict[int, int]]


class TreeMatcher:
    """Interns the tree shapes of a set of pages and memoises the matchings between them."""

    def __init__(self):
        self._numbers: dict[tuple[str, tuple[int, ...]], int] = {}
        self._labels: list[str] = []
        self._children: list[tuple[int, ...]] = []
        self._matchings: dict[tuple[int, int], Matching] = {}

    def number(self, label: str, children: Iterable[int] = ()) -> int:
        children = tuple(children)
        shape_id = self._numbers.setdefault((label, children), len(self._labels))
        if shape_id == len(self._labels):
            self._labels.append(label)
            self._children.append(children)
            size = 1 + sum(self._matchings[child, child][0] for child in children)
            self._matchings[shape_id, shape_id] = size, {
                i: i for i in range(len(children))
            }
        return shape_id

    def of(self, root: Element) -> int:
        """Set ``shape`` on every element. Children are deduplicated by shape, so repeated paragraphs have no effect."""
        for element in reversed(root.subtree()):
            element.shape = self.number(
                element.label, dict.fromkeys(child.shape for child in element.elements)
            )
        return root.shape

    def load(self, serialized: str) -> int:
        """Load the output of :func:`serialize_tree` and return the root's shape id."""
        shape_ids: list[int] = []
        for label, children in json.loads(serialized):
            shape_ids.append(
                self.number(label, (shape_ids[child] for child in children))
            )
        return shape_ids[-1]

    def dump(self) -> str:
        return json.dumps(list(self._numbers))

    def match(self, left: int, right: int) -> Matching:
        if self._labels[left] != self._labels[right]:
            return 0, {}
        stack = [(left, right)]
        while stack:
            if (pair := stack[-1]) in self._matchings:
                stack.pop()
            elif unsolved := [
                child_pair
                for child_pair in self._comparable_children(*pair)
                if child_pair not in self._matchings
            ]:
                stack += unsolved
            else:
                self._matchings[pair] = self._best_order(
                    *(self._children[shape] for shape in pair)
                )
        return self._matchings[left, right]

    def assign_slots(self, root: Element, exemplar: int | None) -> None:
        """Assign each element a ``slot`` that is the same for corresponding elements on all pages of a host.

        An element matched to a node of the host's ``exemplar`` is identified by that node, even if optional elements
        have shifted its position. An unmatched element is identified by its label and its parent's slot. Siblings
        with the same shape share a slot.
        """
        self.of(root)
        stack = [(root, exemplar)]
        while stack:
            element, matched_shape = stack.pop()
            child_matches = (
                {}
                if matched_shape is None
                else self._partners(element.shape, matched_shape)
            )
            for child in element.elements:
                rank, matched_child = child_matches.get(child.shape, (0, None))
                child.slot = slot_key(element.slot, f"{rank} {child.label}")
                if child.elements and not child.is_furniture:
                    stack.append((child, matched_child))

    def _partners(self, left: int, right: int) -> dict[int, tuple[int, int]]:
        """Map each matched child of ``left`` to its match's 1-based rank among same-label siblings and its shape id."""
        label_counts: Counter[str] = Counter()
        ranked = []
        for child in self._children[right]:
            label_counts[self._labels[child]] += 1
            ranked.append((label_counts[self._labels[child]], child))
        return {
            self._children[left][i]: ranked[j]
            for i, j in self.match(left, right)[1].items()
        }

    def _comparable_children(self, left: int, right: int) -> list[tuple[int, int]]:
        by_label: dict[str, list[int]] = {}
        for child in self._children[right]:
            by_label.setdefault(self._labels[child], []).append(child)
        return [
            (child, other)
            for child in self._children[left]
            for other in by_label.get(self._labels[child], ())
        ]

    def _best_order(self, left: tuple[int, ...], right: tuple[int, ...]) -> Matching:
        """Align children by dynamic programming. Each cell holds the best score and a linked list of its pairs."""
        shared_labels = {self._labels[child] for child in left} & {
            self._labels[child] for child in right
        }
        rows, columns = (
            [
                i
                for i, child in enumerate(children)
                if self._labels[child] in shared_labels
            ]
            for children in (left, right)
        )
        previous: list[tuple[int, tuple]] = [(0, ())] * (len(columns) + 1)
        for row in rows:
            current = previous[:1]
            for j, column in enumerate(columns):
                best = (
                    previous[j + 1]
                    if previous[j + 1][0] >= current[j][0]
                    else current[j]
                )
                match_score = (
                    previous[j][0]
                    + self._matchings.get((left[row], right[column]), (0,))[0]
                )
                current.append(
                    (match_score, (row, column, previous[j][1]))
                    if match_score > best[0]
                    else best
                )
            previous = current
        (total, pairs), alignment = previous[-1], {}
        while pairs:
            row, alignment[row], pairs = pairs
        return 1 + total, alignment


def serialize_tree(root: Element) -> str:
    """Serialise a page's shape as a JSON list of ``[label, child indices]`` entries, with the root last."""
    matcher = TreeMatcher()
    matcher.of(root)
    return matcher.dump()


def slot_key(slot: int, text: str) -> int:
    """Hash ``text``, seeded with ``slot``, to a non-negative 64-bit key."""
    return xxh3_64_intdigest(text.encode(), slot) >> 1
