"""Align page trees with a site's wrapper (template tree) using simple tree matching.

The algorithm follows Yang, "Identifying Syntactic Differences Between Two Programs" (1991): two
nodes match if their labels are equal, and their children are aligned in order to maximize the
number of matching descendants. Wrappers are built by partial tree alignment (Zhai and Liu, 2005).
"""

from collections import deque
from collections.abc import Iterable
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

from crawlweave.llm.page_trees import FLOW_TAGS, Element

# Limits on wrapper size, and so on matching cost. Elements not in the wrapper get a slot by label.
MAX_WRAPPER_NODES = 500
MAX_WRAPPER_CHILDREN = 48
MAX_WRAPPER_DEPTH = 64


class Slot(NamedTuple):
    """A wrapper node. ``text`` is the text hash of the element that the slot was created from."""

    number: int
    label: str
    text: int
    children: list["Slot"]

    @classmethod
    def from_lists(cls, fields: list) -> "Slot":
        return cls(*fields[:-1], [cls.from_lists(child) for child in fields[-1]])


class Matching(NamedTuple):
    """The match score of two trees, with the slot and subtree matching of each matched child."""

    size: int
    children: dict[Element, tuple[Slot, "Matching"]]


def fingerprint(text: str) -> int:
    """Return a hash of ``text`` that fits in a signed 64-bit column."""
    return xxh3_64_intdigest(text.encode(errors="replace")) >> 1


def match_trees(slot: Slot, element: Element) -> Matching:
    """Return the maximum order-preserving matching of two trees whose roots correspond.

    Equal text adds one to the score, which disambiguates structurally identical siblings.
    """
    size = 1 + (bool(element.text) and slot.text == fingerprint(element.text))
    if not slot.children:
        return Matching(size, {})
    # DP row: for each prefix of the slot's children, the best score and a linked list of its pairs.
    row = [(0, None)] * (len(slot.children) + 1)
    for child in element.children:
        prev_row, row = row, row[:1]
        for i, candidate in enumerate(slot.children):
            best = row[i] if row[i][0] >= prev_row[i + 1][0] else prev_row[i + 1]
            if candidate.label == child.label:
                submatch = match_trees(candidate, child)
                if prev_row[i][0] + submatch.size > best[0]:
                    best = prev_row[i][0] + submatch.size, (
                        prev_row[i][1],
                        child,
                        candidate,
                        submatch,
                    )
            row.append(best)
    (total, pairs), children = row[-1], {}
    while pairs:
        pairs, child, *children[child] = pairs
    return Matching(size + total, children)


def induce_wrapper(roots: Iterable[Element]) -> Slot:
    """Merge the page trees into a single wrapper. Sibling flow elements get one slot per label."""
    wrapper, num_nodes = Slot(0, "", 0, []), 1

    def merge_subtree(slot: Slot, element: Element, matching: Matching) -> None:
        nonlocal num_nodes
        insert_index = 0
        for child in element.children:
            child_slot, submatch = matching.children.get(child, (None, Matching(0, {})))
            if child_slot is None:
                is_full = (
                    num_nodes >= MAX_WRAPPER_NODES
                    or len(slot.children) >= MAX_WRAPPER_CHILDREN
                )
                if (
                    is_full
                    or child.depth > MAX_WRAPPER_DEPTH
                    or _find_repeated_slot(slot, child)
                ):
                    continue
                child_slot, num_nodes = (
                    Slot(num_nodes, child.label, fingerprint(child.text), []),
                    num_nodes + 1,
                )
                slot.children.insert(insert_index, child_slot)
            insert_index = slot.children.index(child_slot) + 1
            merge_subtree(child_slot, child, submatch)

    for root in roots:
        merge_subtree(wrapper, root, match_trees(wrapper, root))
    return wrapper


def assign_slots(wrapper: Slot, root: Element) -> dict[Element, int]:
    """Map each element to its slot number. Corresponding elements across pages share a number.

    The result is in breadth-first order: parents before children, and siblings in document order.
    """
    slot_numbers = {}
    queue = deque([(wrapper, root, match_trees(wrapper, root))])
    while queue:
        slot, element, matching = queue.popleft()
        slot_numbers[element] = slot.number
        for child in element.children:
            if child in matching.children:
                child_slot, submatch = matching.children[child]
            else:
                fallback_id = fingerprint(f"{slot.number}/{child.label}")
                child_slot = _find_repeated_slot(slot, child) or Slot(
                    fallback_id, child.label, 0, []
                )
                submatch = match_trees(child_slot, child)
            queue.append((child_slot, child, submatch))
    return slot_numbers


def _find_repeated_slot(slot: Slot, element: Element) -> Slot | None:
    """Return the child slot to reuse for a repeated flow element (e.g. a paragraph), if any."""
    candidates = (child for child in slot.children if child.label == element.label)
    return next(candidates, None) if element.tag in FLOW_TAGS else None
