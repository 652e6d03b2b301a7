"""Pure-Python reference implementations shared by several operator tests."""

from collections import defaultdict


def shingles(text, size):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - size, 0) + 1) if words else ()
    return {tuple(words[start : start + size]) for start in starts}


def label_components(edges):
    neighbors = defaultdict(set)
    for left, right in edges:
        neighbors[left].add(right)
        neighbors[right].add(left)
    labels = {}
    for root in sorted(neighbors):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in labels:
                labels[node] = root
                stack += neighbors[node]
    return labels
