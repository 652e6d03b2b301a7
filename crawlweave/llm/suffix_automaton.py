"""A generalized suffix automaton that recognizes every substring of multiple sequences."""

from collections.abc import Iterable, Iterator, Sequence


class SuffixAutomaton:
    """A suffix automaton built per Blumer et al. (1985), restarting at the root for each sequence.

    Each state represents the substrings that share the same end positions. ``longest[state]`` is
    the length of the longest one, and ``link[state]`` is the suffix link: the state of the longest
    suffix that also ends elsewhere. ``ends[state]`` lists the end positions as pairs of sequence
    index and exclusive end offset.
    """

    def __init__(self, sequences: Sequence[Sequence[int]]):
        self.moves: list[dict[int, int]] = [{}]
        self.link, self.longest = [-1], [0]
        for sequence in sequences:
            state = 0
            for symbol in sequence:
                state = self._extend(state, symbol)

        self.ends: list[list[tuple[int, int]]] = [[] for _ in self.moves]
        for sequence_index, sequence in enumerate(sequences):
            for state, end in self.matching_statistics(sequence):
                while state > 0:
                    self.ends[state].append((sequence_index, end))
                    state = self.link[state]

    def matching_statistics(self, symbols: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest indexed substring ending at each symbol."""
        state = length = 0
        for symbol in symbols:
            while state and symbol not in self.moves[state]:
                state = self.link[state]
                length = self.longest[state]
            if symbol in self.moves[state]:
                state = self.moves[state][symbol]
                length = length + 1
            yield state, length

    def occurrences(
        self, state: int, length: int, min_length: int
    ) -> dict[tuple[int, int], int]:
        """Map each end position of a match's suffixes to the length of the longest suffix there."""
        lengths_by_end = {}
        while length >= min_length:
            lengths_by_end = dict.fromkeys(self.ends[state], length) | lengths_by_end
            state = self.link[state]
            length = self.longest[state]
        return lengths_by_end

    def _extend(self, last: int, symbol: int) -> int:
        if symbol in self.moves[last]:
            return self._exact_successor(last, symbol)
        new_state = self._add_state({}, 0, self.longest[last] + 1)
        while last >= 0 and symbol not in self.moves[last]:
            self.moves[last][symbol] = new_state
            last = self.link[last]
        if last >= 0:
            self.link[new_state] = self._exact_successor(last, symbol)
        return new_state

    def _exact_successor(self, state: int, symbol: int) -> int:
        """Return the state whose longest substring is that of ``state`` plus ``symbol``.

        The transition's target is cloned if no such state exists.
        """
        target = self.moves[state][symbol]
        if self.longest[target] == self.longest[state] + 1:
            return target
        clone = self._add_state(
            dict(self.moves[target]), self.link[target], self.longest[state] + 1
        )
        self.link[target] = clone
        while state >= 0 and self.moves[state].get(symbol) == target:
            self.moves[state][symbol] = clone
            state = self.link[state]
        return clone

    def _add_state(
        self, transitions: dict[int, int], suffix_link: int, max_length: int
    ) -> int:
        self.moves.append(transitions)
        self.link.append(suffix_link)
        self.longest.append(max_length)
        return len(self.moves) - 1
