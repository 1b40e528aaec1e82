"""A generalised suffix automaton that recognises every substring of a set of token sequences."""

from collections.abc import Iterable, Iterator, Sequence


class SuffixAutomaton:
    """Each state represents the substrings with the same end positions (endpos). State 0 is the empty string."""

    def __init__(self, sequences: Sequence[Sequence[int]]):
        self.moves: list[dict[int, int]] = [{}]
        self.longest = [0]
        self.link = [
            -1
        ]  # Suffix link: the state of the longest suffix with a larger endpos set
        prefixes = []
        for index, sequence in enumerate(sequences):
            state = 0
            for end, token in enumerate(sequence, 1):
                state = self._extend(state, token)
                prefixes.append((state, index, end))
        # The endpos set of each state, as (sequence index, exclusive end offset) pairs.
        self.ends: list[list[tuple[int, int]]] = [[] for _ in self.moves]
        for state, index, end in prefixes:
            for suffix in self.suffixes(state):
                self.ends[suffix].append((index, end))

    def matching_statistics(self, tokens: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest matching substring that ends at each token."""
        state = length = 0
        for token in tokens:
            while state and token not in self.moves[state]:
                state = self.link[state]
                length = self.longest[state]
            if token in self.moves[state]:
                state = self.moves[state][token]
                length = length + 1
            yield state, length

    def suffixes(self, state: int) -> Iterator[int]:
        """Yield `state` and every state along its suffix links, excluding the root."""
        while state:
            yield state
            state = self.link[state]

    def places(self, state: int, length: int) -> list[tuple[int, int]]:
        """Return the end positions in the indexed sequences of the last `length` tokens of a match in `state`."""
        while self.longest[self.link[state]] >= length:
            state = self.link[state]
        return self.ends[state]

    def _extend(self, last: int, token: int) -> int:
        if token in self.moves[last]:
            return self._solid_target(last, token)
        new_state = self._add({}, self.longest[last] + 1, 0)
        while last >= 0 and token not in self.moves[last]:
            self.moves[last][token] = new_state
            last = self.link[last]
        if last >= 0:
            self.link[new_state] = self._solid_target(last, token)
        return new_state

    def _solid_target(self, state: int, token: int) -> int:
        """Return the state whose longest substring is that of `state` plus `token`, cloning the target if needed."""
        target = self.moves[state][token]
        if self.longest[target] == self.longest[state] + 1:
            return target
        clone = self._add(
            dict(self.moves[target]), self.longest[state] + 1, self.link[target]
        )
        self.link[target] = clone
        while state >= 0 and self.moves[state].get(token) == target:
            self.moves[state][token] = clone
            state = self.link[state]
        return clone

    def _add(
        self, transitions: dict[int, int], max_length: int, suffix_link: int
    ) -> int:
        self.moves.append(transitions)
        self.longest.append(max_length)
        self.link.append(suffix_link)
        return len(self.moves) - 1
