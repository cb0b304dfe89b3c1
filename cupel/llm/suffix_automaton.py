"""Word-level suffix automaton: a minimal automaton for matching any substring of a set of passages.

It is built online in linear time (Blumer et al., 1985), and has fewer than two states per word.
"""

from __future__ import annotations

from collections.abc import Hashable, Iterable


class SuffixAutomaton:
    """Substring index whose ``add`` and ``match`` return matching statistics: the longest match ending at each word."""

    def __init__(self) -> None:
        self._moves: list[dict[Hashable, int]] = [{}]
        self._links = [-1]
        self._lengths = [0]
        self._last = 0

    def __len__(self) -> int:
        """Return the number of indexed words, including one separator per passage."""
        return self._lengths[self._last]

    def add(self, words: Iterable[bytes]) -> list[int]:
        """Index a passage and return its match lengths. A match must also end earlier, in this or a prior passage."""
        transitions = self._moves
        suffix_links = self._links
        lengths = self._lengths
        last_state = self._last
        match_lengths = []
        # The integer separator differs from every word and earlier separator, so no match spans two passages.
        for word in (*words, len(self)):
            state, last_state = last_state, len(transitions)
            transitions.append({})
            lengths.append(lengths[state] + 1)
            suffix_links.append(0)
            while state >= 0 and word not in transitions[state]:
                transitions[state][word] = last_state
                state = suffix_links[state]
            if state >= 0:
                target = transitions[state][word]
                suffix_links[last_state] = (
                    target
                    if lengths[target] == lengths[state] + 1
                    else self._split(state, word)
                )
            match_lengths.append(lengths[suffix_links[last_state]])
        self._last = last_state
        return match_lengths[:-1]

    def match(self, words: Iterable[bytes]) -> list[int]:
        """Return a passage's match lengths without modifying the automaton."""
        transitions = self._moves
        suffix_links = self._links
        lengths = self._lengths
        match_lengths = []
        state = length = 0
        for word in words:
            while state and word not in transitions[state]:
                state = suffix_links[state]
                length = lengths[state]
            state = transitions[state].get(word, 0)
            length = length + 1 if state else 0
            match_lengths.append(length)
        return match_lengths

    def _split(self, state: int, word: Hashable) -> int:
        """Clone the target state of the ``word`` transition, moving its shorter substrings to the clone."""
        target = self._moves[state][word]
        clone = len(self._moves)
        self._moves.append(self._moves[target].copy())
        self._lengths.append(self._lengths[state] + 1)
        self._links.append(self._links[target])
        self._links[target] = clone
        while state >= 0 and self._moves[state][word] == target:
            self._moves[state][word] = clone
            state = self._links[state]
        return clone
