"""Fuzzy lexicon lookup that intersects each word's Levenshtein automaton with a trie of the terms."""

from collections import Counter
from collections.abc import Sequence

import numpy as np

from pricetrail.llm.arrays import lengths_to_offsets, concat_ranges

# Term length is limited because automaton states are stored in a 64-bit mask.
MAX_TERM_LETTERS = 48

_PAIRS_PER_BATCH = 1 << 19


class Lexicon:
    """A trie with nodes numbered in breadth-first order, so that each node's children are contiguous."""

    def __init__(self, terms: Sequence[str]):
        if not all(0 < len(term) <= MAX_TERM_LETTERS for term in terms):
            raise ValueError(f"a term must have 1 to {MAX_TERM_LETTERS} letters")
        prefixes = {
            term[:length] for term in terms for length in range(len(term) + 1)
        } | {""}
        nodes = sorted(prefixes, key=lambda prefix: (len(prefix), prefix))
        term_to_index = {
            term: index for index, term in reversed(list(enumerate(terms)))
        }
        child_counts = Counter(prefix[:-1] for prefix in nodes[1:])

        self._size = len(terms)
        self._longest = len(nodes[-1])
        self._widest_level = max(Counter(map(len, nodes)).values())
        self._terms = np.array([term_to_index.get(prefix, -1) for prefix in nodes])
        self._fan_out = np.array([child_counts[prefix] for prefix in nodes])
        self._first_child = lengths_to_offsets(self._fan_out) + 1
        self._alphabet, self._letters = np.unique(
            [ord(prefix[-1:] or "\0") for prefix in nodes], return_inverse=True
        )

    def nearest(
        self, words: Sequence[str], max_edits: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of each word's nearest term within its ``max_edits`` (-1 if none) and the edit distance.

        Ties are broken by the lowest term index.
        """
        term_indices = np.full(len(words), -1)
        distances = np.zeros(len(words), np.int64)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        batch_size = max(
            1,
            min(_PAIRS_PER_BATCH // max(self._widest_level, self._alphabet.size), 4096),
        )
        for edits in np.unique(max_edits).tolist() if self._size else ():
            candidates = np.flatnonzero(
                (max_edits == edits) & (lengths <= self._longest + edits)
            )
            for batch in np.split(
                candidates, range(batch_size, candidates.size, batch_size)
            ):
                best = self._intersect(
                    [words[index] for index in batch.tolist()], lengths[batch], edits
                )
                matched = best < (edits + 1) * self._size
                distances[batch[matched]], term_indices[batch[matched]] = np.divmod(
                    best[matched], self._size
                )
        return term_indices, distances

    def _intersect(
        self, words: list[str], lengths: np.ndarray, max_edits: int
    ) -> np.ndarray:
        """Traverse all active (word, trie node) pairs breadth-first.

        Bit j of ``states[d]`` is set if the node's prefix is within d edits of the word's first j characters.
        """
        char_masks = self._places_of_letters(words)
        best = np.full(len(words), (max_edits + 1) * self._size)
        word = np.arange(len(words))
        node = np.zeros(len(words), np.int64)
        states = [
            np.full(len(words), (2 << edits) - 1) for edits in range(max_edits + 1)
        ]
        while word.size:
            fan_out = self._fan_out[node]
            word = np.repeat(word, fan_out)
            node = concat_ranges(self._first_child[node], fan_out)
            states = _advance_automaton(
                [np.repeat(state, fan_out) for state in states],
                char_masks[word, self._letters[node]],
            )
            active = np.flatnonzero(states[-1] & ((2 << lengths) - 1)[word])
            word, node, states = (
                word[active],
                node[active],
                [state[active] for state in states],
            )

            terminals = np.flatnonzero(self._terms[node] >= 0)
            for distance, state in enumerate(states):
                accepted = terminals[
                    (state[terminals] >> lengths[word[terminals]]) & 1 == 1
                ]
                np.minimum.at(
                    best,
                    word[accepted],
                    distance * self._size + self._terms[node[accepted]],
                )
        return best

    def _places_of_letters(self, words: list[str]) -> np.ndarray:
        """Build a bitmask per word and alphabet character, with bit j + 1 set if the character occurs at position j."""
        char_masks = np.zeros((len(words), self._alphabet.size), np.int64)
        for position, code_points in enumerate(
            np.array(words, str)[:, None].view(np.uint32).T
        ):
            char_indices = np.minimum(
                self._alphabet.searchsorted(code_points), self._alphabet.size - 1
            )
            in_alphabet = np.flatnonzero(self._alphabet[char_indices] == code_points)
            char_masks[in_alphabet, char_indices[in_alphabet]] |= 2 << position
        return char_masks


def _advance_automaton(
    states: list[np.ndarray], char_masks: np.ndarray
) -> list[np.ndarray]:
    """Consume one character, applying the match, insertion, substitution and deletion transitions."""
    next_states = [(states[0] << 1) & char_masks]
    for prev_row, curr_row in zip(states, states[1:]):
        next_states.append(
            (curr_row << 1) & char_masks | prev_row | (prev_row | next_states[-1]) << 1
        )
    return next_states
