"""Fuzzy lookup in a lexicon, by intersecting Levenshtein automata with a trie of its terms."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tarnmill.llm.batches import expand_ranges

MAX_EDIT_DISTANCE = 2
# The automaton states for each edit distance must fit in a 32-bit mask.
MAX_TERM_LENGTH = 31 - MAX_EDIT_DISTANCE
WORDS_PER_TRAVERSAL = 1024


class LexiconTrie:
    """A trie of terms, each with its own maximum edit distance (radius) for a match."""

    def __init__(self, terms: Sequence[str], radii: Sequence[int]):
        if any(not 0 < len(term) <= MAX_TERM_LENGTH for term in terms):
            raise ValueError(f"a term must have 1 to {MAX_TERM_LENGTH} characters")
        prefixes = {
            term[:length] for term in terms for length in range(1, len(term) + 1)
        }
        # Breadth-first order keeps each node's children contiguous.
        prefixes = ["", *sorted(prefixes, key=lambda prefix: (len(prefix), prefix))]
        node_by_prefix = {prefix: node for node, prefix in enumerate(prefixes)}
        parents = [node_by_prefix[prefix[:-1]] for prefix in prefixes[1:]]
        self._first_child = 1 + np.searchsorted(parents, np.arange(len(prefixes) + 1))
        last_chars = np.array(
            [0, *(ord(prefix[-1]) for prefix in prefixes[1:])], np.uint32
        )
        self._alphabet, self._letter = np.unique(last_chars, return_inverse=True)

        self._radii = np.array(radii, np.int64)
        self._term = np.full(len(prefixes), -1)
        self._reach = np.zeros(len(prefixes), np.int64)
        self._lengths = set()
        for term_id, (term, radius) in enumerate(zip(terms, radii, strict=True)):
            self._term[node_by_prefix[term]] = term_id
            path = [node_by_prefix[term[:length]] for length in range(len(term) + 1)]
            self._reach[path] = np.maximum(self._reach[path], radius)
            self._lengths.update(
                range(max(1, len(term) - radius), len(term) + radius + 1)
            )

    def search(self, words: pa.Array) -> np.ndarray:
        """Return a (word index, term index, edit distance) row per match, sorted by word index."""
        lengths = pc.utf8_length(words).to_numpy()
        candidates = np.flatnonzero(np.isin(lengths, list(self._lengths)))
        spellings = words.take(candidates).to_numpy(zero_copy_only=False)
        results = [np.empty((0, 3), np.int64)]
        for start in range(0, len(candidates), WORDS_PER_TRAVERSAL):
            chunk = slice(start, start + WORDS_PER_TRAVERSAL)
            for word, term, edits in self._walk(
                spellings[chunk], lengths[candidates[chunk]]
            ):
                results.append(np.column_stack([candidates[chunk][word], term, edits]))
        matches = np.concatenate(results)
        return matches[np.argsort(matches[:, 0], kind="stable")]

    def _walk(self, spellings: np.ndarray, lengths: np.ndarray):
        """Traverse the trie breadth-first, advancing the automata of all words together.

        Bit `i` of `states[e]` is set if the current path is within `e` edits of the word's first
        `i` characters (Wu and Manber, 1992). A branch is pruned once no term below it can match.
        """
        char_masks = self._occurrences(spellings)
        accept_mask = np.uint32(1) << lengths.astype(np.uint32)
        word_mask = accept_mask | (accept_mask - 1)
        word = np.arange(len(spellings))
        node = np.zeros(len(spellings), np.int64)
        states = np.array(
            [
                word_mask & (2 ** (edits + 1) - 1)
                for edits in range(MAX_EDIT_DISTANCE + 1)
            ]
        )
        while len(word):
            parent_idx, node = expand_ranges(
                self._first_child[node], self._first_child[node + 1]
            )
            word = word[parent_idx]
            prev = states.take(parent_idx, axis=1)
            states = (prev << 1) & char_masks[word, self._letter[node]]
            for edits in range(1, MAX_EDIT_DISTANCE + 1):
                states[edits] |= (
                    prev[edits - 1] | (prev[edits - 1] | states[edits - 1]) << 1
                )
            states &= word_mask[word]

            active = np.flatnonzero(states[self._reach[node], np.arange(len(word))])
            word = word[active]
            node = node[active]
            states = states.take(active, axis=1)
            terminals = np.flatnonzero(self._term[node] >= 0)
            terms = self._term[node[terminals]]
            distances = (
                (states[:, terminals] & accept_mask[word[terminals]]) == 0
            ).sum(axis=0)
            is_match = distances <= self._radii[terms]
            yield word[terminals[is_match]], terms[is_match], distances[is_match]

    def _occurrences(self, spellings: np.ndarray) -> np.ndarray:
        """Build a bitmask of the 1-based positions of each alphabet character in each word."""
        code_points = spellings.astype(str).view(np.uint32).reshape(len(spellings), -1)
        char_ids = np.searchsorted(self._alphabet, code_points, side="right") - 1
        char_ids[self._alphabet[char_ids] != code_points] = 0
        char_masks = np.zeros((len(spellings), len(self._alphabet)), np.uint32)
        rows = np.arange(len(spellings))
        for position, column in enumerate(char_ids.T, start=1):
            char_masks[rows, column] |= np.uint32(1 << position)
        return char_masks
