"""Find mentions of lexicon terms and score their context to tell direct use from quotation."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tarnmill.llm.batches import Words, expand_ranges
from tarnmill.llm.lexicon_trie import LexiconTrie

# Characters used to mask letters are kept inside a spelling, where they count as edits.
OBFUSCATION_CHARS = "*!$@#%"
SEPARATOR_PATTERN = rf"[^\pL\pM\pN{OBFUSCATION_CHARS}]+"

# Number of context words on each side of a mention.
CONTEXT_WINDOW = 12
OPEN_QUOTE_PATTERN = r"""^[(\[]?["'“‘„«]"""
CLOSE_QUOTE_PATTERN = r"""(.["'“”’]|»)[.,;:!?)\]]*$"""

# Cue words for reported speech or discussion of language, and for addressing the reader, in
# English, German, French and Spanish.
REPORTING_WORDS = """
    said says wrote writes called quoted quote reported word words term slur insult
    sagte schrieb nannte zitiert wort begriff dit écrit cité mot terme
    dijo escribió llamó citó palabra término""".split()
SECOND_PERSON_WORDS = "you your yourself bist dich dein toi vous eres usted".split()

# Weight of a mention for each type of cue in its context window. Multiple weights are multiplied.
QUOTED, REPORTED, ADDRESSED = 0.4, 0.5, 1.5


@dataclass(frozen=True)
class Spellings:
    """The words of a batch and their normalised spellings (lowercased, split on punctuation).

    Attributes:
        values: The spellings of the distinct words. A word such as "you,too" has several.
        word: For each spelling, the index of its word in `words.distinct`, in ascending order.
    """

    words: Words
    values: pa.Array
    word: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Spellings":
        words = Words.of(pc.utf8_lower(texts))
        parts = pc.split_pattern_regex(words.distinct, SEPARATOR_PATTERN)
        values = pc.utf8_trim(parts.values, OBFUSCATION_CHARS)
        nonempty = np.flatnonzero(pc.binary_length(values).to_numpy())
        return cls(
            words,
            values.take(nonempty),
            parts.value_parent_indices().to_numpy()[nonempty],
        )

    def occurrences(self, spelling_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each occurrence's position and index into `spelling_ids`, which must be sorted."""
        bounds = np.searchsorted(
            self.word[spelling_ids], np.arange(len(self.words.distinct) + 1)
        )
        positions = np.flatnonzero((np.diff(bounds) > 0)[self.words.codes])
        codes = self.words.codes[positions]
        position_idx, spelling_idx = expand_ranges(bounds[codes], bounds[codes + 1])
        return positions[position_idx], spelling_idx


@dataclass(frozen=True)
class Mentions:
    """Parallel arrays of each match's text index, term index, edit distance and context score."""

    text: np.ndarray
    term: np.ndarray
    edits: np.ndarray
    context: np.ndarray


def find_mentions(
    texts: pa.Array, trie: LexiconTrie, allowlist: Sequence[str]
) -> Mentions:
    """Find all mentions, excluding words in `allowlist`. Each distinct word is looked up once."""
    spellings = Spellings.of(texts)
    matches = trie.search(spellings.values)
    is_allowed = pc.is_in(
        spellings.values.take(matches[:, 0]), pa.array(allowlist, pa.string())
    )
    matches = matches[~is_allowed.to_numpy(zero_copy_only=False)]
    positions, match_idx = spellings.occurrences(matches[:, 0])
    text_idx = spellings.words.text_of(positions)
    scores = _context_scores(spellings, positions, text_idx)
    return Mentions(text_idx, matches[match_idx, 1], matches[match_idx, 2], scores)


def _context_scores(
    spellings: Spellings, positions: np.ndarray, text_idx: np.ndarray
) -> np.ndarray:
    """Score each mention: 1 by default, lower if quoted or reported, higher for direct address."""
    words = spellings.words
    start = np.maximum(positions - CONTEXT_WINDOW, words.offsets[text_idx])
    end = np.minimum(positions + CONTEXT_WINDOW + 1, words.offsets[text_idx + 1])

    def has_cue_in_window(cues: list[str]) -> np.ndarray:
        is_cue = pc.is_in(spellings.values, pa.array(cues, spellings.values.type))
        cue_positions, _ = spellings.occurrences(np.flatnonzero(is_cue))
        return np.searchsorted(cue_positions, start) < np.searchsorted(
            cue_positions, end
        )

    def find_quotes(pattern: str) -> np.ndarray:
        has_quote = pc.match_substring_regex(words.distinct, pattern).to_numpy(
            zero_copy_only=False
        )
        return np.concatenate(
            [[-1], np.flatnonzero(has_quote[words.codes]), [len(words.codes)]]
        )

    open_quotes = find_quotes(OPEN_QUOTE_PATTERN)
    close_quotes = find_quotes(CLOSE_QUOTE_PATTERN)
    quote_start = open_quotes[np.searchsorted(open_quotes, positions, side="right") - 1]
    quote_end = close_quotes[np.searchsorted(close_quotes, quote_start)]
    is_quoted = (start <= quote_start) & (positions <= quote_end) & (quote_end < end)
    is_addressed = has_cue_in_window(SECOND_PERSON_WORDS) & ~is_quoted
    is_reported = has_cue_in_window(REPORTING_WORDS) & ~is_addressed
    return QUOTED**is_quoted * REPORTED**is_reported * ADDRESSED**is_addressed
