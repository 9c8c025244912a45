"""Toxicity scoring based on exact and fuzzy lexicon matches and their surrounding context."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from pricetrail.llm.frames import map_text_batches, with_struct_fields
from pricetrail.llm.lexicon import Lexicon
from pricetrail.llm.words import WordCache, Words, letters_and_digits, split_words

# Cue words for reported speech and for addressing the reader directly.
REPORTING_WORDS = """
    said says wrote writes called calls calling quote quoted word words term slur insult
    dijo llamó palabra sagte nannte wort dit traité mot
""".split()
SECOND_PERSON_WORDS = (
    "you your yours yourself ur tú eres usted vos bist dich dein toi vous".split()
)

# Symbols used to mask a letter within a word, and opening/closing quotation mark pairs.
_OBFUSCATION_CHARS = b"@$*!#"
_QUOTATION_MARKS = ('""', "“”", "„“", "«»")

# Context window size in words on each side of a term, and the confidence that a single cue indicates a quotation.
_WINDOW_WORDS, _CUE_TRUST = 8, 0.9

# Minimum word lengths for a fuzzy match at edit distance 1 and 2, respectively.
_MIN_LETTERS_FOR_EDITS = (4, 8)

_MISSPELLING_WEIGHT = 0.75


@dataclass(frozen=True)
class ToxicityModel:
    """Model parameters for `score_toxicity`, either set manually or fitted to labels.

    ``terms`` maps lowercase words to their weight of evidence, about 6 for a clear insult. ``trust``
    maps each term to the fraction of that weight given to its misspellings. ``ordinary`` is an allowlist
    of valid words excluded from fuzzy matching. ``coefficients`` convert `TermFinder.features` to log-odds.
    """

    terms: Mapping[str, float]
    trust: Mapping[str, float] = field(default_factory=dict)
    ordinary: frozenset[str] = frozenset()
    coefficients: tuple[float, ...] = (-4.0, 3.0, 1.0, 0.5, 0.0)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``toxicity`` score in [0, 1] and the match counts ``n_terms``, ``n_misspelled`` and ``n_quoted``.

    Scoring uses the full text and no other column. A null or empty text is scored as a text with no
    matches, and duplicate rows get the same score. Does not shuffle.
    Empty input yields empty output. Other columns pass through unless they share a name with an output column.
    """

    def score_batches(batches: Iterator[list[bytes]]) -> Iterator[tuple]:
        finder = TermFinder(model)
        for texts in batches:
            features, counts = finder.features(texts)
            yield sigmoid(features @ model.coefficients), *counts

    return with_struct_fields(
        docs,
        map_text_batches(
            "toxicity double, n_terms long, n_misspelled long, n_quoted long",
            score_batches,
        ),
    )


class TermFinder:
    """Matches a model's lexicon terms against batches of texts."""

    def __init__(self, model: ToxicityModel):
        self.terms = sorted(model.terms, key=lambda term: (-model.terms[term], term))
        self._ordinary = model.ordinary
        self._lexicon = Lexicon(self.terms)
        self._memo = WordCache(self._look_up)
        self._weights = np.array([model.terms[term] for term in self.terms])
        self._trust = np.array(
            [model.trust.get(term, _MISSPELLING_WEIGHT) for term in self.terms]
        )

    def match(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the term index (-1 if unmatched) and a misspelling flag for each vocabulary word."""
        codes = np.array(
            self._memo(words.vocabulary.to_numpy(zero_copy_only=False).tolist()),
            np.int64,
        )
        return codes >> 1, (codes & 1 == 1) & (codes >= 0)

    def features(self, texts: list[bytes]) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return the feature matrix and the per-text counts of total, misspelled and quoted matches.

        Each row holds an intercept of 1 followed by log1p of: the unquoted evidence, the part of it
        directed at the reader, the quoted evidence, and the word count.
        """
        words = toxicity_words(texts)
        term_ids, misspelled = self.match(words)
        hits = np.flatnonzero(term_ids[words.ids] >= 0)
        term_ids, misspelled = term_ids[words.ids[hits]], misspelled[words.ids[hits]]
        text_ids = words.bounds.searchsorted(hits, "right") - 1
        evidence = self._weights[term_ids] * np.where(
            misspelled, self._trust[term_ids], 1
        )
        quoted, directed = _window_scores(words, hits)

        context_weights = (1 - quoted, (1 - quoted) * directed, quoted)
        sums = [
            np.bincount(text_ids, evidence * weight, len(texts))
            for weight in context_weights
        ]
        counts = [
            np.bincount(ids, minlength=len(texts))
            for ids in (text_ids, text_ids[misspelled], text_ids[quoted > 0.5])
        ]
        return (
            np.column_stack([np.ones(len(texts)), *np.log1p([*sums, words.counts])]),
            counts,
        )

    def _look_up(self, encoded_words: list[bytes]) -> list[int]:
        """Return a match code for each word: ``2 * term_id + is_misspelled``, or -1 if unmatched."""
        words = [word.decode() for word in encoded_words]
        max_edits = np.searchsorted(
            _MIN_LETTERS_FOR_EDITS, list(map(len, words)), "right"
        )
        max_edits[[word in self._ordinary for word in words]] = 0
        term_ids, distances = self._lexicon.nearest(words, max_edits)
        return np.where(term_ids < 0, -1, 2 * term_ids + (distances > 0)).tolist()


def toxicity_words(texts: list[bytes]) -> Words:
    """Split texts into lowercase alphanumeric words, keeping obfuscation symbols between two word characters."""
    return split_words(
        [text.decode(errors="replace").lower().encode() for text in texts],
        _obfuscation_mask,
        lower=False,
    )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _obfuscation_mask(data: bytes) -> np.ndarray:
    word_mask = letters_and_digits(data)
    symbol_mask = np.frombuffer(
        data.translate(bytes(byte in _OBFUSCATION_CHARS for byte in range(256))), bool
    )
    word_mask[1:-1] |= symbol_mask[1:-1] & word_mask[:-2] & word_mask[2:]
    return word_mask


def _window_scores(words: Words, hits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return confidence scores in [0, 1] that each hit is quoted and that it is directed at the reader.

    Quotation cues are enclosing quotation marks, a line starting with ``>`` and a preceding reporting
    word. A cue word's weight decays with distance, and context windows never cross line boundaries.
    """
    newlines = np.flatnonzero(np.frombuffer(words.data, np.uint8) == ord("\n"))
    line_ids = newlines.searchsorted(words.starts[hits])
    line_start = newlines[line_ids - 1]
    line_end = newlines[line_ids]
    window_start = np.maximum(
        hits - _WINDOW_WORDS, words.starts.searchsorted(line_start)
    )
    window_end = np.minimum(
        hits + _WINDOW_WORDS + 1, words.starts.searchsorted(line_end)
    )

    def score_proximity(cues: list[str]) -> tuple[np.ndarray, np.ndarray]:
        is_cue = pc.is_in(
            words.vocabulary,
            pa.array([cue.encode() for cue in cues], pa.large_binary()),
        )
        positions = np.concatenate(
            [[-1], np.flatnonzero(is_cue.to_numpy(False)[words.ids]), [words.ids.size]]
        )
        prev_cue = positions[positions.searchsorted(hits) - 1]
        next_cue = positions[positions.searchsorted(hits, "right")]
        prev_score = np.where(
            prev_cue >= window_start, 1 - (hits - prev_cue - 1) / _WINDOW_WORDS, 0
        )
        return prev_score, np.where(
            next_cue < window_end, 1 - (next_cue - hits - 1) / _WINDOW_WORDS, 0
        )

    left = np.maximum(np.append(0, words.ends)[window_start], line_start)
    right = np.minimum(np.append(words.starts, len(words.data))[window_end], line_end)
    spans = zip(left.tolist(), words.starts[hits].tolist(), right.tolist())
    in_quotes = np.array(
        [
            _is_quoted(words.data[start:hit], words.data[hit:stop])
            for start, hit, stop in spans
        ],
        bool,
    )
    unquoted_score = (1 - _CUE_TRUST * in_quotes) * (
        1 - _CUE_TRUST * score_proximity(REPORTING_WORDS)[0]
    )
    return 1 - unquoted_score, np.maximum(*score_proximity(SECOND_PERSON_WORDS))


def _is_quoted(before: bytes, after: bytes) -> bool:
    """Return whether the position between ``before`` and ``after`` is in a blockquote or inside quotation marks."""
    _, newline, line = before.decode().rpartition("\n")
    if newline and line.lstrip().startswith(">"):
        return True
    for opening, closing in _QUOTATION_MARKS:
        outside, mark, inside = line.rpartition(opening)
        is_opening = opening != closing or not (
            outside[-1:].isalnum() or inside[:1].isspace()
        )
        if mark and is_opening and closing not in inside and closing.encode() in after:
            return True
    return False
