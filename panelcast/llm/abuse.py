"""Match texts against an abuse lexicon and weight each hit by its context."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from panelcast.llm import arrays
from panelcast.llm.fuzzy_trie import MAX_EDITS, FuzzyTrie

# Letters and digits, plus the symbols that replace letters inside an obfuscated word.
WORD_PATTERN = r"[\p{L}\p{M}\p{N}]++(?:[@$*!]{1,2}[\p{L}\p{M}\p{N}]++){0,4}"

# Cue words for direct address and reported speech in English, German, French and Spanish.
SECOND_PERSON_CUES = "you your yourself du dich dein deine tu toi vous eres tú usted"
REPORTED_SPEECH_CUES = (
    "called quote quoted said says slur term word wrote "
    "nannte sagte schrieb wort zitat cité dit mot traité dijo escribió llamó palabra"
)

_LEETSPEAK_TABLE = str.maketrans("013457@$!", "oieastasi")
_OPENING_QUOTES = tuple("\"'“„‘«")
_CLOSING_QUOTES = tuple("\"'”“’»")

# Allowlisting a word that is only a fuzzy match covers all words sharing a prefix of this length.
_ALLOWLIST_PREFIX_LENGTH = 6

# Each point of context score doubles a hit's weight. Enclosing quotation marks add this score,
# an adjacent cue adds 1 or -1, and the total is clipped to the range.
_QUOTED_SCORE = -2.0
_SCORE_RANGE = (-3.0, 1.0)

# Token features: hit counts by edit distance, cue score, and opening and closing quote flags.
_NUM_EDIT_LEVELS = MAX_EDITS + 1
_NEUTRAL_TOKEN_FEATURES = (0,) * (_NUM_EDIT_LEVELS + 3)
_MAX_CACHED_TOKENS = 1 << 18


@dataclass(frozen=True)
class Lexicon:
    """Abusive ``terms`` with maximum edit distances, abusive ``stems`` and a ``harmless`` allowlist.

    An allowlist entry ending in ``~`` is a prefix. A hit's weight is multiplied by
    ``edit_discount`` for each edit.
    """

    terms: Mapping[str, int]
    stems: frozenset[str] = frozenset()
    harmless: frozenset[str] = frozenset()
    context_words: int = 6
    edit_discount: float = 0.6


class LexiconMatcher:
    """Matches batches of texts against a lexicon. It holds bounded caches, so create one per task."""

    def __init__(self, lexicon: Lexicon) -> None:
        self._lexicon = lexicon
        self._trie = FuzzyTrie(lexicon.terms, lexicon.stems)
        self._cues = dict.fromkeys(SECOND_PERSON_CUES.split(), 1) | dict.fromkeys(
            REPORTED_SPEECH_CUES.split(), -1
        )
        self._find_words = regex.compile(WORD_PATTERN).findall
        # A cached method would hold a reference to the matcher and keep it alive after its task.
        self._readings: dict[str, tuple[int, ...] | None] = {}

    def matches(self, word: str) -> list[tuple[int, str]]:
        """Return the fuzzy matches for a lowercase word, including its leetspeak-decoded form."""
        matches = self._trie.matches(word)
        return (
            matches
            if word.isalpha()
            else matches + self._trie.matches(word.translate(_LEETSPEAK_TABLE))
        )

    def edits(self, word: str) -> int | None:
        """Return a lowercase word's edit distance to the nearest term, or ``None`` if not a hit."""
        matches = self.matches(word)
        if (
            not matches
            or word.isdigit()
            or self.clearing_entry(word) in self._lexicon.harmless
        ):
            return None
        return None if word in self._lexicon.harmless else min(matches)[0]

    def clearing_entry(self, word: str) -> str:
        """Return a word's allowlist entry: its prefix, or the whole word if short or abusive as is."""
        prefix = word[:_ALLOWLIST_PREFIX_LENGTH]
        lexicon = self._lexicon
        has_stem = any(
            word[:length] in lexicon.stems
            for length in range(_ALLOWLIST_PREFIX_LENGTH + 1)
        )
        return (
            word
            if has_stem or word in lexicon.terms or word == prefix
            else f"{prefix}~"
        )

    def read(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's hit counts (``n_hits``, ``n_quoted``) and total weight (``evidence``).

        ``by_edits`` holds the undiscounted weights of hits at edit distances 0, 1 and 2.
        """
        token_lists = pc.utf8_split_whitespace(pc.utf8_lower(texts))
        offsets = arrays.lengths_to_offsets(arrays.value_lengths(token_lists))
        tokens = token_lists.flatten().dictionary_encode()
        features = np.zeros((len(tokens.dictionary), len(_NEUTRAL_TOKEN_FEATURES)))
        if len(cache := self._readings) > _MAX_CACHED_TOKENS:
            cache.clear()
        for token_id, token in enumerate(
            tokens.dictionary.to_numpy(zero_copy_only=False)
        ):
            if token not in cache:
                cache[token] = self._read_token(token)
            if token_features := cache[token]:
                features[token_id] = token_features

        token_ids = tokens.indices.to_numpy()
        hits = np.flatnonzero(features[:, :_NUM_EDIT_LEVELS].any(axis=1)[token_ids])
        text_idx = arrays.parent_index_at(offsets, hits)
        scores = self._context_scores(
            features, token_ids, hits, offsets[text_idx], offsets[text_idx + 1]
        )
        by_edits = np.zeros((len(texts), _NUM_EDIT_LEVELS))
        np.add.at(
            by_edits,
            text_idx,
            features[token_ids[hits], :_NUM_EDIT_LEVELS] * np.exp2(scores)[:, None],
        )
        totals = {
            "n_hits": np.bincount(text_idx, minlength=len(texts)),
            "n_quoted": np.bincount(text_idx[scores < 0], minlength=len(texts)),
            "evidence": by_edits
            @ self._lexicon.edit_discount ** np.arange(_NUM_EDIT_LEVELS),
            "by_edits": arrays.list_column(
                by_edits.ravel(), np.arange(len(texts) + 1) * _NUM_EDIT_LEVELS
            ),
        }
        return pa.StructArray.from_arrays(list(totals.values()), list(totals))

    def _read_token(self, token: str) -> tuple[int, ...] | None:
        """Return a token's features, or ``None`` if they are all zero."""
        if token.isalpha():
            if token not in self._cues and not self._trie.matches(token):
                return None
            words = [token]
        else:
            words = self._find_words(token)
        features = (
            *map(list(map(self.edits, words)).count, range(_NUM_EDIT_LEVELS)),
            self._cues.get(words[0], 0) if words else 0,
            token.lstrip("([").startswith(_OPENING_QUOTES),
            token.rstrip(".,;:!?)]").endswith(_CLOSING_QUOTES),
        )
        return None if features == _NEUTRAL_TOKEN_FEATURES else features

    def _context_scores(
        self,
        features: np.ndarray,
        token_ids: np.ndarray,
        hits: np.ndarray,
        text_starts: np.ndarray,
        text_ends: np.ndarray,
    ) -> np.ndarray:
        """Score each hit: positive for direct address, negative for quoted or reported speech."""
        radius = self._lexicon.context_words
        scores = np.zeros(len(hits))
        quote_opened, quote_closed = np.zeros((2, len(hits)), dtype=bool)
        for offset in range(-radius, radius + 1):
            in_bounds = (hits + offset >= text_starts) & (hits + offset < text_ends)
            *_, cue, opens_quote, closes_quote = (
                features[token_ids.take(hits + offset, mode="clip")].T * in_bounds
            )
            scores += cue * (1 - max(abs(offset) - 1, 0) / radius)
            if offset <= 0:
                quote_opened |= opens_quote > 0
            if offset < 0:
                quote_opened &= closes_quote == 0
            else:
                quote_closed |= closes_quote > 0
        scores = np.where(
            quote_opened & quote_closed, np.minimum(scores, 0) + _QUOTED_SCORE, scores
        )
        return np.clip(scores, *_SCORE_RANGE)
