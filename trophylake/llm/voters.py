"""Lexicon and regex labeling functions that vote on whether a text is toxic. Each may be noisy on its own."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from trophylake.llm.words import Runs, split_normalized_words

# Common abusive English words by category. ``mine_lexicons`` covers other languages and jargon.
LEXICONS = {
    "insults": "buffoon clown cretin dumb fool idiot idiots imbecile jerk loser losers moron morons stupid".split(),
    "contempt": "despicable disgusting filth garbage pathetic repulsive scum trash vermin vile worthless".split(),
    "profanity": "asshole bastard bitch bullshit crap dickhead fuck fucking prick shit".split(),
    "violence": "choke kill lynch murder slaughter stab strangle".split(),
}
# Polite words that suggest non-toxic text.
COURTESY_WORDS = "apologies appreciate grateful kindly please regards sorry thank thanks welcome".split()
# RE2 patterns for phrases and typography associated with abuse.
PATTERNS = {
    "name_calling": r"(?i)\byou(?:'re| are) (?:such an?|nothing but|a (?:complete|total|bunch of)|so full of)\b",
    "dismissal": r"(?i)\b(?:shut up|get lost|drop dead|go to hell|go die|kill yourself|nobody likes you)\b",
    "threat": r"(?i)\bi(?:'ll| will| am going to) (?:hurt|kill|destroy|find) you\b",
    "masked_word": r"[A-Za-z][*#$@%]{2,}[A-Za-z]",
    "shouting": r"(?:[A-Z]{3,}[ ,.!]+){4}",
    "exclaiming": r"[!?]{3}",
}
STEM_LENGTHS = (3, 4, 5, 7)

# Thresholds on the ratio of abusive words to all words: dense at or above the first, incidental below the second.
DENSE_SHARE, _INCIDENTAL_SHARE = 0.005, 0.002
_AGGREGATE_VOTER_POLARITY = {
    "repeated_abuse": 1,
    "dense_abuse": 1,
    "no_abuse": -1,
    "incidental_abuse": -1,
    "courteous": -1,
}


class Evidence(NamedTuple):
    """Tokens, abuse statistics and votes for a batch of texts. ``words`` holds indices into ``vocabulary``."""

    vocabulary: pa.Array
    words: Runs
    abuse: np.ndarray
    abuse_share: np.ndarray
    votes: np.ndarray


def expand_to_terms(words: pa.Array) -> list[pa.Array]:
    """Return each word's lookup terms: itself and stems such as ``idiot*``, null unless shorter than the word."""
    lengths = pc.utf8_length(words)
    stems = [
        pc.utf8_replace_slice(words, length, 1 << 31, "*") for length in STEM_LENGTHS
    ]
    return [
        words,
        *(
            pc.if_else(pc.greater(lengths, length), stem, None)
            for length, stem in zip(STEM_LENGTHS, stems)
        ),
    ]


class Voters:
    """Labeling functions: one per lexicon, one per pattern, and five that aggregate matches across all lexicons."""

    def __init__(
        self,
        lexicons: Mapping[str, Sequence[str]],
        patterns: Mapping[str, str] = PATTERNS,
    ):
        self.lexicons = dict(lexicons)
        self.patterns = dict(patterns)
        self.names = [*lexicons, *patterns, *_AGGREGATE_VOTER_POLARITY]
        self.polarity = np.array(
            [1] * (len(lexicons) + len(patterns))
            + list(_AGGREGATE_VOTER_POLARITY.values())
        )

    def examine(self, texts: pa.Array) -> Evidence:
        words = split_normalized_words(texts)
        encoded = words.values.dictionary_encode()
        word_ids = encoded.indices.to_numpy()
        membership = self._listed(encoded.dictionary)
        match_positions = np.flatnonzero(membership.any(axis=1)[word_ids])
        match_text_indices = np.searchsorted(words.bounds, match_positions, "right") - 1

        def count_matches(vocabulary_mask: np.ndarray) -> np.ndarray:
            return np.bincount(
                match_text_indices[vocabulary_mask[word_ids[match_positions]]],
                minlength=len(texts),
            )

        *lexicon_counts, courtesy_counts = map(count_matches, membership.T)
        abuse_counts = count_matches(membership[:, :-1].any(axis=1))
        abuse_ratios = abuse_counts / np.maximum(words.counts, 1)
        votes = [
            *(counts > 0 for counts in lexicon_counts),
            *(
                pc.match_substring_regex(texts, pattern).to_numpy(zero_copy_only=False)
                for pattern in self.patterns.values()
            ),
            abuse_counts >= 2,
            (abuse_counts >= 2) & (abuse_ratios >= DENSE_SHARE),
            abuse_counts == 0,
            (abuse_counts > 0) & (abuse_ratios < _INCIDENTAL_SHARE),
            courtesy_counts > abuse_counts,
        ]
        return Evidence(
            encoded.dictionary,
            Runs(word_ids, words.bounds),
            abuse_counts,
            abuse_ratios,
            np.column_stack(votes),
        )

    def _listed(self, vocabulary: pa.Array) -> np.ndarray:
        """Return a boolean word-by-lexicon membership matrix, with ``COURTESY_WORDS`` as the last column."""
        lexicons = [
            pa.array(terms, pa.large_string())
            for terms in (*self.lexicons.values(), COURTESY_WORDS)
        ]
        membership = np.zeros((len(vocabulary), len(lexicons)), bool)
        for terms in expand_to_terms(vocabulary):
            matched_ids = pc.indices_nonzero(
                pc.is_in(terms, pa.concat_arrays(lexicons))
            )
            for lexicon_index, lexicon in enumerate(lexicons):
                membership[
                    matched_ids.filter(
                        pc.is_in(terms.take(matched_ids), lexicon)
                    ).to_numpy(),
                    lexicon_index,
                ] = True
        return membership
