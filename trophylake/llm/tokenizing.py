"""Encode texts as token ids using a given ``tokenizers`` vocabulary."""

import os
import string
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from trophylake.llm.tasks import cache_per_worker
from trophylake.llm.words import lengths_to_offsets, split_words

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
WORD_TOKENIZER = "word_bpe_49k.json"

# Each chunk scans the word cache once, so use larger chunks than elsewhere to amortize the cost.
ENCODING_CHUNK_BYTES = 1 << 22

_REMEMBERED_BYTES = 1 << 26
_TEXTS_PER_CALL = 1000
_TOKEN_IDS_TYPE = pa.list_(pa.uint32())

_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PUNCTUATION = ".,!?;:"
_PLAIN_WORD = f"^[{_LETTERS}]+[{_PUNCTUATION}]*$"


def resolve_vocabulary_path(path: str | None, default_name: str) -> Path:
    """Return ``path`` if given, otherwise ``default_name`` under ``TOKENIZER_DIR``. Only the driver needs access to it."""
    return Path(path) if path else Path(os.environ[TOKENIZER_DIR_ENV_VAR], default_name)


class Encoder:
    """Produces the same token ids as the underlying tokenizer, without adding special tokens.

    A tokenizer that discards whitespace encodes each word independently. Since most words repeat, it
    is then called once per distinct word and the results are stored in a size-bounded cache.
    """

    def __init__(self, tokenizer_json: str, specials_as_text: bool = False):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = specials_as_text
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        probe_text = " It's  a\ttest,\n\nof 12 words. "
        self._by_word = (
            self._ask([probe_text]).flatten() == self._ask(probe_text.split()).flatten()
        )
        self._letters = self._letter_forms() if self._by_word else {}
        probe_words = [_LETTERS, *(f"{letter}s{_PUNCTUATION}" for letter in _LETTERS)]
        self._has_shortcut = self._by_word and self._ask(
            probe_words
        ) == self._ask_model(probe_words)
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], _TOKEN_IDS_TYPE)

    def encode(self, texts: pa.Array, eos_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``eos_id`` after each text, and per-text token counts including it."""
        if self._by_word:
            words = split_words(texts)
            dict_encoded = words.values.dictionary_encode()
            token_ids = self._recall(
                dict_encoded.dictionary.cast(pa.large_string())
            ).take(dict_encoded.indices)
            offsets = lengths_to_offsets(token_ids.value_lengths().to_numpy())[
                words.bounds
            ]
        else:
            token_ids = self._ask(texts.to_pylist())
            offsets = lengths_to_offsets(token_ids.value_lengths().to_numpy())
        return (
            np.insert(token_ids.flatten().to_numpy(), offsets[1:], eos_id),
            np.diff(offsets) + 1,
        )

    def _recall(self, words: pa.Array) -> pa.Array:
        """Look up the token ids of distinct words, encoding and caching any cache misses."""
        if self._words.nbytes + self._ids.nbytes > _REMEMBERED_BYTES:
            # Evict the newer half of the cache, since the words seen first are the frequent ones.
            num_retained = len(self._words) // 2
            self._words, self._ids = (
                self._words[:num_retained],
                self._ids[:num_retained],
            )
        input_idx = pc.index_in(self._words, words)
        cache_idx = np.full(len(words), -1)
        cache_idx[input_idx.drop_null().to_numpy()] = pc.indices_nonzero(
            input_idx.is_valid()
        ).to_numpy()

        use_fast_path = (
            pc.match_substring_regex(words, _PLAIN_WORD).to_numpy(zero_copy_only=False)
            & self._has_shortcut
        )
        fast_misses = np.flatnonzero((cache_idx < 0) & use_fast_path)
        slow_misses = np.flatnonzero((cache_idx < 0) & ~use_fast_path)
        misses = np.concatenate([fast_misses, slow_misses])
        cache_idx[misses] = len(self._words) + np.arange(len(misses))
        new_ids = [
            self._ask_model(words.take(fast_misses).to_pylist()),
            self._ask(words.take(slow_misses).to_pylist()),
        ]
        self._words = pa.concat_arrays([self._words, words.take(misses)])
        self._ids = pa.concat_arrays([self._ids, *new_ids])
        # The allocator would otherwise retain the memory of every replaced cache array.
        pa.default_memory_pool().release_unused()
        return self._ids.take(cache_idx)

    def _ask(self, texts: list[str]) -> pa.Array:
        batches = (
            texts[start : start + _TEXTS_PER_CALL]
            for start in range(0, len(texts), _TEXTS_PER_CALL)
        )
        encode = self._tokenizer.encode_batch_fast
        return pa.array(
            [
                encoding.ids
                for batch in batches
                for encoding in encode(batch, add_special_tokens=False)
            ],
            _TOKEN_IDS_TYPE,
        )

    def _ask_model(self, words: list[str]) -> pa.Array:
        """Encode plain words directly, bypassing their predictable normalization and pre-tokenization (two thirds of the runtime)."""
        tokenize = self._tokenizer.model.tokenize
        token_ids = []
        for word in words:
            letters = word.rstrip(_PUNCTUATION)
            tokens = tokenize(letters.translate(self._letters))
            if letters != word:
                tokens += tokenize(word[len(letters) :])
            token_ids.append([token.id for token in tokens])
        return pa.array(token_ids, _TOKEN_IDS_TYPE)

    def _letter_forms(self) -> dict[int, str]:
        """Build a translation table from each letter to its normalized, pre-tokenized form."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        if normalizer is None or pre_tokenizer is None:
            return {}
        pre_tokenized = {
            ord(letter): pre_tokenizer.pre_tokenize_str(
                normalizer.normalize_str(letter)
            )
            for letter in _LETTERS
        }
        return {
            code_point: "".join(piece for piece, _ in pieces)
            for code_point, pieces in pre_tokenized.items()
        }


def shared_encoder(
    spark: SparkSession,
    tokenizer_path: str | None = None,
    specials_as_text: bool = False,
) -> Callable[[], Encoder]:
    """Return a getter that tasks call to obtain their worker's cached ``Encoder``."""
    tokenizer_json = resolve_vocabulary_path(tokenizer_path, WORD_TOKENIZER).read_text(
        encoding="utf-8"
    )
    return cache_per_worker(spark, Encoder, tokenizer_json, specials_as_text)
