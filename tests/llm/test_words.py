"""Tests for the array helpers against pure Python reference implementations."""

import re
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import EDGE_CASE_TEXTS
from trophylake.llm.shingles import extract_shingles
from trophylake.llm.tasks import committed_file, text_chunks
from trophylake.llm.tokenizing import WORD_TOKENIZER, Encoder, resolve_vocabulary_path
from trophylake.llm.words import hash_words, split_normalized_words, split_words

TEXTS = st.lists(
    st.text(" \t\n\x0b\x1c\x85 aAbÉ'.", max_size=30), min_size=1, max_size=6
)
deterministic_settings = settings(derandomize=True, database=None, deadline=None)


def words_per_text(words) -> list[list[str]]:
    return [
        words.values[start:end].to_pylist() for start, end in pairwise(words.bounds)
    ]


@deterministic_settings
@given(TEXTS)
def test_splits_words_on_ascii_whitespace_only(texts):
    expected = [re.findall(r"[^\x20\x09-\x0D]+", text) for text in texts]
    assert words_per_text(split_words(pa.array(["skipped", *texts])[1:])) == expected


def test_normalization_lowercases_and_strips_unicode_punctuation():
    texts = pa.array(["“Héllo,” WORLD—it's 42!", "", "…", "a"])
    assert words_per_text(split_normalized_words(texts)) == [
        ["héllo", "world", "it", "s", "42"],
        [],
        [],
        ["a"],
    ]


def test_word_hash_depends_on_every_byte():
    long_words = {
        "a" * prefix_len + "b" + "a" * suffix_len
        for prefix_len in range(30)
        for suffix_len in range(30)
    }
    distinct_words = sorted({"", "\0", "\0\0", "a", "a\0", *long_words})
    hashes = hash_words(pa.array(distinct_words + distinct_words[::-1])).tolist()
    assert len(set(hashes)) == len(distinct_words) and hashes == hashes[::-1]


@deterministic_settings
@given(TEXTS)
def test_shingle_keys_map_one_to_one_to_shingles(texts):
    word_lists = [text.encode().lower().split() for text in texts]
    shingles = [
        tuple(words[start : start + 3])
        for words in word_lists
        if words
        for start in range(max(len(words) - 2, 1))
    ]
    keys = extract_shingles(pa.array(texts), 3).keys.tolist()
    assert (
        len(set(zip(keys, shingles, strict=True)))
        == len(set(keys))
        == len(set(shingles))
    )


@pytest.mark.parametrize("name", [WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_encoder_matches_tokenizer_regardless_of_cache_state(name, monkeypatch):
    monkeypatch.setattr("trophylake.llm.tokenizing._REMEMBERED_BYTES", 2000)
    tokenizer_json = resolve_vocabulary_path(None, name).read_text(encoding="utf-8")
    encoder = Encoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    fragments = st.sampled_from(
        [
            *" \n\x0b\x1c.,!'sΣİ1́",
            "word",
            "Éß",
            "'ll",
            "<|endoftext|>",
            *EDGE_CASE_TEXTS[1:-1],
        ]
    )

    @deterministic_settings
    @given(
        st.lists(
            st.lists(fragments | st.text(max_size=3), max_size=25).map("".join),
            min_size=1,
            max_size=5,
        )
    )
    def assert_encodings_match(texts):
        expected = [
            [*tokenizer.encode(text, add_special_tokens=False).ids, 1] for text in texts
        ]
        ids, counts = encoder.encode(pa.array(texts), 1)
        assert (ids.tolist(), counts.tolist()) == (
            sum(expected, []),
            [len(token_ids) for token_ids in expected],
        )

    assert_encodings_match()


def test_chunking_never_splits_a_text():
    texts = ["abc", "", "x" * 50, "de", "f"]
    chunks = [
        chunk["text"].to_pylist()
        for chunk in text_chunks([pa.record_batch({"text": texts})], 8)
    ]
    assert len(chunks) > 1 and sum(chunks, []) == texts


def test_failed_write_leaves_no_partial_file(tmp_path):
    with pytest.raises(OSError, match="lost"), committed_file(
        f"{tmp_path}/file"
    ) as file:
        file.write(b"half")
        assert not (tmp_path / "file").exists()
        raise OSError("lost")
    assert not list(tmp_path.iterdir())
