"""Test that sequence packing round-trips exactly and follows the sum-of-squares rule."""

import zlib
from collections import Counter, defaultdict
from random import Random

import numpy as np
from tokenizers import Tokenizer

from tests.llm.support import EDGE_CASE_TEXTS, documents, random_text, table
from tests.support import collect_sorted_rows
from trophylake.llm.packing import (
    SumOfSquaresPacker,
    assemble_sequences,
    pack_documents,
    packing_plan,
)
from trophylake.llm.tokenizing import WORD_TOKENIZER, resolve_vocabulary_path


def check_sequence_lengths(chunks: list[dict]) -> dict[int, int]:
    """Return the length of each sequence, asserting that its chunks are contiguous from offset 0."""
    sequence_lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk["offset"]):
        assert chunk["offset"] == sequence_lengths[chunk["sequence_id"]]
        sequence_lengths[chunk["sequence_id"]] += chunk["length"]
    return sequence_lengths


def test_each_placement_minimizes_sum_of_squares():
    rng, window = Random(7), 12
    packer, bin_loads = SumOfSquaresPacker(window), []

    def placement_cost(bin_index: int, length: int) -> int:
        load_counts = Counter(
            load + length * (i == bin_index) for i, load in enumerate([*bin_loads, 0])
        )
        return sum(count**2 for load, count in load_counts.items() if 0 < load < window)

    for length in rng.choices(range(1, window + 1), k=200):
        min_cost = min(
            placement_cost(i, length)
            for i, load in enumerate([*bin_loads, 0])
            if load + length <= window
        )
        bin_index, offset = packer.place(length)
        assert placement_cost(bin_index, length) == min_cost
        bin_loads += [0] * (bin_index == len(bin_loads))
        assert offset == bin_loads[bin_index] <= window - length
        bin_loads[bin_index] += length


def test_every_token_is_packed_into_exactly_one_chunk(spark):
    rng, window = Random(8), 64
    texts = [random_text(rng, rng.randrange(40)) for _ in range(200)]
    texts += [*EDGE_CASE_TEXTS, "a " * 63, "a " * 64, random_text(rng, 30_000)]
    rows = [*enumerate(texts), (None, "no id"), *[(0, "a repeated row")] * 50]
    tokenizer = Tokenizer.from_file(str(resolve_vocabulary_path(None, WORD_TOKENIZER)))
    expected = Counter()
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        expected.update(
            (doc_id, start, len(ids), ids[start : start + window].tobytes())
            for start in range(0, len(ids), window)
        )

    corpus = documents(spark, rows, "lane length ids offset")
    chunks = (
        pack_documents(corpus, window=window, documents_per_lane=20)
        .toArrow()
        .to_pylist()
    )

    assert (
        Counter(
            (chunk["doc_id"], chunk["start"], chunk["doc_tokens"], chunk["ids"])
            for chunk in chunks
        )
        == expected
    )
    for chunk in chunks:
        assert (4 * chunk["length"], chunk["ids_crc32"]) == (
            len(chunk["ids"]),
            zlib.crc32(chunk["ids"]),
        )
    assert max(check_sequence_lengths(chunks).values()) == window
    assert pack_documents(corpus.limit(0)).isEmpty()


def test_sequences_are_padded_unless_their_length_is_a_power_of_two(spark):
    def to_bytes(*ids: int) -> bytes:
        return np.array(ids, "<u4").tobytes()

    rows = [
        (0, 2, 1, to_bytes(9)),
        (0, 0, 2, to_bytes(7, 1)),
        (1, 0, 4, to_bytes(4, 5, 6, 1)),
    ]
    chunks = table(
        spark, "sequence_id long, offset long, length long, ids binary", rows
    )
    assert collect_sorted_rows(assemble_sequences(chunks, window=8, pad_id=300)) == [
        (0, 3, [0, 2], to_bytes(7, 1, 9, *[300] * 5)),
        (1, 4, [0], to_bytes(4, 5, 6, 1)),
    ]


def test_packing_efficiency_on_sample_data(spark, sample_data):
    sequence_lengths = check_sequence_lengths(
        packing_plan(spark, str(sample_data / "sf0.01")).toArrow().to_pylist()
    )
    assert max(sequence_lengths.values()) == 2048 and sum(
        sequence_lengths.values()
    ) > 0.98 * 2048 * len(sequence_lengths)
