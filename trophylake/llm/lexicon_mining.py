"""Language-agnostic mining of abusive-term lexicons from labelled examples."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, sqrt

from trophylake.llm.tasks import text_chunks
from trophylake.llm.voters import DENSE_SHARE, Voters, expand_to_terms
from trophylake.llm.words import (
    Runs,
    lengths_to_offsets,
    owners,
    split_normalized_words,
)

MINED_LEXICONS = 6
MAX_CANDIDATES = 10_000

_MIN_TOXIC_TEXTS = 3
_MIN_STEM_ADVANTAGE = 1.25
_RESIDUAL_DECAY = 1 / 3
_MIN_GAIN = 0.4


def mine_lexicons(
    examples: DataFrame,
    seed_terms: Sequence[str] = (),
    num_lexicons: int = MINED_LEXICONS,
    max_candidates: int = MAX_CANDIDATES,
) -> dict[str, list[str]]:
    """Mine words and stems that indicate toxicity in ``examples`` (``text``, ``toxic``), excluding ``seed_terms``.

    Candidates are terms that occur in several toxic texts and very few clean ones. They are selected
    greedily, and a toxic text is down-weighted for each term that already covers it. This keeps out
    benign words from heavily duplicated toxic texts. A second pass covers the remainder with terms
    that also occur in clean texts, but are not repeated there. ``examples`` must be of bounded size.
    """
    mined_terms: list[str] = []
    for repeated_only in (False, True):
        candidates = _select_candidates(examples, repeated_only, max_candidates)
        if len(candidates):
            mined_terms += _greedy_cover(
                examples,
                _drop_redundant_terms(candidates),
                [*seed_terms, *mined_terms],
                repeated_only,
            )
    mined_terms = [
        term for term in dict.fromkeys(mined_terms) if term not in seed_terms
    ]
    return {
        f"mined_{index + 1}": mined_terms[index::num_lexicons]
        for index in range(min(num_lexicons, len(mined_terms)))
    }


def _extract_terms(texts: pa.Array, repeated_only: bool) -> tuple[pa.Array, Runs]:
    """Return the vocabulary of ``texts`` and the vocabulary indices of the terms in each text."""
    words = split_normalized_words(texts)
    encoded_words = words.values.dictionary_encode()
    term_variants = expand_to_terms(encoded_words.dictionary)
    terms = pa.concat_arrays(term_variants).dictionary_encode()
    term_indices = (
        terms.indices.fill_null(-1)
        .to_numpy()
        .reshape(len(term_variants), -1)[:, encoded_words.indices.to_numpy()]
    )
    text_term_keys, counts = np.unique(
        (owners(words.counts) << 32 | term_indices)[term_indices >= 0],
        return_counts=True,
    )
    if repeated_only:
        text_term_keys = text_term_keys[
            counts >= np.maximum(2, DENSE_SHARE * words.counts[text_term_keys >> 32])
        ]
    bounds = np.searchsorted(text_term_keys, np.arange(len(texts) + 1) << 32)
    return terms.dictionary.cast(pa.string()), Runs(text_term_keys & 0xFFFFFFFF, bounds)


def _select_candidates(
    examples: DataFrame, repeated_only: bool, limit: int
) -> pa.Table:
    def count_doc_frequencies(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            vocabulary, text_terms = _extract_terms(chunk["text"], repeated_only)
            is_toxic = np.repeat(chunk["toxic"].to_numpy() == 1, text_terms.sizes)
            doc_counts = [
                np.bincount(text_terms.keys[mask], minlength=len(vocabulary))
                for mask in (is_toxic, ~is_toxic)
            ]
            yield pa.record_batch(
                [vocabulary, *doc_counts], ["term", "toxic", "clean"]
            ).filter(sum(doc_counts) > 0)

    toxic_count = col("toxic")
    clean_count = col("clean")
    counts_by_term = examples.mapInArrow(
        count_doc_frequencies, "term string, toxic long, clean long"
    ).groupBy("term")
    candidates = counts_by_term.agg(
        F.sum(toxic_count).alias("toxic"), F.sum(clean_count).alias("clean")
    ).filter(
        (toxic_count >= _MIN_TOXIC_TEXTS)
        & (clean_count <= sqrt(toxic_count) + toxic_count / 20)
    )
    return (
        candidates.orderBy(desc(toxic_count - clean_count), "term")
        .limit(limit)
        .toArrow()
    )


def _drop_redundant_terms(candidates: pa.Table) -> pa.Table:
    """Keep either a stem or the terms it subsumes.

    A stem is dropped if it matches barely more toxic texts than one of those terms, or if the
    toxic counts of its words sum to at least twice its own.
    """
    terms = candidates["term"].combine_chunks()
    toxic_counts = candidates["toxic"].to_numpy()
    stem_indices = np.array(
        [
            pc.index_in(stems, terms).fill_null(-1).to_numpy()
            for stems in expand_to_terms(terms)[1:]
        ]
    )
    has_stem = (stem_indices >= 0) & (stem_indices != np.arange(len(terms)))
    word_toxic_counts = toxic_counts * (
        has_stem & ~pc.ends_with(terms, "*").to_numpy(zero_copy_only=False)
    )
    is_useful = (
        np.bincount(stem_indices[has_stem], word_toxic_counts[has_stem], len(terms))
        < 2 * toxic_counts
    )
    is_useful[
        stem_indices[
            has_stem & (toxic_counts[stem_indices] < _MIN_STEM_ADVANTAGE * toxic_counts)
        ]
    ] = False
    return candidates.filter(
        is_useful & ~(has_stem & is_useful[stem_indices]).any(axis=0)
    )


def _greedy_cover(
    examples: DataFrame,
    candidates: pa.Table,
    known_terms: list[str],
    repeated_only: bool,
) -> list[str]:
    """Greedily select the candidates that add the most toxic-text coverage to ``known_terms``, highest gain first."""
    terms = candidates["term"].combine_chunks()
    voters = Voters({"known": known_terms}, {})

    def match_candidates(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            vocabulary, text_terms = _extract_terms(chunk["text"], repeated_only)
            indices = (
                pc.index_in(vocabulary, terms).fill_null(-1).to_numpy()[text_terms.keys]
            )
            matches = pa.ListArray.from_arrays(
                lengths_to_offsets(indices >= 0)[text_terms.bounds],
                indices[indices >= 0],
            )
            yield pa.record_batch(
                {"held": matches, "abuse": voters.examine(chunk["text"]).abuse}
            )

    toxic_table = (
        examples.filter(col("toxic") == 1)
        .mapInArrow(match_candidates, "held array<int>, abuse long")
        .toArrow()
    )
    matches = toxic_table["held"].combine_chunks()
    cover_counts = toxic_table["abuse"].to_numpy().copy()
    text_indices = owners(matches.value_lengths().to_numpy())
    term_indices = matches.flatten().to_numpy()
    clean_counts = candidates["clean"].to_numpy()
    # Penalize only repeated matches, since a single match never flags a clean text as toxic.
    precision = 1 / (1 + clean_counts / candidates["toxic"].to_numpy())
    penalty = clean_counts * repeated_only
    selected_terms = []
    while True:
        # Round so that tie-breaking does not depend on row order.
        gains = (
            np.bincount(
                term_indices, (_RESIDUAL_DECAY**cover_counts)[text_indices], len(terms)
            )
            * precision
            - penalty
        ).round(9)
        best_index = int(gains.argmax())
        if gains[best_index] < _MIN_GAIN:
            return selected_terms
        selected_terms.append(terms[best_index].as_py())
        cover_counts[text_indices[term_indices == best_index]] += 1
        # Gains never increase, so terms below the threshold can be pruned permanently.
        is_eligible = (gains[term_indices] >= _MIN_GAIN) & (term_indices != best_index)
        text_indices = text_indices[is_eligible]
        term_indices = term_indices[is_eligible]
