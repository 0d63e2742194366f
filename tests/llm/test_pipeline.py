"""End-to-end pipeline tests with one injected case per stage. The toxic text and password are synthetic."""

from pathlib import Path
from random import Random

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    substitute_words,
    random_text,
    table,
    words,
)
from tests.support import collect_sorted_rows
from trophylake.llm.corpus import read_table
from trophylake.llm.tokenizing import WORD_TOKENIZER, resolve_vocabulary_path
from trophylake.sources.storage import materialize


def write_corpus(
    spark,
    data_dir: Path,
    texts: list[tuple],
    labels: list[tuple],
    benchmark_items: list[tuple],
) -> str:
    rows = [
        (doc_id, text, None, None, None if text is None else len(text))
        for doc_id, text in texts
    ]
    schema_ddl = "doc_id long, text string, lang string, source string, n_chars long"
    table(spark, schema_ddl, rows, "score component_id spans key").write.parquet(
        f"{data_dir}/documents.parquet"
    )
    table(spark, "doc_id long, toxic int", labels).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    table(spark, "item_id long, text string", benchmark_items).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_each_stage_affects_only_its_target_documents(spark, tmp_path):
    rng = Random(18)
    original = words(rng, 200)
    passage = random_text(rng, 20)
    footer = random_text(rng, 60)
    texts = dict(
        enumerate(
            [
                *(f"{random_text(rng, 80)} {footer}" for _ in range(150)),
                *EDGE_CASE_TEXTS,
                random_text(rng, 50_000),
            ]
        )
    )
    toxic = {
        doc_id: f"{random_text(rng, 40)} idiot {random_text(rng, 40)} worthless moron"
        for doc_id in range(200, 230)
    }
    near_duplicates = {
        300: " ".join(original),
        301: " ".join(original),
        302: " ".join(substitute_words(rng, original, [50])),
    }
    texts |= {
        **toxic,
        **near_duplicates,
        400: f"{random_text(rng, 50)} {passage}",
        500: "log in: password=hunter22 ok",
    }
    rows = [*texts.items(), (1, texts[1]), (None, "a text without an id")]
    data_dir = write_corpus(
        spark,
        tmp_path,
        rows,
        [(doc_id, int(doc_id in toxic)) for doc_id in texts],
        [(1, passage)],
    )

    docs, expected = read_table(spark, data_dir, "documents"), dict(rows)
    for (_, stage), removed_ids in zip(
        corpus_pipeline.STAGES, [toxic, [301, 302], [400], []]
    ):
        previous_docs, docs = docs, materialize(stage(spark, docs, data_dir))
        expected = {
            doc_id: text
            for doc_id, text in expected.items()
            if doc_id not in removed_ids
        }
        assert docs.dtypes == previous_docs.dtypes
        assert {
            doc_id for (doc_id,) in collect_sorted_rows(docs.select("doc_id"))
        } == set(expected)

    expected[500] = "log in: [SECRET] ok"
    cleaned = collect_sorted_rows(docs.select("doc_id", "text", "n_chars"))
    assert len(cleaned) == len(expected)
    assert set(cleaned) == {
        (doc_id, text, None if text is None else len(text))
        for doc_id, text in expected.items()
    }

    tokenizer = Tokenizer.from_file(str(resolve_vocabulary_path(None, WORD_TOKENIZER)))
    packed = {}
    for doc_id, _, ids in collect_sorted_rows(
        corpus_pipeline.STAGES[-1][1](spark, docs, data_dir).select(
            "doc_id", "start", "ids"
        )
    ):
        packed.setdefault(doc_id, []).extend(np.frombuffer(ids, "<u4").tolist())
    assert packed == {
        doc_id: [*tokenizer.encode(text or "").ids, 1]
        for doc_id, text in expected.items()
    }


def test_empty_tables_pass_through_all_stages(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, [], [], [])
    ).isEmpty()
