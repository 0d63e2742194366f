"""Round-trip tests that recover known document lengths by scanning token files for separators."""

from itertools import accumulate
from pathlib import Path
from random import Random

import numpy as np
import pytest

from tests.llm.support import table
from tests.support import collect_sorted_rows
from trophylake.llm.token_counts import count_tokens, list_token_files

# Adjacent ids 0x0100 and 0x0001 contain the separator's byte sequence across their token boundary.
SEPARATOR, OTHER_IDS = 0x0101, [0x0100, 0x0001, 7]


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    ("dtype", "block_tokens"), [("<u2", 8), ("<u4", 1), ("<u2", 1 << 20)]
)
def test_counts_document_tokens_across_block_boundaries(
    spark, tmp_path, dtype, block_tokens
):
    rng = Random(1)
    token_dir = tmp_path / "the team's 100% tokens"
    expected = []
    lengths_by_file = {
        "many": [0, 0, 5, 7, 8, 300, *(rng.randrange(20) for _ in range(80))],
        "open": [3, 41],
        "open_alone": [24],
        "empty": [],
    }
    token_dir.mkdir()
    for name, lengths in lengths_by_file.items():
        is_unterminated = name.startswith("open")
        ids = [
            token_id
            for length in lengths
            for token_id in (*rng.choices(OTHER_IDS, k=length), SEPARATOR)
        ]
        # The "open" files are truncated partway through their last separator.
        (token_dir / f"{name}.bin").write_bytes(
            np.array(ids, dtype).tobytes()[: -1 if is_unterminated else None]
        )
        starts = accumulate((length + 1 for length in lengths), initial=0)
        for ordinal, (start, length) in enumerate(zip(starts, lengths)):
            expected.append(
                (
                    name,
                    ordinal,
                    start,
                    length,
                    not is_unterminated or ordinal < len(lengths) - 1,
                )
            )

    counts_df = count_tokens(
        list_token_files(spark, str(token_dir)), SEPARATOR, dtype, block_tokens
    )

    assert sorted(
        (Path(path).stem, *rest) for path, *rest in collect_sorted_rows(counts_df)
    ) == sorted(expected)


def test_handles_duplicates_nulls_and_empty_file_list(spark, tmp_path):
    path = str(tmp_path / "tokens.bin")
    np.array([7, 7, SEPARATOR], "<u2").tofile(path)
    files_df = table(
        spark,
        "path string, length long",
        [(path, 6), (path, 6), (None, 6), (path, None)],
        "block ends",
    )
    assert collect_sorted_rows(count_tokens(files_df, SEPARATOR)) == [
        (path, 0, 0, 2, True)
    ]
    assert (
        collect_sorted_rows(
            count_tokens(list_token_files(spark, str(tmp_path), "*.none"), SEPARATOR)
        )
        == []
    )
