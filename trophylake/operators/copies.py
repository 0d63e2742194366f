"""Map-side deduplication for shuffles that have no partial aggregation step."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_within_batches(df: DataFrame, keys: list[str]) -> DataFrame:
    """Keep the first row per key in each Arrow batch, without a shuffle or state.

    Streaming ``dropDuplicates`` has no partial aggregation, so it sends all duplicates of a row to one task.
    Running this first limits that task to at most one duplicate per ten thousand input rows.
    """

    def keep_first_per_key(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(batch.select(keys)).append_column(
                "_row", pa.array(np.arange(batch.num_rows))
            )
            groups = indexed.group_by(keys, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(groups["_row_min"].combine_chunks())

    return df.mapInArrow(keep_first_per_key, df.schema)
