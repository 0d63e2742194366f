"""Write web pages to byte-for-byte reproducible WARC archives, and read them back.

Records are sorted by URL and sharded by an exact running sum of their sizes, so the output does not
depend on input order or cluster size. Task retries are therefore idempotent. Each file is renamed
to its final path only once complete, and the archive becomes visible only once the manifest that
lists the files has been committed.
"""

import hashlib
import math
from bisect import bisect_right
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import count, groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, length, sha1, struct, when, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from trophylake.llm.corpus import read_table, text_or_empty
from trophylake.llm.tasks import (
    CHUNK_BYTES,
    committed_file,
    limit_arrow_batch_size,
    open_file,
)
from trophylake.llm.warc_records import RecordFormat, read_records
from trophylake.operators.ordered import position, running_sum, scan_in_order
from trophylake.operators.skew import salted_join
from trophylake.sources.storage import (
    materialize,
    path_exists,
    qualify_path,
    create_scratch_folder,
)

# SHA-1 collisions can be crafted, so payloads are considered equal only if a second hash also matches.
_PAYLOAD_KEY_COLUMNS = ["digest", "checksum"]
_SORT_COLUMNS = ["url", "page_id", *_PAYLOAD_KEY_COLUMNS]
_SHUFFLE_SCHEMA = "shard int, url string, page_id long, digest string, checksum long, position long, record binary"
_MANIFEST_SCHEMA = "file string, shard int, first_position long, records long, bytes long, sha256 string"
_RECORDS_SCHEMA = (
    "file string, record_id string, record_type string, page_id long, url string, payload_digest string, "
    "original_id string, payload binary"
)
# Approximate header size per record, so that empty pages also count toward shard size.
_HEADER_BYTES = 512
_ROWS_PER_BATCH = 256


@dataclass(frozen=True)
class ShardLayout:
    """Output sizing: each task writes about ``shard_bytes`` of pages, in files of at most ``file_bytes`` compressed.

    Records are never split, so a single-record file can exceed the limit.
    """

    shard_bytes: int = 2 << 30
    min_shards: int = 12
    file_bytes: int = 1_000_000_000


DEFAULT_LAYOUT = ShardLayout()
DEFAULT_FORMAT = RecordFormat()


def write_archive(
    pages: DataFrame,
    folder: str,
    layout: ShardLayout = DEFAULT_LAYOUT,
    record_format: RecordFormat = DEFAULT_FORMAT,
) -> DataFrame:
    """Write one record per ``page_id, url, html`` row to a folder shared by all executors and return the manifest.

    Payloads are deduplicated: the page with the largest id becomes the response record, and its
    duplicates become revisit records. Payloads are shuffled once, after compression. Raises
    ``FileExistsError`` if the folder holds a committed archive; an interrupted write can be retried.

    Null HTML is treated as empty, a null or empty URL becomes ``about:blank``, and null ids sort first.
    Duplicate rows each get a record, at most one of which is a response. Empty input produces an
    archive with no files. Other columns are ignored.
    """
    spark = pages.sparkSession
    folder = qualify_path(spark, folder)
    if _is_committed(spark, folder):
        raise FileExistsError(f"{folder} already holds an archive")
    limit_arrow_batch_size(spark)
    payload = text_or_empty("html").cast("binary").alias("payload")
    hashed_pages = pages.select(
        col("page_id").cast("long"), text_or_empty("url").alias("url"), payload
    ).withColumns(
        {
            "digest": sha1("payload"),
            "checksum": xxhash64("payload"),
            "bytes": length("payload").cast("long"),
        }
    )
    index, num_shards = _build_page_index(
        materialize(hashed_pages.drop("payload")), layout
    )
    # Partition by shard and sort so that each response record directly precedes the index entry that needs it.
    records = _build_index_records(index, record_format).union(
        _build_candidate_responses(hashed_pages, index, record_format)
    )
    sorted_records = records.repartitionById(num_shards, "shard").sortWithinPartitions(
        *_SORT_COLUMNS, "position"
    )
    manifest = sorted_records.mapInArrow(
        lambda batches: _write_shards(
            _iter_resolved_records(batches), folder, layout, record_format
        ),
        _MANIFEST_SCHEMA,
    )
    manifest.write.json(_resolve_manifest_folder(spark, folder))
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest of a committed archive, with one row per file."""
    if not _is_committed(spark, folder):
        raise FileNotFoundError(f"{folder} holds no committed archive")
    return spark.read.schema(_MANIFEST_SCHEMA).json(
        _resolve_manifest_folder(spark, folder)
    )


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read records from the files in the manifest. Revisit records have an ``original_id`` and no ``payload``.

    Files are streamed and every digest is verified; a corrupt or truncated file fails the job.
    """
    folder = qualify_path(spark, folder)
    schema = _arrow_schema(_RECORDS_SCHEMA)

    def read_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in _iter_rows(batches):
            buffer, buffered_bytes, num_records = [], 0, 0
            with open_file(f"{folder}/{entry['file']}") as file:
                for num_records, record in enumerate(read_records(file), start=1):
                    if buffered_bytes >= CHUNK_BYTES:
                        yield pa.RecordBatch.from_pylist(buffer, schema)
                        buffer, buffered_bytes = [], 0
                    buffer.append({"file": entry["file"], **record})
                    buffered_bytes += _HEADER_BYTES + len(record["payload"] or b"")
            if num_records != entry["records"]:
                raise ValueError(
                    f"{entry['file']} has {num_records} records, not {entry['records']}"
                )
            yield pa.RecordBatch.from_pylist(buffer, schema)

    manifest = read_manifest(spark, folder).select("file", "records")
    return manifest.repartitionByRange(max(1, manifest.count()), "file").mapInArrow(
        read_files, _RECORDS_SCHEMA
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return the page id, resolved payload size, digest, type and referenced page of each ``read_archive`` record."""
    payload_bytes = length("payload").cast("long").alias("payload_bytes")
    metadata = materialize(
        records.select(
            "record_id",
            "original_id",
            "page_id",
            payload_bytes,
            "payload_digest",
            "record_type",
        )
    )
    responses = metadata.where(col("record_type") == "response")
    originals = responses.selectExpr(
        "record_id AS original_id", "page_id AS refers_to", "payload_bytes"
    )
    revisits = metadata.where(col("record_type") == "revisit").drop("payload_bytes")
    revisits = salted_join(revisits, originals, ["original_id"], "left")
    resolved = responses.unionByName(revisits, allowMissingColumns=True)
    return resolved.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def archived_pages(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Archive ``pages`` to ``folder`` (a scratch folder by default) and read back each record's metadata."""
    folder = folder or create_scratch_folder(spark, "warc")
    write_archive(read_table(spark, data_dir, "pages"), folder)
    return resolve_revisits(read_archive(spark, folder))


def _build_page_index(pages: DataFrame, layout: ShardLayout) -> tuple[DataFrame, int]:
    """Assign each page its archive ``position`` and ``shard``. Return the index and the number of shards."""
    record_bytes = col("bytes") + _HEADER_BYTES
    total_bytes = pages.select(F.sum(record_bytes)).first()[0] or 1
    num_shards = max(layout.min_shards, math.ceil(total_bytes / layout.shard_bytes))
    ordered = scan_in_order(
        pages, [], _SORT_COLUMNS, position=position(), through=running_sum(record_bytes)
    )
    shard = floor(
        (col("through") - record_bytes) / math.ceil(total_bytes / num_shards)
    ).cast("int")
    return materialize(ordered.withColumn("shard", shard).drop("through")), num_shards


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_BATCH):
            yield from batch.slice(start, _ROWS_PER_BATCH).to_pylist()


def _sort_key(page: Mapping) -> tuple:
    """Return a Python sort key that matches ordering by ``_SORT_COLUMNS``."""
    return page["url"], _id_key(page), page["digest"], page["checksum"]


def _id_key(page: Mapping) -> float:
    return -math.inf if page["page_id"] is None else page["page_id"]


def _arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def _build_index_records(index: DataFrame, record_format: RecordFormat) -> DataFrame:
    """Return one row per index entry. Revisits need no payload and are serialized here; otherwise ``record`` is null."""
    original = F.max(struct("page_id", "position", "url")).alias("original")
    duplicates = (
        index.groupBy(*_PAYLOAD_KEY_COLUMNS)
        .agg(original, F.count("*").alias("copies"))
        .where(col("copies") > 1)
    )
    original_url = when(
        col("position") != col("original.position"), col("original.url")
    )
    entries = salted_join(index, duplicates, _PAYLOAD_KEY_COLUMNS, "left").select(
        *index.columns, original_url.alias("original_url")
    )
    schema = _arrow_schema(_SHUFFLE_SCHEMA)

    def serialize_revisits(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pages = batch.to_pylist()
            revisits = [
                None if page["original_url"] is None else record_format.revisit(page)
                for page in pages
            ]
            yield pa.record_batch(
                [*batch.select(schema.names[:-1]).columns, revisits], schema
            )

    return entries.mapInArrow(serialize_revisits, _SHUFFLE_SCHEMA)


def _build_candidate_responses(
    pages: DataFrame, index: DataFrame, record_format: RecordFormat
) -> DataFrame:
    """Build compressed responses with a null position, deduplicated by payload within each Arrow batch.

    Shards are looked up in a broadcast list of lower bounds, one per shard, to keep payloads out of joins.
    """
    first_pages = index.groupBy("shard").agg(F.min(struct(*_SORT_COLUMNS))).collect()
    shard_bounds = pages.sparkSession.sparkContext.broadcast(
        sorted((_sort_key(first_page), shard) for shard, first_page in first_pages)
    )
    schema = _arrow_schema(_SHUFFLE_SCHEMA)

    def build_response_row(page: dict) -> dict:
        _, shard = shard_bounds.value[
            bisect_right(shard_bounds.value, _sort_key(page), key=itemgetter(0)) - 1
        ]
        return {**page, "shard": shard, "record": record_format.response(page)}

    def serialize_responses(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sorted_indices = pc.sort_indices(
                batch,
                [("page_id", "ascending"), ("url", "ascending")],
                null_placement="at_start",
            )
            payload_keys = zip(
                *batch.select(_PAYLOAD_KEY_COLUMNS)
                .take(sorted_indices)
                .to_pydict()
                .values()
            )
            candidate_indices = list(
                dict(zip(payload_keys, sorted_indices.to_pylist())).values()
            )
            for start in range(0, len(candidate_indices), _ROWS_PER_BATCH):
                chunk = batch.take(
                    candidate_indices[start : start + _ROWS_PER_BATCH]
                ).to_pylist()
                yield pa.RecordBatch.from_pylist(
                    list(map(build_response_row, chunk)), schema
                )

    return pages.mapInArrow(serialize_responses, _SHUFFLE_SCHEMA)


def _iter_resolved_records(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield each index entry with its serialized record, dropping unmatched candidate responses."""
    response = None
    for row in _iter_rows(batches):
        if row["position"] is None:
            response = row
        elif row["record"]:
            yield row
        elif response and _sort_key(response) == _sort_key(row):
            yield {**row, "record": response["record"]}
        else:
            raise RuntimeError(
                f"the page {row['page_id']} changed while the archive was being written"
            )


def _write_shards(
    sorted_rows: Iterable[dict],
    folder: str,
    layout: ShardLayout,
    record_format: RecordFormat,
) -> Iterator[pa.RecordBatch]:
    for shard, rows in groupby(sorted_rows, itemgetter("shard")):
        row, file_numbers = next(rows), count()
        while row:
            file_name = (
                f"{record_format.name}-{shard:05d}-{next(file_numbers):05d}.warc.gz"
            )
            warcinfo = record_format.info(file_name)
            first_position = row["position"]
            num_records = 0
            digest = hashlib.sha256(warcinfo)
            with committed_file(f"{folder}/{file_name}") as file:
                size = file.write(warcinfo)
                while row and (
                    not num_records or size + len(row["record"]) <= layout.file_bytes
                ):
                    size += file.write(row["record"])
                    digest.update(row["record"])
                    row, num_records = next(rows, None), num_records + 1
            entry = {
                "file": [file_name],
                "shard": pa.array([shard], pa.int32()),
                "first_position": [first_position],
            }
            yield pa.record_batch(
                {
                    **entry,
                    "records": [num_records],
                    "bytes": [size],
                    "sha256": [digest.hexdigest()],
                }
            )


def _resolve_manifest_folder(spark: SparkSession, folder: str) -> str:
    """Return the committed manifest's folder, or the first unused attempt path if there is none."""
    attempt_paths = (f"{folder}/manifest-{attempt}" for attempt in count())
    return next(
        path
        for path in attempt_paths
        if path_exists(spark, f"{path}/_SUCCESS") or not path_exists(spark, path)
    )


def _is_committed(spark: SparkSession, folder: str) -> bool:
    return path_exists(spark, _resolve_manifest_folder(spark, folder))
