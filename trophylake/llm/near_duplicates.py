"""Near-duplicate detection by exact Jaccard similarity of word shingles, using signature trees.

A single tree over the whole corpus would have saturated bitmaps near its root, so
``build_neighbourhoods`` first splits the corpus into blocks without losing any similar pair. Each
neighbourhood becomes a *tile*: a tree traversed by a single task.

A neighbourhood too large for one tile, such as a million near duplicates, takes two passes. The
first splits it into tiles that share a few anchor documents, which connects most of it in linear
time. The second compares documents that are still in different components. In that pass, Spark
prunes the top of the tree, whose nodes are cells of members, and sends the remaining cell pairs to
tasks as two-sided tiles.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    isnull,
    least,
    lit,
    log,
    min_by,
    pmod,
    posexplode,
    sequence,
    struct,
    xxhash64,
)

from trophylake.llm.corpus import (
    select_id_and_text,
    read_table,
    exclude_keys,
    deduplicate_documents,
)
from trophylake.llm.neighbourhoods import (
    FINGERPRINT_COLUMNS,
    build_neighbourhoods,
    summarise_shingles,
)
from trophylake.llm.shingles import extract_shingles
from trophylake.llm.signature_tree import SignatureTree, is_similar
from trophylake.llm.tasks import text_chunks
from trophylake.operators.components import with_connected_component
from trophylake.operators.skew import (
    materialize_and_join,
    broadcast_or_salted_join,
    get_shuffle_partitions,
)
from trophylake.sources.storage import materialize

_ANCHORS = 8
# Fixed per-document overhead, in shingles, which limits the number of short documents in a tile.
_WEIGHT_PER_DOCUMENT = 256
_SIZE_BAND_RATIO = 1.5


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for linking documents whose ``width``-word shingles have at least ``percent`` Jaccard similarity.

    ``tile_shingles`` is the approximate maximum number of shingles a task holds at once; it does not affect results.
    """

    percent: int = 80
    width: int = 5
    tile_shingles: int = 500_000

    def __post_init__(self):
        if not 0 < self.percent <= 100:
            raise ValueError("percent must be from 1 to 100")


DEFAULT_SIMILARITY = SimilarityConfig()


def link_documents(
    documents: DataFrame, config: SimilarityConfig = DEFAULT_SIMILARITY
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id in its connected component) per row.

    Text is split into words on ASCII whitespace, with A to Z lowercased, and shingles are compared
    by 60-bit keys. A text that is null or has no words has no shingles and no links. Rows that share
    an id are treated as versions of one document, which gets the links of all of them. Rows with a
    null id have no links and no component. Empty input returns no rows, and other columns are ignored.
    """
    texts = select_id_and_text(documents)
    fingerprints, frequency_levels = summarise_shingles(texts, config.width)
    canonical_mapping = _find_canonical_ids(fingerprints)
    canonical_ids = (
        canonical_mapping.filter(col("doc_id") == col("first"))
        .select("doc_id")
        .distinct()
    )
    candidates = build_neighbourhoods(
        texts, frequency_levels, config.width, config.percent
    )
    members = _with_tile_counts(
        materialize(candidates.join(canonical_ids, "doc_id", "left_semi")), config
    )

    texts = deduplicate_documents(texts, fingerprints, per_text=True)
    links = canonical_mapping.union(
        _find_links(texts, _assign_initial_tiles(members), config)
    )
    multi_tile_members = members.filter(col("tiles") > 1)
    if not multi_tile_members.isEmpty():
        partial_components = materialize(
            with_connected_component(multi_tile_members, "doc_id", links, "component")
        )
        links = links.union(
            _find_links(
                texts, _assign_remaining_tiles(partial_components, config), config
            )
        )
    return with_connected_component(
        fingerprints.select("doc_id", col("size").alias("n_shingles")),
        "doc_id",
        links,
        "component_id",
    )


def drop_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = DEFAULT_SIMILARITY
) -> DataFrame:
    """Keep the row with the smallest id in each ``link_documents`` component, preserving all columns.

    If several rows share that id, the one with the greatest text is kept. All rows with a null id are kept.
    """
    components = materialize(link_documents(documents, config))
    is_canonical = col("doc_id") == col("component_id")
    canonical_documents = exclude_keys(
        documents, col("doc_id"), components.filter(~is_canonical).select("doc_id")
    )
    return deduplicate_documents(canonical_documents, components.filter(is_canonical))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster ``documents`` using five-word shingles and a Jaccard similarity threshold of 0.8."""
    return link_documents(read_table(spark, data_dir, "documents"))


def _find_canonical_ids(fingerprints: DataFrame) -> DataFrame:
    """Map each ``doc_id`` to its canonical id, ``first``: the smallest id with the same shingle set."""
    valid_fingerprints = fingerprints.filter(
        col("doc_id").isNotNull() & (col("size") > 0)
    )
    groups = valid_fingerprints.groupBy(*FINGERPRINT_COLUMNS).agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    )
    joined = materialize_and_join(
        valid_fingerprints,
        groups.filter(col("first") < col("last")),
        FINGERPRINT_COLUMNS,
        "left",
    )
    return materialize(
        joined.select("doc_id", coalesce("first", "doc_id").alias("first"))
    )


def _tile_count(config: SimilarityConfig) -> Column:
    return ceil(F.sum(col("size") + _WEIGHT_PER_DOCUMENT) / config.tile_shingles)


def _hash_bucket(bucket_count_col: str) -> Column:
    return pmod(xxhash64("doc_id"), bucket_count_col)


def _with_tile_counts(members: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Drop single-member neighbourhoods and add the number of ``tiles`` each remaining neighbourhood needs."""
    groups = members.groupBy("leader").agg(
        _tile_count(config).alias("tiles"), count("*").alias("members")
    )
    return materialize(
        materialize_and_join(
            members, groups.filter(col("members") > 1).drop("members"), ["leader"]
        )
    )


def _assign_initial_tiles(members: DataFrame) -> DataFrame:
    """Assign each member to one tile of its neighbourhood, replicating a large neighbourhood's anchors to all its tiles."""
    anchor_buckets = members.filter(col("tiles") > 1).groupBy(
        "leader", "tiles", pmod(F.hash("doc_id"), lit(_ANCHORS))
    )
    anchors = anchor_buckets.agg(
        min_by("doc_id", xxhash64("doc_id", "leader")).alias("doc_id")
    )
    replicated_anchors = anchors.select(
        "doc_id", "leader", explode(sequence(lit(0), col("tiles") - 1))
    )
    assignments = members.select(
        "doc_id", "leader", _hash_bucket("tiles").alias("slab")
    ).union(replicated_anchors)
    return assignments.select(
        "doc_id",
        xxhash64("leader", "slab").alias("tile"),
        lit(0).alias("side"),
        col("doc_id").alias("component"),
    )


def _assign_remaining_tiles(members: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Assign members of large neighbourhoods to tiles so that every unconnected candidate pair shares a tile.

    A cell groups members of similar size and reach, either from one large component or from all small ones.
    """
    component_weights = members.groupBy("leader", "component").agg(
        F.sum(col("size") + _WEIGHT_PER_DOCUMENT).alias("weight")
    )
    large_components = component_weights.filter(
        col("weight") > config.tile_shingles / 2
    ).withColumn("whole", col("component"))
    # In a similar pair, the smaller set always has enough reach to match a set of its own size.
    can_be_smaller = is_similar(col("reach"), col("size"), col("size"), config.percent)
    size_band = floor(log(_SIZE_BAND_RATIO, "size"))
    cell_key = struct(
        "leader", "whole", size_band.alias("band"), can_be_smaller.alias("can_lead")
    )
    cell_members = materialize_and_join(
        members, large_components, ["leader", "component"], "left"
    ).withColumn("cell", cell_key)
    cell_aggs = [
        F.min("size").alias("size"),
        F.max("reach").alias("reach"),
        _tile_count(config).alias("slabs"),
    ]
    cells = materialize(cell_members.groupBy("leader", "cell").agg(*cell_aggs))

    left, right = (
        cells.select("leader", struct("*").alias(name)) for name in ("one", "other")
    )
    candidate_pairs = left.join(right, "leader").filter(
        (col("one.cell") <= col("other.cell"))
        & coalesce(col("one.cell.whole") != col("other.cell.whole"), lit(True))
        & (col("one.cell.can_lead") | col("other.cell.can_lead"))
        & is_similar(
            least("one.reach", "other.reach"),
            col("one.size"),
            col("other.size"),
            config.percent,
        )
    )
    for name in ("one", "other"):
        exploded_pairs = candidate_pairs.withColumn(
            "slab", explode(sequence(lit(0), col(f"{name}.slabs") - 1))
        )
        candidate_pairs = exploded_pairs.withColumn(
            name, struct(f"{name}.cell", "slab")
        )
    bucket_tiles = candidate_pairs.filter(col("one") <= col("other")).select(
        xxhash64(
            "one", "other", isnull("one.cell.whole"), isnull("other.cell.whole")
        ).alias("tile"),
        posexplode(array_distinct(array("one", "other"))).alias("side", "seat"),
    )
    with_bucket_counts = broadcast_or_salted_join(
        cell_members, cells.select("cell", "slabs"), ["cell"]
    )
    assignments = with_bucket_counts.withColumn(
        "seat", struct("cell", _hash_bucket("slabs").alias("slab"))
    ).join(bucket_tiles, "seat")
    return assignments.select("doc_id", "tile", "side", "component")


def _find_links(
    texts: DataFrame, assignments: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Find links with one signature tree per tile. Texts are shuffled because shingles would take twice the space."""

    def traverse_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links = []
        for _, rows in groupby(
            _iter_tile_shingle_sets(batches, config.width), itemgetter(0)
        ):
            _, doc_ids, components, sides, shingle_sets = zip(*rows)
            tree = SignatureTree(shingle_sets, np.array(components), np.array(sides))
            links += [
                {"doc_id": doc_ids[left], "other": doc_ids[right]}
                for left, right in tree.links(config.percent)
            ]
            if len(links) >= 10_000:
                yield pa.RecordBatch.from_pylist(links)
                links = []
        if links:
            yield pa.RecordBatch.from_pylist(links)

    assigned_texts = materialize_and_join(texts, assignments, ["doc_id"])
    tiles = assigned_texts.repartition(
        get_shuffle_partitions(texts.sparkSession), "tile"
    ).sortWithinPartitions("tile", "doc_id")
    return materialize(tiles.mapInArrow(traverse_tiles, "doc_id long, other long"))


def _iter_tile_shingle_sets(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[tuple]:
    for chunk in text_chunks(batches):
        keys, bounds = extract_shingles(chunk["text"], width).as_sets()
        assignments = chunk.select(["tile", "doc_id", "component", "side"]).to_pydict()
        yield from zip(*assignments.values(), np.split(keys, bounds[1:-1]))
