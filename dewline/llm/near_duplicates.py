"""Group near-duplicates using MinHash LSH candidates, odd sketch filtering and exact Jaccard verification.

Candidate pairs are never materialized as rows. Documents in an LSH bucket are compared in *tiles* of bounded size.
Each tile compares sketches first, fetches text only for the remaining candidates, and returns a spanning forest of
its similarity edges.

Buckets too large for one tile are hash-partitioned into blocks. Each band partitions differently, so within-block
edges merge a large group of near-duplicates into one connected component. A second pass then compares documents
outside the bucket's largest component against the whole bucket. This preserves connectivity without comparing that
component with itself again. Pages that share a template also produce large buckets without being near-duplicates.
Shingles unique to each page give an upper bound on their similarity, which prunes them before any comparison.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    posexplode,
    sequence,
    shiftright,
    signum,
    transform,
    when,
    xxhash64,
)

from dewline.llm.blocks import concat_ranges, run_start_mask, rebatch_by_key
from dewline.llm.frames import (
    limit_arrow_batch_size,
    filter_by_ids,
    select_texts_by_unique_id,
    stored,
)
from dewline.llm.odd_sketches import SketchScheme
from dewline.scaling.components import find_connected_components
from dewline.scaling.joins import join_lookup

LINKS_PER_TASK = 500_000

# When sizing blocks, a document with more shingles than this counts as proportionally more than one document.
_SHINGLES_PER_SLOT = 1_000
_ROWS_PER_BATCH = 1_024


def find_near_duplicate_groups(
    docs: DataFrame,
    percent: int = 80,
    shingle_words: int = 5,
    block_documents: int = 256,
) -> DataFrame:
    """Return each document's ``n_shingles``, ``component_id`` and a ``kept`` flag marking its group's representative.

    Each document is represented by its set of ``shingle_words``-word shingles, with ASCII letters lowercased; a
    shorter text is a single shingle. Two documents match if their Jaccard similarity is at least ``percent``
    percent, and each connected component is identified by its minimum ``doc_id``. There are no false positives.
    The false negative rate is about one in a million at the threshold, and far lower for more similar pairs.
    ``block_documents`` only affects task size.

    Null or blank texts have no shingles and never match. Texts are never truncated. Rows with a null id are
    dropped; rows that share an id are deduplicated, keeping the maximum text. Other columns are ignored, and
    empty input returns an empty DataFrame.
    """
    limit_arrow_batch_size(docs.sparkSession)
    sketching = SketchScheme(percent, shingle_words)
    texts = select_texts_by_unique_id(docs)
    signatures = stored(sketching.signatures(texts), "signatures")
    by_set_key = signatures.filter("n_shingles > 0").groupBy("set_key")
    distinct_sets = stored(
        by_set_key.agg(F.min("doc_id").alias("doc_id"), count("*").alias("copies")),
        "sets",
    )
    members = _assign_lsh_buckets(
        filter_by_ids(signatures, distinct_sets, "semi"), block_documents
    )
    single_block = members.filter("blocks = 1").withColumn("n_private", lit(0))
    multi_block = _filter_linkable_members(
        members.filter("blocks > 1"), texts, sketching
    )

    roots = _find_component_roots(
        _confirmed_links(
            _build_diagonal_tiles(single_block.unionByName(multi_block)),
            texts,
            sketching,
        )
    )
    if not multi_block.isEmpty():
        labelled = stored(_with_component(multi_block, roots), "labelled-members")
        roots = _find_component_roots(
            roots.unionByName(
                _confirmed_links(_build_non_core_tiles(labelled), texts, sketching)
            )
        )

    duplicate_sets = _with_component(distinct_sets, roots).filter(
        "copies > 1 OR component != doc_id"
    )
    documents = signatures.drop("bands", "sketch")
    component = coalesce("component", "doc_id")
    return join_lookup(
        documents, duplicate_sets.select("set_key", "component"), ["set_key"], "left"
    ).select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        (component == col("doc_id")).alias("kept"),
    )


def _assign_lsh_buckets(signatures: DataFrame, block_documents: int) -> DataFrame:
    """Return one row per document and non-singleton bucket, with its sketch and ``earlier`` band fingerprints."""
    load = greatest(col("n_shingles") / _SHINGLES_PER_SLOT, lit(1.0)) / block_documents
    entries = signatures.select(
        "doc_id", load.alias("load"), posexplode("bands").alias("band", "bucket")
    )
    bucket_sizes = entries.groupBy("bucket").agg(
        count("*").alias("size"), ceil(F.sum("load")).alias("blocks")
    )
    shared_buckets = bucket_sizes.filter("size > 1").drop("size")
    earlier_bands = transform(
        F.slice("bands", 1, col("band")), lambda key: shiftright(key, 32).cast("int")
    )
    members = join_lookup(entries.drop("load"), shared_buckets, ["bucket"]).join(
        signatures, "doc_id"
    )
    columns = [
        "bucket",
        "blocks",
        "doc_id",
        "n_shingles",
        "sketch",
        load.alias("load"),
        earlier_bands.alias("earlier"),
    ]
    return stored(members.select(columns), "bucket-members")


def _filter_linkable_members(
    members: DataFrame, texts: DataFrame, sketching: SketchScheme
) -> DataFrame:
    """Add ``n_private``, the count of shingles unique to each member, and drop members with too many to match."""
    if members.isEmpty():
        return members.withColumn("n_private", lit(0)).limit(0)
    ids = members.select("doc_id").distinct()
    unique_counts = sketching.private_shingles(filter_by_ids(texts, ids, "semi"))
    with_counts = join_lookup(
        members,
        ids.join(unique_counts, "doc_id", "left").fillna({"n_private": 0}),
        ["doc_id"],
    )
    bucket_minima = with_counts.groupBy("bucket").agg(
        F.min("n_private").alias("least_private")
    )
    max_intersection = col("n_shingles") - col("n_private")
    min_union = col("n_shingles") + col("least_private")
    can_match = 100 * max_intersection >= sketching.percent * min_union
    return stored(
        join_lookup(with_counts, bucket_minima, ["bucket"])
        .filter(can_match)
        .drop("least_private"),
        "linkable",
    )


def _with_component(rows: DataFrame, roots: DataFrame) -> DataFrame:
    joined = rows.join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return joined.withColumn("component", coalesce("parent", "doc_id")).drop("parent")


def _assign_tiles(members: DataFrame, block: Column, other_block: Column) -> DataFrame:
    """Assign members to the tile for a pair of blocks. ``side`` distinguishes the blocks, or is 0 if they are equal."""
    tile = xxhash64("bucket", least(block, other_block), greatest(block, other_block))
    side = signum(block - other_block).cast("int")
    return members.select(
        tile.alias("tile"),
        side.alias("side"),
        "doc_id",
        "component",
        "n_shingles",
        "n_private",
        "sketch",
        "earlier",
    )


def _hash_block_id(num_blocks_col: str) -> Column:
    return pmod(xxhash64("bucket", "doc_id"), col(num_blocks_col))


def _build_diagonal_tiles(members: DataFrame) -> DataFrame:
    return _assign_tiles(
        members.withColumn("component", col("doc_id")),
        _hash_block_id("blocks"),
        _hash_block_id("blocks"),
    )


def _build_non_core_tiles(members: DataFrame) -> DataFrame:
    """Build tiles covering every pair in a bucket except pairs within its largest component (the core)."""
    component_loads = members.groupBy("bucket", "component").agg(
        F.sum("load").alias("load")
    )
    bucket_stats = component_loads.groupBy("bucket").agg(
        count("*").alias("components"),
        max_by("component", "load").alias("core"),
        ceil(F.max("load")).alias("core_blocks"),
        ceil(F.sum("load") - F.max("load")).alias("stray_blocks"),
    )
    unresolved = join_lookup(members, bucket_stats.filter("components > 1"), ["bucket"])
    in_core = col("component") == col("core")
    num_non_core_blocks = col("stray_blocks")
    block = when(
        in_core, num_non_core_blocks + _hash_block_id("core_blocks")
    ).otherwise(_hash_block_id("stray_blocks"))
    num_target_blocks = when(in_core, num_non_core_blocks).otherwise(
        num_non_core_blocks + col("core_blocks")
    )
    replicated = unresolved.withColumn(
        "met", explode(sequence(lit(0), num_target_blocks - 1))
    )
    return _assign_tiles(replicated, block, col("met"))


def _confirmed_links(
    tiles: DataFrame, texts: DataFrame, sketching: SketchScheme
) -> DataFrame:
    """Return ``(node, parent)`` edges between components, with the same connectivity as the tiles' matching pairs."""

    def filter_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for members in rebatch_by_key(batches, "tile", _ROWS_PER_BATCH):
            is_candidate = np.zeros(len(members), bool)
            is_candidate[np.concatenate(_find_candidate_pairs(members, sketching))] = (
                True
            )
            yield members.filter(is_candidate)

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _find_spanning_edges(members, sketching)
            for members in rebatch_by_key(batches, "tile", _ROWS_PER_BATCH)
        )

    def partition_by_tile(rows: DataFrame) -> DataFrame:
        return rows.repartition("tile").sortWithinPartitions("tile")

    candidates = stored(
        partition_by_tile(tiles).mapInArrow(filter_candidates, tiles.schema),
        "plausible-members",
    )
    candidate_texts = filter_by_ids(texts, candidates, "semi").withColumn(
        "text", col("text").cast("binary")
    )
    edges = partition_by_tile(
        candidates.join(candidate_texts.hint("merge"), "doc_id")
    ).mapInArrow(verify_pairs, "node long, parent long")
    return stored(edges, "links")


def _find_candidate_pairs(
    members: pa.RecordBatch, sketching: SketchScheme
) -> tuple[np.ndarray, np.ndarray]:
    """Return row indices of pairs that pass the size and sketch filters, only in the first band each pair shares."""
    tiles, sides, components, sizes = (
        members[name].to_numpy() for name in ("tile", "side", "component", "n_shingles")
    )
    rows = np.arange(len(members))
    tile_starts = np.maximum.accumulate(rows * run_start_mask(tiles))
    left = concat_ranges(tile_starts, rows - tile_starts)
    right = np.repeat(rows, rows - tile_starts)
    is_candidate = (components[left] != components[right]) & (
        sides[left] + sides[right] == 0
    )
    non_unique_counts = sizes - members["n_private"].to_numpy()
    max_intersection = np.minimum(non_unique_counts[left], non_unique_counts[right])
    is_candidate &= 100 * max_intersection >= sketching.percent * (
        sizes[left] + sizes[right] - max_intersection
    )
    left = left[is_candidate]
    right = right[is_candidate]

    hamming_distances = np.zeros(len(left), np.int32)
    for column in (
        np.frombuffer(b"".join(members["sketch"].to_pylist()), np.uint64)
        .reshape(len(members), -1)
        .T
    ):
        hamming_distances += np.bitwise_count(column[left] ^ column[right])
    is_candidate = sketching.estimate(hamming_distances) >= sketching.least_estimate
    left = left[is_candidate]
    right = right[is_candidate]

    fingerprints = members["earlier"].flatten().to_numpy()
    band_counts = members["earlier"].value_lengths().to_numpy()
    offsets = np.cumsum(band_counts) - band_counts
    is_first_band = np.ones(len(left), bool)
    num_earlier_bands = np.minimum(band_counts[left], band_counts[right])
    for band in range(num_earlier_bands.max(initial=0)):
        pairs = np.flatnonzero(is_first_band & (num_earlier_bands > band))
        is_first_band[pairs] = (
            fingerprints[offsets[left[pairs]] + band]
            != fingerprints[offsets[right[pairs]] + band]
        )
    return left[is_first_band], right[is_first_band]


def _find_spanning_edges(
    members: pa.RecordBatch, sketching: SketchScheme
) -> pa.RecordBatch:
    """Build a spanning forest by checking the exact Jaccard similarity of candidate pairs not yet connected."""
    tiles = members["tile"].to_pylist()
    components = members["component"].to_pylist()
    union_find = _UnionFind()
    shingle_sets = {}
    current_tile = None
    for left, right in zip(
        *(rows.tolist() for rows in _find_candidate_pairs(members, sketching))
    ):
        if union_find.root(components[left]) == union_find.root(components[right]):
            continue
        if tiles[left] != current_tile:
            shingle_sets, current_tile = {}, tiles[left]
        for row in (left, right):
            if row not in shingle_sets:
                shingle_sets[row] = sketching.shingles(members["text"][row].as_py())
        num_shared = len(shingle_sets[left] & shingle_sets[right])
        if 100 * num_shared >= sketching.percent * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - num_shared
        ):
            union_find.join(components[left], components[right])
    return union_find.links()


def _find_component_roots(edges: DataFrame) -> DataFrame:
    """Map nodes to their component's minimum id. Running union-find per partition first saves most iterations."""

    def compress_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        union_find = _UnionFind()
        for batch in batches:
            for node, parent in zip(
                batch["node"].to_pylist(), batch["parent"].to_pylist()
            ):
                union_find.join(node, parent)
        yield union_find.links()

    partitioned_edges = edges.repartition(1 + edges.count() // LINKS_PER_TASK)
    star_edges = stored(
        partitioned_edges.mapInArrow(compress_paths, edges.schema), "link-stars"
    )
    return find_connected_components(
        star_edges.withColumn("corpus", lit(0)), "corpus"
    ).drop("corpus")


class _UnionFind:
    """Disjoint sets of ids, each rooted at its minimum id."""

    def __init__(self) -> None:
        self._parents: dict[int, int] = {}

    def root(self, node: int) -> int:
        while (parent := self._parents.get(node)) is not None:
            grandparent = self._parents[node] = self._parents.get(parent, parent)
            node = grandparent
        return node

    def join(self, left: int, right: int) -> None:
        min_root, max_root = sorted((self.root(left), self.root(right)))
        if min_root != max_root:
            self._parents[max_root] = min_root

    def links(self) -> pa.RecordBatch:
        nodes = list(self._parents)
        roots = [self.root(node) for node in nodes]
        return pa.record_batch(
            {"node": pa.array(nodes, pa.int64()), "parent": pa.array(roots, pa.int64())}
        )
