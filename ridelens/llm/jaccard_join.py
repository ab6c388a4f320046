"""Self-join of a corpus on the Jaccard similarity of word n-grams, with Bayesian pruning of candidate pairs.

Documents with identical shingle sets are first deduplicated into one *node*. Nodes that share a MinHash signature band
share an LSH bucket. Large buckets are split into blocks, and each pair of blocks is a *tile*, so no task needs more
than two blocks at once. Candidate pairs are generated only within a tile's task, which compares their signatures
incrementally and prunes unlikely matches. A pair is evaluated only in its first matching band. Texts are then joined
only to the tiles that need them, and the remaining pairs are verified against their full shingle sets.

A large group of near-duplicates would produce a quadratic number of tiles. To avoid this, each node in an oversized
bucket is first compared with a centre node, and those close to it form a *core*. Jaccard distance is a metric, so the
triangle inequality resolves all pairs within a core, and only pairs with a node outside it need tiles. Buckets that
are still oversized, such as those of templated pages, are split by an exact prefix filter on their texts' rarest
shingles (see ``prefix_filter``).
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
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
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from ridelens.llm.arrays import Ragged, bounded_slices, concat_ranges
from ridelens.llm.batches import CHUNK_BYTES, iter_text_chunks, rebatch_by_group
from ridelens.llm.bloom import bloom_filter_rows
from ridelens.llm.corpus import (
    DOCUMENT_KEY_COLUMNS,
    document_key,
    select_keyed_texts,
    get_unused_column_name,
    materialize_and_cleanup,
)
from ridelens.llm.hashing import mix64
from ridelens.llm.minhash import SimilarityConfig, jaccard, prune_candidate_pairs
from ridelens.llm.prefix_filter import find_candidate_families
from ridelens.operators.broadcasts import repartition_for_skew_join
from ridelens.operators.components import with_component

# Target number of nodes per block. Blocks hold fewer if their texts would exceed the target size in bytes.
_BLOCK_NODES = 256
_BLOCK_BYTES = 4 << 20
_MAX_PAIRS_PER_BATCH = 1 << 15
# When a bucket has few outer nodes, shrink its inner blocks by this factor to balance the load across tasks.
_INNER_SPLIT = 8
# Up to this many outer blocks, replicating a node to its tiles in every band is cheaper than shuffling its shingles.
_LOOSE_BLOCKS = 8

# Sentinel core ID for nodes whose ``leads`` flag is false. No two of them can be linked, so their pairs are skipped.
_UNLINKED = 1

_TILE_KEY_COLUMNS = ["bucket", "tile"]
_SIGNATURE_SCHEMA = (
    "doc_id long, variant int, size long, digest binary, signature binary"
)
_CORE_SCHEMA = "doc_id long, variant int, core long"
_LINK_SCHEMA = (
    "doc_id long, variant int, links long, root struct<doc_id: long, variant: int>"
)

# Callback that builds output rows from tile members, their linked pairs and the pairs' similarities.
PairReporter = Callable[[pa.RecordBatch, np.ndarray, np.ndarray], pa.RecordBatch]


def cluster_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near-duplicates and return one row per document with ``doc_id``, ``class_id`` and ``n_links``.

    ``n_links`` counts the other documents linked to a document, including exact duplicates. A cluster is a connected
    component of linked documents, and ``class_id`` is its minimum ID. Words are split on ASCII whitespace.

    Null text is treated as empty, and texts without words are duplicates of each other. Duplicate rows count as one
    document; different texts with the same ID count separately. Rows with a null ID are dropped. Other columns are
    ignored, and empty input produces empty output.
    """
    # By the triangle inequality, two nodes within half the maximum distance of a third are linked to each other.
    components = _compute_components(
        docs, similarity, core_similarity=(1 + similarity.threshold) / 2
    )
    return components.select(
        "doc_id", col("component.doc_id").alias("class_id"), "n_links"
    )


def find_similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return similar pairs as ``doc_id``, ``other_id`` and ``jaccard``, where ``doc_id <= other_id``.

    Documents with identical shingle sets are represented by their minimum ID. Nulls and duplicate rows are handled as
    in ``cluster_near_duplicates``.
    """

    def build_id_pairs(
        members: pa.RecordBatch, pairs: np.ndarray, similarities: np.ndarray
    ) -> pa.RecordBatch:
        ids = members["doc_id"].to_numpy()[pairs]
        return pa.record_batch(
            {
                "doc_id": ids.min(axis=1),
                "other_id": ids.max(axis=1),
                "jaccard": similarities,
            }
        )

    texts = select_keyed_texts(docs).dropna(subset="doc_id")
    nodes = _deduplicate_shingle_sets(_compute_signatures(texts, similarity))
    tiles = _assign_tiles(
        _assign_lsh_buckets(nodes, similarity),
        docs.sparkSession.createDataFrame([], _CORE_SCHEMA),
    )
    return _verified(
        texts,
        nodes,
        tiles,
        similarity,
        build_id_pairs,
        "doc_id long, other_id long, jaccard double",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one full row per cluster, choosing the minimum document key. All rows with a null ID are kept."""
    key_column = get_unused_column_name(docs)
    # Only cluster membership matters here, and two nodes linked to a third are always in the same cluster.
    components = _compute_components(
        docs, similarity, core_similarity=similarity.threshold
    )
    canonical_keys = (
        components.filter(col("component") == struct(*DOCUMENT_KEY_COLUMNS))
        .select("component")
        .toDF(key_column)
    )
    keyed_docs = (
        docs.dropna(subset="doc_id")
        .withColumn(key_column, document_key())
        .dropDuplicates([key_column])
    )
    return (
        keyed_docs.join(canonical_keys, key_column, "left_semi")
        .drop(key_column)
        .union(docs.filter(col("doc_id").isNull()))
    )


def _compute_components(
    docs: DataFrame, similarity: SimilarityConfig, core_similarity: float
) -> DataFrame:
    """Compute each document's connected ``component`` and ``n_links``, treating all nodes in a core as linked."""
    texts = select_keyed_texts(docs).dropna(subset="doc_id")
    signatures = _compute_signatures(texts, similarity)
    nodes = _deduplicate_shingle_sets(signatures)
    members = _assign_lsh_buckets(nodes, similarity)
    cores = _find_cores(texts, _assign_centres(members), similarity, core_similarity)
    tiles = _assign_tiles(*_split_buckets_by_family(texts, members, cores, similarity))
    links = _verified(texts, nodes, tiles, similarity, _spanning_forest, _LINK_SCHEMA)
    links = materialize_and_cleanup(
        links.unionByName(_count_intra_core_links(cores, nodes))
    )
    link_counts = links.groupBy(DOCUMENT_KEY_COLUMNS).agg(F.sum("links").alias("links"))
    n_links = (col("copies") - 1 + coalesce("links", lit(0))).alias("n_links")
    node_key = struct(*DOCUMENT_KEY_COLUMNS).alias("node")
    nodes_with_counts = nodes.join(link_counts, DOCUMENT_KEY_COLUMNS, "left").select(
        node_key, "digest", n_links
    )
    components = with_component(
        nodes_with_counts, "node", links.select(node_key, "root")
    )
    return (
        signatures.select(*DOCUMENT_KEY_COLUMNS, "digest")
        .join(components, "digest")
        .select(*DOCUMENT_KEY_COLUMNS, "component", "n_links")
    )


def _compute_signatures(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute each document's MinHash signature and a 128-bit digest of its shingle set."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            shingles = similarity.shingles(chunk["text"])
            digests = np.column_stack(
                [
                    shingles.sums(),
                    Ragged(mix64(~shingles.values), shingles.offsets).sums(),
                ]
            )
            yield pa.record_batch(
                {
                    **{name: chunk[name] for name in DOCUMENT_KEY_COLUMNS},
                    "size": Ragged.of_bytes(chunk["text"]).lengths,
                    "digest": Ragged.of_matrix(digests).to_binary(),
                    "signature": Ragged.of_matrix(
                        similarity.signatures(shingles)
                    ).to_binary(),
                }
            )

    return materialize_and_cleanup(
        texts.mapInArrow(hash_batches, _SIGNATURE_SCHEMA).distinct()
    )


def _deduplicate_shingle_sets(signatures: DataFrame) -> DataFrame:
    """Keep the document with the minimum key for each shingle set, with the group size in ``copies``."""
    first_doc = F.min(struct(*DOCUMENT_KEY_COLUMNS, "size", "signature")).alias("first")
    nodes = signatures.groupBy("digest").agg(first_doc, count("*").alias("copies"))
    return materialize_and_cleanup(nodes.select("digest", "copies", "first.*"))


def _assign_lsh_buckets(nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Assign each node a ``bucket`` per ``band``, add bucket totals (``nodes``, ``bytes``) and drop singletons."""

    def explode_bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            band_keys = similarity.band_keys(_decode_signatures(batch, similarity))
            rows, bands = np.indices(band_keys.shape, np.int32).reshape(2, -1)
            members = batch.select([*DOCUMENT_KEY_COLUMNS, "size"]).take(rows)
            yield members.append_column("band", pa.array(bands)).append_column(
                "bucket", pa.array(band_keys.ravel())
            )

    members = nodes.select(*DOCUMENT_KEY_COLUMNS, "size", "signature")
    return _drop_singleton_buckets(
        members.mapInArrow(
            explode_bands, "doc_id long, variant int, size long, band int, bucket long"
        )
    )


def _drop_singleton_buckets(members: DataFrame) -> DataFrame:
    bucket_sizes = members.groupBy("bucket").agg(
        count("*").alias("nodes"), F.sum("size").alias("bytes")
    )
    return materialize_and_cleanup(
        members.join(
            repartition_for_skew_join(bucket_sizes.filter(col("nodes") > 1)), "bucket"
        )
    )


def _assign_centres(members: DataFrame) -> DataFrame:
    """Assign a ``centre`` to each node in oversized buckets: the member of those buckets with the most collisions."""
    collision_count = F.sum("nodes").over(Window.partitionBy(DOCUMENT_KEY_COLUMNS))
    large_bucket_members = members.filter(col("nodes") > _BLOCK_NODES)
    candidates = large_bucket_members.select(
        "bucket",
        struct(collision_count.alias("company"), *DOCUMENT_KEY_COLUMNS).alias("best"),
    )
    candidates = candidates.groupBy("bucket").agg(F.max("best").alias("best"))
    centre = F.max("best").dropFields("company").alias("centre")
    return materialize_and_cleanup(
        large_bucket_members.join(repartition_for_skew_join(candidates), "bucket")
        .groupBy(*DOCUMENT_KEY_COLUMNS, "size")
        .agg(centre)
    )


def _find_cores(
    texts: DataFrame,
    centres: DataFrame,
    similarity: SimilarityConfig,
    core_similarity: float,
) -> DataFrame:
    """Return nodes with at least ``core_similarity`` to their centre, using the centre's hash as the ``core`` ID.

    Each centre's nodes are hash-partitioned into blocks, and the centre is replicated to each block to form a tile.
    """

    def filter_core_members(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for members, tile_offsets in _iter_tile_chunks(batches):
            pairs = np.column_stack(
                [
                    np.repeat(tile_offsets[:-1], np.diff(tile_offsets)),
                    np.arange(len(members)),
                ]
            )
            in_core = (
                jaccard(similarity.shingles(members["text"]), pairs) >= core_similarity
            )
            in_core[tile_offsets[:-1]] = False
            yield members.select([*DOCUMENT_KEY_COLUMNS, "bucket"]).rename_columns(
                {"bucket": "core"}
            ).filter(in_core)

    block_counts = repartition_for_skew_join(
        centres.groupBy("centre").agg(
            _block_count(count("*"), F.sum("size")).alias("blocks")
        )
    )
    core_id = xxhash64("centre")
    num_blocks = col("blocks")
    candidates = centres.join(block_counts, "centre").select(
        *DOCUMENT_KEY_COLUMNS, core_id, _assign_block(num_blocks), lit(True)
    )
    centre_replicas = block_counts.select(
        "centre.*", core_id, explode(sequence(lit(0), num_blocks - 1)), lit(False)
    )
    members = (
        candidates.union(centre_replicas)
        .toDF(*DOCUMENT_KEY_COLUMNS, *_TILE_KEY_COLUMNS, "far_side")
        .join(_get_member_texts(centres, texts), DOCUMENT_KEY_COLUMNS)
    )
    return materialize_and_cleanup(
        _repartition_by_tile(members).mapInArrow(filter_core_members, _CORE_SCHEMA)
    )


def _count_intra_core_links(cores: DataFrame, nodes: DataFrame) -> DataFrame:
    """For each core node, count the documents in the core's other nodes and set ``root`` to the core's minimum key."""
    members = cores.join(
        nodes.select(*DOCUMENT_KEY_COLUMNS, "copies"), DOCUMENT_KEY_COLUMNS
    )
    core_totals = members.groupBy("core").agg(
        F.sum("copies").alias("total"),
        F.min(struct(*DOCUMENT_KEY_COLUMNS)).alias("root"),
    )
    link_count = (col("total") - col("copies")).alias("links")
    return members.join(repartition_for_skew_join(core_totals), "core").select(
        *DOCUMENT_KEY_COLUMNS, link_count, "root"
    )


def _split_buckets_by_family(
    texts: DataFrame, members: DataFrame, cores: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Split buckets with too many nodes outside their largest core by family. Return the updated members and cores."""
    max_outer_nodes = _LOOSE_BLOCKS * _BLOCK_NODES
    large_bucket_members = members.filter(col("nodes") > max_outer_nodes)
    if not large_bucket_members.count():
        return members, cores
    buckets = (
        large_bucket_members.select("bucket", "nodes")
        .distinct()
        .join(_find_largest_cores(large_bucket_members, cores), "bucket", "left")
    )
    buckets_to_split = materialize_and_cleanup(
        buckets.filter(
            col("nodes") - zeroifnull("largest.nodes") > max_outer_nodes
        ).select("bucket")
    )
    if buckets_to_split.isEmpty():
        return members, cores
    members_to_split = materialize_and_cleanup(
        large_bucket_members.join(buckets_to_split, "bucket", "left_semi")
    )
    families = materialize_and_cleanup(
        find_candidate_families(
            _get_member_texts(members_to_split, texts).join(
                members_to_split, DOCUMENT_KEY_COLUMNS, "left_semi"
            ),
            similarity,
        )
    )
    rebucketed = members_to_split.join(families, DOCUMENT_KEY_COLUMNS).select(
        *DOCUMENT_KEY_COLUMNS,
        "size",
        "band",
        xxhash64("bucket", "family").alias("bucket")
    )
    unlinked = (
        families.filter(~col("leads"))
        .join(cores, DOCUMENT_KEY_COLUMNS, "left_anti")
        .select(*DOCUMENT_KEY_COLUMNS, lit(_UNLINKED))
    )
    return members.join(buckets_to_split, "bucket", "left_anti").unionByName(
        _drop_singleton_buckets(rebucketed)
    ), cores.union(unlinked)


def _find_largest_cores(members: DataFrame, cores: DataFrame) -> DataFrame:
    """Return each bucket's ``largest`` core, if any: its ``nodes`` and ``bytes`` in that bucket and its ``core`` ID."""
    bucket_cores = members.join(cores, DOCUMENT_KEY_COLUMNS).groupBy("bucket", "core")
    bucket_cores = bucket_cores.agg(
        count("*").alias("nodes"), F.sum("size").alias("bytes")
    )
    return bucket_cores.groupBy("bucket").agg(
        F.max(struct("nodes", "bytes", "core")).alias("largest")
    )


def _assign_tiles(members: DataFrame, cores: DataFrame) -> DataFrame:
    """Assign bucket members to tiles. In a two-block tile, ``far_side`` marks the members of the second block.

    A bucket's largest core goes into its *inner* blocks, which are paired only with outer blocks.
    """
    largest_cores = _find_largest_cores(members, cores)
    inner_nodes = zeroifnull("largest.nodes")
    inner_bytes = zeroifnull("largest.bytes")
    outer_nodes = col("nodes") - inner_nodes
    split_factor = when(
        outer_nodes * _INNER_SPLIT <= _BLOCK_NODES, _INNER_SPLIT
    ).otherwise(1)
    block_counts = {
        "inner_blocks": _block_count(inner_nodes * split_factor, inner_bytes),
        "outer_blocks": _block_count(outer_nodes, col("bytes") - inner_bytes),
    }
    members_with_counts = (
        members.join(cores, DOCUMENT_KEY_COLUMNS, "left")
        .join(repartition_for_skew_join(largest_cores), "bucket", "left")
        .withColumns(block_counts)
    )

    inner_blocks = col("inner_blocks")
    outer_blocks = col("outer_blocks")
    other_block = col("other")
    is_inner = col("core") == col("largest.core")
    block = when(is_inner, outer_blocks + _assign_block(inner_blocks)).otherwise(
        _assign_block(outer_blocks)
    )
    paired_blocks = sequence(
        lit(0), when(is_inner, outer_blocks).otherwise(outer_blocks + inner_blocks) - 1
    )
    tile_members = members_with_counts.filter(outer_blocks > 0).withColumn(
        "other", explode(paired_blocks)
    )
    tile_id = least(block, other_block) * (outer_blocks + inner_blocks) + greatest(
        block, other_block
    )
    in_second_block = when(block != other_block, block > other_block).alias("far_side")
    return tile_members.select(
        *DOCUMENT_KEY_COLUMNS,
        "bucket",
        tile_id.alias("tile"),
        "band",
        "core",
        in_second_block
    )


def _block_count(nodes: Column, size: Column) -> Column:
    return ceil(greatest(nodes / _BLOCK_NODES, least(nodes, size / _BLOCK_BYTES)))


def _assign_block(num_blocks: Column) -> Column:
    return pmod(xxhash64(*DOCUMENT_KEY_COLUMNS), num_blocks)


def _verified(
    texts: DataFrame,
    nodes: DataFrame,
    tiles: DataFrame,
    similarity: SimilarityConfig,
    report: PairReporter,
    schema: str,
) -> DataFrame:
    min_agreements = similarity.fewest_agreements()

    def prune_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for members, tile_offsets in rebatch_by_group(batches, *_TILE_KEY_COLUMNS):
            is_candidate = np.zeros(len(members), bool)
            for pairs in _iter_candidate_pairs(
                members, tile_offsets, similarity, min_agreements
            ):
                is_candidate[pairs] = True
            yield members.filter(is_candidate)

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for members, tile_offsets in _iter_tile_chunks(batches):
            pairs = np.concatenate(
                list(
                    _iter_candidate_pairs(
                        members, tile_offsets, similarity, min_agreements
                    )
                )
            )
            scores = jaccard(similarity.shingles(members["text"]), pairs)
            yield report(
                members,
                pairs[scores >= similarity.threshold],
                scores[scores >= similarity.threshold],
            )

    members = tiles.join(
        nodes.select(*DOCUMENT_KEY_COLUMNS, "copies", "signature"), DOCUMENT_KEY_COLUMNS
    )
    candidates = materialize_and_cleanup(
        _repartition_by_tile(members).mapInArrow(prune_members, members.schema)
    )
    return _repartition_by_tile(
        candidates.join(_get_member_texts(candidates, texts), DOCUMENT_KEY_COLUMNS)
    ).mapInArrow(verify_pairs, schema)


def _get_member_texts(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Return the members' deduplicated texts. The Bloom filter may let a few false positives through."""
    return bloom_filter_rows(texts, members, "xxhash64(doc_id)").dropDuplicates(
        DOCUMENT_KEY_COLUMNS
    )


def _repartition_by_tile(members: DataFrame) -> DataFrame:
    return members.repartition(*_TILE_KEY_COLUMNS).sortWithinPartitions(
        *_TILE_KEY_COLUMNS, "far_side"
    )


def _iter_tile_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield batches of complete tiles and their offsets, with roughly ``CHUNK_BYTES`` of text per batch."""
    for batch, offsets in rebatch_by_group(batches, *_TILE_KEY_COLUMNS):
        for tile_slice in bounded_slices(
            Ragged(Ragged.of_bytes(batch["text"]).lengths, offsets).sums(), CHUNK_BYTES
        ):
            tile_offsets = offsets[tile_slice.start : tile_slice.stop + 1]
            yield batch[
                tile_offsets[0] : tile_offsets[-1]
            ], tile_offsets - tile_offsets[0]


def _decode_signatures(
    batch: pa.RecordBatch, similarity: SimilarityConfig
) -> np.ndarray:
    return Ragged.of_records(batch["signature"], np.dtype(np.uint16)).values.reshape(
        -1, similarity.signature_size
    )


def _iter_candidate_pairs(
    members: pa.RecordBatch,
    tile_offsets: np.ndarray,
    similarity: SimilarityConfig,
    min_agreements: dict[int, int],
) -> Iterator[np.ndarray]:
    """Yield the row index pairs that each tile must verify, generating them in batches of bounded size."""
    signatures = _decode_signatures(members, similarity)
    bands = members["band"].to_numpy()
    band_keys = similarity.band_keys(signatures)
    rows = np.arange(len(members))
    tile_sizes = np.diff(tile_offsets)
    in_second_block = (
        members["far_side"].fill_null(False).to_numpy(zero_copy_only=False)
    )
    is_single_block = members["far_side"].is_null().to_numpy(zero_copy_only=False)
    core_ids = members["core"].fill_null(0).to_numpy()
    # Each row pairs with a suffix of its tile: all later rows in a single-block tile, or the entire second block.
    tile_ends = np.repeat(tile_offsets[1:], tile_sizes)
    pair_counts = np.where(
        is_single_block,
        tile_ends - rows - 1,
        np.repeat(Ragged(in_second_block, tile_offsets).sums(), tile_sizes)
        * ~in_second_block,
    )
    for row_slice in bounded_slices(pair_counts, _MAX_PAIRS_PER_BATCH):
        left = np.repeat(rows[row_slice], pair_counts[row_slice])
        right = concat_ranges(
            (tile_ends - pair_counts)[row_slice], pair_counts[row_slice]
        )
        is_candidate = (band_keys[left] == band_keys[right]).argmax(axis=1) == bands[
            left
        ]
        is_candidate &= (core_ids[left] != core_ids[right]) | (core_ids[left] == 0)
        yield prune_candidate_pairs(
            signatures, np.column_stack([left, right])[is_candidate], min_agreements
        )


def _spanning_forest(
    members: pa.RecordBatch, pairs: np.ndarray, _: np.ndarray
) -> pa.RecordBatch:
    """Return each linked member's count of linked documents and its component ``root`` within this batch."""
    link_counts = np.zeros(len(members), np.int64)
    np.add.at(link_counts, pairs, members["copies"].to_numpy()[pairs[:, ::-1]])
    key_order = np.lexsort(
        [members[name].to_numpy() for name in reversed(DOCUMENT_KEY_COLUMNS)]
    )
    rank = np.argsort(key_order)
    parent = np.arange(len(members))
    edges = rank[pairs]
    while (parent[edges[:, 0]] != parent[edges[:, 1]]).any():
        np.minimum.at(parent, parent[edges], parent[edges[:, ::-1]])
        parent = parent[parent]
    nodes = members.select(DOCUMENT_KEY_COLUMNS)
    roots = nodes.take(key_order[parent[rank]]).to_struct_array()
    return (
        nodes.append_column("links", pa.array(link_counts))
        .append_column("root", roots)
        .filter(link_counts > 0)
    )
