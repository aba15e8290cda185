"""Near-duplicate detection using b-bit MinHash LSH, with exact Jaccard verification on the full shingle sets.

No stage enumerates all pairs in a cluster or sends an entire cluster to a single task:

1. Documents with identical shingle sets are deduplicated to one representative.
2. Representatives that match in a band are assigned to the same bucket.
3. Each member of a large bucket is compared with one central document, its anchor. This resolves most of a
   large cluster in linear time.
4. The remaining comparisons in each bucket are split into tiles of bounded size. Each tile filters its pairs by
   estimated similarity, joins the candidates' shingle sets, and emits only the edges needed to connect the matches.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthbook.llm.characters import factorize
from hearthbook.llm.components import connected_components
from hearthbook.llm.corpus import broadcast_if_small, with_struct_fields
from hearthbook.llm.minhash import MinHash
from hearthbook.llm.workers import (
    from_binary,
    from_lists,
    map_batches,
    offsets,
    decode_strings,
    make_text_udf,
    to_binary,
    to_lists,
    to_utf8,
)
from hearthbook.operators.compose import run_concurrently
from hearthbook.operators.lookup import lookup_join
from hearthbook.sources.scratch import materialize

LARGE_BUCKET_THRESHOLD = 16
# A tile compares two blocks. Each block holds about this many documents or shingles, whichever limit is hit first.
BLOCK_DOCUMENTS = 256
SHINGLES_PER_BLOCK = 500_000

_TILE_KEY = ["bucket", "low_block", "high_block"]


def find_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Cluster near-duplicates and return ``doc_id, n_shingles, component_id, kept`` for every input row.

    ``component_id`` is the smallest id in the connected component of verified matches, and that document is marked
    ``kept``. The similarity threshold is inclusive. Null or blank texts have no shingles and match nothing; long
    texts are not truncated. Rows with the same id are treated as one document and all get its result. A row with a
    null id is assigned to the component of any documents with an identical shingle set, and is otherwise kept with
    a null component. Other columns are ignored. Empty input returns an empty DataFrame.
    """
    texts = docs.select(F.col("doc_id").cast("long"), to_utf8())
    sketches = materialize(_compute_sketches(texts, minhash), "sketches")
    by_set_key = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL").groupBy(
        "set_key"
    )
    sketch_aggs = [
        F.any_value(name).alias(name) for name in ("n_shingles", "signature", "buckets")
    ]
    representatives = materialize(
        by_set_key.agg(F.min("doc_id").alias("doc_id"), *sketch_aggs), "representatives"
    )

    members = _find_bucket_members(representatives)
    candidates = broadcast_if_small(
        materialize(members.select("doc_id").distinct(), "candidates")
    )
    shingle_sets, anchors = run_concurrently(
        docs.sparkSession,
        lambda args: materialize(*args),
        [
            (
                _compute_shingle_sets(
                    texts.join(candidates, "doc_id", "semi"), minhash
                ),
                "sets",
            ),
            (_select_anchors(members), "anchors"),
        ],
    )
    anchor_edges = materialize(
        _verify_anchor_links(anchors, shingle_sets, minhash), "anchored"
    )
    tiles = _build_tiles(
        members, anchor_edges, representatives.join(candidates, "doc_id", "semi")
    )
    edges = _find_tile_edges(tiles, shingle_sets, minhash).union(
        anchor_edges.select("doc_id", "anchor")
    )

    clusters = representatives.join(
        connected_components(edges), F.col("doc_id") == F.col("node"), "left"
    )
    clusters = materialize(
        clusters.select(
            "set_key", F.coalesce("component", "doc_id").alias("component")
        ),
        "groups",
    )
    doc_keys = sketches.select("doc_id", "n_shingles", "set_key")
    component = F.coalesce("component", "doc_id")
    return lookup_join(
        doc_keys, clusters, ["set_key"], spread_by="doc_id", how="left"
    ).select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Keep one row for the smallest ``doc_id`` in each cluster. Rows with a null id are always kept."""
    doc_status = find_near_duplicates(docs, minhash).filter(F.col("doc_id").isNotNull())
    doc_status = doc_status.groupBy("doc_id").agg(
        F.bool_and("kept").alias("kept"), F.count("*").alias("rows")
    )
    duplicates = materialize(doc_status.filter("NOT kept OR rows > 1"), "duplicates")
    deduped = docs.join(
        broadcast_if_small(duplicates.select("doc_id")), "doc_id", "anti"
    )
    repeated_ids = duplicates.filter("kept").select("doc_id")
    if not repeated_ids.isEmpty():
        deduped = deduped.union(
            docs.join(
                broadcast_if_small(repeated_ids), "doc_id", "semi"
            ).dropDuplicates(["doc_id"])
        )
    return deduped.to(docs.schema)


def _compute_sketches(texts: DataFrame, minhash: MinHash) -> DataFrame:
    def sketch_batch(encoded: pa.Array) -> Sequence:
        shingles, bounds = minhash.shingle_sets(decode_strings(encoded))
        minima = minhash.minima(shingles, bounds)
        row_offsets = np.arange(len(bounds))
        return (
            np.diff(bounds),
            [
                xxhash.xxh3_128_digest(shingle_set.data)
                for shingle_set in np.split(shingles, bounds[1:-1])
            ],
            to_binary(
                minhash.pack(minima).ravel(), row_offsets * minhash.signature_words
            ),
            to_lists(minhash.band_keys(minima).ravel(), row_offsets * minhash.bands),
        )

    schema = "n_shingles long, set_key binary, signature binary, buckets array<long>"
    return with_struct_fields(
        texts, make_text_udf(texts.sparkSession, sketch_batch, schema)("text")
    ).drop("text")


def _compute_shingle_sets(texts: DataFrame, minhash: MinHash) -> DataFrame:
    def shingle_batch(encoded: pa.Array) -> list[pa.Array]:
        shingles, bounds = minhash.shingle_sets(decode_strings(encoded))
        return [to_lists(shingles.view(np.int64), bounds)]

    return with_struct_fields(
        texts,
        make_text_udf(texts.sparkSession, shingle_batch, "shingles array<long>")(
            "text"
        ),
    ).drop("text")


def _find_bucket_members(representatives: DataFrame) -> DataFrame:
    """Return ``bucket, band, doc_id, n_shingles, size`` for members of buckets with more than one document."""
    entries = representatives.select(
        "doc_id", "n_shingles", F.posexplode("buckets").alias("band", "bucket")
    )
    bucket_sizes = materialize(
        entries.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1"),
        "buckets",
    )
    return materialize(
        lookup_join(entries, bucket_sizes, ["bucket"], spread_by="doc_id"),
        "bucket-members",
    )


def _select_anchors(members: DataFrame) -> DataFrame:
    """Assign an ``anchor`` and a join ``salt`` to each member of a large bucket.

    The anchor is the document in the member's large buckets with the most bucket collisions (``meetings``). An
    anchor collides with every document assigned to it, so using the square root of its collision count as the
    number of salts keeps both the replication factor and the rows per salt small.
    """
    by_doc = members.filter(F.col("size") > LARGE_BUCKET_THRESHOLD).groupBy("doc_id")
    rank = F.struct(F.sum("size").alias("meetings"), "doc_id").alias("rank")
    ranked = by_doc.agg(rank, F.collect_list("bucket").alias("buckets"))
    entries = materialize(
        ranked.select("doc_id", "rank", F.explode("buckets").alias("bucket")), "crowds"
    )
    bucket_anchors = materialize(
        entries.groupBy("bucket").agg(F.max("rank").alias("centre")), "centres"
    )
    candidates = lookup_join(entries, bucket_anchors, ["bucket"], spread_by="doc_id")
    best_anchor = F.max("centre")
    salt = F.pmod(F.xxhash64("doc_id"), F.ceil(F.sqrt(best_anchor["meetings"])))
    return candidates.groupBy("doc_id").agg(
        best_anchor["doc_id"].alias("anchor"), salt.alias("salt")
    )


def _verify_anchor_links(
    anchors: DataFrame, shingle_sets: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return the ``doc_id, anchor`` pairs that meet the Jaccard threshold, including self-pairs."""
    salted_anchors = (
        anchors.select("anchor", "salt")
        .distinct()
        .join(shingle_sets.toDF("anchor", "others"), "anchor")
    )
    pairs = anchors.join(shingle_sets, "doc_id").join(
        salted_anchors, ["anchor", "salt"]
    )
    overlap = F.array_size(F.array_intersect("shingles", "others")).cast("long")
    is_match = _meets_jaccard_threshold(
        overlap, F.array_size("shingles").cast("long") + F.array_size("others"), minhash
    )
    return pairs.filter(is_match).select("doc_id", "anchor").distinct()


def _build_tiles(
    members: DataFrame, anchor_edges: DataFrame, representatives: DataFrame
) -> DataFrame:
    """Split each bucket into tiles and return one row per tile, with its documents in ``seats``.

    Members that match the bucket's dominant anchor are resolved (``settled_blocks``). The unresolved members fill
    the first blocks (``loose_blocks``), and each of those blocks is paired with itself and every later block. Every
    pair of bucket members therefore appears in a tile, unless both are resolved.
    """
    load = F.greatest(F.col("n_shingles"), F.lit(SHINGLES_PER_BLOCK // BLOCK_DOCUMENTS))
    with_anchors = members.join(anchor_edges, "doc_id", "left")
    loads = with_anchors.groupBy("bucket", "anchor").agg(
        F.sum(F.least(load, F.lit(SHINGLES_PER_BLOCK))).alias("load")
    )
    dominant = F.max(F.when(F.col("anchor").isNotNull(), F.struct("load", "anchor")))
    resolved_load = F.coalesce(dominant["load"], F.lit(0))
    plans = loads.groupBy("bucket").agg(
        dominant["anchor"].alias("main"),
        F.ceil((F.sum("load") - resolved_load) / SHINGLES_PER_BLOCK).alias(
            "loose_blocks"
        ),
        F.ceil(resolved_load / SHINGLES_PER_BLOCK).alias("settled_blocks"),
    )
    plans = materialize(plans.filter("loose_blocks > 0"), "bucket-plans")

    n_unresolved = F.col("loose_blocks")
    n_resolved = F.col("settled_blocks")
    doc_hash = F.xxhash64("doc_id")
    block = F.when(
        F.col("anchor") == F.col("main"), n_unresolved + F.pmod(doc_hash, n_resolved)
    ).otherwise(F.pmod(doc_hash, n_unresolved))
    assigned = lookup_join(
        with_anchors, plans, ["bucket"], spread_by="doc_id", skewed_like=members
    ).withColumn("block", block)
    band_prefixes = F.transform(
        "buckets", lambda bucket: F.shiftright(bucket, 32).cast("int")
    )
    assigned = assigned.join(
        representatives.select("doc_id", "signature", band_prefixes.alias("tags")),
        "doc_id",
    )
    paired_blocks = F.sequence(
        F.lit(0).cast("long"),
        F.when(F.col("block") < n_unresolved, n_unresolved + n_resolved).otherwise(
            n_unresolved
        )
        - 1,
    )
    entries = assigned.withColumn("facing", F.explode(paired_blocks))
    low = F.least("block", "facing").alias("low_block")
    high = F.greatest("block", "facing").alias("high_block")
    group = F.coalesce("anchor", "doc_id").alias("group")
    entry = F.struct("block", "doc_id", group, "n_shingles", "signature", "tags")
    return entries.groupBy("bucket", low, high, "band").agg(
        F.sort_array(F.collect_list(entry)).alias("seats")
    )


def _find_tile_edges(
    tiles: DataFrame, shingle_sets: DataFrame, minhash: MinHash
) -> DataFrame:
    schema = "bucket long, low_block long, high_block long, doc_id long, group long, partners binary"
    candidates = map_batches(
        tiles, partial(_filter_candidate_pairs, minhash), schema
    ).join(shingle_sets, "doc_id")
    entry = F.struct("doc_id", "group", "partners", "shingles")
    candidate_tiles = (
        candidates.groupBy(*_TILE_KEY)
        .agg(F.collect_list(entry).alias("seats"))
        .select("seats")
    )
    return map_batches(
        candidate_tiles, partial(_verify_candidate_pairs, minhash), "a long, b long"
    )


def _filter_candidate_pairs(
    minhash: MinHash, batches: Iterator[pa.RecordBatch]
) -> Iterator[Sequence]:
    """Yield each tile's documents that are in a candidate pair, with an adjacency bitmap over them in id order."""
    for batch in batches:
        entries = batch["seats"].flatten()
        blocks, ids, groups, sizes = (
            entries.field(n).to_numpy()
            for n in ("block", "doc_id", "group", "n_shingles")
        )
        signatures = from_binary(entries.field("signature"), np.uint64)[0].reshape(
            -1, minhash.signature_words
        )
        band_prefixes = from_lists(entries.field("tags"))[0].reshape(-1, minhash.bands)
        bounds = offsets(batch["seats"].value_lengths()).tolist()
        rows = []
        for *tile_key, band, start, end in zip(
            *[batch[n].to_pylist() for n in (*_TILE_KEY, "band")], bounds, bounds[1:]
        ):
            sort_key = (ids if tile_key[1] == tile_key[2] else blocks)[start:end]
            set_sizes = sizes[start:end]
            size_compatible = 100 * set_sizes[:, None] >= minhash.percent * set_sizes
            unresolved = (sort_key[:, None] < sort_key) & (
                groups[start:end, None] != groups[start:end]
            )
            pairs = (
                np.argwhere(unresolved & size_compatible & size_compatible.T) + start
            )
            pairs = pairs[
                minhash.estimate(signatures[pairs[:, 0]], signatures[pairs[:, 1]])
                >= minhash.lowest_estimate
            ]
            # A pair that collides in several bands is processed only in the first.
            pairs = pairs[
                (
                    band_prefixes[pairs[:, 0], :band]
                    != band_prefixes[pairs[:, 1], :band]
                ).all(axis=1)
            ]
            if len(pairs):
                unique_ids, first_idx, inverse = np.unique(
                    ids[pairs], return_index=True, return_inverse=True
                )
                adjacency = np.zeros((len(unique_ids), len(unique_ids)), bool)
                adjacency[*inverse.reshape(-1, 2).T] = True
                candidates = zip(
                    unique_ids.tolist(),
                    groups[pairs.ravel()[first_idx]].tolist(),
                    np.packbits(adjacency, axis=1),
                )
                rows += [
                    (*tile_key, doc_id, group, bitmap.tobytes())
                    for doc_id, group, bitmap in candidates
                ]
        if rows:
            yield list(zip(*rows))


def _verify_candidate_pairs(
    minhash: MinHash, batches: Iterator[pa.RecordBatch]
) -> Iterator[Sequence]:
    for batch in batches:
        if edges := [
            edge
            for tile in batch["seats"]
            for edge in _find_spanning_edges(minhash, tile.values)
        ]:
            yield list(zip(*edges))


def _find_spanning_edges(
    minhash: MinHash, entries: pa.StructArray
) -> Iterator[tuple[int, int]]:
    """Verify a tile's candidate pairs on their full shingle sets, skipping pairs that are already connected."""
    ids, rows = np.unique(entries.field("doc_id").to_numpy(), return_index=True)
    groups = entries.field("group").to_numpy()[rows]
    bitmaps = entries.field("partners").to_pylist()
    shingles, bounds = from_lists(entries.field("shingles"))
    unique_shingles, codes = factorize(shingles)
    shingle_sets = [codes[bounds[row] : bounds[row + 1]] for row in rows]
    sizes = np.diff(bounds)[rows]
    in_current_set = np.zeros(len(unique_shingles), bool)
    for node, row in enumerate(rows):
        neighbors = np.unpackbits(np.frombuffer(bitmaps[row], np.uint8), count=len(ids))
        neighbors = np.flatnonzero(neighbors & (groups != groups[node]))
        if not len(neighbors):
            continue
        in_current_set[shingle_sets[node]] = True
        is_shared = in_current_set.take(
            np.concatenate([shingle_sets[neighbor] for neighbor in neighbors])
        )
        in_current_set[shingle_sets[node]] = False
        overlap = np.add.reduceat(
            is_shared, offsets(sizes[neighbors])[:-1], dtype=np.int64
        )
        for neighbor in neighbors[
            _meets_jaccard_threshold(overlap, sizes[node] + sizes[neighbors], minhash)
        ]:
            if groups[neighbor] != groups[node]:
                groups[groups == groups[neighbor]] = groups[node]
                yield int(ids[node]), int(ids[neighbor])


def _meets_jaccard_threshold(
    overlap: Column | np.ndarray, size_sum: Column | np.ndarray, minhash: MinHash
) -> Column | np.ndarray:
    """Return whether the Jaccard similarity, ``overlap / (size_sum - overlap)``, is at least ``percent`` %."""
    return (100 + minhash.percent) * overlap >= minhash.percent * size_sum
