"""Near-duplicate detection with SimHash (Charikar, 2002) and blocking (Manku et al., 2007)."""

from functools import partial
from itertools import combinations, islice, pairwise, repeat

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    explode,
    lit,
    posexplode,
    when,
)
from xxhash import xxh64_intdigest

from spokewise.llm.batches import map_column, to_utf8_bytes
from spokewise.llm.keys import document_key, key_documents
from spokewise.llm.skew import salted_join
from spokewise.operators.components import connected_components
from spokewise.workspace import materialise, release_checkpoints

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

_BITS = 64
_SEED = 42
_BLOCKS_PER_KEY = 3
_SHINGLE_BATCH_SIZE = 1 << 16


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit fingerprint of the full text: the bits set in most of its shingle hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text shorter than a
    shingle is treated as one shingle. A null text or one without words has fingerprint zero.
    """
    return map_column(partial(_simhash, shingle_words), to_utf8_bytes(text), "BIGINT")


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return the ``doc_id``, ``fingerprint`` and ``component_id`` of each row in ``docs``.

    Fingerprints within Hamming distance ``max_distance`` share an edge, and ``component_id`` is
    the smallest ``doc_id`` in the connected component. Texts without words are grouped as usual.
    Rows with null ids still connect others, but ``component_id`` is null only if every id in the
    component is null.
    """
    fingerprints = docs.select(
        "doc_id", simhash("text", shingle_words).alias("fingerprint")
    )
    return group_fingerprints(fingerprints, max_distance)


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each near-duplicate group.

    Null ids sort first here. If several rows share the smallest id, the text breaks the tie.
    """
    fingerprints = docs.select(document_key(), simhash("text", shingle_words))
    groups = group_fingerprints(
        fingerprints.toDF("doc_id", "fingerprint"), max_distance
    )
    canonical_keys = groups.filter("doc_id = component_id").select(
        col("doc_id").alias("key")
    )
    return (
        key_documents(docs)
        .dropDuplicates(["key"])
        .join(canonical_keys, "key", "left_semi")
        .select("row.*")
    )


def group_fingerprints(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Add ``component_id`` to rows of ``doc_id`` and ``fingerprint``.

    Fingerprints are deduplicated first, so each is searched only once.
    """
    fingerprints = materialise(fingerprints)
    distinct = materialise(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    edges = find_near_duplicate_edges(distinct.select("fingerprint"), max_distance)
    nodes = edges.select(explode(array("a", "b")).alias("node"))
    roots = connected_components(nodes, edges)
    with_roots = materialise(
        distinct.join(
            roots.toDF("fingerprint", "root"), "fingerprint", "left"
        ).withColumn("root", coalesce("root", "fingerprint"))
    )
    component_ids = with_roots.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    assignments = salted_join(
        with_roots.drop("first_id"), component_ids, "root", spread_by="fingerprint"
    )
    groups = salted_join(fingerprints, assignments, "fingerprint", spread_by="doc_id")
    release_checkpoints(distinct, edges, roots, with_roots)
    return groups.select("doc_id", "fingerprint", "component_id")


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, max_bucket_size: int = 32
) -> DataFrame:
    """Return edges ``a``, ``b`` between distinct fingerprints within ``max_distance`` bits.

    The edges give the same connected components as the full set of near-duplicate pairs.

    Fingerprints are split into ``max_distance + 3`` blocks. A near-duplicate pair matches on at
    least three, so it shares the bucket keyed by those blocks, where its distance is checked.
    Buckets larger than ``max_bucket_size`` skip the self-join and use ``_find_midpoint_edges``.
    """
    if not 0 <= max_distance <= 4:
        raise ValueError("max_distance must be between 0 and 4 bits")
    bucket_keys = ["choice", "key"]
    keyed = fingerprints.select(
        "fingerprint",
        posexplode(_masks_literal(_key_masks(max_distance))).alias("choice", "mask"),
    ).select(
        "fingerprint", "choice", col("fingerprint").bitwiseAND(col("mask")).alias("key")
    )
    bucket_sizes = materialise(
        keyed.groupBy(bucket_keys).count().filter(col("count") > 1)
    )
    members = materialise(keyed.join(bucket_sizes, bucket_keys))
    small_buckets = members.filter(col("count") <= max_bucket_size)
    a, b = col("a"), col("b")
    pairs = (
        small_buckets.select(*bucket_keys, col("fingerprint").alias("a"))
        .join(
            small_buckets.select(*bucket_keys, col("fingerprint").alias("b")),
            bucket_keys,
        )
        .filter(a < b)
    )
    hot_bucket_members = (
        members.filter(col("count") > max_bucket_size).select("fingerprint").distinct()
    )
    candidates = pairs.select(a, b).union(
        _find_midpoint_edges(hot_bucket_members, max_distance)
    )
    edges = materialise(
        candidates.filter(bit_count(a.bitwiseXOR(b)) <= max_distance).distinct()
    )
    release_checkpoints(bucket_sizes, members)
    return edges


def _find_midpoint_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Connect near-duplicate fingerprints at a cost linear in their count, regardless of density.

    Each fingerprint probes all values within half of ``max_distance`` (65 values for two bits), so
    a near-duplicate pair shares a midpoint. All fingerprints that probe a value are connected to
    one hub: the smallest fingerprint within ``max_distance // 2`` bits of that value.
    """
    flip_masks = [
        sum(1 << bit for bit in bits)
        for num_bits in range((max_distance + 1) // 2 + 1)
        for bits in combinations(range(_BITS), num_bits)
    ]
    fingerprint = col("fingerprint")
    flip = col("flip")
    hub = F.min(when(bit_count(flip) <= max_distance // 2, fingerprint))
    return (
        fingerprints.select(
            fingerprint, explode(_masks_literal(flip_masks)).alias("flip")
        )
        .select(hub.over(Window.partitionBy(fingerprint.bitwiseXOR(flip))), fingerprint)
        .toDF("a", "b")
        .filter(col("a") != col("b"))
    )


def _key_masks(max_distance: int) -> list[int]:
    num_blocks = max_distance + _BLOCKS_PER_KEY
    boundaries = [_BITS * block // num_blocks for block in range(num_blocks + 1)]
    block_masks = [(1 << end) - (1 << start) for start, end in pairwise(boundaries)]
    return [sum(masks) for masks in combinations(block_masks, _BLOCKS_PER_KEY)]


def _masks_literal(masks: list[int]) -> Column:
    return lit(np.array(masks, np.uint64).view(np.int64))


def _simhash(shingle_words: int, text: bytes) -> int:
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(shingle_size)))
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), np.uint64)
    bit_counts = np.zeros(_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, _BITS).sum(axis=0, dtype=np.int32)
    return np.packbits(2 * bit_counts > len(hashes)).view(np.int64).item()
