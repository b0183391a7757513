"""Near-duplicate detection using SimHash fingerprints and pigeonhole blocking (Manku, Jain and Das Sarma, 2007).

Fingerprints within Hamming distance ``k`` differ in at most ``k`` blocks. They are therefore equal once some
combination of ``k`` blocks is masked out, and an equi-join on the remaining blocks finds them.
"""

from functools import partial, reduce
from itertools import combinations, islice, repeat

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tickloom.llm.columns import unique_column_name, map_rows, row_key, to_utf8_bytes
from tickloom.scaling.components import component_labels
from tickloom.scaling.lookup import Lookup
from tickloom.storage.scratch import materialize

_SEED = 42
_ALL_BITS = -1
# With three blocks per key, a distance of two gives ten 38-bit keys, so random collisions are rare in 1e11 texts.
_BLOCKS_PER_KEY = 3
_BUCKET_COLUMNS = ["mask", "bits"]


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Return the signed 64-bit SimHash of UTF-8 text: the bits set in more than half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace and A-Z are lowercased. Text shorter than a shingle forms a single shingle,
    and text with no words has a fingerprint of zero.
    """
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), "<u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view("<i8")[0])


def find_near_duplicate_groups(
    df: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each document's id, ``fingerprint`` and ``component_id``, the minimum id in its connected component.

    Null and empty texts have a fingerprint of zero and are matched normally. Duplicate rows are preserved.
    ``component_id`` is null only if every id in the group is null. Long texts are not truncated, and tied bits are
    set to zero. Empty input produces empty output. Other columns are neither read nor returned.
    """
    labeled_df = materialize(
        _assign_group_labels(df, shingle_words, max_distance, doc_id, text).drop("key")
    )
    groups_df = labeled_df.groupBy("label").agg(
        F.min("id").alias("least_id"), F.count("*").alias("size")
    )
    joined_df = Lookup(groups_df.filter(F.col("size") > 1).drop("size")).join(
        labeled_df, ["label"], "left"
    )
    return joined_df.select(
        F.col("id").alias(doc_id),
        "fingerprint",
        F.coalesce("least_id", "id").alias("component_id"),
    )


def drop_near_duplicates(
    df: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the row with the minimum id (nulls last) in each near-duplicate group, preserving all columns.

    Identical rows count as duplicates, as do all texts with no words. Empty input produces empty output.
    """
    labeled_df = _assign_group_labels(df, shingle_words, max_distance, doc_id, text)
    key = unique_column_name(df, "key")
    canonical_key = F.min(F.struct(F.isnull("id"), "id", "key"))["key"]
    canonical_df = labeled_df.groupBy("label").agg(canonical_key.alias(key)).select(key)
    return (
        df.withColumn(key, row_key(doc_id, text))
        .dropDuplicates([key])
        .join(canonical_df, key, "left_semi")
        .drop(key)
    )


def find_similar_pairs(
    fingerprints_df: DataFrame, max_distance: int = 2, bucket_rows: int = 64
) -> DataFrame:
    """Return all ``(node, other)`` pairs of distinct ``fingerprint`` values within Hamming distance ``max_distance``.

    Fingerprints are deduplicated before the join, but a pair may be returned more than once. Buckets with more than
    ``bucket_rows`` fingerprints are split by reapplying pigeonhole blocking to their varying bits until they are small
    enough to join. No pair is lost, and the work per fingerprint stays bounded in very large near-duplicate groups.
    """
    build_masks = partial(_build_key_masks, max_distance=max_distance)
    distinct_df = materialize(fingerprints_df.select("fingerprint").distinct())
    keyed_df = _add_bucket_keys(
        distinct_df, F.explode(F.lit(build_masks(_ALL_BITS)).cast("array<long>"))
    )
    pair_dfs = []
    # A bucket above this size always has enough varying bits to be split again.
    max_bucket_size = max(bucket_rows, 2 ** (max_distance + _BLOCKS_PER_KEY))
    varying_bits = (
        F.bit_or("fingerprint").bitwiseXOR(F.bit_and("fingerprint")).alias("varying")
    )
    while True:
        buckets_df = keyed_df.groupBy(_BUCKET_COLUMNS).agg(
            F.count("*").alias("size"), varying_bits
        )
        oversized_buckets = Lookup(
            buckets_df.filter(F.col("size") > max_bucket_size).drop("size")
        )
        pair_dfs.append(
            _find_pairs_in_buckets(
                oversized_buckets.not_matching(keyed_df, _BUCKET_COLUMNS), max_distance
            )
        )
        if not oversized_buckets.count:
            return reduce(DataFrame.union, pair_dfs)
        split_masks = map_rows(build_masks, "array<long>", F.col("varying"))
        splits = Lookup(
            oversized_buckets.rows.withColumn("finer", F.explode(split_masks))
        )
        keyed_df = materialize(
            _add_bucket_keys(
                splits.join(keyed_df, _BUCKET_COLUMNS), F.col("finer")
            ).distinct()
        )


def _assign_group_labels(
    df: DataFrame, shingle_words: int, max_distance: int, doc_id: str, text: str
) -> DataFrame:
    """Return each row's ``id``, ``key``, ``fingerprint`` and connected component ``label``."""
    simhash = map_rows(
        partial(fingerprint, shingle_words=shingle_words), "long", to_utf8_bytes(text)
    )
    hashed_df = materialize(
        df.select(F.col(doc_id), row_key(doc_id, text), simhash).toDF(
            "id", "key", "fingerprint"
        )
    )
    labels = Lookup(
        component_labels(find_similar_pairs(hashed_df, max_distance)).toDF(
            "fingerprint", "label"
        )
    )
    return labels.join(hashed_df, ["fingerprint"], "left").withColumn(
        "label", F.coalesce("label", "fingerprint")
    )


def _add_bucket_keys(fingerprints_df: DataFrame, mask: Column) -> DataFrame:
    masked_df = fingerprints_df.select("fingerprint", mask.alias("mask"))
    return masked_df.withColumn("bits", F.col("fingerprint").bitwiseAND(F.col("mask")))


def _build_key_masks(varying: int, max_distance: int) -> list[int]:
    """Split the ``varying`` bits into blocks and return a signed mask for each way to omit ``max_distance`` blocks."""
    bits = [1 << pos for pos in range(64) if varying >> pos & 1]
    num_blocks = max_distance + _BLOCKS_PER_KEY
    blocks = [sum(bits[block::num_blocks]) for block in range(num_blocks)]
    return [
        ~int.from_bytes(sum(ignored).to_bytes(8), signed=True)
        for ignored in combinations(blocks, max_distance)
    ]


def _find_pairs_in_buckets(keyed_df: DataFrame, max_distance: int) -> DataFrame:
    node, other = F.col("node"), F.col("other")
    left_df, right_df = (
        keyed_df.withColumnRenamed("fingerprint", name) for name in ("node", "other")
    )
    pairs_df = left_df.join(right_df, _BUCKET_COLUMNS)
    return pairs_df.filter(
        (node < other) & (F.bit_count(node.bitwiseXOR(other)) <= max_distance)
    ).select(node, other)
