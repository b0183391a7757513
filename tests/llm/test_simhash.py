import random
import re
from itertools import combinations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tests.llm.texts import make_docs_df, make_prose, table
from tickloom.llm.jobs import near_duplicates
from tickloom.llm.simhash import (
    find_similar_pairs,
    drop_near_duplicates,
    fingerprint,
    find_near_duplicate_groups,
)


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, min(len(words), 1)))
    ]
    bit_columns = zip(
        *(f"{xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles)
    )
    return int(
        "0"
        + "".join("01"[2 * bits.count("1") > len(shingles)] for bits in bit_columns),
        2,
    )


def reference_groups(docs):
    fingerprints = {
        row.doc_id: reference_fingerprint(row.text) for row in docs.collect()
    }
    groups = {doc_id: {doc_id} for doc_id in fingerprints}
    for left_id, right_id in combinations(fingerprints, 2):
        if (fingerprints[left_id] ^ fingerprints[right_id]).bit_count() <= 2:
            merged = groups[left_id] | groups[right_id]
            groups.update(dict.fromkeys(merged, merged))
    return sorted(
        (doc_id, f"{fingerprints[doc_id]:016x}", min(groups[doc_id]))
        for doc_id in fingerprints
    )


def test_groups_match_all_pairs_comparison(spark, corpus, documents):
    assert sorted(
        map(tuple, near_duplicates(spark, corpus).collect())
    ) == reference_groups(documents)


def test_groups_near_duplicates_transitively(spark):
    words = make_prose(1, 4_000).split()
    docs = make_docs_df(
        spark, [" ".join(words[start : start + 3_000]) for start in range(0, 300, 3)]
    )
    expected = reference_groups(docs)
    actual = find_near_duplicate_groups(docs).orderBy("doc_id").collect()
    assert [row.component_id for row in actual] == [min_id for _, _, min_id in expected]
    assert any(
        (int(simhash, 16) ^ int(expected[min_id][1], 16)).bit_count() > 2
        for _, simhash, min_id in expected
    )


@pytest.mark.parametrize(
    "text", ["", " \n", "One", "a\vB", "a b c d", "É\u00a0é \x1c x y", "a a a a a b"]
)
def test_fingerprint_handles_short_texts_ties_and_unusual_whitespace(text):
    assert fingerprint(text.encode()) % 2**64 == reference_fingerprint(text)


@pytest.mark.parametrize("distance", [0, 2, 3])
def test_splits_skewed_buckets_without_losing_pairs(spark, distance):
    rng = random.Random(distance)
    variable_bits = [*range(7), 20, 40, 62, 63]
    unsigned = {
        sum(1 << bit for bit in variable_bits if rng.random() < 0.4) for _ in range(700)
    }
    signed = [int.from_bytes(value.to_bytes(8), signed=True) for value in unsigned]
    expected = {
        (a, b)
        for a, b in combinations(sorted(signed), 2)
        if ((a ^ b) % 2**64).bit_count() <= distance
    }
    pairs_df = find_similar_pairs(
        table(spark, [[value] for value in signed * 2], fingerprint=pa.int64()),
        distance,
        bucket_rows=4,
    )
    assert set(map(tuple, pairs_df.distinct().collect())) == expected


def test_handles_edge_case_rows(spark):
    text = make_prose(1, 200)
    long_text = make_prose(2, 300_000)
    rows = [
        (5, text),
        (5, text),
        (3, text.upper()),
        (None, text),
        (9, None),
        (8, " "),
        (7, long_text),
        (None, "all alone"),
    ]
    docs = make_docs_df(spark, rows).withColumns(
        {"key": F.lit(1), "fingerprint": F.lit("mine"), "label": F.lit(None)}
    )
    groups = [
        (row.doc_id, row.component_id)
        for row in find_near_duplicate_groups(docs).collect()
    ]
    expected = [(5, 3), (5, 3), (3, 3), (None, 3), (9, 8), (8, 8), (7, 7), (None, None)]
    assert sorted(groups, key=str) == sorted(expected, key=str)
    deduplicated_df = drop_near_duplicates(docs.union(docs))
    assert deduplicated_df.columns == docs.columns
    assert sorted(
        (row.doc_id or 0, row.fingerprint) for row in deduplicated_df.collect()
    ) == [(n, "mine") for n in (0, 3, 7, 8)]


def test_handles_empty_input(spark):
    docs = make_docs_df(spark, [])
    assert (
        find_near_duplicate_groups(docs).collect()
        == drop_near_duplicates(docs).collect()
        == []
    )
