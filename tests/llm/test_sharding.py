from collections import Counter

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from tests.llm.texts import make_docs_df, get_executed_plan
from tickloom.llm.jobs import document_shards
from tickloom.llm.sharding import (
    DEFAULT_SLOTS,
    assign_shards,
    build_slot_table,
    make_shard_names,
    write_shards,
)


def test_slot_table_is_balanced_and_independent_of_shard_order():
    slot_table = build_slot_table(make_shard_names(10), 1009)
    assert sorted(set(Counter(slot_table).values())) == [100, 101]
    assert slot_table == build_slot_table(make_shard_names(10)[::-1], 1009)


def test_adding_shard_causes_near_minimal_slot_reassignment():
    before = build_slot_table(make_shard_names(50))
    after = build_slot_table(make_shard_names(51))
    assert sum(old != new for old, new in zip(before, after)) < 1.5 * DEFAULT_SLOTS / 51


@pytest.mark.parametrize(
    "shards, slots", [("a", 1000), ("", 7), ("aa", 7), ("abc", 2), ("a", 2**31 - 1)]
)
def test_rejects_invalid_slot_table_arguments(shards, slots):
    with pytest.raises(ValueError):
        build_slot_table(list(shards), slots)


def test_assigns_shards_by_hash_slot_without_shuffle_or_python_udf(
    spark, corpus, documents
):
    sharded_df = document_shards(spark, corpus)
    slot_table = build_slot_table(make_shard_names(256))
    rows = sharded_df.collect()
    assert len(rows) == documents.count()
    for row in rows:
        id_hash = int.from_bytes(
            xxh64_digest(row.doc_id.to_bytes(8, "little"), 42), signed=True
        )
        assert (row.slot, row.shard) == (
            id_hash % DEFAULT_SLOTS,
            slot_table[id_hash % DEFAULT_SLOTS],
        )
    plan = get_executed_plan(sharded_df)
    assert "BroadcastHashJoin" in plan and not any(
        term in plan for term in ("hashpartitioning", "Python", "RDD")
    )


def test_assigns_shards_to_all_edge_case_rows(spark):
    docs = make_docs_df(
        spark, [(None, "a"), (None, None), (1, ""), (1, ""), (2, "x" * 2_000_000)]
    )
    docs = docs.withColumns(
        {
            "SHARD": F.lit(0),
            "slot": F.lit("x"),
            "owner": F.lit("me"),
            "place": F.lit(None),
        }
    )
    sharded_df = assign_shards(docs, make_shard_names(4), slots=101)
    assert sharded_df.columns == ["doc_id", "text", "shard", "slot", "owner", "place"]
    assert sorted(
        row["count"]
        for row in sharded_df.groupBy("doc_id", "shard", "owner").count().collect()
    ) == [1, 2, 2]
    assert sharded_df.filter("shard is null or owner != 'me'").isEmpty()
    assert assign_shards(docs.limit(0), ["only"]).count() == 0


def test_writes_one_partition_directory_per_shard(spark, documents, tmp_path):
    write_shards(
        assign_shards(documents, make_shard_names(3)), str(tmp_path / "shards")
    )
    assert sorted(path.name for path in tmp_path.glob("shards/shard=*")) == [
        f"shard={n}" for n in make_shard_names(3)
    ]
    assert spark.read.parquet(str(tmp_path / "shards")).count() == documents.count()
