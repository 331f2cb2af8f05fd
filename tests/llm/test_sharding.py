import zlib
from bisect import bisect_left
from collections import Counter, defaultdict

from pyspark.sql.functions import xxhash64

from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    assert_extra_columns_preserved,
    documents,
    write_documents,
)
from tickloom.llm import queries
from tickloom.llm.sharding import Ring, assign_shards


def validate_shard_sizes(rows, num_shards):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert slots_by_shard.keys() <= set(range(num_shards))
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return [len(slots_by_shard[shard]) for shard in range(num_shards)]


def test_keys_skip_only_full_shards_and_adding_a_shard_reassigns_few_keys(spark):
    keys_df = spark.range(6000).toDF("doc_id").withColumn("point", xxhash64("doc_id"))
    before, after = (
        assign_shards(keys_df, num_shards, slack=0.02).collect()
        for num_shards in (12, 13)
    )
    shard_sizes = validate_shard_sizes(before, 12)
    ring = Ring.of(12, 256)
    assert max(shard_sizes) == 510
    overflow_count = 0
    for row in before:
        node = bisect_left(ring.positions, row.point)
        while (shard := ring.owners[node % len(ring.owners)]) != row.shard:
            assert shard_sizes[shard] == 510
            node = node + 1
            overflow_count = overflow_count + 1
    assert overflow_count
    reassigned = {(r.doc_id, r.shard) for r in after} - {
        (r.doc_id, r.shard) for r in before
    }
    assert len(reassigned) < 2 * 6000 / 13


def test_shard_sizes_differ_by_at_most_one_with_skewed_key(spark):
    skewed_df = spark.range(1003).selectExpr(
        "id AS doc_id", "IF(id % 3 = 0, NULL, id) AS source"
    )
    shard_sizes = validate_shard_sizes(
        assign_shards(skewed_df, 10, key="source").collect(), 10
    )
    assert Counter(shard_sizes) == {100: 7, 101: 3}


def test_assigns_a_slot_to_every_edge_case_row(spark):
    rows = assign_shards(documents(spark, EDGE_CASE_DOCS, "shard", "slot"), 5).collect()
    assert sorted(validate_shard_sizes(rows, 5)) == [2, 2, 2, 3, 3]
    assert_extra_columns_preserved(rows)
    assert assign_shards(documents(spark, []), 5).collect() == []


def test_query_returns_size_and_checksum_per_document(spark, tmp_path):
    rows = queries.shard_documents(
        spark, write_documents(tmp_path, EDGE_CASE_DOCS)
    ).collect()
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in EDGE_CASE_DOCS]
    expected = [
        (doc_id, len(text) + 16, zlib.crc32(text), "rows")
        for doc_id, text in encoded_docs
    ]
    assert_same_rows([row[:4] for row in rows], expected)
    assert max(validate_shard_sizes(rows, 40)) == 1
