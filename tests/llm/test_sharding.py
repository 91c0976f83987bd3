import random
import zlib
from collections import defaultdict

from pyspark.sql import functions as F

from tests.llm.corpora import to_multiset, documents, generate_text
from tillstream.llm import queries, sharding


def assign(spark, rows, num_shards, partitions=3):
    df = spark.createDataFrame(rows, "key string, size long").repartition(partitions)
    return sharding.assign_shards(df, F.col("key"), F.col("size"), num_shards)


def check_shard_sizes(sharded_rows):
    """Assert that slots are contiguous within each shard and return the shard sizes."""
    rows_by_shard = defaultdict(list)
    for row in sharded_rows:
        rows_by_shard[row.shard].append(row)
    assert all(
        sorted(row.slot for row in rows) == list(range(len(rows)))
        for rows in rows_by_shard.values()
    )
    return [
        sum(max(row.size or 1, 1) for row in rows_by_shard[shard])
        for shard in range(len(rows_by_shard))
    ]


def test_shards_are_balanced_sorted_by_key_and_independent_of_partitioning(spark):
    rng = random.Random(5)
    rows = [
        (f"{rng.choice('aé😀')}{number}", int(rng.paretovariate(2) * 10))
        for number in range(20_000)
    ]
    sharded_rows = assign(spark, rows, 7).collect()
    shard_sizes = check_shard_sizes(sharded_rows)
    assert len(shard_sizes) == 7 and max(shard_sizes) < 1.03 * min(shard_sizes)
    assert [
        row[:2] for row in sorted(sharded_rows, key=lambda row: (row.shard, row.slot))
    ] == sorted(rows)
    assert to_multiset(assign(spark, rows, 7, partitions=1).collect()) == to_multiset(
        sharded_rows
    )


def test_oversized_record_gets_own_shard_and_other_shards_stay_balanced(spark):
    shard_sizes = check_shard_sizes(
        assign(
            spark, [("", 10**9), *[(f"{number:03}", 5) for number in range(300)]], 4
        ).collect()
    )
    assert shard_sizes == [10**9, 500, 500, 500]


def test_duplicate_and_null_keys_are_colocated_and_extra_shards_are_empty(spark):
    sharded_df = assign(spark, [(None, None), ("", 0), ("k", 3), ("k", 3)], 16)
    assert to_multiset(sharded_df, "key", "shard") == to_multiset(
        [(None, 0), ("", 0), ("k", 1), ("k", 1)]
    )
    assert check_shard_sizes(sharded_df.collect()) == [2, 6]


def test_write_shards_preserves_all_records(spark, tmp_path):
    sharded_df = assign(spark, [(str(number), 1) for number in range(100)], 4)
    sharding.write_shards(sharded_df, str(tmp_path / "shards"))
    assert len(list(tmp_path.glob("shards/shard=*"))) == 4
    assert to_multiset(
        spark.read.parquet(str(tmp_path / "shards")), *sharded_df.columns
    ) == to_multiset(sharded_df.collect())


def test_query_balances_shards_when_a_third_of_rows_are_duplicates(spark, tmp_path):
    rng = random.Random(6)
    rows = [
        (
            doc_id,
            (
                generate_text(rng, 8)
                if doc_id % 3
                else "the very same text, again and again"
            ),
        )
        for doc_id in range(6000)
    ]
    rows.append((6000, None))
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    sharded_rows = queries.document_shards(spark, str(tmp_path)).collect()
    shard_sizes = check_shard_sizes(sharded_rows)
    assert len(shard_sizes) == 16 and max(shard_sizes) < 1.03 * min(shard_sizes)
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    assert to_multiset(row[:4] for row in sharded_rows) == to_multiset(
        (doc_id, len(text) + 1, zlib.crc32(text), "bytes")
        for doc_id, text in encoded_docs
    )
