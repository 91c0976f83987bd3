import pytest
from pyspark.sql import functions as F

from tests.builders import rows
from tillstream.operators import skew


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame in which half of the rows have join key 0."""
    return spark.range(20_000).withColumn(
        "key", F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id"))
    )


@pytest.fixture
def names(spark):
    return spark.range(0, 20_000, 3).select(
        F.col("id").alias("key"), F.hex("id").alias("name")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(lopsided, names, how):
    assert rows(skew.salted_join(lopsided, names, ["key"], ["id"], how)) == rows(
        lopsided.join(names, "key", how)
    )


def test_salted_join_spreads_hot_key_across_partitions(configure, lopsided, names):
    configure("spark.sql.adaptive.enabled", False)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    joined_df = skew.salted_join(lopsided, names, ["key"], ["id"]).select(
        "key", F.spark_partition_id()
    )
    assert (
        len({partition_id for key, partition_id in joined_df.collect() if key == 0}) > 2
    )


def test_broadcast_size_check_includes_string_bytes(monkeypatch, names):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 1 << 20)
    assert skew.fits_broadcast(names, F.octet_length("name"))
    assert not skew.fits_broadcast(names, F.octet_length(F.repeat("name", 100)))
