"""Set containment join that finds subsets without comparing every pair of overlapping sets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.workspace import materialize

_HEX_DIGITS_PER_WORD = 15
_FINGERPRINT_WORDS = 3


def find_covered_sets(members: DataFrame) -> DataFrame:
    """Return `(name, size, covered_by)` for each covered set, given `(name, element)` rows.

    A set is covered by a strict superset, or by an equal set with a smaller name; `covered_by`
    is the smallest such name. Three steps keep the cost near linear:

    1. Elements unique to one set are pruned up front, and rule that set out from being covered.
    2. Equal sets are deduplicated before candidate pairs are generated.
    3. Each set is only checked against larger sets that contain its rarest element.

    Elements are shuffled as SHA-256 digests, and sets are compared by a 180-bit fingerprint of those digests.
    """
    digests = members.select("name", F.unhex(F.sha2("element", 256)).alias("element"))
    distinct_members = materialize(digests.distinct(), "holdings")
    shared_elements = materialize(
        distinct_members.groupBy("element")
        .count()
        .filter(F.col("count") > 1)
        .drop("count"),
        "repeated",
    )
    shared_members = materialize(
        distinct_members.join(shared_elements, "element", "left_semi"), "shared"
    )

    fingerprints = distinct_members.groupBy("name").agg(
        F.count("*").alias("size"), _fingerprint(F.col("element")).alias("content")
    )
    overlapping = fingerprints.join(shared_members.groupBy("name").count(), "name")
    all_shared = (F.col("count") == F.col("size")).alias("all_shared")
    sets = materialize(
        overlapping.select("name", "size", "content", all_shared), "sets"
    )
    distinct_sets = materialize(
        sets.groupBy("content", "size", "all_shared").agg(F.min("name").alias("name")),
        "originals",
    )

    supersets = _find_strict_supersets(
        shared_members.join(distinct_sets.drop("content"), "name")
    )
    covering_sets = distinct_sets.join(supersets, "name", "left").select(
        "content", "size", F.col("name").alias("original"), "larger"
    )
    duplicate_of = F.when(F.col("original") != F.col("name"), F.col("original"))
    covered = sets.join(covering_sets, ["content", "size"]).withColumn(
        "covered_by", F.least(duplicate_of, "larger")
    )
    return covered.select("name", "size", "covered_by").dropna(subset="covered_by")


def _find_strict_supersets(shared_members: DataFrame) -> DataFrame:
    """Return the smallest strict superset name for each set that has one. The input sets must be distinct."""
    shared_members = materialize(shared_members, "distinct-sets")
    element_counts = materialize(
        shared_members.groupBy("element").agg(F.count("*").alias("holders")), "spread"
    )
    subset_members = shared_members.filter("all_shared")
    least_frequent = F.min(F.struct("holders", "element"))
    rarest_elements = (
        subset_members.join(element_counts, "element")
        .groupBy("name", "size")
        .agg(least_frequent.alias("rarest"))
    )
    superset_members = shared_members.select(
        "element", F.col("name").alias("larger"), F.col("size").alias("larger_size")
    )
    candidates = (
        rarest_elements.select("name", "size", "rarest.element")
        .join(superset_members, "element")
        .filter(F.col("larger_size") > F.col("size"))
        .select("name", "larger")
    )
    matched_elements = subset_members.join(candidates, "name").join(
        superset_members, ["larger", "element"], "left_semi"
    )
    full_matches = (
        matched_elements.groupBy("name", "size", "larger")
        .count()
        .filter(F.col("count") == F.col("size"))
    )
    return full_matches.groupBy("name").agg(F.min("larger").alias("larger"))


def _fingerprint(digest: Column) -> Column:
    """Aggregate distinct digests into an order-independent XOR fingerprint."""
    starts = range(1, _FINGERPRINT_WORDS * _HEX_DIGITS_PER_WORD, _HEX_DIGITS_PER_WORD)
    words = [
        F.conv(F.substring(F.hex(digest), start, _HEX_DIGITS_PER_WORD), 16, 10).cast(
            "long"
        )
        for start in starts
    ]
    return F.array(*[F.bit_xor(word) for word in words])
