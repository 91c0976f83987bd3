"""Cluster near-duplicate documents using an exact Jaccard join on word shingles with adaptive prefix filtering.

Shingles are ordered globally, rarest first. If two sets share `o` shingles, then their first `size - o + m`
share at least `m`. So only prefixes are indexed, and `m` is chosen per document: a longer prefix scans
more index entries, but requires more matches and so leaves fewer candidate pairs to verify.

A large cluster is never expanded into all its pairs. Identical sets are deduplicated into one node. The first pass
compares each node only with the leaders of its posting lists. The second pass considers only pairs not yet connected
or compared, and each node probes its shortest posting lists and skips the rest. The connected components are exactly
those of the full join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.llm import batches
from tillstream.llm.documents import join_results, id_sort_key, row_key
from tillstream.llm.sketches import HASH_MULTIPLIER, FrequencySketch
from tillstream.operators.components import connected_components
from tillstream.operators.frames import free_name, sum_or_zero, union_all
from tillstream.operators.skew import broadcast_if_small, find_hot_keys, salted_join
from tillstream.workspace import ScratchSpace, trigger_executor_gc, get_parallelism

# Verifying this many shingles of a pair costs about as much as scanning one index entry.
_SHINGLES_PER_ENTRY = 4
# Sets whose sizes differ by up to this factor may share a leader.
_SIZE_BAND = 1.2
# Number of shingles a verification task holds in memory at a time.
_BLOCK_SHINGLES = 1 << 19


@dataclass(frozen=True)
class SimilarityConfig:
    """Join settings. Texts are near-duplicates if their `words`-word shingle sets have Jaccard similarity >= `threshold`.

    `max_matches` limits prefix extension, and `sketch_bytes` limits the size of the frequency sketch used to order
    shingles. Neither affects the result.
    """

    words: int = 5
    threshold: float = 0.8
    max_matches: int = 6
    sketch_bytes: int = 16 << 20

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or min(self.words, self.max_matches) < 1:
            raise ValueError(
                "the threshold must be above 0 and at most 1, and words and max_matches at least 1"
            )

    @property
    def ratio(self) -> Fraction:
        """The decimal threshold as an exact fraction."""
        return Fraction(self.threshold).limit_denominator(10**6)

    def least_overlap(self, size: Column, other_size: Column | None = None) -> Column:
        """Return the minimum overlap needed to meet the threshold with a set of `other_size`, or of any size if omitted."""
        if other_size is None:
            return _ceil_times(size, self.ratio)
        return _ceil_times(size + other_size, self.ratio / (1 + self.ratio))


def find_components(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Add `n_shingles` and `component_id`, the minimum `doc_id` in the document's connected component.

    Text is split on ASCII whitespace, with A to Z lowercased. A text shorter than one shingle forms a single shingle
    from all its words. A null or blank text has no shingles and matches nothing. A null id is used only when a
    component has no other id. Shingles are compared by 64-bit hashes. Duplicate rows each get their component,
    empty input returns no rows, and the two output columns overwrite existing columns of the same name.
    """
    members = _find_component_members(docs, similarity)
    return join_results(
        docs,
        members.select(
            "row", "n_shingles", F.col("first.doc_id").alias("component_id")
        ),
    )


def keep_one_per_component(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the minimum id in each component, deduplicating rows with the same id and text."""
    members = _find_component_members(docs, similarity)
    join_key = free_name("row", docs)
    is_first = F.col("row") == F.col("first")
    has_duplicates = F.col("count") > 1
    keyed_docs = docs.withColumn(join_key, row_key())

    def select_keys(condition: Column) -> DataFrame:
        return broadcast_if_small(
            members.filter(condition).select(F.col("row").alias(join_key))
        )

    deduplicated = keyed_docs.join(
        select_keys(~is_first | has_duplicates), join_key, "left_anti"
    )
    if not (duplicate_keys := select_keys(is_first & has_duplicates)).isEmpty():
        deduplicated = deduplicated.union(
            keyed_docs.join(duplicate_keys, join_key, "left_semi").dropDuplicates(
                [join_key]
            )
        )
    return deduplicated.drop(join_key)


def _find_component_members(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each distinct `row` key with its `n_shingles`, the `first` row of its component and its row `count`."""
    texts = docs.select("doc_id", "text")
    with ScratchSpace(docs.sparkSession) as scratch:
        profiles = scratch.keep(_build_profiles(texts, similarity), "profiles")
        by_digest = profiles.filter(F.col("size") > 0).groupBy("digest")
        distinct_sets = scratch.keep(
            by_digest.agg(
                F.min("node").alias("node"), F.min(id_sort_key()).alias("first")
            ),
            "sets",
        )
        excluded_nodes = scratch.keep(
            profiles.select("node").join(distinct_sets, "node", "left_anti"), "copies"
        )
        nodes = profiles.join(broadcast_if_small(excluded_nodes), "node", "left_anti")
        roots = _PrefixJoin(texts, nodes, similarity, scratch).roots()

        set_components = _with_component(distinct_sets, roots)
        first_rows = set_components.groupBy("component").agg(
            F.min("first")["row"].alias("first")
        )
        digest_lookup = salted_join(
            set_components.select("digest", "component"),
            first_rows,
            ["component"],
            ["digest"],
        )
        members = salted_join(
            profiles.select("row", "size", "digest"),
            digest_lookup,
            ["digest"],
            ["row"],
            "left",
        )
        first_row = F.coalesce("first", "row").alias("first")
        return scratch.result(
            members.groupBy(
                "row", F.col("size").alias("n_shingles"), first_row
            ).count(),
            "members",
        )


def _build_profiles(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Assign each row a `node` id and compute its shingle set's `size`, `digest`, longest `prefix` and `last_count`."""
    hasher = partial(_flat_shingle_hashes, similarity.words)
    counts = FrequencySketch.build(
        texts.select("text"), hasher, similarity.sketch_bytes
    )
    schema = "size long, digest binary, prefix array<long>, last_count long"
    profile_udf = batches.batch_udf(
        lambda: partial(_profile_batch, similarity, counts), schema
    )
    profiles = texts.select(row_key(), profile_udf("text").alias("profile"))
    return profiles.select(
        "row", F.monotonically_increasing_id().alias("node"), "profile.*"
    )


def _with_component(rows: DataFrame, roots: DataFrame) -> DataFrame:
    return (
        rows.join(roots, "node", "left")
        .withColumn("component", F.coalesce("root", "node"))
        .drop("root")
    )


class _PrefixJoin:
    """Two-pass similarity join over an inverted index of the prefixes of distinct shingle sets."""

    def __init__(
        self,
        texts: DataFrame,
        nodes: DataFrame,
        similarity: SimilarityConfig,
        scratch: ScratchSpace,
    ):
        self._texts = texts
        self._nodes = nodes
        self._similarity = similarity
        self._scratch = scratch
        entries = nodes.select(
            "node", "size", F.posexplode("prefix").alias("position", "token")
        )
        token_counts = scratch.keep(
            entries.groupBy("token").count().filter(F.col("count") > 1), "lists"
        )
        self._hot = find_hot_keys(token_counts, ["token"])
        postings = self._by_token(entries, token_counts).withColumns(
            {"matches": self._cheapest_matches(), **self._misses()}
        )
        self._entries = scratch.keep(postings.drop("count"), "index")

    def roots(self) -> DataFrame:
        """Return `(node, root)` for every node except the minimum node of each component."""
        leader_pairs = self._scratch.keep(
            self._leader_candidates(self._with_leaders()), "candidates"
        )
        edges = self._verify(leader_pairs)
        roots = connected_components(edges)
        token_matches = self._across_components(self._open_entries(roots, leader_pairs))
        new_pairs = _find_candidate_pairs(token_matches, F.col("hub.matches")).join(
            leader_pairs, ["low", "high"], "left_anti"
        )
        new_edges = self._verify(self._scratch.keep(new_pairs, "candidates"))
        if new_edges.isEmpty():
            return roots
        return connected_components(
            roots.select(F.col("root").alias("low"), F.col("node").alias("high")).union(
                new_edges
            )
        )

    def _by_token(self, entries: DataFrame, lookup_df: DataFrame) -> DataFrame:
        return salted_join(entries, lookup_df, ["token"], ["node"], hot=self._hot)

    def _cheapest_matches(self) -> Column:
        """Choose the required match count that minimizes each node's estimated scan and verification cost.

        The estimate assumes partners of the node's own size. Each candidate accounts for `num_matches` scanned entries,
        at most one of them in the longest posting list. Ties go to the highest match count.
        """
        node_window = Window.partitionBy("node")
        size = F.col("size")
        max_misses = size - self._similarity.least_overlap(size, size)
        min_overlap = self._similarity.least_overlap(size)
        options = []
        for num_matches in range(1, self._similarity.max_matches + 1):
            scan_size = F.when(
                F.col("position") < max_misses + num_matches, F.col("count") - 1
            ).otherwise(0)
            total_scan = F.sum(scan_size).over(node_window)
            max_scan = F.max(scan_size).over(node_window)
            num_candidates = F.floor(
                F.least(
                    total_scan / num_matches,
                    F.try_divide(total_scan - max_scan, F.lit(num_matches - 1)),
                )
            )
            cost = total_scan + num_candidates * size / _SHINGLES_PER_ENTRY
            options.append(
                F.when(
                    min_overlap >= num_matches,
                    F.struct(-cost, F.lit(num_matches).alias("matches")),
                )
            )
        return F.array_max(F.array(*options))["matches"]

    def _misses(self) -> dict[str, Column]:
        """Count a node's prefix shingles that are absent from the current posting lists, before each entry and in total."""
        node_window = Window.partitionBy("node")
        size = F.col("size")
        prefix_length = F.least(
            size,
            size - self._similarity.least_overlap(size) + self._similarity.max_matches,
        )
        return {
            "missed": F.col("position")
            + 1
            - F.row_number().over(node_window.orderBy("position")),
            "all_missed": prefix_length - F.count("*").over(node_window),
        }

    def _with_leaders(self) -> DataFrame:
        """Pair each entry with the leaders (`hub`) of its own and adjacent size bands in the same posting list.

        A band's leader has the fewest missed shingles, making it the most representative of a near-duplicate cluster.
        """
        prefix_entries = self._entries.filter(
            self._in_time(_index_entry(), F.col("size"))
        )
        entries = prefix_entries.withColumn("band", F.floor(F.log(_SIZE_BAND, "size")))
        leaders = entries.groupBy("token", "band").agg(
            F.min(_index_entry()).alias("leader")
        )
        nearby_leaders = F.collect_list("leader").over(
            Window.partitionBy("token").orderBy("band").rangeBetween(-1, 1)
        )
        hubs = leaders.select("token", "band", nearby_leaders.alias("hubs"))
        joined = salted_join(entries, hubs, ["token", "band"], ["node"])
        return joined.withColumn("hub", F.explode("hubs")).filter(
            F.col("node") != F.col("hub.node")
        )

    def _open_entries(self, roots: DataFrame, compared_pairs: DataFrame) -> DataFrame:
        """Return entries that may yield a new edge, pruning posting lists with just one component or one compared pair.

        Shingles in pruned lists now count as missed. An entry's `turn` is its rank in the prefix with missed shingles
        first and short posting lists before long ones. `end` is a sort key that orders prefixes by their last shingle.
        """
        entries = self._scratch.keep(
            _with_component(self._entries, roots).drop("missed", "all_missed"), "index"
        )
        component_counts = entries.groupBy("token", "component").agg(
            F.count("*").alias("nodes"), F.min("node").alias("node")
        )
        token_stats = component_counts.groupBy("token").agg(
            F.max(F.struct("nodes", "component")).alias("largest"),
            F.sum("nodes").alias("count"),
            F.min("node").alias("low"),
            F.max("node").alias("high"),
        )
        compared_keys = compared_pairs.select("low", "high", F.lit(2).alias("count"))
        token_stats = token_stats.filter(F.col("count") > F.col("largest.nodes")).join(
            compared_keys, compared_keys.columns, "left_anti"
        )
        last_token = F.try_element_at("prefix", F.lit(-1)).alias("last_token")
        prefix_ends = self._nodes.select(
            "node", F.struct("last_count", last_token, "node").alias("end")
        )
        postings = (
            self._by_token(entries, token_stats.drop("low", "high"))
            .join(prefix_ends, "node")
            .withColumns(self._misses())
        )

        in_largest = F.col("component") == F.col("largest.component")
        scan_size = F.col("count") - F.when(
            in_largest, F.col("largest.nodes")
        ).otherwise(1)
        probe_rank = (
            F.col("all_missed")
            + F.row_number().over(
                Window.partitionBy("node").orderBy(scan_size, "position")
            )
            - 1
        )
        ranked = postings.withColumns(
            {"in_largest": in_largest, "turn": probe_rank}
        ).drop("largest", "count")
        can_meet_threshold = F.col("size") - F.col(
            "missed"
        ) >= self._similarity.least_overlap(F.col("size"))
        return self._scratch.keep(ranked.filter(can_meet_threshold), "index")

    def _across_components(self, entries: DataFrame) -> DataFrame:
        """Pair each entry with every `hub` from another component that must probe its posting list.

        The hub of a pair is the set whose prefix ends first, so any shingle the other set shares with it is indexed.
        If the hub can miss `s` shingles, a similar set appears in `m` of any `s + m` of its posting lists. The hub probes
        them in `turn` order, which skips the lists of common phrases, whose length grows with the corpus.
        """
        current_entry = _index_entry()
        hub = F.col("hub")
        size = F.col("size")

        def should_probe(min_overlap: Column) -> Column:
            max_misses = hub["size"] - min_overlap
            return (hub["all_missed"] <= max_misses) & (
                hub["turn"] < max_misses + hub["matches"]
            )

        hubs = entries.select(
            "token",
            "node",
            _index_entry("component", "in_largest", "turn", "end").alias("hub"),
        )
        hubs = hubs.filter(should_probe(self._similarity.least_overlap(hub["size"])))
        min_overlap = self._similarity.least_overlap(size, hub["size"])
        can_match_hub = (size - F.col("missed") >= min_overlap) & (
            hub["end"] < F.col("end")
        )

        # A hub probes only the buckets of a posting list that may contain a matching set.
        bucket_keys = ["token", "size", "in_largest"]
        buckets = entries.groupBy(*bucket_keys).agg(
            F.min("missed").alias("missed"), F.max("end").alias("end")
        )
        is_connected = hub["in_largest"] & F.col("in_largest")
        probes = self._by_token(hubs, buckets).filter(
            ~is_connected & should_probe(min_overlap) & can_match_hub
        )
        token_matches = salted_join(
            entries, probes.select(*bucket_keys, "hub"), bucket_keys, ["node"]
        )
        prefix_bound = F.least(
            *[entry["position"] - entry["missed"] for entry in (current_entry, hub)]
        )
        suffix_bound = F.least(
            *[entry["size"] - entry["position"] for entry in (current_entry, hub)]
        )
        return token_matches.filter(
            (F.col("component") != hub["component"])
            & can_match_hub
            & (prefix_bound + suffix_bound >= min_overlap)
        )

    def _in_time(
        self, entry: Column, other_size: Column, min_matches: Column | None = None
    ) -> Column:
        """Check whether an entry is early enough in its prefix to be among the first matches with a set of `other_size`."""
        max_misses = entry["size"] - self._similarity.least_overlap(
            entry["size"], other_size
        )
        prefix_length = max_misses + (
            entry["matches"] if min_matches is None else min_matches
        )
        return (entry["missed"] <= max_misses) & (entry["position"] < prefix_length)

    def _leader_candidates(self, token_matches: DataFrame) -> DataFrame:
        """Return the pairs `(low, high, hub)` that share at least as many tokens as both prefixes were extended for.

        Each set can miss only a limited number of shingles. Those `missed` before a shared token count toward that
        limit, as do all prefix misses of the set whose prefix ends first.
        """
        current_entry, hub = _index_entry(), F.col("hub")
        min_matches = F.least(current_entry["matches"], hub["matches"])
        min_overlap = self._similarity.least_overlap(current_entry["size"], hub["size"])
        token_matches = token_matches.filter(
            self._in_time(current_entry, hub["size"], min_matches)
            & self._in_time(hub, current_entry["size"], min_matches)
        )
        token_matches = token_matches.filter(
            F.greatest(
                *[entry["size"] - entry["all_missed"] for entry in (current_entry, hub)]
            )
            >= min_overlap
        )
        return _find_candidate_pairs(token_matches, min_matches)

    def _verify(self, candidates: DataFrame) -> DataFrame:
        """Return the candidate pairs `(low, high)` that meet the similarity threshold.

        Sets are hash-partitioned into blocks. A hub's set is replicated once to each block that contains its partners.
        """
        if candidates.isEmpty():
            return candidates.drop("hub")
        trigger_executor_gc(candidates.sparkSession)
        node_ids = candidates.select(
            F.explode(F.array("low", "high")).alias("node")
        ).distinct()
        candidate_nodes = self._scratch.keep(
            self._nodes.select("row", "node", "size").join(node_ids, "node"), "wanted"
        )
        num_blocks = F.lit(
            candidate_nodes.agg(sum_or_zero("size")).first()[0] // _BLOCK_SHINGLES + 1
        )
        shingle_length = self._similarity.words
        shingle_udf = batches.batch_udf(
            lambda: partial(_serialize_shingle_sets, shingle_length), "binary"
        )
        candidate_texts = join_results(
            self._texts, broadcast_if_small(candidate_nodes), "inner"
        )
        shingle_sets = self._scratch.keep(
            candidate_texts.select("node", shingle_udf("text").alias("shingles")),
            "shingles",
        )

        partner = F.when(F.col("hub") == F.col("low"), F.col("high")).otherwise(
            F.col("low")
        )
        by_block = candidates.groupBy(
            F.col("hub").alias("node"),
            F.pmod(F.xxhash64(partner), num_blocks).alias("block"),
        )
        probe_sets = by_block.agg(F.collect_list(partner).alias("partners")).join(
            shingle_sets, "node"
        )
        combined = union_all(
            [
                shingle_sets.withColumn(
                    "block", F.pmod(F.xxhash64("node"), num_blocks)
                ),
                probe_sets,
            ]
        )
        partitioned = combined.repartition(
            get_parallelism(combined.sparkSession), "block"
        )
        build_side_first = partitioned.sortWithinPartitions(
            "block", F.col("partners").isNotNull()
        )
        edges = build_side_first.mapInArrow(
            partial(_verify_candidates, self._similarity.ratio), "low long, high long"
        )
        return self._scratch.keep(edges, "links")


def _index_entry(*extra_cols: str) -> Column:
    return F.struct(
        "missed", "position", "node", "size", "matches", "all_missed", *extra_cols
    )


def _find_candidate_pairs(token_matches: DataFrame, min_matches: Column) -> DataFrame:
    """Return the pairs `(low, high, hub)` with at least `min_matches` matching tokens."""
    pair_keys = [
        F.least("node", "hub.node").alias("low"),
        F.greatest("node", "hub.node").alias("high"),
    ]
    pairs = token_matches.groupBy(*pair_keys).agg(
        F.min("hub.node").alias("hub"),
        (F.count("*") >= F.min(min_matches)).alias("met"),
    )
    return pairs.filter("met").drop("met")


def _ceil_times(value: Column, factor: Fraction) -> Column:
    return F.call_function(
        "div",
        value * factor.numerator + (factor.denominator - 1),
        F.lit(factor.denominator),
    )


def _hash_shingles(length: int, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all shingles in text order, and their per-text bounds."""
    words = batches.split_words(*batches.to_byte_buffer(pc.ascii_lower(texts)))
    encoded = words.strings.dictionary_encode()
    remaining = batches.remaining_in_group(words.bounds)
    word_hashes = batches.hash_strings(encoded.dictionary)[encoded.indices.to_numpy()]
    hashes = word_hashes
    for offset in range(1, length):
        hashes = hashes * HASH_MULTIPLIER + np.roll(word_hashes, -offset) * (
            offset < remaining
        )
    starts = np.flatnonzero((remaining >= length) | (np.roll(remaining, 1) == 1))
    return hashes[starts].view(np.int64), np.searchsorted(starts, words.bounds)


def _flat_shingle_hashes(length: int, texts: pa.Array) -> np.ndarray:
    return _hash_shingles(length, texts)[0]


def _sorted_shingle_sets(length: int, texts: pa.Array) -> list[np.ndarray]:
    hashes, bounds = _hash_shingles(length, texts)
    sorted_hashes = (np.sort(hashes[start:end]) for start, end in pairwise(bounds))
    return [shingles[batches.is_run_start(shingles)] for shingles in sorted_hashes]


def _serialize_shingle_sets(length: int, texts: pa.Array) -> pa.Array:
    return pa.array(
        [shingles.tobytes() for shingles in _sorted_shingle_sets(length, texts)],
        pa.binary(),
    )


def _profile_batch(
    similarity: SimilarityConfig, counts: FrequencySketch, texts: pa.Array
) -> pa.Array:
    shingle_sets = _sorted_shingle_sets(similarity.words, texts)
    ratio = similarity.ratio
    prefixes = []
    for shingles in shingle_sets:
        frequency_order = np.argsort(counts.estimate(shingles), kind="stable")
        prefixes.append(
            shingles[
                frequency_order[
                    : len(shingles)
                    - ceil(ratio * len(shingles))
                    + similarity.max_matches
                ]
            ]
        )
    return batches.records(
        size=np.array([len(shingles) for shingles in shingle_sets]),
        digest=pa.array(
            [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets]
        ),
        prefix=batches.lists_from_bounds(
            np.concatenate(prefixes),
            batches.sizes_to_bounds([len(prefix) for prefix in prefixes]),
        ),
        last_count=np.array(
            [counts.estimate(prefix[-1:]).sum() for prefix in prefixes], np.int64
        ),
    )


def _verify_candidates(
    ratio: Fraction, rows: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    current_block, shingles_by_node = None, {}
    for batch in rows:
        edges = []
        for row in batch.to_pylist():
            if row["block"] != current_block:
                current_block, shingles_by_node = row["block"], {}
            shingles = np.frombuffer(row["shingles"], np.int64)
            if row["partners"] is None:
                shingles_by_node[row["node"]] = shingles
            for partner in row["partners"] or ():
                merged = np.sort(
                    np.concatenate([shingles, shingles_by_node[partner]]), kind="stable"
                )
                overlap = np.count_nonzero(merged[1:] == merged[:-1])
                if (
                    overlap * ratio.denominator
                    >= (len(merged) - overlap) * ratio.numerator
                ):
                    edges.append(sorted((row["node"], partner)))
        low, high = np.array(edges, np.int64).reshape(-1, 2).T
        yield pa.record_batch({"low": low, "high": high})
