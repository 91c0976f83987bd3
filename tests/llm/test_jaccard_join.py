import random
from itertools import combinations

import pytest

from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    ascii_lower,
    to_multiset,
    documents,
    apply_random_edits,
    generate_text,
    split_words,
)
from tillstream.llm import jaccard_join
from tillstream.llm.jaccard_join import SimilarityConfig


def brute_force(rows, similarity):
    shingle_sets = []
    for _, text in rows:
        words = split_words(ascii_lower(text or ""))
        starts = range(max(len(words) - similarity.words + 1, 1) if words else 0)
        shingle_sets.append(
            {tuple(words[start : start + similarity.words]) for start in starts}
        )
    labels = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        if shingle_sets[a] and len(
            shingle_sets[a] & shingle_sets[b]
        ) >= similarity.ratio * len(shingle_sets[a] | shingle_sets[b]):
            labels = [labels[a] if label == labels[b] else label for label in labels]
    for (doc_id, _), shingles, label in zip(rows, shingle_sets, labels):
        member_ids = [
            other_id
            for (other_id, _), other_label in zip(rows, labels)
            if other_label == label and other_id is not None
        ]
        yield doc_id, len(shingles), min(member_ids, default=None)


def make_near_duplicate_docs(seed):
    """Generate clusters of edited texts with similarities on both sides of any threshold. Some share a footer."""
    rng, texts = random.Random(seed), []
    footer = generate_text(rng, 15)
    for num_words in (1, 3, 6, 12, 25, 40, 80, 200):
        variants = [generate_text(rng, num_words)]
        for _ in range(30):
            variants.append(
                apply_random_edits(
                    rng, rng.choice(variants), rng.randint(0, 1 + num_words // 30)
                )
            )
        texts += [
            rng.choice([text, text, text.swapcase(), f"{text}\n{footer}"])
            for text in variants
        ]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize(
    "similarity",
    [
        SimilarityConfig(4, 0.85),
        SimilarityConfig(5, 0.8, sketch_bytes=4),
        SimilarityConfig(1, 0.5, max_matches=2),
        SimilarityConfig(2, 1),
    ],
    ids=str,
)
def test_components_match_brute_force(spark, monkeypatch, similarity):
    monkeypatch.setattr("tillstream.operators.skew.ROWS_PER_SALT", 4)
    rows = [
        *make_near_duplicate_docs(similarity.words),
        *EDGE_CASE_DOCUMENTS,
        (1000, "A text  without an ID"),
    ]
    components_df = jaccard_join.find_components(documents(spark, rows), similarity)
    assert to_multiset(
        components_df, "doc_id", "n_shingles", "component_id"
    ) == to_multiset(brute_force(rows, similarity))


def test_similarity_threshold_is_inclusive(spark):
    def make_text(prefix, num_words):
        return " ".join(f"{prefix}{i}" for i in range(num_words))

    rows = [
        (1, make_text("a", 100_000)),
        (2, make_text("a", 85_000)),
        (3, make_text("b", 100)),
        (4, make_text("b", 84)),
    ]
    components_df = jaccard_join.find_components(
        documents(spark, rows), SimilarityConfig(1, 0.85)
    )
    assert to_multiset(components_df, "doc_id", "component_id") == to_multiset(
        [(1, 1), (2, 1), (3, 3), (4, 4)]
    )


@pytest.fixture
def verified(monkeypatch):
    """Record the number of candidate pairs verified in each pass of the join."""
    counts = []
    original_verify = jaccard_join._PrefixJoin._verify

    def count_and_verify(join, candidates):
        counts.append(candidates.count())
        return original_verify(join, candidates)

    monkeypatch.setattr(jaccard_join._PrefixJoin, "_verify", count_and_verify)
    return counts


def test_large_near_duplicate_cluster_needs_few_verifications(spark, verified):
    rng = random.Random(10)
    original = generate_text(rng, 200)
    rows = [
        *((doc_id, apply_random_edits(rng, original, 1)) for doc_id in range(1500)),
        *EDGE_CASE_DOCUMENTS,
    ]
    deduplicated_df = jaccard_join.keep_one_per_component(documents(spark, rows))
    assert to_multiset(deduplicated_df, "doc_id", "text") == to_multiset(
        [rows[0], *set(EDGE_CASE_DOCUMENTS)]
    )
    assert sum(verified) < 3 * len(rows)


def test_shorter_text_does_not_block_cluster_leader_selection(spark, verified):
    rng = random.Random(20)
    original = generate_text(rng, 150)
    texts = [
        original,
        original[: len(original) // 2],
        *(apply_random_edits(rng, original, 2) for _ in range(600)),
    ]
    assert (
        jaccard_join.keep_one_per_component(documents(spark, enumerate(texts))).count()
        == 2
    )
    assert sum(verified) < 3 * len(texts)


def test_common_phrases_do_not_cause_candidate_pair_explosion(spark, monkeypatch):
    candidate_counts = []
    original_search = jaccard_join._PrefixJoin._across_components

    def search_and_count(*args):
        candidates = original_search(*args)
        candidate_counts.append(candidates.count())
        return candidates

    monkeypatch.setattr(
        jaccard_join._PrefixJoin, "_across_components", search_and_count
    )
    rng = random.Random(30)
    phrases = [generate_text(rng, 7) for _ in range(12)]
    texts = [
        " ".join(
            f"{generate_text(rng, 50)} {phrase}" for phrase in rng.sample(phrases, 3)
        )
        for _ in range(400)
    ]
    rows = list(
        enumerate(
            [
                *texts,
                *(
                    apply_random_edits(rng, text, rng.randint(1, 6))
                    for text in texts[:60]
                ),
            ]
        )
    )
    # A single counter simulates a sketch saturated by a large corpus: common and unique shingles look the same.
    similarity = SimilarityConfig(sketch_bytes=4)
    components_df = jaccard_join.find_components(documents(spark, rows), similarity)
    assert to_multiset(
        components_df, "doc_id", "n_shingles", "component_id"
    ) == to_multiset(brute_force(rows, similarity))
    assert sum(candidate_counts) < len(rows)


@pytest.mark.parametrize(
    "similarity",
    [SimilarityConfig(3, 0.7), SimilarityConfig(1, 0.6, sketch_bytes=256)],
    ids=str,
)
def test_second_pass_finds_edges_missed_by_leader_pass(spark, monkeypatch, similarity):
    with_leaders = jaccard_join._PrefixJoin._with_leaders
    monkeypatch.setattr(
        jaccard_join._PrefixJoin,
        "_with_leaders",
        lambda join: with_leaders(join).filter("node % 4 = 0"),
    )
    rows = make_near_duplicate_docs(40)
    components_df = jaccard_join.find_components(documents(spark, rows), similarity)
    assert to_multiset(
        components_df, "doc_id", "n_shingles", "component_id"
    ) == to_multiset(brute_force(rows, similarity))
