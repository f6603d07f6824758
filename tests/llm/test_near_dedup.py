import random
from itertools import combinations

import numpy as np
import pytest

from matinee.llm import near_dedup, queries
from matinee.llm.near_dedup import CirculantMinHash, find_near_duplicates
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    find_connected_components,
    make_corpus,
    generate_text,
)


def brute_force(texts: dict, shingle_size: int) -> dict:
    shingles = {}
    for id, text in texts.items():
        words = tuple((text or "").encode().lower().split())
        shingles[id] = {
            words[i : i + shingle_size]
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(shingles.items(), 2)
        if x and 5 * len(x) >= 4 * len(y) and 9 * len(x & y) >= 4 * (len(x) + len(y))
    ]
    components = find_connected_components(texts, edges)
    return {
        id: (len(shingles[id]), components[id], components[id] == id) for id in texts
    }


def apply_random_edits(text: str, n_edits: int, rng: random.Random) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"new{rng.random()}"
    return " ".join(words)


def test_signature_values_are_minima_of_shifted_permutations():
    rng = np.random.default_rng(3)
    initial_permutation = rng.permutation(4096)
    hash_permutation = rng.permutation(4096)
    elements = np.arange(1, 4096, 3, dtype=np.uint64)
    expected = [
        np.roll(hash_permutation, -shift)[initial_permutation[elements]].min()
        for shift in range(50)
    ]
    assert (
        CirculantMinHash(50, 3, universe_bits=12).signature(elements << 52).tolist()
        == expected
    )


def test_signature_agreement_approximates_jaccard_similarity():
    shingles = np.random.default_rng(0).integers(0, 2**64, 1000, np.uint64)
    minhash = CirculantMinHash(4000)
    agreement = minhash.signature(shingles[:800]) == minhash.signature(shingles[200:])
    assert agreement.mean() == pytest.approx(0.6, abs=0.03)


def test_similarity_threshold_is_inclusive(spark):
    texts = ["a b c d e f", "A B C D E", "g h i j k", "g h i j", "É x", "é x"]
    actual = collect_by_id(
        find_near_duplicates(make_corpus(spark, texts), 2), "component_id"
    )
    assert [actual[id][0] for id in range(6)] == [0, 0, 2, 3, 4, 5]


@pytest.mark.parametrize("words", [2, 5])
def test_groups_above_and_below_threshold_match_brute_force(spark, tiny_limits, words):
    rng = random.Random(words)
    chain = [generate_text(0, 200)]
    for _ in range(15):
        chain.append(apply_random_edits(chain[-1], 18 // words, rng))
    variants = [
        apply_random_edits(generate_text(1, 200), rng.randint(1, 24 // words), rng)
        for _ in range(50)
    ]
    # Near-duplicate pairs. All of them share a long prefix, and therefore buckets, but each
    # document matches only within its own pair.
    prefixed_pairs = [
        f"{generate_text(2, 160)} {generate_text(10 + n // 2, 30)} end{n}"
        for n in range(40)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        EDGE_CASE_TEXTS[-1] + " more",
        *chain,
        *variants,
        *prefixed_pairs,
        *[generate_text(3, 50)] * 20,
    ]
    rng.shuffle(texts)
    actual = collect_by_id(find_near_duplicates(make_corpus(spark, texts), words))
    assert actual == brute_force(dict(enumerate(texts)), words)


def test_finds_pair_when_neither_document_is_a_pivot(spark):
    passage = generate_text(0, 100)
    non_duplicates = [f"{passage} {generate_text(n, 40)}" for n in range(1, 200)]
    texts = [*non_duplicates, passage, passage.rpartition(" ")[0]]
    actual = collect_by_id(
        find_near_duplicates(make_corpus(spark, texts), 2), "component_id"
    )
    assert {
        id: component for id, (component,) in actual.items() if id != component
    } == {200: 199}


def test_documents_sharing_only_boilerplate_are_pruned_before_tiling(
    spark, tiny_limits, monkeypatch
):
    tiled_row_counts = []
    original_tiled = near_dedup.tiled

    def tiled_spy(*args):
        tiled_row_counts.append(original_tiled(*args).count())
        return original_tiled(*args)

    monkeypatch.setattr(near_dedup, "tiled", tiled_spy)
    docs_df = make_corpus(
        spark,
        [f"{generate_text(0, 150)} {generate_text(n, 50)}" for n in range(1, 1001)],
    )
    assert find_near_duplicates(docs_df).filter("kept").count() == 1000
    assert tiled_row_counts == [0]


def test_report_matches_brute_force_on_sample(spark, sample, sample_texts):
    assert collect_by_id(queries.group_near_duplicates(spark, sample)) == brute_force(
        sample_texts, 2
    )
