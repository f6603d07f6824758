import numpy as np
import pyarrow.parquet as pq

from matinee.llm import queries
from matinee.llm.embedding_dedup import (
    Calibration,
    find_frequent_collisions,
    find_near_duplicate_vectors,
)
from tests.helpers import table
from tests.llm.corpora import (
    collect_by_id,
    add_conflicting_columns,
    find_connected_components,
)


def make_embeddings(spark, vectors):
    rows = [
        (id, v.tolist() if isinstance(v, np.ndarray) else v)
        for id, v in enumerate(vectors)
    ]
    return add_conflicting_columns(
        table(spark, "vec_id BIGINT, embedding ARRAY<DOUBLE>", rows)
    )


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def turned(vectors: np.ndarray, cosine: float, rng) -> np.ndarray:
    """Rotate each unit vector in a random direction to the given cosine similarity."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = normalize_vectors(noise - np.vecdot(noise, vectors)[:, None] * vectors)
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def brute_force(ids, vectors: np.ndarray) -> dict:
    adjacency = normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.9
    components = find_connected_components(
        ids, np.asarray(ids)[np.argwhere(adjacency)].tolist()
    )
    return {
        id: (n - 1, components[id], components[id] == id)
        for id, n in zip(ids, adjacency.sum(1))
    }


def test_frequent_collisions_match_pairwise_comparison():
    rng = np.random.default_rng(0)
    calibration = Calibration(20, 0.9, 11, 0, 1)
    centres = rng.normal(size=(20, 70))
    items = rng.normal(size=(20, 200))
    counts = (np.abs(centres[:, :, None] - items[:, None]) <= 0.9).sum(axis=0)
    assert np.array_equal(
        find_frequent_collisions(centres, items, calibration), counts >= 11
    )


def test_cliques_chains_and_duplicates_match_brute_force(spark, any_limits):
    rng = np.random.default_rng(1)
    base = normalize_vectors(rng.normal(size=(100, 32)))
    chain = [base[:1]]
    for _ in range(12):
        chain.append(turned(chain[-1], 0.94, rng))
    clique = turned(base[[1] * 150], 0.999, rng)
    duplicates = base[[1] * 5 + [2] * 30]
    scaled = 7 * base[3:9]
    below_threshold = turned(base[10:], 0.899, rng)
    vectors = rng.permutation(
        np.vstack([base, *chain, clique, duplicates, scaled, below_threshold])
    )
    expected = brute_force(range(len(vectors)), vectors)
    assert (
        collect_by_id(find_near_duplicate_vectors(make_embeddings(spark, vectors)))
        == expected
    )


def test_pairs_at_threshold_meet_recall_target_with_small_cells(spark, tiny_limits):
    rng = np.random.default_rng(2)
    base = normalize_vectors(rng.normal(size=(500, 64)))
    vectors = np.vstack([base, turned(base, 0.900001, rng)])
    actual = collect_by_id(
        find_near_duplicate_vectors(make_embeddings(spark, vectors)), "component_id"
    )
    assert all(component in (id, id - 500) for id, (component,) in actual.items())
    assert sum(actual[id + 500] == (id,) for id in range(500)) >= 497


def test_invalid_vectors_have_no_matches(spark):
    invalid = [None, [], [0.0, -0.0], [1.0, None], [1.0, np.nan], [np.inf, 1.0]] * 2
    valid = [[1.0, 0.0], [1.0, -0.0], [1e300, 1e290], [1e-300, 0.0], [1.0, 0.0, 0.0]]
    actual = collect_by_id(
        find_near_duplicate_vectors(make_embeddings(spark, invalid + valid))
    )
    singletons = {id: (0, id, True) for id in [*range(12), 16]}
    assert actual == singletons | {id: (3, 12, id == 12) for id in range(12, 16)}


def test_report_matches_brute_force_on_sample(spark, sample):
    embeddings = pq.read_table(f"{sample}/embeddings.parquet").to_pydict()
    expected = brute_force(embeddings["vec_id"], np.array(embeddings["embedding"]))
    assert collect_by_id(queries.find_similar_embeddings(spark, sample)) == expected
