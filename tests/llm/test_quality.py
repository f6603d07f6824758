import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from matinee.llm import quality, queries
from matinee.llm.byte_network import ByteNetwork, train_network
from matinee.llm.quality import train_quality_classifier, quality_score
from tests.helpers import table
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_id, make_corpus, generate_text

LABEL_SCHEMA = "doc_id BIGINT, quality INT"


def random_network() -> ByteNetwork:
    rng = np.random.default_rng(0)
    weights = ByteNetwork.untrained().weights
    return ByteNetwork(
        {name: w + rng.normal(size=w.shape) / 20 for name, w in weights.items()}
    )


@pytest.fixture
def examples(monkeypatch) -> list[tuple[bytes, int]]:
    """Stub out `train_network` and capture the (text, label) pairs passed to it."""
    captured = []
    monkeypatch.setattr(
        quality, "train_network", lambda *args, seed: captured.extend(zip(*args))
    )
    return captured


def test_gradients_match_finite_differences():
    network = random_network()
    rng = np.random.default_rng(1)
    texts = [b"", generate_text(0, 9).encode(), generate_text(1, 150).encode()]
    labels = np.array([0.0, 1.0, 1.0])

    def compute_loss(name: str, delta: np.ndarray) -> float:
        perturbed = ByteNetwork(network.weights | {name: network.weights[name] + delta})
        return -np.log(np.abs(1 - labels - perturbed.scores(texts))).mean()

    for name, gradient in network.gradients(texts, labels).items():
        step = 1e-7 * rng.normal(size=gradient.shape)
        finite_difference = (compute_loss(name, step) - compute_loss(name, -step)) / 2
        assert np.sum(gradient * step) == pytest.approx(
            finite_difference, rel=1e-3
        ), name


def test_detects_noise_at_any_offset_in_long_text():
    clean = [generate_text(n, 20 + 3 * n).encode() for n in range(100)]
    # Synthetic low-quality documents: clean texts with a run of symbols inserted.
    low_quality = [
        text[: 2 * n] + b"#$#$" + text[2 * n :] for n, text in enumerate(clean)
    ]
    network = train_network(clean + low_quality, [1] * 100 + [0] * 100, steps=150)
    long_text = generate_text(1000, 5000).encode()
    offsets = [0, 182, 198, len(long_text) // 2, len(long_text)]
    scores = network.scores(
        [
            long_text,
            *(long_text[:offset] + b"#$#$" + long_text[offset:] for offset in offsets),
        ]
    )
    assert scores[0] > 0.5 > scores[1:].max()


def test_edge_case_texts_are_scored_independently(spark):
    network = random_network()
    actual = collect_by_id(
        make_corpus(spark, EDGE_CASE_TEXTS).select(
            "doc_id", quality_score(network).alias("score")
        )
    )
    for id, text in enumerate(EDGE_CASE_TEXTS):
        assert actual[id][0] == pytest.approx(
            network.scores([(text or "").encode()])[0]
        )


def test_single_class_training_gives_constant_score(spark):
    labels_df = table(
        spark, LABEL_SCHEMA, [(0, 1), (1, None), (2, 7), (None, 0), (99, 0)]
    )
    network = train_quality_classifier(make_corpus(spark, ["a", "b", "c"]), labels_df)
    assert network.scores([b"", b"anything"]) == pytest.approx([2 / 3, 2 / 3])


@pytest.mark.parametrize(
    ("bound", "n"), [({"max_examples": 7}, 7), ({"max_bytes": 1205}, 120)]
)
def test_training_sample_respects_size_limits(spark, examples, bound, n):
    labels_df = table(spark, LABEL_SCHEMA, [(id, id % 2) for id in range(200)])
    train_quality_classifier(
        make_corpus(spark, [f"{id:10}" for id in range(200)]), labels_df, **bound
    )
    assert len(examples) == n
    assert all(int(text) % 2 == label for text, label in examples)


def test_holdout_labels_are_excluded_from_training(spark, tmp_path, examples):
    table(spark, LABEL_SCHEMA, [(id, 1) for id in range(50)]).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    queries.train_quality_network(
        make_corpus(spark, map(str, range(50))), str(tmp_path)
    )
    training_ids = [int(text) for text, _ in examples]
    assert training_ids == [n for n in range(50) if zlib.crc32(b"%d" % n) % 5]


def test_classifier_is_accurate_on_sample_holdout(spark, data_dir):
    actual = collect_by_id(
        queries.compute_quality_scores(spark, str(data_dir / "sf0.1"))
    )
    for id, (is_holdout, score, predicted) in actual.items():
        assert is_holdout == (zlib.crc32(b"%d" % id) % 5 == 0)
        assert 0 <= score <= 1 and predicted == (score >= 0.3)
    labels = pq.read_table(data_dir / "sf0.1" / "labels.parquet").to_pylist()
    holdout_results = [
        (row["quality"], actual[row["doc_id"]][2])
        for row in labels
        if actual[row["doc_id"]][0]
    ]
    assert (
        np.mean([predicted for label, predicted in holdout_results if label == 1])
        > 0.99
    )
    assert (
        np.mean([predicted for label, predicted in holdout_results if label == 0]) < 0.1
    )
