import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from matinee.llm import queries
from matinee.llm.mixing import cyclic_weights, allocate_budget, mix_sources
from matinee.session import override_settings
from tests.helpers import table
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_id, add_conflicting_columns

DOCUMENT_SCHEMA = "doc_id BIGINT, source STRING, text STRING"


def expected_targets(source_sizes: Counter) -> dict:
    sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {source: 1 + index % 3 for index, source in enumerate(sources)}
    capped = {}
    while uncapped := [source for source in sources if source not in capped]:
        budget_per_weight = Fraction(
            source_sizes.total() - sum(capped.values()),
            sum(weights[s] for s in uncapped),
        )
        newly_capped = {
            s: 3 * source_sizes[s]
            for s in uncapped
            if budget_per_weight * weights[s] > 3 * source_sizes[s]
        }
        if not newly_capped:
            return capped | {
                source: budget_per_weight * weights[source] for source in uncapped
            }
        capped |= newly_capped
    return capped


def assert_mix(rows: list[tuple], mix_df) -> None:
    """Check sizes and targets, and that each source's total is as close to target as possible."""
    actual = collect_by_id(mix_df, "size", "source_size", "target", "taken")
    doc_sizes = {id: len((text or "").encode().split()) for id, _, text in rows}
    source_sizes = Counter()
    sampled_sizes = Counter()
    subset_sums = {}
    for id, source, _ in rows:
        source_sizes[source] += doc_sizes[id]
        sampled_sizes[source] += actual[id][3]
        subset_sums[source] = (
            subset_sums.get(source, 1) | subset_sums.get(source, 1) << doc_sizes[id]
        )
    targets = expected_targets(source_sizes)
    assert actual.keys() == doc_sizes.keys()
    for id, source, _ in rows:
        assert actual[id][:3] == (
            doc_sizes[id],
            source_sizes[source],
            pytest.approx(float(targets[source])),
        )
        assert actual[id][3] in [copies * doc_sizes[id] for copies in range(4)]
    for source, target in targets.items():
        remainder = round(target) % max(source_sizes[source], 1)
        reachable_sums = (
            n
            for n, bit in enumerate(reversed(f"{subset_sums[source]:b}"))
            if bit == "1"
        )
        assert abs(sampled_sizes[source] - round(target)) == min(
            abs(n - remainder) for n in reachable_sums
        )


@given(
    st.dictionaries(st.integers(0, 90), st.integers(1, 30), min_size=1),
    st.floats(0, 0.999),
)
def test_allocation_is_closest_subset_sum_to_budget(histogram, budget_fraction):
    lengths, counts = np.array(sorted(histogram.items())).T
    budget, subset_sums = int(budget_fraction * (lengths @ counts)), 1
    for length in np.repeat(lengths, counts).tolist():
        subset_sums |= subset_sums << length
    quotas = allocate_budget(lengths, counts, budget, np.random.default_rng(0))
    assert ((quotas >= 0) & (quotas <= counts)).all()
    min_error = min(
        abs(n - budget)
        for n in range(budget + 91)
        if subset_sums >> n & 1 and n > budget - 91
    )
    assert abs(quotas @ lengths - budget) == min_error


def test_large_source_meets_budget_exactly_and_preserves_length_distribution():
    lengths = np.append(np.arange(1, 20_001), 300_000_000)
    counts = 10**9 // lengths**2 + 1
    budget = int(0.37 * (lengths @ counts))
    quotas = allocate_budget(lengths, counts, budget, np.random.default_rng(0))
    assert quotas @ lengths == budget
    assert quotas.sum() / counts.sum() == pytest.approx(0.37, abs=0.02)


def test_mix_of_capped_and_edge_case_sources_is_independent_of_partitioning(
    spark, tiny_limits
):
    rng = random.Random(0)
    doc_counts = {
        "hot": 300,
        "b": 40,
        "B": 25,
        "": 6,
        None: 30,
        "é": 2,
        "￿": 9,
        "😀": 14,
    }
    rows = [
        (s, "w " * rng.randint(1, 60)) for s, n in doc_counts.items() for _ in range(n)
    ]
    rows += [
        ("silent", None),
        *(("b", text) for text in EDGE_CASE_TEXTS[:-1]),
        *[("hot", "a b")] * 200,
    ]
    rows = [(id, *row) for id, row in enumerate(rows)]
    docs_df = add_conflicting_columns(table(spark, DOCUMENT_SCHEMA, rows))
    mix_df = mix_sources(docs_df, weights_df := cyclic_weights(docs_df, (1, 2, 3)))
    assert_mix(rows, mix_df)
    settings = {
        "spark.sql.shuffle.partitions": "7",
        "spark.sql.adaptive.enabled": "false",
    }
    with override_settings(spark, settings):
        assert collect_by_id(
            mix_sources(docs_df.coalesce(1), cyclic_weights(docs_df, (1, 2, 3)))
        ) == collect_by_id(mix_df)
    assert collect_by_id(mix_sources(docs_df, weights_df, seed=1)) != collect_by_id(
        mix_df
    )


def test_null_weight_source_is_not_sampled_and_others_are_capped(spark):
    docs_df = table(spark, DOCUMENT_SCHEMA, [(0, "a", "x y"), (1, "b", "x " * 50)])
    mix_df = mix_sources(
        docs_df, table(spark, "source STRING, weight DOUBLE", [("a", 1.0), ("b", None)])
    )
    assert collect_by_id(mix_df, "target", "copies") == {0: (6.0, 3), 1: (0.0, 0)}


def test_mix_meets_targets_on_sample(spark, sample):
    docs = pq.read_table(
        f"{sample}/documents.parquet", columns=["doc_id", "source", "text"]
    )
    assert_mix(
        [tuple(row.values()) for row in docs.to_pylist()],
        queries.compute_source_mix(spark, sample),
    )
