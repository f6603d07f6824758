import hashlib
import os
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from matinee.llm import queries, repeats
from matinee.llm.corpus import text_bytes
from matinee.llm.induced_sort import sort_suffixes
from matinee.llm.repeats import remove_repeated_substrings
from matinee.sources.scratch import work_folder
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_id, make_corpus, generate_text


def brute_force(texts: dict, length: int) -> dict:
    encoded_texts = {id: (text or "").encode() for id, text in texts.items()}
    counts = Counter(
        data[i : i + length]
        for data in encoded_texts.values()
        for i in range(len(data) - length + 1)
    )
    result = {}
    for id, data in encoded_texts.items():
        repeat_mask = np.zeros(len(data), bool)
        for i in range(len(data) - length + 1):
            if counts[data[i : i + length]] > 1:
                repeat_mask[i : i + length] = True
        boundaries = np.flatnonzero(
            np.diff(repeat_mask, prepend=False, append=False)
        ).tolist()
        deduplicated = np.frombuffer(data, np.uint8)[~repeat_mask].tobytes()
        result[id] = (
            len(data),
            list(zip(boundaries[::2], boundaries[1::2])),
            deduplicated,
        )
    return result


@settings(max_examples=60, deadline=None)
@given(
    st.lists(
        st.tuples(st.lists(st.sampled_from([0, 1, 2, 255])), st.integers(1, 9)),
        max_size=5,
    ),
    st.integers(1, 40),
    st.sampled_from([32, 4096, 1 << 20]),
)
def test_suffix_and_lcp_arrays_match_naive_sort(parts, max_lcp, memory_bytes):
    text = b"".join(bytes(part) * n_repeats for part, n_repeats in parts)
    blocks = list(sort_suffixes(np.frombuffer(text, np.uint8), max_lcp, memory_bytes))
    suffixes = [text[position:] for positions, _ in blocks for position in positions]
    assert suffixes == sorted((text[i:] for i in range(len(text))), reverse=True)
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *suffixes], suffixes)
    ]
    assert [n for _, lcp in blocks for n in lcp] == [
        min(n, max_lcp) for n in expected_lcp
    ]


def test_shard_sort_peak_memory_is_a_fraction_of_suffix_array_size():
    text = generate_text(0, 80_000).encode()
    tracemalloc.start()
    count, previous = 0, b"\xff"
    for positions, _ in sort_suffixes(np.frombuffer(text, np.uint8), 200, 128 << 10):
        assert text[positions[0] : positions[0] + 99] <= previous
        count = count + len(positions)
        previous = text[positions[-1] : positions[-1] + 99]
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert count == len(text)
    assert peak_bytes < 16 * len(text) / 4


def test_repeats_require_min_length_and_do_not_span_documents(spark):
    passage = hashlib.shake_128().hexdigest(400)
    texts = [
        f"<{passage[:200]}>",
        f"[[{passage[:200]}]",
        f"<{passage[200:399]}>",
        f"[{passage[200:399]}]",
        passage[400:700],
        passage[400:550],
        passage[550:700],
    ]
    spans = collect_by_id(
        remove_repeated_substrings(make_corpus(spark, texts)), "spans"
    )
    assert spans == {0: ([(1, 201)],), 1: ([(2, 202)],)} | dict.fromkeys(
        range(2, 7), ([],)
    )


@pytest.mark.parametrize("length", [1, 24, 200])
def test_edge_case_texts_and_frequent_passage_match_brute_force(
    spark, tiny_limits, length
):
    shared_passage = generate_text(1, 40)
    texts = [
        *EDGE_CASE_TEXTS[:-1],
        generate_text(2, 9000),
        generate_text(3, 50) + generate_text(2, 5000),
        generate_text(4, 60) * 3,
    ]
    texts += [
        f"{generate_text(10 + n, 30)} {shared_passage[n % 7 :]} {generate_text(500 + n, 30)}"
        for n in range(60)
    ]
    texts += [generate_text(5, 100)] * 20
    docs_df = make_corpus(spark, texts)
    result_df = remove_repeated_substrings(
        docs_df, length, shard_bytes=1500, memory_bytes=1 << 19
    )
    assert collect_by_id(result_df) == brute_force(dict(enumerate(texts)), length)


def test_passage_in_many_contexts_does_not_cause_anchor_skew(spark, tiny_limits):
    texts = [
        f"{generate_text(10 + n, 30)} {generate_text(1, 40)} {generate_text(500 + n, 30)}"
        for n in range(200)
    ]
    with work_folder(spark) as scratch_dir:
        docs_df = make_corpus(spark, texts).select("doc_id", text_bytes())
        _, variants_df = repeats._candidates(docs_df, 200, 5 * 200, scratch_dir)
        assert variants_df.groupBy("anchor").count().agg(F.max("count")).first()[0] <= 5


def test_report_matches_brute_force_on_sample(spark, sample, sample_texts):
    expected = {
        id: (
            size,
            size - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for id, (size, spans, deduplicated) in brute_force(sample_texts, 200).items()
    }
    assert collect_by_id(queries.find_repeated_passages(spark, sample)) == expected
