import hashlib
import re

import pytest
from pyspark.sql import functions as F

from matinee.llm import queries, queries_sql
from matinee.llm.exact_dedup import content_defined_chunks, find_exact_duplicates
from tests.helpers import assert_same_rows, run_sql
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_id, make_corpus, generate_text


def brute_force(texts: list[str | None]) -> dict:
    texts = [text or "" for text in texts]
    normalized_texts = [re.sub("[ \t-\r]", "", text) for text in texts]
    result = {}
    for id, normalized in enumerate(normalized_texts):
        group = [
            other_id
            for other_id in range(len(texts))
            if normalized_texts[other_id] == normalized
        ]
        keep_id = min(group, key=lambda other_id: (-len(texts[other_id]), other_id))
        result[id] = (
            keep_id,
            len(group),
            keep_id == id,
            hashlib.sha256(normalized.encode()).hexdigest(),
        )
    return result


@pytest.mark.parametrize("fingerprint_bits", [64, 1])
def test_groups_are_exact_even_when_fingerprints_collide(
    spark, tiny_limits, fingerprint_bits
):
    long_text = EDGE_CASE_TEXTS[-1]
    texts = [
        *EDGE_CASE_TEXTS,
        long_text.replace(" ", "\r\n"),
        long_text + ".",
        "a b",
        "ab ",
        "😀😀",
        "😀 😀",
        "ba",
    ]
    texts += [generate_text(n % 9, 5) + " " * (n % 4) for n in range(60)]
    result_df = find_exact_duplicates(
        make_corpus(spark, texts), chunk_bits=4, fingerprint_bits=fingerprint_bits
    )
    assert collect_by_id(result_df) == brute_force(texts)


def test_chunks_reconstruct_text_and_are_stable_after_insertion(spark):
    texts = [
        generate_text(0, 9000),
        "inserted " + generate_text(0, 9000),
        "\n" * 20_000,
    ]
    chunks_col = content_defined_chunks(F.col("text").cast("binary"), 9)
    chunks_by_id = dict(
        make_corpus(spark, texts).select("doc_id", chunks_col).collect()
    )
    assert [b"".join(chunks_by_id[n]).decode() for n in range(3)] == texts
    assert len(chunks_by_id[0]) > 20
    assert len(set(chunks_by_id[1]) - set(chunks_by_id[0])) <= 2


def test_report_matches_reference_sql_on_sample(spark, sample):
    expected = run_sql(queries_sql.EXACT_DUPLICATES_SQL, sample)
    assert_same_rows(queries.group_exact_duplicates(spark, sample).toArrow(), expected)
