"""Test the pipeline end to end, and every report on empty and malformed input tables."""

from collections import Counter

import pytest

import corpus_pipeline
from matinee.llm import queries
from matinee.sources.scratch import stored
from tests.helpers import table
from tests.llm.corpora import EDGE_CASE_TEXTS, add_conflicting_columns, generate_text

DOCUMENT_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)

# Each report's expected schema prefix and grain (one row per input row or per distinct ID).
REPORTS = {
    queries.find_repeated_passages: (
        "doc_id:bigint,n_bytes:bigint,n_removed:bigint,n_spans:bigint,kept_sha256:string",
        "id",
    ),
    queries.build_packed_sequences: (
        "doc_id:bigint,piece:int,start:bigint,length:bigint,ids_crc32:bigint,sequence_id:bigint,"
        "offset:bigint",
        "row",
    ),
    queries.find_similar_embeddings: (
        "vec_id:bigint,n_links:bigint,component_id:bigint,kept:boolean",
        "id",
    ),
    queries.detect_licenses: (
        "doc_id:bigint,n_words:bigint,n_base:bigint,first_word:bigint,last_word:bigint,"
        "base_labels:string,labels:string,score:double",
        "id",
    ),
    queries.find_secret_spans: (
        "doc_id:bigint,n_assign:bigint,n_access:bigint,n_hex:bigint,base_sha256:string,"
        "spans:string",
        "row",
    ),
    queries.count_document_tokens: (
        "doc_id:bigint,n_bytes:bigint,n_tokens:bigint,over_limit:boolean",
        "id",
    ),
    queries.group_exact_duplicates: (
        "doc_id:bigint,keep_id:bigint,group_size:bigint,kept:boolean,text_sha256:string",
        "id",
    ),
    queries.compute_source_mix: (
        "doc_id:bigint,size:bigint,source_size:bigint,target:double,taken:bigint",
        "id",
    ),
    queries.group_near_duplicates: (
        "doc_id:bigint,n_shingles:bigint,component_id:bigint,kept:boolean",
        "id",
    ),
    queries.compute_quality_scores: (
        "doc_id:bigint,held_out:boolean,score:double,predicted:int",
        "row",
    ),
}


def write_tables(spark, output_dir, documents=(), labels=(), embeddings=()) -> str:
    for name, schema, rows in [
        ("documents", DOCUMENT_SCHEMA, documents),
        ("labels", "doc_id BIGINT, quality INT", labels),
        ("embeddings", "vec_id BIGINT, embedding ARRAY<FLOAT>", embeddings),
    ]:
        add_conflicting_columns(table(spark, schema, rows)).write.parquet(
            f"{output_dir}/{name}.parquet"
        )
    return str(output_dir)


@pytest.fixture(scope="module")
def no_rows(spark, tmp_path_factory) -> str:
    return write_tables(spark, tmp_path_factory.mktemp("none"))


@pytest.fixture(scope="module")
def broken_ids(spark, tmp_path_factory) -> str:
    rows = [
        (None, None),
        (None, "x"),
        (1, "same"),
        (1, "same"),
        (2, "a"),
        (2, "b"),
        (3, None),
    ]
    return write_tables(
        spark,
        tmp_path_factory.mktemp("broken"),
        [(id, text, None, None, None) for id, text in rows],
        [(None, 0), (1, 1), (1, 1), (2, None)],
        [(id, text and [1.0, len(text)]) for id, text in rows],
    )


@pytest.mark.parametrize("report", REPORTS)
def test_empty_input_returns_empty_report(spark, no_rows, report):
    result_df = report(spark, no_rows)
    assert result_df.schema.simpleString().startswith(f"struct<{REPORTS[report][0]}")
    assert result_df.collect() == []


@pytest.mark.parametrize("report", REPORTS)
def test_report_keeps_its_grain_with_null_and_duplicate_ids(spark, broken_ids, report):
    expected = {"id": {1: 1, 2: 1, 3: 1}, "row": {None: 2, 1: 2, 2: 2, 3: 1}}[
        REPORTS[report][1]
    ]
    assert Counter(row[0] for row in report(spark, broken_ids).collect()) == expected


def test_pipeline_handles_empty_and_malformed_tables(spark, no_rows, broken_ids):
    assert corpus_pipeline.run(spark, no_rows).collect() == []
    assert sorted(
        row.doc_id for row in corpus_pipeline.run(spark, broken_ids).collect()
    ) == [1, 2]


def test_cli_writes_sequences(spark, broken_ids, tmp_path, capsys):
    corpus_pipeline.main(["--input", broken_ids, "--output", str(tmp_path)])
    (sequence,) = spark.read.parquet(f"{tmp_path}/sequences/attempt-1").collect()
    assert sorted(sequence.doc_ids) == [1, 2]
    assert "packing: 2 rows" in capsys.readouterr().out


def test_each_stage_outputs_expected_documents(spark, tmp_path):
    clean = [generate_text(n, 120) for n in range(80)]
    # Synthetic low-quality documents: clean texts with symbols appended to the words.
    low_quality = [generate_text(100 + n, 60).replace(" ", "$$$ ") for n in range(30)]
    exact_duplicate = clean[0].replace(" ", "\n ")
    near_duplicate = clean[1] + " appended"
    texts = [*clean, *low_quality, exact_duplicate, near_duplicate, *EDGE_CASE_TEXTS]
    input_dir = write_tables(
        spark,
        tmp_path,
        [
            (id, text, None, "big" if id % 4 else "small", None)
            for id, text in enumerate(texts)
        ],
        [(id, int(id < 80)) for id in range(10, 100)],
    )
    docs_df = source_df = queries.read_table(spark, input_dir, "documents")
    ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == source_df.dtypes
        docs_df = stored(stage(spark, docs_df, input_dir))
        ids_by_stage[name] = sorted(
            row.doc_id for row in docs_df.filter("doc_id < 112").collect()
        )

    assert ids_by_stage["quality"] == [*range(80), 110, 111]
    assert ids_by_stage["exact_dedup"] == [*range(1, 80), 110, 111]
    assert ids_by_stage["near_dedup"] == [*range(1, 80), 110]
    assert {n for id, n in Counter(ids_by_stage["mixing"]).items() if id % 4 == 0} <= {
        2,
        3,
    }
    assert 0 < len(set(ids_by_stage["mixing"])) < 80
    assert ids_by_stage["packing"] == ids_by_stage["mixing"]
