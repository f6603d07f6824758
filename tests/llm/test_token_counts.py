import random

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from matinee.llm import queries
from matinee.llm.token_counts import count_tokens
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_id, make_corpus, generate_text


def make_reference_counter(path):
    if path.suffix == ".model":
        model = SentencePieceProcessor(model_file=str(path))
        return lambda text: len(model.encode(text))
    tokenizer = Tokenizer.from_file(str(path))
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


def generate_edge_case_text(seed: int) -> str:
    """Generate random runs of edge-case strings to exercise tokenization at chunk boundaries."""
    rng = random.Random(seed)
    parts = [
        *" \n\ta=-1'é́𠮷😀▁",
        "the ",
        "'ll",
        "ing",
        "<s>",
        "<|endoftext|>",
        "İ",
        "한",
    ]
    return "".join(
        rng.choice(parts) * rng.choice([1, 1, 1, 2, 7, 45]) for _ in range(200)
    )


@pytest.mark.parametrize(
    "name", ["piece_bpe_32k.model", "byte_bpe_50k.json", "word_bpe_49k.json"]
)
def test_chunked_counts_match_full_text_encoding(spark, tokenizer_dir, name):
    texts = [
        *EDGE_CASE_TEXTS,
        " " * 3001,
        "x" + "=" * 3000,
        *map(generate_edge_case_text, range(150)),
    ]
    texts += [generate_text(0, 99)[:size] for size in (191, 192, 280, 281, 282, 283)]
    result = count_tokens(
        make_corpus(spark, texts), tokenizer_dir / name, chunk_chars=191, overlap=90
    )
    reference_counter, texts = make_reference_counter(tokenizer_dir / name), [
        text or "" for text in texts
    ]
    expected = {
        doc_id: (len(text.encode()), reference_counter(text))
        for doc_id, text in enumerate(texts)
    }
    assert collect_by_id(result, "n_bytes", "n_tokens") == expected


def test_overlap_widens_only_for_documents_with_misaligned_chunks(spark, tokenizer_dir):
    docs = make_corpus(
        spark,
        ["short", generate_text(0, 900), "x" + " " * 1500 + generate_text(1, 900)],
    )
    model_path = tokenizer_dir / "piece_bpe_32k.model"
    overlaps = collect_by_id(
        count_tokens(docs, model_path, chunk_chars=1003, overlap=128), "overlap"
    )
    assert overlaps == {0: (0,), 1: (128,), 2: (1024,)}


def test_report_matches_reference_tokenizer_on_sample(
    spark, sample, sample_texts, tokenizer_dir
):
    reference_counter = make_reference_counter(tokenizer_dir / "piece_bpe_32k.model")
    expected = {
        doc_id: (len(t.encode()), n := reference_counter(t), n > 4096)
        for doc_id, t in sample_texts.items()
    }
    assert collect_by_id(queries.count_document_tokens(spark, sample)) == expected
