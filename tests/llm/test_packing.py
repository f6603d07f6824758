import struct
import zlib
from collections import Counter, defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from matinee.llm import packing, queries
from matinee.llm.packing import (
    assemble_sequences,
    tokenize_and_split,
    pack_pieces,
    plan_slots,
)
from tests.helpers import table
from tests.llm.corpora import EDGE_CASE_TEXTS, make_corpus, generate_text


def pack_sequentially(lengths: list[int], capacity: int) -> list[int]:
    """Bin-pack pieces one at a time and return the sorted fill levels."""
    large_lengths = sorted(n for n in lengths if 3 * n > capacity)
    bins = []
    while large_lengths:
        bins.append(large_lengths.pop())
        if candidate_lengths := [n for n in large_lengths if n + bins[-1] <= capacity]:
            large_lengths.remove(candidate_lengths[-1])
            bins[-1] += candidate_lengths[-1]
    for n in sorted((n for n in lengths if 3 * n <= capacity), reverse=True):
        if candidate_fills := [fill for fill in bins if fill + n <= capacity]:
            bins[bins.index(max(candidate_fills))] += n
        else:
            bins.append(n)
    return sorted(bins)


def expected_pieces(tokenizer_path, texts: dict, capacity: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(str(tokenizer_path))
    pieces = []
    for id, text in sorted(texts.items()):
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for piece_index, start in enumerate(range(0, len(token_ids), capacity)):
            chunk = token_ids[start : start + capacity]
            pieces.append(
                (
                    id,
                    piece_index,
                    start,
                    len(chunk),
                    struct.pack(f"<{len(chunk)}I", *chunk),
                )
            )
    return pieces


def check_contiguous_fills(rows) -> list[int]:
    fills = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == fills[row.sequence_id]
        fills[row.sequence_id] += row.length
    assert sorted(fills) == list(range(len(fills)))
    return sorted(fills.values())


@given(st.dictionaries(st.integers(1, 30), st.integers(1, 12)))
def test_histogram_plan_matches_sequential_packing(counts):
    fills = defaultdict(int)
    assigned_counts = Counter()
    for slots in plan_slots(counts, 30):
        assert slots.first_place == assigned_counts[slots.length]
        assigned_counts[slots.length] += slots.bins * slots.per_bin
        for bin_id in range(slots.first_bin, slots.first_bin + slots.bins):
            assert fills[bin_id] == slots.filled
            fills[bin_id] += slots.per_bin * slots.length
    assert assigned_counts == counts
    assert sorted(fills.values()) == pack_sequentially(
        list(Counter(counts).elements()), 30
    )


def test_plan_stays_small_for_trillions_of_pieces():
    counts = {length: 10**12 // length + length for length in range(1, 4097)}
    assert len(plan_slots(counts, 4096)) < 100_000


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_edge_case_texts_round_trip_through_packed_sequences(
    spark, tokenizer_dir, name
):
    texts = dict(enumerate([*EDGE_CASE_TEXTS, "It's ΟΔΟΣ ́a\x1fb c <|endoftext|>'ll"]))
    packed_df = pack_pieces(
        tokenize_and_split(
            make_corpus(spark, texts), tokenizer_dir / name, end_id=1, capacity=99
        ),
        99,
    )
    rows = packed_df.collect()
    sequences = {s.sequence_id: s.ids for s in assemble_sequences(packed_df).collect()}
    unpacked_pieces = [
        (
            *row[:4],
            sequences[row.sequence_id][4 * row.offset : 4 * (row.offset + row.length)],
        )
        for row in rows
    ]
    assert sorted(unpacked_pieces) == expected_pieces(tokenizer_dir / name, texts, 99)
    assert check_contiguous_fills(rows) == pack_sequentially(
        [row.length for row in rows], 99
    )


def test_token_ids_are_independent_of_word_cache_size(
    spark, tokenizer_dir, monkeypatch
):
    for name, value in {
        "_KNOWN_WORDS": 40,
        "_ENCODED_WORDS": 70,
        "_ENCODED_BYTES": 900,
    }.items():
        monkeypatch.setattr(packing, name, value)
    texts = dict(
        enumerate(
            ["", *(generate_text(n, 50, vocabulary=200) for n in range(30)), None, " "]
        )
    )
    tokenizer_path = tokenizer_dir / "word_bpe_49k.json"
    rows = tokenize_and_split(
        make_corpus(spark, texts), tokenizer_path, end_id=1
    ).collect()
    assert sorted(map(tuple, rows)) == expected_pieces(
        tokenizer_path, texts, packing.CAPACITY
    )


def test_extra_columns_pass_through_despite_name_conflicts(spark):
    schema = "doc_id BIGINT, piece INT, length BIGINT, place STRING, bins STRING, offset STRING"
    (row,) = pack_pieces(
        table(spark, schema, [(1, 0, 5, "p", "b", "old")]), 10
    ).collect()
    assert (row.place, row.bins, row.offset) == ("p", "b", 0)


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="length from 1 to 10"):
        pack_pieces(
            table(spark, "doc_id BIGINT, piece INT, length BIGINT", [(1, 0, length)]),
            10,
        )


def test_packing_is_near_optimal_on_sample(spark, sample, sample_texts, tokenizer_dir):
    rows = queries.build_packed_sequences(spark, sample).collect()
    pieces = expected_pieces(tokenizer_dir / "word_bpe_49k.json", sample_texts, 4096)
    assert sorted(row[:5] for row in rows) == [
        (*p[:4], zlib.crc32(p[4])) for p in pieces
    ]
    fills = check_contiguous_fills(rows)
    assert fills[-1] <= 4096
    assert len(fills) <= 1.01 * sum(fills) / 4096 + 1
