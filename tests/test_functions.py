import math

from pyspark.sql import functions as F

from matinee.functions import lists, numbers, text, vectors
from matinee.schemas import RECS
from tests.helpers import rows_of, table


def assert_maps(spark, column_fn, input_type, cases):
    input_df = table(
        spark, f"n INT, x {input_type}", [(n, x) for n, (x, _) in enumerate(cases)]
    )
    results = [
        result for _, result in rows_of(input_df.select("n", column_fn(F.col("x"))))
    ]
    assert results == [expected for _, expected in cases]


def test_integer_parsing_is_strict(spark):
    valid = [
        ("0", 0),
        ("+007", 7),
        ("-9223372036854775808", -(2**63)),
        ("0" * 40 + "1", 1),
    ]
    invalid = [
        "",
        "-",
        " 1",
        "1 ",
        "1\n",
        "1.0",
        "1e3",
        "1L",
        "١",
        "9223372036854775808",
        None,
    ]
    assert_maps(
        spark, text.parse_integer, "STRING", valid + [(x, None) for x in invalid]
    )


def test_decimal_parsing_requires_finite_values_and_allows_padding(spark):
    valid = [
        ("4", 4.0),
        ("4.", 4.0),
        (".5", 0.5),
        ("\x00 4E-1\t", 0.4),
        ("-1e-999", 0.0),
    ]
    invalid = [
        "",
        ".",
        "e1",
        "4e",
        "4f",
        "NaN",
        "Infinity",
        "1e999",
        "0x1p2",
        "\xa04",
        "4 5",
        None,
    ]
    assert_maps(
        spark, text.parse_decimal, "STRING", valid + [(x, None) for x in invalid]
    )


def test_trim_whitespace_preserves_unicode_spaces(spark):
    cases = [
        ("\x00\t a  b\r\n\x1f", "a  b"),
        (" \xa0a\u3000 ", "\xa0a\u3000"),
        (" ", ""),
        (None, None),
    ]
    assert_maps(spark, text.trim_whitespace, "STRING", cases)


def test_tokenize_list_drops_only_trailing_empty_tokens(spark):
    cases = [
        ("Action||Sci-Fi|", ["action", "", "sci-fi"]),
        ("|Film Noir\x0bÉPOPÉE\xa0x", ["", "film", "noir", "épopée\xa0x"]),
        ("", [""]),
        ("| \t", []),
        (None, []),
    ]
    assert_maps(spark, text.tokenize_list, "STRING", cases)


def test_counts_of_zero_and_one_give_no_boost(spark):
    cases = [([0, 0], 0.0), ([1, 0], 0.0), ([100, 1], 2.0), ([0, 10], -1.0)]
    assert_maps(spark, lambda x: numbers.log_boost(x[0], x[1]), "ARRAY<INT>", cases)


def test_vector_norm_does_not_overflow(spark):
    cases = [([3.0, 4.0], 5.0), ([0.0, 0.0], 0.0), ([0.0, -1e300], 1e300)]
    assert_maps(spark, vectors.norm, "ARRAY<DOUBLE>", cases)


def test_deduplication_keeps_last_valid_entry_per_movie(spark):
    entries = [
        (3, 0.9),
        None,
        (None, 1.0),
        (2, 0.7),
        (3, 0.7),
        (3, math.nan),
        (5, 0.8),
        (6, None),
    ]
    cases = [(entries, [(5, 0.8), (2, 0.7), (3, 0.7)]), ([], []), (None, None)]
    assert_maps(
        spark, lambda x: lists.sort_by_score(lists.deduplicate_entries(x)), RECS, cases
    )
