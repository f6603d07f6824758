"""Small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.helpers import table

# Column names the operators use internally. Input columns with these names must not affect results.
CONFLICTING_COLUMNS = (
    "count size length start ids kept copies key place score label row content blob anchor digest"
    " component words position n_tokens sequence_id usable id _salt _key"
).split()


def generate_text(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    syllables = ["ka", "lo", "mé", "ri", "tu", "sha", "ön", "ve", "ny", "日"]
    word_ids = (str(rng.randrange(vocabulary)) for _ in range(n_words))
    return " ".join(
        "".join(syllables[int(digit)] for digit in word_id) for word_id in word_ids
    )


EDGE_CASE_TEXTS = [
    None,
    None,
    "",
    " \t\n\v\f\r ",
    "one",
    "One ",
    "  \x1c\x85",
    "\x00 nul \U0001f600 é K İ ſ",
    "<s> </s> <unk> <|endoftext|> ▁▁",
    "a" * 700,
    "ab " * 400,
    generate_text(99, 30_000),
]


def make_corpus(
    spark: SparkSession, texts: Iterable[str | None] | Mapping
) -> DataFrame:
    """Build a multi-partition corpus with conflicting columns. IDs start at 0 by default."""
    rows = texts.items() if isinstance(texts, Mapping) else enumerate(texts)
    return add_conflicting_columns(table(spark, "doc_id BIGINT, text STRING", rows))


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.repartition(3).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, F.lit("clash"))
    )


def collect_by_id(df: DataFrame, *columns: str) -> dict:
    """Collect `columns` (default: all others) keyed by the first column, which must be unique."""
    rows = df.collect()
    rows_by_id = {
        row[0]: tuple(row[name] for name in columns or df.columns[1:]) for row in rows
    }
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def find_connected_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    parent = {id: id for id in ids}

    def find_root(id: int) -> int:
        while parent[id] != id:
            id = parent[id]
        return id

    for a, b in edges:
        low, high = sorted((find_root(a), find_root(b)))
        parent[high] = low
    return {id: find_root(id) for id in parent}
