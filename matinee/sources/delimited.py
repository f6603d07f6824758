"""Parsers for headerless, unquoted delimited text: input files, topic messages and list entries."""

import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.functions.text import parse_decimal, parse_integer, trim_whitespace
from matinee.schemas import MOVIE_TEXT_FIELDS

MAX_RECENT_RATINGS = 20
USER_KEY_PREFIX = "uid:"


@dataclass(frozen=True)
class LineFormat:
    """A separator and ordered fields, each with a parser that returns null for invalid input."""

    separator: str
    fields: Mapping[str, Callable[[Column], Column]]


MOVIE_FORMAT = LineFormat(
    "^", {"mid": parse_integer, **dict.fromkeys(MOVIE_TEXT_FIELDS, trim_whitespace)}
)
RATING_FORMAT = LineFormat(
    ",",
    {
        "uid": parse_integer,
        "mid": parse_integer,
        "score": parse_decimal,
        "ts": parse_integer,
    },
)
TAG_FORMAT = LineFormat(
    ",",
    {
        "uid": parse_integer,
        "mid": parse_integer,
        "tag": trim_whitespace,
        "ts": parse_integer,
    },
)
MESSAGE_FORMAT = LineFormat("|", RATING_FORMAT.fields)
_LIST_ENTRY_FORMAT = LineFormat(
    ":",
    {"mid": lambda text: parse_integer(trim_whitespace(text)), "score": parse_decimal},
)


def parse(
    lines: DataFrame, line_format: LineFormat, text_col: str = "raw_line"
) -> DataFrame:
    """Parse each line into typed columns and add a rejection ``reason``, which is null if valid.

    The reason is the first match among ``blank``, ``too_few_fields`` and ``bad_<field>``.
    Extra trailing fields are ignored.
    """
    n_fields = len(line_format.fields)
    parts = F.col("_parts")
    fields = [
        parser(F.get(parts, index)).alias(name)
        for index, (name, parser) in enumerate(line_format.fields.items())
    ]
    short_line_reason = F.when(
        trim_whitespace(text_col) != "", "too_few_fields"
    ).otherwise("blank")
    reason = F.when(F.get(parts, n_fields - 1).isNull(), short_line_reason)
    for name in line_format.fields:
        reason = reason.when(F.isnull(name), f"bad_{name}")
    return (
        lines.withColumn(
            "_parts", F.split(text_col, re.escape(line_format.separator), n_fields + 1)
        )
        # The generator blocks predicate pushdown; each pushed filter would re-parse the line.
        .select("*", F.inline(F.array(F.struct(*fields)))).select(
            *lines.columns, *line_format.fields, reason.alias("reason")
        )
    )


def filter_valid_rows(parsed: DataFrame, text_col: str = "raw_line") -> DataFrame:
    """Keep the valid rows from :func:`parse` and drop the raw text and ``reason`` columns."""
    return parsed.filter("reason IS NULL").drop(text_col, "reason")


def parse_messages(
    messages: DataFrame, order_cols: Sequence[str] = ("seq",)
) -> DataFrame:
    """Parse ``uid|mid|score|ts`` payloads, keeping malformed rows with their rejection reason."""
    return parse(messages.select(*order_cols, "payload"), MESSAGE_FORMAT, "payload")


def rating_events(
    messages: DataFrame, order_cols: Sequence[str] = ("seq",)
) -> DataFrame:
    """The well-formed messages of a table or stream, as ``(*order, uid, mid, score, ts)``."""
    return filter_valid_rows(parse_messages(messages, order_cols), "payload")


def parse_user_lists(recent_lists: DataFrame) -> DataFrame:
    """Return ``(uid, entries)`` for list store snapshot rows whose key is exactly ``uid:<id>``."""
    return (
        recent_lists.withColumn(
            "uid", F.substring_index("list_key", ":", -1).try_cast("bigint")
        )
        .filter(f"list_key = concat('{USER_KEY_PREFIX}', string(uid))")
        .select("uid", "entries")
    )


def parse_list_ratings(
    user_lists: DataFrame, limit: int = MAX_RECENT_RATINGS
) -> DataFrame:
    """Parse each user's first ``limit`` entries as ``mid:score``, dropping malformed ones.

    Takes the output of :func:`parse_user_lists` and returns ``(uid, pos, mid, score)``, where
    ``pos`` is the 1-based position in the stored list.
    """
    entries = user_lists.selectExpr(
        "uid", f"posexplode(slice(entries, 1, {limit})) AS (place, entry)"
    )
    indexed_entries = entries.selectExpr("uid", "place + 1 AS pos", "entry")
    return filter_valid_rows(
        parse(indexed_entries, _LIST_ENTRY_FORMAT, "entry"), "entry"
    )
