"""DuckDB SQL subqueries that parse the text formats, shared by the other ``*_sql`` modules."""

from matinee.schemas import MOVIE_TEXT_FIELDS


def trim_blanks(text: str) -> str:
    return rf"regexp_replace({text}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def parse_integer(text: str) -> str:
    return f"CASE WHEN regexp_full_match({text}, '[+-]?[0-9]+') THEN try_cast({text} AS BIGINT) END"


def parse_decimal(text: str) -> str:
    pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    value = f"try_cast({trim_blanks(text)} AS DOUBLE)"
    is_valid = (
        f"regexp_full_match({trim_blanks(text)}, '{pattern}') AND isfinite({value})"
    )
    return f"CASE WHEN {is_valid} THEN {value} END"


def rejection_reason(text: str, n_fields: int, *numeric_cols: str) -> str:
    """Build a SQL expression for a parsed line's rejection reason, which is null if it is valid."""
    null_checks = " ".join(
        f"WHEN {name} IS NULL THEN 'bad_{name}'" for name in numeric_cols
    )
    return f"""CASE WHEN coalesce({trim_blanks(text)}, '') = '' THEN 'blank'
WHEN len(f) < {n_fields} THEN 'too_few_fields' {null_checks} END"""


def _fields(table: str, text: str, separator: str, **parsers) -> str:
    columns = (
        f"{parse(f'f[{i}]')} AS {name}"
        for i, (name, parse) in enumerate(parsers.items(), 1)
    )
    split_query = f"SELECT *, string_split({text}, '{separator}') AS f FROM {table}"
    return f"(SELECT *, {', '.join(columns)} FROM ({split_query}))"


def _select_valid_rows(parsed: str, *raw_cols: str) -> str:
    projection = f"SELECT * EXCLUDE (f, {', '.join(raw_cols)}) FROM {parsed}"
    return f"(SELECT * FROM ({projection}) WHERE COLUMNS(*) IS NOT NULL)"


_MOVIE_PARSERS = {"mid": parse_integer, **dict.fromkeys(MOVIE_TEXT_FIELDS, trim_blanks)}
_RATING_PARSERS = {
    "uid": parse_integer,
    "mid": parse_integer,
    "score": parse_decimal,
    "ts": parse_integer,
}
_TAG_PARSERS = {
    "uid": parse_integer,
    "mid": parse_integer,
    "tag": trim_blanks,
    "ts": parse_integer,
}

PARSED_MOVIES = _fields("movie_lines", "raw_line", "^", **_MOVIE_PARSERS)
PARSED_RATINGS = _fields("rating_lines", "raw_line", ",", **_RATING_PARSERS)
PARSED_TAGS = _fields("tag_lines", "raw_line", ",", **_TAG_PARSERS)
PARSED_MESSAGES = _fields("rating_messages", "payload", "|", **_RATING_PARSERS)

DELIVERED_MOVIES = _select_valid_rows(PARSED_MOVIES, "raw_line")
DELIVERED_RATINGS = _select_valid_rows(PARSED_RATINGS, "raw_line")
DELIVERED_TAGS = _select_valid_rows(PARSED_TAGS, "raw_line")

LATEST_DELIVERED_MOVIES = f"""(
SELECT * EXCLUDE (line_no) FROM {DELIVERED_MOVIES}
QUALIFY line_no = max(line_no) OVER (PARTITION BY mid))"""

EVENTS = _select_valid_rows(PARSED_MESSAGES, "payload", "arrived_at")

USER_LISTS = """(
SELECT try_cast(list_key[5:] AS BIGINT) AS uid, entries[1:20] AS entries FROM recent_lists
WHERE regexp_full_match(list_key, 'uid:(0|-?[1-9][0-9]*)') AND uid IS NOT NULL)"""

RECENT_LIST_RATINGS = f"""(
SELECT uid, pos::INT AS pos, {parse_integer(trim_blanks("f[1]"))} AS mid, {parse_decimal("f[2]")} AS score
FROM (SELECT uid, generate_subscripts(entries, 1) AS pos, string_split(unnest(entries), ':') AS f
      FROM {USER_LISTS})
WHERE mid IS NOT NULL AND score IS NOT NULL)"""

YEAR_MONTH = """CASE WHEN ts >= -62135596800 AND ts < 253402300800
THEN strftime(make_timestamp(ts * 1000000), '%Y%m') END"""
