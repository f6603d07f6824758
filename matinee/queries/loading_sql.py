"""Reference DuckDB SQL for :mod:`matinee.queries.loading`."""

from matinee.queries.formats_sql import (
    DELIVERED_MOVIES,
    DELIVERED_RATINGS,
    DELIVERED_TAGS,
    LATEST_DELIVERED_MOVIES,
    PARSED_MOVIES,
    PARSED_RATINGS,
    PARSED_TAGS,
    rejection_reason,
)


def _concat_tags(tags: str) -> str:
    concat_expr = "coalesce(string_agg(DISTINCT tag, '|' ORDER BY tag), '')"
    return f"SELECT mid, {concat_expr} AS tags FROM {tags} GROUP BY mid"


def _validate_lines(source: str, parsed: str, n_fields: int, *numeric_cols: str) -> str:
    reason = rejection_reason("raw_line", n_fields, *numeric_cols)
    return f"SELECT '{source}' AS source, line_no, {reason} AS reason, raw_line FROM {parsed}"


_VALIDATED_LINES = f"""(
{_validate_lines("movie_lines", PARSED_MOVIES, 10, "mid")} UNION ALL
{_validate_lines("rating_lines", PARSED_RATINGS, 4, "uid", "mid", "score", "ts")} UNION ALL
{_validate_lines("tag_lines", PARSED_TAGS, 4, "uid", "mid", "ts")})"""

LOAD_JOB = f"""
SELECT * FROM {LATEST_DELIVERED_MOVIES} LEFT JOIN ({_concat_tags(DELIVERED_TAGS)}) USING (mid)"""

LOAD_MOVIES = f"SELECT * FROM {DELIVERED_MOVIES}"

LOAD_RATINGS = f"SELECT * FROM {DELIVERED_RATINGS}"

LOAD_TAGS = f"SELECT * FROM {DELIVERED_TAGS}"

LOAD_REJECTED_LINES = f"SELECT * FROM {_VALIDATED_LINES} WHERE reason IS NOT NULL"

LOAD_REPORT = f"""
SELECT source, count(line_no) - count(reason) AS accepted, count(reason) AS rejected
FROM unnest(['movie_lines', 'rating_lines', 'tag_lines']) files(source)
LEFT JOIN {_VALIDATED_LINES} USING (source) GROUP BY source"""

TAGS_PER_MOVIE = _concat_tags("tags")

MOVIES_WITH_TAGS = f"SELECT * FROM movies LEFT JOIN ({TAGS_PER_MOVIE}) USING (mid)"

SEARCH_DOCUMENTS_EXPORT = MOVIES_WITH_TAGS

LOOKUP_BY_USER = """
SELECT * FROM (
    SELECT 'ratings' AS source, uid, mid, score, NULL AS tag, ts FROM ratings
    UNION ALL SELECT 'tags', uid, mid, NULL, tag, ts FROM tags)
WHERE uid IN (SELECT uid FROM tags GROUP BY uid ORDER BY count(*) DESC, uid LIMIT 20)"""

LOOKUP_BY_MOVIE = """
SELECT * FROM (
    SELECT 'ratings' AS source, mid, uid, score, NULL AS label, ts FROM ratings
    UNION ALL SELECT 'tags', mid, uid, NULL, tag, ts FROM tags
    UNION ALL SELECT 'movies', mid, NULL, NULL, title, NULL FROM movies)
WHERE mid IN (SELECT mid FROM movies ORDER BY mid LIMIT 20)"""

MERGE_MOVIE_DELIVERY = f"""
WITH delivered AS {LATEST_DELIVERED_MOVIES}
SELECT *, if(mid IN (SELECT mid FROM movies), 'updated', 'inserted') AS status FROM delivered
UNION ALL SELECT *, 'kept' FROM movies ANTI JOIN delivered USING (mid)"""

MERGE_DELIVERY_STATISTICS = f"""
SELECT mid, count(*) AS n_ratings, avg(score) FILTER (isfinite(score)) AS avg_score,
       CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated'
            ELSE 'kept' END AS status
FROM (SELECT mid, score, false AS is_new FROM ratings
      UNION ALL SELECT mid, score, true FROM {DELIVERED_RATINGS})
GROUP BY mid"""

STORE_TRANSFER_JOB = """
SELECT source, mid, uid, score, ts, tag, texts, recs FROM (
    SELECT 'movies' AS source, mid,
           [title, descri, timelong, issue, shoot, lang, genres, actors, directors] AS texts
    FROM movies
    UNION ALL BY NAME SELECT 'ratings' AS source, * FROM ratings
    UNION ALL BY NAME SELECT 'tags' AS source, * FROM tags
    UNION ALL BY NAME SELECT 'movie_neighbours' AS source, * FROM movie_neighbours)"""
