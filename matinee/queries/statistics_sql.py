"""Reference DuckDB SQL for :mod:`matinee.queries.statistics`."""

from matinee.operators.catalogue import GENRES
from matinee.queries.formats_sql import (
    DELIVERED_RATINGS,
    LATEST_DELIVERED_MOVIES,
    YEAR_MONTH,
)


def _average_scores(ratings: str) -> str:
    return f"SELECT mid, avg(score) AS avg_score FROM {ratings} WHERE isfinite(score) GROUP BY mid"


def _genre_matches(movies: str) -> str:
    return f"""
SELECT genre, mid, title FROM (SELECT *, unnest({list(GENRES)}) AS genre FROM {movies})
WHERE contains(lower(genres), lower(genre))"""


def top_movies_per_genre(movies: str, ratings: str) -> str:
    return f"""
SELECT genre, row_number() OVER (PARTITION BY genre ORDER BY avg_score DESC, mid)::INT AS pos,
       mid, title, avg_score AS score
FROM ({_genre_matches(movies)}) JOIN ({_average_scores(ratings)}) USING (mid)
QUALIFY pos <= 10"""


def counts_per_month(ratings: str) -> str:
    return f"""
SELECT {YEAR_MONTH} AS yearmonth, mid, count(*) AS n_ratings
FROM {ratings} WHERE yearmonth IS NOT NULL GROUP BY ALL"""


RATING_COUNTS = "SELECT mid, count(*) AS n_ratings FROM ratings GROUP BY mid"

MONTHLY_RATING_COUNTS = counts_per_month("ratings")

AVERAGE_SCORES = _average_scores("ratings")

GENRE_MATCHES = _genre_matches("movies")

GENRE_TOP_MOVIES = (
    f"SELECT * EXCLUDE (title) FROM ({top_movies_per_genre('movies', 'ratings')})"
)

FILES_TO_GENRE_TOP_MOVIES = top_movies_per_genre(
    LATEST_DELIVERED_MOVIES, DELIVERED_RATINGS
)

STATISTICS_JOB = f"""
SELECT 'genre_top' AS result, genre AS label, mid, NULL::BIGINT AS n, score, pos
FROM ({GENRE_TOP_MOVIES})
UNION ALL SELECT 'counts', '', mid, n_ratings, NULL, NULL FROM ({RATING_COUNTS})
UNION ALL SELECT 'monthly', yearmonth, mid, n_ratings, NULL, NULL FROM ({MONTHLY_RATING_COUNTS})
UNION ALL SELECT 'averages', '', mid, NULL, avg_score, NULL FROM ({AVERAGE_SCORES})"""

MOVIES_WITH_SCORE = f"SELECT * FROM movies JOIN ({AVERAGE_SCORES}) USING (mid)"

USER_SCORE_TOTALS = """
SELECT uid, coalesce(sum(score) FILTER (isfinite(score)), 0) AS score_sum,
       count(*) FILTER (isfinite(score)) AS n_scores
FROM ratings GROUP BY uid"""

SQL_RATINGS_BY_MONTH = f"SELECT mid, score, {YEAR_MONTH} AS yearmonth FROM ratings"

MONTHLY_TOP_MOVIES = f"""
SELECT yearmonth,
       row_number() OVER (PARTITION BY yearmonth ORDER BY n_ratings DESC, mid)::INT AS pos,
       mid, n_ratings, title
FROM ({MONTHLY_RATING_COUNTS}) LEFT JOIN movies USING (mid)
QUALIFY pos <= 10"""

RATED_IDS = "SELECT 'user' AS side, uid AS id FROM ratings UNION SELECT 'movie', mid FROM ratings"
