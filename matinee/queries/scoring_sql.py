"""Reference DuckDB SQL for :mod:`matinee.queries.scoring`, using brute force over all pairs."""

from matinee.queries.formats_sql import EVENTS
from matinee.queries.realtime_sql import REALTIME_RECS_BACKFILL


def _select_valid_factors(table: str) -> str:
    return f"""(
SELECT * FROM {table}
WHERE len(features) = 50 AND len(list_filter(features, lambda x: isfinite(x))) = 50)"""


def ranked_neighbours(similarities: str) -> str:
    """Build SQL that ranks each movie's ``(mid, other_mid, score)`` rows scoring above 0.6."""
    return f"""
SELECT mid, other_mid,
       row_number() OVER (PARTITION BY mid ORDER BY round(score, 9) DESC, other_mid)::INT AS pos,
       score
FROM {similarities} WHERE score > 0.6"""


def top_neighbours(similarities: str) -> str:
    return f"SELECT mid, pos, other_mid, score FROM ({ranked_neighbours(similarities)}) WHERE pos <= 20"


def _top_predictions(predictions: str) -> str:
    return f"""
SELECT uid, row_number() OVER (PARTITION BY uid ORDER BY round(score, 9) DESC, mid)::INT AS pos,
       mid, score
FROM {predictions} WHERE score > 0
QUALIFY pos <= 20"""


_VECTORS = f"""
WITH u AS MATERIALIZED {_select_valid_factors("user_factors")}, m AS MATERIALIZED {_select_valid_factors("movie_factors")}"""

_PREDICTIONS = f"""({_VECTORS}
SELECT uid, mid, list_dot_product(u.features, m.features) AS score FROM u, m)"""

_COSINES = f"""(
WITH m AS MATERIALIZED (
    SELECT * FROM {_select_valid_factors("movie_factors")} WHERE list_min(features) < 0 OR list_max(features) > 0)
SELECT a.mid, b.mid AS other_mid, list_cosine_similarity(a.features, b.features) AS score
FROM m a JOIN m b ON a.mid <> b.mid)"""

PREDICT_RATINGS = f"""{_VECTORS}
SELECT uid, mid, score, list_dot_product(u.features, m.features) AS prediction
FROM ratings JOIN u USING (uid) JOIN m USING (mid) WHERE isfinite(score)"""

PREDICTION_ERROR = f"""
SELECT count(*) AS n_scored, (SELECT count(*) FROM ratings) - count(*) AS n_skipped,
       avg((score - prediction) ** 2) AS mse, sqrt(mse) AS rmse
FROM ({PREDICT_RATINGS})"""

USER_RECS = _top_predictions(_PREDICTIONS)

UNSEEN_USER_RECS = _top_predictions(
    f"(FROM {_PREDICTIONS} ANTI JOIN ratings USING (uid, mid))"
)

MOVIE_RECS = ranked_neighbours(_COSINES)

MOVIE_TOP_NEIGHBOURS = top_neighbours(_COSINES)

RECOMMENDER_COMPARISON_JOB = f"""
WITH targets AS MATERIALIZED (
    SELECT DISTINCT uid, mid FROM {EVENTS} ANTI JOIN ratings USING (uid, mid) WHERE score > 3),
judged AS (SELECT uid, count(*) AS n_targets FROM targets GROUP BY uid),
popular AS (
    SELECT uid, row_number() OVER (PARTITION BY uid ORDER BY n DESC, mid) AS pos, mid
    FROM (FROM judged, (SELECT mid, count(*) AS n FROM ratings GROUP BY mid))
    ANTI JOIN ratings USING (uid, mid) QUALIFY pos <= 20),
listed AS (
    SELECT 'model' AS recommender, uid, pos, mid FROM ({UNSEEN_USER_RECS})
    UNION ALL SELECT 'popular', uid, pos, mid FROM popular
    UNION ALL SELECT 'realtime', uid, pos, mid FROM ({REALTIME_RECS_BACKFILL}) WHERE pos > 0)
SELECT recommender, uid, count(pos)::INT AS n_listed, n_targets, count(hit)::INT AS n_hits,
       n_hits / 20 AS precision_at_20, n_hits / n_targets AS recall_at_20,
       coalesce(sum(hit / log2(pos + 1)), 0)
       / list_sum([1 / log2(place + 2) FOR place IN range(least(20, n_targets))]) AS ndcg_at_20
FROM (SELECT *, unnest(['model', 'popular', 'realtime']) AS recommender FROM judged)
LEFT JOIN listed USING (recommender, uid)
LEFT JOIN (SELECT *, 1 AS hit FROM targets) USING (uid, mid)
GROUP BY recommender, uid, n_targets"""

RECOMMENDER_COMPARISON_REPORT = f"""
SELECT recommender, count(*) AS n_users, avg(COLUMNS('_at_20'))
FROM ({RECOMMENDER_COMPARISON_JOB}) GROUP BY recommender"""
