"""Reference DuckDB SQL computing each final table of :mod:`matinee.queries.streams` in batch."""

from matinee.queries.content_sql import CONTENT_MOVIE_RECS
from matinee.queries.formats_sql import EVENTS, PARSED_MESSAGES, rejection_reason
from matinee.queries.realtime_sql import NEIGHBOUR_EDGES, build_scoring_ctes
from matinee.queries.scoring_sql import MOVIE_RECS
from matinee.queries.statistics_sql import top_movies_per_genre, counts_per_month

_LATEST_EVENTS_BY_SEQ = (
    f"(FROM {EVENTS} QUALIFY seq = max(seq) OVER (PARTITION BY uid))"
)

_ALL_RATINGS = f"(FROM {EVENTS} UNION ALL BY NAME FROM ratings)"

_SELECT_RECS = "SELECT uid, pos, mid, score FROM places"


def _recs_from_neighbours(neighbours: str) -> str:
    edges = f"SELECT mid, other_mid, score AS sim FROM ({neighbours})"
    return f"{build_scoring_ctes(_LATEST_EVENTS_BY_SEQ, edges=edges, closeness='round(sim, 9)')} {_SELECT_RECS}"


REALTIME_RECOMMENDER_JOB = f"{build_scoring_ctes(_LATEST_EVENTS_BY_SEQ)} {_SELECT_RECS}"

FACTORS_TO_STREAM_RECS = _recs_from_neighbours(MOVIE_RECS)

CONTENT_TO_STREAM_RECS = _recs_from_neighbours(CONTENT_MOVIE_RECS)

STREAM_PARSE_EVENTS = f"SELECT * FROM {EVENTS}"

STREAM_REJECTED_MESSAGES = f"""
SELECT seq, {rejection_reason("payload", 4, "uid", "mid", "score", "ts")} AS reason, payload
FROM {PARSED_MESSAGES} WHERE reason IS NOT NULL"""

STREAM_JOIN_NEIGHBOURS = f"""
SELECT seq, other_mid, uid, mid, sim FROM {EVENTS} JOIN ({NEIGHBOUR_EDGES}) USING (mid)"""

STREAM_RECENT_RATINGS = f"""
SELECT uid, row_number() OVER (PARTITION BY uid ORDER BY ts DESC, seq DESC)::INT AS pos,
       mid, score, ts, seq
FROM {EVENTS} QUALIFY pos <= 20"""

_LATEST_EVENTS_BY_TS = (
    f"(SELECT seq, uid, mid FROM ({STREAM_RECENT_RATINGS}) WHERE pos = 1)"
)

_COMBINED_RECENT_RATINGS = f"""(
FROM {_ALL_RATINGS} WHERE isfinite(score)
QUALIFY row_number() OVER (
    PARTITION BY uid
    ORDER BY ts DESC NULLS LAST, seq DESC NULLS LAST, mid DESC, score DESC) <= 20)"""

_RATED_IN_STREAM = (
    f"EXISTS (FROM {EVENTS} m WHERE m.uid = t.uid AND m.mid = e.other_mid)"
)

STREAM_RECS_WITH_HISTORY = f"""
{build_scoring_ctes(_LATEST_EVENTS_BY_TS, _COMBINED_RECENT_RATINGS, also_seen=_RATED_IN_STREAM)} {_SELECT_RECS}"""

STREAM_USER_HISTORY = f"""
SELECT uid, mid, count(*) - count(seq) AS n_stored, count(seq) AS n_streamed
FROM {_ALL_RATINGS} WHERE uid IN (SELECT uid FROM {EVENTS}) GROUP BY uid, mid"""

STREAM_MOVIE_STATISTICS = f"""
SELECT mid, count(*) AS n_ratings, avg(score) FILTER (isfinite(score)) AS avg_score
FROM {_ALL_RATINGS} GROUP BY mid"""

STREAM_MONTHLY_COUNTS = counts_per_month(EVENTS)

STREAM_GENRE_TOP_MOVIES = f"""
SELECT * EXCLUDE (title) FROM ({top_movies_per_genre("movies", _ALL_RATINGS)})"""
