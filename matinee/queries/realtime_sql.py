"""Reference DuckDB SQL for :mod:`matinee.queries.realtime`."""

from matinee.queries.formats_sql import EVENTS, RECENT_LIST_RATINGS, USER_LISTS

RECENT_RATINGS = """
SELECT uid,
       row_number() OVER (PARTITION BY uid ORDER BY ts DESC NULLS LAST, mid DESC, score DESC)::INT
       AS pos,
       mid, score, ts
FROM ratings WHERE isfinite(score)
QUALIFY pos <= 20"""

PARSE_RECENT_LISTS = f"SELECT * FROM {RECENT_LIST_RATINGS}"

_VALID_NEIGHBOUR_ENTRIES = """(
SELECT mid, place, entry.mid AS other_mid, entry.score
FROM (SELECT mid, unnest(recs) AS entry, generate_subscripts(recs, 1) AS place
      FROM movie_neighbours)
WHERE entry.mid IS NOT NULL AND isfinite(entry.score))"""

NEIGHBOUR_EDGES = f"""
SELECT mid, other_mid, arg_max(score, place) AS sim FROM {_VALID_NEIGHBOUR_ENTRIES} GROUP BY ALL"""

REPLACE_STORED_LISTS = f"""
SELECT mid, row_number() OVER (PARTITION BY mid ORDER BY place)::INT AS pos, other_mid, score
FROM {_VALID_NEIGHBOUR_ENTRIES} WHERE score > 0.7"""

_ALREADY_RATED = "EXISTS (FROM ratings r WHERE r.uid = t.uid AND r.mid = e.other_mid)"


def build_scoring_ctes(
    trigger_events: str,
    recent_ratings: str = RECENT_LIST_RATINGS,
    edges: str = NEIGHBOUR_EDGES,
    also_seen: str = "false",
    recents_key: str = "uid",
    closeness: str = "sim",
) -> str:
    """Build the ``candidates``, ``scores`` and ``places`` CTEs for the given trigger events."""
    return f"""
WITH recents AS MATERIALIZED {recent_ratings},
triggers AS MATERIALIZED (SELECT seq, uid, mid FROM {trigger_events}),
edges AS MATERIALIZED ({edges}),
candidates AS MATERIALIZED (
    SELECT seq,
           row_number() OVER (PARTITION BY seq, uid ORDER BY {closeness} DESC, other_mid)::INT
           AS pos,
           uid, other_mid AS mid, sim
    FROM triggers t JOIN edges e USING (mid) WHERE NOT {_ALREADY_RATED} AND NOT {also_seen}
    QUALIFY pos <= 20),
scores AS (
    SELECT c.seq, c.uid, c.mid,
           count(*) FILTER (r.score > 3)::INT AS n_up,
           count(*) FILTER (r.score <= 3)::INT AS n_down,
           avg(e.sim * r.score) AS base,
           log10(greatest(n_up, 1)) - log10(greatest(n_down, 1)) AS boost
    FROM candidates c JOIN recents r USING ({recents_key})
    JOIN edges e ON e.mid = c.mid AND e.other_mid = r.mid AND e.sim > 0.7
    GROUP BY c.seq, c.uid, c.mid),
places AS (
    SELECT seq, uid, s.mid, base + boost AS score,
           count(s.mid) OVER (PARTITION BY seq, uid ORDER BY round(score, 9) DESC, s.mid)::INT
           AS pos
    FROM triggers LEFT JOIN scores s USING (seq, uid))"""


_LATEST_STORED_RATINGS = "(SELECT uid AS seq, uid, mid FROM recents WHERE pos = 1)"

_RECENTS_AT_EACH_EVENT = f"""(
WITH numbered AS (SELECT *, row_number() OVER (PARTITION BY uid ORDER BY seq) AS n FROM {EVENTS})
SELECT seq, mid, score
FROM (SELECT seq, uid, unnest(range(n - 19, n + 1)) AS n FROM numbered)
JOIN (SELECT uid, n, mid, score FROM numbered
      UNION ALL SELECT uid, 1 - pos, mid, score FROM ({RECENT_RATINGS})) USING (uid, n))"""

_RATED_AS_OF_EVENT = """EXISTS (
FROM triggers m WHERE m.uid = t.uid AND m.mid = e.other_mid AND m.seq <= t.seq)"""

SIMILARITY_LOOKUP = f"""
SELECT seq, pos, m.mid, r.mid AS other_mid, coalesce(sim, 0) AS sim
FROM {EVENTS} m JOIN {RECENT_LIST_RATINGS} r USING (uid)
LEFT JOIN ({NEIGHBOUR_EDGES}) e ON e.mid = m.mid AND e.other_mid = r.mid"""

CANDIDATE_MOVIES = f"{build_scoring_ctes(EVENTS)} SELECT * FROM candidates"

CANDIDATE_SCORE_BREAKDOWN = f"""{build_scoring_ctes(EVENTS)}
SELECT seq, mid, n_up, n_down, base, boost, base + boost AS score FROM scores"""

REALTIME_RECS_BACKFILL = f"""{build_scoring_ctes(_LATEST_STORED_RATINGS, f"({RECENT_RATINGS})")}
SELECT uid, pos, mid, score FROM places"""

REALTIME_RECS_REPLAY = f"""
{build_scoring_ctes(EVENTS, _RECENTS_AT_EACH_EVENT, also_seen=_RATED_AS_OF_EVENT, recents_key="seq")}
SELECT seq, pos, uid, mid, score FROM places"""

UPSERT_USER_RECS = f"""
WITH updates AS (
    SELECT uid, max(seq) AS last_seq, arg_max(mid, seq) AS mid FROM {EVENTS} GROUP BY uid),
listed AS (
    SELECT uid, row_number() OVER (PARTITION BY uid ORDER BY pos)::INT AS pos, mid, score
    FROM {RECENT_LIST_RATINGS} ANTI JOIN updates USING (uid)
    UNION ALL
    SELECT uid, row_number() OVER (PARTITION BY uid ORDER BY sim DESC, other_mid)::INT AS pos,
           other_mid, sim
    FROM updates JOIN ({NEIGHBOUR_EDGES}) USING (mid) QUALIFY pos <= 20)
SELECT uid, coalesce(pos, 0) AS pos, listed.mid, score, last_seq
FROM (SELECT uid FROM {USER_LISTS} UNION SELECT uid FROM updates)
LEFT JOIN listed USING (uid) LEFT JOIN updates USING (uid)"""
