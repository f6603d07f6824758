"""Explicit schemas for all tables. Schemas are never inferred from the data.

``uid`` is a user ID, ``mid`` a movie ID and ``ts`` an event time in epoch seconds.
"""

MOVIE_TEXT_FIELDS = (
    "title",
    "descri",
    "timelong",
    "issue",
    "shoot",
    "lang",
    "genres",
    "actors",
    "directors",
)

MOVIE = "mid BIGINT, " + ", ".join(f"{name} STRING" for name in MOVIE_TEXT_FIELDS)
RATING = "uid BIGINT, mid BIGINT, score DOUBLE, ts BIGINT"
TAG = "uid BIGINT, mid BIGINT, tag STRING, ts BIGINT"
LINE = "line_no BIGINT, raw_line STRING"
# Columns that order a topic's records across partitions.
ARRIVAL = "arrived_at TIMESTAMP_NTZ, topic_partition INT, topic_offset BIGINT"
RANKING_METRICS = "precision_at_20 DOUBLE, recall_at_20 DOUBLE, ndcg_at_20 DOUBLE"

# A ranked list of movies, best first. All recommenders share this nested type.
RECS = "ARRAY<STRUCT<mid: BIGINT, score: DOUBLE>>"

TABLES = {
    # Raw text input and the results of parsing it.
    "movie_lines": LINE,
    "rating_lines": LINE,
    "tag_lines": LINE,
    "delivered_movies": f"line_no BIGINT, {MOVIE}",
    "delivered_ratings": f"line_no BIGINT, {RATING}",
    "delivered_tags": f"line_no BIGINT, {TAG}",
    "rejected_lines": "source STRING, line_no BIGINT, reason STRING, raw_line STRING",
    "load_report": "source STRING, accepted BIGINT, rejected BIGINT",
    # Base tables.
    "movies": MOVIE,
    "ratings": RATING,
    "ratings_by_movie": RATING,
    "tags": TAG,
    "tags_by_movie": TAG,
    "search_documents": f"{MOVIE}, tags STRING",
    # Statistics.
    "rating_counts": "mid BIGINT, n_ratings BIGINT",
    "monthly_rating_counts": "yearmonth STRING, mid BIGINT, n_ratings BIGINT",
    "average_scores": "mid BIGINT, avg_score DOUBLE",
    "genre_top_movies": f"genre STRING, recs {RECS}",
    # Models and the recommendations derived from them.
    "user_factors": "uid BIGINT, n_ratings BIGINT, features ARRAY<DOUBLE>",
    "movie_factors": "mid BIGINT, n_ratings BIGINT, features ARRAY<DOUBLE>",
    "tuning_report": (
        "n_factors INT, reg DOUBLE, n_train BIGINT, n_test BIGINT, n_scored BIGINT,"
        " rmse DOUBLE, baseline_rmse DOUBLE, is_best BOOLEAN"
    ),
    "user_recs": f"uid BIGINT, recs {RECS}",
    "movie_neighbours": f"mid BIGINT, recs {RECS}",
    "genre_weights": "bucket INT, df BIGINT, idf DOUBLE",
    "content_features": "mid BIGINT, tf ARRAY<INT>, features ARRAY<DOUBLE>",
    "content_neighbours": f"mid BIGINT, recs {RECS}",
    "comparison_by_user": (
        "recommender STRING, uid BIGINT, n_listed INT, n_targets BIGINT, n_hits INT,"
        f" {RANKING_METRICS}"
    ),
    "comparison_report": f"recommender STRING, n_users BIGINT, {RANKING_METRICS}",
    # Streaming job inputs.
    "rating_messages": "seq BIGINT, arrived_at TIMESTAMP_NTZ, payload STRING",
    "topic_records": f"{ARRIVAL}, payload STRING",
    "recent_lists": "list_key STRING, entries ARRAY<STRING>",
}
