"""Reference DuckDB SQL for :mod:`matinee.queries.content`."""

from matinee.queries.formats_sql import LATEST_DELIVERED_MOVIES, trim_blanks
from matinee.queries.scoring_sql import ranked_neighbours, top_neighbours


def _tokens(movies: str) -> str:
    return rf"""(
SELECT mid, generate_subscripts(words, 1)::INT AS pos, unnest(words) AS token
FROM (SELECT mid, regexp_replace(lower(genres), '[| \x09-\x0d]+$', '') AS body,
             regexp_split_to_array(body, '[| \x09-\x0d]') AS words
      FROM {movies} WHERE genres = '' OR body <> ''))"""


def _multiply_uint32(value: str, factor: int) -> str:
    return f"(({value})::HUGEINT * {factor} % {2**32})"


def _rotate_left(value: str, bits: int) -> str:
    return f"((({value})::HUGEINT * {2**32 + 1} >> {32 - bits}) % {2**32})"


def _murmur3_mix_word(index: str) -> str:
    """Build SQL that applies 32-bit MurmurHash3 mixing to four little-endian bytes of a token."""
    byte_terms = (
        f"coalesce(bytes[4 * ({index})::INT + {i + 1}], 0) * {256**i}" for i in range(4)
    )
    return _multiply_uint32(
        _rotate_left(_multiply_uint32(" + ".join(byte_terms), 0xCC9E2D51), 15),
        0x1B873593,
    )


def _hash_tokens(movies: str) -> str:
    """Build SQL that buckets each token by its signed MurmurHash3 (x86, seed 42) modulo 50."""
    mixed = _rotate_left(f"xor(h, {_murmur3_mix_word('i')})", 13)
    return f"""(
WITH words AS {_tokens(movies)},
encoded AS (
    SELECT DISTINCT token, strlen(token) AS n,
           list_transform(regexp_extract_all(hex(token), '..'), lambda b: ('0x' || b)::BIGINT)
           AS bytes
    FROM words),
body AS MATERIALIZED (
    SELECT *, list_reduce(range(n // 4)::HUGEINT[],
                          lambda h, i: ({mixed} * 5 + {0xE6546B64}) % {2**32}, 42::HUGEINT) AS h0
    FROM encoded),
hashed AS (
    SELECT token, xor(xor(h0, {_murmur3_mix_word("n // 4")}), n) AS h1,
           {_multiply_uint32("xor(h1, h1 >> 16)", 0x85EBCA6B)} AS h2,
           {_multiply_uint32("xor(h2, h2 >> 13)", 0xC2B2AE35)} AS h3,
           xor(h3, h3 >> 16) - (h3 >> 31) * {2**32} AS signed
    FROM body)
SELECT mid, token, ((signed % 50 + 50) % 50)::INT AS bucket FROM words JOIN hashed USING (token))"""


GENRE_TOKENS = f"SELECT * FROM {_tokens('movies')}"

GENRE_IDF_WEIGHTS = f"""
SELECT bucket::INT AS bucket, count(DISTINCT mid) AS df,
       ln((SELECT count(*) + 1 FROM movies) / (count(DISTINCT mid) + 1)) AS idf,
       count(DISTINCT token) AS n_tokens, string_agg(DISTINCT token, '|' ORDER BY token) AS tokens
FROM range(50) buckets(bucket) LEFT JOIN {_hash_tokens("movies")} USING (bucket)
GROUP BY bucket"""


def _tfidf_weights(movies: str) -> str:
    return f"""
SELECT mid, bucket, count(*)::INT AS tf, count(*) * idf AS weight
FROM {_hash_tokens(movies)} JOIN ({GENRE_IDF_WEIGHTS}) USING (bucket)
GROUP BY mid, bucket, idf"""


def _sparse_cosines(weights: str, feature_col: str) -> str:
    return f"""(
WITH unit AS MATERIALIZED (
    SELECT mid, {feature_col}, weight / sqrt(sum(weight ** 2) OVER (PARTITION BY mid)) AS w
    FROM ({weights}) WHERE weight > 0)
SELECT a.mid, b.mid AS other_mid, sum(a.w * b.w) AS score
FROM unit a JOIN unit b USING ({feature_col}) WHERE a.mid <> b.mid GROUP BY ALL)"""


_TAG_WEIGHTS = f"""
SELECT mid, term,
       count(*) * ln((SELECT count(*) + 1 FROM movies) / (count(*) OVER (PARTITION BY term) + 1))
       AS weight
FROM (SELECT mid, lower({trim_blanks("tag")}) AS term FROM tags SEMI JOIN movies USING (mid))
WHERE term <> '' GROUP BY mid, term"""

CONTENT_FEATURES_JOB = _tfidf_weights("movies")

CONTENT_FEATURES_NEW_MOVIES = _tfidf_weights(
    f"(FROM {LATEST_DELIVERED_MOVIES} ANTI JOIN movies USING (mid))"
)

CONTENT_MOVIE_RECS = ranked_neighbours(_sparse_cosines(CONTENT_FEATURES_JOB, "bucket"))

CONTENT_TOP_NEIGHBOURS = top_neighbours(_sparse_cosines(CONTENT_FEATURES_JOB, "bucket"))

TAG_CONTENT_NEIGHBOURS = top_neighbours(_sparse_cosines(_TAG_WEIGHTS, "term"))
