"""Small versions of all input tables, in which nearly every row is an edge case.

All data is synthetic, including the deliberately malformed lines and payloads.
"""

import math
from pathlib import Path

import pyarrow.parquet as pq

from matinee.schemas import TABLES
from tests.helpers import arrow_table

NAN, INF = math.nan, math.inf
BIG, LEAST = 2**63 - 1, -(2**63)


def _movie(mid, genres, title="title"):
    return (
        mid,
        title,
        None,
        "",
        " 90 min ",
        "1999",
        "en",
        genres,
        "a|b",
        'say "hi"\\\n',
    )


def _vector(*leading_values):
    return [*map(float, leading_values), *[0.0] * (50 - len(leading_values))]


def _number_lines(*lines):
    return [(3 * index + 1, line) for index, line in enumerate(lines)]


def _recs(*entries):
    return [entry and {"mid": entry[0], "score": entry[1]} for entry in entries]


_RATING_LINES = [
    "uid,mid,score,ts",
    "\ufeff1,1,4.0,10",
    "",
    " \t",
    "1,1,4.0",
    ",,,",
    "1,1,4.0,1260759144",
    "1,1,4.0,1260759144",
    "+007,02,\t4.\x01,-1,extra,",
    "7,3,.5,2147483648",
    "7,1,4E-1,1730628828000",
    "8,4,3,100",
    "8,99,-1,50",
    "9,2,10,-62135596800",
    f"{LEAST},{BIG},3.5,253402300799",
    f"{BIG + 1},1,4.0,10",
    "1, 1,4.0,10",
    "1,1.0,4.0,10",
    "1,١,4.0,10",
    "1,1,NaN,10",
    "1,1,1e999,10",
    "1,1,4d,10",
    "1,1,0x1p2,10",
    "1,1,.,10",
    "1,1,4.0,10 ",
    "1,1,4.0,10\n",
]

ROWS = {
    "movies": [
        _movie(1, "Action|Crime"),
        _movie(2, "action|CRIME", None),
        _movie(3, "Docudrama|Film Noir", ""),
        _movie(4, "Action||Sci-Fi|"),
        _movie(5, ""),
        _movie(6, None),
        _movie(7, "| \t|"),
        _movie(8, "|Comédie|ÉPOPÉE\xa0Short\x0b剧情", "🎬 \x00"),
        _movie(10, "Drama|Drama"),
        _movie(BIG, "Drama"),
    ],
    "ratings": [
        (1, 1, 4.0, 1260759144),
        (1, 1, 4.0, 1260759144),
        (1, 2, 4.0, 1262303999),
        (1, 3, 2.0, 1262304000),
        (1, 9, 5.0, None),
        (2, 1, None, 0),
        (2, 4, NAN, -1),
        (2, 5, INF, 2147483648),
        (3, 10, -1.0, 1730628828000),
        (3, BIG, 10.0, LEAST),
        (3, 2, 3.0, BIG),
        (7, 4, 1.0, -62135596801),
        (7, 10, None, -62135596800),
        (LEAST, 3, 0.0, 253402300800),
    ],
    "tags": [
        (1, 1, "heist", 1),
        (1, 1, "heist", 1),
        (2, 1, "Dark", None),
        (2, 2, " HEIST\t", 2),
        (2, 2, "", 2),
        (2, 3, None, 3),
        (3, 4, "a|b", 4),
        (3, 4, "🎬", 4),
        (3, 4, "ｖ", 4),
        (3, 5, "é", 5),
        (3, 6, "e\u0301", 5),
        (3, BIG, "É", 5),
        (4, 9, "heist", 6),
    ],
    "movie_lines": _number_lines(
        "mid^title^descri^timelong^issue^shoot^lang^genres^actors^directors",
        '1^ A, "B" ^d^t^i^s^l^Drama^x^y',
        "2^n^d^t^i^s^l^Action^x^",
        "3^n^d",
        " 3^n^d^t^i^s^l^Action^x^y",
        "20^old^d^t^i^s^l^Crime^x^y",
        "+020^\xa0new\x1f^^^^^^ Western|Drama ^^^more^fields",
        "21^^^^^^^^^",
        "",
    ),
    "rating_lines": _number_lines(*_RATING_LINES),
    "tag_lines": _number_lines(
        "1,1, heist ,5",
        "2,1,heist,6",
        "2,1,,6",
        '2,20,"Dark,7',
        "1,1,dark, funny,5",
        "1,99,x,1",
        "1",
    ),
    "rating_messages": [
        (seq, None, line and line.replace(",", "|"))
        for seq, line in _number_lines(*_RATING_LINES, None)
    ],
    "recent_lists": [
        ("uid:7", [" 1 : 5.0", "2:4.0:x", None, "3", "3:3.0", "2:4.0", "x:1", "4:NaN"]),
        ("uid:1", ["bad"] * 19 + ["1:3.5", "2:5.0"]),
        ("uid:9", []),
        ("uid:50", ["bad"]),
        ("uid:51", ["bad", "1:1"]),
        (f"uid:{LEAST}", ["1:2"]),
        *(
            (key, ["1:5"])
            for key in ("uid:08", "uid:+8", "uid: 8", "UID:8", "uid:-0", "uid:", "8")
        ),
    ],
    "movie_neighbours": [
        (
            1,
            _recs(
                (2, 0.9),
                (10, 0.65),
                (11, 0.8),
                (12, 0.7),
                (1, 1.0),
                (10, 0.95),
                (11, NAN),
            ),
        ),
        (2, _recs(None, (None, 0.9), (1, None), (10, 0.8), (11, 0.8), (3, INF))),
        (3, None),
        (4, []),
        (10, _recs((1, 0.95), (2, 0.8), (3, 0.75))),
        (11, _recs((1, 0.8), (3, 0.9), (4, 0.72), (2, 0.99), (2, 0.7))),
        (12, _recs((1, 0.7))),
        (BIG, _recs((11, -0.5), (10, 0.0))),
    ],
    "movie_factors": [
        (mid, None, features)
        for mid, features in [
            (1, _vector(1, 0)),
            (2, _vector(4, 3)),
            (3, _vector(1, 4)),
            (4, _vector(-1, 0)),
            (5, _vector()),
            (6, None),
            (7, []),
            (8, [1.0, 0.0]),
            (9, [*_vector(1)[:-1], None]),
            (10, _vector(1, NAN)),
            (11, _vector(8, 6)),
            (BIG, _vector(4, 3)),
        ]
    ],
    "user_factors": [
        (uid, None, features)
        for uid, features in [
            (1, _vector(1, 0)),
            (2, _vector(0, -1)),
            (3, _vector()),
            (7, _vector(1, INF)),
            (LEAST, _vector(1, 1)),
        ]
    ],
}


def write_tables(folder: Path, rows_by_table: dict) -> Path:
    for name, rows in rows_by_table.items():
        pq.write_table(arrow_table(TABLES[name], rows), folder / f"{name}.parquet")
    return folder
