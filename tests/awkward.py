"""A small dataset of edge cases. All of it, including the malformed lines, is synthetic test data."""

import math
import random
from datetime import date, datetime, timedelta
from itertools import cycle

EPOCH = datetime(1970, 1, 1)
DAY, WEEK = 86_400, 604_800
NEW_YEAR_2020 = 1_577_836_800

USERS = [*range(1, 25), 0, -1, -7, 2**31 - 1, 2**31, 2**40 + 3, -(2**35)]
MOVIES = [*range(1, 75), 0, -2, 2**33]
UNLISTED_MOVIE, UNRATED_MOVIE = 500, 501

TITLES = [
    None,
    "",
    " padded ",
    'Say "What", A\\B',
    "Tab\there: 1.5",
    "Two\r\nlines\n",
    "ends: ",
    "東京 é 🎬",
    "null",
]
GENRES = [None, "", "Drama", " drama |DRAMA||Comedy", "Comedy|Horror|", "|", "Horror"]

RATING_LINES = [
    "+12::007:: 4.5 ::-13",
    "1::2::.5::0::extra::fields",
    "1::2::4.::9223372036854775807",
    "1::3::-2.5E-1::-9223372036854775808",
    "-2147483648::2147483647::1e1::16",
    "0000000000000000000001::5::3::18::",
    "",
    " ",
    "user::movie::rating::timestamp",
    "1::2::3",
    "1::2::3::",
    "::::::",
    "1:::2::3::4",
    " 12::2::3::4",
    "12.0::2::3::4",
    '"1"::2::3::4',
    "2147483648::2::3::4",
    "1::-2147483649::3::4",
    "1::٢::3::4",
    "1::2::NaN::4",
    "1::2::Infinity::4",
    "1::2::1e999::4",
    "1::2::3,5::4",
    "1::2::4d::4",
    "1::2::0x1p2::4",
    "1::2::.::4",
    "1::2::\t3::4",
    "1::2::3::4 ",
    "1::2::3::4\r",
    "1::2::3::4 ",
    "1::2::3::9223372036854775808",
    "1::2::3::2024-01-01",
]
CATALOGUE_LINES = [
    "7::First",
    "007::Second::Drama",
    "+7::::Comedy",
    '8:: "Quoted", \\ and padded ::',
    "9::Cut::here::and::there",
    "10:::Colon first",
    "11::::::only the fourth",
    "12::",
    "13::::",
    "14",
    "",
    " 15::Padded id",
    "2147483648::Too wide",
    "-2::Negative",
    "600::New",
]
REPLIES = [
    None,
    "",
    " 3",
    "5 ",
    "4.5",
    "+4",
    "05",
    "0",
    "-1",
    "10",
    "2147483648",
    "skip",
    "3\n",
    "٣",
]
LOG_LINES = [
    "abc",
    "b",
    "",
    "A",
    "xa",
    "xa",
    " ",
    "á",
    "á",
    "а",
    "ａｂ",
    "x\ra",
    "a b",
    "z" * 40_000 + "b",
]


def _epoch_to_date(ts):
    return (EPOCH + timedelta(seconds=ts)).date()


def _make_ratings(rng):
    rows = []
    for _ in range(900):
        ts = NEW_YEAR_2020 + rng.randrange(4 * 365 * DAY)
        user, movie = rng.choice(USERS), rng.choice([*MOVIES, UNLISTED_MOVIE])
        rows.append((user, movie, rng.randint(1, 10) / 2, ts, _epoch_to_date(ts + DAY)))
    rows += rows[:20] + [(*row[:4], date(2024, 1, 1)) for row in rows[20:30]]

    load_date = date(2020, 3, 1)
    base_ts = NEW_YEAR_2020
    edge_cases = [(1, movie, 3.0, base_ts + 10 * movie) for movie in MOVIES[:60]]
    edge_cases += [
        (2, 5, rng.randint(1, 10) / 2, base_ts + 40 * DAY + i // 2) for i in range(450)
    ]
    edge_cases += [
        (100 + i, 6, 5.0, base_ts + day * DAY + i)
        for day in (0, 28, 57)
        for i in range(12)
    ]
    edge_cases += [(200 + i, 7, 1.0, -1 - i) for i in range(10)]
    edge_cases += [
        (300, 8, 2.0, ts) for ts in (-1_801, 0, 1_800, 3_601, 5_399, 7_199, 9_000)
    ]
    edge_cases += [(301, 8, 2.0, ts) for ts in (-(2**63), 2**63 - 1, base_ts * 1_000)]
    edge_cases += [
        (3, 9, rating, base_ts)
        for rating in (None, math.nan, math.nan, math.inf, -math.inf, -1.0, 0.0, 10.0)
    ]
    edge_cases += [
        (None, 9, 3.0, base_ts),
        (3, None, 3.0, base_ts),
        (None, None, None, None),
        (302, 9, 3.0, None),
    ]
    edge_cases += [
        (4, 10, 3.0, base_ts + 61 * DAY - 1),
        (4, 10, 3.0, base_ts + 61 * DAY),
    ]
    edge_cases += [
        (400 + i, 700 + i + offset, 4.0, base_ts)
        for i in range(12)
        for offset in (0, 1)
    ]
    edge_cases += [
        (450, 800, 4.0, base_ts + 6),
        (451, 1, 4.0, base_ts + 8),
        (5, 801, 4.0, base_ts + 9),
    ]
    edge_cases += [
        (460, 11, 1.0, base_ts + WEEK),
        (460, 11, 2.0, base_ts + WEEK),
        (460, 11, 5.0, base_ts + WEEK + 1),
    ]
    return rows + [(*row, load_date) for row in edge_cases]


def _vectors(rng, ids):
    vectors = [[rng.randint(-32, 96) / 64 for _ in range(8)] for _ in ids]
    invalid_vectors = [
        [1.0] * 7,
        [1.0] * 9,
        [],
        [1.0] * 7 + [None],
        [math.nan] * 8,
        [math.inf] * 8,
    ]
    vectors[10:18] = [[0.0] * 8, *invalid_vectors, [0.0] * 8]
    vectors[18:21] = [vectors[0], vectors[0], [2 * value for value in vectors[0]]]
    return list(zip(ids, vectors))


def _make_rating_lines(rng, ratings):
    def make_valid_line():
        user = rng.randint(1, 30)
        movie = rng.randint(1, 70)
        rating = rng.randint(1, 10) / 2
        return f"{user}::{movie}::{rating}::{NEW_YEAR_2020 + rng.randrange(10**8)}"

    small_id_ratings = [
        row for row in ratings[:90] if max(abs(row[0]), abs(row[1])) < 1_000
    ]
    redelivered_lines = [
        f"{user}::{movie}::{rng.choice([rating, 3.0])}::{ts + rng.randint(-1, 1)}"
        for user, movie, rating, ts, _ in small_id_ratings
    ]
    files = [
        ("clean.dat", date(2024, 2, 1), [make_valid_line() for _ in range(400)]),
        ("odd name=100%+/é.dat", date(2024, 2, 1), RATING_LINES * 2),
        ("_again.dat", date(2024, 3, 1), redelivered_lines * 2),
        ("", date(2024, 4, 1), ["nothing but junk"]),
        (
            "007",
            date(2024, 5, 1),
            [make_valid_line() for _ in range(50)] + redelivered_lines,
        ),
    ]
    rows = [
        (file_name, load_date, text)
        for file_name, load_date, lines in files
        for text in lines
    ]
    return [(3 * i - 10, *row) for i, row in enumerate(rows)]


def _make_requests(rng, ratings):
    requests = [
        (user, movie, ts - rng.randint(-DAY, 9 * DAY) + 0.25)
        for user, movie, _, ts, _ in ratings[:150]
    ]
    requests += [
        (460, 11, NEW_YEAR_2020 + offset)
        for offset in (-0.001, 0, 0.999, WEEK, WEEK + 1, WEEK + 2)
    ]
    requests += [
        (2, 5, NEW_YEAR_2020 + 40 * DAY + offset) for offset in range(-20, 260, 7)
    ]
    requests += [
        (200, 7, -0.5),
        (None, 9, NEW_YEAR_2020),
        (3, None, NEW_YEAR_2020),
        (999, 1, 0),
        (1, 999, 0),
    ]
    rows = [
        (i, user, movie, EPOCH + timedelta(seconds=ts))
        for i, (user, movie, ts) in enumerate(requests)
    ]
    return rows + rows[::5]


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Return the rows of every input table, keyed by table name."""
    rng = random.Random(7)
    ratings = _make_ratings(rng)
    catalogue_ids = [*MOVIES, UNRATED_MOVIE]
    titles = [*TITLES, *(f"Film {movie}" for movie in catalogue_ids[len(TITLES) :])]
    respondents = (0, 3, 900, -900, 2**41)
    replies = [
        (user, movie, str(rng.randint(1, 5)))
        for user in respondents
        for movie in rng.sample(MOVIES, 9)
    ]
    replies += [(901, 1 + i % 5, text) for i, text in enumerate(REPLIES)]
    replies += [
        (902, 1, "no idea"),
        (903, 9_999, "4"),
        *((904, movie, "3") for movie in catalogue_ids),
    ]
    catalogue_lines = [
        f"{movie}::Film {movie}::Drama" for movie in range(1, 66)
    ] + CATALOGUE_LINES
    return {
        "ratings": ratings,
        "rating_lines": _make_rating_lines(rng, ratings),
        "movies": list(zip(catalogue_ids, titles, cycle(GENRES))),
        "movie_lines": list(enumerate(catalogue_lines)),
        "personal_scores": [
            (i, *reply, datetime(2024, 1, 1)) for i, reply in enumerate(replies)
        ],
        "score_requests": _make_requests(rng, ratings),
        "user_factors": _vectors(rng, [*USERS[:-1], 998]),
        "movie_factors": _vectors(
            rng, [*MOVIES[:66], *MOVIES[-3:], UNLISTED_MOVIE, UNRATED_MOVIE]
        ),
        "log_lines": [
            (i, f"service-{i % 2}.log", text) for i, text in enumerate(LOG_LINES)
        ],
    }
