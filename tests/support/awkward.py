"""A small edge-case dataset, skewed so that one book and one reviewer each account for a third of the reviews.

All rows, including the deliberately corrupted text, are synthetic test data.
"""

from __future__ import annotations

import math
from datetime import datetime, timedelta, timezone
from random import Random

from shelflens.schemas import LINK_TYPES

START = datetime(2024, 2, 28, 22, tzinfo=timezone.utc)

EDGE_CASE_ASINS = [
    None,
    "",
    " ",
    "b01",
    " B01 ",
    "0000000042",
    'A"1,\\',
    "A\r\n\t1",
    "\uff21",
    "\U0001f4da",
    "\\N",
    "null",
]
ASINS = [f"B{i:02d}" for i in range(14)] + EDGE_CASE_ASINS
WORDS = 'the a night Night good bad, "quoted" it\'s null \\ \\n \\N , " #1'.split()
WORDS += "cafe\u0301 caf\xe9 \uff21 \U0001f4da".split()
EDGE_CASE_TEXTS = [None, "", " ", "null", "\t", " lead", "trail \r\n"]
EDGE_CASE_TEXTS += ["no\xa0break", "a\x0bb\x0cc\x85d\u2028e", "\ufeffx \0y"]
TITLES = [None, "", "  ", "\xa0", "Night", " MIDNIGHT  sun", "midnight sun"]
TITLES += ["50% o_f .*", "Caf\xc9 night", "aaaaaaaaab"]
AUTHORS = [
    None,
    "",
    " , ",
    "Ann Vel",
    "ANN  VEL",
    "ann vel, Bo Ek,",
    "Bo Ek , Bo Ek",
    "\xc9mile Marvel",
    "Cy, Ann Vel",
]
PRICES = [
    None,
    0.0,
    -1.0,
    math.nan,
    math.inf,
    0.99,
    0.99,
    2.5,
    9.99,
    9.990000001,
    12.0,
    1e7,
    1e-7,
]
CATEGORY_PATHS = [
    None,
    [],
    [None],
    ["Books"],
    ["Books", "Mystery"],
    ["Books", "mystery"],
    ["Books", None, "Poetry"],
]
CATEGORY_PATHS += [
    ["Books", "Mystery", None],
    ["Shop", "Mystery Tours"],
    ["a > b", "c"],
    ["a", "b > c"],
    ["Books", ""],
]
VOTES = [
    None,
    "",
    "[0, 0]",
    "[1, 2]",
    "[2, 4]",
    "[3, 3]",
    "[3, 2]",
    "[1,2]",
    "[1, 2]\n",
    "[1, 1000000000]",
    "[07, 9]",
]
INVALID_TIMESTAMPS = [
    None,
    "",
    "2024-02-30 10:00:00",
    "2024-02-28 24:00:00",
    "2024-02-28 23:59:60",
    "2024-2-28 22:00:00",
]
INVALID_TIMESTAMPS += [
    "2024-02-28T22:00:00",
    "2024-02-28 22:00:00\n",
    "2024-02-28",
    "0000-00-00 00:00:00",
]
PRE_EPOCH_TIMESTAMPS = ["1969-12-31 23:59:59", "1500-03-01 00:10:00"]
REQUESTS = [
    None,
    "",
    "GET",
    "get /book/B01",
    "GET  /x",
    "GET /",
    "HEAD /?a/b",
    "GET /book/",
    "POST /review/B01",
]
SEARCH_TERMS = [
    "",
    " ",
    "n",
    "NIGHT ",
    "night",
    "the night",
    "the  the",
    "good Night a",
    "%",
    "_",
    ".*",
    "caf\xe9",
    "vel",
] + [
    "aaaaaaab",
    "aaaaaaaa",
    "aaaaaaaaaa",
    "n vel, bo",
    "the missing",
]
PAGES = [
    None,
    "<p>Are you a robot?</p>",
    '<span id="book-title">\n A &amp;lt; B&#39;s\xa0\t&quot;C&quot; </span><span id="book-title">Second</span>',
    '<span id="book-title">Cut off',
    '<span id="book-title"><a class="author" href="/0">never closed ' * 2000,
    '<span id="book-title"> </span><a class="author" href="/1"> </a><a class="author">Ann\nVel</a>',
    '<a class="author-picks">No</a><a class="author" href="/2">Bo Ek</a><a class="author" href="/3">Cy &gt; D</a>',
    '<span id="book-title">Night</span><a class="author" href="/4">Ann Vel</a><a class="author" href="/5">Cut',
]
CSV_RECORDS = [
    "id,asin,helpful,overall,reviewText,reviewTime,reviewerID,reviewerName,summary,unixReviewTime",
    '1001,B01,"[0, 0]",5,"said ""so"",\r\nthen\\",t,R1, padded ,null,17',
    "1001,B02,h,4,same id,t,R2,n,s,18",
    "1002,,h,4,no asin,t,R2,n,s,18",
    '1002,B02,"",+4,good  book,,R2,n,"",2147483648',
    '"-7",B03,h, 4,mid"quote,t,R3,n,"""",-0',
    "9223372036854775808,B03,h,4,too big,t,R3,n,s,1",
    "9223372036854775807,B04,h,4.0,,t,R3,n,s,1\n",
    "1,B04,h,3,id of a stored review,t,R3,n,s,",
    '1003,B01,h,3,x,t,R1,n,s,"17',
    "1004,B01,h,3,too few",
    "1005,B01,h,3,too,many,t,R1,n,s,17",
    "",
    ",,,,,,,,,",
    '"id",a,b,c,d,e,f,g,h,i',
    '1006,B05,h,3,"' + 'long ""text"", ' * 5000 + '",t,R1,n,s,17',
]
TSV_LINES = [
    '1\tB01\t[0, 0]\t5\t"open \\n\tt\tR1\t padded \tnull\t17',
    "x\tnull\t\t2147483648\tNULL\tt\tR1\tn\ts\t-3",
    "2\tB01\th\t5\ta\ttab\tt\tR1\tn\ts\t17",
    "3\tB01\th\t5\tbroken",
    "3\tB01\th\t5\tbroken",
    "\t" * 9,
    " ",
    "",
]
BOOK_LINES = [
    '{"_id": {"$oid": "aa"}, "asin": "B01", "price": 3.5, "salesRank": {"x": 9, "y": 2, "z": null}}',
    "{asin: 'B02', title: 'It\\'s \"new\"\\n\\u00e9\\ud83d\\udcda', price: '4.25', imUrl: '', extra: {a: [1, {}]}}",
    "{'asin': 'B03', 'price': '$4', 'categories': [['a', null], [], null], 'related': {'also_bought': [null, 'B01']}}",
    "{asin: 'B03', title: '', price: 1e2, related: {}}",
    "{asin: 'B04', price: '1e2', categories: 'none', salesRank: [], related: 7, brand: 'kept'}",
    "{asin: 'B04', price: 12345678.5}",
    "{asin: 'B05', price: 'NaN', _id: null}",
    "{asin: 'NEW', price: -2}",
    "{title: 'no asin', price: true}",
    " {} ",
    "{asin: 'B06'} trailing",
    "{asin: 'B06'}, {asin: 'B07'}",
    "{asin: 'B06'}]}",
    "{asin: 'B06', related: {also_bought: ['B01'",
    "[{asin: 'B06'}]",
    "null",
    "42",
    "download failed",
    " \t",
    "",
]
MALFORMED_FILES = [
    "",
    " ",
    "{}",
    "null",
    "[null]",
    "[1]",
    "[{}, 'x']",
    "[[{}]]",
    "[{id: 900}",
    "[{id: 901}] x",
    "[], []",
]
LOG_FILES = [
    "[]",
    "[{}]",
    "[{id: 1, timestamp: 't', request: 'known id', response: 200},"
    " {id: 500, timestamp: '', request: 'r', response: 1}]",
    "[\n {'id': 500, 'timestamp': 't', 'request': 'GET /\\u00e9', 'response': 404, 'more': [1]},\n {id: 501}\n]",
    "[{id: 500, timestamp: 't', request: 'again', response: '200'},"
    " {id: '502', timestamp: 't', request: 'r', response: 1},"
    " {id: 503.0, request: 'float'}, {id: 99999999999999999999, request: 'huge'}, {id: {a: 1}, request: 'object'},"
    " {id: -4, timestamp: ' ', request: ' ', response: 'timeout'}]",
]
DETAIL_FILES = [
    "[]",
    "[{_id: {'$oid': 'aa'}, asin: 'B01', book_title: ' T\\t'}, {asin: 'B01'}, {_id: {$oid: 'aa'}, author_names: ''}]",
    '[{"_id": {"$oid": "bb"}}, {"_id": null}, {"_id": {"$oid": "aa"}, "asin": "B02"}, {"asin": "B01"}]',
]


def _skewed_choice(rng: Random, values: list):
    return values[0] if rng.random() < 1 / 3 else rng.choice(values)


def _random_list_or_none(rng: Random, values: list, max_length: int) -> list | None:
    return (
        None
        if rng.random() < 0.15
        else rng.choices(values, k=rng.randint(0, max_length))
    )


def _make_review(rng: Random, review_id: int | None) -> dict:
    text = "".join(
        _skewed_choice(rng, WORDS) + rng.choice([" ", "  ", "\n ", "\t  "])
        for _ in range(9)
    )
    review_ts = int(START.timestamp()) + rng.choice(
        [-86400 * rng.randint(0, 120), 600 * rng.randint(0, 20)]
    )
    return {
        "id": review_id,
        "asin": _skewed_choice(rng, [*ASINS, "UNLISTED", "b02 ", "b01 "]),
        "helpful": rng.choice(VOTES),
        "overall": rng.choice([None, 0, 9, 1, 2, 3, 4, 4, 5, 5, 5, 5]),
        "review_text": (
            rng.choice(EDGE_CASE_TEXTS)
            if rng.random() < 0.25
            else text[: rng.randint(1, 70)]
        ),
        "review_time": rng.choice(EDGE_CASE_TEXTS),
        "reviewer_id": _skewed_choice(rng, [*[f"R{n}" for n in range(14)], "", None]),
        "reviewer_name": rng.choice(AUTHORS),
        "summary": rng.choice(EDGE_CASE_TEXTS + WORDS),
        "unix_review_time": (
            rng.choice([None, 0, -5, 1, 2**31 - 1])
            if rng.random() < 0.15
            else review_ts
        ),
    }


def _make_listing(rng: Random, asin: str | None) -> dict:
    return {
        "asin": asin,
        "title": rng.choice(TITLES),
        "description": rng.choice(EDGE_CASE_TEXTS),
        "price": rng.choice(PRICES),
        "im_url": rng.choice([None, "", "https://example.invalid/a.jpg"]),
        "brand": rng.choice([None, "", "Press"]),
        "categories": _random_list_or_none(rng, CATEGORY_PATHS, 3),
    }


def _make_book(rng: Random, asin: str | None) -> dict:
    ranks = rng.choice(
        [None, [], [("x", None)], [("a.b c", rng.randint(1, 99)), ("Books", 50)]]
    )
    related = rng.choice(
        [
            None,
            *3
            * [
                {
                    name: _random_list_or_none(rng, [*ASINS, "GONE"], 2)
                    for name in LINK_TYPES
                }
            ],
        ]
    )
    return {
        "oid": rng.randbytes(12).hex(),
        **_make_listing(rng, asin),
        "sales_rank": ranks,
        "related": related,
    }


def _make_request_log(rng: Random, log_id: int) -> dict:
    logged_at = START + timedelta(
        seconds=600 * rng.randint(0, 30) + rng.choice([-1, 0, 1, 299, 300])
    )
    search = f"GET /search?{rng.choice(['title', 'title', 'author', 'isbn'])}={rng.choice(SEARCH_TERMS)}"
    return {
        "id": log_id,
        "logged_at": rng.choice(
            [
                *INVALID_TIMESTAMPS,
                *PRE_EPOCH_TIMESTAMPS,
                *50 * [f"{logged_at:%Y-%m-%d %H:%M:%S}"],
            ]
        ),
        "request": rng.choice(
            [
                rng.choice(REQUESTS),
                search,
                search,
                f"GET /book/{_skewed_choice(rng, ASINS)}",
            ]
        ),
        "response": rng.choice(
            [
                None,
                "",
                "timeout",
                "200",
                "200",
                "304",
                "404",
                "500",
                "503",
                "5000",
                "500\n",
            ]
        ),
    }


def _make_submissions(rng: Random, rows: list[dict]) -> list[dict]:
    """Timestamp rows on or just after half-hour and day boundaries, and return them shuffled with duplicates."""
    for i, row in enumerate(rows):
        delay = timedelta(
            days=rng.randint(0, 1), minutes=30 * rng.randint(0, 6), microseconds=i % 2
        )
        row.update(submission_id=i, received_at=START + delay)
    submissions = rows + rng.sample(rows, 8) + len(rows) // 2 * [rows[3]]
    return rng.sample(submissions, len(submissions))


def _make_numbered_rows(id_column: str, texts: list[str], **extra_fields) -> list[dict]:
    return [
        {id_column: i + 1, "raw_text": text, **extra_fields}
        for i, text in enumerate(texts)
    ]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    rng = Random(seed)
    review_ids = [None, 1, 2, *range(1000, 1030)]
    uploads = [("request_logs", text) for text in LOG_FILES + MALFORMED_FILES]
    uploads += [("book_details", text) for text in DETAIL_FILES + MALFORMED_FILES] + [
        ("other", "[{}]")
    ]
    return {
        "reviews": [
            _make_review(rng, review_id) for review_id in [-5, *range(1, 300), 2**62]
        ],
        "books": [
            _make_book(rng, asin)
            for asin in [*ASINS, *6 * ["B00"], "B01", None, "UNREAD", "UNSEEN"]
        ],
        "book_details": [
            {
                "oid": rng.randbytes(12).hex(),
                "asin": _skewed_choice(rng, [*ASINS, "UNLISTED"]),
                "book_title": rng.choice(TITLES + 4 * TITLES[5:7]),
                "author_names": rng.choice(AUTHORS + 3 * AUTHORS[3:5]),
            }
            for _ in range(45)
        ],
        "request_logs": [_make_request_log(rng, log_id) for log_id in range(1, 300)],
        "book_pages": [
            {
                "page_id": page_id,
                "asin": _skewed_choice(rng, [*ASINS, "UNSEEN"]),
                "fetched_at": rng.choice([None, START, START + timedelta(hours=1)]),
                "http_status": rng.choice([None, 404, 200, 200, 200, 200]),
                "html": PAGES[page_id % len(PAGES)],
            }
            for page_id in range(60)
        ],
        "review_submissions": _make_submissions(
            rng, [_make_review(rng, rng.choice(review_ids)) for _ in range(70)]
        ),
        "book_submissions": _make_submissions(
            rng,
            [
                _make_listing(
                    rng, _skewed_choice(rng, [*ASINS, *6 * ["UNLISTED", "NEW", "  "]])
                )
                for _ in range(40)
            ],
        ),
        "review_csv": _make_numbered_rows("record_id", CSV_RECORDS),
        "review_tsv": _make_numbered_rows(
            "line_id", TSV_LINES, file_name="part-m-00000"
        ),
        "book_json": _make_numbered_rows("line_id", BOOK_LINES),
        "json_files": [
            {"file_id": file_id, "file_kind": kind, "raw_text": text}
            for file_id, (kind, text) in enumerate(uploads)
        ],
    }
