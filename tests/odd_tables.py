"""Small tables of edge-case rows. All data, including the malformed CSV and JSON, is synthetic.

Every nullable column contains nulls, logs have duplicate and out-of-order rows, and each table is
skewed, with one hot key holding about a third of its rows.
"""

from __future__ import annotations

import json
import math
import random
from datetime import datetime, timedelta, timezone

from tallygrid.sources.tables import PASSENGER_FIELDS
from tests.csv_by_hand import make_messy_files

START = datetime(2024, 3, 30, 22, tzinfo=timezone.utc)

VALUES = [
    *(
        None,
        None,
        "",
        " ",
        "0",
        "1",
        "1",
        "3",
        "7.5",
        "7.50",
        "7,5",
        "-0.25",
        "30\n",
        "1e3",
        "1234567890123456",
    ),
    *(
        "male",
        "Male",
        " male  ",
        "female",
        "NaN",
        "null",
        "\\N",
        'a "b"',
        "x\ty",
        "É",
        "é",
        "e\N{COMBINING ACUTE ACCENT}",
    ),
    *("\N{SHIP}", "\N{FULLWIDTH TILDE}", "two\r\nlines"),
]
IDS = ["1", "01", "1 ", "10", "9", *(str(number) for number in range(100, 160))]
WORDS = [
    "to",
    "To",
    "to.",
    "be",
    "or",
    "it's",
    "\\",
    "a\N{ZERO WIDTH SPACE}b",
    "\N{SHIP}",
    "\N{FULLWIDTH TILDE}",
    "é",
]
SPACES = [
    " ",
    "  ",
    "\t",
    "\x0b",
    "\x1c",
    "\x85",
    "\xa0",
    "\N{EM SPACE}",
    "\N{LINE SEPARATOR}",
    "\N{IDEOGRAPHIC SPACE}",
]
MALFORMED_BODIES = [
    None,
    "",
    "[]",
    "null",
    '"x"',
    '{"sex":"m',
    "{'sex':'m'}",
    '{"sex":"m"} x',
    "{}{}",
    '[{"sex":"m"}]',
]

CSV_FILES = {
    5: [
        "PassengerId,Sex,FullName,Deck,Fare",
        '1,male,"Ames, Bo",,7.5',
        '2,female,"Cole, ""Di""",B,7.50',
        '3,male,"two\nlines",,7.5',
        "4,female",
        "5,male,x,B,1,",
        "",
        ",male,x,B,1",
        '6,ma"le,x,B,1',
        '7,"male"x,x,B,1',
        '8,back\\,"slash\\",,""',
        '9,female,"cut o',
    ],
    -3: [
        '"fare","PASSENGERID","sex","Sex","cabin.no"',
        "1,2,a,b,c",
        "1,20,a",
        "1,21,a,b,c",
        "1,22,a,,c",
        "1",
    ],
    7: ["PassengerId,Sex"],
    8: ['PassengerId,"Sex', "30,male"],
    9: ["Sex,Fare", "male,1"],
    11: [",passengerid,${x},val,a`b", "a,40,b,c,d", "a,41,b,c,d"],
    2
    ** 40: [
        "passengerid,remarks",
        *(f"4,copy {number}" for number in range(20)),
        '" 4",""""',
        "01,",
    ],
}


def make_edge_case_tables(seed: int = 7) -> dict[str, list]:
    rng = random.Random(seed)

    def maybe_null(value):
        return None if rng.random() < 0.08 else value

    def skewed_choice(hot_value, others):
        return hot_value if rng.random() < 1 / 3 else rng.choice(others)

    def random_timestamp(span_seconds: int = 4 * 3600):
        return maybe_null(
            START
            + timedelta(
                seconds=150 * rng.randrange(span_seconds // 150),
                microseconds=rng.randrange(2),
            )
        )

    def make_log(rows):
        sequenced = [
            (seq, *row)
            for seq, row in zip(rng.sample(range(-500, 5000), len(rows)), rows)
        ]
        sequenced[0] = (2**60, *rows[0])
        with_duplicates = sequenced + rng.choices(sequenced, k=len(rows) // 10)
        return rng.sample(with_duplicates, len(with_duplicates))

    def make_body():
        if rng.random() < 0.15:
            return rng.choice(MALFORMED_BODIES)
        names = rng.sample(
            [*PASSENGER_FIELDS, "passengerid", "Sex", "cabin.no", "größe"],
            rng.randrange(8),
        )
        fields = {
            name: rng.choice([*VALUES, 12, True, [1, "a"], {"b": None}])
            for name in names
        }
        return json.dumps(
            fields, ensure_ascii=rng.random() < 0.5, indent=rng.choice([None, 1])
        )

    def make_line():
        tokens = (
            rng.choice(SPACES) + rng.choice([*WORDS, f"w{rng.randrange(200)}"])
            for _ in range(rng.randrange(7))
        )
        return "".join(tokens) + rng.choice(["", *SPACES])

    def make_matrix(chain: range):
        indices = [-1, 0, *range(1, 60), 2**40 + 1]
        cells = {
            (rng.choice(indices), skewed_choice(7, indices)) for _ in range(150)
        } | {(7, col) for col in range(1, 30)}
        entries = [
            (row, col, maybe_null(rng.randrange(-10, 10))) for row, col in sorted(cells)
        ]
        return [
            *entries,
            *((index + 1, index, 3) for index in chain),
            (chain[0], 7, 1),
            (900, 900, -2),
        ]

    def make_cell_writes(n_rows: int, n_cols: int):
        cells = [
            (row, col)
            for row in range(n_rows + 1)
            for col in range(n_cols + 1)
            if row != 4
        ]
        return make_log(
            [
                (
                    random_timestamp(),
                    *map(
                        maybe_null,
                        (*skewed_choice((2, 2), cells), rng.randrange(-3, 4)),
                    ),
                )
                for _ in range(300)
            ]
        )

    def make_run_record():
        m, n, p = skewed_choice(
            (None, 100, None),
            [
                (None, 3 * 10**8, None),
                (None, 12_450, None),
                (15, 100, None),
                (None, 100, 15),
                (0, 0, 5),
            ],
        )
        seconds = rng.choice(
            [
                -1.0,
                0.0,
                120.0,
                3600.5,
                math.nan,
                math.inf,
                -math.inf,
                *(rng.randrange(1, 90) / 4 for _ in range(30)),
            ]
        )
        metrics = {
            "time_ms": rng.choice(
                [
                    -1,
                    0,
                    86_399_999,
                    86_400_000,
                    1_709_251_380_009,
                    253_402_300_799_999,
                    253_402_300_800_000,
                ]
            ),
            "nodes": skewed_choice(1, [0, 2, 5]),
            "elap_sec": seconds,
            "n": n,
            "a_ct": rng.choice([0, 1600, 1700, 9960]),
            "b_ct": 400,
            "c_ct": 100,
            "d": rng.choice([0.1, 0.1000002, 1e-4, 5.17e-5, math.nan]),
            "c_den": rng.choice([0.01, 0.5, math.inf]),
            "a_norm": rng.choice([4.0, -4.0, math.inf]),
            "b_norm": 9.0,
            "c_norm": rng.choice([36.00001, 37.0]),
            "ab_norm": rng.choice([6.0, 6.1]),
            "nn": n * n,
        }
        return {name: maybe_null(value) for name, value in metrics.items()} | {
            "m": m,
            "p": p,
        }

    def make_job_patch():
        numbers = ["1", "2", "9", "10", "010", "0", "", "9" * 18, "9" * 19]
        names = [
            *(f"passenger-results-{number}/value-counts" for number in numbers),
            "",
            "passenger-results-3/value-counts\n",
        ]
        result = rng.choice(names) if rng.random() < 0.2 else None
        job_id = skewed_choice("manual", jobs)
        patched_at = random_timestamp()
        step = maybe_null(rng.randrange(-5, 101))
        return (
            job_id,
            patched_at,
            step,
            maybe_null(rng.choice(["", "underway"])),
            result,
        )

    jobs = ["manual", "Manual", "", *(f"job-{number}" for number in range(45))]
    runs = [make_run_record() for _ in range(200)]
    long_line = " ".join(f"w{number}" for number in range(150))
    states = ["SUCCESS", "FAILURE", "PROGRESS", "PENDING", "REVOKED", "failure", None]
    return {
        "passenger_csv": [
            (file_id, 3 * i - 2, text)
            for file_id, texts in CSV_FILES.items()
            for i, text in enumerate(texts)
        ][::-1],
        "csv_file_pieces": [
            (file_id - 2, start, text[start : start + 7])
            for file_id, text in make_messy_files().items()
            for start in range(0, len(text) + 1, 7)
        ],
        "passengers": [
            (key, *(skewed_choice("1", VALUES) for _ in PASSENGER_FIELDS[:-1]), None)
            for key in ["", *IDS[:40]]
        ],
        "passenger_writes": make_log(
            [
                (
                    random_timestamp(),
                    maybe_null(rng.choice(["index", "update"] * 5 + ["INDEX"])),
                    skewed_choice("159", [None, "", *IDS]),
                    make_body(),
                )
                for _ in range(400)
            ]
        ),
        "text_lines": [
            *(
                (skewed_choice(3, [1, 2, -9]), line_no, make_line())
                for line_no in range(200)
            ),
            *(
                (4, line_no, text)
                for line_no, text in enumerate(
                    [long_line, long_line, f"to {long_line} to"]
                )
            ),
            (0, 1, " \t"),
        ],
        "matrix_a": make_matrix(range(100, 140)),
        "matrix_b": [*make_matrix(range(200, 210)), (300, 301, 1), (302, 301, 1)],
        "rect_a_writes": make_cell_writes(25, 8),
        "rect_b_writes": make_cell_writes(9, 11),
        "run_log": [
            {"run_id": 1000 - i, **record}
            for i, record in enumerate(runs + runs[:5] + runs[:1] * 100)
        ],
        "job_records": [
            (
                job,
                maybe_null(0),
                rng.choice([100, 100, 7, -7, 0, None]),
                maybe_null("pending"),
                random_timestamp(),
            )
            for job in jobs[:40]
        ],
        "job_patches": make_log([make_job_patch() for _ in range(160)]),
        "job_states": [
            (job, rng.choice(states), maybe_null("boom\nline 2"))
            for job in [*jobs[5:], "ghost-1", "ghost-2", "ghost-3"]
        ],
    }
