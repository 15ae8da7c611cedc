"""Small tables of edge-case values. All names, dates and malformed files are synthetic test data."""

import random
from datetime import datetime, timedelta, timezone

NAMES = [
    None,
    "",
    " ",
    "Unknown",
    "NULL",
    "Ana Lima",
    "ana  lima ",
    "Ana Lina",
    "Ana Lim",
    "Ana Liam",
    "ANA\tLIMA",
    "Ána Lima",
    "Ana Lima🙂",
    "Ана Лима",
    "Bo",
    "B",
    "Lima, Ana",
    'Ana "A" Lima',
    "Ana\nLima",
    "x" * 150,
    "x" * 151,
]
DATES = [
    None,
    "",
    " ",
    "2021",
    "2021-1-5",
    "2021-02-30",
    "0000-01-01",
    " 2021-03-01",
    "2021-03-01\n",
    "2021-03-01T24:00",
    "2021-03-01T10:00+15:00",
    "2021-03-01Z",
    "２０２１-03-01",
    "0001-01-01",
    "1582-10-10",
    "9999-12-31T23:59:59.9999999Z",
    "2020-02-29",
    "2020-12-31T23:30-01:00",
    "2021-01-01T00:30+02:00",
    "2022-01-01T01:00:00+02:00",
    "2021-12-31T23:00:00-05:00",
    "2021-03-31 23:59:59.5-00:01",
    "2019-05-05T05:05",
    "2022-08-08T08:08:08.123Z",
    *[
        "2021-06-01",
        "2021-06-01T09:00Z",
        "2021-06-08",
        "2021-06-15T00:00:00.000001",
        "2021-11-11 11:11:11",
    ]
    * 6,
]
KEY_TEXTS = [
    " 2 ",
    "+3",
    "004",
    "2.0",
    "2.00",
    "",
    "N/A",
    "1_0",
    "1e1",
    "-1",
    "9223372036854775808",
    "\t1",
    "٣",
]
FILE_NAMES = (
    ["hired_employees.csv"] * 5
    + ["jobs.csv", "departments.csv"] * 2
    + ["Jobs.csv", "old/jobs.csv"]
)
START = datetime(2021, 6, 25, tzinfo=timezone.utc)


def generate_edge_case_tables(seed):
    """Generate rows for all eight tables. Ids are drawn from small ranges to make key collisions frequent."""
    rng = random.Random(seed)

    def random_key():
        return rng.choice([None, 0, -1, 1, 1, 1, 1, 2, 2, 3, 4, 5, 6, 9, 12])

    def random_hire():
        return rng.choice(NAMES), rng.choice(DATES), random_key(), random_key()

    def random_timestamp():
        return START + timedelta(
            days=rng.randrange(16), microseconds=rng.choice([0, 0, 1, -1])
        )

    def random_csv(file_name):
        lines = []
        first_id = rng.randrange(1, 700 if file_name == "hired_employees.csv" else 30)
        for i in range(rng.choice([0, 1, 2, 5, 9, 14])):
            fields = [
                str(first_id + i),
                rng.choice(["Ana Lima", "", " Bo ", "Ops", "Ops"]),
            ]
            if file_name == "hired_employees.csv":
                fields += [
                    rng.choice(DATES[9:]),
                    str(random_key() or 7),
                    str(random_key() or 8),
                ]
            corruption_draw = rng.random()
            if corruption_draw < 0.08:
                fields[rng.choice([0, -1, -2])] = rng.choice(KEY_TEXTS)
            elif corruption_draw < 0.11:
                duplicate_id_fields = [str(first_id), *fields[1:]]
                fields = rng.choice(
                    [
                        [],
                        fields[:-1],
                        [*fields, "extra"],
                        ["id", "name"],
                        ["  "],
                        duplicate_id_fields,
                    ]
                )
            elif corruption_draw < 0.16:
                fields[1] = rng.choice(
                    [
                        '"Lima, Ana"',
                        '"Ana\r\nLima"',
                        '"say ""hi"""',
                        '"open',
                        'mid"dle',
                        '"a"b',
                    ]
                )
            lines.append(",".join(fields))
        line_ending = rng.choice(["\n", "\r\n", "\r"])
        return (
            rng.choice(["", "", "\ufeff"])
            + line_ending.join(lines)
            + rng.choice(["", line_ending])
        )

    uploads = [
        (name, random_csv(name)) for name in rng.choices([*FILE_NAMES, None], k=70)
    ]
    uploads += rng.choices(uploads, k=25) + [
        ("jobs.csv", "7,Clerk\n" * line_count) for line_count in (1000, 1001)
    ]
    file_paths = sorted(
        {
            (f"drop {rng.choice('aBé')}{rng.randrange(40)}", rng.choice(FILE_NAMES))
            for _ in range(130)
        }
    )
    entities = ["hired_employee"] * 8 + ["department", "job", "Job", ""]
    create_requests = [
        (
            i,
            random_timestamp(),
            rng.choice(entities),
            rng.choice([None, *range(370, 440)]),
            *random_hire(),
        )
        for i in range(250)
    ]
    existing_hires = [
        (hire_id, *random_hire())
        for hire_id in [-(2**63), *rng.sample(range(-20, 400), 300)]
    ]

    batch_rows = []
    for batch_id in range(-3, 80):
        first_id = rng.randrange(380, 520)
        for row_no in range(rng.randrange(1, 7)):
            hire_id = rng.choice([first_id + row_no] * 12 + [None, None, first_id])
            batch_rows.append(
                (
                    batch_id,
                    2 * row_no,
                    *rng.choice(
                        [(hire_id, *random_hire())] * 20 + [rng.choice(existing_hires)]
                    ),
                )
            )

    tables = {
        "departments": [
            *enumerate(["Pool", "Ops", "Ops", " ops", None, "", "Zürich"]),
            (8, "Idle"),
        ],
        "jobs": [
            (1, "Clerk"),
            (2, "clerk"),
            (3, None),
            (4, "Clerk"),
            (5, " "),
            (6, "VP, Sales"),
            (8, "\t"),
        ],
        "hired_employees": existing_hires,
        "uploads": [
            (3 * i - 9, random_timestamp(), *upload) for i, upload in enumerate(uploads)
        ],
        "folder_files": [
            (-i, folder, name, random_csv(name))
            for i, (folder, name) in enumerate(file_paths)
        ],
        "create_requests": create_requests + rng.sample(create_requests, 40),
        "hire_batches": batch_rows,
        "lookup_requests": [
            (
                i,
                random_timestamp(),
                rng.choice([None, *range(380, 450)]),
                random_key(),
                random_key(),
            )
            for i in range(300)
        ],
    }
    return {table: rng.sample(rows, len(rows)) for table, rows in tables.items()}
