"""A small synthetic test archive in which nearly every row is an edge case."""

import random
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq

from quayside.sources.archive import TABLE_SCHEMAS
from tests.helpers import make_arrow_table, timestamp_at

LONG_TEXT = "x, " * 4000

OBJECTS = {
    ("mybucket", "people.csv"): [
        "id,name,age,gender",
        '1,"Ray, ""Jo""",+030,F',
        '2,"two\nlines\r\nor\rthree",35,Male',
        '3,"c\\o\\",50,NA',
        "4,back\\slash,25,",
        "",
        "  ",
        ",,,",
        '""',
        '5,"  ",49,"null"',
        "6, padded ,NA, F ",
        "7,short",
        "8,long,60,M,extra",
        "2147483648,wide id,40,M",
        "9,wide age,2147483648,M",
        "1,twin,24,F",
        "1,twin,24,F",
        "n/a,#hash,70,ÉF",
        f'10,"{LONG_TEXT}",26,x',
        '-0,"\\""",0026,""""',
    ],
    ("archive", "people.csv"): [
        "ID,Name,Age",
        '1,"Ray, ""Jo""",030',
        '"4",back\\slash,25,beyond',
        "7,short,NULL",
        "7,short",
        "11,gone,1",
    ],
    ("mybucket", "sheet [1]*.csv"): [
        "id,name,age,gender",
        "1,a,30.0,F",
        "2,b,31,M",
        "3,c,,M",
    ],
    ("mybucket", "a"): [
        'Age," ID ",name,id,gender',
        "40,26,27,9,F",
        "x, 30.00 ,28,9",
        "99999999999,1.5,29",
    ],
    ("mybucket", "a/b"): [
        "id,name,age",
        "x,a,+040",
        " 2,b, 41",
        "3,c,unknown",
        "4,d,42",
    ],
    ("mybucket", "_flags"): [
        "id,name,age,gender",
        "TRUE,007,30,true",
        "false,1e3,31,FALSE",
    ],
    ("mybucket", "headerless"): [None, "1,a,30,F"],
    ("exports", "../mémos"): [
        ',tag,Tag,"a,b",c.d,`e`,tag.1, pad ,big,late,void',
        '1,-.5,T,1d,2025-01-01,"7\n",5.,1 ,9223372036854775807,1,NA',
        "2,1E3,F,2,2025-01-02,8,+6,2,9223372036854775808,x,",
    ],
    ("exports", "one column"): ["only", "a", '""', "  ", '" "', "NA", "b,c,d", "\t"],
    ("exports", "blank header"): ["", "1", "2,3"],
    ("exports", "header only"): ["id,name,age,gender"],
    ("exports", "no records"): [],
}

DIRTY_LINES = [
    "1,below,24,Male",
    "2,lowest,25,FEMALE",
    "3,top,34,ÉF",
    "4,low,35, f ",
    '"5","q","49",""',
    "6,senior,+050,",
    "7,no age,,M",
    "8,float,30.0,M",
    "9,text,abc,M",
    "10,padded, 30,M",
    "11,wide,2147483648,M",
    "12,short,40",
    "13,long,41,F,extra",
    "x,bad id,60,M",
    ",NA,61,null",
    "-2147483648,least,62,M",
    "2147483648,wide id,63,M",
    '14,"Ray, \\"Jo\\"",26,F',
    '15,"c\\\\o\\\\",27,F',
    "16,back\\slash,28,F",
    "#17,hash,29,F",
    "",
    "  ",
    ",,,",
    "id,name,age,gender",
    "2,lowest,25,FEMALE",
    "18;semi;30;F",
    f'19,"{LONG_TEXT}",31,F',
    '20,"",32,""',
    "21",
    "\t",
    "22,other digits,\u0663\u0660,F",
]
HEADER = "id,name,age,gender"
STAGED_FILES = {
    "dirty.csv": [HEADER, *DIRTY_LINES],
    "shuffled.csv": ['\ufeff"ID", Name ,AGE,gender', *reversed(DIRTY_LINES)],
    "one more.csv": [f"{HEADER},town", *DIRTY_LINES, DIRTY_LINES[0]],
    "copy.csv": ["age,name,id,gender", *DIRTY_LINES],
    "_hidden.csv": [HEADER, *DIRTY_LINES],
    ".hidden.csv": [HEADER, "1,hidden,40,F"],
    "no line 0.csv": [None, "30,Ada,40,F"],
    "blank line 0.csv": [" ", "31, ADA ,40,F"],
    "headerless.csv": ["32,first,40,F", "33,second,40,F"],
    "swapped.csv": [
        "id,name,gender,age",
        "34,Jo,F,40",
        "35.0,Al,M, 51.00",
        "36,Kid,M,9",
    ],
    "header only.csv": ["id,name"],
    "no lines.csv": [],
}

WORDS = [
    "the",
    "the",
    "the",
    "The",
    "the,",
    '"the',
    "cat",
    "Cat!",
    "null",
    "007",
    "\\N",
    "#x",
    "...",
    "é",
    "e\u0301",
    "a\u00a0b",
    "a\vb",
    "a\u2003b",
    "\ufeffmark",
    "😀",
    "ｚ",
    "ЖЕН",
    "ERR-7",
    "xERR-07WARN-1",
    "err-3",
    "w" * 2000,
]
TALLIES = [
    "the\t3",
    "the\t999999999999999",
    '"the\t007',
    "\\N\t1",
    "null\t0",
    "# x \t2",
    "\ufeffmark\t1",
    "",
    " ",
    "\t1",
    "a",
    "a\t",
    "a\t1\t2",
    "a\t-1",
    "a\t1 ",
    "a\t1.0",
    "a\t1234567890123456",
]
AGE_BANDS = [
    (5, "a", None, None, "rest"),
    (1, "a", 25, 35, "young"),
    (2, "a", 30, 50, "overlap"),
    (3, "A", 40, 40, "empty"),
    (4, "gap", None, 0, "minus"),
    (7, "gap", 50, None, "old"),
    (6, "gap", 60, 20, "backwards"),
]


def _random_timestamp(rng: random.Random):
    """Return a random timestamp. Values cluster near month ends, spaced by whole half hours, days and weeks."""
    day = rng.choice([0, 1, 24, 30, 31, 38, 58, 59, 60, 66])
    return timestamp_at(
        days=day,
        minutes=rng.choice([0, 0, 30, 60, -30]),
        microseconds=rng.choice([0, 0, 0, 1, -1]),
    )


def _number_lines(file_contents) -> list[tuple]:
    return [
        (file_id, line_no, line)
        for file_id, lines in enumerate(file_contents, start=1)
        for line_no, line in enumerate(lines)
        if line is not None
    ]


def _generate_feed(rng: random.Random) -> list[tuple]:
    rows = []
    for row_id in rng.sample(range(-50, 1000), 600):
        arrived_at = _random_timestamp(rng)
        rows.append(
            (
                row_id,
                rng.choice(
                    [
                        1,
                        1,
                        1,
                        1,
                        None,
                        2**40,
                        *(rng.randrange(-3, 70) for _ in range(6)),
                    ]
                ),
                rng.choice(
                    [
                        None,
                        "",
                        " ",
                        "Ada",
                        " ADA ",
                        "ada  Ray",
                        "Ray, Ada",
                        "e\u0301",
                        f"n{row_id % 99}",
                    ]
                ),
                rng.choice([None, -1, 24, 25, 25, 34, 35, 49, 50, 2**31 - 1, -(2**31)]),
                rng.choice([None, "", "F", "F", "f", " f", "ЖЕН"]),
                rng.choice([None, "", "a", "a", "A", "b", "ü"]),
                rng.choice(
                    [
                        None,
                        arrived_at,
                        arrived_at - timedelta(days=1),
                        _random_timestamp(rng),
                        _random_timestamp(rng),
                    ]
                ),
                arrived_at,
            )
        )
    return rows + rng.choices(rows, k=80)


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    rng = random.Random(seed)

    def generate_line() -> str:
        words = rng.choices(WORDS, k=rng.choice([0, 1, 1, 2, 9]))
        return rng.choice(["", " "]) + "".join(
            word + rng.choice([" ", "  ", "\t", "\f"]) for word in words
        )

    person_ids_to_erase = [1, 1, 1, None, 999, *range(-3, 30)]
    return {
        "csv_objects": [
            (object_id, *bucket_and_key, _random_timestamp(rng))
            for object_id, bucket_and_key in enumerate(OBJECTS, start=1)
        ],
        "csv_records": _number_lines([*OBJECTS.values(), [HEADER, "1,unlisted,40,F"]]),
        "staged_files": [
            (file_id, name, None, _random_timestamp(rng))
            for file_id, name in enumerate(STAGED_FILES, start=1)
        ],
        "staged_lines": _number_lines(
            [*STAGED_FILES.values(), [HEADER, "1,unlisted,40,F"]]
        ),
        "people_feed": _generate_feed(rng),
        "erase_requests": [
            (request_id, person_id, _random_timestamp(rng))
            for request_id, person_id in enumerate(person_ids_to_erase * 2)
        ],
        "age_bands": AGE_BANDS,
        "text_files": [
            (file_id, rng.choice([None, "", "a", "A"]), "t.txt", _random_timestamp(rng))
            for file_id in range(2, 14)
        ],
        "text_lines": _number_lines(
            [
                *(
                    [generate_line() for _ in range(rng.choice([1, 2, 20]))]
                    for _ in range(10)
                ),
                [""],
            ]
        ),
        "tally_lines": [
            (run_id, line_no % 2, line_no, rng.choice(TALLIES))
            for run_id in (-1, 2, 3)
            for line_no in range(30)
        ],
    }


def write_archive(folder: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every archive table as Parquet. Tables missing from ``tables`` are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)
