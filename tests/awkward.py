"""A small synthetic test dataset dominated by edge cases: ties, nulls, zeros and unusual text."""

import csv
import io
import random
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from reelwright.schema import MOVIE_COLUMNS, MOVIE_SCHEMA
from tests.support import UPDATE_SCHEMA, make_arrow_table, update

RAW_SCHEMA = StructType([StructField(name, StringType()) for name in MOVIE_COLUMNS])
SCHEMAS = {
    "movie": MOVIE_SCHEMA,
    "movie_snapshot": StructType(
        [
            StructField("budget", DoubleType()) if field.name == "budget" else field
            for field in MOVIE_SCHEMA
        ]
    ).add("keywords", "string"),
    "movie_extract": RAW_SCHEMA,
    "extract_files": StructType()
    .add("file_name", "string")
    .add("extract_date", "date")
    .add("csv_text", "string"),
    "movie_updates": UPDATE_SCHEMA,
}

_LIST_VALUES = [
    None,
    "",
    ",",
    "A",
    "a, B",
    "B,A",
    " A ,a,",
    "\tB,\nC",
    "É, \xa0a",
    "A, B, C, D",
    "D,\x0bA",
]
_VALUES = {
    "title": [
        None,
        "",
        " ",
        "Long Night",
        "long night ",
        "Long Nights",
        "Lung Right",
        "Löng Night🎬",
        'A "B",\r\nC\\',
    ],
    "vote_average": [None, 0.0, 0.1, 5.5, 5.5, 7.25, 10.0, 65.0, -1.0],
    "vote_count": [None, 0, 1, 5, 5, 5, 40, -2],
    "release_date": [
        None,
        date(1500, 1, 1),
        date(1999, 12, 31),
        date(2000, 1, 1),
        date(2023, 12, 31),
        date(2024, 1, 1),
    ]
    + [date(2021, 1, 1), date(2022, 7, 1)] * 2,
    "revenue": [None, 0, 1, 100, 100, 210, 211, -100, -101, 3_000],
    "runtime": [None, 0, 90, 91, -5],
    "adult": [None, True, False],
    "budget": [None, 0, 1, 10, 100, 100, 100, 250, -7],
    "imdb_id": [None] * 6 + ["", " ", "zz1", " ZZ1", "zz2", "zz3"],
    "overview": [None, "", "a plot", "#not a comment"],
    "popularity": [None, 0.0, 0.6, 0.6, 12.5],
    "genres": _LIST_VALUES,
    "production_companies": _LIST_VALUES,
    "production_countries": _LIST_VALUES,
    "spoken_languages": _LIST_VALUES,
}
_RAW_NUMBERS = [
    None,
    "",
    "NA",
    "0",
    "0.0",
    "7",
    "007",
    " 42 ",
    "+5",
    "-12.7",
    ".5",
    "5.",
    "1e3",
    "1.5E-1",
]
_RAW_NUMBERS += [
    "1,200",
    "inf",
    "1e30",
    "9007199254740993",
    "99999999999999999999",
    "٣",
    "0x1F",
    "1d",
]
_RAW_VALUES = dict.fromkeys(
    ["id", "vote_count", "revenue", "runtime", "budget", "popularity"], _RAW_NUMBERS
) | {
    "vote_average": [None, "nan", "0", "6.5", " 7", "6e0", "7/10"],
    "adult": [None, "True", "FALSE", "false ", "maybe", "#N/A"],
    "release_date": [
        None,
        "2020-02-29",
        "2021-02-29",
        "2020",
        "2020-1-1",
        "1677-09-21",
        "1677-09-22",
        "2005-05-05",
    ],
    "title": [*_VALUES["title"], "None", "none", " NA", "1,x\n2,y"],
    "genres": _LIST_VALUES,
}


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for all five input tables."""
    rng = random.Random(seed)

    def sample_values(choices: dict[str, list]) -> dict:
        return {name: rng.choice(options) for name, options in choices.items()}

    def generate_movies(count: int) -> list[dict]:
        ids = (
            rng.choice([0, rng.randrange(-2, 90), rng.randrange(90)])
            for _ in range(count)
        )
        rows = [{"id": movie_id} | sample_values(_VALUES) for movie_id in ids]
        return rows + rng.sample(rows, count // 5)

    outliers = [
        sample_values(_VALUES)
        | {
            "id": 2**40 + index,
            "genres": "A",
            "release_date": date(2010, 1, 1),
            column: value,
        }
        for index, (column, value) in enumerate(
            [("budget", 9_000), ("revenue", 40_000), ("vote_count", 900)]
        )
    ]
    budgets = [None, 0.0, 100.0, 100.9, -7.9, 1e19, float("nan")]
    snapshot = [row | {"budget": rng.choice(budgets)} for row in generate_movies(60)]
    updates = [
        update(
            update_id,
            rng.choice([3, rng.randrange(8), rng.randrange(85, 100)]),
            hour=rng.choice([0, 23.999, 24, 24, 168, rng.randrange(300)]),
            delay=rng.choice([0, 0, 24, 24.001, 150]),
            removed=rng.random() < 0.2,
            **(sample_values(_VALUES) if rng.random() < 0.7 else {}),
        )
        for update_id in rng.sample(range(-5, 500), 90)
    ]

    def generate_extract(
        file_name: str,
        day: int,
        header: list[str],
        row_count: int,
        line_terminator: str,
    ) -> dict:
        buffer = io.StringIO()
        writer = csv.DictWriter(
            buffer, header, extrasaction="ignore", lineterminator=line_terminator
        )
        writer.writeheader()
        writer.writerows(sample_values(_RAW_VALUES) for _ in range(row_count))
        truncated_row = "\n5" if row_count else ""
        return {
            "file_name": file_name,
            "extract_date": date(2024, 3, day),
            "csv_text": buffer.getvalue() + truncated_row,
        }

    return {
        "movie": generate_movies(150) + outliers,
        "movie_snapshot": snapshot,
        "movie_extract": [sample_values(_RAW_VALUES) for _ in range(60)]
        + [{"id": "1"}] * 2,
        "extract_files": [
            generate_extract("plain.csv", 1, list(MOVIE_COLUMNS), 12, "\n"),
            generate_extract(
                "_a b+c%20:[é]*.csv.gz",
                1,
                ["keywords", *reversed(MOVIE_COLUMNS)],
                12,
                "\r\n",
            ),
            generate_extract(".header/only.csv", 2, list(MOVIE_COLUMNS), 0, "\n"),
            generate_extract(
                "narrow.csv", 3, ["id", "Title", "genres", "release_date"], 8, "\n"
            ),
        ],
        "movie_updates": updates + rng.sample(updates, 10),
    }


def write_data_folder(folder: Path, tables: dict[str, list[dict]]) -> str:
    """Write each input table to ``folder`` as Parquet. Tables missing from ``tables`` are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)
