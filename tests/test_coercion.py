"""Tests for type coercion of raw strings. The malformed values are synthetic."""

from datetime import date
from math import inf, nan

import pytest
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from reelwright.functions import coercion
from reelwright.jobs.ingest import cast_movie_columns
from reelwright.operators.conform import (
    SchemaViolation,
    coerce,
    conform_to_schema,
    require_non_null,
)
from reelwright.schema import MOVIE_COLUMNS, MOVIE_SCHEMA
from tests.awkward import RAW_SCHEMA
from tests.support import assert_rows, make_df, settings

COERCION_CASES = {
    "read_long": {
        "7": 7,
        "007": 7,
        " +42 ": 42,
        "12.7": 12,
        "-12.7": -12,
        ".5": 0,
        "5.": 5,
        "1e3": 1000,
        "1.15E2": 115,
        "0.99999999999999999999": 0,
        "9007199254740993": 2**53 + 1,
        "9223372036854775807": 2**63 - 1,
        "-9223372036854775808": -(2**63),
        "0000000000000000000000001": 1,
    }
    | dict.fromkeys(
        [
            "9223372036854775808",
            "-9223372036854775809",
            "9.223372036854775808e18",
            "1e999",
            "inf",
        ]
    )
    | dict.fromkeys(
        [
            None,
            "",
            " ",
            ".",
            "-",
            "1e",
            "1,200",
            "$5",
            "1 2",
            "0x10",
            "1d",
            "1L",
            "٣",
            "5\n",
            "NaN",
        ]
    ),
    "read_double": {
        "6.5": 6.5,
        " .5 ": 0.5,
        "6e0": 6.0,
        "-1": -1.0,
        "inf": inf,
        "-inf": -inf,
        "1e999": inf,
    }
    | {"Infinity": inf, "+INF": inf, "-infinity": -inf}
    | dict.fromkeys(
        [None, "", " inf", "infinit", "NaN", "nan", "6,5", "7/10", "1.5f", "0x1p3"]
    ),
    "read_boolean": {"True": True, "tRUE": True, "False": False, "FALSE": False}
    | dict.fromkeys([None, "", "0", "no", "False ", "false\n"]),
    "read_date": {
        "2020-02-29": date(2020, 2, 29),
        "1677-09-22": date(1677, 9, 22),
        "2262-04-11": date(2262, 4, 11),
    }
    | dict.fromkeys(
        [
            "1677-09-21",
            "2262-04-12",
            "2021-02-29",
            "0000-00-00",
            "2020",
            "2020-1-1",
            "01/02/2020",
        ]
    )
    | dict.fromkeys(
        [
            None,
            " 2020-01-01",
            "2020-01-01 ",
            "2020-01-01T10:00",
            "+2020-01-01",
            "02020-01-01",
        ]
    ),
    "has_fraction": dict.fromkeys(["12.7", "12.001", ".5", "1e-3"], True)
    | dict.fromkeys(["12.0", "12", "2.5E2"], False),
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("reader", COERCION_CASES)
def test_coercion_functions(spark, reader, ansi):
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        raw_df = make_df(
            spark, [(text,) for text in COERCION_CASES[reader]], "text string"
        )
        assert_rows(
            raw_df.select("text", getattr(coercion, reader)(col("text"))),
            COERCION_CASES[reader].items(),
        )


def test_read_date_parses_day_skipped_by_session_time_zone(spark):
    with settings(spark, {"spark.sql.session.timeZone": "Pacific/Apia"}):
        parsed_df = make_df(spark, [("2011-12-30",)], "text string").select(
            coercion.read_date(col("text"))
        )
        assert_rows(parsed_df, [(date(2011, 12, 30),)])


def test_read_date_supports_multiple_formats(spark):
    date_formats = [
        "yyyy-MM-dd HH:mm:ss",
        "dd/MM/yyyy",
        "yyyy",
        "yyyy-MM",
        "dd.MM.yyyy",
        "MM.dd.yyyy",
    ]
    cases = {
        "2020-01-02 23:59:59": date(2020, 1, 2),
        "03/04/2020": date(2020, 4, 3),
        "2020": date(2020, 1, 1),
    }
    cases |= {
        "1677-10": date(1677, 10, 1),
        "13.01.2020": date(2020, 1, 13),
        "02.02.2020": date(2020, 2, 2),
    }
    cases |= dict.fromkeys(
        [
            "2020-01-02",
            "2020-01-02 24:00:00",
            "29/02/2021",
            "3/4/2020",
            "1677",
            "2020\n",
            None,
        ]
    )
    cases |= dict.fromkeys(["01.02.2020", "13x01x2020"])
    raw_df = make_df(spark, zip(cases), "text string")
    assert_rows(
        raw_df.select("text", coercion.read_date(col("text"), date_formats)),
        cases.items(),
    )
    with pytest.raises(ValueError, match="not a date layout"):
        coercion.read_date(col("text"), ["d MMM yyyy"])


def test_missing_values_use_column_defaults(spark):
    markers = (None, *coercion.MISSING_MARKERS)
    raw_df = make_df(
        spark, [dict.fromkeys(MOVIE_COLUMNS, marker) for marker in markers], RAW_SCHEMA
    )
    (typed_row,) = cast_movie_columns(raw_df).distinct().collect()
    assert {
        name: value for name, value in typed_row.asDict().items() if value is not None
    } == {
        "id": 0,
        "vote_average": 0.0,
        "vote_count": 0,
        "revenue": 0,
        "runtime": 0,
        "adult": True,
        "popularity": 0.0,
    }


def test_missing_value_markers_require_exact_match(spark):
    titles = ["na", "Null", " NA", "NONE", " "]
    typed_df = cast_movie_columns(
        make_df(spark, [{"title": title} for title in titles], RAW_SCHEMA)
    )
    assert_rows(typed_df.select("title"), zip(titles))


def test_coerce_uses_custom_date_format_and_preserves_undeclared_columns(spark):
    raw_df = make_df(
        spark, [("24/12/2019", "NA"), ("2019-12-24", "x")], "day string, note string"
    )
    typed_df = coerce(
        raw_df, StructType().add("day", "date"), {}, date_layouts=["dd/MM/yyyy"]
    )
    assert_rows(typed_df, [(date(2019, 12, 24), "NA"), (None, "x")])


def test_conform_resolves_columns_by_name_and_nulls_uncastable_values(spark):
    budgets = {
        1: (2.9, 2),
        2: (-2.9, -2),
        3: (nan, None),
        4: (2.0**63, None),
        5: (-inf, None),
        6: (None, None),
    }
    rows = [("x", raw_budget, key) for key, (raw_budget, _) in budgets.items()]
    df = conform_to_schema(
        make_df(spark, rows, "extra string, budget double, id int"), MOVIE_SCHEMA
    )
    assert df.schema.toNullable() == MOVIE_SCHEMA.toNullable()
    assert_rows(
        df.select("id", "budget", "title"),
        [(key, expected, None) for key, (_, expected) in budgets.items()],
    )


def test_missing_or_null_id_raises_schema_violation(spark):
    with pytest.raises(SchemaViolation, match="absent"):
        conform_to_schema(make_df(spark, [("x",)], "title string"), MOVIE_SCHEMA)
    with pytest.raises(SchemaViolation, match="nulls"):
        require_non_null(make_df(spark, [{"id": 1}, {"id": None}]), MOVIE_SCHEMA)
