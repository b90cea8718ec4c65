"""Tests for reading CSV extracts. The malformed files are synthetic."""

import csv
import gzip
import io
import random
import re
from concurrent.futures import ThreadPoolExecutor

import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st

from reelwright.session import Limit
from reelwright.sources.extracts import (
    describe_structure,
    uri_to_escaped_path,
    parse_records,
    read_documents,
    read_extract,
)
from reelwright.sources.landing import unescape_file_name, land_files
from tests.support import LARGE_DATA_CONFIG, assert_rows, make_df, measured, settings

COLUMNS = ["a", "b", "c"]


def write_csv_files(directory, files: dict[str, str]) -> str:
    for name, text in files.items():
        (directory / name).write_bytes(
            gzip.compress(text.encode()) if name.endswith(".gz") else text.encode()
        )
    return str(directory)


def documents(spark, files: dict[str, str]):
    return make_df(spark, files.items(), "file_name string, csv_text string")


def split_read_config(split_bytes: int, batch_lines: int = 10_000) -> dict[str, str]:
    return {
        Limit.WHOLE_FILE_BYTES.key: "0",
        "spark.sql.files.maxPartitionBytes": str(split_bytes),
        "spark.sql.files.maxPartitionNum": "8",
        "spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_lines),
    }


def test_parses_csv_dialect_edge_cases(spark, tmp_path, any_scale):
    files = {
        "quotes.csv": 'a,b,c\n1,"say ""hi"", twice\nand\r\nagain",x\n2,"3,fake,record\n4,another,one","\\"\n',
        "crlf.csv": 'a,b,c\r\n\r\n#5, y ,"z"\r\n6,"two\r\n\r\nlines",end\r\n',
        "short.csv": 'a,b,c\n7\n\n \n8,NA\n,,\n9,5" disc,lone\rreturn',
        "re ordered+.csv": '\ufeffextra,"c",a,B\nignored,"NULL",10,ignored\n',
        "packed.csv.gz": '\n\na,b\n11,""\n',
        "header.csv": "a,b,c",
        "empty.csv": "",
    }
    assert_rows(
        read_extract(spark, write_csv_files(tmp_path, files), COLUMNS),
        [
            ("quotes.csv", "1", 'say "hi", twice\nand\r\nagain', "x"),
            ("quotes.csv", "2", "3,fake,record\n4,another,one", "\\"),
            ("crlf.csv", "#5", " y ", "z"),
            ("crlf.csv", "6", "two\r\n\r\nlines", "end"),
            ("short.csv", "7", None, None),
            ("short.csv", " ", None, None),
            ("short.csv", "8", None, None),
            ("short.csv", None, None, None),
            ("short.csv", "9", '5" disc', "lone\rreturn"),
            ("re ordered+.csv", "10", None, None),
            ("packed.csv.gz", "11", None, None),
        ],
    )


@pytest.mark.parametrize(
    ("record", "complaint"),
    [
        ("1,2,3,", "surplus fields"),
        ('1,"open\n2,3,4', "an unclosed quote"),
        ('1,2,"""', "unclosed"),
    ],
)
def test_malformed_record_raises_with_file_name(
    spark, tmp_path, any_scale, record, complaint
):
    input_dir = write_csv_files(tmp_path, {"bad.csv": f"a,b,c\n0,0,0\n{record}"})
    with pytest.raises(Exception, match=f"bad.csv .*{complaint}"):
        read_extract(spark, input_dir, COLUMNS).select("a").collect()


def test_long_field_is_not_truncated(spark):
    field = 'x""y,\n' * 200_000
    records_df = parse_records(
        documents(spark, {"f": f'a,b\n"{field}",end'}), ["a", "b"]
    )
    assert_rows(records_df, [("f", field.replace('""', '"'), "end")])


@examples(max_examples=10, deadline=None, database=None)
@given(
    rows=st.lists(
        st.tuples(*[st.text('ab,"\\#\r\n é🎬', max_size=6)] * 3), max_size=40
    ),
    quoting=st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
    line_end=st.sampled_from(["\n", "\r\n"]),
)
def test_csv_writer_output_round_trips(spark, rows, quoting, line_end):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting, lineterminator=line_end).writerows(
        [COLUMNS, *rows]
    )
    records_df = parse_records(
        documents(spark, {"f": buffer.getvalue()}), COLUMNS
    ).drop("file_name")
    assert_rows(records_df, [[field or None for field in row] for row in rows])


@pytest.mark.parametrize("batch_lines", [1, 7])
def test_split_read_of_large_file_matches_csv_reader(spark, tmp_path, batch_lines):
    rng = random.Random(batch_lines)
    fields = [
        "x",
        "",
        'in"side',
        '"a,b"',
        '"\n"',
        '"""\n"",\n"',
        '",\n\n\nplain\r\nlines\n,"',
    ]
    fields.append('"' + "long\n" * 150 + '"')
    records = (
        ",".join([str(i), *rng.choices(fields, [9] * 7 + [1], k=2)]) for i in range(400)
    )
    text = "\r\n".join(["a,b,c", *records])
    input_dir = write_csv_files(tmp_path, {"large.csv": text})
    split_config = LARGE_DATA_CONFIG | split_read_config(600, batch_lines)
    with settings(spark, split_config):
        chunks_df = read_documents(spark, input_dir)
    assert chunks_df.count() > 50
    expected = [
        [field or None for field in row]
        for row in csv.reader(io.StringIO(text, newline=""))
    ][1:]
    assert_rows(parse_records(chunks_df, COLUMNS).drop("file_name"), expected)


def test_header_can_span_lines_and_splits(spark, tmp_path):
    input_dir = write_csv_files(
        tmp_path,
        {
            "f.csv": "\n" * 90
            + 'a,"'
            + "two\nlines" * 30
            + '",c\n'
            + "1,x,3\n" * 1000
            + "4,y,6\r"
        },
    )
    with settings(spark, split_read_config(64)):
        assert_rows(
            read_extract(spark, input_dir, ["a", "c"]).drop("file_name"),
            [("1", "3")] * 1000 + [("4", "6\r")],
        )


@pytest.mark.parametrize("split_bytes", [1, 5, 6])
def test_header_can_end_at_split_boundary(spark, tmp_path, split_bytes):
    input_dir = write_csv_files(
        tmp_path, {"f.csv": "a,b,c\n" + "".join(f"{i}\n" for i in range(9))}
    )
    with settings(spark, split_read_config(split_bytes)):
        assert_rows(
            read_extract(spark, input_dir, ["a"]), [("f.csv", str(i)) for i in range(9)]
        )


def test_unclosed_quote_in_header_raises(spark, tmp_path, any_scale):
    with pytest.raises(Exception, match="bad.csv has a header with an unclosed quote"):
        read_extract(
            spark, write_csv_files(tmp_path, {"bad.csv": 'a,"b,c\n1,2,3\n'}), COLUMNS
        ).collect()


CSV_FIELDS = st.sampled_from(
    [
        "a",
        "b",
        "c",
        "",
        "é",
        "\r",
        "\ufeff",
        'x"y',
        '"b"',
        '"\n"',
        '"\r\n,""\n\n"',
        '"q"r"',
    ]
)
CSV_LINES = st.tuples(
    st.lists(CSV_FIELDS, min_size=3, max_size=3).map(",".join),
    st.sampled_from(["\n", "\r\n", "\n\r\n\n"]),
)
CSV_FILES = st.tuples(
    st.sampled_from(["", "\ufeff", "\ufeff\ufeff", "\n", "\ufeff\r\n"]),
    st.lists(CSV_LINES.map("".join), max_size=8).map("".join),
    st.sampled_from(
        ["", "end", "end\r", "\r", '"\n"', '"open', '"open\nx\n', "1,2,3,4"]
    ),
).map("".join)


@examples(max_examples=6, deadline=None, database=None, derandomize=True)
@given(
    texts=st.lists(CSV_FILES, min_size=8, max_size=8, unique=True),
    split=st.integers(4, 60),
    batch=st.integers(1, 5),
)
def test_whole_file_and_split_reads_give_same_rows_or_errors(
    spark, tmp_path_factory, texts, split, batch
):
    files = {f"{i}.csv{'' if i else '.gz'}": text for i, text in enumerate(texts)}
    input_dir = write_csv_files(tmp_path_factory.mktemp("files"), files)
    whole_files = read_documents(spark, input_dir).collect()
    with settings(
        spark, split_read_config(split, batch) | {Limit.PIECE_BYTES.key: "9"}
    ):
        chunks = read_documents(spark, input_dir).collect()

    def get_rows_or_error(file_chunks):
        try:
            return sorted(
                map(
                    repr,
                    parse_records(
                        make_df(
                            spark, file_chunks, "file_name string, csv_text string"
                        ),
                        COLUMNS,
                    ).collect(),
                )
            )
        except Exception as error:
            return re.search(r"has a (record|header) with [a-z ]+", str(error))[0]

    with ThreadPoolExecutor(4) as pool:
        results = [
            pool.map(
                get_rows_or_error,
                [[row for row in rows if row[0] == name] for name in files],
            )
            for rows in (whole_files, chunks)
        ]
        assert list(results[0]) == list(results[1])


def test_split_read_does_not_shuffle_or_materialize_file(spark, tmp_path):
    rng = random.Random(0)
    text = "a,b,c\n" + "".join(
        f'{i},"{rng.getrandbits(200)}\n",x\n' for i in range(60_000)
    )
    with settings(spark, split_read_config(1 << 19)), measured(spark) as metrics:
        assert (
            read_extract(
                spark, write_csv_files(tmp_path, {"f.csv": text}), COLUMNS
            ).count()
            == 60_000
        )
    assert metrics["shuffleWriteBytes"] + metrics["outputBytes"] < len(text) / 100


@pytest.mark.parametrize(
    ("ending", "complaint"),
    [("", "with an unclosed quote"), ('"\n1\n', "of over 1000 bytes")],
)
def test_unclosed_or_oversized_field_raises_without_shuffling_file(
    spark, tmp_path, ending, complaint
):
    rng = random.Random(0)
    text = (
        'a,b\n1,"open\n'
        + "".join(f"{rng.getrandbits(200)}\n" for _ in range(20_000))
        + ending
    )
    with settings(
        spark, split_read_config(1 << 17) | {Limit.RECORD_BYTES.key: "1000"}
    ), measured(spark) as metrics:
        with pytest.raises(Exception, match=f"f.csv has a record {complaint}"):
            read_extract(
                spark, write_csv_files(tmp_path, {"f.csv": text}), COLUMNS
            ).collect()
    assert metrics["shuffleWriteBytes"] < len(text) / 100


def test_uri_with_glob_characters_reads_single_file(spark, tmp_path):
    write_csv_files(tmp_path, {"a *[1]{+}%41.csv": "a\n1", "a x1+A.csv": "a\n2"})
    uri = (tmp_path / "a *[1]{+}%41.csv").as_uri()
    assert_rows(
        read_extract(spark, uri_to_escaped_path(uri), ["a"]),
        [("a *[1]{+}%41.csv", "1")],
    )


def test_describe_structure_reports_malformed_files_without_raising(spark):
    files = {
        "sound": 'a,b,c\n1,"x\ny",\n\n,,\n',
        "ragged": "z,c,A\r\n1\r\n1,2,3,4\r\n1,2,3",
        "unclosed": 'a,b,c\n1,"open\n2,3,4\n',
        "header": "a,b,c\n",
        "empty": "",
    }
    assert_rows(
        describe_structure(documents(spark, files), COLUMNS),
        [
            ("sound", 2, 0, 1, "", ""),
            ("ragged", 3, 2, 0, "a,b", "A,z"),
            ("unclosed", 1, 1, 1, "", ""),
            ("header", 0, 0, 0, "", ""),
            ("empty", 0, 0, 0, "a,b,c", ""),
        ],
    )


def test_land_files_preserves_names_and_contents(spark, tmp_path):
    names = [
        "plain_01.csv",
        "_hidden.csv",
        ".csv",
        "../outside.csv",
        "a b+c%20:é*[1].csv",
        "plain text.gz",
    ]
    files = {name: f"a\r\n{i}é" for i, name in enumerate(names)}
    landing_dir = tmp_path / "land ing"
    land_files(documents(spark, files), str(landing_dir))
    assert (landing_dir / "plain_01.csv").exists() and list(tmp_path.iterdir()) == [
        landing_dir
    ]
    assert_rows(
        read_documents(spark, str(landing_dir)).select(
            unescape_file_name("file_name"), "csv_text"
        ),
        files.items(),
    )
