"""Test the built-in queries and the pipeline on sample data against SQL and naive reference implementations."""

from hashlib import sha256
from itertools import accumulate
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql.functions import col, length, lit

import corpus_pipeline
from reelwright.llm import queries
from reelwright.llm.sql import get_statement
from reelwright.sources.scratch import materialize
from reelwright.sources.tables import read_table, table_path
from tests.llm import plain
from tests.llm.corpus import documents, unpack_ids, with_edge_case_rows
from tests.support import assert_rows, assert_same_table, run_sql


def pairs(df):
    return [tuple(row) for row in df.select(df.columns[0], "text").collect()]


def checksum(ids):
    return crc32(np.array(ids, "<u4").tobytes())


@pytest.fixture(scope="module")
def rows(spark, sample_dir):
    return sorted(pairs(read_table(spark, sample_dir, "documents")))


@pytest.mark.parametrize("query", [queries.shared_lines, queries.benchmark_leaks])
def test_query_matches_reference_sql(spark, sample_dir, query):
    assert_same_table(
        query(spark, sample_dir).toArrow(),
        run_sql(get_statement(query.__name__), sample_dir),
    )


def test_token_file_contents(spark, sample_dir, rows, plain_ids):
    encoded = [[*plain_ids(text)[:-1], 0] for _, text in rows]
    starts = accumulate(map(len, encoded), initial=0)
    expected = [
        (doc_id, start, len(ids), checksum(ids))
        for (doc_id, _), start, ids in zip(rows, starts, encoded)
    ]
    assert_rows(queries.token_file_contents(spark, sample_dir), expected)


def test_repeated_substrings(spark, sample_dir):
    small_sample_dir = sample_dir.replace("sf0.01", "sf0.001")
    reference = plain.naive_substring_dedup(
        pairs(read_table(spark, small_sample_dir, "documents")), 200
    )
    expected = [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for doc_id, size, spans, kept_bytes in reference
    ]
    assert_rows(queries.repeated_substrings(spark, small_sample_dir), expected)


def test_near_duplicate_groups(spark, sample_dir, rows):
    expected = [
        (doc_id, f"{simhash:016x}", group_id)
        for doc_id, simhash, group_id in plain.naive_simhash_groups(rows)
    ]
    assert_rows(queries.near_duplicate_groups(spark, sample_dir), expected)


def test_quality_verdicts(spark, sample_dir, rows):
    verdicts = queries.quality_verdicts(spark, sample_dir).collect()
    assert_rows(
        [row[:7] for row in verdicts],
        [plain.naive_quality_metrics(*row) for row in rows],
    )
    assert all(
        row.kept == (not row.base_failed and not row.rejected_by) for row in verdicts
    )


def test_packed_pieces(spark, sample_dir, rows, plain_ids):
    encoded = {doc_id: plain_ids(text) for doc_id, text in rows}
    pieces = queries.packed_pieces(spark, sample_dir).collect()
    for piece in pieces:
        ids = encoded[piece.doc_id]
        assert (piece.doc_tokens, piece.ids_crc32) == (
            len(ids),
            checksum(ids[piece.start :][: piece.length]),
        )
        assert piece.offset + piece.length <= 2048
    total_tokens = sum(map(len, encoded.values()))
    assert (
        sum(piece.length for piece in pieces)
        == total_tokens
        > 0.99 * 2048 * len({piece.sequence_id for piece in pieces})
    )


def test_personal_data_spans(spark, sample_dir, rows):
    reports = sorted(queries.personal_data_spans(spark, sample_dir).collect())
    for (doc_id, text), report in zip(rows, reports, strict=True):
        spans = plain.naive_base_spans(text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("email", "ip", "card", "phone")
        ]
        assert report[:6] == (
            doc_id,
            *counts,
            sha256(serialized_spans.encode()).hexdigest(),
        )
        assert report.spans.startswith(serialized_spans)
        assert ("secret:" in report.spans) >= ('token = "' in text)
        assert report.spans == serialized_spans or "token" in text.lower()


def test_each_stage_transforms_previous_stage_output(spark, sample_dir, plain_ids):
    stage_dfs = [read_table(spark, sample_dir, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], sample_dir)))
    pieces = stage_dfs.pop().orderBy("doc_id", "start").collect()
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs)
    assert not stage_dfs[-1].filter(col("n_chars") != length("text")).count()

    raw, filtered, line_deduped, doc_deduped, decontaminated = (
        sorted(pairs(df)) for df in stage_dfs
    )
    accepted_ids = {
        row.doc_id
        for row in queries.quality_verdicts(spark, sample_dir).filter("kept").collect()
    }
    assert filtered == [row for row in raw if row[0] in accepted_ids]
    assert (
        line_deduped
        == [row[:2] for row in plain.remove_shared_lines(filtered)]
        != filtered
    )
    assert doc_deduped == [
        row
        for row, (*_, group_id) in zip(
            line_deduped, plain.naive_simhash_groups(line_deduped)
        )
        if group_id == row[0]
    ]
    contamination_report = plain.naive_contamination_report(
        doc_deduped, pairs(read_table(spark, sample_dir, "benchmark"))
    )
    assert decontaminated == [
        row
        for row, (*_, contaminated) in zip(doc_deduped, contamination_report)
        if not contaminated
    ]
    assert (
        len(raw)
        > len(filtered)
        > len(doc_deduped)
        > len(decontaminated)
        > 0.6 * len(raw)
    )
    assert unpack_ids(b"".join(piece.ids for piece in pieces)) == [
        token for _, text in decontaminated for token in plain_ids(text)
    ]


@pytest.mark.parametrize("is_empty", [False, True], ids=["odd rows", "empty tables"])
def test_pipeline_handles_edge_case_rows_and_empty_tables(
    spark, sample_dir, tmp_path, is_empty
):
    texts = [
        " ".join(f"word{i}x{pos}" for pos in range(100_000 if i == 5 else 20))
        for i in range(7)
    ]
    extra_columns = {
        name: lit(None).cast("string")
        for name in ("lang", "row", "kept", "n_lines", "ids", "fingerprint")
    }
    tables = {
        "documents": documents(spark, with_edge_case_rows(texts)).withColumns(
            extra_columns
        ),
        "labels": spark.sql(
            "SELECT * FROM VALUES (0L, 1), (NULL, 0), (1L, NULL) AS labels(doc_id, quality)"
        ),
        "benchmark": documents(spark, [(1, texts[6]), (None, None)]).toDF(
            "item_id", "text"
        ),
    }
    for name, df in tables.items():
        df.filter(lit(not is_empty)).write.parquet(table_path(tmp_path, name))
    packed_df = corpus_pipeline.run(spark, str(tmp_path)).filter(
        "start = 0 AND doc_tokens > 1"
    )
    expected = [] if is_empty else [-(2**40), 0, 1, 1, 2, 3, 5]
    assert_rows(packed_df.select("doc_id"), zip(expected))
