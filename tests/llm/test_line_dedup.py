"""Test cross-document line deduplication against a naive reference implementation."""

import random

import pytest

from reelwright.llm.line_dedup import drop_shared_lines
from tests.llm.corpus import documents, generate_text, with_edge_case_rows
from tests.llm.plain import remove_shared_lines
from tests.support import assert_rows


def test_keeps_short_lines_and_all_occurrences_in_first_document(spark):
    rows = [
        (5, "Accept cookies\nHome\nmine alone"),
        (2, " ACCEPT COOKIES\r\nHome\naccept cookies"),
        (9, "accept cookies"),
    ]
    assert_rows(
        drop_shared_lines(documents(spark, rows)),
        [(5, "Home\nmine alone", 3, 1), (*rows[1], 3, 0), (9, "", 1, 1)],
    )


@pytest.mark.parametrize(
    "options", [{}, {"min_documents": 9, "min_chars": 0, "keep_first": False}]
)
def test_line_dedup_matches_reference_on_random_corpus(spark, any_scale, options):
    rng = random.Random(1)
    line_pool = [
        "123456789",
        "1234567890",
        "ÉÉÉÉÉÉÉÉÉÉ",
        "éééééééééé",
        "🎬" * 9,
        "\u00a01234567890",
        "\v1234567890\f",
        "",
    ]
    line_pool += [generate_text(rng, 5) for _ in range(30)]
    texts = [
        "\n".join(
            rng.choice([str, str.upper])(line) for line in rng.choices(line_pool, k=6)
        )
        for _ in range(60)
    ]
    rows = with_edge_case_rows(texts)
    assert_rows(
        drop_shared_lines(documents(spark, rows), **options),
        remove_shared_lines(rows, **options),
    )


def test_handles_documents_with_many_lines(spark):
    rows = [
        (step, "\n".join(f"line number {i}" for i in range(0, 200_000, step)))
        for step in (2, 3)
    ]
    assert_rows(drop_shared_lines(documents(spark, rows)), remove_shared_lines(rows))
