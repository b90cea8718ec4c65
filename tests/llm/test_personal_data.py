"""Finding personal data. Every name, number, address and key here is made up for the tests."""

import random

import numpy as np
import pytest

from reelwright.llm.personal_data import find_personal_data, mask_personal_data
from reelwright.llm.weak_supervision import estimate_reliabilities
from tests.llm.corpus import documents, generate_text, with_edge_case_rows
from tests.llm.plain import naive_base_spans
from tests.support import assert_rows

LEARNED_RULE_CASES = [
    (
        "Write to kim [at] example [dot] org today",
        "masked_email",
        "kim [at] example [dot] org",
    ),
    ("Please call me on 030 5550123.", "local_phone", "030 5550123"),
    ("it is (212) 555-0147 now", "local_phone", "(212) 555-0147"),
    ("SSN: 123-45-6789", "national_id", "123-45-6789"),
    (
        "IBAN DE00 1234 5678 9012 3456 78 please",
        "account",
        "DE00 1234 5678 9012 3456 78",
    ),
    ('api_key = "a1b2c3d4e5f6a7b8c9d0e1f2"', "secret", "a1b2c3d4e5f6a7b8c9d0e1f2"),
    ("who lives at 12 Nowhere Lane, upstairs", "address", "12 Nowhere Lane"),
    ("ask Dr. Zorba Quillfeather about it", "name", "Zorba Quillfeather"),
    ("Yesterday Maria Quillfeather left", "name", "Maria Quillfeather"),
]
NON_PII_TEXTS = [
    "commit a1b2c3d4e5f6a7b8c9d0e1f2a3b4c5d6e7f8a9b0",
    "the General Public License, on 2024-03-01, for 1 250 000 EUR",
    "Order number 123456789012 of New Year",
    "at John Street and The The",
    "version 1.2.3.400, pages 12-15",
]


def collect_base_spans(spark, rows):
    annotated_rows = find_personal_data(documents(spark, rows)).collect()
    return [
        (row.doc_id, [span[:3] for span in row.spans if span.is_base])
        for row in annotated_rows
    ]


def test_base_spans_match_reference_patterns(spark):
    rng = random.Random(13)
    fragments = [
        "kim@example.org",
        "a@b.c",
        "192.0.2.1",
        "1.2.3.256",
        "0001.02.3.4",
        "4111 1111 1111 1111",
        "4111111111111112",
    ]
    fragments += ["+1 (212) 555-0147", "+49 30", *"@.-_+%() \n07a🎬é٣", " and ", ", "]
    rows = with_edge_case_rows(
        ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(600)]
    )
    assert_rows(
        collect_base_spans(spark, rows),
        [(doc_id, naive_base_spans(text)) for doc_id, text in rows],
    )


@pytest.mark.parametrize(
    "noise", [0, 3000], ids=["alone", "among many false candidates"]
)
def test_learned_rules_detect_pii_without_false_positives(spark, noise):
    rng = random.Random(14)
    noise_texts = [
        f"{generate_text(rng, 2).title()} and {i} by kim{i}@example.org"
        for i in range(noise)
    ]
    texts = [*(text for text, *_ in LEARNED_RULE_CASES), *NON_PII_TEXTS, *noise_texts]
    annotated_rows = find_personal_data(documents(spark, enumerate(texts))).collect()
    learned_spans = [
        (row.text, s.kind, row.text[s.start : s.end])
        for row in annotated_rows
        for s in row.spans
        if not s.is_base
    ]
    assert_rows(learned_spans, LEARNED_RULE_CASES)


def test_masking_merges_overlapping_spans(spark):
    rows = [
        (1, "🎬 to root@192.0.2.1, or +1 212 555 0147"),
        (2, "nothing here"),
        (3, None),
    ]
    masked_df = mask_personal_data(find_personal_data(documents(spark, rows)), "#")
    assert_rows(
        masked_df.select("doc_id", "text"),
        [(1, "🎬 to #, or #"), (2, "nothing here"), (3, "")],
    )


def test_handles_long_repetitive_text_and_many_matches(spark):
    long_texts = [
        unit * 300_000 + ";a@b.c" for unit in ("a", "7", "1 ", "a.", "+1", "Ab")
    ]
    expected = [
        (doc_id, [("email", len(text) - 5, len(text))])
        for doc_id, text in enumerate(long_texts)
    ]
    expected.append(
        (9, [("email", start, start + 5) for start in range(1, 6 * 30_000, 6)])
    )
    assert_rows(
        collect_base_spans(spark, [*enumerate(long_texts), (9, "éa@b.c" * 30_000)]),
        expected,
    )


def test_estimates_reliabilities_without_labels():
    rng = np.random.default_rng(0)
    true_labels = rng.choice([-1, 1], (50_000, 1))
    reliabilities = np.array([0.95, 0.85, 0.7, 0.6, 0.9])
    votes = np.where(
        rng.random((50_000, 5)) < reliabilities, true_labels, -true_labels
    ) * (rng.random((50_000, 5)) < 0.6)
    estimated, _ = estimate_reliabilities(*np.unique(votes, axis=0, return_counts=True))
    assert estimated == pytest.approx(reliabilities, abs=0.015)
