"""Test the positional index and benchmark contamination detection against a brute-force window scan."""

import random

import pytest

from reelwright.llm.decontamination import drop_contaminated, mark_contamination
from reelwright.llm.phrase_index import PhraseIndex
from tests.llm.corpus import documents, generate_text, with_edge_case_rows
from tests.llm.plain import naive_contamination_report, find_phrase_spans
from tests.support import assert_rows, make_df

REPORT_COLUMNS = ("doc_id", "n_words", "n_hit", "item_ids", "contaminated")


def benchmark(spark, items):
    return make_df(spark, items, "item_id long, text string")


@pytest.fixture(scope="module")
def leaky():
    rng = random.Random(5)
    items = [(item_id, generate_text(rng, 25)) for item_id in (2, 10, 11)]
    items += [
        (3, items[0][1]),
        (10, "Short Item"),
        (4, "so " * 12),
        (5, None),
        (6, "?!"),
        (None, "end"),
        (7, "never seen"),
    ]
    texts = []
    for _ in range(50):
        words = rng.choice(items[:3])[1].split()[rng.randrange(12) :][
            : rng.choice([9, 10, 11, 25])
        ]
        if rng.random() < 0.3:
            words.insert(5, "inserted")
        texts.append(
            f"{generate_text(rng, 20)} {rng.choice([' ', '_', ', ', '.\n']).join(words)} {generate_text(rng, 20)}"
        )
    return (
        with_edge_case_rows(
            [
                *texts,
                "a SHORT-item",
                "so " * 30,
                "so " * 9,
                " ".join(text for _, text in items[:3]),
            ]
        ),
        items,
    )


@pytest.mark.parametrize("slop", [0, 1])
def test_contamination_report_matches_reference(spark, any_scale, leaky, slop):
    rows, items = leaky
    marked_df = mark_contamination(
        documents(spark, rows), benchmark(spark, items), slop=slop
    )
    assert_rows(
        marked_df.select(*REPORT_COLUMNS), naive_contamination_report(rows, items, slop)
    )


def test_drop_contaminated_keeps_only_clean_rows(spark, leaky):
    rows, items = leaky
    clean_rows = [
        row
        for row, (*_, contaminated) in zip(
            rows, naive_contamination_report(rows, items)
        )
        if not contaminated
    ]
    assert_rows(
        drop_contaminated(documents(spark, rows), benchmark(spark, items)), clean_rows
    )
    assert_rows(drop_contaminated(documents(spark, rows), benchmark(spark, [])), rows)


@pytest.mark.parametrize("slop", [0, 3])
def test_saved_index_finds_all_phrase_and_proximity_matches(spark, tmp_path, slop):
    rng = random.Random(slop)
    texts = [rng.choices("abcd", [8, 4, 2, 1], k=40) for _ in range(12)]
    phrases = list(
        enumerate(rng.choices("abcd", k=rng.randint(1, 5)) for _ in range(25))
    )
    PhraseIndex.build(
        documents(spark, enumerate(map(" ".join, texts))), str(tmp_path / "index")
    )
    index = PhraseIndex.open(spark, str(tmp_path / "index"))
    matches_df = index.find(
        make_df(spark, phrases, "phrase_id long, words array<string>"), slop
    )
    assert_rows(
        matches_df.select("doc_id", "phrase_id", "start", "end", "gaps"),
        [
            (doc_id, phrase_id, start, end, end - start - len(phrase))
            for doc_id, words in enumerate(texts)
            for phrase_id, phrase in phrases
            for start, end in find_phrase_spans(words, phrase, slop)
        ],
    )


def test_detects_contamination_at_end_of_long_document(spark):
    item = generate_text(random.Random(6), 12)
    marked_df = mark_contamination(
        documents(spark, [(1, "filler " * 400_000 + item)]),
        benchmark(spark, [(8, item)]),
    )
    assert_rows(marked_df.select(*REPORT_COLUMNS), [(1, 400_012, 12, ["8"], True)])
