"""Exact round-trip tests for tokenisation, Simple-8b encoding and token files."""

import os
import random
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st
from tokenizers import Tokenizer

from reelwright.llm import simple8b
from reelwright.llm.batches import lengths_to_bounds
from reelwright.llm.token_files import (
    read_token_files,
    read_token_range,
    write_token_files,
)
from reelwright.llm.tokenizing import Encoder, Vocabulary
from tests.llm.corpus import documents, unpack_ids, generate_text, with_edge_case_rows
from tests.support import assert_rows

FRAGMENTS = [
    *" \n\t\r\x1c\x85\u00a0\u1680\u2003\u2028\u3000a1é€.'\0🎬",
    "  ",
    " the",
    "'s",
    "'ll",
    "<|endoftext|>",
    "語",
]
RUNS = st.tuples(st.integers(0, 63), st.integers(1, 130)).flatmap(
    lambda run: st.lists(
        st.integers(-(run[0] == 63), 2 ** run[0] - 1), min_size=run[1], max_size=run[1]
    )
)


def encode_to_lists(encoder, texts):
    batches = encoder.encode(pa.array(texts, pa.string()))
    return [
        ids[start:end].tolist()
        for _, ids, bounds in batches
        for start, end in pairwise(bounds)
    ]


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return Encoder(vocabulary)


@examples(max_examples=1500, deadline=None, database=None)
@given(
    texts=st.lists(
        st.one_of(st.lists(st.sampled_from(FRAGMENTS)).map("".join), st.text())
    )
)
def test_encoder_matches_reference_tokenizer(encoder, plain_ids, texts):
    assert encode_to_lists(encoder, texts) == list(map(plain_ids, texts))


def test_encoder_passes_full_texts_to_other_tokenizer_types():
    other_vocabulary = Vocabulary.from_file(
        Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=7
    )
    texts = ["Hello,  World", "", "naïve café\n"]
    encodings = Tokenizer.from_str(other_vocabulary.definition).encode_batch(
        texts, add_special_tokens=False
    )
    assert encode_to_lists(Encoder(other_vocabulary), texts) == [
        [*encoding.ids, 7] for encoding in encodings
    ]


def test_simple8b_word_layout():
    values = np.array([*[0] * 120, 1, 2, 3, 2**15 - 1, -100, 2**60 - 1, 2**60, 5, 6])
    encoded = simple8b.encode(values, np.array([0, 128, 129]))
    four_value_word = 12 << 60 | (2**15 - 1) << 45 | 3 << 30 | 2 << 15 | 1
    assert encoded.words.tolist() == [
        1 << 60,
        four_value_word,
        0,
        2**64 - 1,
        0,
        15 << 60 | 5,
        15 << 60 | 6,
    ]
    assert [field.tolist() for field in encoded[1:]] == [
        [0, 6, 7],
        [-100, 2**60],
        [0, 2, 2],
    ]


@examples(max_examples=100, deadline=None, database=None)
@given(st.lists(st.lists(RUNS, max_size=3).map(lambda runs: sum(runs, [])), max_size=3))
def test_simple8b_blocks_decode_individually_and_together(blocks):
    values = sum(blocks, [])
    encoded = simple8b.encode(
        np.array(values, np.int64), lengths_to_bounds(list(map(len, blocks)))
    )
    assert simple8b.decode(encoded.words, encoded.escapes).tolist() == values
    for block, (start, end), escape_offset in zip(
        blocks, pairwise(encoded.word_offsets), encoded.escape_offsets
    ):
        assert (
            simple8b.decode(
                encoded.words[start:end], encoded.escapes[escape_offset:]
            ).tolist()
            == block
        )


def test_token_files_round_trip_in_doc_id_order(
    spark, any_scale, tmp_path, vocabulary, plain_ids
):
    rng = random.Random(7)
    rows = with_edge_case_rows(
        [
            *(generate_text(rng, rng.randrange(400)) for _ in range(40)),
            generate_text(rng, 200_000),
            "x" * 30_000,
        ]
    )
    rng.shuffle(rows)
    write_token_files(documents(spark, rows), str(tmp_path), vocabulary)
    stored = sorted(
        read_token_files(spark, str(tmp_path)).collect(), key=lambda row: row.start
    )

    assert_rows(
        [(row.doc_id, unpack_ids(row.ids)) for row in stored],
        [(doc_id, plain_ids(text)) for doc_id, text in rows],
    )
    assert [row.doc_id for row in stored] == [
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
        None,
        None,
    ]
    assert [row.start for row in stored] == lengths_to_bounds(
        [row.n_tokens for row in stored]
    )[:-1].tolist()
    token_ids = unpack_ids(b"".join(row.ids for row in stored))
    assert sum(
        file.stat().st_size for file in tmp_path.glob("documents/part-*")
    ) < 2.5 * len(token_ids)
    for start, stop in [
        (0, 1),
        (250, 9000),
        (100_000, 100_256),
        (len(token_ids) - 3, 10**9),
        (5, 5),
        (10**9, 10**10),
    ]:
        chunks = sorted(
            read_token_range(spark, str(tmp_path), start, stop).collect(),
            key=lambda row: row.start,
        )
        assert (
            unpack_ids(b"".join(chunk.ids for chunk in chunks)) == token_ids[start:stop]
        )


def test_write_token_files_does_not_overwrite_existing_corpus(
    spark, tmp_path, vocabulary
):
    write_token_files(documents(spark, [(1, "first")]), str(tmp_path), vocabulary)
    with pytest.raises(Exception, match="already exists"):
        write_token_files(documents(spark, [(2, "second")]), str(tmp_path), vocabulary)
    assert_rows(read_token_files(spark, str(tmp_path)).select("doc_id"), [(1,)])
