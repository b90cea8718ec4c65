"""Small synthetic corpora for tests."""

import random
import re
import string
from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tests.support import make_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n",
    "\t\r\n\v\f",
    "\0",
    "É",
    "İ ẞ Σ",
    "a\u00a0b\u2028c\u3000",
    "🎬 " * 12,
    "one",
    "One  TWO\n",
]
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a DataFrame of documents with multiple partitions."""
    return make_df(spark, rows, "doc_id long, text string").repartition(3)


def with_edge_case_rows(texts: list[str]) -> list[tuple[int | None, str | None]]:
    """Number the texts from 0 and append edge-case texts, a duplicate row, a duplicate ID, null IDs and extreme IDs."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [
        *rows,
        rows[0],
        (1, texts[2] + " again"),
        (None, texts[3]),
        (None, None),
        (-(2**40), texts[4]),
        (2**40, "end"),
    ]


def generate_text(rng: random.Random, word_count: int) -> str:
    """Generate random text from a vocabulary of a few thousand nonsense words."""
    syllables = "ba ce di fo gu ha je ki lo mu né pö ra si tu".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(word_count)
    )


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def unpack_ids(packed_ids: bytes) -> list[int]:
    return np.frombuffer(packed_ids, "<u4").tolist()
