"""Encode texts as token ids inside Spark tasks, using the ``tokenizers`` library."""

import json
import os
from collections.abc import Iterator
from dataclasses import astuple, dataclass
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from reelwright.llm.batches import (
    to_binary_array,
    lengths_to_bounds,
    flatten,
    concat_ranges,
    slice_texts_by_size,
    use_small_batches,
)

ID_DTYPE = "<u4"
_DEFAULT_FILE = "byte_bpe_50k.json"
_SHARING_BYTES = 10 << 20
_MAX_CACHE_BYTES = 32 << 20
_BYTES_PER_BATCH = 1 << 19
_WORDS_PER_BATCH = 128


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's JSON definition and the end-of-document token id."""

    definition: str
    end_id: int

    @classmethod
    def from_file(cls, path: str | Path | None = None, *, end_id: int) -> "Vocabulary":
        """Load a tokenizer file, by default ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``. Only the driver needs it."""
        file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], _DEFAULT_FILE)
        return cls(file.read_text(encoding="utf-8"), end_id)


class Encoder:
    """Produces the ids of ``Tokenizer.encode(text, add_special_tokens=False)``, untruncated, followed by the end id.

    A byte-level BPE token never spans a word and the whitespace after it. For such tokenizers, texts are split at those
    boundaries and the ids of each distinct word are stored in a bounded cache. This is several times faster and
    produces the same ids.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._definition = vocabulary.definition
        self._end_id = vocabulary.end_id
        self._forget()

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable parallelism because Spark allocates one core per task.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _token_bytes(self) -> np.ndarray | None:
        return _token_byte_lengths(json.loads(self._definition))

    def encode(self, texts: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield consecutive slices of ``texts`` with their token ids as a ragged array. Texts must not be null."""
        encode_fn = self._by_text if self._token_bytes is None else self._by_word
        for outer_slice in slice_texts_by_size(texts, _SHARING_BYTES):
            for rows, ids, bounds in encode_fn(texts[outer_slice]):
                terminated_ids = np.insert(ids, bounds[1:], self._end_id)
                yield slice(
                    outer_slice.start + rows.start, outer_slice.start + rows.stop
                ), terminated_ids, bounds + np.arange(len(bounds))
            pa.default_memory_pool().release_unused()

    def _by_text(
        self, texts: pa.Array
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        for rows in slice_texts_by_size(texts, _BYTES_PER_BATCH // 8):
            encodings = self._tokenizer.encode_batch_fast(
                texts[rows].to_pylist(), add_special_tokens=False
            )
            ids = np.fromiter(
                chain.from_iterable(encoding.ids for encoding in encodings), ID_DTYPE
            )
            yield rows, ids, lengths_to_bounds(list(map(len, encodings)))

    def _by_word(
        self, texts: pa.Array
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        row_slices = list(slice_texts_by_size(texts, _BYTES_PER_BATCH))
        words, bounds_by_slice = zip(
            *(_split_words(texts[rows]) for rows in row_slices)
        )
        dict_encoded = pa.chunked_array(words).dictionary_encode()
        cache_idx = self._remember(dict_encoded.chunks[-1].dictionary)
        starts = self._bounds[cache_idx]
        lengths = self._bounds[cache_idx + 1] - self._bounds[cache_idx]
        for rows, chunk, text_bounds in zip(
            row_slices, dict_encoded.chunks, bounds_by_slice, strict=True
        ):
            word_idx = chunk.indices.to_numpy()
            token_counts = lengths[word_idx]
            yield rows, self._ids[
                concat_ranges(starts[word_idx], token_counts)
            ], lengths_to_bounds(token_counts)[text_bounds]

    def _forget(self) -> None:
        self._words, self._ids, self._bounds = (
            pa.array([b""]),
            np.zeros(0, ID_DTYPE),
            np.zeros(2, np.int32),
        )

    def _remember(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each of the distinct ``words``, encoding and caching any that are missing."""
        if self._words.nbytes + self._ids.nbytes > _MAX_CACHE_BYTES:
            self._forget()
        matches = pc.index_in(self._words, words)
        cache_idx = np.full(len(words), -1)
        cache_idx[matches.drop_null()] = np.flatnonzero(matches.is_valid())
        if len(misses := np.flatnonzero(cache_idx < 0)):
            cache_idx[misses] = len(self._words) + np.arange(len(misses))
            ids, bounds = self._encode_words(words.take(misses))
            self._words = pa.concat_arrays([self._words, words.take(misses)])
            self._bounds = np.append(
                self._bounds, (len(self._ids) + bounds[1:]).astype(np.int32)
            )
            self._ids = np.append(self._ids, ids)
        return cache_idx

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode words in batches, concatenated at valid split points, then assign ids to words by byte length."""
        data, bounds = flatten(words)
        is_batch_boundary = ~_split_point_mask(data)[bounds]
        is_batch_boundary[::_WORDS_PER_BATCH] = True
        ids = np.concatenate(
            [
                ids
                for _, ids, _ in self._by_text(
                    to_binary_array(data, bounds[is_batch_boundary]).cast(pa.string())
                )
            ]
        )
        return ids, np.searchsorted(lengths_to_bounds(self._token_bytes[ids]), bounds)


class BroadcastEncoder:
    """An :class:`Encoder` for Spark tasks. Python workers reuse broadcasts, so the word cache persists across tasks."""

    def __init__(self, spark: SparkSession, vocabulary: Vocabulary) -> None:
        use_small_batches(spark)
        self._kept = spark.sparkContext.broadcast({"vocabulary": astuple(vocabulary)})

    def close(self) -> None:
        """Destroy the broadcast so workers can release their encoders."""
        self._kept.destroy()

    def encode(self, texts: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """See :meth:`Encoder.encode`."""
        worker_state = self._kept.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = Encoder(Vocabulary(*worker_state["vocabulary"]))
        return worker_state["encoder"].encode(texts)


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the words (with leading whitespace) followed by an empty sentinel, and each text's first word index."""
    data, bounds = flatten(texts)
    is_split_point = _split_point_mask(data)
    is_split_point[bounds] = True
    split_points = np.flatnonzero(is_split_point)
    return to_binary_array(data, np.append(split_points, len(data))), np.searchsorted(
        split_points, bounds
    )


def _split_point_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask over all offsets, including the end, marking spaces and line feeds that follow non-whitespace."""
    mask = np.append((data == 0x20) | (data == 0x0A), False)
    mask[0] = False
    mask[1:] &= data > 0x20
    # In UTF-8, all non-ASCII whitespace is either two bytes starting with C2 or three bytes starting with E1 to E3.
    mask[2:] &= data[:-1] != 0xC2
    mask[3:] &= (data[:-2] < 0xE1) | (data[:-2] > 0xE3)
    return mask


def _token_byte_lengths(definition: dict) -> np.ndarray | None:
    """Return each token's length in bytes, indexed by id, or None if the tokenizer is not a plain byte-level BPE."""
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    added_tokens = definition["added_tokens"]
    is_plain_bpe = (
        (model.get("type"), pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not (definition["normalizer"] or pre_tokenizer["add_prefix_space"])
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
        and not any(
            character.isspace()
            for token in added_tokens
            for character in token["content"]
        )
    )
    if not is_plain_bpe:
        return None
    length_by_id = {token_id: len(token) for token, token_id in model["vocab"].items()}
    length_by_id |= {
        token["id"]: len(token["content"].encode()) for token in added_tokens
    }
    lengths = np.zeros(max(length_by_id) + 1, np.int32)
    lengths[list(length_by_id)] = list(length_by_id.values())
    return lengths
