"""Split large CSV files into small documents of a header and complete records, within the tasks that read them.

Whether a line break ends a record depends on every quote before it, so a task cannot tell from its own file split. The
first pass therefore summarizes each split for both initial quote states: outside quotes and inside. Scanning those
summaries in file order resolves the actual state. Only the *boundary records* at the edges of each split are shuffled
for this. The second pass then reads each split's *interior*, between those records. The interior text is never stored,
and is shuffled only if the table of interior offsets is too large to broadcast.
"""

import sys
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, monotonically_increasing_id
from pyspark.sql.pandas.types import from_arrow_schema

from reelwright.operators.arrow_tasks import map_batches
from reelwright.operators.joins import attach
from reelwright.session import Limit
from reelwright.sources.scratch import materialize, store

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BOM_BYTES = "\ufeff".encode()
_QUOTED_TEXT = r'(?:[^"]|"")*'
_UNQUOTED = r'(?:[^",][^,]*)?'
_TO_OPEN_QUOTE = rf'(?:(?:"{_QUOTED_TEXT}")?{_UNQUOTED},)*"{_QUOTED_TEXT}'
# Match lines that end inside quotes, when starting outside and inside quotes respectively.
_OPENS_QUOTE = rf"\A{_TO_OPEN_QUOTE}\z"
_STAYS_IN_QUOTE = rf'\A{_QUOTED_TEXT}(?:"{_UNQUOTED},{_TO_OPEN_QUOTE})?\z'

_BOUNDARY_FIELDS = {
    "first": pa.int64(),
    "stop": pa.int64(),
    "head": pa.binary(),
    "tail": pa.binary(),
}
_SPLIT_STATE_TYPE = pa.struct(
    _BOUNDARY_FIELDS | {"inside": pa.bool_(), "ends_record": pa.bool_()}
)
_FILE_FIELDS = {"path": pa.string(), "file_name": pa.string()}
_SPLIT_SUMMARY_SCHEMA = pa.schema(
    _FILE_FIELDS
    | {
        "file_size": pa.int64(),
        "block": pa.int64(),
        "size": pa.int64(),
        "views": pa.list_(_SPLIT_STATE_TYPE),
    }
)
_INTERIOR_FIELDS = {
    "block": pa.int64(),
    "inside": pa.bool_(),
    "first": pa.int64(),
    "stop": pa.int64(),
    "header": pa.binary(),
}
_SEGMENT_SCHEMA = pa.schema(_FILE_FIELDS | _INTERIOR_FIELDS | {"csv_text": pa.binary()})
_DOCUMENT_SCHEMA = pa.schema({"file_name": pa.string(), "csv_text": pa.binary()})


def split_into_documents(lines: DataFrame) -> DataFrame:
    """Regroup a line-by-line scan of text files into rows of ``file_name`` and ``csv_text``.

    Each input row has a binary ``line``, the ``path``, ``file_name`` and ``file_size`` (null if compressed) of its
    file, and the offset of its split as ``block``. The job fails if any byte of a file is left unaccounted for.
    """
    spark = lines.sparkSession
    lines = _with_fixed_splits(lines)
    record_bytes = Limit.RECORD_BYTES.of(spark)
    piece_bytes = Limit.PIECE_BYTES.of(spark)
    summaries_df = map_batches(
        lines,
        partial(_summarize_splits, record_bytes),
        from_arrow_schema(_SPLIT_SUMMARY_SCHEMA),
    )
    sorted_df = summaries_df.repartition("path").sortWithinPartitions("path", "block")
    segments_df = materialize(
        map_batches(
            sorted_df,
            partial(_resolve_boundaries, record_bytes),
            from_arrow_schema(_SEGMENT_SCHEMA),
        )
    )

    interiors = store(
        segments_df.where(isnull("csv_text")).select("path", *_INTERIOR_FIELDS)
    )
    joined_df = attach(lines.drop("file_size"), interiors, ["path", "block"])
    if not interiors.can_broadcast:
        joined_df = joined_df.repartition("path", "block").sortWithinPartitions(
            "path", "block", "line_no"
        )
    interior_docs_df = map_batches(
        joined_df,
        partial(_read_interiors, piece_bytes),
        from_arrow_schema(_DOCUMENT_SCHEMA),
    )
    boundary_docs_df = segments_df.where(isnotnull("csv_text")).select(
        *interior_docs_df.columns
    )
    return interior_docs_df.union(boundary_docs_df).withColumn(
        "csv_text", col("csv_text").cast("string")
    )


def _with_fixed_splits(lines: DataFrame) -> DataFrame:
    """Pin the file splits for both passes. Spark otherwise replans them per query, based on the available executors."""
    numbered_jdf = lines.withColumn("line_no", monotonically_increasing_id())._jdf
    spark = lines.sparkSession
    return DataFrame(
        spark._jsparkSession.createDataFrame(numbered_jdf.rdd(), numbered_jdf.schema()),
        spark,
    )


class _LineBatch:
    """Consecutive newline-terminated lines of one split, with each line's effect on the quote state."""

    def __init__(self, lines: pa.Array, is_file_start: bool) -> None:
        self.marks = 0
        while is_file_start and (first_line := lines[0].as_py()).startswith(_BOM_BYTES):
            lines = pa.concat_arrays(
                [pa.array([first_line.removeprefix(_BOM_BYTES)], lines.type), lines[1:]]
            )
            self.marks += len(_BOM_BYTES)
        self.text = b"\n".join([*lines.to_pylist(), b""])
        self.ends = np.cumsum(pc.binary_length(lines).to_numpy() + 1)
        self.is_blank, self._opens, self._stays_open = (
            np.asarray(pc.match_substring_regex(lines, pattern))
            for pattern in (r"\A\r?\z", _OPENS_QUOTE, _STAYS_IN_QUOTE)
        )

    def end_inside(self, starts_in_quotes: bool) -> np.ndarray:
        """Return whether each line ends inside quotes. A line either overwrites, preserves or toggles the quote state."""
        toggle_parity = np.logical_xor.accumulate(self._opens & ~self._stays_open)
        last_reset = np.maximum.accumulate(
            np.arange(1, len(toggle_parity) + 1) * (self._opens == self._stays_open)
        )
        return (
            np.append(starts_in_quotes, self._opens ^ toggle_parity)[last_reset]
            ^ toggle_parity
        )


@dataclass
class _SplitState:
    """The parser state of a split, for one assumed initial quote state.

    The interior runs from offset ``first`` to ``stop``. Both are record boundaries followed by more text, and both are 0
    if there is no such boundary. ``head`` and ``tail`` are the text around it, or None if over the record size limit.
    """

    inside: bool
    first: int = 0
    stop: int = 0
    head: bytes | None = b""
    tail: bytes | None = b""
    size: int = 0
    ends_record: bool = False

    def take(self, lines: _LineBatch, record_bytes: int) -> None:
        ends_in_quotes = lines.end_inside(self.inside)
        ends_record = ~ends_in_quotes & ~lines.is_blank
        boundaries = np.append(0, lines.ends[:-1])[
            np.append(self.ends_record, ends_record[:-1])
        ].tolist()
        if boundaries and not self.first:
            self.first, self.head = self.size + boundaries[0], _concat_within_limit(
                self.tail, lines.text[: boundaries[0]], record_bytes
            )
        if boundaries:
            self.stop, self.tail = self.size + boundaries[-1], b""
        self.tail = _concat_within_limit(
            self.tail, lines.text[boundaries[-1] if boundaries else 0 :], record_bytes
        )
        self.size += len(lines.text)
        self.inside, self.ends_record = bool(ends_in_quotes[-1]), bool(ends_record[-1])


def _concat_within_limit(
    prefix: bytes | None, suffix: bytes | None, limit: int
) -> bytes | None:
    return (
        None
        if prefix is None or suffix is None or len(prefix) + len(suffix) > limit
        else prefix + suffix
    )


def _iter_splits(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[dict, Iterator[_LineBatch]]]:
    """Yield the metadata and line batches of each split that a task reads."""

    def slice_by_split() -> Iterator[tuple[dict, pa.Array]]:
        for batch in filter(len, batches):
            key_changes = (
                pc.not_equal(batch[name][1:], batch[name][:-1])
                for name in ("path", "block")
            )
            metadata = batch.drop_columns(["line", "line_no"])
            for start, end in pairwise(
                [0, *np.flatnonzero(pc.or_(*key_changes)) + 1, len(batch)]
            ):
                yield metadata[start : start + 1].to_pylist()[0], batch["line"][
                    start:end
                ]

    for split, slices in groupby(slice_by_split(), lambda item: item[0]):
        yield split, (
            _LineBatch(lines, not index and not split["block"])
            for index, (_, lines) in enumerate(slices)
        )


def _summarize_splits(
    record_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for split, line_batches in _iter_splits(batches):
        states = [_SplitState(inside=False), _SplitState(inside=True)]
        size = 0
        for lines in line_batches:
            size += lines.marks + len(lines.text)
            for state in states:
                state.take(lines, record_bytes)
        yield pa.RecordBatch.from_pylist(
            [split | {"size": size, "views": list(map(asdict, states))}],
            _SPLIT_SUMMARY_SCHEMA,
        )


def _resolve_boundaries(
    record_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    summaries = (summary for batch in batches for summary in batch.to_pylist())
    for (path, name, size), splits in groupby(
        summaries, lambda row: (row["path"], row["file_name"], row["file_size"])
    ):
        for segment in _resolve_file_boundaries(name, size, splits, record_bytes):
            yield pa.RecordBatch.from_pylist(
                [{"path": path, "file_name": name} | segment], _SEGMENT_SCHEMA
            )


def _resolve_file_boundaries(
    file_name: str, file_size: int | None, splits: Iterable[dict], record_bytes: int
) -> Iterator[dict]:
    """Yield a file's boundary records as documents, and the offsets of each interior. The first record is the header."""

    def build_document(content: bytes | None) -> bytes:
        if content is None:
            raise ValueError(
                f"{file_name} has a record of over {record_bytes} bytes, or an unclosed quote"
            )
        # The empty line prevents a leading U+FEFF in the header from being stripped as a byte order mark.
        return (header or b"\n") + content

    header, buffer, in_quotes, ends_record, bytes_read = None, b"", False, False, 0
    for split in splits:
        if ends_record and not header:
            header, buffer = build_document(buffer), b""
        state = split["views"][in_quotes]
        ends_record = state["ends_record"]
        if state["first"]:
            text = build_document(
                _concat_within_limit(buffer, state["head"], record_bytes)
            )
            header, buffer = header or text, b""
            yield {"csv_text": text}
            yield state | {
                "block": split["block"],
                "inside": in_quotes,
                "header": header,
            }
        buffer = _concat_within_limit(buffer, state["tail"], record_bytes)
        in_quotes = state["inside"]
        bytes_read = bytes_read + split["size"]

    # Spark strips a byte order mark, and a line feed was appended to every line, although the last may not have had one.
    size_diff = 0 if file_size is None else bytes_read - file_size
    if size_diff not in (0, 1, -len(_BOM_BYTES), 1 - len(_BOM_BYTES)):
        raise ValueError(
            f"{file_name} has {file_size} bytes, but {bytes_read} were read"
        )
    if buffer is None and in_quotes:
        yield {"csv_text": build_document(b'"\n')}
    else:
        yield {
            "csv_text": build_document(buffer).removesuffix(
                b"\n" * (size_diff % len(_BOM_BYTES))
            )
        }


def _read_interiors(
    piece_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for split, line_batches in _iter_splits(batches):
        in_quotes, buffer_start, buffer, offset = (
            split["inside"],
            split["first"],
            b"",
            0,
        )
        for lines in line_batches:
            ends_in_quotes = lines.end_inside(in_quotes)
            end_offset = offset + len(lines.text)
            boundaries = offset + lines.ends[~ends_in_quotes]
            boundaries = (
                boundaries[(boundaries > buffer_start) & (boundaries <= split["stop"])]
                - buffer_start
            )
            buffer += lines.text[
                max(split["first"] - offset, 0) : max(split["stop"] - offset, 0)
            ]
            if len(boundaries):
                chunk_offsets = [
                    0,
                    *boundaries[np.diff(boundaries // piece_bytes, append=-1) != 0],
                ]
                documents = [
                    split["header"] + buffer[start:stop]
                    for start, stop in pairwise(chunk_offsets)
                ]
                yield pa.record_batch(
                    [[split["file_name"]] * len(documents), documents],
                    schema=_DOCUMENT_SCHEMA,
                )
                buffer_start, buffer = (
                    buffer_start + chunk_offsets[-1],
                    buffer[chunk_offsets[-1] :],
                )
            in_quotes, offset = ends_in_quotes[-1], end_offset
        if buffer_start != split["stop"]:
            raise ValueError(f"{split['file_name']} changed while it was read")
