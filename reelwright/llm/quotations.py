"""Reconstruct conversations from email or forum messages that are linked only by quoted passages.

Messages have an integer ``message_id``, a ``sent_at`` of any orderable type, a ``role`` and a ``text``. A line's quote
level is its number of leading ``>`` markers.

Each message is parsed map-side into its unquoted text and passage hashes. Quoted text is never stored or shuffled, and
unquoted text is shuffled only once, for the join with the resolved links.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_join,
    array_remove,
    asc_nulls_last,
    btrim,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    flatten,
    floor,
    format_string,
    get,
    greatest,
    inline,
    isnull,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    replace,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from reelwright.functions.planning import prevent_inlining, let
from reelwright.llm.documents import text_or_empty
from reelwright.operators.joins import SkewedLookupJoin
from reelwright.operators.ordered import SlicedWindow, running_totals
from reelwright.sources.scratch import freeing_shuffles, materialize, store

_QUOTE_PREFIX_PATTERN = r"^(?:[ \t]*+>)*+"
_ATTRIBUTION_PATTERN = (
    r"(?iu)(?:\b(?:wrote|writes|said|escribió)|a écrit|\bschrieb\b.{0,80})\h?:\s*+$"
)
# Matches a sentence end or a blank line. The single leading character class lets the regex engine skip most text.
_PASSAGE_BREAK_PATTERN = r"[.!?\n](?:(?<!\n)\s|(?<=\n)[ \t\r]*+\n)"


def link_quotations(messages: DataFrame, *, min_chars: int = 12) -> DataFrame:
    """Link each message to its parent and order the resulting conversations.

    A text's passages are its sentences with at least ``min_chars`` alphanumeric characters, plus the full text.
    Matching uses only lowercased letters and digits, so quotes may be trimmed or rewrapped. Each quoted passage votes
    for the latest earlier message that contains it unquoted, weighted by its length divided by the number of such
    messages. The parent is the highest-weighted candidate at the lowest quote level that has one; the latest wins ties.

    Returns one row per message with ``conversation_id`` (the root message's id), ``turn`` (zero-based in send order, so
    replies follow their parents), ``message_id``, ``parent_id``, ``depth``, ``role``, and ``text`` stripped of quotes
    and attribution lines. ``thread`` uniquely identifies a conversation even when message ids are not unique.

    A message with no matching quote starts a new conversation. Null text is treated as empty, null timestamps sort
    last, and timestamp ties are broken by id. Null ids and roles are preserved. Duplicate rows count once, but distinct
    messages may share an id. Empty input produces empty output. Other columns are ignored.
    """
    with freeing_shuffles(messages.sparkSession):
        parsed = materialize(_parse_messages(messages, min_chars))
        sequence_numbers = materialize(_assign_sequence_numbers(parsed))
        passages = _deduplicate_messages(parsed, "passages").join(
            sequence_numbers.hint("merge"), "identity"
        )
        parents = materialize(
            _find_parents(passages.select("number", inline("passages")))
        )
        linked = sequence_numbers.select("number", "identity.message_id").join(
            parents.hint("merge"), "number", "left"
        )
        threads = _resolve_threads(linked).withColumn("turn", lit(1))
        numbered_turns = running_totals(
            threads, ["thread"], ["number"], ["turn"], many_groups=True
        )
    turn_metadata = numbered_turns.join(sequence_numbers.hint("merge"), "number")
    turns = _deduplicate_messages(parsed, "role", "text").join(
        turn_metadata.hint("merge"), "identity"
    )
    turn = col("turn_before").alias("turn")
    return turns.select(
        "thread",
        "conversation_id",
        turn,
        "message_id",
        "parent_id",
        "depth",
        "role",
        "text",
    )


def format_chats(
    turns: DataFrame, *, template: str = "<|%s|>\n%s<|end|>\n", max_turns: int = 64
) -> DataFrame:
    """Render the output of :func:`link_quotations` as training text, formatting ``template`` with each role and text.

    Conversations longer than ``max_turns`` are split into rows numbered by ``part`` to avoid collecting them in full.
    Each row also lists its ``message_ids`` and their ``parent_ids``. A null role defaults to ``user``. Messages with no
    unquoted text are listed but not rendered.
    """
    rendered = format_string(template, coalesce("role", lit("user")), "text")
    entry = struct(
        "turn",
        "message_id",
        "parent_id",
        when(col("text") != "", rendered).alias("written"),
    )
    parts = turns.groupBy(
        "thread", "conversation_id", floor(col("turn") / max_turns).alias("part")
    )
    return parts.agg(sort_array(collect_list(entry)).alias("turns")).select(
        "conversation_id",
        "part",
        col("turns.message_id").alias("message_ids"),
        col("turns.parent_id").alias("parent_ids"),
        array_join("turns.written", "").alias("text"),
    )


def _parse_messages(messages: DataFrame, min_chars: int) -> DataFrame:
    """Parse each row into ``identity`` (the deduplication key), ``role``, unquoted ``text`` and ``passages``."""
    identity = struct(
        "sent_at", "message_id", xxhash64("role", text_or_empty()).alias("content")
    )
    with_lines = messages.select(
        identity.alias("identity"),
        "role",
        prevent_inlining(_parse_lines(text_or_empty())).alias("lines"),
    )
    lines = col("lines")
    unquoted = regexp_replace(
        _text_at_quote_level(lines, lit(0)), r"\n(?:[ \t\r]*+\n)++", "\n\n"
    )
    by_level = transform(
        array_distinct(lines["level"]),
        lambda level: _extract_passages(lines, level, min_chars),
    )
    return with_lines.select(
        "identity",
        "role",
        btrim(unquoted, lit(" \t\r\n")).alias("text"),
        flatten(by_level).alias("passages"),
    )


def _assign_sequence_numbers(parsed: DataFrame) -> DataFrame:
    """Assign each identity a ``number`` in send order. Materialize the result so that retries cannot change it."""
    order = (
        asc_nulls_last(f"identity.{name}")
        for name in ("sent_at", "message_id", "content")
    )
    return (
        parsed.select("identity")
        .distinct()
        .orderBy(*order)
        .withColumn("number", monotonically_increasing_id())
    )


def _deduplicate_messages(parsed: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate on ``identity``. Duplicates are reduced map-side, and a join on the same key reuses the shuffle."""
    return parsed.select("identity", *columns).dropDuplicates(["identity"])


def _parse_lines(text: Column) -> Column:
    """Parse each line's quote ``level`` and ``content``, blanking attributions ("Kim wrote:") above a deeper quote."""

    def parse_line(line: Column) -> Column:
        def split_prefix(prefix: Column) -> Column:
            level = length(prefix) - length(replace(prefix, lit(">")))
            return struct(
                level.alias("level"), substr(line, length(prefix) + 1).alias("content")
            )

        return let(regexp_extract(line, _QUOTE_PREFIX_PATTERN, 0), split_prefix)

    def strip_attributions(lines: Column) -> Column:
        def blank_if_attribution(line: Column, i: Column) -> Column:
            precedes_quote = (
                greatest(get(lines, i + 1)["level"], get(lines, i + 2)["level"])
                > line["level"]
            )
            is_attribution = precedes_quote & line["content"].rlike(
                _ATTRIBUTION_PATTERN
            )
            return when(is_attribution, line.withField("content", lit(""))).otherwise(
                line
            )

        return transform(lines, blank_if_attribution)

    return let(transform(split(text, "\n"), parse_line), strip_attributions)


def _text_at_quote_level(lines: Column, level: Column) -> Column:
    """Concatenate the lines at the given quote level, replacing all other lines with blank ones."""
    return array_join(
        transform(lines, lambda line: when(line["level"] == level, line["content"])),
        "\n",
        "",
    )


def _extract_passages(lines: Column, level: Column, min_chars: int) -> Column:
    """Return the ``hash``, length (``chars``) and ``minus_level`` of each distinct passage at the given quote level."""

    def normalize(text: Column) -> Column:
        # Most removed characters are spaces, which are much cheaper to strip without a regex.
        return regexp_replace(replace(lower(text), lit(" ")), r"[^\p{L}\p{N}]", "")

    def select_passages(parts: Column) -> Column:
        long_sentences = F.filter(parts, lambda part: length(part) >= min_chars)
        return array_remove(array_append(long_sentences, array_join(parts, "")), "")

    def hash_passage(text: Column) -> Column:
        return struct(
            xxhash64(text).alias("hash"),
            length(text).alias("chars"),
            (-level).alias("minus_level"),
        )

    sentences = transform(
        split(_text_at_quote_level(lines, level), _PASSAGE_BREAK_PATTERN), normalize
    )
    # Deduplicate before building structs: array_distinct is hash-based for strings but quadratic for structs.
    return transform(array_distinct(let(sentences, select_passages)), hash_passage)


def _find_parents(passages: DataFrame) -> DataFrame:
    """Find parents by as-of joining quotes to sources. A sliced window avoids a join explosion on common phrases."""
    is_unquoted = col("minus_level") == 0
    # Quotes sort first within a message, so a message can never match itself.
    window = SlicedWindow(["hash"], ["number", "minus_level"], many_groups=True)
    flagged = window.slice(passages).withColumns(
        {"source": when(is_unquoted, col("number")), "own": is_unquoted.cast("int")}
    )
    with_sources = window.running_totals(
        window.running_maxima(flagged, ["source"]), ["own"]
    )
    votes = with_sources.filter(~is_unquoted & (col("own_before") > 0)).groupBy(
        "number", "minus_level", "source_before"
    )
    # Use integer weights so that the result does not depend on summation order.
    candidates = votes.agg(
        F.sum(ceil(col("chars") * 1024.0 / col("own_before"))).alias("weight")
    )
    best_candidate = F.max(struct("minus_level", "weight", "source_before"))[
        "source_before"
    ]
    return candidates.groupBy("number").agg(best_candidate.alias("parent"))


def _resolve_threads(linked: DataFrame) -> DataFrame:
    """Resolve each message's thread root by pointer jumping, in O(log n) iterations for a maximum depth of n.

    A resolved message is carried forward only while an unresolved one may still point to it, so a few long chains do
    not force every iteration to process all messages.
    """
    is_root = isnull("parent")
    initial_state = linked.select(
        "number",
        "message_id",
        lit(None).cast(linked.schema["message_id"].dataType).alias("parent_id"),
        coalesce("parent", "number").alias("thread"),
        when(is_root, col("message_id")).alias("conversation_id"),
        (~is_root).cast("long").alias("depth"),
        is_root.alias("done"),
        lit(False).alias("carried"),
    )
    inherited_columns = ("thread", "conversation_id", "done")
    updates = {name: col(f"above.{name}") for name in inherited_columns} | {
        # Only the first jump reaches the direct parent.
        "parent_id": when(col("depth") == 1, col("above.message_id")).otherwise(
            col("parent_id")
        ),
        "depth": col("depth") + col("above.depth"),
    }
    lookup_columns = col("number").alias("thread"), struct(
        "message_id", "depth", *inherited_columns
    ).alias("above")
    state = store(initial_state, open=count_if(~col("done")))
    states = [state.rows]
    while state.metrics["open"]:
        unresolved = state.rows.filter(~col("done"))
        ancestor_keys = unresolved.select(col("thread").alias("number")).distinct()
        ancestors = state.rows.join(ancestor_keys.hint("merge"), "number", "left_semi")
        updated = (
            SkewedLookupJoin(unresolved, ["thread"])
            .salted(ancestors.select(*lookup_columns))
            .withColumns(updates)
            .drop("above")
        )
        carried = ancestors.filter("done").withColumn("carried", lit(True))
        state = store(carried.unionByName(updated), open=count_if(~col("done")))
        states.append(state.rows)
    return (
        reduce(DataFrame.unionByName, states)
        .filter("done AND NOT carried")
        .drop("done", "carried")
    )
