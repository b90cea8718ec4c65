"""Find and mask personal data by weak supervision, with built-in functions only.

Patterns propose spans. Regex, gazetteer and context labelers vote on each. From how the votes of the whole corpus
agree, :mod:`weak_supervision` learns how far to trust each labeler and trains the classifier that has the last word.
Only the *base* spans are exempt from it: e-mail addresses, and IP addresses, card numbers and international phone
numbers that pass their checks.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_join,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    get,
    inline,
    least,
    left,
    length,
    lit,
    log2,
    regexp_extract_all,
    regexp_replace,
    right,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from reelwright.functions.planning import let
from reelwright.llm import spans
from reelwright.llm.documents import KEY, annotate_documents, key_columns, text_or_empty
from reelwright.llm.personal_data_kinds import (
    BASE_ENTITY_TYPES,
    CARD,
    NEGATIVE_CUES,
    EMAIL,
    IP,
    LEARNED_ENTITY_TYPES,
    PHONE,
    EntityType,
)
from reelwright.llm.weak_supervision import fit_weak_model
from reelwright.sources.scratch import materialize

logger = logging.getLogger(__name__)

_CONTEXT_CHARS = 40
_IP_OCTET_PATTERN = r"0*(?:25[0-5]|2[0-4]\d|1?\d?\d)"


def find_personal_data(
    docs: DataFrame,
    *,
    learned_kinds: Sequence[EntityType] = LEARNED_ENTITY_TYPES,
    threshold: float = 0.65,
) -> DataFrame:
    """Add ``spans``: the personal data in the whole text, as ``(kind, start, end, is_base, probability)``.

    Offsets count code points, with the end excluded. Spans are ordered by kind and then start, and only those of
    different kinds can overlap. Besides the base spans, they are the candidates of ``learned_kinds`` that some labeler
    votes for and that the classifier gives a probability of at least ``threshold``.

    A null or empty text has no spans. Ids may be null or repeat, and equal texts get equal spans. An empty table gives
    an empty table. Other columns pass through, unless one is named ``spans``.
    """
    entity_types = (*BASE_ENTITY_TYPES, *learned_kinds)
    candidates = _find_candidate_spans(docs, entity_types).withColumn(
        "is_base", _passes_validation()
    )
    model_inputs = _labeler_votes(entity_types).alias(
        "votes"
    ), _candidate_features().alias("features")
    with_votes = materialize(
        candidates.select(
            *KEY, "order", "kind", "start", "end", "is_base", *model_inputs
        )
    )

    model = fit_weak_model(with_votes)
    logger.info("Estimated the reliability of each labeler: %s", model.reliabilities)
    scored = with_votes.withColumn(
        "probability", model.probability(col("votes"), col("features"))
    )
    is_learned = (col("order") >= len(BASE_ENTITY_TYPES)) & array_contains(
        "votes.verdict", 1
    )
    accepted = scored.filter(
        col("is_base") | (is_learned & (col("probability") >= threshold))
    )
    sortable_span = struct(
        "order", struct("kind", "start", "end", "is_base", "probability").alias("span")
    )
    doc_spans = accepted.groupBy(*KEY).agg(
        sort_array(collect_set(sortable_span))["span"].alias("spans")
    )
    return annotate_documents(
        docs, doc_spans, lambda row: {"spans": coalesce(row["spans"], array())}
    )


def mask_personal_data(docs: DataFrame, mask: str = "[redacted]") -> DataFrame:
    """Replace each merged span in ``text`` with ``mask``. Expects the output of :func:`find_personal_data`."""
    return docs.withColumn(
        "text",
        array_join(
            spans.parts_outside_spans(text_or_empty(), spans.merged(col("spans"))), mask
        ),
    )


def _find_candidate_spans(
    docs: DataFrame, entity_types: Sequence[EntityType]
) -> DataFrame:
    """Return one row per ``finder`` match, with its offsets, ``value`` and the context ``before`` and ``after`` it."""
    text = col("text")

    def find_matches(order: int, entity: EntityType) -> Column:
        def with_gaps(values: Column) -> Column:
            type_columns = lit(order).alias("order"), lit(entity.name).alias("kind")
            gaps = split(text, entity.finder).alias("gaps")
            return when(
                F.size(values) > 0, struct(*type_columns, values.alias("values"), gaps)
            )

        return let(regexp_extract_all(text, lit(entity.finder), 0), with_gaps)

    matches = array_compact(
        array(
            *(find_matches(order, entity) for order, entity in enumerate(entity_types))
        )
    )
    matched_docs = docs.select(*key_columns(), text_or_empty().alias("text")).select(
        *KEY, inline(matches)
    )
    # Spark does not return match offsets, so derive them from the lengths of the alternating gaps and matches.
    values, gaps = col("values"), col("gaps")
    ends = _prefix_sums(
        transform(values, lambda value, i: length(gaps[i]) + length(value)),
        F.size(values),
    )

    def build_span(end: Column, i: Column) -> Column:
        return struct(
            (end - length(values[i])).alias("start"),
            end.alias("end"),
            values[i].alias("value"),
            right(gaps[i], lit(_CONTEXT_CHARS)).alias("before"),
            left(gaps[i + 1], lit(_CONTEXT_CHARS)).alias("after"),
        )

    return matched_docs.select(
        *KEY, "order", "kind", inline(transform(ends, build_span))
    )


def _prefix_sums(values: Column, size: Column) -> Column:
    """Compute an array's prefix sums by recursive doubling; appending one element at a time would be quadratic."""

    def add_shifted(sums: Column, level: Column) -> Column:
        shift = F.pow(2, level).cast("int")
        return transform(
            sums, lambda total, i: total + coalesce(get(sums, i - shift), lit(0))
        )

    return aggregate(sequence(lit(0), log2(size).cast("int")), values, add_shifted)


def _passes_validation() -> Column:
    kind, value = col("kind"), col("value")
    digits = regexp_replace(value, "[^0-9]", "")
    return (
        when(
            kind == IP.name,
            value.rlike(rf"^{_IP_OCTET_PATTERN}(?:\.{_IP_OCTET_PATTERN}){{3}}$"),
        )
        .when(
            (kind == CARD.name) & length(digits).between(16, 19),
            call_function("luhn_check", digits),
        )
        .when(kind == PHONE.name, length(digits).between(8, 15))
        .otherwise(kind == EMAIL.name)
    )


def _labeler_votes(entity_types: Sequence[EntityType]) -> Column:
    """Return the labelers' votes, excluding abstentions.

    Each entity type has its own labelers, because one gazetteer's reliability does not predict another's.
    """

    def vote(verdict: int, column_name: str, patterns: list[str | None]) -> Column:
        vote_expr = when(lit(False), 0)
        for entity, pattern in zip(entity_types, patterns):
            if pattern:
                vote_expr = vote_expr.when(
                    (col("kind") == entity.name) & col(column_name).rlike(pattern),
                    verdict,
                )
        return vote_expr.otherwise(0)

    def build_cue_pattern(cues: str | None) -> str | None:
        filler = r"(?:\W{1,3}(?:address|at|est|is|ist|me|no|nr|number|on|to|us)\b){0,3}"
        return cues and rf"(?iu)(?<!\p{{L}}){cues}{filler}[^\p{{L}}\p{{N}}]{{1,5}}\z"

    has_validation = col("order") < len(BASE_ENTITY_TYPES)
    verdicts = {
        "regex: check": when(
            has_validation, when(col("is_base"), 1).otherwise(-1)
        ).otherwise(0),
        "regex: convincing": vote(
            1, "value", [entity.convincing for entity in entity_types]
        ),
        "regex: implausible": vote(
            -1, "value", [entity.implausible for entity in entity_types]
        ),
        "gazetteer: listed": vote(
            1, "value", [entity.listed for entity in entity_types]
        ),
        "gazetteer: excluded": vote(
            -1, "value", [entity.excluded for entity in entity_types]
        ),
        "context: cue": vote(
            1, "before", [build_cue_pattern(entity.cues) for entity in entity_types]
        ),
        "context: counter-cue": -col("before")
        .rlike(build_cue_pattern(NEGATIVE_CUES))
        .cast("int"),
        "context: unit": -col("after")
        .rlike(r"^ ?(?:[€£]|(?:bytes|EUR|kg|km|USD)\b)")
        .cast("int"),
    }
    votes = (
        struct(
            concat("kind", lit(f" {name}")).alias("labeler"), verdict.alias("verdict")
        )
        for name, verdict in verdicts.items()
    )
    return F.filter(array(*votes), lambda labeler_vote: labeler_vote["verdict"] != 0)


def _candidate_features() -> Column:
    """Return low-cardinality categorical features that the labelers do not use."""

    def classify_char(char: Column) -> Column:
        return (
            when(char.rlike(r"[\p{L}\p{N}]"), "word")
            .when(char.rlike(r"\S"), "sign")
            .otherwise("space")
        )

    length_bucket = least(log2(col("end") - col("start")).cast("int"), lit(7))
    return array(
        concat(lit("kind="), "kind"),
        concat(lit("magnitude="), length_bucket.cast("string")),
        concat(lit("before="), classify_char(right("before", lit(1)))),
        concat(lit("after="), classify_char(left("after", lit(1)))),
    )
