"""Find each text's exact nearest neighbour within edit distance 2, without comparing all pairs in a group.

1. Identical texts are deduplicated and match each other at distance 0.
2. Two edits leave one of a text's three segments intact, so texts can only match within a *block* sharing a segment.
3. Small blocks are compared pairwise. The blocks of a regular group are built within the group's partition, so each
   text is shuffled once. Only the blocks of hot groups are shuffled, which distributes them across all tasks.
4. Texts in an oversized block are instead expanded into patterns with one or two gaps, each matching at most one
   character. Texts that share a pattern with k gaps are within k edits, so no comparison is needed: an aggregate finds
   the minimum id per pattern.

The first edit between two texts can be placed where their prefixes diverge, and the last where their suffixes do. Gaps
are therefore needed only at these *branch points*, and a text among n others has about log n of them.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    count,
    explode,
    flatten,
    inline,
    least,
    left,
    levenshtein,
    lit,
    posexplode,
    reverse,
    right,
    sequence,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from reelwright.functions.measures import integer_divide, has_multiple_values
from reelwright.operators.joins import attach
from reelwright.operators.skew import split_hot_keys
from reelwright.session import Limit
from reelwright.sources.scratch import Stored, materialize, store

MAX_EDITS = 2
_NUM_PARTS = MAX_EDITS + 1


def find_nearest_matches(df: DataFrame, key: str, group: str, text: str) -> DataFrame:
    """Return the nearest ``match_id`` and its edit ``distance`` for each row that has a match in its ``group``.

    Ties are broken by the smaller key. ``key`` must be unique, and ``group`` and ``text`` must not be null. An edit
    inserts, deletes or replaces one code point.
    """
    records = materialize(
        df.select(
            col(key).alias("id"), col(group).alias("group"), col(text).alias("text")
        )
    )
    distinct_texts = materialize(
        records.groupBy("group", "text").agg(
            F.min("id").alias("id"), count("*").alias("copies")
        )
    )
    duplicates = store(
        distinct_texts.filter(col("copies") > 1).select(
            "group", "text", col("id").alias("other")
        )
    )
    exact_matches = attach(records, duplicates, ["group", "text"])

    grouped_texts = distinct_texts.drop("copies").filter(col("group").isNotNull())
    regular_texts, hot_texts = split_hot_keys(grouped_texts, "group")
    oversized_blocks = _find_oversized_blocks(regular_texts, hot_texts)
    pairs = exact_matches.select("id", "other", lit(0).alias("distance"))
    for subset in (_spread(regular_texts, "group"), hot_texts):
        flagged_entries = attach(
            _build_block_entries(subset), oversized_blocks, ["block"], "left"
        )
        pairs = pairs.union(
            _pair_within_blocks(flagged_entries.filter(col("is_crowded").isNull()))
        )
    if oversized_blocks.row_count:
        entries = attach(
            _build_block_entries(grouped_texts), oversized_blocks, ["block"]
        )
        oversized_block_texts = materialize(
            entries.select("id", "group", "text").distinct()
        )
        pairs = pairs.union(_join_on_patterns(oversized_block_texts))

    both_directions = array(
        struct("id", "other"),
        struct(col("other").alias("id"), col("id").alias("other")),
    )
    return (
        pairs.filter(col("id") != col("other"))
        .select("distance", inline(both_directions))
        .groupBy(col("id").alias(key))
        .agg(F.min(struct("distance", "other")).alias("best"))
        .select(key, col("best.other").alias("match_id"), "best.distance")
    )


def _build_block_entries(texts: DataFrame) -> DataFrame:
    """Generate blocking keys for each text's own segments (``is_own``) and for matches of equal or shorter length.

    At least one intact segment has no more edits than segments on either side of it, which bounds its shift.
    """
    probes = [
        struct(
            lit(length_diff).alias("shorter"),
            lit(segment_index).alias("part"),
            lit(shift).alias("shift"),
        )
        for length_diff in range(MAX_EDITS + 1)
        for segment_index in range(_NUM_PARTS)
        for shift in range(-segment_index, segment_index + 1)
        if abs(length_diff - shift) <= MAX_EDITS - segment_index
    ]
    length = F.length("text") - col("shorter")
    start, end = (
        integer_divide(length * (col("part") + offset), lit(_NUM_PARTS)).cast("int")
        for offset in (0, 1)
    )
    segment = substring("text", start + col("shift") + 1, end - start)
    return texts.select("*", inline(array(*probes))).select(
        *texts.columns,
        xxhash64("group", length, "part", segment).alias("block"),
        ((col("shorter") == 0) & (col("shift") == 0)).alias("is_own"),
    )


def _find_oversized_blocks(regular_texts: DataFrame, hot_texts: DataFrame) -> Stored:
    """Find blocks with too many ``is_own`` entries to compare pairwise. In hot groups, all entries are counted."""
    is_oversized = (
        count("*") > Limit.COMPARED_TEXTS.of(regular_texts.sparkSession)
    ).alias("is_crowded")
    large_groups = store(
        regular_texts.groupBy("group")
        .agg(is_oversized)
        .filter("is_crowded")
        .select("group")
    )
    own_entries = _build_block_entries(
        attach(regular_texts, large_groups, ["group"])
    ).filter("is_own")
    return store(
        own_entries.unionByName(_build_block_entries(hot_texts))
        .groupBy("block")
        .agg(is_oversized)
        .filter("is_crowded")
    )


def _pair_within_blocks(entries: DataFrame) -> DataFrame:
    """Pair each entry with the ``is_own`` entries of its block that are within the edit limit.

    Unlike a join, a window avoids a shuffle when the entries are already partitioned by group.
    """
    candidate = when(
        col("is_own"), struct(col("id").alias("other"), col("text").alias("theirs"))
    )
    with_candidates = entries.withColumn(
        "owners", collect_list(candidate).over(Window.partitionBy("block", "group"))
    )
    candidate_pairs = with_candidates.select("id", "text", inline("owners")).filter(
        col("id") != col("other")
    )
    distance = levenshtein("text", "theirs", MAX_EDITS)
    return candidate_pairs.select("id", "other", distance.alias("distance")).filter(
        col("distance") >= 0
    )


def _join_on_patterns(texts: DataFrame) -> DataFrame:
    """Pair each text with the minimum id of each of its patterns.

    Taken in both directions, these pairs include every nearest match.
    """
    patterns = _generate_gap_patterns(
        _spread(materialize(texts.join(_find_branch_points(_spread(texts)), "id")))
    )
    join_keys = patterns.drop("id").columns
    id_ranges = patterns.groupBy(*join_keys).agg(
        F.min("id").alias("other"), F.max("id").alias("last")
    )
    shared_patterns = store(id_ranges.filter(col("other") < col("last")).drop("last"))
    return attach(patterns, shared_patterns, join_keys).select(
        "id", "other", "distance"
    )


def _spread(texts: DataFrame, partition_key: str = "id") -> DataFrame:
    """Repartition to the full shuffle partition count, as Spark would size tasks by the input before it is exploded."""
    return texts.repartition(
        int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")), partition_key
    )


def _find_branch_points(texts: DataFrame) -> DataFrame:
    """Return, per id, the prefix (``heads``) and suffix (``tails``) lengths at which another text diverges from it."""
    size = col("size")
    is_suffix = col("side") == 1
    affixes = (
        texts.select(
            "id",
            "group",
            posexplode(array("text", reverse("text"))).alias("side", "text"),
        )
        .withColumn("size", explode(sequence(lit(0), F.length("text"))))
        .select(
            "id",
            "side",
            size,
            # A hash collision can only add a branch point, which costs a few patterns but does not affect the matches.
            xxhash64("group", "side", left("text", size)).alias("end"),
            when(size < F.length("text"), F.ascii(substring("text", size + 1, 1)))
            .otherwise(-1)
            .alias("next"),
        )
    )
    branch_points = (
        affixes.groupBy("end")
        .agg(has_multiple_values("next").alias("is_fork"))
        .filter("is_fork")
    )
    return (
        attach(affixes, store(branch_points), ["end"])
        .groupBy("id")
        .agg(
            collect_list(when(~is_suffix, size)).alias("heads"),
            collect_list(when(is_suffix, size)).alias("tails"),
        )
    )


def _generate_gap_patterns(texts: DataFrame) -> DataFrame:
    """Generate patterns with a gap after a prefix and, at ``distance`` 2, another gap before a suffix.

    ``head`` and ``tail`` are the prefix and suffix lengths, and ``kept`` is the text outside the gaps.
    """
    length = F.length("text")
    prefix_length = col("head")
    suffix_length = col("tail")
    first_gap = col("first_gap")
    second_gap = col("second_gap")

    def build_suffix_spec(
        distance: int, suffix_size: Column | int, gap: Column | int
    ) -> Column:
        return struct(
            lit(distance).alias("distance"),
            lit(suffix_size).alias("tail"),
            lit(gap).alias("gap"),
        )

    suffix_specs = concat(
        array(build_suffix_spec(1, 0, 0)),
        # With two adjacent insertions, the common suffix can extend past them, as in "ab" and "abab".
        array(build_suffix_spec(2, length - prefix_length - 2 * first_gap, first_gap)),
        flatten(
            transform(
                "tails",
                lambda size: array(
                    build_suffix_spec(2, size, 0), build_suffix_spec(2, size, 1)
                ),
            )
        ),
    )
    middle_length = length - prefix_length - first_gap - second_gap - suffix_length
    pattern_text = concat(
        left("text", prefix_length),
        substring("text", prefix_length + first_gap + 1, middle_length),
        right("text", suffix_length),
    )
    return (
        texts.withColumn("head", explode("heads"))
        .withColumn("first_gap", explode(lit([0, 1])))
        .select("*", inline(suffix_specs).alias("distance", "tail", "second_gap"))
        .filter(least(middle_length, suffix_length) >= 0)
        .select(
            "id",
            "group",
            "distance",
            prefix_length,
            suffix_length,
            pattern_text.alias("kept"),
        )
    )
