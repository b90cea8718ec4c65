"""Test the skew-resistant operators against simple reference implementations."""

import random
from collections import Counter
from itertools import combinations, permutations
from threading import Event

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lag, lead, lit, spark_partition_id

from reelwright.operators import components
from reelwright.operators.arrow_tasks import prefetch_batches
from reelwright.operators.distributions import pairwise_correlations
from reelwright.operators.joins import attach
from reelwright.operators.near_matches import find_nearest_matches
from reelwright.operators.networks import rank_partners
from reelwright.operators.ordered import SlicedWindow
from reelwright.operators.outliers import iterative_sigma_clip
from reelwright.operators.skew import split_hot_keys
from reelwright.session import Limit
from reelwright.sources.scratch import store
from tests.support import assert_rows, make_df, measured, settings


def get_max_partition_size(df) -> int:
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_attach_matches_standard_join(spark, any_scale, how):
    facts_df = make_df(
        spark,
        enumerate(["hot"] * 50 + ["warm"] * 4 + ["cold", "unknown", None]),
        "id long, key string",
    )
    lookup_df = make_df(
        spark,
        [("hot", 1), ("warm", 2), ("cold", 3), ("unused", 4), (None, 5)],
        "key string, value int",
    )
    assert_rows(
        attach(facts_df, store(lookup_df), ["key"], how),
        facts_df.join(lookup_df, "key", how),
    )


@pytest.mark.parametrize(
    ("key", "how"), [("hot", "inner"), ("unknown", "left"), (None, "left")]
)
def test_attach_distributes_hot_key_when_lookup_is_too_large_to_broadcast(
    spark, as_if_large, key, how
):
    facts_df = make_df(spark, [(i, key) for i in range(1000)], "id long, key string")
    lookup = store(make_df(spark, [("hot", 1)], "key string, value int"))
    assert get_max_partition_size(attach(facts_df, lookup, ["key"], how)) < 400


@pytest.mark.parametrize("hot_keys", [[], ["hot"], ["hot", None]])
def test_split_hot_keys_isolates_hot_keys_without_losing_rows(spark, hot_keys):
    regular_rows = [
        (key,) for key in [None, *map(str, range(200))] if key not in hot_keys
    ]
    hot_rows = [(key,) for key in hot_keys] * 50
    regular_df, hot_df = split_hot_keys(
        make_df(spark, regular_rows + hot_rows, "key string"), "key"
    )
    assert_rows(regular_df, regular_rows)
    assert_rows(hot_df, hot_rows)


@pytest.mark.parametrize("many_groups", [False, True])
def test_sliced_window_matches_standard_window_and_splits_hot_group(
    spark, as_if_large, many_groups
):
    rng = random.Random(0)
    keys = rng.choices(["hot", None, "a", "z"], [12, 6, 1, 1], k=200)
    rows = [(key, i, rng.choice([None, 1, 5])) for i, key in enumerate(keys)]
    df = make_df(spark, rows, "key string, no int, x long")
    window = SlicedWindow(["key"], ["no"], many_groups)
    sliced_df = window.slice(df)
    assert sliced_df.filter("key = 'hot'").select("_slice").distinct().count() > 2

    # The filter leaves gaps in the ordering and removes some slices entirely.
    predicate = ~col("no").between(20, 170) | col("key").isNull()
    spec = Window.partitionBy("key").orderBy("no")
    filtered_df = df.filter(predicate)
    sliced_df = sliced_df.filter(predicate)
    assert_rows(
        window.lag(sliced_df, "x", "y").select("no", "y"),
        filtered_df.select("no", lag("x").over(spec)),
    )
    assert_rows(
        window.lead(sliced_df, "x", "y").select("no", "y"),
        filtered_df.select("no", lead("x").over(spec)),
    )
    preceding_spec = spec.rowsBetween(Window.unboundedPreceding, -1)
    maxima_df = window.running_maxima(sliced_df, ["x"])
    assert_rows(
        maxima_df.select("no", "x_before"),
        filtered_df.select("no", F.max("x").over(preceding_spec)),
    )
    x = coalesce("x", lit(0))
    assert_rows(
        window.running_totals(sliced_df, ["x"]).select("no", "x_before", "x_total"),
        filtered_df.select(
            "no", F.sum(x).over(spec) - x, F.sum(x).over(Window.partitionBy("key"))
        ),
    )


@pytest.mark.parametrize(
    "broadcast", ["-1", "10", "9999"], ids=["shuffled", "both ways", "broadcast"]
)
def test_correlations_use_exact_ranks_over_pairwise_complete_rows(spark, broadcast):
    rng = random.Random(0)
    choices = {
        "a": [None, -3, 7, 7, 7, 2**53, 2**53 + 1],
        "b": [None, -0.0, 0.0, 0.1 + 0.2, 0.3, 2.5],
        "c": [None, None, *range(20)],
    }
    rows = [
        {"id": i} | {name: rng.choice(values) for name, values in choices.items()}
        for i in range(200)
    ]
    rows.append(dict.fromkeys(["id", *choices]))

    def mean_ranks(values: tuple) -> list[float]:
        return [
            sum(other < value for other in values) + (values.count(value) + 1) / 2
            for value in values
        ]

    expected = [(name, "unknown", 0, None, None) for name in choices]
    for a, b in combinations(choices, 2):
        x, y = zip(*((row[a], row[b]) for row in rows if None not in (row[a], row[b])))
        expected.append(
            (
                a,
                b,
                len(x),
                np.corrcoef(x, y)[0, 1],
                np.corrcoef(mean_ranks(x), mean_ranks(y))[0, 1],
            )
        )
    df = make_df(spark, rows, "id long, a long, b double, c int, unknown double")
    with settings(
        spark, {Limit.BROADCAST_ROWS.key: broadcast, Limit.HOT_KEY_ROWS.key: "3"}
    ):
        assert_rows(pairwise_correlations(df, "id", [*choices, "unknown"]), expected)


def test_correlations_avoid_full_shuffle_for_low_cardinality_columns(spark):
    df = make_df(
        spark,
        [(i, i % 5, -0.5 * (i % 5)) for i in range(2000)],
        "id long, a long, b double",
    )
    with measured(spark) as metrics:
        assert_rows(
            pairwise_correlations(df, "id", ["a", "b"]), [("a", "b", 2000, -1.0, -1.0)]
        )
    assert metrics["shuffleWriteRecords"] < 500


def test_sigma_clip_detects_masked_outliers_in_successive_iterations(spark):
    values = [*range(100, 130), 10**3, 10**6, 10**9, None]
    df = make_df(spark, zip(values), "x long")
    clip_iteration = {10**9: 1, 10**6: 2, 10**3: 3}
    assert_rows(
        iterative_sigma_clip(df, ["x"], 3, 10, "at"),
        [(value, clip_iteration.get(value)) for value in values],
    )
    assert_rows(
        iterative_sigma_clip(df, ["x"], 3, 2, "at").dropna(), [(10**9, 1), (10**6, 2)]
    )


def test_connected_components_converge_quickly_on_long_chain(spark, monkeypatch):
    steps, contract = [], components._contract
    monkeypatch.setattr(
        components, "_contract", lambda *args: steps.append(1) or contract(*args)
    )
    chain = [(i, f"a{i // 2}", f"a{(i + 1) // 2}") for i in range(600)]
    clique = [(1000 + i, None, "crowd") for i in range(300)]
    singletons = [(-1, None, None), (2000, "crowd", None)]
    df = make_df(spark, chain + clique + singletons, "id long, x string, y string")
    assert_rows(
        components.group_by_shared_keys(df, "id", [col("x"), col("y")]),
        [
            *((i, 0, 600) for i, *_ in chain),
            *((i, 1000, 300) for i, *_ in clique),
            (-1, -1, 1),
            (2000, 2000, 1),
        ],
    )
    assert len(steps) < 25


def edit_distance(source: str, target: str) -> int:
    costs = list(range(len(target) + 1))
    for i, source_char in enumerate(source, start=1):
        prev_costs, costs = costs, [i]
        for j, target_char in enumerate(target):
            costs.append(
                min(
                    costs[-1] + 1,
                    prev_costs[j + 1] + 1,
                    prev_costs[j] + (source_char != target_char),
                )
            )
    return costs[-1]


@pytest.mark.parametrize(
    "compared", ["1", "40", "9999"], ids=["by patterns", "both ways", "by comparison"]
)
def test_nearest_matches_equal_brute_force_for_sparse_and_dense_groups(
    spark, any_scale, compared
):
    rng = random.Random(0)

    def apply_random_edits(text: str, alphabet: str) -> str:
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos]
                + rng.choice(["", *alphabet])
                + text[pos + rng.randrange(2) :]
            )
        return text

    texts = [
        ("crowded", "film" + "".join(rng.choices("abcdef🎬", k=rng.randrange(4, 8))))
        for _ in range(350)
    ]
    texts += [
        ("short", "".join(rng.choices("abc", k=rng.randrange(5)))) for _ in range(30)
    ]
    for i in range(300):
        original = "".join(rng.choices("abé", k=rng.randrange(6, 16)))
        texts += [
            (f"sparse {i}", text)
            for text in (original, apply_random_edits(original, "abé"))
        ]
    texts += [("long", "ab" * 2000 + suffix) for suffix in ("", "xy", "xyz")]
    rows = [
        (key, *text) for key, text in zip(rng.sample(range(10_000), len(texts)), texts)
    ]

    best_matches = {}
    for (key, group, text), (other_key, other_group, other_text) in permutations(
        rows, 2
    ):
        suffixes = (
            full_text.removeprefix("ab" * 1990) for full_text in (text, other_text)
        )
        if group == other_group and (distance := edit_distance(*suffixes)) <= 2:
            best_matches[key] = min(
                best_matches.get(key, (3, 0)), (distance, other_key)
            )
    with settings(spark, {Limit.COMPARED_TEXTS.key: compared}):
        matches_df = find_nearest_matches(
            make_df(spark, rows, "id long, day string, title string"),
            "id",
            "day",
            "title",
        )
    assert_rows(
        matches_df,
        [
            (key, other_key, distance)
            for key, (distance, other_key) in best_matches.items()
        ],
    )


@pytest.mark.parametrize("loners", [0, 1000], ids=["hot groups", "ordinary groups"])
@pytest.mark.parametrize(
    "compared", ["1", "9999"], ids=["by patterns", "by comparison"]
)
def test_nearest_matches_include_duplicate_and_empty_strings_but_not_nulls(
    spark, loners, compared
):
    rows = [
        (1, "a", "long night"),
        (2, "a", "long night"),
        (3, "a", "lung night"),
        (None, "a", "lung nights"),
    ]
    rows += [(4, None, "long night"), (5, None, "long night"), (6, None, "lung night")]
    rows += [
        (7, "b", None),
        (8, "b", None),
        (9, "b", ""),
        (10, "b", "xy"),
        (11, "b", "long night"),
    ]
    rows += [(100 + i, f"day {i}", "long night") for i in range(loners)]
    with settings(spark, {Limit.COMPARED_TEXTS.key: compared}):
        matches_df = find_nearest_matches(
            make_df(spark, rows, "id long, day string, title string"),
            "id",
            "day",
            "title",
        )
    assert_rows(matches_df, [(1, 2, 0), (2, 1, 0), (3, 1, 1), (9, 10, 2), (10, 9, 2)])


def test_nearest_matches_shuffle_texts_instead_of_blocks_for_unskewed_groups(spark):
    rng = random.Random(0)
    rows = [(i, i % 100, rng.randbytes(10).hex()) for i in range(2000)]
    titles_df = make_df(
        spark, [*rows, (-1, 0, rows[0][2] + "s")], "id long, day int, title string"
    )
    with measured(spark) as metrics:
        assert_rows(
            find_nearest_matches(titles_df, "id", "day", "title"),
            [(-1, 0, 1), (0, -1, 1)],
        )
    assert metrics["shuffleWriteRecords"] < 3 * len(rows)


def test_nearest_matches_look_up_only_duplicate_texts(spark):
    rng = random.Random(0)
    rows = [(i, i % 100, rng.randbytes(10).hex()) for i in range(2000)]
    titles_df = make_df(
        spark, [*rows, (-1, *rows[0][1:])], "id long, day int, title string"
    )
    with settings(spark, {Limit.BROADCAST_ROWS.key: "100"}), measured(spark) as metrics:
        assert_rows(
            find_nearest_matches(titles_df, "id", "day", "title"),
            [(-1, 0, 0), (0, -1, 0)],
        )
    assert metrics["shuffleWriteRecords"] < 3 * len(rows)


def test_rank_partners_matches_exact_pagerank(spark, any_scale):
    rng = random.Random(0)
    teams = [
        rng.sample([f"c{i}" for i in range(25)], rng.randrange(5)) for _ in range(40)
    ]
    teams += (
        [["hub", f"spoke{i}"] for i in range(60)]
        + [["x", "y"]] * 50
        + [["y", "z"], ["alone"]]
    )
    teams += [[f"link{i}", f"link{i + 1}"] for i in range(20)] + [
        [f"c{i}" for i in range(10, 90)]
    ]
    pair_counts = Counter(pair for team in teams for pair in permutations(team, 2))
    nodes = sorted({node for node, _ in pair_counts})
    weights = np.array([[pair_counts[src, dst] for dst in nodes] for src in nodes])
    n_nodes = len(nodes)
    expected = np.linalg.solve(
        np.eye(n_nodes) - 0.85 * weights / weights.sum(0),
        np.full(n_nodes, 0.15 / n_nodes),
    )

    ranked = sorted(
        rank_partners(
            make_df(spark, enumerate(teams), "team long, members array<string>")
        ).collect()
    )
    assert [row[:2] for row in ranked] == list(zip(nodes, (weights > 0).sum(1)))
    assert [row.score for row in ranked] == pytest.approx(expected, rel=0.008)
    assert sum(row.score for row in ranked) == pytest.approx(1)


def test_rank_partners_raises_if_not_converged(spark):
    star_df = make_df(
        spark,
        [(i, ["hub", f"spoke{i}"]) for i in range(30)],
        "team long, members array<string>",
    )
    with pytest.raises(RuntimeError, match="did not come within"):
        rank_partners(star_df, max_steps=1)


def test_rank_partners_avoids_pair_explosion_for_large_overlapping_teams(
    spark, any_scale
):
    teams = [
        (i, [f"c{member}" for member in range(start, start + 5000)])
        for i, start in enumerate((0, 3000))
    ]
    with settings(spark, {Limit.HOT_KEY_ROWS.key: "1000"}), measured(spark) as metrics:
        ranked_df = rank_partners(
            make_df(spark, teams, "team long, members array<string>")
        )
        assert_rows(
            ranked_df.groupBy("partner_count").count(), [(4999, 6000), (7999, 2000)]
        )
    assert metrics["shuffleWriteRecords"] < 1_000_000


@pytest.mark.parametrize(("patience", "reads_on"), [(0.001, True), (60, False)])
def test_prefetch_drains_input_only_after_consumer_stall_timeout(patience, reads_on):
    drained = Event()

    def generate_batches():
        yield from range(5)
        drained.set()
        raise ConnectionError("closed")

    batches = prefetch_batches(generate_batches(), patience)
    assert next(batches) == 0 and drained.wait(30 if reads_on else 0.2) == reads_on
    assert [next(batches) for _ in range(4)] == [1, 2, 3, 4]
    with pytest.raises(ConnectionError):
        next(batches)
