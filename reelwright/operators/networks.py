"""Partner counts and PageRank on a co-membership graph, with edges weighted by the number of shared teams.

A team of k members has O(k^2) edges, so scores propagate from members to teams and back, using one row per membership.
Exact partner counts do need pairs where teams overlap, but only between distinct team sets, and that join is salted.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    col,
    collect_list,
    count,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)

from reelwright.operators.joins import SkewedLookupJoin, attach
from reelwright.sources.scratch import Stored, materialize, store

# Number of a team's member groups that one task pairs with the rest of the team.
_MEMBER_GROUPS_PER_TASK = 128


def rank_partners(
    teams: DataFrame,
    damping: float = 0.85,
    tolerance: float = 0.008,
    max_steps: int = 200,
) -> DataFrame:
    """Return the exact ``partner_count`` and the PageRank ``score`` of each ``member`` that has a partner.

    Args:
        teams: One row per team, with a unique numeric ``team`` id and an array of distinct ``members``.
        damping: The fraction of a score that is propagated to partners.
        tolerance: The guaranteed maximum relative error of each score.
        max_steps: The iteration limit. Raises ``RuntimeError`` if the scores have not converged by then.
    """
    distinct_teams = (
        teams.filter(size("members") > 1)
        .groupBy(sort_array("members").alias("members"))
        .agg(F.min("team").alias("team"), count("*").alias("times"))
    )
    memberships = materialize(
        distinct_teams.select(
            "team",
            "times",
            size("members").alias("size"),
            explode("members").alias("member"),
        )
    )
    members = store(
        memberships.groupBy("member").agg(
            F.sum(col("times") * (col("size") - 1)).alias("weight"),
            F.max(struct("size", "team")).alias("largest"),
            struct(
                *(bit_xor(xxhash64(lit(seed), "team")).alias(seed) for seed in "ab")
            ).alias("circle"),
        ),
        total_weight=F.sum("weight"),
    )
    member_join = SkewedLookupJoin(memberships, ["member"])
    scores = _compute_page_rank(member_join, members, damping, tolerance, max_steps)
    return _count_partners(member_join, members).join(scores, "member")


def _count_partners(member_join: SkewedLookupJoin, members: Stored) -> DataFrame:
    """Count partners once per group of members with the same teams, keyed by a 128-bit hash of the teams (``circle``).

    A group's largest team is counted by its size, without enumerating pairs. Member groups that appear only in its
    other teams are then added.
    """
    member_groups = store(
        members.rows.groupBy("circle").agg(
            F.min("member").alias("member"),
            count("*").alias("heads"),
            F.max("largest").alias("largest"),
        )
    )
    representatives = member_groups.select(
        "member", "circle", "heads", col("largest.team").alias("home")
    )
    memberships = materialize(
        member_join.attach(representatives).select("team", "circle", "heads", "home")
    )
    salt_counts = store(
        memberships.groupBy("team").agg(
            ceil(count("*") / _MEMBER_GROUPS_PER_TASK).alias("ways")
        )
    )
    with_salt_counts = attach(memberships, salt_counts, ["team"])
    salted = with_salt_counts.filter(col("team") != col("home")).select(
        "team", "circle", "home", pmod(xxhash64("circle"), "ways").alias("way")
    )
    replicated = with_salt_counts.select(
        "team",
        col("circle").alias("other"),
        "heads",
        explode(sequence(lit(0), col("ways") - 1)).alias("way"),
    )
    # The join has small inputs but a large output, so set the partition count instead of relying on adaptive execution.
    num_partitions = int(
        memberships.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    other_team_partners = (
        salted.repartition(num_partitions, "team", "way")
        .join(replicated.hint("merge"), ["team", "way"])
        .select("circle", col("home").alias("team"), "other", "heads")
        .distinct()
        .join(
            memberships.select("team", col("circle").alias("other")),
            ["team", "other"],
            "left_anti",
        )
    )
    largest_team_counts = member_groups.rows.select(
        "circle", (col("largest.size") - 1).alias("heads")
    )
    counts = largest_team_counts.union(
        other_team_partners.select("circle", "heads")
    ).groupBy("circle")
    totals = store(counts.agg(F.sum("heads").alias("partner_count")))
    return attach(members.rows.select("member", "circle"), totals, ["circle"]).drop(
        "circle"
    )


def _compute_page_rank(
    member_join: SkewedLookupJoin,
    members: Stored,
    damping: float,
    tolerance: float,
    max_steps: int,
) -> DataFrame:
    """Compute PageRank by power iteration with Chebyshev acceleration, which applies because the graph is undirected.

    Iteration stops on a guaranteed error bound. Let ``level`` be the minimum score per unit of weight. If no score
    would change by more than ``t * (1 - damping) * (1 / N + level * weight)``, the relative error of every score is at
    most about ``2 t``.
    """
    if not members.row_count:
        return members.rows.select("member", lit(0.0).alias("score"))
    uniform_score = 1 / members.row_count
    score_per_weight = damping / members.metrics["total_weight"]
    initial_score = (1 - damping) * uniform_score + score_per_weight * col("weight")
    state = members.select(
        "member",
        "weight",
        initial_score.alias("current"),
        initial_score.alias("previous"),
    )

    momentum = 1.0
    for step in range(max_steps):
        updated_score = (1 - damping) * uniform_score + damping * col("received")
        delta_scale = (1 - damping) * (uniform_score + score_per_weight * col("weight"))
        state = store(
            _propagate_scores(member_join, state).select(
                "member",
                "weight",
                updated_score.alias("score"),
                (col("previous") + momentum * (updated_score - col("previous"))).alias(
                    "current"
                ),
                col("current").alias("previous"),
            ),
            movement=F.max(F.abs(col("score") - col("previous")) / delta_scale),
            level=F.min(col("previous") / col("weight")),
        )
        max_delta = state.metrics["movement"]
        min_score_per_weight = state.metrics["level"]
        if min_score_per_weight > 0:
            estimate_ratio = score_per_weight / min_score_per_weight
            if max_delta * (1 + estimate_ratio) <= tolerance * (
                1 - max_delta * estimate_ratio
            ):
                return state.rows.select("member", "score")
            score_per_weight = min_score_per_weight
        momentum = 1 / (1 - damping**2 * momentum / (4 if step else 2))
    raise RuntimeError(f"PageRank did not come within {tolerance} in {max_steps} steps")


def _propagate_scores(member_join: SkewedLookupJoin, state: Stored) -> DataFrame:
    """Add a ``received`` column: the sum of the contributions from the current scores of each member's partners."""
    contributions = member_join.attach(
        state.select("member", (col("current") / col("weight")).alias("offer"))
    )
    team_totals = contributions.groupBy("team", "times").agg(
        F.sum("offer").alias("pool"),
        collect_list(struct("member", "offer")).alias("seats"),
    )
    # Each collected list is bounded by the members array of the team's input row.
    memberships = team_totals.select("times", "pool", inline("seats"))
    incoming_scores = memberships.select(
        "member", (col("times") * (col("pool") - col("offer"))).alias("received")
    )
    return (
        incoming_scores.unionByName(state.rows, allowMissingColumns=True)
        .groupBy("member")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("received", "weight", "current", "previous")
            )
        )
    )
