"""Link the members of a large group of near-duplicates in linear time, without pairwise comparison.

Take any set as the group's *centroid*. Each member is missing some centroid features and has some extra ones.
The intersection of two members contains at least the centroid minus what either is missing, and their union
contains at most the centroid plus the extras of both. With the distance ``stray = 100 * missing + percent * extra``,
members ``a`` and ``b`` are therefore guaranteed to meet the similarity threshold if

    stray(a) + stray(b) <= (100 - percent) * size(centroid).

A *core* is the set of members connected by this bound. The bound holds for any centroid, so the choice of
centroid affects only how many comparisons are skipped, never the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, flatten, sort_array, struct

from tabweave.functions.columns import evaluate_once
from tabweave.operators.lookups import lookup_join, repeat_rows
from tabweave.workspace import Staged, stage_and_clean_shuffle

# Each group is salted into buckets of about this many rows, and its centroid is replicated once per bucket.
_ROWS_PER_SALT = 16


def find_cores(
    sets: DataFrame,
    groups: DataFrame,
    percent: int,
    size_threshold: int,
    all_linked: bool,
) -> DataFrame:
    """Return the ``doc_id``, ``root`` and ``n_others`` of each core member.

    ``root`` is the smallest id in the core, and ``n_others`` is the total ``copies`` of its other members.

    ``sets`` has columns ``doc_id``, ``copies`` and ``set``. Only ``groups`` with more than ``size_threshold``
    members are searched, and a document belongs to at most one core. With ``all_linked``, every pair of core
    members is linked. Otherwise, all are linked to the member nearest the centroid, which allows up to twice
    the radius.
    """
    large_groups = stage_and_clean_shuffle(
        groups.groupBy("group").count().filter(col("count") > size_threshold)
    )
    if not large_groups.n_rows:
        return sets.selectExpr("doc_id", "doc_id AS root", "copies AS n_others").filter(
            "false"
        )
    distances = stage_and_clean_shuffle(
        _compare_to_centroids(
            _assign_salted_groups(sets, groups, large_groups), percent
        )
    ).frame
    if all_linked:
        core_members = distances.filter("2 * stray <= allowance")
    else:
        min_distances = distances.groupBy("family").agg(
            F.min("stray").alias("least_stray")
        )
        core_members = lookup_join(distances, min_distances, ["family"]).filter(
            "stray + least_stray <= allowance"
        )
    totals = core_members.groupBy("family").agg(
        F.min("doc_id").alias("root"), F.sum("copies").alias("total")
    )
    return stage_and_clean_shuffle(
        lookup_join(core_members, totals, ["family"]).selectExpr(
            "doc_id", "root", "total - copies n_others"
        )
    ).frame


def _assign_salted_groups(
    sets: DataFrame, groups: DataFrame, large_groups: Staged
) -> DataFrame:
    """Assign each set in ``large_groups`` to its largest group (``family``) and a salt (``lane``) below ``n_lanes``."""
    largest = F.max(struct("count", "group")).alias("largest")
    assignments = (
        lookup_join(groups, large_groups, ["group"], how="inner")
        .groupBy("doc_id")
        .agg(largest)
        .selectExpr(
            "doc_id",
            "largest.group AS family",
            f"ceil(largest.count / {_ROWS_PER_SALT}) AS n_lanes",
        )
        .selectExpr("*", "pmod(xxhash64(doc_id), n_lanes) AS lane")
    )
    return sets.join(stage_and_clean_shuffle(assignments).for_join(), "doc_id")


def _compare_to_centroids(members: DataFrame, percent: int) -> DataFrame:
    """Compute each member's distance to the centroid (``stray``) and the pairwise bound (``allowance``).

    The centroid is the set of features present in a majority of the members of the first salt bucket.
    """
    votes = evaluate_once(sort_array(flatten("sets"))).alias("votes")
    is_majority = "feature = get(votes, place + int(n_voters div 2))"
    centroids = (
        members.filter("lane = 0")
        .groupBy("family", "n_lanes")
        .agg(collect_list("set").alias("sets"), count("*").alias("n_voters"))
        .select("family", "n_lanes", "n_voters", votes)
        .selectExpr(
            "family",
            "n_lanes",
            f"array_distinct(filter(votes, (feature, place) -> {is_majority})) AS centre",
        )
    )
    salted_centroids = repeat_rows(centroids, col("n_lanes"), "lane").drop("n_lanes")
    return members.join(salted_centroids.hint("merge"), ["family", "lane"]).selectExpr(
        "doc_id",
        "copies",
        "family",
        f"100L * size(centre) + {percent}L * size(set) - {100 + percent}L * size(array_intersect(set, centre)) stray",
        f"{100 - percent}L * size(centre) AS allowance",
    )
