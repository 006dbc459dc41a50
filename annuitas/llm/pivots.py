"""Pairs of similar sets within large groups, found by how the sets differ from one of their group.

The members of a group, such as the copies of a page, may share most of what they hold, so common elements say little
about which of them are similar. One member is the group's pivot. Two others can only be similar if they share enough
within the pivot, which their sizes and their overlaps with it tell, or if they share an element outside it.
Those elements are few and mostly rare, so this leads to few pairs even where a group is very large.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _enough(shared, percent: int):
    """Whether two sets of sizes ``size`` and ``y_size`` that share so many elements are similar."""
    return (100 + percent) * shared >= percent * (F.col("size") + F.col("y_size"))


def _met(rows: DataFrame, keys: list[str], percent: int, shared) -> DataFrame:
    """Rows with those of equal keys and a larger component, if they can share enough to be similar."""
    others = rows.select(*keys, *(F.col(c).alias(f"y_{c}") for c in rows.columns if c not in keys))
    return rows.join(others, keys).where(F.col("component") < F.col("y_component")).where(_enough(shared, percent))


def pairs_apart(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b), a < b, that hold all similar sets with a pivot in common and different components.

    ``members`` has the columns node, component and pivot, which names a node too; ``sets`` has node and elements, the
    distinct ones of its set. Sets are similar if their Jaccard similarity is ``percent`` or more. Pairs that aren't
    similar are among the result, so it is to be verified.
    """
    pivots = sets.dropDuplicates(["node"]).select(F.col("node").alias("pivot"), F.col("elements").alias("within"))
    outside = F.array_except("elements", "within")
    members = (members.select("node", "component", "pivot").distinct().join(sets, "node").join(pivots, "pivot")
               .select("pivot", "node", "component", F.size("elements").alias("size"), outside.alias("outside"))
               .withColumn("inside", F.col("size") - F.size("outside")).checkpoint())
    least_inside = F.least("inside", "y_inside")

    # enough within the pivot: members of a component that share as much with it are one until they are paired
    profile = ["component", "size", "inside"]
    mostly_inside = members.where(100 * F.col("inside") >= percent * F.col("size")).select("pivot", "node", *profile)
    within = _met(mostly_inside.select("pivot", *profile).distinct(), ["pivot"], percent, least_inside)
    within = (within.join(mostly_inside, ["pivot", *profile])
              .join(mostly_inside.select("pivot", *(F.col(c).alias(f"y_{c}") for c in ("node", *profile))),
                    ["pivot", *(f"y_{c}" for c in profile)]))

    # an element outside it: of those that different components hold, a set can miss all but the last few
    each = members.select("pivot", "node", *profile, F.explode("outside").alias("element"))
    shared = (each.groupBy("pivot", "element").agg(F.count("*").alias("n"), F.min("component").alias("low"), F.max("component").alias("high"))
              .where("low != high").select("pivot", "element", "n"))
    needed = F.greatest(F.ceil(F.col("size") * percent / 100) - F.col("inside"), F.lit(1))
    rarest = F.slice("held", 1, F.greatest(F.size("held") - needed + 1, F.lit(0)).cast("int"))
    lists = (each.join(shared, ["pivot", "element"]).groupBy("pivot", "node", *profile)
             .agg(F.sort_array(F.collect_list(F.struct("n", "element"))).alias("held"))
             .select("pivot", "node", *profile, F.size("held").alias("held"), F.explode(rarest["element"]).alias("element")).checkpoint())
    beyond = _met(lists, ["pivot", "element"], percent, least_inside + F.least("held", "y_held"))

    ends = F.least("node", "y_node").alias("a"), F.greatest("node", "y_node").alias("b")
    return within.select(*ends).union(beyond.select(*ends)).distinct()
