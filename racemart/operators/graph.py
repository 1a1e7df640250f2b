"""Teammate networks: connected components of drivers linked by shared teams.

Two drivers are linked when they drove for the same constructor in the same
season.  Instead of emitting every pair of teammates, the graph is kept
bipartite: drivers on one side, (constructor, season) teams on the other, one
edge per distinct (driver, constructor, season).  Labels then propagate by
alternating minimum aggregations (each team takes the smallest label of its
drivers, each driver the smallest label of its teams), with a shortcut step
that replaces each label by that label's own label, until no label changes.
Every step is a join plus a partial aggregation, so no team or driver is ever
collected as a group, and rounds go on until the labels settle.  Labels are written to the shared checkpoint folder every round,
which keeps the lineage short and makes a lost executor cheap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from racemart.operators.marts import GP_RESULTS_SQL
from racemart.session import discard, materialize


def teammate_edges(gp: DataFrame) -> DataFrame:
    """Distinct (driver, constructor, season) with all three present."""
    return (
        gp.where(F.col("driver").isNotNull() & F.col("constructor").isNotNull() & F.col("season").isNotNull())
        .select("driver", "constructor", "season")
        .distinct()
    )


def min_label_components(edges: DataFrame, vertex: str, group: list[str]) -> DataFrame:
    """``(vertex, component)``: the smallest vertex value reachable through shared groups.

    Each round propagates labels through the groups (vertex -> group minimum ->
    vertex minimum) and then shortcuts every label to its own label (a label is
    always a vertex of the same component and never larger), which shortens
    long chains geometrically.  Rounds go on until no label changes, however long the
    chains are.
    """
    edges = materialize(edges, "components-edges")
    labels = materialize(edges.select(vertex).distinct().withColumn("label", F.col(vertex)), "components-labels")
    while True:
        group_labels = edges.join(labels.select(vertex, "label"), vertex).groupBy(*group).agg(F.min("label").alias("group_label"))
        offered = edges.join(group_labels, group).groupBy(vertex).agg(F.min("group_label").alias("offered"))
        propagated = labels.join(offered, vertex, "left").select(
            vertex, F.least("label", F.coalesce("offered", "label")).alias("label"), F.col("label").alias("__old")
        )
        label_of_label = labels.select(F.col(vertex).alias("label"), F.col("label").alias("__jump"))
        updated = propagated.join(label_of_label, "label", "left").select(
            vertex,
            F.least("label", F.coalesce("__jump", "label")).alias("label"),
            F.col("__old"),
        )
        updated = materialize(updated, "components-labels")
        moved = updated.where(F.col("label") < F.col("__old")).limit(1).count()
        discard(labels)
        labels = updated
        if moved == 0:
            discard(edges)
            return labels.select(vertex, F.col("label").alias("component"))


def teammate_components(gp: DataFrame) -> DataFrame:
    """One row per driver: its component (smallest driver handle) and the component's size."""
    components = min_label_components(teammate_edges(gp), "driver", ["constructor", "season"])
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return components.join(sizes, "component").select("driver", "component", "size")


# Reference SQL (DuckDB): the transitive closure of the teammate relation.  It
# forms every pair of a component, so it is only fit for testing small data.
TEAMMATE_COMPONENTS_SQL = (
    "WITH RECURSIVE gp_results AS ("
    + GP_RESULTS_SQL
    + """),
edges AS (SELECT DISTINCT driver, constructor, season FROM gp_results
          WHERE driver IS NOT NULL AND constructor IS NOT NULL AND season IS NOT NULL),
pairs AS (SELECT DISTINCT a.driver AS src, b.driver AS dst FROM edges a JOIN edges b USING (constructor, season)),
reach(src, dst) AS (SELECT src, dst FROM pairs
                    UNION SELECT r.src, p.dst FROM reach r JOIN pairs p ON r.dst = p.src)
SELECT driver, component, count(*) OVER (PARTITION BY component) AS size
FROM (SELECT src AS driver, min(dst) AS component FROM reach GROUP BY src) AS c"""
)
