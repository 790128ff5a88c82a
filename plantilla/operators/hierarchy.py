"""Walking a parent-pointer hierarchy (employee -> manager) with joins.

Every member starts a walk that follows parent links one level per
iteration.  Each iteration is one join of the still-open walks against the
(member, parent) table, so the number of Spark jobs follows the depth of the
tree, not its size.  Walks end when they reach a member without a parent
('ok'), a parent that is not a member ('broken') or a member already on the
path ('cycle'), so every walk ends.  Each step is checkpointed once, which
keeps the lineage short; ended and open walks are both read from it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantilla.operators.keys import require_checkpoint_dir


def walk_to_top(members: DataFrame, node: str = "employee_id", parent: str = "manager_id") -> DataFrame:
    """Per member: status, depth, top member and the chain of parents visited.

    ``chain`` starts with the direct parent and ends at the top, the unknown
    parent or the first repeated member.  ``depth`` is the number of steps to
    the top ('ok') or to the last known member ('broken'); NULL for cycles.
    """
    require_checkpoint_dir(members)
    links = members.select(F.col(node).alias("_id"), F.col(parent).alias("_parent"), F.lit(True).alias("_known"))
    links = links.checkpoint(eager=True)
    chain, following = F.col("chain"), F.col("_next")
    repeat = (following == F.col("employee_id")) | F.array_contains(chain, following)
    status = F.when(following.isNull(), "ok").when(repeat, "cycle").when(F.col("_known").isNull(), "broken")
    walks = links.select(
        F.col("_id").alias("employee_id"), F.col("_id").alias("_last"), F.col("_parent").alias("_next"),
        F.array().cast("array<string>").alias("chain"),
    )
    done: list[DataFrame] = []
    while True:
        # One join per level, kept before both its ended and its open walks are read from it.
        step = walks.join(links, following == F.col("_id"), "left").withColumn("status", status).checkpoint(eager=True)
        done.append(step.filter("status is not null").select(
            "employee_id", "status",
            F.when(F.col("status") != "cycle", F.size(chain)).cast("int").alias("depth"),
            F.when(F.col("status") == "ok", F.col("_last")).alias("top_id"),
            F.when(F.col("status") == "ok", chain).otherwise(F.concat(chain, F.array("_next"))).alias("chain"),
        ))
        walks = step.filter("status is null").select(
            "employee_id", F.col("_id").alias("_last"), F.col("_parent").alias("_next"), F.concat(chain, F.array("_id")).alias("chain"),
        )
        if walks.isEmpty():
            return reduce(DataFrame.unionByName, done)


def cycles_from_walks(walks: DataFrame) -> DataFrame:
    """Distinct cycles (sorted members, size) from the 'cycle' walks."""
    cyc = walks.filter(F.col("status") == "cycle").select(
        F.concat(F.array("employee_id"), "chain").alias("_path")
    )
    last = F.element_at("_path", -1)
    first_pos = F.array_position(F.col("_path"), last)
    members = F.slice(F.col("_path"), first_pos.cast("int"), (F.size("_path") - first_pos).cast("int"))
    return (
        cyc.select(F.array_sort(members).alias("members"))
        .dropDuplicates(["members"])
        .select("members", F.size("members").cast("int").alias("size"))
    )


def subtree_sizes(walks: DataFrame, members: DataFrame, node: str = "employee_id", parent: str = "manager_id") -> DataFrame:
    """Direct and total reports per member, counting only complete ('ok') walks.

    Total reports come from exploding each walk's chain (one row per
    ancestor) and a grouped count, which combines map-side, so a root above
    everyone is never collected in one place.
    """
    ok = walks.filter(F.col("status") == "ok")
    total = ok.select(F.explode("chain").alias(node)).groupBy(node).agg(F.count(F.lit(1)).cast("long").alias("total_reports"))
    ok_ids = ok.select(F.col("employee_id").alias("_ok_id"))
    direct = (
        members.join(ok_ids, members[node] == F.col("_ok_id"), "left_semi")
        .filter(F.col(parent).isNotNull())
        .groupBy(F.col(parent).alias(node))
        .agg(F.count(F.lit(1)).cast("long").alias("direct_reports"))
    )
    return (
        total.join(direct, node, "left")
        .select(node, F.coalesce("direct_reports", F.lit(0)).cast("long").alias("direct_reports"), "total_reports")
        .filter(F.col("total_reports") > 0)
    )
