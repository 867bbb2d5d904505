"""Roll up expense through the cost centre hierarchy and allocate it between cost centres."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finclose.functions.columns import all_not_null
from finclose.functions.money import ratio, total
from finclose.functions.periods import PERIOD_KEYS, period_label
from finclose.operators.controlling import CENTRE_MONTH_KEYS, monthly_centre_expense
from finclose.operators.joins import broadcast_if_small
from finclose.operators.journal import expense_postings
from finclose.operators.totals import aggregate_totals
from finclose.sources.workspace import materialize


def build_hierarchy_closure(cost_centres: DataFrame) -> DataFrame:
    """Build a closure table pairing each centre (``member``) once with itself and each known ancestor (``head``).

    Each iteration joins the longest paths found so far to all known paths, which doubles the ``distance``
    covered. Only shortest distances are kept, so the search terminates even if the hierarchy has cycles.
    """
    self_paths = cost_centres.selectExpr(
        "cost_centre AS member", "cost_centre AS head", "0 AS distance"
    )
    edges = cost_centres.selectExpr(
        "cost_centre AS member", "parent_centre AS head", "1 AS distance"
    )
    paths = self_paths.unionByName(
        edges.filter("member != head").join(self_paths, "head", "left_semi")
    )
    max_distance = 1
    while not (frontier := paths.filter(F.col("distance") == max_distance)).isEmpty():
        extended = (
            frontier.selectExpr("member", "head AS via")
            .join(paths.withColumnRenamed("member", "via"), "via")
            .select(
                "member", "head", (F.col("distance") + max_distance).alias("distance")
            )
        )
        shortest = (
            paths.unionByName(extended)
            .groupBy("member", "head")
            .agg(F.min("distance").alias("distance"))
        )
        paths = materialize(shortest)
        max_distance *= 2
    return paths


def cost_centre_hierarchy_rollup(gl: DataFrame, cost_centres: DataFrame) -> DataFrame:
    """Compute the depth, direct expense and subtree expense of each centre in ``cost_centres``."""
    direct_expense = aggregate_totals(
        expense_postings(gl), F.col("cost_centre").alias("member")
    )
    closure = build_hierarchy_closure(cost_centres)
    depths = closure.groupBy(F.col("member").alias("cost_centre")).agg(
        F.max("distance").alias("depth")
    )
    subtree_totals = (
        closure.join(direct_expense, "member", "left")
        .groupBy(F.col("head").alias("cost_centre"))
        .agg(
            F.count("*").alias("centre_count"),
            total("expense", where=F.col("distance") == 0).alias("own_expense"),
            total("expense").alias("group_expense"),
            F.coalesce(F.sum("expense_row_count"), F.lit(0)).alias("group_postings"),
        )
    )
    return depths.join(subtree_totals, "cost_centre")


def service_cost_allocation(gl: DataFrame, rules: DataFrame, cycles: int) -> DataFrame:
    """Compute monthly expense per cost centre before and after allocating service centre costs.

    In each cycle, all senders simultaneously allocate their full balance in proportion to their rule weights.
    Senders may charge each other, so their residual balances shrink with each cycle. Allocation runs on
    monthly totals and never crosses months, so all cycles reuse a single partitioning by month.
    """
    direct_expense = materialize(
        monthly_centre_expense(gl.filter(all_not_null("cost_centre")))
    )
    shares = materialize(_allocation_shares(rules))
    balances = direct_expense.select(
        *CENTRE_MONTH_KEYS, F.col("expense").cast("double").alias("held")
    ).repartition(*PERIOD_KEYS)
    share_lookup = broadcast_if_small(shares)
    for _ in range(cycles):
        balances = (
            balances.join(share_lookup, "cost_centre", "left")
            .groupBy(
                F.expr("coalesce(receiver_centre, cost_centre) AS cost_centre"),
                *PERIOD_KEYS,
            )
            .agg(F.expr("sum(held * coalesce(share, 1)) AS held"))
        )
    # Include every sender and receiver in every month, even if no cost is allocated to it.
    months = direct_expense.agg(F.collect_set(F.struct(*PERIOD_KEYS))).scalar()
    rule_centres = shares.select(
        F.explode(F.array("cost_centre", "receiver_centre")).alias("cost_centre")
    ).distinct()
    return (
        direct_expense.unionByName(balances, allowMissingColumns=True)
        .unionByName(
            rule_centres.withColumn("months", months).select(
                "cost_centre", F.inline("months")
            ),
            allowMissingColumns=True,
        )
        .groupBy(period_label(), "cost_centre")
        .agg(
            total("expense").alias("direct_expense"),
            F.coalesce(F.sum("held"), F.lit(0.0)).alias("final_expense"),
        )
    )


def _allocation_shares(rules: DataFrame) -> DataFrame:
    """Normalize valid rule weights into each receiver's ``share`` of the sending ``cost_centre``'s cost."""
    valid_rules = rules.filter("receiver_centre IS NOT NULL AND weight > 0")
    sender_weights = valid_rules.groupBy("sender_centre").agg(
        F.sum("weight").alias("all_weights")
    )
    return valid_rules.join(sender_weights, "sender_centre").select(
        F.col("sender_centre").alias("cost_centre"),
        "receiver_centre",
        ratio("weight", "all_weights").alias("share"),
    )
