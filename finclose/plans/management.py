"""Management accounting jobs: trends, variances, the cost centre hierarchy and cost allocation."""

from pyspark.sql import DataFrame, SparkSession

from finclose.operators import controlling, cost_centres, trends
from finclose.plans.inputs import load_gl
from finclose.sources.schemas import ALLOCATION_RULES, COST_CENTRES, PLAN_LINES
from finclose.sources.tables import load


def pnl_cube(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return profit and loss by period, profit centre and cost centre, with all subtotals."""
    return controlling.pnl_cube(load_gl(spark, input_dir))


def profit_centre_pnl_trend(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return margin, month-over-month change and rolling revenue for each profit centre."""
    return trends.profit_centre_pnl_trend(load_gl(spark, input_dir))


def year_to_date_pnl(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare each company's year-to-date profit and loss with the same months of the prior year."""
    return trends.year_to_date_pnl(load_gl(spark, input_dir))


def top_cost_centres_by_period(
    spark: SparkSession, input_dir: str, *, k: int = 3
) -> DataFrame:
    """Return each month's top ``k`` cost centres by expense, with their share of the monthly total."""
    return controlling.top_cost_centres_by_period(load_gl(spark, input_dir), k)


def cost_centre_plan_variance(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare each cost centre's actual and planned expense, for the month and the year to date."""
    return controlling.cost_centre_plan_variance(
        load_gl(spark, input_dir), load(spark, input_dir, PLAN_LINES)
    )


def profit_variance_drivers(
    spark: SparkSession, input_dir: str, *, k: int = 5
) -> DataFrame:
    """Return the ``k`` account and profit centre pairs that contribute most to each month's change in profit."""
    return controlling.profit_variance_drivers(load_gl(spark, input_dir), k)


def cost_centre_hierarchy_rollup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Roll up the expense of each cost centre and its descendants in the hierarchy."""
    hierarchy = load(spark, input_dir, COST_CENTRES)
    return cost_centres.cost_centre_hierarchy_rollup(
        load_gl(spark, input_dir), hierarchy
    )


def service_cost_allocation(
    spark: SparkSession, input_dir: str, *, cycles: int = 20
) -> DataFrame:
    """Return monthly expense after allocating service centre costs to the receiving cost centres."""
    rules = load(spark, input_dir, ALLOCATION_RULES)
    return cost_centres.service_cost_allocation(
        load_gl(spark, input_dir), rules, cycles
    )
