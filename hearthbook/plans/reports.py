"""Customer source and replacement cost reports, each registered as a temporary view."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthbook.functions.money import mean_money, format_money, safe_divide
from hearthbook.plans.measures import channels
from hearthbook.sources.book import SourceCatalog, Source, register_temp_view

DEFAULT_TOP_CHANNELS = 1000
CONDITION_LEVELS = (1, 2, 3, 4, 5)


def channel_shares(
    counts: DataFrame, catalog: SourceCatalog, top: int = DEFAULT_TOP_CHANNELS
) -> DataFrame:
    """Build the ranked channel report from ``customer_count`` per ``customer_source_id``.

    Customers with a null or unknown channel are omitted but still count in the percentage denominator.
    """
    total_customers = counts.agg(F.sum("customer_count")).scalar()
    known_channels = channels(catalog).withColumnRenamed(
        "customer_source_id", "listed_id"
    )
    return (
        # Use a null-safe join: plain equality would push a null filter down and compute the counts twice.
        counts.join(
            known_channels, F.col("customer_source_id").eqNullSafe(F.col("listed_id"))
        )
        .groupBy("source_name")
        .agg(F.sum("customer_count").alias("customer_count"))
        .withColumn(
            "percentage", safe_divide(100 * F.col("customer_count"), total_customers)
        )
        .orderBy(F.desc("customer_count"), F.asc_nulls_last("source_name"))
        .limit(top)
    )


def customer_source_report(
    spark: SparkSession, source: Source, *, top: int = DEFAULT_TOP_CHANNELS
) -> DataFrame:
    """Rank the acquisition channels by customers, with their percentage of all customers."""
    catalog = SourceCatalog(spark, source)
    counts = (
        catalog["customer_info"]
        .groupBy("customer_source_id")
        .agg(F.count("*").alias("customer_count"))
    )
    return register_temp_view(
        channel_shares(counts, catalog, top), "customer_source_report"
    )


def replacement_cost_pivot(spark: SparkSession, source: Source) -> DataFrame:
    """Pivot mean replacement costs by build year and condition level, formatted as strings.

    Returns one row per build year. Cells with no cost data contain an empty string.
    """
    means = {
        str(level): mean_money(
            F.when(F.col("condition_level") == level, F.col("replacement_cost"))
        )
        for level in CONDITION_LEVELS
    }
    pivot_columns = [
        F.coalesce(format_money(mean), F.lit("")).alias(level)
        for level, mean in means.items()
    ]
    report = (
        SourceCatalog(spark, source)["house_info"]
        .groupBy("build_year")
        .agg(*pivot_columns)
    )
    return register_temp_view(report, "replacement_cost_pivot")
