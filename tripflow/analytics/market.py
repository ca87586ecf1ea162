"""Revenue and market share by company, taxi, pickup point and origin-destination pair.

Every job aggregates trips first, then computes ranks and shares on the aggregated rows only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_compact,
    avg,
    col,
    count,
    count_distinct,
    desc,
    first,
    inline,
    lag,
    lit,
    rank,
    row_number,
    when,
    year,
)

from tripflow import rules
from tripflow.functions.clock import month_start
from tripflow.functions.geo import parse_point
from tripflow.functions.logic import percent_of, sum_or_zero
from tripflow.models.dimensions import with_area_name
from tripflow.models.gold import total_trips, sum_measures
from tripflow.operators.ordering import rank_top_n
from tripflow.plans.catalog import Tables

TOP_EARNERS = 100
EARNING_MONTHS = 3
HOTSPOTS_PER_MONTH = 10


def _trip_share_pct(*partition_cols: str) -> Column:
    return percent_of(
        "total_trips", F.sum("total_trips").over(Window.partitionBy(*partition_cols))
    )


def _total_revenue() -> Column:
    return sum_or_zero("trip_total").alias("total_revenue")


def rank_by_tips(trusted_trips: DataFrame, top_n: int = TOP_EARNERS) -> DataFrame:
    """Return the top taxis by total tips on the given trips, regardless of company."""
    earnings = (
        trusted_trips.filter(col("taxi_id").isNotNull())
        .groupBy("taxi_id")
        .agg(
            F.round(sum_or_zero("tips"), 2).alias("total_tips"),
            F.round(sum_or_zero("trip_total"), 2).alias("total_revenue"),
            count("*").alias("trip_count"),
        )
        .withColumn("tips_per_trip", col("total_tips") / col("trip_count"))
    )
    return rank_top_n(earnings, [desc("total_tips"), "taxi_id"], top_n, "taxi_rank")


def top_tip_earners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 taxis by total tips in the last three months of the data.

    For a stored table, the cutoff date is computed from the latest partition only, and partitions before it are pruned.
    """
    tables = Tables(spark, data_dir)
    stored_table = tables.stored("trusted_trips")
    partitions = sorted(stored_table.parts()) if stored_table else []
    trips = (
        stored_table.scan(partitions[-1:]) if stored_table else tables["trusted_trips"]
    )
    cutoff = trips.agg(add_months(F.max("trip_date"), -EARNING_MONTHS)).first()[0]
    if partitions:
        (cutoff_partition,) = stored_table.parts_of([cutoff])
        trips = stored_table.scan(
            partition for partition in partitions if partition >= cutoff_partition
        )
    return rank_by_tips(trips.filter(col("trip_date") > lit(cutoff)))


def executive_kpi_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute KPIs for every combination of year, company and payment type; a null dimension means all values.

    The cube expands each input row into eight, so trips are pre-aggregated per taxi.
    """
    dimension_cols = ("trip_year", "company", "payment_type")
    per_taxi = (
        Tables(spark, data_dir)["trusted_trips"]
        .withColumn("trip_year", year("trip_date"))
        .fillna({"payment_type": rules.UNKNOWN})
        .groupBy(*dimension_cols, "taxi_id")
        .agg(total_trips(), *sum_measures("total_revenue", "total_tips", "total_fare"))
    )
    return per_taxi.cube(*dimension_cols).agg(
        F.sum("total_trips").alias("total_trips"),
        count_distinct("taxi_id").alias("active_taxis"),
        F.sum("total_revenue").alias("total_revenue"),
        F.sum("total_tips").alias("total_tips"),
        # Every trusted trip has a fare, so the trip count is the correct denominator.
        (F.sum("total_fare") / F.sum("total_trips")).alias("avg_fare"),
    )


def company_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each company's monthly trip share, rank, fleet size and month-over-month change in trips."""
    monthly_totals = (
        Tables(spark, data_dir)["trusted_trips"]
        .groupBy(month_start("trip_date").alias("month_start"), "company")
        .agg(
            total_trips(),
            count_distinct("taxi_id").alias("active_taxis"),
            _total_revenue(),
        )
    )
    company_window = Window.partitionBy("company").orderBy("month_start")
    has_prev_month = lag("month_start").over(company_window) == add_months(
        "month_start", -1
    )
    return monthly_totals.withColumns(
        {
            "trip_share_pct": _trip_share_pct("month_start"),
            "company_rank": rank().over(
                Window.partitionBy("month_start").orderBy(desc("total_trips"))
            ),
            "trips_change": col("total_trips")
            - when(has_prev_month, lag("total_trips").over(company_window)).otherwise(
                0
            ),
        }
    )


def pickup_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten busiest pickup points per month, merging location strings with the same coordinates.

    The monthly subtotal is ranked alongside the points and always sorts first. Shares therefore
    need only the top eleven rows, a limit Spark applies in each task before the shuffle.
    """
    point_keys = ["month_start", "longitude", "latitude"]
    rank_window = Window.partitionBy("month_start").orderBy(
        desc("total_trips"), "longitude", "latitude"
    )
    return (
        Tables(spark, data_dir)["clean_trips"]
        .groupBy(month_start("trip_date").alias("month_start"), "pickup_location")
        .agg(total_trips(), _total_revenue())
        # Unlike a filter, a generator is not pushed below the aggregate, so only distinct strings are parsed.
        .select("*", inline(array_compact(array(parse_point("pickup_location")))))
        .groupingSets([point_keys, ["month_start"]], *point_keys)
        .agg(
            F.sum("total_trips").alias("total_trips"),
            F.sum("total_revenue").alias("total_revenue"),
        )
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= HOTSPOTS_PER_MONTH + 1)
        .select(
            "month_start",
            (col("place") - 1).alias("point_rank"),
            "longitude",
            "latitude",
            "total_trips",
            "total_revenue",
            percent_of("total_trips", first("total_trips").over(rank_window)).alias(
                "trip_share_pct"
            ),
        )
        .filter(col("point_rank") > 0)
    )


def area_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trips and revenue for each observed pair of pickup and dropoff areas."""
    tables = Tables(spark, data_dir)
    area_cols = {
        "pickup_community_area": "pickup_area_name",
        "dropoff_community_area": "dropoff_area_name",
    }
    flows = tables["trusted_trips"].groupBy(*area_cols)
    flows = flows.agg(
        total_trips(), _total_revenue(), avg("trip_seconds").alias("avg_trip_seconds")
    )
    for area_col, name_col in area_cols.items():
        flows = with_area_name(
            flows, tables["dim_community_area"], area_col, name_col
        ).fillna({name_col: rules.UNKNOWN})
    return flows.select(
        *area_cols,
        *area_cols.values(),
        "total_trips",
        "total_revenue",
        "avg_trip_seconds",
        _trip_share_pct("pickup_community_area").alias("origin_share_pct"),
    )
