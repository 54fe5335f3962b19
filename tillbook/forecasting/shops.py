"""Shop-level models: regression of daily units and clustering by weekly sales pattern."""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    col,
    count,
    greatest,
    lit,
    pandas_udf,
    regr_sxy,
    sqrt,
    when,
    zip_with,
)

from tillbook.forecasting.clustering import k_means
from tillbook.functions.dates import weekday_from_sunday
from tillbook.functions.numbers import to_flag
from tillbook.operators.series import aggregate_shop_days
from tillbook.schemas import DAY
from tillbook.session import checkpoint_df
from tillbook.sources.inputs import Inputs
from tillbook.sources.warehouse import Warehouse

__all__ = ["shop_demand_regression", "shop_pattern_clusters"]


def _dot(left: Column, right: Column) -> Column:
    return aggregate(
        zip_with(left, right, lambda a, b: a * b), lit(0.0), lambda acc, x: acc + x
    )


def _centred_product_sum(x: Column, y: Column) -> Column:
    """Aggregate the sum of products of deviations from the means; exactly 0 if either column is constant."""
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return when(both_vary, regr_sxy(x, y)).otherwise(0.0)


def _solve_ridge(gram: Column, moments: Column, penalty: float) -> Column:
    """Solve the ridge normal equations for shops in batches; `gram` is the flattened Gram matrix."""

    @pandas_udf("array<double>")
    def solve(gram_batch: pd.Series, moments_batch: pd.Series) -> pd.Series:
        rhs = np.stack(moments_batch)
        num_features = rhs.shape[1]
        lhs = np.stack(gram_batch).reshape(
            -1, num_features, num_features
        ) + penalty * np.eye(num_features)
        # Adding 0.0 normalises -0.0 to 0.0.
        return pd.Series(list(np.linalg.solve(lhs, rhs[..., None])[..., 0] + 0.0))

    return solve(gram, moments)


def shop_demand_regression(
    spark: SparkSession, source: str, *, min_days: int = 28, penalty: float = 1.0
) -> DataFrame:
    """Fit a per-shop ridge regression of daily units on weather, weekend, holiday and event.

    A single aggregation computes the sufficient statistics for each shop's fit.
    """
    predictors = {
        "temperature": col("temperature").cast("double"),
        "precipitation": col("precipitation").cast("double"),
        "weekend": to_flag(F.weekday(DAY) >= 5),
        "holiday": col("is_holiday"),
        "event": col("is_local_event"),
    }
    sales = Inputs(spark, source).read("daily_items_sale")
    shop_days = aggregate_shop_days(sales).dropna(
        subset=["temperature", "precipitation"]
    )
    xs = [col(name) for name in predictors]
    y = col("units")
    shop_stats = (
        shop_days.withColumns(predictors)
        .groupBy("shop_id")
        .agg(
            count("*").alias("day_count"),
            avg(y).alias("mean_units"),
            array(*map(avg, xs)).alias("means"),
            array(*(_centred_product_sum(a, b) for a in xs for b in xs)).alias("gram"),
            array(*(_centred_product_sum(x, y) for x in xs)).alias("moments"),
            _centred_product_sum(y, y).alias("total_squares"),
        )
        .where(col("day_count") >= min_days)
    )
    slopes = col("slopes")
    residual_squares = (
        col("total_squares")
        - _dot(slopes, col("moments"))
        - penalty * _dot(slopes, slopes)
    )
    return shop_stats.withColumn(
        "slopes", _solve_ridge(col("gram"), col("moments"), penalty)
    ).select(
        "shop_id",
        "day_count",
        (col("mean_units") - _dot(slopes, col("means"))).alias("intercept"),
        *(slopes[i].alias(f"{name}_coef") for i, name in enumerate(predictors)),
        sqrt(greatest(residual_squares, lit(0.0)) / col("day_count")).alias("rmse"),
    )


def compute_weekly_profiles(sales: DataFrame) -> DataFrame:
    """Compute each shop's `profile`: the share of its units sold on each day of the week, Sunday first."""
    quantity = col("quantity")
    weekday = weekday_from_sunday(DAY)
    shares = (
        F.sum(when(weekday == n, quantity).otherwise(0)) / F.sum(quantity)
        for n in range(7)
    )
    return (
        sales.where(quantity > 0)
        .groupBy("shop_id")
        .agg(array(*shares).alias("profile"))
    )


def shop_pattern_clusters(
    spark: SparkSession, source: str, target: str | None = None, *, clusters: int = 4
) -> DataFrame:
    """Cluster shops by weekly sales profile, so that shops with little history can use data from similar ones.

    Profiles are written to the `shop_clusters` table and centroids to `shop_cluster_centres`.
    """
    warehouse = Warehouse(spark, target)
    profiles = checkpoint_df(
        compute_weekly_profiles(Inputs(spark, source).read("daily_items_sale"))
    )
    cluster_no = k_means(profiles, "shop_id", "profile", clusters)
    assignments = warehouse.publish(
        "shop_clusters", profiles.withColumn("cluster_no", cluster_no)
    )
    centroid = array(*(avg(col("profile")[n]) for n in range(7)))
    cluster_stats = assignments.groupBy("cluster_no").agg(
        count("*").alias("shop_count"), centroid.alias("centre")
    )
    centroids = warehouse.publish("shop_cluster_centres", cluster_stats)
    diff = zip_with("profile", "centre", lambda share, mean: share - mean)
    distance = sqrt(_dot(diff, diff))
    return assignments.join(centroids, "cluster_no").select(
        "shop_id", "cluster_no", distance.alias("distance")
    )
