"""Jobs that train and evaluate the demand model and generate forecasts."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    desc,
    first,
    greatest,
    lit,
    max_by,
    row_number,
    when,
)

from tillbook.forecasting.baselines import with_horizons
from tillbook.forecasting.model import (
    DemandModel,
    compute_safety_margins,
    with_bake_quantity,
)
from tillbook.operators.enrichment import label_national_holidays
from tillbook.operators.relational import broadcast_if_small, keep_last
from tillbook.operators.runs import is_ready_for_prediction
from tillbook.schemas import DAY, SALES_KEY, SERIES_KEY, SHOP_DAY
from tillbook.sources.folder import Scratch
from tillbook.sources.inputs import Inputs
from tillbook.sources.warehouse import Warehouse

__all__ = ["demand_forecast_holdout", "bake_quantity_forecast", "start_prediction"]

HOLDOUT_DAYS = 14
# A product is active if it sold within this many days of its shop's last sale.
ACTIVE_WINDOW_DAYS = 28


def _split_train_holdout(
    sales: DataFrame, holdout_days: int
) -> tuple[DataFrame, DataFrame, Column]:
    """Return the training set, the holdout set (last `holdout_days` calendar days) and the inclusive training cutoff."""
    cutoff = date_sub(lit(sales.agg(F.max(DAY)).first()[0]).cast("date"), holdout_days)
    return sales.filter(col(DAY) <= cutoff), sales.filter(col(DAY) > cutoff), cutoff


def _mean_absolute_error(prediction: Column) -> Column:
    return avg(F.abs(col("quantity") - prediction))


def demand_forecast_holdout(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    holdout_days: int = HOLDOUT_DAYS,
) -> DataFrame:
    """Train the demand model and evaluate it on a holdout period (the last two weeks by default).

    The report compares the model's MAE with that of a baseline that predicts each product's mean.
    """
    warehouse = Warehouse(spark, target)
    training, holdout, _ = _split_train_holdout(
        Inputs(spark, source).read("daily_items_sale"), holdout_days
    )
    model = DemandModel.train(training, warehouse, "holdout_model")
    predictions = warehouse.publish(
        "holdout_forecast",
        model.predict(holdout).select(*SALES_KEY, "quantity", "predicted"),
    )

    product_means = training.groupBy(SERIES_KEY).agg(avg("quantity").alias("mean"))
    baseline = coalesce("mean", training.agg(avg("quantity")).scalar())
    metrics = (
        predictions.join(product_means, SERIES_KEY, "left")
        .withColumn("baseline", baseline)
        .agg(
            count("*").alias("rows"),
            _mean_absolute_error(col("predicted")).alias("model_mae"),
            _mean_absolute_error(col("baseline")).alias("baseline_mae"),
        )
    )
    warehouse.report("demand_forecast_holdout", **metrics.first().asDict())
    return predictions


def bake_quantity_forecast(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    service_level: float = 0.9,
    holdout_days: int = HOLDOUT_DAYS,
) -> DataFrame:
    """Forecast the bake quantities needed to meet demand at `service_level` (about 90% of days by default).

    Quantities for the holdout period are computed from the data before it. The report gives the
    coverage (the fraction of rows where demand was met) and the mean pinball loss.
    """
    warehouse = Warehouse(spark, target)
    training, holdout, cutoff = _split_train_holdout(
        Inputs(spark, source).read("daily_items_sale"), holdout_days
    )
    model = DemandModel.train(training, warehouse, "bake_model")
    margins = warehouse.publish(
        "bake_model_margins",
        compute_safety_margins(model.predict(training), service_level, cutoff),
    )
    predictions = with_bake_quantity(model.predict(holdout), margins)
    bake_quantities = warehouse.publish(
        "bake_quantities", predictions.select(*SALES_KEY, "quantity", "bake_quantity")
    )

    shortfall = col("quantity").cast("bigint") - col("bake_quantity")
    pinball_loss = greatest(service_level * shortfall, (service_level - 1) * shortfall)
    metrics = bake_quantities.agg(
        count("*").alias("rows"),
        avg((shortfall <= 0).cast("int")).alias("coverage"),
        avg(pinball_loss).alias("loss"),
    )
    warehouse.report("bake_quantity_forecast", **metrics.first().asDict())
    return bake_quantities


def get_recent_sales(sales: DataFrame) -> DataFrame:
    """Return each product's latest `ACTIVE_WINDOW_DAYS` rows, which cover every shop's entire active window."""
    recency_rank = row_number().over(Window.partitionBy(SERIES_KEY).orderBy(desc(DAY)))
    ranked = sales.select(
        *SALES_KEY, "category_name", "temperature", recency_rank.alias("age")
    )
    return ranked.filter(col("age") <= ACTIVE_WINDOW_DAYS)


def get_shop_readiness(sales: DataFrame, runs: DataFrame) -> DataFrame:
    """Return each shop with sales, its latest finished run (if any) and whether it is ready for prediction (`cleared`)."""
    latest_runs = keep_last(
        runs.filter(col("finished_at").isNotNull()),
        ["shop_id"],
        ["finished_at", "job_id"],
    )
    shops = sales.select("shop_id").distinct().join(latest_runs, "shop_id", "left")
    return shops.select(
        "shop_id",
        "job_id",
        "status",
        "ready_for_prediction",
        is_ready_for_prediction().alias("cleared"),
    )


def get_active_products(sales: DataFrame) -> DataFrame:
    """Return the active products with their shop's `last_day` and recent mean `temperature`.

    `selling_rate` is the fraction of the shop's recent trading days on which the product has a row, counted
    from its first sale in that window. It is needed because the model is trained only on days with a sale.
    """
    recency_window = Window.partitionBy("shop_id").orderBy(desc(DAY))
    recent_days = (
        sales.groupBy(SHOP_DAY)
        .agg(F.max("temperature").alias("temperature"))
        .withColumns(
            {
                "last_day": first(DAY).over(recency_window),
                "days_since": row_number().over(recency_window),
            }
        )
        .filter(datediff("last_day", DAY) < ACTIVE_WINDOW_DAYS)
        .withColumn(
            "temperature", avg("temperature").over(Window.partitionBy("shop_id"))
        )
    )
    return (
        sales.select(*SALES_KEY, "category_name")
        .join(recent_days, SHOP_DAY)
        .groupBy(*SERIES_KEY, "last_day", "temperature")
        .agg(
            max_by(
                "category_name", when(col("category_name").isNotNull(), col(DAY))
            ).alias("category_name"),
            (count("*") / F.max("days_since")).alias("selling_rate"),
        )
    )


def build_forecast_inputs(active_products: DataFrame) -> DataFrame:
    """Build one model input row per active product for each of the seven days after its `last_day`.

    Holidays are known in advance but weather is not, so assume no precipitation and the recent mean temperature.
    """
    future_features = {
        DAY: date_add("last_day", col("horizon")),
        "precipitation": lit(0),
        "is_local_event": lit(0),
    }
    return label_national_holidays(
        with_horizons(active_products).withColumns(future_features)
    )


def start_prediction(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Forecast next week's sales of every active product in shops whose latest finished run is ready for prediction.

    The other shops are also excluded from training, and are listed in the `shops_held_back` table.
    """
    inputs = Inputs(spark, source)
    warehouse = Warehouse(spark, target)
    sales = inputs.read("daily_items_sale")
    with Scratch(spark) as scratch:
        recent_sales = scratch.keep(get_recent_sales(sales))
        readiness = get_shop_readiness(recent_sales, inputs.read("job_runs"))
        excluded_shops = warehouse.publish(
            "shops_held_back", readiness.filter(~col("cleared")).drop("cleared")
        )
        excluded_count = excluded_shops.count()
        warehouse.report("start_prediction", shops_held_back=excluded_count)

        excluded_shop_ids = broadcast_if_small(
            excluded_shops.select("shop_id"), excluded_count
        )
        forecast_inputs = build_forecast_inputs(
            get_active_products(
                recent_sales.join(excluded_shop_ids, "shop_id", "left_anti")
            )
        )
        predictions = DemandModel.train(
            sales, warehouse, "demand_model", excluded_shop_ids
        ).predict(forecast_inputs)
        predicted = (col("predicted") * col("selling_rate")).alias("predicted")
        forecast = predictions.select(
            *SERIES_KEY, col(DAY).alias("forecast_day"), "horizon", predicted
        )
        return warehouse.publish("forecast", forecast)
