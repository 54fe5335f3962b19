"""A multiplicative model of a product's daily quantity.

    expected = product level x weekday x holiday x warmth x occasion

Each factor has one multiplier per value. Factors are fitted sequentially as the ratio of actual to currently
expected units and shrunk toward 1 where data is sparse: a Poisson regression with gamma priors.
The per-shop and per-product parameters are far too many for one machine, so the model is a set
of tables, fitted by aggregation and applied by joins.
"""

from dataclasses import dataclass
from functools import reduce
from operator import mul

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    datediff,
    floor,
    greatest,
    least,
    lit,
    log2,
    lower,
    map_from_entries,
    max_by,
    rint,
    struct,
    try_divide,
    try_element_at,
    weekday,
)

from tillbook.functions.numbers import to_flag
from tillbook.operators.relational import broadcast_if_small, join_lookup
from tillbook.operators.series import WET_DAY_MM
from tillbook.schemas import DAY, SERIES_KEY
from tillbook.sources.folder import Scratch
from tillbook.sources.warehouse import Warehouse

# Factors in fitting order, keyed by the column that their multipliers are grouped by.
FACTORS = {"shop_id": ["weekday", "holiday"], "category": ["warmth", "occasion"]}
_ALL_FACTORS = [factor for factors in FACTORS.values() for factor in factors]

# Prior strength: each multiplier starts as if this many units had sold exactly as expected.
_PRIOR_UNITS = 20
_FIXED_POINT_SCALE = 1024
_TEMPERATURE_BIN_WIDTH = 3
_UNKNOWN_TEMPERATURE_BIN = 999
_LEVEL_HALF_LIFE_DAYS = 21
# For broadcast sizing: a row of multipliers is about as large as this many narrow rows.
_MULTIPLIER_ROW_WIDTH = 10
# Histogram bins per doubling for the ratio of actual to expected quantity.
_RATIO_STEPS = 64


def _with_factor_values(df: DataFrame) -> DataFrame:
    """Add non-null columns for `category` and each factor."""
    temperature_bin = floor(
        col("temperature").cast("double") / _TEMPERATURE_BIN_WIDTH
    ).cast("int")
    return df.withColumns(
        {
            "category": coalesce(lower("category_name"), lit("")),
            "weekday": weekday(DAY),
            "holiday": to_flag(col("is_holiday") == 1),
            "warmth": coalesce(temperature_bin, lit(_UNKNOWN_TEMPERATURE_BIN)),
            "occasion": 2 * to_flag(col("is_local_event") == 1)
            + to_flag(col("precipitation") >= WET_DAY_MM),
        }
    )


def _to_fixed_point(units: Column) -> Column:
    """Convert units to fixed point so that sums, unlike sums of doubles, do not depend on row order."""
    return rint(units * _FIXED_POINT_SCALE).cast("bigint")


def _recency_weight(last_day: Column) -> Column:
    return F.pow(0.5, datediff(last_day, DAY) / _LEVEL_HALF_LIFE_DAYS)


def _as_multiplier_lookup(multipliers: DataFrame) -> DataFrame:
    return broadcast_if_small(multipliers, multipliers.count() * _MULTIPLIER_ROW_WIDTH)


def _combined_multiplier(factors: list[str]) -> Column:
    """Return the product of a row's multipliers for the given factors, using 1 for unseen factor values."""
    multipliers = (
        coalesce(try_element_at(f"by_{factor}", factor), lit(1.0)) for factor in factors
    )
    return reduce(mul, multipliers)


def _fit_factors(factor_totals: DataFrame, group_col: str) -> DataFrame:
    """Fit a `by_<factor>` map from factor value to multiplier for each factor, grouped by `group_col`."""
    factors = FACTORS[group_col]
    prior = _PRIOR_UNITS * _FIXED_POINT_SCALE
    totals = factor_totals.groupBy(group_col, *factors).agg(
        F.sum("actual").alias("actual"), F.sum("expected").alias("expected")
    )
    for factor in factors:
        factor_window = Window.partitionBy(group_col, factor)
        ratio = (F.sum("actual").over(factor_window) + prior) / (
            F.sum("expected").over(factor_window) + prior
        )
        totals = totals.withColumn(f"by_{factor}", ratio)
        totals = totals.withColumn(
            "expected", (col("expected") * col(f"by_{factor}")).cast("bigint")
        )
    map_entries = {
        f"by_{factor}": collect_set(struct(factor, f"by_{factor}"))
        for factor in factors
    }
    return totals.groupBy(group_col).agg(
        *(
            map_from_entries(entries).alias(name)
            for name, entries in map_entries.items()
        )
    )


@dataclass(frozen=True)
class DemandModel:
    """A trained model: the multipliers of each shop and category, and the `level` of each product."""

    shops: DataFrame
    categories: DataFrame
    levels: DataFrame

    @classmethod
    def train(
        cls,
        sales: DataFrame,
        warehouse: Warehouse,
        name: str,
        excluded_shops: DataFrame | None = None,
    ) -> "DemandModel":
        """Fit a model on the sales of all shops except `excluded_shops`, save it, and return the reloaded model."""
        if excluded_shops is not None:
            sales = sales.join(excluded_shops, "shop_id", "left_anti")
        series_window = Window.partitionBy(SERIES_KEY)
        units = greatest("quantity", lit(0))
        features = _with_factor_values(sales).withColumns(
            {
                "mean": avg(units).over(series_window),
                "last_day": F.max(DAY).over(series_window),
            }
        )
        with Scratch(warehouse.spark) as scratch:
            agg_exprs = F.sum(_to_fixed_point(units)).alias("actual"), F.sum(
                _to_fixed_point(col("mean"))
            ).alias("expected")
            factor_totals = scratch.keep(
                features.groupBy(*FACTORS, *_ALL_FACTORS).agg(*agg_exprs)
            )
            shops = _as_multiplier_lookup(
                warehouse.publish(
                    f"{name}_shops", _fit_factors(factor_totals, "shop_id")
                )
            )
            adjusted_expected = (
                col("expected") * _combined_multiplier(FACTORS["shop_id"])
            ).cast("bigint")
            factor_totals = factor_totals.join(shops, "shop_id").withColumn(
                "expected", adjusted_expected
            )
            categories = _as_multiplier_lookup(
                warehouse.publish(
                    f"{name}_categories", _fit_factors(factor_totals, "category")
                )
            )

        # The level is the recency-weighted baseline demand after dividing out the factor effects.
        weight = _recency_weight(col("last_day"))
        level = try_divide(
            F.sum(_to_fixed_point(weight * units)),
            F.sum(_to_fixed_point(weight * _combined_multiplier(_ALL_FACTORS))),
        )
        enriched = features.join(shops, "shop_id").join(categories, "category")
        warehouse.publish(
            f"{name}_levels", enriched.groupBy(SERIES_KEY).agg(level.alias("level"))
        )
        return cls.load(warehouse, name)

    @classmethod
    def load(cls, warehouse: Warehouse, name: str) -> "DemandModel":
        """Load the model saved under `name`."""
        return cls(
            *(
                warehouse.table(f"{name}_{suffix}").read()
                for suffix in ("shops", "categories", "levels")
            )
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add `predicted` to a DataFrame with the sales columns; `quantity` is ignored.

        Unknown products fall back to their shop's mean level, then to the chain-wide mean.
        """
        mean_level = try_divide(
            F.sum(_to_fixed_point(col("level"))), count("level") * _FIXED_POINT_SCALE
        )
        shops = self.shops.join(
            self.levels.groupBy("shop_id").agg(mean_level.alias("shop_level")),
            "shop_id",
        )
        with_levels = _with_factor_values(df).join(self.levels, SERIES_KEY, "left")
        enriched = join_lookup(with_levels, shops, "shop_id", "left").join(
            _as_multiplier_lookup(self.categories), "category", "left"
        )
        level = coalesce(
            "level", "shop_level", self.levels.agg(mean_level).scalar(), lit(0.0)
        )
        return enriched.select(
            *df.columns, (level * _combined_multiplier(_ALL_FACTORS)).alias("predicted")
        )


def _with_size_class(predictions: DataFrame) -> DataFrame:
    return predictions.withColumn("size_class", floor(log2(col("predicted") + 1)))


def compute_safety_margins(
    predictions: DataFrame, service_level: float, last_day: Column
) -> DataFrame:
    """Compute the `service_level` quantile of `quantity` / `predicted` for each size class.

    Low-volume products have higher relative variance, so there is one margin per doubling of the
    prediction. Every row has a nonzero weight that, as for the levels, decays with its age at `last_day`.
    The quantile is read from a histogram with a few hundred bins per class.
    """
    ratio = greatest("quantity", lit(0)) / col("predicted")
    ratio_bin = ceil(log2(ratio + 1) * _RATIO_STEPS).alias("step")
    weight = F.sum(_to_fixed_point(_recency_weight(last_day)) + 1).alias("weight")
    histogram = (
        _with_size_class(predictions.filter(col("predicted") > 0))
        .groupBy("size_class", ratio_bin)
        .agg(weight)
    )
    class_window = Window.partitionBy("size_class")
    cumulative_share = F.sum("weight").over(class_window.orderBy("step")) / F.sum(
        "weight"
    ).over(class_window)
    qualifying_bins = histogram.withColumn("share", cumulative_share).filter(
        col("share") >= service_level
    )
    return qualifying_bins.groupBy("size_class").agg(
        (F.pow(2.0, F.min("step") / _RATIO_STEPS) - 1).alias("margin")
    )


def with_bake_quantity(predictions: DataFrame, margins: DataFrame) -> DataFrame:
    """Add `bake_quantity`: the prediction times the safety margin of its size class, rounded to whole units."""
    margin = coalesce(
        "margin", margins.agg(max_by("margin", "size_class")).scalar(), lit(1.0)
    )
    units = least(rint(col("predicted") * margin), lit(2**31 - 1)).cast("int")
    joined = _with_size_class(predictions).join(margins, "size_class", "left")
    return joined.select(*predictions.columns, units.alias("bake_quantity"))
