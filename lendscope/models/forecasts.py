"""Year-ahead demand forecasts by format and by title.

Both models train only on the years before the target year. Target-year rows are held out to evaluate them
against a naive baseline.
"""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, greatest, lit, log1p, zeroifnull

from lendscope.domain import DIGITAL_FORMATS, HISTORY_END, REPORTING_YEARS, YearRange
from lendscope.functions.counts import sum_where
from lendscope.functions.formats import material_group
from lendscope.functions.months import calendar_month
from lendscope.models.results import ScoredPredictions
from lendscope.operators.rows import filter_dated_loans, filter_titled
from lendscope.operators.totals import fill_missing_months, totals_by
from lendscope.plans.format_history import with_trend_ratio
from lendscope.sources.scratch import materialize

LAST_COMPLETE_YEAR = HISTORY_END[0] - 1

# Growth rarely continues at the same rate, so only this fraction of the last year-over-year change is extrapolated.
TREND_DAMPING = 0.5
# Seasonal indices are shrunk toward 1 with this many pseudo-years, which stabilizes them for low-volume formats.
NEUTRAL_YEARS = 3

_TITLE_FEATURES = (
    "ln(1 + total)",
    "ln(1 + last_quarter)",
    "ln(active_months)",
    "active_months",
    "ln(1 + one_year_back)",
    "ln(1 + two_years_back)",
    "ln(1 + lifetime_total / (age + 1))",
    "ln(lifetime_months / (age + 1))",
    "ln(1 + age)",
    "double(age = 0)",
    "if(age = 0, first_month, 0)",
    "digital / total",
)


def format_demand_forecast(
    checkouts: DataFrame,
    target_year: int = LAST_COMPLETE_YEAR,
    first_year: int = REPORTING_YEARS.first,
) -> ScoredPredictions:
    """Forecast each format group's monthly checkouts in ``target_year``.

    The forecast is the level of the last twelve months plus a damped trend, multiplied by the month's
    seasonal index. Levels are medians of seasonally adjusted totals, so they are robust to one-off spikes.
    The metric is total absolute error; the baseline is the group's monthly mean.
    """
    loans = filter_dated_loans(checkouts, YearRange(first_year, target_year))
    monthly = materialize(
        totals_by(loans, "month_index", material_group()), "format-months"
    )
    is_training = col("month_index") < target_year * 12

    season_keys = ["material_group", "checkout_month"]
    season_window = Window.partitionBy(*season_keys)
    ratio_sum = zeroifnull(F.sum("ratio").over(season_window))
    n_years = count("ratio").over(season_window)
    history = (
        with_trend_ratio(
            fill_missing_months(monthly.filter(is_training), "material_group")
        )
        .withColumn(
            "years_back",
            expr(
                "(max(month_index) OVER (PARTITION BY material_group) - month_index) DIV 12"
            ),
        )
        .withColumn("checkout_month", calendar_month())
        .withColumn("season", (ratio_sum + NEUTRAL_YEARS) / (n_years + NEUTRAL_YEARS))
    )
    seasonal_indices = history.groupBy(*season_keys).agg(
        F.max("season").alias("season")
    )
    levels = history.groupBy("material_group").agg(
        expr("median(total_checkouts / season) FILTER (WHERE years_back = 0)").alias(
            "level"
        ),
        expr("median(total_checkouts / season) FILTER (WHERE years_back = 1)").alias(
            "level_before"
        ),
        (F.sum("total_checkouts") / (12 * (target_year - first_year))).alias(
            "baseline"
        ),
    )
    actuals = monthly.filter(~is_training).withColumn(
        "checkout_month", calendar_month()
    )

    # The level is centered on the middle of its year, 5.5 months before that year's last month.
    drift = (
        expr("coalesce(level - level_before, 0) * (checkout_month + 5.5) / 12")
        * TREND_DAMPING
    )
    forecast = greatest(col("level") + drift, lit(0.0)) * expr("coalesce(season, 1)")
    scored = (
        levels.withColumn("checkout_month", expr("explode(sequence(1, 12))"))
        .join(seasonal_indices, season_keys, "left")
        .join(actuals, season_keys, "left")
        .select(
            *season_keys,
            zeroifnull("total_checkouts").alias("actual_checkouts"),
            forecast.alias("forecast_checkouts"),
            "baseline",
        )
    )
    scored = materialize(scored, "format-forecast")
    errors = scored.selectExpr(
        "sum(abs(forecast_checkouts - actual_checkouts)) AS model_error",
        "sum(abs(baseline - actual_checkouts)) AS baseline_error",
    )
    return ScoredPredictions(scored.drop("baseline"), errors)


def title_demand_forecast(
    checkouts: DataFrame,
    target_year: int = LAST_COMPLETE_YEAR,
    first_year: int = REPORTING_YEARS.first,
) -> ScoredPredictions:
    """Forecast checkouts in ``target_year`` for every title borrowed in the previous year.

    A ridge regression is trained on all earlier pairs of consecutive years, using a title's level, regularity,
    momentum and age. The metric is the mean squared error of ln(1 + checkouts); the baseline repeats last year.
    """
    examples = materialize(
        _build_title_year_features(
            filter_dated_loans(
                filter_titled(checkouts), YearRange(first_year, target_year)
            )
        ),
        "title-years",
    )
    examples = examples.withColumn("features", array_to_vector("features"))
    training = examples.filter(col("checkout_year") < target_year - 1).withColumn(
        "label", log1p("next_total")
    )
    holdout = examples.filter(col("checkout_year") == target_year - 1)

    if training.isEmpty():
        holdout = holdout.withColumn("prediction", log1p("total"))
    else:
        holdout = (
            LinearRegression(regParam=0.01, solver="normal")
            .fit(training)
            .transform(holdout)
        )

    predictions = holdout.selectExpr(
        "title",
        "total AS previous_checkouts",
        "next_total AS actual_checkouts",
        "expm1(greatest(prediction, 0)) AS forecast_checkouts",
    )
    errors = predictions.selectExpr(
        "avg(pow(log1p(forecast_checkouts) - log1p(actual_checkouts), 2)) AS model_error",
        "avg(pow(log1p(previous_checkouts) - log1p(actual_checkouts), 2)) AS baseline_error",
    )
    return ScoredPredictions(predictions, errors)


def _build_title_year_features(loans: DataFrame) -> DataFrame:
    """Build ``features`` per title and year from data up to that year, with the next year's total as the target."""
    title_window = Window.partitionBy("title").orderBy("checkout_year")

    def total_at(offset: int) -> Column:
        return zeroifnull(
            F.sum("total").over(title_window.rangeBetween(offset, offset))
        )

    return (
        loans.groupBy("title", "checkout_year")
        .agg(
            F.sum("checkout_count").alias("total"),
            sum_where(col("checkout_month") >= 10).alias("last_quarter"),
            sum_where(col("material_type").isin(*DIGITAL_FORMATS)).alias("digital"),
            expr("bit_count(bit_or(shiftleft(1, checkout_month)))").alias(
                "active_months"
            ),
            F.min("checkout_month").alias("first_month"),
        )
        .withColumns(
            {
                "age": col("checkout_year") - F.min("checkout_year").over(title_window),
                "lifetime_total": F.sum("total").over(title_window),
                "lifetime_months": F.sum("active_months").over(title_window),
                "one_year_back": total_at(-1),
                "two_years_back": total_at(-2),
                "next_total": total_at(1),
            }
        )
        .selectExpr(
            "title",
            "checkout_year",
            "total",
            "next_total",
            f"array({', '.join(_TITLE_FEATURES)}) AS features",
        )
    )
