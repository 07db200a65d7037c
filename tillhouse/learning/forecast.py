"""Daily revenue forecasts per country, using a damped linear trend with multiplicative weekly seasonality."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.numbers import to_money, alias_expressions
from tillhouse.scratch import materialize
from tillhouse.tables import Table

# The fit uses the full history, with weights that decay exponentially at this half-life.
HALF_LIFE_WEEKS = 5
BASELINE_WEEKS = 8
# One mistyped quantity can dominate a day. Days above this multiple of typical revenue are downweighted proportionally.
SPIKE_SCALE = 2.5
# Fraction of the fitted slope to extrapolate, since short-term trends overshoot.
TREND_DAMPING = 0.5
# A country's weekday factor is shrunk toward the global one; the two have equal weight at this many selling days.
PATTERN_PRIOR_DAYS = 16

FORECAST_ERRORS = Table(
    "forecast_errors",
    "model",
    {
        "country": "string",
        "actual_revenue": "decimal(28,2)",
        "forecast_error": "double",
        "baseline_error": "double",
    },
)

_COUNTRY_WINDOW = "OVER (PARTITION BY country)"
_COUNTRY_WEEKDAY_WINDOW = "OVER (PARTITION BY country, weekday)"


def forecast_revenue(
    sales: DataFrame, cutoff_date: date, horizon_days: int = 28
) -> DataFrame:
    """Forecast revenue for the ``horizon_days`` after ``cutoff_date``, for each country with silver sales by then.

    Later sales appear only as ``actual_revenue``. For comparison, ``baseline_revenue`` is the mean of the same weekday
    over the last eight weeks. Each country has one row per day, so the date range bounds the window partition size.
    """
    daily_revenue = materialize(_build_daily_revenue(sales, cutoff_date, horizon_days))
    global_seasonality = (
        daily_revenue.groupBy("weekday")
        .agg(*alias_expressions(revenue=_weighted_mean("double(revenue)")))
        .selectExpr(
            "weekday",
            "coalesce(try_divide(double(revenue), double(avg(revenue) OVER ())), 1) AS common",
        )
    )
    # The global seasonality has only seven rows, so it is safe to broadcast.
    fitted = daily_revenue.join(F.broadcast(global_seasonality), "weekday").select(
        "*",
        *alias_expressions(
            level=_weighted_mean("double(revenue)", _COUNTRY_WINDOW),
            mean_week=_weighted_mean("week", _COUNTRY_WINDOW),
            mean_product=_weighted_mean("week * double(revenue)", _COUNTRY_WINDOW),
            mean_square=_weighted_mean("week * week", _COUNTRY_WINDOW),
            weekday_level=_weighted_mean("double(revenue)", _COUNTRY_WEEKDAY_WINDOW),
            selling_days=_deterministic_sum(
                "if(revenue > 0, weight, 0)", _COUNTRY_WEEKDAY_WINDOW
            ),
            recent=f"sum(if(week BETWEEN {-BASELINE_WEEKS} AND -1, revenue, 0)) {_COUNTRY_WEEKDAY_WINDOW}",
        ),
    )
    slope = "coalesce(try_divide(mean_product - mean_week * level, round(mean_square - mean_week * mean_week, 6)), 0)"
    trend = f"greatest(level + {TREND_DAMPING} * {slope} * (week - mean_week), 0)"
    country_factor = "coalesce(try_divide(weekday_level, level), 1)"
    seasonality = f"(selling_days * {country_factor} + {PATTERN_PRIOR_DAYS} * common) / (selling_days + {PATTERN_PRIOR_DAYS})"
    return fitted.filter("week >= 0").selectExpr(
        "country",
        "sale_date",
        "revenue AS actual_revenue",
        f"double(recent) / {BASELINE_WEEKS} AS baseline_revenue",
        f"round({trend} * {seasonality}, 2) AS forecast_revenue",
    )


def compute_forecast_errors(forecast: DataFrame) -> DataFrame:
    """Sum the absolute forecast and baseline errors per country. The row with a null country is the grand total."""
    errors = {
        f"{name}_error": f"sum(abs({name}_revenue - actual_revenue))"
        for name in ("forecast", "baseline")
    }
    return forecast.rollup("country").agg(
        *alias_expressions(actual_revenue=to_money("sum(actual_revenue)"), **errors)
    )


def _deterministic_sum(value: str, window: str = "") -> str:
    """Return SQL for an order-independent sum of doubles."""
    return f"double(sum(CAST({value} AS decimal(38,9))) {window})"


def _weighted_mean(value: str, window: str = "", weight: str = "weight") -> str:
    return f"try_divide({_deterministic_sum(f'{weight} * {value}', window)}, {_deterministic_sum(weight, window)})"


def _build_daily_revenue(
    sales: DataFrame, cutoff_date: date, horizon_days: int
) -> DataFrame:
    """Build daily rows from each country's first sale to the horizon. History has ``week`` < 0, nonzero ``weight``."""
    cutoff = f"DATE '{cutoff_date}'"
    horizon_end = f"date_add({cutoff}, {horizon_days})"
    sales_in_range = sales.filter(f"sale_date <= {horizon_end}")
    daily_totals = materialize(
        sales_in_range.groupBy("country", "sale_date").agg(
            *alias_expressions(revenue="sum(total_amount_calc)")
        )
    )
    date_spine = (
        daily_totals.groupBy("country")
        .agg(*alias_expressions(first_day="min(sale_date)"))
        .filter(f"first_day <= {cutoff}")
        .selectExpr(
            "country", f"explode(sequence(first_day, {horizon_end})) AS sale_date"
        )
    )
    typical_revenue = f"expm1({_weighted_mean('log1p(revenue)', _COUNTRY_WINDOW, weight='if(revenue > 0, recency, 0)')})"
    return (
        date_spine.join(daily_totals, ["country", "sale_date"], "left")
        .selectExpr(
            "country",
            "sale_date",
            f"{to_money('revenue')} AS revenue",
            "weekday(sale_date) AS weekday",
            f"floor((datediff(sale_date, {cutoff}) - 1) / 7) AS week",
            f"if(week < 0, pow(2, (week + 1) / {HALF_LIFE_WEEKS}), 0) AS recency",
        )
        .withColumn(
            "weight",
            F.expr(
                f"recency * least(1, try_divide({SPIKE_SCALE} * {typical_revenue}, double(revenue)))"
            ),
        )
    )
