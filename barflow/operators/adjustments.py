"""Corporate action adjustments to price history, so that splits and dividends are not mistaken for returns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barflow.functions.labels import first_label
from barflow.functions.numbers import finite_or_null, is_positive
from barflow.operators.downloads import is_finished, filter_keyed_downloads
from barflow.operators.series import DAILY, Series
from barflow.schemas import BAR_KEY, PRICES

# An open that differs from the previous close by at least this factor, in either direction, indicates a split.
MIN_SPLIT_RATIO = 1.8

_BARS_AND_QUOTES = Series(("ticker",), ("date", "is_quote"))


def price_validation_error() -> Column:
    """Return the reason a bar's prices are unusable for split detection, or null if they are valid."""
    all_positive = F.least(*map(is_positive, PRICES))
    in_range = (F.least("open", "close") >= F.col("low")) & (
        F.greatest("open", "close") <= F.col("high")
    )
    return first_label({"bad_price": ~all_positive, "outside_range": ~in_range})


def split_adjusted(bars: DataFrame) -> DataFrame:
    """Adjust bars to their ticker's latest share basis, in columns `adj_open` through `adj_volume`.

    Bars with a `price_validation_error` are dropped. `split_ratio` is the number of new shares per old share at the
    bar's open: an integer, or its reciprocal for a reverse split. `factor` is the product of all later ratios.
    """
    open_price = F.col("open")
    prev_close = F.col("previous")
    gap = F.greatest(open_price, prev_close) / F.least(open_price, prev_close)
    ratio = (
        F.when(gap < MIN_SPLIT_RATIO, 1.0)
        .when(open_price < prev_close, F.round(gap))
        .otherwise(1 / F.round(gap))
    )
    return (
        bars.filter(F.isnull(price_validation_error()))
        .withColumn("previous", DAILY.previous("close"))
        .withColumn("split_ratio", ratio)
        .withColumn(
            "factor", F.coalesce(F.product("split_ratio").over(DAILY.later), F.lit(1.0))
        )
        .select(
            *BAR_KEY,
            "close",
            "split_ratio",
            "factor",
            *[F.try_divide(name, "factor").alias(f"adj_{name}") for name in PRICES],
            (F.col("volume") * F.col("factor")).alias("adj_volume"),
        )
    )


def to_bar_schema(adjusted: DataFrame) -> DataFrame:
    """Convert the output of `split_adjusted` to the standard bar schema that all jobs read."""
    volume = F.round("adj_volume").try_cast("long").alias("volume")
    return adjusted.select(
        *BAR_KEY, *[F.col(f"adj_{name}").alias(name) for name in PRICES], volume
    )


def with_adjusted_close(bars: DataFrame, feed: DataFrame) -> DataFrame:
    """Add `adj_close`, `factor` and `factor_date`, based on the feed's first quote on or after each bar.

    A quote is a day's last-arriving finalized record with a positive `close` and `adj_close`. The factor defaults
    to 1 without one. The as-of join uses a union and a window to avoid matching each bar with every later quote.
    """
    factor = F.max_by(F.col("adj_close") / F.col("close"), "arrival_id").alias("factor")
    quotes = (
        filter_keyed_downloads(feed)
        .filter(is_finished() & is_positive("close") & is_positive("adj_close"))
        .groupBy(BAR_KEY)
        .agg(F.struct(factor, "date").alias("quote"))
    )
    factor = F.coalesce("quote.factor", F.lit(1.0))
    return (
        bars.unionByName(quotes, allowMissingColumns=True)
        .withColumn("is_quote", F.isnotnull("quote"))
        .withColumn(
            "quote", F.last("quote", ignorenulls=True).over(_BARS_AND_QUOTES.later)
        )
        .filter(~F.col("is_quote"))
        .select(
            *bars.columns,
            (finite_or_null("close") * factor).alias("adj_close"),
            factor.alias("factor"),
            F.col("quote.date").alias("factor_date"),
        )
    )


def apply_price_adjustment(bars: DataFrame) -> DataFrame:
    """Convert `with_adjusted_close` output to standard bars, with `adj_close` as the close and other prices scaled."""
    adjusted_prices = {name: F.col(name) * F.col("factor") for name in PRICES} | {
        "close": F.col("adj_close")
    }
    return bars.withColumns(adjusted_prices).drop("adj_close", "factor", "factor_date")
