"""Reports on price and exchange-rate series and their relationship to conflict."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    covar_pop,
    date_add,
    datediff,
    desc,
    exp,
    explode,
    get,
    isnotnull,
    isnull,
    lag,
    lit,
    log1p,
    map_from_entries,
    max_by,
    min_by,
    sequence,
    signum,
    sort_array,
    stddev_pop,
    stddev_samp,
    struct,
    transform,
    try_divide,
    when,
)

from tremorline.functions.dates import month_start
from tremorline.functions.numbers import relative_change, total
from tremorline.operators.pick import last_per_key, top_n_per_key
from tremorline.operators.timeline import (
    forward_fill,
    date_ordered_window,
    build_lag_map,
)
from tremorline.plans.staging import stage_prices
from tremorline.reports import facts
from tremorline.sources import services
from tremorline.sources.events import get_hotspot_codes
from tremorline.sources.prices import RATE_ID_PREFIX
from tremorline.storage.workspace import materialize

ROLLING_WINDOW_ROWS = 20
INDEX_BASE = 100
SHOCK_DAYS_PER_COUNTRY = 3
SHOCK_WINDOW_DAYS = 7
CORRELATION_LAGS = range(8)
MIN_CORRELATION_PAIRS = 10


def compute_returns_and_volatility(raw: DataFrame) -> DataFrame:
    """Compute each price's return, plus the moving average and volatility over the series' last 20 observations."""
    rolling_window = date_ordered_window(["series_id"], "price_date").rowsBetween(
        1 - ROLLING_WINDOW_ROWS, 0
    )
    return facts.compute_price_returns(raw).select(
        "series_id",
        "price_date",
        "price_value",
        "price_return",
        avg("price_value").over(rolling_window).alias("moving_avg"),
        stddev_samp("price_return").over(rolling_window).alias("volatility"),
    )


def _last_price_date(raw: DataFrame) -> Column:
    return facts.get_valid_prices(raw).agg(F.max("price_date")).scalar()


def forward_fill_prices(raw: DataFrame) -> DataFrame:
    """Forward-fill each series daily, from its first price date to the latest price date across all series."""
    filled = forward_fill(
        facts.get_daily_prices(raw), ["series_id"], "price_date", _last_price_date(raw)
    )
    age = datediff("calendar_date", "price_date")
    return filled.select(
        "series_id", "calendar_date", "price_value", "price_date", age.alias("age_days")
    )


def summarize_monthly_prices(raw: DataFrame) -> DataFrame:
    """Compute the open, high, low, close, mean and maximum drawdown per series and month."""
    keys = ["series_id", "month_start"]
    positive_price = when(col("price_value") > 0, col("price_value"))
    return (
        facts.get_daily_prices(raw)
        .withColumn("month_start", month_start("price_date"))
        .withColumn(
            "drawdown",
            1
            - positive_price
            / F.max(positive_price).over(date_ordered_window(keys, "price_date")),
        )
        .groupBy(keys)
        .agg(
            count("*").alias("observations"),
            min_by("price_value", "price_date").alias("open_price"),
            F.max("price_value").alias("high_price"),
            F.min("price_value").alias("low_price"),
            max_by("price_value", "price_date").alias("close_price"),
            avg("price_value").alias("avg_price"),
            F.max("drawdown").alias("max_drawdown"),
        )
    )


def compute_category_index(raw: DataFrame) -> DataFrame:
    """Compute an equal-weighted index (base 100) per category for each day with prices.

    Series have different units, so the index chains their returns. ``members`` counts the series that have started
    by that day and ``priced`` those with a price on it. The others, such as weekly series, contribute a zero return.
    """
    # The staging category misclassifies commodities priced in "usd/tonne" as currencies; price_type does not.
    category = (
        when(col("price_type") == "CURRENCY", "CURRENCY")
        .when(col("price_category") == "CURRENCY", "OTHER")
        .otherwise(col("price_category"))
    )
    staged = stage_prices(raw).withColumn("category", category)
    history_window = date_ordered_window(["category"], "price_date")
    return (
        facts.compute_price_returns(raw)
        .join(
            last_per_key(staged, ["series_id"], ["ingested_at", "category"]),
            "series_id",
        )
        .groupBy("category", "price_date")
        .agg(
            count("*").alias("priced"),
            count_if(isnull("gap_days")).alias("started"),
            total(log1p("price_return")).alias("log_moves"),
        )
        .withColumn("members", F.sum("started").over(history_window))
        .withColumn(
            "index_level",
            INDEX_BASE
            * exp(F.sum(col("log_moves") / col("members")).over(history_window)),
        )
        .select("category", "price_date", "members", "priced", "index_level")
    )


def convert_to_local_prices(
    raw: DataFrame, currencies: Sequence[str] = services.CURRENCIES
) -> DataFrame:
    """Convert commodity prices to each currency, using the latest exchange rate on or before the price date."""
    commodities = raw.filter(col("source") == services.COMMODITIES_SOURCE)
    rate_ids = [RATE_ID_PREFIX + currency for currency in currencies]
    rates = raw.filter(
        (col("source") == services.EXCHANGE_RATES_SOURCE)
        & col("series_id").isin(rate_ids)
    )
    rate_entry = struct("series_id", struct("price_date", "price_value"))
    # Collect each day's rates into one map so the join runs before prices are exploded by currency.
    daily_rate_maps = materialize(
        forward_fill(
            facts.get_daily_prices(rates),
            ["series_id"],
            "price_date",
            _last_price_date(commodities),
        )
        .groupBy("calendar_date")
        .agg(map_from_entries(collect_list(rate_entry)).alias("rates"))
        .withColumnRenamed("calendar_date", "price_date")
    )
    rate = col("rates")[concat(lit(RATE_ID_PREFIX), "currency")]
    return (
        facts.get_daily_prices(commodities)
        .join(daily_rate_maps, "price_date", "left")
        .withColumn("currency", explode(lit(list(currencies))))
        .select(
            "series_id",
            "price_date",
            "currency",
            col("price_value").alias("usd_price"),
            rate["price_date"].alias("rate_date"),
            rate["price_value"].alias("rate"),
            (col("price_value") * rate["price_value"]).alias("local_price"),
        )
    )


def run_shock_event_study(
    conflicts: DataFrame, countries: DataFrame, prices: DataFrame
) -> DataFrame:
    """Compute each series' price change from the week before to the week after each shock.

    Shocks are the days with the most extreme events in each hotspot country.
    """
    hotspot_days = facts.count_daily_extreme_events(conflicts).join(
        get_hotspot_codes(countries), "country_code", "left_semi"
    )
    shocks = top_n_per_key(
        hotspot_days,
        ["country_code"],
        [desc("extreme_events"), "event_date"],
        SHOCK_DAYS_PER_COUNTRY,
    )
    event_window_dates = materialize(
        shocks.withColumnRenamed("event_date", "shock_date")
        .withColumn(
            "days_after",
            explode(sequence(lit(-SHOCK_WINDOW_DAYS), lit(SHOCK_WINDOW_DAYS))),
        )
        .withColumn("price_date", date_add("shock_date", "days_after"))
    )

    def latest_price(condition: Column) -> Column:
        return max_by("price_value", when(condition, col("price_date")))

    return (
        facts.get_daily_prices(prices)
        .join(event_window_dates, "price_date")
        .groupBy("country_code", "shock_date", "series_id", "extreme_events")
        .agg(
            latest_price(col("days_after") < 0).alias("price_before"),
            latest_price(col("days_after") > 0).alias("price_after"),
        )
        .dropna(subset=["price_before", "price_after"])
        .withColumn("price_change", relative_change("price_after", "price_before"))
    )


def compute_conflict_correlation(conflicts: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of returns with the lagged global conflict event count, per series and lag."""
    daily_intensity = facts.compute_daily_intensity(conflicts).withColumnRenamed(
        "event_date", "price_date"
    )
    lagged_intensities = materialize(
        build_lag_map(daily_intensity, "price_date", "intensity", CORRELATION_LAGS)
    )
    intensity = col("lagged")[col("lag_days")]
    pairs = (
        facts.compute_price_returns(prices)
        .join(lagged_intensities, "price_date", "left")
        .withColumn("lag_days", explode(lit(list(CORRELATION_LAGS))))
        .withColumn("x", when(intensity.isNotNull(), col("price_return")))
        .withColumn("y", when(isnotnull("price_return"), intensity))
    )
    is_valid_sample = (
        (count("x") >= MIN_CORRELATION_PAIRS)
        & (F.min("x") < F.max("x"))
        & (F.min("y") < F.max("y"))
    )
    # Spark's corr fails in ANSI mode if either column is constant.
    pearson = try_divide(covar_pop("x", "y"), stddev_pop("x") * stddev_pop("y"))
    return pairs.groupBy("series_id", "lag_days").agg(
        count("x").alias("pairs"), when(is_valid_sample, pearson).alias("correlation")
    )


def compute_shock_recovery(raw: DataFrame) -> DataFrame:
    """Find when the price returned to its prior level after each large commodity move, and its extreme until then.

    Each move scans an array of its series' positive prices, whose size is bounded by the number of calendar days.
    """
    previous_price = lag("price_value").over(
        date_ordered_window(["series_id"], "price_date")
    )
    returns = facts.compute_price_returns(
        raw.filter(col("source") == services.COMMODITIES_SOURCE)
    )
    returns = materialize(returns.withColumn("price_before", previous_price))
    path = sort_array(
        collect_list(
            struct(col("price_date").alias("day"), col("price_value").alias("price"))
        )
    )
    price_paths = (
        returns.filter(col("price_value") > 0)
        .groupBy("series_id")
        .agg(path.alias("path"))
    )

    direction = signum("price_return")
    shock_date = col("price_date")
    recovered_prices = F.filter(
        "path",
        lambda x: (x["day"] > shock_date)
        & (direction * (x["price"] - col("price_before")) <= 0),
    )
    prices_until_recovery = F.filter(
        "path",
        lambda x: x["day"].between(shock_date, coalesce("recovery_date", x["day"])),
    )
    extreme = array_min(
        transform(
            prices_until_recovery,
            lambda x: struct(-direction * x["price"], x.alias("at")),
        )
    )
    return (
        facts.find_large_moves(returns)
        .join(price_paths, "series_id")
        .withColumn("recovery_date", get(recovered_prices, 0)["day"])
        .withColumn("extreme", extreme["at"])
        .select(
            "series_id",
            "price_date",
            "price_return",
            "price_before",
            "recovery_date",
            datediff("recovery_date", shock_date).alias("days_to_recover"),
            col("extreme.price").alias("extreme_price"),
            col("extreme.day").alias("extreme_date"),
        )
    )
