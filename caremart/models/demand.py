"""Forecast daily appointment counts per specialty.

A forecast is the product of three estimates:

* level: the specialty's daily mean over the last year;
* weekday factor: the weekday's relative volume over the specialty's full history;
* seasonal factor: the ratio of the same weeks in each earlier year to the preceding year's
  level, which captures both seasonality and growth.

Each year has half the weight of the next. Both factors shrink towards the pooled estimate of
all specialties when a specialty has few appointments. Years are 364 days long, so that weekdays
align, and are counted back from the start of the forecast.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    datediff,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    try_divide,
    when,
    zeroifnull,
)

from caremart.operators.joins import lookup
from caremart.plans.visits import filter_valid_dates, known_doctor_link
from caremart.schemas import Tables
from caremart.sources.scratch import Scratch

YEAR_DAYS = 364

# Seasonality is estimated over a five-week window centered on each day.
_SEASON_HALF_WINDOW_DAYS = 17

_YEARLY_DECAY = 0.5

# At this many appointments, a specialty's own estimate and the pooled one have equal weight.
_PRIOR_APPOINTMENTS = 100


def forecast_demand(source: Tables, start: date, horizon_days: int) -> DataFrame:
    """Return daily `forecast` and `actual` counts per specialty for `horizon_days` from `start`.

    Covers every specialty with an appointment before `start`, and fits only on that history.
    """
    if not 0 < horizon_days <= YEAR_DAYS:
        raise ValueError(f"can forecast 1 to {YEAR_DAYS} days")
    offset, count = col("offset"), col("count")
    counts_df = (
        lookup(filter_valid_dates(source["cita"]), known_doctor_link(source))
        .withColumn("offset", datediff("day", lit(start)))
        .filter((col("especialidad") != "") & (offset < horizon_days))
        .groupBy("especialidad", "offset")
        .count()
    )
    scratch = Scratch(counts_df.sparkSession, "demand")
    counts_df = scratch.keep(counts_df)

    specialty_window = Window.partitionBy("especialidad")
    weekday_window = Window.partitionBy("especialidad", offset % 7)
    stats_df = scratch.keep(
        _aggregate_by_day_of_year(counts_df.filter(offset < 0))
        .withColumn("level", F.max("level").over(specialty_window))
        .withColumns(
            {
                name: F.sum(name).over(weekday_window)
                for name in ("weekday_seen", "weekday_expected")
            }
        )
        .filter(offset < horizon_days)
    )
    pooled_df = stats_df.groupBy("offset").agg(
        *(
            try_divide(F.sum(f"{name}_seen"), F.sum(f"{name}_expected")).alias(
                f"{name}_common"
            )
            for name in ("weekday", "season")
        )
    )
    forecast = (
        coalesce("level", lit(0.0))
        * _smoothed_factor("weekday")
        * _smoothed_factor("season")
    )
    joined_df = stats_df.join(pooled_df, "offset").join(
        counts_df, ["especialidad", "offset"], "left"
    )
    return joined_df.select(
        "especialidad",
        date_add(lit(start), "offset").alias("fecha"),
        zeroifnull(count).alias("actual"),
        forecast.alias("forecast"),
    )


def _smoothed_factor(name: str) -> Column:
    """Return the observed-to-expected ratio, shrunk towards the pooled ratio of all specialties."""
    observed, expected = (
        zeroifnull(f"{name}_{suffix}") for suffix in ("seen", "expected")
    )
    pooled_ratio = coalesce(f"{name}_common", lit(1.0))
    return (observed + _PRIOR_APPOINTMENTS * pooled_ratio) / (
        expected + _PRIOR_APPOINTMENTS
    )


def _compute_yearly_levels(history_df: DataFrame) -> DataFrame:
    """Compute the `first` day, daily mean `level` and `level_before` per specialty and active year.

    A year that follows an inactive one starts at its first appointment, so the days before a
    new specialty opened are not counted as zero demand.
    """
    year = col("year")
    prev_year_window = (
        Window.partitionBy("especialidad").orderBy("year").rangeBetween(-1, -1)
    )
    first_day = when(
        F.count("*").over(prev_year_window) > 0, year * YEAR_DAYS
    ).otherwise(col("first"))
    return (
        history_df.groupBy(
            "especialidad", floor(col("offset") / YEAR_DAYS).cast("int").alias("year")
        )
        .agg(F.min("offset").alias("first"), F.sum("count").alias("total"))
        .withColumn("first", first_day)
        .withColumn("level", col("total") / ((year + 1) * YEAR_DAYS - col("first")))
        .withColumn("level_before", F.max("level").over(prev_year_window))
    )


def _aggregate_by_day_of_year(history_df: DataFrame) -> DataFrame:
    """Sum weighted observed and expected counts by specialty and day of year (`offset`)."""
    year = col("year")
    level = col("level")
    prev_level = col("level_before")
    season_window = Window.partitionBy("especialidad").orderBy("offset")
    season_window = season_window.rangeBetween(
        -_SEASON_HALF_WINDOW_DAYS, _SEASON_HALF_WINDOW_DAYS
    )
    weight = F.pow(lit(_YEARLY_DECAY), -1 - year)
    # Down-weight years that follow a sparse year, which is an unreliable baseline for growth.
    season_weight = weight * when(prev_level < level, prev_level / level).when(
        prev_level >= level, 1
    )
    aggregated_df = (
        _compute_yearly_levels(history_df)
        .withColumn("offset", explode(sequence("first", (year + 1) * YEAR_DAYS - 1)))
        .join(history_df, ["especialidad", "offset"], "left")
        .fillna({"count": 0})
        .withColumns(
            {
                "around": F.sum("count").over(season_window),
                "days": F.count("*").over(season_window),
            }
        )
        .groupBy("especialidad", pmod("offset", lit(YEAR_DAYS)).alias("offset"))
        .agg(
            F.max(when(year == -1, level)).alias("level"),
            F.sum(weight * col("count")).alias("weekday_seen"),
            F.sum(weight * level).alias("weekday_expected"),
            F.sum(season_weight * col("around")).alias("season_seen"),
            F.sum(season_weight * prev_level * col("days")).alias("season_expected"),
        )
    )
    day_offsets = explode(sequence(lit(0), lit(YEAR_DAYS - 1)))
    calendar_df = (
        history_df.select("especialidad").distinct().withColumn("offset", day_offsets)
    )
    return calendar_df.join(aggregated_df, ["especialidad", "offset"], "left")
