"""Forecast each sensor's hourly name entropy from its daily seasonality."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, greatest, lit, pmod, when

from namesift.functions.clock import (
    HOUR,
    MAX_ARRIVAL_DELAY,
    arrived_within,
    time_bucket,
    utc_day,
    utc_hour,
)
from namesift.operators.entropy import entropy
from namesift.operators.traffic import dns_packets

# Days of history at which a sensor's own hourly effect and the global one get equal weight.
SHRINKAGE_DAYS = 8


def hourly_sensor_entropy(packets: DataFrame) -> DataFrame:
    """Compute stored-name ``entropy`` per sensor and hour, skipping null sensors and bad clocks."""
    is_valid = col("sensor_id").isNotNull() & arrived_within(MAX_ARRIVAL_DELAY)
    hourly = (
        dns_packets(packets).filter(is_valid).withColumn("hour_start", utc_hour("ts"))
    )
    group_cols = ["sensor_id", "hour_start"]
    return entropy(hourly, ["dns_qname"], group_cols).select(*group_cols, "entropy")


def forecast_last_day(hourly_entropy: DataFrame) -> DataFrame:
    """Return the last day of ``hourly_sensor_entropy`` with a ``forecast`` based on earlier days.

    The forecast is the sum of the sensor's mean (``baseline``), the hour-of-day effect across all
    sensors, and a sensor-specific hourly effect that is shrunk towards zero when history is short.
    The input has one row per sensor and hour, so window partitions stay small regardless of
    traffic volume.
    """
    last_day = hourly_entropy.agg(F.max(utc_day("hour_start"))).scalar()
    df = hourly_entropy.withColumns(
        {
            "past": when(utc_day("hour_start") < last_day, col("entropy")),
            "hour_of_day": pmod(time_bucket("hour_start", HOUR), lit(24)),
        }
    )
    df = df.withColumn("baseline", avg("past").over(Window.partitionBy("sensor_id")))
    deviation = col("past") - col("baseline")
    global_effect = coalesce(
        avg(deviation).over(Window.partitionBy("hour_of_day")), lit(0.0)
    )
    df = df.withColumn("shared", global_effect)

    sensor_hour_window = Window.partitionBy("sensor_id", "hour_of_day")
    residual_sum = coalesce(
        F.sum(deviation - col("shared")).over(sensor_hour_window), lit(0.0)
    )
    sensor_effect = residual_sum / (
        count("past").over(sensor_hour_window) + SHRINKAGE_DAYS
    )
    forecast = greatest(col("baseline") + col("shared") + sensor_effect, lit(0.0))
    return (
        df.withColumn("forecast", forecast)
        .filter(col("past").isNull() & col("baseline").isNotNull())
        .select("sensor_id", "hour_start", "entropy", "baseline", "forecast")
    )
