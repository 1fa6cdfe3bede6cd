"""Forecast of each plant's hourly energy from its own past readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlake.functions.numeric import as_double, exact_sum
from gridlake.functions.time import hours_since_epoch
from gridlake.session import write_once

HORIZON_HOURS = 72
HISTORY_DAYS = 28


def forecast_plants(
    current: DataFrame, plants: DataFrame, horizon_hours: int = HORIZON_HOURS, history_days: int = HISTORY_DAYS
) -> DataFrame:
    """Forecast the last horizon_hours of the readings from those before, beside what was measured.

    The forecast of an hour is the plant's median energy at that time of day over the last history_days
    before the horizon. A median isn't moved by single outages. A plant that reported nothing at
    that time of day gets the median of all its hours. current holds each valid reading once; plants
    without any reading before the horizon are left out.
    """
    hourly = write_once(
        current.where("data_hora IS NOT NULL")
        .groupBy("id_usina", hours_since_epoch(F.col("data_hora")).alias("hour"))
        .agg(as_double(exact_sum(F.col("geracao_mwh"))).alias("energy"))
        .join(plants.select("id_usina").distinct(), "id_usina", "left_semi"),
        "plant-hours",
    )
    last = hourly.agg(F.max("hour")).scalar()
    start = last - horizon_hours + 1
    past = hourly.where(F.col("hour") < start)
    time_of_day = F.pmod("hour", F.lit(24))
    usual = (
        past.where(F.col("hour") >= start - 24 * history_days)
        .groupBy("id_usina", time_of_day.alias("time"))
        .agg(F.median("energy").alias("usual"))
    )
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return (
        past.groupBy("id_usina")
        .agg(F.median("energy").alias("overall"))
        .withColumn("hour", F.explode(F.sequence(start, last)))
        .withColumn("time", time_of_day)
        .join(usual, ["id_usina", "time"], "left")
        .join(hourly, ["id_usina", "hour"], "left")
        .select(
            "id_usina",
            (epoch + F.make_dt_interval(F.lit(0), F.col("hour").cast("int"))).alias("data_hora"),
            F.col("energy").alias("geracao_real_mwh"),
            F.coalesce("usual", "overall").alias("geracao_prevista_mwh"),
        )
    )
