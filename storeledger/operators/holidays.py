"""Vietnamese retail calendar: holiday windows and retail seasons.

The calendar is a small table (13 holidays a year), so it is broadcast; the
joined side is the distinct selling days derived from the data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.functions.rules import HIGH_SEASON_MONTHS, season_name

# Lunar new year (first day of Tết).
TET_DATES = {
    2022: "2022-01-29", 2023: "2023-01-20", 2024: "2024-02-08", 2025: "2025-01-25",
    2026: "2026-02-15", 2027: "2027-02-04", 2028: "2028-01-24",
}
MID_AUTUMN_DATES = {
    2022: "2022-09-10", 2023: "2023-09-29", 2024: "2024-09-17", 2025: "2025-10-06",
    2026: "2026-09-25", 2027: "2027-09-15", 2028: "2028-10-03",
}
BLACK_FRIDAY_DATES = {
    2022: "2022-11-25", 2023: "2023-11-24", 2024: "2024-11-29", 2025: "2025-11-28",
    2026: "2026-11-27", 2027: "2027-11-26", 2028: "2028-11-24",
}
# Holiday, first and last day of its effect window, and its dates: one for each
# year, or a month and day that hold for every year.
HOLIDAYS = [
    ("tet_lunar_new_year", -7, 7, TET_DATES),
    ("mid_autumn", -3, 1, MID_AUTUMN_DATES),
    ("black_friday", -1, 2, BLACK_FRIDAY_DATES),
    ("tet_duong_lich", -1, 1, "01-01"),
    ("giai_phong_mien_nam", -1, 1, "04-30"),
    ("quoc_te_lao_đong", -1, 1, "05-01"),
    ("quoc_khanh", -1, 1, "09-02"),
    ("8_3__phu_nu", -1, 1, "03-08"),
    ("20_10__phu_nu_vn", -1, 1, "10-20"),
    ("nha_giao_vn", -1, 1, "11-20"),
    ("giang_sinh", -1, 1, "12-25"),
    ("sale_11_11", -1, 1, "11-11"),
    ("sale_12_12", -1, 1, "12-12"),
]
DEFAULT_YEARS = range(2022, 2029)
# Tết season for the in-Tết flag: the first day of Tết through 8 days later.
TET_SEASON_DAYS = 8


def _date(dates: dict[int, str] | str, year: int) -> dt.date | None:
    text = f"{year}-{dates}" if isinstance(dates, str) else dates.get(year)
    return dt.date.fromisoformat(text) if text else None


def holiday_rows(years=DEFAULT_YEARS) -> list[tuple[dt.date, str, int, int]]:
    """Calendar rows ``(ds, holiday, lower_window, upper_window)``."""
    return sorted((day, name, first, last) for name, first, last, dates in HOLIDAYS for y in years if (day := _date(dates, y)))


def holiday_calendar(spark: SparkSession, years=DEFAULT_YEARS) -> DataFrame:
    return spark.createDataFrame(holiday_rows(years), "ds date, holiday string, lower_window int, upper_window int")


def holiday_windows(calendar: DataFrame) -> DataFrame:
    """Every covered day of every holiday window with its offset."""
    lo = F.date_add(F.col("ds"), F.col("lower_window"))
    hi = F.date_add(F.col("ds"), F.col("upper_window"))
    return calendar.select(
        F.col("ds").alias("holiday_date"), "holiday", F.explode(F.sequence(lo, hi)).alias("ds")
    ).withColumn("day_offset", F.datediff(F.col("ds"), F.col("holiday_date")))


def holiday_features(days: DataFrame, calendar: DataFrame, day_col: str = "ds") -> DataFrame:
    """Tag dated rows with each holiday whose window covers them (inner: rows
    under no window drop, rows under two windows appear twice)."""
    windows = holiday_windows(calendar).withColumnRenamed("ds", day_col)
    return days.join(F.broadcast(windows), day_col, "inner")


def tet_start(year: Column) -> Column:
    mapping = F.create_map(*[x for y, d in TET_DATES.items() for x in (F.lit(y), F.lit(d).cast("date"))])
    return F.try_element_at(mapping, year)


def retail_season(days: DataFrame, day_col: str = "ds") -> DataFrame:
    """Adds the high-season flag, season name and in-Tết flag of each day."""
    d = F.col(day_col)
    start = tet_start(F.year(d))
    in_tet = F.coalesce(d.between(start, F.date_add(start, TET_SEASON_DAYS)), F.lit(False))
    return days.select(
        "*",
        F.month(d).isin(*HIGH_SEASON_MONTHS).alias("is_high_season"),
        season_name(F.month(d)).alias("season_name"),
        in_tet.alias("in_tet"),
    )
