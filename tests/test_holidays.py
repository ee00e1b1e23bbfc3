import datetime as dt

from storeledger.operators.holidays import holiday_calendar, holiday_features, holiday_rows, retail_season


def test_calendar_has_every_holiday_once_a_year():
    rows = holiday_rows([2024])
    assert len(rows) == 13
    assert (dt.date(2024, 2, 8), "tet_lunar_new_year", -7, 7) in rows
    assert (dt.date(2024, 12, 25), "giang_sinh", -1, 1) in rows


def test_days_at_the_edge_of_a_window(spark):
    days = [dt.date(2024, 1, 31), dt.date(2024, 2, 1), dt.date(2024, 2, 15), dt.date(2024, 2, 16),
            dt.date(2024, 9, 13), dt.date(2024, 9, 14), dt.date(2024, 9, 18), dt.date(2024, 9, 19)]
    df = spark.createDataFrame([(d,) for d in days], "ds date")
    found = {(r.ds, r.holiday, r.day_offset) for r in holiday_features(df, holiday_calendar(spark)).collect()}
    assert found == {(days[1], "tet_lunar_new_year", -7), (days[2], "tet_lunar_new_year", 7),
                     (days[5], "mid_autumn", -3), (days[6], "mid_autumn", 1)}


def test_lunar_new_year_flag_covers_nine_days(spark):
    days = [dt.date(2024, 2, 7), dt.date(2024, 2, 8), dt.date(2024, 2, 16), dt.date(2024, 2, 17)]
    df = spark.createDataFrame([(d,) for d in days], "ds date")
    assert [r.in_tet for r in retail_season(df).orderBy("ds").collect()] == [False, True, True, False]
