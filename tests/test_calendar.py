"""UTC calendar columns."""

import datetime as dt

from ratecraft.functions.calendar import with_calendar, weekday_from_ts


def _ts(y, m, d):
    return int(dt.datetime(y, m, d, 12, tzinfo=dt.timezone.utc).timestamp())


def test_week_counts_from_first_of_january_and_sunday_is_zero(spark):
    rows = [(_ts(2021, 1, 1),), (_ts(2021, 1, 3),), (_ts(2020, 12, 31),), (-1,), (10**15,), (-(9 * 10**18) - 7,)]
    df = spark.createDataFrame(rows, "ts long")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        # The session zone must not move a date.
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
        got = [(r.rating_date, r.week, r.day_of_week, r.wd) for r in
               with_calendar(df).withColumn("wd", weekday_from_ts("ts")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got[0][:3] == (dt.date(2021, 1, 1), 1, 5)
    assert got[1][:3] == (dt.date(2021, 1, 3), 1, 0)
    assert got[2][:3] == (dt.date(2020, 12, 31), 53, 4)
    assert got[3][:3] == (dt.date(1969, 12, 31), 53, 3)
    assert got[4][:3] == (None, None, None)
    assert got[5][:3] == (None, None, None)
    huge = -(9 * 10**18) - 7
    assert [g[3] for g in got] == [5, 0, 4, 3, (10**15 // 86400 + 4) % 7, (huge // 86400 + 4) % 7]
