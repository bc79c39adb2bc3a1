import math

import pytest


def test_bucket_boundaries(spark):
    # Made-up logins on and around bucket and week boundaries.
    import datetime as dt
    from quarry.operators.timeseries import resample_counts, weekly_counts
    rows = [(dt.datetime(2025, 1, 5, 23, 59, 59),), (dt.datetime(2025, 1, 6, 0, 0, 0),),
            (dt.datetime(2025, 1, 6, 0, 14, 59, 999999),), (dt.datetime(2025, 1, 6, 0, 45),)]
    df = spark.createDataFrame(rows, "t timestamp_ntz")
    got = [(r[0], r[1]) for r in resample_counts(df, "t", 900, "b", "n").orderBy("b").collect()]
    assert got[0] == (dt.datetime(2025, 1, 5, 23, 45), 1)
    assert got[1] == (dt.datetime(2025, 1, 6, 0, 0), 2)
    assert got[2][1] == 0 and got[3][1] == 0 and got[4] == (dt.datetime(2025, 1, 6, 0, 45), 1)
    weeks = [(r[0], r[1]) for r in weekly_counts(df, "t", "w", "n").orderBy("w").collect()]
    assert weeks == [(dt.date(2025, 1, 5), 1), (dt.date(2025, 1, 12), 3)]
