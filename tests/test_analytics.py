import datetime as dt

from tests.fixtures import SEVERAL_DAYS, events_df
from viewlog.operators import audience, retention

D = dt.date


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_daily_viewers(spark):
    out = {(r.event_date, r.level, r.country, r.device): r.dau for r in audience.daily_viewers(
        events_df(spark, SEVERAL_DAYS).transform(__import__("viewlog.operators.clean", fromlist=["x"]).clean_events)
    ).collect()}
    assert out[(D(2025, 9, 1), "total", None, None)] == 2
    assert out[(D(2025, 9, 1), "country", "KR", None)] == 1
    assert out[(D(2025, 9, 1), "device", None, "web")] == 1
    assert out[(D(2025, 9, 4), "country", "US", None)] == 2
    assert len(out) == 14


def clean(spark):
    from viewlog.operators.clean import clean_events

    return clean_events(events_df(spark, SEVERAL_DAYS))


def test_retention(spark):
    out = rows(retention.retention(clean(spark)))
    assert out == sorted(
        [
            (D(2025, 9, 1), 0, 2, 2, 1.0),
            (D(2025, 9, 1), 1, 2, 1, 0.5),
            (D(2025, 9, 1), 3, 2, 1, 0.5),
            (D(2025, 9, 2), 0, 1, 1, 1.0),
            (D(2025, 9, 2), 2, 1, 1, 1.0),
            (D(2025, 9, 4), 0, 1, 1, 1.0),
        ],
        key=str,
    )


def test_rolling_retention_never_rises(spark):
    out = retention.rolling_retention(clean(spark)).orderBy("cohort_date", "day_offset").collect()
    by = {}
    for r in out:
        by.setdefault(r.cohort_date, []).append(r.retention_rate)
    assert all(v[0] == 1.0 and v == sorted(v, reverse=True) for v in by.values())
    assert [r.day_offset for r in out if r.cohort_date == D(2025, 9, 1)] == [0, 1, 2, 3]


def test_country_dau_trend(spark):
    out = {(r.event_date, r.country): (r.dau, r.dau_change) for r in audience.country_dau_trend(clean(spark)).collect()}
    assert out == {
        (D(2025, 9, 1), "KR"): (1, None),
        (D(2025, 9, 2), "KR"): (2, 1),
        (D(2025, 9, 4), "KR"): (1, None),
        (D(2025, 9, 1), "US"): (1, None),
        (D(2025, 9, 4), "US"): (2, None),
    }


def test_new_vs_returning(spark):
    out = rows(audience.new_vs_returning(clean(spark)))
    assert out == sorted([(D(2025, 9, 1), 2, 0, 1.0), (D(2025, 9, 2), 1, 1, 0.5), (D(2025, 9, 4), 1, 2, 1 / 3)], key=str)


def test_activity_and_rolling_users(spark):
    streaks = {r.user_id: tuple(r)[1:] for r in audience.activity_streaks(clean(spark)).collect()}
    assert streaks["u_1"] == (2, D(2025, 9, 1), 2, D(2025, 9, 2), 2)
    assert streaks["u_3"] == (1, D(2025, 9, 2), 1, D(2025, 9, 4), 2)
    wau = {(r.event_date, r.country): r.wau for r in audience.weekly_active_users(clean(spark)).collect()}
    assert wau[(D(2025, 9, 4), "ALL")] == 4
    assert wau[(D(2025, 9, 2), "KR")] == 2
    assert (D(2025, 9, 3), "ALL") not in wau


def test_monthly_active_users_and_stickiness(spark):
    month = D(2025, 9, 1)
    assert rows(audience.monthly_active_users(clean(spark))) == [(month, "ALL", 4), (month, "KR", 2), (month, "US", 2)]
    assert rows(audience.dau_mau_ratio(clean(spark))) == [
        (D(2025, 9, 1), 2, 2, 1.0),
        (D(2025, 9, 2), 2, 3, 2 / 3),
        (D(2025, 9, 4), 3, 4, 0.75),
    ]


def test_device_watch_share(spark):
    assert rows(audience.device_watch_share(clean(spark))) == [
        (D(2025, 9, 1), "KR", "ios", 100, 1, 0.25),
        (D(2025, 9, 1), "KR", "tv", 300, 1, 0.75),
        (D(2025, 9, 1), "US", "web", 200, 1, 1.0),
        (D(2025, 9, 2), "KR", "ios", 150, 2, 1.0),
        (D(2025, 9, 4), "KR", "tv", 150, 1, 1.0),
        (D(2025, 9, 4), "US", "web", 600, 2, 1.0),
    ]


def test_returning_and_leaving_users(spark):
    assert rows(audience.reactivated_users(clean(spark), gap=1)) == [
        (D(2025, 9, 1), "new", 2),
        (D(2025, 9, 2), "continuing", 1),
        (D(2025, 9, 2), "new", 1),
        (D(2025, 9, 4), "new", 1),
        (D(2025, 9, 4), "reactivated", 2),
    ]
    left = audience.churned_users(clean(spark), D(2025, 9, 4), idle_days=2)
    assert rows(left) == [("u_1", D(2025, 9, 1), D(2025, 9, 2), 2, 3, 500)]
    left = audience.churned_users(clean(spark), D(2025, 9, 3), idle_days=2)
    assert rows(left) == [("u_2", D(2025, 9, 1), D(2025, 9, 1), 2, 1, 200)]
