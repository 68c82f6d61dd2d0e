"""Trend jobs on small feeds whose results are worked out by hand or by a plain definition."""

import datetime as dt
import math
import random
import statistics

import numpy as np

from millistat.plans import trends

from helpers import calls_df, plan_of


def test_baseline_reaches_back_four_weeks(spark):
    rows = [("2024-01-01 10:00:00", "API 1", 100), ("2024-01-01 23:00:00", "API 1", 300), ("2024-01-29 00:00:00", "API 1", 400),
            ("2024-01-30 12:00:00", "API 1", 50), ("2024-01-30 12:00:00", "API 2", 0), ("2024-01-31 12:00:00", "API 2", 5)]
    got = sorted((str(r.event_date)[5:], r.api_type, r.median_ms, r.usual_calls, r.usual_ms, r.ratio)
                 for r in trends.baseline_check(calls_df(spark, rows)).collect())
    assert got == [("01-01", "API 1", 200.0, 0, None, None), ("01-29", "API 1", 400.0, 2, 200.0, 2.0),
                   ("01-30", "API 1", 50.0, 1, 400.0, 0.125), ("01-30", "API 2", 0.0, 0, None, None),
                   ("01-31", "API 2", 5.0, 1, 0.0, None)]


def test_baseline_matches_its_definition(spark):
    r = random.Random(7)
    start = dt.date(1969, 11, 20)
    rows = [(f"{start + dt.timedelta(days=r.choice([r.randrange(90), 30]))} 10:00:00", r.choice(["API 1", "API 2", "api 1", None]), r.randrange(9))
            for _ in range(400)]
    of_day = {}
    for t, api, millis in rows:
        of_day.setdefault((dt.date.fromisoformat(t[:10]), api), []).append(millis)
    want = {}
    for day, api in of_day:
        usual = [m for back in range(1, 29) for m in of_day.get((day - dt.timedelta(days=back), api), [])] if api else []
        want[day, api] = statistics.median(of_day[day, api]), len(usual), statistics.median(usual) if usual else None
    got = trends.baseline_check(calls_df(spark, rows)).collect()
    assert len(got) == len(want)
    assert {(x.event_date, x.api_type): (x.median_ms, x.usual_calls, x.usual_ms) for x in got} == want


def test_baseline_hands_durations_on_after_the_shuffle(spark):
    lines = plan_of(trends.baseline_check(calls_df(spark, [("2024-01-01 10:00:00", "API 1", 100)])))
    median = next(i for i, line in enumerate(lines) if "percentile" in line)
    handed_on = next(i for i, line in enumerate(lines) if "Join" in line and i > median)
    assert "datediff" in lines[handed_on]
    assert not any("Exchange" in line for line in lines[median:handed_on])


def test_level_shift(spark):
    medians = [10, 12, 10, 50, 55, 12, 60]
    rows = [(f"2024-01-{2 * i + 1:02d} 08:00:00", "API 1", m) for i, m in enumerate(medians)]
    rows += [("2024-01-01 08:00:00", "API 2", 5), ("2024-01-01 08:00:00", "API 3", 5), ("2024-01-02 08:00:00", "API 3", 5)]
    got = {r.api_type: tuple(r)[1:] for r in trends.level_shifts(calls_df(spark, rows)).collect()}
    assert set(got) == {"API 1", "API 3"}
    day, score, p, before, after = got["API 1"]
    # 10, 12 and 10 against 50, 55, 12 and 60: eleven pairs are slower, one is equal.
    assert (day.day, score, before, after) == (7, 11, 10.0, 52.5)
    assert math.isclose(p, 2 * math.exp(-6 * 121 / (343 + 49)))
    assert (got["API 3"][0].day, *got["API 3"][1:]) == (2, 0, 1.0, 5.0, 5.0)


def test_load_counts_the_hour_before_to_the_microsecond(spark):
    rows = [("2024-01-01 23:30:00", "API 1", 1), ("2024-01-02 00:29:59.999999", "API 2", 2), ("2024-01-02 00:30:00", "API 1", 3),
            ("2024-01-02 00:30:00", "API 1", 5), ("2024-01-02 00:30:00.000001", "API 1", 7), ("2024-01-02 06:00:00", "API 1", 9)]
    got = sorted(tuple(r) for r in trends.medians_by_load(calls_df(spark, rows)).collect())
    assert got == [("API 1", 0, 2, 2, 4.0), ("API 1", 0, 3, 1, 7.0), ("API 1", 1, 0, 1, 9.0), ("API 1", 3, 0, 1, 1.0),
                   ("API 2", 0, 1, 1, 2.0)]


def test_traffic_profile_is_the_least_squares_fit(spark):
    r = random.Random(4)
    rows = [(f"2024-{r.choice([3, 12]):02d}-05 {r.choice([2, 8]):02d}:00:00", "API 1", r.randrange(1, 900)) for _ in range(200)]
    rows += [("2024-03-05 02:00:00", "API 1", 0), ("2024-12-05 08:00:00", "API 2", 10), ("2024-03-05 02:00:00", "API 2", 1000),
             ("2024-03-05 02:00:00", "API 3", 0)]
    got = {x.api_type: tuple(x)[1:] for x in trends.traffic_profile(calls_df(spark, rows)).collect()}
    above = [(t, m) for t, a, m in rows if a == "API 1" and m]
    design = np.array([[1, t[11:13] == "08", t[5:7] == "12"] for t, _ in above], float)
    y = np.log([m for _, m in above])
    best = np.linalg.lstsq(design, y, rcond=None)[0]
    sigma = np.sqrt(np.mean((y - design @ best) ** 2))
    assert np.allclose(got["API 1"], [201 / 204, best[0], sigma, best[1], best[2]], atol=6e-5)
    assert np.allclose(got["API 2"], [2 / 204, math.log(100), math.log(10), 0, 0], atol=6e-5)
    assert got["API 3"] == (1 / 204, None, None, None, None)
