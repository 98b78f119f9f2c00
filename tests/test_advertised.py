"""Correlation and forecast checked against straightforward pandas versions."""

import datetime as dt
import math
import os

import numpy as np
import pandas as pd
import pytest

from urbanpulse.operators import analytics
from urbanpulse.plans import jobs


def _district(lat):
    if 40 <= lat <= 41:
        return "CENTRAL_DISTRICT"
    if 41 < lat <= 42:
        return "NORTH_DISTRICT"
    return "OUTER_DISTRICT"


def _hourly(pdf, cols):
    pdf = pdf[pdf["timestamp"].notna()].copy()
    lat = pdf["location"].map(lambda l: l[0] if l is not None and len(l) > 1
                              and l[0] is not None and l[1] is not None else None)
    pdf = pdf[lat.notna()].copy()
    pdf["district"] = lat[lat.notna()].map(_district)
    pdf["hour"] = pdf["timestamp"].dt.floor("h")
    return pdf.groupby(["district", "hour"])[cols].mean().reset_index()


def close(a, b):
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    return b is not None and abs(a - b) < 1e-9


def test_weather_traffic_correlation_matches_pandas(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    cam = jobs.clean_camera_feed(spark, folder).toPandas()
    wx = jobs.clean_weather_feed(spark, folder).toPandas()
    wx["temperature"] = wx["temperature"].where(wx["temperature"].between(-90, 60))
    cam = cam.rename(columns={"speed": "mean_speed"})
    joined = _hourly(cam, ["mean_speed"]).merge(
        _hourly(wx, ["temperature", "precipitation", "wind_speed", "air_quality_index"]),
        on=["district", "hour"])
    joined = joined[joined["mean_speed"].notna()]
    got = {r["district"]: r for r in jobs.weather_traffic_correlation(spark, folder).collect()}
    groups = list(joined.groupby("district")) + [(None, joined)]
    assert set(got) == {g for g, _ in groups}
    for g, part in groups:
        r = got[g]
        assert r["hours"] == len(part)
        for col, name in [("precipitation", "speed_precipitation_corr"),
                          ("air_quality_index", "speed_air_quality_corr")]:
            sub = part[["mean_speed", col]].dropna()
            want = sub["mean_speed"].corr(sub[col]) if len(sub) > 1 else None
            assert close(r[name], want), (g, name, r[name], want)


def _forecast(known, cut):
    """Expected speed by camera and hour slot, from plain means."""
    slot = known["timestamp"].dt.hour + 24 * (known["timestamp"].dt.dayofweek >= 5)
    city = known.groupby(slot)["speed"].mean()
    own = known.groupby(["camera_id", slot])["speed"].agg(["sum", "count"])
    for camera in known["camera_id"].dropna().unique():
        for hour in pd.date_range(cut, periods=168, freq="h"):
            at = hour.hour + 24 * (hour.dayofweek >= 5)
            total, n = own.loc[(camera, at)] if (camera, at) in own.index else (0.0, 0)
            yield camera, hour, (total + 20 * city.get(at, known["speed"].mean())) / (n + 20)


def test_forecast_and_its_backtest_match_pandas(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    rows = jobs.clean_camera_feed(spark, folder).toPandas()
    rows = rows[rows["timestamp"].notna() & np.isfinite(rows["speed"])]
    actual = rows.groupby(["camera_id", rows["timestamp"].dt.floor("h")])["speed"].mean()
    scores = jobs.traffic_forecast_backtest(spark, folder, cuts=2).collect()
    assert len(scores) == 2
    for score in scores:
        cut = pd.Timestamp(score["cut"])
        known = rows[(rows["timestamp"] < cut) & (rows["landed_at"] < cut)]
        want = {(c, h): s for c, h, s in _forecast(known, cut)}
        got = {(r["road_id"], r["forecast_hour"]): r["expected_speed"] for r in jobs.traffic_speed_forecast(spark, folder, cut.to_pydatetime()).collect()}
        assert got == pytest.approx(want)
        met = [k for k in want if k in actual.index]
        assert score["scored_hours"] == len(met)
        assert score["forecast_mae"] == pytest.approx(np.mean([abs(want[k] - actual[k]) for k in met]))
        assert score["baseline_mae"] == pytest.approx(np.mean([abs(known["speed"].mean() - actual[k]) for k in met]))


def test_backtest_without_readings_has_a_row_per_cut(spark, data_root):
    none = jobs.clean_camera_feed(spark, os.path.join(data_root, "sf0.001")).where("false")
    got = analytics.traffic_forecast_backtest(none, [dt.datetime(2025, 12, 1), dt.datetime(2025, 12, 8)]).collect()
    assert sorted(map(tuple, got)) == [(dt.date(2025, 12, d), 0, None, None, None) for d in (1, 8)]


def test_vehicle_history_matches_run_length_encoding(spark, data_root):
    folder = os.path.join(data_root, "odd")
    attrs = ["make", "model", "year", "fuel_type"]
    raw = jobs.clean_vehicle_feed(spark, folder).toPandas()
    raw = raw[raw["device_id"].notna() & raw["timestamp"].notna()]
    want = []
    for dev, part in raw.sort_values(["timestamp", "id"]).groupby("device_id", sort=False):
        prev, version, last = None, 0, {}
        for _, r in part.iterrows():
            last |= {a: r[a] for a in attrs if pd.notna(r[a])}
            cur = tuple(last.get(a) for a in attrs)
            if cur != prev:
                version += 1
                want.append([dev, version, *cur, r["timestamp"], 0])
                prev = cur
            want[-1][-1] += 1
    got = jobs.vehicle_dimension_history(spark, folder).toPandas()
    have = {(r.vehicle_id, r.version): tuple(None if pd.isna(v) else v for v in (r.make, r.model, r.year, r.fuel_type, r.valid_from, r.readings))
            for r in got.itertuples()}
    assert have == {(w[0], w[1]): tuple(w[2:]) for w in want}
    cur = got[got["is_current"]]
    assert len(cur) == got["vehicle_id"].nunique()
