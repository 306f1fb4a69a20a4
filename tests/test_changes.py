"""Trends, contributions, scaled readings, surroundings, regional events and versions of daily means against their DuckDB statements."""

import datetime as dt

import numpy as np
import pytest
from smogline.plans import mixtures, surroundings


def test_sources_explain_most_of_what_daily_levels_leave(spark, small):
    found = mixtures.pollution_source_profiles(spark, small).toPandas()
    profile, strength = np.array(found.profile.tolist()), np.array(found.strength.tolist())
    assert profile.shape == strength.shape == (len(found), 3)
    assert np.isfinite(profile).all() and np.isfinite(strength).all() and min(profile.min(), strength.min()) >= 0
    same = found.groupby(["codi_eoi", "day"]).actual.transform("mean")
    left = ((found.actual - (profile * strength).sum(axis=1)) ** 2).sum()
    assert left <= 0.5 * ((found.actual - same) ** 2).sum()
    assert found.assign(p=found.profile.map(tuple)).groupby("magnitud").p.nunique().eq(1).all()
    assert not found.duplicated(["codi_eoi", "magnitud", "day"]).any()


def test_touching_episodes_have_fewer_links_than_pairs(spark):
    # Episodes made up for the test: two crowds of stations 100 km apart and two hours of the day.
    places = [(i, 41.0 + (i % 2) * 0.9 + i * 1e-4, 2.0) for i in range(60)]
    stations = spark.createDataFrame(places, "id long, lat double, lon double")
    at = lambda hour: dt.datetime(2024, 1, 1, hour)
    rows = [(i, 8, at(start), at(start + 2)) for i, _, _ in places for start in (1, 12)]
    episodes = spark.createDataFrame(rows, "codi_eoi long, magnitud long, episode_start timestamp_ntz, episode_end timestamp_ntz")
    assert surroundings.touching_episodes(episodes, stations, 50.0, 3).count() < len(rows)
    events = surroundings.joined_events(episodes, stations, 50.0, 3).collect()
    assert {(r.codi_eoi, r.episode_start): (r.event.codi_eoi, r.event.episode_start) for r in events} == {
        (i, start): (i % 2, start) for i, _, start, _ in rows
    }
