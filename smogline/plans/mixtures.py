"""Pollution sources learned from what all stations measure, as a mixture without negative parts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogline.plans.aggregates import daily_means
from smogline.session import broadcast_if_small, conform, written


def nonnegative_fit(gram: np.ndarray, target: np.ndarray, sweeps: int = 60) -> np.ndarray:
    """For each row the x >= 0 with the least x·gram·x - 2·target·x, one coordinate at a time."""
    x = np.zeros_like(target)
    size = np.einsum("nkk->nk", gram)
    for _ in range(sweeps):
        for k in range(x.shape[1]):
            slope = target[:, k] - np.einsum("nj,nj->n", gram[:, k], x)
            x[:, k] = np.where(size[:, k] > 0, np.maximum(0, x[:, k] + slope / np.where(size[:, k] > 0, size[:, k], 1)), 0)
    return x


def strengths(part: pd.DataFrame, profiles: dict[int, np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The sources' strength on each station day of ``part``; and row number, pollutant and level of every measurement."""
    row = np.repeat(np.arange(len(part)), part["magnituds"].map(len))
    code = np.concatenate(part["magnituds"].to_numpy()).astype(np.int64)
    level = np.concatenate(part["actuals"].to_numpy()).astype(float)
    codes, at = np.unique(code, return_inverse=True)
    profile = np.array([profiles[c] for c in codes.tolist()])[at]
    n = profile.shape[1]
    gram, target = np.zeros((len(part), n, n)), np.zeros((len(part), n))
    np.add.at(gram, row, profile[:, :, None] * profile[:, None, :])
    np.add.at(target, row, profile * level[:, None])
    return nonnegative_fit(gram, target), row, code, level


def learn_profiles(days: DataFrame, n_sources: int, passes: int, seed: int) -> dict[int, np.ndarray]:
    """Share of each source in each pollutant, from all station ``days`` (lists magnituds and actuals).

    Strengths and profiles are fitted in turn, each the best for the other.  A pass sends back a few
    sums for each pollutant, however many days there are.
    """
    codes = sorted(r[0] for r in days.select(F.explode("magnituds")).distinct().collect())
    profiles = dict(zip(codes, np.random.default_rng(seed).uniform(0.2, 1.8, (len(codes), n_sources))))
    for _ in range(passes):
        current = dict(profiles)

        def sums(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for part in parts:
                if len(part):
                    s, row, code, level = strengths(part, current)
                    s = s[row]
                    values = np.concatenate([(s[:, :, None] * s[:, None, :]).reshape(len(s), -1), s * level[:, None]], axis=1)
                    found, at = np.unique(code, return_inverse=True)
                    total = np.zeros((len(found), values.shape[1]))
                    np.add.at(total, at, values)
                    yield pd.DataFrame({
                        "magnitud": np.repeat(found, total.shape[1]), "place": np.tile(np.arange(total.shape[1]), len(found)), "total": total.ravel()
                    })

        added = days.select("magnituds", "actuals").mapInPandas(sums, "magnitud bigint, place int, total double")
        wide = added.groupBy("magnitud", "place").agg(F.sum("total").alias("total")).toPandas().pivot(index="magnitud", columns="place", values="total")
        gram = wide.iloc[:, : n_sources**2].to_numpy().reshape(-1, n_sources, n_sources)
        fitted = nonnegative_fit(gram, wide.iloc[:, n_sources**2 :].to_numpy())
        # A source's scale is free between its profile and its strength; its largest share is made 1.
        fitted /= np.maximum(fitted.max(axis=0), 1e-12)
        profiles = dict(zip(wide.index.tolist(), fitted))
    return profiles


def pollution_source_profiles(spark: SparkSession, data_dir: str, n_sources: int = 3, passes: int = 12, seed: int = 1) -> DataFrame:
    """The few sources whose mixture explains all pollutants, and their strength at each station and day.

    ``actual`` is a daily mean relative to the pollutant's usual level, so that all weigh alike; the sum of
    profile times strength predicts it.
    """
    means = daily_means(spark, data_dir).select("codi_eoi", "magnitud", "day", "mean_valor")
    levels = means.groupBy("magnitud").agg(F.avg("mean_valor").alias("level")).where("level > 0")
    rows = means.join(broadcast_if_small(levels, 100_000), "magnitud").withColumn("actual", F.col("mean_valor") / F.col("level"))
    # A station measures few pollutants, so a day's lists are short.
    measured = F.array_sort(F.collect_list(F.struct("magnitud", "actual")))
    days = written(
        rows.groupBy("codi_eoi", "day").agg(measured.alias("m")).select(
            "codi_eoi", "day", F.col("m.magnitud").alias("magnituds"), F.col("m.actual").alias("actuals")
        ), "station-days",
    )
    profiles = learn_profiles(days, n_sources, passes, seed)

    def explained(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            if len(part):
                s, row, code, level = strengths(part, profiles)
                yield pd.DataFrame({
                    "codi_eoi": part["codi_eoi"].to_numpy()[row], "magnitud": code, "day": part["day"].to_numpy()[row], "actual": level,
                    "profile": [profiles[c].tolist() for c in code.tolist()], "strength": s[row].tolist(),
                })

    spec = "codi_eoi bigint, magnitud bigint, day date, actual double, profile array<double>, strength array<double>"
    return conform(days.mapInPandas(explained, spec), spec)
