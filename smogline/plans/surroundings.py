"""Where pollution is measured and how it spreads: what lies around stations, and events that span several."""

from __future__ import annotations

import numpy as np
import pandas as pd

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogline.functions.geo import EARTH_RADIUS_KM
from smogline.functions.time import epoch_hours, hours_to_timestamp
from smogline.operators.components import connected_components
from smogline.operators.spatial import nearest_between, pairs_between
from smogline.plans.geo import STATION_CATALOG_SQL, station_catalog
from smogline.plans.quality import POLLUTION_EPISODES_SQL, pollution_episodes
from smogline.session import broadcast_if_small, conform, written
from smogline.sources.tables import municipalities_of, stations_of


def station_surroundings(spark: SparkSession, data_dir: str) -> DataFrame:
    """People, towns and other stations around each registered or catalogued station.

    The register's position counts before the catalog's.  Without either, nothing is known but
    the area class.
    """
    register = stations_of(spark, data_dir).groupBy("codi_eoi").agg(
        F.min(F.struct("area_urbana", "latitud", "longitud")).alias("r"), F.lit(True).alias("known")
    )
    catalog = station_catalog(spark, data_dir).select("codi_eoi", F.struct("area_urbana", "lat", "lon").alias("c"))
    placed = F.col("r.latitud").isNotNull() & F.col("r.longitud").isNotNull()
    listed = F.col("c.lat").isNotNull() & F.col("c.lon").isNotNull()
    position = lambda ours, theirs: F.when(placed, F.col(f"r.{ours}")).when(listed, F.col(f"c.{theirs}"))
    stations = written(register.join(catalog, "codi_eoi", "full").select(
        F.col("codi_eoi").alias("id"), F.when(F.col("known"), F.col("r.area_urbana")).otherwise(F.col("c.area_urbana")).alias("area_urbana"),
        position("latitud", "lat").alias("lat"), position("longitud", "lon").alias("lon"),
    ), "station-places")
    points = stations.select("id", "lat", "lon").dropna()

    towns = municipalities_of(spark, data_dir).where("codi_ine is not null").groupBy("codi_ine").agg(
        F.min(F.struct("latitud", "longitud", "poblacio", "superficie_km2")).alias("t")
    ).select(F.col("codi_ine").alias("id"), F.col("t.latitud").alias("lat"), F.col("t.longitud").alias("lon"), "t.poblacio", "t.superficie_km2")
    places = towns.select("id", "lat", "lon").dropna()
    people = broadcast_if_small(towns.select(F.col("id").alias("id_b"), "poblacio", "superficie_km2"))
    within = lambda km: F.sum(F.when(F.col("distance_km") <= km, F.col("poblacio")).otherwise(0)).alias(f"people_{km}km")
    around = pairs_between(points, places, 25.0).join(people, "id_b").groupBy(F.col("id_a").alias("id")).agg(*map(within, (5, 10, 25)))
    nearest = nearest_between(points, places, 25.0).join(people, "id_b", "left").select(
        F.col("id_a").alias("id"), F.col("id_b").alias("nearest_ine"), F.col("distance_km").alias("nearest_km"),
        F.try_divide(F.col("poblacio").cast("double"), "superficie_km2").alias("people_per_km2"),
    )
    others = pairs_between(points, points, 10.0).where("id_a <> id_b").groupBy(F.col("id_a").alias("id")).agg(F.count("*").alias("stations_10km"))
    found = stations.join(around, "id", "left").join(nearest, "id", "left").join(others, "id", "left")
    here = F.col("lat").isNotNull()
    counts = {c: F.when(here, F.coalesce(c, F.lit(0))) for c in ("people_5km", "people_10km", "people_25km", "stations_10km")}
    return conform(
        found.withColumns(counts).withColumnRenamed("id", "codi_eoi"),
        "codi_eoi bigint, area_urbana string, people_5km bigint, people_10km bigint, people_25km bigint, nearest_ine bigint, "
        "nearest_km double, people_per_km2 double, stations_10km bigint",
    )


def _km_sql(a: str, b: str) -> str:
    return (
        f"2 * 6371 * asin(sqrt(least(1, pow(sin(radians({b}.lat - {a}.lat) / 2), 2)"
        f" + cos(radians({a}.lat)) * cos(radians({b}.lat)) * pow(sin(radians({b}.lon - {a}.lon) / 2), 2))))"
    )


STATION_SURROUNDINGS_SQL = f"""
WITH p AS (
    SELECT coalesce(s.codi_eoi, c.codi_eoi) AS codi_eoi, CASE WHEN s.codi_eoi IS NULL THEN c.area_urbana ELSE s.area_urbana END AS area_urbana,
           CASE WHEN s.latitud + s.longitud IS NOT NULL THEN s.latitud WHEN c.lat + c.lon IS NOT NULL THEN c.lat END AS lat,
           CASE WHEN s.latitud + s.longitud IS NOT NULL THEN s.longitud WHEN c.lat + c.lon IS NOT NULL THEN c.lon END AS lon
    FROM aq_stations s FULL JOIN ({STATION_CATALOG_SQL}) c ON s.codi_eoi = c.codi_eoi
),
m AS (SELECT codi_ine, latitud AS lat, longitud AS lon, poblacio, superficie_km2 FROM aq_municipalities),
d AS (SELECT p.codi_eoi, m.*, {_km_sql("p", "m")} AS km FROM p, m WHERE p.lat IS NOT NULL),
t AS (
    SELECT codi_eoi, CAST(sum(CASE WHEN km <= 5 THEN coalesce(poblacio, 0) ELSE 0 END) AS BIGINT) AS people_5km,
           CAST(sum(CASE WHEN km <= 10 THEN coalesce(poblacio, 0) ELSE 0 END) AS BIGINT) AS people_10km,
           CAST(sum(CASE WHEN km <= 25 THEN coalesce(poblacio, 0) ELSE 0 END) AS BIGINT) AS people_25km FROM d GROUP BY 1
),
n AS (SELECT * FROM d QUALIFY row_number() OVER (PARTITION BY codi_eoi ORDER BY km, codi_ine) = 1)
SELECT p.codi_eoi, p.area_urbana, t.people_5km, t.people_10km, t.people_25km, n.codi_ine AS nearest_ine, n.km AS nearest_km,
       n.poblacio / nullif(n.superficie_km2, 0) AS people_per_km2,
       CASE WHEN p.lat IS NOT NULL THEN (SELECT count(*) FROM p o WHERE o.codi_eoi <> p.codi_eoi AND {_km_sql("p", "o")} <= 10) END AS stations_10km
FROM p LEFT JOIN t ON p.codi_eoi = t.codi_eoi LEFT JOIN n ON p.codi_eoi = n.codi_eoi"""


def _day_links(radius_km: float):
    """Links (first episode, other episode) that connect whatever touches among one pollutant's episodes of a day."""
    def link(day: pd.DataFrame) -> pd.DataFrame:
        day = day.sort_values(["a", "codi_eoi"])
        a, b, code = (day[c].to_numpy() for c in ("a", "b", "codi_eoi"))
        lat, lon = np.radians(day["lat"].to_numpy()), np.radians(day["lon"].to_numpy())
        left, firsts, others = np.arange(len(day)), [], []
        while len(left):
            # Everything reached from the first episode left is taken out at once, so few are compared twice.
            first, left = left[0], left[1:]
            reached = [first]
            while reached and len(left):
                i = reached.pop()
                near = np.flatnonzero((a[left] <= b[i]) & (a[i] <= b[left]))
                j = left[near]
                h = np.sin((lat[j] - lat[i]) / 2) ** 2 + np.cos(lat[j]) * np.cos(lat[i]) * np.sin((lon[j] - lon[i]) / 2) ** 2
                near = near[2 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(np.minimum(h, 1))) <= radius_km]
                found, left = left[near], np.delete(left, near)
                reached.extend(found)
                others.extend(found)
                firsts.extend([first] * len(found))
        u, v = np.array(firsts, dtype=np.int64), np.array(others, dtype=np.int64)
        return pd.DataFrame({"magnitud": day["magnitud"].to_numpy()[u], "a_u": a[u], "eoi_u": code[u], "a_v": a[v], "eoi_v": code[v]})

    return link


def touching_episodes(episodes: DataFrame, stations: DataFrame, radius_km: float, max_hours: int) -> DataFrame:
    """Links (``u``, ``v``) that connect the same episodes as all touching pairs do (see ``joined_events``).

    Episodes are compared by the days that they reach, so long histories are never compared whole.  A day
    has fewer links than episodes; pairs would grow with the square of the number of stations.
    """
    start, end = epoch_hours("episode_start"), epoch_hours("episode_end") + max_hours
    days = F.explode(F.sequence(F.floor(start / 24), F.floor(end / 24))).alias("day")
    places = broadcast_if_small(stations.select(F.col("id").alias("codi_eoi"), "lat", "lon"))
    spans = episodes.select("magnitud", "codi_eoi", start.alias("a"), end.alias("b"), days).join(places, "codi_eoi")
    links = spans.groupBy("magnitud", "day").applyInPandas(
        _day_links(radius_km), "magnitud bigint, a_u bigint, eoi_u bigint, a_v bigint, eoi_v bigint"
    )
    name = lambda end: F.struct("magnitud", hours_to_timestamp(F.col(f"a_{end}")).alias("episode_start"), F.col(f"eoi_{end}").alias("codi_eoi"))
    return links.select(name("u").alias("u"), name("v").alias("v"))


def joined_events(episodes: DataFrame, stations: DataFrame, radius_km: float, max_hours: int) -> DataFrame:
    """Episodes (station, pollutant, start, end) with the ``event`` they belong to.

    Two episodes of a pollutant touch if their stations lie within ``radius_km`` and at most
    ``max_hours`` pass between them; an event is all that touching connects.  It is named
    after its first episode: pollutant, start and smallest station of that start.
    """
    episodes = written(episodes.withColumn("episode", F.struct("magnitud", "episode_start", "codi_eoi")), "episodes")
    groups = connected_components(touching_episodes(episodes, stations, radius_km, max_hours), "u", "v").select(
        F.col("node").alias("episode"), "component"
    )
    return episodes.join(groups, "episode", "left").withColumn("event", F.coalesce("component", "episode")).drop("component", "episode")


def regional_pollution_events(spark: SparkSession, data_dir: str, radius_km: float = 50.0, max_hours: int = 3) -> DataFrame:
    """Pollution episodes of nearby stations joined into regional events, with their extent and peak."""
    stations = station_catalog(spark, data_dir).select(F.col("codi_eoi").alias("id"), "lat", "lon").dropna()
    episodes = pollution_episodes(spark, data_dir).join(
        broadcast_if_small(stations.select(F.col("id").alias("codi_eoi"))), "codi_eoi", "left_semi"
    )
    peak = F.max(F.struct("peak_valor", (-F.col("codi_eoi")).alias("s"))).alias("peak")
    found = joined_events(episodes, stations, radius_km, max_hours).groupBy("event").agg(
        F.max("episode_end").alias("event_end"), F.count("*").alias("n_episodes"), F.count_distinct("codi_eoi").alias("n_stations"),
        F.sum("n_exceeding").alias("station_hours"), peak,
    )
    return conform(
        found.select(
            "event.magnitud", F.col("event.episode_start").alias("event_start"), F.col("event.codi_eoi").alias("first_eoi"), "*",
            F.col("peak.peak_valor").alias("peak_valor"), (-F.col("peak.s")).alias("peak_eoi"),
        ),
        "magnitud bigint, event_start timestamp_ntz, first_eoi bigint, event_end timestamp_ntz, n_episodes bigint, n_stations bigint, "
        "station_hours bigint, peak_valor double, peak_eoi bigint",
    )


REGIONAL_POLLUTION_EVENTS_SQL = f"""
WITH RECURSIVE e AS MATERIALIZED (
    SELECT x.*, c.lat, c.lon, row_number() OVER (ORDER BY x.magnitud, x.episode_start, x.codi_eoi) AS id
    FROM ({POLLUTION_EPISODES_SQL}) x JOIN ({STATION_CATALOG_SQL}) c ON x.codi_eoi = c.codi_eoi WHERE c.lat + c.lon IS NOT NULL
),
links AS MATERIALIZED (
    SELECT a.id AS a, b.id AS b FROM e a JOIN e b ON a.magnitud = b.magnitud AND {_km_sql("a", "b")} <= 50
     AND a.episode_start <= b.episode_end + INTERVAL 3 HOUR AND b.episode_start <= a.episode_end + INTERVAL 3 HOUR
),
reach AS (SELECT id AS first, id FROM e UNION SELECT r.first, l.b FROM reach r JOIN links l ON r.id = l.a),
of_event AS (SELECT id, min(first) AS first FROM reach GROUP BY 1)
SELECT f.magnitud, f.episode_start AS event_start, f.codi_eoi AS first_eoi, max(e.episode_end) AS event_end, count(*) AS n_episodes,
       count(DISTINCT e.codi_eoi) AS n_stations, CAST(sum(e.n_exceeding) AS BIGINT) AS station_hours, max(e.peak_valor) AS peak_valor,
       min_by(e.codi_eoi, (-e.peak_valor, e.codi_eoi)) AS peak_eoi
FROM e JOIN of_event o ON e.id = o.id JOIN e f ON o.first = f.id GROUP BY 1, 2, 3"""
