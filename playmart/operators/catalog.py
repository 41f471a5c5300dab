"""Song-catalog profiling: sizes, decades, geography, duplicate keys, canonical artists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _one():
    return F.lit(1)


def artist_catalog_sizes(song_catalog: DataFrame) -> DataFrame:
    """Per artist_id: distinct songs, names and places (NULL place counts as one value)."""
    return song_catalog.groupBy("artist_id").agg(
        F.countDistinct("song_id").alias("songs"),
        F.countDistinct("artist_name").alias("names"),
        (
            F.countDistinct("artist_location")
            + F.max(F.col("artist_location").isNull().cast("int"))
        ).cast("bigint").alias("places"),
    )


def songs_by_release_decade(song_catalog: DataFrame) -> DataFrame:
    """Distinct song_ids per release decade; year 0 or NULL is the NULL (unknown) decade."""
    decade = F.when(F.col("year") > 0, F.floor(F.col("year") / 10) * 10).cast("int")
    return song_catalog.groupBy(decade.alias("decade")).agg(
        F.countDistinct("song_id").alias("songs")
    )


def artist_geo_grid(song_catalog: DataFrame, cell_degrees: int = 10) -> DataFrame:
    """Distinct artists with known coordinates per ``cell_degrees`` latitude/longitude cell."""
    known = song_catalog.where(
        F.col("artist_latitude").isNotNull() & F.col("artist_longitude").isNotNull()
    )
    return known.groupBy(
        (F.floor(F.col("artist_latitude") / cell_degrees) * cell_degrees).cast("int").alias("lat_cell"),
        (F.floor(F.col("artist_longitude") / cell_degrees) * cell_degrees).cast("int").alias("lon_cell"),
    ).agg(F.countDistinct("artist_id").alias("artists"))


def catalog_duplicate_key_audit(song_catalog: DataFrame) -> DataFrame:
    """song_ids and artist_ids whose catalog rows disagree, with the number of variants.

    Variants are distinct attribute tuples with NULLs equal, so exact
    repeats never make an id appear.
    """
    def audit(kind: str, key: str, attrs: list[str]) -> DataFrame:
        return (
            song_catalog.select(key, *attrs)
            .distinct()
            .groupBy(key)
            .agg(F.count(_one()).alias("variants"))
            .where(F.col("variants") > 1)
            .select(F.lit(kind).alias("kind"), F.col(key).alias("key_value"), "variants")
        )

    songs = audit("song_id", "song_id", ["title", "artist_id", "year", "duration"])
    artists = audit(
        "artist_id", "artist_id",
        ["artist_name", "artist_location", "artist_latitude", "artist_longitude"],
    )
    return songs.unionByName(artists)


def _most_frequent(song_catalog: DataFrame, column: str, by_length: bool) -> DataFrame:
    """Per artist_id, the most frequent non-NULL value of ``column`` (repeated rows counted).

    Ties go to the shorter value (text only), then the smaller one.
    """
    counts = (
        song_catalog.where(F.col(column).isNotNull())
        .groupBy("artist_id", column)
        .agg(F.count(_one()).alias("_n"))
    )
    tie = [F.length(column).alias("_len")] if by_length else []
    best = counts.groupBy("artist_id").agg(
        F.min(F.struct((-F.col("_n")).alias("_neg"), *tie, F.col(column).alias("_v"))).alias("_b")
    )
    return best.select("artist_id", F.col("_b._v").alias(column))


def canonical_artist_dim(song_catalog: DataFrame) -> DataFrame:
    """One row per artist_id with its most frequent name, place and coordinates.

    Unlike the bag-semantics artist dimension, joins to this table never
    multiply plays. Each attribute is chosen independently; an id without
    any non-NULL place or coordinate keeps NULL.
    """
    ids = song_catalog.select("artist_id").distinct()
    name = _most_frequent(song_catalog, "artist_name", by_length=True)
    place = _most_frequent(song_catalog, "artist_location", by_length=True)
    lat = _most_frequent(song_catalog, "artist_latitude", by_length=False)
    lon = _most_frequent(song_catalog, "artist_longitude", by_length=False)
    return (
        ids.join(name, "artist_id", "left")
        .join(place, "artist_id", "left")
        .join(lat, "artist_id", "left")
        .join(lon, "artist_id", "left")
        .select(
            "artist_id",
            F.col("artist_name").alias("name"),
            F.col("artist_location").alias("location"),
            F.col("artist_latitude").alias("latitude"),
            F.col("artist_longitude").alias("longitude"),
        )
    )


# DuckDB statements of the same results, over a view named song_catalog.
ARTIST_CATALOG_SIZES_SQL = """
SELECT artist_id, count(DISTINCT song_id) AS songs, count(DISTINCT artist_name) AS names,
  count(DISTINCT coalesce('v' || artist_location, 'null')) AS places
FROM song_catalog GROUP BY artist_id
"""

SONGS_BY_RELEASE_DECADE_SQL = """
SELECT CAST(CASE WHEN year > 0 THEN (year // 10) * 10 END AS INTEGER) AS decade,
  count(DISTINCT song_id) AS songs
FROM song_catalog GROUP BY 1
"""

ARTIST_GEO_GRID_SQL = """
SELECT CAST(floor(artist_latitude / 10) * 10 AS INTEGER) AS lat_cell,
  CAST(floor(artist_longitude / 10) * 10 AS INTEGER) AS lon_cell,
  count(DISTINCT artist_id) AS artists
FROM song_catalog WHERE artist_latitude IS NOT NULL AND artist_longitude IS NOT NULL
GROUP BY 1, 2
"""

CATALOG_DUPLICATE_KEY_AUDIT_SQL = """
SELECT 'song_id' AS kind, song_id AS key_value, count(*) AS variants
FROM (SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_catalog)
GROUP BY song_id HAVING count(*) > 1
UNION ALL
SELECT 'artist_id', artist_id, count(*)
FROM (SELECT DISTINCT artist_id, artist_name, artist_location, artist_latitude, artist_longitude
      FROM song_catalog)
GROUP BY artist_id HAVING count(*) > 1
"""

CANONICAL_ARTIST_DIM_SQL = """
WITH ids AS (SELECT DISTINCT artist_id FROM song_catalog),
n AS (SELECT artist_id, arg_min(artist_name, (-c, length(artist_name), artist_name)) AS name
      FROM (SELECT artist_id, artist_name, count(*) AS c FROM song_catalog
            WHERE artist_name IS NOT NULL GROUP BY ALL) GROUP BY artist_id),
l AS (SELECT artist_id, arg_min(artist_location, (-c, length(artist_location), artist_location)) AS location
      FROM (SELECT artist_id, artist_location, count(*) AS c FROM song_catalog
            WHERE artist_location IS NOT NULL GROUP BY ALL) GROUP BY artist_id),
la AS (SELECT artist_id, arg_min(artist_latitude, (-c, artist_latitude)) AS latitude
       FROM (SELECT artist_id, artist_latitude, count(*) AS c FROM song_catalog
             WHERE artist_latitude IS NOT NULL GROUP BY ALL) GROUP BY artist_id),
lo AS (SELECT artist_id, arg_min(artist_longitude, (-c, artist_longitude)) AS longitude
       FROM (SELECT artist_id, artist_longitude, count(*) AS c FROM song_catalog
             WHERE artist_longitude IS NOT NULL GROUP BY ALL) GROUP BY artist_id)
SELECT ids.artist_id, n.name, l.location, la.latitude, lo.longitude
FROM ids LEFT JOIN n USING (artist_id) LEFT JOIN l USING (artist_id)
  LEFT JOIN la USING (artist_id) LEFT JOIN lo USING (artist_id)
"""
