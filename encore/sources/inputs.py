"""The raw inputs of a load, kept as a folder of Parquet tables.

``play_log`` is the app's activity log with its JSON key names as columns,
``song_catalog`` the song records, ``log_lines`` and ``song_files`` the raw text of newly
delivered files, ``user_snapshot`` the stored user dimension and ``json_paths`` the path
list. ``stage_events`` binds the log to staging columns through the path list and
types every value exactly as the JSON loader does, so Parquet-held logs and JSON files
produce the same staging rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.functions import typing as ty
from encore.schemas import STAGING_EVENTS, STAGING_SONGS
from encore.sources.paths import check_paths, column_at, default_paths, paths_from_table

DECIMAL_COLUMNS = {"item_session", "length", "registration", "session_id", "status", "user_id"}


def read(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def play_log(spark: SparkSession, base: str) -> DataFrame:
    return read(spark, base, "play_log")


def song_catalog(spark: SparkSession, base: str) -> DataFrame:
    return read(spark, base, "song_catalog")


def member_log(spark: SparkSession, base: str) -> DataFrame:
    return read(spark, base, "member_log")


def user_snapshot(spark: SparkSession, base: str) -> DataFrame:
    return read(spark, base, "user_snapshot")


def event_paths(spark: SparkSession, base: str) -> list[str]:
    return paths_from_table(read(spark, base, "json_paths"))


def type_event_columns(raw: DataFrame, sources: dict[str, Column], keep: list[str] = ()) -> DataFrame:
    """Type raw event values into staging_events.

    ``sources`` maps each staging column to a column expression of ``raw``; string
    leaves (JSON text) and typed Parquet columns are both handled. Columns named in
    ``keep`` are carried in front of the staging columns.
    """
    keep = list(keep)
    staged = raw.select(*[F.col(f"`{k}`") for k in keep], *[e.alias(c) for c, e in sources.items()])
    types = {f.name: f.dataType for f in staged.schema.fields}
    out = []
    for field in STAGING_EVENTS.fields:
        name, c, t = field.name, F.col(field.name), types[field.name]
        if name in DECIMAL_COLUMNS:
            expr = ty.to_decimal18(c, t)
        elif name == "ts":
            expr = ty.to_epoch_timestamp(c, t)
        elif name == "gender":
            expr = ty.single_char(c.cast("string"), "gender")
        else:
            expr = c.cast("string")
        out.append(expr.alias(name))
    return staged.select(*[F.col(f"`{k}`") for k in keep], *out)


def stage_events(log: DataFrame, paths: list[str] | None = None) -> DataFrame:
    """Bind an activity log held as a DataFrame (JSON keys as columns) to staging_events."""
    steps = check_paths(paths or default_paths())
    sources = {f.name: column_at(s) for f, s in zip(STAGING_EVENTS.fields, steps)}
    return type_event_columns(log, sources)


def stage_songs(catalog: DataFrame) -> DataFrame:
    """Catalog records already typed as staging_songs (same names), in table order."""
    return catalog.select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in STAGING_SONGS.fields]
    )


def staged_events(spark: SparkSession, base: str) -> DataFrame:
    return stage_events(play_log(spark, base), event_paths(spark, base))


def staged_songs(spark: SparkSession, base: str) -> DataFrame:
    return stage_songs(song_catalog(spark, base))


def string_leaf_schema(keys: list[str]) -> T.StructType:
    seen: list[str] = []
    for k in keys:
        if k not in seen:
            seen.append(k)
    return T.StructType([T.StructField(k, T.StringType()) for k in seen])
