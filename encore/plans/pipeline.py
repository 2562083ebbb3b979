"""The load pipeline: reset, staging loads, the star load and the full run.

Every step is one committed write. A run can carry a ``run_id``; each step is then recorded in the
warehouse's ``load_log`` table (see ``encore.sources.appends``), and a restarted run with the same id
skips the steps already written. So a load that stopped anywhere finishes without losing rows or loading
any twice, even if other loads ran since. One run at a time may write to a warehouse.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators import star
from encore.operators.keys import next_id
from encore.sources.appends import LOG_TABLE, append_once, finish_appends, rows_appended
from encore.sources.json_files import load_events_json, load_songs_json
from encore.sources.warehouse import Warehouse

STAGING_STEPS = ["staging_events", "staging_songs"]
STAR_STEPS = ["songplays", "users", "songs", "artists", "time"]


def reset(wh: Warehouse) -> None:
    """Drop, then recreate, the seven tables, and forget which loads have run."""
    wh.reset()
    wh.spark.sql(f"DROP TABLE IF EXISTS {wh.name(LOG_TABLE)}")


def _load_name(run_id: str, step: str) -> str:
    return f"{run_id}/{step}"


def _is_done(wh: Warehouse, run_id: str | None, step: str) -> bool:
    return run_id is not None and rows_appended(wh, _load_name(run_id, step), step) is not None


def _run_step(wh: Warehouse, table: str, rows: Callable[[], DataFrame], run_id: str | None) -> int:
    """Append a step's rows and return their number; a run with an id appends them once."""
    if run_id is not None:
        return append_once(wh, _load_name(run_id, table), table, rows)
    before = wh.count(table)
    wh.append(rows(), table)
    return wh.count(table) - before


def star_step(wh: Warehouse, table: str, idempotent: bool = False) -> Callable[[], DataFrame]:
    """The rows one star step appends, built from the staging tables and the target."""
    events, songs = wh.table("staging_events"), wh.table("staging_songs")
    if table == "songplays":
        stored = wh.table("songplays")
        return lambda: star.build_songplays(
            events, songs, start_id=next_id(stored, "songplay_id"), stored=stored if idempotent else None, parts=star.parts_for(events.count())
        )
    if table == "users":
        return lambda: star.build_users(events, wh.table("users"))
    if table == "songs":
        return lambda: star.build_songs(songs, wh.table("songs"))
    if table == "artists":
        return lambda: star.build_artists(songs, wh.table("artists"))
    if table == "time":
        return lambda: star.build_time(events, wh.table("time") if idempotent else None)
    raise ValueError(f"unknown star table {table!r}")


def load_staging(
    wh: Warehouse, log_path: str, song_path: str, paths: list[str] | None = None, run_id: str | None = None
) -> DataFrame:
    """Append both JSON sources to staging, events then songs, each committed alone.

    Returns (table_name, row_count) of the two staging tables afterwards.
    """
    wh.create_tables()
    finish_appends(wh)
    loaders = {
        "staging_events": lambda: load_events_json(wh.spark, log_path, paths),
        "staging_songs": lambda: load_songs_json(wh.spark, song_path),
    }
    for step in STAGING_STEPS:
        if not _is_done(wh, run_id, step):
            _run_step(wh, step, loaders[step], run_id)
    return wh.counts(STAGING_STEPS)


def load_star(
    wh: Warehouse, idempotent: bool = False, run_id: str | None = None, steps: list[str] | None = None
) -> DataFrame:
    """Append songplays, users, songs, artists and time from staging, one commit each.

    Returns (table_name, rows_appended) for the steps run now. With ``idempotent``
    fact and time rows already stored are skipped, so a second run adds nothing.
    A failed step leaves the earlier ones committed.
    """
    wh.create_tables()
    finish_appends(wh)
    appended = []
    for table in STAR_STEPS if steps is None else steps:
        if _is_done(wh, run_id, table):
            continue
        appended.append((table, _run_step(wh, table, star_step(wh, table, idempotent), run_id)))
    return wh.spark.createDataFrame(appended, "table_name string, rows_appended bigint")


def run_etl(
    wh: Warehouse,
    log_path: str,
    song_path: str,
    paths: list[str] | None = None,
    idempotent: bool = False,
    run_id: str | None = None,
    star_steps: list[str] | None = None,
) -> DataFrame:
    """Full run: staging loads, then the star load. Returns every table's row count."""
    load_staging(wh, log_path, song_path, paths, run_id)
    load_star(wh, idempotent=idempotent, run_id=run_id, steps=star_steps)
    return wh.counts()


def fresh_warehouse(spark: SparkSession, label: str = "etl") -> Warehouse:
    """A new warehouse with the seven tables created empty."""
    wh = Warehouse.scratch(spark, label)
    reset(wh)
    return wh
