"""The refresh pipeline: raw tables to the cleansed layer, then every mart from the written layer.

Every target is overwritten whole, and marts read the cleansed tables back from storage rather
than from the in-memory plan, so a rerun (or a rerun after a stop at any step) rebuilds identical
tables.  Returns one row per written table with its stored row count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.plans import cleanse as C
from touchline.plans import marts as M
from touchline.plans import players as PL
from touchline.plans import teams as T
from touchline.sources import raw as R
from touchline.sources.catalog import Lakehouse

MARTS = {
    "dim_goals": M.dim_goals,
    "dim_fouls": M.dim_fouls,
    "dim_referee": M.dim_referee,
    "dim_shooting": M.dim_shooting,
}


def refresh_lakehouse(spark: SparkSession, data_dir: str, lake: Lakehouse | None = None) -> DataFrame:
    """Rebuild every layer from the raw tables under ``data_dir``."""
    lake = lake or Lakehouse(spark)
    lake.create_layers()
    written: list[tuple[str, str]] = []

    validated = C.validate(R.read_raw(spark, data_dir, R.MATCHES))
    cleansed, quarantined = C.cleanse_validated(validated), C.quarantine(validated)
    matches = lake.overwrite(C.cleansed_view(cleansed), lake.cleansed, "matches")
    written.append((lake.cleansed, "matches"))
    lake.overwrite(quarantined, lake.cleansed, "match_quarantine")
    written.append((lake.cleansed, "match_quarantine"))
    lake.overwrite(T.cleanse_teams(R.read_raw(spark, data_dir, R.TEAMS)), lake.cleansed, "teams")
    written.append((lake.cleansed, "teams"))
    lake.overwrite(PL.def_stats_dim(R.read_raw(spark, data_dir, R.PLAYERS)), lake.cleansed, "def_stats_dim")
    written.append((lake.cleansed, "def_stats_dim"))

    stored = C.cleansed_view(matches)
    for name, build in MARTS.items():
        lake.overwrite(build(stored), lake.mart, name)
        written.append((lake.mart, name))
    return lake.row_count_report(written)
