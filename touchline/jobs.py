"""Job entry points: each takes a SparkSession and the folder holding the raw tables.

A job reads the raw tables it needs, builds its product with the transforms in ``touchline.plans``
and returns a DataFrame.  Jobs whose product is a stored table (the cleansed layer and the marts)
overwrite that table and return it read back from storage.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import inspect
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions import parsing as _parsing
from touchline.operators.profile import columns_below_max as _below_max
from touchline.operators.profile import columns_with_nulls as _with_nulls
from touchline.operators.profile import total_nulls as _total_nulls
from touchline.operators.relational import SCOPE
from touchline.plans import changes as CH
from touchline.plans import cleanse as C
from touchline.plans import incremental as I
from touchline.plans import lakehouse as LH
from touchline.plans import marts as M
from touchline.plans import match_analytics as MA
from touchline.plans import models as MO
from touchline.plans import players as PL
from touchline.plans import projection as PR
from touchline.plans import quality as Q
from touchline.plans import star as ST
from touchline.plans import strict_load as SL
from touchline.plans import team_analytics as TA
from touchline.plans import teams as T
from touchline.sources import raw as R
from touchline.sources.catalog import Lakehouse, checkpoint_root, input_fingerprint
from touchline.sources.partitioned import PartitionedTable
from touchline.streaming import match_stream as S


def cleansed_matches(spark: SparkSession, data_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Cleansed matches computed in-plan from the raw match table (with delivery columns)."""
    return C.cleanse_matches(R.read_raw(spark, data_dir, R.MATCHES), keep)


# Raw texts some products need besides the typed columns: goal timings as written, odds and
# pre-match points per game.
SNAPSHOT_KEEP = (*C.TIMING_COLUMNS_RAW, *MO.ODDS_COLUMNS)


def _code_version() -> str:
    source = inspect.getsource(C) + inspect.getsource(_parsing) + repr(SNAPSHOT_KEEP)
    return hashlib.sha1(source.encode()).hexdigest()[:12]


def _snapshot_key(raw: DataFrame) -> str:
    return f"{input_fingerprint(raw)}-{_code_version()}"


def cleansed_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleansed matches of a raw table, built once and then read back by every product.

    Marts and analytics read the cleansed layer instead of re-cleansing raw rows per query.  The
    snapshot key covers the raw files (path, size, modification time) and the cleansing code, so
    a changed input or rule builds a new snapshot.
    """
    raw = R.read_raw(spark, data_dir, R.MATCHES)
    return Lakehouse(spark).snapshot("cleansed_matches", _snapshot_key(raw),
                                     lambda: C.cleanse_matches(raw, SNAPSHOT_KEEP))


def quarantine_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantined raw match rows, materialized once per raw input like the cleansed matches."""
    raw = R.read_raw(spark, data_dir, R.MATCHES)
    return Lakehouse(spark).snapshot("match_quarantine", _snapshot_key(raw), lambda: C.quarantine(C.validate(raw)))


def _matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.cleansed_view(cleansed_snapshot(spark, data_dir))


# --- cleansed layer --------------------------------------------------------------------------


def cleanse_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every raw match row, keep the latest delivery per match, overwrite ``cleansed.matches``.

    Invalid rows go to ``cleansed.match_quarantine`` with the reason.  The result is also published
    as the snapshot that the match products read.
    """
    lake, raw = Lakehouse(spark), R.read_raw(spark, data_dir, R.MATCHES)
    quarantine_match_rows(spark, data_dir)
    fresh = lake.publish_snapshot("cleansed_matches", _snapshot_key(raw), C.cleanse_matches(raw, SNAPSHOT_KEEP))
    return lake.overwrite(C.cleansed_view(fresh), lake.cleansed, "matches")


def quarantine_match_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw match rows failing validation with the first failing rule; overwrites ``cleansed.match_quarantine``."""
    lake = Lakehouse(spark)
    return lake.overwrite(C.quarantine(C.validate(R.read_raw(spark, data_dir, R.MATCHES))), lake.cleansed, "match_quarantine")


# --- marts -----------------------------------------------------------------------------------


def dim_goals(spark: SparkSession, data_dir: str) -> DataFrame:
    lake = Lakehouse(spark)
    return lake.overwrite(M.dim_goals(_matches(spark, data_dir)), lake.mart, "dim_goals")


def dim_fouls(spark: SparkSession, data_dir: str) -> DataFrame:
    lake = Lakehouse(spark)
    stored = lake.overwrite(M.dim_fouls(_matches(spark, data_dir)), lake.mart, "dim_fouls")
    return M.fouls_leaderboard_order(stored)


def dim_referee(spark: SparkSession, data_dir: str) -> DataFrame:
    lake = Lakehouse(spark)
    return lake.overwrite(M.dim_referee(_matches(spark, data_dir)), lake.mart, "dim_referee")


def dim_shooting(spark: SparkSession, data_dir: str) -> DataFrame:
    lake = Lakehouse(spark)
    return lake.overwrite(M.dim_shooting(_matches(spark, data_dir)), lake.mart, "dim_shooting")


def shooting_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.shooting_preview(_matches(spark, data_dir))


def match_winner(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.match_winner(_matches(spark, data_dir))


def second_half_goals(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.second_half_goals(_matches(spark, data_dir))


def half_proficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.half_proficiency(_matches(spark, data_dir))


def team_cards_by_venue(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.team_cards_by_venue(_matches(spark, data_dir))


def card_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.card_extremes(_matches(spark, data_dir))


def foul_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.foul_extremes(_matches(spark, data_dir))


def match_card_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.match_card_totals(_matches(spark, data_dir))


# --- match and team analytics ----------------------------------------------------------------


def goals_by_calendar_period(spark: SparkSession, data_dir: str) -> DataFrame:
    return MA.goals_by_calendar_period(_matches(spark, data_dir))


def kickoff_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return MA.kickoff_hour_profile(_matches(spark, data_dir))


def scoreline_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    return MA.scoreline_frequencies(_matches(spark, data_dir))


def half_time_full_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return MA.half_time_full_time(_matches(spark, data_dir))


def competition_season_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return MA.competition_season_summary(_matches(spark, data_dir))


def goals_by_time_window(spark: SparkSession, data_dir: str) -> DataFrame:
    return MA.goals_by_time_window(_matches(spark, data_dir))


def xg_by_game_week(spark: SparkSession, data_dir: str) -> DataFrame:
    return MA.xg_by_game_week(_matches(spark, data_dir))


def distinct_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    return MA.distinct_teams(_matches(spark, data_dir))


def goal_timing_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    return MA.goal_timing_consistency(_matches(spark, data_dir))


def card_count_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    return MA.card_count_consistency(_matches(spark, data_dir))


def team_match_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return TA.team_match_rows(_matches(spark, data_dir))


def league_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return TA.league_table(_matches(spark, data_dir))


def standings_by_game_week(spark: SparkSession, data_dir: str) -> DataFrame:
    return TA.standings_by_game_week(_matches(spark, data_dir))


def team_form(spark: SparkSession, data_dir: str) -> DataFrame:
    return TA.team_form(_matches(spark, data_dir))


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    return TA.head_to_head(_matches(spark, data_dir))


def team_gameweek_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return TA.team_gameweek_profile(_matches(spark, data_dir))


def season_card_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    return TA.season_card_extremes(_matches(spark, data_dir))


def goals_by_half_per_team(spark: SparkSession, data_dir: str) -> DataFrame:
    return TA.goals_by_half_per_team(_matches(spark, data_dir))


def top_scoring_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    return TA.top_scoring_teams(_matches(spark, data_dir))


def team_shooting_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return TA.team_shooting_profile(_matches(spark, data_dir))


def cards_by_half_per_team(spark: SparkSession, data_dir: str) -> DataFrame:
    return TA.cards_by_half_per_team(_matches(spark, data_dir))


def referee_card_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    return TA.referee_card_leaders(_matches(spark, data_dir))


def over_under_btts_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return TA.over_under_btts_rates(_matches(spark, data_dir))


def first_goal_advantage(spark: SparkSession, data_dir: str) -> DataFrame:
    return TA.first_goal_advantage(_matches(spark, data_dir))


def possession_vs_result(spark: SparkSession, data_dir: str) -> DataFrame:
    return TA.possession_vs_result(_matches(spark, data_dir))


def average_attendance_by_team(spark: SparkSession, data_dir: str) -> DataFrame:
    return TA.average_attendance_by_team(_matches(spark, data_dir))


def peak_attendance_by_team(spark: SparkSession, data_dir: str) -> DataFrame:
    return TA.peak_attendance_by_team(_matches(spark, data_dir))


def rivalry_attendance_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    return TA.rivalry_attendance_uplift(_matches(spark, data_dir))


def home_fortress_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return TA.home_fortress_ranking(_matches(spark, data_dir))


def ground_conceded_record(spark: SparkSession, data_dir: str) -> DataFrame:
    return TA.ground_conceded_record(_matches(spark, data_dir))


def xg_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return TA.xg_performance(_matches(spark, data_dir))


def referee_home_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    return TA.referee_home_bias(_matches(spark, data_dir))


def stoppage_time_goals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Added-time goals need the raw timing texts of each match's chosen delivery."""
    return TA.stoppage_time_goals(cleansed_snapshot(spark, data_dir))


# --- players ---------------------------------------------------------------------------------


def _players(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.read_raw(spark, data_dir, R.PLAYERS)


def cleanse_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed players table; overwrites ``cleansed.players``."""
    lake = Lakehouse(spark)
    return lake.overwrite(PL.cleanse_players(_players(spark, data_dir)), lake.cleansed, "players")


def def_stats_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Defender table; overwrites ``cleansed.def_stats_dim``."""
    lake = Lakehouse(spark)
    return lake.overwrite(PL.def_stats_dim(_players(spark, data_dir)), lake.cleansed, "def_stats_dim")


def goalkeeper_stats_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    return PL.goalkeeper_stats_dim(_players(spark, data_dir))


def midfielder_stats_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    return PL.midfielder_stats_dim(_players(spark, data_dir))


def forward_stats_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    return PL.forward_stats_dim(_players(spark, data_dir))


def discipline_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    return PL.discipline_dim(_players(spark, data_dir))


def top_decile_players_over_30(spark: SparkSession, data_dir: str) -> DataFrame:
    return PL.top_decile_players_over_30(_players(spark, data_dir))


def player_scoring_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    return PL.player_scoring_leaders(_players(spark, data_dir))


def player_transfers_within_season(spark: SparkSession, data_dir: str) -> DataFrame:
    return PL.player_transfers_within_season(_players(spark, data_dir))


def player_career_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return PL.player_career_summary(_players(spark, data_dir))


def squad_age_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return PL.squad_age_profile(_players(spark, data_dir))


def approx_distinct_players(spark: SparkSession, data_dir: str) -> DataFrame:
    return PL.approx_distinct_players(_players(spark, data_dir))


def similar_players(spark: SparkSession, data_dir: str) -> DataFrame:
    return PL.similar_players(_players(spark, data_dir))


def player_club_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    return CH.player_club_spells(_players(spark, data_dir))


# --- teams -----------------------------------------------------------------------------------


def cleanse_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed team season table (latest delivery per team); overwrites ``cleansed.teams``."""
    lake = Lakehouse(spark)
    return lake.overwrite(T.cleanse_teams(R.read_raw(spark, data_dir, R.TEAMS)), lake.cleansed, "teams")


def team_stats_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    teams = T.cleanse_teams(R.read_raw(spark, data_dir, R.TEAMS))
    return T.team_stats_reconciliation(teams, _matches(spark, data_dir))


# --- data quality ----------------------------------------------------------------------------


def _raw_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.profile_tables({name: R.read_raw(spark, data_dir, name) for name in R.RAW_TABLES})


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return _raw_profile(spark, data_dir)


def total_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    return _total_nulls(_raw_profile(spark, data_dir))


def columns_with_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    return _with_nulls(_raw_profile(spark, data_dir))


def columns_below_max(spark: SparkSession, data_dir: str) -> DataFrame:
    return _below_max(Q.profile_tables({R.PLAYERS: _players(spark, data_dir)}))


def columns_below_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.columns_below_count(R.read_raw(spark, data_dir, R.MATCHES), R.read_competitions(spark, data_dir))


def clean_column_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.clean_column_names(spark, R.read_raw(spark, data_dir, R.MATCHES), _players(spark, data_dir))


def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.infer_column_types(_players(spark, data_dir), R.read_raw(spark, data_dir, R.TEAMS))


def season_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.season_completeness(R.read_raw(spark, data_dir, R.MATCHES), cleansed_snapshot(spark, data_dir),
                                 quarantine_snapshot(spark, data_dir), R.read_competitions(spark, data_dir))


def late_match_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.late_match_deliveries(R.read_raw(spark, data_dir, R.MATCHES))


# --- incremental loads and streams -----------------------------------------------------------

# Deliveries before this instant build the table; later ones are merged into it.
UPSERT_SPLIT = dt.datetime(2019, 7, 1, tzinfo=dt.timezone.utc)


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh state folder for one run of a job that starts from nothing, under the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/touchline/{name}/run-{uuid.uuid4().hex[:12]}"


def state_dir(spark: SparkSession, name: str, data_dir: str) -> str:
    """The state folder of a job that resumes: the same for every run over the same input folder."""
    return f"{checkpoint_root(spark)}/touchline/{name}/{hashlib.sha1(data_dir.rstrip('/').encode()).hexdigest()[:16]}"


def upsert_match_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleanse deliveries before mid-2019, then merge the later ones into the stored table in batches."""
    raw = R.read_raw(spark, data_dir, R.MATCHES)
    return I.upsert_deliveries(spark, raw, run_dir(spark, "upsert"), UPSERT_SPLIT, later_batches=3,
                               table_name="cleansed.matches")


def resume_match_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load match files in landing order in batches with recorded progress."""
    raw = R.read_raw(spark, data_dir, R.MATCHES)
    return I.load_in_batches(spark, raw, state_dir(spark, "resume", data_dir), period_days=730, table_name="cleansed.matches")


def _raw_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    schema = R.read_raw(spark, data_dir, R.MATCHES).schema
    return S.raw_match_stream(spark, R.stream_glob(data_dir, R.MATCHES), schema)


def stream_match_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    state = state_dir(spark, "stream_match_ingest", data_dir)
    return S.ingest_matches(spark, _raw_stream(spark, data_dir), f"{state}/table", f"{state}/checkpoint",
                            table_name="cleansed.matches")


def live_league_table_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    state = state_dir(spark, "live_league_table_stream", data_dir)
    return S.live_league_tables(spark, _raw_stream(spark, data_dir), f"{state}/tables", f"{state}/checkpoint")


def daily_goals_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    state = state_dir(spark, "daily_goals_stream", data_dir)
    return S.daily_goals(spark, _raw_stream(spark, data_dir), f"{state}/tables", f"{state}/checkpoint")


def match_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return CH.match_change_log(R.read_raw(spark, data_dir, R.MATCHES))


# --- publication and strict loads ------------------------------------------------------------

# Deliveries before this instant make the first load of jobs that show how a later load adds to it.
FIRST_LOAD_BEFORE = dt.datetime(2019, 1, 1, tzinfo=dt.timezone.utc)


def _first_load(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = R.read_raw(spark, data_dir, R.MATCHES)
    return C.cleansed_view(C.cleanse_matches(raw.where(F.col("ingested_at") < F.lit(FIRST_LOAD_BEFORE))))


def publish_matches_by_season(spark: SparkSession, data_dir: str, source: str = "parquet") -> DataFrame:
    """Publish the deliveries before 2019 as ``cleansed.matches_by_season``, then refresh it from all of them.

    The table is stored in the format ``source`` and partitioned by season; the refresh writes only the
    seasons whose matches changed.  Returns each season's matches, competitions and whether it was rewritten.
    """
    lake = Lakehouse(spark, root=run_dir(spark, "matches_by_season"))
    table = PartitionedTable(lake, lake.cleansed, "matches_by_season", "season", source)
    table.refresh(_first_load(spark, data_dir))
    refreshed = table.refresh(_matches(spark, data_dir)).withColumnRenamed("value", "season")
    return table.read().groupBy("season").agg(
        F.count(F.lit(1)).alias("matches"), F.count_distinct("competition_id").alias("competitions")).join(refreshed, "season")


def build_match_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the deliveries before 2019 and then all of them as ``mart.fact_match`` with its dimensions.

    Starts from empty dimensions; members of the first load keep their keys in the second.
    """
    lake = Lakehouse(spark)
    for dim in ST.DIMENSIONS:
        lake.forget(lake.mart, dim.table)
    ST.load_star(lake, lake.overwrite(_first_load(spark, data_dir), lake.cleansed, "first_matches"))
    return ST.load_star(lake, _matches(spark, data_dir)).select(
        *SCOPE, "home_team_name", "away_team_name", "date_gmt", "referee", "stadium_name", "location", "home_team_key",
        "away_team_key", "referee_key", "ground_key", "home_team_goal_count", "away_team_goal_count", "attendance")


def strict_match_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load match files whole and typed, or reject them with their first fault; overwrites ``cleansed.typed_match_rows``."""
    return SL.strict_match_load(Lakehouse(spark), R.read_raw(spark, data_dir, R.MATCHES))


# --- pipeline --------------------------------------------------------------------------------


def refresh_lakehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the layers, rebuild the cleansed tables and every mart, report stored row counts."""
    return LH.refresh_lakehouse(spark, data_dir)


def describe_lakehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """A data dictionary of the layers as ``refresh_lakehouse`` fills them: each table's columns and their types."""
    run = uuid.uuid4().hex[:12]
    lake = Lakehouse(spark, f"cleansed_{run}", f"mart_{run}")  # empty layers, without the tables of other jobs
    LH.refresh_lakehouse(spark, data_dir, lake)
    return lake.describe()


# --- ratings, models and approximate statistics ----------------------------------------------


def elo_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return MO.elo_ratings(_matches(spark, data_dir))


def team_strength_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return MO.team_strength_model(_matches(spark, data_dir))


def result_predictor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pre-match result probabilities; needs the raw odds and points-per-game texts."""
    return MO.result_predictor(cleansed_snapshot(spark, data_dir))


def attendance_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return MO.attendance_forecast(_matches(spark, data_dir), R.read_competitions(spark, data_dir))


def approx_attendance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return MO.approx_attendance_quantiles(_matches(spark, data_dir))


def season_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points at half-season, expected points and title chances; needs the raw odds texts."""
    return PR.season_projection(cleansed_snapshot(spark, data_dir))


def odds_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the odds predicted each season; needs the raw odds texts."""
    return PR.odds_evaluation(cleansed_snapshot(spark, data_dir))
