"""Queries that run individual pipeline steps over a whole data directory. Each function takes ``(spark, data_dir)``."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.functions.bases import normalize_base, out_flag
from scorebook.functions.plays import is_home_run
from scorebook.functions.scores import side_won
from scorebook.operators.constraints import (
    check_not_null,
    check_primary_key,
    check_types,
)
from scorebook.operators.frames import concat_labelled, project_renamed
from scorebook.operators.groups import keep_groups_with_distinct
from scorebook.operators.versions import dedupe_keep_last, restrict_to_snapshot
from scorebook.plans.builders import (
    RUNNER_RENAMES,
    current_runner_movements,
    enrich_runner_movements,
)
from scorebook.quality.consistency import BASE_COLUMNS
from scorebook.reports import runners, wins
from scorebook.schemas import (
    GAME,
    KINDS,
    LINESCORE,
    LINESCORES,
    RUNNER_PLAY,
    RUNNERS,
    TABLES,
)
from scorebook.sources.catalog import CatalogDatabase
from scorebook.sources.database import configured_database
from scorebook.sources.feed import ArchiveFeed, scan_text
from scorebook.sources.raw_tables import read_archive, read_raw, read_season
from scorebook.sources.target import register_views
from scorebook.sources.warehouse import new_warehouse
from scorebook.workspace import materialize, new_folder


def unconverted_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the games files with lower-case column names and no type conversion."""
    return scan_text(ArchiveFeed(read_archive(spark, data_dir)), GAME.source)


def all_raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the raw records of all three file kinds to show everything ever delivered for a game."""
    return concat_labelled(
        "kind", {kind.name: read_raw(spark, data_dir, kind) for kind in KINDS}
    )


def source_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the snapshot that each game is loaded from."""
    return read_season(spark, data_dir).latest


def current_halves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the linescore records from each game's latest snapshot."""
    season = read_season(spark, data_dir)
    return restrict_to_snapshot(season.raw(LINESCORES), season.latest).select(
        *LINESCORES.raw_schema.names
    )


def two_team_halves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter :func:`current_halves` to games with exactly two batting teams."""
    linescore_df = current_halves(spark, data_dir)
    return keep_groups_with_distinct(
        linescore_df, ["gamepk"], "battingteamid", expected=2
    ).select(*linescore_df.columns)


def scores_on_entry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each half-inning's runs and the batting team's score at its start."""
    return read_season(spark, data_dir).linescore.select(
        *LINESCORE.key, "battingteamid", "runs", "battingteam_score"
    )


def margins_on_entry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each half-inning's runs and the batting team's score differential at its start."""
    linescore_df = read_season(spark, data_dir).linescore
    return linescore_df.select(
        *LINESCORE.key, "battingteamid", "runs", "battingteam_score_diff"
    )


def last_leg_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw record retained for each ``runner_play`` key after deduplication."""
    season = read_season(spark, data_dir)
    movements_df = current_runner_movements(
        season.raw(RUNNERS), season.latest, keys_first=True
    )
    return dedupe_keep_last(movements_df, RUNNER_PLAY.key, keys_first=True).select(
        *RUNNERS.raw_schema.names
    )


def renamed_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw runner records with columns renamed to match ``runner_play``."""
    return project_renamed(read_raw(spark, data_dir, RUNNERS), RUNNER_RENAMES)


def normalized_bases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the three base columns of each raw runner record."""
    normalized_columns = (
        normalize_base(F.col(name)).alias(name) for name in BASE_COLUMNS
    )
    return read_raw(spark, data_dir, RUNNERS).select("src_seq", *normalized_columns)


def out_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each raw runner record is treated as an out."""
    return _enriched_runner_movements(spark, data_dir).select(
        "src_seq", "is_out", out_flag(F.col("is_out")).alias("put_out")
    )


def end_bases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw runner record's end base and the columns it is derived from."""
    return _enriched_runner_movements(spark, data_dir).select(
        "src_seq", "end_text", "outbase", "is_out", "endbase"
    )


def reached_bases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last base reached safely for each raw runner record."""
    return _enriched_runner_movements(spark, data_dir).select(
        "src_seq", "endbase", "is_out", "reachedbase"
    )


def scoring_position_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether the runner in each raw record starts in scoring position."""
    return _enriched_runner_movements(spark, data_dir).select(
        "src_seq", "startbase", "is_risp"
    )


def home_run_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each raw runner record's event is classified as a home run."""
    flag = is_home_run(F.col("eventtype")).alias("is_home_run")
    return _enriched_runner_movements(spark, data_dir).select(
        "src_seq", "eventtype", flag
    )


def first_to_third_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each raw runner record is a first-to-third attempt."""
    return _enriched_runner_movements(spark, data_dir).select(
        "src_seq", "startbase", "endbase", "eventtype", "is_firsttothird"
    )


def second_to_home_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each raw runner record is a second-to-home attempt."""
    return _enriched_runner_movements(spark, data_dir).select(
        "src_seq", "startbase", "endbase", "eventtype", "is_secondtohome"
    )


def runner_key_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the primary key violations, with row counts, in current runner records. The builder merges or drops them."""
    season = read_season(spark, data_dir)
    return check_primary_key(
        restrict_to_snapshot(season.raw(RUNNERS), season.latest), RUNNER_PLAY.key
    )


def listing_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check all raw game records, including superseded ones, for nulls in required ``game`` columns."""
    return check_not_null(read_raw(spark, data_dir, GAME.source), GAME)


def runner_line_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check all runner records, including superseded ones, for string length violations and malformed UUIDs."""
    return check_types(_enriched_runner_movements(spark, data_dir), RUNNER_PLAY)


def linescore_through_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ``linescore`` table to a new warehouse and read it back through Spark SQL."""
    warehouse = new_warehouse(spark, "tables")
    warehouse.store(LINESCORE.name, read_season(spark, data_dir).linescore)
    register_views(warehouse, [LINESCORE])
    return spark.sql("SELECT * FROM linescore")


def regular_season_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the regular-season games, which the wins and steals reports cover."""
    return wins.filter_game_type(read_season(spark, data_dir).game)


def winning_sides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag which team, if either, won each game."""
    away = F.col("awayteamscore")
    home = F.col("hometeamscore")
    win_flags = (
        side_won(away, home).alias("away_won"),
        side_won(home, away).alias("home_won"),
    )
    return read_season(spark, data_dir).game.select("gamepk", away, home, *win_flags)


def all_team_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every team's regular-season wins, without the top-five limit."""
    return wins.team_wins(read_season(spark, data_dir).game)


def winners_halves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the half-innings in which each game's winner batted, with its starting score differential."""
    season = read_season(spark, data_dir)
    half_innings_df = wins.join_winner_innings(
        season.linescore, wins.game_winners(season.game)
    )
    return half_innings_df.select(
        *LINESCORE.key, "team_id", "team_name", "battingteam_score_diff"
    )


def all_comebacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every game that counts as a come-from-behind win."""
    season = read_season(spark, data_dir)
    return wins.filter_comebacks(wins.winner_deficits(season.game, season.linescore))


def ten_largest_comebacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest comebacks."""
    season = read_season(spark, data_dir)
    return wins.largest_comeback(season.game, season.linescore, k=10)


def plays_with_game_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each play to its game to add the game type."""
    season = read_season(spark, data_dir)
    return runners.join_plays_to_games(
        season.runner_play, season.game, "gametype", keys_first=True
    )


def stolen_base_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the plays counted as stolen bases."""
    return _plays_for_counter(spark, data_dir, "successful_stolen_bases")


def caught_stealing_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the plays counted as caught stealing."""
    return _plays_for_counter(spark, data_dir, "caught_stealing")


def extra_base_on_single_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the plays counted as an extra base taken on a single."""
    return _plays_for_counter(spark, data_dir, "extra_bases_taken_on_singles")


def extra_base_on_double_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the plays counted as an extra base taken on a double."""
    return _plays_for_counter(spark, data_dir, "extra_bases_taken_on_doubles")


def all_base_stealers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all runners with a regular-season steal, sorted by steals in descending order."""
    season = read_season(spark, data_dir)
    return runners.stolen_base_leaders(season.runner_play, season.game, min_steals=1)


def qualified_runners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counters for runners who meet the minimum play count to be rated."""
    return runners.qualified_runners(read_season(spark, data_dir).runner_play)


def all_runner_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four rounded rates for every qualified runner, without the top-ten limit."""
    return runners.runner_rates(runners.season_counters(read_season(spark, data_dir)))


def _enriched_runner_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich_runner_movements(read_raw(spark, data_dir, RUNNERS))


def _plays_for_counter(spark: SparkSession, data_dir: str, counter: str) -> DataFrame:
    return read_season(spark, data_dir).runner_play.where(
        runners.counter_conditions()[counter]
    )


def _new_catalog_database(spark: SparkSession) -> CatalogDatabase:
    return CatalogDatabase(
        spark, f"scorebook_{uuid.uuid4().hex}", new_folder(spark, "catalog")
    )
