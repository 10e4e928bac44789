"""Analytics queries over a data directory. Each function takes ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scorebook.analytics import (
    at_bats,
    baserunning,
    batting,
    innings,
    run_values,
    teams,
)
from scorebook.plans.builders import current_runner_movements, dedupe_runner_movements
from scorebook.reports.wins import filter_game_type
from scorebook.schemas import GAME, RUNNERS
from scorebook.sources.raw_tables import read_season


def team_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's regular-season record and rank by wins."""
    return teams.team_standings(read_season(spark, data_dir).game)


def team_form_by_game(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's record, recent form and rest before every game."""
    return teams.team_form_by_game(read_season(spark, data_dir).game)


def team_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all win, loss and tie streaks for each team."""
    return teams.team_streaks(read_season(spark, data_dir).game)


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the head-to-head record for each pair of teams that played each other."""
    return teams.head_to_head(read_season(spark, data_dir).game)


def team_split_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return games, wins and runs by team, game type and side, with all subtotals."""
    return teams.team_split_totals(read_season(spark, data_dir).game)


def series_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series between the same home and away teams, flagging sweeps."""
    return teams.series_results(read_season(spark, data_dir).game)


def park_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ballpark's effect on scoring."""
    return teams.park_factors(read_season(spark, data_dir).game)


def box_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's line score per game."""
    return innings.box_scores(read_season(spark, data_dir).linescore)


def lead_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of lead changes and each side's largest lead per game."""
    return innings.lead_changes(read_season(spark, data_dir).linescore)


def walk_off_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the games that the home team won on a walk-off."""
    season = read_season(spark, data_dir)
    return innings.walk_off_wins(season.game, season.linescore)


def comeback_rate_by_deficit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the comeback rate by largest run deficit."""
    season = read_season(spark, data_dir)
    return innings.comeback_rate_by_deficit(season.game, season.linescore)


def win_expectancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the batting team's win rate by inning, half and margin."""
    season = read_season(spark, data_dir)
    return innings.win_expectancy(
        innings.batting_situations(season.game, season.linescore)
    )


def half_inning_win_swings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the batting team's win probability before and after each half-inning."""
    season = read_season(spark, data_dir)
    return innings.half_inning_win_swings(
        innings.batting_situations(season.game, season.linescore)
    )


def at_bat_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inning, outs and occupied bases before each at-bat."""
    return at_bats.at_bat_states(read_season(spark, data_dir).runner_play)


def run_expectancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean runs scored in the rest of the half-inning per base-out state."""
    return at_bats.run_expectancy(at_bat_states(spark, data_dir))


def team_run_expectancy_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's run expectancy per base-out state, based on its own at-bat transitions."""
    season = read_season(spark, data_dir)
    return at_bats.team_run_expectancy_chain(
        at_bats.at_bat_states(season.runner_play), season.game
    )


def runner_full_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movement with its segments merged, flagging advances that the last segment alone would miss."""
    season = read_season(spark, data_dir)
    return baserunning.runner_full_movements(
        current_runner_movements(season.raw(RUNNERS), season.latest)
    )


def base_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of runner outcomes by event type and start base."""
    return baserunning.base_transitions(read_season(spark, data_dir).runner_play)


def steal_success_by_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the steal success rate per runner and start base."""
    return baserunning.steal_success_by_base(read_season(spark, data_dir).runner_play)


def monthly_steal_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's top three base stealers, with their season-to-date totals."""
    season = read_season(spark, data_dir)
    return baserunning.monthly_steal_leaders(season.runner_play, season.game)


def scoring_position_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how often each runner scored or was put out when advancing from scoring position."""
    return baserunning.scoring_position_conversion(
        read_season(spark, data_dir).runner_play
    )


def runner_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each runner's trips around the bases and their outcomes."""
    return baserunning.runner_trips(read_season(spark, data_dir).runner_play)


def runner_aggression_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each qualified runner's aggressive advance rate and percent rank."""
    return baserunning.runner_aggression_percentiles(
        read_season(spark, data_dir).runner_play
    )


def team_running_by_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's baserunning totals when trailing, tied or leading."""
    season = read_season(spark, data_dir)
    return baserunning.team_running_by_score(season.runner_play, season.linescore)


def baserunning_run_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the expected runs that each runner gained or lost on steal and extra-base attempts."""
    return run_values.baserunning_run_values(read_season(spark, data_dir).runner_play)


def batting_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batter's regular-season hits, walks, runs batted in and averages."""
    season = read_season(spark, data_dir)
    regular_season = filter_game_type(season.build(GAME)).select("gamepk", "snapshot")
    return batting.batting_lines(
        dedupe_runner_movements(season.raw(RUNNERS), regular_season)
    )
