"""Reports on team wins and comebacks.

Teams are grouped by both id and name, so a renamed team appears once per name. Leaderboard ties are
broken by id and name, which makes every report deterministic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorebook.functions.scores import side_won
from scorebook.operators.ranking import top_k

REGULAR_SEASON = "R"


def filter_game_type(game: DataFrame, game_type: str = REGULAR_SEASON) -> DataFrame:
    """Filter games to the given type."""
    return game.where(F.col("gametype") == game_type)


def decided_games(game: DataFrame) -> DataFrame:
    """Return games that have a winner, with the winner added as ``team_id`` and ``team_name``."""
    home_score = F.col("hometeamscore")
    away_score = F.col("awayteamscore")

    def get_winner_column(suffix: str) -> Column:
        return F.when(
            side_won(home_score, away_score), F.col(f"home{suffix}")
        ).otherwise(F.col(f"away{suffix}"))

    return game.where(home_score != away_score).withColumns(
        {
            "team_id": get_winner_column("teamid"),
            "team_name": get_winner_column("teamname"),
        }
    )


def game_winners(game: DataFrame) -> DataFrame:
    """Return ``(gamepk, team_id, team_name)`` for the winner of each decided game."""
    return decided_games(game).select("gamepk", "team_id", "team_name")


def team_wins(game: DataFrame, game_type: str = REGULAR_SEASON) -> DataFrame:
    """Return ``(team_id, team, wins)`` for each team with at least one win in the given game type."""
    winners = game_winners(filter_game_type(game, game_type))
    return winners.groupBy("team_id", F.col("team_name").alias("team")).agg(
        F.count("*").alias("wins")
    )


def top_teams_by_wins(
    game: DataFrame, game_type: str = REGULAR_SEASON, k: int | None = 5
) -> DataFrame:
    """Return the ``k`` teams with the most wins."""
    sort_order = [F.desc("wins"), F.asc_nulls_last("team_id"), F.asc_nulls_last("team")]
    return top_k(team_wins(game, game_type), sort_order, k)


def join_winner_innings(half_innings: DataFrame, winners: DataFrame) -> DataFrame:
    """Return the rows of ``half_innings`` whose ``battingteamid`` won the game, with the winner's id and name."""
    return half_innings.withColumnRenamed("battingteamid", "team_id").join(
        winners, ["gamepk", "team_id"]
    )


def worst_margins(linescore: DataFrame) -> DataFrame:
    """Compute ``max_deficit`` per game and team: the lowest non-null score margin at the start of its half-innings."""
    with_margin = linescore.where(F.col("battingteam_score_diff").isNotNull())
    return with_margin.groupBy("gamepk", "battingteamid").agg(
        F.min("battingteam_score_diff").alias("max_deficit")
    )


def winner_deficits(game: DataFrame, linescore: DataFrame) -> DataFrame:
    """Return :func:`worst_margins` for game winners, aggregating half-innings to two rows per game before the join."""
    deficits = join_winner_innings(worst_margins(linescore), game_winners(game))
    return deficits.select("gamepk", "team_id", "team_name", "max_deficit")


def filter_comebacks(deficits: DataFrame) -> DataFrame:
    """Filter to teams that trailed, including home teams that fell behind in the top of the first inning."""
    return deficits.where(F.col("max_deficit") < 0)


def largest_comeback(
    game: DataFrame, linescore: DataFrame, k: int | None = 1
) -> DataFrame:
    """Return the ``k`` games whose winner overcame the largest deficit, expressed as a negative number."""
    return rank_by_deficit(filter_comebacks(winner_deficits(game, linescore)), k)


def comeback_win_leaders(
    game: DataFrame, linescore: DataFrame, k: int | None = 5
) -> DataFrame:
    """Return the ``k`` teams with the most come-from-behind wins, across all game types."""
    return rank_by_comebacks(filter_comebacks(winner_deficits(game, linescore)), k)


def rank_by_deficit(comebacks: DataFrame, k: int | None = 1) -> DataFrame:
    """Compute :func:`largest_comeback` from precomputed comebacks."""
    return top_k(comebacks, [F.asc("max_deficit"), F.asc("gamepk")], k)


def rank_by_comebacks(comebacks: DataFrame, k: int | None = 5) -> DataFrame:
    """Compute :func:`comeback_win_leaders` from precomputed comebacks."""
    counts = comebacks.groupBy("team_id", "team_name").agg(
        F.count("*").alias("come_from_behind_wins")
    )
    return top_k(
        counts,
        [
            F.desc("come_from_behind_wins"),
            F.asc("team_id"),
            F.asc_nulls_last("team_name"),
        ],
        k,
    )
