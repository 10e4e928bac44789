"""Team-level analytics. Teams are identified by id, regardless of name changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from scorebook.functions.dates import utc_date
from scorebook.functions.keys import all_not_null
from scorebook.functions.scores import side_won, total_runs
from scorebook.operators.joins import lookup_join
from scorebook.operators.ranking import with_rank_counts
from scorebook.operators.running import with_running_totals, with_lookback
from scorebook.reports.wins import filter_game_type

RECENT_FORM_GAMES = 10
_SCHEDULE_ORDER = ("gamedate", "gamepk")


def played_games(game: DataFrame) -> DataFrame:
    """Filter to games with both scores and two distinct, non-null team ids, regardless of game state."""
    return game.where(
        all_not_null(["awayteamscore", "hometeamscore"])
        & (F.col("awayteamid") != F.col("hometeamid"))
    )


def played_team_games(game: DataFrame) -> DataFrame:
    """Return one row per team per played game. See :func:`explode_by_team` for the added columns."""
    return explode_by_team(played_games(game))


def explode_by_team(game: DataFrame) -> DataFrame:
    """Explode each game into two rows, one per team.

    Adds ``side``, ``team_id``, ``opponent_id``, ``runs_for``, ``runs_against`` and their difference, ``margin``.
    """

    def build_team_struct(side: str, opponent_side: str) -> Column:
        return F.struct(
            F.lit(side).alias("side"),
            F.col(f"{side}teamid").alias("team_id"),
            F.col(f"{opponent_side}teamid").alias("opponent_id"),
            F.col(f"{side}teamscore").cast("long").alias("runs_for"),
            F.col(f"{opponent_side}teamscore").cast("long").alias("runs_against"),
        )

    team_games = game.select(
        "*",
        F.inline(
            F.array(
                build_team_struct("away", "home"), build_team_struct("home", "away")
            )
        ),
    )
    return team_games.withColumn("margin", F.col("runs_for") - F.col("runs_against"))


def team_standings(game: DataFrame) -> DataFrame:
    """Compute each team's regular-season record and rank by wins (``place``). Tied teams share a rank."""
    records = (
        played_team_games(filter_game_type(game))
        .groupBy("team_id")
        .agg(*_record_aggregates())
    )
    return with_rank_counts(records, "wins").select(
        *records.columns,
        F.try_divide("wins", F.col("wins") + F.col("losses")).alias("win_share"),
        (F.col("rows_above") + 1).alias("place"),
    )


def head_to_head(game: DataFrame) -> DataFrame:
    """Compute the head-to-head record for each pair of opponents. ``team_a`` has the smaller id."""
    column_mapping = {
        "wins": "a_wins",
        "losses": "b_wins",
        "runs_for": "a_runs",
        "runs_against": "b_runs",
    }
    return (
        played_team_games(game)
        .where(F.col("team_id") < F.col("opponent_id"))
        .groupBy(F.col("team_id").alias("team_a"), F.col("opponent_id").alias("team_b"))
        .agg(*_record_aggregates())
        .withColumnsRenamed(column_mapping)
    )


def team_split_totals(game: DataFrame) -> DataFrame:
    """Aggregate a cube over team, game type and side, including all subtotals.

    ``rolled_up`` is the grouping id: bits 4, 2 and 1 are set when the respective dimension is rolled up.
    """
    dimensions = ("team_id", "gametype", "side")
    totals = (
        played_team_games(game)
        .cube(*dimensions)
        .agg(F.grouping_id().cast("int").alias("rolled_up"), *_record_aggregates())
    )
    return totals.select(
        "rolled_up",
        *dimensions,
        F.col("games").alias("entries"),
        "wins",
        "runs_for",
        "runs_against",
    )


def team_form_by_game(game: DataFrame) -> DataFrame:
    """Compute each team's record, form over its last ten games and rest days before each game it played."""
    win_flag = (F.col("margin") > 0).cast("long")
    loss_flag = (F.col("margin") < 0).cast("long")
    game_date = utc_date(F.col("gamedate"))

    def build_form_columns(schedule_window: WindowSpec) -> dict[str, Column]:
        lookback_window = schedule_window.rowsBetween(-RECENT_FORM_GAMES, -1)
        return {
            "wins_last_ten": F.coalesce(
                F.sum(win_flag).over(lookback_window), F.lit(0)
            ),
            "margin_last_ten": F.coalesce(
                F.sum("margin").over(lookback_window), F.lit(0)
            ),
            "rest_days": F.datediff(game_date, F.lag(game_date).over(schedule_window)),
        }

    running_totals = with_running_totals(
        _team_schedule(game),
        ["team_id"],
        _SCHEDULE_ORDER,
        {"game_no": F.lit(1), "wins": win_flag, "losses": loss_flag},
    )
    return with_lookback(
        running_totals, ["team_id"], "game_no", RECENT_FORM_GAMES, build_form_columns
    ).select(
        "team_id",
        "gamepk",
        "game_no",
        (F.col("wins") - win_flag).alias("wins_before"),
        (F.col("losses") - loss_flag).alias("losses_before"),
        "wins_last_ten",
        "margin_last_ten",
        "rest_days",
    )


def team_streaks(game: DataFrame) -> DataFrame:
    """Find each team's streaks of consecutive wins (``W``), losses (``L``) or ties (``T``)."""
    outcome = (
        F.when(F.col("margin") > 0, "W").when(F.col("margin") < 0, "L").otherwise("T")
    )
    outcome_flags = {
        f"{code}_so_far": (F.col("outcome") == code).cast("long") for code in "WLT"
    }
    running_totals = with_running_totals(
        _team_schedule(game).withColumn("outcome", outcome),
        ["team_id"],
        _SCHEDULE_ORDER,
        {"game_no": F.lit(1), **outcome_flags},
    )
    # Gaps and islands: the running count of games with a different outcome is constant within a streak.
    same_outcome_count = F.coalesce(
        *(F.when(F.col("outcome") == code, F.col(f"{code}_so_far")) for code in "WLT")
    )
    streaks = running_totals.groupBy(
        "team_id", "outcome", (F.col("game_no") - same_outcome_count).alias("others")
    ).agg(
        F.count("*").alias("games"),
        F.min("game_no").alias("first_game_no"),
        F.min_by("gamepk", "game_no").alias("first_gamepk"),
        F.max_by("gamepk", "game_no").alias("last_gamepk"),
    )
    return with_running_totals(
        streaks, ["team_id"], ["first_game_no"], {"streak_no": F.lit(1)}
    ).select("team_id", "streak_no", "outcome", "games", "first_gamepk", "last_gamepk")


def series_results(game: DataFrame, max_gap_days: int = 2) -> DataFrame:
    """Group games into series by home and away team. A sweep is two or more games, all won by one team."""
    matchup_key = ("hometeamid", "awayteamid")
    home_score = F.col("hometeamscore")
    away_score = F.col("awayteamscore")
    # Pre-aggregate to one row per matchup and day to bound the size of the window partitions below.
    daily_totals = (
        played_games(game)
        .where(F.col("officialdate").isNotNull())
        .groupBy(*matchup_key, "officialdate")
        .agg(
            F.count("*").alias("games"),
            F.count_if(side_won(home_score, away_score)).alias("home_wins"),
            F.count_if(side_won(away_score, home_score)).alias("away_wins"),
        )
    )
    matchup_window = Window.partitionBy(*matchup_key).orderBy("officialdate")
    return (
        daily_totals.withColumn(
            "gap_days",
            F.datediff("officialdate", F.lag("officialdate").over(matchup_window)),
        )
        .withColumn(
            "series", F.count_if(F.col("gap_days") > max_gap_days).over(matchup_window)
        )
        .groupBy(*matchup_key, "series")
        .agg(
            F.min("officialdate").alias("first_date"),
            F.max("officialdate").alias("last_date"),
            *(F.sum(name).alias(name) for name in ("games", "home_wins", "away_wins")),
        )
        .withColumn(
            "is_sweep",
            (F.col("games") >= 2)
            & (F.greatest("home_wins", "away_wins") == F.col("games")),
        )
        .drop("series")
    )


def park_factors(game: DataFrame) -> DataFrame:
    """Compute runs per regular-season game at each of a team's home venues, relative to its road games."""
    games = played_games(filter_game_type(game)).withColumn("runs", total_runs())
    home_stats = (
        games.where(F.col("venueid").isNotNull())
        .groupBy(F.col("hometeamid").alias("team_id"), "venueid")
        .agg(F.count("*").alias("home_games"), F.avg("runs").alias("home_mean_runs"))
    )
    road_stats = games.groupBy(F.col("awayteamid").alias("team_id")).agg(
        F.count("*").alias("road_games"), F.avg("runs").alias("road_mean_runs")
    )
    return lookup_join(home_stats, road_stats, ["team_id"], "left").withColumns(
        {
            "road_games": F.zeroifnull("road_games"),
            "park_factor": F.try_divide("home_mean_runs", "road_mean_runs"),
        }
    )


def _record_aggregates() -> list[Column]:
    """Return the win-loss and run aggregate expressions for :func:`played_team_games` rows."""
    margin = F.col("margin")
    return [
        F.count("*").alias("games"),
        F.count_if(margin > 0).alias("wins"),
        F.count_if(margin < 0).alias("losses"),
        F.count_if(margin == 0).alias("ties"),
        F.sum("runs_for").alias("runs_for"),
        F.sum("runs_against").alias("runs_against"),
    ]


def _team_schedule(game: DataFrame) -> DataFrame:
    return played_team_games(game.where(F.col("gamedate").isNotNull())).select(
        "team_id", *_SCHEDULE_ORDER, "margin"
    )
