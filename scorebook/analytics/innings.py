"""Game progression analytics at half-inning grain.

``linescore`` has one row per game, inning and half, so a window partitioned by game covers only a few dozen rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from scorebook.functions.keys import all_not_null
from scorebook.functions.scores import side_won
from scorebook.operators.joins import lookup_join
from scorebook.operators.versions import dedupe_keep_last
from scorebook.plans.builders import HALF_INNING_KEY
from scorebook.reports.wins import decided_games, filter_comebacks, worst_margins
from scorebook.workspace import materialize

SITUATION_COLUMNS = ("inning", "half", "margin")


def box_scores(linescore: DataFrame) -> DataFrame:
    """Build each team's line score per game. ``errors`` counts those it committed while the opponent was batting."""
    inning_runs = F.collect_list(
        F.struct(
            *HALF_INNING_KEY,
            F.coalesce(F.col("runs").cast("string"), F.lit("x")).alias("mark"),
        )
    )
    team_lines = linescore.groupBy(
        "gamepk", F.col("battingteamid").alias("team_id")
    ).agg(
        F.array_join(F.sort_array(inning_runs)["mark"], " ").alias("run_line"),
        F.count("*").alias("halves"),
        *(
            F.zeroifnull(F.sum(name)).alias(name)
            for name in ("runs", "hits", "errors", "leftonbase")
        ),
    )
    return team_lines.withColumn(
        "errors", F.sum("errors").over(Window.partitionBy("gamepk")) - F.col("errors")
    )


def lead_changes(linescore: DataFrame) -> DataFrame:
    """Count each game's lead changes and game-tying half-innings, and find each side's largest lead."""
    cumulative_window = _game_order_window().rowsBetween(Window.unboundedPreceding, 0)
    prior_window = _game_order_window().rowsBetween(Window.unboundedPreceding, -1)
    runs = F.zeroifnull("runs").cast("long")
    away_gain = F.col("away_gain")
    away_lead = F.col("away_lead")
    leader = F.when(away_lead != 0, F.signum(away_lead))
    return (
        linescore.withColumn(
            "away_gain", F.when(F.col("half") == 0, runs).otherwise(-runs)
        )
        .withColumn("away_lead", F.sum(away_gain).over(cumulative_window))
        .withColumn("last_leader", F.last(leader, ignorenulls=True).over(prior_window))
        .groupBy("gamepk")
        .agg(
            F.count_if(leader != F.col("last_leader")).alias("lead_changes"),
            F.count_if((away_lead == 0) & (away_gain != 0)).alias("times_levelled"),
            F.greatest(F.max(away_lead), F.lit(0)).alias("largest_away_lead"),
            F.greatest(F.max(-away_lead), F.lit(0)).alias("largest_home_lead"),
        )
    )


def walk_off_wins(game: DataFrame, linescore: DataFrame) -> DataFrame:
    """Return the games that the home team ended by taking the lead in the last scheduled inning or later."""
    margin = F.col("battingteam_score_diff")
    go_ahead_endings = dedupe_keep_last(linescore, ["gamepk"], HALF_INNING_KEY).where(
        (F.col("half") == 1) & (margin <= 0) & (margin + F.col("runs") > 0)
    )
    home_wins = game.where(side_won(F.col("hometeamscore"), F.col("awayteamscore")))
    return (
        go_ahead_endings.join(home_wins, "gamepk")
        .where(
            (F.col("battingteamid") == F.col("hometeamid"))
            & (F.col("inning") >= F.col("scheduledinnings"))
        )
        .select(
            "gamepk",
            F.col("hometeamid").alias("team_id"),
            "inning",
            "runs",
            margin.alias("margin_before"),
            (F.col("inning") > F.col("scheduledinnings")).alias("in_extra_innings"),
        )
    )


def comeback_rate_by_deficit(game: DataFrame, linescore: DataFrame) -> DataFrame:
    """Compute the comeback rate in decided games, grouped by the largest deficit that a team faced."""
    return (
        _with_outcome(filter_comebacks(worst_margins(linescore)), game)
        .groupBy("max_deficit")
        .agg(F.count("*").alias("teams_behind"), F.count_if("won").alias("comebacks"))
        .withColumn("comeback_rate", F.col("comebacks") / F.col("teams_behind"))
    )


def batting_situations(game: DataFrame, linescore: DataFrame) -> DataFrame:
    """Return the half-innings played in decided games, with the batting team's starting ``margin`` and ``won`` flag."""
    played_halves = linescore.where(all_not_null(["runs", "battingteam_score_diff"]))
    return _with_outcome(
        played_halves.withColumnRenamed("battingteam_score_diff", "margin"), game
    )


def win_expectancy(situations: DataFrame) -> DataFrame:
    """Compute the batting team's win rate by inning, half and margin, given :func:`batting_situations`."""
    counts = situations.groupBy(*SITUATION_COLUMNS).agg(
        F.count("*").alias("situations"), F.count_if("won").alias("wins")
    )
    return counts.withColumn("win_share", F.col("wins") / F.col("situations"))


def half_inning_win_swings(situations: DataFrame) -> DataFrame:
    """Compute the batting team's win probability before and after each half, given :func:`batting_situations`."""
    half_innings = materialize(
        situations.select("gamepk", "battingteamid", "won", *SITUATION_COLUMNS),
        "situations",
    )
    # Every game starts in the same situation. Spark broadcasts the materialized lookup, or else splits that skewed key.
    win_probs = materialize(win_expectancy(half_innings), "chances").withColumnRenamed(
        "win_share", "chance_before"
    )
    next_team = F.lead("battingteamid").over(_game_order_window())
    next_win_prob = F.lead("chance_before").over(_game_order_window())
    win_prob_after = (
        F.when(next_team == F.col("battingteamid"), next_win_prob)
        .when(next_team.isNotNull(), 1 - next_win_prob)
        .otherwise(F.col("won").cast("double"))
    )
    return lookup_join(half_innings, win_probs, SITUATION_COLUMNS).select(
        "gamepk",
        *HALF_INNING_KEY,
        "battingteamid",
        "chance_before",
        win_prob_after.alias("chance_after"),
    )


def _game_order_window() -> WindowSpec:
    return Window.partitionBy("gamepk").orderBy(*HALF_INNING_KEY)


def _with_outcome(batting: DataFrame, game: DataFrame) -> DataFrame:
    """Inner join to the games with a known winner, and add a ``won`` flag for ``battingteamid``."""
    games_with_winner = decided_games(game).where(F.col("team_id").isNotNull())
    return batting.join(games_with_winner, "gamepk").withColumn(
        "won", F.col("battingteamid") == F.col("team_id")
    )
