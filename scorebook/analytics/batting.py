"""Batting lines derived from the runner feed, which records every batter as a runner starting from home plate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Feed event codes: total bases per hit type, and the plate appearances that don't count as at-bats.
HIT_BASES = {"single": 1, "double": 2, "triple": 3, "home_run": 4}
FREE_PASSES = ("walk", "hit_by_pitch")
NON_AT_BAT_EVENTS = (*FREE_PASSES, "sac_fly")


def batting_lines(movements: DataFrame) -> DataFrame:
    """Compute each batter's counting stats and unrounded averages from the raw rows that ``runner_play`` is built from.

    Each at-bat is attributed to its last runner with no origin base. At-bats without such a runner are skipped.
    """
    is_batter = F.coalesce("originbase", F.lit("")) == ""
    plate_appearances = (
        movements.groupBy("gamepk", "atbatindex")
        .agg(
            F.max(
                F.when(
                    is_batter, F.struct("playindex", "src_seq", "runnerid", "eventtype")
                )
            ).alias("batter"),
            F.count_if("rbi").alias("batted_in"),
        )
        .where(F.col("batter").isNotNull())
    )
    event = F.coalesce("batter.eventtype", F.lit(""))
    bases = F.coalesce(
        *(
            F.when(event == hit_type, num_bases)
            for hit_type, num_bases in HIT_BASES.items()
        ),
        F.lit(0),
    )
    at_bats = F.count_if(~event.isin(*NON_AT_BAT_EVENTS))
    hits = F.count_if(bases > 0)
    return plate_appearances.groupBy("batter.runnerid").agg(
        F.count("*").alias("plate_appearances"),
        at_bats.alias("at_bats"),
        hits.alias("hits"),
        F.sum(bases).alias("total_bases"),
        F.count_if(event == "home_run").alias("home_runs"),
        F.count_if(event == "walk").alias("walks"),
        F.count_if(event == "strikeout").alias("strikeouts"),
        F.sum("batted_in").alias("runs_batted_in"),
        F.try_divide(hits, at_bats).alias("batting_average"),
        (F.count_if(event.isin(*HIT_BASES, *FREE_PASSES)) / F.count("*")).alias(
            "on_base_rate"
        ),
        F.try_divide(F.sum(bases), at_bats).alias("slugging"),
    )
