"""Test that join_by_exception, which broadcasts only keys with uncommon values, matches a regular join."""

from __future__ import annotations

import pytest

from scorebook.operators.joins import join_by_exception
from scorebook.steps.queries import plays_with_game_type
from tests import bulky_season
from tests.support import assert_same_rows, collect_sorted, run_sql, settings, stages_of

INPUT_ROWS = list(enumerate([1, 1, 2, 3, 4, None]))


@pytest.mark.parametrize(
    ("kinds", "max_keys"),
    [
        ({1: "R", 2: "R", 3: None, None: "S", 9: "W"}, 10),
        ({1: "R", 2: "R", 3: None, None: "S", 9: "W"}, 0),
        ({1: None, 2: None, 3: None, 4: "R"}, 10),
        ({2: "R"}, 10),
        ({}, 10),
    ],
)
def test_join_handles_common_rare_null_and_missing_values(spark, kinds, max_keys):
    input_df = spark.createDataFrame(INPUT_ROWS, "n INT, id BIGINT")
    lookup_df = spark.createDataFrame(list(kinds.items()), "id BIGINT, kind STRING")
    joined_df = join_by_exception(input_df, lookup_df, ["id"], max_keys)
    assert joined_df.columns == ["n", "id", "kind"]
    assert collect_sorted(joined_df) == [
        (n, key, kinds[key]) for n, key in INPUT_ROWS if key in kinds
    ]


def test_key_only_lookup_acts_as_semi_join(spark):
    input_df = spark.createDataFrame(INPUT_ROWS, "n INT, id BIGINT")
    lookup_df = spark.range(3)
    assert (
        collect_sorted(join_by_exception(input_df, lookup_df, ["id"])) == INPUT_ROWS[:3]
    )


def test_game_type_join_avoids_shuffling_plays(spark, tmp_path):
    data_dir = bulky_season.write(tmp_path)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}), stages_of(
        spark
    ) as stages:
        result = plays_with_game_type(spark, data_dir).toArrow()
    assert_same_rows(
        result, run_sql("plays_with_game_type", data_dir).select(result.column_names)
    )
    assert (
        sum(stage.shuffleWriteBytes() for stage in stages)
        < 0.3 * bulky_season.TOTAL_PADDING_BYTES
    )
