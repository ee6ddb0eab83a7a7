"""Test that the bias and climate norm derived from incrementally updated sums match a full recompute."""

import random
from dataclasses import replace

from frostline.operators import fusion, norms
from frostline.runtime import checkpoint
from frostline.settings import DEFAULT_SETTINGS
from frostline.sources import tables
from tests.building import day, make_daily_facts, values
from tests.comparing import assert_same_rows


def test_incremental_norm_matches_full_recompute_after_missed_or_replayed_changes(
    frame,
):
    settings = replace(DEFAULT_SETTINGS, norm_from_year=1950)
    rng = random.Random(5)
    dates = [
        day(f"{year}-12-27", offset)
        for year in (1950, 2008, 2009, 2019)
        for offset in range(9)
    ]
    keys = [(station, obs_date) for station in "AB" for obs_date in dates]

    def generate_measures():
        measures = {
            name: rng.randint(-300, 300) / 10
            for name in ("temp_mean", "temp_min", "precip_mm")
        }
        return rng.choice([measures, measures | {"temp_min": None}, {}])

    def make_rows(measures_by_key, **common_fields):
        return [
            {"station_id": station, "obs_date": obs_date} | measures | common_fields
            for (station, obs_date), measures in measures_by_key.items()
        ]

    def build_current_facts():
        return frame(tables.DAILY_FACTS, make_rows(state)).filter(
            "temp_mean IS NOT NULL"
        )

    state, change_log, running_sums = (
        {key: generate_measures() for key in keys},
        [],
        norms.define_norm_sums(settings),
    )
    sums_df = running_sums.of(build_current_facts())
    for change_no in range(1, 6):
        changed_keys = rng.sample(keys, 30)
        change_log += make_rows(
            {key: state[key] for key in changed_keys}, change_no=change_no
        )
        state |= {key: generate_measures() for key in changed_keys}
        if change_no in (1, 4, 5):
            sums_df = checkpoint(
                running_sums.revised(
                    sums_df, frame(tables.BACKLOG, change_log), build_current_facts()
                ).drop("is_revised")
            )
            assert_same_rows(
                norms.compute_norm_from_sums(sums_df, settings),
                norms.climate_norm(build_current_facts(), settings),
            )
    assert (
        running_sums.revised(
            sums_df, frame(tables.BACKLOG, change_log), build_current_facts()
        )
        .filter("is_revised")
        .isEmpty()
    )


def test_incremental_bias_drops_month_when_all_its_days_are_deleted(frame):
    running_sums = fusion.define_bias_sums(DEFAULT_SETTINGS)
    original_rows = make_daily_facts("2018-01-30", [1, 2, 4])
    updated_df = frame(tables.BACKLOG, make_daily_facts("2018-01-30", [1, 1.01]))
    changes_df = frame(tables.BACKLOG, original_rows[1:], change_no=1)
    bias_df = fusion.compute_bias_from_sums(
        running_sums.revised(
            running_sums.of(frame(tables.BACKLOG, original_rows)),
            changes_df,
            updated_df,
        ),
        DEFAULT_SETTINGS,
    )
    assert values(bias_df, "month", "temp_mean_bias", "temp_min_bias", "days") == [
        (1, 1.01, 0, 2)
    ]
