"""Each query with a plain-SQL statement of its result matches DuckDB on the
shared tables and on the copy with NULLs, repeats and duplicate keys."""

import os

import pytest

from conftest import duck, rows_of
from lotwise.plans import analysis, forecast, history, ingest, patterns, publish

CASES = {
    "enriched_draws": (analysis.enriched_draws, analysis.ENRICHED_DRAWS_SQL),
    "number_frequency": (analysis.number_frequency, analysis.NUMBER_FREQUENCY_SQL),
    "mega_number_frequency": (analysis.mega_number_frequency, analysis.MEGA_NUMBER_FREQUENCY_SQL),
    "position_frequency": (analysis.position_frequency, analysis.POSITION_FREQUENCY_SQL),
    "position_ranking": (analysis.position_ranking, analysis.POSITION_RANKING_SQL),
    "position_frequency_summary": (analysis.position_frequency_summary, analysis.POSITION_FREQUENCY_SUMMARY_SQL),
    "hot_cold_numbers": (analysis.hot_cold_numbers, analysis.HOT_COLD_NUMBERS_SQL),
    "frequency_spiral": (analysis.frequency_spiral, analysis.FREQUENCY_SPIRAL_SQL),
    "gap_frequency": (analysis.gap_frequency, analysis.GAP_FREQUENCY_SQL),
    "sum_summary": (analysis.sum_summary, analysis.SUM_SUMMARY_SQL),
    "sum_box": (analysis.sum_box, analysis.SUM_BOX_SQL),
    "frequency_box": (analysis.frequency_box, analysis.FREQUENCY_BOX_SQL),
    "gap_box": (analysis.gap_box, analysis.GAP_BOX_SQL),
    "total_payout": (analysis.total_payout, analysis.TOTAL_PAYOUT_SQL),
    "mega_total_payout": (analysis.mega_total_payout, analysis.MEGA_TOTAL_PAYOUT_SQL),
    "jackpot_series": (analysis.jackpot_series, analysis.JACKPOT_SERIES_SQL),
    "jackpot_wins": (analysis.jackpot_wins, analysis.JACKPOT_WINS_SQL),
    "jackpot_draws": (analysis.jackpot_draws, analysis.JACKPOT_DRAWS_SQL),
    "jackpot_weekday_counts": (analysis.jackpot_weekday_counts, analysis.JACKPOT_WEEKDAY_COUNTS_SQL),
    "jackpot_number_frequency": (analysis.jackpot_number_frequency, analysis.JACKPOT_NUMBER_FREQUENCY_SQL),
    "jackpot_gap_box": (analysis.jackpot_gap_box, analysis.JACKPOT_GAP_BOX_SQL),
    "jackpot_growth": (analysis.jackpot_growth, analysis.JACKPOT_GROWTH_SQL),
    "mega_jackpot_growth": (analysis.mega_jackpot_growth, analysis.MEGA_JACKPOT_GROWTH_SQL),
    "winning_conditions_power": (analysis.winning_conditions_power, analysis.WINNING_CONDITIONS_POWER_SQL),
    "winning_conditions_mega": (analysis.winning_conditions_mega, analysis.WINNING_CONDITIONS_MEGA_SQL),
    "winning_conditions_max3d": (analysis.winning_conditions_max3d, analysis.WINNING_CONDITIONS_MAX3D_SQL),
    "winning_conditions_max3dplus": (analysis.winning_conditions_max3dplus, analysis.WINNING_CONDITIONS_MAX3DPLUS_SQL),
    "winning_conditions_max3dpro": (analysis.winning_conditions_max3dpro, analysis.WINNING_CONDITIONS_MAX3DPRO_SQL),
    "prize_date_conflicts": (analysis.prize_date_conflicts, analysis.PRIZE_DATE_CONFLICTS_SQL),
    "ball_features": (forecast.ball_features, forecast.BALL_FEATURES_SQL),
    "chronological_split": (forecast.chronological_split, forecast.CHRONOLOGICAL_SPLIT_SQL),
    "validation_split": (forecast.validation_split, forecast.VALIDATION_SPLIT_SQL),
    "latest_draw_ids": (ingest.latest_draw_ids, ingest.LATEST_DRAW_IDS_SQL),
    "number_overdue": (history.number_overdue, history.NUMBER_OVERDUE_SQL),
    "jackpot_rollovers": (history.jackpot_rollovers, history.JACKPOT_ROLLOVERS_SQL),
    "three_digit_result_frequency": (history.three_digit_result_frequency, history.THREE_DIGIT_RESULT_FREQUENCY_SQL),
    "number_combinations": (patterns.number_combinations, patterns.NUMBER_COMBINATIONS_SQL),
    "publish_results": (publish.publish_results, publish.PUBLISH_RESULTS_SQL),
    "missing_draw_ids": (ingest.missing_draw_ids, ingest.MISSING_DRAW_IDS_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, root, folder, name):
    data_dir = os.path.join(root, folder)
    query, sql = CASES[name]
    df = query(spark, data_dir)
    expected, cols = duck(data_dir, sql)
    assert sorted(df.columns) == sorted(cols)
    got = rows_of(df.collect(), df.columns)
    want = rows_of(expected, df.columns)
    assert got == want
