"""History questions on small tables that the tests make up."""

from datetime import date, timedelta

import numpy as np
import pytest

from lotwise.games import POWER
from lotwise.plans import analysis, history, patterns
from lotwise.sources.tables import SCHEMAS, STORED_TABLES, empty_table


@pytest.fixture
def folder(spark, tmp_path):
    """Writes named tables of made-up rows, and empty ones for all others."""
    def write(**tables):
        for name in (*STORED_TABLES, "detail_pages", "listing_pages"):
            rows = tables.get(name)
            df = spark.createDataFrame(rows, SCHEMAS[name]) if rows else empty_table(spark, name)
            df.write.parquet(str(tmp_path / f"{name}.parquet"))
        return str(tmp_path)
    return write


def draw(id, *balls, special="07"):
    return (id, date(2024, 1, 1) + timedelta(id), *(f"{b:02d}" if b else None for b in balls), special)


def test_overdue_and_rollovers(spark, folder):
    jackpot = lambda id, value, winners: ("Jackpot 1", winners, value, id, None, None)
    path = folder(
        power_draws=[draw(1, 9, 2, 3, 4, 5, 6), draw(2, 1, 2, 3, 4, 5, 6), draw(5, None, 2, 3, 4, 5, 6)],
        power_prizes=[jackpot(1, 30, 0), jackpot(2, 33, 0), jackpot(4, 40, 1), jackpot(5, 30, 0)],
    )
    overdue = {r["number"]: (r["last_draw_id"], r["draws_since"]) for r in history.number_overdue(spark, path).collect()}
    assert overdue[9] == (1, 2) and overdue[1] == (2, 1) and overdue[2] == (5, 0)
    runs = sorted(tuple(r) for r in history.jackpot_rollovers(spark, path).collect())
    assert runs == [(1, 1, 4, 3, 30, 40, True), (2, 5, 5, 1, 30, 30, False)]


def test_a_single_draw_is_as_uneven_as_can_be(spark, folder):
    path = folder(power_draws=[draw(1, 1, 2, 3, 4, 5, 6), draw(2, 1, 1, 3, 4, 5, 6), draw(3, 1, 2, 3, 4, 5, 60)])
    (row,) = history.number_uniformity(spark, path).collect()
    assert (row["game"], row["n_draws"], row["is_uniform"]) == ("power", 1, True)
    assert row["chi_square"] == pytest.approx(54) and row["p_value"] == pytest.approx(0.4738, abs=1e-3)


def test_backtest_only_looks_back(spark, folder, monkeypatch):
    rng = np.random.default_rng(2)
    draws = [draw(k, *sorted(rng.choice(np.arange(1, 12), 6, replace=False).tolist()), special="08") for k in range(1, 40)]
    path = folder(power_draws=draws, power_prizes=[("first PRIZE ", 0, 5, k, None, None) for k in range(1, 40)])
    expected, seen = {}, {}
    for id, _, *balls, special in draws:
        balls = [int(b) for b in balls]
        for kind, sign in (("hot", -1), ("cold", 1)):
            ticket = sorted(sorted(seen, key=lambda n: (sign * seen[n], n))[:6])
            matched = len(set(ticket) & set(balls))
            prize = {6: "Jackpot 1", 5: "Jackpot 2" if 8 in ticket else "First prize", 4: "Second prize", 3: "Third prize"}.get(matched)
            value = 0 if prize is None else 5 if prize == "First prize" else None
            if id > 1:
                expected[id, kind] = (ticket, matched, prize, value)
        for b in balls:
            seen[b] = seen.get(b, 0) + 1
    for replayed in (7, 20_000):
        monkeypatch.setattr(history, "REPLAYED", replayed)
        found = {(r["draw_id"], r["kind"]): tuple(r)[2:] for r in history.hot_cold_backtest(spark, path).collect()}
        assert found == expected


def test_returning_numbers(spark, folder):
    """Against a plain loop over pairs of draws; draws that do not count take no place."""
    import random

    pick = random.Random(2)
    balls = [sorted(pick.sample(range(1, 13), 6)) for _ in range(40)]
    rows = [draw(3 * k, *b) for k, b in enumerate(balls, 1)] + [draw(4, 1, 1, 2, 3, 4, 5), draw(7, 1, 2, 3, 4, 5, 56)]
    found = {r["lag"]: r for r in patterns.draw_independence(spark, folder(power_draws=rows)).collect()}
    assert sorted(found) == list(range(1, 31))
    for lag, r in found.items():
        pairs = list(zip(balls, balls[lag:]))
        assert (r["n_pairs"], r["repeats"]) == (len(pairs), sum(len(set(a) & set(b)) for a, b in pairs))
    same = spark.createDataFrame([draw(1, *balls[0]), draw(2, *balls[0])], SCHEMAS["power_draws"])
    two = patterns._returns(same, POWER).collect()
    assert [(r["lag"], r["repeats"], round(r["z"], 9)) for r in two] == [(1, 6, round(54 ** 0.5, 9))]


SIX = "Match 6 numbers with the results of ball_1, ball_2, ball_3, ball_4, ball_5, and ball_6"
OF_SIX = "numbers among the results of ball_1, ball_2, ball_3, ball_4, ball_5, ball_6"
RULES = {
    "power": {
        "Jackpot 1": SIX, "JACKPOT 2 ": f"Match 5 {OF_SIX}, and also match with ball_special", "First prize": f"Match 5 {OF_SIX}",
        "Second prize": f"Match 4 {OF_SIX}", "Third prize": f"Match 3 {OF_SIX}", None: f"Match 3 {OF_SIX}",
    },
    "mega": {"Jackpot": SIX, "First prize": f"Match 5 {OF_SIX}", "Second prize": f"Match 4 {OF_SIX}", "Third prize": f"Match 3 {OF_SIX}"},
    "max3d": {
        "Special Prize": "Match any 1 sets of 3 numbers out of 2 sets", "First prize": "Match any 1 set of 3 numbers out of 4 sets",
        "Second prize": "Match any 1 set of 3 numbers out of 6 sets", "Third prize": "Match any 1 set of 3 numbers out of 8 sets",
    },
    "max3dplus": {
        "Special Prize": "Match 2 sets of 3 numbers in any order", "First prize": "Match any 2 sets of 3 numbers out of 4 sets",
        "Second prize": "Match any 2 sets of 3 numbers out of 6 sets", "Third prize": "Match any 2 sets of 3 numbers out of 8 sets",
        "Fourth prize": "Match any 1 set of 3 numbers out of 20 sets", "Fifth prize": "Match any 1 set of 3 numbers out of 2 sets",
        "Sixth prize": "Match any 1 set of 3 numbers out of 18 sets",
    },
    "max3dpro": {
        "Special Prize": "Match 2 sets of 3 numbers in the correct order", "Sub - Special Prize": "Match 2 sets of 3 numbers in the correct order",
        "First prize": "Match any 2 sets of 3 numbers out of 4 sets", "Fourth prize": "Match any 1 set of 3 numbers out of 20 sets",
        "Sixth prize": "Match any 1 set of 3 numbers out of 18 sets",
    },
}


def test_rule_texts(spark, folder):
    def row(table, label):
        return tuple({"prize": label, "draw_id": 1, "winning_condition": "old"}.get(f.name) for f in SCHEMAS[table].fields)

    path = folder(**{f"{game}_prizes": [row(f"{game}_prizes", label) for label in rules] for game, rules in RULES.items()})
    for game, rules in RULES.items():
        found = getattr(analysis, f"winning_conditions_{game}")(spark, path).collect()
        assert {r["prize"]: r["winning_condition"] for r in found} == rules


def test_a_quick_look(spark, folder):
    path = folder(power_draws=[draw(k, k, 11, 12, 13, 14, 15, special=None) for k in range(9, 0, -1)])
    first = analysis.first_draws(spark, path).collect()
    assert [r["draw_id"] for r in sorted(first, key=lambda r: r["draw_id"])] == list(range(1, len(first) + 1)) and first
    profile = {r["column"]: (r["type"], r["non_null"], r["n_rows"]) for r in analysis.table_profile(spark, path).collect()}
    assert profile["draw_id"] == ("bigint", 9, 9) and profile["ball_special"] == ("string", 0, 9)
