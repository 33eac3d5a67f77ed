"""Rule text of a prize tier, derived from its label on every write."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lotwise.games import Game


def winning_condition(prize: Column, game: Game) -> Column:
    """The game's rule text for a tier label.

    Labels compare after lower-casing and removing trailing spaces, so
    `First prize ` and `FIRST PRIZE` name the same tier; NULL and unknown
    labels take the game's default text.
    """
    key = F.lower(F.rtrim(prize))
    out = None
    for label, text in game.rules.items():
        out = (F.when(key == F.lit(label), F.lit(text)) if out is None
               else out.when(key == F.lit(label), F.lit(text)))
    return out.otherwise(F.lit(game.default_rule))
