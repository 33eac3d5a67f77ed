"""Game and page-family specifications.

One small record per game replaces per-game copies of the ingest and analysis
code: which page family feeds it, which stored tables it owns, how its prize
tiers are labelled and which rule text each tier carries.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Page families, in the order daily runs process them.
FAMILIES = ("power", "mega", "max3dpro", "max3d")

# The six main balls of the two ball games, as stored.
BALLS = ("ball_1", "ball_2", "ball_3", "ball_4", "ball_5", "ball_6")

# Vietnamese prize labels on ball-game pages and their stored English names.
PRIZE_LABEL_TRANSLATIONS = {
    "Giải Nhất": "First prize",
    "Giải Nhì": "Second prize",
    "Giải Ba": "Third prize",
}

# Header texts that name the prize-table columns on ball-game pages.
HEADER_PRIZE = "Giải thưởng"
HEADER_COUNT = "Số lượng giải"
HEADER_VALUE = "Giá trị giải (đồng)"

# Currency word that may follow a prize value.
CURRENCY_WORD = "đồng"

_B = "ball_1, ball_2, ball_3, ball_4, ball_5, ball_6"


def _one_of(n: int) -> str:
    return f"Match any 1 set of 3 numbers out of {n} sets"


def _two_of(n: int) -> str:
    return f"Match any 2 sets of 3 numbers out of {n} sets"


# Rule texts stored in winning_condition, keyed by the lower-cased label with
# trailing spaces removed.  The spelling of every text is part of the stored
# data and must stay exactly as written here, including "1 sets".
RULES_POWER = {
    "jackpot 1": "Match 6 numbers with the results of ball_1, ball_2, ball_3, ball_4, ball_5, and ball_6",
    "jackpot 2": f"Match 5 numbers among the results of {_B}, and also match with ball_special",
    "first prize": f"Match 5 numbers among the results of {_B}",
    "second prize": f"Match 4 numbers among the results of {_B}",
}
DEFAULT_POWER = f"Match 3 numbers among the results of {_B}"

RULES_MEGA = {
    "jackpot": "Match 6 numbers with the results of ball_1, ball_2, ball_3, ball_4, ball_5, and ball_6",
    "first prize": f"Match 5 numbers among the results of {_B}",
    "second prize": f"Match 4 numbers among the results of {_B}",
}
DEFAULT_MEGA = f"Match 3 numbers among the results of {_B}"

RULES_MAX3D = {
    "special prize": "Match any 1 sets of 3 numbers out of 2 sets",
    "first prize": _one_of(4),
    "second prize": _one_of(6),
}
DEFAULT_MAX3D = _one_of(8)

RULES_MAX3DPLUS = {
    "special prize": "Match 2 sets of 3 numbers in any order",
    "first prize": _two_of(4),
    "second prize": _two_of(6),
    "third prize": _two_of(8),
    "fourth prize": _one_of(20),
    "fifth prize": _one_of(2),
}
DEFAULT_MAX3DPLUS = _one_of(18)

RULES_MAX3DPRO = {
    "special prize": "Match 2 sets of 3 numbers in the correct order",
    "sub - special prize": "Match 2 sets of 3 numbers in the correct order",
    "first prize": _two_of(4),
    "second prize": _two_of(6),
    "third prize": _two_of(8),
    "fourth prize": _one_of(20),
    "fifth prize": _one_of(2),
}
DEFAULT_MAX3DPRO = _one_of(18)


@dataclass(frozen=True)
class Game:
    """What distinguishes one game's tables and pages from another's."""

    name: str
    family: str
    prizes_table: str
    rules: dict = field(hash=False)
    default_rule: str = ""
    draws_table: str | None = None
    top_ball: int | None = None
    has_special: bool = False
    top_tier: str | None = None
    result_width: int = 0
    # For three-digit games: which extracted rows of a page belong to the game.
    first_row: int = 0
    last_row: int | None = None
    # Max 3D+ blanks results 3..5 on its special tier.
    blank_special_results: bool = False

    @property
    def is_ball_game(self) -> bool:
        return self.draws_table is not None



POWER = Game(
    name="power", family="power", draws_table="power_draws", prizes_table="power_prizes",
    rules=RULES_POWER, default_rule=DEFAULT_POWER, top_ball=55, has_special=True,
    top_tier="Jackpot 1",
)
MEGA = Game(
    name="mega", family="mega", draws_table="mega_draws", prizes_table="mega_prizes",
    rules=RULES_MEGA, default_rule=DEFAULT_MEGA, top_ball=45, top_tier="Jackpot",
)
MAX3D = Game(
    name="max3d", family="max3d", prizes_table="max3d_prizes",
    rules=RULES_MAX3D, default_rule=DEFAULT_MAX3D, result_width=8, first_row=0, last_row=4,
)
MAX3DPLUS = Game(
    name="max3dplus", family="max3d", prizes_table="max3dplus_prizes",
    rules=RULES_MAX3DPLUS, default_rule=DEFAULT_MAX3DPLUS, result_width=20, first_row=4,
    blank_special_results=True,
)
MAX3DPRO = Game(
    name="max3dpro", family="max3dpro", prizes_table="max3dpro_prizes",
    rules=RULES_MAX3DPRO, default_rule=DEFAULT_MAX3DPRO, result_width=20,
)

GAMES = {g.name: g for g in (POWER, MEGA, MAX3D, MAX3DPLUS, MAX3DPRO)}

# The stored tables that decide whether a family's draw is complete: a draw is
# missing when any of them lacks its ID.
FAMILY_TABLES = {
    "power": ("power_draws", "power_prizes"),
    "mega": ("mega_draws", "mega_prizes"),
    "max3dpro": ("max3dpro_prizes",),
    "max3d": ("max3d_prizes", "max3dplus_prizes"),
}

# Games loaded from each family's pages.
FAMILY_GAMES = {
    "power": (POWER,),
    "mega": (MEGA,),
    "max3dpro": (MAX3DPRO,),
    "max3d": (MAX3D, MAX3DPLUS),
}
