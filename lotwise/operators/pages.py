"""Turn fetched pages into typed draw and prize rows, or into rejects.

A fetch log holds every attempt to read a page: failures, preliminary pages,
reloads and exact copies of the same fetch.  The functions here

* parse each page once (one Arrow pass, `lotwise.functions.html`),
* give each fetch the first reason it cannot be loaded, or none,
* pick for each draw the newest valid fetch, and
* cut that page into draw and prize rows with column expressions.

The newest-fetch choice is a `max_by` aggregate, so Spark combines it on the
map side: a draw fetched a million times still sends one row per partition to
the shuffle, which keeps a hot draw from piling up in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise.functions.html import first_link_text, page_fragments
from lotwise.functions.text import clean_amount, day_month_year, is_digits, strip
from lotwise.games import (
    FAMILIES, HEADER_COUNT, HEADER_PRIZE, HEADER_VALUE, PRIZE_LABEL_TRANSLATIONS, Game,
)

REASONS = ("fetch_failed", "bad_date", "bad_balls", "bad_prizes")
MAX_RESULTS = 20


def parse_pages(pages: DataFrame) -> DataFrame:
    """Add `fetch_ok` and the raw fragment struct `frag` to a detail-page log.

    Failed fetches are not parsed: the UDF receives NULL for them.
    """
    ok = (F.col("http_status") == 200) & F.col("html").isNotNull()
    return (
        pages.withColumn("fetch_ok", F.coalesce(ok, F.lit(False)))
        .withColumn("frag", page_fragments(F.when(F.col("fetch_ok"), F.col("html"))))
    )


def _header_index(headers: Column, name: str) -> Column:
    return F.array_position(headers, F.lit(name)).cast("int")


def _cell(cells: Column, index: Column) -> Column:
    return F.when(index > 0, F.try_element_at(cells, index))


def translate_label(label: Column) -> Column:
    """Stored English name of a Vietnamese tier label; other labels pass through."""
    out = label
    for vi, en in reversed(list(PRIZE_LABEL_TRANSLATIONS.items())):
        out = F.when(label == F.lit(vi), F.lit(en)).otherwise(out)
    return out


def _ball_prize_rows(frag: Column, headers: Column) -> Column:
    """Prize-table rows of a ball-game page, columns found by header text."""
    return F.transform(
        F.coalesce(frag["prize_rows"], F.array().cast("array<array<string>>")),
        lambda cells, pos: F.struct(
            pos.alias("row_pos"),
            strip(_cell(cells, _header_index(headers, HEADER_PRIZE))).alias("label"),
            clean_amount(_cell(cells, _header_index(headers, HEADER_COUNT))).alias("count_text"),
            clean_amount(_cell(cells, _header_index(headers, HEADER_VALUE))).alias("value_text"),
            F.array().cast("array<string>").alias("results"),
        ),
    )


def _ball_prizes_ok(frag: Column, headers: Column) -> Column:
    has_headers = (
        F.array_contains(headers, HEADER_PRIZE)
        & F.array_contains(headers, HEADER_COUNT)
        & F.array_contains(headers, HEADER_VALUE)
    )
    return F.coalesce(frag["has_prize_table"], F.lit(False)) & has_headers


def _digit_results(row: Column, red_only: bool) -> Column:
    if red_only:
        return F.coalesce(row["red_spans"], F.array().cast("array<string>"))
    split = F.filter(
        F.split(strip(F.coalesce(row["result_text"], F.lit(""))), r"(?U)\s+"),
        lambda t: t != F.lit(""),
    )
    return F.when(F.size(row["spans"]) > 0, row["spans"]).otherwise(split)


def _digit_rows(frag: Column, red_only: bool) -> Column:
    """Kept rows of a three-digit page: label, amounts and result list."""
    return F.transform(
        F.coalesce(frag["digit_rows"], F.array().cast(
            "array<struct<cells:array<string>,result_text:string,spans:array<string>,red_spans:array<string>>>"
        )),
        lambda r, pos: F.struct(
            pos.alias("row_pos"),
            F.try_element_at(r["cells"], F.lit(1)).alias("label"),
            clean_amount(F.try_element_at(r["cells"], F.lit(3))).alias("count_text"),
            clean_amount(F.try_element_at(r["cells"], F.lit(4))).alias("value_text"),
            _digit_results(r, red_only).alias("results"),
        ),
    )


def _balls_ok(family: Column, ball_text: Column) -> Column:
    """Power: twelve digits, a bar and two digits.  Mega: twelve digits."""
    return F.when(family == "power", ball_text.rlike(r"^[0-9]{12}\|[0-9]{2}$")).otherwise(
        ball_text.rlike(r"^[0-9]{12}$")
    )


def classify_pages(parsed: DataFrame) -> DataFrame:
    """Add `draw_date`, `ball_text`, `tiers` and `reason` (NULL for a loadable page).

    Reasons, the first that applies: `fetch_failed`, `bad_date`, `bad_balls`
    (ball games), `bad_prizes`.
    """
    frag, family, headers, rows = (F.col(c) for c in ("frag", "family", "headers", "tiers"))
    ball_game = family.isin("power", "mega")
    # What is used more than once has a column, so that each text is cleaned once.
    cleaned = parsed.withColumns({
        "draw_date": day_month_year(frag["title_date"]),
        "ball_text": strip(frag["ball_text"]),
        "headers": F.transform(F.coalesce(frag["prize_headers"], F.array().cast("array<string>")), strip),
    }).withColumn(
        "tiers",
        F.when(ball_game, _ball_prize_rows(frag, headers))
        .when(family == "max3dpro", _digit_rows(frag, True))
        .otherwise(_digit_rows(frag, False)),
    )
    balls_ok = F.coalesce(_balls_ok(family, F.col("ball_text")), F.lit(False))
    amounts_ok = F.forall(rows, lambda r: is_digits(r["count_text"]) & is_digits(r["value_text"]))
    results_ok = (F.size(rows) > 0) & F.forall(rows, lambda r: F.size(r["results"]) <= MAX_RESULTS)
    prizes_ok = amounts_ok & F.when(ball_game, _ball_prizes_ok(frag, headers)).otherwise(results_ok)
    reason = (
        F.when(~F.col("fetch_ok"), F.lit("fetch_failed"))
        .when(F.col("draw_date").isNull(), F.lit("bad_date"))
        .when(ball_game & ~balls_ok, F.lit("bad_balls"))
        .when(~F.coalesce(prizes_ok, F.lit(False)), F.lit("bad_prizes"))
    )
    return cleaned.withColumn("reason", reason).drop("headers")


def page_rejects(classified: DataFrame) -> DataFrame:
    """One row per rejected fetch: fetch_id, family, draw_id, reason.

    Exact copies of a fetch share its ID and collapse to one row.
    """
    return (
        classified.filter(F.col("reason").isNotNull())
        .groupBy("fetch_id")
        .agg(
            F.first("family").alias("family"),
            F.first("draw_id").alias("draw_id"),
            F.first("reason").alias("reason"),
        )
    )


def page_rows(classified: DataFrame, family: str) -> DataFrame:
    """Content of each valid page of one family.

    Columns: family, draw_id, fetch_id, fetched_at and those of `page_content`.
    """
    valid = classified.filter((F.col("family") == family) & F.col("reason").isNull())
    return valid.select("family", "draw_id", "fetch_id", "fetched_at", page_content(family).alias("content")).select(
        "family", "draw_id", "fetch_id", "fetched_at", "content.*"
    )


def page_content(family: str) -> Column:
    """Struct with what a classified page of `family` says.

    Fields: draw_date, balls (array of six two-digit texts), ball_special,
    prizes (array of row_pos, prize, number_of_prizes, prize_value, results).
    Amounts stay text until `prize_rows` gives them their column's type.
    """
    if family in ("power", "mega"):
        digits = F.regexp_extract(F.col("ball_text"), r"^([0-9]{12})", 1)
        balls = F.array(*[F.substring(digits, 2 * i + 1, 2) for i in range(6)])
        special = (
            F.regexp_extract(F.col("ball_text"), r"\|([0-9]{2})$", 1) if family == "power"
            else F.lit(None).cast("string")
        )
    else:
        balls = F.lit(None).cast("array<string>")
        special = F.lit(None).cast("string")
    prizes = F.transform("tiers", lambda r: F.struct(
        r["row_pos"].alias("row_pos"),
        (translate_label(r["label"]) if family in ("power", "mega") else r["label"]).alias("prize"),
        r["count_text"].alias("number_of_prizes"),
        r["value_text"].alias("prize_value"),
        r["results"].alias("results"),
    ))
    return F.struct("draw_date", balls.alias("balls"), special.alias("ball_special"), prizes.alias("prizes"))


def any_content() -> Column:
    """`page_content` of a classified page of whatever family."""
    content = F.lit(None)
    for family in FAMILIES:
        content = F.when(F.col("family") == family, page_content(family)).otherwise(content)
    return content


def whole_number(digits: Column, kind: str) -> Column:
    """A text of digits as a number; one that `kind` can't hold stops the job."""
    number = digits.try_cast(kind)
    return F.when(number.isNull() & digits.isNotNull(), F.raise_error(F.concat(digits, F.lit(f" does not fit {kind}")))).otherwise(number)


def newest_valid(rows: DataFrame) -> DataFrame:
    """For each (family, draw_id), the row of the valid fetch with the greatest
    (fetched_at, fetch_id).  Partial aggregation keeps hot draws cheap."""
    payload = [c for c in rows.columns if c not in ("family", "draw_id")]
    best = F.max_by(F.struct(*payload), F.struct("fetched_at", "fetch_id"))
    return rows.groupBy("family", "draw_id").agg(best.alias("p")).select("family", "draw_id", "p.*")


def draw_rows(chosen: DataFrame, game: Game, *more: str) -> DataFrame:
    """Draw rows of a ball game from chosen pages, with the columns `more`."""
    cols = [F.col("draw_id"), F.col("draw_date")] + [
        F.col("balls")[i].alias(f"ball_{i + 1}") for i in range(6)
    ]
    if game.has_special:
        cols.append(F.col("ball_special"))
    return chosen.select(*cols, *more)


def prize_rows(chosen: DataFrame, game: Game, *more: str) -> DataFrame:
    """Prize-tier rows of `game` from chosen pages, with `row_pos` and the columns `more`.

    Three-digit games keep their share of each page's rows, right-pad the
    results with empty strings and, for Max 3D+, blank results 3..5 of the
    special tier.
    """
    rows = chosen.select("draw_id", "draw_date", *more, F.explode("prizes").alias("p")).select(
        "draw_id", "draw_date", *more, "p.*"
    )
    rows = rows.withColumn("number_of_prizes", whole_number(F.col("number_of_prizes"), "int"))
    rows = rows.withColumn("prize_value", whole_number(F.col("prize_value"), "bigint"))
    if not game.is_ball_game:
        rows = rows.filter(F.col("row_pos") >= game.first_row)
        if game.last_row is not None:
            rows = rows.filter(F.col("row_pos") < game.last_row)
        results = F.slice(F.col("results"), 1, game.result_width)
        cols = []
        for i in range(game.result_width):
            value = F.coalesce(F.get(results, i), F.lit(""))
            if game.blank_special_results and i in (2, 3, 4):
                value = F.when(F.col("prize") == "Special Prize", F.lit("")).otherwise(value)
            cols.append(value.alias(f"result_{i + 1}"))
        rows = rows.select("draw_id", "draw_date", "row_pos", "prize", "number_of_prizes", "prize_value", *cols, *more)
    else:
        rows = rows.select("draw_id", "draw_date", "row_pos", "prize", "number_of_prizes", "prize_value", *more)
    return rows


def listing_ids(listings: DataFrame) -> DataFrame:
    """(family, fetched_at, latest): the latest draw ID that each listing page announces.

    A page counts when its status is 200 and its first table body has a link
    whose trimmed text is an integer; that first link, not the largest, is
    the page's latest ID.
    """
    ok = (F.col("http_status") == 200) & F.col("html").isNotNull()
    text = strip(first_link_text(F.when(ok, F.col("html"))))
    latest = F.when(text.rlike(r"^[+-]?[0-9]+$"), text.try_cast("bigint"))
    return listings.select("family", "fetched_at", latest.alias("latest")).filter(F.col("latest").isNotNull())


def listing_latest_ids(listings: DataFrame) -> DataFrame:
    """Latest published draw ID per family: the largest over its listing pages."""
    return listing_ids(listings).groupBy("family").agg(F.max("latest").alias("latest_draw_id"))
