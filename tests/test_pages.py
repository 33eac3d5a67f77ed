"""Extraction of hand-written result pages (all values are made up for the tests)."""

from datetime import date, datetime

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lotwise.functions import html as H
from lotwise.functions.html import detail_fragments, listing_first_link
from lotwise.games import CURRENCY_WORD, MAX3D, MAX3DPLUS, MAX3DPRO, MEGA, POWER
from lotwise.operators import pages as P
from lotwise.plans.load import parsed_rows
from lotwise.sources.tables import SCHEMAS

TITLE = '<div class="chitietketqua_title"><h5>Draw <b>#00042</b> date <b>{d}</b></h5></div>'
HEAD = ("<thead><tr><th>Giải thưởng</th><th>Kết quả</th><th>Số lượng giải</th>"
        "<th>Giá trị giải (đồng)</th></tr></thead>")


def power_page(date_text="06/04/2024", balls="<span>01</span><span>05</span><span>12</span><span>22</span>"
               "<span>37</span><span>51</span><i>|</i><span>09</span>", head=HEAD, rows=None):
    rows = rows or (
        "<tr><td>Jackpot 1</td><td>OOOOOO</td><td>0</td><td>30.000.000.000</td></tr>"
        "<tr><td>Gi&#7843;i Ba</td><td>OOO</td><td>12.345</td><td>50.000 đồng</td></tr>"
    )
    return (TITLE.format(d=date_text) + f'<div class="day_so_ket_qua_v2">\n {balls}\n</div>'
            + f'<div class="table-responsive"><table>{head}<tbody>{rows}</tbody></table></div>')


DIGITS = (
    '<div class="chitietketqua_table"><table>'
    "<tr><th>Prize</th><th>Result</th><th>Winners</th><th>Value</th></tr>"
    '<tr><td>Special Prize</td><td><span class="red">007</span><span class="big red">120</span>'
    "<span>999</span></td><td>2</td><td>1.000.000</td></tr>"
    "<tr><td>First prize</td><td>011 222\n333 444</td><td>1.050</td><td>350.000</td></tr>"
    "</table></div>"
)


def log(spark, rows):
    now = datetime(2024, 4, 7, 10, 0, 0)
    data = [(i, fam, did, f"u{i}", ts or now, status, html)
            for i, (fam, did, status, html, ts) in enumerate(rows)]
    return spark.createDataFrame(data, SCHEMAS["detail_pages"])


def test_fragments_of_power_page():
    frag = detail_fragments(power_page())
    assert frag["title_date"] == "06/04/2024"
    assert frag["ball_text"].strip() == "010512223751|09"
    assert frag["prize_rows"][1][0] == "Giải Ba"


def test_fragments_of_three_digit_page():
    rows = detail_fragments(TITLE.format(d="1/2/2024") + DIGITS)["digit_rows"]
    assert rows[0]["red_spans"] == ["007", "120"]
    assert rows[0]["spans"] == ["007", "120", "999"]
    assert rows[1]["spans"] == [] and rows[1]["result_text"].split() == ["011", "222", "333", "444"]


def test_fragments_of_a_large_batch_come_a_few_pages_at_a_time():
    pages = [power_page(balls=f"<span>{k:012d}</span>") for k in range(3 * H.PIECE + 1)] + [None]
    pieces = list(H._detail_fragments_udf.func(iter([pa.array(pages), pa.array([], pa.string())])))
    assert max(map(len, pieces)) <= H.PIECE
    found = [row and row["ball_text"].strip() for piece in pieces for row in piece.to_pylist()]
    assert found == [f"{k:012d}" for k in range(3 * H.PIECE + 1)] + [None]


def test_irregular_markup_gives_the_same_fragments():
    page = power_page() + DIGITS
    assert H._regular_document(page) is not None and H._regular_document(page + "<br/>") is None
    assert detail_fragments(page) == detail_fragments(page + "<br/>")


def test_listing_first_link_not_largest():
    html = "<table><tbody><tr><td><a>\n 00042 </a></td></tr><tr><td><a>00099</a></td></tr></tbody></table>"
    assert listing_first_link(html).strip() == "00042"


def test_power_rows_and_translation(spark):
    classified = P.classify_pages(P.parse_pages(log(spark, [("power", 42, 200, power_page(), None)])))
    chosen = P.newest_valid(P.page_rows(classified, "power"))
    draw = P.draw_rows(chosen, POWER).collect()[0]
    assert draw["draw_date"] == date(2024, 4, 6)
    assert [draw[f"ball_{i}"] for i in range(1, 7)] == ["01", "05", "12", "22", "37", "51"]
    assert draw["ball_special"] == "09"
    prizes = {r["prize"]: (r["number_of_prizes"], r["prize_value"]) for r in P.prize_rows(chosen, POWER).collect()}
    assert prizes == {"Jackpot 1": (0, 30000000000), "Third prize": (12345, 50000)}


def test_columns_found_by_header(spark):
    head = ("<thead><tr><th>Giá trị giải (đồng)</th><th>Giải thưởng</th><th>Số lượng giải</th>"
            "<th>Kết quả</th></tr></thead>")
    rows = "<tr><td>10.000</td><td>Giải Nhất</td><td>3</td><td>OOO</td></tr>"
    classified = P.classify_pages(P.parse_pages(log(spark, [("mega", 5, 200, power_page(
        balls="<span>01</span><span>02</span><span>03</span><span>04</span><span>05</span><span>06</span>",
        head=head, rows=rows), None)])))
    chosen = P.newest_valid(P.page_rows(classified, "mega"))
    r = P.prize_rows(chosen, MEGA).collect()[0]
    assert (r["prize"], r["number_of_prizes"], r["prize_value"]) == ("First prize", 3, 10000)


@pytest.mark.parametrize("family,html,status,reason", [
    ("power", None, 200, "fetch_failed"),
    ("power", power_page(), 503, "fetch_failed"),
    ("power", power_page(), None, "fetch_failed"),
    ("power", power_page(date_text="31/02/2024"), 200, "bad_date"),
    ("power", power_page(date_text="12/13/2025"), 200, "bad_date"),
    ("power", power_page(balls="<span>01</span> <span>05</span><span>12</span><span>22</span>"
                         "<span>37</span><span>51</span><i>|</i><span>09</span>"), 200, "bad_balls"),
    ("power", power_page(balls="<span>010512223751</span><i>|</i><span>09</span><i>|</i><span>00</span>"), 200, "bad_balls"),
    ("power", power_page(rows="<tr><td>Jackpot 1</td><td>O</td><td>n/a</td><td>1.000</td></tr>"), 200, "bad_prizes"),
    ("max3d", TITLE.format(d="1/2/2024") + DIGITS.replace("011 222", " ".join(["123"] * 19) + " 011 222"), 200, "bad_prizes"),
    ("max3dpro", TITLE.format(d="1/2/2024") + DIGITS, 200, None),
])
def test_reasons(spark, family, html, status, reason):
    classified = P.classify_pages(P.parse_pages(log(spark, [(family, 1, status, html, None)])))
    assert classified.collect()[0]["reason"] == reason


def test_last_ball_container_is_used(spark):
    balls = ('<span>09</span><span>10</span></div><div class="day_so_ket_qua_v2">'
             "<span>01</span><span>02</span><span>03</span><span>04</span><span>05</span><span>06</span>")
    html = power_page(balls=balls).replace('<div class="day_so_ket_qua_v2">\n <span>09',
                                           '<div class="prev"><div class="day_so_ket_qua_v2"><span>09')
    classified = P.classify_pages(P.parse_pages(log(spark, [("mega", 3, 200, html, None)])))
    chosen = P.newest_valid(P.page_rows(classified, "mega"))
    assert P.draw_rows(chosen, MEGA).collect()[0]["ball_1"] == "01"


def test_newest_valid_fetch_wins(spark):
    early, late = datetime(2024, 4, 7, 9), datetime(2024, 4, 7, 10)
    prelim = power_page(rows="<tr><td>Jackpot 1</td><td>O</td><td>0</td><td>1.000</td></tr>")
    final = power_page(rows="<tr><td>Jackpot 1</td><td>O</td><td>1</td><td>1.000</td></tr>")
    rows = [("power", 42, 200, prelim, early), ("power", 42, 200, final, late), ("power", 42, 503, final, late)]
    classified = P.classify_pages(P.parse_pages(log(spark, rows)))
    chosen = P.newest_valid(P.page_rows(classified, "power"))
    assert P.prize_rows(chosen, POWER).collect()[0]["number_of_prizes"] == 1


def test_three_digit_games_split_and_blank(spark):
    rows = "".join(
        f"<tr><td>{label}</td><td>{spans}</td><td>1</td><td>1.000</td></tr>"
        for label, spans in [("Special Prize", "<span>001</span><span>002</span>")]
        + [(f"T{i}", "<span>003</span>") for i in range(3)]
        + [("Special Prize", "".join(f"<span>{n:03d}</span>" for n in range(6)))]
    )
    html = (TITLE.format(d="1/2/2024") + '<div class="chitietketqua_table"><table>'
            "<tr><th>h</th></tr>" + rows.replace("<tr><td>Special Prize</td><td><span>000",
                                               '<tr><th colspan="4">Max 3D+</th></tr><tr><td>Special Prize</td><td><span>000')
            + "</table></div>")
    classified = P.classify_pages(P.parse_pages(log(spark, [("max3d", 9, 200, html, None)])))
    chosen = P.newest_valid(P.page_rows(classified, "max3d"))
    assert P.prize_rows(chosen, MAX3D).count() == 4
    plus = P.prize_rows(chosen, MAX3DPLUS).collect()
    assert len(plus) == 1
    got = [plus[0][f"result_{i}"] for i in range(1, 8)]
    assert got == ["000", "001", "", "", "", "005", ""]
    pro = P.prize_rows(P.newest_valid(P.page_rows(P.classify_pages(P.parse_pages(
        log(spark, [("max3dpro", 1, 200, TITLE.format(d="1/2/2024") + DIGITS, None)]))), "max3dpro")), MAX3DPRO)
    first = pro.filter(F.col("prize") == "Special Prize").collect()[0]
    assert (first["result_1"], first["result_2"], first["result_3"]) == ("007", "120", "")


def test_each_amount_is_cleaned_once(spark):
    rows = parsed_rows(log(spark, [("power", 42, 200, power_page(), None)]))
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count(f" {CURRENCY_WORD},") == 6   # counts and values of three kinds of pages
