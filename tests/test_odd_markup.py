"""End-to-end job tests for HTML edge cases. All pages are synthetic."""

from panelsmith.jobs import kr, us
from panelsmith.plans.kr import kr_company_names
from panelsmith.sources.releases import Output
from tests.landed import RUN_1, html_table, land_tables
from tests.support import assert_rows, collect_sorted_rows


def test_markup_inside_quoted_attributes_is_treated_as_text(spark, tmp_path):
    tooltip = '<p title="<table><tr><td>x</td></tr></table>">'
    link = '<table><tr><td class=ctg><a title="<!--" href="?code=000123">Co</a></td></tr></table>'
    data = land_tables(
        tmp_path,
        symbol_pages=[(1, RUN_1, 200, tooltip + html_table(["Symbol"], ["A"]))],
        listing_pages=[(1, RUN_1, 1, 200, link)],
        profile_pages=[
            ("K", RUN_1, 200, '<meta content="<title>x"><title>Real : s</title>')
        ],
    )
    assert collect_sorted_rows(us.us_universe(spark, data), "ticker") == [("A",)]
    members_df = kr.kr_listing_members(spark, data)
    assert collect_sorted_rows(members_df, "ticker", "company_name") == [
        ("000123", "Co")
    ]
    assert collect_sorted_rows(kr_company_names(spark, data), "company_name") == [
        ("Real",)
    ]


def test_handles_unusual_attributes_empty_thead_and_large_colspans(spark, tmp_path):
    tables = {
        "hidden": '<tr><td>1<span title="PER < 10" style="display:none">9</span></td>',
        "comment": '<tr><td title="<!--">1</td>',
        "empty head": "<thead></thead><tr><th>1</th>",
        "wide": "<tr><td colspan=70000>span<td>last",
        "absurd": "<tr><td colspan=99999999999>x",
    }
    pages = [
        (name, RUN_1, 200, f"<table>{rows}</table>") for name, rows in tables.items()
    ]
    out = str(tmp_path / "out")
    cells = kr.html_table_cells(spark, land_tables(tmp_path, summary_pages=pages), out)
    assert (
        cells.where("cell_text = 'span'").select("col_no").distinct().count() == 70_000
    )
    assert_rows(
        cells.where("cell_text != 'span'").select(
            "ticker", "col_no", "headers", "cell_text"
        ),
        [(name, 0, [], "1") for name in list(tables)[:3]]
        + [("wide", 70_000, [], "last")],
    )
    assert collect_sorted_rows(Output(spark, out).latest().read("unreadable")) == [
        ("absurd", RUN_1)
    ]
