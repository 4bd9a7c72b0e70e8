"""Workbook ingest on a small hand-written `.xlsx` file (values made up for the test)."""

from __future__ import annotations

import io
import zipfile

import pytest

from gridpanel.sources import workbooks
from gridpanel.sources.workbooks import GENERATION_SHEET, ingest_workbooks, read_cells

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG = "http://schemas.openxmlformats.org/package/2006/relationships"


def write_xlsx(path, rows, strings):
    """rows: {row: [(column letter, kind, value)]}; kind 's' (shared), 'n' or 'inline'."""
    def cell(r, col, kind, value):
        ref = f"{col}{r}"
        if kind == "s":
            return f'<c r="{ref}" t="s"><v>{value}</v></c>'
        if kind == "inline":
            return f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{value}</t></is></c>'
        return f'<c r="{ref}"><v>{value}</v></c>'
    body = "".join(f'<row r="{r}">' + "".join(cell(r, *c) for c in cells) + "</row>"
                   for r, cells in sorted(rows.items()))
    sst = "".join(f"<si><t>{s}</t></si>" for s in strings)
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("[Content_Types].xml", '<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types"/>')
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{REL}"><sheets>'
                   f'<sheet name="Notes" sheetId="1" r:id="rId1"/>'
                   f'<sheet name="{GENERATION_SHEET}" sheetId="2" r:id="rId2"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="{PKG}">'
                   f'<Relationship Id="rId1" Type="{REL}/worksheet" Target="worksheets/sheet1.xml"/>'
                   f'<Relationship Id="rId2" Type="{REL}/worksheet" Target="worksheets/sheet2.xml"/>'
                   '</Relationships>')
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{MAIN}">{sst}</sst>')
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="{MAIN}"><sheetData/></worksheet>')
        z.writestr("xl/worksheets/sheet2.xml", f'<worksheet xmlns="{MAIN}"><sheetData>{body}</sheetData></worksheet>')


def test_ingest_reads_header_row_and_mixed_cells(spark, tmp_path):
    strings = ["Plant Id", "Plant\nState", "AER\nFuel Type Code", "Netgen\nJanuary", "NETGEN_FEB",
               "Net Generation\n(Megawatthours)", "TX", "NG", "Fuel Use\nJanuary"]
    rows = {1: [("A", "inline", "Title line")],
            6: [("A", "s", 0), ("B", "s", 1), ("C", "s", 2), ("D", "s", 3), ("E", "s", 4),
                ("F", "s", 5), ("G", "s", 8)],
            7: [("A", "n", 101), ("B", "s", 6), ("C", "s", 7), ("D", "inline", " 12.5"),
                ("E", "inline", "."), ("F", "n", 12.5), ("G", "n", 99)],
            8: [("A", "n", 102), ("C", "inline", "WND"), ("D", "n", 3)]}
    folder = tmp_path / "books"
    folder.mkdir()
    write_xlsx(str(folder / "gen_2015_000.xlsx"), rows, strings)
    layouts = spark.createDataFrame([(2015, 6, 1, "Plant Id")],
                                    "report_year int, header_row int, position int, raw_header string")
    assert read_cells(spark, str(folder / "*.xlsx")).count() == 1 + 7 + 7 + 3
    lines = {r.sheet_row: r for r in ingest_workbooks(spark, str(folder / "*.xlsx"), layouts).collect()}
    assert set(lines) == {7, 8}
    a = lines[7]
    assert (a.source_file, a.report_year, a.plant_id, a.plant_state, a.aer_fuel_code) == \
        ("gen_2015_000.xlsx", 2015, 101, "TX", "NG")
    assert (a.netgen_jan, a.netgen_feb, a.netgen_mar, a.net_generation_mwh) == (" 12.5", ".", None, 12.5)
    b = lines[8]
    assert b.plant_state is None and b.aer_fuel_code == "WND" and b.netgen_jan == "3"
    assert ingest_workbooks(spark, str(folder / "*.xlsx"), layouts, first_year=2016).count() == 0
    assert ingest_workbooks(spark, str(folder / "*.xlsx"), layouts, first_year=2001, last_year=2015).count() == 2
    # A damaged workbook of another year is listed, but not read.
    (folder / "gen_2017_[a].xlsx").write_bytes(b"not a workbook")
    assert ingest_workbooks(spark, str(folder / "*.xlsx"), layouts, last_year=2015).count() == 2
    with pytest.raises(Exception, match="no sheet layout for gen_2017"):
        ingest_workbooks(spark, str(folder / "*.xlsx"), layouts).collect()


def test_two_columns_for_one_field_fail(spark, tmp_path):
    write_xlsx(str(tmp_path / "gen_2015.xlsx"), {6: [("A", "s", 0), ("B", "s", 1)], 7: [("A", "n", 1)]}, ["State", "Plant State"])
    layouts = spark.createDataFrame([(2015, 6)], "report_year int, header_row int")
    with pytest.raises(Exception, match="two columns for one field"):
        ingest_workbooks(spark, str(tmp_path / "*.xlsx"), layouts).collect()


@pytest.mark.parametrize("prefix, note", [("", ""), ("x:", ""), ("", "<!-- a row ends with </row> -->")])
def test_sheet_is_parsed_some_rows_at_a_time(monkeypatch, prefix, note):
    monkeypatch.setattr(workbooks, "_BLOCK_BYTES", 100)
    p, name = prefix, f"xmlns:{prefix[:-1]}" if prefix else "xmlns"
    rows = "".join(f'<{p}row r="{r}"><{p}c r="AB{r}"><{p}v>{r}</{p}v></{p}c>{note}</{p}row>' for r in range(1, 51))
    sheet = f'<{p}worksheet {name}="{MAIN}"><{p}cols/><{p}sheetData>{rows}</{p}sheetData><{p}pageMargins/></{p}worksheet>'
    parts = [[c.get("r") for c in part.iter(f"{{{MAIN}}}c")] for part in workbooks._sheet_parts(io.BytesIO(sheet.encode()))]
    assert sum(parts, []) == [f"AB{r}" for r in range(1, 51)]
    assert note or max(map(len, parts)) <= 5
