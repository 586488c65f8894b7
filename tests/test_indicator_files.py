"""Raw workbook files and consolidated indicator files; every workbook here is made up for the test."""

import io
import zipfile

import pytest

from gridwright.plans import indicator_files
from gridwright.plans.warehouse import Warehouse
from gridwright.sources.xlsx import BROKEN, read_workbooks, sheet_cells

SPACE = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'


def workbook(sheets, strings=()):
    """sheets: (name, rows as XML) in tab order; the parts inside the file run the other way."""
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as z:
        for i, (_, rows) in reversed([*enumerate(sheets)]):
            z.writestr(f"xl/worksheets/s{i}.xml", f"<worksheet {SPACE}><sheetData>{rows}</sheetData></worksheet>")
        z.writestr("xl/workbook.xml", f"<workbook {SPACE}><sheets>" + "".join(f'<sheet name="{n}" r:id="r{i}"/>' for i, (n, _) in enumerate(sheets)) + "</sheets></workbook>")
        z.writestr("xl/_rels/workbook.xml.rels", "<Relationships>" + "".join(f'<Relationship Id="r{i}" Target="worksheets/s{i}.xml"/>' for i in range(len(sheets))) + "</Relationships>")
        if strings:
            z.writestr("xl/sharedStrings.xml", f"<sst {SPACE}>" + "".join(f"<si>{s}</si>" for s in strings) + "</sst>")
    return out.getvalue()


ROWS = ('<row r="1"><c r="B1" t="s"><v>0</v></c><c r="C1" t="inlineStr"><is><r><t>Ja</t></r><r><t>pan </t></r></is></c><c r="AB1" t="s"><v>1</v></c></row>'
        '<row r="3"><c r="A3" t="s"><v>2</v></c><c r="B3"><f>1+1</f><v>2.5</v></c><c r="C3" t="str"><v> 7e1 </v></c><c r="AB3" t="e"><v>#N/A</v></c></row>'
        '<row><c t="inlineStr"><is><t>2023M13</t></is></c><c><v>1</v></c></row>'
        '<row><c t="inlineStr"><is><t>2023M12</t></is></c><c t="b"><v>1</v></c><c><v>-4</v></c></row>')
STRINGS = ["<t>United States</t>", "<t>India</t>", "<r><t>2023</t></r><r><t>M1</t></r>"]


def test_cells_of_a_workbook():
    cells = [*sheet_cells(workbook([("notes", ""), ("monthly", ROWS)], STRINGS))]
    assert cells[:3] == [(1, "monthly", 0, 1, "United States"), (1, "monthly", 0, 2, "Japan "), (1, "monthly", 0, 27, "India")]
    assert cells[3:7] == [(1, "monthly", 2, 0, "2023M1"), (1, "monthly", 2, 1, "2.5"), (1, "monthly", 2, 2, " 7e1 "), (1, "monthly", 2, 27, "#N/A")]
    assert cells[7:] == [(1, "monthly", 3, 0, "2023M13"), (1, "monthly", 3, 1, "1"), (1, "monthly", 4, 0, "2023M12"), (1, "monthly", 4, 1, "TRUE"), (1, "monthly", 4, 2, "-4")]
    whole = workbook([("a", ROWS)], STRINGS)
    for broken in (b"", b"\xd0\xcf\x11\xe0 old format", whole[: len(whole) // 2], workbook([("a", ROWS)])):
        with pytest.raises(BROKEN):
            [*sheet_cells(broken)]


def test_unreadable_workbooks_are_listed(spark, scratch):
    files = [(1, "cpi_monthly_1.xlsx", workbook([("first", ROWS), ("other", "")], STRINGS)), (2, "cpi_monthly_2.xls", b"old"),
             (3, "cpi_other_3.xlsx", workbook([("first", ROWS)], STRINGS)), (4, "gdp_monthly_4.xlsx", None), (5, "gdp_monthly_5.xlsx", workbook([("empty", "")]))]
    spark.createDataFrame(files, "upload_id long, file_name string, content binary").selectExpr(
        "upload_id", "file_name", "timestamp_ntz'2025-01-01' AS received_at", "content").write.parquet(f"{scratch}/in/workbook_uploads.parquet")
    got = indicator_files.workbook_file_ingest(spark, f"{scratch}/in", f"{scratch}/out").collect()
    assert sorted(tuple(r) for r in got) == [(1, "cpi", "2023-01", "Japan", 70.0), (1, "cpi", "2023-01", "United States", 2.5), (1, "cpi", "2023-12", "Japan", -4.0)]
    assert sorted(r.file_name for r in spark.read.parquet(f"{scratch}/out/v=1/unreadable").collect()) == ["cpi_monthly_2.xls", "gdp_monthly_4.xlsx"]
    assert read_workbooks(spark.createDataFrame([], "upload_id long, content binary"), "upload_id").count() == 0


def test_consolidated_files_keep_the_latest_number(spark, data_root, scratch):
    from gridwright.functions.columns import indicator_period, to_number
    from pyspark.sql import functions as F

    wide = Warehouse(spark, f"{data_root}/sf0.01").raw.indicator_wide
    best = {}
    columns = indicator_files.FILE_COUNTRIES
    for r in wide.withColumn("period", indicator_period("period_raw")).withColumns({c: to_number(c) for c in columns}).where(F.col("period").isNotNull()).collect():
        indicator, vintage = r.file_name[3:].rsplit("_", 2)[:2]
        for c in columns:
            if r[c] is not None:
                key, found = (indicator, r.period, c), ((vintage, r.file_name, -r.line_no), r[c])
                best[key] = max(best.get(key, found), found)
    got = indicator_files.consolidated_indicator_files(spark, f"{data_root}/sf0.01", scratch).collect()
    assert {(r.indicator, r.period, c): r[c] for r in got for c in columns if r[c] is not None} == {k: v for k, (_, v) in best.items()}
    assert len(got) == len({k[:2] for k in best})
