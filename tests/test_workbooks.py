"""Workbook archive reading: a hand-made workbook with every cell kind, and an excluded sheet."""

import io
import os
import zipfile

from tourcast.sources import workbooks

NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RNS = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
PKG = 'xmlns="http://schemas.openxmlformats.org/package/2006/relationships"'


def _book() -> bytes:
    # Made-up listing rows for the test: two city sheets of different layouts and a DONE sheet.
    shared = ('<sst {ns}><si><t>Tytul</t></si><si><t>Tytul URL</t></si><si><t>Cena</t></si>'
              '<si><t>Data zestawienia</t></si><si><r><t>Colosseum </t></r><r><t>tour</t></r></si>'
              '<si><t>https://x.test/a-t1</t></si><si><t>€ 30</t></si><si><t>Pozycja</t></si>'
              '<si><t>Miasto</t></si></sst>').format(ns=NS)
    rome = ('<worksheet {ns}><sheetData>'
            '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c><c r="C1" t="s"><v>2</v></c>'
            '<c r="D1" t="s"><v>3</v></c><c r="E1" t="s"><v>7</v></c></row>'
            '<row r="2"><c r="A2" t="s"><v>4</v></c><c r="B2" t="s"><v>5</v></c><c r="C2" t="s"><v>6</v></c>'
            '<c r="D2" s="1"><v>45474</v></c><c r="E2"><v>3</v></c></row>'
            '<row r="3"/>'
            '<row r="4"><c r="A4" t="inlineStr"><is><t>Vatican &amp; more</t></is></c>'
            '<c r="D4" t="str"><v>2024-07-02 08:15:00</v></c><c r="E4"><v>4.0</v></c></row>'
            '</sheetData></worksheet>').format(ns=NS)
    paris = ('<worksheet {ns}><sheetData>'
             '<row r="1"><c r="B1" t="inlineStr"><is><t>Tytul</t></is></c>'
             '<c r="A1" t="inlineStr"><is><t>Pozycja</t></is></c></row>'
             '<row r="2"><c r="A2"><v>1</v></c><c r="B2" t="inlineStr"><is><t>Louvre</t></is></c></row>'
             '</sheetData></worksheet>').format(ns=NS)
    done = ('<worksheet {ns}><sheetData><row r="1"><c r="A1" t="s"><v>8</v></c></row>'
            '<row r="2"><c r="A2" t="inlineStr"><is><t>Rome</t></is></c></row></sheetData></worksheet>').format(ns=NS)
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {NS} {RNS}><sheets><sheet name="Rome" sheetId="1" r:id="rId1"/>'
                   '<sheet name="DONE" sheetId="2" r:id="rId2"/><sheet name="Paris" sheetId="3" r:id="rId3"/>'
                   '</sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", f'<Relationships {PKG}>'
                   '<Relationship Id="rId1" Target="worksheets/sheet1.xml"/>'
                   '<Relationship Id="rId2" Target="worksheets/sheet2.xml"/>'
                   '<Relationship Id="rId3" Target="/xl/worksheets/sheet3.xml"/></Relationships>')
        z.writestr("xl/styles.xml", f'<styleSheet {NS}><cellXfs><xf numFmtId="0"/><xf numFmtId="14"/>'
                   '</cellXfs></styleSheet>')
        z.writestr("xl/sharedStrings.xml", shared)
        z.writestr("xl/worksheets/sheet1.xml", rome)
        z.writestr("xl/worksheets/sheet2.xml", done)
        z.writestr("xl/worksheets/sheet3.xml", paris)
    return buf.getvalue()


def test_workbook_rows_reads_every_cell_kind():
    rows = list(workbooks.workbook_rows(_book(), "GYG - 2024-07-01.xlsx", workbooks.CONTROL_SHEETS))
    assert [(r["sheet"], r["sheet_row"]) for r in rows] == [("Rome", 1), ("Rome", 2), ("Paris", 1)]
    first, second, paris = rows
    assert first["title"] == "Colosseum tour" and first["url"] == "https://x.test/a-t1"
    assert first["list_price"] == "€ 30" and first["snapshot_date"] == "2024-07-01" and first["position"] == "3"
    assert second["title"] == "Vatican & more" and second["url"] is None
    assert second["snapshot_date"] == "2024-07-02 08:15:00" and second["position"] == "4"
    assert paris["title"] == "Louvre" and paris["position"] == "1" and paris["list_price"] is None


def test_read_workbook_archive_stacks_files(spark, scratch):
    root = scratch.removeprefix("file:")
    for folder, name in (("a", "GYG - 2024-07-01.xlsx"), ("b", "Viator - 2024-07-02.xlsx")):
        os.makedirs(f"{root}/{folder}", exist_ok=True)
        with open(f"{root}/{folder}/{name}", "wb") as fh:
            fh.write(_book())
    out = workbooks.read_workbook_archive(spark, root)
    got = sorted((r.site, str(r.workbook_date), r.city, r.sheet_row, r.title, r.source_file, r.ingest_seq)
                 for r in out.collect())
    assert got == [
        ("GYG", "2024-07-01", "Paris", 1, "Louvre", "2024-07-01-Paris-GYG.csv", 1),
        ("GYG", "2024-07-01", "Rome", 1, "Colosseum tour", "2024-07-01-Rome-GYG.csv", 1),
        ("GYG", "2024-07-01", "Rome", 2, "Vatican & more", "2024-07-01-Rome-GYG.csv", 2),
        ("Viator", "2024-07-02", "Paris", 1, "Louvre", "2024-07-02-Paris-Viator.csv", 1),
        ("Viator", "2024-07-02", "Rome", 1, "Colosseum tour", "2024-07-02-Rome-Viator.csv", 1),
        ("Viator", "2024-07-02", "Rome", 2, "Vatican & more", "2024-07-02-Rome-Viator.csv", 2),
    ]


def test_a_row_is_given_before_its_sheet_has_been_read():
    # Made-up rows for the test; the sheet breaks off after them.
    row = '<x:row><x:c t="inlineStr"><x:is><x:t>{}</x:t></x:is></x:c><x:c><x:v>{}</x:v></x:c></x:row>'
    sheet = f'<x:worksheet xmlns:x="{NS[7:-1]}"><x:sheetData>' + "".join(row.format(f"tour {i}", i) for i in range(20_000))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("sheet.xml", sheet)
    seen = []

    class Book(zipfile.ZipFile):
        def open(self, *args, **more):
            part = super().open(*args, **more)
            read = part.read
            part.read = lambda n=-1: seen.append(n) or read(n)
            return part

    rows = workbooks._sheet_rows(Book(buf), "sheet.xml", [], set())
    assert [next(rows), next(rows)] == [["tour 0", "0"], ["tour 1", "1"]]
    assert len(seen) == 1 and seen[0] > 0
