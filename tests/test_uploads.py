"""Uploaded archives, built here from made-up logs, down to their readings."""

import datetime as dt
import io
import zipfile

import pytest

from linescope.plans import uploads

HEADER = "Timestamp,Speed,Screw rpm,Comound,Thickness,Diameter,Operator"
UPLOADS = "archive_id long, archive string, uploaded_at timestamp_ntz, payload binary"
MAIN = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
LINK = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def _zip(members, packing=zipfile.ZIP_DEFLATED):
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", packing) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return out.getvalue()


def _workbook(rows):
    """A workbook whose first sheet lies in the package's second part; style 1 is a date, 2 is not."""
    shared: list[str] = []

    def cell(at, value):
        if isinstance(value, tuple):
            return f'<c r="{at}" s="{value[1]}"><v>{value[0]}</v></c>'
        if isinstance(value, float):
            return f'<c r="{at}"><v>{value}</v></c>'
        if value.startswith("="):
            return f'<c r="{at}" t="inlineStr"><is><r><t>{value[1:3]}</t></r><r><t>{value[3:]}</t></r></is></c>'
        shared.append(value)
        return f'<c r="{at}" t="s"><v>{len(shared) - 1}</v></c>'

    body = "".join(
        f'<row r="{n}">' + "".join(cell(f"{letter}{n}", v) for letter, v in zip("ABCDEFG", row, strict=True) if v is not None) + "</row>"
        for n, row in enumerate(rows, 1)
    )
    return _zip({
        "xl/workbook.xml": f'<workbook {MAIN} xmlns:r="{LINK}"><sheets><sheet name="Log" sheetId="4" r:id="b"/><sheet name="Notes" sheetId="1" r:id="a"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": '<Relationships><Relationship Id="a" Target="worksheets/sheet1.xml"/><Relationship Id="b" Target="/xl/worksheets/sheet2.xml"/></Relationships>',
        "xl/styles.xml": f'<styleSheet {MAIN}><numFmts><numFmt numFmtId="170" formatCode="yyyy\\-mm\\-dd"/><numFmt numFmtId="171" formatCode="0.0 &quot;mm&quot;"/></numFmts>'
        '<cellXfs><xf numFmtId="0"/><xf numFmtId="170"/><xf numFmtId="171"/></cellXfs></styleSheet>',
        "xl/worksheets/sheet1.xml": f'<worksheet {MAIN}><sheetData><row r="1"><c r="A1"><v>1</v></c></row></sheetData></worksheet>',
        "xl/worksheets/sheet2.xml": f"<worksheet {MAIN}><sheetData>{body}</sheetData></worksheet>",
        "xl/sharedStrings.xml": f"<sst {MAIN}>" + "".join(f"<si><t>{t}</t></si>" for t in shared) + "</sst>",
    })


@pytest.fixture(scope="module")
def payloads():
    quoted = f'﻿{HEADER}\r\n\r\n2024-13-03 10:00:00,1.5,20.5,"PVC-A, ""black""\r\nsecond line",1,10.5,Ann\r\n,1,2,x,1,1,Bo\r\n2024-13-03 10:01:00,2\r\n'
    serial = (dt.datetime(2024, 4, 3, 10, 0, 1) - dt.datetime(1899, 12, 30)) / dt.timedelta(days=1)
    book = _workbook([HEADER.split(","), [(serial, 1), 1.5, (20.0, 2), "=PVC-B", None, 10.0, "Cy"], ["2024-13-03 11:00:00", None, None, None, None, None, None]])
    first = _zip({
        "logs/": "", "logs/Süd - EXT-01.csv": quoted.encode(), "EXT-02.xlsx": book, "EXT-03.csv": f"{HEADER}\n2024-13-03 10:00:00,1,2,Grün,1,1,D\n".encode("latin-1"),
        "EXT-04.xls": b"\xd0\xcf\x11\xe0 binary", "EXT-05.csv": "", "EXT-06.csv": HEADER, "__MACOSX/._EXT-01.csv": "x", "notes.txt": "x", "EXT-07.csv": f"{HEADER}\nsensor fault,1,1,a,1,1,b\n",
    })
    whole = f"{HEADER}\n" + "2024-13-03 10:00:00,1,2,Blue,1,1,E\n" * 30
    damaged = bytearray(_zip({"EXT-08.csv": whole, "EXT-09.csv": whole}, zipfile.ZIP_STORED))
    damaged[damaged.index(b"Blue")] = ord("G")
    return {1: first, 2: bytes(damaged), 3: first[: len(first) // 2], 4: None, 5: b"<html>502</html>", 6: b""}


def test_archives_to_readings(spark, payloads, tmp_path):
    at = dt.datetime(2024, 4, 5)
    df = spark.createDataFrame([(i, f"uploads/{i}.zip", at, p) for i, p in payloads.items()], UPLOADS)
    store = f"{tmp_path}/store"
    # A second delivery of the same archives replaces the first.
    for _ in range(2):
        uploads.ingest_uploads(spark, df, store)
        rows = uploads.uploaded_readings(spark, store).collect()
        got = {(r.archive_id, r.machine, r.row_no): (r.ts, r.speed, r.screw_rpm, r.compound, r.thickness, r.operator) for r in rows}
        assert len(got) == len(rows) == 34
    march = dt.datetime(2024, 3, 13, 10)
    assert got[1, "EXT-01", 0] == (march, 1.5, 20.5, 'PVC-A, "black"\r\nsecond line', 1.0, "Ann")
    assert got[1, "EXT-01", 2] == (march.replace(minute=1), 2.0, None, None, None, None)
    # A date cell becomes text, whose day and month are read like any other's.
    assert got[1, "EXT-02", 0] == (dt.datetime(2024, 3, 4, 10, 0, 1), 1.5, 20.0, "PVC-B", None, "Cy")
    assert got[1, "EXT-02", 1] == (march.replace(hour=11), None, None, None, None, None)
    assert {k[:2] for k in got} == {(1, "EXT-01"), (1, "EXT-02"), (2, "EXT-09")}
    audit = {(r.archive_id, r.member_path): (r.reason, r.n_rows) for r in uploads.uploaded_audit(spark, store).collect()}
    assert audit == {
        (1, "logs/Süd - EXT-01.csv"): (None, 3), (1, "EXT-02.xlsx"): (None, 2), (1, "EXT-03.csv"): ("undecodable", 0), (1, "EXT-04.xls"): ("undecodable", 0),
        (1, "EXT-05.csv"): ("undecodable", 0), (1, "EXT-06.csv"): ("empty", 0), (1, "EXT-07.csv"): ("bad_timestamp", 1),
        (2, "EXT-08.csv"): ("undecodable", 0), (2, "EXT-09.csv"): (None, 30),
    }
    assert sorted(r.archive_id for r in uploads.unreadable_archives(spark, store).collect()) == [3, 4, 5, 6]
