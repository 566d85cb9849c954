"""Delivered CSV lines: parsing, quarantine, per-file report and the CSV round trip.

The files, names and values below are made up for the test; some lines are
deliberately broken.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from incidentscope.sources import csv_files, csv_lines

HEADER_A = "id,name,date,armed,age,gender,race,city,state,flee,longitude,latitude,is_geocoding_exact,threat_level,body_camera"
HEADER_B = ",race,name,id,state,date,age,gender,longitude,latitude,is_geocoding_exact,body_camera,source_note"

FILES = {
    "a.csv": [
        HEADER_A,
        '7,"Peña ""Jo"", Jr",2015-01-02,knife, 53.0 ,M,W, Alpha ,WA,Car,-120.5,47.25,True,attack,false',
        "8,NA,2015-01-03,,N/A,F,NULL,Beta,CA,nan,,,False,other,TRUE",
        '9,"unclosed,2015-01-03,gun,30,M,W,Beta,CA,Car,1,2,True,attack,False',
        "10,Too Few,2015-01-03",
        "11,Bad Age,2015-01-03,gun,old,M,W,Beta,CA,Car,1,2,True,attack,False",
        "12,Bad Flag,2015-01-03,gun,30,M,W,Beta,CA,Car,1,2,yes,attack,False",
        "",
    ],
    "b.csv": [
        HEADER_B,
        '1,H,Ana,21,TX,2016-05-05,40,F,-97.5,30.25,True,False,checked',
        '2,B,Bo,22,TX,2016-05-06,41,M,,,True,False,"see memo, page 2"',
    ],
}
NO_HEADER = [(2, "5,Orphan,2015-01-01")]


@pytest.fixture(scope="module")
def lines(spark):
    rows = []
    for name, content in FILES.items():
        for i, text in enumerate(content, start=1):
            rows.append((name, i, bytearray(text.encode("latin-1"))))
    rows += [("c.csv", n, bytearray(t.encode("latin-1"))) for n, t in NO_HEADER]
    return spark.createDataFrame(rows, "file_name string, line_no int, line binary")


def test_parsed_rows(lines):
    got = {(r["file_name"], r["line_no"]): r for r in csv_lines.ingest_raw_csv(lines).collect()}
    assert set(got) == {("a.csv", 2), ("a.csv", 3), ("b.csv", 2), ("b.csv", 3)}
    a = got[("a.csv", 2)]
    assert a["name"] == 'Peña "Jo", Jr' and a["age"] == 53.0 and a["city"] == " Alpha "
    assert a["is_geocoding_exact"] is True and a["body_camera"] is False
    nulls = got[("a.csv", 3)]
    assert (nulls["name"], nulls["armed"], nulls["age"], nulls["race"], nulls["flee"], nulls["longitude"]) == (None,) * 6
    assert nulls["body_camera"] is True
    b = got[("b.csv", 2)]
    assert (b["id"], b["race"], b["state"], b["latitude"], b["city"], b["flee"]) == (21, "H", "TX", 30.25, None, None)
    assert b["extra"] == {"source_note": "checked"}
    assert got[("b.csv", 3)]["extra"] == {"source_note": "see memo, page 2"}


def test_quarantine_reasons(lines):
    got = {(r["file_name"], r["line_no"]): r["reason"] for r in csv_lines.quarantine_bad_csv_lines(lines).collect()}
    assert got == {
        ("a.csv", 4): "malformed", ("a.csv", 5): "malformed", ("a.csv", 6): "bad_value",
        ("a.csv", 7): "bad_value", ("a.csv", 8): "empty", ("c.csv", 2): "no_header",
    }


def test_every_data_line_is_parsed_or_quarantined_once(lines):
    parsed = {(r[0], r[1]) for r in csv_lines.ingest_raw_csv(lines).select("file_name", "line_no").collect()}
    bad = {(r[0], r[1]) for r in csv_lines.quarantine_bad_csv_lines(lines).select("file_name", "line_no").collect()}
    data = {(r[0], r[1]) for r in lines.where("line_no > 1").select("file_name", "line_no").collect()}
    assert parsed.isdisjoint(bad) and parsed | bad == data


def test_file_report(lines):
    got = {r["file_name"]: tuple(r)[1:] for r in csv_lines.csv_file_report(lines).collect()}
    assert got == {
        "a.csv": (15, 7, 2, 5, False),
        "b.csv": (13, 2, 2, 0, True),
        "c.csv": (None, 1, 0, 1, False),
    }


def test_split_record_matches_python_csv(spark):
    import csv

    samples = ['a,b,c', '"a,b",c', '""', 'x,"he said ""hi""",', ',,', '"a""b"', 'plain text', '"open', 'a"b,c']
    df = spark.createDataFrame([(s,) for s in samples], "t string")
    got = [r[0] for r in df.select(csv_lines.split_record(df["t"])).collect()]
    for text, fields in zip(samples, got):
        try:
            expected = next(csv.reader([text], strict=True))
        except csv.Error:
            expected = None
        if text == 'a"b,c':
            expected = None  # a quote inside an unquoted field is not standard quoting
        assert fields == expected, text


def test_csv_export_round_trip(spark):
    schema = csv_files.CLEAN_SCHEMA
    row = dict(
        id=1, name=' Peña "Jo", Jr ', date=dt.date(2015, 1, 2), armed="", age=float("nan"), gender="M",
        race="W", city=None, state="WA", flee="Car", longitude=-120.0625, latitude=None,
        is_geocoding_exact=False, threat_level=None, body_camera=True,
        received_at=dt.datetime(2015, 1, 3, 4, 5, 6, 789012), race_full="White", state_full="Washington",
        gender_binary=1, year=2015, month=1, day=2,
    )
    df = spark.createDataFrame([tuple(row[f.name] for f in schema.fields)] * 2, schema)
    path = os.path.join(tempfile.mkdtemp(prefix="incidentscope-csv-"), "export")
    csv_files.write_csv(df, path)
    back = csv_files.read_clean_csv(spark, path).collect()
    assert len(back) == 2
    r = back[0].asDict()
    assert r["age"] != r["age"]
    r.pop("age")
    expected = dict(row)
    expected.pop("age")
    assert r == expected


def _brute_force_ingest(rows):
    """Python's csv module applied line by line, with the typing rules of the ingest."""
    import csv

    nulls = {"", "NA", "N/A", "NULL", "nan"}
    headers = {}
    for name, no, line in rows:
        if no == 1:
            try:
                headers[name] = [h.strip() for h in next(csv.reader([line.decode("latin-1")], strict=True))]
            except (csv.Error, StopIteration):
                headers[name] = None
    parsed = {}
    for name, no, line in rows:
        if no == 1 or not line or headers.get(name) is None:
            continue
        try:
            fields = next(csv.reader([line.decode("latin-1")], strict=True))
        except csv.Error:
            continue
        header = headers[name]
        if len(fields) != len(header):
            continue
        record, ok = {}, True
        for col in csv_lines.INCIDENT_COLUMNS:
            value = fields[header.index(col)] if col in header else None
            if col in csv_lines.TEXT_COLUMNS:
                record[col] = None if value is None or value in nulls else value
                continue
            value = None if value is None or value.strip() in nulls else value.strip()
            if value is None:
                record[col] = None
            elif col in csv_lines.LONG_COLUMNS:
                ok = ok and value.lstrip("+-").isdigit()
                record[col] = int(value) if ok else None
            elif col in csv_lines.DOUBLE_COLUMNS:
                try:
                    record[col] = float(value)
                except ValueError:
                    ok = False
            else:
                ok = ok and value.lower() in ("true", "false")
                record[col] = value.lower() == "true"
        if ok:
            parsed[(name, no)] = record
    return parsed


def test_ingest_matches_brute_force_on_delivered_files(spark, sf001):
    lines = spark.read.parquet(os.path.join(sf001, "raw_csv_lines.parquet"))
    rows = [(r[0], r[1], bytes(r[2])) for r in lines.collect()]
    expected = _brute_force_ingest(rows)
    got = {
        (r["file_name"], r["line_no"]): {c: r[c] for c in csv_lines.INCIDENT_COLUMNS}
        for r in csv_lines.ingest_raw_csv(lines).collect()
    }
    assert got.keys() == expected.keys()
    for key, record in expected.items():
        assert got[key] == record, key


def test_read_raw_csv_file(spark):
    # A delivered file with reordered columns, an unnamed counter, an extra column, missing-value
    # tokens, booleans in mixed case and a quoted name with an accent; all values are made up.
    text = (
        ',state,name,id,date,age,is_geocoding_exact,body_camera,note\n'
        '0,WA,"Peña ""Jo"", Jr",7,2015-01-02, 53.0 ,True,false,first\n'
        '1,CA,NA,8,2015-01-03,N/A,FALSE,True,\n'
    )
    folder = tempfile.mkdtemp(prefix="incidentscope-rawcsv-")
    with open(os.path.join(folder, "delivery.csv"), "wb") as out:
        out.write(text.encode("latin-1"))
    rows = {r["id"]: r for r in csv_files.read_raw_csv(spark, folder).collect()}
    first, second = rows[7], rows[8]
    assert (first["name"], first["state"], first["age"], first["is_geocoding_exact"], first["body_camera"]) == (
        'Peña "Jo", Jr', "WA", 53.0, True, False)
    assert first["note"] == "first" and first["race"] is None
    assert (second["name"], second["age"], second["is_geocoding_exact"], second["note"]) == (None, None, False, None)
