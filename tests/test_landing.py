"""Landing raw workbooks and CSV exports: decoding rules, round trips and land-once behaviour."""

import csv
import datetime as dt
import io
import os
import zipfile

import duckdb
import pytest

from gapwise.plans import landing_jobs
from gapwise.sources import landing
from gapwise.sources.csv_exports import parse_car_exports
from gapwise.sources.workbooks import decode_workbooks

LANDING_SCHEMA = "path string, modification_time timestamp, length bigint, content binary"
NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'


def _workbook(rows_xml: str, shared: list[str]) -> bytes:
    """A minimal one-sheet workbook; the rows are made up for the test."""
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr(
            "xl/workbook.xml",
            f'<?xml version="1.0"?><workbook {NS} '
            'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
            '<sheets><sheet name="s" sheetId="1" r:id="rId1"/></sheets></workbook>',
        )
        z.writestr(
            "xl/_rels/workbook.xml.rels",
            '<?xml version="1.0"?><Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            '<Relationship Id="rId1" Type="worksheet" Target="worksheets/sheet1.xml"/></Relationships>',
        )
        sst = "".join(f"<si><t>{s}</t></si>" for s in shared)
        z.writestr("xl/sharedStrings.xml", f'<?xml version="1.0"?><sst {NS}>{sst}</sst>')
        z.writestr("xl/worksheets/sheet1.xml", f'<?xml version="1.0"?><worksheet {NS}><sheetData>{rows_xml}</sheetData></worksheet>')
    return buf.getvalue()


def _landing(spark, files):
    now = dt.datetime(2026, 1, 1)
    return spark.createDataFrame([(p, now, len(c), bytearray(c)) for p, c in files], LANDING_SCHEMA)


def test_workbook_cells(spark):
    # Header in a different order than usual; shared and inline strings; a skipped cell.
    shared = ["car_id", "rental_id", "checkin_type", "state", "delay_at_checkout_in_minutes",
              "time_delta_with_previous_rental_in_minutes", "Connect", "ended"]
    header = "".join(f'<c r="{col}1" t="s"><v>{i}</v></c>' for i, col in enumerate("ABCDEF"))
    rows = (
        f'<row r="1">{header}</row>'
        '<row r="2"><c r="A2"><v>7</v></c><c r="B2"><v>101</v></c><c r="C2" t="s"><v>6</v></c>'
        '<c r="D2" t="s"><v>7</v></c><c r="E2"><v>12.5</v></c><c r="F2"><v>60</v></c></row>'
        '<row r="3"><c r="A3"><v>8</v></c><c r="B3"><v>102</v></c>'
        '<c r="C3" t="inlineStr"><is><t> connect</t></is></c><c r="F3"><v>0</v></c></row>'
    )
    out = decode_workbooks(_landing(spark, [("landing/delay/a.xlsx", _workbook(rows, shared))])).collect()
    by_row = {r["row_number"]: r for r in out}
    assert set(by_row) == {1, 2}
    first, second = by_row[1], by_row[2]
    assert (first["rental_id"], first["car_id"], first["checkin_type"], first["state"]) == (101, 7, "Connect", "ended")
    assert first["delay_at_checkout_in_minutes"] == 12.5
    assert first["time_delta_with_previous_rental_in_minutes"] == 60.0
    assert first["previous_ended_rental_id"] is None
    assert second["checkin_type"] == " connect"
    assert second["state"] is None and second["delay_at_checkout_in_minutes"] is None


def _sheet_values_by_regex(content: bytes):
    """Independent reading of a workbook: every cell of every row as text, by reference."""
    import re

    z = zipfile.ZipFile(io.BytesIO(content))
    shared = [
        "".join(re.findall(r"<t[^>]*>([^<]*)</t>", si))
        for si in re.findall(r"<si>(.*?)</si>", z.read("xl/sharedStrings.xml").decode(), re.S)
    ]
    sheet = z.read("xl/worksheets/sheet1.xml").decode()
    rows = {}
    for r, body in re.findall(r'<row r="(\d+)"[^>]*>(.*?)</row>', sheet, re.S):
        cells = {}
        for ref, attrs, inner in re.findall(r'<c r="([A-Z]+)\d+"([^>]*)>(.*?)</c>', body, re.S):
            if 't="s"' in attrs:
                cells[ref] = shared[int(re.search(r"<v>(.*?)</v>", inner).group(1))]
            elif "inlineStr" in attrs:
                cells[ref] = re.search(r"<t[^>]*>(.*?)</t>", inner).group(1)
            else:
                cells[ref] = re.search(r"<v>(.*?)</v>", inner).group(1)
        rows[int(r)] = cells
    return rows


def test_workbooks_match_independent_reading(spark, small_dir):
    files = spark.read.parquet(f"{small_dir}/landing_files.parquet")
    decoded = decode_workbooks(files).collect()
    con = duckdb.connect()
    raw = con.execute(f"SELECT path, content FROM '{small_dir}/landing_files.parquet' WHERE path LIKE '%.xlsx'").fetchall()
    expected = 0
    for path, content in raw:
        rows = _sheet_values_by_regex(content)
        header = {ref: name for ref, name in rows[min(rows)].items()}
        by_number = {r["row_number"]: r for r in decoded if r["path"] == path}
        expected += len(rows) - 1
        for number, cells in rows.items():
            if number == min(rows):
                continue
            got = by_number[number - min(rows)]
            for ref, text in cells.items():
                name = header[ref]
                value = got[name]
                if isinstance(value, str):
                    assert value == text
                else:
                    assert value == pytest.approx(float(text))
            missing = set(header.values()) - {header[ref] for ref in cells}
            assert all(got[name] is None for name in missing)
    assert len(decoded) == expected


def test_wide_csv_exports_and_doubled_quotes(spark):
    # A made-up export whose known columns come after 70 others.
    names = ",".join(f"extra_{i}" for i in range(70))
    text = f''',{names},model_key,mileage,fuel
7,{"x," * 70}"a ""b"", c",12,"back\\slash\\"
8,{"," * 70}"",13,"say ""hi"""
9,"only, one"
'''
    out = parse_car_exports(_landing(spark, [("landing/pricing/x.csv", text.encode("utf-8"))]))
    rows = {r["row_index"]: (r["model_key"], r["mileage"], r["fuel"]) for r in out.collect()}
    assert rows == {7: ('a "b", c', 12, "back\\slash\\"), 8: (None, 13, 'say "hi"'), 9: (None, None, None)}


def test_csv_export_rules(spark):
    # A made-up export: BOM, CRLF, quoted comma, missing tokens, a bad number, a ragged last line.
    text = (
        "\ufeff,model_key,mileage,engine_power,fuel,paint_color,car_type,private_parking_available,has_gps,"
        "has_air_conditioning,automatic_car,has_connect,has_speed_regulator,winter_tires,rental_price_per_day\r\n"
        '0,Brisa ,120,NA,diesel,"grey, metallic",suv,True,False,True,False,True,False,True,80\r\n'
        "1,Istra,n/a,90,,red,van,False,False,False,False,False,False,False,12.5\r\n"
        "2,Lumiq,5,6,petrol,blue\r\n"
    )
    out = parse_car_exports(_landing(spark, [("landing/pricing/x.csv", text.encode("utf-8"))]))
    rows = {r["line_number"]: r for r in out.collect()}
    assert set(rows) == {1, 2, 3}
    assert rows[1]["row_index"] == 0 and rows[1]["model_key"] == "Brisa "
    assert rows[1]["paint_color"] == "grey, metallic" and rows[1]["engine_power"] is None
    assert rows[1]["private_parking_available"] is True and rows[1]["has_gps"] is False
    assert rows[2]["mileage"] is None and rows[2]["fuel"] is None
    assert rows[2]["rental_price_per_day"] is None
    assert rows[3]["paint_color"] == "blue" and rows[3]["car_type"] is None and rows[3]["winter_tires"] is None


def test_csv_matches_python_csv_reader(spark, small_dir):
    files = spark.read.parquet(f"{small_dir}/landing_files.parquet")
    parsed = {(r["path"], r["line_number"]): r for r in parse_car_exports(files).collect()}
    con = duckdb.connect()
    raw = con.execute(f"SELECT path, content FROM '{small_dir}/landing_files.parquet' WHERE path LIKE '%.csv'").fetchall()
    count = 0
    for path, content in raw:
        lines = [line for line in content.decode("utf-8-sig").splitlines()]
        reader = list(csv.reader(lines))
        header = reader[0]
        for n, fields in enumerate([f for f in reader[1:] if f], start=1):
            got = parsed[(path, n)]
            count += 1
            for i, name in enumerate(header[1:], start=1):
                text = fields[i] if i < len(fields) else ""
                value = got[name]
                if text in ("", "NA", "n/a"):
                    assert value is None
                elif isinstance(value, bool):
                    assert value == (text == "True")
                elif value is not None:
                    assert str(value) == text
    assert count == len(parsed)


def test_land_once_reuses_the_stored_table(spark, small_dir, scratch_dir):
    files = spark.read.parquet(f"{small_dir}/landing_files.parquet")
    target = os.path.join(scratch_dir, "raw_rentals")
    first = landing.land_delay_workbooks(files, target).count()
    calls = []

    def must_not_run():
        calls.append(1)
        raise AssertionError("sources were read again")

    again = landing.land_once(spark, target, must_not_run)
    assert again.count() == first and not calls


def test_repeated_delivery_keeps_both_copies(spark, small_dir):
    files = spark.read.parquet(f"{small_dir}/landing_files.parquet")
    per_path = {r["path"]: r["n"] for r in decode_workbooks(files).groupBy("path").count().withColumnRenamed("count", "n").collect()}
    resent = [p for p in per_path if "resend" in p]
    assert resent, "the landing table holds a re-delivered workbook"
    for p in resent:
        original = p.replace("_resend", "").split("/")[-1]
        twin = [q for q in per_path if q.endswith(original)]
        assert twin and per_path[twin[0]] == per_path[p]


def test_csv_folder_reader_matches_landing(spark, small_dir, scratch_dir):
    from gapwise.sources.csv_exports import read_car_exports

    con = duckdb.connect()
    raw = con.execute(f"SELECT path, content FROM '{small_dir}/landing_files.parquet' WHERE path LIKE '%.csv'").fetchall()
    for i, (_, content) in enumerate(raw):
        with open(os.path.join(scratch_dir, f"export_{i}.csv"), "wb") as fh:
            fh.write(content)
    from_folder = read_car_exports(spark, scratch_dir)
    files = spark.read.parquet(f"{small_dir}/landing_files.parquet")
    cols = ["model_key", "mileage", "engine_power", "paint_color", "has_gps", "rental_price_per_day"]
    got = sorted(tuple(r[c] for c in ["row_index"] + cols) for r in from_folder.collect())
    want = sorted(tuple(r[c] for c in ["row_index"] + cols) for r in parse_car_exports(files).collect())
    assert got == want


def test_each_file_has_its_own_column_order(spark, scratch_dir):
    from gapwise.sources.csv_exports import read_car_exports

    for name, text in (("a", ",model_key,mileage\n1,Brisa,10\n"), ("b", ",mileage,fuel,model_key\n2,20,diesel,Istra\n")):
        with open(os.path.join(scratch_dir, f"{name}.csv"), "w") as fh:
            fh.write(text)
    rows = sorted((r["row_index"], r["model_key"], r["mileage"], r["fuel"]) for r in read_car_exports(spark, scratch_dir).collect())
    assert rows == [(1, "Brisa", 10, None), (2, "Istra", 20, "diesel")]


def test_an_unfinished_marker_is_ignored(spark, scratch_dir):
    target = os.path.join(scratch_dir, "raw")
    os.makedirs(os.path.join(target, "_LANDED-attempt-stale"))  # a marker whose write never committed
    built = landing.land_once(spark, target, lambda: spark.range(3).toDF("x"))
    assert built.count() == 3
    again = landing.land_once(spark, target, lambda: spark.range(5).toDF("x"))
    assert again.count() == 3


def test_landing_folder_reader(spark, small_dir, scratch_dir):
    from gapwise.sources.tables import read_landing_folder

    con = duckdb.connect()
    raw = con.execute(f"SELECT path, content FROM '{small_dir}/landing_files.parquet'").fetchall()
    for path, content in raw:
        target = os.path.join(scratch_dir, path)
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "wb") as fh:
            fh.write(content)
    folder = read_landing_folder(spark, scratch_dir)
    assert folder.columns == ["path", "modification_time", "length", "content"]
    from_folder = decode_workbooks(folder).groupBy().count().first()[0]
    from_table = decode_workbooks(spark.read.parquet(f"{small_dir}/landing_files.parquet")).count()
    assert from_folder == from_table
    assert parse_car_exports(folder).count() == parse_car_exports(
        spark.read.parquet(f"{small_dir}/landing_files.parquet")
    ).count()


def test_scenarios_from_landed_workbooks(spark, scratch_dir):
    # Made-up rentals: check-in, delay and gap in minutes; nothing stands for an empty cell.
    rentals = [("connect", 30, 0), ("mobile", 90, 60), ("Connect", None, 120), ("mobile", 10, None), ("connect", -5, 45)]
    names = ["car_id", "rental_id", "checkin_type", "state", "delay_at_checkout_in_minutes",
             "time_delta_with_previous_rental_in_minutes"]
    text = lambda cell, value: f'<c r="{cell}" t="inlineStr"><is><t>{value}</t></is></c>'
    rows = '<row r="1">' + "".join(text(f"{col}1", name) for col, name in zip("ABCDEF", names)) + "</row>"
    for i, (checkin, delay, gap) in enumerate(rentals, start=2):
        numbers = {"A": 7, "B": 100 + i, "E": delay, "F": gap}
        cells = {col: f'<c r="{col}{i}"><v>{value}</v></c>' for col, value in numbers.items() if value is not None}
        cells |= {"C": text(f"C{i}", checkin), "D": text(f"D{i}", "ended")}
        rows += f'<row r="{i}">' + "".join(cells[col] for col in sorted(cells)) + "</row>"
    files = [("landing/delay/a.xlsx", _workbook(rows, [])), ("landing/delay/again.xlsx", _workbook(rows, []))]
    _landing(spark, files).write.parquet(f"{scratch_dir}/landing_files.parquet")
    found = {(r.buffer_hours, r.scope): r for r in landing_jobs.delay_analysis_from_landing(spark, scratch_dir).collect()}
    assert len(found) == 10
    for (hours, scope), row in found.items():
        inside = [r for r in rentals if scope == "all" or r[0].lower() == "connect"]
        blocked = [gap is not None and gap < 60 * hours for _, _, gap in inside]
        conflict = [gap is not None and (delay or 0) > gap for _, delay, gap in inside]
        assert row.n_rentals == 2 * len(inside)  # both deliveries count
        assert row.blocked_ratio == pytest.approx(sum(blocked) / len(inside))
        assert row.conflict_ratio == pytest.approx(sum(conflict) / len(inside))
        assert row.conflicts_resolved_ratio == pytest.approx(sum(b and c for b, c in zip(blocked, conflict)) / sum(conflict))
        assert row.revenue_blocked_ratio is None
