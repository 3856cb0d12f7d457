"""CSV export parsing checked against a line-by-line parse with Python's csv module."""

import csv
import datetime as dt
import os
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from subfunnel.schema import EVENT_COLUMNS
from subfunnel.sources import exports

DATE_RE = re.compile(r"^(\d{4})-(\d{2})-(\d{2})(?: (\d{2}):(\d{2}):(\d{2}))?$")
TRUE = {"True", "true", "TRUE", "t", "1", "1.0"}
FALSE = {"False", "false", "FALSE", "f", "0", "0.0"}


def _ts(text):
    m = DATE_RE.match(text)
    if not m:
        raise ValueError(text)
    y, mo, d, h, mi, s = (int(x) if x else 0 for x in m.groups())
    return dt.datetime(y, mo, d, h, mi, s)


def brute_force(rows):
    """(file, line_no) -> ('good', typed tuple) or (reason, None); blank lines -> 'blank'."""
    files = defaultdict(list)
    for f, n, line in rows:
        files[f].append((n, line))
    out = {}
    for f, lines in files.items():
        lines.sort()
        header = next(csv.reader([lines[0][1].rstrip("\r") if lines[0][1].endswith("\r") else lines[0][1]]))
        for n, line in lines[1:]:
            text = line[:-1] if line.endswith("\r") else line
            if text == "":
                out[(f, n)] = ("blank", None)
                continue
            fields = next(csv.reader([text]))
            if len(fields) != len(header):
                out[(f, n)] = ("field_count", None)
                continue
            raw = {c: None for c in EVENT_COLUMNS}
            for name, v in zip(header, fields):
                if name in raw:
                    raw[name] = v if v != "" else None
            try:
                for c in ("install_date", "event_date"):
                    if raw[c] is not None:
                        raw[c] = _ts(raw[c])
            except ValueError:
                out[(f, n)] = ("bad_date", None)
                continue
            if raw["refund"] is not None:
                if raw["refund"] in TRUE:
                    raw["refund"] = True
                elif raw["refund"] in FALSE:
                    raw["refund"] = False
                else:
                    out[(f, n)] = ("bad_refund", None)
                    continue
            out[(f, n)] = ("good", tuple(raw[c] for c in EVENT_COLUMNS))
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_parse_matches_python_csv(spark, data_root, scale):
    root = os.path.join(data_root, scale)
    lines = spark.read.parquet(os.path.join(root, "payment_exports.parquet"))
    want = brute_force([tuple(r) for r in lines.collect()])
    parsed = exports.parse_export_lines(lines)
    got_status = {(r["file_name"], r["line_no"]): r["status"] for r in parsed.select("file_name", "line_no", "status").collect()}
    assert got_status == {k: v[0] for k, v in want.items()}
    good = {(r["file_name"], r["line_no"]): tuple(r[c] for c in EVENT_COLUMNS) for r in exports.good_events(parsed).collect()}
    assert good == {k: v[1] for k, v in want.items() if v[0] == "good"}


def test_line_quality_law(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    lines = spark.read.parquet(os.path.join(root, "payment_exports.parquet"))
    q = exports.line_quality(lines).collect()
    for r in q:
        assert r["lines"] == 1 + r["blank"] + r["field_count"] + r["bad_date"] + r["bad_refund"] + r["good"]
    good = Counter(r["file_name"] for r in exports.good_events(exports.parse_export_lines(lines)).collect())
    assert {r["file_name"]: r["good"] for r in q if r["good"]} == dict(good)


def test_quoted_fields_and_odd_rows(spark):
    # Made-up export lines: reordered header, quoted comma, doubled quote, odd refund spellings.
    rows = [
        ("f.csv", 1, "refund,event_date,user_id,install_date,device_type,store_region,payment_type\r"),
        ("f.csv", 2, 't,2025-01-02,U1,2025-01-01,"model_12, rev B",US,recurrent\r'),
        ("f.csv", 3, '1.0,2025-01-02 10:00:00,U2,2025-01-02 11:00:00,"say ""hi""",US,free_trial'),
        ("f.csv", 4, ",2025-02-30,U3,2025-01-01,m,US,recurrent"),
        ("f.csv", 5, "yes,2025-01-02,U4,2025-01-01,m,US,recurrent"),
        ("f.csv", 6, "0,2025-01-02,U5"),
        ("f.csv", 7, "\r"),
        ("f.csv", 8, ",2025-01-03,,,,,"),
    ]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    parsed = {r["line_no"]: r for r in exports.parse_export_lines(lines).collect()}
    assert [parsed[i]["status"] for i in range(2, 9)] == ["good", "good", "bad_date", "bad_refund", "field_count", "blank", "good"]
    assert parsed[2]["device_type"] == "model_12, rev B" and parsed[2]["refund"] is True
    assert parsed[3]["device_type"] == 'say "hi"' and parsed[3]["refund"] is True
    assert parsed[3]["event_date"] == dt.datetime(2025, 1, 2, 10, 0, 0)
    assert parsed[8]["user_id"] is None and parsed[8]["refund"] is None and parsed[8]["country"] is None


def test_fields_equal_python_csv_on_hard_lines(spark):
    # Made-up lines: a stray quote, empty ends, text behind a quote, an open quote, and very long quoted fields.
    texts = ['U1,5" phone,Spain', ',a,', '"a,b"c,d', 'a,"open, to the end', '""', '"",""', 'a,"x ""y"" z",b', 'x,"' + '""' * 20_000 + '",y', 'x,"' + "z, " * 20_000 + '",y', ",,,"]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, line string").select("i", exports.split_fields(F.col("line")).alias("fields")).collect()
    csv.field_size_limit(1 << 20)
    assert {r["i"]: r["fields"] for r in rows} == {i: next(csv.reader([t])) for i, t in enumerate(texts)}


def test_dates_are_valid_calendar_values(spark):
    good = {"2024-02-29": dt.datetime(2024, 2, 29), "0001-01-01 00:00:00": dt.datetime(1, 1, 1), "2025-12-31 23:59:59": dt.datetime(2025, 12, 31, 23, 59, 59), "2025-01-02\n": dt.datetime(2025, 1, 2)}
    bad = ["2025-02-29", "2025-13-01", "2025-01-00", "2025-01-01 24:00:00", "2025-01-01 10:60:00", "2025-01-01 10:00:60", "2025-1-1", "2025-01-01T10:00:00",
           " 2025-01-01", "2025-01-01 ", "2025-01-01 10:00", "2025-01-01 10:00:00Z", "2025-01-01 10:00:00.5", "12025-01-01", "+2025-01-01", "٢٠٢٥-01-01", "2025-01-02\u0085x", ""]
    texts = spark.createDataFrame([(t,) for t in [*good, *bad, "2025-01-03\u2028"]] + [(None,)], "t string")
    got = {r["t"]: r["v"] for r in texts.select("t", exports.parse_timestamp(F.col("t")).alias("v")).collect()}
    assert got == good | dict.fromkeys(bad) | {"2025-01-03\u2028": dt.datetime(2025, 1, 3), None: None}


def test_missing_texts_and_repeated_headers(spark):
    # Made-up export lines: a header that comes twice, a file without one, a header without text and a line without text.
    rows = [
        ("a", 1, "user_id,refund,user_id"), ("a", 1, "user_id,refund,user_id"), ("a", 2, "U1,t,U2"), ("a", 2, "U1,t,U2"), ("a", 3, None), ("a", 4, '"U,3",,'),
        ("b", 2, "U1,t"), ("c", 1, None), ("c", 2, "U1"), ("c", 3, ""), (None, 1, "user_id"), (None, 2, "U1"),
    ]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    got = Counter((r["file_name"], r["line_no"], r["status"], r["user_id"], r["refund"]) for r in exports.parse_export_lines(lines).collect())
    assert got == Counter({
        ("a", 2, "good", "U1", True): 2, ("a", 3, "good", None, None): 1, ("a", 4, "good", "U,3", None): 1, ("b", 2, "field_count", None, None): 1,
        ("c", 2, "field_count", None, None): 1, ("c", 3, "blank", None, None): 1, (None, 2, "field_count", None, None): 1,
    })


def test_each_date_is_matched_once_per_step(spark):
    lines = spark.createDataFrame([("a", 1, "user_id")], "file_name string, line_no long, line string")
    parsed = exports.parse_export_lines(lines)
    for table in (exports.good_events(parsed), exports.quarantine(parsed)):
        plan = table._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count(exports.DATE_PATTERN) == 2 * len(exports.DATE_COLUMNS)  # in the filter and in the columns
        assert "array_position" not in plan.partition("Join")[0]


def test_quarantine_and_summary_are_written(spark, data_root):
    from subfunnel.plans import exports as export_jobs
    from subfunnel.workspace import job_dir

    root = os.path.join(data_root, "sf0.01")
    lines = spark.read.parquet(os.path.join(root, "payment_exports.parquet"))
    want = brute_force([tuple(r) for r in lines.collect()])
    source = os.path.join(root, "payment_exports.parquet")
    good = sum(v[0] == "good" for v in want.values())
    for _ in range(3):
        assert export_jobs.csv_export_ingest(spark, root).count() == good
    assert spark.read.parquet(f"{job_dir(spark, 'csv_export_ingest', source)}/events").count() == good
    bad = spark.read.parquet(f"{job_dir(spark, 'csv_export_ingest', source)}/quarantine").collect()
    assert {(r["file_name"], r["line_no"]): r["reason"] for r in bad} == {k: v[0] for k, v in want.items() if v[0] not in ("good", "blank")}
    export_jobs.sankey_export_job(spark, root)
    assert spark.read.parquet(f"{job_dir(spark, 'sankey_export_job', source)}/summary_metrics").count() == 13


def test_sankey_export_writes_one_ordered_csv(spark, data_root):
    from subfunnel.plans import exports as export_jobs

    root = os.path.join(data_root, "sf0.001")
    edges = export_jobs.sankey_export_job(spark, root)
    path = edges.inputFiles()
    assert len(path) == 1
    with open(path[0].replace("file://", "").replace("file:", "")) as fh:
        text = fh.read().splitlines()
    assert text[0] == "source,target,value,conversion_rate"
    assert [t.split(",")[1] for t in text[1:]] == [
        "1st Payment", "Churn after Trial", "2nd Payment", "Churn after 1st", "3rd Payment",
        "Churn after 2nd", "4th Payment", "Churn after 3rd", "5th Payment", "Churn after 4th",
    ]


def test_read_payment_csv_binds_by_name(spark, scratch):
    from subfunnel.sources.csv_files import read_payment_csv

    path = os.path.join(scratch, "events.csv")
    # Made-up rows: reordered columns, an unknown column, a quoted comma and '17.10'.
    with open(path, "w") as fh:
        fh.write("payment_type,user_id,extra,install_date,event_date,refund,device_type,os_version\n")
        fh.write('free_trial,U1,x,2025-01-01,2025-01-01 09:30:00,False,"model_12, rev B",17.10\n')
        fh.write("recurrent,U1,x,2025-01-01,2025-01-08,t,m,17.10\n")
        fh.write("recurrent,,x,2025-01-01,,,m,18.0\n")
    rows = read_payment_csv(spark, path).orderBy("event_date").collect()
    assert [r["refund"] for r in rows] == [None, False, True]
    assert rows[1]["device_type"] == "model_12, rev B" and rows[1]["os_version"] == "17.10"
    assert rows[1]["event_date"] == dt.datetime(2025, 1, 1, 9, 30)
    assert rows[0]["user_id"] is None and rows[0]["country"] is None


def test_read_payment_csv_binds_every_file_by_its_own_header(spark, scratch):
    from subfunnel.sources.csv_files import read_payment_csv

    # Made-up files with their columns in different orders.
    for name, text in {"a.csv": "user_id,country,event_date\nU1,Spain,2025-01-01\n", "b c.csv": "country,event_date,user_id\nChile,2025-01-02,U2\nPeru,2025-01-03,U3\n", "d.csv": "user_id,country,event_date\nU4,Cuba,2025-01-04\n"}.items():
        with open(os.path.join(scratch, name), "w") as fh:
            fh.write(text)
    rows = sorted((r["user_id"], r["country"], r["event_date"].day) for r in read_payment_csv(spark, scratch).collect())
    assert rows == [("U1", "Spain", 1), ("U2", "Chile", 2), ("U3", "Peru", 3), ("U4", "Cuba", 4)]


def test_read_payment_csv_takes_line_breaks_in_quoted_fields(spark, scratch):
    from subfunnel.sources.csv_files import read_payment_csv

    # Made-up rows: line breaks, an empty line and doubled quotes within fields.
    with open(os.path.join(scratch, "a.csv"), "w", newline="") as fh:
        writer = csv.writer(fh)
        writer.writerows([["user_id", "device_type", "event_date"], ["U1", "two\nlines", "2025-01-01"], ["U2", 'a "b"\n\n,c', "2025-01-02"], ["U3", "m", ""]])
    rows = {r["user_id"]: (r["device_type"], r["event_date"] and r["event_date"].day) for r in read_payment_csv(spark, scratch).collect()}
    assert rows == {"U1": ("two\nlines", 1), "U2": ('a "b"\n\n,c', 2), "U3": ("m", None)}


def test_read_payment_csv_rejects_malformed_dates(spark, scratch):
    from subfunnel.sources.csv_files import read_payment_csv

    path = os.path.join(scratch, "bad.csv")
    with open(path, "w") as fh:
        fh.write("user_id,install_date,event_date\nU1,2025-01-01,31/12/2025\n")
    with pytest.raises(Exception):
        read_payment_csv(spark, path).collect()


def test_parse_event_dates_keeps_missing_and_rejects_malformed(spark):
    from subfunnel.sources.csv_files import parse_event_dates

    # Made-up text dates: both accepted forms, an empty and a missing value.
    good = spark.createDataFrame(
        [("U1", "2025-01-01", "2025-01-08 23:59:59"), ("U2", "", None)],
        "user_id string, install_date string, event_date string",
    )
    rows = parse_event_dates(good).orderBy("user_id").collect()
    assert rows[0]["install_date"] == dt.datetime(2025, 1, 1)
    assert rows[0]["event_date"] == dt.datetime(2025, 1, 8, 23, 59, 59)
    assert rows[1]["install_date"] is None and rows[1]["event_date"] is None
    bad = spark.createDataFrame([("U3", "2025-02-30", "2025-01-01")], good.schema)
    with pytest.raises(Exception, match="malformed install_date"):
        parse_event_dates(bad).collect()
