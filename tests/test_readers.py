"""Readers and writers of text formats, on small files the tests write."""

import datetime as dt
import os

from strata.sources.readers import date_spine, read_delimited, read_json_lines, write_and_read, write_text_lines
from strata.sources.tables import read_table


def test_delimited_quarantines_malformed_lines(spark, scratch):
    path = os.path.join(scratch, "flights.csv")
    with open(path, "w") as fh:
        fh.write("date,delay,distance,origin,destination\n")
        fh.write("01011245,5,100,AAA,BBB\n")
        fh.write("1011245,-3,100,AAA,BBB\n")
        fh.write("02011245,not-a-number,100,AAA,BBB\n")  # deliberately malformed row, made up for the test
    good, bad = read_delimited(spark, path, "date STRING, delay INT, distance INT, origin STRING, destination STRING")
    rows = sorted(good.collect())
    assert [r.date for r in rows] == ["01011245", "1011245"]  # leading zero kept
    assert len(bad.collect()) == 1


def test_tab_separated_without_header(spark, scratch):
    path = os.path.join(scratch, "airports.tsv")
    with open(path, "w") as fh:
        fh.write("QAC\tQ City\tQA\nQBE\tB City\tQB\n")
    good, bad = read_delimited(spark, path, "IATA STRING, City STRING, State STRING", header=False, sep="\t")
    assert good.count() == 2 and len(bad.collect()) == 0


def test_json_lines_quarantine(spark, scratch):
    path = os.path.join(scratch, "events.json")
    with open(path, "w") as fh:
        fh.write('{"url": "/a", "host": "h.example", "event_time": "2023-01-01T00:00:00.000Z"}\n')
        fh.write('{"url": "/b", "host": \n')  # truncated record, made up for the test
    good, bad = read_json_lines(spark, path, "url STRING, host STRING, event_time STRING")
    assert good.count() == 1 and len(bad.collect()) == 1


def test_format_round_trips_keep_rows(spark, small_dir, scratch):
    flights = read_table(spark, small_dir, "flights")
    for fmt in ("parquet", "orc", "json", "csv"):
        back = write_and_read(flights, os.path.join(scratch, f"flights_{fmt}"), fmt)
        assert back.exceptAll(flights).count() == 0 and flights.exceptAll(back).count() == 0
    text = write_text_lines(flights, "origin", os.path.join(scratch, "origins_text"))
    assert text.count() == flights.count()


def test_date_spine_is_inclusive(spark):
    days = [r.day for r in date_spine(spark, dt.date(2023, 1, 30), dt.date(2023, 2, 2)).collect()]
    assert days == [dt.date(2023, 1, 30), dt.date(2023, 1, 31), dt.date(2023, 2, 1), dt.date(2023, 2, 2)]
