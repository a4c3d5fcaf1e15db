"""Odd topic messages and output folders, made up for these tests."""

import datetime as dt

import pytest

from tideflow import cli
from tideflow.session import shared_dir
from tideflow.sources import topics

GOOD = [
    ('{"id":"a","ts":1,"vc":2,"x":1,"x":2}', "a", 1, 2),
    ('{"id":"a","ts":-0,"vc":-999999999}', "a", 0, -999999999),
    ('{"id":"a","ts":1772409600123,"vc":null}', "a", 1772409600123, None),
    ('{"id":"a\\"b","ts":1,"vc":2147483647}', 'a"b', 1, 2147483647),
    ('{"id":"a","ts":1,"vc":2}', "a", 1, 2),
    (' {"vc":null, "ts":-5, "id":"é", "other":[1,{"x":2}]} ', "é", -5, None),
    ('{"id":"a","ts":1772409600123000000}', "a", 1772409600123000000, None),
]
BAD = [
    '{"id":"a","ts":1,"vc":2} trailing',
    '{"id":"a","ts":1,"vc":2}{"id":"b","ts":1,"vc":2}',
    '{"id":"a","ts":1,"vc":2}}',
    '{"id":"a","ts":1,"vc":2}]',
    '{"id":"a","ts":1,"vc":2},"x"] ',
    '[{"id":"a","ts":1,"vc":2}]',
    '{"id":"a","ts":"1","vc":2}',
    '{"id":7,"ts":1}',
    '{"id":"a","ts":01,"vc":2}',
    '{"id":"a","ts":1,"vc":2147483648}',
    '{"id":"","ts":1,"vc":2}',
    '{"id":"a","ts":1,"vc":2}\n{',
    "",
    None,
]


def test_json_messages(spark):
    rows = [("t", 0, i, None if v is None else v.encode()) for i, v in enumerate([g[0] for g in GOOD] + BAD)]
    parsed = topics.parse_topic(spark.createDataFrame(rows, "topic string, partition int, offset bigint, value binary"), "t", "json")
    good = topics.typed_readings(parsed).orderBy("offset").collect()
    assert [(r.id, r.ts, r.vc) for r in good] == [g[1:] for g in GOOD]
    assert [r.event_date for r in good] == [dt.date(1970, 1, 1)] * 2 + [dt.date(2026, 3, 2)] + [dt.date(1970, 1, 1)] * 2 + [dt.date(1969, 12, 31), None]
    assert topics.quarantined(parsed).count() == len(BAD)


def test_all_outputs_are_written_or_refused(spark, sf01, tmp_path):
    cli.main(["threshold_side_output", "--input", sf01, "--output", f"{tmp_path}/all", "--all-outputs", f"{tmp_path}/parts"])
    total = spark.read.parquet(f"{tmp_path}/all").count()
    parts = [spark.read.parquet(f"{tmp_path}/parts/output{i}") for i in (0, 1)]
    assert sum(p.count() for p in parts) == total and parts[1].where("vc <= 5").isEmpty()
    with pytest.raises(SystemExit):
        cli.main(["page_view_count", "--input", sf01, "--output", f"{tmp_path}/x", "--all-outputs", f"{tmp_path}/y"])


def test_shared_folder_without_setting(spark):
    assert shared_dir(spark) == shared_dir(spark)
