"""CSV merge and JSON Lines hand-off keep text and values exactly."""

import datetime as dt
import os

from wayfarer.sources.csv_files import consolidate_csv
from wayfarer.sources.json_records import round_trip


def test_consolidate_latin1_csv(spark, tmp_path):
    # Made-up files for the test: three collectors' exports with different headers.
    a = tmp_path / "a.csv"
    b = tmp_path / "b.csv"
    c = tmp_path / "c.csv"
    a.write_bytes('name,price\n"Caf\xe9 ""Lama"", Bandung",00123\nDanau,NA\nDanau,NA\n'.encode("latin-1"))
    b.write_bytes('price,name\n5000,"Line\nbreak"\n'.encode("latin-1"))
    c.write_bytes("name,city\n  Pura  ,Ubud\n".encode("latin-1"))
    out = consolidate_csv(spark, [str(a), str(b), str(c)], str(tmp_path / "merged"))
    assert out.columns == ["name", "price", "city"]
    got = sorted(tuple(r) for r in out.collect())
    assert got == sorted([('Café "Lama", Bandung', "00123", None), ("Danau", None, None),
                          ("Danau", None, None), ("Line\nbreak", "5000", None), ("  Pura  ", None, "Ubud")])
    written = "".join(open(os.path.join(tmp_path / "merged", f), encoding="utf-8").read()
                      for f in os.listdir(tmp_path / "merged") if f.endswith(".csv"))
    assert "Café" in written


def test_json_round_trip(spark, tmp_path):
    df = spark.createDataFrame(
        [(1, float("nan"), "08:00:00", dt.datetime(2024, 5, 1, 1, 2, 3, 999999), None),
         (1, float("nan"), "08:00:00", dt.datetime(2024, 5, 1, 1, 2, 3, 999999), None),
         (2, 1.25, None, None, dt.datetime(2024, 1, 1))],
        "id bigint, x double, visit string, created_at timestamp_ntz, deleted_at timestamp_ntz")
    back = round_trip(spark, df, str(tmp_path / "r1"))
    assert [tuple(r) for r in back.orderBy("id").collect()] == [
        (1, None, "08:00:00", "2024-05-01 01:02:03", None), (1, None, "08:00:00", "2024-05-01 01:02:03", None),
        (2, 1.25, None, None, "2024-01-01 00:00:00")]
    lines = [line for f in sorted(os.listdir(tmp_path / "r1")) if f.endswith(".json")
             for line in open(os.path.join(tmp_path / "r1", f)) if line.strip()]
    assert len(lines) == 3
    by_id = {}
    for line in lines:
        by_id.setdefault(line.split(",")[0], []).append(line)
    first = by_id['{"id":1'][0]
    assert '"x":null' in first and '"deleted_at":null' in first
    assert '"created_at":"2024-05-01 01:02:03"' in first
    assert '"visit":null' in by_id['{"id":2'][0] and '"created_at":null' in by_id['{"id":2'][0]
    again = round_trip(spark, back, str(tmp_path / "r2"))
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, back.collect()), key=str)
