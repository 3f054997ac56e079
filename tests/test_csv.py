"""CSV round trips keep types, NULLs, accents, quotes and white space."""

from __future__ import annotations

import glob

from panelstar.sources.csv import files_with_quoted_breaks, read_feed_csv, write_csv_with_bom


def test_round_trip_with_bom_tokens_and_quotes(spark, scratch):
    rows = [
        ("São, \"Vale\"", "NA", 1990, " 1.5 "),
        ("Line\nbreak", None, 1991, "N.A."),
        ("\ttab", "X", 1992, "NaN"),
        ("", "n/a", 1993, "#N/A"),
    ]
    df = spark.createDataFrame(rows, "entity string, code string, year int, v string")
    path = f"{scratch}/feed"
    write_csv_with_bom(df, path, single_file=True)
    part = glob.glob(f"{path}/part-*.csv")[0]
    with open(part, "rb") as fh:
        assert fh.read(3) == b"\xef\xbb\xbf"
    back = read_feed_csv(spark, path, {"entity": "string", "code": "string", "year": "int", "v": "string"})
    assert back.columns == ["entity", "code", "year", "v"]
    got = sorted((tuple(r) for r in back.collect()), key=lambda r: r[2])
    assert got == [
        ("São, \"Vale\"", None, 1990, " 1.5 "),
        ("Line\nbreak", None, 1991, "N.A."),
        ("\ttab", "X", 1992, None),
        (None, None, 1993, None),
    ]


def test_only_files_with_quoted_line_breaks_stay_whole(spark, scratch):
    columns = {"id": "int", "v": "string"}
    plain = spark.range(20000).selectExpr("id", "concat('say \"', id, '\", then') AS v")
    broken = spark.createDataFrame([(-1, "two\nlines"), (-2, None)], "id int, v string")
    for name, df in (("a b", plain), ("c", broken)):
        write_csv_with_bom(df, f"{scratch}/feed/part={name}", single_file=True)
    path = f"{scratch}/feed/*/*.csv"
    assert [x.split("part=")[1][0] for x in files_with_quoted_breaks(spark, path)] == ["c"]
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100000")
    try:
        back = read_feed_csv(spark, path, columns)
        assert back.rdd.getNumPartitions() > 3
        got = {r.id: r.v for r in back.collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(got) == 20002 and got[-1] == "two\nlines" and got[-2] is None
    assert got[19999] == 'say "19999", then'
