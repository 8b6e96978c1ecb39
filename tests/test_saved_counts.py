"""Saved per-second count lines: ranking within runs and the lines it must leave out."""

from __future__ import annotations

from logsift.plans import quality

DDL = "count_line_id BIGINT, run_id BIGINT, part_file STRING, line_no BIGINT, value STRING"

# Made-up count lines of two runs, with a copy file and every kind of damage.
ROWS = [
    (1, 1, "part-r-00000", 1, "00:00:01\t5"),
    (2, 1, "part-r-00001", 1, "00:00:02\t7"),
    (3, 1, "part-r-copy-00000", 1, "00:00:01\t5"),
    (4, 1, "part-r-00000", 2, "00:00:03 4"),
    (5, 1, "part-r-00000", 3, "00:00:04\t6x"),
    (6, 1, "part-r-00000", 4, "00:00:05\t8\r"),
    (7, 2, "part-r-00000", 1, "00:00:06\t-3"),
    (8, 2, "part-r-00000", 2, "00:00:07\t4294967296"),
    (9, 2, "part-r-00000", 3, "00:00:08\t99999999999999999999"),
    (10, 2, "part-r-00000", 4, "00:01\t4294967296"),
]


def test_ranking_keeps_copies_and_odd_counts(spark):
    df = spark.createDataFrame(ROWS, DDL)
    got = [tuple(r) for r in quality.rank_saved_counts(df).collect()]
    assert got == [
        (1, "00:00:02", 7), (1, "00:00:01", 5), (1, "00:00:01", 5),
        (2, "00:00:07", 4294967296), (2, "00:01", 4294967296), (2, "00:00:06", -3),
    ]


def test_quarantine_gives_a_reason_per_bad_line(spark):
    df = spark.createDataFrame(ROWS, DDL)
    got = {r["count_line_id"]: r["reason"] for r in quality.saved_count_quarantine(df).collect()}
    assert got == {4: "no_tab", 5: "bad_count", 6: "bad_count", 9: "bad_count"}


def test_ranked_text_per_run(spark, scratch):
    df = spark.createDataFrame(ROWS, DDL)
    quality.write_ranked_saved_counts(df, scratch + "/ranked")
    back = {
        r["run_id"]: r["value"]
        for r in spark.read.text(scratch + "/ranked").selectExpr("CAST(run_id AS BIGINT) AS run_id", "value").limit(100).collect()
    }
    assert set(back) == {1, 2}
