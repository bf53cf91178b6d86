"""The profile of two small files, worked out by hand."""

from datetime import datetime

from fareline.plans.profile import file_profile


def test_file_profile(spark):
    start = datetime(2024, 3, 10, 2, 30)
    rows = [("a", 1, 0.0, "x", start), ("a", 2**53, -0.0, "X", start), ("a", 2**53 + 1, None, "x ", None), ("b", None, 2.5, None, start)]
    table = spark.createDataFrame(rows, "source_file string, ID bigint, Fee double, flag string, begun timestamp_ntz")
    found = {tuple(r)[:2]: tuple(r)[2:] for r in file_profile(table, ["id", "fee", "flag", "begun", "absent"]).collect()}
    assert found == {
        ("a", "id"): ("integer", 3, 0, 3, 1.0, 2.0**53),
        ("a", "fee"): ("double", 3, 1, 1, 0.0, 0.0),
        ("a", "flag"): ("text", 3, 0, 3, None, None),
        ("a", "begun"): ("timestamp", 3, 1, 1, None, None),
        ("a", "absent"): (None, 3, 3, 0, None, None),
        ("b", "id"): ("integer", 1, 1, 0, None, None),
        ("b", "fee"): ("double", 1, 0, 1, 2.5, 2.5),
        ("b", "flag"): ("text", 1, 1, 0, None, None),
        ("b", "begun"): ("timestamp", 1, 0, 1, None, None),
        ("b", "absent"): (None, 1, 1, 0, None, None),
    }
    assert file_profile(table.limit(0), ["id"]).count() == 0
