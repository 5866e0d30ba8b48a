"""Text parsing of link lines and edge lines."""

import pytest

from graphloom.sources import lines as L

LINK_CASES = [
    ("1 2", ("1", "2")),
    ("1 2 ", ("1", "2")),
    ("1 2 3", ("1", "2")),
    ("1  2", ("1", "2")),
    ("1\t2", ("1", "2")),
    (" 1 2", ("", "1")),
    ("a b", ("a", "b")),
    ("# note", ("#", "note")),
    ("", None),
    ("1", None),
    ("1 ", None),
    ("   ", None),
]

EDGE_CASES = [
    ("1 2", (1, 2)),
    ("1 2 ", (1, 2)),
    ("1 2 3", (1, 2)),
    ("-5 +7", (-5, 7)),
    ("1  2", None),
    ("1\t2", None),
    (" 1 2", None),
    ("a b", None),
    ("# note", None),
    ("", None),
    ("1", None),
    ("1 ", None),
    ("1.0 2", None),
    ("99999999999999999999 1", None),
    ("9223372036854775807 -9223372036854775808", (9223372036854775807, -9223372036854775808)),
]


def frame(spark, cases):
    rows = [(i, "f", i + 1, line) for i, (line, _) in enumerate(cases)]
    return spark.createDataFrame(rows, "line_id long, file string, line_no int, line string")


def test_link_lines(spark):
    got = {r["line_id"]: r for r in L.parse_link_lines(frame(spark, LINK_CASES)).collect()}
    for i, (_, expected) in enumerate(LINK_CASES):
        row = got[i]
        if expected is None:
            assert not row["valid"] and row["src"] is None and row["dst"] is None
        else:
            assert row["valid"] and (row["src"], row["dst"]) == expected


def test_edge_lines(spark):
    got = {r["line_id"]: r for r in L.parse_edge_lines(frame(spark, EDGE_CASES)).collect()}
    for i, (_, expected) in enumerate(EDGE_CASES):
        row = got[i]
        if expected is None:
            assert not row["valid"] and row["src"] is None
        else:
            assert row["valid"] and (row["src"], row["dst"]) == expected


def test_strict_links_fail_on_short_line(spark):
    df = frame(spark, [("a b", None), ("lonely", None)])
    with pytest.raises(Exception, match="fewer than two tokens"):
        L.strict_links(df).collect()


def test_strict_edges_fail_on_bad_line(spark):
    df = frame(spark, [("1 2", None), ("1\t2", None)])
    with pytest.raises(Exception, match="unparsable edge line"):
        L.strict_edges(df).collect()


def test_text_files_round_trip(spark, tmp_path):
    links = tmp_path / "links.txt"
    links.write_text("a b\nb c\nc a\nc d")
    got = sorted(tuple(r) for r in L.read_links(spark, str(links)).collect())
    assert got == [("a", "b"), ("b", "c"), ("c", "a"), ("c", "d")]
    edges = tmp_path / "friends.edges"
    edges.write_text("12 7\n7 12\n40 -3\n")
    got = sorted(tuple(r) for r in L.read_edges(spark, str(edges)).collect())
    assert got == [(7, 12), (12, 7), (40, -3)]


def test_integers_and_powers_of_two(spark):
    from pyspark.sql import functions as F

    from graphloom.functions.columns import is_long_token
    from graphloom.sources.generators import power_of_two

    tokens = spark.createDataFrame([("12",), ("-3",), ("2\r",), ("2\n",), ("",)], "t string")
    assert [r[0] for r in tokens.select(is_long_token(F.col("t"))).collect()] == [True, True, False, False, False]
    sizes = [1, 2, 3, 4, 5, 2**29, 2**29 + 1, 2**31, 2**39, 2**47]
    found = spark.createDataFrame([(n,) for n in sizes], "n long").select(power_of_two(F.col("n"))).collect()
    assert [r[0] for r in found] == [2, 2, 4, 4, 8, 2**29, 2**30, 2**31, 2**39, 2**47]
