"""Delimited extracts: records over several lines, line counts, inferred types."""

from __future__ import annotations

import csv
import io
import random

import pytest

from marketlens.operators.audit import (
    audit_incomplete_rows, audit_inferred_types, audit_missing, audit_numeric, audit_numeric_text, audit_replacement_chars, column_profile,
)
from marketlens.sources.delimited import BOM, first_lines, line_count, numbered_lines, read_published_extract

# Made-up fields that a careless reader splits, joins or trims.
FIELDS = ["x", "", " padded ", "a;b", 'a "quote"', "two\nlines", "\n", "é\r\nw\n\n\nz", '"\n"', "long " * 30]


def write(path, rows: list[list[str]], end: str = "\n") -> str:
    out = io.StringIO()
    out.write(f"{BOM}a preamble{end}")
    csv.writer(out, delimiter=";", lineterminator=end).writerows([["A", "B", "C"], *rows])
    path.write_bytes(out.getvalue().encode())
    return str(path)


@pytest.fixture(params=[200, 1 << 20])
def part_bytes(spark, request):
    """Files are cut into parts of this size, most of them inside a field."""
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    spark.conf.set("spark.sql.files.maxPartitionBytes", request.param)
    spark.conf.set("spark.sql.files.openCostInBytes", 0)
    yield
    for key, value in before.items():
        spark.conf.set(key, value)


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_fields_keep_their_line_breaks(spark, tmp_path, part_bytes, end):
    rows = [random.Random(i).choices(FIELDS, k=3) for i in range(60)]
    path = write(tmp_path / "extract.csv", rows, end)
    found = read_published_extract(spark, path, ["C", "A"]).orderBy("LINHA_DADOS").collect()
    assert [tuple(r) for r in found] == [(i + 1, r[2] or None, r[0] or None) for i, r in enumerate(rows)]
    inner = sum(f.count("\n") for r in rows for f in r)
    feeds = 2 + len(rows) + inner
    assert tuple(line_count(spark, path).first()) == (feeds, feeds - 2, len(rows), inner)
    lines = numbered_lines(spark, path).orderBy("LINHA").collect()
    assert [r.LINHA for r in lines] == list(range(feeds)) and lines[0].value == f"a preamble{end[:-1]}"


def test_last_line_without_a_line_feed_and_files_without_records(spark, tmp_path):
    path = tmp_path / "extract.csv"
    path.write_text("a preamble\nA;B\n1;2")
    assert tuple(line_count(spark, str(path)).first()) == (2, 0, 1, -1)
    assert read_published_extract(spark, str(path), ["B"]).first().B == "2"
    path.write_text("")
    assert tuple(line_count(spark, str(path)).first()) == (0, 0, 0, 0)
    with pytest.raises(ValueError, match="no header"):
        read_published_extract(spark, str(path))


def test_broken_files_are_refused(spark, tmp_path):
    path = write(tmp_path / "extract.csv", [["1", "2", "3"]])
    with pytest.raises(ValueError, match="missing required columns"):
        read_published_extract(spark, path, ["A", "D"])
    (tmp_path / "open.csv").write_text('a preamble\nA;B\n1;"no end\n2;3\n')
    with pytest.raises(ValueError, match="no end"):
        read_published_extract(spark, str(tmp_path / "open.csv"), ["A"])


def test_a_replaced_file_is_read_anew(spark, tmp_path):
    for n in (3, 1):
        path = write(tmp_path / "extract.csv", [["1", "2", "3"]] * n)
        assert read_published_extract(spark, path, ["A"]).count() == n


def test_a_late_text_value_changes_the_type(spark):
    rows = [(str(i), f"{i}.5" if i == 700 else str(i), "true", "NA", "9" * 30) for i in range(1000)]
    table = spark.createDataFrame(rows, "a string, b string, c string, d string, e string").repartition(7)
    columns = table.columns
    assert {r.COLUNA: (r.TIPO_INFERIDO, r.VALORES) for r in audit_inferred_types(table, columns).collect()} == {
        "a": ("bigint", 1000), "b": ("double", 1000), "c": ("boolean", 1000), "d": (None, 0), "e": ("double", 1000)}
    late = table.unionByName(spark.createDataFrame([("n/a", "n/a", "0", "", None)], table.schema))
    assert {r.COLUNA: r.TIPO_INFERIDO for r in audit_inferred_types(late, columns).collect()} == {
        "a": "string", "b": "string", "c": "string", "d": None, "e": "double"}


def test_number_profile(spark):
    table = spark.createDataFrame([("1.234,5", "x"), (" 1.234 ", "-2"), ("", None), (None, "y"), ("-3e1", "z")], "a string, b string")
    assert {r.COLUNA: tuple(r)[1:] for r in audit_numeric(table, ["a", "b"]).collect()} == {
        "a": (3, 3, 100.0, 1, -30.0, 1234.5), "b": (4, 1, 25.0, 1, -2.0, -2.0)}
    assert {tuple(r) for r in audit_numeric_text(table, ["a", "b"]).collect()} == {("a", True, 1, 2), ("b", False, 0, 0)}


def test_one_pass_serves_all_profiles_by_column(spark):
    table = spark.createDataFrame([("1", None), (" ", "\ufffd"), ("2,5", "x")], "a string, b string")
    profile = spark.createDataFrame(column_profile(table, ["a", "b"]).collect(), column_profile(table, ["a", "b"]).schema)
    for section in (audit_missing, audit_incomplete_rows, audit_replacement_chars, audit_numeric, audit_numeric_text, audit_inferred_types):
        shared = section(None, ["a", "b"], profile=profile)  # without the records
        assert sorted(shared.collect()) == sorted(section(table, ["a", "b"]).collect())
    assert audit_incomplete_rows(None, ["a", "b"], profile=profile).collect() == [(3, 2)]


def test_lines_are_not_shuffled_to_number_them(spark, tmp_path):
    path = write(tmp_path / "extract.csv", [["1", "2", "3"]] * 9)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        for lines in (numbered_lines(spark, path), read_published_extract(spark, path, ["A"])):
            assert "SortMergeJoin" not in lines._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_first_lines_are_those_of_the_first_files(spark, tmp_path):
    for i in range(12):
        (tmp_path / f"{i:02}.csv").write_text(f"{BOM if i == 0 else ''}{i}a\n{i}b\n" + f"{i}c\n" * 9 * i)
    lines = first_lines(spark, str(tmp_path), 16)
    expected = numbered_lines(spark, str(tmp_path)).where("LINHA < 16")
    assert lines.count() == 16 and lines.dtypes == expected.dtypes
    assert lines.orderBy("LINHA").collect() == expected.orderBy("LINHA").collect()
