"""CSV pages read by header name, checked against Python's csv module."""

import csv
import io
import os

import pyarrow.parquet as pq

from statstar.plans.pages import page_rows
from statstar.schema import OBSERVATION_COLUMNS


def brute_force_rows(reply_id, body):
    """Parse one body the slow way: header mapping, empty unquoted field -> None."""
    if body.startswith("\ufeff"):
        body = body[1:]
    if body.endswith("\r\n"):
        body = body[:-2]
    elif body.endswith("\n"):
        body = body[:-1]
    lines = body.replace("\r\n", "\n").split("\n")
    header = next(csv.reader([lines[0]]))
    out = []
    for i, line in enumerate(lines[1:], start=1):
        fields = next(csv.reader([line]), [])
        # csv cannot tell '' from "", so find the quoted empties by scanning the line.
        quoted_empty = _quoted_empty_positions(line)
        row = {}
        for c in OBSERVATION_COLUMNS:
            if c in header:
                j = header.index(c)
                v = fields[j] if j < len(fields) else None
                if v == "" and j not in quoted_empty:
                    v = None
                row[c] = v
            else:
                row[c] = None
        out.append((reply_id, i, *[row[c] for c in OBSERVATION_COLUMNS]))
    return out


def _quoted_empty_positions(line):
    positions, field, i, n = set(), 0, 0, len(line)
    while i <= n:
        if i < n and line[i] == '"':
            start = i
            i += 1
            while i < n:
                if line[i] == '"' and i + 1 < n and line[i + 1] == '"':
                    i += 2
                elif line[i] == '"':
                    break
                else:
                    i += 1
            if i == start + 1:
                positions.add(field)
            i += 1
        while i < n and line[i] != ",":
            i += 1
        field += 1
        i += 1
    return positions


def test_landed_bodies_match_python_csv(spark, odd_dir):
    pages = spark.read.parquet(os.path.join(odd_dir, "landed_pages.parquet")).where("status = 200")
    got = sorted(tuple(r) for r in page_rows(pages).collect())
    table = pq.read_table(os.path.join(odd_dir, "landed_pages.parquet")).to_pylist()
    want = sorted(row for r in table if r["status"] == 200
                  for row in brute_force_rows(r["reply_id"], r["body"]))
    assert got == want


def test_harmonized_pages_are_the_distinct_parsed_records(spark, odd_dir, scratch_dir):
    from statstar.plans.pages import harmonize_landed_pages
    got = harmonize_landed_pages(spark, odd_dir, base_uri=scratch_dir, namespace="pages_ns")
    rows = sorted(set(tuple(r[:-1]) for r in
                      (tuple(x) for x in got.collect())), key=repr)
    table = pq.read_table(os.path.join(odd_dir, "landed_pages.parquet")).to_pylist()
    want = sorted({row[2:] for r in table if r["status"] == 200
                   for row in brute_force_rows(r["reply_id"], r["body"])}, key=repr)
    assert rows == want
    assert got.count() == len(want)
    assert {r.snapshot_date for r in got.select("snapshot_date").distinct().collect()} == {"2025-01-09"}


def test_year_with_a_line_break_is_no_year(spark):
    from statstar.functions.numbers import is_four_digit_year
    years = spark.createDataFrame([("2020",), ("2020\n",), ("20201",), ("٢٠٢٠",)], "y string")
    assert [r[0] for r in years.select(is_four_digit_year("y")).collect()] == [True, False, False, False]
