"""Import of CSV exports against Python's own CSV reader; the files here are made up for the tests."""

import csv
import os
import re

import pytest

from rakbuku.plans import exports
from rakbuku.sources.tables import SCHEMAS, Tables

FILES = {
    "a.csv": ['﻿"LISTING_ID", Product,extra', '1,"a ""b"", c",x', ' 2 ,back\\slash,', '3,,', "4,short", "5,too,many,f",
              'n/a,x,y', '6,br"oken,x', '7,"open,x', '8,"closed"x,y', "   ", "", "9,last", "1,again,x",
              "123456789012345678901234567890,long id,x"],
    "b.csv": ["gender,customer_name", "F,Ann", ",", '"M" ,Bob', '"M","  Bo, b "'],
    "c.csv": ["something,else", "1,2"],
    "d.csv": ["interests,response_id", "Novels; toys,11", '"Arts; Reading",12'],
    "e.csv": ["listing_id"],
}


def rows_of(files):
    return [(name, i, line) for name, lines in files.items() for i, line in enumerate(lines, 1)]


def read_by_python(rows):
    """The same rules with Python's CSV reader, which is lenient: lines with stray quotes are ruled out first."""
    names, out = {}, set()
    for file, number, line in sorted(rows):
        line = line.removeprefix("﻿") if number == 1 else line
        bare = re.sub(r'(^|(?<=,))"(?:[^"]|"")*"(?=,|$)', "", line)
        if not line.strip(" ") or '"' in bare:
            continue
        fields = [f.strip(" ") for f in next(csv.reader([line]), [""])]
        if number == 1:
            names[file] = [f.lower() for f in fields]
            continue
        head = names.get(file, [])
        kind = next((k for k, (column, _) in exports.KINDS.items() if column in head), None)
        if kind is None or len(fields) != len(head):
            continue
        found = tuple((fields[head.index(c.name)] or None) if c.name in head else None for c in SCHEMAS[exports.KINDS[kind][1]])
        if kind == "name" or re.fullmatch("[0-9]+", found[0] or ""):
            out.add((file, number, kind, found))
    return out


def good(lines):
    return {(r.file_name, r.line_num, r.kind, tuple(r.fields)) for r in exports.parsed(lines).where("reason is null").collect()}


def test_odd_lines(spark):
    rows = rows_of(FILES)
    lines = spark.createDataFrame(rows, SCHEMAS["export_lines"]).repartition(3)
    assert good(lines) == read_by_python(rows)
    reasons = {(r.file_name, r.line_num): r.reason for r in exports.parsed(lines).where("reason is not null").collect()}
    assert reasons == {("a.csv", 5): "too few fields", ("a.csv", 6): "too many fields", ("a.csv", 7): "no numeric id",
                       ("a.csv", 8): "misplaced quote", ("a.csv", 9): "misplaced quote", ("a.csv", 10): "misplaced quote",
                       ("a.csv", 13): "too few fields", ("b.csv", 4): "misplaced quote"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_exports_of_the_tables(spark, data_root, odd_dir, folder):
    lines = Tables(spark, odd_dir if folder == "odd" else os.path.join(data_root, folder)).export_lines
    assert good(lines) == read_by_python([tuple(r) for r in lines.collect()])
