"""CSV import: every record becomes a row or a reject. The files are made up for the test."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import types as T

from firmflow.sources.statement_csv import read_statement_csv

SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType()), T.StructField("on", T.DateType()),
                       T.StructField("at", T.TimestampType()), T.StructField("x", T.DoubleType()), T.StructField("n", T.IntegerType())])

FIRST = '''"","id","name","on","at","x","n"
"1",1,"plain",2012-01-31,2012-02-01T10:00:00Z,1.5,7
"2",2,"a, ""quoted"" word
and a second line",NA,NA,NA,NA
"3",3,"NA",2012-01-31,2012-02-01 10:00:00.123456,NaN,-1
"4",4,"",2012-01-31,NA,Inf,0
"5",5," East ",2012-01-31,NA,-Infinity,0
"6",6,"too few",2012-01-31
"7",7,"too many",2012-01-31,NA,1,1,1
"8",8,"not a number",2012-01-31,NA,one,1
"9",9,"too large for the type",2012-01-31,NA,1,3000000000
"10",10,"no such day,
on two lines",2012-02-31,NA,1,1
'''
SECOND = "n,x,name,id,at,on\n4,2,other order,11,NA,NA\n"


def test_rows_and_rejects(spark, tmp_path):
    (tmp_path / "a.csv").write_text(FIRST)
    (tmp_path / "b.csv").write_text(SECOND)
    (tmp_path / "empty.csv").write_text("")
    (tmp_path / "header.csv").write_text("id,name,on,at,x,n\n")
    got = read_statement_csv(spark, str(tmp_path), SCHEMA)
    rows = {r.id: r for r in got.rows.collect()}
    assert got.rows.columns == ["id", "name", "on", "at", "x", "n"] and sorted(rows) == [1, 2, 3, 4, 5, 11]
    assert rows[2].name == 'a, "quoted" word\nand a second line' and rows[2][2:] == (None,) * 4
    assert [rows[i].name for i in (3, 4, 5)] == [None, "", " East "]
    assert [rows[i].x for i in (1, 3, 4, 5, 11)] == [1.5, None, None, None, 2.0]
    assert rows[3].at.microsecond == 123456 and str(rows[1].on) == "2012-01-31" and rows[11].n == 4
    rejects = sorted(r.raw_record for r in got.rejects.collect())
    assert rejects == sorted([*FIRST.splitlines()[7:11], '"10",10,"no such day,\non two lines",2012-02-31,NA,1,1'])


def test_many_records_in_many_files(spark, tmp_path):
    """Rejects keep their own text also when a file is longer than the reader's buffer."""
    rows = [(i, f"line one {i}\nline, two", i / 7 if i % 97 else math.nan) for i in range(60_000)]
    for part in range(3):
        lines = [f'{i},"{name}",NA,NA,{"bad" if i % 1000 == 5 else "NaN" if x != x else x},1' for i, name, x in rows[part::3]]
        (tmp_path / f"{part}.csv").write_text("id,name,on,at,x,n\n" + "\n".join(lines))
    got = read_statement_csv(spark, str(tmp_path), SCHEMA)
    assert {(r.id, r.name, r.x) for r in got.rows.collect()} == {(i, n, None if x != x else x) for i, n, x in rows if i % 1000 != 5}
    assert {r.raw_record for r in got.rejects.collect()} == {f'{i},"{n}",NA,NA,bad,1' for i, n, _ in rows if i % 1000 == 5}


def test_column_must_be_there(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id,name\n1,x\n")
    with pytest.raises(ValueError, match="on, at, x, n"):
        read_statement_csv(spark, str(tmp_path), SCHEMA)
