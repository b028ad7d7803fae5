"""Types of columns in CSV exports."""

from __future__ import annotations

from riskbeam.sources import exports


def test_types_despite_missing_words(spark, tmp_path):
    lines = ['id,"amount",note,empty,big,mixed,odd.name', '1,NA,"a, ""b""\nc",,9223372036854775807,1,"x"', '"2",1.5,None,NaN,12,2.0,',
             '3,-1e3," NA ","null",9223372036854775808,z,x', '4,"n/a",nan,N/A,"",Infinity,"NULL"']
    for part, rows in enumerate((lines[1:3], lines[3:])):
        (tmp_path / "csv").mkdir(exist_ok=True)
        (tmp_path / "csv" / f"part-{part}.csv").write_text("\n".join([lines[0], *rows]) + "\n")
    report = exports.load_exports(spark, {"t": f"{tmp_path}/csv"}, f"{tmp_path}/tables")
    got = {r["column_name"]: tuple(r)[2:] for r in report.collect()}  # the two largest numbers are the same double
    assert got == {"id": (1, "bigint", 0, 4, 10.0), "amount": (2, "double", 2, 2, -998.5), "note": (3, "string", 2, 2, None),
                   "empty": (4, "double", 4, 0, None), "big": (5, "double", 1, 2, 2.0**64), "mixed": (6, "string", 0, 4, None),
                   "odd.name": (7, "string", 2, 1, None)}
    notes = {r["id"]: r["note"] for r in spark.read.parquet(f"{tmp_path}/tables/t.parquet").collect()}
    assert notes == {1: 'a, "b"\nc', 2: None, 3: " NA ", 4: None}
