"""CSV files as they are delivered: columns in any order, wide rows, repeated headers, quoted line breaks."""

from __future__ import annotations

from pathlib import Path

import pytest

from slaspark.schemas import TABLES
from slaspark.sources.csv import MissingHeaderError, header_layouts, read_bom_csv, read_unquoted_by_header


def test_columns_are_found_by_header(spark, scratch_dir):
    folder = Path(scratch_dir)
    wide = ",".join(f"c{i}" for i in range(64))
    (folder / "a.csv").write_bytes(f"{wide},Número,Texto\n{',' * 64}1,ñ \"x\n{wide},Número,Texto\n{',' * 64}2,\n".encode("latin-1"))
    (folder / "b.csv").write_bytes("Texto,Número\r\nNULL,3\r\n\r\n a,4\r\nshort\r\n".encode("latin-1"))
    got = read_unquoted_by_header(spark, scratch_dir, {"Número": "n", "Texto": "t"})
    assert {tuple(r) for r in got.collect()} == {("1", 'ñ "x'), ("2", None), ("3", None), ("4", " a"), (None, "short")} and got.count() == 5
    (folder / "c.csv").write_text("Texto\nx\n")
    with pytest.raises(MissingHeaderError):
        read_unquoted_by_header(spark, scratch_dir, {"Número": "n", "Texto": "t"})


def test_files_are_grouped_by_column_order(spark, scratch_dir):
    folder = Path(scratch_dir, "día 1%20", "day=2")
    folder.mkdir(parents=True)
    for i in range(12):
        (folder / f"{i}.csv").write_text("a,b\n1,x\n" if i % 3 else "b,c,a\ny,,2\n")
    (folder / "empty.csv").write_text("")
    found = {positions: len(files) for positions, files in header_layouts(spark, scratch_dir, ["a", "b"], "UTF-8")}
    assert found == {(1, 2): 8, (3, 1): 4}
    got = read_unquoted_by_header(spark, scratch_dir, {"a": "n", "b": "t"})
    assert sorted(map(tuple, got.collect())) == [("1", "x")] * 8 + [("2", "y")] * 4


def test_quoted_text_may_hold_line_breaks(spark, scratch_dir):
    text = '\ufeffassistant_state,assistant_id,assistant_nickname,assistant_bia,assistant_type,assistant_advantage\r\n'
    text += 'Activo,1,"two\nlines, ""quoted""",,RPA,SI\r\nInactivo,2,"\u00a0x",NO,RDA,\r\n'
    Path(scratch_dir, "robots.csv").write_bytes(text.encode())
    got = read_bom_csv(spark, scratch_dir, TABLES["robots"]).collect()
    assert sorted(map(tuple, got)) == [(1, 'two\nlines, "quoted"', None, "Activo", "RPA", "SI"), (2, "\u00a0x", "NO", "Inactivo", "RDA", None)]
