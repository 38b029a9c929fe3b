"""The report as CSV: snapshots are kept side by side, and an export replaces the last one as a whole."""

import datetime as dt
import os

import pytest
from pyspark.errors import AnalysisException

from slaspark.plans.report import sla_case_report
from slaspark.plans.snapshots import report_csv_export, report_landing
from slaspark.sources.csv import read_replaced_csv, replace_unquoted_csv


def test_snapshots_are_kept_and_read_back_equal(spark, data_root, scratch_dir):
    tables_dir = str(data_root / "odd")
    first, second = dt.datetime(2023, 1, 2, 3, 4, 5), dt.datetime(2023, 1, 2, 3, 4, 6)
    landed, want = report_landing(spark, tables_dir, scratch_dir, first), sla_case_report(spark, tables_dir)
    assert landed.dtypes == want.dtypes and want.count() == landed.count() > 0
    assert want.exceptAll(landed).count() == 0
    with pytest.raises(AnalysisException):
        report_landing(spark, tables_dir, scratch_dir, first)
    report_landing(spark, tables_dir, scratch_dir, second)
    assert sorted(os.listdir(scratch_dir)) == ["sla_report_2023-01-02_03_04_05", "sla_report_2023-01-02_03_04_06"]


def test_an_export_replaces_the_last_one_as_a_whole(spark, data_root, scratch_dir):
    with pytest.raises(FileNotFoundError):
        read_replaced_csv(spark, scratch_dir, spark.range(1).schema)
    old = spark.createDataFrame([("old", 1)], "t string, n long")
    replace_unquoted_csv(old, scratch_dir)
    # The second file cannot be written, as its text holds a comma.
    broken = spark.createDataFrame([("new", 2), ("a,b", 3)], old.schema).repartition(2, "n")
    with pytest.raises(Exception, match="cannot be written unquoted"):
        replace_unquoted_csv(broken, scratch_dir)
    assert read_replaced_csv(spark, scratch_dir, old.schema).collect() == old.collect()

    tables_dir = str(data_root / "odd")
    want = sla_case_report(spark, tables_dir)
    for _ in range(2):
        exported = report_csv_export(spark, tables_dir, scratch_dir)
        assert exported.exceptAll(want).count() == want.exceptAll(exported).count() == 0
