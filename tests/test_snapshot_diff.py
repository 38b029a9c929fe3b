"""Differences between report snapshots, against a comparison of all their values."""

import datetime as dt

from slaspark.plans.snapshots import report_as_of, report_snapshot_diff, tickets_at

OLD, NEW = (dt.datetime(year, 1, 1, tzinfo=dt.timezone.utc) for year in (2023, 2024))


def test_every_column_counts_as_a_change(spark, sf001):
    old, new = ({(r["case_id"], r["assistant_id"]): r.asDict() for r in report_as_of(spark, sf001, ts).collect()} for ts in (OLD, NEW))
    want = {key: ("added", []) for key in new.keys() - old.keys()} | {key: ("removed", []) for key in old.keys() - new.keys()}
    for key in old.keys() & new.keys():
        if changed := [c for c in new[key] if old[key][c] != new[key][c]]:
            want[key] = ("changed", changed)
    got = {(r["case_id"], r["assistant_id"]): (r["change"], r["changed_columns"]) for r in report_snapshot_diff(spark, sf001, OLD, NEW).collect()}
    assert got == want
    # The robots' mix of urgencies moves with their other tickets.
    assert any(changed and all(c.startswith("urgency_") for c in changed) for _, changed in got.values())


def test_tickets_at_two_instants_come_from_one_pass(spark):
    day = lambda n: dt.datetime(2023, 1, n, tzinfo=dt.timezone.utc)
    exported = [(1, "a", day(1)), (1, "b", day(2)), (1, "c", day(5)), (2, "a", day(2)), (2, "a", day(2)), (3, "a", day(4)), (3, "b", day(9))]
    export = spark.createDataFrame(exported, "nro_caso long, estado string, exported_at timestamp")
    old, new = [sorted((r["nro_caso"], r["estado"]) for r in rows.collect()) for rows in tickets_at(export, day(3), day(6))]
    assert old == [(1, "b"), (2, "a")]
    assert new == [(1, "c"), (2, "a"), (3, "a")]
