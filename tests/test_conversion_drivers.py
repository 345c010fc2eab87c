"""Conversion drivers where there is little to compare."""

from __future__ import annotations

from trailmark.operators.conversion import conversion_drivers

SCHEMA = "device string, channel string, new_user boolean, has_loop boolean, depth_group string, converted boolean"


def test_no_sessions_give_five_rows_without_strength(spark):
    rows = conversion_drivers(spark.createDataFrame([], SCHEMA)).collect()
    assert [r.attribute for r in rows] == ["channel", "depth_group", "device", "has_loop", "new_user"]
    assert {(r.segments, r.sessions, r.chi_square, r.strength) for r in rows} == {(0, 0, None, None)}


def test_deciding_attribute_comes_first_and_single_values_have_no_strength(spark):
    rows = [("desktop", "Direct", True, i % 2 == 0, None, True) for i in range(4)]
    rows += [("mobile", "Direct", True, i % 2 == 0, None, False) for i in range(4)]
    found = {r.attribute: r for r in conversion_drivers(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert (found["device"].rank, found["device"].chi_square, found["device"].strength) == (1, 8.0, 1.0)
    assert (found["has_loop"].rank, found["has_loop"].strength) == (2, 0.0)
    assert found["channel"].strength is None and found["depth_group"].sessions == 0


def test_one_outcome_has_no_strength(spark):
    rows = [("desktop", "Direct", True, False, "a", True), ("mobile", "Direct", False, True, "b", True)]
    assert {r.strength for r in conversion_drivers(spark.createDataFrame(rows, SCHEMA)).collect()} == {None}
