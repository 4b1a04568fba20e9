"""Attendance before and after trimming, on a made-up cohort."""

from __future__ import annotations

from sondeo.plans import sampling


def test_attendance_by_cohort_counts_each_step(spark):
    rows = [("1", "1", f"{i:02d}", 2018, 16, 301 if i < 8 else 501, i % 2, 1.0 if i else None, float(i), float(10 * i)) for i in range(10)]
    frame = spark.createDataFrame(rows, "folioviv string, foliohog string, numren string, anio int, edad int, parentesco int, "
                                        f"asis_esc_bin int, factor double, {sampling.INCOME} double, {sampling.MINUTES} double")
    out = sampling.attendance_rate_by_cohort(frame).collect()
    assert len(out) == 4
    row = next(r for r in out if r.personas_total)
    assert (row.personas_total, row.personas_hijos, row.personas_final) == (10, 8, 7)  # the lowest income goes
    assert (row.tasa_total, row.tasa_hijos, row.tasa_final) == (5 / 9, 4 / 7, 4 / 7)
    assert all(r.tasa_final == 0 for r in out if r is not row)
