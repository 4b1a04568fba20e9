"""Column functions: id clean-up and survey recodes on hand-made values."""

from __future__ import annotations

import math


from sondeo.functions import keys, recode
from sondeo.functions.normal import normal_cdf


def _one(spark, rows, schema, expr):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_normalize_id_pads_and_never_truncates(spark):
    got = _one(spark, [("100013601.0",), ("12345678901",), (None,), ("  ",), (" 7 ",)],
               "v string", keys.normalize_id("v", 10))
    assert got == ["0100013601", "12345678901", None, None, "0000000007"]


def test_parse_int_code(spark):
    got = _one(spark, [(" ",), ("3.0",), ("x",), ("  2",), ("1",), (None,)],
               "v string", keys.parse_int_code("v"))
    assert got == [None, 3, None, 2, 1, None]


def test_two_digit_code(spark):
    got = _one(spark, [("15",), ("1",), ("01",), ("1.0",), (None,)], "v string",
               keys.two_digit_code("v"))
    assert got == ["15", "01", "01", "01", "00"]


def test_top_code_keeps_null(spark):
    assert _one(spark, [(10,), (11,), (None,)], "v int", recode.top_code("v")) == [10, 10, None]


def test_urban_rural(spark):
    got = _one(spark, [("4",), ("1",), (None,)], "v string", recode.urban_rural("v"))
    assert got == ["Rural", "Urbano", "Urbano"]


def test_region_from_geo_code(spark):
    # The state of '1001' (a lost leading zero) is '01', whose region is Centro-norte.
    state = recode.state_from_geo("v")
    got = _one(spark, [("09002",), ("33001",), ("1001",)], "v string", recode.region_of_state(state))
    assert got == ["Centro", "Desconocido", "Centro-norte"]


def test_scholarship_code(spark):
    assert _one(spark, [(None,), (1,), (2,)], "v int", recode.scholarship_code("v")) == [0, 1, 2]


def test_time_use_minutes(spark):
    df = spark.createDataFrame([(2, 30, None, 15, 9)], "hor_1 int, min_1 int, hor_3 int, min_3 int, hor_2 int")
    got = df.select(recode.time_use_minutes([("hor_1", "min_1"), ("hor_3", "min_3")])).first()[0]
    assert got == 165


def test_disability_flag(spark):
    cols = "anio int, disc1 int, " + ", ".join(f"{c} string" for c in (
        "disc_ver", "disc_oir", "disc_brazo", "disc_camin", "disc_apren", "disc_vest",
        "disc_habla", "disc_acti"))
    rows = [(2018, 7) + (None,) * 8, (2018, 8) + (None,) * 8, (2018, None) + (None,) * 8,
            (2024, None, "1", "3") + (None,) * 6, (2024, None, "1", "2") + (None,) * 6]
    assert _one(spark, rows, cols, recode.disability_flag()) == [1, 0, 0, 1, 0]


def test_schooling_level(spark):
    rows = [(9, None), (7, 4), (7, 3), (4, 3), (4, 2), (3, 3), (2, 6), (10, 1)]
    got = _one(spark, rows, "nivelaprob int, gradoaprob int", recode.schooling_level())
    assert got == [5, 4, 0, 3, 0, 2, 1, 0]


def test_deflate(spark):
    got = _one(spark, [(1000.0, 2018), (1000.0, 2024)], "x double, anio int", recode.deflate("x"))
    assert got[0] == 1000.0
    assert abs(got[1] - 748.817564) < 1e-6


def test_parental_schooling(spark):
    got = _one(spark, [(2, None), (1, 4), (None, None)], "a int, b int", recode.row_max_or_zero("a", "b"))
    assert got == [2, 4, 0]


def test_normal_cdf_matches_erfc(spark):
    xs = [-38.0, -12.5, -6.0, -3.1, -2.5, -1.0, -0.3, 0.0, 0.4, 1.7, 2.49, 2.51, 5.0, 9.0]
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    got = [r[0] for r in df.select(normal_cdf("x")).collect()]
    for x, g in zip(xs, got):
        ref = 0.5 * math.erfc(-x / math.sqrt(2))
        assert abs(g - ref) <= 1e-12 * max(ref, 1e-300) + 1e-300
