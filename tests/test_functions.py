"""Column expressions on small rows; all names, codes and dates are made up for the test."""

import datetime as dt


from etabflow import functions as fx


def one_col(spark, values, expr, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr).collect()]


def test_display_name_rules(spark):
    df = spark.createDataFrame(
        [("ACME", None, None), (None, "DURAND", "Zoé"), (None, "MARTIN", None), ("", "PETIT", "Luc"),
         (" A;B ", None, None), (None, None, None)],
        "d string, n string, p string",
    )
    got = [r[0] for r in df.select(fx.display_name("d", "n", "p")).collect()]
    assert got == ["ACME", "DURAND Zoé", None, "", " A;B ", None]


def test_site_type_null_is_secondary(spark):
    got = one_col(spark, [True, False, None], fx.site_type("v"), "v boolean")
    assert got == ["Siège", "Établissement", "Établissement"]


def test_address_strips_unicode_white_space(spark):
    df = spark.createDataFrame(
        [("12", "DES LILAS"), (None, "DU PORT"), ("3", None), (None, None),
         ("1", "HAUTE\t "), (" 5", "A  B　"), ("", "")],
        "n string, s string",
    )
    got = [r[0] for r in df.select(fx.one_line_address("n", "s")).collect()]
    assert got == ["12 DES LILAS", "DU PORT", "3", "", "1 HAUTE", "5 A  B", ""]


def test_lenient_date(spark):
    values = ["2007-3-14", "2020-02-30", "2019-02-29", "2020-02-29", "inconnue",
              "2020-01-05 00:00:00", " 2020-01-05", "1900-01-01", "2020-001-05",
              "2026-03-27T00:00:00", None, "12020-01-01", "0001-01-01", "1500-02-29", "1582-10-10"]
    got = one_col(spark, values, fx.lenient_date("v"))
    assert got == [dt.date(2007, 3, 14), None, None, dt.date(2020, 2, 29), None, None, None,
                   dt.date(1900, 1, 1), None, None, None, None, dt.date(1, 1, 1), None,
                   dt.date(1582, 10, 10)]


def test_closure_date_needs_exact_state(spark):
    df = spark.createDataFrame(
        [("F", "2015-07-02"), ("f", "2015-07-02"), (None, "2015-07-02"), ("F", "inconnue"),
         ("A", "2015-07-02")],
        "s string, d string",
    )
    got = [r[0] for r in df.select(fx.closure_date("s", "d")).collect()]
    assert got == [dt.date(2015, 7, 2), None, None, None, None]


def test_age_in_years(spark):
    df = spark.createDataFrame(
        [(dt.date(2016, 1, 1), None), (dt.date(2010, 1, 1), dt.date(2015, 7, 2)),
         (dt.date(2020, 1, 1), dt.date(2019, 1, 1)), (None, None), (dt.date(2025, 12, 25), None)],
        "c date, f date",
    )
    got = [r[0] for r in df.select(fx.age_in_years("c", "f", dt.date(2026, 1, 1))).collect()]
    assert got == [10.0, 5.5, -1.0, None, 0.0]


def test_zone_flag_and_quality(spark):
    codes = ["QN07801M", "HZ", "CSZ", "", None, "hz", " HZ"]
    assert one_col(spark, codes, fx.has_zone_code("v")) == [True, False, False, False, False, True, True]
    assert one_col(spark, ["1", "2", "3", "9", None], fx.zone_quality("v")) == [
        "Sûr", "Probable", "Aléatoire ou indéterminé", None, None]
    assert one_col(spark, ["11", "33", "99", "1"], fx.geocoding_quality("v")) == [
        "Voie sûre, numéro trouvé", "Voie inconnue, position aléatoire dans la commune", None, None]


def test_department_of_postcode(spark):
    got = one_col(spark, ["78310", " 97411", "97411", "20100", None, "2A004"], fx.department_of_postcode("v"))
    assert got == ["78", "974", "974", "20", None, "2A"]
    raw = one_col(spark, ["78310", " 78310", "97411", None, "2A004"], fx.raw_department_of_postcode("v"))
    assert raw == ["78", None, "974", None, None]


def _luhn(text):
    total = 0
    for i, ch in enumerate(reversed(text)):
        d = int(ch) * (2 if i % 2 == 1 else 1)
        total += d - 9 if d > 9 else d
    return total % 10 == 0


def test_luhn_matches_brute_force(spark):
    import random

    rng = random.Random(7)
    values = ["".join(rng.choice("0123456789") for _ in range(14)) for _ in range(300)]
    values += ["00000000000000", "0", "18", "7328293200007", "7328293200007a", None]
    got = one_col(spark, values, fx.luhn_valid("v"))
    want = [v is not None and len(v) == 14 and v.isdigit() and _luhn(v) for v in values]
    assert got == want
    assert any(got) and not all(got)


def test_address_key(spark):
    df = spark.createDataFrame(
        [("12", None, "rue", " des  Lilas\t", " 78310"), ("12", "b", "RUE", "DES LILAS", "78310"),
         ("1", None, None, None, "78310"), (None, None, None, "x", None)],
        "n string, i string, t string, s string, p string",
    )
    got = [r[0] for r in df.select(fx.address_key("n", "i", "t", "s", "p")).collect()]
    assert got == ["12 RUE DES LILAS 78310", "12 B RUE DES LILAS 78310", None, None]


def test_functions_stay_in_the_jvm(spark):
    df = spark.createDataFrame([("2020-1-1", "F", "x")], "d string, s string, a string")
    plan = df.select(fx.closure_date("s", "d"), fx.one_line_address("a", "a"))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan


def test_utc_day_ignores_session_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 12, 1, 23, 30, tzinfo=dt.timezone.utc),)], "t timestamp")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
        assert df.select(fx.utc_day("t")).first()[0] == dt.date(2026, 12, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_digits_end_with_the_text(spark):
    rows = spark.createDataFrame([("78000",), ("78000\n",), ("7800",), (None,)], "code string")
    assert [r[0] for r in rows.select(fx.register.ascii_digits("code", 5)).collect()] == [True, False, False, False]
