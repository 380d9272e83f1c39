import datetime as dt

from pyspark.sql import functions as F

from rewardloom.functions import columns as C


def _one(spark, expr, value, ddl):
    return spark.createDataFrame([(value,)], f"v {ddl}").select(expr(F.col("v")).alias("o")).first()["o"]


def test_classification_is_exact_and_case_sensitive(spark):
    rows = [("HRDyP111",), ("hrdyp111",), ("HRD",), ("",), (None,), ("zzzzz9",), ("Y8jvFabc",),
            ("5QCjNxx",), (" HRDyP",)]
    df = spark.createDataFrame(rows, "p string").select(
        C.data_prefix(F.col("p")).alias("prefix"),
        C.instruction_type(C.data_prefix(F.col("p"))).alias("t"))
    got = [tuple(r) for r in df.collect()]
    assert got == [("HRDyP", "ConsumeEvents"), ("hrdyp", "other"), ("HRD", "other"), ("", ""),
                   (None, "other"), ("zzzzz", "other"), ("Y8jvF", "UpdateRootBank"),
                   ("5QCjN", "CancelAllPerpOrders"), (" HRDy", "other")]


def test_reward_class_folds_null_into_other(spark):
    df = spark.createDataFrame([("ConsumeEvents",), ("CachePrices",), (None,)], "t string")
    got = [r[0] for r in df.select(C.reward_class(F.col("t"))).collect()]
    assert got == ["ConsumeEvents", "OtherEvents", "OtherEvents"]


def test_iso_parse_requires_exact_shape(spark):
    ok = _one(spark, C.parse_iso_second, "2026-03-13T12:00:05Z", "string")
    assert ok == dt.datetime(2026, 3, 13, 12, 0, 5)
    for bad in ["2026-03-13 12:00:05", "2026-03-13T12:00:05", "2026-03-13T12:00:05.1Z",
                "2026-02-30T00:00:00Z", None]:
        assert _one(spark, C.parse_iso_second, bad, "string") is None


def test_window_start_is_open_at_start_closed_at_end(spark):
    cases = {
        "2026-03-13T12:00:00Z": "20260313T115000",   # on a boundary: the window ending there
        "2026-03-13T12:00:01Z": "20260313T120000",
        "2026-03-13T12:09:59Z": "20260313T120000",
        "2026-03-14T00:00:00Z": "20260313T235000",   # midnight: previous day's last window
    }
    rows = [(k,) for k in cases]
    df = spark.createDataFrame(rows, "s string").select(
        "s", C.window_id(C.window_start(C.parse_iso_second(F.col("s")))).alias("w"))
    assert {r.s: r.w for r in df.collect()} == cases


def test_amount_formatting_rounds_the_binary_value_half_even(spark):
    df = spark.createDataFrame([(0.125,), (2.675,), (1234567.895,), (None,), (0.0,)], "x double")
    got = [r[0] for r in df.select(C.format_amount(F.col("x"), 2)).collect()]
    assert got == ["0.12", "2.67", "1,234,567.90", "n/a", "0.00"]
    assert got[:3] == [f"{v:,.2f}" for v in (0.125, 2.675, 1234567.895)]


def test_percent_and_count_formatting(spark):
    df = spark.createDataFrame([(0.875, 1234), (0.0005, 0), (None, None)], "p double, n bigint")
    got = [tuple(r) for r in df.select(C.format_percent(F.col("p")), C.format_amount(F.col("n"), 0)).collect()]
    assert got == [("87.5%", "1,234"), ("0.1%", "0"), ("n/a", "n/a")]
    assert got[0][0] == f"{0.875:.1%}" and got[1][0] == f"{0.0005:.1%}"
