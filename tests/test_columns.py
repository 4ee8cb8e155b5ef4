import pytest
from pyspark.sql import functions as F

from draftlens.functions import columns as C


def one(spark, col, value, dtype="string"):
    df = spark.createDataFrame([(value,)], f"v {dtype}")
    return df.select(col(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize(
    "total,games,expected",
    [(107, 40, 2.67), (1, 40, 0.03), (1, 8, 0.12), (59, 200, 0.29), (0, 10, 0.0), (None, 10, 0.0), (5, 0, None)],
)
def test_per_game_rounds_from_binary_value(spark, total, games, expected):
    df = spark.createDataFrame([(total, games)], "t long, g long")
    assert df.select(C.per_game(F.col("t"), F.col("g")).alias("r")).first()["r"] == expected


@pytest.mark.parametrize(
    "text,expected",
    [("29", 29), ("29.0", 29), (" 7.9 ", 7), ("\u00a029\n", 29), ("-3.5", -3), ("N/A", None), ("", None), ("NaN", None), ("12d", None),
     (None, None)],
)
def test_decimal_to_long(spark, text, expected):
    assert one(spark, C.decimal_to_long, text) == expected


def test_float_to_double_accepts_exponents_but_not_nan(spark):
    assert one(spark, C.float_to_double, "1e2") == 100.0
    assert one(spark, C.float_to_double, "NaN") is None
    assert one(spark, C.float_to_double, "inf") is None


@pytest.mark.parametrize(
    "text,pb,ap,opoy",
    [("5x pro bowl, 2x all-pro", 5, 2, False), ("2-time pro bowl", 0, 0, False), ("pro bowl", 0, 0, False),
     ("3- pro bowl 2020 opoy", 3, 0, True), ("offensive player of the year", 0, 0, True), (None, 0, 0, False)],
)
def test_honors_from_text(spark, text, pb, ap, opoy):
    df = spark.createDataFrame([(text,)], "t string")
    h = C.honors_from_text(F.col("t"))
    row = df.select(h["pro_bowls"].alias("pb"), h["all_pros"].alias("ap"), h["opoy"].alias("o")).first()
    assert (row["pb"], row["ap"], row["o"]) == (pb, ap, opoy)


def test_awards_counts(spark):
    df = spark.createDataFrame([("PB,AP-1,AP-2,AP OPoY-3",), (None,), ("",), ("PBPB,ap-1",)], "a string")
    a = C.awards_counts(F.col("a"))
    got = [tuple(r) for r in df.select(a["pro_bowls"], a["all_pros"], a["opoy"]).collect()]
    assert got == [(1, 2, True), (0, 0, False), (0, 0, False), (2, 0, False)]


def test_title_case_like_python(spark):
    for text in ["smith ja", "o'neil", "mc-dON", "élan", "a1b"]:
        assert one(spark, C.title_case, text) == text.title()
