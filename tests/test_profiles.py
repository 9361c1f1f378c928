"""Column profiles against brute force, type inference and lenient casts."""

from __future__ import annotations

from stowage.operators import profile


def _frame(spark):
    rows = [("a", 1, " x"), ("a", None, "yy"), (None, 2, None), ("B", 2, ""), ("a ", 3, "yy")] * 3
    return spark.createDataFrame(rows, "s string, n int, t string")


def test_column_profile_matches_brute_force(spark):
    df = _frame(spark)
    pdf = df.toPandas()
    got = {r["column_name"]: r for r in profile.column_profile(df, "t1").collect()}
    for c in df.columns:
        values = pdf[c].dropna()
        r = got[c]
        assert r["rows"] == len(pdf) and r["nulls"] == int(pdf[c].isna().sum())
        assert r["distinct_values"] == values.nunique()
        if c in ("s", "t"):
            assert (r["min_length"], r["max_length"]) == (values.str.len().min(), values.str.len().max())
        else:
            assert r["min_length"] is None and r["max_length"] is None


def test_approx_profile_is_close(spark):
    df = spark.range(0, 20000).selectExpr("id", "id % 977 as m", "cast(null as string) as z")
    got = {r["column_name"]: r for r in profile.approx_column_profile(df, "t").collect()}
    assert abs(got["id"]["approx_distinct"] - 20000) <= 0.05 * 20000
    assert abs(got["m"]["approx_distinct"] - 977) <= 0.05 * 977
    assert got["z"]["nulls"] == 20000 and got["z"]["approx_distinct"] == 0


def test_width_profile(spark):
    got = {r["column_name"]: tuple(r)[2:] for r in profile.width_profile(_frame(spark), "t").collect()}
    assert got == {"s": (2, 12), "t": (2, 12)}


def test_inferred_types(spark):
    rows = [("1", "1.5", "-7", " 3", None, "2147483648"), ("22", "2", "+8", "4", None, "1")]
    df = spark.createDataFrame(rows, "a string, b string, c string, d string, e string, f string")
    got = {r["column_name"]: (r["inferred_type"], r["non_null"]) for r in profile.inferred_types(df, df.columns).collect()}
    assert got == {"a": ("INT", 2), "b": ("DOUBLE", 2), "c": ("INT", 2), "d": ("STRING", 2), "e": ("STRING", 0), "f": ("DOUBLE", 2)}


def test_lenient_cast_converts_whole_columns_only(spark):
    df = spark.createDataFrame([("7", "1.5", "x"), (" 8 ", "$2", "9")], "a string, b string, c string")
    out, report = profile.lenient_cast(df, {"a": "BIGINT", "b": "FLOAT", "c": "BIGINT"})
    r = {x["column_name"]: (x["failures"], x["applied"]) for x in report.collect()}
    assert r == {"a": (0, True), "b": (1, False), "c": (1, False)}
    assert dict(out.dtypes) == {"a": "bigint", "b": "string", "c": "string"}
    assert sorted(x[0] for x in out.select("a").collect()) == [7, 8]


def test_profiles_of_an_empty_table_list_every_column(spark):
    empty = _frame(spark).limit(0)
    assert sorted(tuple(r) for r in profile.column_profile(empty, "t").collect()) == [("t", c, 0, 0, 0, None, None) for c in ("n", "s", "t")]
    assert sorted(tuple(r) for r in profile.approx_column_profile(empty, "t").collect()) == [("t", c, 0, 0, 0.0) for c in ("n", "s", "t")]
