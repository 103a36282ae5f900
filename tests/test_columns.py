from ratewise.functions import columns as cl


def test_display_name_round_trip(spark):
    ins = spark.createDataFrame([("usd_krw", "USD/KRW"), ("gold", "Gold")], "measure string, display_name string")
    df = spark.createDataFrame([("s", 1.0, 2.0)], "series_id string, usd_krw double, gold double")
    shown = cl.to_display_names(df, ins)
    assert shown.columns == ["series_id", "USD/KRW", "Gold"]
    assert cl.to_storage_names(shown, ins).columns == df.columns


def test_empty_rows_numeric_columns_and_non_finite(spark):
    df = spark.createDataFrame([("a", None, float("nan")), ("b", 1.0, float("inf")), ("c", None, -float("inf"))],
                               "k string, x double, y double")
    assert sorted(r.k for r in cl.drop_empty_rows(df, ["x", "y"]).collect()) == ["b", "c"]
    assert cl.numeric_columns(df, exclude=("y",)) == ["x"]
    rows = {r.k: (r.x, r.y) for r in cl.clean_non_finite(df, ["x", "y"]).collect()}
    assert rows == {"a": (None, None), "b": (1.0, None), "c": (None, None)}
    rows = {r.k: r.y for r in cl.clean_non_finite(df, ["y"], fill=0.0).collect()}
    assert rows == {"a": 0.0, "b": 0.0, "c": 0.0}
