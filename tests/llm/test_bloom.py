from metroflux.llm.bloom import without


def test_only_listed_keys_go(spark):
    rows = spark.createDataFrame([(i if i else None, "x") for i in range(3000)] + [(7, "y")], "k long, possible string")
    gone = spark.createDataFrame([(i,) for i in range(0, 3000, 7)] + [(None,)], "k long")
    left = without(rows, gone, "k")
    assert left.columns == rows.columns
    assert sorted(r.k or 0 for r in left.collect()) == [i for i in range(3000) if not i or i % 7]
