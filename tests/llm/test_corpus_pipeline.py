from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.rows import SCHEMA, prose


def test_missing_and_repeated_ids_pass_all_stages(spark, tmp_path):
    """Made-up documents: clean ones without an id or with one id, equal rows, and benchmark text without an id."""
    text = lambda seed: prose(seed, 60, 3000)
    leaked = text(50)
    ids = [(None, text(1)), (None, text(2)), (5, text(3)), (5, text(4)), (6, text(5)), (6, text(5)), (None, text(6)), (None, text(6)), (None, leaked), (5, leaked + " end")]
    docs = spark.createDataFrame([(i, t, "en", "web", len(t), 0.5, "7") for i, t in ids], SCHEMA)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, leaked)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    found = corpus_pipeline.run(spark, str(tmp_path))
    assert found.columns == [*docs.columns, "taken", "virtual_finish"]
    rows = [(r.doc_id, r.text) for r in found.collect() if r.text]
    assert Counter(rows) == Counter({(None, text(1)): 1, (None, text(2)): 1, (5, text(3)): 1, (5, text(4)): 1, (6, text(5)): 1, (None, text(6)): 1})


def test_columns_with_the_names_of_working_ones(spark, tmp_path):
    """Made-up documents whose further columns are called like those that stages add on the way."""
    names = ["_bits", "_block", "_possible", "_column0", "row", "key", "id", "component", "hits", "removed", "size", "target", "end", "part"]
    docs = spark.createDataFrame([(n, prose(n, 60, 3000), "en", "web", 9, 0.5, "7") for n in range(12)], SCHEMA)
    docs = docs.withColumns({n: F.lit(n) for n in names} | {"taken": F.lit("old"), "virtual_finish": F.lit("old")})
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(n, n % 2) for n in range(6)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, prose(11, 60, 3000))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = corpus_pipeline.run(spark, str(tmp_path))
    assert found.columns == [*docs.columns[:-2], "taken", "virtual_finish"]
    rows = found.collect()
    assert rows and 11 not in {r.doc_id for r in rows}
    assert all(r[n] == n for r in rows for n in names) and all(r.taken > 0 for r in rows)
