"""Joins by id that keep rows without a partner out of the shuffle."""

from pyspark.sql import functions as F

from remitflow.llm.joins import left_join, with_ids, without_ids


def _tables(spark):
    rows = spark.range(1000).select(F.when(F.col("id") > 0, F.col("id") % 500).alias("id"), F.concat(F.lit("text "), "id").alias("text"))
    ids = spark.createDataFrame([(3,), (3,), (77,), (None,), (5000,)], "id long")
    return rows, ids


def test_joins_by_id_keep_repeated_rows_and_rows_without_an_id(spark):
    rows, ids = _tables(spark)
    assert sorted(with_ids(rows, ids, "id").collect()) == [(3, "text 3"), (3, "text 503"), (77, "text 577"), (77, "text 77")]
    rest = without_ids(rows, ids, "id").collect()
    assert len(rest) == len(set(rest)) == 996 and (None, "text 0") in rest
    facts = spark.createDataFrame([(3, "x"), (5000, "y")], "id long, fact string")
    joined = left_join(rows, facts, "id")
    assert joined.columns == ["id", "text", "fact"] and joined.count() == 1000
    assert [tuple(r) for r in joined.where("fact is not null").orderBy("text").collect()] == [(3, "text 3", "x"), (3, "text 503", "x")]


def test_rows_are_filtered_before_they_are_shuffled(spark):
    rows, ids = _tables(spark)
    for join in (with_ids, without_ids):
        plan = join(rows, ids, "id").hint("merge")._jdf.queryExecution().optimizedPlan().toString()
        by_id = plan.index("Join Inner" if join is with_ids else "Join LeftOuter, (id")
        assert by_id < plan.index("getbit"), plan
