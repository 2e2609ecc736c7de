"""Split ranking helpers against plain window functions."""

import random
import re

from pyspark.sql import Window
from pyspark.sql import functions as F

from crateledger.functions.ranking import dense_keys, rank_duplicates, rank_split, row_number_split
from crateledger.operators.staging import stage_order_lines
from crateledger.sources.exports import ingest_order_lines
from crateledger.sources.schemas import EXPORTS


def _rows():
    rng = random.Random(7)
    rows = []
    # One hot group holding a third of the rows, many small groups, NULL keys,
    # exact copies and ties in the order column.
    for i in range(600):
        g = "hot" if i % 3 == 0 else (None if i % 17 == 0 else f"g{rng.randint(0, 40)}")
        rows.append((g, rng.choice([None, 1, 2, 2, 3, 5, 8]), f"p{rng.randint(0, 3)}"))
    rows += [("hot", 2, "p1")] * 20
    return rows


def _frame(spark):
    return spark.createDataFrame(_rows(), "g string, v int, p string").repartition(5)


def test_row_number_split_matches_window(spark):
    df = _frame(spark)
    order = [F.col("v").asc_nulls_last(), F.col("p").asc_nulls_last()]
    ours = row_number_split(df, ["g"], order, "rn", 6)
    expected = df.withColumn("rn", F.row_number().over(Window.partitionBy("g").orderBy(*order)))
    assert ours.count() == df.count()
    # Row numbers are a permutation of 1..n per group, and every row's
    # (value, number) pair is what a window gives up to exact ties.
    key = ["g", "v", "p", "rn"]
    assert sorted(map(tuple, ours.select(*key).collect()), key=str) == sorted(
        map(tuple, expected.select(*key).collect()), key=str)


def test_rank_split_matches_rank(spark):
    df = _frame(spark)
    ours = rank_split(df, ["g"], [F.col("v").asc_nulls_last()], ["v"], "rk", 4)
    expected = df.withColumn("rk", F.rank().over(Window.partitionBy("g").orderBy(F.col("v").asc_nulls_last())))
    cols = ["g", "v", "p", "rk"]
    assert sorted(map(tuple, ours.select(*cols).collect()), key=str) == sorted(
        map(tuple, expected.select(*cols).collect()), key=str)


def test_chained_split_ranks_keep_every_row(spark):
    df = _frame(spark)
    once = rank_split(df, ["p"], [F.col("v").asc_nulls_last()], ["v"], "r1", 4)
    twice = rank_split(once, ["g"], [F.col("v").asc_nulls_last()], ["v"], "r2", 4)
    assert twice.count() == df.count()


def test_rank_duplicates_matches_window(spark):
    df = _frame(spark)
    order = [F.col("v").asc_nulls_last(), F.col("p").asc_nulls_last()]
    split = rank_duplicates(df, ["g"], order, hot_rows=50, partitions=4)
    group = Window.partitionBy("g")
    plain = df.withColumns({"dup_rank": F.row_number().over(group.orderBy(*order)), "dup_count": F.count("*").over(group)})
    cols = ["g", "v", "p", "dup_rank", "dup_count"]
    assert sorted(map(tuple, split.select(*cols).collect()), key=str) == sorted(
        map(tuple, plain.select(*cols).collect()), key=str)


def test_ranking_shuffles_only_repeated_keys(spark, tmp_path):
    spark.range(1000).selectExpr("if(id < 10, 0, id) AS g", "id AS v").write.parquet(str(tmp_path / "rows"))
    df = spark.read.parquet(str(tmp_path / "rows"))
    ranked = rank_duplicates(df, ["g"], [F.col("v").asc()], hot_rows=50)
    assert {(r.v, r.dup_rank, r.dup_count) for r in ranked.collect()} == {
        (v, v + 1, 10) if v < 10 else (v, 1, 1) for v in range(1000)}
    distinct = rank_duplicates(df.where("v > 10"), ["g"], [F.col("v").asc()], hot_rows=50)
    assert "Exchange" not in distinct._jdf.queryExecution().executedPlan().toString()


def test_dense_keys_number_in_order(spark):
    df = _frame(spark)
    values = sorted({r[0] for r in _rows() if r[0] is not None})
    for partitions in (3, None):
        keys = dense_keys(df, "g", "k", partitions).orderBy("k").collect()
        assert [r.g for r in keys] == values
        assert [r.k for r in keys] == list(range(1, len(values) + 1))


def test_rank_split_does_not_depend_on_partitions(spark):
    df = _frame(spark)
    cols = ["g", "v", "p", "rk"]
    a = rank_split(df, ["g"], [F.col("v").asc_nulls_last()], ["v"], "rk")
    b = rank_split(df, ["g"], [F.col("v").asc_nulls_last()], ["v"], "rk", 7)
    assert sorted(map(tuple, a.select(*cols).collect()), key=str) == sorted(map(tuple, b.select(*cols).collect()), key=str)


def test_ranking_sales_lines_shuffles_no_derived_columns(spark):
    raw = ingest_order_lines(spark.createDataFrame([(None,) * len(EXPORTS["order_lines"])], EXPORTS["order_lines"]))
    plan = stage_order_lines(raw)._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    shuffled = re.findall(r"Exchange\nInput \[\d+\]: \[(.*)\]", plan)
    assert shuffled and not any(c in s for s in shuffled for c in ("revenue", "ship_date", "cases", "fob_price"))


def test_ranks_of_small_groups_shuffle_rows_once(spark, tmp_path):
    spark.range(100).selectExpr("id % 5 AS g", "cast(id % 7 AS decimal(10,2)) AS v").write.parquet(str(tmp_path / "rows"))
    df = spark.read.parquet(str(tmp_path / "rows"))
    order = [F.col("v").asc()]
    ranked = rank_split(df, ["g"], order, ["v"], "rk")
    assert ranked._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    large = rank_split(df, ["g"], order, ["v"], "rk", hot_rows=10)
    assert sorted(map(tuple, ranked.collect())) == sorted(map(tuple, large.collect()))


def test_values_of_any_frequency_are_ranked(spark):
    df = spark.range(400).selectExpr("if(id % 2 = 0, null, if(id % 3 = 0, 0, id - 50)) AS v", "id")
    for order in (F.col("v").desc_nulls_last(), F.col("v").asc_nulls_first()):
        expected = df.withColumn("rk", F.rank().over(Window.orderBy(order)))
        assert set(rank_split(df, [], [order], ["v"], "rk").collect()) == set(expected.collect())
