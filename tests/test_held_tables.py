from addrsync.operators.hierarchy import chains, closure
from addrsync.session import cut_lineage, hold_partitioned


def test_held_table_is_not_shuffled_again(spark):
    edges = cut_lineage(spark.range(1000).selectExpr("id AS dst", "id div 7 AS src"))
    seeds = cut_lineage(spark.range(50).selectExpr("id AS seed"))
    held = hold_partitioned(edges, "src")
    joined = held.hint("merge").join(seeds, held.src == seeds.seed)
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ENSURE_REQUIREMENTS") == 1
    assert joined.count() == 350
    held.unpersist()


def test_walks_leave_nothing_cached(spark):
    cached = spark.sparkContext._jsc.getPersistentRDDs().size()
    nodes = spark.createDataFrame([(1, 0), (2, 1), (3, 2), (4, 2)], "objectid long, parentobjid long")
    walked = {r.objectid: [x.objectid for x in r.chain] for r in chains(nodes, ["objectid"]).collect()}
    assert walked == {1: [1], 2: [1, 2], 3: [1, 2, 3], 4: [1, 2, 4]}
    # A cycle: 5 and 6 lead to each other.
    steps = spark.createDataFrame([(5, 6), (6, 5), (6, 7)], "src long, dst long")
    pairs = closure(spark.createDataFrame([(5, 5)], "seed long, objectid long"), steps)
    assert sorted(map(tuple, pairs.collect())) == [(5, 5), (5, 6), (5, 7)]
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == cached
