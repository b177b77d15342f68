"""Small operators: rankings and read spreading."""

from pyspark.sql import functions as F

from ledgerline.operators.ranking import top_n, top_n_per_group
from ledgerline.sources.log import spread


def test_top_n_breaks_ties_by_the_second_key(spark):
    df = spark.createDataFrame([("b", 5), ("a", 5), ("c", 7), ("d", 1)], "k string, n int")
    got = [(r.rank, r.k) for r in top_n(df, [F.desc("n"), F.asc("k")], 3).orderBy("rank").collect()]
    assert got == [(1, "c"), (2, "a"), (3, "b")]


def test_top_n_per_group_keeps_n_per_group(spark):
    rows = [(g, f"m{i}", float(i)) for g in ("x", "y") for i in range(15)] + [("z", "only", 1.0)]
    df = spark.createDataFrame(rows, "g string, m string, v double")
    out = top_n_per_group(df, ["g"], [F.desc("v"), F.asc("m")], 10)
    counts = {r.g: r["count"] for r in out.groupBy("g").count().collect()}
    assert counts == {"x": 10, "y": 10, "z": 1}
    best = {r.g: r.m for r in out.filter("rank = 1").collect()}
    assert best == {"x": "m14", "y": "m14", "z": "only"}


def test_spread_only_touches_small_inputs(spark):
    small = spark.range(100).coalesce(1)
    assert spread(spark, small, 4).rdd.getNumPartitions() == 4
    wide = spark.range(100).repartition(8)
    assert spread(spark, wide, 4).rdd.getNumPartitions() == 8
    assert sorted(r.id for r in spread(spark, small, 4).collect()) == list(range(100))


def test_flag_model_scores_the_same_without_broadcast(spark, sf0001, monkeypatch):
    import datetime as dt

    from ledgerline.operators import flag_model
    from ledgerline.plans.pipeline import enriched_log

    rows = enriched_log(spark, sf0001).filter("is_flagged IS NOT NULL")
    cut = F.lit(dt.date(2026, 3, 6))
    model = flag_model.train(rows.filter(F.col("processing_date") < cut))
    scored = rows.filter(F.col("processing_date") >= cut)
    small = {(r.partition, r.offset): r.flag_probability for r in flag_model.score(scored, model).collect()}
    monkeypatch.setattr(flag_model, "BROADCAST_BYTES", -1)
    # Beyond the limit the weights are joined with a shuffle instead of a broadcast.
    large = {(r.partition, r.offset): r.flag_probability for r in flag_model.score(scored, model).collect()}
    assert small.keys() == large.keys() and small
    assert all(abs(small[k] - large[k]) < 1e-12 for k in small)


def test_views_answer_like_the_jobs(spark, sf0001):
    from ledgerline.plans.reports import daily_region_volume
    from ledgerline.plans.views import register_views

    names = register_views(spark, sf0001, prefix="t_")
    assert names[0] == "t_txn_parsed"
    by_sql = spark.sql(
        "SELECT processing_date, region, transaction_type, count(*) AS tx_count "
        "FROM t_txn_enriched GROUP BY processing_date, region, transaction_type"
    )
    by_job = daily_region_volume(spark, sf0001).select("processing_date", "region", "transaction_type", "tx_count")
    assert sorted(by_sql.collect(), key=repr) == sorted(by_job.collect(), key=repr)
    status = {r.dq_status: r.n for r in spark.sql("SELECT dq_status, count(*) AS n FROM t_txn_checked GROUP BY 1").collect()}
    assert sum(status.values()) == spark.sql("SELECT count(*) FROM t_txn_parsed").first()[0]
