import os

from pyspark.sql import functions as F
from deliverylens.streaming import jobs as J


def _same(a, b):
    cols = a.columns
    assert sorted(map(tuple, a.select(*cols).collect()), key=str) == sorted(map(tuple, b.select(*cols).collect()), key=str)


def test_live_counts_equal_batch(spark, root, scratch):
    got = J.run_stream_live_counts(spark, root, os.path.join(scratch, "w"))
    batch = J.merged_pr_counts(spark.read.parquet(f"{root}/vcs_pull_request.parquet"))
    _same(got, batch)


def test_build_status_counts_equal_batch(spark, root, scratch):
    got = J.run_stream_build_status_counts(spark, root, os.path.join(scratch, "w"))
    batch = J.build_status_counts(spark.read.parquet(f"{root}/cicd_build.parquet"))
    _same(got, batch)


def test_restart_and_replay_do_not_double_count(spark, root, scratch):
    """Late rows arrive in a later batch, out of order; a restart resumes from the checkpoint."""
    prs = spark.read.parquet(f"{root}/vcs_pull_request.parquet")
    source = os.path.join(scratch, "source")
    late, early = prs.filter(F.col("mergedAt") > F.lit("2025-07-01")), prs.filter(~(F.col("mergedAt") > F.lit("2025-07-01")) | F.col("mergedAt").isNull())
    late.coalesce(1).write.parquet(os.path.join(source, "part=1"))
    schema = prs.schema
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    first = J.run_counts(spark, source, schema, J.merged_pr_counts, ["repository", "week"], out, ckpt)
    _same(first, J.merged_pr_counts(late))
    # Same input again: nothing new is processed.
    again = J.run_counts(spark, source, schema, J.merged_pr_counts, ["repository", "week"], out, ckpt)
    _same(again, J.merged_pr_counts(late))
    # The older rows arrive later, split across two files.
    early.repartition(2).write.parquet(os.path.join(source, "part=2"))
    final = J.run_counts(spark, source, schema, J.merged_pr_counts, ["repository", "week"], out, ckpt)
    _same(final, J.merged_pr_counts(prs))


def test_apply_stream_restart_equals_batch(spark, root, scratch):
    from deliverylens.plans import apply as AP
    from deliverylens.streaming import apply_stream as S
    calls = spark.read.parquet(f"{root}/api_calls.parquet")
    source, work = os.path.join(scratch, "calls"), os.path.join(scratch, "work")
    cut = calls.agg(F.percentile_approx("posted_at", 0.5)).first()[0]
    first = calls.groupBy("call_id").agg(F.min("posted_at").alias("f"))
    tagged = calls.join(first, "call_id")
    tagged.filter(F.col("f") < F.lit(cut)).drop("f").coalesce(1).write.parquet(os.path.join(source, "part=1"))
    S.run_apply_stream(spark, source, calls.schema, work)
    # the rest arrives later, plus a replay of deliveries already applied
    rest = tagged.filter(F.col("f") >= F.lit(cut)).drop("f")
    rest.unionByName(calls.limit(50)).coalesce(1).write.parquet(os.path.join(source, "part=2"))
    final = S.run_apply_stream(spark, source, calls.schema, work)
    batch = AP.apply_calls(calls)
    as_rows = lambda df: sorted(tuple(r) for r in AP.store_summary(df).collect())
    assert as_rows(final) == as_rows(batch)


def test_apply_stream_writes_touched_rows_and_compacts(spark, root, scratch):
    from deliverylens.plans import apply as AP
    from deliverylens.streaming import apply_stream as S
    calls = spark.read.parquet(f"{root}/api_calls.parquet")
    # copies of a delivery stay in one file, and files arrive in order of time
    first = calls.groupBy("call_id").agg(F.min("posted_at").alias("f"))
    ordered = calls.join(first, "call_id").repartitionByRange(5, "f").drop("f")
    source, work = os.path.join(scratch, "calls"), os.path.join(scratch, "work")
    for n in range(5):
        ordered.filter(F.spark_partition_id() == n).coalesce(1).write.parquet(os.path.join(source, f"part={n}"))
        final = S.run_apply_stream(spark, source, calls.schema, work, compact_every=2)
    as_rows = lambda df: sorted(tuple(r) for r in AP.store_summary(df).collect())
    assert as_rows(final) == as_rows(AP.apply_calls(calls))
    assert {"base=2", "base=4"} <= set(os.listdir(os.path.join(work, "store")))
    assert spark.read.parquet(os.path.join(work, "store", "epoch=4")).count() < final.count()


def test_a_small_batch_reads_only_its_shards(spark, root, scratch):
    from deliverylens.streaming import apply_stream as S
    calls = spark.read.parquet(f"{root}/api_calls.parquet")
    source, work = os.path.join(scratch, "calls"), os.path.join(scratch, "work")
    calls.coalesce(1).write.parquet(os.path.join(source, "part=1"))
    S.run_apply_stream(spark, source, calls.schema, work, shards=16)
    store = S._logs(spark, work)[0]
    assert store.shards == 16  # kept, whatever the default is
    wanted = spark.createDataFrame(store.view().select("table_name", "id").orderBy("id").limit(2).collect())
    part = store.view(wanted=wanted)
    assert part.count() < store.view().count() / 4
    assert part.join(wanted, ["table_name", "id"]).count() == 2


def test_compacted_output_equals_batch(spark, root, scratch):
    """Many small batches with compaction every two epochs give the batch counts."""
    builds = spark.read.parquet(f"{root}/cicd_build.parquet")
    source = os.path.join(scratch, "source")
    builds.repartition(6).write.parquet(source)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    got = J.run_counts(spark, source, builds.schema, J.build_status_counts, ["day", "statusCategory"], out, ckpt,
                       max_files=1, compact_every=2)
    assert any(name.startswith("base=") for name in os.listdir(out))
    _same(got, J.build_status_counts(builds))
