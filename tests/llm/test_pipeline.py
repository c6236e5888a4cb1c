"""The pipeline end to end on rows made for it. The credential is made up for the test."""

import random

import pytest

pipeline = pytest.importorskip("corpus_pipeline")


def words(seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("aeioustrnl") for _ in range(rng.randint(2, 8))) for _ in range(n))


def test_every_stage_takes_effect(spark, scratch):
    passage = words(0, 60)
    rows = [(1, words(1, 80) + "\n" + passage), (2, words(2, 70) + "\n" + passage), (3, words(3, 90)),
            (4, words(3, 90) + " more"), (5, words(5, 50) + " AKIA" + "EXAMPLE0MADEUP12"), (6, "too short"), (7, None),
            (8, passage)]
    docs = spark.createDataFrame([(*r, "en", "s", len(r[1] or "")) for r in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(3, 1)], "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    left = docs
    kept = {}
    for name, stage in pipeline.STAGES[:-1]:
        left = stage(spark, left, scratch)
        assert left.columns == docs.columns
        kept[name] = {r.doc_id: r.text for r in left.collect()}
    assert sorted(kept["quality rules"]) == [1, 2, 3, 4, 5, 8]
    assert sorted(kept["line dedup"]) == [1, 2, 3, 4, 5] and passage not in kept["line dedup"][2]
    assert sorted(kept["SimHash near-dedup"]) == [1, 2, 3, 5]
    assert kept["secret scans"][5].endswith(" [secret]")
    pieces = pipeline.run(spark, scratch).collect()
    assert {p.doc_id for p in pieces} == {1, 2, 3, 5}
