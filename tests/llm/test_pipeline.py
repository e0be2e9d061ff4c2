"""The stages one after another on few rows, odd ones included; the texts are made up for the test."""

import random

from corpus_pipeline import STAGES, run
from txrisk.llm.resampling import resample

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def corpus(spark):
    good = [f"the river {i} runs to the sea and the town {i * 7} sleeps under plain hills" for i in range(60)]
    bad = [f"BUY!! NOW!! {i}!! WIN!! CASH!! {i * 3}!! $$$ $$$" for i in range(20)]
    rows = [(i, t, "en", f"s{i % 3}", len(t)) for i, t in enumerate(good + bad)]
    rows += [(200, None, None, None, None), (201, "", "en", "s1", 0), (5, good[5], "en", "s2", 1)]
    labels = [(i, int(i < 60), 0) for i in range(0, 80, 2)] + [(None, 1, 0), (3, None, 0)]
    return spark.createDataFrame(rows, DOCS), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


def test_resampling_keeps_good_documents(spark):
    docs, labels = corpus(spark)
    got = resample(docs.withColumnRenamed("lang", "kept"), labels).collect()
    assert len(got) == 83
    assert sum(r.kept for r in got if r.doc_id < 60) >= 60
    assert not any(r.kept for r in got if 60 <= r.doc_id < 80)
    assert resample(docs.limit(0), labels).count() == 0
    assert resample(docs, labels.limit(0)).where("kept").count() == 83


def test_good_documents_without_label_are_kept_like_labelled_ones(spark):
    draw = random.Random(5)
    texts = [" ".join(f"w{draw.randrange(4000)}" + "!!" * (i % 4 == 0) for _ in range(40)) for i in range(400)]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in enumerate(texts)], DOCS)
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(200)], "doc_id long, quality int")
    kept = {r.doc_id for r in resample(docs, labels).where("kept").collect()}
    assert len([i for i in kept if i >= 200 and i % 4]) >= 0.95 * 150
    assert len([i for i in kept if i % 4 == 0]) <= 0.1 * 100  # the draw is at random near the cut


def test_stages(spark, tmp_path):
    docs, labels = corpus(spark)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    assert [n for n, _ in STAGES] == ["quality", "near_duplicates", "personal_data", "mixing", "packing"]
    pieces = run(spark, str(tmp_path)).collect()
    assert pieces and not {p.doc_id for p in pieces} & set(range(60, 80))
