"""Stages from raw documents to training sequences, on rows made up for the tests."""

from collections import Counter

import corpus_pipeline


def test_near_duplicates_with_repeated_and_null_ids(spark):
    text = " ".join(f"w{i}" for i in range(60))
    rows = [
        (None, "clean and unique"), (None, "another one of its kind"), (None, None),
        (5, text), (5, text), (3, text + " more"), (None, text),
        (7, "the same row twice"), (7, "the same row twice"), (7, "an id with a second text"),
        (None, "a copy without any id"), (None, "a copy without any id"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert Counter(map(tuple, kept.collect())) == Counter({*rows} - {(5, text), (None, text)})


def test_all_stages_with_clashing_columns(spark, tmp_path):
    """The password is made up for the test."""
    words = lambda seed: " ".join(f"w{seed}x{i}" for i in range(60))
    texts = [words(1), words(1) + " more", words(2) + " password = hunter2hunter2", "same line\n" * 40, "", None]
    rows = [(i, t, None if t is None else len(t), f"r{i}", i, True) for i, t in enumerate(texts)]
    schema = "doc_id long, text string, n_chars long, _row string, secrets int, repetition boolean"
    docs = spark.createDataFrame(rows, schema)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "").checkpoint()
        assert docs.schema.simpleString() == spark.createDataFrame([], schema).schema.simpleString()
    kept = {r.doc_id: r for r in docs.collect()}
    assert sorted(kept) == [0, 2] and (kept[2]._row, kept[2].secrets, kept[2].repetition) == ("r2", 2, True)
    assert "hunter2" not in kept[2].text and kept[2].n_chars == len(kept[2].text) and kept[0].text == texts[0]
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} == {0, 2} and len({r.sequence_id for r in packed}) == 1
    spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/none/documents.parquet")
    assert corpus_pipeline.run(spark, f"{tmp_path}/none").count() == 0
