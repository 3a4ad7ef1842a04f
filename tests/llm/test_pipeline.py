"""The pipeline on odd documents; all texts and credentials are made up for the tests."""

import corpus_pipeline

ITEM = "which of the seven rivers named in the old atlas flows north before it reaches the inland sea"


def _text(seed, changed=None):
    words = [f"w{seed}x{i}" for i in range(60)]
    if changed:
        words[changed] = "another"
    return " ".join(words) + "."


def _tables(spark, folder, rows):
    docs = spark.createDataFrame(
        [(i, text, "en", "web", len(text or ""), "extra", None) for i, text in rows],
        "doc_id long, text string, lang string, source string, n_chars long, digest string, key string")
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, ITEM), (2, None), (3, "")], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return docs


def test_decisions_take_effect_and_clean_documents_stay(spark, tmp_path):
    rows = [(1, _text(1)), (2, _text(1)), (3, _text(1, changed=30)), (4, f"{_text(4)} {ITEM} {_text(40)}"),
            (5, _text(5) + " token=abcdefgh1."), (6, None), (7, ""), (8, _text(8))]
    docs = _tables(spark, str(tmp_path), rows)
    left = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, str(tmp_path))
        assert kept.dtypes == docs.dtypes
        docs = kept.checkpoint()
        left.append(sorted(r.doc_id for r in docs.collect()))
    assert left == [[1, 2, 3, 4, 5, 8], [1, 4, 5, 8], [1, 5, 8], [1, 5, 8]]
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert texts[1] == _text(1) and texts[8] == _text(8) and "abcdefgh1" not in texts[5]
    assert sorted(r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()) == [1, 5, 8]


def test_empty_table(spark, tmp_path):
    _tables(spark, str(tmp_path), [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
