import os

import corpus_pipeline


def test_stages_keep_columns_and_clean_documents(spark, data_root):
    folder = os.path.join(data_root, "odd")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    n = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder).checkpoint()
        assert kept.schema.simpleString() == docs.schema.simpleString(), name
        assert 0.8 * docs.count() < kept.count() <= docs.count(), name
        docs = kept
    assert docs.count() < n
    assert corpus_pipeline.encode(spark, docs, folder).count() == docs.count()


def test_one_document_of_every_group_stays(spark):
    a, b = (" ".join(f"{x}{i}" for i in range(40)) for x in "ab")
    rows = [(1, a, "x"), (1, a, "x"), (1, b, "x"), (2, a + " more", "x"), (2, "no copy", "x"), (3, None, "x"), (4, "", "x"), (None, b, "x")]
    for given in (rows, rows[2:]):
        docs = spark.createDataFrame(given, "doc_id bigint, text string, text_key string")
        kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
        assert kept.columns == docs.columns
        first = (1, a) if given is rows else (2, a + " more")
        assert sorted((r.doc_id, r.text or "") for r in kept.collect()) == sorted([first, (1, b), (2, "no copy"), (3, ""), (4, "")])
