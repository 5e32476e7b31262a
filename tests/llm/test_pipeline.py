"""The stages from raw documents to training sequences.  All texts are made up."""

import random

import corpus_pipeline
from tally.llm.storage import stored


def test_repeated_and_missing_ids(spark):
    one, two, three = (" ".join(f"{name}{i}" for i in range(30)) for name in ("red", "blue", "green"))
    rows = [(1, one), (1, one), (2, one), (3, two), (None, two), (None, three), (None, three), (4, None), (4, "four"), (42, "other"), (None, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.distinct_documents(spark, table, "").collect()
    assert sorted(r.text or "" for r in kept) == sorted(["", "four", "other", one, two, three])
    assert None not in {r.doc_id for r in kept} and len({r.doc_id for r in kept}) == 6


def test_poor_documents_without_an_id_are_left_out(spark, monkeypatch):
    def rated(docs, labels):
        return docs.selectExpr("doc_id", "text <> 'poor' good")

    monkeypatch.setattr(corpus_pipeline, "quality_of", rated)
    monkeypatch.setattr(corpus_pipeline, "load_table", lambda *_: None)
    table = spark.createDataFrame([(None, "poor"), (None, "fine"), (1, "poor"), (2, "fine")], "doc_id long, text string")
    assert [r.text for r in corpus_pipeline.good_documents(spark, table, "").collect()] == ["fine", "fine"]


def test_all_stages_over_odd_rows(spark, scratch):
    draw = random.Random(7)
    good = [" ".join(draw.choices([f"word{i}" for i in range(300)], k=60)) for _ in range(80)]
    # Insults and junk are invented for the test.
    toxic = [f"{t} zorgwit {t[:40]} blumpkop" for t in good[:40]]
    poor = ["@@ ## 1 1 1 $$ " * draw.randint(5, 9) for _ in range(40)]
    texts = [(t, 1, 0) for t in good] + [(t, 1, 1) for t in toxic] + [(t, 0, 0) for t in poor]
    rows = [(i, t, "site", "en", "kept") for i, (t, _, _) in enumerate(texts)]
    labels = spark.createDataFrame([(i, q, x) for i, (_, q, x) in enumerate(texts)], "doc_id long, quality int, toxic int")
    odd = [(1, poor[0], "site", "en", None), (1, good[1], "site", "en", "kept"), (None, good[2] + " more", None, None, "kept"),
           (500, None, "site", None, "kept"), (501, "", None, "en", "kept"), (502, good[3], "site", "en", "kept")]
    schema = "doc_id long, text string, source string, lang string, score string"
    labels.write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame(rows + odd, schema).write.parquet(f"{scratch}/documents.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, scratch), name.replace(" ", "-"))
        assert docs.columns == ["doc_id", "text", "source", "lang", "score"]
    kept = [r.text for r in docs.collect()]
    assert not set(kept) & {*toxic, *poor} and len(set(kept) & set(good)) > 70 and kept.count(good[3]) == 1
    packed = corpus_pipeline.run(spark, scratch)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == {r.doc_id for r in docs.collect()}

    empty = f"{scratch}/empty"
    labels.write.parquet(f"{empty}/labels.parquet")
    spark.createDataFrame([], schema).write.parquet(f"{empty}/documents.parquet")
    assert corpus_pipeline.run(spark, empty).count() == 0
