import random

import corpus_pipeline


def test_stages_take_effect(spark, scratch):
    draw = random.Random(6)

    def prose(n):
        return " ".join(f"word{draw.randrange(3000)}" for _ in range(n))

    boiler = "\n".join(prose(12) for _ in range(3))
    passage = prose(60)
    texts = [f"{prose(200)}\n{prose(100)}" for _ in range(60)]
    texts[3] += "\n" + boiler
    texts[4] += "\n" + boiler
    texts[5] += " " + passage + " tail"
    texts[6] += " " + passage + " end"
    texts += [texts[0] + " more", "too short", None, "same again " * 100]
    texts += [" | ".join(f"x{draw.randrange(9)} ***" for _ in range(150)) for _ in range(40)]  # made-up junk
    rows = [(i, t, "en", "s", len(t or "")) for i, t in enumerate(texts)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/documents.parquet")
    marks = [(i, int(i < 60), 0) for i in range(len(texts)) if i % 3 or i < 60]
    spark.createDataFrame(marks, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")

    docs, seen = spark.read.parquet(f"{scratch}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, scratch).write.parquet(f"{scratch}/{name}")
        docs = spark.read.schema(docs.schema).parquet(f"{scratch}/{name}")
        seen[name] = {r.doc_id: r.text for r in docs.collect()}
    assert set(seen["quality_rules"]) == set(range(61))
    assert boiler in seen["repeated_lines"][3] and boiler not in seen["repeated_lines"][4]
    assert set(seen["near_duplicates"]) == set(range(60))
    assert passage not in seen["repeated_passages"][5] + seen["repeated_passages"][6]
    packed = corpus_pipeline.run(spark, scratch)
    assert {r.doc_id for r in packed.collect()} == set(range(60))


def test_repeated_rows_and_own_columns(spark, scratch):
    draw = random.Random(8)
    texts = [" ".join(f"word{draw.randrange(5000)}" for _ in range(80)) + "\nend" for _ in range(8)]
    rows = [(i, t, len(t), f"w{i}", i, True) for i, t in enumerate(texts)]
    schema = "doc_id int, text string, n_chars int, whole string, starts int, kept boolean"
    rows += [rows[3], rows[3], (5, texts[0] + " other", 0, "x", 0, False)]
    docs = spark.createDataFrame(rows, schema)
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch)
        assert docs.schema == spark.createDataFrame([], schema).schema
    got = {r.doc_id: (r.text, r.whole, r.starts) for r in docs.collect()}
    assert got[3] == (texts[3], "w3", 3)
    assert docs.where("doc_id = 3").count() == 1


def test_stages_take_an_empty_table(spark, scratch):
    docs = spark.createDataFrame([], "doc_id long, text string, n_chars long")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, scratch)
    assert docs.count() == 0
