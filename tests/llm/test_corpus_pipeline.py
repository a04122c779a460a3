"""The stages one after the other on a small folder of made-up tables."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

import corpus_pipeline


def test_each_stage_acts_and_clean_documents_stay(spark, scratch_dir):
    rng = random.Random(13)
    lexicon = [a + b for a in ("ba", "ke", "mo", "ri", "tu", "sha") for b in ("lan", "dor", "min", "pet", "vo")]
    prose = lambda n: " ".join(rng.choice(lexicon) for _ in range(n))
    texts = {i: prose(60) for i in range(300)}
    labels = []
    for i in range(200, 300):
        texts[i] += " zorvag"  # an insult made up for the test
        labels.append((i, 1))
    labels += [(i, 0) for i in range(150)]
    line, passage = prose(20), prose(40)
    texts[151] = f"{prose(30)}\n{line}"
    texts[152] = f"{line}\n{prose(30)}"
    texts[153] = texts[0].replace(texts[0].split()[30], "changed", 1)
    texts[154] = f"{prose(20)} {passage}"
    texts[155], texts[156] = None, ""
    rows = [*texts.items(), (7, texts[7]), (None, texts[8])]
    spark.createDataFrame([(i, t, "en", "x", len(t or ""), "y", [i]) for i, t in rows],
                          "doc_id long, text string, lang string, source string, n_chars int, toxicity string, items array<int>"
                          ).write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    spark.createDataFrame([(1, passage)], "item_id int, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")

    docs = before = spark.read.parquet(f"{scratch_dir}/documents.parquet")
    left = []
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, docs, scratch_dir).write.parquet(f"{scratch_dir}/{number}")
        docs = spark.read.parquet(f"{scratch_dir}/{number}")
        assert docs.columns == before.columns
        left.append({r.doc_id: r for r in docs.where("doc_id is not null").collect()})
        assert docs.where("doc_id is null").count() == 1
        assert docs.where("doc_id = 7").count() == (2 if number < 2 else 1)
    assert set(left[0]) == set(range(200))
    assert left[1][152].text == texts[152].split("\n")[1] and left[1][152].n_chars == len(left[1][152].text)
    assert set(left[1]) - set(left[2]) == {153} and set(left[2]) - set(left[3]) == {154}
    assert left[3][7].text == texts[7] and left[3][7]["items"] == [7] and left[3][7].toxicity == "y"
    last = corpus_pipeline.run(spark, scratch_dir)
    assert last.where(F.col("restored") & (F.size("segmentations") > 0)).count() == len(left[3]) + 1


def test_empty_tables(spark, scratch_dir):
    for name, schema in (("documents", "doc_id long, text string, lang string, source string, n_chars int"),
                         ("labels", "doc_id long, toxic int"), ("benchmark", "item_id int, text string")):
        spark.createDataFrame([], schema).write.parquet(f"{scratch_dir}/{name}.parquet")
    assert corpus_pipeline.run(spark, scratch_dir).count() == 0
