"""The corpus pipeline on a small corpus, made up for the test."""

import random

from pyspark.sql import functions as F

import corpus_pipeline


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(n))


def test_each_stage_takes_effect_and_keeps_the_columns(spark, tmp_path):
    notice = "All rights to this text are reserved by its many authors"
    clean = [(i, f"{prose(i, 80)}\n{notice}\n{prose(1000 + i, 40)}", "web" if i % 3 else None, "kept") for i in range(60)]
    toxic = [(100 + i, f"{prose(2000 + i, 30)}. vilefoul grubwort {prose(3000 + i, 5)}. {prose(4000 + i, 30)}.", "web", "kept") for i in range(40)]
    copies = [(200, clean[5][1] + " indeed", "web", "kept"), (201, None, "web", "kept"), (202, "", "web", "kept")]
    docs = spark.createDataFrame([*clean, *toxic, *copies], "doc_id long, text string, source string, score string")
    docs = docs.withColumn("n_chars", F.length("text").cast("long"))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, 0) for i in range(60)] + [(100 + i, 1) for i in range(40)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")

    stages = dict(corpus_pipeline.STAGES)
    kept = stages["toxicity"](spark, docs, str(tmp_path))
    assert kept.schema == docs.schema
    assert {r.doc_id for r in kept.collect()} == {*range(60), 200, 201, 202}

    cut = stages["line dedup"](spark, kept, str(tmp_path))
    assert cut.schema.names == docs.schema.names
    texts = {r.doc_id: (r.text, r.n_chars, r.score) for r in cut.collect()}
    assert [i for i, (text, _, _) in texts.items() if text and notice in text] == [0]
    assert all(n == (None if text is None else len(text)) and score == "kept" for text, n, score in texts.values())
    assert texts[7][0] == clean[7][1].replace(f"{notice}\n", "")

    single = stages["near duplicates"](spark, kept, str(tmp_path))
    assert {r.doc_id for r in single.collect()} == {*range(60), 201, 202}

    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.collect()} <= {*range(60), 200, 201, 202}
    places = packed.groupBy("sequence_id").agg(F.sum("length").alias("n"), F.max(F.col("offset") + F.col("length")).alias("end"))
    assert places.where("n != end or n > 1024").count() == 0
