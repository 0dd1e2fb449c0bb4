"""All stages of the corpus pipeline on documents made up for the test."""

import os
import random
import tempfile

import corpus_pipeline


def test_stages_keep_clean_documents_once(spark):
    rng = random.Random(8)
    plain = ["".join(rng.choices("abcdefghijklmnop", k=rng.randrange(3, 9))) for _ in range(400)]
    text = lambda extra=(): "\n".join(" ".join(rng.choices(plain, k=12) + list(extra)).capitalize() + "." for _ in range(6))
    insults = ["vilezz", "scumzz", "idiotzz"]
    clean = {k: text() for k in range(150)}
    toxic = {k: text(insults) for k in range(200, 350)}
    copies = {400 + k: clean[k] for k in range(20)}
    junk = {500: "", 501: "too short", 502: "same words again and again " * 60, 503: None}
    made = clean | toxic | copies | junk
    folder = tempfile.mkdtemp(prefix="corpus-")
    docs = spark.createDataFrame([(k, t, "en", "web", len(t or ""), "x") for k, t in made.items()],
                                 "doc_id long, text string, lang string, source string, n_chars long, _row string")
    docs.write.parquet(os.path.join(folder, "documents.parquet"))
    spark.createDataFrame([(k, 1, int(k in toxic)) for k in made if k < 400], "doc_id long, quality int, toxic int").write.parquet(
        os.path.join(folder, "labels.parquet"))
    left = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    kept = []
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        path = os.path.join(folder, str(number))
        stage(spark, left, folder).write.parquet(path)
        left = spark.read.parquet(path)
        kept.append([r.doc_id for r in left.select("doc_id").collect()])
        assert number == 3 or left.columns == docs.columns
    assert sorted(kept[0]) == sorted(made.keys() - junk.keys())
    assert sorted(kept[1]) == sorted(clean.keys() | copies.keys())
    assert sorted(kept[2]) == sorted(clean)
    assert set(kept[3]) == set(clean)
    ends = {}
    for r in left.orderBy("sequence_id", "offset").collect():
        assert r.offset == ends.get(r.sequence_id, 0) and r.offset + r.length <= 1024 and len(r.ids) == 4 * r.length
        ends[r.sequence_id] = r.offset + r.length
    assert corpus_pipeline.run(spark, folder).count() == left.count()
