"""The stages of the corpus pipeline on small invented documents."""

from __future__ import annotations

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ENGLISH = "the thing with whether and those there that were then given to them by all of their other friends"
GERMAN = "der schnelle ich nicht zwischen auch und die anderen haben noch nie einen so langen weg gesehen"
LEAK = "this invented question asks which of the ten words here leaks into training"
TEXTS = [
    (ENGLISH, "en"),
    (GERMAN, "de"),
    (f"{GERMAN} wieder", None),  # near copy of 1
    (f"{ENGLISH}\nand one more line that stands only here and nowhere else", "en"),
    (f"those were the words and {LEAK} with them", "en"),
    (None, "en"),
    ("", None),
    ("123 456", None),
    (ENGLISH, "en"),
]


def test_each_stage_takes_out_what_it_should(spark, tmp_path):
    rows = [(i, t, lang, "web", len(t or "")) for i, (t, lang) in enumerate(TEXTS)]
    docs = spark.createDataFrame([*rows, rows[1], (None, ENGLISH, "en", None, None)], SCHEMA)
    spark.createDataFrame([(1, LEAK), (2, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = []
    for _, stage in corpus_pipeline.STAGES[:4]:
        out = stage(spark, docs, str(tmp_path))
        assert out.columns == docs.columns
        docs = out.cache()
        kept.append(sorted(r["doc_id"] for r in docs.collect()))
    assert kept == [[0, 1, 1, 2, 3, 4, 8], [0, 1, 1, 2, 3, 4], [0, 1, 1, 3, 4], [0, 1, 1, 3]]
    assert {r["doc_id"]: r["text"] for r in docs.collect()}[3] == "and one more line that stands only here and nowhere else"


def test_empty_table(spark, tmp_path):
    docs = spark.createDataFrame([], SCHEMA)
    spark.createDataFrame([(1, LEAK)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES[:4]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == SCHEMA.replace(" long", "").replace(" string", "").split(", ")
        assert docs.count() == 0
