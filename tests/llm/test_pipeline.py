"""The whole corpus pipeline on a small made-up folder of documents and labels."""

import random

import pytest

import corpus_pipeline
from quarry.llm.store import written


def test_pipeline_drops_what_it_should_and_packs_the_rest(spark, tmp_path):
    # Made-up texts: clean ones, toxic ones, exact and near copies, nulls, and a row without an id.
    rng = random.Random(11)
    text = lambda *more: " ".join([f"w{rng.randrange(3000)}" for _ in range(60)] + list(more))
    rows = [(i, text(), "en", f"s{i % 3}") for i in range(200)] + [(i, text("vile", "dolts"), "en", "s0") for i in range(200, 300)]
    rows += [(300, rows[0][1], "en", "s1"), (301, rows[1][1] + " end", "en", "s1"), (302, None, None, None), (None, text(), "de", "s2")]
    docs = spark.createDataFrame([(*r, len(r[1] or "")) for r in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(i, 1, int(i >= 200)) for i in range(300) if i % 2]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))

    kept = docs
    for name, stage in corpus_pipeline.STAGES[:3]:
        kept = written(stage(spark, kept, str(tmp_path)), "stage")
        assert kept.columns == docs.columns, name
    ids = [-1 if r["doc_id"] is None else r["doc_id"] for r in kept.collect()]
    clean = {-1, *range(200), 302}
    # With 150 labels the model may take a few clean texts for toxic ones.
    assert len(ids) == len(set(ids)) >= len(clean) - 4 and set(ids) <= clean | {300, 301}
    assert {-1, 302} <= set(ids) and not {0, 300} <= set(ids) and not {1, 301} <= set(ids)

    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {-1 if p["doc_id"] is None else p["doc_id"] for p in pieces} == set(ids)
    assert all(p["offset"] + p["length"] <= 2048 for p in pieces)


@pytest.mark.parametrize("labelled", [0, 3])
def test_pipeline_of_an_empty_table_is_empty(spark, tmp_path, labelled):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, 1, i % 2) for i in range(labelled)], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
