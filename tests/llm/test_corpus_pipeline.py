"""All stages in a row, on documents with columns named like those that the operators add."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

CLASHING = ["n_words", "kept", "copy", "_source", "_runs", "fingerprint", "component_id", "kept_text"]


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    """The documents and what each stage made of its predecessor's result."""
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    docs = docs.withColumns({name: F.concat(F.lit(name), "doc_id") for name in CLASHING})
    results, work = [docs], tmp_path_factory.mktemp("stages")
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, results[-1], folder).write.parquet(f"{work}/{number}")
        results.append(spark.read.parquet(f"{work}/{number}"))
    return results


def test_extra_columns_come_through_unchanged(stages):
    for docs in stages[:-1]:
        assert docs.columns == stages[0].columns
        wrong = [F.count_if(F.col(name) != F.concat(F.lit(name), "doc_id")) for name in CLASHING]
        assert set(docs.agg(*wrong).first()) == {0}


def test_every_stage_works_on_what_came_before(stages):
    ids = [{r[0] for r in docs.select("doc_id").collect()} for docs in stages]
    assert all(later <= earlier for earlier, later in zip(ids, ids[1:]))
    assert 0 < len(ids[2]) < len(ids[1]) < len(ids[0]) and ids[3] == ids[2]
    assert stages[3].where("n_chars != length(text)").count() == 0
    assert stages[5].where("not round_trip").count() == 0 and stages[5].count() == stages[4].count()
