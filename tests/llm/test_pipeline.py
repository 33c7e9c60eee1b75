"""The whole pipeline on small tables: what each stage must leave and drop."""

import corpus_pipeline


def test_every_stage_takes_effect(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    columns, left = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, odd_dir), "stage")
        assert docs.columns == columns and 0 < docs.count() <= left, name
        left = docs.count()
    assert docs.select("doc_id").distinct().count() == left
    assert docs.where("text rlike '@mail[0-9]+[.]example'").count() == 0
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, odd_dir)
    assert packed.select("doc_id").distinct().count() == left


def test_an_empty_corpus_passes_through(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").limit(0)
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, odd_dir)
        assert docs.count() == 0, name


def test_one_row_of_each_near_duplicate_group_stays(spark):
    mill, sea, hill = ("the old mill by the river", "a ship far out at sea", "sheep on the green hill")
    rows = [(None, mill), (None, sea), (None, sea), (3, mill), (3, mill), (3, hill), (5, hill), (5, "quite another text here"), (5, mill)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = [tuple(r) for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()]
    assert sorted(got, key=str) == sorted([(None, sea), (3, mill), (3, hill), (5, "quite another text here")], key=str)
