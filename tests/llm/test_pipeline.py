"""The corpus pipeline keeps what each stage should keep, and every stage takes odd tables."""

import corpus_pipeline
from tests.compare import data_dir


def test_pipeline_stages(spark):
    root = data_dir("odd")
    docs = before = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, before, root).cache()
        n = docs.count()
        assert n > 0.7 * before.count()
        if name != "encode":
            assert docs.dtypes == before.dtypes
        assert stage(spark, before.limit(0), root).count() == 0
        before = docs
    assert before.columns == ["doc_id", "source", "ids"]


def test_stages_take_columns_with_any_name(spark):
    """Extra columns named like those that the stages work with stay as they are."""
    names = ["of", "gone", "later", "copy", "size", "words", "slot", "hash", "line", "simhash", "component_id"]
    line = "a line of some ten made-up words that both documents hold"
    rows = [(i, f"text {i} begins here\n{line}\n{i} ends it", "en", f"s{i % 2}", 0, *range(len(names))) for i in range(6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, "
                                 + ", ".join(f"{n} int" for n in names))
    for stage in (corpus_pipeline.drop_repeated_lines, corpus_pipeline.drop_near_copies, corpus_pipeline.mix_sources):
        found = stage(spark, docs, "").collect()
        assert found and {tuple(r)[5:] for r in found} == {tuple(range(len(names)))}
