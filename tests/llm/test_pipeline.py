"""The pipeline from end to end on odd rows."""
import corpus_pipeline


def test_stages_keep_columns_and_act(spark, odd, rows, tmp_path):
    counts = []
    for number, data in enumerate((odd, rows([]))):
        docs, kept = data, []
        for name, stage in corpus_pipeline.STAGES:
            path = f"file://{tmp_path}/{number}/{name}"
            stage(spark, docs, "").write.parquet(path)
            docs = spark.read.parquet(path)
            kept.append(docs.count())
            if name != corpus_pipeline.STAGES[-1][0]:
                assert docs.columns == corpus_pipeline.COLUMNS
        counts.append(kept)
    # Texts without letters go, then the copies; what is left is repeated by source weight.
    assert counts[0][:3] == [5, 3, 3] and counts[0][3] >= 3 and counts[1] == [0] * 5
