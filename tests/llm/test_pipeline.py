"""The corpus pipeline on a small made-up corpus."""

import corpus_pipeline
from tests.llm.rows import PASSAGE


def test_pipeline_keeps_one_clean_copy(spark, tmp_path):
    filler = [" ".join(f"{chr(97 + i % 26)}{i * 31 + j * 7}" for j in range(30)) for i in range(150)]
    texts = filler + ["such a moron " + text for text in filler[:50]] + [filler[0], filler[1] + " ", None, filler[60] + " " + PASSAGE[:60]]
    docs = [(i, text, "en", "s", len(text or "")) for i, text in enumerate(texts)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, int("moron" in (text or ""))) for i, text in enumerate(texts)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, PASSAGE)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = {row.doc_id: row.decoded for row in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    # 201 is the longer of two copies; the copy with the leaked passage stays without it.
    assert sorted(found) == sorted({*range(150), 201, 202, 203} - {1})
    assert "w</w> 1</w> 2</w>" not in found[203]
