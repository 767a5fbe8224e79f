import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from parcelake.llm import arrays
from parcelake.llm.packing import pack_pieces
from tests.llm.corpus import DOCUMENTS, make_df, random_text
from tests.support import final_plan


def test_memory_is_released_after_last_block(monkeypatch):
    events = []
    monkeypatch.setattr(arrays, "release_memory", lambda: events.append("released"))
    for block in arrays.iter_blocks(pa.array(["x" * 1000] * 2), 1000):
        events.append(block)
    assert events == [slice(0, 1), slice(1, 2), "released"]


def test_packing_plan_needs_no_python_workers(spark):
    pieces = spark.range(1, 9).selectExpr("id AS doc_id", "0 AS start", "id AS length")
    assert "ExistingRDD" not in final_plan(pack_pieces(pieces, 16))


def test_quality_stage_materializes_scores_before_returning(spark, tmp_path):
    pq.write_table(
        pa.table({"doc_id": [0], "quality": [1]}), tmp_path / "labels.parquet"
    )
    documents = make_df(spark, DOCUMENTS, [(0, random_text(0, 20))])
    filtered = corpus_pipeline.keep_good_documents(spark, documents, str(tmp_path))
    assert filtered.count() == 1 and "Python" not in final_plan(filtered)
