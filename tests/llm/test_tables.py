import pyarrow as pa
import pytest
from pyspark.errors import PySparkException

from parcelake.llm.tables import broadcast_if_small, store
from tests.support import final_plan, settings


def test_spark_conf_is_restored_when_store_fails(spark):
    original_conf = spark.conf.getAll
    overrides = {
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "3",
        "spark.sql.shuffle.partitions": "2",
    }
    with pytest.raises(PySparkException):
        store(spark.range(1).selectExpr("1 / id AS ratio"), overrides)
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize(
    "threshold, join", [("1", "BroadcastHash"), ("-1", "ShuffledHash")]
)
def test_small_table_is_broadcast_unless_disabled(spark, threshold, join):
    table = store(spark.range(3, numPartitions=1))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        joined = spark.range(9).join(broadcast_if_small(table, "shuffle_hash"), "id")
        assert join in final_plan(joined)


def test_all_long_texts_reach_python_in_small_arrow_batches(spark):
    def count_batch_rows(batches):
        for batch in batches:
            yield pa.record_batch({"texts": [len(batch)]})

    texts = spark.range(30, numPartitions=1).selectExpr(
        "rpad(string(id), 1 << 20, 'x') AS text"
    )
    batch_sizes = [
        row.texts
        for row in store(texts.mapInArrow(count_batch_rows, "texts long")).collect()
    ]
    assert sum(batch_sizes) == 30 and max(batch_sizes) <= 9
