import numpy as np
import pyarrow as pa
from pyspark.sql.functions import col

from wearline.llm.batches import iter_chunks, map_groups


def test_chunks_respect_size_limit_except_for_oversized_rows():
    texts = pa.array(["aa", None, "bb", "c" * 9, "", "dd", "eee"])
    assert [chunk.to_pylist() for chunk in iter_chunks(texts, texts, 4)] == [
        ["aa", None, "bb"],
        ["c" * 9],
        ["", "dd"],
        ["eee"],
    ]


def test_map_groups_batches_partitions_without_splitting_groups(spark):
    def summarize_groups(batch):
        counts = np.unique(batch["key"].to_numpy(), return_counts=True)[1]
        return pa.record_batch({"groups": [len(counts)], "smallest": [counts.min()]})

    df = spark.range(7 * 300_000).select((col("id") % 300_000).alias("key"))
    calls = map_groups(
        df, "key", summarize_groups, "groups long, smallest long"
    ).collect()
    assert (
        len(calls) > 8
        and sum(call.groups for call in calls) == 300_000
        and {call.smallest for call in calls} == {7}
    )
