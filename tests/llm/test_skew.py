from pyspark.sql import functions as F

from tests.support import assert_rows
from tradeloom.llm.skew import salted_join
from tradeloom.session import tuned
from tradeloom.sources.workspace import stored


def test_salted_join_distributes_duplicate_hot_key_rows_without_aqe(scattered):
    skewed_df = stored(
        scattered.range(30_000).selectExpr(
            "IF(id < 20000, 0, nullif(id, 29999)) AS key"
        )
    )
    with tuned(scattered, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = salted_join(
            skewed_df, skewed_df.groupBy("key").count(), "key", "count", 30_000, "left"
        )
        assert_rows(
            joined_df.groupBy("count").agg(F.count("*")),
            [(20_000, 20_000), (1, 9999), (None, 1)],
        )
        partition_sizes = (
            joined_df.groupBy(F.spark_partition_id()).agg(F.count("*")).collect()
        )
    assert max(size for _, size in partition_sizes) < 10_000
