"""Settings that jobs adapt to the size of their tables."""

from trisketch.plans import graphs
from trisketch.session import fit_shuffles

SETTINGS = ("spark.sql.shuffle.partitions", "spark.sql.adaptive.advisoryPartitionSizeInBytes")


def test_tasks_keep_their_size_as_tables_grow(spark, tmp_path):
    before = {name: spark.conf.get(name) for name in SETTINGS}
    try:
        spark.conf.set(SETTINGS[1], "64m")
        spark.createDataFrame([(1, 2, 3)], "graph_id bigint, src bigint, dst bigint").write.parquet(f"{tmp_path}/graph_edges.parquet")
        graphs.triangle_count(spark, str(tmp_path))
        assert [spark.conf.get(name) for name in SETTINGS] == [before[SETTINGS[0]], "16m"]
        fit_shuffles(spark, 300 << 20)
        assert spark.conf.get(SETTINGS[0]) == "300"
        fit_shuffles(spark, 10)
        assert spark.conf.get(SETTINGS[0]) == "300"
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
