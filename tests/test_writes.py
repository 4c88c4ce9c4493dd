import tempfile

from mercatus.plans import settlements as S
from mercatus.sources.tables import read_latest_version


def test_versioned_write_is_idempotent(spark):
    out = tempfile.mkdtemp(prefix="lines-") + "/settlement_lines"
    df = spark.createDataFrame([(1, "a", 2), (2, "b", 3)], "instance_id long, file string, row_no long")
    S.write_partitioned(df, out, version="0001")
    S.write_partitioned(df, out, version="0001")
    assert read_latest_version(spark, out).count() == 2
    S.write_partitioned(df.limit(1), out, version="0002")
    assert read_latest_version(spark, out).count() == 1
