"""Test selecting rows by physical location against equivalent filters."""

import pytest
from pyspark.sql import functions as F

from runledger.operators.places import split_by_row_location, with_row_location
from tests.support import collect_tuples


@pytest.mark.parametrize("threshold", ["10m", -1], ids=["broadcast", "shuffled"])
def test_split_by_row_location_matches_filter(spark, tmp_path, configure, threshold):
    configure({"spark.sql.autoBroadcastJoinThreshold": threshold})
    path = str(tmp_path / "rows")
    # The files in the two partition directories share a name, and each has many row groups.
    source_df = spark.range(9000, numPartitions=1).withColumn("half", F.col("id") % 2)
    source_df.write.option("parquet.block.size", 4096).parquet(path, partitionBy="half")

    scan_df = spark.read.parquet(path).where("id >= 1500")
    predicate = F.hash("id") % 3 == 0
    df = with_row_location(scan_df)
    locations_df = df.where(predicate)
    matched_df, unmatched_df = split_by_row_location(
        df, locations_df.union(locations_df)
    )
    assert collect_tuples(matched_df) == collect_tuples(scan_df.where(predicate))
    assert collect_tuples(unmatched_df) == collect_tuples(scan_df.where(~predicate))
    assert [
        split_df.count()
        for split_df in split_by_row_location(df, df.where("id = 8191"))
    ] == [1, 7499]
    assert [
        split_df.count() for split_df in split_by_row_location(df, df.limit(0))
    ] == [0, 7500]
