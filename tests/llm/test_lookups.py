"""Test the skew-aware lookup join against a standard inner join."""

import pytest
from pyspark.sql import functions as F

from isotherm.llm.lookups import skew_aware_join


@pytest.mark.parametrize("hot_keys", [1, 4, 1000])
@pytest.mark.parametrize("count", [0, 90])
def test_matches_inner_join_for_any_number_of_hot_keys(spark, count, hot_keys):
    join_key = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") > 1, F.col("id") % 40)
    df = spark.range(count).withColumn("key", join_key)
    lookup_df = df.groupBy("key").agg(
        F.count("*").alias("uses"), F.min("id").alias("first")
    )
    expected = df.join(lookup_df, "key").drop("uses")
    assert sorted(skew_aware_join(df, lookup_df, "key", hot_keys).collect()) == sorted(
        expected.collect()
    )
