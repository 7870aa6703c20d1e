from pyspark.sql.functions import col, lit, nullif

from matchform.operators.prefilter import prefilter_by_keys


def test_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(20_000).withColumn("key", nullif(col("id") % 10_000, lit(0)))
    keys_df = df.filter("id % 10 = 0")

    retained_ids = [row.id for row in prefilter_by_keys(df, keys_df, ["key"]).collect()]

    assert set(range(0, 20_000, 10)) <= set(retained_ids)
    assert len(set(retained_ids)) == len(retained_ids) < 2_020
