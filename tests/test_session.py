"""Tests that session helpers preserve the state of the caller's SparkSession."""

from colshield.session import default_setting, run_in_parallel

COMPRESSION_CODEC_KEY = "spark.sql.parquet.compression.codec"


def test_default_setting_is_scoped_to_block_and_does_not_override_existing_value(spark):
    with default_setting(spark, COMPRESSION_CODEC_KEY, "zstd"):
        with default_setting(spark, COMPRESSION_CODEC_KEY, "gzip"):
            assert spark.conf.get(COMPRESSION_CODEC_KEY) == "zstd"
        assert spark.conf.get(COMPRESSION_CODEC_KEY) == "zstd"
    assert spark.conf.get(COMPRESSION_CODEC_KEY) == "snappy"


def test_run_in_parallel_preserves_result_order_and_job_tags(spark):
    sc = spark.sparkContext
    sc.addJobTag("nightly")
    try:
        assert run_in_parallel(spark, lambda n: (n, *sc.getJobTags()), [1, 2]) == [
            (1, "nightly"),
            (2, "nightly"),
        ]
    finally:
        sc.removeJobTag("nightly")
