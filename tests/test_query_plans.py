"""Test the physical plan properties that the library relies on at scale."""

from contextlib import redirect_stdout
from io import StringIO

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billdock.catalog import named_queries
from billdock.operators.joins import skew_join

QUERIES = named_queries()


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue().partition("== Initial Plan ==")[0]


@pytest.fixture(autouse=True)
def whole_plans(spark_settings):
    spark_settings(
        {
            "spark.sql.debug.maxToStringFields": 1000,
            "spark.sql.maxMetadataStringLength": 1000,
        }
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_anti"])
def test_skew_join_splits_skewed_partition_between_aggregations_on_join_key(
    spark, spark_settings, how
):
    spark_settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.shuffle.partitions": 32,
        }
    )
    skewed_df = spark.range(30_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS data"
    )
    joined_df = skew_join(
        skewed_df,
        spark.range(200).groupBy((F.col("id") % 100).alias("key")).count(),
        "key",
        how,
    )
    # Use every column so the optimizer cannot eliminate the left join.
    aggregated_df = joined_df.groupBy("key").agg(*map(F.max, joined_df.columns))
    aggregated_df.collect()
    assert "skew=true" in get_query_plan(aggregated_df)


@pytest.mark.parametrize(
    "name",
    [
        "bill_detail_extract",
        "layout_parse_long",
        "layout_parse_wide",
        "line_amount_balance",
    ],
)
def test_parsing_avoids_shuffles_and_python_udfs(spark, sample_dir, name):
    plan = get_query_plan(QUERIES[name](spark, sample_dir))
    assert (
        "Exchange" not in plan.replace("BroadcastExchange", "") and "Python" not in plan
    )


def test_records_are_validated_once_and_unused_fields_are_pruned(spark, sample_dir):
    plan = get_query_plan(QUERIES["bill_totals"](spark, sample_dir))
    assert plan.count("THEN birth_date") == 1
    assert (
        "provider_city" not in plan and "ReadSchema: struct<record_text:string>" in plan
    )


@pytest.mark.parametrize(
    "name",
    [
        "header_conflicts",
        "truncation_audit",
        "file_control_totals",
        "bill_turnaround",
        "reconcile_totals",
    ],
)
def test_extract_is_scanned_once(spark, sample_dir, name):
    result_df = QUERIES[name](spark, sample_dir)
    result_df.collect()
    assert get_query_plan(result_df).count("extract_records.parquet") == 1


def test_batch_listing_uses_filter_pushdown_and_top_k_sort(spark, sample_dir):
    plan = get_query_plan(QUERIES["batch_line_listing"](spark, sample_dir))
    assert "EqualTo(batch_id,-18)" in plan and "TakeOrderedAndProject" in plan


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("latest_lines_top_k", "GreaterThanOrEqual(id,"),
        ("batch_bill_listing", "LessThanOrEqual(id,"),
        ("loaded_line_totals", "LessThanOrEqual(claim_bill_id,"),
        ("provider_lookup_by_tax_id", "StringStartsWith(tax_id,"),
        ("missing_claim_report", "EqualTo(employer_id,712)"),
    ],
)
def test_filters_are_pushed_down_to_parquet_scan(spark, sample_dir, name, pushed):
    assert pushed in get_query_plan(QUERIES[name](spark, sample_dir))


def test_top_providers_applies_window_group_limit_before_shuffle(spark, sample_dir):
    assert "row_number(), 10, Partial" in get_query_plan(
        QUERIES["client_top_providers"](spark, sample_dir)
    )
