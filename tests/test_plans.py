"""Physical plans: filters reach the Parquet scan, columns are pruned, no row-at-a-time Python."""

import os

from estuary.plans import listings, registry, typed_rows


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_state_filter_is_pushed_and_columns_pruned(spark):
    df = registry.state_counts(spark.read.parquet(os.path.join(data(), "establishments.parquet")), "SP")
    plan = plan_of(df)
    assert "PushedFilters: [IsNotNull(UF), EqualTo(UF,SP)]" in plan
    assert "ReadSchema: struct<CNPJ_BASICO:string,UF:string>" in plan


def test_counting_jobs_aggregate_partially_and_stay_in_the_jvm(spark):
    for df in [
        registry.registry_state_status_counts(spark, data()),
        registry.registry_municipality_counts(spark, data()),
        listings.listings_category_counts(spark, data()),
        typed_rows.typed_rows_day_counts(spark, data()),
    ]:
        plan = plan_of(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "HashAggregate" in plan or "ObjectHashAggregate" in plan


def test_latest_per_establishment_aggregates_partially_without_a_window(spark):
    plan = plan_of(registry.registry_latest_per_establishment(spark, data()))
    assert "Window" not in plan
    assert plan.count("SortAggregate") + plan.count("HashAggregate") >= 2


def test_top_k_is_bounded(spark):
    df = spark.read.parquet(os.path.join(data(), "listings.parquet"))
    plan = plan_of(listings.top_k_by_name(df, 20))
    assert "TakeOrderedAndProject" in plan


def test_full_pass_aggregates_are_hash_based(spark):
    from estuary.plans import event_logs

    for df in [event_logs.event_log_app_summary(spark, data()), typed_rows.typed_rows_exact_dedup(spark, data())]:
        plan = plan_of(df)
        assert "HashAggregate" in plan
        # a sort-based aggregate may remain only on the few application-start events
        assert plan.count("SortAggregate") <= 2
