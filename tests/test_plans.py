"""Physical plans: no Python evaluation and no cartesian or nested-loop joins in the jobs."""

import pytest

from plenary import jobs

READ_ONLY_JOBS = [
    "silver_expenses", "silver_votes", "caucus_atlas", "caucus_diversity", "caucus_party_state_counts",
    "top_members_by_caucuses", "caucus_overlap", "attendance_rate", "attendance_rate_by_event_type",
    "weekly_event_density", "upcoming_events", "events_per_body", "ballot_cohesion", "party_cohesion",
    "caucus_cohesion", "cohesion_comparison", "vote_absenteeism", "supplier_ranking", "monthly_party_spend",
    "expense_outliers", "top_expenses_by_category", "inquiry_audit", "engagement_score",
    "member_party_history", "silver_expectations", "envelope_records", "page_continuation",
    "record_lineage", "fanout_parent_keys", "fanout_requests", "report_top_outliers", "report_most_engaged",
]
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "CartesianProduct", "BroadcastNestedLoopJoin")


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_plan_stays_in_the_jvm_and_uses_equi_joins(spark, sf_dir, name):
    df = getattr(jobs, name)(spark, sf_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not [op for op in FORBIDDEN if op in plan]


def test_scans_prune_columns_and_push_filters(spark, sf_dir):
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    plan = jobs.attendance_rate(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    # Only keys are needed from attendance and events, so the dedup keeps no other column.
    assert "ReadSchema: struct<_parent_id:bigint,id:bigint>" in plan
    assert "ReadSchema: struct<id:bigint>" in plan
    assert "PushedFilters: [IsNotNull(id)]" in plan
    plan = jobs.caucus_cohesion(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    # Nested pruning: the lineage struct is read for its ingest time only, the member struct without its URI.
    assert "_audit:struct<ingest_ts:string>" in plan and "uri" not in plan
    assert "IsNotNull(deputado_.id)" in plan


def test_engagement_reads_counts_that_were_written_once(spark, sf_dir):
    plan = jobs.engagement_score(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    assert "evento_deputados.parquet" not in plan and plan.count("Scan parquet") <= 10


def test_expenses_are_not_shuffled_by_category_and_state(spark, sf_dir):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "200k")
    try:
        df = jobs.expense_outliers(spark, sf_dir)
        df.collect()
        assert "hashpartitioning(tipo_despesa" not in df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
