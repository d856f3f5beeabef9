"""Session settings that keep tasks small."""

from hearthcast.session import use_settings


def test_large_groupings_may_use_more_tasks_than_the_default_number(spark):
    use_settings(spark)
    groups = spark.range(1000).selectExpr("id % 10 AS digit").groupBy("digit").count()
    plan = groups._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(digit" in plan and ", 1000)" in plan
    assert groups.count() == 10
