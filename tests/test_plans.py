import os

from pyspark.sql import functions as F

from tally.layout import LAYOUTS, ROUND2
from tally.plans import election
from tally.plans.tidy import tidy
from tally.plans.election import election_lines, wide_table
from tally.plans.models import paired_stations
from tally.plans.record_schema import typed_records


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_unsorted_tidy_is_one_scan_without_exchange_or_python(spark, odd_dir):
    plan = plan_text(tidy(wide_table(spark, odd_dir, 2), ROUND2, 2, sort=False))
    assert plan.count("FileScan") == 1
    assert "Exchange" not in plan and "Python" not in plan
    assert "isnotnull(dept_code" in plan


def test_sorted_tidy_has_one_exchange(spark, odd_dir):
    plan = plan_text(tidy(wide_table(spark, odd_dir, 2), ROUND2, 2))
    assert plan.count("Exchange") <= 1


def test_stations_are_paired_without_a_join(spark, odd_dir):
    plan = plan_text(paired_stations(election_lines(spark, odd_dir)))
    assert "Join" not in plan and "Broadcast" not in plan


def test_station_lines_are_dealt_once_in_parts_of_bounded_length(spark, scratch, monkeypatch):
    for r, layout in LAYOUTS.items():
        # Lines made up for this test: 300 stations, each line twice.
        text = F.col("id").cast("string")
        lines = spark.range(300).select(*[text.alias(c) for c in layout.column_names()])
        lines.union(lines).write.parquet(os.path.join(scratch, f"wide_r{r}.parquet"))
    monkeypatch.setattr(election, "LINES_A_TASK", 50)
    lines = election_lines(spark, scratch)
    assert plan_text(paired_stations(lines)).count("Exchange") == 2
    sizes = [r["count"] for r in lines.groupBy("round_no", F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 600 and max(sizes) < 50
    assert paired_stations(lines).count() == 300


def test_typed_records_are_not_searched_for_their_width(spark):
    records = spark.createDataFrame([("t", b"1,2")], "topic string, value binary")
    fields = spark.createDataFrame([("t", 0, "_c0", "bigint"), ("t", 1, "_c1", "bigint")], "topic string, position int, name string, type string")
    assert "regexp" not in plan_text(typed_records(records, fields, "t"))
