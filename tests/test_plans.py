"""Physical plans: partition pruning, column pruning, no Python in the Silver-to-Gold plans,
and one data shuffle for the load winner."""

from __future__ import annotations

from gridwx.plans import gold, silver_load, silver_weather
from gridwx.plans.silver_load import silver_load_frame
from gridwx.sources import raw

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_partition_slices_prune_partitions(spark, sf0001):
    for df, cols in ((silver_load.partition_slice_load(spark, sf0001), ("area_carga", "ano", "mes")),
                     (silver_weather.partition_slice_weather(spark, sf0001), ("area_carga", "uf", "ano", "mes"))):
        scan = [line for line in plan_of(df).split("\n") if "FileScan" in line][0]
        filters = scan.split("PartitionFilters: [", 1)[1].split("]", 1)[0]
        for c in cols:
            assert c in filters, (c, scan)


def test_gold_plans_stay_in_the_jvm(spark, sf0001):
    for df in (gold.critical_days(spark, sf0001), gold.top_critical_days(spark, sf0001),
               silver_load_frame(raw.load_landings(spark, sf0001))):
        plan = plan_of(df)
        assert not any(node in plan for node in PYTHON_NODES)


def test_snapshot_listing_reads_paths_only(spark, sf0001):
    plan = plan_of(silver_weather.latest_weather_snapshot(spark, sf0001))
    scan = [line for line in plan.split("\n") if "FileScan" in line][0]
    assert "content" not in scan.split("ReadSchema:", 1)[1]


def test_load_winner_needs_one_data_shuffle(spark, sf0001):
    plan = plan_of(silver_load_frame(raw.load_landings(spark, sf0001)))
    # One exchange spreads the landed files over the cores (a small table) and
    # one hashes records by key for the winner window.
    assert plan.count("Exchange hashpartitioning") <= 2
    assert "WindowGroupLimit" in plan


def test_merge_reads_only_touched_partitions(spark, sf001, scratch_dir):
    from gridwx import schemas
    from gridwx.operators.joins import partition_filter
    from gridwx.plans.silver_load import build_silver_load, read_silver_load

    target = scratch_dir + "/silver"
    build_silver_load(raw.load_landings(spark, sf001), target)
    keys = spark.createDataFrame([("CSE", "2025", "02")], "area_carga string, ano string, mes string")
    stored = read_silver_load(spark, target).where(partition_filter(keys, schemas.SILVER_LOAD_PARTITIONS))
    scan = [line for line in plan_of(stored).split("\n") if "FileScan" in line][0]
    filters = scan.split("PartitionFilters: [", 1)[1]
    assert filters[:1] != "]" and "area_carga" in filters and "mes" in filters
    assert {r["mes"] for r in stored.select("mes").distinct().collect()} == {"02"}
