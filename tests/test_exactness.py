"""Load times, registry documents, lookups and restarts that must be exact."""

import datetime as dt
import os
import shutil

import pytest
from pyspark.sql import functions as F

from stockwise.functions import wall_clock
from stockwise.operators.accounts import normalize_accounts
from stockwise.operators.joins import lookup_join
from stockwise.operators.reorder import reorder_by_name
from stockwise.schemas import DEFAULT_AS_OF
from stockwise.sources import read_table
from stockwise.streaming.common import read_stream
from stockwise.streaming.figures import live_figures
from stockwise.streaming.monitor import stream_low_stock


def test_load_time_does_not_depend_on_the_session_zone(spark):
    now = dt.datetime(2026, 1, 1, 0, 0, 0, 5)
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("America/New_York", "Asia/Tokyo", "UTC"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert spark.range(1).select(wall_clock(now)).first()[0] == now
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize(
    "text, users",
    [
        ('{"a":"x"}', {"a"}),
        (' {"a":{"password":"p","role":"nurse"}}\n', {"a"}),
        ('{"a":"x"}{"b":"y"}', set()),
        ('{"a":"x"} zzz}', set()),
        ('{"a":"x"},{"b":"y"}', set()),
        ('{"a":"x"}],[{"b":"y"}', set()),
        ('[{"a":"x"}]', set()),
        ("", set()),
    ],
)
def test_only_whole_objects_are_registries(spark, text, users):
    """Documents made up for the test."""
    docs = spark.createDataFrame([("p", text)], "path string, value string")
    assert {r.username for r in normalize_accounts(docs).collect()} == users


def _plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_lookup_splits_a_hot_key(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        rows = spark.range(0, 200_000, 1, 8).select(F.when(F.col("id") % 3 > 0, F.lit("hot")).otherwise(F.col("id").cast("string")).alias("name"), "id")
        lookup = rows.groupBy("name").agg(F.min("id").alias("first"))
        joined = lookup_join(rows, lookup, "name", "left")
        assert "skew=true" in _plan(joined)
        assert joined.count() == 200_000 and joined.where("first IS NULL").count() == 0
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def test_one_products_suggestion_filters_batches_before_any_shuffle(spark, sf0001):
    products, batches = read_table(spark, sf0001, "products"), read_table(spark, sf0001, "inventory_batches")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = reorder_by_name(products, batches, "Nitrile Gloves M")._jdf.queryExecution().sparkPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan


@pytest.mark.parametrize("run", ["figures", "low stock"])
def test_restart_after_output_but_before_commit(spark, sf0001, scratch, run):
    products, batches = read_table(spark, sf0001, "products"), read_table(spark, sf0001, "inventory_batches")

    def start(out):
        stream = read_stream(spark, f"{scratch}/landing/part=*", "inventory_batches")
        if run == "figures":
            return live_figures(spark, stream, products, out, DEFAULT_AS_OF)
        return stream_low_stock(spark, stream, products, out)

    batches.where("id % 2 = 0").coalesce(1).write.parquet(f"{scratch}/landing/part=0")
    start(f"{scratch}/first").collect()
    # The same folders as a run leaves them that stops before its last commit.
    last = max(int(f) for f in os.listdir(f"{scratch}/first/checkpoint/commits") if f.isdigit())
    unfinished = lambda folder, names: [n for n in names if folder.endswith("commits") and n.strip(".").removesuffix(".crc") == str(last)]
    shutil.copytree(f"{scratch}/first", f"{scratch}/second", ignore=unfinished)
    batches.where("id % 2 = 1").coalesce(1).write.parquet(f"{scratch}/landing/part=1")
    resumed = {tuple(r) for r in start(f"{scratch}/second").collect()}
    assert resumed == {tuple(r) for r in start(f"{scratch}/fresh").collect()}
