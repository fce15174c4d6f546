"""Physical plans: where Python runs, how many shuffles, what reaches the scan."""

import re

import pytest

from frames import data_dir
from tickvault.operators import audit as A
from tickvault.operators import indicators as I
from tickvault.operators import signals as G
from tickvault.plans import serving as S
from tickvault.plans.jobs import export_job, publish_series, store_gold
from tickvault.plans.monitoring import settled_bars
from tickvault.plans.over_tables import Tables
from tickvault.session import fresh_work_dir
from tickvault.sources.store import TableStore

PYTHON_NODES = re.compile(r"MapInPandas|MapInArrow|FlatMapGroupsInPandas|ArrowEvalPython|BatchEvalPython|PythonUDF")


def plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    """Silver and Gold as stored tables, as the jobs publish them."""
    t = Tables(spark, data_dir("sf0.001"))
    store = TableStore(spark, str(tmp_path_factory.mktemp("plans")))
    store.table("silver").replace(t.silver())
    silver = store.table("silver").read()
    store.table("gold").replace(I.gold_indicators(silver))
    return t, silver, store.table("gold").read()


def test_cleaning_is_native(stored, capsys):
    t, _, _ = stored
    assert not PYTHON_NODES.search(plan(t.silver(), capsys))


def test_native_indicators_signals_and_audits(stored, capsys):
    t, silver, gold = stored
    for df in (I.sma(silver), I.rsi(silver), I.bollinger_bands(silver), G.signals_table(gold),
               A.audit_silver(silver, t.expected_symbols()), A.audit_gold(gold, silver, ["AAA"])):
        assert not PYTHON_NODES.search(plan(df, capsys))


def test_gold_costs_one_shuffle(stored, capsys):
    _, silver, _ = stored
    text = plan(I.gold_indicators(silver, with_prev_spreads=True), capsys)
    assert len(re.findall(r"Arguments: hashpartitioning", text)) == 1
    assert "MapInArrow" in text


def test_signals_in_the_same_plan_add_no_shuffle(stored, capsys):
    _, silver, _ = stored
    text = plan(G.signals_table(I.gold_indicators(silver, with_prev_spreads=True)), capsys)
    assert len(re.findall(r"Arguments: hashpartitioning", text)) == 1


def test_filters_reach_the_scan(stored, capsys):
    t, _, gold = stored
    text = plan(S.layer_readback(t.bronze(), "2026-02-13"), capsys)
    assert re.search(r"PushedFilters: \[.*EqualTo\(date,2026-02-13\)", text)
    text = plan(S.latest_metrics(gold, "2026-02-13", "6M", symbols=["QVX", "MZR"]), capsys)
    assert re.search(r"PushedFilters: \[.*In\(symbol", text)
    assert re.search(r"ReadSchema: struct<symbol:string,date:date,close:double,sma_20", text)


def test_latest_rows_are_limited_before_the_shuffle(stored, capsys):
    _, _, gold = stored
    signals = G.signals_table(gold)
    for df in (S.latest_metrics(gold, "2026-02-13", "6M"), S.multi_range_metrics(gold, "2026-02-13"),
               S.latest_signal(signals, "2026-02-13", "6M")):
        text = plan(df, capsys)
        assert "WindowGroupLimit" in text
        assert len(re.findall(r"Arguments: hashpartitioning\(.*symbol", text)) == 1


def test_stored_facts_are_joined_where_they_lie(stored, spark, capsys):
    t, silver, _ = stored
    store = TableStore(spark, fresh_work_dir(spark, "plans"))
    prices, indicators = publish_series(store, silver, silver.count())
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        joined = S.price_indicator_series(prices, indicators, "2026-02-13", "6M")
        text = plan(joined, capsys)
        weekly = plan(S.weekly_series(prices, indicators), capsys)
    finally:
        spark.conf.set(threshold, before)
    # The only exchange sorts the joined rows.
    assert "SortMergeJoin" in text and "hashpartitioning" not in text and text.count("Arguments: rangepartitioning") == 1
    # Weeks are summed up where their days lie.
    assert "SortMergeJoin" in weekly and "Exchange" not in weekly


def test_settling_sorts_no_scan_split(stored, capsys):
    t, _, _ = stored
    for settled in (t.silver(), settled_bars(t.bronze())):
        operators = plan(settled, capsys).split("\n\n")[0]
        assert "Sort" in operators and "Sort" not in operators.split("Exchange")[-1]


def test_key_order_in_fixed_parts(stored):
    _, silver, _ = stored
    keys = silver.select("symbol", "date")
    ordered = S.in_key_order(keys, 12)
    assert ordered.rdd.getNumPartitions() == 12
    assert ordered.collect() == S.in_key_order(keys).collect()


def test_stored_gold_is_read_by_bucket(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "buckets"))
    silver = Tables(spark, data_dir("sf0.001")).silver()
    gold = store_gold(store, silver, silver.count())
    assert gold.rdd.getNumPartitions() == store.table("gold").buckets()
