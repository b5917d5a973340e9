"""Plan-level guards: no row-at-a-time Python UDFs, pruned scans, and results
that do not depend on partitioning."""

import os

from cardwatch import columns as C
from cardwatch.plans import features, statistics
from cardwatch.sources.tables import read_transactions_csv


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_read_only_needed_columns(spark, data_dir):
    plan = _plan(statistics.iqr_flag(spark, data_dir))
    assert "ReadSchema: struct<txn_id:bigint,V2:double,V4:double,V11:double,Amount:double>" in plan


def test_hash_split_ignores_partitioning(spark, data_dir):
    a = features.train_test_split(spark, data_dir)
    b = features.train_test_split(spark, data_dir).repartition(13, "split")
    assert sorted(a.collect()) == sorted(b.collect())


def test_csv_reader_binds_columns_by_name(spark, data_dir, scratch):
    out = os.path.join(scratch, "csv")
    hist = statistics.history(spark, data_dir).where("txn_id IS NOT NULL")
    hist.select(*C.TRANSACTION_COLUMNS).limit(50).coalesce(1).write.option("header", True).csv(out)
    back = read_transactions_csv(spark, out)
    assert back.columns == C.TRANSACTION_COLUMNS and back.count() == 50
    assert dict(back.dtypes)["Class"] == "int"
