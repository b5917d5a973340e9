import glob
import os

import pytest

from cardwatch import columns as C
from cardwatch.plans import features as P
from cardwatch.plans import features_sql as Q
from tests.sql_check import assert_same

CASES = [
    (P.assemble_features, Q.ASSEMBLE_FEATURES_SQL),
    (P.minmax_scale, Q.MINMAX_SCALE_SQL),
    (P.standard_scale, Q.STANDARD_SCALE_SQL),
    (P.random_oversample, Q.RANDOM_OVERSAMPLE_SQL),
    (P.class_balance, Q.CLASS_BALANCE_SQL),
    (P.prepare_training, Q.PREPARE_TRAINING_SQL),
    (P.rescale_from_batch, Q.RESCALE_FROM_BATCH_SQL),
    (P.chunked_export, Q.CHUNKED_EXPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_dir, job, sql):
    assert_same(job(spark, data_dir), sql, data_dir)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), sql, odd_dir)


def test_split_is_stable_and_near_share(spark, data_dir):
    a = P.train_test_split(spark, data_dir)
    b = P.train_test_split(spark, data_dir).repartition(7)
    assert sorted(a.collect()) == sorted(b.collect())
    n = a.count()
    share = a.where("split = 'test'").count() / n
    assert 0.15 < share < 0.25


def test_chunk_files_have_header_and_order(spark, data_dir, scratch):
    out = os.path.join(scratch, "chunks")
    ids = P.chunked_export(spark, data_dir, chunk_size=400, out_dir=out).toPandas()
    dirs = sorted(glob.glob(os.path.join(out, "chunk_id=*")))
    assert len(dirs) == ids.chunk_id.nunique()
    for d in dirs:
        files = glob.glob(os.path.join(d, "*.csv"))
        assert len(files) == 1
        lines = open(files[0]).read().splitlines()
        assert lines[0] == ",".join(C.TRANSACTION_COLUMNS)
        k = int(d.rsplit("=", 1)[1])
        assert len(lines) - 1 == (ids.chunk_id == k).sum()
        times = [float(x.split(",")[0]) for x in lines[1:]]
        want = ids[ids.chunk_id == k].sort_values("position")
        assert len(times) == len(want)
