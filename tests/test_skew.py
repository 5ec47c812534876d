"""History views on skewed input: one bag holding a third of the rows and
a group of exact copies holding another third, with adaptive skew handling
forced on for every join."""

import pytest

from bagwatch.operators import history
from tests.builders import ledger
from tests.test_properties import brute_current, brute_operations

SKEW_CONF = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture()
def skewed_session(spark):
    before = {k: spark.conf.get(k, None) for k in SKEW_CONF}
    for k, v in SKEW_CONF.items():
        spark.conf.set(k, v)
    yield spark
    for k, v in before.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def test_hot_bag_and_copies(skewed_session):
    spark = skewed_session
    rows = []
    for run in range(1, 5):
        rows += [("b", "hot", f"hot/data/{i}", f"m{i}-{run if i % 7 == 0 else 0}", run) for i in range(200)]
        rows += [("b", f"cold{j}", f"cold{j}/data/f", f"c{j}", run) for j in range(100) if (j + run) % 3]
    rows += [("b", "copies", "copies/data/f", "same", 1)] * 600
    records = ledger(spark, rows)
    assert set(map(tuple, history.file_operations(records).collect())) == brute_operations(rows)
    got = {(r.bucket, r.bag, r.file_name, r.file_md5sum) for r in history.current_manifest(records).collect()}
    assert got == brute_current(rows)
    grid = history.running_manifest(records)
    assert grid.where("bag = 'hot'").count() == 200 * 4
