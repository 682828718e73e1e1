"""Test that ordered operations and lookups match naive results while splitting hot keys across tasks."""

import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from txnrisk.operators.skew import MeasuredTable

NUM_ROWS = 6000


@pytest.fixture
def lopsided(spark):
    """Return skewed rows: a third are duplicates within one account, and another third have a null account."""
    return spark.range(NUM_ROWS).selectExpr(
        "id",
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE id % 500 END AS account",
        "CASE WHEN id % 50 = 0 THEN NULL WHEN id % 3 = 0 THEN 'same' ELSE string(hash(id) % 40) END AS moment",
    )


@pytest.fixture
def fixed_partitions(spark):
    """Disable AQE and automatic broadcast joins so that the row distribution across partitions is observable."""
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)


def max_group_fraction(df, *group_cols):
    return (
        max(row["count"] for row in df.groupBy(*group_cols).count().collect())
        / NUM_ROWS
    )


def test_collecting_table_stats_does_not_break_mllib(spark):
    table = MeasuredTable.store(
        spark.range(20).selectExpr("id % 2 AS label", "array(sin(id)) AS vector"),
        "measured",
    )
    assert (table.count, table.total_bytes) == (20, 20 * 40)
    features_df = table.rows.withColumn("features", array_to_vector("vector"))
    assert (
        len(
            RandomForestClassifier(numTrees=2)
            .fit(features_df)
            .transform(features_df)
            .collect()
        )
        == 20
    )
