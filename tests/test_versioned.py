import pytest
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from lotbook.sources.store import ConcurrentWriteError, Store
from lotbook.sources.versioned import VersionedTable
from tests.support import (
    Stop,
    make_dataframe,
    inject_failure_before_commit,
    collect_tuples,
)

SCHEMA = StructType().add("k", "string").add("v", "integer")


@pytest.fixture
def table(spark, tmp_path):
    return VersionedTable(
        Store(spark, str(tmp_path)), "table", SCHEMA, ["k"], compact_after=2
    )


def rows(table, *pairs):
    return make_dataframe(
        table.spark, [{"k": key, "v": value} for key, value in pairs], table.schema
    )


def collect_sorted_rows(df):
    return sorted(collect_tuples(df), key=repr)


def steps(locations):
    name_parts = (location.rpartition("/")[2].split("-") for location in locations)
    return [(int(version), kind) for version, _, kind in name_parts]


def test_unwritten_table_is_empty(table):
    assert not table.exists()
    assert (
        table.read().columns,
        table.read().count(),
        table.store.commit().version,
    ) == (["k", "v"], 0, 0)


def test_writes_update_delete_and_insert_by_key(table):
    table.replace(rows(table, ("a", 1), ("a", 2), ("b", 3), ("c", 4), (None, 5)))
    table.upsert(rows(table, ("a", 6), ("b", -1), (None, 7)), deleted=col("v") < 0)
    table.append(rows(table, ("c", 8)))
    assert collect_sorted_rows(table.read()) == [
        ("a", 6),
        ("c", 4),
        ("c", 8),
        (None, 7),
    ]

    table.replace_groups(
        rows(table, ("a", 0), ("c", 0)), rows(table, ("a", 9), ("a", 9))
    )
    assert collect_sorted_rows(table.read()) == [("a", 9), ("a", 9), (None, 7)]
    assert collect_sorted_rows(table.read(version=2)) == [("a", 6), ("c", 4), (None, 7)]
    assert collect_sorted_rows(table.read_keys(rows(table, (None, 0), ("z", 0)))) == [
        (None, 7)
    ]


def test_accumulated_changes_are_compacted_into_snapshot(table):
    for value in range(3):
        table.upsert(rows(table, ("a", value), (str(value), value)))
    assert collect_sorted_rows(table.read()) == [("0", 0), ("1", 1), ("2", 2), ("a", 2)]
    assert steps(table.superseded_folders()) == [(1, "changes"), (2, "changes")]
    assert not any(
        file.startswith(f"file://{path}")
        for file in table.read().inputFiles()
        for path in table.superseded_folders()
    )


def test_small_changes_are_compacted_without_rewriting_large_snapshot(spark, table):
    table.replace(
        spark.range(20_000).selectExpr(
            "IF(id < 2, 'a' || id, md5(string(id))) AS k", "9 AS v"
        )
    )
    snapshot_files = set(table.read().inputFiles())
    table.upsert(rows(table, ("a0", -1)), deleted=col("v") < 0)
    for value in range(4):
        table.upsert(rows(table, ("a1", value), (str(value), value)))

    assert snapshot_files < set(table.read().inputFiles())
    assert collect_sorted_rows(table.read().where("length(k) < 3")) == [
        ("0", 0),
        ("1", 1),
        ("2", 2),
        ("3", 3),
        ("a1", 3),
    ]
    assert collect_sorted_rows(table.read(version=4).where("length(k) < 3")) == [
        ("0", 0),
        ("1", 1),
        ("a1", 1),
    ]
    assert steps(table.locations()) == [(1, "snapshot"), (6, "changes"), (6, "changes")]
    assert spark.read.parquet(table.locations()[1]).count() == 5


def test_failed_transaction_is_not_visible_and_can_be_retried(table, monkeypatch):
    other_table = VersionedTable(table.store, "other", SCHEMA)

    def run_transaction() -> None:
        with table.store.step():
            table.append(rows(table, ("b", 2)))
            other_table.replace(table.read())

    table.replace(rows(table, ("a", 1)))
    inject_failure_before_commit(monkeypatch, 2)
    with pytest.raises(Stop):
        run_transaction()
    assert collect_sorted_rows(table.read()) == [("a", 1)] and not other_table.exists()

    run_transaction()
    assert (
        collect_sorted_rows(table.read()),
        collect_sorted_rows(other_table.read()),
    ) == ([("a", 1), ("b", 2)], [("a", 1)])
    assert steps(table.superseded_folders()) == [(2, "changes")]


def test_conflicting_commit_fails_without_corrupting_table(spark, table):
    concurrent_writer = VersionedTable(
        Store(spark, table.store.path), "table", SCHEMA, ["k"]
    )
    with pytest.raises(ConcurrentWriteError), table.store.step():
        table.append(rows(table, ("a", 1)))
        concurrent_writer.append(rows(table, ("b", 2)))
    assert collect_sorted_rows(table.read()) == [("b", 2)]


def test_key_lookup_scans_small_fraction_of_large_table(cluster, tmp_path):
    cluster.conf.set("spark.sql.shuffle.partitions", "40")
    cluster.conf.set("spark.sql.adaptive.enabled", "false")
    table = VersionedTable(
        Store(cluster, str(tmp_path)), "table", StructType().add("k", "long"), ["k"]
    )
    table.replace(cluster.range(200_000).selectExpr("id * 7919 % 200000 AS k"))
    actual_df = table.read_keys(
        cluster.createDataFrame([(3,), (4,), (120_000,), (199_999,)], "k long")
    )
    assert sorted(actual_df.collect()) == [(3,), (4,), (120_000,), (199_999,)]
    scan = actual_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert (
        4 <= scan.metrics().apply("numOutputRows").value() < 200_000 / 8
        and "parquet" in scan.nodeName()
    )
