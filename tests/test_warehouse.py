"""Tests for creating, opening, modifying and dropping warehouse tables."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from quayside.errors import ConcurrentWriteError, SchemaMismatchError, TableError
from quayside.warehouse import Table, UpsertTable, VersionedTable, Warehouse
from quayside.warehouse.journal import Journal
from quayside.warehouse.names import TableName
from tests.compare import assert_rows
from tests.helpers import list_data_files, make_df, write_file


def ids(*values: int) -> list[tuple]:
    return [(value,) for value in values]


@pytest.fixture(params=["parquet", "orc", "versioned", "catalog's own"])
def any_table(request, spark, warehouse, db):
    if request.param == "catalog's own":
        return Table(spark, TableName.parse(f"{db}.t"), "parquet")
    return (
        warehouse.versioned(f"{db}.t")
        if request.param == "versioned"
        else warehouse.table(f"{db}.t", request.param)
    )


@pytest.fixture
def versioned(warehouse, db) -> VersionedTable:
    return warehouse.versioned(f"{db}.t")


@pytest.mark.parametrize(
    "name", ["people", "a.b.c.d", "db.people; DROP TABLE x", "db.../x"]
)
def test_rejects_invalid_table_names(warehouse, name):
    with pytest.raises(ValueError):
        warehouse.table(name)


def test_create_preserves_existing_rows(spark, any_table):
    any_table.append(spark.range(2))
    any_table.create(spark.range(2).schema)
    any_table.append(spark.range(1))
    assert_rows(spark.table(str(any_table.name)), ids(0, 0, 1))


@pytest.mark.parametrize("other", ["CAST(id AS INT) AS id", "id AS key"])
def test_append_rejects_schema_mismatch(spark, any_table, other):
    any_table.append(spark.range(1))
    with pytest.raises(SchemaMismatchError):
        any_table.append(spark.range(1).selectExpr(other))
    assert_rows(any_table.read(), ids(0))


def test_add_column_does_not_rewrite_data_files(spark, any_table):
    any_table.append(spark.range(1))
    files_before = any_table.read().select(F.input_file_name()).collect()
    any_table.add_column("note", "string")
    assert any_table.read().select(F.input_file_name()).collect() == files_before
    any_table.append(make_df(spark, "id bigint, note string", [(1, "new")]))
    assert_rows(any_table.read(), [(0, None), (1, "new")])


def test_drop_deletes_only_target_table_data(spark, warehouse, db, any_table):
    any_table.drop()
    other_table = warehouse.table(f"{db}.neighbour")
    other_table.append(spark.range(1))
    any_table.append(spark.range(2))
    original_identity = any_table.identity()
    any_table.drop()
    assert not any_table.exists()
    assert list_data_files(warehouse.root) == list_data_files(other_table.folder)

    any_table.append(make_df(spark, "word string", [("new",)]))
    assert_rows(any_table.read(), [("new",)])
    assert any_table.identity() != original_identity


def test_rejects_namespace_owned_by_another_warehouse(spark, warehouse, db, tmp_path):
    warehouse.table(f"{db}.t").append(spark.range(1))
    other_warehouse = Warehouse(spark, str(tmp_path / "elsewhere"))
    with pytest.raises(TableError):
        other_warehouse.table(f"{db}.t").drop()
    with pytest.raises(TableError):
        other_warehouse.table(f"{db}.other").append(spark.range(1))


def test_rejects_name_used_by_another_table_type(spark, warehouse, db):
    factories = [warehouse.table, warehouse.versioned, warehouse.upserted]
    for i, (factory, other_factory) in enumerate(
        zip(factories, [*factories[1:], factories[0]])
    ):
        factory(f"{db}.t{i}").append(spark.range(1))
        with pytest.raises(TableError):
            other_factory(f"{db}.t{i}").append(spark.range(1))


def test_open_detects_table_format(spark, warehouse, db):
    warehouse.table(f"{db}.t", "orc").append(spark.range(1))
    assert warehouse.open(f"{db}.t").table_format == "orc"


def test_journal_returns_latest_entry_number(warehouse):
    journal = Journal(warehouse.root)
    for entry_number in range(20):
        assert journal.last_number() == entry_number - 1
        journal.write(entry_number, {})


def test_drop_rejects_non_table_folder(warehouse, db, tmp_path):
    unrelated_file = write_file(tmp_path / "warehouse" / db / "t/notes.txt", "mine")
    with pytest.raises(TableError):
        warehouse.table(f"{db}.t").drop()
    assert unrelated_file.exists()


def test_warehouse_path_supports_spaces_and_quotes(spark, db, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "Jo's warehouse"))
    for table in (
        warehouse.table(f"{db}.plain"),
        warehouse.versioned(f"{db}.versioned"),
    ):
        table.append(spark.range(1))
        assert_rows(warehouse.sql(f"SELECT * FROM {table.name}"), ids(0))


def test_iceberg_catalog_is_configured_with_warehouse_root(spark, tmp_path):
    warehouse = Warehouse(spark.newSession(), str(tmp_path))
    assert (
        warehouse.table("local.people_db.people", "iceberg").table_format == "iceberg"
    )
    assert (
        warehouse.spark.conf.get("spark.sql.catalog.local.warehouse")
        == warehouse.root.uri
    )


def test_rollback_preserves_all_versions_without_copying_files(
    spark, warehouse, versioned
):
    assert [
        versioned.append(df)
        for df in (spark.range(1), spark.range(0), spark.range(1, 2))
    ] == [1, 2, 3]
    files_before = list_data_files(warehouse.root)
    assert versioned.roll_back(2) == 4
    assert list_data_files(warehouse.root) == files_before
    assert_rows(versioned.read(), ids(0))
    versioned.append(spark.range(2, 3))
    for version, expected in enumerate(
        [[], ids(0), ids(0), ids(0, 1), ids(0), ids(0, 2)]
    ):
        assert_rows(versioned.read(version), expected)
    with pytest.raises(TableError):
        versioned.read(6)


def test_failed_rewrite_leaves_table_unchanged(spark, versioned):
    versioned.append(spark.range(3))
    with pytest.raises(Exception, match="made to fail"):
        versioned.rewrite(
            lambda df: df.filter(
                F.assert_true(F.col("id") < 2, "made to fail").isNull()
            )
        )
    assert_rows(versioned.read(), ids(0, 1, 2))
    versioned.rewrite(lambda df: df.filter("id > 0"))
    assert_rows(versioned.read(), ids(1, 2))


def test_rejects_rewrite_from_stale_version(spark, warehouse, versioned):
    versioned.append(spark.range(1))

    def simulate_concurrent_append(df):
        warehouse.versioned(str(versioned.name)).append(spark.range(1, 2))
        return df

    with pytest.raises(ConcurrentWriteError):
        versioned.rewrite(simulate_concurrent_append)
    versioned.append(spark.range(2, 3))
    assert_rows(versioned.read(), ids(0, 1, 2))


def test_compaction_merges_small_files_and_skips_large_files(spark, versioned):
    def get_active_files() -> set[str]:
        return {
            name
            for (name,) in versioned.read()
            .select(F.input_file_name())
            .distinct()
            .collect()
        }

    versioned.append(spark.range(0, 50_000, 1, 1))
    large_files = get_active_files()
    for _ in range(3):
        versioned.append(spark.range(0, 8, 1, 4))
    pre_compaction_df = versioned.read()
    version = versioned.compact(target_file_bytes=100_000)
    assert large_files < get_active_files() and len(get_active_files()) == 2
    assert versioned.read().count() == pre_compaction_df.count() == 50_024
    assert versioned.compact(target_file_bytes=100_000) == version


def test_rewrite_partitions_replaces_or_empties_only_selected_partitions(
    spark, versioned
):
    input_df = make_df(
        spark,
        "day date, id bigint",
        [(date(2025, 1, 1), 1), (date(2025, 1, 2), 2), (None, 3)],
    )
    versioned.create(input_df.schema, partition_by="day")
    versioned.append(input_df)
    versioned.rewrite_partitions(
        [date(2025, 1, 2), None],
        lambda df: df.filter("id = 3").withColumn("id", -df.id),
    )
    assert_rows(versioned.read(), [(date(2025, 1, 1), 1), (None, -3)])


def test_writer_releases_only_its_own_superseded_loads(spark, warehouse, versioned):
    warehouse.versioned(str(versioned.name)).append(spark.range(1))
    for _ in range(3):
        versioned.rewrite(lambda df: df.withColumn("id", df.id + 1))
        versioned.release_own_loads(keep_versions=1)
    for version in (1, 3, 4):
        assert_rows(versioned.read(version), ids(version - 1))
    with pytest.raises(TableError, match="released"):
        versioned.read(2)


@pytest.mark.parametrize("fold_above_bytes", [0, 10**9], ids=["folding", "not folding"])
def test_upsert_inserts_updates_and_deletes_rows(
    spark, warehouse, db, fold_above_bytes
):
    table = UpsertTable(warehouse.root, TableName.parse(f"{db}.t"), fold_above_bytes)
    schema = "id int, value string"
    table.create(schema, keys=["id"])
    expected = {}
    for changes in (
        {1: "a", 2: "a", None: "a"},
        {1: "b", 3: "b"},
        {2: None, None: "c"},
        {3: None, 4: None},
        {3: "e"},
    ):
        table.upsert(
            make_df(spark, schema, changes.items()), remove_if=F.isnull("value")
        )
        table.compact()
        expected = {key: value for key, value in (expected | changes).items() if value}
        assert_rows(table.read(), expected.items())
        assert len(table.current().pieces) <= 2


def test_create_rejects_mismatched_partitioning_or_keys(warehouse, db, versioned):
    versioned.create("id int, day date")
    with pytest.raises(TableError):
        versioned.create("id int, day date", partition_by="day")
    warehouse.upserted(f"{db}.keyed").create("id int, other int", keys=["id"])
    with pytest.raises(TableError):
        warehouse.upserted(f"{db}.keyed").create("id int, other int", keys=["other"])
