"""Tests for atomic writes to lake tables."""

from pathlib import Path
from urllib.parse import urlparse

import pytest

from tarnflow.sources.files import publish_parquet
from tarnflow.sources.lake import (
    LOAD,
    PART,
    LoadConflictError,
    LoadTable,
    PartitionedTable,
    Table,
)
from tests.shop import ids
from tests.stops import stopped_at


def test_replace_can_read_from_target_table(spark, lake):
    table = Table(lake, "some.numbers")
    table.replace(spark.range(3), note="it's \\ first")
    assert table.properties() == {"note": "it's \\ first"}
    for _ in range(2):
        table.replace(table.read().selectExpr("id + 1 AS id"))
    assert ids(table.read()) == ids(spark.read.parquet(table.folder())) == [2, 3, 4]
    assert table.properties() == {}


def test_replaced_files_are_listed_but_not_deleted(spark, lake):
    table = Table(lake, "some.numbers")
    table.replace(spark.range(3))
    original_path = Path(urlparse(table.folder()).path)
    table.replace(spark.range(1))
    assert [Path(urlparse(folder).path) for folder in table.unused_folders()] == [
        original_path
    ]
    assert ids(spark.read.parquet(str(original_path))) == [0, 1, 2]


@pytest.mark.parametrize("kind", [Table, LoadTable])
@pytest.mark.parametrize(
    ("step", "left"),
    [("_publish", [0]), ("_add_partitions", [0]), ("_promote_draft", [0, 1])],
)
def test_replace_is_atomic_when_interrupted(spark, lake, kind, step, left):
    table = kind(lake, "some.numbers")
    table.replace(spark.range(1))
    with stopped_at(Table, step):
        table.replace(spark.range(2))
    assert ids(table.read()) == left
    table.replace(spark.range(3))
    assert ids(table.read()) == [0, 1, 2]


def test_append_rejects_duplicate_load_id(spark, lake):
    table = LoadTable(lake, "some.numbers")
    table.create(spark.range(0).schema)
    assert (table.append(spark.range(2), 1), table.append(spark.range(0), 2)) == (2, 0)
    with pytest.raises(LoadConflictError):
        table.append(spark.range(5), 1)
    assert (table.loads(), ids(table.read())) == ([1], [0, 1])


def test_replace_partitions_overwrites_only_listed_partitions(spark, lake):
    table = PartitionedTable(lake, "some.numbers", "part")
    table.replace(
        spark.createDataFrame([(0, None), (1, 1), (2, 2), (3, 3)], "id int, part int")
    )
    unaffected_files = {path for path in table.read().inputFiles() if "part=3" in path}
    table.replace_partitions(
        spark.createDataFrame([(10, None), (11, 1), (14, 4)], "id int, part int"),
        [None, 1, 2, 4],
    )
    assert ids(table.read()) == [3, 10, 11, 14]
    assert unaffected_files <= set(table.read().inputFiles())
    table.replace_partitions(table.read().limit(0), [None])
    assert ids(table.read()) == [3, 11, 14]


def test_source_rewrite_triggers_full_rebuild_of_derived_table(spark, lake):
    source = LoadTable(lake, "some.numbers")
    derived = Table(lake, "some.copy")
    source.replace(spark.range(2))
    assert source.backlog(derived).needs_rebuild
    derived.replace(source.read(), **source.backlog(derived).bookmark)
    assert source.backlog(derived).is_empty
    source.append(spark.range(5, 6), 2)
    assert ids(source.backlog(derived).read()) == [5]
    partitions = source.read_with_loads().select(LOAD, PART).distinct().collect()
    source.rewrite(partitions, lambda df: df.where("id != 1"))
    assert ids(source.backlog(derived).read()) == [0, 5]


def test_publish_parquet_overwrites_previous_export_but_not_unrelated_files(
    spark, tmp_path
):
    for df in (spark.range(9), spark.range(20, 22), spark.range(0)):
        publish_parquet(df, tmp_path / "export")
        assert ids(spark.read.parquet(str(tmp_path / "export"))) == ids(df)
    with pytest.raises(FileExistsError):
        publish_parquet(spark.range(1), tmp_path)


def test_invalid_names_and_missing_tables_raise(lake):
    with pytest.raises(ValueError, match="not a table name"):
        Table(lake, "../elsewhere.events")
    with pytest.raises(LookupError, match="does not exist"):
        Table(lake, "some.numbers").read()
