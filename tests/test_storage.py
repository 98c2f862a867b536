from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from shoptrail.storage import batches, files
from shoptrail.storage.batches import BatchStore, Table
from shoptrail.storage.files import atomic_folder
from shoptrail.storage.scratch import CHECKPOINT_SETTING, materialize, scratch_scope
from tests.helpers.compare import collect_sorted_rows
from tests.helpers.rows import create_df

NOTES_DDL = "date string, note string"
MONDAY, TUESDAY = "2024-03-04", "2024-03-05"


def test_atomic_folder_commits_only_on_success(spark, tmp_path):
    target = tmp_path / "report"
    with pytest.raises(InterruptedError), atomic_folder(
        spark, str(target)
    ) as staging_dir:
        Path(staging_dir, "half").touch()
        raise InterruptedError
    assert list(tmp_path.iterdir()) == []

    with atomic_folder(spark, str(target)) as staging_dir:
        Path(staging_dir, "whole").touch()
        assert not target.exists()
    assert list(tmp_path.rglob("*")) == [target, target / "whole"]


def test_concurrent_writer_fails_if_target_already_committed(spark, tmp_path):
    target = tmp_path / "report"
    with pytest.raises(OSError, match="another run"), atomic_folder(spark, str(target)):
        with atomic_folder(spark, str(target)) as staging_dir:
            Path(staging_dir, "winner").touch()
    assert list(target.iterdir()) == [target / "winner"]


@pytest.mark.parametrize(
    "table, notes, superseded",
    [
        (Table("log", NOTES_DDL), ["a", "b", "c"], 0),
        (Table("log", NOTES_DDL, day_column="date"), ["a", "b", "c"], 0),
        (Table("state", NOTES_DDL, replaces=True), ["c"], 1),
        (Table("state", NOTES_DDL, day_column="date", replaces=True), ["a", "c"], 1),
    ],
)
def test_batches_append_or_overwrite(spark, tmp_path, table, notes, superseded):
    store = BatchStore(spark, str(tmp_path))
    assert store.read(table).isEmpty()
    for rows in ([(MONDAY, "a"), (TUESDAY, "b")], [(TUESDAY, "c")]):
        with store.commit(store.next_batch_no()) as batch:
            batch.write(table, create_df(spark, rows, NOTES_DDL))
    assert [note for _, note in collect_sorted_rows(store.read(table))] == notes
    assert len(store.superseded_folders(table)) == superseded


def test_batch_can_clear_date_partition(spark, tmp_path):
    store = BatchStore(spark, str(tmp_path))
    table = Table("state", NOTES_DDL, "date", replaces=True)
    with store.commit(0) as batch:
        batch.write(table, create_df(spark, [(MONDAY, "a")], NOTES_DDL))
    with store.commit(1) as batch:
        batch.write(table, create_df(spark, [(TUESDAY, "a")], NOTES_DDL), days={MONDAY})
    assert collect_sorted_rows(store.read(table)) == [(TUESDAY, "a")]


def test_deltas_are_compacted_and_read_without_directory_listing(
    spark, tmp_path, monkeypatch
):
    def sum_by_date(df):
        return df.groupBy("date").agg(F.sum("amount").alias("amount"))

    monkeypatch.setattr(batches, "FOLDERS_PER_MERGE", 3)
    store = BatchStore(spark, str(tmp_path / "out[1]"))
    table = Table("sums", "date string, amount long", "date", combine=sum_by_date)
    for amount in range(8):
        with store.commit(store.next_batch_no()) as batch:
            batch.write(
                table, create_df(spark, [(MONDAY, amount), (TUESDAY, 1)], table.schema)
            )
        assert len(store.folders(table)[MONDAY]) <= 3

    monkeypatch.delattr(files, "names_in")
    assert collect_sorted_rows(store.read(table)) == [(MONDAY, 28), (TUESDAY, 8)]


@pytest.mark.parametrize("count", [0, 1, 2, 3, 4, 1_000, 1_000_000])
def test_next_batch_no_uses_logarithmic_probe_count(monkeypatch, count):
    probes = []
    monkeypatch.setattr(
        BatchStore,
        "has_batch",
        lambda _, batch_no: probes.append(batch_no) or batch_no < count,
    )
    assert BatchStore(None, "").next_batch_no() == count
    assert len(probes) <= 2 * count.bit_length() + 2


@pytest.mark.parametrize("most_pushed", [0, 10])
def test_lookup_returns_matches_with_and_without_key_pushdown(
    spark, tmp_path, monkeypatch, most_pushed
):
    monkeypatch.setattr(batches, "_MAX_PUSHED_KEYS", most_pushed)
    store = BatchStore(spark, str(tmp_path))
    table = Table("log", NOTES_DDL, "date", lookup_by=("note",))
    with store.commit(0) as batch:
        batch.write(
            table,
            create_df(spark, [(MONDAY, "b"), (MONDAY, "a"), (TUESDAY, "a")], NOTES_DDL),
        )
    keys_df = create_df(spark, [("a",), ("a",), ("z",)], "note string")
    assert collect_sorted_rows(store.look_up(table, {MONDAY}, keys_df)) == [
        ("a", MONDAY)
    ]


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    outer_scope_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scratch_file = Path(urlparse(materialize(spark.range(1)).inputFiles()[0]).path)
        checkpoint_dir = (
            spark.conf.get(CHECKPOINT_SETTING, None)
            or spark.sparkContext.getCheckpointDir()
        )
        assert scratch_file.is_relative_to(urlparse(checkpoint_dir).path)
        assert scratch_file.exists()
    assert not scratch_file.exists()
    assert outer_scope_df.count() == 3


def test_scratch_scope_requires_checkpoint_dir_on_cluster():
    cluster_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING), scratch_scope(
        cluster_spark
    ):
        pass
