"""Tests for integrity checks on the stored tables. All records and corruption are synthetic."""

from __future__ import annotations

import shutil
from pathlib import Path

import pytest

from tests.builders import comments, collect_tuples, write_lines
from threadmill import COMMENTS
from threadmill.cli import main
from threadmill.plans import upkeep
from threadmill.plans.load import load_records
from threadmill.plans.verify import FAULT_COLUMNS, verify_tables


@pytest.fixture(scope="module")
def backup(spark, tmp_path_factory) -> Path:
    """Build a store from two loads: monday (a, b, two null ids) and tuesday (duplicate b, c)."""
    backup_dir = tmp_path_factory.mktemp("backup")
    for load_id, ids in {
        "monday": ["a", "b", None, None],
        "tuesday": ["b", "c"],
    }.items():
        df = comments(
            spark, [{"id": record_id, "author": record_id} for record_id in ids]
        )
        load_records(df, str(backup_dir), COMMENTS, load_id)
    return backup_dir


@pytest.fixture
def root(backup, tmp_path) -> Path:
    return shutil.copytree(backup, tmp_path / "batch=7 é%41")


def get_batch_file(root: Path, batch_no: int) -> Path:
    (path,) = root.glob(f"tables/comments/batch={batch_no:06}-*/shelf=*/*.parquet")
    return path


def collect_violations(spark, root: Path) -> list[dict[str, int]]:
    report = verify_tables(spark, str(root)).orderBy("kind", "batch").collect()
    violations = [
        {name: row[name] for name in FAULT_COLUMNS if row[name]} for row in report
    ]
    assert [row.is_sound for row in report] == [
        not batch_violations for batch_violations in violations
    ]
    return violations


def test_copied_store_stays_valid_after_rollback_and_compaction(spark, root):
    report = verify_tables(spark, str(root)).orderBy("batch")
    assert collect_tuples(report, "stored_rows", "reserve_rows", "is_sound") == [
        (4, 0, True),
        (1, 1, True),
    ]
    upkeep.roll_back_delivery(spark, str(root), "monday")
    assert collect_violations(spark, root) == [{}, {}]
    upkeep.compact_tables(spark, str(root))
    assert main(["verify", str(root)]) == 0


def test_truncated_file_reports_size_change_and_orphaned_duplicates(
    spark, root, capsys
):
    content = get_batch_file(root, 1).read_bytes()
    get_batch_file(root, 1).write_bytes(content[:-100])
    assert collect_violations(spark, root) == [
        {"changed_bytes": -100},
        {"orphaned_copies": 1},
    ]
    assert (
        main(["verify", str(root)]) == 1
        and "2 damaged batch" in capsys.readouterr().err
    )


def test_detects_missing_batch(spark, backup, tmp_path):
    ignore_second_batch = shutil.ignore_patterns("batch=000002-*")
    first, second = collect_violations(
        spark, shutil.copytree(backup, tmp_path / "copy", ignore=ignore_second_batch)
    )
    assert not first and second["changed_bytes"] < 0


def test_detects_file_in_wrong_partition_despite_unchanged_size(spark, root):
    partition_dir = get_batch_file(root, 1).parent
    partition_dir.rename(
        partition_dir.with_name(
            f"shelf={int(partition_dir.name.removeprefix('shelf=')) ^ 1}"
        )
    )
    assert collect_violations(spark, root) == [{"misplaced_rows": 4}, {}]


def test_file_from_another_batch_reports_foreign_and_duplicate_rows(spark, root):
    size = (
        Path(shutil.copy(get_batch_file(root, 1), get_batch_file(root, 2).parent))
        .stat()
        .st_size
    )
    expected = {"changed_bytes": size, "foreign_rows": 4, "repeated_rows": 2}
    assert collect_violations(spark, root) == [{}, expected]


def test_detects_erased_rows_restored_from_backup(spark, root, backup, tmp_path):
    upkeep.erase_authors(spark, str(root), str(write_lines(tmp_path / "names", ["c"])))
    size = (
        Path(shutil.copy(get_batch_file(backup, 2), get_batch_file(root, 3).parent))
        .stat()
        .st_size
    )
    comment_violations, post_violations = collect_violations(spark, root)
    assert (
        comment_violations == {"changed_bytes": size, "erased_rows": 1}
        and not post_violations
    )


def test_raises_on_missing_store_and_detects_duplicates_in_plain_batches(
    spark, tmp_path
):
    with pytest.raises(FileNotFoundError):
        verify_tables(spark, str(tmp_path))
    df = comments(spark, [{"id": "a"}, {"id": "a"}, {"id": "a", "theme": "other"}])
    df.write.parquet(str(tmp_path / "tables/comments/batch=000001-old"))
    assert collect_violations(spark, tmp_path) == [{"repeated_rows": 1}]
