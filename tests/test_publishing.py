"""Publishing tables from several jobs at once, and replacing folders when a move fails."""

import pytest

from ordermart.sources import warehouse


def test_jobs_that_publish_at_once_keep_each_others_tables(spark, tmp_path, monkeypatch):
    root = str(tmp_path / "wh")
    warehouse.replace_table(spark.range(1), root, "first")
    versions = {name: warehouse.write_version(spark.range(size), root, name) for name, size in (("second", 2), ("third", 3))}
    latest, others = warehouse._published, [{"third": versions["third"]}]

    def overtaken(spark, root):
        """Another job publishes right after this one has read the latest number."""
        number = latest(spark, root)
        if others:
            warehouse.publish_versions(spark, root, others.pop())
        return number

    monkeypatch.setattr(warehouse, "_published", overtaken)
    warehouse.publish_versions(spark, root, {"second": versions["second"]})
    assert [warehouse.read_warehouse_table(spark, root, name).count() for name in ("first", "second", "third")] == [1, 2, 3]
    assert latest(spark, root) == 3


def test_a_failed_move_puts_the_old_folder_back(spark, tmp_path, monkeypatch):
    out = str(tmp_path / "out")
    warehouse.replace_folder(spark, out, spark.range(3).write.parquet)
    monkeypatch.setattr(warehouse, "_moved", lambda *paths: False)
    with pytest.raises(OSError, match="cannot move the new output"):
        warehouse.replace_folder(spark, out, spark.range(4).write.parquet)
    assert spark.read.parquet(out).count() == 3
