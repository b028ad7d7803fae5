"""Versions of models: what is published, when it serves, and what a failed gate leaves alone."""

from __future__ import annotations

import pytest

from riskbeam.operators import trees
from riskbeam.sources import registry


def test_versions_are_whole_and_runs_publish_once(spark, tmp_path):
    folder = str(tmp_path)
    assert registry.current(spark, folder) is None
    write = lambda path: spark.range(3).write.parquet(f"{path}/rows")
    assert [registry.publish(spark, folder, run, write) for run in ("a", "b", "a")] == [1, 2, 1]
    with pytest.raises(ZeroDivisionError):
        registry.publish(spark, folder, "c", lambda path: 1 / 0)
    now = registry.current(spark, folder)
    assert (now["version"], now["run"], spark.read.parquet(f"{now['path']}/rows").count()) == (2, "b", 3)
