"""The refresh resumes after a stop and commits each report exactly once."""

import os

import pytest

from pickpack import config, jobs, load_tables
from pickpack.plans import refresh
from tests.compare import diff, rows_of_spark


def _paths(spark, target):
    m = refresh.read_manifest(spark, target, config.EXTRACT_AS_OF)
    return {} if m is None else {r["report"]: r["path"] for r in m.collect()}


def test_refresh_resumes_after_a_stop(spark, data_root, tmp_path, monkeypatch):
    folder = os.path.join(data_root, "sf0.001")
    target = str(tmp_path / "reports")
    t = load_tables(spark, folder)
    build = refresh._build
    stop_at = "dispatch_deadline"

    def stopping_build(name, *args):
        if name == stop_at:
            raise RuntimeError("stopped for the test")
        return build(name, *args)

    monkeypatch.setattr(refresh, "_build", stopping_build)
    with pytest.raises(RuntimeError):
        refresh.refresh_reports(t, target, config.EXTRACT_AS_OF)
    first = _paths(spark, target)
    assert set(first) == set(refresh.REPORTS[:refresh.REPORTS.index(stop_at)])

    monkeypatch.setattr(refresh, "_build", build)
    summary = refresh.refresh_reports(t, target, config.EXTRACT_AS_OF).collect()
    assert sorted(r["report"] for r in summary) == sorted(refresh.REPORTS)
    second = _paths(spark, target)
    assert all(second[name] == path for name, path in first.items())

    refresh.refresh_reports(t, target, config.EXTRACT_AS_OF)
    assert _paths(spark, target) == second

    for name in ("pick_success", "dispatch_deadline", "member_pickup_rollup"):
        written = refresh.read_report(spark, target, name, config.EXTRACT_AS_OF)
        direct = getattr(jobs, name + "_job")(spark, folder)
        problems = diff(rows_of_spark(written.select(*direct.columns)), rows_of_spark(direct))
        assert not problems, name + ":\n" + "\n".join(problems)
