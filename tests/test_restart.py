"""Restart safety: stored results are reused, unfinished ones redone, streams resume."""

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from ratecraft.plans import ingest, modelling
from ratecraft.sources import storage
from ratecraft.sources.storage import is_complete, write_once, write_parquet
from ratecraft.streaming import jobs as streams
from ratecraft.streaming import sinks


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_write_once_reuses_complete_and_replaces_incomplete(spark):
    path = os.path.join(_scratch(), "table")
    os.makedirs(path)
    with open(os.path.join(path, "part-leftover.parquet"), "w") as f:
        f.write("an interrupted write left this behind")
    calls = []

    def build():
        calls.append(1)
        return spark.range(5).withColumnRenamed("id", "x")

    first = write_once(spark, path, build)
    assert is_complete(spark, path) and first.count() == 5
    second = write_once(spark, path, build)
    assert second.count() == 5 and len(calls) == 1


def test_a_new_input_file_changes_the_key_of_stored_results(spark):
    folder = os.path.join(_scratch(), "table")
    missing = storage.fingerprint(spark, [folder])
    spark.range(3).coalesce(1).write.parquet(folder)
    first = storage.fingerprint(spark, [folder])
    assert first == storage.fingerprint(spark, [folder]) != missing
    spark.range(3).coalesce(1).write.mode("append").parquet(folder)
    assert storage.fingerprint(spark, [folder]) != first


def test_sweep_resumes_without_refitting_finished_batches(spark, data_root, monkeypatch):
    run = modelling.split_run(spark, f"{data_root}/sf0.001")
    grid = [0.0, 1.0, 2.0, 3.0]
    real_fit = modelling.fit_grid
    calls = []

    def failing_second(*args, **kwargs):
        calls.append(args[1])
        if len(calls) == 2:
            raise RuntimeError("stopped")
        return real_fit(*args, **kwargs)

    monkeypatch.setattr(modelling, "fit_grid", failing_second)
    with pytest.raises(RuntimeError):
        modelling.lambda_sweep_run(run, grid, batch_size=2).collect()
    calls.clear()
    monkeypatch.setattr(modelling, "fit_grid", lambda *a, **k: calls.append(a[1]) or real_fit(*a, **k))
    resumed = {r.lam: r.rmse for r in modelling.lambda_sweep_run(run, grid, batch_size=2).collect()}
    assert calls == [[2.0, 3.0]]
    whole = {r.lam: r.rmse for r in modelling.lambda_sweep_run(run, grid, batch_size=4).collect()}
    assert resumed == pytest.approx(whole, rel=1e-12)


def _copy_parquet_files(src: str, dst: str, tag: str) -> None:
    for name in os.listdir(src):
        if name.endswith(".parquet"):
            shutil.copy(os.path.join(src, name), os.path.join(dst, f"{tag}-{name}"))


def _by_rating(rows):
    return sorted(((r.rating, r.n) for r in rows), key=lambda t: (t[0] is None, t[0] or 0.0))


def test_streams_resume_without_loss_or_repeats(spark, data_root):
    source = spark.read.parquet(f"{data_root}/sf0.001/ratings.parquet")
    first, second = source.randomSplit([0.6, 0.4], seed=5)
    staged_a, staged_b = os.path.join(_scratch(), "a"), os.path.join(_scratch(), "b")
    first.coalesce(2).write.parquet(staged_a)
    second.coalesce(2).write.parquet(staged_b)
    data = os.path.join(_scratch(), "data")
    table = os.path.join(data, "ratings.parquet")
    os.makedirs(table)

    def expected(parts):
        df = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
        return _by_rating(df.groupBy("rating").agg(F.count("*").alias("n")).collect())

    _copy_parquet_files(staged_a, table, "a")
    got = _by_rating(streams.stream_rating_distribution(spark, data).collect())
    assert got == expected([first])
    # The stream stops; more files arrive; a restart counts only the new rows.
    _copy_parquet_files(staged_b, table, "b")
    got = _by_rating(streams.stream_rating_distribution(spark, data).collect())
    assert got == expected([first, second])
    # A rerun with nothing new changes nothing.
    again = _by_rating(streams.stream_rating_distribution(spark, data).collect())
    assert again == got


def test_snapshots_of_a_stream_survive_a_stop(spark, monkeypatch):
    data = os.path.join(_scratch(), "data")
    table = os.path.join(data, "ratings.parquet")
    schema = "user_id long, movie_id long, rating double, ts long"

    def arrive(*users):
        spark.createDataFrame([(u, 1, 3.0, 1) for u in users], schema).coalesce(1).write.mode("append").parquet(table)

    def counts():
        rows = streams.stream_user_activity(spark, data).collect()
        return {r.user_id if r.measure == "user" else r.measure: r.n for r in rows}

    monkeypatch.setattr(sinks, "SNAPSHOT_EVERY", 2)
    arrive(1, 1, 1, 2)
    assert counts() == {1: 3, 2: 1, "p50": 1, "p90": 3, "p99": 3}

    def stop(current, path):
        current.limit(1).write.parquet(path)
        os.remove(os.path.join(path.replace("file:", ""), "_SUCCESS"))
        raise RuntimeError("stopped")

    arrive(2, 3)
    with monkeypatch.context() as patch:
        patch.setattr(sinks, "write_parquet", stop)
        with pytest.raises(RuntimeError):
            counts()
    assert counts() == {1: 3, 2: 2, 3: 1, "p50": 2, "p90": 3, "p99": 3}
    for n in range(3, 7):
        arrive(2)
        assert counts() == {1: 3, 2: n, 3: 1, "p50": 3, "p90": n, "p99": n}


def test_lines_are_appended_once_though_the_job_stops(spark, data_root, monkeypatch):
    data = f"{data_root}/odd"
    expected = ingest.load_rating_lines_job(spark, data).count() + spark.read.parquet(f"{data}/ratings.parquet").count()
    real_write = storage.write_parquet

    def stop(df, path, partition_by=None):
        real_write(df, path, partition_by)
        os.remove(os.path.join(path.replace("file:", ""), "_SUCCESS"))
        raise RuntimeError("stopped")

    old = spark.conf.get("spark.ratecraft.namespace")
    spark.conf.set("spark.ratecraft.namespace", f"{old}-append")
    try:
        ingest.load_rating_lines_job(spark, data)
        with monkeypatch.context() as patch:
            patch.setattr(storage, "write_parquet", stop)
            with pytest.raises(RuntimeError):
                ingest.append_rating_lines(spark, data)
        assert ingest.append_rating_lines(spark, data).count() == expected
        assert ingest.append_rating_lines(spark, data).count() == expected
    finally:
        spark.conf.set("spark.ratecraft.namespace", old)


def test_stream_ingest_quarantines_and_resumes(spark, data_root):
    lines = spark.read.parquet(f"{data_root}/sf0.001/rating_lines.parquet")
    first, second = lines.randomSplit([0.5, 0.5], seed=2)
    staged_a, staged_b = os.path.join(_scratch(), "a"), os.path.join(_scratch(), "b")
    first.coalesce(1).write.parquet(staged_a)
    second.coalesce(1).write.parquet(staged_b)
    data = os.path.join(_scratch(), "data")
    table = os.path.join(data, "rating_lines.parquet")
    os.makedirs(table)
    _copy_parquet_files(staged_a, table, "a")
    n_first = streams.stream_ingest_rating_lines(spark, data).count()
    _copy_parquet_files(staged_b, table, "b")
    total = streams.stream_ingest_rating_lines(spark, data).count()
    from ratecraft.sources.lines import parse_rating_lines, rating_lines_accepted

    assert n_first == rating_lines_accepted(parse_rating_lines(first)).count()
    assert total == rating_lines_accepted(parse_rating_lines(lines)).count()


def test_intermediate_tables_of_a_stored_result_are_removed(spark):
    import uuid

    from ratecraft.session import NAMESPACE_CONF, work_root
    from ratecraft.sources.storage import materialize

    old = spark.conf.get(NAMESPACE_CONF, "default")
    ns = f"scope-{uuid.uuid4().hex[:8]}"
    spark.conf.set(NAMESPACE_CONF, ns)
    try:
        target = os.path.join(_scratch(), "result")
        kept = materialize(spark.range(3))  # made outside any stored result: kept
        table = write_once(spark, target, lambda: materialize(spark.range(10)).selectExpr("id * 2 AS x"))
        assert sorted(r.x for r in table.collect()) == [2 * i for i in range(10)]
        folder = work_root(spark).replace("file:", "") + f"/ratecraft/{ns}/_intermediate"
        assert len(os.listdir(folder)) == 1
        assert kept.count() == 3
    finally:
        spark.conf.set(NAMESPACE_CONF, old)


def test_partitioned_tables_are_written_without_a_sort(spark, monkeypatch):
    setting, seen = "spark.sql.maxConcurrentOutputFileWriters", []
    before = spark.conf.get(setting)
    frame = spark.range(3)
    monkeypatch.setattr(type(frame.write), "parquet", lambda writer, path: seen.append(int(spark.conf.get(setting))))
    write_parquet(frame, "unused", ["id"])
    assert seen[0] > 3 and spark.conf.get(setting) == before


def test_stored_tables_are_compressed_with_zstd(spark):
    rows = spark.range(1000)
    plain, bucketed = os.path.join(_scratch(), "plain"), os.path.join(_scratch(), "bucketed")
    write_once(spark, plain, lambda: rows)
    storage.write_buckets_once(spark, bucketed, lambda: rows, rows.schema, "id", 2)
    for path in (plain, bucketed):
        files = [name for name in os.listdir(path) if name.endswith(".parquet")]
        assert files and all(".zstd." in name for name in files)
