"""Streaming jobs: the final state after a stop and a restart equals a plain
computation over all rows, and running a finished stream again changes nothing."""

from __future__ import annotations

import os
import tempfile
from collections import defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from civicworks.operators import attempts as A
from civicworks.operators import loads
from civicworks.plans import streams
from civicworks.sources.tables import read_table
from civicworks.streaming import source_health, ingest, progress


def split_into_files(df, order_col, n_parts, folder):
    """Write ``df`` as ``n_parts`` Parquet files in ``order_col`` order, oldest file first."""
    rows = df.withColumn("_part", F.ntile(n_parts).over(Window.orderBy(order_col))).cache()
    paths = []
    for i in range(1, n_parts + 1):
        path = os.path.join(folder, f"part-{i:03d}")
        rows.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    rows.unpersist()
    return paths


def stream_of(spark, schema, folder):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).option(
        "recursiveFileLookup", "true").parquet(folder)


@pytest.fixture(scope="module")
def attempts_table(spark, data_root):
    """The landed attempt log plus a few made-up odd rows: a repeated line in a later
    file, a late row and an exception on a route that has no other traffic."""
    base = read_table(spark, os.path.join(data_root, "sf0.01"), "fetch_attempts")
    top = base.agg(F.max("attempt_id"), F.min("ts"), F.max("ts")).first()
    first = base.orderBy("attempt_id").limit(1)
    odd = first.withColumn("attempt_id", F.lit(top[0] + 1)).withColumn("ts", F.lit(top[1]))
    boom = [first.withColumn("attempt_id", F.lit(top[0] + 2 + i)).withColumn("route_id", F.lit("rt-odd"))
            .withColumn("error", F.lit("curl: (7) Failed to connect (made up)")).withColumn("status", F.lit(None).cast("int"))
            .withColumn("ts", F.lit(top[2]) + F.expr(f"INTERVAL {i} SECONDS")) for i in range(5)]
    out = base.unionByName(odd).unionByName(first)
    for b in boom:
        out = out.unionByName(b)
    return out.cache()


def run_in_two_steps(spark, table, order_col, run, n_parts=4):
    """Stream the first files, stop, land the rest, resume; then run once more."""
    root = tempfile.mkdtemp(prefix="stream-test-")
    staging, landing = os.path.join(root, "staging"), os.path.join(root, "landing")
    os.makedirs(landing)
    paths = split_into_files(table, order_col, n_parts, staging)
    for p in paths[: n_parts // 2]:
        os.rename(p, os.path.join(landing, os.path.basename(p)))
    out, ck = os.path.join(root, "out"), os.path.join(root, "ck")
    run(stream_of(spark, table.schema, landing), out, ck)
    for p in paths[n_parts // 2:]:
        os.rename(p, os.path.join(landing, os.path.basename(p)))
    run(stream_of(spark, table.schema, landing), out, ck)
    run(stream_of(spark, table.schema, landing), out, ck)
    return out


def test_outcome_totals_match_batch_counts(spark, attempts_table):
    out = run_in_two_steps(spark, attempts_table, "attempt_id", progress.run_outcome_progress)
    got = {(r.scope, r.client_id, r.outcome): r.n for r in progress.outcome_totals(spark, out).collect()}
    c = A.classified(attempts_table)
    want = {("client", r.client_id, r.outcome): r.n for r in c.groupBy("client_id", "outcome").count()
            .withColumnRenamed("count", "n").collect()}
    for r in c.groupBy("outcome").count().collect():
        want[("all", None, r.outcome)] = r["count"]
    assert got == want


def test_error_bursts_match_brute_force(spark, attempts_table):
    out = run_in_two_steps(spark, attempts_table, "attempt_id", progress.run_error_bursts)
    got = {(r.window_start, r.route_id): r.n_exceptions for r in progress.error_bursts(spark, out).collect()}
    rows = A.distinct_attempts(attempts_table).where("error IS NOT NULL").select("ts", "route_id").collect()
    counts = defaultdict(int)
    for r in rows:
        second = r.ts.replace(microsecond=0)
        epoch_s = int((second - second.replace(hour=0, minute=0, second=0)).total_seconds())
        start = second - timedelta(seconds=epoch_s % 10)
        for k in range(3):
            s = start - timedelta(seconds=10 * k)
            if s <= r.ts < s + timedelta(seconds=30):
                counts[(s, r.route_id)] += 1
    want = {k: v for k, v in counts.items() if v > 3}
    assert {(k[0].replace(tzinfo=None), k[1]): v for k, v in got.items()} == want
    assert any(k[1] == "rt-odd" for k in want)


def replay(rows, counts_as_failure, fatal_reason, failure_limit, streak_limit):
    """Plain ordered replay of one source's attempts under a health policy."""
    s = f = streak = 0
    last_ok = last_bad = reason = since = None
    for r in sorted(rows, key=lambda r: r.attempt_id):
        if r.outcome == "success":
            s, streak, last_ok = s + 1, 0, r.ts
        elif counts_as_failure(r):
            f, streak, last_bad = f + 1, streak + 1, r.ts
            reason = r.reason if r.outcome == "exception" else r.outcome
            if since is None and (r.reason == fatal_reason or (s == 0 and f >= failure_limit and streak >= streak_limit)):
                since = r.ts
    return s, f, streak, last_ok, last_bad, reason, since


@pytest.mark.parametrize("by", ["client_id", "route_id"])
def test_source_health_matches_ordered_replay(spark, attempts_table, by):
    run = source_health.run_client_health if by == "client_id" else source_health.run_route_health
    out = run_in_two_steps(spark, attempts_table, "attempt_id", run)
    got = {r[by]: r.asDict() for r in source_health.health(spark, out, by).collect()}
    c = A.classified(attempts_table).where(F.col(by).isNotNull()).select(
        by, "attempt_id", "ts", "outcome", "reason").collect()
    by_source = defaultdict(list)
    for r in c:
        by_source[r[by]].append(r)
    want = {}
    for key, rows in by_source.items():
        if by == "client_id":
            w = replay(rows, lambda r: True, "not_supported", 8, 8)
        else:
            w = replay(rows, lambda r: r.outcome == "exception", "connect", 2, 2)
        want[key] = w
    assert set(got) == set(want)
    for key, (s, f, streak, last_ok, last_bad, reason, since) in want.items():
        g = got[key]
        assert (g["successes"], g["failures"], g["current_streak"], g["last_reason"]) == (s, f, streak, reason), key
        for name, value in (("last_success_ts", last_ok), ("last_failure_ts", last_bad), ("unhealthy_since", since)):
            have = g[name]
            assert (have.replace(tzinfo=None) if have else None) == value, (key, name)
    if by == "route_id":
        assert got["rt-odd"]["unhealthy_since"] is not None


def test_detail_ingest_equals_batch_upsert(spark, data_root):
    folder = os.path.join(data_root, "odd")
    docs = read_table(spark, folder, "detail_docs")
    store = read_table(spark, folder, "raw_store")

    def run(stream, out, ck):
        ingest.run_detail_ingest(stream, store, out, ck)

    out = run_in_two_steps(spark, docs, "doc_id", run)
    got = sorted(tuple(r) for r in ingest.current_store(spark, out, store).collect())
    want = sorted(tuple(r) for r in loads.upsert_store(store, docs).select(*ingest.STORE_COLUMNS).collect())
    assert got == want
    bad = ingest.quarantined(spark, out).select("doc_id").distinct().count()
    assert bad == loads.quarantine(docs).count()


def test_ingest_keeps_untouched_buckets_and_older_arrivals_lose(spark):
    """Small made-up store and documents: one stored contract is updated, a stale
    document arrives after a newer one, and an invalid document is set apart."""
    root = tempfile.mkdtemp(prefix="ingest-")
    landing = os.path.join(root, "landing")
    store = spark.createDataFrame(
        [(f"K{i}", '{"status":200,"code":"OK","data":{"contractId":"K%d"}}' % i, i) for i in range(20)],
        "contract_id string, json string, seq bigint")
    schema = "doc_id bigint, path string, landed_at timestamp, body string"
    batches = [
        [(1, "details/a/K3.json", "2026-03-02 00:00:00", '{"data":{"contractId":"K3","progress":50}}'),
         (2, "details/a/bad.json", "2026-03-02 00:00:01", '{"data": null}')],
        [(3, "details/b/K3.json", "2026-03-01 00:00:00", '{"data":{"contractId":"K3","progress":10}}'),
         (4, "details/b/N1.json", "2026-03-03 00:00:00", '{"data":{"contractId":"N1"}}')],
    ]
    out, ck = os.path.join(root, "out"), os.path.join(root, "ck")
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, "doc_id bigint, path string, landed_at string, body string").selectExpr(
            "doc_id", "path", "CAST(landed_at AS TIMESTAMP) AS landed_at", "body").coalesce(1).write.parquet(
            os.path.join(landing, f"part-{i}"))
        docs = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).option(
            "recursiveFileLookup", "true").parquet(landing)
        ingest.run_detail_ingest(docs, store, out, ck, n_buckets=8)
    ingest.run_detail_ingest(spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(landing),
                             store, out, ck, n_buckets=8)
    got = {r.contract_id: (r.source, r.doc_id) for r in ingest.current_store(spark, out, store, n_buckets=8).collect()}
    assert len(got) == 21
    assert got["K3"] == ("incoming", 1)
    assert got["N1"] == ("incoming", 4)
    assert all(got[f"K{i}"] == ("store", None) for i in range(20) if i != 3)
    assert [r.doc_id for r in ingest.quarantined(spark, out).collect()] == [2]


@pytest.mark.parametrize("job", [streams.stream_client_health, streams.stream_route_health])
def test_health_does_not_depend_on_the_files_of_the_log(spark, data_root, job, monkeypatch):
    """The same log in four files that each hold ids from all over it, fed in several slices."""
    single = os.path.join(data_root, "odd")
    tables = tempfile.mkdtemp(prefix="unordered-")
    log = read_table(spark, single, "fetch_attempts")
    log.repartition(4, F.xxhash64("attempt_id", "ts")).write.parquet(os.path.join(tables, "fetch_attempts.parquet"))
    want = sorted(map(tuple, job(spark, single).collect()))
    monkeypatch.setattr(streams, "SLICE_ROWS", 500)
    target = os.path.join(tables, "job")
    assert sorted(map(tuple, job(spark, tables, out_dir=target).collect())) == want
    assert sorted(map(tuple, job(spark, tables, out_dir=target).collect())) == want
    assert len(want) > 1


def test_outcome_totals_keep_attempts_of_older_files(spark, attempts_table):
    """Newest attempts first, so that every later file is older than all before it."""
    out = run_in_two_steps(spark, attempts_table, F.col("ts").desc(), progress.run_outcome_progress)
    total = progress.outcome_totals(spark, out).where("scope = 'all'").agg(F.sum("n")).first()[0]
    assert total == attempts_table.select("attempt_id").distinct().count()


def test_burst_windows_leave_the_state(spark, tmp_path, monkeypatch):
    """A made-up log of four hours in which rows come up to a minute late, streamed in slices of a tenth."""
    start = datetime(2024, 1, 1)
    rows = [(i, start + timedelta(seconds=7 * i - (i * 37) % 61), f"r{i % 2}", "timeout" if i % 3 else None) for i in range(2_000)]
    log = spark.createDataFrame(rows + rows[:5], "attempt_id long, ts timestamp_ntz, route_id string, error string")
    log.write.parquet(str(tmp_path / "fetch_attempts.parquet"))
    monkeypatch.setattr(streams, "SLICE_ROWS", 200)
    monkeypatch.setattr(progress, "lateness", lambda attempts, found=progress.lateness: found(attempts, chunk=50))
    held, run = [], progress.run_error_bursts

    def watched(*args, **more):
        query = run(*args, **more)
        held.append(sum(o.numRowsTotal for o in query.recentProgress[-1].stateOperators))

    monkeypatch.setattr(progress, "run_error_bursts", watched)
    got = {(r.window_start, r.route_id): r.n_exceptions for r in streams.stream_error_bursts(spark, str(tmp_path), str(tmp_path / "job")).collect()}
    counts = defaultdict(int)
    for _, ts, route, error in rows:
        first = datetime(2024, 1, 1) + timedelta(seconds=((ts - start).total_seconds() // 10) * 10)
        for back in (0, 10, 20):
            counts[first - timedelta(seconds=back), route] += error is not None
    assert len(held) == 10 and max(held) < 600 < len(counts)
    assert got == {k: n for k, n in counts.items() if n > 3}


def test_store_stays_in_few_versions(spark, tmp_path, monkeypatch):
    """Made-up documents in nine batches; one batch stops after it has written its buckets."""
    store = spark.createDataFrame([(f"K{i}", "{}", i) for i in range(12)], "contract_id string, json string, seq bigint")
    schema = "doc_id bigint, path string, landed_at timestamp, body string"
    landing, out, checkpoint = (str(tmp_path / name) for name in ("landing", "out", "checkpoint"))
    rows = [(i, f"{i}.json", datetime(2024, 1, 1 + i), '{"data":{"contractId":"K%d"}}' % (i * 5 % 14)) for i in range(9)]
    for row in rows:
        spark.createDataFrame([row], schema).coalesce(1).write.mode("append").parquet(landing)
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(landing)
    write = ingest._write_manifest

    def stopped(spark, out_dir, batch_id, versions):
        if batch_id == 5:
            raise RuntimeError("stopped")
        write(spark, out_dir, batch_id, versions)

    monkeypatch.setattr(ingest, "_write_manifest", stopped)
    with pytest.raises(Exception, match="stopped"):
        ingest.run_detail_ingest(stream, store, out, checkpoint, n_buckets=8, max_versions=3)
    assert len(ingest.bucket_versions(spark, out)) > 3
    monkeypatch.setattr(ingest, "_write_manifest", write)
    ingest.run_detail_ingest(stream, store, out, checkpoint, n_buckets=8, max_versions=3)
    assert len(set(ingest.bucket_versions(spark, out).values())) <= 3
    got = sorted(map(tuple, ingest.current_store(spark, out, store, n_buckets=8).collect()))
    docs = spark.createDataFrame(rows, schema)
    assert got == sorted(map(tuple, loads.upsert_store(store, docs).select(*ingest.STORE_COLUMNS).collect()))


def landed_in_files(df, name, n_files):
    """A tables folder in which ``df`` lies as ``n_files`` files."""
    folder = tempfile.mkdtemp(prefix="stream-test-")
    df.repartition(n_files).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def test_small_document_files_share_a_version_of_the_store(spark):
    folder = landed_in_files(spark.range(40).selectExpr(
        "id doc_id", "concat('d/', id) path", "timestamp_seconds(id) landed_at",
        """concat('{"data":{"contractId":"c', id % 7, '"}}') body"""), "detail_docs", 8)
    spark.sql("SELECT 'c0' contract_id, '{}' json, 1L seq UNION ALL SELECT 'old', '{}', 2L").write.parquet(f"{folder}/raw_store.parquet")
    out = os.path.join(folder, "run")
    store = {r.contract_id: (r.source, r.doc_id) for r in streams.stream_detail_ingest(spark, folder, out).collect()}
    assert store == {f"c{i % 7}": ("incoming", i) for i in range(33, 40)} | {"old": ("store", None)}
    assert [f for f in os.listdir(os.path.join(out, "out", "store"))] == ["v=0"]


def test_small_attempt_files_share_a_batch(spark):
    folder = landed_in_files(spark.range(60).selectExpr(
        "id % 50 attempt_id", "timestamp_seconds(id % 50) ts", "concat('client', id % 50 % 2) client_id", "'k' key",
        "'made up for the test' error", "cast(null AS int) status", "cast(null AS string) content_type", "cast(null AS string) body"),
        "fetch_attempts", 8)
    out = os.path.join(folder, "run")
    totals = {(r.scope, r.client_id): r.n for r in streams.stream_outcome_progress(spark, folder, out).collect()}
    assert totals == {("all", None): 50, ("client", "client0"): 25, ("client", "client1"): 25}
    assert len([f for f in os.listdir(os.path.join(out, "out")) if f.startswith("batch=")]) == 1


def test_state_of_a_stream_is_dealt_over_few_partitions(spark):
    """However many shuffle partitions a session has; the session keeps its own number."""
    folder = landed_in_files(spark.range(60).selectExpr(
        "id attempt_id", "timestamp_seconds(id) ts", "concat('client', id % 2) client_id", "'k' key",
        "'made up for the test' error", "cast(null AS int) status", "cast(null AS string) content_type", "cast(null AS string) body"),
        "fetch_attempts", 2)
    out, name = os.path.join(folder, "run"), "spark.sql.shuffle.partitions"
    before = spark.conf.get(name)
    spark.conf.set(name, "90")
    try:
        totals = {(r.scope, r.client_id): r.n for r in streams.stream_outcome_progress(spark, folder, out).collect()}
        assert spark.conf.get(name) == "90"
    finally:
        spark.conf.set(name, before)
    assert totals == {("all", None): 60, ("client", "client0"): 30, ("client", "client1"): 30}
    state = os.path.join(out, "checkpoint", "state")
    assert {len([p for p in os.listdir(os.path.join(state, op)) if p.isdigit()]) for op in os.listdir(state)} == {48}
