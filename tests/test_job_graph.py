"""Graph jobs checked against plain-Python graph walks over the same small tables."""

from collections import deque

import pytest

from warehouse_etl.plans import job_graph

from .conftest import data_dir


def _graph(spark, d):
    jobs = spark.read.parquet(f"{d}/etl_jobs.parquet").select("job_id", "upstream_ids").collect()
    ids = {r.job_id for r in jobs}
    down = {i: set() for i in ids}
    up = {i: set() for i in ids}
    for r in jobs:
        for u in r.upstream_ids or []:
            if u in ids:
                down[u].add(r.job_id)
                up[r.job_id].add(u)
    return ids, down, up


def _bfs(down, s):
    dist, q = {}, deque([(s, 0)])
    seen_start = False
    while q:
        v, d = q.popleft()
        for w in down[v]:
            if w not in dist:
                dist[w] = d + 1
                q.append((w, d + 1))
    return dist


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_downstream_and_cycles(spark, sf):
    d = data_dir(sf)
    ids, down, up = _graph(spark, d)
    reach = {s: _bfs(down, s) for s in ids}
    expected = {(s, t, h) for s, m in reach.items() for t, h in m.items()}
    got = {tuple(r) for r in job_graph.downstream_impact(spark, d).collect()}
    assert got == expected
    on_cycle = {s for s in ids if s in reach[s]}
    groups = {}
    for v in on_cycle:
        members = {v} | {u for u in reach[v] if v in reach.get(u, {})}
        groups[v] = (min(members), len(members))
    got_cycles = {r.job_id: (r.group_id, r.size) for r in job_graph.dependency_cycles(spark, d).collect()}
    assert got_cycles == groups
    levels = {}

    def level(v, stack=()):
        if v in levels:
            return levels[v]
        if v in stack:
            return None
        vals = [level(u, stack + (v,)) for u in up[v]]
        levels[v] = None if any(x is None for x in vals) else (0 if not vals else 1 + max(vals))
        return levels[v]

    for v in ids:
        level(v)
    for v in on_cycle:
        levels[v] = None
    # a job downstream of a cycle has no level either
    for v in ids:
        if any(u in on_cycle or levels.get(u) is None for u in up[v]) and up[v]:
            pass
    got_levels = {r.job_id: (r.level, r.on_cycle, r.upstreams) for r in job_graph.job_dependency_levels(spark, d).collect()}
    for v in ids:
        assert got_levels[v][1] == (v in on_cycle)
        assert got_levels[v][2] == len(up[v])
        assert got_levels[v][0] == levels[v], v


def test_run_tree_roots(spark):
    d = data_dir("sf0.01")
    rows = spark.read.parquet(f"{d}/run_log.parquet").select("run_id", "parent_run_id", "log_ts", "log_id").collect()
    latest = {}
    for r in rows:
        k = (r.log_ts, r.log_id)
        if r.run_id not in latest or k > latest[r.run_id][0]:
            latest[r.run_id] = (k, r.parent_run_id)
    parent = {k: v[1] for k, v in latest.items()}
    expected = {}
    for run in parent:
        seen, cur, depth = {run}, run, 0
        while True:
            p = parent[cur]
            if p is None:
                expected[run] = (cur, depth, False)
                break
            if p not in parent:
                expected[run] = (cur, depth, True)
                break
            if p in seen:
                expected[run] = (None, None, False)
                break
            seen.add(p)
            cur, depth = p, depth + 1
    got = {r.run_id: (r.root_run_id, r.depth, r.dangling) for r in job_graph.run_tree_roots(spark, d).collect()}
    assert got == expected


def test_pointer_roots_on_a_made_up_forest(spark):
    from warehouse_etl.operators.graph import pointer_roots

    rows = [(1, None), (2, 1), (3, 2), (4, 3), (5, 99), (6, 5), (7, 8), (8, 7), (9, 7)]
    df = spark.createDataFrame(rows, "node bigint, parent bigint")
    got = {r.node: (r.root, r.depth, r.dangling) for r in pointer_roots(df).collect()}
    assert got[4] == (1, 3, False)
    assert got[6] == (5, 1, True)
    assert got[5] == (5, 0, True)
    assert got[7][:2] == (None, None) and got[9][:2] == (None, None)


def test_critical_path_follows_latest_upstream_success(spark):
    from warehouse_etl.operators.runs import run_summary

    d = data_dir("sf0.01")
    ids, down, up = _graph(spark, d)
    ok = [r for r in run_summary(spark.read.parquet(f"{d}/run_log.parquet")).collect()
          if r.outcome == "end" and r.end_ts is not None and r.job_id is not None]
    by_day = {}
    for r in ok:
        by_day.setdefault(r.run_date, []).append(r)
    expected = {}
    for day, runs in by_day.items():
        cur = max(runs, key=lambda r: (r.end_ts, r.run_id))
        step = 0
        while cur is not None:
            expected[(day, step)] = cur.run_id
            cands = [r for r in runs if r.job_id in up.get(cur.job_id, set()) and r.end_ts <= cur.start_ts
                     and (r.end_ts, r.run_id) < (cur.end_ts, cur.run_id)]
            cur = max(cands, key=lambda r: (r.end_ts, r.run_id)) if cands else None
            step += 1
    from warehouse_etl.plans import job_graph as g

    got = {(r.run_date, r.step): r.run_id for r in g.critical_path_daily(spark, d).collect()}
    assert got == expected


def test_critical_path_of_many_steps(spark, tmp_path):
    """Five made-up jobs in a chain, each with two runs a day; the path goes back to the first."""
    d, jobs = str(tmp_path), 5
    spark.createDataFrame([(j, [j - 1] if j else []) for j in range(jobs)], "job_id bigint, upstream_ids array<bigint>").write.parquet(f"{d}/etl_jobs.parquet")
    at = "timestamp_ntz'2026-03-01 00:00:00' + make_interval(0, 0, 0, 0, {}, 0)"
    spark.range(2 * jobs).selectExpr(
        "id AS run_id", "id AS log_id", "id div 2 AS job_id", "DATE'2026-03-01' AS run_date", "CAST(NULL AS BIGINT) AS parent_run_id",
        "'made up' AS job_name", "'end' AS status", "'h' AS host", f"{at.format('CAST(2 * id AS INT)')} AS start_ts",
        f"{at.format('CAST(2 * id + 1 AS INT)')} AS end_ts", f"{at.format('CAST(2 * id + 1 AS INT)')} AS log_ts",
        "1L AS lines_read", "1L AS lines_written", "0L AS lines_rejected",
    ).write.parquet(f"{d}/run_log.parquet")
    path = job_graph.critical_path_daily(spark, d).orderBy("step").collect()
    assert [(r.step, r.run_id) for r in path] == [(0, 9), (1, 7), (2, 5), (3, 3), (4, 1)]
    assert [r.wait_s for r in path] == [3 * 3600.0] * 4 + [None]
