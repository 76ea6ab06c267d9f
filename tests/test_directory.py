import datetime as dt
import random
from collections import defaultdict, deque

from pyspark.sql import functions as F

from opsanalytics.operators import graph
from opsanalytics.plans import directory
from opsanalytics.tables import read_table
from tests.oracle import assert_matches_sql, duck

AS_OF = dt.datetime(2026, 4, 1)


def _edges(folder):
    rows = duck(folder).execute(
        "SELECT lower(trim(group_id)), lower(trim(member_id)), lower(trim(member_type)) FROM group_links "
        "WHERE group_id IS NOT NULL AND member_id IS NOT NULL").fetchall()
    out = defaultdict(set)
    for g, m, t in rows:
        out[g].add((m, t))
    return out


def _bfs_members(edges, root, member_type):
    best, seen, queue = {}, {root}, deque([(root, 0)])
    while queue:
        node, d = queue.popleft()
        for child, t in edges.get(node, ()):
            if t == member_type and child not in best:
                best[child] = d + 1
            if t == "group" and child not in seen:
                seen.add(child)
                queue.append((child, d + 1))
    return best


def test_transitive_members_against_brute_force(spark, sf):
    edges = _edges(sf)
    expected = set()
    for root in directory.DEFAULT_ROOTS:
        for m, d in _bfs_members(edges, root, "user").items():
            expected.add((root, m, d))
    got = {tuple(r) for r in directory.transitive_members_job(spark, sf).collect()}
    assert got == expected and expected


def test_cycles_against_brute_force(spark, sf):
    edges = _edges(sf)
    group_edges = {g: {(m, t) for m, t in ms if t == "group"} for g, ms in edges.items()}
    expected = set()
    for g in group_edges:
        seen, queue = set(), deque([(g, 0)])
        found = None
        while queue and found is None:
            node, d = queue.popleft()
            for child, _ in group_edges.get(node, ()):
                if child == g:
                    found = d + 1
                    break
                if child not in seen:
                    seen.add(child)
                    queue.append((child, d + 1))
        if found:
            expected.add((g, found))
    got = {tuple(r) for r in directory.nested_group_cycles_job(spark, sf).collect()}
    assert got == expected


def test_cycles_with_tails_and_self_loops(spark):
    # Leaf groups, tails into and out of cycles, a chord and a self-loop: ends with no
    # parent or no child group are dropped before the search and must change nothing.
    pairs = [("t1", "t2"), ("t2", "x"), ("x", "y"), ("y", "z"), ("z", "x"), ("y", "x"), ("z", "out1"),
             ("out1", "out2"), ("s", "s"), ("s", "leaf"), ("c0", "c1"), ("c1", "c2"), ("c2", "c3"),
             ("c3", "d1"), ("d1", "d2"), ("d2", "d3"), ("d3", "d4"), ("d4", "d1"), ("d4", "leaf")]
    links = spark.createDataFrame([(a.upper(), f" {b} ", "Group") for a, b in pairs] + [("x", "u1", "user")],
                                  "group_id string, member_id string, member_type string")
    expected = {("x", 2), ("y", 2), ("z", 3), ("s", 1), ("d1", 4), ("d2", 4), ("d3", 4), ("d4", 4)}
    assert {tuple(r) for r in directory.nested_group_cycles(links).collect()} == expected


def _shortest_cycles(pairs):
    out = defaultdict(set)
    for a, b in pairs:
        out[a].add(b)
    found = set()
    for start in list(out):
        front, seen, depth = {start}, set(), 0
        while front and start not in seen:
            front = {c for n in front for c in out.get(n, ())} - seen
            seen |= front
            depth += 1
        if start in seen:
            found.add((start, depth))
    return found


def test_cycles_in_sparse_and_dense_graphs(spark):
    # Random graphs side by side: forests with few cycles, graphs that are mostly one cyclic part, and
    # dense ones that cannot be contracted; a long ring, a group with many children, and repeated edges.
    rng = random.Random(7)
    pairs = [(f"ring{i}", f"ring{(i + 1) % 12}") for i in range(12)] + [("hub", f"leaf{i}") for i in range(40)]
    pairs += [("leaf3", "hub"), ("top", "hub"), ("leaf5", "ring0"), ("", "hub"), ("leaf7", "")]
    for k, (nodes, links) in enumerate([(30, 25), (30, 33), (40, 60), (40, 100), (25, 150), (12, 80)]):
        pairs += [(f"{k}-{rng.randrange(nodes)}", f"{k}-{rng.randrange(nodes)}") for _ in range(links)]
    pairs += [("0-1", "5-1"), ("5-2", "3-1"), ("3-2", "top")]
    edges = spark.createDataFrame(pairs, "parent string, child string")
    got = [tuple(r) for r in graph.shortest_cycles(edges).collect()]
    assert len(got) == len(set(got)) and set(got) == _shortest_cycles(pairs)


def test_cycle_search_takes_few_more_jobs_in_deeper_nesting(spark):
    def jobs(depth):
        # A chain of nested groups from one cycle down to another, so neither end can be dropped.
        pairs = [("top", "g0"), ("g0", "top"), (f"g{depth}", "end"), ("end", f"g{depth}")]
        pairs += [(f"g{i}", f"g{i + 1}") for i in range(depth)]
        name = f"cycles-{depth}"
        spark.sparkContext.setJobGroup(name, name)
        try:
            got = graph.shortest_cycles(spark.createDataFrame(pairs, "parent string, child string")).collect()
        finally:
            spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        assert {tuple(r) for r in got} == {("top", 2), ("g0", 2), (f"g{depth}", 2), ("end", 2)}
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(name))

    assert jobs(120) < 2 * jobs(30)


def test_cycle_and_diamond_small(spark):
    links = spark.createDataFrame(
        [("A", "B", "group"), ("B", "A", "group"), ("B", "u1", "user"), ("A", "C", "group"), ("C", "u1", "user"),
         ("A", "fsp", "foreignSecurityPrincipal"), ("B", "u2", None)],
        "group_id string, member_id string, member_type string")
    got = {tuple(r) for r in directory.transitive_members(links, ["A", "B"]).collect()}
    assert got == {("a", "u1", 2), ("b", "u1", 1)}
    assert {tuple(r) for r in directory.nested_group_cycles(links).collect()} == {("a", 2), ("b", 2)}


def test_group_member_attributes(spark, sf):
    assert_matches_sql(directory.group_member_attributes_job(spark, sf), directory.GROUP_MEMBER_ATTRIBUTES_SQL, sf)


def test_user_manager_feed(spark, sf):
    assert_matches_sql(directory.user_manager_feed_job(spark, sf), directory.USER_MANAGER_FEED_SQL, sf)


def test_rule_based_groups(spark, sf):
    assert_matches_sql(directory.rule_based_groups_job(spark, sf), directory.RULE_BASED_GROUPS_SQL, sf)


def test_leave_date_parse(spark, sf):
    assert_matches_sql(directory.leave_date_parse_job(spark, sf), directory.LEAVE_DATE_PARSE_SQL, sf)


def test_address_list_plan(spark, sf):
    assert_matches_sql(directory.address_list_plan_job(spark, sf), directory.ADDRESS_LIST_PLAN_SQL, sf)


def test_mail_domain_migration(spark, sf):
    assert_matches_sql(directory.mail_domain_migration_job(spark, sf), directory.MAIL_DOMAIN_MIGRATION_SQL, sf)


def test_offboarding_plan(spark, sf):
    assert_matches_sql(directory.offboarding_plan_job(spark, sf), directory.OFFBOARDING_PLAN_SQL, sf)


def test_clean_names_examples(spark):
    df = spark.createDataFrame([("a", "L'été de Raphaël"), ("b", "^&*@wow*(&(*&@"), ("c", None)],
                               "sam string, display_name string")
    got = {r.sam: (r.folded, r.stripped) for r in directory.clean_display_names(df).collect()}
    assert got == {"a": ("L'ete de Raphael", "LetedeRaphael"), "b": ("^&*@wow*(&(*&@", "wow"), "c": (None, None)}


def test_offboarding_enabled_terminated_left_40_days(spark):
    df = spark.createDataFrame(
        [("x", True, "Terminated", None, dt.date(2026, 2, 20), "Engineer", "CN=x,OU=Users", None)],
        "sam string, enabled boolean, employment_status string, offboard_stage string, last_working_date date, "
        "title string, dn string, expires timestamp")
    assert sorted(r.action for r in directory.offboarding_plan(df, AS_OF).collect()) == ["disable", "soft"]


def _apply(users, plan):
    wanted = plan.groupBy("sam").agg(
        F.max(F.when(F.col("attribute") == "expires", F.struct(F.lit(True).alias("hit"), "new_value"))).alias("e"),
        F.max(F.when(F.col("attribute") == "leave_date_text", F.struct(F.lit(True).alias("hit"), "new_value")))
        .alias("l"))
    out = users.join(wanted, "sam", "left")
    out = out.withColumn("expires", F.when(F.col("e.hit"), F.to_timestamp("e.new_value")).otherwise(F.col("expires")))
    out = out.withColumn("leave_date_text", F.when(F.col("l.hit"), F.col("l.new_value")).otherwise(
        F.col("leave_date_text")))
    return out.drop("e", "l")


def test_hr_expiry_plan_reaches_fixed_point(spark, sf):
    users = read_table(spark, sf, "directory_users")
    workers = read_table(spark, sf, "worker_records")
    plan = directory.hr_expiry_plan(workers, users)
    assert plan.count() > 0
    again = directory.hr_expiry_plan(workers, _apply(users, plan))
    assert again.count() == 0


def test_hr_expiry_clears_when_no_dates(spark):
    users = spark.createDataFrame([("u", "ann.lee@x.example", dt.datetime(2026, 5, 1), "2026-04-30")],
                                  "sam string, mail string, expires timestamp, leave_date_text string")
    workers = spark.createDataFrame([("W1", "Ann.Lee ", dt.date(2026, 1, 1), None, None, None, None)],
                                    "worker_id string, user_id string, effective_date date, last_day_of_work date, "
                                    "termination_date date, end_employment_date date, contract_end_date date")
    got = {(r.attribute, r.action) for r in directory.hr_expiry_plan(workers, users).collect()}
    assert got == {("expires", "clear"), ("leave_date_text", "clear")}


def test_access_removal_plan_runs(spark, sf):
    out = directory.access_removal_plan_job(spark, sf)
    rows = out.collect()
    assert rows and {r.action for r in rows} <= {"remove_group", "delegate_mailbox", "move_account"}
    assert all(r.target != "grp-all-staff" for r in rows)


def test_mail_address_plan_runs(spark, sf):
    rows = directory.mail_address_plan_job(spark, sf).collect()
    assert all(r.new_primary == "SMTP:" + r.new_mail for r in rows)


def test_access_removal_plan_sql(spark, sf):
    assert_matches_sql(directory.access_removal_plan_job(spark, sf), directory.ACCESS_REMOVAL_PLAN_SQL, sf)


def test_hr_expiry_plan_sql(spark, sf):
    assert_matches_sql(directory.hr_expiry_plan_job(spark, sf), directory.HR_EXPIRY_PLAN_SQL, sf)


def test_members_same_without_broadcast(spark, monkeypatch):
    links = spark.createDataFrame(
        [("A", "B", "group"), ("B", "C", "group"), ("C", "A", "group"), ("B", "u1", "user"), ("C", "u2", "user"),
         ("C", "u2", "user"), ("A", "u3", "user"), ("D", "u4", "user")],
        "group_id string, member_id string, member_type string")
    broadcast = {tuple(r) for r in directory.transitive_members(links, ["A", "D"]).collect()}
    monkeypatch.setattr(graph, "REACH_BROADCAST_ROWS", 0)
    shuffled = {tuple(r) for r in directory.transitive_members(links, ["A", "D"]).collect()}
    assert broadcast == shuffled == {("a", "u3", 1), ("a", "u1", 2), ("a", "u2", 3), ("d", "u4", 1)}


def test_external_account_plan(spark, sf):
    assert_matches_sql(directory.external_account_plan_job(spark, sf), directory.EXTERNAL_ACCOUNT_PLAN_SQL, sf)


def test_members_at_the_end_of_a_long_chain_of_groups(spark):
    depth = 150
    edges = [(f"g{i}", f"g{i + 1}", "group") for i in range(depth)] + [(f"g{depth}", "u", "user"), (f"g{depth}", "g0", "group")]
    links = spark.createDataFrame(edges, "parent string, child string, child_type string")
    found = graph.reachable_members(links, spark.createDataFrame([("g0",)], "root string"), "user").collect()
    assert [tuple(r) for r in found] == [("g0", "u", depth + 1)]


def test_a_round_shuffles_only_the_frontier(spark, sf):
    links = read_table(spark, sf, "group_links").selectExpr("group_id AS parent", "member_id AS child")
    edges = graph._edges_by_parent(links)
    frontier = spark.range(10).selectExpr("CAST(id AS string) AS node").hint("merge")
    plan = frontier.join(edges, frontier["node"] == edges["parent"])._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
