import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from chartaudit.operators.sequences import prefix_within
from chartaudit.plans import patients as P
from tests.helpers import doc, docs_frame, stay


def test_prefix_within_matches_window(spark):
    rng = random.Random(1)
    rows = [("hot" if rng.random() < 0.4 else f"g{rng.randint(0, 9)}", i, rng.randint(0, 50)) for i in range(2000)]
    df = spark.createDataFrame(rows, "g string, k int, v int")
    out = prefix_within(df, ["g"], ["k"], {"seq": ("count", None, True), "s": ("sum", "v", False),
                                           "m": ("max", "v", True), "p": ("lag", "v", None)}, partitions=7)
    w = Window.partitionBy("g").orderBy("k")
    ref = df.select("g", "k", F.row_number().over(w).cast("long").alias("seq"),
                    F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("s"),
                    F.max("v").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("m"),
                    F.lag("v").over(w).alias("p"))
    got = out.select("g", "k", "seq", "s", "m", "p")
    assert got.exceptAll(ref).count() == 0 and ref.exceptAll(got).count() == 0


def test_counting_leaves_rows_where_they_are(spark):
    df = spark.createDataFrame([(g, k) for g in ("a", "b", None) for k in range(40)], "g string, k int")
    out = prefix_within(df, ["g"], ["k"], {"seq": ("count", None, True), "before": ("count", None, False)}, partitions=5)
    assert all(r["seq"] == r["k"] + 1 and r["before"] == r["k"] for r in out.collect()) and out.count() == 120
    plan = out._jdf.queryExecution().optimizedPlan().toString()
    assert "Window" not in plan and "strategy=broadcast" in plan


def test_prefix_within_keeps_every_row_of_many_and_of_null_groups(spark):
    # Enough rows that range boundaries come from a sample.
    df = spark.range(200_000).select(F.when(F.col("id") % 3 > 0, F.col("id") % 1000).alias("g"), F.xxhash64("id").alias("k"))
    out = prefix_within(df, ["g"], ["k"], {"seq": ("count", None, True)}, partitions=16)
    per_group = out.groupBy("g").agg(F.count("*").alias("n"), F.min("seq").alias("first"), F.max("seq").alias("last"),
                                     F.count_distinct("seq").alias("places"))
    wrong = per_group.where("first <> 1 or last <> n or places <> n").count()
    assert out.count() == 200_000 and wrong == 0


def _random_stays(seed, n=60):
    rng = random.Random(seed)
    out = []
    for i in range(n):
        ipp = "X" if rng.random() < 0.5 else f"P{rng.randint(0, 3)}"
        start = dt.date(2024, 1, 1) + dt.timedelta(days=rng.randint(0, 60))
        end = start + dt.timedelta(days=rng.randint(0, 6))
        out.append((f"S{i:03d}", ipp, start, end))
    return out


def test_overlaps_and_episodes_brute_force(spark):
    raw = _random_stays(5)
    docs = docs_frame(spark, [stay(c, p, s.isoformat(), e.isoformat()) for c, p, s, e in raw])
    got = {(r["code_visite_a"], r["code_visite_b"], r["overlap_days"]) for r in P.overlapping_stays(docs).collect()}
    expected = set()
    for a, b in ((x, y) for x in raw for y in raw if x[0] < y[0] and x[1] == y[1]):
        shared = (min(a[3], b[3]) - max(a[2], b[2])).days + 1
        if shared >= 1:
            expected.add((a[0], b[0], shared))
    assert got == expected

    episodes = {r["code_visite"]: (r["episode_start"], r["episode_end"], r["episode_stays"])
                for r in P.stay_episode_chains(docs, 1).collect()}
    # Brute force: union-find on the link relation.
    parent = {c: c for c, *_ in raw}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a in raw:
        for b in raw:
            if a[1] == b[1] and a[0] != b[0] and (a[2] <= b[2] <= a[3] + dt.timedelta(days=1)):
                parent[find(a[0])] = find(b[0])
    groups = {}
    for c, p, s, e in raw:
        groups.setdefault(find(c), []).append((s, e))
    for c, p, s, e in raw:
        members = groups[find(c)]
        assert episodes[c] == (min(m[0] for m in members), max(m[1] for m in members), len(members))


def test_orphans_timeline_coverage(spark):
    docs = docs_frame(spark, [
        stay("S1", "P", "2024-03-10", "2024-03-20"),
        stay("S2", "P", "2024-05-01", "2024-05-05"),
        doc("R1", "P", date="2024-03-12T10:00:00Z"),
        doc("R2", "P", date="2024-04-01T10:00:00Z"),
        doc("R3", "P", date="2024-02-01T10:00:00Z", type_label="CR d'anesthésie"),
        doc("R4", "Q", date="2024-02-01T10:00:00Z"),
        doc("R5", "P", date="2024-06-01T10:00:00Z", source="Fiche tumeur"),
    ])
    orphans = {r["id"]: r["nearest_gap_days"] for r in P.orphan_reports(docs).collect()}
    assert orphans == {"R2": 12, "R4": None}
    timeline = [(r["seq"], r["event_id"], r["gap_days"]) for r in
                P.patient_timeline(docs).where("ipp = 'P'").orderBy("seq").collect()]
    assert timeline == [(1, "R3", None), (2, "S1", 38), (3, "R1", 2), (4, "R2", 20), (5, "S2", 30),
                        (6, "R5", 31)]
    cover = {r["code_visite"]: (r["reports"], r["lookback_reports"]) for r in P.stay_document_coverage(docs).collect()}
    # R3 is exactly 90 days before both admissions (2024 is a leap year).
    assert cover == {"S1": (1, 1), "S2": (0, 1)}


def test_identity_groups(spark):
    docs = docs_frame(spark, [doc("D1", "a"), doc("D1", "b"), doc("D2", "b"), doc("D2", "c"), doc("D3", "d"),
                              doc("D4", "e"), doc("D4", "000000000X"), doc("D5", "f"), doc("D5", None)])
    got = {r["ipp"]: (r["group_ipp"], r["group_size"]) for r in P.patient_identity_groups(docs).collect()}
    assert got == {"a": ("a", 3), "b": ("a", 3), "c": ("a", 3)}


def test_components_of_long_chains_stars_and_loops(spark):
    draw = random.Random(4)
    names = [f"n{i:03d}" for i in range(300)]
    draw.shuffle(names)
    chain = list(zip(names[:150], names[1:150]))
    star = [(names[150], other) for other in names[151:200]]
    loose = [(draw.choice(names[200:]), draw.choice(names[200:])) for _ in range(60)]
    edges = chain + star + [(b, a) for a, b in star] + loose
    group = {n: {n} for edge in edges for n in edge}
    for a, b in edges:
        if group[a] is not group[b]:
            merged = group[a] | group[b]
            for n in merged:
                group[n] = merged
    found = {r["node"]: r["label"] for r in P.connected_components(spark.createDataFrame(edges, "src string, dst string")).collect()}
    assert found == {n: min(g) for n, g in group.items() if len(g) > 1}
    assert P.connected_components(spark.createDataFrame([], "src string, dst string")).count() == 0
