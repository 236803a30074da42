"""Resampling, source mixing and the filter audit against plain versions on small made-up documents."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter
from itertools import permutations

import numpy as np
import pytest

from ledgermatch.llm.curriculum import demand_pieces, plan_mix, source_targets, training_order
from ledgermatch.llm.filter_audit import audit_filters
from ledgermatch.llm.resampling import WordSums, kth_largest, resample, run_buckets

SCHEMA = "doc_id long, text string, source string, score string, uses int, part string"


def made_up_documents(count: int = 150) -> list[tuple]:
    r = random.Random(11)
    words = ["w%d" % k for k in range(300)] + ["Élan", "straße", "A1-b2", "x$y", "UPPER", "жизнь", "y" * 70, "z" * 300]
    rows = []
    for k in range(count):
        text = r.choice((" ", "\n", "\t ")).join(r.choices(words[:r.choice((3, 40, 308))], k=r.choice((0, 1, 2, 19, 20, 60, 210, 400))))
        rows.append((k, text, r.choice(("hot", "hot", "b", "é", "", None)), "x", 1, "p"))
    rows += [(1000 + k, rows[k][1], r.choice(("hot", "b", None)), "x", 1, "p") for k in range(0, count, 3)]
    return rows + [(5000, None, None, None, None, None), (5001, "", "none", "x", 1, "p"), (5002, "long " * 90_000, "b", "x", 1, "p"),
                   (5003, "$" * 200_000, "b", "x", 1, "p")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_documents(), SCHEMA).repartition(5).cache()


def plain_features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return words, [zlib.crc32(" ".join(words[k:k + n]).encode()) % 10_000 for n in (1, 2, 3) for k in range(len(words) - n + 1)]


def test_run_buckets_equal_plain_checksums():
    r = random.Random(3)
    for text in [None, "", "one", "a b", "é" * 500 + " b " + "c" * 63 + " " + "d" * 64 + " " + "e" * 65, "\x00a\x7fb",
                 *(" ".join("q" * r.randrange(1, 200) + str(r.randrange(99)) for _ in range(30)) for _ in range(20))]:
        words, expected = plain_features(text)
        n_words, found = run_buckets(text.encode() if text else None, WordSums())
        assert n_words == len(words) and found.tolist() == expected


def test_resampling_equals_a_sort_of_all_scores(spark, docs):
    rows, wanted = docs.collect(), ["w1 w2 w3 w4 w5 élan", None, "w2 w3"]
    features = {r.doc_id: plain_features(r.text) for r in rows}
    s = Counter(b for _, found in features.values() for b in found)
    t = Counter(b for text in wanted for b in plain_features(text)[1])
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000)))) for b in s}
    expected = {}
    for doc_id, (words, found) in features.items():
        h = int(hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in found)
        expected[doc_id] = [len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None]
    able = [d for d, (words, _) in features.items() if len(words) >= 20]
    for rank, d in enumerate(sorted(able, key=lambda d: (-expected[d][2], d))[:len(able) * 30 // 100], 1):
        expected[d][3] = rank
    target = spark.createDataFrame([(text,) for text in wanted], "text string")
    found = {r.doc_id: list(r[1:]) for r in resample(docs, target, percent=30).collect()}
    assert found == expected


def test_resampling_of_odd_rows(spark, docs):
    """Repeated rows and null ids are drawn one by one; nothing to draw gives no rank."""
    same = " ".join(["same"] * 30)
    odd = spark.createDataFrame([(7, same), (7, same), (7, same), (None, same), (None, same), (8, None)], "doc_id long, text string")
    target = odd.select("text")
    found = resample(odd, target, percent=60).collect()
    assert len(found) == 6 and sorted(r.rank for r in found if r.rank) == [1, 2, 3]
    assert all(r.rank is None for r in resample(odd, target, percent=1).collect())
    assert resample(docs.limit(0), target).count() == 0
    assert resample(odd, target.limit(0), percent=60).where("rank is not null").count() == 3


def test_kth_largest_equals_sorting(spark):
    r = random.Random(5)
    numbers = [r.choice((r.randrange(-50, 50), 7, r.randrange(-2**62, 2**62))) for _ in range(400)]
    table = spark.createDataFrame([(n,) for n in numbers], "n long").repartition(6).cache()
    for k in (1, 2, 133, 200, 399, 400):
        cut = sorted(numbers, reverse=True)[k - 1]
        assert kth_largest(table, k) == (cut, sum(n > cut for n in numbers), numbers.count(cut))
    with pytest.raises(ValueError):
        kth_largest(table, 401)


def test_source_targets_share_what_others_cannot_take():
    assert source_targets([100, 100], [1, 1]) == [150, 150]
    assert source_targets([10, 100, 0], [5, 1, 9]) == [20, 145, 0]
    assert source_targets([], []) == []
    r = random.Random(2)
    for _ in range(50):
        sizes = [r.randrange(0, 1000) for _ in range(r.randint(1, 9))]
        targets = source_targets(sizes, [(5, 2, 1)[k % 3] for k in range(len(sizes))])
        assert sum(targets) == pytest.approx(1.5 * sum(sizes))
        assert all(t <= 2 * s for t, s in zip(targets, sizes))


def test_mix_meets_its_targets_and_schedule(docs):
    schedules = ((0, 4), (2, 0, 1), (1, 1))
    plan = plan_mix(docs, schedules=schedules).collect()
    rows = docs.collect()
    sizes = {r.doc_id: len(re.findall("[^ \t-\r]+", r.text or "")) for r in rows}
    assert {r.doc_id: r["size"] for r in plan} == sizes and len(plan) == len(rows)
    sources = sorted({r.source for r in rows}, key=lambda s: (s is None, s or ""))
    totals = [sum(r["size"] for r in plan if r.source == s) for s in sources]
    targets = source_targets(totals, [(5, 2, 1)[k % 3] for k in range(len(sources))])
    for k, source in enumerate(sources):
        own = [r for r in plan if r.source == source]
        assert {r.target for r in own} == {targets[k]} and {r.source_size for r in own} == {totals[k]}
        assert abs(sum(r.taken for r in own) - targets[k]) <= 1
        assert all(r.taken == sum(u.words for u in r.uses) <= 2 * r["size"] for r in own)
        asked = 0                                      # by each use's time, the schedule has asked for the words before it
        height = schedules[k % len(schedules)]
        times = np.linspace(0, 1, 20_001)
        demand = np.cumsum(np.interp(times, np.linspace(0, 1, len(height)), height))
        for u in sorted((u for r in own for u in r.uses), key=lambda u: u.position):
            assert np.interp(u.position, times, demand / demand[-1]) == pytest.approx(asked / targets[k], abs=1e-3)
            asked += u.words
    firsts = [r.uses[0].position for r in plan if r.uses]
    assert firsts == sorted(firsts) and not any(r.uses for r in plan[len(firsts):])
    assert plan_mix(docs.repartition(3), schedules=schedules).collect() == plan
    assert plan_mix(docs.limit(0)).count() == 0


def test_training_order_repeats_documents(docs):
    plan = plan_mix(docs).cache()
    rows = training_order(docs, plan).collect()
    assert len(rows) == sum(len(r.uses) for r in plan.collect())
    assert [r.position for r in rows] == sorted(r.position for r in rows)
    assert demand_pieces([1, 1]) == [(0.0, 1.0, 0.0, 0.0)]


def test_filter_audit_equals_applying_every_order(spark, docs):
    rows = sorted(docs.collect(), key=lambda r: r.doc_id)
    labels = {r.doc_id: (r.doc_id % 2, r.doc_id % 5 == 0) for r in rows if r.doc_id % 3}
    seen, parts = set(), {}
    for r in rows:
        text = r.text or ""
        words = text.encode().split()
        failed = "".join(name for name, hit in (
            ("A", len(words) < 200), ("B", 100 * len(set(words)) < 50 * len(words)),
            ("C", 100 * len(re.findall("[A-Z]", text)) > 2 * len(text)), ("D", re.search("[#$%&*|]", text)), ("E", text in seen)) if hit)
        seen.add(text)
        parts.setdefault(r.source or "", []).append((failed, *labels.get(r.doc_id, (0, 0))))
    expected = {}
    for part, members in parts.items():
        shares = Counter()
        for order in permutations("ABCDE"):
            left = members
            for step, name in enumerate(order, 1):
                gone = [m for m in left if name in m[0]]
                left = [m for m in left if name not in m[0]]
                failing = [m for m in members if name in m[0]]
                shares[name] += len(gone)
                expected[part, "".join(order), step] = [len(left), len(gone), len(failing) - len(gone), sum(m[0] == name for m in members),
                                                        sum(m[1] for m in gone), sum(m[2] for m in gone)]
        for (p, order, step), counts in expected.items():
            if p == part:
                counts.append(shares[order[step - 1]])
    table = spark.createDataFrame([(d, int(q), int(t)) for d, (q, t) in labels.items()], "doc_id long, quality int, toxic int")
    found = audit_filters(docs, table).collect()
    assert {(r.part, r.filter_order, r.step): list(r[3:]) for r in found} == expected and len(found) == len(expected)


def test_filter_audit_of_odd_rows(spark, docs):
    text = "$ odd"
    rows = spark.createDataFrame([(1, text, "s"), (1, text, "s"), (None, text, "s"), (None, None, None)], "doc_id long, text string, source string")
    labels = spark.createDataFrame([(1, 1, None), (1, 0, 1), (None, 1, 1)], "doc_id long, quality int, toxic int")
    found = {(r.part, r.step): r for r in audit_filters(rows, labels).where("filter_order = 'EDABC'").collect()}
    assert (found["s", 1].removed, found["s", 1].good_lost, found["s", 2].removed, found["", 3].removed) == (2, 1, 1, 1)
    assert audit_filters(docs.limit(0), labels).count() == 0
