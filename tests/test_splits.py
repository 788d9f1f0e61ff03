import hashlib
import math
import random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from canopy.operators import splits as S


def catalog(spark, sizes, singleton=False):
    rows = []
    for s, n in enumerate(sizes):
        rows += [(f"img{s}_{i:05d}.jpg", f"combo{s}") for i in range(n)]
    if singleton:
        rows.append(("lonely.jpg", "zzz"))
    return spark.createDataFrame(rows, "image string, label_combo string")


def brute_force(rows, m, stage, stratified):
    """Plain in-memory largest-remainder draw ordered by md5, for comparison."""
    n = len(rows)
    groups = {}
    for img, combo in rows:
        groups.setdefault(combo if stratified else "__all__", []).append(img)
    base = {k: len(v) * m // n for k, v in groups.items()}
    rem = {k: len(v) * m % n for k, v in groups.items()}
    left = m - sum(base.values())
    for k in sorted(groups, key=lambda k: (-rem[k], k))[:left]:
        base[k] += 1
    picked = set()
    for k, imgs in groups.items():
        order = sorted(imgs, key=lambda i: (hashlib.md5(f"42:{stage}:{i}".encode()).hexdigest(), i))
        picked.update(order[:base[k]])
    return picked


@pytest.mark.parametrize("n,expected", [(10, (1, 1, 1, 7)), (50, (5, 5, 2, 38)), (70, (7, 8, 4, 51)),
                                        (1000, (100, 100, 50, 750))])
def test_split_sizes(spark, n, expected):
    res = S.split_dataset(catalog(spark, [n]))
    got = {r.pool: r["count"] for r in res.pools.groupBy("pool").count().collect()}
    assert tuple(got.get(p, 0) for p in ("test", "val", "labeled", "unlabeled")) == expected


@pytest.mark.parametrize("digits", [1, 4])
def test_draw_matches_brute_force(spark, digits):
    df = catalog(spark, [37, 120, 3, 55])
    rows = [(r.image, r.label_combo) for r in df.collect()]
    check = S.stratify_check(df, "label_combo", "test")
    m = S.holdout_size(check.input_rows, 0.1)
    got = {r.image for r in S.stratified_draw(df, "image", "label_combo", m, check, 42, "test", "sel", digits)
           .filter("sel").collect()}
    assert got == brute_force(rows, m, "test", True)


def test_singleton_turns_stratification_off(spark):
    df = catalog(spark, [30, 30], singleton=True)
    check = S.stratify_check(df, "label_combo", "test")
    assert not check.stratified and check.smallest_stratum == 1
    rows = [(r.image, r.label_combo) for r in df.collect()]
    got = {r.image for r in S.stratified_draw(df, "image", "label_combo", 7, check, 42, "test", "s")
           .filter("s").collect()}
    assert got == brute_force(rows, 7, "test", False)


def test_split_is_disjoint_complete_and_partition_independent(spark):
    df = catalog(spark, [41, 87, 12, 200])
    a = {r.image: r.pool for r in S.split_dataset(df).pools.collect()}
    b = {r.image: r.pool for r in S.split_dataset(df.repartition(7)).pools.collect()}
    assert a == b
    assert len(a) == df.count()
    per = {}
    for img, pool in a.items():
        per.setdefault(pool, set()).add(img)
    assert sum(len(v) for v in per.values()) == len(a)


def test_strata_within_one_of_share(spark):
    sizes = [41, 87, 12, 200]
    df = catalog(spark, sizes)
    pools = S.split_dataset(df).pools
    n, m = sum(sizes), math.ceil(0.1 * sum(sizes))
    counts = {r.label_combo: r["count"] for r in pools.filter("pool = 'test'").groupBy("label_combo").count().collect()}
    for s, c in enumerate(sizes):
        assert abs(counts.get(f"combo{s}", 0) - c * m / n) < 1


def test_seed_size_rules():
    assert S.seed_size(50, 38) == 2          # 2.5 rounds half to even
    assert S.seed_size(10, 8) == 1           # at least one row
    assert S.seed_size(1000, 800) == 50      # 5% of the full table
    assert S.seed_size(100, 3) == 3          # capped by the pool
    assert S.val_size(70, 7) == 8            # computed in doubles



@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(sizes=st.lists(st.integers(min_value=1, max_value=40), min_size=1, max_size=5),
       frac=st.sampled_from([0.05, 0.1, 0.3]))
def test_draw_property_matches_brute_force(spark, sizes, frac):
    df = catalog(spark, sizes)
    rows = [(r.image, r.label_combo) for r in df.collect()]
    check = S.stratify_check(df, "label_combo", "test")
    m = S.holdout_size(check.input_rows, frac)
    got = {r.image for r in S.stratified_draw(df, "image", "label_combo", m, check, 42, "test", "s", 1)
           .filter("s").collect()}
    assert got == brute_force(rows, m, "test", check.stratified)
    assert len(got) == m


def test_quotas_do_not_depend_on_how_remainders_are_ranked(spark):
    rng = random.Random(8)
    rows = [(f"{i}", f"s{rng.randrange(40)}") for i in range(700)]
    df = spark.createDataFrame(rows + [(f"x{i}", f"s{i % 40}") for i in range(80)], "image string, label_combo string")
    check = S.stratify_check(df, "label_combo", "test")
    drawn = [{r.image for r in S.stratified_draw(df.repartition(3), "image", "label_combo", 123, check, strata_per_task=n).where("selected").collect()}
             for n in (0, 1000)]
    assert drawn[0] == drawn[1] and len(drawn[0]) == 123
