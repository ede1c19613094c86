"""Frequent combinations of activities against counting every subset."""

import collections
import itertools
import random

from estuary.plans.registry_activities import activity_combinations

SCHEMA = "CNPJ_BASICO string, CNAE_FISCAL_PRINCIPAL string, CNAE_FISCAL_SECUNDARIO string"


def test_combinations_match_counting_every_subset(spark):
    rng = random.Random(6)
    codes = [f"{i:07d}" for i in range(9)]
    rows = []
    for company in range(300):
        own = rng.choices(codes, weights=range(1, 10), k=rng.randrange(6))
        for _ in range(rng.randrange(1, 3)):
            rng.shuffle(own)
            rows.append((str(company), own[0] if own else None, " , ".join([*own[1:], "123", ""]) if len(own) > 1 else None))
    rows += [(None, codes[0], codes[1]), ("x", "12345678", "１２３４５６７")]
    sets = collections.defaultdict(set)
    for company, main, more in rows:
        if company is not None:
            sets[company] |= {c for c in [main, *map(str.strip, (more or "").split(","))] if c in codes}
    held = [s for s in sets.values() if s]
    expected = {}
    for size in range(2, 10):
        for combination in itertools.combinations(codes, size):
            if 100 * (n := sum(set(combination) <= s for s in held)) >= 5 * len(held):
                expected[",".join(combination)] = (size, n)
    got = activity_combinations(spark.createDataFrame(rows, SCHEMA), 5).collect()
    assert {r["activities"]: (r["size"], r["companies"]) for r in got} == expected and len(expected) > 10
    assert activity_combinations(spark.createDataFrame([], SCHEMA)).count() == 0
