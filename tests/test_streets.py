"""Street corrections against a comparison of all spellings."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from larder import jobs
from larder.plans.streets import street_corrections
from tests import brute


def one_edit(a, b):
    """Whether one character that is no digit was inserted, removed or replaced."""
    if len(a) == len(b):
        differ = [(x, y) for x, y in zip(a, b) if x != y]
        return len(differ) == 1 and not any(c.isdecimal() for c in differ[0])
    short, long = sorted((a, b), key=len)
    return any(long[:k] + long[k + 1 :] == short and not long[k].isdecimal() for k in range(len(long)))


def corrected(rows):
    clean = lambda text: " ".join(text.split()).lower()
    orders = Counter((clean(city), clean(address.split(",")[0])) for city, address in rows if clean(address.split(",")[0]))
    found = set()
    for (city, street), n in orders.items():
        near = [(-m, other) for (c, other), m in orders.items() if c == city and m >= 10 * n and one_edit(street, other)]
        found.add((city, street, n, min(near, default=(0, street))[1]))
    return found


def test_matches_comparison_of_all_spellings(spark):
    rng = random.Random(3)
    names = ["ул. Кленовая", "ул. Клёновая", "Mira Prospekt", "2-я Линия", "3-я Линия", "12-я Линия", "aab", "aaab", "x", "𝒳yz"]
    letters = "абКя 3-ё𝒳x"
    rows = []
    for name in names:
        rows += [(rng.choice(["Город", " ГОРОД "]), f"{name}, д. {k}") for k in range(rng.choice([12, 30, 200]))]
        for _ in range(40):
            k, c = rng.randrange(len(name) + 1), rng.choice(letters)
            typo = rng.choice([name[:k] + c + name[k:], name[:k] + name[k + 1 :], name[:k] + c + name[k + 1 :]])
            rows += [(rng.choice(["Город", "Other"]), typo)] * rng.choice([1, 1, 2, 20])
    rows += [("Город", ""), ("Город", " , x"), ("", " УЛ.  кленовая\t,1"), ("Город", "длинная " * 60)]
    table = spark.createDataFrame(rows, "delivery_city string, delivery_address string").repartition(3)
    found = [tuple(r) for r in street_corrections(table).collect()]
    expected = corrected(rows)
    assert sum(street != right for _, street, _, right in expected) > 50
    assert len(found) == len(set(found))
    assert set(found) == expected


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_stored_orders(spark, which, request):
    folder = request.getfixturevalue(which)
    rows = [(r["delivery_city"], r["delivery_address"]) for r in brute.read_rows(f"{folder}/order_headers.parquet")]
    assert {tuple(r) for r in jobs.street_corrections(spark, folder).collect()} == corrected(rows)
