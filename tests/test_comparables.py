"""Comparable sales against all pairs of homes and sales."""

from __future__ import annotations

import datetime as dt
import math
import random

from estatelens.operators.comparables import comparable_sales

HOMES = "ListingKey string, kind string, lat double, lon double, listed timestamp_ntz"
SALES = "sale_key string, kind string, lat double, lon double, close_date timestamp_ntz, close_price double, price_per_sqft double"


def km(a, b, c, d):
    a, b, c, d = map(math.radians, (a, b, c, d))
    h = math.sin((a - c) / 2) ** 2 + math.cos(a) * math.cos(c) * math.sin((b - d) / 2) ** 2
    return round(2 * 6371 * math.asin(math.sqrt(h)), 3)


def expected(homes, sales):
    out = set()
    for key, kind, lat, lon, listed in homes:
        if kind is None or lat is None or not (0 < lat <= 90 and -180 <= lon < 0):
            continue
        found = []
        for s in sales:
            if s[0] != key and s[1] == kind and s[2] is not None and 0 < s[2] <= 90 and -180 <= s[3] < 0 and dt.timedelta(0) < listed - s[4] <= dt.timedelta(180):
                found.append((km(lat, lon, s[2], s[3]), -s[4].timestamp(), -s[5], s[6] is None, -(s[6] or 0), s[0], s))
        seen, rank = set(), 0
        for row in sorted(found, key=lambda r: r[:6]):
            if row[5] not in seen and rank < 5:
                rank += 1
                seen.add(row[5])
                out.add((key, rank, row[5], row[0], *row[6][4:]))
    return out


def test_equal_to_all_pairs(spark, scratch):
    """A crowded corner, a thin area, copies, ties, far homes and points that can't be right."""
    rng = random.Random(8)
    day = lambda: dt.datetime(2024, 1, 1) + dt.timedelta(days=rng.randint(0, 700), hours=rng.choice((0, 0, 7)))

    def point():
        near = rng.random() < 0.7
        return round(34 + rng.random() * (0.01 if near else 2), 4 if near else 2), round(-118 + rng.random() * (0.01 if near else 2), 4 if near else 2)

    sales = [(f"s{i}", rng.choice("AAAB"), *point(), day(), float(rng.randint(1, 4)), rng.choice((None, 1.0, 2.0))) for i in range(900)]
    sales += [(s[0], *s[1:4], day(), 9.0, None) for s in sales[:100]] + sales[:50]
    sales += [("bad", "A", None, -118.0, day(), 1.0, 1.0), ("east", "A", 34.0, 118.0, day(), 1.0, 1.0), ("pole", "A", 89.99, -1.0, day(), 1.0, 1.0)]
    homes = [(f"h{i}", rng.choice("AAB"), *point(), day()) for i in range(120)] + [(f"s{i}", "A", *sales[i][2:4], day()) for i in range(20)]
    homes += [("far", "A", 60.0, -20.0, dt.datetime(2025, 1, 1)), ("top", "A", 90.0, -180.0, dt.datetime(2025, 1, 1)), ("old", "A", 34.0, -118.0, dt.datetime(2001, 1, 1)),
              ("none", None, 34.0, -118.0, day()), ("lost", "A", None, None, day())]
    found = comparable_sales(spark.createDataFrame(homes, HOMES), spark.createDataFrame(sales, SALES), out_dir=scratch)
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(set(got)) and set(got) == expected(homes, sales)
