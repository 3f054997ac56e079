"""Life tables against a plain recurrence."""

from __future__ import annotations

import math
import os

from panelstar.plans import life_tables as lt
from panelstar.sources.tables import read_source
from tests.plain import close, norm, rows_of

COLUMNS = "country_name string, year int, sex string, age_group_code string, death_rate_per_100000 double"


def plain_tables(rows):
    rates, seen = {}, set()
    for name, year, sex, code, rate in rows:
        key = norm(name), year, sex.capitalize()
        if key[2] in lt.SEXES:
            seen.add(key)
            if code in lt.AGE_GROUPS and rate is not None and 0 <= rate < math.inf:
                rates.setdefault(key, {}).setdefault(lt.AGE_GROUPS[code], []).append(rate)
    starts = list(lt.AGE_GROUPS.values())
    tables, gaps = [], []
    for key in seen:
        m = {age: sum(x) / len(x) / 100_000 for age, x in rates.get(key, {}).items()}
        missing = [x for x in starts if x not in m or x == 85 and m[x] == 0]
        if missing:
            gaps.append((*key, missing))
            continue
        alive, rows = 100_000.0, []
        for age, following in zip(starts, [*starts[1:], None], strict=True):
            n = following and following - age
            q = 1.0 if n is None else min(1.0, n * m[age] / (1 + n * m[age] / 2))
            after = alive * (1 - q)
            rows.append([age, q, alive, alive / m[age] if n is None else n * (alive + after) / 2])
            alive = after
        for i, (age, q, left, _) in enumerate(rows):
            tables.append((*key, age, q, left, sum(r[3] for r in rows[i:]) / left if left else None))
    return sorted(tables, key=lambda r: r[:4]), sorted(gaps)


def both(rates):
    tables = sorted(map(tuple, lt.life_tables_from(rates).collect()), key=lambda r: r[:4])
    return tables, sorted(map(tuple, lt.missing_groups(rates).collect()))


def test_tables_of_odd_rates(spark):
    def area(name, sex="All", **changed):
        return [(name, 2000, sex, code, changed.get(code, 500.0)) for code in lt.AGE_GROUPS]

    rows = area(" Aland", "male") + area("aland", "Male", Age00=900.0)
    rows += area("nobody lives long", Age05_14=1e6) + area("immortal", Age85_over=0.0)
    rows += area("gap", Age00=None, Age15_24=math.nan, Age25_34=-1.0, Age35_44=math.inf)
    rows += area("other", "unknown") + [("total", 2000, "All", "Age_all", 1.0)]
    got, want = both(lt.age_rates(spark.createDataFrame(rows, COLUMNS))), plain_tables(rows)
    assert close(got[0], want[0]) and got[1] == want[1]
    assert {r[0] for r in got[0]} == {"aland", "nobody lives long"}
    assert ("gap", 2000, "All", [0, 15, 25, 35]) in got[1]


def test_tables_of_the_feed(spark, data_dir):
    feed = read_source(spark, os.path.join(data_dir, "odd"), "mortality_feed")
    got = both(lt.age_rates(feed))
    want = plain_tables(rows_of(feed, *[x.split()[0] for x in COLUMNS.split(", ")]))
    assert close(got[0], want[0]) and got[1] == want[1] and got[0]
