"""Smooth averages, thinned price lines, spikes and comovement against plain versions."""

import datetime as dt
import random
from collections import Counter, defaultdict
from decimal import Decimal
from fractions import Fraction

import pytest

from tradewire.operators import approx, reference, trends
from tradewire.operators.typed import typed_trades
from tradewire.sources.tables import read_table

UTC = dt.timezone.utc
T0 = dt.datetime(2024, 5, 13, tzinfo=UTC)
TYPED = "symbol string, price decimal(20,8), event_time timestamp"


def made_up_trades(spark, n=1500, seed=1):
    """Random walks with spikes, equal times, quiet spells and missing values."""
    rng, rows = random.Random(seed), []
    for symbol, gap in (("BUSY", 20), ("CALM", 4000), ("XCH:ÄUSDT", 300)):
        at, price = 0, 100.0
        for _ in range(n if symbol == "BUSY" else n // 10):
            at += rng.choice((0, rng.randint(1, gap), gap * 30 if rng.random() < 0.01 else 1))
            price *= 1 + rng.uniform(-0.01, 0.01)
            spike = rng.choice((10, 0.1, 1.1, 0.9)) if rng.random() < 0.05 else 1
            rows.append((symbol, Decimal(f"{price * spike:.2f}"), T0 + dt.timedelta(seconds=at)))
    rows += [("CALM", None, T0), ("CALM", Decimal(5), None), ("ONE", Decimal("0.00000001"), T0), ("ZERO", Decimal(0), T0)]
    rows += [("FLAT", Decimal("999999999999.5"), T0 + dt.timedelta(seconds=i)) for i in range(40)]
    return spark.createDataFrame(rows, TYPED)


@pytest.fixture(scope="module", params=["made up", "table"])
def typed(request, spark, odd_dir):
    return made_up_trades(spark) if request.param == "made up" else typed_trades(read_table(spark, odd_dir, "trade_records"))


@pytest.fixture(scope="module")
def series(typed):
    """Per symbol, its priced trades in order."""
    out = defaultdict(list)
    for r in typed.where("event_time IS NOT NULL AND price IS NOT NULL").collect():
        out[r.symbol].append((r.event_time.astimezone(UTC), r.price))
    return {symbol: sorted(rows) for symbol, rows in out.items()}



def test_decayed_average_equals_a_loop_over_all_trades(typed, series):
    got = {(r.symbol, r.event_time.astimezone(UTC)): r.average for r in trends.decayed_average_price(typed, "10 minutes").collect()}
    want = {}
    for symbol, rows in series.items():
        total = weight = 0.0
        low, high, last = rows[0][1], rows[0][1], rows[0][0]
        for at, price in rows:
            fade = 0.5 ** ((at - last).total_seconds() / 600)
            total, weight, last = total * fade + float(price), weight * fade + 1, at
            low, high = min(low, price), max(high, price)
            want[symbol, at] = total / weight, float(low), float(high)
    assert got.keys() == want.keys()
    for key, (average, low, high) in want.items():
        assert got[key] == pytest.approx(average, rel=1e-11) and low <= got[key] <= high


def test_spikes_equal_a_search_from_every_trade(typed, series):
    want = Counter()
    for symbol, rows in series.items():
        for i, (_, before) in enumerate(rows):
            for n in (1, 2, 3):
                run, after = rows[i + 1 : i + 1 + n], rows[i + 1 + n : i + 2 + n]
                if before <= 0 or not after or abs(after[0][1] - before) * 100 > before * 2:
                    continue
                prices = [p for _, p in run]
                if all(p * 10 >= before * 11 for p in prices):
                    want[symbol, run[0][0], "up", before, max(prices), n, after[0][0]] += 1
                if all(p * 10 <= before * 9 for p in prices):
                    want[symbol, run[0][0], "down", before, min(prices), n, after[0][0]] += 1
    got = Counter(
        (r.symbol, r.start_time.astimezone(UTC), r.direction, r.price_before, r.peak_price, r.trades, r.end_time.astimezone(UTC))
        for r in trends.reverting_price_spikes(typed).collect()
    )
    assert got == want and want


def plain_line(points, k):
    """points: (time, price) as whole numbers, in order; the largest-triangle rule step by step."""
    n = len(points)
    if n <= k:
        return points
    groups = [[points[0]]]
    groups += [points[(g - 1) * (n - 2) // (k - 2) + 1 : g * (n - 2) // (k - 2) + 1] for g in range(1, k - 1)]
    groups.append([points[-1]])
    kept = [points[0]]
    for own, after in zip(groups[1:], groups[2:]):
        t2, p2 = (Fraction(sum(x[j] for x in after), len(after)) for j in (0, 1))
        t1, p1 = kept[-1]
        kept.append(max(own, key=lambda x: (abs((t2 - t1) * (x[1] - p1) - (p2 - p1) * (x[0] - t1)), -x[0])))
    return [*kept, points[-1]]


@pytest.mark.parametrize("k", [3, 17, 500])
def test_thinned_lines_equal_the_step_by_step_rule(typed, series, k, monkeypatch):
    monkeypatch.setattr(trends, "POINTS_PER_RUN", 100)
    want = set()
    for symbol, rows in series.items():
        highest = {(at - T0) // dt.timedelta(microseconds=1): int(p * 10**8) for at, p in rows}  # the last is the highest
        want |= {(symbol, t, p) for t, p in plain_line(sorted(highest.items()), k)}
    got = trends.price_line_points(typed, k).collect()
    assert len(got) == len(want)
    assert {(r.symbol, (r.event_time.astimezone(UTC) - T0) // dt.timedelta(microseconds=1), int(r.price * 10**8)) for r in got} == want


def test_equal_triangles_keep_the_earliest_point(spark):
    prices = [0, 5, 5, 0, 0, 5, 5, 0]
    rows = [("A", Decimal(p), T0 + dt.timedelta(seconds=i)) for i, p in enumerate(prices)]
    got = trends.price_line_points(spark.createDataFrame(rows, TYPED), 3).collect()
    assert sorted((r.event_time.astimezone(UTC) - T0).seconds for r in got) == [0, 1, 7]


def test_comovement_tree_equals_one_built_pair_by_pair(spark):
    rng, names = random.Random(2), [f"S{i}" for i in range(40)] + ["É", "z"]
    pairs = [(a, b, rng.choice((0.5, 0.5 + 1e-12, rng.uniform(-1, 1), None))) for i, a in enumerate(names) for b in names[i + 1 :] if rng.random() < 0.4]
    pairs += [("far", "away", -0.9), ("lone", "pair", None)]
    group, want = {x: {x} for p in pairs for x in p[:2]}, set()
    for a, b, c in sorted((p for p in pairs if p[2] is not None), key=lambda p: (-round(p[2], 9), p[0].encode(), p[1].encode())):
        if group[a] is not group[b]:
            want.add((a, b, c))
            group[a] |= group[b]
            for x in group[b]:
                group[x] = group[a]
    df = spark.createDataFrame(pairs, "symbol_a string, symbol_b string, correlation double")
    for parts in (1, 10, 64):
        got = reference.symbol_comovement_tree(df, parts, merged=3).collect()
        assert len(got) == len(want) and {tuple(r) for r in got} == want
    assert reference.symbol_comovement_tree(df.limit(0)).count() == 0


def test_stored_sketches_answer_any_range(spark):
    rows = [(f"S{(h * 37 + i) % 900}", T0 + dt.timedelta(hours=h, seconds=i)) for h in range(0, 80, 2) for i in range(60)]
    sketches = approx.hourly_symbol_sketches(spark.createDataFrame(rows, "symbol string, event_time timestamp")).cache()
    first = int(T0.timestamp()) // 3600
    ranges = [(first + a, first + b) for a, b in ((0, 80), (5, 6), (4, 5), (3, 30), (20, 77), (-500, 3), (24, 48), (90, 100), (9, 9))]
    got = {(r.first_hour, r.end_hour): r.symbols for r in approx.distinct_symbols_in_ranges(sketches, spark.createDataFrame(ranges, "first_hour long, end_hour long")).collect()}
    for a, b in ranges:
        exact = len({s for s, t in rows if a <= t.timestamp() // 3600 < b})
        assert got.get((a, b), 0) == pytest.approx(exact, rel=0.05)


def test_hourly_report_counts_the_day_and_week_before(spark, odd_dir):
    typed = typed_trades(read_table(spark, odd_dir, "trade_records")).where("event_time IS NOT NULL")
    trades = [(int(r.event_time.timestamp()) // 3600, r.symbol) for r in typed.select("event_time", "symbol").collect()]
    got = {int(r.hour.timestamp()) // 3600: r for r in approx.distinct_symbols_to_hour(approx.hourly_symbol_sketches(typed)).collect()}
    assert got.keys() == {h for h, _ in trades}
    for h in sorted(got)[::7]:
        for hours, estimate in ((24, got[h].symbols_day), (168, got[h].symbols_week)):
            assert estimate == pytest.approx(len({s for t, s in trades if h - hours < t <= h}), rel=0.05, abs=1)
