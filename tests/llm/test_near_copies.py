"""Near copies against all pairs of shingle sets."""

import itertools
import random

import pytest

from pressurewatch.llm import near_copies as nc


def _set(text, n=4):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def _components(rows):
    """{(id, text): least id} from all pairs."""
    sets = {row: _set(row[1]) for row in rows}
    least = {row: row[0] for row in rows}
    linked = [(a, b) for a, b in itertools.combinations(sets, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    while True:
        before = dict(least)
        for a, b in linked:
            least[a] = least[b] = min(least[a], least[b])
        if least == before:
            return {row: (len(sets[row]), least[row]) for row in rows}


def _check(spark, rows):
    table = spark.createDataFrame([(i, t, "x", 0) for i, t in rows], "doc_id long, text string, digest string, hub int").repartition(3)
    found = sorted((r.doc_id, r.n_shingles, r.component_id) for r in nc.near_copies(table).collect())
    expected = _components(list(dict.fromkeys(rows)))
    assert found == sorted((i, *expected[i, t]) for i, t in rows)
    return found


def _changed(words, places, rng):
    words = list(words)
    for p in places:
        words[p] = f"w{rng.random()}"
    return " ".join(words)


def test_components_equal_all_pairs(spark):
    rng, rows = random.Random(5), []
    for _ in range(25):  # independent edits of one text, so many pairs lie near the limit
        words = [f"w{rng.randint(0, 5000)}" for _ in range(rng.choice((3, 9, 24, 60, 200)))]
        rows += [_changed(words, rng.sample(range(len(words)), rng.randint(0, max(1, len(words) // 40))), rng) for _ in range(12)]
    chain = [f"c{i}" for i in range(120)]
    for i in range(0, 100, 4):  # each text is like the one before, the ends have nothing in common
        chain[i] = f"new{i}"
        rows.append(" ".join(chain))
    rng.shuffle(rows)
    found = _check(spark, list(enumerate(rows)))
    assert len({c for *_, c in found}) < len(rows) / 2


def test_sets_that_only_the_edge_of_a_star_connects(spark, monkeypatch):
    """Sets x and y are alike, but the hub of every bucket they share is like neither."""
    rng = random.Random(8)
    words = [f"w{i}" for i in range(400)]
    x = list(words)
    for p in range(0, 400, 16):
        x[p] = f"x{p}"
    rows = [" ".join(words)] + [_changed(x, [p], rng) for p in range(5, 400, 10)]
    _check(spark, list(enumerate(rows)))
    monkeypatch.setattr(nc, "BLOCK", 7)  # the same with buckets split into pairs of blocks
    _check(spark, list(enumerate(rows)))


def test_odd_rows(spark):
    long_text = " ".join(f"word{i % 70_000}" for i in range(150_000))
    rows = [(5, None), (4, ""), (3, " \t\n"), (9, "One"), (8, "one"), (7, "ONE two"), (6, "one\x0btwo "), (2, "É a b c d"), (1, "é a b c d"),
            (20, "a b c d e f"), (10, "a b c d e f"), (10, "a b c d e f"), (10, "quite another text here"), (30, "quite  another text here"),
            (40, long_text), (41, long_text + " end")]
    _check(spark, rows)
    table = spark.createDataFrame([(None, "a b c d e"), (3, "a b c d e")], "doc_id long, text string")
    assert {tuple(r) for r in nc.near_copies(table).collect()} == {(None, 2, None), (3, 2, 3)}
    assert nc.near_copies(table.limit(0)).collect() == []


@pytest.mark.parametrize("size", [1, 5, 40, 1000])
def test_bands_of_similar_sets_meet(size):
    rng, met = random.Random(size), 0
    for _ in range(300):
        both = [rng.getrandbits(64) for _ in range(size)]
        extra = [rng.getrandbits(64) for _ in range(size // 4)]  # 0.8 of the union is shared
        one, other = (nc.np.unique(nc.np.array(s, nc.np.uint64)) for s in (both, both + extra))
        met += bool((nc.bands(one) == nc.bands(other)).any())
    assert met >= 299
