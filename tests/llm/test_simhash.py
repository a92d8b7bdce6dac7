"""SimHash groups against fingerprints and distances taken one by one."""

import random
import re

import xxhash

from merchwise.llm.simhash import near_duplicates, near_links, simhash


def plain(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    if not words:
        return 0
    parts = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(p.encode(), seed=42) for p in parts]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def components(prints, distance):
    todo, found = set(prints), {}
    while todo:
        at = [todo.pop()]
        group = set(at)
        while at:
            x = at.pop()
            near = {y for y in todo if bin(x ^ y).count("1") <= distance}
            todo -= near
            group |= near
            at += near
        found |= {x: frozenset(group) for x in group}
    return found


def test_fingerprints_match_the_definition():
    texts = [None, "", " \t\n", "One", "one two", "ÄB c d\x0be  f", "a b c d a b c d " * 50]
    assert [simhash(t) for t in texts] == [plain(t) for t in texts]


def test_links_connect_what_brute_force_connects(spark):
    rng = random.Random(5)
    prints = {0, 2**64 - 1}
    for _ in range(60):  # clouds of fingerprints a few bits apart, dense and loose
        center = rng.getrandbits(64)
        for _ in range(rng.choice([1, 2, 3, 60])):
            flips = rng.sample(range(64), rng.choice([0, 1, 2, 3, 4, 5]))
            prints.add(center ^ sum(1 << b for b in flips))
    low = rng.getrandbits(40) << 16
    prints |= {low + i for i in range(0, 3000, 7)}  # differences within 16 neighbouring bits
    signed = [(p - 2**64 if p >= 2**63 else p,) for p in prints]
    for distance in (1, 2, 3):
        want = components(prints, distance)
        parent = {p: p for p in prints}

        def root(x):
            while parent[x] != x:
                x = parent[x]
            return x

        df = spark.createDataFrame(signed + signed[:9], "fingerprint long")
        for a, b in near_links(df, distance).collect():
            assert bin((a ^ b) % 2**64).count("1") <= distance
            parent[root(a % 2**64)] = root(b % 2**64)
        groups = {}
        for p in prints:
            groups.setdefault(root(p), set()).add(p)
        assert {frozenset(g) for g in groups.values()} == set(want.values())


def test_groups_of_documents(spark):
    rng = random.Random(1)
    base = [" ".join(f"w{rng.randrange(5000)}" for _ in range(300)) for _ in range(15)]
    texts = base + [b.replace(" w1", " w2", 1) for b in base] + [base[0]] * 40 + [None, "", "  ", "x"]
    rows = [(i, t, "other") for i, t in enumerate(texts)] + [(3, base[3], "other")]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, fingerprint string"))
    prints = {i: plain(t) for i, t, _ in rows}
    groups = components(set(prints.values()), 3)
    want = {
        (i, f"{p:016x}", min(j for j, q in prints.items() if q in groups[p])) for i, p in prints.items()
    }
    found = [tuple(r) for r in got.collect()]
    assert len(found) == len(rows) and set(found) == want
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
