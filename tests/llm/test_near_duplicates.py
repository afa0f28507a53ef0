"""Near-duplicate groups against a comparison of all pairs.  Texts are made up for the tests."""

import random
import re

from cobble.llm.components import components
from cobble.llm.near_duplicates import near_duplicates, one_of_each_group

SCHEMA = "doc_id long, text string, n int, component_id string"


def plain(rows, size, percent):
    sets = {}
    for i, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[j:j + size]) for j in range(max(1, len(words) - size + 1))} if words else set()
    group = {i: i for i in sets}

    def find(i):
        while group[i] != i:
            i = group[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                group[high] = low
    return sorted((i, len(s), find(i)) for i, s in sets.items())


def corpus(seed):
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(300)] + ["Ünï", "THE", "the"]
    some = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    texts, common = [None, "", " \n\t", "one", "ONE", "one two", "a b c", "x " * 30_000], some(40)
    for _ in range(12):
        base = some(rng.choice([5, 20, 60, 200]))
        for _ in range(rng.choice([1, 4, 25])):
            copy = base[:]
            for _ in range(rng.randint(0, max(1, len(base) // 30))):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append(rng.choice([" ", "\n"]).join(copy))
    texts += [" ".join(common + some(k)) for k in (3, 4, 5, 6, 8, 40, 40)]
    ids = rng.sample(range(10_000), len(texts))
    return [(i, t, 1, "x") for i, t in zip(ids, texts, strict=True)]


def test_equals_all_pairs(spark):
    for seed, size, percent in ((1, 4, 85), (2, 5, 80)):
        rows = corpus(seed)
        got = near_duplicates(spark.createDataFrame(rows, SCHEMA).repartition(5), size=size, percent=percent)
        expected = plain(rows, size, percent)
        assert sorted(map(tuple, got.collect())) == expected
        assert len({c for *_, c in expected}) < len(rows) - 20


def test_one_document_of_each_group_stays_whatever_its_id(spark):
    texts = [text for _, text, *_ in corpus(3)]
    texts += [texts[10], texts[10], None, texts[20]]
    ids = [f"doc-{i % 50}" if i % 3 else None for i in range(len(texts))]
    docs = spark.createDataFrame([(i, text, n) for n, (i, text) in enumerate(zip(ids, texts, strict=True))], "doc_id string, text string, n int")
    kept = one_of_each_group(docs)
    assert kept.schema == docs.schema
    group = {n: component for n, _, component in plain(list(enumerate(texts)), 5, 80)}
    assert sorted(group[r.n] for r in kept.collect()) == sorted(set(group.values()))
    assert one_of_each_group(docs.limit(0)).count() == 0


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(20, 60)] + [(9, i) for i in range(100, 150)] + [(100, 5)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert all(got[i] == 20 for i in range(20, 61)) and all(got[i] == 5 for i in (5, 9, *range(100, 150)))
