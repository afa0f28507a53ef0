"""Cheapest repairs against a plain search over all edits.  The damaged conversations are made up for the tests."""

import hashlib
import heapq
import random

import pytest

from cobble.llm import repair
from cobble.llm.digests import joined_digests

SCHEMA = "turn int, role string, conv_id long, text string, fault int"
FOLLOWS = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}


def plain(turns):
    """Faults, cost, audit and turns left of the cheapest edits, found by trying all ways in order of cost and letters."""
    faults = []
    for i, (role, text) in enumerate(turns):
        bare = text.strip(repair.SPACE)
        faults.append("blank" if not bare else "duplicate" if (role, text) in turns[:i] else "truncated" if bare[-1] not in ".!?" else None)
    ways, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, at, last, left = heapq.heappop(ways)
        if at == len(turns) and last in ("", "a"):
            return faults, cost, audit, list(left)
        if (at, last) in done:
            continue
        done.add((at, last))
        usual = [(letter, name) for letter, name in (("u", "user"), ("a", "assistant")) if (last, letter) in FOLLOWS]
        for letter, name in usual:
            heapq.heappush(ways, (cost + 3, audit + "I", at, letter, (*left, (name, ""))))
        if at == len(turns):
            continue
        (role, text), extra = turns[at], 3 * (faults[at] == "truncated")
        heapq.heappush(ways, (cost + 4, audit + "D", at + 1, last, left))
        if faults[at] not in ("blank", "duplicate"):
            if (last, role[:1]) in FOLLOWS:
                heapq.heappush(ways, (cost + extra, audit + "K", at + 1, role[:1], (*left, (role, text))))
            for letter, name in usual:
                heapq.heappush(ways, (cost + extra + 3, audit + "R", at + 1, letter, (*left, (name, text))))


@pytest.mark.parametrize("stretch", [3, 4096])
def test_equals_a_plain_search(spark, monkeypatch, stretch):
    monkeypatch.setattr(repair, "STRETCH", stretch)
    rng = random.Random(stretch)
    conversations = {}
    for conv_id in [*range(120), None]:
        length = 300 if conv_id == 7 else rng.randint(1, 14)
        conversations[conv_id] = [(place, rng.choice(["system", "user", "user", "assistant", "assistant", "tool", ""]),
                                   rng.choice(["", " \t", "Same.", f"Fine {place}.", f"Well {place}! ", f"cut off {place}", "日本。"]))
                                  for place in sorted(rng.sample(range(600), length))]
    rows = [(place, role or None, conv_id, text or None, 1) for conv_id, turns in conversations.items() for place, role, text in turns]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = repair.audits(turns)
    audits = {r.conv_id: r for r in found.collect()}
    left = repair.repaired(turns, found)
    texts = {i: [] for i in conversations}
    for r in sorted(left.collect(), key=lambda r: r.turn):
        texts[r.conv_id].append((r.role, r.text))
    digests = dict(map(tuple, joined_digests(left, "conv_id", "text", "+").collect()))
    assert set(audits) == set(conversations)
    for conv_id, own in conversations.items():
        faults, cost, audit, expected = plain([turn[1:] for turn in own])
        got = audits[conv_id]
        assert (got.cost, got.audit) == (cost, audit) and texts[conv_id] == expected
        assert [got.blank, got.duplicate, got.truncated] == [faults.count(f) for f in repair.FAULTS]
        assert got.gaps == own[-1][0] - own[0][0] + 1 - len(own)
        initials = [role[:1] for _, role, _ in own]
        assert got.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False))
        if expected:
            assert digests[conv_id] == hashlib.sha256("+".join(text for _, text in expected).encode()).hexdigest()


def test_ways_compare_like_their_letters_even_when_hashes_collide(monkeypatch):
    monkeypatch.setattr(repair.Edits, "MODULUS", 3)
    rng, ways = random.Random(1), [repair.Edits()]
    for _ in range(300):
        ways.append(repair.Edits(rng.choice(ways), rng.choice("KRDI")))
    for _ in range(3000):
        a, b = rng.choice(ways), rng.choice(ways)
        assert a.precedes(b) == (a.spelled() < b.spelled())


def test_turns_without_a_place_come_first_and_no_turns_give_no_audits(spark):
    rows = [(None, "user", 1, "First.", 0), (4, "assistant", 1, "Second.", 0), (4, "assistant", 1, "Second.", 0)]
    found = repair.audits(spark.createDataFrame(rows, SCHEMA))
    assert [tuple(r) for r in found.collect()] == [(1, 0, 0, 1, 0, 1, 4, "KKD")]
    assert repair.audits(spark.createDataFrame([], SCHEMA)).isEmpty()
