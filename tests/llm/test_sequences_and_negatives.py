"""Packing, hard negatives and conversation tries against plain versions.  All texts and turns are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from loyaltylens.llm.conversation_trie import prefix_trie, steps
from loyaltylens.llm.hard_negatives import mine_negatives
from loyaltylens.llm.packing import class_lengths, pack_documents

FOLDER = os.environ["TOKENIZER_DIR"]


def check_packing(rows, expected: dict, capacity: int) -> float:
    """Every id in one piece, every sequence gapless; returns the share of padding."""
    found, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert ids and r.doc_tokens == len(expected[r.doc_id])
        found[r.doc_id].append((r.start, ids))
        sequences[r.sequence_id].append((r.offset, len(ids)))
    assert {d: sum((ids for _, ids in sorted(p)), []) for d, p in found.items()} == expected
    assert all(start == sum(len(i) for _, i in sorted(p)[:n]) for p in found.values() for n, (start, _) in enumerate(sorted(p)))
    padded = 0
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= capacity
        padded += 0 if end & (end - 1) == 0 else capacity - end
    return padded / (padded + sum(map(len, expected.values())))


def test_packing_keeps_every_id_and_pads_little(spark):
    draw = random.Random(3)
    words = ["straße", "naïve", "don't", "12345", "漢字", "\n\n", "  ", "x" * 30, "<|endoftext|>", "🙂"]
    texts = [None, "", " ", "word", " " * 120_000 + "x", "漢" * 5000, "\n\t " * 50_000]
    texts += [" ".join(draw.choices(words, k=int(draw.paretovariate(0.7)) % 60_000)) for _ in range(300)]
    plain = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    plain.encode_special_tokens = True
    expected = {i: [*plain.encode(t or "", add_special_tokens=False).ids, 0] for i, t in enumerate(texts)}
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, ids long").repartition(3)
    assert check_packing(pack_documents(docs, FOLDER).collect(), expected, 1024) < 0.01
    assert check_packing(pack_documents(docs, FOLDER, capacity=100).collect(), expected, 100) < 0.05
    assert pack_documents(docs.limit(0), FOLDER).count() == 0


def test_class_lengths_fill_a_sequence():
    assert class_lengths(12, 0) == [12, 6, 4, 3, 2, 1]
    assert all(1024 - 1024 // n * n <= 4 for n in class_lengths(1024, 4))


def plain_negatives(rows, anchor_ids, k=5):
    usable = [(i, v, lab) for i, v, lab in rows if lab is not None and v and all(x is not None and np.isfinite(x) for x in v)]
    found = []
    for a, va, la in usable:
        if a not in anchor_ids:
            continue
        scored = sorted((-int(np.dot(va, v)), i, lab) for i, v, lab in usable if i != a)
        for s, p, _ in [x for x in scored if x[2] == la][:k]:
            inside = [(i, -n) for n, i, lab in scored if lab != la and 80 * -s <= 100 * -n <= 100 * -s][:k]
            found += [(a, p, rank, i, -s, n) for rank, (i, n) in enumerate(inside, 1)]
    return sorted(found)


@pytest.mark.parametrize("spread", [3, 200])
def test_negatives_equal_plain_search(spark, monkeypatch, spread):
    # Many ties with small components; small cells, so that blocks and tiles are several.
    monkeypatch.setattr("loyaltylens.llm.hard_negatives.BLOCK", 7)
    monkeypatch.setattr("loyaltylens.llm.hard_negatives.TILE", 60)
    draw = np.random.default_rng(spread)
    rows = [(i, [float(x) for x in draw.integers(-spread, spread, 8)], int(draw.integers(0, 4))) for i in range(300)]
    rows += [(300, None, 1), (301, [1.0, None] * 4, 1), (302, [float("nan")] * 8, 1), (303, rows[0][1], None), (304, rows[0][1], 77), (305, [0.0] * 8, 1)]
    vectors = spark.createDataFrame([(*r, 0) for r in rows], "vec_id long, vector array<double>, label long, score int").repartition(4)
    anchors = vectors.where("vec_id % 10 = 0 or vec_id > 299")
    found = sorted(map(tuple, mine_negatives(vectors, anchors).collect()))
    assert found and found == plain_negatives(rows, {r[0] for r in rows if r[0] % 10 == 0 or r[0] > 299})
    assert mine_negatives(vectors.limit(0), anchors).count() == 0
    assert mine_negatives(vectors, anchors.limit(0)).count() == 0


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members, ends = defaultdict(set), defaultdict(list)
    for c, turns in conversations.items():
        ends[tuple(turns)].append(c)
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].add(c)
    children = defaultdict(list)
    for path in members:
        if path:
            children[path[:-1]].append(path)

    def below(path):
        yield path
        for child in children[path]:
            yield from below(child)

    return sorted(
        (
            min(m), len(p), min(members[p[:-1]]) if p else -1, len(m), len(children[p]), sum(not children[q] for q in below(p)),
            sum((len(members[q]) - 1) * len(q[-1][1].encode()) for q in below(p) if q),
            hashlib.sha256(",".join(map(str, sorted(ends.get(p, [])))).encode()).hexdigest(),
        )
        for p, m in members.items()
    )


def test_steps_join_depths_with_few_turns():
    assert steps({}, 10) == [(-1, 0)] and steps({0: 3}, 10) == [(-1, 0)]
    assert steps({2: 5, 3: 20, 9: 1}, 10) == [(3, 9), (2, 3), (1, 2), (0, 1), (-1, 0)]
    assert steps({2: 1, 3: 1}, 10) == [(0, 3), (-1, 0)]


@pytest.mark.parametrize("together", [200, 100_000])
def test_trie_equals_plain_version(spark, monkeypatch, together):
    monkeypatch.setattr("loyaltylens.llm.conversation_trie.RANGE", 16)  # copies of one conversation fill many ranges
    draw = random.Random(7)
    conversations = {c: [(draw.choice(["user", "é"]), draw.choice(["a", "bb", "", "çç"])) for _ in range(draw.randint(0, 5))] for c in range(400)}
    conversations |= {c: [("user", "copy"), ("assistant", "copy é")] for c in range(1000, 1900)}
    conversations |= {c: [("user", str(t if t < 20 else c * t)) for t in range(25 + c % 7)] for c in range(2000, 2010)}
    rows = [(c, t if t else None, r or None, x or None, 1) for c, turns in conversations.items() for t, (r, x) in enumerate(turns)]
    draw.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth int").repartition(5)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = [tuple(-1 if v is None else v for v in r) for r in prefix_trie(turns, ids, together).collect()]
    assert sorted(found) == plain_trie(conversations)
    assert prefix_trie(turns.limit(0)).count() == 0
