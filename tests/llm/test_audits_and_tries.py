"""The filter audit, the conversation trie and whole-document packing equal plain versions of themselves."""

import hashlib
import os
import random
import re
from itertools import permutations, product

import numpy as np
import pytest
from tokenizers import Tokenizer

from ledgerflow.llm import bin_completion, conversation_tries, filter_audit

TURNS = "conv_id long, turn int, role string, text string, depth string"


def plain_trie(conversations):
    """Every beginning by its turns, with members, children, leaves, saved characters and who ends there."""
    nodes = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            nodes.setdefault(turns[:depth], []).append(conv_id)
    out = {}
    for key, members in nodes.items():
        below = [k for k in nodes if k[: len(key)] == key]
        children = {k: sum(len(o) == len(k) + 1 and o[: len(k)] == k for o in nodes) for k in below}
        saved = sum((len(nodes[k]) - 1) * len(k[-1][1]) for k in below if k)
        ends = sorted(m for m in members if len(conversations[m]) == len(key))
        parent = min(nodes[key[:-1]]) if key else None
        out[min(members), len(key)] = (parent, len(members), children[key], sum(c == 0 for c in children.values()), saved, ends)
    return out


def test_trie_of_conversations(spark):
    # Made-up turns of few different texts, so that many conversations begin alike.
    rng = random.Random(4)
    rows, ordered = [], {}
    for conv_id in range(60):
        turns = [(None if i == 0 and conv_id % 7 == 0 else i, rng.choice([None, "user"]), rng.choice([None, "", "é", "bb"])) for i in range(rng.randint(0, 5))]
        ordered[conv_id] = tuple((role or "", text or "") for _, role, text in turns)
        rows += [(conv_id, *turn, "x") for turn in turns]
    rows += [(60, i % 40, "user", "long", "x") for i in range(400)]
    ordered[60] = (("user", "long"),) * 400
    rng.shuffle(rows)
    turns = conversation_tries.digest_turns(spark.createDataFrame(rows, TURNS).repartition(5))
    ids = spark.createDataFrame([(i,) for i in range(61)], "conv_id long")
    nodes, ends = conversation_tries.prefix_trie(turns, ids)
    digests = {(r.conv_id, r.depth): r.ends_sha256 for r in conversation_tries.digest_members(ends).collect()}
    members = {}
    for r in ends.collect():
        members.setdefault((r.conv_id, r.depth), []).append(r.member)
    found = {
        (r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens, sorted(members.get((r.conv_id, r.depth), [])))
        for r in nodes.collect()
    }
    assert found == plain_trie(ordered)
    assert digests == {k: hashlib.sha256(",".join(map(str, sorted(m))).encode()).hexdigest() for k, m in members.items()}


def test_trie_without_ids_or_conversations(spark):
    turns = spark.createDataFrame([(None, 1, "user", "a", "x"), (3, 1, "user", "a", "x"), (3, 1, "user", "a", "x")], TURNS)
    nodes, ends = conversation_tries.prefix_trie(conversation_tries.digest_turns(turns))
    assert sorted((r.depth, r.conv_id, r.n_convs, r.saved_tokens) for r in nodes.collect()) == [(0, 3, 2, 1), (1, 3, 2, 1), (2, 3, 1, 0)]
    assert sorted((r.depth, str(r.member)) for r in ends.collect()) == [(1, "None"), (2, "3")]
    nodes, ends = conversation_tries.prefix_trie(conversation_tries.digest_turns(turns.limit(0)))
    assert nodes.count() == ends.count() == 0
    assert conversation_tries.digest_members(ends).count() == 0


DOCUMENTS = "doc_id long, text string, source string, fails int"


@pytest.fixture(scope="module")
def judged_documents():
    rng = random.Random(6)
    words = [f"w{i}" for i in range(150)]
    texts = [None, "", " ", "word " * 60, "LOUD TEXT " * 40, "tag #1 " + " ".join(words), " ".join(words), "\x85".join(words), "É" * 3000]
    rows = [(i, rng.choice(texts), rng.choice([None, "", "a", "b"])) for i in range(300)] + [(None, " ".join(words), "a")] * 2
    labels = [(i, rng.choice([None, 0, 1]), rng.choice([None, 0, 1])) for i in range(0, 400, 3)]
    return rows, labels


def plain_failures(rows):
    out, seen = [], set()
    for doc_id, text, source in sorted(rows, key=lambda r: (r[0] is None, r[0] or 0)):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {
            "A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": re.search(r"[#$%&*|]", text), "E": doc_id is not None and text in seen,
        }
        seen.add(text)
        out.append((doc_id, source or "", {name for name, fail in fails.items() if fail}))
    return out


def test_filter_audit(spark, judged_documents, monkeypatch):
    monkeypatch.setattr(filter_audit, "COPIES_TOGETHER", 7)
    rows, labels = judged_documents
    documents = spark.createDataFrame([(*r, 1) for r in rows], DOCUMENTS).repartition(4)
    out = filter_audit.audit_filters(documents, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()
    found = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in out}
    good, toxic = ({i for i, *marks in labels if marks[k] == 1} for k in (0, 1))
    failures = plain_failures(rows)
    orders = ["".join(o) for o in permutations("ABCDE")]
    assert len(out) == len(found) == 3 * len(orders) * 5
    for part in ("", "a", "b"):
        own = [(doc_id, fails) for doc_id, source, fails in failures if source == part]
        expected, shapley = {}, dict.fromkeys("ABCDE", 0)
        for order in orders:
            left = own
            for step, name in enumerate(order, 1):
                gone, left = [d for d in left if name in d[1]], [d for d in left if name not in d[1]]
                failing = sum(name in f for _, f in own)
                shapley[name] += len(gone)
                expected[order, step] = (
                    len(left), len(gone), failing - len(gone), sum(f == {name} for _, f in own),
                    sum(i in good for i, _ in gone), sum(i in toxic for i, _ in gone),
                )
        assert all(found[part, order, step] == (*row, shapley[order[step - 1]]) for (order, step), row in expected.items())


def test_filter_audit_of_nothing_and_of_repeated_rows(spark):
    labels = spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int")
    rows = spark.createDataFrame([(1, "a", "x", 0), (1, "a", "x", 0)], DOCUMENTS)
    assert filter_audit.audit_filters(rows.limit(0), labels).count() == 0
    counts = filter_audit.failure_counts(rows, labels).collect()
    assert [tuple(r) for r in counts] == [("x", 1, 1, 1, 0)]


def test_best_plans_of_few_lengths():
    """The search finds the fewest windows where trying every way to share them out does too."""
    rng = random.Random(8)

    def fits(lengths, windows):
        for places in product(range(windows), repeat=len(lengths)):
            if all(sum(n for n, p in zip(lengths, places) if p == w) <= 20 for w in range(windows)):
                return True
        return False

    for _ in range(40):
        lengths = [rng.randint(3, 14) for _ in range(7)]
        counts = np.bincount(lengths, minlength=21)
        plan = bin_completion.plan_windows(counts, 20)
        n = sum(times for _, times in plan)
        assert all(sum(filling) <= 20 for filling, _ in plan)
        assert sorted(x for filling, times in plan for x in filling * times) == sorted(lengths)
        assert bin_completion.fewest_windows(counts, 20) <= n
        assert not fits(lengths, n - 1)


def test_whole_documents_in_windows(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rng = random.Random(9)
    texts = [None, "", "word " * 500, "word " * 63, "word " * 64, *("a b, c. " * rng.randint(0, 12) for _ in range(400)), *["copy of it "] * 200]
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(None, "no id", "x")] * 2, "doc_id long, text string, length string")
    out = bin_completion.pack_whole(rows.repartition(4), path, window=64).collect()
    expected = [[*e.ids, 0] for e in Tokenizer.from_file(path).encode_batch([t or "" for t in texts], add_special_tokens=False)]
    found, windows = {}, {}
    for r in out:
        found.setdefault(r.doc_id, []).append((r.piece, r.start, r.length, np.frombuffer(r.ids, "<u4").tolist()))
        windows.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert len(found.pop(None)) == 2
    for doc_id, pieces in found.items():
        ids = expected[doc_id]
        pieces.sort()
        assert [x for *_, part in pieces for x in part] == ids
        assert [p[:3] for p in pieces] == [(i, sum(p[2] for p in pieces[:i]), len(p[3])) for i, p in enumerate(pieces)]
        assert len(pieces) == -(-len(ids) // 64) and all(p[2] == 64 for p in pieces[1:])
    for pieces in windows.values():
        pieces.sort()
        assert [o for o, _ in pieces] == np.cumsum([0, *(n for _, n in pieces)])[:-1].tolist() and sum(n for _, n in pieces) <= 64
    assert len(windows) <= 1.02 * sum(r.length for r in out) / 64 + 1
    assert bin_completion.pack_whole(rows.limit(0), path).count() == 0
