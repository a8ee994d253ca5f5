"""Text operators against plain Python, on small made-up texts with odd rows among them."""

import itertools
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from ledgerflow.llm import near_duplicates, repeated_phrases, repetition, top_k, toxicity, url_filter
from ledgerflow.llm.words import sliced, split_words

WORD = re.compile("[^\x20\x09-\x0d]+")
ODD = [None, "", " \n\t ", "one", "É é  x", "a " * 5000]


def made_up_texts(seed=3, count=60):
    """Random words, with copies, near copies and shared passages."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(5, 150))) for _ in range(count)]
    passage = " ".join(rng.choices(vocabulary, k=20))
    texts += [f"{texts[i]}\n{passage}  {texts[i + 1]}" for i in range(0, 10, 2)]
    for text in texts[:8]:
        words = text.split()
        words[len(words) // 2] = "changed"
        texts += [" ".join(words), text]
    return ODD + texts


def frame(spark, texts, **extra):
    rows = [(i, t, "x", i) for i, t in enumerate(texts)] + [(None, texts[-1], None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, score string, n_removed long")


def resident_mb():
    with open("/proc/self/statm") as file:
        return int(file.read().split()[1]) * os.sysconf("SC_PAGE_SIZE") >> 20


def test_memory_is_given_back_after_each_slice():
    texts = pa.array([" ".join(str(i * j) for j in range(2000)) for i in range(1000)])
    pool = pa.default_memory_pool()
    pool.release_unused()
    for part in sliced([pa.record_batch([texts], ["text"])], size=3 << 20):
        split_words(part.column("text"))
    held = resident_mb()
    pool.release_unused()
    assert held - resident_mb() < 8


def test_repeated_passages(spark):
    texts = made_up_texts()
    docs = [WORD.findall(t or "") for t in [*texts, texts[-1]]]
    window = 12
    seen = Counter(tuple(d[i : i + window]) for d in docs for i in range(len(d) - window + 1))
    expected = []
    for i, words in enumerate(docs):
        gone = {j + k for j in range(len(words) - window + 1) if seen[tuple(words[j : j + window])] > 1 for k in range(window)}
        expected.append((i if i < len(texts) else -1, len(words), len(gone), " ".join(w for j, w in enumerate(words) if j not in gone)))
    out = repeated_phrases.remove_repeated_passages(frame(spark, texts), window).collect()
    got = [(-1 if r.document.doc_id is None else r.document.doc_id, r.n_words, r.n_removed, r.text) for r in out]
    assert sorted(got) == sorted(expected)
    kept = repeated_phrases.remove_repeated_passages(frame(spark, texts), window, keep_unchanged=True)
    assert all(r.text == (texts[r.document.doc_id] or "") for r in kept.collect() if r.document.doc_id is not None and not r.n_removed)


def test_near_duplicates(spark):
    texts = made_up_texts()
    sets = []
    for text in texts:
        words = WORD.findall((text or "").lower())
        sets.append({tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set())
    group = list(range(len(texts)))
    for a, b in itertools.combinations(group, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    found = near_duplicates.find_near_duplicates(frame(spark, texts), 3, 0.85).where("doc_id is not null").collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {
        i: (len(sets[i]), group[i], group[i] == i) for i in range(len(texts))
    }


def test_one_of_repeated_rows_is_left(spark):
    texts = [" ".join(f"{name}{i}" for i in range(50)) for name in "abcd"]
    rows = [(1, texts[0]), (1, texts[0]), (None, texts[1]), (None, texts[1]), (2, texts[2]), (None, texts[2]), (3, texts[3]), (4, ""), (5, ""), (5, "")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    left = near_duplicates.drop_near_duplicates(documents)
    assert left.columns == documents.columns
    expected = {(1, texts[0]), (None, texts[1]), (2, texts[2]), (3, texts[3]), (4, ""), (5, "")}
    assert Counter(map(tuple, left.collect())) == Counter(expected)
    cut = repeated_phrases.remove_repeated_passages(left, keep_unchanged=True).collect()
    assert Counter(r.text for r in cut) == Counter(text for _, text in expected)


def test_repetition_figures(spark):
    texts = [*made_up_texts(), "same line\nsame line\n\nother", " ".join(map(str, range(40))) + " x " + " ".join(map(str, range(40)))]
    for row in repetition.judge_repetition(frame(spark, texts)).where("doc_id is not null").collect():
        text = texts[row.doc_id] or ""
        words = WORD.findall(text)
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        seen = Counter(windows)
        inside = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(8)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(inside))
        assert row.n_dup_lines == len(lines) - len(set(lines))
        assert row.base_failed == (len(words) < 20 or 100 * len(inside) > 30 * len(words))


def test_long_passage_in_long_text(spark):
    words = [f"w{i}" for i in range(10_000)]
    passage = words[1000:2400]
    texts = [" ".join(words), " ".join(words[:8600] + passage), " ".join(words + passage[:100]), " ".join(words + passage[:101])]
    rows = repetition.judge_repetition(frame(spark, texts)).where("doc_id is not null").orderBy("doc_id").collect()
    assert [r.longest_repeat for r in rows] == [0, 1400, 100, 101]
    assert not any(r.base_failed for r in rows)
    assert [r.kept for r in rows] == [True, False, True, False]


@pytest.mark.parametrize("spread", [1, 40])
def test_top_k(spark, spread):
    rng = np.random.default_rng(spread)
    vectors = rng.integers(-50, 50, (300, 8)) * rng.integers(1, spread + 1, (300, 1))
    vectors[20:60] = vectors[19]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(None, [1] * 8), (900, None), (901, [None] * 8), (902, [1, 2])]
    data = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    got = [tuple(r) for r in top_k.search(data, data.vec_id % 50 == 0, 5).collect()]
    expected = []
    for q in range(0, 300, 50):
        scores = vectors @ vectors[q]
        best = [i for i in np.lexsort((np.arange(300), -scores)) if i != q][:5]
        expected += [(q, n + 1, int(i), int(scores[i])) for n, i in enumerate(best)]
    assert sorted(got) == sorted(expected)


def test_url_rules(spark):
    rules = spark.createDataFrame(
        [("com/", "allow"), ("a.com/x/", "block"), ("a.com/x/y", "allow"), ("org/", None), (None, "block")], "rule string, verdict string"
    )
    urls = {
        "http://B.a.COM/x/z?q=/": ("b.a.com", "/x/z", "a.com/x/", "block"),
        "https://a.com/x/y#f": ("a.com", "/x/y", "a.com/x/y", "allow"),
        "https://a.com/x/yes/": ("a.com", "/x/yes/", "a.com/x/y", "allow"),
        "https://a.com/x/" + "b/" * 20_000: ("a.com", "/x/" + "b/" * 20_000, "a.com/x/", "block"),
        "http://ba.com/x/": ("ba.com", "/x/", "com/", "allow"),
        "http://a.com": ("a.com", "", None, "other"),
        "http://a.org/": ("a.org", "/", None, "other"),
        "a.com/x/": ("", "", None, "other"),
        "": ("", "", None, "other"),
        None: ("", "", None, "other"),
    }
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)] * 2, "page_id long, url string, host string")
    got = sorted(tuple(r) for r in url_filter.judge_urls(pages, rules, "other").collect())
    assert got == sorted((i, *row) for i, row in enumerate(urls.values()) for _ in range(2))


def test_toxicity_is_learned(spark):
    rng = random.Random(5)
    vocabulary = [f"word{i}" for i in range(200)]
    texts, labels = [None, ""], []
    for i in range(2, 400):
        words = rng.choices(vocabulary, k=rng.randint(10, 80))
        toxic = int(rng.random() < 0.3)
        if toxic:
            words[rng.randrange(len(words))] = rng.choice(["nastyword", "foulterm"])  # stand-ins for insults
        texts.append(" ".join(words))
        labels.append((i, toxic))
    documents = frame(spark, texts)
    known = spark.createDataFrame([x for x in labels if x[0] % 4] + [(None, 1), (5000, 0), (1, None)], "doc_id long, toxic int")
    scored = toxicity.score(documents, toxicity.fit(documents, known))
    assert scored.columns == ["doc_id", "text", "n_removed", "score"]
    scores = {r.doc_id: r.score for r in scored.collect()}
    held = [(scores[i], toxic) for i, toxic in labels if i % 4 == 0]
    assert np.mean([(s >= 0.7) == bool(t) for s, t in held]) > 0.95
    assert all(0 <= s <= 1 for s in scores.values())
    nothing = toxicity.score(documents, toxicity.fit(documents, known.where("false")))
    assert {r.score for r in nothing.collect()} == {0.5}


def test_toxic_words_outside_the_sample(spark):
    rng = random.Random(6)
    texts = [" ".join(rng.choices([f"word{i}" for i in range(200)], k=30)) for _ in range(600)]
    for i in range(0, 600, 2):
        texts[i] += f" {i // 2 % 30:02d}nasty"  # made-up stand-ins for insults, each in ten texts
    documents = frame(spark, texts)
    known = spark.createDataFrame([(i, int(i % 2 == 0)) for i in range(600)], "doc_id long, toxic int")
    model = toxicity.fit(documents, known, sample=10)
    scores = model.scores(pa.array([f"word1 word2 word3 {i:02d}nasty word4" for i in range(30)]))
    assert min(scores) > 0.5 > max(model.scores(pa.array(["word1 word2 word3 word4", "word9 word8 word7"])))


def test_pairs_are_smoothed_by_all_pairs(spark):
    rng = random.Random(7)
    texts = [" ".join(rng.choices([f"w{i}" for i in range(12)] + [f"rare{i}" for i in range(300)], [20] * 12 + [1] * 300, k=40)) for _ in range(40)]
    known = spark.createDataFrame([(i, i % 2) for i in range(40)], "doc_id long, toxic int")
    model = toxicity.fit(frame(spark, texts), known)
    pairs = [Counter(p for t in texts[c::2] for p in zip(["", *t.split()], t.split())) for c in (0, 1)]
    contexts = Counter(word for _, word in pairs[0] | pairs[1])
    stems, by_stem = Counter(), [Counter(), Counter()]
    for word, n in contexts.items():
        stems[word[:5]] += n
    words = [Counter(), Counter()]
    for c in (0, 1):
        for (_, word), n in pairs[c].items():
            words[c][word] += n
            by_stem[c][word[:5]] += n

    def chance(c, before, word):
        total, stem = sum(words[c].values()), word[:5]
        low = (max(by_stem[c][stem] - 0.75, 0) + 0.75 * len(by_stem[c]) * stems[stem] / sum(stems.values())) / total
        low = (max(words[c][word] - 0.75, 0) + 0.75 * len(words[c]) * low * contexts[word] / stems[stem]) / total
        after = [n for (b, _), n in pairs[c].items() if b == before]
        return (max(pairs[c][before, word] - 0.75, 0) + 0.75 * len(after) * low) / sum(after) if after else low

    often = [(b, w) for (b, w), n in (pairs[0] + pairs[1]).items() if b and n >= toxicity.LEAST_PAIR]
    ratios = model.ratios(split_words(pa.array([" ".join(p) for p in often])))[1::2]
    assert len(often) > 50
    assert ratios == pytest.approx([np.log(chance(1, *p) / chance(0, *p)) for p in often])


def test_toxicity_model_is_bounded(spark):
    texts = [f"word{i % 50} word{i % 7} " + "nastyword " * (i % 2) + f"word{i % 11}" for i in range(200)]  # a stand-in for an insult
    known = spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id long, toxic int")
    model = toxicity.fit(frame(spark, texts), known, most=20)
    assert 0 < sum(len(keys) for keys, _ in (model.stems, model.words, model.pairs)) <= 20
    toxic, ordinary = model.scores(pa.array(["word1 nastyword word2", "word1 word2"]))
    assert toxic > 0.5 > ordinary


def test_expressions_without_room_count_too(spark):
    rng = random.Random(8)
    texts = [" ".join(rng.choices([f"{i}word" for i in range(60)], k=30)) + " nastyword" * (i % 2) for i in range(80)]  # a stand-in for an insult
    documents = frame(spark, [*texts, None, ""])
    known = spark.createDataFrame([(i, i % 2) for i in range(80)], "doc_id long, toxic int")
    whole, *small = (toxicity.score(documents, toxicity.fit(documents, known, most=most)).select("doc_id", "score").collect() for most in (10**6, 40, 0))
    for scored in small:
        assert dict(scored) == pytest.approx(dict(whole), abs=1e-5) and len(scored) == len(whole)


def test_two_toxic_labels_are_enough(spark):
    texts = [f"word{i % 5} word{i % 7} word{i % 3}" + " nastyword" * (i % 20 == 0) for i in range(120)]  # a stand-in for an insult
    documents = frame(spark, texts)
    for first in (0, 40, 80):
        toxic = (first, first + 20)
        known = spark.createDataFrame([(i, int(i in toxic)) for i in range(120) if i % 20 or i in toxic], "doc_id long, toxic int")
        insult, ordinary = toxicity.fit(documents, known).scores(pa.array(["word1 nastyword", "word1 word2"]))
        assert insult > 0.5 and insult > ordinary


def test_empty_tables(spark):
    empty = frame(spark, [""]).where("false")
    assert repeated_phrases.remove_repeated_passages(empty).count() == 0
    assert near_duplicates.find_near_duplicates(empty).count() == 0
    assert repetition.judge_repetition(empty).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, vector array<long>")
    assert top_k.search(vectors, vectors.vec_id == 0).count() == 0
