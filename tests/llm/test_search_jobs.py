"""Lexical search, personal data and hard negatives, against brute-force versions.

All texts, names and numbers here are made up for the tests.
"""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from wardstat.llm import hard_negatives, lexical_search, personal_data

WORDS = "Ward nurse CHART fever pulse renal acute ünder señal Ünder blood tests after night x9 2024 daily stable".split()
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def prose(seed, n):
    rng = random.Random(seed)
    return rng.choice([" ", "-", "\n", "_"]).join(rng.choices(WORDS, weights=range(1, len(WORDS) + 1), k=n))


def plain_terms(text):
    return TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def plain_ranking(docs, items, k):
    counts = [(d, Counter(plain_terms(t))) for d, t in docs]
    with_terms = [c for _, c in counts if c]
    n, total = len(with_terms), sum(c.total() for c in with_terms)
    holding = Counter(t for c in with_terms for t in c)
    found = []
    for item, text in set(items):
        scores = []
        for doc, c in counts:
            size = 75 + 25 * c.total() * n // max(total, 1)
            weight = lambda t: math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1)))
            score = sum(weight(t) * (10**9 * c[t] // (1000 * c[t] + 12 * size)) for t in plain_terms(text))
            scores += [(-score, doc)] if score else []
        found += [(item, i + 1, doc, -score) for i, (score, doc) in enumerate(sorted(scores)[:k])]
    return sorted(found, key=str)


@pytest.mark.parametrize("blocks", [1, 3])
def test_ranking_equals_scoring_all_pairs(spark, monkeypatch, blocks):
    docs = [(i, prose(i, i % 37)) for i in range(700)] + [(700 + i, prose(5, 9)) for i in range(40)]
    docs += [(900, None), (901, "  ..\n"), (902, "x9 " * 9000), (3, prose(3, 3))]
    items = [(i, prose(i + 50, 1 + i % 9)) for i in range(40)] + [(0, None), (1, ""), (2, prose(52, 3)), (None, "fever"), (7, "pulse"), (8, "nowhere")]
    monkeypatch.setattr(lexical_search, "BLOCK_ITEMS", len(items) // blocks)
    monkeypatch.setattr(lexical_search, "PART_BYTES", 1000)
    table = spark.createDataFrame([(d, t, 1) for d, t in docs] + [(None, "fever fever", 1)], "doc_id long, text string, score int").repartition(5)
    queries = spark.createDataFrame([(i, t, 1) for i, t in items], "item_id long, text string, rank int")
    found = lexical_search.rank_documents(table, queries, 7)
    assert sorted(map(tuple, found.collect()), key=str) == plain_ranking(docs, items, 7)
    assert lexical_search.rank_documents(table.limit(0), queries).count() == 0
    assert lexical_search.rank_documents(table, queries.limit(0)).count() == 0


def luhn(digits):
    doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
    return sum(x - 9 * (x > 9) for x in doubled) % 10 == 0


def digits(text):
    return re.sub("[^0-9]", "", text)


PLAIN = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
}


def known(text):
    return [(m.start(), kind, m.end()) for kind, (p, valid) in PLAIN.items() for m in re.finditer(p, text or "") if valid(m[0])]


def test_known_forms_of_personal_data(spark):
    rng = random.Random(2)
    pieces = ["a.b@c.de", "@", ".", "a@b", "x_y%z@mail.example.com", "1.2.3.4", "256.1.1.1", "0010.2.3.4.5.6.7.8", "4111 1111-1111 1111", "4111111111111112",
              "+49 (30) 555-0199", "+1", "+(555", " ", " ", "é", "🙂", "-", "5", "555-1234", "_q@r.st", "\n"]
    texts = ["".join(rng.choices(pieces, k=rng.randint(1, 30))) for _ in range(600)]
    texts += [None, "", "7" * 30_000, "a" * 30_000, "1.2.3.4 a@b.cc " * 3000, "+1 555 555 0100 " * 40]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, known_spans int").repartition(4)
    found = {r["doc_id"]: [tuple(s) for s in r["known_spans"]] for r in personal_data.find_personal_data(docs).collect()}
    assert found == {i: known(t) for i, t in enumerate(texts)}
    assert personal_data.find_personal_data(docs.limit(0)).count() == 0


def test_numbers_found_by_what_precedes_known_ones(spark):
    rng = random.Random(3)
    texts = [f"Please call: +1 ({rng.randint(200, 900)}) 555-{rng.randint(1000, 9999)} after the meeting" for _ in range(30)]
    local = [f"Or call: 555-{rng.randint(1000, 9999)} about the {rng.randint(10**6, 10**7)} items" for _ in range(12)]
    copies = ["word ref 4111111111111111 here"] * 50 + ["word ref 1234567 here"]
    docs = spark.createDataFrame([(i % 90, t) for i, t in enumerate(texts + local * 2 + copies + [None])], "doc_id long, text string")
    spans = [(r["text"], [r["text"][s["start"] : s["end"]] for s in r["context_spans"]]) for r in personal_data.find_personal_data(docs).collect() if r["context_spans"]]
    assert sorted(spans) == sorted((t, [t[9:17]]) for t in local * 2)


def plain_negatives(rows, positives=5, negatives=10):
    rows = {i: (label, np.floor(256 * np.array(v, float)).astype(int)) for i, v, label in rows}
    found = []
    for anchor in (i for i in rows if i % 10 == 0):
        label, vector = rows[anchor]
        scored = sorted((-int(vector @ v), i, other) for i, (other, v) in rows.items() if i != anchor)
        for score, positive, _ in [s for s in scored if s[2] == label][:positives]:
            inside = [s for s in scored if s[2] != label and 30 * -score <= 100 * -s[0] <= 90 * -score]
            found += [(anchor, positive, k + 1, i, -score, -s) for k, (s, i, _) in enumerate(inside[:negatives])]
    return sorted(found)


@pytest.mark.parametrize("size", [1.0, 9000.0])
def test_hard_negatives_equal_all_pairs(spark, monkeypatch, size):
    monkeypatch.setattr(hard_negatives, "BLOCK_VALUES", 600)
    monkeypatch.setattr(hard_negatives, "ANCHORS", 30)
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(3, 12))
    labels = rng.integers(0, 4, 800)
    vectors = [(size * (centres[x % 3] + rng.normal(size=12))).tolist() for x in labels]
    vectors[100:160] = [vectors[100]] * 60
    rows = [(i, v, int(x)) for i, (v, x) in enumerate(zip(vectors, labels))]
    odd = [(5000, None, 1), (5010, [1.0] * 12, None), (5020, [1.0, None] * 6, 1), (5030, [float("nan")] * 12, 1), (5040, [float("inf")] * 12, 2), (None, [1.0] * 12, 1)]
    table = spark.createDataFrame([(*r, 0) for r in rows + odd + rows[:50]], "vec_id long, embedding array<double>, label int, score int").repartition(6)
    found = hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == plain_negatives(rows)
    assert hard_negatives.mine_hard_negatives(table.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_vectors_of_differing_length(spark):
    rows = [(0, [1.0, 1.0], 1), (1, [1.0], 1), (2, [0.5, 0.0, 9.0], 2), (3, [], 2)]
    found = hard_negatives.mine_hard_negatives(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int"), F.col("vec_id") == 0)
    assert [tuple(r) for r in found.collect()] == [(0, 1, 1, 2, 65536, 32768)]
