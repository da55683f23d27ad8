import random
import re
from collections import Counter, defaultdict

import pytest
from corpus_rows import clashing, documents

from lendsight.llm import phrases


def brute_force(rows, least, absorbed, top):
    totals, counts = Counter(), defaultdict(Counter)
    for row in rows:
        lang = "und" if row.lang is None else row.lang
        text = re.sub("[A-Z]", lambda m: m.group().lower(), row.text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for size in (1, 2, 3):
                counts[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, found in counts.items():
        frequent = {p: a for p, a in found.items() if len(p) > 1 and a >= least}
        scored = []
        for phrase, a in frequent.items():
            around = [b for p, b in frequent.items() if len(p) == 3 and len(phrase) == 2 and phrase in (p[:2], p[1:])]
            if any(100 * b >= absorbed * a for b in around):
                continue
            parts = [(found[phrase[:k]], found[phrase[k:]]) for k in range(1, len(phrase))]
            score, _, left, right = min((1_000_000 * a * a // (l * r), k, l, r) for k, (l, r) in enumerate(parts))
            scored.append((-score, -a, " ".join(phrase).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


@pytest.mark.parametrize("most_sent", [phrases.MOST_SENT, 0])
def test_phrases_equal_brute_force(spark, monkeypatch, most_sent):
    monkeypatch.setattr(phrases, "MOST_SENT", most_sent)
    monkeypatch.setattr(phrases, "OCCURRENCES_PER_BUCKET", 20_000)
    extra = ["New York city. new york CITY,\tnew  york city\nÉa b éa b;" * 20, "new york", "a a a a a a a a a a a a!", ". , ;"]
    rng = random.Random(8)
    extra += [" ".join(rng.choice(["of", "The", "grey", "sea", "wind,", "and"]) for _ in range(900)) for _ in range(3)]
    docs = clashing(documents(spark, extra), "piece", "position", "phrase", "words")
    docs = docs.withColumn("lang", phrases.F.expr("if(doc_id % 5 = 0, null, if(doc_id % 2 = 0, 'en', 'de'))"))
    got = phrases.mine_phrases(docs, least=6, top=300).collect()
    want = brute_force(docs.select("text", "lang").collect(), 6, 50, 300)
    assert len(want) > 100
    assert sorted(tuple(r) for r in got) == want


def test_scores_beyond_64_bits_are_exact(spark, monkeypatch):
    a, l, r = 9_876_543_210_123, 9_876_543_210_999, 98_765_432_109_997
    rows = [("en", ["x"], l), ("en", ["y"], r), ("en", ["x", "y"], a)]
    every = spark.createDataFrame(rows, "lang string, words array<string>, count long")
    totals = spark.createDataFrame([("en", 1 << 60)], "lang string, n long")
    monkeypatch.setattr(phrases, "frequent_phrases", lambda *args: (every, totals))
    assert phrases.mine_phrases(None).first().score == 1_000_000 * a * a // (l * r)


def test_no_texts_give_no_phrases(spark):
    assert phrases.mine_phrases(documents(spark).limit(0)).count() == 0
    assert phrases.mine_phrases(documents(spark).where("text is null")).count() == 0
