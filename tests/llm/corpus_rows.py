"""Small documents for the corpus tests: invented words, copies and odd rows."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = ["river", "stone", "Amber", "walks", "quiet", "lantern", "über", "niño", "seven", "harbour", "olive", "paper"]


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) + str(rng.randrange(30)) for _ in range(n))


def documents(spark, extra=()):
    """About sixty documents: plain ones, exact and near copies, and null, empty, blank and long texts."""
    rng = random.Random(4)
    texts = [sentence(rng, rng.randrange(1, 90)) for _ in range(36)]
    texts += [texts[3], texts[3] + " \n", texts[5].replace(" ", "\t"), texts[8].upper()]
    for base in (9, 10, 11):
        words = sentence(rng, 80).split()
        for _ in range(3):
            changed = list(words)
            changed[rng.randrange(80)] = "changed"
            texts.append(" ".join(changed))
    texts += [None, "", "  \n ", sentence(rng, 20_000), *extra]
    sources = ["a", "b", "c", None]
    rows = [(i * 3 + 1, text, "en", sources[i % 4], None) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def clashing(docs, *names):
    """The documents with more columns that are named like results and working columns."""
    for name in names:
        docs = docs.selectExpr("*", f"'own' AS {name}")
    return docs
