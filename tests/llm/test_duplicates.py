import hashlib
import re
from collections import defaultdict

import numpy as np
import pandas as pd
from corpus_rows import clashing, documents
from lendsight.llm import exact_duplicates, near_duplicates


def exact_groups(rows):
    groups = defaultdict(list)
    for row in rows:
        text = row.text or ""
        digest = hashlib.sha256(re.sub(r"[\x20\x09-\x0D]", "", text).encode()).hexdigest()
        groups[digest].append((-len(text), row.doc_id))
    return {doc_id: (min(group)[1], len(group), digest) for digest, group in groups.items() for _, doc_id in group}


def test_exact_duplicates_match_a_grouping_of_all_texts(spark):
    docs = documents(spark)
    want = exact_groups(docs.collect())
    for words in (64, exact_duplicates.MAX_FILTER_WORDS):
        got = exact_duplicates.mark_exact_duplicates(docs, max_filter_words=words).collect()
        assert {r.doc_id: (r.keep_id, r.group_size, r.text_sha256) for r in got} == want
        assert all(r.kept == (r.doc_id == r.keep_id) for r in got)


def test_a_full_filter_still_finds_only_true_duplicates(spark):
    docs = spark.range(3000).selectExpr("id AS doc_id", "concat('text ', id DIV 2 * (id % 3 DIV 2 + 1)) AS text")
    got = exact_duplicates.mark_exact_duplicates(docs, max_filter_words=1)
    want = exact_groups(docs.collect())
    assert {r.doc_id: (r.keep_id, r.group_size, r.text_sha256) for r in got.collect()} == want


def test_duplicate_operators_keep_columns_with_clashing_names_and_take_empty_tables(spark):
    docs = clashing(documents(spark), "kept", "digest", "key", "bits", "node", "component")
    for drop in (exact_duplicates.drop_exact_duplicates, near_duplicates.drop_near_duplicates):
        kept = drop(docs)
        assert kept.columns == docs.columns
        assert kept.where("kept = 'own' AND key = 'own'").count() == kept.count() < docs.count()
        assert drop(docs.limit(0)).count() == 0


def test_documents_that_were_loaded_twice_stay_once(spark):
    docs = documents(spark).where("doc_id < 130")
    nameless = spark.createDataFrame([(None, "a text without an id")] * 3, "doc_id long, text string")
    twice = docs.unionByName(docs).unionByName(nameless, allowMissingColumns=True)
    for drop in (exact_duplicates.drop_exact_duplicates, near_duplicates.drop_near_duplicates):
        want = [r.doc_id for r in drop(docs).collect()] + [None]
        assert sorted(r.doc_id or 0 for r in drop(twice).collect()) == sorted(i or 0 for i in want)


def brute_force_components(rows):
    sets = {}
    for row in rows:
        words = (row.text or "").encode().lower().split()
        n = min(5, len(words))
        sets[row.doc_id] = {b" ".join(words[i:i + n]) for i in range(len(words) - n + 1)} if words else set()
    component = {doc_id: doc_id for doc_id in sets}
    changed = True
    while changed:
        changed = False
        for a, left in sets.items():
            for b, right in sets.items():
                if left and component[a] < component[b] and 100 * len(left & right) >= 75 * len(left | right):
                    component[b] = component[a]
                    changed = True
    return {doc_id: (len(sets[doc_id]), component[doc_id]) for doc_id in sets}


def test_near_duplicates_match_a_comparison_of_all_pairs(spark):
    docs = documents(spark, extra=["one two", "ONE  two", "one two three"])
    got = near_duplicates.mark_near_duplicates(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == brute_force_components(docs.collect())
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_groups_in_which_few_members_are_alike_come_out_whole(spark, monkeypatch):
    # A chain: each text shares enough with the next one, but not with those after it.
    words = [f"w{i}" for i in range(400)]
    texts = [" ".join(words[i * 8:i * 8 + 100]) for i in range(30)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    monkeypatch.setattr(near_duplicates, "BLOCK", 4)
    got = near_duplicates.mark_near_duplicates(docs).collect()
    assert {r.component_id for r in got} == {0}


def test_a_pair_is_compared_in_the_first_bucket_that_it_shares():
    # Both sketches look alike in every band, but only bands 7 and 9 led to common buckets.
    apart, shared = np.arange(near_duplicates.BANDS), [7, 9]
    bands = [apart, np.where(np.isin(apart, shared), apart, -1 - apart)]
    found = []
    for band in shared:
        block = pd.DataFrame({
            "doc_id": [1, 2], "component": [1, 2], "asks": [True, False], "band": band, "bands": bands,
            "shingles": [np.arange(100), np.arange(5, 105)], "signature": bytes(near_duplicates.BINS)})
        found.append(near_duplicates._compare_block(block).values.tolist())
    assert found == [[[1, 2]], []]


def test_connected_components_of_a_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(5, 5)]
    got = near_duplicates.connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in got} == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 130)}}
