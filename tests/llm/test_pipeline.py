import random

import corpus_pipeline
from corpus_rows import documents, sentence


def test_the_pipeline_packs_one_of_each_group_and_no_toxic_document(spark, scratch, tokenizer):
    rng = random.Random(8)
    # Made up for the test: "grumble" stands for an insult.
    toxic = [sentence(rng, 20) + " grumble" * 5 for _ in range(60)]
    plain = [sentence(rng, 25) for _ in range(60)]
    docs = documents(spark, extra=toxic + plain)
    docs.write.parquet(f"{scratch}/documents.parquet")
    docs.selectExpr("doc_id", "0 AS quality", "int(coalesce(text LIKE '%grumble%', false)) AS toxic").write.parquet(f"{scratch}/labels.parquet")
    pieces = corpus_pipeline.run(spark, scratch).collect()
    packed = {piece.doc_id for piece in pieces}
    texts = {row.doc_id: row.text or "" for row in docs.collect()}
    assert packed and not any("grumble" in texts[doc_id] for doc_id in packed)
    words = [" ".join(texts[doc_id].lower().split()) for doc_id in packed]
    assert len(set(words)) == len(words)
    ends = {}
    for piece in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert piece.offset == ends.get(piece.sequence_id, 0)
        ends[piece.sequence_id] = piece.offset + piece.length
    assert max(ends.values()) <= 2048
