"""The corpus pipeline on small documents made up for this test."""

from __future__ import annotations

import os
import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdeghilmnorstu", k=rng.randint(2, 9))) for _ in range(words)) + "."


def test_stages_take_effect_and_every_token_is_packed(spark, scratch):
    from tokenizers import Tokenizer

    passage = _prose(50, 60)
    texts = {i: _prose(i, 150) for i in range(12)}
    texts |= {20: texts[3], 21: "# # # $$$ |||", 22: None, 23: "", 24: f"{_prose(24, 80)} {passage}", 25: f"{passage} {_prose(25, 80)}"}
    # An address made up for this test.
    texts[26] = f"{_prose(26, 80)} mail jo.bloggs91@mail.example.com now."
    rows = [(i, t, "en", "web", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{scratch}/documents.parquet")
    pieces = corpus_pipeline.run(spark, scratch).collect()
    ids = {}
    for piece in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        assert piece.start == len(ids.setdefault(piece.doc_id, []))
        ids[piece.doc_id] += piece.ids
        assert piece.length == len(piece.ids)
    assert set(ids) == {*range(12), 24, 25, 26}
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    assert all(found[-1] == tokenizer.token_to_id("<|endoftext|>") for found in ids.values())
    packed = {doc: tokenizer.decode(found[:-1]) for doc, found in ids.items()}
    assert all(packed[i] == texts[i] for i in range(12))
    assert passage in packed[24] and passage not in packed[25] and packed[25].split() == _prose(25, 80).split()
    assert "jo.bloggs91" not in packed[26] and "@mail.example.com now." in packed[26]


def test_an_empty_table(spark, scratch):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
