"""Token alignment against a brute-force version, on small texts made up for these tests."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import pytest

from joinwright.llm import alignment

TEXTS = [
    "the quick brown fox jumps over the lazy dog, doesn't it?",
    "the quick brown fox\n\n  indented   code\tand tabs \n end  ",
    "<|endoftext|> and <s> are plain text here",
    "naïve café 漢字かな 🎉🎉 Übergrößenträger donaudampfschifffahrt",
    "a text with ▁ in it",
    " leading blank",
    "",
    None,
    "=" * 300 + "aaaaaaaaaaaaaaaaaaaaaaaaa",
    "漢字仮名交じり文" * 40,
    "the quick brown fox jumps over the lazy dog, doesn't it?",
]


@pytest.fixture(scope="module")
def pair():
    return alignment.load_pair()


def _brute_force(texts: list[str | None]) -> list[tuple]:
    """The report of each text, computed token by token over whole texts."""
    import sentencepiece
    from tokenizers import Tokenizer
    from tokenizers.pre_tokenizers import ByteLevel

    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    letters = sorted(ByteLevel.alphabet())
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in plain} | dict(zip((c for c in letters if ord(c) > 255), (b for b in range(256) if b not in plain)))
    found = []
    for text in texts:
        groups = []
        if text:
            a = tokenizer.encode(" " + text, add_special_tokens=False)
            a = [(i, bytes(byte_of[c] for c in t)) for i, t in zip(a.ids, a.tokens)]
            b = [(i, pieces.id_to_piece(i)) for i in pieces.encode(text)]
            b = [(i, bytes([int(t[3:5], 16)]) if pieces.is_byte(i) else t.replace("▁", " ").encode()) for i, t in b]
            if b"".join(t for _, t in a) == b"".join(t for _, t in b) == (" " + text).encode():
                ends = []
                for side in (a, b):
                    at, stops = 0, []
                    for _, t in side:
                        at += len(t)
                        stops.append(at)
                    ends.append(stops)
                start = 0
                for end in sorted(set(ends[0]) & set(ends[1])):
                    groups.append(tuple([i for (i, _), e in zip(side, stops) if start < e <= end] for side, stops in zip((a, b), ends)))
                    start = end
        found.append(groups)
    documents = Counter(link for groups in found for link in {(i, j) for a, b in groups for i in a for j in b})
    most = defaultdict(int)
    for (i, _), n in documents.items():
        most[i] = max(most[i], n)
    report = []
    for groups in found:
        links = [(i, j) for a, b in groups for i in a for j in b]
        shown = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        report.append((
            sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), len(links),
            sum(documents[link] == most[link[0]] for link in links), sum(documents[link] for link in links),
            hashlib.sha256(shown.encode()).hexdigest() if groups else "",
        ))
    return report


def test_report_matches_brute_force(spark, pair):
    want = _brute_force(TEXTS)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, links string").repartition(3)
    got = {r.doc_id: tuple(r)[1:] for r in alignment.alignment_report(docs, pair).collect()}
    assert got == dict(enumerate(want))
    assert got[4] == got[6] == got[7] == (0, 0, 0, 0, 0, 0, "") and got[0][4] > 0


@pytest.mark.parametrize("frequent", [0, 40, 1 << 21])
def test_rare_links_are_counted_by_a_join(spark, pair, frequent):
    docs = spark.createDataFrame([(f"id {i % 7}", t) for i, t in enumerate(TEXTS)], "name string, body string")
    aligned = alignment.aligned_documents(docs, pair, "name", "body")
    rows = alignment.with_link_counts(aligned, pair, frequent).collect()
    want = sorted((n_links, n_best, total) for _, _, _, n_links, n_best, total, _ in _brute_force(TEXTS))
    assert sorted((r.n_links, r.n_best, r.count_sum) for r in rows) == want


def test_words_are_aligned_again_when_the_store_is_full(pair, monkeypatch):
    monkeypatch.setattr(alignment, "KEPT_WORDS", 5)
    monkeypatch.setattr(alignment, "PRODUCT_CELLS", 3)
    words = alignment.Words(pair)
    first = alignment._aligned_slice(words, [t or "" for t in TEXTS])
    again = [alignment._aligned_slice(words, [t or ""]) for t in TEXTS]
    assert [x.to_pylist() for x in first] == [[column.to_pylist()[0] for column in texts] for texts in zip(*again)]


def test_product_of_sparse_matrices():
    rng = np.random.default_rng(3)
    a, b = rng.integers(0, 3, (9, 7)) * rng.integers(0, 2, (9, 7)), rng.integers(0, 3, (7, 11)) * rng.integers(0, 2, (7, 11))

    def rows(dense: np.ndarray) -> alignment.Rows:
        row, column = np.nonzero(dense)
        return alignment.Rows(np.r_[0, np.cumsum(np.count_nonzero(dense, axis=1))], column, dense[row, column])

    row, column, value = alignment.product(rows(a), rows(b))
    dense = np.zeros((9, 11), int)
    dense[row, column] = value
    assert np.array_equal(dense, a @ b) and len(row) == np.count_nonzero(a @ b)
    turned = alignment.transposed(rows(a), 7)
    assert np.array_equal(turned.bounds, rows(a.T).bounds) and np.array_equal(turned.columns, rows(a.T).columns)


def test_long_blank_runs_and_empty_tables(spark, pair):
    docs = spark.createDataFrame([(1, "a" + " " * 300_000 + "b"), (1, None)], "doc_id long, text string")
    rows = sorted(alignment.alignment_report(docs, pair).collect(), key=lambda r: r.n_a)
    assert rows[0].n_a == 0 and rows[1].n_groups > 1
    assert alignment.alignment_report(docs.limit(0), pair).count() == 0
