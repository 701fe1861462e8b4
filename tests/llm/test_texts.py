"""Text operators against brute-force versions, on small rows made up for these tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest

from conftest import data
from joinwright.llm import fingerprints, licenses, near_duplicates, packing, pseudonyms, quality, repeated_passages, sentencepiece

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, c0 int, doc string"


def _words(seed: int, count: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdeéß", k=rng.randint(2, 6))) for _ in range(count))


def _rows() -> list[tuple]:
    """Made-up texts: copies, edited copies, shared passages, nulls, repeats and a long one."""
    base, shared = _words(1, 120), _words(2, 30)
    texts = [
        base,
        base,
        base.replace(" ", "\n", 3) + " tail",
        f"{_words(3, 40)} {shared} {_words(4, 40)}",
        f"{shared}\n{_words(5, 25)}  {shared}",
        "",
        "   ",
        None,
        "one two",
        "same " * 50,
        _words(6, 9000),
        "漢字   x y 🎉",
    ]
    rows = [(i, t, 1, "x") for i, t in enumerate(texts)]
    return [*rows, rows[3], (None, shared, None, None), (3, "another text under a used id", 2, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(_rows(), SCHEMA).repartition(3).cache()


def _order(doc_id: int | None) -> int:
    return -(1 << 63) if doc_id is None else doc_id


def test_repeated_passages_match_brute_force(spark, docs):
    seen, want = set(), {}
    for doc, text in sorted({(_order(r[0]), r[1] or "") for r in _rows()}):
        words = WORD.findall(text)
        gone = [False] * len(words)
        for start in range(len(words) - 19):
            window = tuple(words[start : start + 20])
            if window in seen:
                gone[start : start + 20] = [True] * 20
            seen.add(window)
        kept = " ".join(w for w, g in zip(words, gone) if not g)
        want[doc, len(words), sum(gone), hashlib.sha256(kept.encode()).hexdigest()] = kept
    got = repeated_passages.passage_report(docs).collect()
    assert len(got) == docs.count()
    assert {(_order(r.doc_id), r.n_words, r.n_removed, r.kept_sha256) for r in got} == set(want)
    cut = repeated_passages.without_repeated_passages(docs)
    assert cut.columns == docs.columns and cut.count() == docs.count()
    assert {" ".join(WORD.findall(r.text or "")) for r in cut.collect()} == set(want.values())


def test_quality_counts_match_brute_force(docs):
    for row in quality.quality_report(docs).collect():
        texts = [r[1] or "" for r in _rows() if r[0] == row.doc_id]
        found = []
        for text in texts:
            words = WORD.findall(text)
            windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
            repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)} if len(words) < 1000 else set()
            lines = [line for line in text.split("\n") if WORD.search(line)]
            failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
            found.append((len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed))
        assert tuple(row[1:7]) in found
        assert not (row.base_failed and row.kept)


def test_rules_run_by_rejections_per_second_and_only_on_survivors(docs):
    seen = []

    def slow(texts):
        seen.append(len(texts))
        return np.zeros(len(texts), bool)

    rules = [quality.Rule("all", lambda texts: np.ones(len(texts), bool)), quality.Rule("slow", slow)]
    assert quality.first_rejection([b"a", b"b"], rules).tolist() == [0, 0] and not seen
    assert quality.ordered_rules(docs, rules=quality.RULES[::-1])[-1].name not in {"too_short", "repetitive"}


def test_packing_holds_every_token_once(docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokens = lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
    pieces = packing.packed_sequences(docs.repartition(1)).collect()
    crc32 = lambda ids: zlib.crc32(np.array(ids, "<u4").tobytes())
    assert all(len(p.ids) == p.length for p in pieces)
    digests = packing.packed_digests(docs.repartition(1)).collect()
    assert [(p.doc_id, p.sequence_id, p.offset, crc32(p.ids)) for p in pieces] == [(d.doc_id, d.sequence_id, d.offset, d.ids_crc32) for d in digests]
    found = {}
    for piece in sorted(pieces, key=lambda p: p.start):
        if piece.doc_id not in (None, 3):
            assert piece.start == len(found.setdefault(piece.doc_id, []))
            found[piece.doc_id] += piece.ids
    assert found == {r[0]: tokens(r[1]) for r in _rows() if r[0] not in (None, 3)}
    assert sum(p.length for p in pieces) == sum(len(tokens(r[1])) for r in _rows())
    filled = {}
    for piece in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert piece.offset == filled.get(piece.sequence_id, 0)
        filled[piece.sequence_id] = piece.offset + piece.length
    assert max(filled.values()) <= packing.CAPACITY
    assert len({(p.sequence_id, p.offset) for p in pieces}) == len(pieces)


def test_packing_knows_added_tokens(spark):
    from tokenizers import Tokenizer

    text = "A text ends with <|endoftext|> and <|endoftext|><|endoftext|>\n goes on <|endof"
    want = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).encode(text, add_special_tokens=False).ids
    row = packing.packed_sequences(spark.createDataFrame([(1, text)], "doc_id long, text string")).where("start = 0").first()
    assert want.count(50256) == 3 and row.ids[: len(want)] == want


def test_differencing_is_near_equal():
    sizes = np.random.default_rng(1).integers(1, 100, 400)
    window, sums = packing.differencing(sizes, 12)
    assert np.array_equal(np.bincount(window, weights=sizes, minlength=12), sums)
    assert sums.sum() == sizes.sum() and sums.max() - sums.min() <= 3


def test_near_duplicates_group_copies_and_edits(docs):
    groups = {(r.doc_id, bytes(r.digest)): r.group_id for r in near_duplicates.near_duplicate_groups(docs).collect()}
    of = {doc: group for (doc, _), group in groups.items() if doc != 3}
    assert of[0] == of[1] == of[2] == 0 and of[5] == of[7] == 5 and of[4] == 4 and of[10] == 10
    kept = near_duplicates.one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id not in (None, 3)) == [0, 4, 5, 6, 8, 9, 10, 11]


def test_near_duplicates_hold_a_large_family_together(spark):
    # Made-up copies of one text, each 0.83 like it and about 0.7 like each other.
    rng = random.Random(5)
    original = _words(40, 404).split()
    texts = [original]
    for _ in range(2000):
        at = rng.randrange(4, 366)
        texts.append([*original[:at], *(f"x{rng.getrandbits(40)}" for _ in range(33)), *original[at + 33 :]])
    rows = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    groups = near_duplicates.near_duplicate_groups(rows)
    assert groups.where("group_id = 0").count() >= 1995


def test_texts_of_a_block_are_linked_as_in_pairs():
    rng = random.Random(6)
    base = _words(41, 60).split()
    texts = [" ".join(base[: rng.randint(40, 60)] + base[: rng.randint(0, 12)]).encode() for _ in range(40)]
    weights = np.random.default_rng(1).uniform(0.9, 1, near_duplicates.FREQUENCY_CELLS).astype(np.float32)
    first = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if near_duplicates.weighted_jaccard(texts[a], texts[b], weights) >= 0.9:
                low, high = sorted((first[a], first[b]))
                first = [low if x == high else x for x in first]
    assert near_duplicates.first_linked(texts, weights, 0.9).tolist() == first and len(set(first)) > 1


def test_samples_collide_with_the_weighted_similarity():
    rng, rate = np.random.default_rng(0), []
    for _ in range(150):
        words = [b"%d" % i for i in rng.integers(0, 1 << 40, 200)]
        edited = [*words[:50], b"x", *words[51:120], b"y", *words[121:]]
        texts = [b" ".join(words), b" ".join(edited)]
        owner, shingle, count = near_duplicates._shingles(texts)
        keys = near_duplicates.band_keys(owner, shingle, count.astype(np.float32), 2)
        rate.append((keys[0] == keys[1]).mean())
    expected = near_duplicates.weighted_jaccard(*texts, np.ones(near_duplicates.FREQUENCY_CELLS)) ** near_duplicates.BAND_SAMPLES
    assert abs(np.mean(rate) - expected) < 0.05


def test_fingerprints_follow_edits(docs):
    rows = fingerprints.edit_report(docs).collect()
    assert len(rows) == docs.count()
    by_id = {r.doc_id: r for r in rows if r.doc_id != 3}
    assert by_id[0].fingerprint == by_id[1].fingerprint and by_id[0].near_next == 1.0
    following = {r[0]: r[1] or "" for r in _rows()}
    text = following[10]
    edited = text[: len(text) - len(text) // 4] + following[11][: len(text) // 4]
    assert by_id[10].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    assert all(0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1 for r in rows)


def _shared_spans(a: str, b: str) -> float:
    """The share of common spans by brute force, as sets of strings."""
    size = fingerprints.SPAN if min(len(a), len(b)) >= fingerprints.SHORT_TEXT else fingerprints.SHORT_SPAN
    left, right = ({t[i : i + size] for i in range(max(len(t) - size, 0) + 1)} for t in (a, b))
    return len(left & right) / len(left | right)


@pytest.mark.parametrize("length", [4, 60, 70, 100, 1500, 20000])
def test_likeness_is_near_the_share_of_common_spans(length):
    text = _words(31, length)[:length]
    mark = fingerprints.fingerprint(fingerprints.Prefixes(text))
    for kept in (1.0, 0.9, 0.75, 0.3):
        edited = text[: int(length * kept)] + _words(32, length)[: length // 10]
        other = fingerprints.fingerprint(fingerprints.Prefixes(edited))
        # Exact where a fingerprint holds all spans, else an estimate from 64 of them.
        assert abs(fingerprints.likeness(mark, other) - _shared_spans(text, edited)) < (0.01 if length < 60 else 0.2)


def test_common_extension():
    a, b = fingerprints.Prefixes("the quick brown fox"), fingerprints.Prefixes("a quick brown cat")
    assert fingerprints.common_extension(a, b, 4, 2) == len("quick brown ")
    assert a.span(4, 9) == b.span(2, 7) != b.span(3, 8)


def test_sentencepiece_ids_are_those_of_merging(docs):
    import sentencepiece as library

    model = library.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    want = {tuple(model.encode(r[1] or "")) for r in _rows()}
    rows = sentencepiece.encoded(docs)
    assert {tuple(r.ids) for r in rows.collect()} == want
    assert rows.where("not restored").count() == 0
    texts = {r.text for r in sentencepiece.decoded(rows).collect()}
    assert texts == {r[1] or "" for r in _rows()}


def test_license_notices(spark):
    # Notices in texts made up for this test, one of them changed slightly.
    rows = [(1, "intro\nReleased under the MIT License.\nend"), (1, "intro\nReleased under the MIT License.\nend"), (2, "THIS work is licensed under the GNU general public license, version 3!"), (3, None), (4, ""), (5, "All about licences.")]
    found = licenses.license_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.license) for r in found) == [(1, "MIT"), (1, "MIT"), (2, "GPL-3.0")]
    assert all(r.dice == 1.0 for r in found)


def _dice(a: str, b: str) -> float:
    left, right = (set(licenses.notice_bigrams(t)) for t in (a, b))
    return 2 * len(left & right) / (len(left) + len(right))


def test_licence_texts_are_found_wrapped_and_unwrapped(spark):
    import textwrap

    # Made up for the test: prose around real licence texts, some words of which are changed.
    rows, want = [], {}
    for name, parts in licenses.TEXTS:
        commented = "\n#\n".join(textwrap.indent(textwrap.fill(p, 60), "# ") for p in parts)
        forms = (" ".join(parts), "\n\n".join(parts), commented, "\n\n".join(textwrap.fill(p.replace("software", "library"), 72) for p in parts))
        for form in forms:
            want[len(rows)] = name
            rows.append((len(rows), f"{_words(41, 30)}.\n\n{form}\n\n{_words(42, 30)}"))
    rows.append((len(rows), "The software is provided to all persons.\nWarranties of any kind are limited to two years.\nSee the conditions."))
    found = licenses.license_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {doc for doc, name in want.items() if any(r.doc_id == doc and r.license == name for r in found)} == set(want)
    assert {r.doc_id for r in found} == set(want)
    templates = {"notice": [t for _, t in licenses.NOTICES], "text": [t for _, parts in licenses.TEXTS for t in (*parts, " ".join(parts))]}
    assert all(r.dice == pytest.approx(max(_dice(r.passage, t) for t in templates[r.kind])) for r in found)


def test_similar_passages_have_a_telling_word():
    templates = [licenses.notice_bigrams(text) for _, parts in licenses.TEXTS for text in (*parts, " ".join(parts))]
    telling = set(licenses.telling_words(templates, 0.8))
    for bigrams in templates:
        # A passage of nothing but the template's other bigrams is the closest one without such a word.
        rest = [b for b in bigrams if not telling & set(b.split())]
        assert 2 * len(rest) / (len(rest) + len(bigrams)) < 0.8


def test_license_scan_stays_in_spark_sql(spark):
    plan = licenses.license_notices(spark.read.parquet(data("sf0.001") + "/documents.parquet"))._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan and "Exchange" not in plan


def test_pseudonyms_keep_format_and_link_equal_values(spark):
    # Personal data made up for this test.
    text = "Card 4418452524842581, 31/12/1999, call +1 (784) 555-8120 or mail jo.91@mail.example.com from 12.197.240.125"
    rows = spark.createDataFrame([(1, text), (2, text), (3, None), (4, "")], "doc_id long, text string")
    done = {r.doc_id: r for r in pseudonyms.with_pseudonyms(rows, b"key", counted_as="n").collect()}
    assert done[1].text == done[2].text != text and done[1].n == 5 and done[3].text is None and done[4].text == ""
    assert pseudonyms.pseudonymised(done[1].text, b"key")[1] == 5
    assert not {"4418452524842581", "31/12/1999", "555-8120", "jo.91", "12.197.240.125"} & set(re.findall(r"[\w./-]+", done[1].text))
    assert pseudonyms.pseudonymised("4418452524842580 31/02/1999 300.1.1.1", b"key")[1] == 0


def test_pseudonyms_replace_numbers_outside_the_usual_plans():
    # Phone and card numbers made up for this test.
    values = ["+1 (017) 555-7713", "+1 (117) 555-7713", "+1 (217) 055-7713", "0418452524842589"]
    for value in values:
        new, count = pseudonyms.pseudonymised(f"reach {value} now", b"key")
        assert count == 1 and value not in new and re.sub(r"\d", "0", new) == re.sub(r"\d", "0", f"reach {value} now")
    many = [f"+1 ({area:03}) 555-7713" for area in range(1000)]
    assert len({pseudonyms.pseudonymised(value, b"key")[0] for value in many}) == len(many)


def test_feistel_permutes():
    for size in (1, 2, 10, 1000):
        assert sorted(pseudonyms.permute(i, size, b"key", "any") for i in range(size)) == list(range(size))


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    operators = (
        repeated_passages.passage_report,
        repeated_passages.without_repeated_passages,
        quality.quality_report,
        quality.good_documents,
        packing.packed_sequences,
        near_duplicates.one_of_each_group,
        fingerprints.edit_report,
        sentencepiece.encoded,
        licenses.license_notices,
        lambda docs: pseudonyms.with_pseudonyms(docs, b"key"),
    )
    assert [operator(empty).count() for operator in operators] == [0] * len(operators)
