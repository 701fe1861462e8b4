"""Values that once broke the corpus operators, made up for these tests."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np

from joinwright.llm import packing, pseudonyms, warc

KEY = b"key"


def _new(value: str, key: bytes = KEY) -> str:
    return pseudonyms.pseudonymised(f"on {value} it", key)[0][3:-3]


def test_every_date_has_one_pseudonym_in_all_formats():
    seen = set()
    for ordinal in range(dt.date(1990, 1, 1).toordinal(), dt.date(2012, 1, 1).toordinal()):
        day = dt.date.fromordinal(ordinal)
        new = dt.date.fromisoformat(_new(day.isoformat()))
        assert _new(f"{day:%d/%m/%Y}") == f"{new:%d/%m/%Y}" and _new(f"{day:%d.%m.%Y}") == f"{new:%d.%m.%Y}"
        if day.day > 12:
            assert _new(f"{day:%m/%d/%Y}") == f"{new:%m/%d/%Y}" and new.day > 12
        seen.add(new)
    assert len(seen) == ordinal + 1 - dt.date(1990, 1, 1).toordinal()


def test_phone_numbers_are_linked_however_they_are_written():
    digits = lambda text: "".join(c for c in text if c.isdigit())
    for ways in (["+44 20 7946 0958", "+442079460958", "+44 (20) 7946-0958"], ["+49 30 123456", "+4930123456"], ["+353 1 234 5678", "+35312345678"], ["+1 784 555 8120", "+17845558120"]):
        new = {digits(_new(way)) for way in ways}
        assert len(new) == 1 and new != {digits(ways[0])}
    assert digits(_new("+442079460958")).startswith("44") and digits(_new("+35312345678")).startswith("353")


def test_long_keys_and_a_column_of_the_same_name(spark):
    assert _new("1999-12-31", b"k" * 200) != _new("1999-12-31", b"k" * 201)
    rows = spark.createDataFrame([(7, "born 1999-12-31")], "n_replaced int, text string")
    done = pseudonyms.with_pseudonyms(rows, KEY, counted_as="n_replaced")
    assert done.columns == ["text", "n_replaced"] and done.first().n_replaced == 1


def test_a_line_break_in_an_address_stays_in_its_header(spark, scratch):
    rows = [(1, "http://a.example/\r\nWARC-Type: revisit\r\n\r\nx", "<p>"), (2, None, None)]
    warc.write_archive(spark.createDataFrame(rows, "page_id long, url string, html string"), f"{scratch}/archive", "2026-01-01T00:00:00Z")
    assert {(r.page_id, r.record_type) for r in warc.archive_index(spark, f"{scratch}/archive").collect()} == {(1, "response"), (2, "response")}
    head = warc.head_fields(warc.record_head(1, rows[0][1], "now", 3, "x", None))
    assert head["WARC-Type"] == "response" and head["WARC-Target-URI"].startswith("http://a.example/%0D%0AWARC-Type")


def test_an_empty_table_of_pages(spark, scratch):
    warc.write_archive(spark.createDataFrame([], "page_id long, url string, html string"), f"{scratch}/archive", "2026-01-01T00:00:00Z")
    assert warc.archive_index(spark, f"{scratch}/archive").count() == 0


def test_long_runs_of_blanks_are_packed_with_the_vocabulary_s_ids(spark):
    from tokenizers import Tokenizer

    text = "a <|endoftext|>" + " " * 1_000_000 + "b"
    want = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).encode(text, add_special_tokens=False).ids
    pieces = packing.packed_sequences(spark.createDataFrame([(1, text)], "doc_id long, text string")).orderBy("start").collect()
    assert np.array_equal(np.concatenate([p.ids for p in pieces]), [*want, packing.END_ID])
