"""Texts and ids at which a careless search or number type would break; all values are made up for the test."""

from __future__ import annotations

import tempfile
import time

import pytest

from wager_risk.llm import decontamination, pseudonyms, repeats, warc
from wager_risk.sources.store import TableStore


@pytest.mark.parametrize("piece", ["<!-- a ", "<script> a ", "<p a ", "<title a ", "<title>a ", "</head <head>"])
def test_a_megabyte_of_marks_that_never_end(piece):
    began = time.process_time()
    page = piece * (1_000_000 // len(piece))
    response = {"record_id": "<urn:1>", "target_uri": None, "record_date": None, "payload_digest": None}
    assert len(list(warc.derive(response | {"block": b"HTTP/1.1 200 OK\r\n\r\n" + page.encode()}))) == 2
    assert time.process_time() - began < 5


def test_visible_text():
    page = "<HEAD><title> A &amp; b</title></head>x<!-- <p> --><SCRIPT>1 < 2</script >y<style>z<p>w<!--v"
    assert warc.plain_text(page) == "x yz\nw<!--v"


def test_long_hosts_and_dates(spark):
    texts = ["x@" + "a." * 20_000, "x@" + "a." * 20_000 + "com", "1/2/1999", "01/02/1999", "12/31/1999", "31/12/1999", "1999-12-31"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = [r.text for r in pseudonyms.replace_personal_values(frame, "k").orderBy("doc_id").collect()]
    assert got[0] == texts[0]
    month, day, year = got[2].split("/")
    assert got[3] == f"{int(month):02}/{int(day):02}/{year}" and got[2] == f"{int(month)}/{int(day)}/{year}"
    month, day, year = got[4].split("/")
    assert int(day) > 12 and got[5:] == [f"{day}/{month}/{year}", f"{year}-{month}-{day}"]


def test_repeats_with_large_ids(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    text = "a passage of more than fifty bytes that two documents share"
    frame = spark.createDataFrame([(3_000_000_000, text), (2_999_999_999, text + "!"), (-5_000_000_000, "other")], "doc_id long, text string")
    got = {r.doc_id: r.n_removed for r in repeats.remove_repeats(frame, store).collect()}
    assert got == {3_000_000_000: len(text), 2_999_999_999: 0, -5_000_000_000: 0}


def test_items_of_a_word_drop_nothing(spark):
    docs = spark.createDataFrame([(1, "yes it is"), (2, "no"), (3, "one two three four five six")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "Yes"), (2, "two three four five six")], "item_id long, text string")
    assert {r.item_id for r in decontamination.find_leaks(docs, items).collect()} == {1, 2}
    assert {r.doc_id for r in decontamination.drop_leaks(docs, items).collect()} == {1, 2}
    assert {r.doc_id for r in decontamination.drop_leaks(docs, items, short_items=True).collect()} == {2}
