"""The corpus queries over whole tables, against plain versions that work on one text at a time."""

from collections import Counter

import pytest

from tests.llm import expected
from tidepool.llm import packing, queries
from tidepool.llm.common import read

BASE_RULE_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data_dir(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def docs(spark, data_dir):
    return [tuple(r) for r in read(spark, data_dir, "documents").select("doc_id", "text").orderBy("doc_id").collect()]


def returned(df, *columns):
    return Counter(map(tuple, df.select(*columns or df.columns).collect()))


def test_lines(spark, data_dir, docs):
    want = Counter((doc, n, dropped, expected.sha(text)) for doc, n, dropped, text in expected.line_dedup(docs))
    assert returned(queries.deduplicated_lines(spark, data_dir)) == want


def test_rule_counts(spark, data_dir, docs):
    got = queries.rule_verdicts(spark, data_dir)
    want = Counter()
    for doc, text in docs:
        counts = expected.text_counts(text)
        want[doc, *counts, counts[0] < 50 or 100 * counts[-1] > 50 * counts[0]] += 1
    assert returned(got, "doc_id", *BASE_RULE_COUNTS, "base_failed") == want
    assert got.filter("base_failed AND kept").isEmpty()


def test_benchmark_passages(spark, data_dir, docs):
    items = [tuple(r) for r in read(spark, data_dir, "benchmark").select("item_id", "text").collect()]
    want = Counter()
    for doc, n, hit, found in expected.contamination(docs, items):
        want[doc, n, hit, len(found), expected.sha(",".join(sorted(map(str, found)))), 0 < hit and n <= 20 * hit] += 1
    assert returned(queries.benchmark_overlap(spark, data_dir)) == want


def test_personal_data(spark, data_dir, docs):
    got = queries.personal_data_spans(spark, data_dir)
    want = Counter()
    for doc, text in docs:
        spans = expected.personal_data(text)
        kinds = Counter(kind for *_, kind in spans)
        listed = ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in spans)
        want[doc, *(kinds[kind] for kind in expected.PERSONAL), expected.sha(listed)] += 1
    assert returned(got, "doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256") == want


def test_token_ids(spark, data_dir, docs, tokenizer):
    files, pieces, start = Counter(), Counter(), 0
    for doc, text in docs:
        ids = expected.encoded(tokenizer, text)
        files[doc, start, len(ids) // 4, expected.crc(ids)] += 1
        start += len(ids) // 4
        for piece, at in enumerate(range(0, len(ids), 4 * packing.CAPACITY)):
            part = ids[at:at + 4 * packing.CAPACITY]
            pieces[doc, piece, at // 4, len(part) // 4, expected.crc(part)] += 1
    assert returned(queries.token_file_contents(spark, data_dir)) == files
    packed = queries.packed_sequences(spark, data_dir)
    assert returned(packed, "doc_id", "piece", "start", "length", "ids_crc32") == pieces


def test_duplicate_classes(spark, data_dir, docs):
    assert returned(queries.duplicate_classes(spark, data_dir)) == Counter(expected.duplicate_classes(docs).items())
