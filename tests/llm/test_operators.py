"""Every corpus operator against a plain version of it, on rows with nulls, repeats and long texts."""

import itertools
import math
import os
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm import expected
from tests.llm.conftest import LONG, PASSAGE, TEXTS
from tidepool.llm import (chat, decontamination, line_dedup, near_duplicates, packing, pii,
                          quality_classifier, quality_rules, token_files, tokens, url_filter)
from tidepool.llm.common import running_total

EVERY = [*TEXTS, TEXTS[0]]


def rows(df, *columns):
    return Counter(map(str, df.select(*columns).collect()))


def counted(df, *columns):
    return Counter(tuple(r) for r in df.select(*columns).collect())


def test_running_total_over_many_blocks(spark):
    for n in (0, 1, 3, 4, 9):
        got = spark.range(1).select(running_total(F.array(*map(F.lit, range(n))).cast("array<int>"), 4)).first()[0]
        assert got == list(itertools.accumulate(range(n)))


def test_repeated_lines(documents):
    got = line_dedup.drop_repeated_lines(documents)
    assert got.columns == [*documents.columns, "n_lines", "n_dropped"]
    # A row without an id sorts after all others.
    want = expected.line_dedup([(2**63 if i is None else i, t) for i, t in EVERY])
    assert counted(got, "doc_id", "n_lines", "n_dropped", "text") == Counter(
        (None if i == 2**63 else i, *rest) for i, *rest in want)
    assert line_dedup.drop_repeated_lines(documents.limit(0)).count() == 0


def test_lines_found_in_several_documents(documents):
    got = line_dedup.drop_repeated_lines(documents, min_documents=4)
    assert got.agg(F.sum("n_dropped")).first()[0] == 0


def test_quality_rules(documents):
    got = quality_rules.judge_by_rules(documents)
    assert set(documents.columns) <= set(got.columns)
    columns = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert counted(got, "text", *columns) == Counter((t, *expected.text_counts(t)) for _, t in EVERY)
    kept = {r.doc_id for r in got.filter("kept").collect()}
    assert 15 not in kept and 16 not in kept and 3 not in kept
    assert quality_rules.judge_by_rules(documents.limit(0)).count() == 0


def test_rules_run_by_rejections_per_cost(documents):
    def slow(t):
        sum(range(20_000))
        return True

    rules = {"slow": slow, "never": lambda t: False, "quick": lambda t: True}
    assert quality_rules.rule_order(documents, rules, lambda t: False) == ["quick", "slow", "never"]
    # What the base test has counted costs a rule nothing more.
    rules = {"repeats": lambda t: t.n_repeat_words >= 0, "letters": lambda t: t.letter_words >= 0}
    assert quality_rules.rule_order(documents, rules, lambda t: t.n_repeat_words < 0)[0] == "repeats"


def test_contamination(spark, documents):
    items = [(1, PASSAGE), (2, "first  LINE"), (3, None), (4, "..."), (1, PASSAGE), (None, "another page"),
             (5, " ".join(f"wort{i % 997} und{i % 13}" for i in range(4000, 4020)))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = decontamination.find_contamination(documents, benchmark)
    want = expected.contamination(EVERY, [(0 if i is None else i, t) for i, t in items])
    assert counted(got.withColumn("items", F.concat_ws(",", F.col("items").cast("array<string>"))),
                   "doc_id", "n_words", "n_hit", "items", "contaminated") == Counter(
        (d, n, h, ",".join(str(i) for i in found if i), h > 0 and 20 * h >= n) for d, n, h, found in want)
    clean = decontamination.find_contamination(documents, benchmark.limit(0))
    assert clean.filter("contaminated or n_hit > 0").count() == 0


def test_contamination_without_broadcast(spark, documents, monkeypatch):
    items = [(1, PASSAGE), (2, "first line"), (3, " ".join(f"wort{i % 997} und{i % 13}" for i in range(4000, 4020)))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    columns = "doc_id", "n_words", "n_hit", "cast(items as string)", "contaminated"
    sent = rows(decontamination.find_contamination(documents, benchmark).selectExpr(*columns), "*")
    monkeypatch.setattr(decontamination, "BROADCAST_CHARACTERS", 0)
    found = decontamination.find_contamination(documents, benchmark)
    assert rows(found.selectExpr(*columns), "*") == sent
    got = found.filter("contaminated").collect()
    assert {(r.doc_id, *r["items"]) for r in got} == {(10, 1), (1, 2)}


def test_contamination_is_joined_without_texts(spark, documents):
    def joined(plan):
        below = plan.children()
        found = [x for i in range(below.size()) for x in joined(below.apply(i))]
        return [*found, plan.output().mkString(" ")] if plan.nodeName() == "Join" else found

    benchmark = spark.createDataFrame([(1, PASSAGE)], "item_id long, text string")
    found = decontamination.find_contamination(documents, benchmark).select("doc_id", "n_words", "n_hit", "items")
    last = joined(found._jdf.queryExecution().optimizedPlan())[-1]
    assert "__found#" in last and "text#" not in last


def test_personal_data(documents):
    got = pii.find_personal_data(documents).collect()
    base = {k.name for k in pii.BASE_KINDS}
    for r in got:
        assert [(s.start, s.end, s.kind) for s in r.spans if s.kind in base] == [
            (a, b, kind) for a, _, b, kind in expected.personal_data(r.text)]
        assert all(r.text[s.start:s.end] == s.match for s in r.spans)
    more = {(r.doc_id, s.kind) for r in got for s in r.spans if s.kind not in base}
    assert more == {(12, "iban"), (13, "secret")}


def test_one_label_covers_a_list_of_numbers(spark):
    # Numbers and tokens made up for the test.
    text = "SSN: 123-45-6789, 987-65-4321, 111-22-3333 and, without any label near it, 222-33-4444"
    tokens = "token: " + "a1" * 10 + ", " + "b2" * 10
    df = spark.createDataFrame([(1, text), (2, tokens)], "doc_id long, text string")
    found = {r.doc_id: [s.match for s in r.spans] for r in pii.find_personal_data(df).collect()}
    assert found == {1: ["123-45-6789", "987-65-4321", "111-22-3333"], 2: ["a1" * 10, "b2" * 10]}


def test_hints_lose_no_personal_data(spark):
    # Addresses, numbers and tokens made up for the test.
    texts = [None, "", "no data", "a@b.c", "@b.c x@b", "1.2.3.4", "1.2.3", "v11.22.33.44.55", "4111-1111 11111111",
             "4222222222222 12 34", "411 111", "+49 30 1234567", "GB82WEST12345698765432",
             "GB82 WEST 1234 5698 7654 32", "ssn 123-45-6789",
             *(f"token {'a' * i}7{'b' * (19 - i)}" for i in range(20)), "key x token " + "a" * 30]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)] + [(3, "a@b.c")], "doc_id long, text string")
    kinds = pii.BASE_KINDS + pii.MORE_KINDS
    plain = pii.find_personal_data(df, tuple(replace(k, hint=None) for k in kinds))
    found = pii.find_personal_data(df, kinds)
    assert rows(found, "*") == rows(plain, "*")
    assert {s.kind for r in found.collect() for s in r.spans} == {k.name for k in kinds}
    assert found.filter("doc_id between 15 and 34 and size(spans) = 1").count() == 20


def test_texts_are_searched_once_for_each_kind(documents):
    plan = pii.find_personal_data(documents)._jdf.queryExecution().optimizedPlan().toString()
    for kind in pii.BASE_KINDS + pii.MORE_KINDS:
        # Once for the matches and, where there are any, once for what stands between them.
        assert plan.count(f", {kind.pattern}, ") == 2


def test_personal_data_in_very_long_texts(spark):
    # Made-up texts that make careless patterns take quadratic time or overflow the stack.
    texts = ["a" * 300_000, "1" * 300_000, "x@" + "a." * 100_000 + "a", "1.1.1.1 " * 5_000]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = pii.find_personal_data(df).orderBy("doc_id").select(F.size("spans")).collect()
    assert [r[0] for r in found] == [0, 0, 1, 5_000]


def test_chats(spark):
    # Conversations made up for the test.
    turns = [(c, i, role, text) for c, texts in {
        1: "ab", 2: "abc", 3: "abc", 4: "abd", 5: "b", 6: ["a", None], None: "xy"}.items()
        for i, (role, text) in enumerate(zip(itertools.cycle(["user", "assistant"]), texts, strict=False))]
    df = spark.createDataFrame([*turns, turns[0]], "conv_id long, turn long, role string, text string")
    got = {r.conv_id: (r.n_turns, r.text) for r in chat.format_chats(df).collect()}
    assert set(got) == {2, 4, 5, 6, None}
    assert got[4] == (3, "<|im_start|>user\na<|im_end|>\n<|im_start|>assistant\nb<|im_end|>\n"
                         "<|im_start|>user\nd<|im_end|>\n")
    assert got[6][1].endswith("<|im_start|>assistant\n<|im_end|>\n")
    assert chat.format_chats(df.limit(0)).count() == 0


def test_url_rules(spark):
    rules = [url_filter.Rule("block", "net"), url_filter.Rule("allow", "example.net", "/en/")]
    urls = {"http://A.example.NET/en/1?x": ("example.net/en/", "allow"), "https://b.net/de": ("net/", "block"),
            "https://b.net": (None, "allow"), "x.net/": (None, "allow"), None: (None, "allow"),
            "http://planet/": (None, "allow"), "a://net/#b": ("net/", "block")}
    df = spark.createDataFrame([(u, "?") for u in urls] * 2, "url string, host string")
    got = url_filter.judge_urls(df, rules)
    assert {r.url: (r.rule, r.verdict) for r in got.collect()} == urls and got.count() == 2 * len(urls)


def test_url_templates(spark):
    # The numbered offers are labelled bad, the news good; pages without a label follow their template.
    labels = [("h", f"/offer/{i}", 1) for i in range(40)] + [("h", f"/news/{i}", 0) for i in range(40)]
    labels += [("h", "/offer/99", None), ("h", "/news/99", None), ("h", "/about", None), ("g", "/offer/1", None)]
    df = spark.createDataFrame(labels, "host string, path string, label int")
    assert [tuple(r) for r in url_filter.rejected_templates(df).collect()] == [("h", "/offer/*")]
    many = [("h", f"/{a}{b}/x", 1 if b != "z" else None) for a in "abcdef" for b in "uvwxyz"]
    df = spark.createDataFrame(many, "host string, path string, label int")
    assert url_filter.rejected_templates(df).count() == len(many)


def test_one_labelled_section_does_not_speak_for_others(spark):
    # Only the pages of one section are labelled, all of them bad.
    pages = [("h", f"/de/{p}", 1) for p in "abcdefghijklmnopqrst"]
    pages += [("h", f"/{a}{b}/{p}", None) for a in "uvwxyz" for b in "uvwxyz" for p in "abc"]
    df = spark.createDataFrame(pages, "host string, path string, label int")
    assert not [r for r in url_filter.rejected_templates(df).collect() if not r["shape"].startswith("/de/")]


@pytest.mark.parametrize("sections", [12, 19, 20, 21, 40])
def test_the_number_of_sections_does_not_decide(spark, sections):
    # All labelled sections are bad, so the one without a label is as well, however many there are.
    pages = [("h", f"/{chr(97 + i // 26)}{chr(97 + i % 26)}/x", 1) for i in range(sections)] + [("h", "/zz/x", None)]
    df = spark.createDataFrame(pages, "host string, path string, label int")
    assert ("h", "/zz/x") in [tuple(r) for r in url_filter.rejected_templates(df).collect()]


@pytest.mark.parametrize("name", [tokens.VOCABULARY, "byte_bpe_50k.json"])
def test_ids_are_those_of_the_whole_text(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    texts = [t for _, t in TEXTS] + ["don't I'LL'Ve it's 3rd x²y a's'st --->'m \x7f", "Ünïcode, naïve. <|x|> 'd'd"]
    encoder, whole = tokens.WordEncoder(tokens.tokenizer_json(path), remembered=50), Tokenizer.from_file(path)
    for _ in range(2):
        got = [np.frombuffer(b, "<u4").tolist() for b in encoder.encode(texts)]
        assert got == [whole.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_every_character_is_encoded_as_in_the_whole_text():
    definition = tokens.tokenizer_json()
    encoder, whole = tokens.WordEncoder(definition), Tokenizer.from_str(definition)
    letters = [chr(c) for c in range(0x3000) if chr(c).isprintable()] + ["\u212a", "\u212b", "\ufb01", "\U0001f600"]
    texts = [f"{x} a{x}b {x}{x}'s 1{x}. {x}\u0301" for x in letters] + ["", " ", "\n a\x1cb\xa0c\x85 \x01 "]
    got = [np.frombuffer(b, "<u4").tolist() for b in encoder.encode(texts)]
    assert got == [whole.encode(t, add_special_tokens=False).ids for t in texts]


def test_repeated_words_are_looked_up_once():
    seen = []

    class Memory(dict):
        def get(self, word):
            seen.append(word)
            return super().get(word)

    encoder = tokens.WordEncoder(tokens.tokenizer_json())
    encoder.young = Memory()
    encoder.encode(["a tree"])
    seen.clear()
    encoder.encode(["A tree a tree", "tree a"] * 50)
    assert sorted(seen) == [b"a", b"tree"]


def test_rare_words_do_not_fill_the_memory():
    encoder = tokens.WordEncoder(tokens.tokenizer_json(), remembered=1000)
    encoder.encode([" ".join(f"tree{i}" for i in range(1000, 3000)) + " often often"])
    assert b"often" in encoder.young and len(encoder.young) < 200


def test_texts_are_grouped_by_their_size():
    texts = ["aaaa", None, "bb", "", "c" * 50, "é", "dddd", "e"]
    batch = pa.RecordBatch.from_pydict({"doc_id": range(8), "text": texts})
    groups = [g.column(1).to_pylist() for g in tokens.text_groups([batch.slice(0, 0), batch, batch.slice(6)], 6)]
    assert groups == [["aaaa", None, "bb", ""], ["c" * 50], ["é", "dddd"], ["e"], ["dddd", "e"]]


def test_token_files(spark, documents, tokenizer, tmp_path):
    token_files.write_token_files(documents, str(tmp_path / "ids"))
    got = token_files.read_token_files(spark, str(tmp_path / "ids")).orderBy("start").collect()
    order = sorted(EVERY, key=lambda r: (r[0] is not None, r[0] or 0))
    start = 0
    for r, (doc, text) in zip(got, order, strict=True):
        ids = np.frombuffer(expected.encoded(tokenizer, text), "<u4").tolist()
        assert (r.doc_id, r.start, r.n_tokens, r.ids) == (doc, start, len(ids), ids)
        start += len(ids)


def test_packing(documents, tokenizer):
    got = packing.pack(packing.token_pieces(documents)).toPandas()
    assert got.length.sum() == sum(len(expected.encoded(tokenizer, t)) // 4 for _, t in EVERY)
    for r in got.itertuples():
        assert expected.crc(np.array(r.ids, "<u4").tobytes()) == r.ids_crc32 and len(r.ids) == r.length
    for _, sequence in got.sort_values("offset").groupby("sequence_id"):
        assert (sequence.offset == sequence.length.cumsum() - sequence.length).all()
        assert sequence.length.sum() <= packing.CAPACITY
    assert got.sequence_id.nunique() == math.ceil(got.length.sum() / packing.CAPACITY)
    assert packing.pack(packing.token_pieces(documents.limit(0))).count() == 0


def test_packing_plan_is_as_short_as_the_best():
    def fewest(items, room):
        best = len(items)

        def place(i, bins):
            nonlocal best
            if len(bins) >= best:
                return
            if i == len(items):
                best = len(bins)
                return
            for k in range(len(bins)):
                if bins[k] + items[i] <= room:
                    place(i + 1, [*bins[:k], bins[k] + items[i], *bins[k + 1:]])
            place(i + 1, [*bins, items[i]])

        place(0, [])
        return best

    random = np.random.default_rng(5)
    for _ in range(60):
        items = sorted(random.integers(1, 21, random.integers(1, 10)).tolist(), reverse=True)
        plan = packing.plan_fillings(Counter(items), 20)
        assert Counter(x for filling, n in plan for x in filling * n) == Counter(items)
        assert packing.fewest_bins(Counter(items), 20) <= sum(n for _, n in plan) == fewest(items, 20)


def test_near_duplicate_classes(documents):
    got = near_duplicates.near_duplicate_classes(documents)
    assert got.count() == len(EVERY)
    known = [(i, t) for i, t in TEXTS if i is not None]
    assert {r.doc_id: r.class_id for r in got.filter("doc_id is not null").collect()} == \
        expected.duplicate_classes(known)
    kept = near_duplicates.drop_near_duplicates(documents)
    assert kept.columns == documents.columns
    assert kept.count() == len(set(expected.duplicate_classes(known).values())) + 1
    assert near_duplicates.near_duplicate_classes(documents.limit(0)).count() == 0


def test_many_near_copies_form_one_class(spark):
    words = [f"w{i}" for i in range(200)]
    copies = [(i, " ".join([*words[:i], f"x{i}", *words[i + 1:]])) for i in range(0, 200, 2)]
    others = [(1000 + i, " ".join(f"{i}v{k}" for k in range(50)) + " " + " ".join(words[:60])) for i in range(30)]
    got = near_duplicates.near_duplicate_classes(
        spark.createDataFrame(copies + others, "doc_id long, text string")).collect()
    assert {r.doc_id: r.class_id for r in got} == expected.duplicate_classes(copies + others)


def test_near_copies_hidden_in_a_crowd(spark):
    # All texts share a long passage, which makes any two of them about 70% alike. Every text has one near copy.
    passage = [f"w{i}" for i in range(165)]
    texts = []
    for i in range(250):
        own = [f"{i}v{k}" for k in range(35)]
        copy = [f"{i}x{k}" if k % 8 == 5 else word for k, word in enumerate(own)]
        texts += [(i, " ".join(passage + own)), (1000 + i, " ".join(passage + copy))]
    got = near_duplicates.near_duplicate_classes(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {r.doc_id: r.class_id for r in got} == {i: i % 1000 for i, _ in texts}


@pytest.mark.parametrize("weighted", [False, True])
def test_signatures_estimate_similarity(weighted):
    random = np.random.default_rng(3)
    elements = random.integers(0, 2**63, 300).astype(np.uint64)
    weights = random.uniform(0.2, 5, (2, 300)) if weighted else np.ones((2, 300))
    weights[0, :40] = weights[1, -40:] = 0
    signatures = near_duplicates.dart_signatures([elements[w > 0] for w in weights], [w[w > 0] for w in weights], 4000)
    similarity = np.minimum(*weights).sum() / np.maximum(*weights).sum()
    assert abs((signatures[0] == signatures[1]).mean() - similarity) < 0.03


def test_classifier_on_held_out_texts(spark):
    # Ratings made up for the test: a bad word, shouting, or neither.
    random = np.random.default_rng(1)
    texts, grades = [], []
    for i in range(900):
        words = [f"w{k}" for k in random.zipf(1.3, random.integers(20, 200)) % 5000]
        words = ["".join(chr(97 + int(c)) for c in w[1:]) + "a" for w in words]
        if i % 3 == 0:
            words[random.integers(len(words))] = "nastyword"
        if i % 3 == 1:
            words = [w.upper() for w in words]
        texts.append((i, " ".join(words)))
        grades.append((i, i % 3))
    docs = spark.createDataFrame(texts + [(900, None), (901, ""), (None, LONG)], "doc_id long, text string")
    rated = spark.createDataFrame(grades[:600] + [(5000, 1), (1, None)], "doc_id long, grade int")
    model = quality_classifier.fit_on_ratings(docs, rated)
    got = quality_classifier.rate(docs.withColumn("kept", F.lit(1)), model)
    assert got.count() == 903 and got.filter("tail_probability is null").isEmpty()
    judged = got.filter("doc_id between 600 and 899").select("doc_id", "kept", "expected_grade").collect()
    assert np.mean([r.kept == (r.doc_id % 3 == 2) for r in judged]) > 0.97
    means = [np.mean([r.expected_grade for r in judged if r.doc_id % 3 == g]) for g in range(3)]
    assert means == sorted(means)


def test_classifier_without_ratings_keeps_everything(spark, documents):
    none = spark.createDataFrame([], "doc_id long, grade int")
    got = quality_classifier.rate(documents, quality_classifier.fit_on_ratings(documents, none))
    assert got.filter("kept").count() == len(EVERY)
