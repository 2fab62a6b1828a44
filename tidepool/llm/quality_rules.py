"""Rule-based quality filter that runs its cheapest and most selective rules first.

A bounded sample shows what each rule costs and how often it rejects. The rules then run in order of
rejections per second, and a document stops at the first rule that it breaks. The order changes the
time taken, never the verdict.
"""

from __future__ import annotations

import time
from collections import Counter
from collections.abc import Callable, Iterator
from copy import copy
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.common import BLANKS
from tidepool.session import ship_package

SYMBOLS = "#*$%&|<>"


class TextStatistics:
    """Counts over one text, each computed when a rule first asks for it."""

    def __init__(self, text: str | None):
        self.text = text or ""

    @cached_property
    def words(self) -> list[bytes]:
        return self.text.encode("utf-8", "replace").split()

    @cached_property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        return len(self.text) - sum(map(self.text.count, BLANKS))

    @cached_property
    def n_symbols(self) -> int:
        return sum(map(self.text.count, SYMBOLS))

    @cached_property
    def n_dup_lines(self) -> int:
        lines = [x for x in self.text.split("\n") if x.strip(BLANKS)]
        return len(lines) - len(set(lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words inside any window of three words that occurs at least twice."""
        if self.n_words < 4:
            return 0
        number: dict[bytes, int] = {}
        ids = np.fromiter((number.setdefault(w, len(number)) for w in self.words), np.int64,
                          self.n_words)
        pairs = np.unique(ids[:-1] * len(number) + ids[1:], return_inverse=True)[1]
        _, window, counts = np.unique(pairs[:-1] * len(number) + ids[2:], return_inverse=True,
                                      return_counts=True)
        again = counts[window] > 1
        covered = np.zeros(self.n_words, bool)
        for shift in range(3):
            covered[shift:shift + len(again)] |= again
        return int(covered.sum())

    @cached_property
    def letter_words(self) -> int:
        return sum(any(c >= 128 or chr(c).isalpha() for c in w) for w in self.words)

    @cached_property
    def top_word(self) -> int:
        return max(Counter(self.words).values(), default=0)


# A rule is true for a text that it rejects.
Rule = Callable[[TextStatistics], bool]

RULES: dict[str, Rule] = {
    "many symbols": lambda t: 10 * t.n_symbols > t.n_words,
    "odd word length": lambda t: not 2 * t.n_words <= t.word_chars <= 20 * t.n_words,
    "repeated lines": lambda t: t.n_dup_lines >= 3 and 2 * t.n_dup_lines > t.text.count("\n") + 1,
    "few words with letters": lambda t: 10 * t.letter_words < 7 * t.n_words,
    "one dominant word": lambda t: t.n_words >= 50 and 10 * t.top_word > 3 * t.n_words,
    "all capitals": lambda t: t.text.isupper(),
}


COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def rule_order(docs: DataFrame, rules: dict[str, Rule], base_test: Rule, sample_rows: int = 2000) -> list[str]:
    """Names of ``rules`` by rejections per second over about ``sample_rows`` documents.

    The sample is spread over the whole table and is judged where it lies. Rules are timed as they will run:
    on texts that pass the base test, whose counts are known by then. Without any such text the given order
    stays.
    """
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spent, rejected = dict.fromkeys(rules, 0.0), dict.fromkeys(rules, 0)
        for batch in batches:
            for text in batch.column(0).to_pylist():
                counted = TextStatistics(text)
                if base_test(counted):
                    continue
                for name, rule in rules.items():
                    fresh = copy(counted)
                    began = time.perf_counter()
                    rejected[name] += rule(fresh)
                    spent[name] += time.perf_counter() - began
        yield pa.RecordBatch.from_pydict({"rule": list(rules), "spent": list(spent.values()),
                                          "rejected": list(rejected.values())})

    sample = docs.select("text").sample(min(1.0, sample_rows / max(docs.count(), 1)), seed=0)
    found = (sample.select("text").mapInArrow(measure, "rule string, spent double, rejected long")
             .groupBy("rule").agg(F.sum("spent").alias("spent"), F.sum("rejected").alias("rejected"))
             .collect())
    worth = {r.rule: r.rejected / max(r.spent, 1e-9) for r in found}
    return sorted(rules, key=lambda name: -worth.get(name, 0.0))


def judge_by_rules(docs: DataFrame, min_words: int = 50, max_repeat_percent: int = 50,
                   rules: dict[str, Rule] | None = None, sample_rows: int = 2000) -> DataFrame:
    """Add text counts and the verdict of the rules to every document.

    New columns (replacing columns of the same names): ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``base_failed`` (fewer than ``min_words`` words, or more than
    ``max_repeat_percent`` of them in repeated windows of three) and ``kept``, which is true if neither
    the base test nor any rule rejects the text. Null and empty texts have no words and fail the base
    test. An empty table gives an empty result.
    """
    ship_package(docs.sparkSession)
    rules = RULES if rules is None else rules

    def base_test(t: TextStatistics) -> bool:
        # All counts are part of the result, so they are known before any rule runs.
        for name in COUNTS:
            getattr(t, name)
        return t.n_words < min_words or 100 * t.n_repeat_words > max_repeat_percent * t.n_words

    ordered = [rules[name] for name in rule_order(docs, rules, base_test, sample_rows)]
    schema = ", ".join(f"{c} long" for c in COUNTS) + ", base_failed boolean, kept boolean"

    @F.pandas_udf(schema)
    def judge(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            t = TextStatistics(text)
            failed = base_test(t)
            rows.append((*(getattr(t, c) for c in COUNTS), failed,
                         not failed and not any(rule(t) for rule in ordered)))
        return pd.DataFrame(rows, columns=[*COUNTS, "base_failed", "kept"])

    new = [*COUNTS, "base_failed", "kept"]
    rest = [c for c in docs.columns if c not in new]
    return (docs.select(*rest, judge("text").alias("__judged"))
            .select(*rest, *[F.col("__judged")[c].alias(c) for c in new]))
