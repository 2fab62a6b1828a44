"""Token ids of whole texts from a public tokenizer's file."""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterable, Iterator
from itertools import chain
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

VOCABULARY = "word_bpe_49k.json"
END_ID = 1
# A control character that stands between words while new words are encoded together.
FENCE = "\x01"
NOTHING = pa.scalar(b"", pa.large_binary())
# Encoding a group of texts takes about ten times their size in memory.
BYTES_AT_ONCE = 4_000_000


def tokenizer_json(path: str | None = None) -> str:
    """Content of a tokenizer file, which defaults to the one in the folder ``TOKENIZER_DIR``.

    It is read once by the driver and sent along with the tasks, so executors need no such file. A
    file has a few megabytes at most.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as f:
        return f.read()


# How tokenizers that can be applied word by word prepare a text. They lower-case it, drop white space and
# split words into runs of letters, single digits and runs of other characters.
CONTRACTIONS = "'s|'t|'re|'ve|'m|'ll|'d"
PREPARATION = {
    "normalizer": {"type": "Sequence", "normalizers": [
        {"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]},
    "pre_tokenizer": {"type": "Sequence", "pretokenizers": [
        {"type": "Split", "pattern": {"Regex": CONTRACTIONS + r"|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
         "behavior": "Removed", "invert": True},
        {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}]},
}
# Lower-case Latin letters that no normalization changes, and the same split for words of them and printable ASCII.
LATIN = "a-zß-öø-ſ"
PLAIN_WORD = f"^[!-~{LATIN}]*$"
PLAIN_PART = f"{CONTRACTIONS}|[{LATIN}]+|[0-9]|[^{LATIN}0-9]+"
# Byte-level models spell each byte as a printable character: most as themselves, the others from U+0100 on.
SPELT_BYTES = {byte: 256 + i for i, byte in enumerate([*range(33), *range(127, 161), 173])}


def _listed(values: pa.Array) -> list:
    """Python values of an Arrow array; for many short ones this is faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()


class WordEncoder:
    """Encodes texts word by word and remembers the ids of frequent words and their parts.

    This gives the ids of the whole text for tokenizers with the ``PREPARATION`` above. Texts for other
    tokenizers are encoded whole, which is slower. Two generations of about ``remembered`` words and parts
    each bound the memory. Words that stand only once among the given texts fill a tenth of it at most.
    """

    def __init__(self, definition: str, remembered: int = 300_000):
        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model
        described = json.loads(definition)
        self.by_word = all(described[k] == v for k, v in PREPARATION.items())
        self.remembered = remembered
        self.young: dict[bytes, bytes] = {}
        self.old: dict[bytes, bytes] = {}
        self.fence = self.tokenizer.encode(FENCE, add_special_tokens=False).ids

    def _ids(self, text: str) -> np.ndarray:
        found = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(found[0].ids, "<u4")

    def _encode_part(self, part: bytes) -> bytes:
        text = part.decode() if part.isascii() else part.decode("latin-1").translate(SPELT_BYTES)
        found = [t.id for t in self.model.tokenize(text)]
        return pack(f"<{len(found)}I", *found)

    def _encode_parts(self, parts: list[bytes]) -> list[bytes]:
        return list(map(self._encode_part, parts))

    def _encode_fenced(self, words: list[bytes]) -> list[bytes]:
        """Encode words in one call, with a fence between them to tell their ids apart."""
        texts = [word.decode() for word in words]
        ids = self._ids(f" {FENCE} ".join(texts))
        ends = np.append(np.flatnonzero(ids == self.fence[0]), len(ids)).tolist()
        if len(ends) != len(words):  # a word holds the fence itself
            return [self._ids(text).tobytes() for text in texts]
        joined, begins = ids.tobytes(), [0, *(end + 1 for end in ends[:-1])]
        return [joined[4 * begin:4 * end] for begin, end in zip(begins, ends, strict=True)]

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        """Encode plain words by their parts, which many words share, and the others fenced."""
        lower = pa.array(b"\n".join(words).decode().lower().split("\n"), pa.large_string())
        plain = pc.and_not(pc.match_substring_regex(lower, PLAIN_WORD), pc.match_substring(lower, "<|"))
        apart = pc.replace_substring_regex(lower.filter(plain), PLAIN_PART, r"\0 ")
        by_parts = iter(self._joined(pc.ascii_split_whitespace(apart), self._encode_parts))
        is_plain = _listed(plain)
        others = [word for word, known in zip(words, is_plain, strict=True) if not known]
        fenced = chain.from_iterable(
            self._encode_fenced(others[start:start + 1000]) for start in range(0, len(others), 1000))
        return [next(by_parts if known else fenced) for known in is_plain]

    def _joined(self, lists: pa.Array, encode: Callable[[list[bytes]], list[bytes]]) -> list[bytes]:
        """Ids of each list of words in a row; ``encode`` gives those of words that are not remembered.

        Each different word is looked up once, however often the lists hold it.
        """
        places = lists.flatten().dictionary_encode()
        words = _listed(places.dictionary.cast(pa.large_binary()))
        ids = list(map(self.young.get, words))
        missing = [at for at, found in enumerate(ids) if found is None]
        new = []
        for at in missing:
            if (found := self.old.get(words[at])) is None:
                new.append(at)
            else:
                ids[at] = self.young[words[at]] = found
        if new:
            unseen = [words[at] for at in new]
            again = (np.bincount(places.indices, minlength=len(words)) > 1)[new].tolist()
            for at, word, found, frequent in zip(new, unseen, encode(unseen), again, strict=True):
                ids[at] = found
                if frequent or len(self.young) < self.remembered // 10:
                    self.young[word] = found
        in_order = pa.array(ids, pa.large_binary()).take(places.indices)
        return _listed(pc.binary_join(pa.ListArray.from_arrays(lists.offsets, in_order), NOTHING))

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers; a null text has none."""
        if not self.by_word:
            return [self._ids(text or "").tobytes() for text in texts]
        if len(self.young) > self.remembered:
            self.old, self.young = self.young, {}
        column = pa.array(texts, pa.large_string()).fill_null("")
        # Special tokens are spelt with "<|" and in lower case only.
        special = pc.match_substring(column, "<|")
        lower = pc.if_else(special, column, pc.ascii_lower(column))
        return self._joined(pc.ascii_split_whitespace(lower), self._encode_words)


_ENCODERS: dict[int, WordEncoder] = {}


def shared_encoder(definition: str) -> WordEncoder:
    """One encoder for each tokenizer and Python worker, so later tasks know the frequent words."""
    key = hash(definition)
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = WordEncoder(definition)
    return _ENCODERS[key]


def text_groups(batches: Iterable[pa.RecordBatch], most_bytes: int = BYTES_AT_ONCE) -> Iterator[pa.RecordBatch]:
    """Cut batches into groups of rows whose texts, in the second column, have at most ``most_bytes``.

    A longer text is a group of its own. After each group, the memory that Arrow no longer uses goes back to the
    system, because an executor and its Python workers have to share what there is.
    """
    for batch in batches:
        ends, start = np.cumsum(pc.binary_length(batch.column(1)).fill_null(0), dtype=np.int64), 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(ends, before + most_bytes, "right")))
            yield batch.slice(start, end - start)
            pa.default_memory_pool().release_unused()
            start = end


def id_lists(encoded: list[bytes]) -> pa.Array:
    """Arrow lists of integers from encoded texts."""
    offsets = np.zeros(len(encoded) + 1, np.int32)
    np.cumsum([len(x) // 4 for x in encoded], out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(encoded), "<i4")))
