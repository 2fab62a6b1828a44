"""Plain single-machine versions of the corpus operators, to compare results with."""

import hashlib
import re
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np

BLANKS = " \t\n\x0b\x0c\r"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def words(text):
    return WORD.findall(lower(text or ""))


def line_dedup(docs):
    """(doc_id, text) rows to (doc_id, lines, dropped, text that stays)."""
    holders = defaultdict(set)
    key = lambda line: lower(line.strip(BLANKS))
    for doc, text in docs:
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc)
    out = []
    for doc, text in docs:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or len(holders[key(x)]) < 2 or min(holders[key(x)]) == doc]
        out.append((doc, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return out


def text_counts(text):
    """Words, their characters, symbols, repeated lines, and words in repeated windows of three."""
    found = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [x for x in (text or "").split("\n") if x.strip(BLANKS)]
    windows = Counter(tuple(found[i:i + 3]) for i in range(len(found) - 2))
    again = {i + k for i in range(len(found) - 2) if windows[tuple(found[i:i + 3])] > 1 for k in range(3)}
    return (len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(again))


def contamination(docs, items, size=13):
    """(doc_id, words, words hit, sorted item ids) by looking for every window everywhere."""
    windows = defaultdict(set)
    for item, text in items:
        w = words(text)
        for i in range(max(1, len(w) - size + 1) if w else 0):
            windows[tuple(w[i:i + size])].add(item)
    sizes = {len(w) for w in windows}
    out = []
    for doc, text in docs:
        w, hit, found = words(text), set(), set()
        for n in sizes:
            for i in range(len(w) - n + 1):
                if (window := tuple(w[i:i + n])) in windows:
                    hit.update(range(i, i + n))
                    found |= windows[window]
        out.append((doc, len(w), len(hit), sorted(found)))
    return out


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


PERSONAL = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def personal_data(text):
    """(start, kind's place in the list, end, kind) of base kinds."""
    out = []
    for order, (kind, pattern) in enumerate(PERSONAL.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if {"email": True, "ip": all(int(x) <= 255 for x in m[0].split(".")) if kind == "ip" else False,
                    "card": 12 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]:
                out.append((m.start(), order, m.end(), kind))
    return sorted(out)


def encoded(tokenizer, text):
    return np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [1], "<u4").tobytes()


def crc(data):
    return zlib.crc32(data)


def shingle_set(text, size=5):
    w = words(text)
    return {tuple(w[i:i + size]) for i in range(max(1, len(w) - size + 1))} if w else set()


def duplicate_classes(docs, threshold=0.8):
    """doc_id to the smallest connected doc_id, by comparing all pairs."""
    first = {doc: doc for doc, _ in docs}

    def root(doc):
        while first[doc] != doc:
            doc = first[doc]
        return doc

    sets = [(doc, shingle_set(text)) for doc, text in docs]
    for (a, x), (b, y) in combinations(sets, 2):
        if x == y or len(x & y) >= threshold * len(x | y):
            a, b = sorted((root(a), root(b)))
            first[b] = a
    return {doc: root(doc) for doc in first}
