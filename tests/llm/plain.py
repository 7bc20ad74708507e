"""Plain single-machine versions of the corpus operators' exact results, for comparison."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict
from math import floor, isfinite

SPACE = " \t\n\x0b\x0c\r"


def sha(text: str | bytes) -> str:
    return hashlib.sha256(text.encode() if isinstance(text, str) else text).hexdigest()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def _luhn(digits: str) -> bool:
    total = 0
    for i, c in enumerate(reversed(digits)):
        d = int(c) * (1 + i % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def personal_data(text: str | None) -> tuple:
    """Counts of e-mail, IP, card and phone matches and the digest of their places."""
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    spans, counts = [], []
    for i, (kind, pattern) in enumerate(patterns.items()):
        n = 0
        for m in re.finditer(pattern, text or ""):
            digits = re.sub(r"[^0-9]", "", m[0])
            good = {"email": True, "ip": all(int(x) <= 255 for x in m[0].split("."))
                    if kind == "ip" else None, "card": 12 <= len(digits) <= 19 and _luhn(digits),
                    "phone": 9 <= len(digits) <= 15}[kind]
            if good:
                n += 1
                spans.append((m.start(), i, f"{kind}:{m.start()}:{m.end()}"))
        counts.append(n)
    return *counts, sha(",".join(s for _, _, s in sorted(spans)))


def shingles(text: str | None) -> frozenset:
    w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not w:
        return frozenset()
    return frozenset(tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4)))


def near_duplicates(docs: list[tuple]) -> dict:
    """``doc_id -> (n_shingles, component_id)`` by comparing all pairs that share a shingle."""
    sets = [(d, shingles(t)) for d, t in docs]
    parent = list(range(len(sets)))

    def root(i):
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    lists = defaultdict(list)
    for i, (_, s) in enumerate(sets):
        for x in s:
            lists[x].append(i)
    shared = Counter()
    for members in lists.values():
        for a in range(len(members)):
            for b in range(a):
                shared[members[b], members[a]] += 1
    for (a, b), both in shared.items():
        if 100 * both >= 80 * (len(sets[a][1]) + len(sets[b][1]) - both):
            parent[root(a)] = root(b)
    least = {}
    for i, (d, _) in enumerate(sets):
        least[root(i)] = min(d, least.get(root(i), d))
    return {d: (len(s), least[root(i)]) for i, (d, s) in enumerate(sets)}


def repeated_bytes(docs: list[tuple], length: int = 200) -> dict:
    """``doc_id -> (n_bytes, n_removed, n_spans, kept_sha256)``."""
    texts = [(d, (t or "").encode()) for d, t in docs]
    seen = Counter(b[i:i + length] for _, b in texts for i in range(len(b) - length + 1))
    out = {}
    for d, b in texts:
        gone = bytearray(len(b))
        for i in range(len(b) - length + 1):
            if seen[b[i:i + length]] > 1:
                gone[i:i + length] = b"\x01" * length
        spans = sum(gone[i] and not (i and gone[i - 1]) for i in range(len(b)))
        out[d] = (len(b), sum(gone), spans, sha(bytes(x for x, g in zip(b, gone) if not g)))
    return out


def licenses(text: str | None) -> tuple:
    """``n_words, n_base, first_word, last_word, base_labels``."""
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    phrases = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
    found = [(i, label) for p, label in phrases.items() for i in range(len(w))
             if w[i:i + len(p.split())] == p.split()]
    places = [i for i, _ in found]
    return (len(w), len(found), min(places, default=None), max(places, default=None),
            ",".join(sorted({x for _, x in found})))


def quality(text: str | None) -> tuple:
    """``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words``."""
    w, t = words(text), text or ""
    lines = [x for x in t.split("\n") if words(x)]
    windows = Counter(tuple(w[i:i + 5]) for i in range(len(w) - 4))
    covered = {i + j for i in range(len(w) - 4) if windows[tuple(w[i:i + 5])] > 1
               for j in range(5)}
    return (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", t)),
            len(lines) - len(set(lines)), len(covered))


def best_scores(rows: list[tuple], k: int = 5) -> set:
    """``(query_id, rank, vec_id, score)`` for ids divisible by 50."""
    usable = [(i, [floor(256 * float(x)) for x in v]) for i, v in rows
              if v is not None and all(x is not None and isfinite(x) for x in v)]
    out = set()
    for q, a in usable:
        if q % 50 == 0:
            scores = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in usable if i != q)
            out |= {(q, r + 1, i, -s) for r, (s, i) in enumerate(scores[:k])}
    return out


def opening_trie(conversations: dict[int, list[tuple]]) -> set[tuple]:
    """Nodes of the trie over ``conv_id -> [(role, text), ...]``.

    ``(conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved, ids that end there)``.
    """
    members = defaultdict(list)
    for c in sorted(conversations):
        for depth in range(len(conversations[c]) + 1):
            members[tuple(conversations[c][:depth])].append(c)
    children, leaves, saved = Counter(k[:-1] for k in members if k), Counter(), Counter()
    for k, convs in members.items():
        for depth in range(len(k) + 1):
            leaves[k[:depth]] += not children[k]
            saved[k[:depth]] += (len(convs) - 1) * len(k[-1][1]) if k else 0
    return {(convs[0], len(k), members[k[:-1]][0] if k else None, len(convs), children[k],
             leaves[k], saved[k], sha(",".join(
                 str(c) for c in convs if len(conversations[c]) == len(k))))
            for k, convs in members.items()}
