"""Brute-force versions of the text operators, for comparison on small tables."""

import hashlib
import re
import zlib
from collections import defaultdict

import numpy as np
import xxhash

SPACED = re.compile("[^\x20\x09-\x0d]+")
ALNUM = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
FOLD = {c: c + 32 for c in range(65, 91)}


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def without_repeats(docs, window):
    """docs: (doc_id, text). Bag of (doc_id, n_words, n_removed, kept text)."""
    split = [(i, SPACED.findall(t or "")) for i, t in docs]
    first = {}
    for i, words in split:
        for k in range(len(words) - window + 1):
            key = tuple(words[k : k + window])
            if i is not None:
                first[key] = min(first.get(key, i), i)
    out = []
    for i, words in split:
        gone = [False] * len(words)
        for k in range(len(words) - window + 1):
            if i is not None and first[tuple(words[k : k + window])] < i:
                gone[k : k + window] = [True] * window
        out.append((i, len(words), sum(gone), " ".join(w for w, g in zip(words, gone) if not g)))
    return out


def simhash(text, shingle):
    words = SPACED.findall((text or "").translate(FOLD))
    if not words:
        return 0
    runs = [" ".join(words[k : k + shingle]) for k in range(max(1, len(words) - shingle + 1))]
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def near_groups(docs, shingle, distance):
    """(doc_id, fingerprint, component_id) by comparing every pair of fingerprints."""
    prints = [(i, simhash(t, shingle)) for i, t in docs]
    distinct = np.array(sorted({p for _, p in prints}), np.uint64)
    root = {int(p): int(p) for p in distinct}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for p in distinct:
        close = distinct[np.bitwise_count(distinct ^ p) <= distance]
        for q in close:
            a, b = find(int(p)), find(int(q))
            root[max(a, b)] = min(a, b)
    names = defaultdict(list)
    for i, p in prints:
        names[find(p)] += [] if i is None else [i]
    return [(i, f"{p:016x}", min(names[find(p)], default=None)) for i, p in prints]


ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)


def secrets(text):
    text = text or ""
    found = [(m.start(), 0, "assign", m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return ",".join(f"{kind}:{a}:{b}" for a, _, kind, b in sorted(found))


def hits(docs, items, window):
    """(doc_id, n_words, n_hit, sorted item ids) by comparing every window."""
    windows = defaultdict(set)
    for item, text in items:
        words = ALNUM.findall((text or "").translate(FOLD))
        for k in range(max(1, len(words) - window + 1) if words else 0):
            windows[tuple(words[k : k + window])].add(item)
    lengths = {len(w) for w in windows}
    out = []
    for i, text in docs:
        words = ALNUM.findall((text or "").translate(FOLD))
        hit, found = [False] * len(words), set()
        for n in lengths:
            for k in range(len(words) - n + 1):
                if own := windows.get(tuple(words[k : k + n])):
                    hit[k : k + n] = [True] * n
                    found |= own
        out.append((i, len(words), sum(hit), sorted(str(x) for x in found if x is not None)))
    return out


def best(queries, vectors, k):
    out = []
    for q, a in queries:
        scores = sorted((-sum(x * y for x, y in zip(a, b)), v) for v, b in vectors if v != q)
        out += [(q, r + 1, v, -s) for r, (s, v) in enumerate(scores[:k])]
    return out


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def rule_counts(text):
    """word_chars, n_symbols, n_dup_lines, n_repeat_words of a text, after its number of words."""
    text = text or ""
    words = SPACED.findall(text)
    lines = [x for x in text.split("\n") if SPACED.search(x)]
    runs = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
    again = {r for r in runs if runs.count(r) > 1}
    repeated = {k + j for k, r in enumerate(runs) if r in again for j in range(3)}
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated)


def one_edit_apart(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def spellings(counts, ratio):
    """(word, form, root, n, n_near, form_n) by comparing every pair of words."""
    near = {w: [v for v in counts if one_edit_apart(w, v)] for w in counts}
    form = {}
    for w, n in counts.items():
        top = min(near[w], key=lambda v: (-counts[v], v), default=None)
        form[w] = top if top is not None and counts[top] >= ratio * n else None
    out = []
    for w, n in counts.items():
        root = w
        while form[root] is not None:
            root = form[root]
        out.append((w, form[w], root, n, len(near[w]), counts.get(form[w])))
    return out


def aligned(a, b):
    """Groups of two token lists [(id, bytes)] that spell the same text, as ([ids], [ids])."""
    groups, i, j = [], 0, 0
    while i < len(a):
        p, q, x, y = i + 1, j + 1, len(a[i][1]), len(b[j][1])
        while x != y:
            if x < y:
                x, p = x + len(a[p][1]), p + 1
            else:
                y, q = y + len(b[q][1]), q + 1
        groups.append(([t for t, _ in a[i:p]], [t for t, _ in b[j:q]]))
        i, j = p, q
    return groups
