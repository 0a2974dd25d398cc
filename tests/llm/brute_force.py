"""Plain single-machine versions of the corpus operators, for small inputs."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter, defaultdict
from functools import lru_cache

import xxhash

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SPACES = " \t\n\x0b\f\r"


def sha(text: str | bytes) -> str:
    return hashlib.sha256(text.encode() if isinstance(text, str) else text).hexdigest()


def lower_ascii(text: str) -> str:
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text)


def text_counts(text: str | None) -> tuple[int, int, int, int, int]:
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered)


def without_repeated_passages(docs: list[tuple[int | None, str | None]], width: int) -> list[tuple[int, int, str]]:
    words = [WORD.findall(text or "") for _, text in docs]
    first: dict[tuple[str, ...], int] = {}
    for (doc_id, _), w in zip(docs, words):
        if doc_id is not None:
            for i in range(len(w) - width + 1):
                key = tuple(w[i : i + width])
                first[key] = min(first.get(key, doc_id), doc_id)
    out = []
    for (doc_id, _), w in zip(docs, words):
        gone = set()
        if doc_id is not None:
            for i in range(len(w) - width + 1):
                if first[tuple(w[i : i + width])] < doc_id:
                    gone |= set(range(i, i + width))
        out.append((len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    return out


def simhash(text: str | None, width: int = 4) -> int:
    words = WORD.findall(lower_ascii(text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + width]) for i in range(max(1, len(words) - width + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints: list[int], ids: list[int | None], radius: int) -> list[int | None]:
    distinct = sorted(set(prints))
    group = {p: p for p in distinct}

    def root(p: int) -> int:
        while group[p] != p:
            p = group[p]
        return p

    for i, a in enumerate(distinct):
        for b in distinct[:i]:
            if (a ^ b).bit_count() <= radius:
                group[root(a)] = root(b)
    smallest: dict[int, int] = defaultdict(lambda: math.inf)
    for p, i in zip(prints, ids):
        if i is not None:
            smallest[root(p)] = min(smallest[root(p)], i)
    return [None if smallest[root(p)] == math.inf else smallest[root(p)] for p in prints]


def without_common_lines(texts: list[str | None], min_documents: int) -> list[tuple[int, int, str]]:
    key = lambda line: lower_ascii(line.strip(SPACES))
    lines = [(t or "").split("\n") for t in texts]
    often = Counter(k for part in lines for k in {key(x) for x in part})
    kept = [[x for x in part if not key(x) or often[key(x)] < min_documents] for part in lines]
    return [(len(a), len(a) - len(b), "\n".join(b)) for a, b in zip(lines, kept)]


def highest_inner_products(vectors: dict[int, list[float]], every: int, k: int) -> list[tuple[int, int, int, int]]:
    whole = {i: [math.floor(256 * x) for x in v] for i, v in vectors.items()}
    out = []
    for q in (i for i in whole if i % every == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
        out += [(q, rank, i, -score) for rank, (score, i) in enumerate(scores[:k], 1)]
    return out


def mix_targets(sizes: dict[str | None, int], weights: tuple[int, ...], share: float, most: float) -> dict[str | None, float]:
    """Targets by handing out excess again and again."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    full: dict[str | None, float] = {}
    while True:
        open_ = [s for s in order if s not in full]
        rest = share * sum(sizes.values()) - sum(full.values())
        targets = {s: rest * weight[s] / sum(weight[o] for o in open_) for s in open_}
        above = {s: most * sizes[s] for s in open_ if targets[s] > most * sizes[s]}
        if not above:
            return full | targets
        full |= above


Turn = tuple[str, str]  # role, text


def in_order(rows: list[tuple[int, int | None, str | None, str | None]]) -> dict[int, list[Turn]]:
    """Each conversation's turns by number (nulls first), role and text."""
    out: dict[int, list] = defaultdict(list)
    for conv_id, turn, role, text in rows:
        out[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    return {c: [t[2:] for t in sorted(turns)] for c, turns in out.items()}


def trie_nodes(conversations: dict[int, list[Turn]]) -> list[tuple]:
    members: dict[tuple, list[int]] = defaultdict(list)
    children: dict[tuple, set] = defaultdict(set)
    for conv_id, turns in sorted(conversations.items()):
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv_id)
            if d:
                children[tuple(turns[: d - 1])].add(tuple(turns[:d]))
    leaves, saved, out = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        inside = members[node]
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = sum(saved[c] for c in children[node]) + ((len(inside) - 1) * len(node[-1][1]) if node else 0)
        ends = ",".join(str(c) for c in inside if len(conversations[c]) == len(node))
        parent = members[node[:-1]][0] if node else None
        out.append((inside[0], len(node), parent, len(inside), len(children[node]), leaves[node], saved[node], sha(ends)))
    return out


#: Which role may follow in a sound conversation: before, after s, after u, after a.
GRAMMAR = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}


def cheapest_repair(turns: list[tuple[str, str]]) -> tuple[int, str]:
    """Cost and audit over all ways to edit turns of (initial, fault)."""

    @lru_cache(None)
    def rest(i: int, state: str, inserted: int) -> tuple[int, str]:
        ways = [(0, "")] if i == len(turns) and state in ("", "a") else []
        for (before, role), after in GRAMMAR.items():
            if before != state:
                continue
            if role != "s" and inserted < 3:
                cost, audit = rest(i, after, inserted + 1)
                ways.append((cost + 5, "I" + audit))
            if i < len(turns) and turns[i][1] not in ("blank", "duplicate") and (role != "s" or turns[i][0] == "s"):
                cost, audit = rest(i + 1, after, 0)
                same = turns[i][0] == role
                ways.append((cost + (not same) + 5 * (turns[i][1] == "truncated"), "RK"[same] + audit))
        if i < len(turns):
            cost, audit = rest(i + 1, state, 0)
            ways.append((cost + 2, "D" + audit))
        return min(ways, default=(math.inf, ""))

    return rest(0, "", 0)


def repair(numbered: list[tuple[int | None, str, str]]) -> tuple:
    """gaps, blank, duplicate, truncated, illegal, cost, audit and the hash of
    the repaired transcript, for one conversation's (turn, role, text) in order."""
    numbers = {t for t, *_ in numbered if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    turns, seen = [], set()
    for _, role, text in numbered:
        bare = text.rstrip(SPACES)
        fault = "blank" if not bare else "duplicate" if (role, text) in seen else "" if bare[-1] in ".!?" else "truncated"
        seen.add((role, text))
        turns.append((role[:1], fault))
    illegal = sum(a + b not in ("su", "ua", "au") for (a, _), (b, _) in zip(turns, turns[1:]))
    cost, audit = cheapest_repair(turns)
    made, rows = [], iter(numbered)
    system = next((r[0] for r, e in zip(turns, audit.replace("I", "")) if e != "D"), "") == "s" and audit.lstrip("D")[:1] == "K"
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(rows)[1:]
        if edit in "RI":
            role = "assistant" if (len(made) - system) % 2 else "user"
        if edit != "D":
            made.append(f"{role}:{text}")
    faults = Counter(f for _, f in turns)
    return gaps, faults["blank"], faults["duplicate"], faults["truncated"], illegal, cost, audit, sha("\n".join(made))


PRIVATE = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def private_data(text: str | None) -> str:
    """What the patterns find, as kind:start:end in order."""
    out = []
    for place, (kind, pattern) in enumerate(PRIVATE.items()):
        for match in re.finditer(pattern, text or ""):
            digits = [int(c) for c in match[0] if c in "0123456789"]
            doubled = [d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(reversed(digits))]
            good = {
                "email": True,
                "ip": kind == "ip" and all(int(part) <= 255 for part in match[0].split(".")),
                "card": 12 <= len(digits) <= 19 and sum(doubled) % 10 == 0,
                "phone": 9 <= len(digits) <= 15,
            }
            if good[kind]:
                out.append((match.start(), place, f"{kind}:{match.start()}:{match.end()}"))
    return ",".join(text for *_, text in sorted(out))
