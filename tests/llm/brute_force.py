"""Brute-force reference implementations of the corpus operators in plain Python."""

import hashlib
import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

_BASE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def find_base_spans(text: str) -> list[tuple[str, int, int]]:
    def is_valid(kind: str, value: str) -> bool:
        digits = [int(digit) for digit in re.findall("[0-9]", value)]
        luhn_terms = [digit * (1 + i % 2) for i, digit in enumerate(reversed(digits))]
        if kind == "ip":
            return all(int(octet) <= 255 for octet in value.split("."))
        if kind == "card":
            return (
                13 <= len(digits) <= 19
                and sum(d - 9 * (d > 9) for d in luhn_terms) % 10 == 0
            )
        return kind == "email" or 9 <= len(digits) <= 15

    return [
        (kind, *match.span())
        for kind, pattern in _BASE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(kind, match[0])
    ]


def shingles(text: str | None, width: int) -> set[tuple]:
    words = (text or "").encode().lower().split()
    if len(words) < width:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)}


def near_duplicate_groups(rows: list[tuple], width: int, threshold: float) -> Counter:
    """Cluster ``(doc_id, text)`` rows into ``(doc_id, n_shingles, component_id, kept)`` tuples."""
    shingle_sets = [shingles(text, width) for _, text in rows]
    inverted_index = defaultdict(list)
    for i, doc_shingles in enumerate(shingle_sets):
        for shingle in doc_shingles if rows[i][0] is not None else ():
            inverted_index[shingle].append(i)
    component = {doc_id: doc_id for doc_id, _ in rows}
    overlaps = Counter(
        pair
        for postings in inverted_index.values()
        for pair in combinations(postings, 2)
    )
    for (left, right), count in overlaps.items():
        if Fraction(
            count, len(shingle_sets[left]) + len(shingle_sets[right]) - count
        ) >= Fraction(str(threshold)):
            low, high = sorted([component[rows[left][0]], component[rows[right][0]]])
            if low < high:
                component = {
                    key: low if old == high else old for key, old in component.items()
                }
    return Counter(
        (doc_id, len(doc_shingles), component[doc_id], component[doc_id] == doc_id)
        for (doc_id, _), doc_shingles in zip(rows, shingle_sets)
    )


def without_repeats(rows: list[tuple], window: int) -> list[tuple[int, tuple, bytes]]:
    """Return ``(doc_id, removed spans, retained bytes)`` for each ``(doc_id, text)`` row."""
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_ids = {}
    for doc_id, text in sorted(
        (row for row in texts if row[0] is not None), reverse=True
    ):
        first_doc_ids.update(
            (text[i : i + window], doc_id) for i in range(len(text) - window + 1)
        )
    results = []
    for doc_id, text in texts:
        is_removed = bytearray(len(text))
        for i in range(len(text) - window + 1):
            if doc_id is not None and first_doc_ids[text[i : i + window]] < doc_id:
                is_removed[i : i + window] = b"\1" * window
        spans = tuple(run.span() for run in re.finditer(b"\1+", is_removed))
        retained = b"".join(
            text[slice(*run.span())] for run in re.finditer(b"\0+", is_removed)
        )
        results.append((doc_id, spans, retained))
    return results


def least_distance(pattern: list, text: list) -> int:
    """Return the minimum edit distance between the pattern and any substring of the text."""
    row = [0] * (len(text) + 1)
    for i, pattern_token in enumerate(pattern, start=1):
        prev_row, row = row, [i]
        for j, text_token in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_token != text_token),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return min(row)


def sha256(*texts: str) -> str:
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def leaf_hash(*fields: object) -> str:
    return sha256(
        *("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields)
    )


def build_merkle_tree(
    nodes: list[str], fan_out: int
) -> tuple[str, list[list[tuple[str, str]]]]:
    """Return the root hash and each leaf's proof: its left and right sibling hashes per level."""
    proofs = [[] for _ in nodes]
    positions = list(range(len(nodes)))
    while len(nodes) > 1:
        groups = [nodes[i : i + fan_out] for i in range(0, len(nodes), fan_out)]
        for leaf_index, position in enumerate(positions):
            positions[leaf_index], offset = divmod(position, fan_out)
            siblings = groups[positions[leaf_index]]
            proofs[leaf_index].append(
                ("".join(siblings[:offset]), "".join(siblings[offset + 1 :]))
            )
        nodes = [sha256(*siblings) for siblings in groups]
    return nodes[0], proofs


def build_manifest(rows: list[tuple], fan_out: int) -> list[tuple]:
    """Return ``(doc_id, position, leaf, subroot, root, proof)`` per ``(group, doc_id, leaf)`` row."""
    groups = defaultdict(list)
    for group, doc_id, leaf in sorted(
        rows, key=lambda row: (row[1] is None, row[1], row[2])
    ):
        groups[group is not None, (group or "").encode()].append((doc_id, leaf))
    sorted_groups = [groups[key] for key in sorted(groups)]
    subtrees = [
        build_merkle_tree([leaf for _, leaf in leaves], fan_out)
        for leaves in sorted_groups
    ]
    root, subroot_proofs = build_merkle_tree(
        [subroot for subroot, _ in subtrees], fan_out
    )
    return [
        (doc_id, position, leaf, subroot, root, (*proofs[position], *subroot_proof))
        for leaves, (subroot, proofs), subroot_proof in zip(
            sorted_groups, subtrees, subroot_proofs
        )
        for position, (doc_id, leaf) in enumerate(leaves)
    ]


def root_from_proof(node: str, proof: tuple) -> str:
    for left_siblings, right_siblings in proof:
        node = sha256(left_siblings, node, right_siblings)
    return node


def is_one_edit_apart(left: str, right: str) -> bool:
    shorter, longer = sorted([left, right], key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) == 1
    first_diff = next(
        (i for i, (a, b) in enumerate(zip(shorter, longer)) if a != b), len(shorter)
    )
    return shorter[first_diff:] == longer[first_diff + 1 :]


def spelling_variants(
    words: list[str], min_length: int, min_count: int, ratio: float
) -> Counter:
    """Compute ``(word, form, root, n, n_near, form_n)`` tuples by comparing words pairwise."""
    counts = {
        w: count
        for w, count in Counter(words).items()
        if len(w) >= min_length and count >= min_count
    }
    neighbors = {word: set() for word in counts}
    # One edit cannot change both the prefix and the suffix, so only compare words that share one.
    by_affix = defaultdict(list)
    affix_length = (min_length - 1) // 2
    for word in counts:
        by_affix[word[:affix_length], "start"].append(word)
        by_affix[word[len(word) - affix_length :], "end"].append(word)
    for left, right in (
        pair for group in by_affix.values() for pair in combinations(group, 2)
    ):
        if abs(len(left) - len(right)) <= 1 and is_one_edit_apart(left, right):
            neighbors[left].add(right)
            neighbors[right].add(left)
    best = {
        word: min(candidates, key=lambda w: (-counts[w], w))
        for word, candidates in neighbors.items()
        if candidates
    }
    forms = {
        word: form
        for word, form in best.items()
        if counts[form] >= ratio * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(forms[word]) if word in forms else word

    return Counter(
        (
            word,
            forms.get(word),
            find_root(word),
            counts[word],
            len(neighbors[word]),
            counts.get(forms.get(word)),
        )
        for word in counts
    )


_GOLDEN_GAMMA = 0x9E3779B97F4A7C15


def splitmix64(value: int) -> int:
    """Apply the SplitMix64 output function."""
    value %= 2**64
    value = (value ^ value >> 30) * 0xBF58476D1CE4E5B9 % 2**64
    value = (value ^ value >> 27) * 0x94D049BB133111EB % 2**64
    return value ^ value >> 31


def word_hash(word: bytes) -> int:
    blocks = (
        (word[i : i + 8].rjust(8, b"\0"), len(word) - i) for i in range(0, len(word), 8)
    )
    hashes = (
        splitmix64(int.from_bytes(block, "little") + remaining * _GOLDEN_GAMMA)
        for block, remaining in blocks
    )
    return sum(hashes) % 2**64


def ngram_hashes(hashes: list[int], offsets: tuple | range) -> list[int]:
    def hash_ngram(start: int) -> int:
        value = 0
        for offset in offsets:
            value = value * _GOLDEN_GAMMA + (hashes[start + offset] ^ offset)
        return splitmix64(value)

    return list(map(hash_ngram, range(len(hashes) - offsets[-1])))
