"""Naive reference implementations of the corpus operators that process one document at a time."""

import html
import re
import string
import struct
import zlib
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import combinations

import numpy as np

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def compute_quality_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeat_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeat_positions),
        "base_failed": len(words) < 20 or 100 * len(repeat_positions) > 30 * len(words),
    }


def split_benchmark_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_ASCII_LOWER)
    )


def index_benchmark_ngrams(items):
    """Build an inverted index from n-gram to benchmark item IDs, grouped by n-gram length."""
    ngram_index = defaultdict(lambda: defaultdict(set))
    for item in items:
        words = split_benchmark_words(item["text"])
        size = min(13, len(words))
        for i in range(len(words) - size + 1) if words else ():
            ngram_index[size][tuple(words[i : i + size])].add(str(item["item_id"]))
    return ngram_index


def compute_contamination(text, ngram_index):
    words = split_benchmark_words(text)
    hit_positions = set()
    item_ids = set()
    for size, ids_by_ngram in ngram_index.items():
        for i in range(len(words) - size + 1):
            if matched_ids := ids_by_ngram.get(tuple(words[i : i + size])):
                hit_positions.update(range(i, i + size))
                item_ids |= matched_ids
    return {
        "n_words": len(words),
        "n_hit": len(hit_positions),
        "n_items": len(item_ids),
        "items_sha256": sha256(",".join(sorted(item_ids)).encode()).hexdigest(),
        "contaminated": bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    }


def shingles(text):
    words = split_words((text or "").lower())
    return Counter(
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))
    )


def find_duplicate_clusters(texts):
    """Map each ID to its cluster's lowest ID, comparing all pairs. Numbering repeats turns each multiset into a set."""
    shingle_sets = {
        doc_id: {
            hash((shingle, n))
            for shingle, count in shingles(text).items()
            for n in range(count)
        }
        for doc_id, text in texts.items()
    }
    clusters = {doc_id: {doc_id} for doc_id in texts}
    for (a, small), (b, large) in combinations(
        sorted(shingle_sets.items(), key=lambda item: len(item[1])), 2
    ):
        if (
            small
            and 5 * len(small) >= 4 * len(large)
            and 9 * len(small & large) >= 4 * (len(small) + len(large))
        ):
            merged = clusters[a] | clusters[b]
            clusters |= dict.fromkeys(merged, merged)
    return {doc_id: min(members) for doc_id, members in clusters.items()}


def detect_secrets_by_pattern(text):
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    hits = {
        "assign": [
            match
            for match in re.finditer(assignment_pattern, text or "")
            if len(match[2]) >= 12
        ],
        "access": [
            match
            for match in re.finditer("AKIA[A-Z0-9]+", text or "")
            if len(match[0]) >= 18
        ],
        "hex": [
            match
            for match in re.finditer("[0-9a-f]+", text or "")
            if len(match[0]) >= 16
        ],
    }
    spans = sorted(
        (match.start(), rank, match.end(), kind)
        for rank, kind in enumerate(hits)
        for match in hits[kind]
    )
    serialized = ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in spans)
    return {f"n_{kind}": len(matches) for kind, matches in hits.items()} | {
        "base_sha256": digest(serialized)
    }


def match_url_rule(url, rules):
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    host = host.translate(_ASCII_LOWER)
    matching_rules = [
        rule
        for rule in rules
        if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
    ]
    return (
        host,
        path,
        max(matching_rules, key=lambda rule: len(rule.host + rule.path), default=None),
    )


def extract_article_text(page):
    """Extract the article text. Assumes the page has a single article containing only a headline and paragraphs."""
    article = (page or "").partition("<article>")[2].partition("</article>")[0]
    blocks = (
        html.unescape(re.sub("<[^>]*>", "", block)).split()
        for block in re.split("</?(?:p|h1)>", article)
    )
    return "\n".join(" ".join(words) for words in blocks if words)


def pieces(text, tokenizer, max_tokens=4096):
    token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
    chunks = [
        (start, token_ids[start : start + max_tokens])
        for start in range(0, len(token_ids), max_tokens)
    ]
    return [
        (i, start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        for i, (start, ids) in enumerate(chunks)
    ]


def build_shingle_set(text, width=5):
    words = split_words((text or "").translate(_ASCII_LOWER))
    return {
        " ".join(words[i : i + width])
        for i in range(max(len(words) - width + 1, min(len(words), 1)))
    }


def find_jaccard_edges(shingle_sets, threshold_pct=80):
    """Map each index pair that meets the Jaccard threshold to its intersection size, comparing all pairs."""
    edges = {}
    for (a, small), (b, large) in combinations(
        sorted(enumerate(shingle_sets), key=lambda item: len(item[1])), 2
    ):
        if small and 100 * len(small) >= threshold_pct * len(large):
            overlap = len(small & large)
            if 100 * overlap >= threshold_pct * (len(small) + len(large) - overlap):
                edges[min(a, b), max(a, b)] = overlap
    return edges


def find_jaccard_components(docs, width=5, threshold_pct=80):
    shingle_sets = [build_shingle_set(doc["text"], width) for doc in docs]
    components = [{i} for i in range(len(docs))]
    for a, b in find_jaccard_edges(shingle_sets, threshold_pct):
        if components[a] is not components[b]:
            for i in (merged := components[a] | components[b]):
                components[i] = merged
    return [
        {
            "doc_id": doc["doc_id"],
            "n_shingles": len(shingle_set),
            "component_id": min(docs[i]["doc_id"] for i in members),
        }
        for doc, shingle_set, members in zip(docs, shingle_sets, components)
    ]


def periodic_runs(words, min_words=6, min_repeats=4):
    """Return the start, length and smallest period of each periodic run, found by comparing words at every lag."""
    word_ids = np.unique([word.encode().hex() for word in words], return_inverse=True)[
        1
    ]
    periods = {}
    for period in range(1, len(words) // min_repeats + 1):
        boundaries = np.flatnonzero(
            np.diff(
                word_ids[period:] == word_ids[:-period], prepend=False, append=False
            )
        )
        starts = boundaries[::2]
        lengths = boundaries[1::2] - boundaries[::2] + period
        for i in np.flatnonzero(lengths >= max(min_words, min_repeats * period)):
            periods.setdefault((int(starts[i]), int(lengths[i])), period)
    return sorted(
        ((*span, period) for span, period in periods.items()),
        key=lambda run: (run[0], run[2]),
    )


def collapsed(words, runs):
    dropped_positions = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return " ".join(word for i, word in enumerate(words) if i not in dropped_positions)


def digest(*texts):
    return sha256("".join(texts).encode()).hexdigest()


def compute_leaf_hash(row, fields):
    return digest(
        *(
            "-" if row[name] is None else f"{len(str(row[name]).encode())}:{row[name]}"
            for name in fields
        )
    )


def build_merkle_tree(hashes):
    """Return the Merkle root and each leaf's proof path: the sibling hash at each level and whether it is on the left."""
    paths, level = [[] for _ in hashes], 0
    while len(hashes) > 1:
        for leaf_index, path in enumerate(paths):
            sibling = leaf_index >> level ^ 1
            path.append(
                {
                    "sibling": hashes[sibling] if sibling < len(hashes) else None,
                    "on_left": sibling % 2 == 0,
                }
            )
        hashes, level = [
            digest(*hashes[i : i + 2]) for i in range(0, len(hashes), 2)
        ], level + 1
    return next(iter(hashes), None), paths


def build_merkle_proofs(rows, fields):
    """Pair each row with its leaf hash, subroot, root and proof, using one subtree per ``lang`` sorted by ``doc_id``."""
    groups = defaultdict(list)
    for row in sorted(
        rows,
        key=lambda row: (
            row["doc_id"] is not None,
            row["doc_id"],
            compute_leaf_hash(row, fields),
        ),
    ):
        groups[row["lang"] is not None, (row["lang"] or "").encode()].append(row)
    sorted_groups = [groups[key] for key in sorted(groups)]
    subtrees = [
        build_merkle_tree([compute_leaf_hash(row, fields) for row in group])
        for group in sorted_groups
    ]
    root, subroot_paths = build_merkle_tree([subroot for subroot, _ in subtrees])
    return [
        (
            row,
            {
                "leaf": compute_leaf_hash(row, fields),
                "subroot": subroot,
                "root": root,
                "proof": path + subroot_path,
            },
        )
        for group, (subroot, paths), subroot_path in zip(
            sorted_groups, subtrees, subroot_paths
        )
        for row, path in zip(group, paths)
    ]


def folded(node_hash, proof):
    for step in proof:
        node_hash = (
            digest(step["sibling"], node_hash)
            if step["on_left"]
            else digest(node_hash, step["sibling"] or "")
        )
    return node_hash
