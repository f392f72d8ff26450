"""Brute-force reference implementations of the corpus queries. Each takes ``(doc_id, text)`` rows."""

from __future__ import annotations

import hashlib
import math
import re
import string
import struct
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import combinations

import regex
import tiktoken
import xxhash
from tokenizers import Tokenizer

from tallygrid.llm import pii, quality, toxicity_features
from tallygrid.llm.bpe import read_ranks
from tallygrid.llm.pieces import resolve_tokenizer_file

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def word_ngrams(words: list[str], length: int) -> list[tuple[str, ...]]:
    return [
        tuple(words[start : start + length]) for start in range(len(words) - length + 1)
    ]


def find_repeated_positions(words: list[str], length: int, counts: Counter) -> set[int]:
    return {
        start + offset
        for start, ngram in enumerate(word_ngrams(words, length))
        if counts[ngram] > 1
        for offset in range(length)
    }


def substring_dedup(docs, window: int = 35) -> list[tuple]:
    counts = Counter(
        ngram for _, text in docs for ngram in word_ngrams(split_words(text), window)
    )
    rows = []
    for doc_id, text in docs:
        words = split_words(text)
        duplicate_positions = find_repeated_positions(words, window, counts)
        deduped_text = " ".join(
            word for i, word in enumerate(words) if i not in duplicate_positions
        )
        rows.append(
            (doc_id, len(words), len(duplicate_positions), sha256(deduped_text))
        )
    return rows


def simhash(text: str | None) -> int:
    words = split_words((text or "").translate(_LOWER))
    shingles = word_ngrams(words, min(len(words), 3)) if words else []
    bits = [
        f"{xxhash.xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    return int(
        "".join("01"[2 * column.count("1") > len(bits)] for column in zip(*bits))
        or "0",
        2,
    )


def components(nodes, edges) -> dict:
    """Map each node to the set of nodes in its connected component."""
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        if component_by_node[src] is not component_by_node[dst]:
            merged = component_by_node[src] | component_by_node[dst]
            component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


def near_duplicate_components(fingerprints, max_distance: int) -> dict:
    pairs = combinations(set(fingerprints), 2)
    return components(
        fingerprints,
        [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance],
    )


def simhash_near_dedup(docs) -> list[tuple]:
    fingerprints = [(doc_id, simhash(text)) for doc_id, text in docs]
    component_by_hash = near_duplicate_components(
        [value for _, value in fingerprints], 2
    )

    def get_cluster_id(value: int) -> int | None:
        return min(
            {
                doc_id
                for doc_id, other in fingerprints
                if other in component_by_hash[value]
            }
            - {None},
            default=None,
        )

    return [
        (doc_id, f"{value:016x}", get_cluster_id(value))
        for doc_id, value in fingerprints
    ]


def benchmark_decontamination(docs, items, window: int = 10) -> list[tuple]:
    def tokenize(text: str | None) -> list[str]:
        return re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_LOWER)
        )

    ngram_index = defaultdict(set)
    for item_id, text in items:
        for ngram in (
            word_ngrams(tokenize(text), min(len(tokenize(text)), window))
            if tokenize(text)
            else []
        ):
            ngram_index[ngram].add(item_id)
    rows, lengths = [], set(map(len, ngram_index))
    for doc_id, text in docs:
        words = tokenize(text)
        matches = [
            (start, ngram)
            for length in lengths
            for start, ngram in enumerate(word_ngrams(words, length))
            if ngram in ngram_index
        ]
        matched_positions = {
            start + offset for start, ngram in matches for offset in range(len(ngram))
        }
        item_ids = sorted(
            {
                str(item)
                for _, ngram in matches
                for item in ngram_index[ngram]
                if item is not None
            }
        )
        rows.append(
            (
                doc_id,
                len(words),
                len(matched_positions),
                len(item_ids),
                sha256(",".join(item_ids)),
                bool(matched_positions),
            )
        )
    return rows


def _fails_line_rule(lines: list[str], at: int, line_counts: Counter) -> bool:
    """Return whether ``lines[at]`` fails a quality rule. Only word lists and patterns come from the library."""
    line, size = lines[at], len(lines[at])
    entry_count = len(re.findall(r"\s[|>»›·•](?!\S)", line, re.ASCII)) + 1
    label = regex.sub(r"\A\P{L}+|(?<=\p{L})\P{L}+\Z", "", line).lower()
    if (
        entry_count > 2 and size <= 30 * entry_count
    ) or label in quality.NAVIGATION_LABELS:
        return True
    if size <= 200:
        phrases = regex.findall(
            rf"(?<!\p{{L}})(?:{'|'.join(quality.BOILERPLATE_PHRASES)})", line.lower()
        )
        if (
            re.search(quality.COPYRIGHT_PATTERN, line)
            or 2 * len("".join(re.findall(quality.LINK_PATTERN, line))) >= size
        ):
            return True
        signal_count = (line_counts[line] > 1) + bool(
            re.search(quality.LICENCE_PATTERN, line)
        )
        is_at_edge = at < 2 or at >= len(lines) - 2
        if (
            4 * len("".join(phrases)) >= 3 * size
            or 2 * signal_count + is_at_edge + min(len(phrases), 2) >= 3
        ):
            return True
    has_sentence_end = re.search(
        r"""[.!?…؟।]["'”’»)\]]*(?!\S)|[。！？]""", line, re.ASCII
    )
    return 10 * len(re.findall("[#*$%&|<>]", line)) > size or not has_sentence_end


def clean_text(text: str | None) -> tuple[str, int]:
    """Drop lines that fail a quality rule. Return the cleaned text and the dropped lines' code point count."""
    lines = (text or "").split("\n")
    line_counts = Counter(lines)
    failing = {
        i
        for i, line in enumerate(lines)
        if split_words(line) and _fails_line_rule(lines, i, line_counts)
    }
    return "\n".join(line for i, line in enumerate(lines) if i not in failing), sum(
        len(lines[i]) for i in failing
    )


def quality_rules(docs) -> list[tuple]:
    rows = []
    for doc_id, text in docs:
        words = split_words(text)
        lines = [line for line in (text or "").split("\n") if split_words(line)]
        repeated_count = len(
            find_repeated_positions(words, 3, Counter(word_ngrams(words, 3)))
        )
        counts = (
            sum(map(len, words)),
            len(re.findall("[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)),
        )
        failed = len(words) < 50 or 100 * repeated_count > 50 * len(words)
        removed_chars = clean_text(text)[1]
        rows.append(
            (
                doc_id,
                len(words),
                *counts,
                repeated_count,
                failed,
                not failed and 2 * removed_chars <= len(text),
                removed_chars,
            )
        )
    return rows


@cache
def tiktoken_encoding(name: str = "byte_bpe_50k.tiktoken") -> tiktoken.Encoding:
    ranks = read_ranks(resolve_tokenizer_file(name))
    return tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@cache
def library_tokenizer() -> Tokenizer:
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_file("byte_bpe_50k.json")))
    tokenizer.encode_special_tokens = True
    return tokenizer


def library_ids(text: str | None) -> list[int]:
    return library_tokenizer().encode(text or "", add_special_tokens=False).ids


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def bpe_round_trip(docs) -> list[tuple]:
    encoded = [
        (doc_id, tiktoken_encoding().encode_ordinary(text or ""), text or "")
        for doc_id, text in docs
    ]
    return [
        (doc_id, len(ids), sha256(_pack_ids(ids)), sha256(text))
        for doc_id, ids, text in encoded
    ]


def _signed_hash(text: str | None) -> int:
    return int.from_bytes(
        xxhash.xxh64_digest((text or "").encode(), seed=42), signed=True
    )


def wavelet_token_shards(docs) -> list[tuple]:
    rows, start = [], 0
    for doc_id, text in sorted(
        docs, key=lambda doc: (doc[0] is not None, doc[0], _signed_hash(doc[1]))
    ):
        ids = [*library_ids(text), 0]
        rows.append((doc_id, start, len(ids), zlib.crc32(_pack_ids(ids))))
        start += len(ids)
    return rows


def _extract_digits(match: re.Match) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", match[0])]


def _is_card(match: re.Match) -> bool:
    digits = _extract_digits(match)[::-1]
    checksum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 12 <= len(digits) <= 19 and checksum % 10 == 0


def _is_ip(match: re.Match) -> bool:
    return all(float(octet) <= 255 for octet in match[0].split("."))


def _span_report(docs, base_detectors: dict, extra_detectors: dict) -> list[tuple]:
    """Return per-document span counts and a digest for ``base_detectors``, plus the spans from all detectors."""
    rows = []
    for doc_id, text in docs:
        spans = sorted(
            (match.start(), order, kind, match.end())
            for order, (kind, (pattern, is_valid)) in enumerate(
                (base_detectors | extra_detectors).items()
            )
            for match in filter(is_valid, re.finditer(pattern, text or "", re.ASCII))
        )
        counts, entries = Counter(kind for _, _, kind, _ in spans), [
            f"{kind}:{start}:{end}" for start, _, kind, end in spans
        ]
        base_spans = ",".join(
            entry for entry in entries if entry.partition(":")[0] in base_detectors
        )
        rows.append(
            (
                doc_id,
                *(counts[kind] for kind in base_detectors),
                sha256(base_spans),
                ",".join(entries),
            )
        )
    return rows


def _is_iban(match: re.Match) -> bool:
    account = match[0].replace(" ", "")
    return (
        int("".join(str(int(char, 36)) for char in account[4:] + account[:4])) % 97 == 1
    )


def _make_proximity_check(keyword_pattern: str):
    """Build a predicate that looks for a keyword near a match, without searching past adjacent matches."""

    def has_nearby_keyword(match: re.Match) -> bool:
        matches = list(match.re.finditer(match.string))
        start = max(
            0,
            match.start() - pii.CONTEXT_CHARS,
            *(m.end() for m in matches if m.end() <= match.start()),
        )
        end = min(
            [
                match.end() + pii.CONTEXT_CHARS,
                *(m.start() for m in matches if m.start() >= match.end()),
            ]
        )
        context = (
            f"{match.string[start : match.start()]} {match.string[match.end() : end]}"
        )
        return bool(re.search(rf"(?i)\b({keyword_pattern})\b", context))

    return has_nearby_keyword


def personal_data(docs) -> list[tuple]:
    base_detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", _is_ip),
        "card": (r"[0-9]([ -]?[0-9])+", _is_card),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 9 <= len(_extract_digits(match)) <= 15,
        ),
    }
    iban_patterns = (
        rf"({'|'.join(codes.split())})\d\d( ?[A-Z\d]){{{size - 4}}}"
        for size, codes in pii.IBAN_COUNTRIES_BY_LENGTH.items()
    )
    extra_detectors = {
        "iban": (
            rf"(?<![^\W_])(?=[A-Z]{{2}})({'|'.join(iban_patterns)})(?![^\W_])",
            _is_iban,
        ),
        "ssn": (
            r"(?<![\d-])(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}(?![\d-])",
            _make_proximity_check("ssn|social security|taxpayer"),
        ),
        "local_phone": (
            r"(?<![\d+-])(\(\d{3}\) ?|\d{3}-)\d{3}-\d{4}(?![\d-])",
            _make_proximity_check("phone|telephone|tel|mobile|call|fax"),
        ),
    }
    return _span_report(docs, base_detectors, extra_detectors)


def _has_special_chars(match: re.Match) -> bool:
    unquoted = re.sub(r"""\A["']""", "", match[2]).rstrip("\"',;)]}")
    return len(match[2]) >= 6 and not re.fullmatch("[A-Za-z0-9+/_.=-]*", unquoted)


def secret_scan(docs) -> list[tuple]:
    """Report secret spans per document. Private keys without an END line are left to dedicated tests."""
    assign_prefix = r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *"""
    base_detectors = {
        "assign": (
            rf"""{assign_prefix}["']?([A-Za-z0-9+/_.=-]+)""",
            lambda match: len(match[2]) >= 6,
        ),
        "access": (r"AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 20),
        "hex": (r"[0-9a-f]+", lambda match: len(match[0]) >= 24),
    }
    extra_detectors = {
        "assign_value": (
            rf"""{assign_prefix}("[^"\n]+"|'[^'\n]+'|\S+)""",
            _has_special_chars,
        ),
        "private_key": (
            r"(?s)-----BEGIN [A-Z ]*PRIVATE KEY-----.*?-----END [A-Z ]*PRIVATE KEY-----",
            bool,
        ),
        "github_token": (r"gh[oprsu]_[A-Za-z0-9]+", lambda match: len(match[0]) >= 40),
        "slack_token": (r"xox[abprs]-[A-Za-z0-9-]+", lambda match: len(match[0]) >= 15),
        "web_token": (r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}", bool),
        "bearer_token": (r"(?<=Bearer )[\w.~+/-]{20,}=*", bool),
        "url_password": (r"(?<=://)[^\s:/@]+:[^\s/@]{3,}(?=@)", bool),
    }
    return _span_report(docs, base_detectors, extra_detectors)


def toxicity_terms(word: str) -> tuple[str, bool, list[str]]:
    """Return the word without surrounding punctuation, whether it is obfuscated, and its normalized form and stems."""
    stripped = word.strip(f"{string.punctuation}¡¿«»“”„‘’…")
    is_obfuscated = bool(
        regex.search(r"\pL[013457!$@*]+\pL|^(\pL[._-]){3,}\pL$", stripped)
    )
    normalized = (
        re.sub("[._-]", "", stripped.lower()).translate(
            toxicity_features.LEETSPEAK_TABLE
        )
        if is_obfuscated
        else stripped.lower()
    )
    return (
        stripped,
        is_obfuscated,
        [normalized, f"{normalized[:4]} ", f"{normalized[:6]} "],
    )


def build_toxicity_lexicon(examples) -> dict[str, float]:
    """Learn weights for the terms associated with toxicity from ``(text, toxic)`` examples."""
    votes = [Counter(), Counter()]
    for text, toxic in examples:
        words = split_words(text)
        for term, count in Counter(
            term for word in words for term in toxicity_terms(word)[2]
        ).items():
            votes[toxic][term] += round(
                1000 * min(count / (len(words) + 200) / 0.01, 1)
            )
    class_votes = {
        term: (positive, votes[0][term])
        for term, positive in votes[1].items()
        if positive > 1000
    }
    return {
        term: math.log((positive + 1000) / (negative + 1000))
        for term, (positive, negative) in class_votes.items()
        if 2 * positive >= 3 * negative
    }


def toxicity_measures(text: str, lexicon: dict[str, float]) -> list[float]:
    """Compute a text's toxicity feature vector, one word at a time."""
    words = split_words(text)
    parsed = [toxicity_terms(word) for word in words]
    word_count = max(len(words), 1)
    weights = [max(lexicon.get(term, 0) for term in terms) for _, _, terms in parsed]
    insult_hits = [
        i
        for i, (_, _, terms) in enumerate(parsed)
        if terms[0] in toxicity_features.INSULTS
    ]
    second_person_hits = [
        i
        for i, (_, _, terms) in enumerate(parsed)
        if terms[0] in toxicity_features.SECOND_PERSON
    ]
    lexicon_hits = [i for i, weight in enumerate(weights) if weight]
    return [
        len(lexicon_hits) / word_count,
        sum(weights) / word_count,
        sum(weights) / (len(words) + 200),
        sum(weights),
        max(weights, default=0),
        len(insult_hits) / word_count,
        len(second_person_hits) / word_count,
        max(
            (
                1 / max(abs(i - j), 1)
                for i in lexicon_hits + insult_hits
                for j in second_person_hits
            ),
            default=0,
        ),
        sum(len(stripped) > 1 and stripped.isupper() for stripped, _, _ in parsed)
        / word_count,
        sum(len(word) - len(stripped) for word, (stripped, _, _) in zip(words, parsed))
        / word_count,
        text.count("!") / word_count,
        sum(is_obfuscated for _, is_obfuscated, _ in parsed) / word_count,
    ]


def fit_isotonic(means: list[float], weights: list[int]) -> list[float]:
    """Fit isotonic regression with the max-min formula: the max over starts of the min weighted mean over ends."""

    def weighted_mean(start: int, end: int) -> float:
        return math.sumprod(means[start:end], weights[start:end]) / sum(
            weights[start:end]
        )

    indices = range(len(means))
    return [
        max(
            min(weighted_mean(start, end + 1) for end in indices[i:])
            for start in indices[: i + 1]
        )
        for i in indices
    ]


def assign_ring_shards(
    ids: list[int], shards: int = 16, virtual_nodes: int = 256
) -> dict[int, tuple[int, int]]:
    """Assign each id a ``(shard, slot)`` by consistent hashing, visiting ids in ring order and skipping full shards."""
    vnodes = [
        (shard, f"{shard}:{node}")
        for shard in range(shards)
        for node in range(virtual_nodes)
    ]
    ring = sorted(
        (xxhash.xxh64_intdigest(name.encode()) - 2**63, shard) for shard, name in vnodes
    )
    id_by_hash = {
        int.from_bytes(
            xxhash.xxh64_digest(struct.pack("<q", key), 42), signed=True
        ): key
        for key in ids
    }
    loads, assignments = Counter(), {}
    for doc_hash, doc_id in sorted(id_by_hash.items()):
        candidates = [shard for vnode_hash, shard in ring if vnode_hash >= doc_hash] + [
            shard for _, shard in ring
        ]
        shard = next(
            shard for shard in candidates if loads[shard] < len(ids[shard::shards])
        )
        assignments[doc_id] = (shard, loads[shard])
        loads[shard] += 1
    return assignments


def extract_alpha_tokens(text: str | None) -> list[str]:
    return re.findall("[A-Za-z\u00c0-\u00ff]+", (text or "").translate(_LOWER))


def spelling_groups(counts: dict[str, int], ratio: int = 5) -> list[tuple]:
    """Return ``(word, form, root, n, n_near, form_n)`` rows by linking words at edit distance 1."""
    neighbours = defaultdict(set)
    deletion_index = defaultdict(set)
    for word in counts:
        for i in range(len(word)):
            deletion_index[word[:i], word[i + 1 :]].add(word)
    for (prefix, suffix), words in deletion_index.items():
        for left, right in combinations(words | ({prefix + suffix} & counts.keys()), 2):
            neighbours[left].add(right)
            neighbours[right].add(left)
    top_neighbour = {
        word: min(
            neighbours[word], key=lambda other: (-counts[other], other), default=None
        )
        for word in counts
    }
    corrections = {
        word: form
        for word, form in top_neighbour.items()
        if form and counts[form] >= ratio * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(corrections[word]) if word in corrections else word

    return [
        (
            w,
            corrections.get(w),
            find_root(w),
            n,
            len(neighbours[w]),
            counts.get(corrections.get(w)),
        )
        for w, n in sorted(counts.items())
    ]


def group_conversations(turns) -> dict[int, list[tuple[str, str]]]:
    """Group ``(conv_id, turn, role, text)`` rows into an ordered ``(role, text)`` list per conversation."""
    rows = [
        (conv, turn is not None, turn, role or "", text or "")
        for conv, turn, role, text in turns
    ]
    conversations = defaultdict(list)
    for conv_id, _, _, role, text in sorted(row for row in rows if row[0] is not None):
        conversations[conv_id].append((role, text))
    return dict(conversations)


def trie_report(conversations: dict[int, list]) -> list[tuple]:
    """Return one row per prefix, computing subtree totals by adding each prefix's metrics to all its ancestors."""
    ids_by_prefix = defaultdict(list)
    child_counts = Counter()
    leaf_counts = Counter()
    saved_tokens = Counter()
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    child_counts.update(prefix[:-1] for prefix in ids_by_prefix if prefix)
    for prefix, ids in ids_by_prefix.items():
        is_leaf = not child_counts[prefix]
        token_count = len(split_words(prefix[-1][1])) if prefix else 0
        for depth in range(len(prefix) + 1):
            leaf_counts[prefix[:depth]] += is_leaf
            saved_tokens[prefix[:depth]] += (len(ids) - 1) * token_count
    rows = []
    for prefix, ids in ids_by_prefix.items():
        parent = ids_by_prefix[prefix[:-1]][0] if prefix else None
        metrics = (child_counts[prefix], leaf_counts[prefix], saved_tokens[prefix])
        terminal_ids = ",".join(
            str(conv_id)
            for conv_id in ids
            if len(conversations[conv_id]) == len(prefix)
        )
        rows.append(
            (ids[0], len(prefix), parent, len(ids), *metrics, sha256(terminal_ids))
        )
    return sorted(rows)


def apply_url_rules(url: str | None, rules) -> tuple:
    """Check every ``(verdict, host, path)`` rule and return ``(host, path, rule, verdict)`` for the longest match."""
    address = re.split("[?#]", (url or "").partition("://")[2])[0]
    host, slash, rest = address.partition("/")
    host, path = host.translate(_LOWER), slash + rest
    matches = [
        (len(domain + path_prefix), len(domain), verdict, domain + path_prefix)
        for verdict, domain, path_prefix in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
    ]
    _, _, verdict, rule = max(matches, default=[None] * 4)
    return host, path, rule, verdict
