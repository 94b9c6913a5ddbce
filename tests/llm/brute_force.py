"""Brute-force reference implementations of the corpus operators in pure Python."""

import hashlib
import math
import re
import string
from collections import Counter, defaultdict
from collections.abc import Iterable
from functools import cache
from itertools import pairwise

WHITESPACE = " \t\n\v\f\r"
ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
SPEAKERS = ("user", "assistant")


def compute_conversation_repairs(
    rows: Iterable[tuple], costs: tuple = (2, 3, 2, 1)
) -> dict:
    """Return each conversation's report and repaired turns from (id, turn, role, text) rows."""
    turns_by_id = defaultdict(list)
    for conv_id, turn, role, text in rows:
        turns_by_id[conv_id].append((turn, role or "", text or ""))
    return {
        conv_id: _repair_conversation(conv_id, turns, *costs)
        for conv_id, turns in turns_by_id.items()
    }


def _repair_conversation(
    conv_id: object,
    rows: list[tuple],
    rerole_cost: int,
    delete_cost: int,
    insert_cost: int,
    truncation_cost: int,
):
    rows = sorted(rows, key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
    faults, seen = [], set()
    for _, role, text in rows:
        last_char = text.rstrip(WHITESPACE)[-1:]
        fault_flags = {"blank": not last_char, "duplicate": (role, text) in seen}
        fault_flags["truncated"] = last_char not in ".!?"
        faults.append(next((name for name in fault_flags if fault_flags[name]), None))
        seen.add((role, text))

    def encode_roles(turns: tuple) -> str:
        return "".join(role[:1] or "?" for role, _ in turns)

    def prune_scripts(scripts: list[tuple]) -> list[tuple]:
        """Keep the cheapest valid suffix for each starting role, as no other can be optimal."""
        best = {}
        for script in sorted(scripts):
            if re.fullmatch("s(ua)+|a?(ua)*", encode_roles(script[2])):
                best.setdefault(encode_roles(script[2])[:1], script)
        return list(best.values())

    def add_insertions(scripts: list[tuple]) -> list[tuple]:
        for role in SPEAKERS * 3:
            extended = [
                (c + insert_cost, f"I{a}", ((role, ""), *t)) for c, a, t in scripts
            ]
            scripts = prune_scripts(scripts + extended)
        return scripts

    scripts = add_insertions([(0, "", ())])
    for (_, role, text), fault in reversed(list(zip(rows, faults))):
        edits = [("D", delete_cost, ())]
        if fault not in ("blank", "duplicate"):
            penalty = truncation_cost if fault else 0
            edits.append(("K", penalty, ((role, text),)))
            edits += [
                ("R", rerole_cost + penalty, ((new_role, text),))
                for new_role in SPEAKERS
            ]
        candidates = [
            (c + n, edit + a, emitted + t)
            for edit, n, emitted in edits
            for c, a, t in scripts
        ]
        scripts = add_insertions(prune_scripts(candidates))
    cost, audit, turns = min(
        s for s in scripts if re.fullmatch("(s?(ua)+)?", encode_roles(s[2]))
    )
    turn_numbers = {turn for turn, _, _ in rows if turn is not None}
    transcript = "\n".join(f"{role}:{text}" for role, text in turns)
    report = {
        "conv_id": conv_id,
        "gaps": (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        **{name: faults.count(name) for name in ("blank", "duplicate", "truncated")},
        "illegal": sum(
            a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in pairwise(rows)
        ),
        "cost": cost,
        "audit": audit,
        "repaired_sha256": hashlib.sha256(transcript.encode()).hexdigest(),
    }
    return report, list(turns)


def extract_words(text: str | None) -> list[str]:
    return re.findall("[A-Za-zÀ-ÿ]+", (text or "").translate(ASCII_LOWER))


def find_spelling_variants(
    words: Iterable[str], min_length: int = 7, min_count: int = 2, dominance: float = 10
) -> list[dict]:
    """Find variants one edit apart, using word prefixes and suffixes as blocking keys."""
    counts = {
        w: n
        for w, n in Counter(words).items()
        if len(w) >= min_length and n >= min_count
    }
    key_length = (min_length - 1) // 2
    blocks = defaultdict(set)

    def get_blocking_keys(word: str) -> list[tuple]:
        return [("head", word[:key_length]), ("tail", word[len(word) - key_length :])]

    for word in counts:
        for key in get_blocking_keys(word):
            blocks[key].add(word)
    variants = {
        w: {
            v
            for key in get_blocking_keys(w)
            for v in blocks[key]
            if _is_one_edit_apart(w, v)
        }
        for w in counts
    }
    dominant_forms = {}
    for word, candidates in variants.items():
        best = min(
            candidates,
            key=lambda candidate: (-counts[candidate], candidate),
            default=None,
        )
        if best is not None and counts[best] >= dominance * counts[word]:
            dominant_forms[word] = best

    def find_root(word: str) -> str:
        return find_root(dominant_forms[word]) if word in dominant_forms else word

    return [
        {
            "word": w,
            "form": dominant_forms.get(w),
            "root": find_root(w),
            "n": n,
            "n_near": len(variants[w]),
        }
        | {"form_n": counts.get(dominant_forms.get(w))}
        for w, n in counts.items()
    ]


def _is_one_edit_apart(first: str, second: str) -> bool:
    short, long = sorted((first, second), key=len)
    if first == second or len(long) - len(short) > 1:
        return False
    prefix_length = next(
        (i for i, (a, b) in enumerate(zip(short, long)) if a != b), len(short)
    )
    return (
        short[prefix_length + (len(short) == len(long)) :] == long[prefix_length + 1 :]
    )


def tf_idf_vectors(texts: dict, labels: dict, emphasis: float) -> dict:
    """Return unit TF-IDF vectors over words and stems; ``labels`` defines the training examples."""

    def count_terms(text: str) -> Counter:
        words = re.findall(
            f"[^{re.escape(WHITESPACE + string.punctuation)}]+", text.lower()
        )
        encoded_words = [word.encode() for word in words]
        return Counter(
            encoded_words + [word[:5] for word in encoded_words if len(word) > 5]
        )

    counts = {doc_id: count_terms(text) for doc_id, text in texts.items()}
    doc_freq = Counter(term for term_counts in counts.values() for term in term_counts)
    class_freq = Counter(
        (term, label) for n, label in labels.items() for term in counts[n]
    )
    class_sizes = Counter(labels.values())

    @cache
    def compute_weight(term: bytes) -> float:
        term_rate = (class_freq[term, 0] + class_freq[term, 1]) / len(labels)
        idf = 1 + math.log(
            (1 + len(texts)) / (1 + (doc_freq[term] if term_rate else 1))
        )
        if class_freq[term, 1] <= term_rate * class_sizes[1]:
            return idf
        cells = [(class_freq[term, n], term_rate * class_sizes[n]) for n in class_sizes]
        cells += [
            (class_sizes[n] - class_freq[term, n], (1 - term_rate) * class_sizes[n])
            for n in class_sizes
        ]
        g_stat = 2 * sum(
            observed * math.log(observed / expected)
            for observed, expected in cells
            if observed
        )
        return idf * (1 + emphasis * g_stat**3 / (g_stat**3 + 20**3))

    def vectorize(term_counts: Counter) -> dict:
        raw = {
            term: (1 + math.log(count)) * compute_weight(term)
            for term, count in term_counts.items()
        }
        norm = math.hypot(*raw.values())
        return {term: value / norm for term, value in raw.items()}

    return {doc_id: vectorize(term_counts) for doc_id, term_counts in counts.items()}


def compute_quality_metrics(text: str | None) -> dict:
    words = re.findall(f"[^{WHITESPACE}]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.strip(WHITESPACE)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 50
        or 100 * len(repeated_positions) > 50 * len(words),
    }


def remove_frequent_lines(texts: dict) -> dict:
    """Return each document's original and retained lines.

    A line is retained if it is blank or its normalized form occurs in fewer than ten documents.
    """

    def normalize(line: str) -> str:
        return line.strip(WHITESPACE).translate(ASCII_LOWER)

    doc_lines = {doc_id: (text or "").split("\n") for doc_id, text in texts.items()}
    doc_freq = Counter(
        key for lines in doc_lines.values() for key in set(map(normalize, lines)) - {""}
    )
    return {
        n: (lines, [line for line in lines if doc_freq[normalize(line)] < 10])
        for n, lines in doc_lines.items()
    }
