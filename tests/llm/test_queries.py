"""The corpus queries over a folder of small tables, against plain Python."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from meteolake.llm import alignment, line_dedup, queries, ranked_search

SHARED = "  A line that several documents share, word for word"
LINES = [
    f"{SHARED}\nown line of the first document\n{SHARED}", f"{SHARED.upper()} \t\r\nshort\nshort", f"short\n\n{SHARED}\nshort", f"{SHARED}\n{SHARED}",
    "short\nA line in two documents only, so it stays", "A line in two documents only, so it stays\n", "\n\n", "äöü äöü äöü äöü ä", "äöü äöü äöü äöü ä",
]


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def kept_lines(texts: dict[int, str | None]) -> dict[int, tuple[int, int, str]]:
    def key(line: str) -> str:
        return re.sub("[A-Z]", lambda letter: letter[0].lower(), line.strip("\x20\x09\x0a\x0b\x0c\x0d"))

    holders = defaultdict(set)
    for number, text in texts.items():
        for line in (text or "").split("\n"):
            holders[key(line)].add(number)
    found = {}
    for number, text in texts.items():
        lines = (text or "").split("\n")
        kept = [line for line in lines if len(key(line)) < 20 or len(holders[key(line)]) < 3 or max(holders[key(line)]) == number]
        found[number] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return found


def test_lines_come_and_go_with_documents(spark, tmp_path):
    """Any order of additions and deletions gives what the remaining documents alone give."""
    texts = {number: text for number, text in enumerate(LINES * 2)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    index = line_dedup.add_documents(docs.where("doc_id < 12"))
    index.write(str(tmp_path / "index"))
    index = line_dedup.delete_documents(docs.where("doc_id % 3 = 0 OR doc_id = 11"), line_dedup.read_index(spark, str(tmp_path / "index")))
    index = line_dedup.add_documents(docs.where("doc_id >= 12"), index)
    index = line_dedup.delete_documents(docs.where("doc_id IN (12, 13, 15, 999)"), index)
    left = {number: text for number, text in texts.items() if (number % 3 and number < 12 and number != 11) or number in (14, 16, 17)}
    rows = docs.where(docs.doc_id.isin(list(left)))
    kept = {row.doc_id: row.text for row in line_dedup.remove_repeated_lines(rows, index).collect()}
    assert kept == {number: text for number, (_, _, text) in kept_lines(left).items()}
    index = line_dedup.delete_documents(rows, index)
    assert index.references.count() == index.counts.count() == 0
    assert not any(np.frombuffer(row["filter"], np.uint16).any() for row in index.filters.collect())
    assert line_dedup.remove_repeated_lines(docs.where("false")).count() == 0


def test_cuckoo_filter_gives_back_what_it_took():
    keys = np.random.default_rng(5).integers(-(1 << 63), 1 << 63, 400_000)
    held = line_dedup.CuckooFilter()
    held.add(keys[:200_000])
    assert held.holds(keys[:200_000]).all() and held.holds(keys[200_000:]).mean() < 0.001
    held.remove(keys[:100_000])
    assert line_dedup.CuckooFilter(held.table.tobytes()).holds(keys[100_000:200_000]).all()
    held.remove(keys[100_000:200_000])
    assert not held.table.any()
    with pytest.raises(KeyError):
        held.remove(keys[:1])
    with pytest.raises(OverflowError):
        held.add(keys)


def ranked(texts: list[str | None], items: list[tuple]) -> set[tuple[int, int, int, int]]:
    pattern = "[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+"

    def terms(text: str | None) -> list[str]:
        return [re.sub("[A-Z]", lambda letter: letter[0].lower(), term) for term in re.findall(pattern, text or "")]

    counts = [Counter(terms(text)) for text in texts]
    n, total = sum(map(bool, counts)), sum(map(Counter.total, counts))
    held = Counter(term for own in counts for term in own)
    wanted = defaultdict(set)
    for item_id, text in items:
        wanted[item_id].update(terms(text))
    found = set()
    for item_id, own in wanted.items():
        scores = []
        for number, tf in enumerate(counts):
            size = 10 + 90 * tf.total() * n // total
            weights = {term: math.floor(1000 * math.log((2 * n + 2) / (2 * held[term] + 1))) for term in own if term in tf}
            scores.append((-sum(weight * (10**9 * tf[term] // (1000 * tf[term] + 8 * size)) for term, weight in weights.items()), number))
        if item_id is not None:
            found |= {(item_id, rank, number, -score) for rank, (score, number) in enumerate(sorted(scores)[:10], 1) if score}
    return found


def test_scores_are_resolved_from_partial_reads():
    """Documents that can't reach the best need no exact score; ties at the k-th place are all returned."""
    draw = np.random.default_rng(2)
    scores = np.zeros((3, 5000), np.int64)
    scores[:, :4000] = draw.integers(1, 50, (3, 4000))
    scores[:, [7, 8, 9, 3000]] = [[900, 900, 800, 800]] * 3
    lists = [(order := np.argsort(-own, kind="stable")[:4000], own[order]) for own in scores]
    found, exact = ranked_search.narrow_scores(lists, 5000, 3)
    assert dict(zip(found.tolist(), exact.tolist(), strict=True)) == {7: 2700, 8: 2700, 9: 2400, 3000: 2400}
    assert not len(ranked_search.narrow_scores(lists, 5000, 3, floor=2701)[0])


def overlaps(texts: list[str | None]) -> dict[int, tuple]:
    a = Tokenizer.from_file(queries.tokenizer_path(queries.BYTE_TOKENIZER))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=queries.tokenizer_path(queries.PIECE_TOKENIZER))
    a_bytes = {number: token for token, number in alignment.byte_level_ranks(queries.tokenizer_path(queries.BYTE_TOKENIZER)).items()}
    b_bytes = alignment.piece_bytes(b)
    rows = {}
    for number, text in enumerate(texts):
        ids = (a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)) if text else ([], [])
        spans = []
        for own, names in zip(ids, (a_bytes, b_bytes), strict=True):
            ends = np.cumsum([0, *(len(names[token]) for token in own)]).tolist()
            spans.append(list(zip(ends, ends[1:], own)))
        same = b"".join(a_bytes[token] for token in ids[0]) == b"".join(b_bytes[token] for token in ids[1]) == (" " + (text or "")).encode()
        rows[number] = spans if same else [[], []]
    counts, links = Counter(), {}
    for number, (left, right) in rows.items():
        links[number] = [(i, j) for start, end, i in left for other, last, j in right if start < last and other < end]
        counts.update(links[number])
    most = defaultdict(int)
    for (_, j), count in counts.items():
        most[j] = max(most[j], count)
    found = {}
    for number, (left, right) in rows.items():
        ends = sorted({end for _, end, _ in left} & {end for _, end, _ in right})
        groups = [
            "|".join(",".join(str(token) for _, last, token in side if start < last <= end) for side in (left, right))
            for start, end in zip([0, *ends], ends)
        ]
        own = links[number]
        best = sum(counts[link] == most[link[1]] for link in own)
        found[number] = (len(left), len(right), len(groups), len(own), best, sum(counts[link] for link in own), sha(";".join(groups)) if left else "")
    return found
