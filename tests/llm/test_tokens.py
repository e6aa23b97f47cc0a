"""Packing and vocabulary alignment: exact round trips and brute force over whole texts, odd ones included."""

import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest

from stockwise.llm import alignment, packing
from stockwise.llm.vocabulary import byte_level, pieces, vocabulary_path

SCHEMA = "doc_id long, text string, ids string, start int, `length` int, task string"
A, B = vocabulary_path("byte_bpe_50k.json"), vocabulary_path("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def docs(spark):
    """Repeated rows, NULLs, blanks, special names, other scripts, a text of one endless word and a very long one."""
    rng = random.Random(3)
    words = ["stock", "naïve", "don't", "\n\n", "日本語", "🙂", "12345", "  ", "<|endoftext|>", "</s>", "<0x0A>", "é", "\t", "Ωmega", "▁"]
    texts = [" ".join(rng.choice(words) for _ in range(rng.randrange(1, 60))) for _ in range(50)]
    texts += [None, "", " ", "\n", "a", "ab" * 6000, "plain words of a very long text " * 6000, "<s>", "x\x00y"]
    rows = [(i, t, "x", 1, 2, "t") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[2], rows[2], (None, "no id", None, None, None, None)], SCHEMA)


def test_sequences_hold_every_token_once(docs):
    encoder = byte_level(A)
    found = packing.pack_documents(docs, A, longest=64).collect()
    assert sorted(r.sequence_id for r in found) == list(range(len(found)))
    lengths = [r.length for r in sorted(found, key=lambda r: r.sequence_id)]
    assert lengths == sorted(lengths, reverse=True) and set(lengths) <= {1 << b for b in range(7)}
    expected = Counter()
    for r in docs.collect():
        ids = (*encoder._with_special.encode(r.text or "", add_special_tokens=False).ids, 1)
        expected[r.doc_id, ids] += 1
    key = lambda r: (r.doc_id is None, r.doc_id or 0, r.start)
    joined = Counter()
    for doc, parts in groupby(sorted(found, key=key), key=lambda r: r.doc_id):
        parts = list(parts)
        copies = sum(r.start == 0 for r in parts)
        first = parts[::copies]
        assert [r.start for r in first] == [sum(r.length for r in first[:i]) for i in range(len(first))]
        joined[doc, tuple(int(x) for r in first for x in np.frombuffer(r.ids, "<u4"))] += copies
    assert joined == expected


def test_packing_no_documents_and_wrong_length(docs):
    assert packing.pack_documents(docs.limit(0), A).count() == 0
    with pytest.raises(ValueError):
        packing.pack_documents(docs, A, longest=1000)


def test_blanks_that_the_fast_encoder_refuses():
    assert len(byte_level(A).encode(" " * 1_000_000, special=False)) > 0


def test_merge_equals_brute_force():
    rng = random.Random(8)
    for piece in (1, 3, 256):
        for _ in range(40):
            total = rng.randrange(1, 60)
            a, b = (np.array(sorted({*rng.sample(range(1, total + 1), rng.randrange(total)), total})) for _ in range(2))
            spans = [list(zip([0, *e], e)) for e in (a.tolist(), b.tolist())]
            links = [(i, j) for i, (s, e) in enumerate(spans[0]) for j, (t, f) in enumerate(spans[1]) if max(s, t) < min(e, f)]
            common = sorted({*a.tolist()} & {*b.tolist()})
            i, j, last_a, last_b = alignment.merge_ends(a, b, piece)
            assert list(zip(i.tolist(), j.tolist())) == links
            assert a[last_a].tolist() == b[last_b].tolist() == common


def aligned(text):
    """Links and written groups of one text, token by token."""
    a, b = byte_level(A)._plain.encode(f" {text}", add_special_tokens=False).ids if text else [], pieces(B).encode([text or ""])[0]
    spans = []
    for ids, known in ((a, byte_level(A).token_bytes), (b, pieces(B).token_bytes)):
        if b"".join(known[i] for i in ids) != f" {text}".encode():
            return [], [], [], ""
        ends = np.cumsum([len(known[i]) for i in ids]).tolist()
        spans.append(list(zip([0, *ends], ends, ids)))
    links, start = [], 0
    for s, e, i in spans[0]:
        while spans[1][start][1] <= s:
            start += 1
        links += [(i, j) for t, f, j in spans[1][start : start + e - s] if max(s, t) < min(e, f)]
    ends = sorted({e for _, e, _ in spans[0]} & {e for _, e, _ in spans[1]})
    sides = [[[str(i) for i, at in zip((t[2] for t in side), np.searchsorted(ends, [t[1] for t in side])) if at == g] for g in range(len(ends))] for side in spans] if len(ends) < 500 else None
    written = ";".join(",".join(x) + "|" + ",".join(y) for x, y in zip(*sides)) if sides else None
    return a, b, links, written


def test_alignment_equals_brute_force(docs):
    rows = docs.collect()
    expected = [(r.doc_id, *aligned(r.text)) for r in rows]
    count = Counter(x for r in expected for x in r[3])
    highest = {}
    for (_, b), n in count.items():
        highest[b] = max(highest.get(b, 0), n)
    got = alignment.align_vocabularies(docs, A, B, block_chars=500).collect()
    key = lambda r: (str(r[0]), r[1])
    wanted = sorted(((i, len(a), len(b), len(links), sum(count[x] == highest[x[1]] for x in links), sum(count[x] for x in links)) for i, a, b, links, _ in expected), key=key)
    assert sorted(((r.doc_id, r.n_a, r.n_b, r.n_links, r.n_best, r.count_sum) for r in got), key=key) == wanted
    written = {r[0]: r[4] for r in expected}
    for r in got:
        assert written[r.doc_id] in (None, r.groups)
        assert r.n_groups == (r.groups.count(";") + 1 if r.groups else 0)
    assert any(r.groups == "" and r.doc_id is not None for r in got)
    assert alignment.align_vocabularies(docs.limit(0), A, B).count() == 0
