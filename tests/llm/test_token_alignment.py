"""Token alignment against a plain comparison of all tokens of each document."""

import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
from tokenizers import Tokenizer

from pulseboard.llm.token_alignment import align_tokenizers, gallop, piece_tokenizer

# Made up for the test: other scripts, control strings, long runs, tabs and line breaks.
TEXTS = [
    "The river runs down to the sea, and the sea runs to the river.", "The river runs.", "The river runs.",
    "<|endoftext|> and <s> or </s> are plain text", "Überall größere Häuser – naïve café", "東京は夜の七時", "🎉🎉 party‍ 👩‍👩‍👧",
    "a\tb\n\n  c   d ", " leading space", "ﬁne ligature", "=" * 9000, "x", " ", "", None, "ⅷ ½ ①", "don't we'll", " nbsp",
]


def plain_alignment(texts, folder):
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    char = {c: b for b, c in byte_characters().items()}
    names = {i: bytes(char[c] for c in t) for t, i in first.get_vocab(with_added_tokens=False).items() if all(c in char for c in t)}
    second = piece_tokenizer(os.path.join(folder, "piece_bpe_32k.model"))
    docs = []
    for text in texts:
        a = first.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        want = b" " + (text or "").encode()
        if not text or b"".join(names[i] for i in a) != want or b"".join(second.token_bytes[i] for i in b) != want:
            docs.append([])
            continue
        groups, end_a, end_b, a, b = [([], [])], 0, 0, list(a), list(b)
        while a or b:
            if end_a == end_b and groups[-1] != ([], []):
                groups.append(([], []))
            if end_a <= end_b:
                groups[-1][0].append(a.pop(0))
                end_a += len(names[groups[-1][0][-1]])
            else:
                groups[-1][1].append(b.pop(0))
                end_b += len(second.token_bytes[groups[-1][1][-1]])
        docs.append(groups)
    count = Counter(p for groups in docs for p in {(x, y) for a, b in groups for x in a for y in b})
    best = defaultdict(int)
    for (x, _), n in count.items():
        best[x] = max(best[x], n)
    out = []
    for i, groups in enumerate(docs):
        links = Counter((x, y) for a, b in groups for x in a for y in b)
        written = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        out.append((
            i, sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), sum(links.values()),
            sum(n for p, n in links.items() if count[p] == best[p[0]]), sum(n * count[p] for p, n in links.items()),
            hashlib.sha256(written.encode()).hexdigest() if groups else "",
        ))
    return out


def byte_characters():
    """The character that stands for each byte in a byte-level vocabulary."""
    out, shifted = {}, 0
    for b in range(256):
        if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174:
            out[b] = chr(b)
        else:
            out[b], shifted = chr(256 + shifted), shifted + 1
    return out


def rows(spark, texts):
    return spark.createDataFrame([(i, t, 0, "s") for i, t in enumerate(texts)], "doc_id long, text string, id int, shard string")


def aligned(docs, folder):
    return align_tokenizers(docs, os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))


def test_alignment_equals_plain_comparison(spark, tokenizer_dir):
    rng = np.random.default_rng(8)
    made = ["".join(map(chr, rng.choice([*range(32, 127), *range(160, 600), 0x4E2D, 0x1F600], 60))) for _ in range(40)]
    texts = TEXTS + made
    got = sorted(map(tuple, aligned(rows(spark, texts), tokenizer_dir).collect()))
    assert got == plain_alignment(texts, tokenizer_dir)
    assert sum(1 for r in got if r[1]) > 40


def test_repeated_and_missing_ids(spark, tokenizer_dir):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "a b"), (None, None)], "doc_id long, text string")
    got = [r.asDict() for r in aligned(docs, tokenizer_dir).collect()]
    assert sorted(str(r["doc_id"]) for r in got) == ["1", "1", "None", "None"]
    assert sorted(r["count_sum"] for r in got)[1:] == [6, 6, 6]
    assert aligned(docs.limit(0), tokenizer_dir).count() == 0


def test_gallop_finds_all_shared_numbers():
    rng = np.random.default_rng(2)
    for n, m in ((0, 5), (1, 1), (3, 400), (200, 900), (500, 500)):
        short, long = (np.sort(rng.choice(2000, k, replace=False)) for k in (n, m))
        i, j = gallop(short, long, rng.integers(0, m, n))
        assert (short[i] == long[j]).all() and set(short[i]) == set(short) & set(long)
