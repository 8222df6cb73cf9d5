"""Corpus operators against plain readings of their rules, on small made-up texts."""

import hashlib
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pulseboard.llm import chat_format, embedding_dedup, language_id, line_dedup, ngram_join, packing, passage_dedup
from pulseboard.llm import quality_rules, source_mixing, toxicity
from pulseboard.llm.text_arrays import byte_grams, slices

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id long, hash string"


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: random ones, near and exact copies, repeats, empty, null and odd white space."""
    rng = random.Random(4)
    vocabulary = ["".join(rng.choices("abcdeé", k=rng.randint(1, 7))) for _ in range(300)]
    line = lambda n: " ".join(rng.choices(vocabulary, k=n))
    block = "\n".join(line(12) for _ in range(8))
    out = [block + "\n" + line(30), line(9) + "\n" + block, block, block, None, "", " \n\t ", "one", "One two"]
    long = line(400).split(" ")
    for i in range(12):
        changed = list(long)
        changed[i * 30] = "changed"
        out.append(" ".join(changed))
    out += ["same " * 90, "a b  c\r\nd\x0b" + line(50), line(20000), "#" * 40 + " $ " * 30]
    return dict(enumerate(out + [line(rng.randint(1, 90)) for _ in range(30)]))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if i % 7 == 0 else "aa", f"s{i % 3}" if i % 5 else None, len(t or ""), 1, "x") for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_passages_that_recur_are_removed(docs, empty, texts):
    length = 10
    windows = Counter(tuple(w[i : i + length]) for w in map(words, texts.values()) for i in range(len(w) - length + 1))
    got = {r.doc_id: r for r in passage_dedup.remove_recurring_passages(docs, length).collect()}
    assert len(got) == len(texts)
    for i, text in texts.items():
        found = words(text)
        gone = {j + k for j in range(len(found) - length + 1) if windows[tuple(found[j : j + length])] > 1 for k in range(length)}
        assert (got[i].n_words, got[i].n_removed) == (len(found), len(gone)), i
        assert got[i].kept == " ".join(w for j, w in enumerate(found) if j not in gone)
    assert passage_dedup.remove_recurring_passages(empty).count() == 0


@pytest.mark.parametrize(("size", "percent", "tile"), [(3, 90, 1500), (5, 80, 1500), (3, 90, 4)])
def test_jaccard_groups_match_all_pairs(docs, empty, texts, size, percent, tile, monkeypatch):
    monkeypatch.setattr(ngram_join, "TILE_DOCS", tile)
    sets = {}
    for i, text in texts.items():
        found = words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(found[j : j + size]) for j in range(max(1, len(found) - size + 1))} if found else set()
    group = {i: i for i in sets}
    for i, a in sets.items():
        for j, b in sets.items():
            if i < j and a and 100 * len(a & b) >= percent * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.jaccard_groups(docs, size, percent).collect()}
    assert got == {i: (len(s), group[i]) for i, s in sets.items()}
    assert ngram_join.jaccard_groups(empty).count() == 0


def without_repeated_lines(texts):
    """A plain reading of the rule for texts without blank lines."""
    seen, want = set(), {}
    for i in sorted(texts):
        lines = (texts[i] or "").split("\n")
        gone = set()
        for k, line in enumerate(lines):
            for n in [2] * (k + 1 < len(lines)) + [1] * (len(words(line)) > 50):
                block = "\n".join(lines[k : k + n])
                if block.strip():
                    gone |= set(range(k, k + n)) if block in seen else set()
                    seen.add(block)
        want[i] = None if texts[i] is None else "\n".join(x for k, x in enumerate(lines) if k not in gone)
    return want


@pytest.mark.parametrize(("shared", "one", "other", "percent"), [(4, 1, 0, 80), (8, 1, 1, 80), (16, 2, 2, 80), (9, 1, 0, 90), (18, 1, 1, 90)])
def test_sets_at_the_threshold_share_a_rare_shingle(shared, one, other, percent):
    rng = np.random.default_rng(5)
    for _ in range(3000):
        found = rng.integers(0, 1 << 64, shared + one + other, np.uint64)
        a, b = np.sort(found[: shared + one]), np.sort(np.append(found[:shared], found[shared + one :]))
        # Shared shingles have at least two holders, here often more than the others.
        holders = dict(zip(found.tolist(), np.append(rng.integers(2, 9, shared), rng.integers(1, 5, one + other)).tolist()))
        keys = [ngram_join.rarest(s, np.array([holders[x] for x in s.tolist()]), percent) for s in (a, b)]
        assert len(np.intersect1d(*keys))


def test_documents_of_one_template_are_no_candidates(spark):
    """Half of each made-up text is shared by all, the other half its own."""
    rng = random.Random(6)
    word = lambda: "".join(rng.choices("abcdefghij", k=6))
    template = " ".join(word() for _ in range(100))
    rows = [(i, f"{template} {' '.join(word() for _ in range(100))}") for i in range(1000)]
    docs = spark.createDataFrame([*rows, (1000, rows[7][1] + " more")], "id long, text string")
    links = {tuple(sorted((r.a, r.b))) for r in ngram_join.candidate_links(docs, 5, 80, 200_000).collect() if r.a != r.b}
    assert links == {(7, 1000)}


def test_repeated_lines_keep_their_first_copy(docs, empty, texts):
    out = line_dedup.remove_repeated_lines(docs)
    want = without_repeated_lines(texts)
    assert out.dtypes == docs.dtypes
    assert {r.doc_id: r.text for r in out.collect()} == want
    assert want[1] == texts[1].split("\n")[0] and want[2] == want[3] == ""
    assert line_dedup.remove_repeated_lines(empty).count() == 0


def test_borders_survive_an_inserted_line(spark):
    """Made-up lines: one more line moves no border but those beside it."""
    lines = [f"line {i} of the text" for i in range(200)]
    rows = [(0, 0, "\n".join(lines)), (1, 0, "\n".join([*lines[:90], "a new one", *lines[90:]]))]
    hashes = line_dedup.line_hashes(spark.createDataFrame(rows, "id long, version long, text string"))
    found = {r.id: set(r.starts) for r in hashes.select("id", line_dedup.chunk_borders(F.col("hashes")).alias("starts")).collect()}
    assert 25 < len(found[0]) < 80
    moved = {i if i < 90 else i + 1 for i in found[0]}
    assert moved ^ found[1] <= {90, 91}
    spans = line_dedup.repeated_spans(line_dedup.chunks(hashes), "test-chunks").where("later").collect()
    assert sum(r.end - r.start for r in spans) > 100


def test_short_passages_go_whatever_surrounds_them(spark):
    line = lambda name, n=30: " ".join(f"{name}{k}" for k in range(n))
    rows = [(0, f"{line('a')}\n{line('b')}\n\n{line('c')}\n{line('long', 51)}\nThanks")]
    for i in range(1, 20):
        rows.append((i, f"{line(f'x{i}')}\n{line('b')}\n\n{line('c')}\n\n{line(f'y{i}')}\n{line('long', 51)}\n{line(f'z{i}')}\n\nThanks"))
    rows.append((1, f"{line('other')}\n{line('a')}\n{line('b')}"))
    out = line_dedup.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    want = [rows[0], (1, line("other"))] + [(i, f"{line(f'x{i}')}\n{line(f'y{i}')}\n{line(f'z{i}')}\n\nThanks") for i in range(1, 20)]
    assert sorted(map(tuple, out)) == sorted(want)


def test_statistics_match_a_plain_count(docs, texts):
    for r in quality_rules.text_statistics(docs).collect():
        text = texts[r.doc_id] or ""
        found = words(text)
        windows = [tuple(found[i : i + 8]) for i in range(len(found) - 7)]
        counts = Counter(windows)
        repeat = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(8)}
        lines = [x for x in text.split("\n") if words(x)]
        assert r.n_words == len(found) and r.word_chars == sum(map(len, found))
        assert r.n_symbols == len(re.findall(r"[#*$%&|<>]", text))
        assert r.n_dup_lines == len(lines) - len(set(lines)) and r.n_repeat_words == len(repeat)


def test_rules_find_the_fault_and_spare_good_texts(spark, empty):
    # Made-up documents: every fourth is full of symbols; one good text has a single one.
    text = lambda i: " ".join(f"w{i}x{k}" + ("#" if i % 4 == 0 else "") for k in range(40)) + (" $" if i == 1 else "")
    docs = spark.createDataFrame([(i, text(i)) for i in range(200)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(2, 160)], "doc_id long, quality int")
    judged = {r.doc_id: r.kept for r in quality_rules.judge_quality(docs, labels).collect()}
    assert judged == {i: i % 4 > 0 for i in range(200)}
    assert quality_rules.judge_quality(docs, labels.limit(0)).where("kept").count() == 200
    assert quality_rules.judge_quality(empty, labels).count() == 0


def test_rules_find_a_rare_mild_fault_beside_common_ones(spark):
    # Made-up documents: some in capitals, some full of symbols, and a few with fewer symbols.
    def text(i, kind):
        found = [f"w{i:04}x{k:02}" for k in range(40)]
        if kind == "capitals":
            return " ".join(found).upper()
        marks = {"full": ["##"] * 40, "mild": ["#"] * 12 + [""] * 28, "good": ["#" * (i % 3 == 0)] + [""] * 39}[kind]
        return " ".join(map("".join, zip(found, marks, strict=True)))

    kinds = ["capitals"] * 200 + ["full"] * 60 + ["mild"] * 24 + ["good"] * 250
    random.Random(1).shuffle(kinds)
    docs = spark.createDataFrame([(i, text(i, k)) for i, k in enumerate(kinds)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(k == "good")) for i, k in enumerate(kinds)], "doc_id long, quality int")
    judged = {r.doc_id: r.kept for r in quality_rules.judge_quality(docs, labels).collect()}
    assert judged == {i: k == "good" for i, k in enumerate(kinds)}


def test_texts_without_words_are_rejected(spark, docs, texts):
    labels = spark.createDataFrame([(i, i % 2, 0) for i in texts], "doc_id long, quality int, toxic int")
    kept = {r.doc_id: r.kept for r in quality_rules.judge_quality(docs, labels).collect()}
    assert set(kept) == set(texts) and not any(kept[i] for i in texts if len(words(texts[i])) < 20)
    # Without a toxic example all texts get one score; with no weight at all no text is drawn.
    scores = toxicity.score_toxicity(docs, toxicity.learn_toxicity(docs, labels))
    assert scores.select("score").distinct().count() == 1 and scores.count() == len(texts)
    assert source_mixing.mix_sources(docs, {"s0": 0.0}).count() == 0


def test_mixing_reaches_its_weights(spark, docs, empty):
    rows = spark.range(6000).selectExpr("id AS doc_id", "repeat('x', 10) AS text", "if(id % 3 = 0, 'a', 'b') AS source")
    out = source_mixing.mix_sources(rows, {"a": 3.0, "b": 1.0})
    counts = {r.source: r["count"] for r in out.groupBy("source").count().collect()}
    assert abs(counts["a"] - 4500) < 250 and abs(counts["b"] - 1500) < 150
    assert sorted(out.collect()) == sorted(source_mixing.mix_sources(rows.repartition(5), {"a": 3.0, "b": 1.0}).collect())
    assert source_mixing.mix_sources(docs).columns == docs.columns and source_mixing.mix_sources(empty).count() == 0


def test_poisson_counts_invert_the_distribution(spark):
    rows = spark.createDataFrame([(r, u) for r in (0.0, 0.3, 2.0, 900.0) for u in (0.01, 0.5, 0.99)], "r double, u double")
    for rate, u, n in rows.select("r", "u", source_mixing.poisson_count(F.col("r"), F.col("u"))).collect():
        terms = np.cumsum([0.0, *np.log(rate / np.arange(1, 1200))]) - rate if rate else np.array([0.0])
        assert n == int((np.cumsum(np.exp(terms)) <= u).sum())


def test_packing_places_every_token_once(docs, empty, texts, tokenizer_dir):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/byte_bpe_50k.json")
    pieces = packing.pack_documents(docs, f"{tokenizer_dir}/byte_bpe_50k.tiktoken", 256).collect()
    of, sequences = {}, {}
    for p in pieces:
        ids = np.frombuffer(p.ids, "<u4").tolist()
        of.setdefault(p.doc_id, []).append((p.start, ids))
        sequences.setdefault(p.sequence_id, []).append((p.offset, len(ids)))
    for i, text in texts.items():
        found = sorted(of[i])
        assert [s for s, _ in found] == [sum(len(x) for _, x in found[:k]) for k in range(len(found))]
        assert sum((x for _, x in found), []) == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
    for placed in map(sorted, sequences.values()):
        assert [o for o, _ in placed] == [sum(n for _, n in placed[:k]) for k in range(len(placed))]
        assert sum(n for _, n in placed) <= 256
    assert packing.pack_documents(empty, f"{tokenizer_dir}/byte_bpe_50k.tiktoken").count() == 0


def test_a_special_token_in_a_text_gets_its_id(tokenizer_dir):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/byte_bpe_50k.json")
    encode = packing.text_encoder(f"{tokenizer_dir}/byte_bpe_50k.tiktoken")
    for text in ("<|endoftext|>", "one <|endoftext|> two\n<|endoftext|><|endoftext|>three", "<|endoftext |>"):
        assert np.frombuffer(encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_conversations_read_back_exactly(spark):
    # Made-up turns that imitate the template, end in backslashes, or lack parts.
    odd = [r"\### Assistant: </turn> ok", "####", "\\", None, "", "é\n### a: b</turn>\n", "<\\/turn>#\\##"]
    rows = [(i % 3, i // 3, ("user", "assistant", "a:b\\", None)[i % 4], t) for i, t in enumerate(odd * 4)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in chat_format.conversation_digests(chat_format.format_conversations(turns)).collect()}
    for i in range(3):
        said = sorted((t, r or "", x or "") for c, t, r, x in rows if c == i)
        learned = "".join(x for _, r, x in said if r == "assistant")
        assert got[i].turns_sha256 == hashlib.sha256("".join(f"{r}\n{x}\n" for _, r, x in said).encode()).hexdigest()
        assert got[i].loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()
        assert (got[i].n_turns, got[i].loss_chars) == (len(said), len(learned))
    assert chat_format.format_conversations(turns.limit(0)).count() == 0


@pytest.mark.parametrize("block", [1000, 20])
def test_vector_links_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(embedding_dedup, "BLOCK_VECTORS", block)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(30, 32))
    vectors = [(centres[i % 30] + rng.normal(size=32) * 0.05).tolist() for i in range(300)]
    vectors += [vectors[0]] * 4 + [None, [], [0.0] * 32, [float("nan")] * 32, [None] * 32, [1.0, 2.0]]
    labels = [i % 30 % 2 for i in range(300)] + [0] * 3 + [None] + [0] * 6
    rows = list(zip(range(len(vectors)), vectors, labels, strict=True))
    got = {r.vec_id: r for r in embedding_dedup.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    assert len(got) == len(rows)
    good = [i for i, v, l in rows if v and l is not None and len(v) == 32 and None not in v and np.isfinite(v).all() and any(v)]
    unit = np.array([vectors[i] for i in good])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    alike = (unit @ unit.T >= 0.98) & (np.array([labels[i] for i in good])[:, None] == [labels[i] for i in good])
    want = dict(zip(good, alike.sum(1) - 1, strict=True))
    found = sum(got[i].n_links for i in good)
    assert 0.97 * sum(want.values()) <= found <= sum(want.values())
    assert all(got[i].n_links <= want.get(i, 0) and got[i].kept == (got[i].component_id == i) for i in got)


def test_languages_and_toxic_texts_are_told_apart(spark, empty):
    # Made-up languages with their own letters, and a made-up insult in every third text.
    rng = random.Random(8)
    rows = []
    for i in range(300):
        letters = ("abcdefgh", "mnopqrst")[i % 2]
        text = [" ".join("".join(rng.choices(letters, k=4)) for _ in range(40)), "insultword" if i % 3 == 0 else ""]
        rows.append((i, " ".join(text), ("aa", "bb")[i % 2], int(i % 3 == 0)))
    rows += [(300, None, None, None), (301, "12 $", "aa", None), (302, "", None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    train = docs.where("doc_id < 200")
    model = language_id.learn_languages(train)
    got = {r.doc_id: r for r in language_id.identify_language(docs, model).collect()}
    assert [got[i].lang_pred for i in range(200, 303)] == [("aa", "bb")[i % 2] for i in range(200, 300)] + ["und"] * 3
    scores = toxicity.score_toxicity(docs, toxicity.learn_toxicity(docs.select("doc_id", "text"), train.select("doc_id", "toxic")))
    assert {r.doc_id for r in scores.where("score >= 0.7").collect()} == {i for i in range(300) if i % 3 == 0}
    assert language_id.identify_language(empty, language_id.learn_languages(empty)).count() == 0
    assert toxicity.score_toxicity(docs, toxicity.learn_toxicity(empty, train.limit(0))).count() == len(rows)


def test_more_languages_than_a_mask_word_holds_and_a_rare_one(spark):
    """70 made-up languages, each with its own words; the last has 3 texts to learn from, the first 600."""
    rng = random.Random(12)
    rows = []
    for lang in range(70):
        vocabulary = ["".join(rng.choices("abcdefghijklmnop", k=6)) for _ in range(40)]
        texts = {0: 600, 69: 3}.get(lang, 12)
        rows += [(len(rows) + i, " ".join(rng.choices(vocabulary, k=50)), f"l{lang}", i < texts) for i in range(texts + 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, learn boolean")
    model = language_id.learn_languages(docs.where("learn"), docs_per_language=20)
    assert len(model.languages) == 70
    got = {r.doc_id: r.lang_pred for r in language_id.identify_language(docs.where("not learn"), model).collect()}
    assert got == {i: lang for i, _, lang, learn in rows if not learn}


@pytest.mark.parametrize("length", [1, 3, 4, 6, 8])
def test_byte_grams_stay_inside_their_text(length):
    # Rows made up for the test.
    rows = ["", "abcdefgh", None, "abc", "é" * 9, "x"]
    found = []
    for texts in slices(pa.array(rows, pa.string())):
        grams, doc = byte_grams(texts, length)
        found += zip((texts.first + doc).tolist(), grams.tolist(), strict=True)
        odd, _ = byte_grams(texts, length, lambda codes: codes % np.uint64(2) == 1)
        assert odd.tolist() == [g for g in grams.tolist() if g % 2]
    data = [(row or "").encode() for row in rows]
    assert found == [
        (i, int.from_bytes(text[at : at + length], "little")) for i, text in enumerate(data) for at in range(len(text) - length + 1)
    ]


def test_counting_byte_runs_takes_little_memory():
    # Random texts made up for the test.
    letters = np.frombuffer(b"abcdefgh ABCDEFGH", np.uint8)
    codes = np.random.default_rng(3).integers(0, len(letters), 2_000_000)
    rows = [part.tobytes().decode() for part in np.split(letters[codes], 1000)] + ["", "abcdefgh", "ABCDEFGHabcdefgh"]
    toxic = np.arange(len(rows)) % 2
    (texts,) = slices(pa.array(rows, pa.string()))
    tracemalloc.start()
    try:
        grams, n, bad = toxicity.gram_counts(texts, toxic)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 100 * len(texts.data)
    want, want_bad = Counter(), Counter()
    for row, label in zip(rows, toxic):
        data = row.lower().encode()
        held = {int.from_bytes(data[at : at + k], "little") for k in toxicity.GRAM_BYTES for at in range(len(data) - k + 1)}
        want.update(held)
        want_bad.update(held if label else ())
    assert dict(zip(grams.tolist(), n.tolist())) == want
    assert {g: b for g, b in zip(grams.tolist(), bad.tolist()) if b} == want_bad
