"""Operators on texts against plain recomputation, on rows made up for the tests."""

import re
import textwrap
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from shopfloor.llm import bpe, language_model, licenses, near_duplicates, packing, queries, repetition, secrets, sharding

LINE = "one two three four five six seven eight nine ten eleven"
#: Invented texts; the passwords and keys are not real.
TEXTS = [
    None,
    "",
    " \n\t ",
    "word",
    "a b c d e a b c d e f",
    f"{LINE}\n{LINE}\nother words here\n\n{LINE}",
    'token = "abcdefgh12345678" and password: short AKIA' + "Q" * 16,
    "é" * 5 + " PassWord='é' secret=0123456789abcdef0123456789abcdef api_key:zzzzzzzzz",
    "Licensed under the Apache License, Version 2.0.\nAll rights reserved. cc\nby all RIGHTS reserved",
    "<|endoftext|> İstanbul ΣΑΣ don't ½ 😀 x\x1cy <|EndOfText|>",
    "ab" * 3000,
    " ".join(f"w{i % 977}" for i in range(30_000)),
    LINE,
    LINE,
    LINE + " twelve",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "x", 1, "y") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, count string, ids int, _block string").repartition(3)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def by_id(df, key="doc_id"):
    rows = df.collect()
    assert len({r[key] for r in rows}) == len(rows)
    return {r[key]: r for r in rows}


def test_repetition_counts(docs):
    got = by_id(repetition.measure_repetition(docs))
    assert len(got) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        w, c = words(text), got[i].repetition
        runs = Counter(tuple(w[k : k + 5]) for k in range(len(w) - 4))
        inside = {k + j for k in range(len(w) - 4) if runs[tuple(w[k : k + 5])] > 1 for j in range(5)}
        lines = [x for x in (text or "").split("\n") if words(x)]
        want = (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(inside))
        assert (c.n_words, c.word_chars, c.n_symbols, c.n_dup_lines, c.repeat_words_5) == want


def test_secret_spans_and_masking(spark, docs):
    found = secrets.scan(spark, docs)
    got = by_id(found.select("doc_id", "secrets", secrets.redact(found.text, found.secrets).alias("clean")))
    assert len(got) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        want = []
        for place, rule in enumerate(secrets.RULES):
            spans = [(m.start(), place, m.end(), rule.kind) for m in re.finditer(rule.pattern, text or "") if len(m[rule.group]) >= rule.least]
            want += spans
        assert [(s.start, s.end, s.kind) for s in got[i].secrets] == [(a, b, k) for a, _, b, k in sorted(want)]
    assert got[6].clean == "[SECRET] and password: short [SECRET]".replace("[SECRET] and", '[SECRET]" and')
    assert got[0].clean is None and got[3].clean == "word"


def test_secrets_of_repeated_and_null_ids(spark):
    # invented passwords
    rows = [(1, "password: abcdefgh1"), (1, "password: abcdefgh1"), (2, "token=abcdefgh22"), (2, "plain"), (None, "secret=abcdefgh333"), (None, "plain"), (None, None)]
    found = secrets.scan(spark, spark.createDataFrame(rows, "doc_id long, text string"))
    assert found.columns == ["doc_id", "text", "secrets"]
    got = Counter((r.doc_id, r.text, tuple(s.kind for s in r.secrets)) for r in found.collect())
    assert got == Counter((i, t, ("assign",) if "=" in (t or "") or ":" in (t or "") else ()) for i, t in rows)


def test_trigram_queries():
    assert secrets.trigram_query("[0-9a-f]{32,}") == []
    assert secrets.trigram_query("AKIA[A-Z0-9]+") == [["aki", "kia"]]
    assert secrets.trigram_query("abc?d") == [["abc", "bcd"], ["abd"]]


def test_shards_only_grow(docs, spark):
    many = spark.range(3000).withColumnRenamed("id", "doc_id")
    rows = sharding.assign_shards(many, 7).collect()
    bigger = {r.doc_id: r.shard for r in sharding.assign_shards(many, 8).collect()}
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
        assert r.grown_shard == bigger[r.doc_id] and r.grown_shard in (r.shard, 7)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and len(slots) == 7
    assert 250 < sum(s == 7 for s in bigger.values()) < 500
    assert sharding.assign_shards(many.limit(0), 7).count() == 0


def test_license_labels(docs):
    got = by_id(licenses.scan(docs))
    row = got[8]
    assert row.phrase_labels == ["cc-by", "reserved"] and row.template_labels == ["apache-2.0"]
    assert (row.n_places, row.first_word, row.last_word, row.score) == (3, 8, 13, 1.0)
    assert got[0].n_words == 0 and got[0].first_word is None and got[0].phrase_labels == []


def test_license_notices_across_lines_and_in_long_lines(spark):
    notices = [t for _, t in licenses.TEMPLATES]
    wrapped = ["Some code.\n" + textwrap.fill(t, 40, initial_indent=" * ", subsequent_indent=" * ") for t in notices]
    scattered = [" ".join(w + " filler" * 9 for w in t.split()) for t in notices]
    halves = [half for t in notices for half in (t[: len(t) // 2], t[len(t) // 2 :])]
    rng = np.random.default_rng(8)
    mixed = [" ".join(rng.permutation(licenses.split(t) + ["x"] * int(rng.integers(0, 12)))) for t in notices for _ in range(20)]
    texts = [*wrapped, "released under the terms of the\nMIT License", *scattered, *halves, *mixed]
    got = by_id(licenses.scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1), phrases=()))
    for i, text in enumerate(texts):
        found, words, best = set(), licenses.split(text), 0
        for label, notice in licenses.TEMPLATES:
            own = licenses.split(notice)
            width = -(-len(own) * 3 // 2)
            share = max(len(set(own) & set(words[k : k + width])) for k in range(len(words))) / len(set(own))
            if share >= licenses.THRESHOLD:
                found.add(label)
                best = max(best, share)
        assert (got[i].template_labels, got[i].score) == (sorted(found), best)
    assert all(label in got[i].template_labels for i, (label, _) in enumerate(licenses.TEMPLATES))
    assert got[len(notices)].template_labels == ["mit"]
    assert all(got[len(notices) + 1 + i].template_labels == [] for i in range(len(notices)))


def test_tokens_equal_the_library(spark, docs):
    path = queries.word_vocabulary()
    library = Tokenizer.from_file(path)
    tokens = bpe.encode(docs, path, decoded=True)
    assert tokens.where(~bpe.decode(tokens.ids, path, spark).eqNullSafe(tokens.decoded)).isEmpty()
    got = by_id(tokens)
    for i, text in enumerate(TEXTS):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert got[i].ids == ids
        assert got[i].decoded == library.decode(ids, skip_special_tokens=False)


def test_remembered_runs_stay_within_their_bytes(monkeypatch):
    monkeypatch.setattr(bpe, "REMEMBERED", 300_000)
    model, library = bpe.Vocabulary(bpe.read_vocabulary(queries.word_vocabulary())), Tokenizer.from_file(queries.word_vocabulary())
    rng = np.random.default_rng(8)
    letters = np.array(list("abcdeéß中7-"))
    for _ in range(12):
        texts = [" ".join("".join(rng.choice(letters, rng.integers(1, 3000))) for _ in range(6)) + " again" for _ in range(5)]
        ids, ends = model.encode(texts)
        for text, a, b in zip(texts, ends, ends[1:]):
            assert ids[a:b].tolist() == library.encode(text, add_special_tokens=False).ids
        held = model.runs.size()
        assert held < 300_000 + 12 * sum(map(len, texts))
    assert "again" in model.runs


def test_plan_holds_every_piece_once():
    rng = np.random.default_rng(5)
    for _ in range(200):
        capacity = int(rng.integers(4, 50))
        counts = Counter(rng.integers(1, capacity + 1, rng.integers(1, 150)).tolist())
        placed = Counter()
        plan = packing.plan_sequences(dict(counts), capacity)
        for pattern, n in plan:
            assert n > 0 and sum(s * e for s, e in pattern) <= capacity
            placed.update({s: 0 for s, _ in pattern})
            for s, e in pattern:
                placed[s] += e * n
        assert placed == counts
        total = sum(s * n for s, n in counts.items())
        assert sum(n for _, n in plan) <= 1.3 * -(-total // capacity) + 1


def test_packed_documents(docs):
    rows = queries.pack_texts(docs).collect()
    assert {r.doc_id for r in rows} == set(range(len(TEXTS)))
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= queries.SEQUENCE_TOKENS
    assert queries.pack_texts(docs.limit(0)).count() == 0


def test_near_duplicates_against_all_pairs(spark):
    rng = np.random.default_rng(2)
    texts = [None, None, "", "a b", "a b"]
    for group in range(25):
        base = [f"v{x}" for x in rng.integers(0, 900, 120)]
        for _ in range(rng.integers(1, 9)):
            own = list(base)
            for at in rng.integers(0, 120, rng.integers(0, 5)):
                own[at] = f"new{rng.integers(0, 9999)}"
            texts.append(" ".join(own))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.class_id for r in near_duplicates.find_classes(docs).collect()}

    def bag(text):
        w = words(text)
        return Counter(tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))) if w else Counter()

    bags, root = [bag(t) for t in texts], list(range(len(texts)))
    for i, a in enumerate(bags):
        for j, b in enumerate(bags[:i]):
            if a and b and (a & b).total() >= 0.8 * (a | b).total():
                old, new = max(root[i], root[j]), min(root[i], root[j])
                root = [new if r == old else r for r in root]
    assert got == dict(enumerate(root))


def test_forward_recursion_and_held_out_gain(spark):
    rng = np.random.default_rng(3)
    model = language_model.Model(rng.dirichlet(np.ones(2)), rng.dirichlet(np.ones(2), 2), rng.dirichlet(np.ones(3), 2).T)
    classes = np.array([0, 2, 1, 1, 0])
    paths = np.stack(np.meshgrid(*[[0, 1]] * 3, indexing="ij"), -1).reshape(-1, 3)
    exact = sum(
        model.start[p[0]] * model.emit[0, p[0]] * model.move[p[0], p[1]] * model.emit[2, p[1]] * model.move[p[1], p[2]] * model.emit[1, p[2]]
        for p in paths
    )
    got = language_model.forward(model, classes, np.array([3, 2]))[0]
    assert got[0] == pytest.approx(np.log(exact))

    texts = [" ".join(rng.choice(["ab", "cd", "ef"] if i % 2 else ["uv", "wx", "yz"], 40)) for i in range(80)] + [None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = language_model.score(docs, docs.doc_id % 5 == 1).collect()
    held = [r for r in rows if r.held_out and r.n_tokens > 1]
    assert len(rows) == len(texts) and sum(r.score for r in held) > sum(r.base_score for r in held)


def test_scores_of_repeated_and_null_keys(spark):
    texts = {1: "some words here", 2: "other words there", 6: "some rare word"}
    rows = [(1, texts[1]), (2, texts[2]), (6, texts[6]), (6, texts[6]), (None, texts[1])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = language_model.score(docs, docs.doc_id % 5 == 1).collect()
    train = Counter(t for k, text in rows if k is None or k % 5 != 1 for t in [*text.split(), None])
    base = lambda text: sum(np.log10((train[t] + 0.5) / (train.total() + 0.5 * (len(train) + 1))) for t in [*text.split(), None])
    assert len(got) == 5 and {r.train_tokens for r in got} == {train.total()}
    for r in got:
        text = texts[r.doc_id or 1]
        assert r.base_score == pytest.approx(base(text)) and r.held_out == (r.doc_id is not None and r.doc_id % 5 == 1)
        assert r.n_known == sum(train[t] > 0 for t in [*text.split(), None])
    assert language_model.score(docs.limit(0), docs.doc_id % 5 == 1).count() == 0


def test_expected_counts_against_every_state_path():
    rng = np.random.default_rng(4)
    model = language_model.Model(rng.dirichlet(np.ones(2)), rng.dirichlet(np.ones(2), 2), rng.dirichlet(np.ones(3), 2).T)
    classes = [0, 2, 2, 1]
    start, move, emit, total = np.zeros(2), np.zeros((2, 2)), np.zeros((3, 2)), 0.0
    for path in np.ndindex(*[2] * len(classes)):
        p = model.start[path[0]] * np.prod([model.emit[c, s] for c, s in zip(classes, path)]) * np.prod([model.move[a, b] for a, b in zip(path, path[1:])])
        total += p
        start[path[0]] += p
        for a, b in zip(path, path[1:]):
            move[a, b] += p
        for c, s in zip(classes, path):
            emit[c, s] += p
    got = language_model.expect(model, np.array(classes), np.array([len(classes)]), np.array([True]))
    for a, b in zip(got, (start / total, move / total, emit / total, np.log(total))):
        assert a == pytest.approx(b)
