"""Quality, language, mixing, shards, search and tokens on small made-up tables."""

import itertools
import os
import random
import struct
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from retaillake.llm import language, line_quality, mixing, pieces, sharding, token_files, top_k
from retaillake.session import new_work_dir


def _prose(draw, words, n=40):
    return " ".join(draw.choices(words, k=n)).capitalize() + "."


def test_marginals_equal_enumeration():
    draw = np.random.default_rng(1)
    unary, move, starts = draw.normal(size=7), draw.normal(size=(2, 2)), np.array([0, 4, 5])
    ahead, back = line_quality.forward_backward(unary, move, starts)
    for a, b in itertools.pairwise([*starts, 7]):
        bad, total = np.zeros(b - a), 0.0
        for labels in itertools.product((0, 1), repeat=int(b - a)):
            weight = np.exp(unary[a:b] @ labels + sum(move[i, j] for i, j in itertools.pairwise(labels)))
            bad, total = bad + weight * np.array(labels), total + weight
        assert np.allclose(bad / total, 1 / (1 + np.exp(-(ahead + back)[a:b])))


def test_quality_of_unseen_documents(spark, clashing, no_docs):
    draw = random.Random(2)
    words = ["river", "stone", "the", "of", "garden", "and", "light", "was", "old", "house"]
    rows = []
    for i in range(400):
        lines = [_prose(draw, words) for _ in range(draw.randint(1, 5))]
        if i % 2:  # one line of made-up junk
            lines[draw.randrange(len(lines))] = "BUY!! NOW!! " * draw.randint(5, 20)
        rows.append((i, "\n".join(lines)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(200)], "doc_id long, quality int")
    model = line_quality.learn(docs, labels)
    got = line_quality.with_quality(docs, model, drop_text=True).where("doc_id >= 200").collect()
    assert np.mean([(r.score >= 0.5) == (r.doc_id % 2 == 0) for r in got]) > 0.97
    odd = line_quality.with_quality(clashing, model)
    assert odd.columns == [*clashing.columns, "_score"]
    assert all(0 <= r["_score"] <= 1 for r in odd.collect())
    assert line_quality.with_quality(no_docs, line_quality.learn(no_docs, labels)).count() == 0


def test_language_models(docs, no_docs, spark):
    draw = random.Random(4)
    vocabulary = {"en": ["the", "house", "with", "water", "that"], "de": ["das", "haus", "mit", "wasser", "dass"]}
    rows = [(i, _prose(draw, vocabulary[name], 12), name) for i in range(100) for name in vocabulary]
    model = language.learn(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    texts = [_prose(draw, vocabulary[n], 8) for n in ("en", "de") * 20]
    names, score, _, rejected = model.identify([*texts, None, "12 !?", "Ж" * 50])
    assert names[:40] == ["en", "de"] * 20 and names[40:42] == ["und", "und"]
    assert not rejected[:40].any() and rejected[40:].all()
    assert ((score >= 0) & (score <= 1)).all()
    # In every context the probabilities of all characters add up to one, but for a rest for unknown ones.
    letters = np.unique(np.concatenate([language.gram_keys([r[1]])[0] for r in rows]) & np.uint64(0xFFFF))
    context = language.gram_keys(["wat"])[0][2] << np.uint64(16)
    total = np.exp2(model._log_probability(context | letters, language.ORDER)).sum(1)
    assert ((total > 1 - model.uniform) & (total < 1.0001)).all()
    assert language.with_language(docs, model).count() == docs.count()
    assert language.with_language(no_docs, language.learn(no_docs)).count() == 0


def test_language_limit_follows_from_all_documents(spark):
    # Made-up text: many short documents of one word, and a long one, in a language of its own, of random letters.
    draw = np.random.default_rng(6)
    long = "".join(map(chr, draw.integers(0x4E00, 0x9F00, 21_000)))
    rows = [(i, "water", "en") for i in range(100)] + [(100, long, "zh")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.learn(docs)
    right = model.entropies([long])[0, model.languages.index("zh")]
    assert 1.25 * right <= model.limit <= 1.25 * (right + 1 / language.STEPS)


def test_rare_language_beside_millions_of_grams(spark):
    # Made-up text: random Chinese characters, every 4-gram of which occurs twice.
    draw = np.random.default_rng(5)
    common = ["".join(map(chr, draw.integers(0x4E00, 0x9F00, 21_000))) for _ in range(100)]
    rows = [(i, text, "zh") for i, text in enumerate(common * 2)] + [(200, "ᎣᏏᏲ ᏙᎯᏧ ᎤᏙᎯᏳ ᎠᏂᏴᏫᏯ", "chr")]
    model = language.learn(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert model.languages == ["chr", "zh"]
    assert model.identify(["ᎤᏙᎯᏳ ᎣᏏᏲ", common[0][:50]])[0] == ["chr", "zh"]


def test_targets_share_what_small_sources_cannot_take():
    sizes = {"a": 100, "b": 10, "c": 0, None: 50}
    targets = mixing.fill_targets(sizes, {"a": 1, "b": 2, "c": 3, None: 1}, 160)
    assert targets == {"a": 65.0, "b": 30.0, "c": 0.0, None: 65.0}
    assert mixing.fill_targets({}, {}, 0) == {}


def test_mix_meets_targets_and_repeats(spark, clashing, no_docs):
    draw = random.Random(6)
    rows = [(i, "w " * draw.randint(1, 20), draw.choice("aaaaabc")) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    size = Counter()
    for _, text, source in rows:
        size[source] += len(text) // 2
    targets = mixing.fill_targets(size, {"a": 1, "b": 2, "c": 3}, sum(size.values()))
    first, again = mixing.mix(docs).collect(), mixing.mix(docs.repartition(7)).collect()
    assert Counter(first) == Counter(again)
    taken = Counter()
    for r in first:
        taken[r.source] += len(r.text) // 2
    assert all(abs(taken[s] - targets[s]) <= 1 for s in targets)
    mixed = mixing.mix(clashing)
    assert mixed.columns == clashing.columns and set(mixed.collect()) <= set(clashing.collect())
    assert mixing.mix(no_docs).count() == 0


def test_shards_are_even_and_slots_gapless(spark, docs, no_docs):
    rows = [(i, "x" * (i * 7919 % 900), ("en", "de", None)[i % 3]) for i in range(4000)]
    rows += [(i, "the same text", "en") for i in range(4000, 6000)]
    table = sharding.measured(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    total = table.agg(F.sum("size")).first()[0]
    got = sharding.shard(table, ["language", "length"], total / 16).collect()
    slots, sizes = defaultdict(list), Counter()
    for r in got:
        slots[r.shard].append(r.slot)
        sizes[r.shard] += r["size"]
    assert sorted(slots) == list(range(16)) and len(got) == len(rows)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(sizes.values()) < 1.05 * total / 16 and min(sizes.values()) > 0.95 * total / 16
    assert sharding.shard(sharding.measured(docs), ["language", "length"], 1000.0).count() == docs.count()
    assert sharding.shard(sharding.measured(no_docs), ["language", "length"], 1000.0).count() == 0


def test_search_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(top_k, "SHARD_SIZE", 300)
    draw = np.random.default_rng(7)
    rows = [(i, [float(x) for x in draw.integers(-3, 4, 12) / 8]) for i in range(200)]
    rows += [(200, None), (201, [1.0, None]), (202, [float("nan")]), (None, [1.0]), (203, []), (204, [5.0]), (0, rows[0][1])]
    vectors = top_k.whole_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    sound = {i: np.floor(256 * np.pad(v, (0, 12 - len(v)))).astype(int) for i, v in rows
             if i is not None and i not in (200, 201, 202)}
    want = set()
    for q in range(0, 200, 20):
        best = sorted((-int(v @ sound[q]), i) for i, v in sound.items() if i != q)[:5]
        want |= {(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)}
    queries = vectors.where("vec_id % 20 = 0 and vec_id < 200")
    assert {tuple(r) for r in top_k.top_k(queries, vectors, 5).collect()} == want
    monkeypatch.setattr(top_k, "QUERY_SIZE", 13)
    grouped = top_k.top_k(queries, vectors, 5, group_blocks=2)
    assert {tuple(r) for r in grouped.collect()} == want
    assert top_k.top_k(queries, vectors.where("false"), 5).count() == 0


def test_search_never_broadcasts_copies_of_vectors(spark):
    vectors = top_k.whole_vectors(spark.range(40).selectExpr("id as vec_id", "array(double(id), 1.0D) as embedding"))
    found = top_k.top_k(vectors.where("vec_id % 20 = 0"), vectors, 5)
    assert found.count() == 10
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_scores_too_large_for_floats():
    big = np.array([[2.0 ** 40, 1.0], [2.0 ** 40, 2.0], [0.0, 0.0]])
    found = list(top_k.best_of_shard(np.array([[2.0 ** 20, 1.0]]), np.array([9]), big, np.arange(3), 2))
    assert found == [(9, 1, 2 ** 60 + 2), (9, 0, 2 ** 60 + 1)]


def test_token_files_give_every_document_back(spark, docs, no_docs, monkeypatch):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    files = token_files.write_corpus(docs, path, new_work_dir(spark, "tokens"))
    got = token_files.read_corpus(files).orderBy("start").collect()
    rows = sorted(docs.collect(), key=lambda r: (r.doc_id is not None, r.doc_id or 0, r.text or ""))
    whole = Tokenizer.from_file(path).encode_batch([r.text or "" for r in rows], add_special_tokens=False)
    assert [(r.doc_id, r.ids) for r in got] == [(r.doc_id, [*e.ids, 1]) for r, e in zip(rows, whole, strict=True)]
    assert [r.start for r in got] == [0, *itertools.accumulate(r.n_tokens for r in got)][:-1]
    assert token_files.read_corpus(
        token_files.write_corpus(no_docs, path, new_work_dir(spark, "tokens"))).count() == 0


def test_token_file_unpacks_only_the_frames_asked_for(scratch):
    ids = [struct.pack(f"<{n}I", *range(n)) for n in (5, 200_000, 0, 7)]
    with open(f"{scratch}/x.ids.zst", "wb") as out:
        writer = token_files._Writer(out)
        for i, x in enumerate(ids):
            writer.add(i, x)
        writer.close()
    opened = token_files.TokenFile(f"{scratch}/x.ids.zst")
    read = []
    frame = opened._frame
    opened._frame = lambda i: read.append(i) or frame(i)
    assert opened.ids(3) == ids[3] and read == [3]
    assert [opened.ids(i) for i in range(4)] == ids


def _message(*fields):
    """A protobuf message of (number, value) fields; floats take 4 bytes."""
    out = b""
    for number, value in fields:
        if isinstance(value, int):
            out += bytes([number << 3 & 0x7F | (0x80 if number > 15 else 0)])
            out += bytes([number >> 4]) * (number > 15) + bytes([value])
        elif isinstance(value, float):
            out += bytes([number << 3 | 5]) + struct.pack("<f", value)
        else:
            size = len(value)
            out += bytes([number << 3 | 2]) + bytes([size & 0x7F | 0x80, size >> 7]) + value
    return out


@pytest.mark.parametrize("fallback", [0, 1])
def test_unigram_model_equals_sentencepiece(scratch, fallback):
    import sentencepiece

    listed = [("<unk>", 0.0, pieces.UNKNOWN)] + [(f"<0x{i:02X}>", 0.0, pieces.BYTE) for i in range(256 * fallback)]
    listed += [("▁", -3.0, 1), ("▁the", -2.0, 1), ("▁cat", -4.0, 1), ("s", -3.5, 1), ("at", -3.2, 1), ("c", -5.0, 1),
               ("t", -4.0, 1), ("h", -5.0, 1), ("e", -4.5, 1), ("a", -4.1, 1), ("▁s", -3.9, 1)]
    data = _message(*[(1, _message((1, p.encode()), (2, s), (3, k))) for p, s, k in listed],
                    (2, _message((3, pieces.UNIGRAM), (35, fallback))), (3, _message((1, b"identity"))))
    with open(f"{scratch}/m.model", "wb") as out:
        out.write(data)
    codec = pieces.PieceCodec(f"{scratch}/m.model")
    texts = ["the cats sat", "  the   hat ", "cheese", "", None, "tea Ж"]
    ids, agreed = codec.encode(texts)
    want = sentencepiece.SentencePieceProcessor(model_proto=data).encode([t or "" for t in texts])
    assert [list(struct.unpack(f"<{len(x) // 4}I", x)) for x in ids] == want
    assert all(agreed)
    assert codec.decode(ids[0]) == "the cats sat"


def test_piece_columns(clashing, no_docs):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    got = pieces.with_pieces(clashing, path)
    assert got.columns == [*clashing.columns, "_ids", "n_tokens", "parity", "round_trip"]
    whole = sentencepiece.SentencePieceProcessor(model_file=path)
    for r in got.collect():
        assert r["_ids"] == whole.encode(r.text or "") and r.n_tokens == len(r["_ids"])
        assert r.parity and r.round_trip
    assert pieces.with_pieces(no_docs, path).count() == 0
    marks = ["a▁ b", "▁▁ x", " ▁\n ▁", "x  \n\n  y "]
    ids, agreed = pieces.codec(path).encode(marks)
    assert [list(struct.unpack(f"<{len(x) // 4}I", x)) for x in ids] == whole.encode(marks)


def test_long_documents_do_not_stop_the_fill(spark):
    draw = random.Random(8)
    rows = [(i, "w " * draw.randint(1, 20), "ab"[i % 2]) for i in range(2000)] + [(5000 + i, "w " * 5000, "a") for i in range(3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    sizes = mixing.measured(docs)
    plan = {r.mix_source: r for r in mixing.plan_mix(sizes).collect()}
    taken = Counter()
    for r in mixing.mix(docs).collect():
        taken[r.source] += len(r.text) // 2
    assert all(abs(taken[s] - plan[s].target) <= max(20, 0.001 * plan[s].target) for s in "ab")
    assert max(Counter(r.doc_id for r in mixing.mix(docs).collect()).values()) <= 3


def test_equal_texts_share_a_shard_whatever_their_language(spark):
    rows = [(i, "x" * (i * 7919 % 900), ("en", "de", None)[i % 3]) for i in range(3000)]
    rows += [(3000 + i, f"text {i // 5} " * 40, ("en", "de", "fr", None)[i % 4]) for i in range(200)]
    table = sharding.with_one_language(sharding.measured(spark.createDataFrame(rows, "doc_id long, text string, lang string")))
    total = table.agg(F.sum("size")).first()[0]
    shards = defaultdict(set)
    for r in sharding.shard(table, ["language", "length"], total / 16).collect():
        shards[rows[r.doc_id][1]].add(r.shard)
    assert all(len(s) == 1 for s in shards.values())


def test_word_cache_forgets_by_bytes_and_keeps_its_ids():
    from retaillake.llm.word_cache import WordCache, packed

    cache = WordCache(lambda words: [packed(map(ord, w)) for w in words], limit=100_000)
    for i in range(50):
        # Lines without spaces, made up for the test: each is one long word.
        lines = [chr(0x4E00 + i) * 200 + str(j) for j in range(20)]
        assert cache.ids([[w, w] for w in lines]) == [packed(map(ord, w + w)) for w in lines]
        assert sum(map(len, cache.known.values())) < 150_000


def test_ids_come_from_the_rebuilt_tokenizer_and_differences_are_marked(monkeypatch):
    codec = pieces.PieceCodec(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    good, _ = codec.encode(["The cat", "sat"])
    broken = pieces.PieceCodec(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))

    class Judge:
        def encode(self, texts, **_):
            return [5] if isinstance(texts, str) else [[5, 7] if "sat" in t else [5, *good_ids[t]] for t in texts]

    good_ids = {"\n The": codec.judge.encode("The"), "\n cat": codec.judge.encode("cat")}
    monkeypatch.setattr(broken, "judge", Judge())
    assert broken.encode(["The cat", "sat"]) == (good, [True, False])


def test_all_stages_take_columns_with_their_own_names(spark, clashing):
    from retaillake.llm import exact_dedup, mixing, simhash

    labels = spark.createDataFrame([(1, 1), (8, 0)], "doc_id long, quality int")
    scored = line_quality.with_quality(clashing, line_quality.learn(clashing, labels))
    kept = simhash.drop_near_duplicates(exact_dedup.drop_duplicates(scored.select(*clashing.columns)))
    assert kept.columns == clashing.columns and kept.count() == kept.select("text").distinct().count()
    assert set(clashing.columns) <= set(mixing.mix(kept).columns)
