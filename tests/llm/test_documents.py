"""Operators on documents against plain versions of what they compute, with odd rows and empty tables."""

import collections
import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from accesslake.llm import language, near_dedup, quality
from accesslake.llm.exact_dedup import drop_copies, text_groups
from accesslake.llm.mixing import mix_sources, take_mix, targets
from accesslake.llm.near_dedup import drop_near_copies, near_duplicates
from accesslake.llm.packing import pack_documents
from accesslake.llm.sharding import assign_shards
from accesslake.llm.substring_dedup import part_kinds, parts_to_sort, remove_repeats, shared_parts
from accesslake.llm.token_files import read_tokens, token_digests, write_tokens
from accesslake.llm.tokens import encoder, tokenizer_file

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(seed, words, vocabulary=400):
    r = random.Random(seed)
    return " ".join("".join(r.choice("abcdefghij") for _ in range(2 + r.randrange(5))) for _ in range(words) if vocabulary)


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


# ----- sharding and mixing

def test_shards_are_even_gapless_and_repeatable(odd_docs):
    rows = assign_shards(odd_docs, 4, seed=3).collect()
    slots = collections.defaultdict(list)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
    assert len(rows) == 11 and sorted(map(len, slots.values())) == [2, 3, 3, 3]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert rows[0]["size"] == 7 and rows[0]["row"] == "r"
    place = lambda df: sorted((str(r["doc_id"]), r["shard"], r["slot"]) for r in df.collect())
    assert place(assign_shards(odd_docs.repartition(5), 4, seed=3)) == place(assign_shards(odd_docs, 4, seed=3))


@pytest.mark.parametrize("n", [1, 2, 3, 10, 97, 1000])
def test_every_row_gets_a_place(spark, n):
    rows = assign_shards(spark.range(n).toDF("doc_id"), 7).collect()
    assert len({(r["shard"], r["slot"]) for r in rows}) == n
    assert max(r["slot"] * 7 + r["shard"] for r in rows) == n - 1


def test_targets_share_what_full_sources_leave():
    got = targets({"a": 10, "b": 1000, None: 1000}, (1, 2, 3), 2010, 3)
    assert got["a"] == 30 and got["b"] == pytest.approx(1980 * 2 / 5) and got[None] == pytest.approx(1980 * 3 / 5)
    assert targets({"a": 0}, (1,), 0, 3) == {"a": 0}


def test_mix_meets_its_targets(make_docs, odd_docs):
    docs = make_docs([(i, prose(i, 1 + i % 90), "en", "ab"[i % 2] if i % 5 else None) for i in range(300)])
    rows = mix_sources(docs).collect()
    taken, wanted = collections.Counter(), {}
    for r in rows:
        taken[r["source"]] += r["taken"]
        wanted[r["source"]] = r["target"]
        assert r["size"] == len(WORD.findall(r["text"])) and 0 <= r["taken"] <= 3 * r["size"]
    assert all(abs(taken[s] - wanted[s]) < 1 for s in wanted)
    assert sum(wanted.values()) == pytest.approx(sum(r["size"] for r in rows))
    assert len(mix_sources(odd_docs).collect()) == 11


def test_taken_documents_are_repeated(make_docs):
    docs = make_docs([(1, "x " * 10, "en", "a"), (2, "y " * 1000, "en", "b"), (3, None, None, "a")])
    mixed = take_mix(docs)
    assert mixed.columns == docs.columns
    assert [r["doc_id"] for r in mixed.collect()].count(1) == 3


# ----- copies

def test_text_groups(odd_docs):
    rows = {(r["doc_id"], r["text_sha256"]): r for r in text_groups(odd_docs).collect()}
    text = {r["doc_id"]: r["text"] or "" for r in odd_docs.collect()}
    empty = hashlib.sha256(b"").hexdigest()
    assert (rows[3, empty]["keep_id"], rows[4, empty]["keep_id"], rows[4, empty]["group_size"]) == (4, 4, 2)
    first = rows[1, hashlib.sha256(text[1].encode()).hexdigest()]
    assert (first["keep_id"], first["group_size"], first["kept"]) == (2, 2, False)
    assert text_groups(odd_docs).count() == 11


def test_one_document_stays_for_each_text(odd_docs):
    kept = drop_copies(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted(str(r["doc_id"]) for r in kept.collect()) == sorted(map(str, [2, 4, 5, 6, 7, 8, None, 2**60]))


def test_near_copies_match_brute_force(make_docs):
    r = random.Random(5)
    texts = []
    for group in range(25):
        words = prose(group, 60 + group).split()
        for _ in range(4):
            copy = list(words)
            for _ in range(r.randrange(5)):
                copy[r.randrange(len(copy))] = "new" + str(r.randrange(1000))
            texts.append(" ".join(copy).upper() if r.random() < 0.3 else " ".join(copy))
    texts += ["", None, "two words", "Two  WORDS"]
    sets = []
    for text in texts:
        words = WORD.findall((text or "").lower())
        sets.append({tuple(words[i:i + 3]) for i in range(len(words) - 2)} or ({tuple(words)} if words else set()))
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if 100 * len(a & sets[j]) >= 85 * len(a | sets[j]) > 0:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    rows = near_duplicates(make_docs([(i, t, "en", "a") for i, t in enumerate(texts)]), words=3, similarity=0.85).collect()
    assert {x["doc_id"]: x["component_id"] for x in rows} == dict(enumerate(group))
    assert {x["doc_id"]: x["n_shingles"] for x in rows} == {i: len(s) for i, s in enumerate(sets)}


def linked(texts, percent):
    """The smallest index that links of so many percent common three-word shingles lead to, by comparing every two texts."""
    sets = [{tuple(w[i:i + 3]) for i in range(len(w) - 2)} for w in map(str.split, texts)]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if group[i] != group[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return dict(enumerate(group))


def found(make_docs, texts, percent):
    rows = near_duplicates(make_docs([(i, t, "en", "a") for i, t in enumerate(texts)]), words=3, similarity=percent / 100).collect()
    return {x["doc_id"]: x["component_id"] for x in rows}


def test_bridges_between_groups_of_versions_are_found(make_docs):
    """Two groups of versions hang together by one pair, which looks no more alike than many others."""
    texts = []
    for family in range(8):
        for side in "ab":
            for version in range(25):
                slots = [f"f{family}s{i}w{k}" for i in range(60) for k in range(5)]
                edits = {0: side} if side == "b" else {}
                edits |= {2 + 2 * version % 50: f"{side}{version}x", **({5 + 2 * version % 50: f"{side}{version}y"} if version else {})}
                for slot, edit in edits.items():
                    slots[5 * slot:5 * slot + 5] = [f"f{family}{edit}{k}" for k in range(5)]
                texts.append(" ".join(slots))
    want = linked(texts, 85)
    assert len(set(want.values())) == 8
    assert found(make_docs, texts, 85) == want


def test_copies_among_documents_of_one_template_are_found(make_docs, monkeypatch):
    monkeypatch.setattr(near_dedup, "NODE", 16)
    template, texts = [f"t{i}" for i in range(160)], []
    for i in range(120):
        own = [f"d{i}w{k}" for k in range(40)]
        texts += [" ".join(template + own), " ".join(template + own[:27] + [f"d{i}v{k}" for k in range(13)])]
    want = linked(texts, 85)
    assert len(set(want.values())) == 120
    assert found(make_docs, texts, 85) == want


def test_copies_in_a_node_that_does_not_split_are_found(make_docs, monkeypatch):
    monkeypatch.setattr(near_dedup, "NODE", 16)
    template, texts = [f"t{i}" for i in range(400)], []
    for i in range(100):
        own = [f"d{i}w{k}" for k in range(10)]
        texts += [" ".join(template + own), " ".join(template + own[:-1] + ["other"])]
    want = linked(texts, 98)
    assert len(set(want.values())) == 100
    assert found(make_docs, texts, 98) == want


def test_dropping_near_copies_keeps_the_rest(odd_docs):
    kept = drop_near_copies(odd_docs)
    assert kept.columns == odd_docs.columns
    assert {3, 4, 5, 6, 8, 2**60} <= {r["doc_id"] for r in kept.collect()}


def test_repeated_passages_match_brute_force(make_docs):
    shared = prose(1, 30)
    texts = [prose(2, 40) + shared + prose(3, 20), shared[:180] + prose(4, 9), prose(5, 5) + shared, "ab" * 300, "é" * 40 + shared[20:], None, "", "short"]
    length, data = 50, [(t or "").encode() for t in texts]
    seen = collections.Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    want = {}
    for n, d in enumerate(data):
        gone = set()
        for i in range(len(d) - length + 1):
            if seen[d[i:i + length]] > 1:
                gone.update(range(i, i + length))
        want[n] = bytes(b for i, b in enumerate(d) if i not in gone)
    rows = remove_repeats(make_docs([(i, t, "en", "a") for i, t in enumerate(texts)]), length).collect()
    assert {r["doc_id"]: bytes(r["kept"]) for r in rows} == want
    assert {r["doc_id"]: r["n_bytes"] - sum(x["end"] - x["start"] for x in r["removed"]) for r in rows} == {i: len(w) for i, w in want.items()}


def test_a_passage_in_thousands_of_documents(make_docs):
    shared = prose(1, 40)
    texts = [prose(10 + i, 12) + "|" + shared[i % 7:] + "|" + prose(9000 + i, 3) for i in range(3000)]
    length, seen = 60, collections.Counter()
    for text in texts:
        seen.update(text[i:i + length] for i in range(len(text) - length + 1))
    want = {}
    for n, text in enumerate(texts):
        gone = {j for i in range(len(text) - length + 1) if seen[text[i:i + length]] > 1 for j in range(i, i + length)}
        want[n] = "".join(c for i, c in enumerate(text) if i not in gone).encode()
    rows = remove_repeats(make_docs([(i, t, "en", "a") for i, t in enumerate(texts)]), length).collect()
    assert {r["doc_id"]: bytes(r["kept"]) for r in rows} == want


def test_bytes_of_equal_passages_stay_where_they_are(make_docs):
    texts = [prose(1, 200)] * 40 + [prose(i, 200) for i in range(2, 9)]
    parts = shared_parts(make_docs([(i, t, "en", "a") for i, t in enumerate(texts)]), 100)
    assert parts.count() >= 40
    assert parts_to_sort(parts, part_kinds(parts)).count() == 0


def test_repeats_of_odd_rows(odd_docs):
    rows = remove_repeats(odd_docs, 60).collect()
    kept = {r["doc_id"]: len(r["kept"]) for r in rows}
    assert remove_repeats(odd_docs.withColumn("doc_id", F.lit(1)), 60).count() == 11
    assert len(rows) == 11 and kept[1] == kept[2] == kept[7] == 0 and kept[3] == kept[4] == 0 and kept[6] == 3 and kept[None] > 0


# ----- tokens

@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_are_those_of_the_library(name):
    r, path = random.Random(1), tokenizer_file(name)
    # made up for the test: odd white space, letters of several scripts, and special tokens
    parts = ["a", "é", " ", "  ", "\n", "\t", "\x00", "b", "The", ".", ",", "漢", "İ", "1", " word", " word,"]
    texts = ["".join(r.choices([*parts, *["<|endoftext|>"] * (i % 9 == 0)], k=r.randrange(30))) for i in range(3000)]
    plain = Tokenizer.from_file(path)
    got = [ids.tolist() for i in range(0, len(texts), 100) for ids in encoder(path).encode(texts[i:i + 100])]
    assert got == [plain.encode(x, add_special_tokens=False).ids for x in texts]


def test_token_files_hold_every_id(odd_docs, workdir):
    path = tokenizer_file("byte_bpe_50k.json")
    plain = Tokenizer.from_file(path)
    write_tokens(odd_docs, workdir, path)
    start, want = 0, []
    for r in sorted(odd_docs.collect(), key=lambda r: (r["doc_id"] is not None, r["doc_id"])):
        ids = plain.encode(r["text"] or "", add_special_tokens=False).ids + [0]
        want.append((r["doc_id"], start, len(ids), crc(ids)))
        start += len(ids)
    got = [tuple(r) for r in token_digests(read_tokens(odd_docs.sparkSession, workdir)).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_packed_sequences_hold_every_id_once(odd_docs):
    path = tokenizer_file("word_bpe_49k.json")
    plain = Tokenizer.from_file(path)
    rows = pack_documents(odd_docs.where("doc_id <> 8").coalesce(1), path, window=256).collect()
    sequences, pieces = collections.defaultdict(list), collections.defaultdict(list)
    for r in rows:
        sequences[r["sequence_id"]].append(r)
        pieces[r["doc_id"]].append(r)
    for held in sequences.values():
        held.sort(key=lambda r: r["offset"])
        assert [r["offset"] for r in held] == np.cumsum([0] + [r["length"] for r in held])[:-1].tolist()
        assert sum(r["length"] for r in held) <= 256
    for r in odd_docs.where("doc_id <> 8").collect():
        ids, at = plain.encode(r["text"] or "", add_special_tokens=False).ids + [1], 0
        for piece in sorted(pieces[r["doc_id"]], key=lambda p: p["start"]):
            assert piece["start"] == at and piece["ids_crc32"] == crc(ids[at:at + piece["length"]]) and piece["doc_tokens"] == len(ids)
            at += piece["length"]
        assert at == len(ids)
    assert sum(r["length"] for r in rows) > 0.9 * 256 * len(sequences)


# ----- classifiers

def test_languages_of_held_out_documents(make_docs, odd_docs):
    # made up for the test: two languages of different syllables
    speak = lambda seed, parts: " ".join("".join(random.Random(seed * 99 + i).choices(parts, k=3)) for i in range(20))
    say = {"xx": ["ka", "to", "mi"], "yy": ["sch", "und", "er"]}
    docs = make_docs([(i, speak(i, say[k]), k, "a") for i in range(60) for k in ("xx" if i % 3 else "yy",)])
    model = language.train(docs.where("doc_id < 40"))
    right = [r["lang_pred"] == ("xx" if r["doc_id"] % 3 else "yy") for r in language.identify(docs.where("doc_id >= 40"), model).collect()]
    assert sum(right) == len(right) == 20
    odd = {r["doc_id"]: r for r in language.identify(odd_docs, model).collect()}
    assert all(odd[i]["lang_pred"] == "und" and odd[i]["score"] == 0 for i in (3, 4, 5, 2**60))
    assert odd[7]["lang_pred"] in say and 0 <= odd[7]["score"] <= 1


def test_quality_of_labelled_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    model = quality.train_quality(docs, labels.select("doc_id", "toxic"))
    rows = quality.judge(docs, model).join(labels, "doc_id").toPandas()
    good = (rows["quality"] == 1) & (rows["toxic"] == 0)
    assert rows["kept"][good].mean() > 0.95
    assert rows["kept"][rows["toxic"] == 1].mean() < 0.5


# ----- empty tables, and the pipeline

def test_empty_tables(no_docs, spark, workdir):
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    path = tokenizer_file("word_bpe_49k.json")
    write_tokens(no_docs, workdir, path)
    results = [
        assign_shards(no_docs, 4), mix_sources(no_docs), take_mix(no_docs), text_groups(no_docs), drop_copies(no_docs),
        near_duplicates(no_docs), remove_repeats(no_docs), pack_documents(no_docs, path), read_tokens(spark, workdir),
        language.identify(no_docs, language.train(no_docs)), quality.drop_rejected(no_docs, labels),
    ]
    assert [df.count() for df in results] == [0] * len(results)


def test_pipeline_stages_take_odd_rows(spark, odd_docs, data_root):
    docs = odd_docs
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, os.path.join(data_root, "sf0.001"))
        assert result.columns == docs.columns or name == "packing"
        docs = corpus_pipeline.written(result, "stage")
    assert docs.count() > 0
