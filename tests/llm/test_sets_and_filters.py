"""The similarity join, fill-in-the-middle texts and the filter audit against plain versions of what they compute."""

import collections
import hashlib
import itertools
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from accesslake.llm import queries, set_join
from accesslake.llm.filter_audit import audit_filters, maybe_repeated, repeats
from accesslake.llm.infilling import fill_in_middle, restored
from accesslake.llm.set_join import similar_groups
from accesslake.llm.signature_tree import SignatureTree, bitmap

WORD = re.compile(r"[^\x20\x09-\x0D]+")
UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


# ----- similarity join

def grams(text, words):
    found = WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    size = min(words, len(found))
    return {tuple(found[i:i + size]) for i in range(len(found) - size + 1)} if size else set()


def linked(texts, words, percent):
    """Set size and smallest linked index of each text, by comparing every two."""
    sets = [grams(t, words) for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if group[i] != group[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]) > 0:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group, strict=True))}


def versions():
    """Made up for the test: families of edited copies, and pairs of copies that share a long template with many others."""
    r, texts = random.Random(3), []
    for family in range(4):
        for _ in range(30):
            words = [f"f{family}w{i}" for i in range(200)]
            for _ in range(r.randrange(9)):
                words[r.randrange(200)] = f"e{r.randrange(10**6)}"
            texts.append(" ".join(words).upper() if r.random() < 0.2 else " ".join(words))
    for i in range(40):
        own = [f"d{i}w{k}" for k in range(40)]
        start = [f"t{k}" for k in range(160)]
        texts += [" ".join(start + own), " ".join(start + own[:30] + [f"d{i}v{k}" for k in range(10)])]
    return [*texts, None, "", " \n", "two words", "Two  WORDS", "one"]


@pytest.mark.parametrize("crowd", [16, 4000])
def test_similar_groups_match_brute_force(make_docs, monkeypatch, crowd):
    monkeypatch.setattr(set_join, "CROWD", crowd)
    texts = versions()
    rows = similar_groups(make_docs([(i, t, "en", "a") for i, t in enumerate(texts)]), words=4, similarity=0.85).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows} == linked(texts, 4, 85)


def test_only_trees_of_several_documents_are_walked(make_docs, monkeypatch):
    walk, walked = set_join._walked, []
    monkeypatch.setattr(set_join, "_walked", lambda rows, *args: walked.append(rows) or walk(rows, *args))
    # made up for the test: two versions of one text among texts that have nothing in common
    texts = [" ".join(f"d{i}w{k}" for k in range(60)) for i in range(30)]
    similar_groups(make_docs([(i, t, "en", "a") for i, t in enumerate([*texts, f"{texts[0]} more"])])).collect()
    assert walked and {r["doc"] for rows in walked for r in rows.collect()} == {0, 30}


def test_crowded_trees_do_not_deal_documents_again(make_docs, monkeypatch):
    deal, dealt = set_join._dealt, make_docs([]).sparkSession.sparkContext.accumulator(0)

    def counted(sets):
        def count(batches):
            for batch in batches:
                dealt.add(batch.num_rows)
                yield batch
        rows = deal(sets)
        return rows.mapInArrow(count, rows.schema)

    monkeypatch.setattr(set_join, "_dealt", counted)
    docs, found = make_docs([(i, t, "en", "a") for i, t in enumerate(versions())]), []
    for crowd in (4000, 16):
        monkeypatch.setattr(set_join, "CROWD", crowd)
        before = dealt.value
        similar_groups(docs, words=4, similarity=0.85).collect()
        found.append(dealt.value - before)
    assert found[0] == found[1] > 0


def test_a_tree_finds_every_similar_pair():
    r = np.random.default_rng(1)
    sets = [r.integers(0, 2**63, 60, np.uint64) for _ in range(90)]
    sets += [np.r_[s[:57], r.integers(0, 2**63, 3, np.uint64)] for s in sets[:50]] + [s[:20] for s in sets[:9]]
    words = np.array([np.frombuffer(bitmap(s, 256), np.uint64) for s in sets])
    found = SignatureTree(words, np.array(list(map(len, sets))), np.arange(len(sets)), 80).links()
    assert {(i, 90 + i) for i in range(50)} <= {tuple(sorted(x)) for x in found.tolist()}
    assert len(SignatureTree(words, np.array(list(map(len, sets))), np.zeros(len(sets)), 80).links()) == 0


def test_similar_groups_of_odd_rows(odd_docs, no_docs):
    rows = similar_groups(odd_docs).collect()
    found = {r["doc_id"]: r for r in rows}
    assert len(rows) == 11 and found[2]["component_id"] == 1 and found[3]["n_shingles"] == 0 and found[None]["component_id"] is None
    assert similar_groups(no_docs).count() == 0


# ----- fill in the middle

def infilled(doc_id, text):
    text = text or ""
    units = UNIT.findall(text)
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    draws = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    a, b = sorted(x % (len(units) + 1) for x in draws[:2])
    prefix, middle, suffix = ("".join(x) for x in (units[:a], units[a:b], units[b:]))
    if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= 50:
        return doc_id, len(units), "plain", None, None, text
    if draws[3] % 100 < 80:
        return doc_id, len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_infilling_texts(make_docs, odd_docs, no_docs):
    r = random.Random(1)
    parts = ["a", "é", " ", "\n", "\x0b", "🙂", "<", "P>", "\x00", "\x01", "b", " ", " "]
    texts = ["".join(r.choices(parts, k=r.randrange(50))) for _ in range(800)] + ["x <S> y"] * 5
    for docs in (make_docs([(i, t, "en", "a") for i, t in enumerate(texts)]), odd_docs, no_docs):
        made = fill_in_middle(docs)
        want = sorted((infilled(x["doc_id"], x["text"]) for x in docs.collect()), key=str)
        assert sorted(map(tuple, made.collect()), key=str) == want
        back = made.select("doc_id", restored(F.col("output"), F.col("form"))).collect()
        assert sorted(map(tuple, back), key=str) == sorted(((x["doc_id"], x["text"] or "") for x in docs.collect()), key=str)


# ----- filter audit

def audited(docs, labels):
    first, parts, good, toxic = {}, collections.defaultdict(list), set(), set()
    for doc_id, text, _ in docs:
        if doc_id is not None:
            first[text or ""] = min(first.get(text or "", doc_id), doc_id)
    for doc_id, quality, bad in labels:
        good |= {doc_id} if quality == 1 else set()
        toxic |= {doc_id} if bad == 1 else set()
    for doc_id, text, source in docs:
        text = text or ""
        words = WORD.findall(text)
        fails = [len(words) < 50, 100 * len(set(words)) < 65 * len(words), 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
                 bool(re.search(r"[#$%&*|]", text)), doc_id is not None and doc_id > first[text]]
        parts[source or ""].append((doc_id, {x for x, f in zip("ABCDE", fails, strict=True) if f}))
    orders, result = list(map("".join, itertools.permutations("ABCDE"))), {}
    for part, rows in parts.items():
        shapley = collections.Counter(next(x for x in order if x in fails) for order in orders for _, fails in rows if fails)
        for order in orders:
            for step, letter in enumerate(order, 1):
                before = set(order[:step - 1])
                removed = [i for i, fails in rows if letter in fails and not before & fails]
                result[part, order, step] = (
                    sum(not (before | {letter}) & fails for _, fails in rows), len(removed), sum(letter in fails and bool(before & fails) for _, fails in rows),
                    sum(fails == {letter} for _, fails in rows), sum(i in good for i in removed), sum(i in toxic for i in removed), shapley[letter])
    return result


def test_filter_audit(make_docs, odd_docs, no_docs, spark):
    r = random.Random(2)
    # made up for the test
    text = lambda: " ".join(r.choices(["word", "other", "THIRD", "fourth$", "x1", "x2", "x3", *map(str, range(90))], k=r.choice([5, 60, 90])))
    many = [text() for _ in range(60)]
    labels = spark.createDataFrame([(i, i % 3 % 2, i % 5 % 2) for i in range(90)] + [(1, None, None), (1, 1, 1)], "doc_id long, quality int, toxic int")
    for docs in (make_docs([(i, r.choice(many), "en", r.choice(["a", "b", None, ""])) for i in range(200)]), odd_docs, no_docs):
        want = audited([(x["doc_id"], x["text"], x["source"]) for x in docs.collect()], [tuple(x) for x in labels.collect()])
        got = {tuple(x)[:3]: tuple(x)[3:] for x in audit_filters(docs, labels).collect()}
        assert got == want


def test_most_unique_texts_are_cleared_and_no_repeated_one(make_docs):
    docs = make_docs([(i, f"text {i % 900}", "en", "a") for i in range(1000)])
    left = {r["doc_id"] for r in maybe_repeated(docs.select("doc_id", F.xxhash64("text").alias("fingerprint"))).collect()}
    assert {*range(100), *range(900, 1000)} <= left and len(left) < 300
    assert sorted(r["doc_id"] for r in repeats(docs).collect()) == list(range(900, 1000))


# ----- the jobs on tables

def test_digests_of_the_jobs(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for r in queries.infilling_texts(spark, folder).collect():
        assert (r["output_sha256"], r["restored_sha256"]) == (sha(infilled(r["doc_id"], docs[r["doc_id"]])[5]), sha(docs[r["doc_id"]]))
    assert queries.joined_documents(spark, folder).count() == len(docs)
