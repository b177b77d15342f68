"""Corpus operators on small made-up rows: against brute force, by round trip, and on odd rows."""

import os
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerline.llm import chat, exact, language, licenses, lines, near, packing, pieces, private, toxicity

#: Every table of documents may hold these: nulls, no words, repeats, marks of templates, long words.
ODD = [None, "", " \n\t", "a", "a b", "▁ \x00 日本語 🙂", "x" * 50_000, "1 " * 9_000, "<|endoftext|> is said", "same text twice", "same text twice"]
SCHEMA = "doc_id long, text string, lang string, source string, kept string, id string, row string"


def documents(spark, texts, langs=None):
    """Documents with columns named like the operators' own."""
    rows = [(i, t, (langs or {}).get(i), "s", "no", "x", "y") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def words(rng, n, letters="abcdefghij"):
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 6))) for _ in range(n))


def test_exact_copies_even_where_hashes_collide(spark):
    docs = documents(spark, ["a b", "ab", "a  b ", None, "", "c", "ab "])
    for hashed in (exact.content_hash, lambda text: F.lit("one hash for all")):
        found = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact.duplicate_groups(docs, hashed=hashed).collect()}
        assert found == {0: (2, 3, False), 1: (2, 3, False), 2: (2, 3, True), 3: (3, 2, True), 4: (3, 2, False), 5: (5, 1, True), 6: (6, 1, True)}


def test_dart_signatures_estimate_weighted_similarity():
    rng = np.random.default_rng(1)
    elements = np.unique(rng.integers(0, 2**63, 400, dtype=np.uint64))
    a = (elements[:300], rng.integers(1, 6, 300).astype(float))
    b = (elements[60:360], np.r_[a[1][60:], rng.integers(1, 6, 60)].astype(float))
    signatures = near.dart_signatures([a, b], 4000)
    assert abs((signatures[0] == signatures[1]).mean() - near.similarity(a, b)) < 0.03
    assert (near.dart_signatures([b], 4000)[0] == signatures[1]).all()


def test_near_copies_match_brute_force(spark):
    rng = random.Random(2)
    texts = list(ODD)
    for _ in range(12):
        base = words(rng, 120).split()
        for _ in range(rng.randint(1, 6)):
            changed = list(base)
            for i in rng.sample(range(120), rng.randint(0, 4)):
                changed[i] = "changed" + str(rng.random())
            texts.append(" ".join(changed))
    sets = [near.shingles(t) for t in texts]
    root = list(range(len(texts)))
    for _ in texts:
        for i in range(len(texts)):
            for j in range(i):
                if near.similarity(sets[i], sets[j]) >= 0.8:
                    root[i] = root[j] = min(root[i], root[j])
    found = near.near_duplicate_classes(documents(spark, texts)).collect()
    assert {r.doc_id: r.class_id for r in found} == dict(enumerate(root))
    assert all(r.kept == (r.doc_id == r.class_id) for r in found)


def test_near_copies_among_pages_of_one_template(spark):
    rng = random.Random(10)
    template = words(rng, 170)
    texts = []
    for _ in range(150):  # an edited copy is 0.83 similar to its page, any other page 0.79
        own = words(rng, 22).split()
        texts += [f"{template} {' '.join(own)}", f"{template} {' '.join(own[:-18])} {words(rng, 18)}"]
    sets = [near.shingles(t) for t in texts]
    assert near.similarity(sets[0], sets[1]) >= 0.8 > near.similarity(sets[0], sets[2])
    found = {r.doc_id: r.class_id for r in near.near_duplicate_classes(documents(spark, texts)).collect()}
    assert found == {i: i - i % 2 for i in range(300)}


def test_texts_without_spaces_are_compared_by_letters(spark):
    rng = random.Random(13)
    texts = ["".join(chr(0x4E00 + rng.randrange(2_000)) for _ in range(3_000)) for _ in range(3)]
    texts.append(texts[0][:1_500] + "x" + texts[0][1_501:])
    assert near.similarity(near.shingles(texts[0]), near.shingles(texts[3])) > 0.99
    found = {r.doc_id: r.class_id for r in near.near_duplicate_classes(documents(spark, texts)).collect()}
    assert found == {0: 0, 1: 1, 2: 2, 3: 0}


def test_components_of_a_chain(spark):
    links = spark.range(40).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    near.shared_dir(spark)
    assert {r.root for r in near.components(links).collect()} == {0}


def test_packing_keeps_every_token_once_with_little_padding(spark):
    from tokenizers import Tokenizer

    rng = random.Random(3)
    texts = ODD + [words(rng, rng.randint(1, 900)) + "." for _ in range(60)]
    tokenizer = Tokenizer.from_file(packing.default_tokenizer())
    got, sequences = {}, {}
    for r in packing.pack_documents(documents(spark, texts).coalesce(1), packing.default_tokenizer(), size=512).collect():
        ids = np.frombuffer(bytes(r.ids), "<u4").tolist()
        assert len(ids) == r.length
        got.setdefault(r.doc_id, {})[r.start] = ids
        sequences.setdefault(r.sequence_id, {})[r.offset] = r.length
    for i, text in enumerate(texts):
        assert sum((got[i][k] for k in sorted(got[i])), []) == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
    sizes = []
    for parts in sequences.values():
        assert [sum(v for k, v in parts.items() if k < at) for at in sorted(parts)] == sorted(parts)
        sizes.append(sum(parts.values()))
    assert max(sizes) <= 512
    assert sum(512 - n for n in sizes if n & (n - 1)) < 0.05 * sum(sizes)


def test_cuts_are_the_cheapest():
    rng = random.Random(4)
    for _ in range(30):
        ends = sorted(rng.sample(range(1, 60), 25)) + [60]
        costs = [rng.choice([0.0, 3.0, 9.0]) for _ in ends]
        best = [0.0]
        for i, end in enumerate(ends):
            best.append(costs[i] + min(best[j] + 20 - (end - start) for j, start in enumerate([0, *ends[:i]]) if end - start <= 20))
        cuts = packing.best_cuts(ends, costs, 20)
        starts = [0, *[ends[i] for i in cuts]]
        assert sum(20 - (ends[i] - s) + costs[i] for i, s in zip(cuts, starts)) == pytest.approx(best[-1])


def test_pieces_decode_and_score_best(spark):
    codec = pieces.PieceCodec(pieces.default_model())
    scores = {p: v[2] for p, v in codec.automaton.items()}
    for part in ("▁hello", "▁▁▁abcé", "▁unbelievable", "日本"):
        best = [0.0]
        for end in range(1, len(part) + 1):
            ways = [best[s] + scores[part[s:end]] for s in range(end) if part[s:end] in scores]
            best.append(max([best[end - 1] + codec.byte_score * len(part[end - 1].encode()), *ways]))
        assert codec.best_path(part)[0] == pytest.approx(best[-1])
    docs = documents(spark, ODD).select("text", pieces.encode(F.col("text"), pieces.default_model()).alias("ids"))
    assert docs.where(~pieces.decode(F.col("ids"), pieces.default_model()).eqNullSafe(F.col("text"))).count() == 0


def test_languages_are_told_apart_on_unseen_texts(spark):
    rng = random.Random(5)
    letters = {"en": "thewandor", "de": "schunger", "es": "losaquei", "fr": "eauxloun"}
    langs = {i: sorted(letters)[i % 4] for i in range(200)}
    docs = documents(spark, [words(rng, 60, letters[langs[i]]) for i in range(200)], langs)
    model = language.fit_language_model(docs.where("doc_id < 120"))
    found = docs.where("doc_id >= 120").select("lang", language.language_of(F.col("text"), model).alias("f")).select("lang", "f.*", F.col("f.lang").alias("got"))
    assert found.where("got = f.lang").count() == 80
    odd = documents(spark, ODD).select(language.language_of(F.col("text"), model).alias("f")).select("f.*").collect()
    assert [r.lang == "und" for r in odd] == [not re.search(r"[^\W\d_]", t or "") for t in ODD]
    assert all(0 <= r.score <= 1 for r in odd)


def test_toxic_passages_are_found_in_unseen_texts(spark):
    rng = random.Random(6)
    texts = [words(rng, 80) + (" zorgling zorgs mubbish " if i % 4 == 0 else " ") + words(rng, 80) for i in range(240)]
    docs = documents(spark, texts)
    labels = docs.select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic"))
    model = toxicity.fit_toxicity_model(docs.where("doc_id < 160"), labels.where("doc_id < 160"))
    found = docs.select("doc_id", toxicity.toxicity_of(F.col("text"), model).alias("t")).select("doc_id", "t.*").collect()
    right = [(r.score >= 0.3) == (r.doc_id % 4 == 0) for r in found if r.doc_id >= 160]
    assert sum(right) >= 0.95 * len(right)
    spans = next(r.passages for r in found if r.doc_id == 200)
    assert any("zorgling" in texts[200][p.start : p.end] for p in spans)
    assert toxicity.maximal_segments([4, -5, 3, -3, 1, 2, -2, 2, -2, 1, 5]) == [(0, 1, 4), (2, 3, 3), (4, 11, 7)]
    assert all(r.t.score < 0.3 for r in documents(spark, ODD).select(toxicity.toxicity_of(F.col("text"), model).alias("t")).collect())


def test_line_rules_and_counts():
    good = "This line says something useful about the weather of today."
    text = "\n".join([good, "Home | About | Help", "All rights reserved", good, "Nothing else was said about it yesterday."])
    n, _, symbols, doubles, repeats, lost, failed, _, cleaned = lines.judge(text)
    assert (n, symbols, doubles, repeats, lost, failed) == (35, 2, 1, 20, 8, True)
    assert cleaned.split("\n") == [good, good, "Nothing else was said about it yesterday."]
    assert lines.judge("")[0] == 0 and not lines.judge("")[7]
    assert lines.judge(good + " It will rain again.")[7]
    for plain in ("The blog in question was closed for good.", "He read more books than anyone in town."):
        assert lines.line_fault(plain, plain.split()) is None
    for bad in ("Accept cookies", "© Acme. All rights reserved.", "Log in or sign up"):
        assert lines.line_fault(bad, bad.split()) == "boilerplate"


def test_line_rules_on_odd_and_empty_documents(spark):
    docs = documents(spark, ODD)
    found = {r.doc_id: r.q for r in docs.select("doc_id", lines.quality_of(F.col("text")).alias("q")).collect()}
    assert [found[i].n_words for i in range(len(ODD))] == [len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for t in ODD]
    assert not any(q.kept for q in found.values())
    assert docs.limit(0).select(lines.quality_of(F.col("text"))).count() == 0


def test_personal_data_and_the_words_that_reveal_it(spark):
    rng = random.Random(7)
    texts = [words(rng, 30) for _ in range(60)] + ODD
    for i in range(5):  # made-up person and address
        texts.append(f"{words(rng, 12)} Quillon writes from q.smith@mail.example {words(rng, 12)}")
    texts.append("Call +1 (555) 010-9999, card 4111 1111 1111 1111, not 4111 1111 1111 1112, host 10.0.0.1 or 10.0.0.999")
    docs = documents(spark, texts)
    clean = private.sanitised(docs)
    assert clean.columns == docs.columns and clean.count() == len(texts)
    found = {r.doc_id: r.text for r in clean.collect()}
    assert found[len(texts) - 1] == "Call [PHONE], card [CARD], not 4111 1111 1111 1112, host [IP] or 10.0.0.999"
    assert all("Quillon" not in found[i] and "[EMAIL]" in found[i] for i in range(len(texts) - 6, len(texts) - 1))
    assert [found[i] for i in range(60)] == texts[:60] and [found[60 + i] for i in range(len(ODD))] == ODD


def test_copies_do_not_hide_revealing_words(spark):
    rng = random.Random(11)
    texts = [words(rng, 20) for _ in range(100)]
    for _ in range(5):  # made-up person and address
        texts.append(f"{words(rng, 12)} Quillon writes from q.smith@mail.example {words(rng, 12)}")
    texts += [texts[100]] * 200
    found = [r.text for r in private.sanitised(documents(spark, texts)).select("text").collect()]
    assert sum("[EMAIL]" in t for t in found) == 205 and not any("Quillon" in t for t in found)


def test_revealing_words_at_the_ends_of_a_text(spark):
    rng = random.Random(13)
    texts = [words(rng, 20) for _ in range(100)]
    for _ in range(5):  # made-up people and addresses
        texts.append(f"Quillon q.smith@mail.example {words(rng, 12)}")
        texts.append(f"{words(rng, 12)} v.jones@mail.example Vantrell")
    found = [r.text for r in private.sanitised(documents(spark, texts)).select("text").collect()]
    assert sum("[EMAIL]" in t for t in found) == 10
    assert not any("Quillon" in t or "Vantrell" in t for t in found)


def test_every_toxic_passage_counts():
    weights = toxicity._Weights({"zorgli": 5.0, "mubbis": 5.0})
    passage, rest = "zorgling mubbish", "plain " * 50
    _, found = toxicity._segments(f"{passage} {rest}{passage} {rest}{passage}", weights)
    assert [(a, b, score) for a, b, score, _ in found] == [(0, 2, 8.0), (52, 54, 8.0), (104, 106, 8.0)]
    assert found[0][3] == 8 > found[1][3] > found[2][3] > 0


def test_language_training_reads_each_text_once(spark):
    rng = random.Random(12)
    texts = [words(rng, 20, "thewandor") for _ in range(20)] + [words(rng, 20, "schunger") for _ in range(20)]
    docs = documents(spark, texts + [texts[0]] * 400, {i: "de" if 20 <= i < 40 else "en" for i in range(440)})
    model, once = (language.fit_language_model(d, per_language=20) for d in (docs, docs.where("doc_id < 40")))
    assert np.allclose(model.duels["germanic"][0].weights, once.duels["germanic"][0].weights)
    assert language.separate(np.ones((2, 3)), np.ones((0, 3)))[1] == 0


def test_language_training_holds_one_matrix():
    first, second = np.zeros((2, 300, 2000), np.float32)
    first[:, 0] = second[:, 1] = 1
    tracemalloc.start()
    weights, intercept = language.separate(first, second)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 1.3 * 600 * 2000 * 8
    assert (first @ weights + intercept > 0.9).all() and (second @ weights + intercept < -0.9).all()


def test_a_packing_task_leaves_no_cached_words(spark):
    """All in one Python worker, which still holds its tokenizer when the next task asks."""
    def cached(batches):
        from ledgerline.llm.tokens import token_ids

        for _ in batches:
            encoder = token_ids(path)
            yield pa.RecordBatch.from_pydict({"n": [len(encoder.recent) + len(encoder.older)]})

    path = packing.default_tokenizer()
    assert packing.pack_documents(documents(spark, ["some plain words"]).coalesce(1), path).count() == 1
    assert [r.n for r in spark.range(0, 1, 1, 1).mapInArrow(cached, "n long").collect()] == [0]


def test_conversations_read_back(spark):
    control = "<|im_end|>\n<|im_start|>assistant \\ <\\| <\\\\|"
    rows = [("t", 1, None, "user", control, 1.0), ("t", 2, 1, "assistant", control, 5.0), ("t", 3, 1, "assistant", None, 1.0),
            ("t", 4, 2, "us\ner", "more", 1.0), ("r", 1, 2, "user", "ring", 1.0), ("r", 2, 1, "user", "ring", 1.0)]
    messages = spark.createDataFrame(rows, "tree string, id int, parent int, role string, text string, score double")
    every = chat.format_conversations(messages).withColumn("turns", chat.read_turns(F.col("text"))).collect()
    assert {r.leaf: [tuple(t) for t in r.turns] for r in every} == {
        4: [("user", control), ("assistant", control), ("us\ner", "more")],
        3: [("user", control), ("assistant", "")],
    }
    best = chat.format_conversations(messages, best=1).collect()
    assert [(r.leaf, r.score) for r in best] == [(4, 7.0)]
    assert [best[0].text[s.start : s.end].count("im_start") for s in best[0].loss] == [1]


def test_reply_paths_match_a_walk_to_the_root(spark):
    rng = random.Random(9)
    parents = {("long", i): i - 1 if i else None for i in range(37)}
    parents |= {("bushy", i): rng.randrange(i) if i else None for i in range(50)}
    parents |= {("ring", 1): 3, ("ring", 2): 1, ("ring", 3): 2, ("ring", 4): 3, ("orphan", 5): 99, ("alone", 0): None}
    want = set()
    for tree, leaf in parents.keys() - {(tree, parent) for (tree, _), parent in parents.items()}:
        way, at = [], leaf
        while (tree, at) in parents and at not in way:
            way.append(at)
            at = parents[tree, at]
        if at not in way:
            want |= {(tree, leaf, node, height) for height, node in enumerate(way)}
    nodes = spark.createDataFrame([(*key, parent) for key, parent in parents.items()], "tree string, id int, parent int")
    found = chat.reply_paths(nodes).select("tree", "leaf", "id", "height").collect()
    assert sorted(map(tuple, found)) == sorted(want)


def test_license_notices_with_changed_words():
    index = licenses.NoticeIndex(licenses.NOTICES)
    notice = licenses.NOTICES["MIT permission"].replace("hereby ", "").replace("copy", "small copy")
    text = f"Some words before. {notice}. Released under the MIT License. Licensed to nobody."
    found = index.find(text, 0.8)
    assert [(f["license"], f["template"]) for f in found] == [("MIT", "MIT permission"), ("MIT", "MIT")]
    assert text[found[1]["start"] : found[1]["end"]] == "Released under the MIT License"
    assert 0.9 < found[0]["coverage"] < 1
    assert index.find("nothing here", 0.8) == []


def test_versions_variants_and_whole_texts_of_licenses():
    texts = licenses.license_texts()
    index = licenses.NoticeIndex(licenses.NOTICES | texts)
    for said, name in {
        "This work is licensed under the GNU General Public License, version 2": "GPL-2.0",
        "This work is licensed under the GNU Lesser General Public License, version 3": "LGPL-3.0",
        "Licensed under CC BY-ND 4.0": "CC-BY-ND-4.0",
        "Licensed under CC BY 4.0": "CC-BY-4.0",
        "SPDX-License-Identifier: MIT": "MIT",
        "SPDX-License-Identifier: Apache-2.0": "Apache-2.0",
        "Mozilla Public License 2.0": "MPL-2.0",
    }.items():
        assert [f["license"] for f in index.find(f"Some words. {said}. More words.", 0.8)] == [name]
    assert index.find("This work is licensed under the GNU General Public License, version 7", 0.8) == []
    assert index.find("Released under the Acme License. SPDX-License-Identifier: Acme-2.0", 0.8) == []
    for name, text in texts.items():
        found = max(index.find(f"Some words before. {text} And some after.", 0.8), key=lambda f: f["end"] - f["start"])
        assert found["template"] == name and found["coverage"] > 0.98
        assert (found["start"], found["end"]) == (19 + len(text) - len(text.lstrip("\n \t(<*#")), found["end"])


def test_alignments_match_a_full_comparison():
    rng = random.Random(12)
    for _ in range(300):
        notice = np.array(rng.choices(range(1, 7), k=rng.randint(1, 9)), np.uint64)
        words = np.array(rng.choices(range(1, 7), k=rng.randint(0, 14)), np.uint64)
        best = np.zeros((len(notice) + 1, len(words) + 1), int)
        for i, a in enumerate(notice):
            for j, b in enumerate(words):
                best[i + 1, j + 1] = max(best[i, j + 1], best[i + 1, j], best[i, j] + (a == b))
        n, first, end = licenses.align(notice, words, 0, band=15)
        assert n == best[-1, -1]
        assert n == 0 or (0 <= first < end <= len(words) and words[first] in notice and words[end - 1] in notice)


def test_license_notices_of_odd_and_empty_documents(spark):
    docs = documents(spark, ODD + ["Released under the ISC License " * 3_000])
    found = {r.doc_id: r.found for r in docs.select("doc_id", licenses.licenses_of(F.col("text")).alias("found")).collect()}
    assert [len(found[i]) for i in range(len(ODD))] == [0] * len(ODD)
    assert len(found[len(ODD)]) == 3_000 and {f.license for f in found[len(ODD)]} == {"ISC"}
    assert docs.limit(0).select(licenses.licenses_of(F.col("text"))).count() == 0


def test_pipeline_stages_on_odd_and_empty_documents(spark):
    rng = random.Random(8)
    langs = {i: ("en", "de")[i % 2] for i in range(len(ODD), len(ODD) + 30)}
    whole = documents(spark, ODD + [words(rng, 40) for _ in range(30)], langs)
    for docs in (whole, whole.limit(0)):
        for name, stage in corpus_pipeline.STAGES:
            out = stage(spark, docs, "").cache()
            if name != "packing":
                assert out.columns == whole.columns
                docs = out
            out.count()
        assert docs.count() == (0 if docs.isEmpty() else 30 + len({t for t in ODD if t and re.search(r"[^\W\d_]", t)}))


@pytest.mark.parametrize(
    "query",
    [private.personal_data, language.document_languages, packing.packed_documents, lines.document_quality, near.near_duplicates, toxicity.document_toxicity, exact.exact_duplicates],
)
def test_queries_cover_every_document_of_the_tables(spark, query):
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    ids = {r.doc_id for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id").collect()}
    assert {r.doc_id for r in query(spark, folder).select("doc_id").collect()} == ids
