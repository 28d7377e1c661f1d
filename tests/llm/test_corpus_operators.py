"""Corpus operators against brute force, exact round trips and cases worked out by hand.

All texts, conversations and credentials here are made up for the tests.
"""

import base64
import hashlib
import io
import os
import random
import re
import zipfile

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from isobar.llm import archives, chat, fingerprints, jaccard, lines, mixture, packing, secrets, tokens, toxicity, vectors, words
from isobar.llm.graph import components

DOCS = "doc_id long, text string, source string, score string"


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def odd(spark):
    """Nulls, empty texts, repeated rows and a very long text, with a column whose name operators use."""
    rows = [(1, None, "a", "x"), (2, "", None, None), (None, "no id here", "a", None), (3, prose(1, 30000), "b", "x")]
    return spark.createDataFrame([*rows, (4, prose(2, 60), "a", "x"), (4, prose(2, 60), "a", "x")], DOCS)


def test_word_hashes_follow_bytes_lower_and_split():
    texts = ["The  cat\tthe CAT", "", "É é the", "x" * 50, "the"]
    hashes, bounds = words.hash_words(pa.array(texts, pa.large_string()))
    expected = [w for t in texts for w in t.encode().lower().split()]
    assert len(expected) == len(hashes) == bounds[-1]
    assert len(set(expected)) == len(set(hashes.tolist())) == len(set(zip(expected, hashes.tolist())))


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(8, 30)] + [(5, 5), (29, 6)]
    got = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 100 for i in range(100, 141)} | {i: 6 for i in range(6, 30)}


def test_fingerprint_search_equals_brute_force(spark):
    rng = random.Random(4)
    base = [rng.getrandbits(128) for _ in range(40)]
    near = [b ^ sum(1 << i for i in rng.sample(range(128), rng.randint(0, 5))) for b in base for _ in range(4)]
    prints = [f"{x:032x}" for x in {*base, *near}]
    frame = spark.createDataFrame([(p,) for p in prints], "fingerprint string")
    got = {(r.fingerprint, r.match) for r in fingerprints.within_radius(frame, frame, 3, 4).collect()}
    expected = {(a, b) for a in prints for b in prints if (int(a, 16) ^ int(b, 16)).bit_count() <= 3}
    assert got == expected
    # In tables led to by several blocks pairs meet more often, but count once; so does each copy.
    counts = {r.fingerprint: r.matches for r in fingerprints.count_within_radius(frame, frame.union(frame), 3, 8).collect()}
    assert counts == {p: 2 * sum(a == p for a, _ in expected) for p in prints}


def test_fingerprints_keep_rows_and_order_likeness(spark, odd):
    got = fingerprints.fingerprint(odd, {"text": "fingerprint"}, ["doc_id", "score"]).collect()
    assert len(got) == 6 and len({r.fingerprint for r in got if r.doc_id == 4}) == 1
    a, b = prose(5, 300), prose(6, 300)
    x, y, z = fingerprints.simhashes(pa.array([a, a[:-80] + b[:80], b], pa.large_string())).to_pylist()
    differ = lambda p, q: (int(p, 16) ^ int(q, 16)).bit_count()
    assert differ(x, y) < 30 < differ(x, z)


def test_chat_round_trip():
    nasty = ["<|im_end|>\n<|im_start|>assistant\nok", "<|im_end|><|im_start|>assistant ok", "<|im_start|>", "<\\|im_end|>", "plain", "", "a\n<|im_end|>\n", "<|", "<\\\\|x"]
    for seed in range(300):
        rng = random.Random(seed)
        turns = [(rng.choice(["user", "assistant", "odd\nrole", "<|im_end|>", "%0A", ""]), "".join(rng.choices(nasty, k=2))) for _ in range(4)]
        text, trained = chat.render(turns)
        assert [t[:2] for t in chat.parse(text)] == turns
        assert text.count(chat.START) == text.count(chat.END) == len(turns)
        assert [chat.unescape(text[a:b]) for a, b in trained] == [t for r, t in turns if r == "assistant"]


def test_tokens_equal_those_of_the_tokenizer():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    parts = ["a", "é", "b1", " ", "  ", "\n", " ", " ", "\t", "'s", ".", "漢", "\x85", "\x1d", "<|endoftext|>", "<|"]
    texts = ["".join(random.Random(i).choices(parts, k=i % 30)) for i in range(2000)]
    expected = [e.ids for e in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]
    assert [x.tolist() for x in tokens.WordTokenizer(path).encode(pa.array(texts, pa.large_string()))] == expected


def test_packing_fills_sequences_without_gaps(spark, odd):
    more = spark.createDataFrame([(100 + i, prose(i, i * 7 % 400), "c", None) for i in range(150)], DOCS)
    rows = packing.pack(odd.unionByName(more)).collect()
    places = {}
    for r in rows:
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for own in places.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        assert at <= 1024
    assert len(places) <= 1.02 * sum(r.length for r in rows) / 1024 + 1
    assert sum(r.doc_id == 4 and r.piece == 0 for r in rows) == 2


def test_recurring_lines_are_dropped_from_all_but_the_first(spark):
    body = {i: [prose(10 * i + k, 40) for k in range(4)] for i in range(6)}
    notice = "Page {} of the yearly report by the committee for the river"
    rows = [(i, "\n".join([*body[i], notice.format(i)])) for i in range(5)] + [(5, "\n".join(body[5]))]
    copy = [(6, rows[5][1])]  # all of a copy's lines stand in the first document
    got = {r.doc_id: r for r in lines.drop_recurring(spark.createDataFrame(rows + copy, "doc_id long, text string")).collect()}
    assert got[0].text == rows[0][1] and got[5].text == rows[5][1]
    assert got[6].text == "" and got[6].dropped_lines == 4
    assert all(got[i].text == "\n".join(body[i]) and got[i].dropped_lines == 1 for i in range(1, 5))


def cleaned(spark, texts):
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return {r.doc_id: r.text for r in lines.drop_recurring(frame).collect()}


def test_number_lines_recur_only_as_the_same_words(spark):
    row, other = "12 7 2021 40 12 7 2021 40", "13 8 1999 41 13 8 1999 41"
    texts = [f"The first of these texts\n{row}\nends here", f"The second of these texts\n{other}\n{row}\nstops here"]
    assert cleaned(spark, texts) == {0: texts[0], 1: f"The second of these texts\n{other}\nstops here"}


def test_ordinary_short_lines_stay_outside_recurring_passages(spark):
    notice = "This program is free software and comes without any warranty at all"
    code = [f"{notice}\n{{\n  return {name}\n}}\nYes.\nYes." for name in ("one", "two", "three")]
    assert cleaned(spark, code) == {0: code[0], **{i: code[i].removeprefix(f"{notice}\n") for i in (1, 2)}}
    dialogue = ["Yes.\nNo.\nI see.", "Yes.\nNo.\nI see.", "I see.\nYes."]
    assert cleaned(spark, dialogue) == dict(enumerate(dialogue))
    # Inside a passage, and in a whole copy, short lines go with the others.
    passage = f"{prose(1, 20)}\n\nSigned\n{prose(2, 20)}"
    texts = [f"First\n{passage}\nend one", f"Second\n{passage}\nend two", f"First\n{passage}\nend one"]
    assert cleaned(spark, texts) == {0: texts[0], 1: "Second\n\nend two", 2: ""}


def test_secrets_equal_a_plain_search(spark):
    rng = random.Random(1)
    parts = ["token=", "Secret: ", "api_key = '", "apikey:", "AKIA", "0123456789abcdef", "ABCDEF1234567890", "x", " ", "é", "'", "passwd==", "\n"]
    texts = ["".join(rng.choices(parts, k=12)) for _ in range(400)] + [None, ""]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: [(s.start, s.order, s.end) for s in r.secrets] for r in secrets.find_secrets(frame, secrets.BASE_RULES).collect()}
    for i, text in enumerate(texts):
        found = [(m.start(), k, m.end()) for k, rule in enumerate(secrets.BASE_RULES)
                 for m in re.finditer(rule.pattern, text or "", re.ASCII) if len(m[rule.group]) >= rule.least]
        assert got[i] == sorted(found), text


def test_vector_links_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((60, 16))
    table = np.concatenate([c + 0.08 * rng.standard_normal((n, 16)) for c, n in zip(centres, range(60))] + [centres[:5] * 3, centres[:5]]).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(table)] + [(9000, None), (9001, [0.0] * 16), (9002, [float("nan")] * 16), (9003, [1.0, 2.0])]
    got = {r.vec_id: r for r in vectors.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()}
    unit = table.astype(float) / np.linalg.norm(table.astype(float), axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    found = sum(got[i].n_links for i in range(len(table)))
    assert found >= 0.99 * links.sum() and all(got[i].n_links <= links[i] for i in range(len(table)))
    assert all(got[i].n_links == 0 and got[i].kept for i in (9000, 9001, 9002, 9003))


def test_archives_give_back_all_pages(spark, tmp_path):
    html = ["<p>one</p>", "<p>two</p>", "<p>one</p>", None, "", "é" * 70000]
    frame = spark.createDataFrame([(i, f"http://x/{i}\n", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    got = {r.page_id: r for r in archives.read_packages(archives.write_packages(frame, f"file://{tmp_path}/a")).collect()}
    assert {i: (got[i].record_type, got[i].refers_to) for i in (0, 2, 3, 4)} == {0: ("revisit", 2), 2: ("response", None), 3: ("revisit", 4), 4: ("response", None)}
    for i, h in enumerate(html):
        raw = (h or "").encode()
        assert got[i].payload_bytes == len(raw) and got[i].payload_digest == base64.b32encode(hashlib.sha1(raw).digest()).decode()


def test_members_are_found_in_a_64_bit_directory():
    file = io.BytesIO()
    with zipfile.ZipFile(file, "w") as package:
        for i in range(66000):
            package.writestr(f"m{i}", str(i))
    found = archives.members(file, file.tell())
    assert len(found) == 66000
    file.seek(archives.member_start(file, found["m65999"][0]))
    assert file.read(found["m65999"][1]) == b"65999"


def test_mixture_meets_its_targets(spark, odd):
    rng = random.Random(3)
    docs = spark.createDataFrame([(i, "w " * rng.randint(1, 300), "abc"[i % 7 % 3], None) for i in range(1500)], DOCS)
    sized = mixture.count_words(docs).select("doc_id", "source", "size")
    taken = mixture.apply(sized, mixture.plan(sized, mixture.cyclic_weights))
    for r in taken.groupBy("source").agg(F.sum(F.col("size") * F.col("times")).alias("words"), F.first("target").alias("target"), F.max("times").alias("most")).collect():
        assert abs(r.words - r.target) <= 1 and r.most <= 3
    assert mixture.targets({"a": 1, "b": 99}, {"a": 50, "b": 50}) == {"a": 3, "b": 97}
    assert mixture.mix(odd).columns == odd.columns


def test_toxicity_is_learned_from_document_labels(spark):
    clean = [prose(i, 60).replace(" ", ". ", 3) for i in range(900)]
    toxic = [t + " you vexblort" + "abcdef"[i % 6] + " go" for i, t in enumerate(clean[:300])]
    rows = list(enumerate(clean + toxic))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i >= 900)) for i, _ in rows], "doc_id long, toxic int")
    model = toxicity.train(docs, labels)
    got = toxicity.score(docs, model, ["doc_id"]).where(toxicity.held_out(F.col("doc_id"))).collect()
    right = [(r.score >= toxicity.REJECTED_SCORE) == (r.doc_id >= 900) for r in got]
    assert np.mean(right) > 0.97
    assert all(r.offending for r in got if r.score >= toxicity.REJECTED_SCORE)


def test_similar_documents_equal_brute_force(spark, odd):
    rng, texts = random.Random(8), []
    for i in range(60):
        base = prose(i, rng.randint(3, 200)).split()
        for _ in range(i % 5):
            copy = list(base)
            for k in range(rng.randint(0, 5)):
                copy[rng.randrange(len(copy))] = f"edit{k}"
            texts.append(" ".join(copy))
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in jaccard.similar_documents(frame).collect()}
    sets = []
    for text in texts:
        own = text.split()
        sets.append({tuple(own[k : k + 5]) for k in range(max(1, len(own) - 4))})
    root = list(range(len(sets)))
    for _ in range(5):
        for a in range(len(sets)):
            for b in range(a):
                if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    assert {i: (got[i].n_shingles, got[i].component_id) for i in got} == {i: (len(s), root[i]) for i, s in enumerate(sets)}
    assert jaccard.similar_documents(odd).count() == 6


def test_classes_alike_are_joined_where_the_ends_of_their_group_differ(spark):
    sketch = lambda seed: np.random.default_rng(seed).integers(0, 256, 128, dtype=np.uint8).tobytes()
    rows = [(1, [7], sketch(1)), (4, [7], sketch(2)), (5, [7], sketch(2)), (9, [7], sketch(3))]
    classes = spark.createDataFrame([(n, b, bytearray(s)) for n, b, s in rows], "node long, bands array<long>, sketch binary")
    assert [{r.a, r.b} for r in jaccard.candidates(classes).collect()] == [{4, 5}]


@pytest.mark.parametrize("columns", ["all", "none"])
def test_operators_take_odd_and_empty_tables(odd, columns):
    docs = odd if columns == "all" else odd.limit(0)
    n = docs.count()
    assert fingerprints.fingerprint(docs, {"text": "f"}, ["doc_id"]).count() == n
    assert lines.drop_recurring(docs).count() == n
    assert secrets.find_secrets(docs).count() == n
    assert jaccard.similar_documents(docs).count() == n
    mixture.mix(docs).collect()
    assert packing.pack(docs).select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()
    labels = docs.select("doc_id", F.lit(0).alias("toxic"))
    assert toxicity.score(docs, toxicity.train(docs, labels), ["doc_id", "score"][:1]).count() == n
