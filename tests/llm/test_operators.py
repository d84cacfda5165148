"""Each operator against a plain computation over small rows made up for the test,
with NULL, empty, repeated and very long texts and a clashing extra column."""

from __future__ import annotations

import base64
import gzip
import hashlib
import os
import random
import re
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from fxledger.llm import (byte_pairs, jaccard_join, licenses, packing, quality_model, quality_rules, queries, repeats,
                          secrets, vector_links, warc)
from fxledger.plans.store import new_store_root

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_texts() -> list[str | None]:
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdeéß漢ABC.,", k=rng.randint(1, 7))) for _ in range(600)]

    def text(n):
        return " ".join(rng.choices(words, k=n))

    base, shared = text(200), text(60)
    near = [" ".join(rng.choice(words) if rng.random() < p else w for w in base.split(" ")) for p in (.005, .01, .02, .04, .1)]
    return [None, "", " \n\t", "one", "one two three", "ONE Two  three", base, base, *near, *[f"{text(40)} {shared}\n{text(30)}"
            for _ in range(6)], text(9000), "x" * 20000, " ".join(["again and again"] * 30), text(49), text(50)]


@pytest.fixture(scope="module")
def texts():
    return made_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, id long")


def by_id(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def groups(n, linked) -> list[int]:
    label = list(range(n))
    for i in range(n):
        for j in range(i):
            if label[i] != label[j] and linked(i, j):
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    return label


def test_similar_texts(docs, texts):
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    words = [WORD.findall((t or "").translate(lower)) for t in texts]
    sets = [{tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set() for w in words]
    want = groups(len(texts), lambda i, j: sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]))
    found = by_id(jaccard_join.similar_texts(docs))
    assert [found[i]["n_shingles"] for i in range(len(texts))] == [len(s) for s in sets]
    assert [found[i]["component_id"] for i in range(len(texts))] == want


def test_repeats(docs, texts):
    first, found = {}, by_id(repeats.remove_repeats(docs))
    for i, t in enumerate(texts):
        w = WORD.findall(t or "")
        gone = set()
        for k in range(len(w) - 49):
            if first.setdefault(tuple(w[k:k + 50]), i) < i:
                gone.update(range(k, k + 50))
        kept = " ".join(x for k, x in enumerate(w) if k not in gone)
        assert (found[i]["n_words"], found[i]["n_removed"], found[i]["kept_text"]) == (len(w), len(gone), kept)


def test_quality_counts_and_verdicts(docs, texts):
    found = by_id(quality_rules.judge_quality(docs))
    for i, t in enumerate(texts):
        w = WORD.findall(t or "")
        seen = Counter(tuple(w[k:k + 8]) for k in range(len(w) - 7))
        lines = [x for x in (t or "").split("\n") if WORD.search(x)]
        assert (found[i]["n_symbols"], found[i]["n_dup_lines"]) == (len(re.findall(r"[#*$%&|<>]", t or "")), len(lines) - len(set(lines)))
        again = {k + j for k in range(len(w) - 7) if seen[tuple(w[k:k + 8])] > 1 for j in range(8)}
        failed = len(w) < 20 or 100 * len(again) > 30 * len(w)
        r = found[i]
        assert (r["n_words"], r["word_chars"], r["n_repeat_words"], r["base_failed"]) == (len(w), sum(map(len, w)), len(again), failed)
        assert not (failed and r["kept"])


def test_byte_pairs_round_trip(docs, texts):
    path = queries.tokenizer_file("byte_bpe_multi_50k.tiktoken")
    plain = byte_pairs.encoding(path, queries.PRE_TOKENS)
    found = by_id(byte_pairs.encode_texts(docs, path, queries.PRE_TOKENS))
    assert len(found) == len(texts)
    for i, t in enumerate(texts):
        assert found[i]["ids"] == plain.encode_ordinary(t or "")
        assert found[i]["decoded_sha256"] == hashlib.sha256((t or "").encode()).hexdigest()


def test_packing(docs, texts):
    from tokenizers import Tokenizer
    path = queries.tokenizer_file("word_bpe_49k.json")
    plain = Tokenizer.from_file(path)
    rows = sorted(packing.pack_documents(docs, path).collect(), key=lambda r: (r["sequence_id"], r["offset"]))
    filled = Counter()
    for r in rows:
        assert r["offset"] == filled[r["sequence_id"]]
        filled[r["sequence_id"]] += r["length"]
        assert r["ids_crc32"] == zlib.crc32(np.array(r["ids"], "<u4").tobytes())
    assert max(filled.values()) <= 4096
    assert len(filled) <= 1.3 * sum(filled.values()) / 4096 + 1
    for i, t in enumerate(texts):
        own = sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["piece"])
        assert sum((r["ids"] for r in own), []) == plain.encode(t or "", add_special_tokens=False).ids + [1]


def test_packing_of_special_tokens(spark):
    from tokenizers import Tokenizer
    path = queries.tokenizer_file("word_bpe_49k.json")
    plain = Tokenizer.from_file(path)
    rows = ["a<|endoftext|>b", "a <|ENDOFTEXT|> b", "Hello <|startoftext|>, you", "a b", "<|endoftext", None]
    found = by_id(packing.pack_documents(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string").coalesce(1), path))
    assert 49407 in found[0]["ids"] and 49407 not in found[1]["ids"]
    assert [found[i]["ids"] for i in range(len(rows))] == [plain.encode(t or "", add_special_tokens=False).ids + [1] for t in rows]


def test_secrets_in_layers(spark):
    # Credentials made up for the test.
    key, value = "AKIA" + "Q7" * 8, "password=hunter2secret"
    packed = base64.b64encode(gzip.compress(value.encode())).decode()
    rows = [None, "", f"see {key} now", value, f"a {base64.b64encode(value.encode()).decode()} b",
            "x " + "".join(f"%{b:02x}" for b in key.encode()), f"é {base64.b64encode(packed.encode()).decode()} z", "token: abc", "%41%42 plain"]
    found = by_id(secrets.find_secrets(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")))
    assert [found[i]["spans"] for i in (0, 1, 7, 8)] == [""] * 4
    assert found[2]["spans"] == "access:4:24" and found[2]["blanked"] == "see [secret] now"
    assert found[3]["n_assign"] == 1
    assert found[4]["blanked"] == "a [secret] b" and found[4]["n_assign"] == 0
    assert found[5]["blanked"] == "x [secret]"
    assert found[6]["blanked"] == "é [secret] z"


def test_secrets_encoded_twice():
    # Credentials made up for the test.
    once = base64.b64encode(b"password=hunter2secret").decode()
    twice = base64.b64encode(f"see {once}".encode()).decode()
    for code in (once, twice):
        text = f"a {code} b\nc {code} d"
        assert secrets.blank(text, secrets.find_spans(text)[1]) == "a [secret] b\nc [secret] d"


def test_secrets_in_wrapped_and_misaligned_base64():
    # Credentials made up for the test.
    def blanked(text):
        return secrets.blank(text, secrets.find_spans(text)[1])

    value, rng = b"password=hunter2secret", random.Random(5)
    packed = base64.encodebytes(gzip.compress(rng.randbytes(150).hex(" ").encode() + b" " + value)).decode().strip()
    assert packed.count("\n") > 2 and blanked(f"x {packed} y") == "x [secret] y"
    assert len([s for s in secrets.find_spans(packed)[1] if s[0] == "assign"]) == 1
    for before in range(30, 60):
        lines = base64.encodebytes(b"." * before + b" " + value + b" " + b"." * 90).decode().strip().split("\n")
        kept = blanked("\n".join(["Hello you", *lines, "of the end"]))
        assert kept.startswith("Hello you\n") and kept.endswith(f"{lines[-1]}\nof the end")
        assert "hunter2" not in "".join(str(base64.b64decode(x + "==")) for x in re.findall(r"[\w+/]{16,}", kept))
    code = base64.b64encode(value).decode().rstrip("=")
    for path in ("example.com/f/", "a/bc/", "some-name-", "some_name_", "x/"):
        assert blanked(f"see {path}{code} now") == f"see {path}[secret] now"
    for head in ("q", "qZ", "qZ8"):
        assert code[4:] not in blanked(f"see {head}{code} now")
    even = base64.b64encode(value + b"ly").decode()
    assert blanked(f"{even}\n{even}\nof it") == "[secret]\n[secret]\nof it"


def test_secrets_far_into_compressed_data():
    # Credentials made up for the test.
    inner = base64.b64encode(b"password=hunter2secret").decode()
    for filler, value in (("é, ", "password=hunter2secret"), ("word and ", inner)):
        data = ("x" + filler * ((70 << 20) // len(filler.encode())) + value).encode()
        code = base64.b64encode(zlib.compress(data, 1)).decode()
        assert secrets.blank(f"a {code} b", secrets.find_spans(f"a {code} b")[1]) == "a [secret] b"


def test_vectors(spark):
    rng = np.random.default_rng(5)
    base = rng.normal(size=(6, 16))
    rows = [(b + rng.normal(size=16) * s).tolist() for b in base for s in (0, 0, .05, .1, .2, .3)]
    odd = [None, [0.0] * 16, [float("nan")] * 16, [None] * 16, rows[0][:8]]
    data = [(i, v, 1) for i, v in enumerate(rows + odd)] + [(100, rows[0], None), (101, rows[0], 2)]
    found = by_id(vector_links.similar_vectors(spark.createDataFrame(data, "vec_id long, embedding array<double>, label int")), "vec_id")
    x = np.array(rows)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    near = x @ x.T >= 0.93
    assert [found[i]["n_links"] for i in range(len(rows))] == (near.sum(axis=1) - 1).tolist()
    assert [found[i]["component_id"] for i in range(len(rows))] == groups(len(rows), lambda i, j: near[i, j])
    assert all(found[i]["n_links"] == 0 and found[i]["kept"] for i in [*range(len(rows), len(rows) + len(odd)), 100, 101])


def test_secret_in_data_that_unpacks_to_much_more():
    # Made up for the test: 20 MB without a break, packed into 27 KB, then a credential.
    pack = zlib.compressobj(wbits=31)
    packed = b"".join(pack.compress(b"A" * (1 << 20)) for _ in range(20)) + pack.compress(b" password=hunter2hunter2") + pack.flush()
    text = f"data {base64.b64encode(packed).decode()} end"
    assert [kind for kind, _, _ in secrets.find_spans(text)[1]] == ["assign"]
    assert max(map(len, secrets._unpacked_texts(memoryview(packed)))) < 2 * secrets.MAX_RUN


def test_archives(spark):
    page = "<p>WARC/1.0\r\n\r\nü</p>" * 10
    rows = [(3, "http://a/3", page), (1, "http://a/1", page), (2, None, None), (4, "u", "short"), (5, "u", "short")]
    folder = new_store_root(spark, "t-warc")
    found = by_id(warc.archive_pages(spark.createDataFrame(rows, "page_id long, url string, html string"), folder), "page_id")
    assert [(found[i]["record_type"], found[i]["refers_to"]) for i in range(1, 6)] == [
        ("response", None), ("response", None), ("revisit", 1), ("response", None), ("response", None)]
    assert {found[i]["payload_bytes"] for i in (1, 3)} == {len(page.encode())}
    read = spark.read.format("warc").load(folder).where("record_id = '<urn:page:1>'").collect()
    assert [bytes(r["payload"]).decode() for r in read] == [page]


def test_archives_are_read_back(spark):
    # The payload is changed on purpose after its headers were made.
    folder = new_store_root(spark, "t-warc-read")
    warc.register(spark)
    records = warc.archive_records(spark.createDataFrame([(1, "http://a/1", "<p>as sent</p>")], "page_id long, url string, html string"))
    records.withColumn("payload", F.lit(b"<p>cut")).write.format("warc").mode("append").save(folder)
    row = warc.list_pages(spark, folder).first()
    assert (row["payload_bytes"], row["payload_digest"]) == (6, hashlib.sha256(b"<p>cut").hexdigest())


def test_archives_of_others(spark, tmp_path):
    # Archives made up for the test: no scheme of ours, records of several types, one file compressed by record.
    def record(kind, content, body, extra=""):
        return (f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <{kind}>\r\nContent-Type: {content}\r\n{extra}"
                f"Content-Length: {len(body)}\r\n\r\n").encode() + body + b"\r\n\r\n"

    http = "application/http; msgtype=response"
    records = [record("warcinfo", "application/warc-fields", b"software: x\r\n\r\n"),
               record("response", http, b"HTTP/1.1 200 OK\r\nServer: a\r\n b\r\n\r\n\r\nWARC/1.0\r\n\r\n", "WARC-Target-URI: http://a/\r\n"),
               record("revisit", http, b"HTTP/1.1 200 OK\r\n\r\n"), record("request", http, b""), record("resource", "text/plain", b"text")]
    (tmp_path / "a.warc").write_bytes(b"".join(records))
    (tmp_path / "b.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    warc.register(spark)
    for folder in (str(tmp_path), f"file:{tmp_path}", f"file://{tmp_path}"):
        rows = spark.read.format("warc").load(folder).collect()
        want = {"warcinfo": b"software: x\r\n\r\n", "response": b"\r\nWARC/1.0\r\n\r\n", "revisit": None, "request": b"", "resource": b"text"}
        assert sorted((r["record_type"], r["payload"] and bytes(r["payload"]) or r["payload"]) for r in rows if r["payload"]) == sorted(
            (k, v) for k, v in want.items() if v for _ in "ab")
        assert len(rows) == 10
        assert {r["payload_bytes"] for r in rows if r["record_type"] == "revisit"} == {None}
    assert spark.read.format("warc").load(str(tmp_path)).where("record_type = 'resource'").count() == 2


def test_quality_scores_without_labels(spark):
    docs = spark.createDataFrame([(1, "some text"), (1, "some text"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert [round(r["score"], 6) for r in quality_model.score_quality(docs, labels).collect()] == [0.5] * 3
    assert quality_model.score_quality(docs.limit(0), labels).count() == 0


def test_quality_model_on_held_out_texts(spark):
    rng = random.Random(1)
    rows = []
    for i in range(400):
        words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(rng.choice([30, 250]))]
        good = i % 3 > 0
        rows.append((i, " ".join(words if good else [w + "***" for w in words]), int(good)))
    docs = spark.createDataFrame([r[:2] for r in rows] + [(900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows], "doc_id long, quality int")
    found = by_id(quality_model.score_quality(docs, labels))
    held = [r for r in rows if zlib.crc32(str(r[0]).encode()) % 5 == 0]
    assert all(found[r[0]]["held_out"] for r in held)
    assert np.mean([found[r[0]]["predicted"] == r[2] for r in held]) > 0.95
    assert 0 <= found[900]["score"] == found[901]["score"] <= 1


def test_licenses(spark):
    empty = spark.createDataFrame([], "path string, text string")
    assert licenses.find_licenses(empty).count() == 0
    # One licence file at the top counts where no nearer one does.
    top = spark.createDataFrame([("LICENSE", "Licensed under the ISC License.", 1), ("a/b/x", "code", 1), ("y", None, 2),
                                 ("c/COPYING", "MIT License", 3), ("c/d/z", "", 4)], "path string, text string, license int")
    assert {r["path"]: r["license"] for r in licenses.find_licenses(top).collect()} == {
        "LICENSE": "ISC", "a/b/x": "ISC", "y": "ISC", "c/COPYING": "MIT", "c/d/z": "MIT"}
    rows = [("a/LICENSE", "Released under the MIT License."), ("a/b/x.py", "code"), ("a/b/y.py", "# Licensed under the Apache License, Version 2.0."),
            ("c/z.py", None), ("a/b/COPYING", "nothing known here"), ("top.py", "")]
    found = by_id(licenses.find_licenses(spark.createDataFrame(rows, "path string, text string")), "path")
    assert {p: r["license"] for p, r in found.items()} == {
        "a/LICENSE": "MIT", "a/b/x.py": "MIT", "a/b/y.py": "Apache-2.0", "c/z.py": None, "a/b/COPYING": "MIT", "top.py": None}
    assert found["a/b/x.py"]["inherited_from"] == "a/LICENSE"


def test_license_notices_and_full_texts(spark):
    texts = Path(licenses.__file__).with_name("license_texts")
    notices = {"This project is licensed under the MIT License.": "MIT", "Distributed under the MIT License.": "MIT",
               "This work is licensed under the GNU General Public License, version 2.": "GPL-2.0",
               "# Licensed under the Apache License,\n# Version 2.0": "Apache-2.0", "// SPDX-License-Identifier: MPL-2.0": "MPL-2.0",
               "Released under a Creative Commons Attribution-ShareAlike 3.0 licence": "CC-BY-SA-3.0",
               "under the terms of the GNU Lesser General Public License as published by\n# the Free Software Foundation; either version 2.1":
               "LGPL-2.1", "SPDX-License-Identifier: GPL-3.0-or-later": "GPL-3.0", "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
               "He renewed the license of his boat.": None, "The Apache rode for 2.0 days under general licence.": None}
    whole = {name: f"Copyright (c) 2020 The makers\n\n{(texts / f'{name}.txt').read_text()}"
             for name in ("GPL-2.0", "GPL-3.0", "LGPL-2.1", "MIT", "BSD-2-Clause", "BSD-3-Clause", "Apache-2.0")}
    rows = [*((f"n{i}/x.py", n) for i, n in enumerate(notices)), *((f"{name}/LICENSE", t) for name, t in whole.items()),
            *((f"{name}/src/a.py", "code") for name in whole), *((f"more/{i}", "We sold the ship and sailed home.") for i in range(3000))]
    found = by_id(licenses.find_licenses(spark.createDataFrame(rows, "path string, text string")), "path")
    assert [found[f"n{i}/x.py"]["license"] for i in range(len(notices))] == list(notices.values())
    for name in whole:
        assert (found[f"{name}/LICENSE"]["license"], found[f"{name}/src/a.py"]["license"]) == (name, name)
        assert found[f"{name}/LICENSE"]["similarity"] > 0.9


@pytest.mark.parametrize("run", [jaccard_join.similar_texts, repeats.remove_repeats, quality_rules.judge_quality, secrets.find_secrets])
def test_no_rows(docs, run):
    assert run(docs.limit(0)).count() == 0


def test_pipeline_keeps_clean_documents(spark, sf0001):
    import corpus_pipeline
    packed = corpus_pipeline.run(spark, sf0001)
    assert packed.select("doc_id").distinct().count() > 100
