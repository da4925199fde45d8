"""Classifiers, licence and benchmark scans, archives and tokenisers, on small tables made up here."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from ratewise.llm import archives, contamination, licenses, pieces, quality, queries, token_counts, toxicity
from ratewise.llm.labelled import labelled_sample

WORD = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
ASCII_LOWER = str.maketrans(licenses.UPPER, licenses.LOWER)


def words(text: str | None) -> list[str]:
    return [w.translate(ASCII_LOWER) for w in WORD.findall(text or "")]


def table(spark, texts, key="doc_id"):
    """Rows with an extra column whose name an operator uses itself."""
    return spark.createDataFrame([(i, t, 0.5) for i, t in enumerate(texts)], f"{key} bigint, text string, score double")


def labelled(spark, toxic: bool):
    """Invented labelled texts: bad ones hold made-up insults, or stutter."""
    rng = random.Random(4)
    soup = ["".join(rng.choice("abcdefg") for _ in range(5)) for _ in range(200)]
    rows, labels = [], []
    for i in range(400):
        sentences = [" ".join(rng.choices(soup, k=8)) for _ in range(6)]
        bad = i % 3 == 0
        if bad:
            sentences[3] = "you utter gnarfle" if toxic else "same same same same same"
        rows.append((i, ". ".join(sentences) + "."))
        labels.append((i, int(bad == toxic)))
    return (spark.createDataFrame(rows, "doc_id bigint, text string"),
            spark.createDataFrame([*labels, (9999, None)], "doc_id bigint, label int"))


def test_quality_model_separates_held_out_texts(spark):
    docs, labels = labelled(spark, toxic=False)
    model = quality.train(docs.where("doc_id < 300"), labels, "label")
    scores = quality.score(docs.where("doc_id >= 300"), model).join(labels, "doc_id").collect()
    assert sum((r.score >= 0.5) == r.label for r in scores) >= 97
    odd = quality.score(table(spark, [None, "", "  ", "a"]), model).collect()
    assert len(odd) == 4 and all(0 <= r.score <= 1 for r in odd)


def test_toxicity_model_finds_the_offending_sentence(spark):
    docs, labels = labelled(spark, toxic=True)
    model = toxicity.train(docs.where("doc_id < 300"), labels, "label")
    rows = toxicity.score(docs.where("doc_id >= 300"), model).join(labels, "doc_id").join(docs, "doc_id").collect()
    assert sum((r.score >= 0.5) == r.label for r in rows) >= 97
    found = [r.text[o.start:o.start + o.n_bytes] for r in rows for o in r.offences]
    assert found and all("gnarfle" in s for s in found)
    assert [r.score for r in toxicity.score(table(spark, [None, ""]), model).collect()] == [0.0, 0.0]


def test_toxicity_model_knows_an_insult_by_its_beginning(spark):
    """The made-up insult hardly ever has the same ending twice."""
    docs, labels = labelled(spark, toxic=True)
    ending = F.substring(F.translate(F.md5(F.col("doc_id").cast("string")), "0123456789", "ghijklmnop"), 1, 4)
    docs = docs.select("doc_id", F.regexp_replace("text", F.lit("you utter gnarfle"), F.concat(F.lit("Gnärf"), ending)).alias("text"))
    model = toxicity.train(docs.where("doc_id < 300"), labels, "label")
    rows = toxicity.score(docs.where("doc_id >= 300"), model).join(labels, "doc_id").collect()
    assert sum((r.score >= 0.5) == r.label for r in rows) >= 97


def test_length_alone_is_not_toxic(spark):
    docs, labels = labelled(spark, toxic=True)
    model = toxicity.train(docs.where("doc_id < 300"), labels, "label")
    clean = [r.text for r in docs.join(labels, "doc_id").where("label = 0").collect()]
    texts = ["The river runs past the old mill. " * 2000, " ".join(clean), " ".join(clean) + " You utter gnarfle."]
    river, joined, insulted = (r.score for r in toxicity.score(table(spark, texts).coalesce(1), model).collect())
    assert river < 0.01 and joined < 0.5 < insulted


def test_sample_is_drawn_from_the_given_texts_and_bounded(spark):
    docs = table(spark, [f"text {i}" for i in range(50)] + ["long " * 3000])
    labels = spark.range(100_000).selectExpr("id doc_id", "cast(id % 2 as int) label")
    sample = labelled_sample(docs, labels, "label", 20)
    assert sample.count() == 20 == labelled_sample(docs, labels, "label", 20).intersectAll(sample).count()
    few = labelled_sample(docs, labels, "label", 1000, max_bytes=700).collect()
    assert 80 < len(few) * 7 and sum(len(r.text) for r in few) <= 700
    assert labelled_sample(docs.limit(0), labels, "label", 20).count() == 0


@pytest.mark.parametrize("job", [quality, toxicity])
def test_without_labels_every_text_scores_alike(spark, job):
    docs, labels = labelled(spark, toxic=True)
    model = job.train(docs, labels.limit(0), "label")
    assert len({r.score for r in job.score(docs, model).collect()}) == 1


def test_licences_equal_trying_every_template_everywhere(spark):
    rng = random.Random(6)
    vocabulary = sorted({w for t in licenses.TEMPLATES for w in t.text.split()}) + ["river", "mill"]
    texts = [None, ""] + [" ".join(rng.choice([rng.choice(vocabulary), rng.choice(licenses.TEMPLATES).text])
                                   for _ in range(rng.randrange(1, 25))) for _ in range(150)]
    docs = table(spark, texts)
    weights = licenses.word_weights(licenses.licence_words(docs))
    rows = {r.doc_id: r for r in licenses.scan_licenses(docs).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        own, labels, score = words(text), set(), 0.0
        for template in licenses.TEMPLATES:
            parts = [(k, w) for k, w in enumerate(template.text.split()) if w not in licenses.FILLERS]
            weight = {w: max(weights.get(w, weights[None]), 1e-6) for _, w in parts}
            rare = sorted(parts, key=lambda x: (-weight[x[1]], x))[:licenses.LOOKUP_WORDS]
            total = sum(weight[w] for _, w in parts)
            for first in range(-20, len(own)):
                def there(k, w):
                    return 0 <= first + k < len(own) and own[first + k] == w
                if any(there(*x) for x in rare):
                    share = sum(weight[w] for k, w in parts if there(k, w)) / total
                    score = max(score, share)
                    at = [template.text[:template.text.index(p)].count(" ") for p in template.phrases]
                    if share >= licenses.LEAST_SHARE and all(there(a + k, w) for a, p in zip(at, template.phrases)
                                                             for k, w in enumerate(p.split())):
                        labels.add(template.label)
        assert rows[i].labels == ",".join(sorted(labels)) and rows[i].score == pytest.approx(score, abs=1e-6), text


def test_a_very_long_list_of_licences(spark):
    row = licenses.scan_licenses(table(spark, ["mit license " * 50_000])).first()
    assert (row.n_base, row.first_word, row.last_word, row.labels) == (50_000, 0, 99_998, "mit")
    assert licenses.scan_licenses(table(spark, ["x"]).limit(0)).count() == 0


def test_licence_names_and_notices(spark):
    texts = [None, "", "MIT-License! the mit license", "Licensed under the Apache License, Version 2.0.", "mit. no license",
             "GNU General Public License, version 3", "Licensed under CC BY-NC 4.0.", "general public licenses", "mit license " * 300]
    rows = {r.doc_id: r for r in licenses.scan_licenses(table(spark, texts)).collect()}
    names = {"mit": ["mit", "license"], "apache": ["apache", "license"], "gpl": ["general", "public", "license"]}
    for i, text in enumerate(texts):
        own = words(text)
        at = sorted((p, n) for n, k in names.items() for p in range(len(own)) if own[p:p + len(k)] == k)
        places = [p for p, _ in at]
        assert tuple(rows[i])[1:6] == (len(own), len(at), min(places, default=None), max(places, default=None),
                                       ",".join(sorted({n for _, n in at})))
    assert [rows[i].labels for i in (3, 5, 6, 7)] == ["apache,apache-2.0", "gpl,gpl-3.0", "cc-by,cc-by-nc", ""]


def test_benchmark_overlap_equals_brute_force(spark):
    rng = random.Random(6)
    soup = ["a", "Bé", "c1", "dd", "e", "f", "gg", "h"]
    line = lambda n: " ".join(rng.choices(soup, k=n))
    items = [line(n) for n in (30, 25, 14, 10, 7, 3)] + ["zebra", None, "", items_twice := line(12), items_twice]
    texts = [line(rng.randrange(60)) for _ in range(40)] + [f"{line(20)} {i or ''} {line(9)}".upper() for i in items]
    texts += [None, "", "ZEBRA", "zebra, zebra"]
    windows = {}
    for i, item in enumerate(items):
        own = words(item)
        size = min(len(own), contamination.WINDOW)
        for p in range(len(own) - size + 1 if own else 0):
            windows.setdefault(tuple(own[p:p + size]), set()).add(i)
    want = {}
    for i, text in enumerate(texts):
        own, hit, found = words(text), set(), set()
        for size in {len(w) for w in windows}:
            for p in range(len(own) - size + 1):
                if ids := windows.get(tuple(own[p:p + size])):
                    hit |= set(range(p, p + size))
                    found |= ids
        listed = ",".join(sorted(map(str, found)))
        want[i] = len(own), len(hit), len(found), hashlib.sha256(listed.encode()).hexdigest(), bool(hit)
    want[None] = want.pop(40)  # one row with a benchmark passage has no id
    docs = table(spark, texts).selectExpr("nullif(doc_id, 40) AS doc_id", "text")
    got = contamination.shared_passages(docs, table(spark, items, "item_id"))
    assert {r[0]: tuple(r)[1:] for r in got.collect()} == want


def test_archives_give_back_every_page(spark, tmp_path):
    long = "<p>é☃</p>" * 40
    html = [long, None, "", "short", "short", long, "x" * 99, "x" * 99, "y" * 100, "y" * 100, "a\r\n\r\nb" * 50]
    urls = ["http://a.example/%0D?q=1", None, "", "line\r\nend"] + ["http://b.example/é"] * 7
    pages = spark.createDataFrame([(i - 3, u, h) for i, (u, h) in enumerate(zip(urls, html))],
                                  "page_id bigint, url string, html string").repartition(3)
    files = archives.write_archives(pages, str(tmp_path))
    (tmp_path / "left-by-a-lost-task.warc.zst").write_bytes(b"")
    got = {r.page_id: r for r in archives.read_archives(spark, str(tmp_path), files).collect()}
    assert len(got) == len(html)
    for i, (url, text) in enumerate(zip(urls, html)):
        payload, row = (text or "").encode(), got[i - 3]
        first = html.index(text) - 3 if len(payload) >= 100 else i - 3
        assert (row.url, row.payload_bytes, row.payload_digest) == (url, len(payload), hashlib.sha256(payload).hexdigest())
        assert (row.record_type, row.refers_to) == (("response", None) if first == i - 3 else ("revisit", first))
        assert row.payload == (payload.decode() if first == i - 3 else None)
    assert archives.archive_round_trip(pages.limit(0)).collect() == []


@pytest.fixture(scope="module")
def odd_texts():
    rng = random.Random(8)
    return ["", " ", "  a  b ", "▁a ▁ b", "é ☃🎉 x\x00y", "<s> </s>", "a\n\n\nb\n", "\n\nx"] + [
        "".join(rng.choice(" ▁aé\n☃b🎉e") for _ in range(rng.randrange(50))) for _ in range(200)]


def test_pieces_equal_the_library_and_cover_the_text(odd_texts):
    encoder = pieces.PieceEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    for text, (ids, starts) in zip(odd_texts, encoder.encode(odd_texts)):
        assert ids.tolist() == encoder.library.encode(text, add_eos=True)
        data = text.encode()
        cut = [data[a:b] for a, b in zip(starts, [*starts[1:], len(data)])]
        assert b"".join(cut) == data
        for i, part in zip(ids.tolist()[1:-1], cut[1:]):
            if not encoder.library.is_byte(i):
                assert part.decode().replace(" ", "▁") == encoder.library.id_to_piece(i)


def test_piece_digests_equal_the_library(spark, odd_texts):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=model)

    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    docs = table(spark, [None, *odd_texts, "a b", "a b"])
    got = {r.doc_id: tuple(r)[1:] for r in queries.piece_digests(pieces.encode_texts(docs, model)).collect()}
    for i, text in enumerate(["", *odd_texts, "a b", "a b"]):
        ids = library.encode(text, add_eos=True)
        assert got[i][:3] == (len(ids), digest(" ".join(map(str, ids))), digest(library.decode(ids)))
    assert got[0][3] == digest("0")  # only the end id, at the end of an empty text
    assert got[len(odd_texts) + 1][3] == digest("0 1 3")
    assert queries.piece_digests(pieces.encode_texts(docs.limit(0), model)).collect() == []


def test_character_map_replaces_the_longest_prefix(odd_texts):
    library = sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc")
    spec = library.serialized_normalizer_spec
    spec = sentencepiece_model_pb2.NormalizerSpec.FromString(spec() if callable(spec) else spec)
    encoder = pieces.PieceEncoder.__new__(pieces.PieceEncoder)
    encoder.rules, encoder.map = spec, pieces.CharacterMap(spec.precompiled_charsmap)
    for text in ["ｱｲ①  x", "ﬁne ½ ㌔ é ", "  a\t b ", "각", *odd_texts]:
        plain, source = encoder.normalised(text.encode())
        assert plain.decode() == library.normalize(text)
        assert len(source) == len(plain) + 1 and source[-1] == len(text.encode()) and (source[1:] >= source[:-1]).all()


def test_section_tokens_add_up_and_rules_allot_crossing_tokens(spark, odd_texts):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    spans = token_counts.TokenSpans(ranks)
    docs = table(spark, [None, *odd_texts])
    for rule in ("first", "most"):
        rows = token_counts.section_tokens(docs, ranks, rule).collect()
        for i, text in enumerate(["", *odd_texts]):
            own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.section)
            assert sum(r.n_tokens for r in own) == len(spans.encode(text)[0])
            assert sum(r.n_chars for r in own) == len(text)
    starts, sections = [0, 2, 7, 9], [0, 3, 8]
    assert token_counts.allot(np.array(starts), np.array(sections))[0].tolist() == [0, 0, 1]
    assert token_counts.allot(np.array(starts), np.array(sections), "most")[0].tolist() == [0, 1, 1]
    assert len(spans.encode(" " * 1_000_000)[0]) > 0


def _paragraph_tokens(text: str, encoding) -> list[tuple]:
    """Start, length, tokens and crossing tokens of each paragraph, found line by line and token by token."""
    starts, at = [0], 0
    for line in text.split("\n")[:-1] if text.endswith("\n") else text.split("\n"):
        if line and at:
            starts.append(at)
        at += len(line) + 1
    ends = [*starts[1:], len(text)]
    cuts = [len(text[:s].encode()) for s in starts]
    tokens, crossing, place = [0] * len(starts), [0] * len(starts), 0
    for i in encoding.encode_ordinary(text):
        end = place + len(encoding.decode_single_token_bytes(i))
        section = max(n for n, cut in enumerate(cuts) if cut <= place)
        tokens[section] += 1
        crossing[section] += any(place < cut < end for cut in cuts)
        place = end
    return [(n, s, e - s, t, c) for n, (s, e, t, c) in enumerate(zip(starts, ends, tokens, crossing))]


def test_paragraph_tokens_equal_a_plain_loop(spark, odd_texts):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    texts = [*odd_texts, "one two\n\nthree\n four", "x;\n\n\ny {\n  z\n}\n"]
    rows = token_counts.section_tokens(table(spark, texts), ranks).collect()
    encoding = token_counts.TokenSpans(ranks).texts
    for i, text in enumerate(texts):
        assert sorted(tuple(r)[1:] for r in rows if r.doc_id == i) == _paragraph_tokens(text, encoding), repr(text)


def test_long_white_space_splits_like_the_library(monkeypatch, odd_texts):
    spans = token_counts.TokenSpans(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    texts = [*odd_texts, "it's   12\n\n  x ", " \t  a", "a" + " " * 300 + "b" + " " * 9]
    usual = [spans.encode(t)[0].tolist() for t in texts]
    monkeypatch.setattr(token_counts, "LONG_SPACE", 1)
    assert [spans.encode(t)[0].tolist() for t in texts] == usual


def test_class_ratios_equal_counting_texts():
    texts, labels = [[1, 5], [5], [5, 9], [1]], [1, 1, 0, 0]
    got = quality.class_ratios([np.array(t) for t in texts], np.array(labels))
    for feature in (1, 5, 9, 10):
        shares = [(sum(feature in t for t, y in zip(texts, labels) if y == value) + 1) / (labels.count(value) + 2)
                  for value in (1, 0)]
        assert got[feature] == pytest.approx(np.log(shares[0] / shares[1]))


def test_judged_rows_name_the_held_out_ones(spark):
    rows = queries._judged(table(spark, ["x"] * 50), queries.held_out(3, 1)).collect()
    assert [r.held_out for r in rows] == [zlib.crc32(str(r.doc_id).encode()) % 3 == 1 for r in rows]
    assert {r.predicted for r in rows} == {1}  # a score of 0.5 counts as 1
