"""Language, quality, licences, benchmark passages and fingerprints on small made-up corpora."""

from __future__ import annotations

import hashlib
import random
import re

from pyspark.sql import functions as F

from sitelab.llm import decontamination, fingerprints, language, license_texts, licenses, quality

ENGLISH = "the quick brown fox jumps over the lazy dog and then it sleeps under the old tree by the river "
GERMAN = "der schnelle braune fuchs springt über den faulen hund und schläft dann unter dem alten baum am fluss "


def test_languages_and_mixtures(spark, corpus, odd_rows):
    examples = spark.createDataFrame([(ENGLISH * 5, "en"), (GERMAN * 5, "de"), (None, "en"), ("x", None)],
                                     "text string, lang string")
    model = language.train_language_model(examples)
    assert model.languages == ["de", "en"]
    docs = corpus([ENGLISH, GERMAN, ENGLISH * 6 + GERMAN * 3, None, "12 !?"])
    found = language.identify_languages(docs, model).orderBy("doc_id").collect()
    assert [r.lang_pred for r in found] == ["en", "de", "en", "und", "und"]
    assert [len(r.mixture) for r in found] == [1, 1, 2, 0, 0]
    assert 0.55 < found[2].score < 0.8 and found[3].score == 0
    assert language.identify_languages(odd_rows, model).count() == odd_rows.count()
    untaught = language.train_language_model(examples.where("false"))
    assert {r.lang_pred for r in language.identify_languages(docs, untaught).collect()} == {"und"}


def test_texts_with_letters_stay_without_any_label(spark, corpus):
    docs = corpus([ENGLISH, None, "12 !?", "漢字", ""])
    assert [r.doc_id for r in language.keep_identified(spark, docs, "").orderBy("doc_id").collect()] == [0, 3]


def test_missing_labels_are_filled(spark):
    rows = [(1, ENGLISH * 5, "en"), (2, GERMAN * 5, "de"), (3, GERMAN, None), (4, ENGLISH, "de"), (5, "12", "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = language.keep_identified(spark, docs, "").orderBy("doc_id").collect()
    assert [(r.doc_id, r.lang) for r in found] == [(1, "en"), (2, "de"), (3, "de"), (4, "de")]


def test_quality_on_held_out_texts(spark, corpus, odd_rows):
    words = (ENGLISH + GERMAN).split()
    good = [" ".join(words[(i * 7 + k * (i % 5 + 1)) % len(words)] for k in range(60)) + "." for i in range(120)]
    bad = [t.upper().replace(" ", "!! ") for t in good]
    examples = corpus([*good[:80], *bad[:80], None, ""])
    labels = spark.createDataFrame([(i, int(i < 80)) for i in range(162)] + [(1, None), (2, 7)], "doc_id long, quality int")
    model = quality.train_quality_classifier(examples, labels)
    found = quality.score_quality(corpus(good[80:] + bad[80:]), model).orderBy("doc_id").collect()
    right = sum((r.score > 0.5) == (i < 40) for i, r in enumerate(found))
    assert right >= 76
    assert all(0 <= r.score <= 1 for r in quality.score_quality(odd_rows, model).collect())
    untaught = quality.train_quality_classifier(examples, labels.where("false"))
    assert {r.score for r in quality.score_quality(odd_rows, untaught).collect()} == {0.5}


def test_every_chosen_text_enters_the_dictionary(spark, corpus):
    texts = [f"<{i}>" * 150 for i in range(20)]
    labels = spark.createDataFrame([(i, int(i % 5 > 0)) for i in range(100)], "doc_id long, quality int")
    examples = corpus([t for t in texts for _ in range(5)])
    model = quality.train_quality_classifier(examples, labels, per_label=20, dictionary_bytes=1000)
    for data in (model.good, model.bad):
        assert len(data) <= 1000 and sum(f"<{i}>".encode() in data for i in range(20)) == 10


def test_license_names_and_notices(corpus, odd_rows):
    texts = ["Released under the MIT License. mit-license!", "Licensed under the Apache License, Version 2.0",
             "licensed beneath the GNU General Public License, version 3", "by cc", None, "CC BY 4.0, CC by"]
    found = licenses.scan_licenses(corpus(texts)).orderBy("doc_id").collect()
    assert [(r.n_base, r.first_word, r.last_word, r.base_labels) for r in found] == [
        (2, 3, 5, "mit"), (1, 3, 3, "apache"), (1, 3, 3, "gpl"), (0, None, None, ""), (0, None, None, ""),
        (2, 0, 4, "cc-by")]
    assert [r.labels for r in found[:3]] == ["mit", "apache,apache-2.0", "gpl,gpl-3.0"]
    assert licenses.scan_licenses(odd_rows).count() == odd_rows.count()
    assert licenses.scan_licenses(odd_rows.where("false")).count() == 0


def test_foundation_notices_and_titles(corpus):
    notice = "modify it under the terms of the GNU {} as published by the Free Software Foundation{} of the License, or"
    texts = [notice.format("General Public License", ", either version 3"),
             notice.format("General Public License", "; either version 2"),
             notice.format("General Public License", "; version 2"),
             notice.format("Lesser General Public License", "; either version 3"),
             notice.format("Affero General Public License", ", either version 3"),
             "GNU GENERAL PUBLIC LICENSE\n Version 3, 29 June 2007", "Apache License\nVersion 2.0, January 2004",
             "GNU General Public License"]
    found = licenses.scan_licenses(corpus(texts)).orderBy("doc_id").collect()
    assert [r.labels for r in found] == ["gpl,gpl-3.0", "gpl,gpl-2.0", "gpl,gpl-2.0", "lgpl", "agpl-3.0",
                                         "gpl,gpl-3.0", "apache,apache-2.0", "gpl"]


def test_whole_license_texts_are_told_apart(corpus):
    labels = list(license_texts.KEY_PHRASES)
    assert len(labels) == 19
    plain = [license_texts.license_text(label) for label in labels]
    # Made-up changes: comment signs, a heading, names put in, a sentence left out.
    changed = ["Some Project\n# " + t.replace("\n", "\n# ").replace("copyright holder", "Example Makers of Tools Ltd")
               .replace("AUTHORS", "FIRST AND SECOND AUTHOR") for t in plain]
    both = [license_texts.license_text("isc") + license_texts.license_text("bsd-2-clause"), "word " * 500 + plain[0][:3000]]
    found = licenses.scan_licenses(corpus(plain + changed + both)).orderBy("doc_id").collect()
    extra = [set(r.labels.split(",")) - set(r.base_labels.split(",")) for r in found]
    want = [{label} - set(r.base_labels.split(",")) for label, r in zip(labels * 2, found)]
    assert extra[:38] == want
    assert extra[38] == {"isc", "bsd-2-clause"} and extra[39] == {"apache-2.0"}


def test_notices_equal_a_search_at_every_word(corpus):
    pick, known = random.Random(4), licenses.templates()
    texts = []
    for template in known * 6:
        words = [w.decode() for w in template.words]
        for _ in range(pick.randint(0, 3)):
            words[pick.randrange(len(words))] = pick.choice(["other", "license", "public"])
        texts.append(" ".join(["a", *words, "b", *pick.choices(words, k=4)]))
    docs = corpus(texts)
    rarity = licenses.word_rarity(docs, {w for t in known for w in t.words})
    for text, row in zip(texts, licenses.scan_licenses(docs).orderBy("doc_id").collect()):
        words, want = text.encode().split(), set()
        for t in known:
            for start in range(len(words)):
                there = words[start:start + len(t.words)]
                share = sum(rarity[a] for a, b in zip(t.words, there) if a == b) / sum(rarity[w] for w in t.words)
                held = all(b" %s " % b" ".join(p) in b" %s " % b" ".join(there) for p in t.phrases)
                if (tuple(there) == t.words) if t.share == 1 else share >= t.share and held:
                    want.add(t.label)
        assert row.labels == ",".join(sorted(want)), text


def test_benchmark_passages_equal_brute_force(spark, corpus, odd_rows):
    long = " ".join(f"w{i}" for i in range(30))
    items = spark.createDataFrame([(1, long), (2, "Short item"), (3, None), (None, "no id here"), (10, long), (1, long)],
                                  "item_id long, text string")
    texts = [f"x {long} y", "a SHORT, item b short item", long[:40], None, "w1 w2 w3", "no id here",
             " ".join(f"w{i}" for i in range(5, 18)) + " É short\nitem", "short items"]

    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    windows = {(*words(long)[i:i + 13],): {"1", "10"} for i in range(18)}
    windows |= {("short", "item"): {"2"}, ("no", "id", "here"): set()}
    want = []
    for text in texts:
        own, hit, named = words(text), set(), set()
        for window, names in windows.items():
            for i in range(len(own)):
                if tuple(own[i:i + len(window)]) == window:
                    hit |= set(range(i, i + len(window)))
                    named |= names
        want.append((len(own), len(hit), sorted(named)))
    found = decontamination.find_benchmark_passages(corpus(texts), items).orderBy("doc_id").collect()
    assert [(r.n_words, r.n_hit, r["items"]) for r in found] == want
    assert decontamination.find_benchmark_passages(odd_rows, items.where("false")).count() == odd_rows.distinct().count()


def test_clean_texts_stay_whatever_their_ids(spark, tmp_path):
    passage = " ".join(f"w{i}" for i in range(20))
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(None, passage), (None, "clean without an id"), (5, passage + " more"), (5, "clean under a reused id"),
            (None, None), (6, "clean")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = decontamination.keep_uncontaminated(spark, docs, str(tmp_path)).collect()
    assert {tuple(r) for r in kept} == {*rows} - {rows[0], rows[2]} and len(kept) == 4


def test_fingerprints_and_edits(spark, corpus, odd_rows):
    texts = [f"Line {i} one. Two {i * i}!\nThird {i}, and more words to follow it. " * 4 for i in range(50)]
    texts += [None, "", texts[3], "é" * 10]
    found = fingerprints.compare_with_edits(corpus(texts).repartition(4)).orderBy(F.desc("doc_id")).collect()
    ordered = [t or "" for t in reversed(texts)]
    for row, text, following in zip(found, ordered, ordered[1:] + ordered[:1]):
        cut = len(text) // 3
        edited = text[:len(text) - cut] + following[:cut]
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert (row.near_edited == 1) == (text == edited) and (row.near_next == 1) == (text == following)
    prints = {r.doc_id: r.fingerprint for r in found}
    assert prints[3] == prints[52] and prints[50] == prints[51] and len(set(prints.values())) == 52
    one = spark.createDataFrame([(a, b) for a, b in [("a.\nb.\nc.", "a.\nx.\nc.")]], "a string, b string")
    one = fingerprints.with_fingerprint(fingerprints.with_fingerprint(one, "a", "f"), "b", "g")
    assert one.select(fingerprints.edited_sections("f", "g")).first()[0] == [1]
    assert fingerprints.compare_with_edits(odd_rows).count() == odd_rows.count()
    assert fingerprints.compare_with_edits(odd_rows.where("false")).count() == 0
