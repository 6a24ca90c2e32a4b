"""Classifiers, languages, byte pairs and page text on small rows made up for these tests."""

from __future__ import annotations

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from freqboard.llm.byte_pairs import BytePairVocabulary, decode_ids, encode_texts, read_definition
from freqboard.llm.language import fit_languages, identify_languages, language_texts
from freqboard.llm.page_text import blocks_of, fit_labeller, main_texts
from freqboard.llm.quality import graded_documents
from freqboard.llm.toxicity import toxic_documents

DOCS = "doc_id bigint, text string, lang string, score string"
LABELS = "doc_id bigint, quality int, toxic int"


@pytest.fixture(scope="module")
def rated(spark):
    """Made-up sentences: every fourth text insults, every fifth repeats one word; then odd rows."""
    random = np.random.default_rng(1)
    words = "river stone light paper walks under green morning table song".split()
    rows, labels = [], []
    for i in range(400):
        sentences = [" ".join(random.choice(words, 6)).capitalize() + "." for _ in range(4)]
        toxic, poor = i % 4 == 0, i % 5 == 0
        if toxic:
            sentences[i % 3] = "You are a total blockhead today."
        text = "junk junk junk junk!! junk!! junk junk" if poor else " ".join(sentences)
        rows.append((i, text, "en", "extra"))
        labels.append((i, int(not poor), int(toxic and not poor)))
    odd = [(900, None, None, None), (901, "", None, None), (902, "...", None, None), (None, "river stone", None, None),
           (903, "Blockhead! " + "green morning. " * 20_000, None, None)]
    labels += [(901, None, None), (902, None, 0), (None, 1, 1)]
    return spark.createDataFrame(rows + odd, DOCS), spark.createDataFrame(labels, LABELS)


def test_toxic_documents_and_their_sentences(rated):
    found = {r.doc_id: r for r in toxic_documents(*rated).collect()}
    assert len(found) == 406 - 1
    held_out = [i for i in range(400) if found[i].held_out and i % 5]
    assert held_out and all(found[i].predicted == int(i % 4 == 0) for i in held_out)
    assert all(["blockhead" in s for s in found[i].offending] == [True] for i in held_out if i % 4 == 0)
    assert [found[i].score for i in (900, 901, 902)] == [0.0, 0.0, 0.0]
    assert found[903].predicted == 1 and found[None].held_out is None


def test_quality_keeps_sound_texts(rated):
    found = {r.doc_id: r for r in graded_documents(*rated).collect()}
    assert all(found[i].kept == bool(i % 5) for i in range(400))
    assert found[1].expected_grade > found[5].expected_grade


def test_classifiers_without_rows_or_labels(spark, rated):
    docs, labels = rated
    assert toxic_documents(docs.limit(0), labels).count() == 0 and graded_documents(docs.limit(0), labels).count() == 0
    assert toxic_documents(docs, labels.limit(0)).where("predicted = 1").count() == 0
    assert graded_documents(docs, labels.limit(0)).where("not kept").count() == 0


def test_languages(spark):
    texts = {"aa": "bado kade mola ", "bb": "streng schloss pfad "}
    rows = [(i, texts[lang] * (1 + i % 3), lang, None) for i, lang in enumerate(["aa", "bb"] * 10)]
    docs = spark.createDataFrame(rows, DOCS)
    model = fit_languages(language_texts(docs), sorted({bytes([b]) for b in range(256)} | {b"sch", b"ado", b"la"}))
    new = [(1, "mola mola", None, None), (2, "SCHLOSS" * 5000, None, None), (3, None, None, None), (4, "12 !?", None, None),
           (None, "pfad", None, None), (5, "", None, None)]
    found = {r.doc_id: r for r in identify_languages(spark.createDataFrame(new, DOCS), model).collect()}
    assert {k: r.lang_pred for k, r in found.items()} == {1: "aa", 2: "bb", 3: "und", 4: "und", None: "bb", 5: "und"}
    assert all(0 <= r.score <= 1 for r in found.values())
    nothing = fit_languages({"aa": ["bado"]}, [bytes([b]) for b in range(256)])
    assert identify_languages(docs.limit(0), nothing).count() == 0


def test_byte_pairs_equal_the_tokenizer_and_decode_back(spark):
    definition = read_definition()
    known = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    random = np.random.default_rng(3)
    letters = list(" \n\t\xa0 \x85'strelvmd12!?éß日<|x")
    texts = ["", "  a", "a \n\n b", "!'s don't 'll", "<|endoftext|>a  <|endoftext|>  ", "a" * 3000, "日本語 x\x1c y", " \n "]
    texts += ["".join(random.choice(letters, random.integers(1, 40))) for _ in range(2000)]
    vocabulary = BytePairVocabulary(definition)
    for text in texts:
        packed = vocabulary.encode(text.encode())
        assert np.frombuffer(packed, "<u4").tolist() == known.encode(text, add_special_tokens=False).ids
        assert vocabulary.decode(packed) == text
    rows = spark.createDataFrame([(1, "a  b\n", "en", None), (2, None, None, None), (None, "", None, None)], DOCS)
    back = decode_ids(encode_texts(rows, definition), definition)
    assert all(r.decoded == r.text for r in back.collect()) and back.columns[:4] == rows.columns
    with pytest.raises(ValueError):
        encode_texts(rows.withColumnRenamed("score", "token_ids"), definition)


def test_page_text(spark):
    page = (
        "<html><head><title>T</title><script>var a = '<p>no</p>';</script></head><body><nav><a href='/'>Home</a></nav>"
        "<article><h1>Head {0}</h1><p>One &amp; <b>tw</b>o   words<br>go on.<p>Last {0}.</article>"
        "<div class='ad'>Buy {0}</div><footer>&copy; us</footer></body></html>"
    )
    pages = [page.format(i) for i in range(60)]
    assert [b.text for b in blocks_of(pages[1])][2:5] == ["Head 1", "One & two words go on.", "Last 1."]
    rows = [*enumerate(pages), (90, None), (91, ""), (None, "<p"), (92, "<p>open " * 3000)]
    table = spark.createDataFrame([(i, "u", html, "x") for i, html in rows], "page_id long, url string, html string, text string")
    found = {r.page_id: r.text for r in main_texts(table, fit_labeller(pages)).collect()}
    assert all(found[i] == f"Head {i} One & two words go on. Last {i}." for i in range(60))
    assert found[90] == found[91] == "" and len(found) == len(rows)
    assert main_texts(table.limit(0), fit_labeller([])).count() == 0


def test_long_words_are_merged_like_the_tokenizer_does():
    known = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    vocabulary = BytePairVocabulary(read_definition())
    random = np.random.default_rng(4)
    for text in ["".join(random.choice(list("etaoinshr"), 100_000)), "ab" * 5000, "e" * 129]:
        assert np.frombuffer(vocabulary.encode(text.encode()), "<u4").tolist() == known.encode(text, add_special_tokens=False).ids


def test_likelihood_sums_over_all_segmentations_of_long_words():
    pieces = sorted({bytes([b]) for b in range(256)} | {b"abcdefghijkl", b"abc", b"def", b"lab", b"kl"})
    model = fit_languages({"aa": ["abcdefghijkl abc def " * 3], "bb": ["lab kl def abcdefghijkllab"]}, pieces)
    shares = {piece: model.probability[i] / 8.0 ** len(piece) for i, piece in enumerate(pieces)}
    for word in (b"abcdefghijkl", b"abcdefghijkl" * 5, b"x" + b"abcdefghijkllab" * 9):
        sums = [np.ones(2)]
        for end in range(1, len(word) + 1):
            sums.append(sum(sums[low] * shares[word[low:end]] for low in range(max(0, end - 12), end) if word[low:end] in shares))
        assert np.allclose(model.log_likelihoods([word])[0], np.log(sums[-1]))
        assert np.allclose(model.log_likelihoods([b"kl " + word, b"kl"]).sum(axis=0), np.log(sums[-1]) + 2 * np.log(shares[b"kl"] + shares[b"k"] * shares[b"l"]))


def test_blocks_of_broken_markup():
    page = "<article><p title=it's>One text.</p><p class='a>b'>Two it's text.</p></article>"
    assert [b.text for b in blocks_of(page)] == ["One text.", "Two it's text."]
    assert [b.text for b in blocks_of("<p>a</ul>b</p><p x='1")] == ["a", "b"]
    many = 100_000
    for part, blocks in (("<div>open ", many), ("<div class=\"a>open ", None), ("<p ", 0), ("</ul>x ", many), ("<b title='>y ", None)):
        found = blocks_of(part * many)
        assert blocks is None or len(found) == blocks
    assert blocks_of("<div class=a><ul><div>open")[0].path == (".a", "ul", "div")
