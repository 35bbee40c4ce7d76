"""Text operators on small made-up rows, compared with plain counts and with the tokenizer libraries."""

import collections
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tourcast.llm import (encoding, language_id, line_dedup, line_quality, packing, piece_lattice, queries, token_counts, token_store,
                          texts, toxicity)
from tourcast.session import shared_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")
PROSE = "The old harbour opens early and the boats leave before the first bus arrives from the hills."
TEXTS = [None, "", "  \n\t ", "one", "a b c d e a b c d e", PROSE, PROSE + "\n" + PROSE, "x " * 5000,
         "don't  stop now, 123,456!?\n\n日本語 🙂 <|endoftext|> end ", "Home | Tours | Prices | About | Contact | Help"]


@pytest.fixture(scope="module")
def docs(spark):
    # A further column with the name of a result column, and a row that is there twice.
    rows = [(i, t, "kept") for i, t in enumerate(TEXTS)] + [(5, PROSE, "kept")]
    return spark.createDataFrame(rows, "doc_id long, text string, quality string")


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def plain_quality(text):
    words = WORD.findall(text or "")
    windows = collections.Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    repeated = {i + k for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for k in range(5)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(repeated))


def test_quality_counts_equal_a_plain_count(docs):
    rows = line_quality.judge_lines(docs).select("doc_id", "text", "quality.*").collect()
    for r in rows:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == plain_quality(r.text), r.text
    kept = {r.doc_id for r in rows if r.kept}
    assert kept == {5, 8} or kept == {5}


def test_quality_of_no_rows(docs):
    assert line_quality.judge_lines(docs.limit(0)).count() == 0


def test_quality_removes_only_failed_lines(spark):
    other = "Visitors who come in winter find quiet streets, warm kitchens and plenty of time to talk."
    text = PROSE + "\nHome | Tours | Prices | About\n" + other
    row = line_quality.judge_lines(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert row.quality.kept and row.quality.clean_text == PROSE + "\n" + other


def test_token_counts_equal_the_library(docs):
    library = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    for r in token_counts.count_tokens(docs, tokenizer("byte_bpe_50k.json")).collect():
        text = TEXTS[r.doc_id] or ""
        assert (r.n_bytes, r.n_tokens) == (len(text.encode()), len(library.encode(text, add_special_tokens=False).ids))


def test_token_store_returns_every_document(spark, docs):
    path, library = shared_dir(spark, "tokens"), Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    token_store.write_tokens(docs, path, tokenizer("byte_bpe_50k.json"))
    start = 0
    for r in token_store.read_documents(spark, path).orderBy("start").collect():
        ids = library.encode(TEXTS[r.doc_id] or "", add_special_tokens=False).ids + [2]
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_any_token_is_read_directly():
    ids = np.random.default_rng(1).integers(0, [200, 70_000, 2**32], (3000, 3)).astype(np.uint32).ravel()
    levels = token_store.encode_levels(ids)
    assert (token_store.decode_levels(levels) == ids).all()
    assert all(token_store.token_at(levels, i) == ids[i] for i in range(0, len(ids), 7))


def test_packing_is_whole_gapless_and_tight(spark, docs):
    library = Tokenizer.from_file(tokenizer("word_bpe_49k.json"))
    rows = packing.pack_documents(docs, tokenizer("word_bpe_49k.json")).collect()
    lengths = collections.Counter()
    for r in rows:
        lengths[r.doc_id] += r.length
    assert lengths[7] == 5001 and lengths[0] == 1
    assert lengths[5] == 2 * (len(library.encode(PROSE, add_special_tokens=False).ids) + 1)
    held = collections.defaultdict(list)
    for r in rows:
        held[r.sequence_id].append((r.offset, r.length))
    for pieces in held.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= packing.CAPACITY
    assert len(held) == -(-sum(r.length for r in rows) // packing.CAPACITY)


def test_best_fit_never_overfills():
    sizes = np.random.default_rng(2).integers(1, 4097, 2000)
    bins, offsets = packing.best_fit(sizes)
    assert np.bincount(bins, sizes).max() <= 4096 and len(set(zip(bins, offsets))) == len(sizes)


def test_pieces_decode_to_the_text(spark, docs):
    pieces = piece_lattice.piece_table(spark, tokenizer("piece_bpe_32k.model"))
    unique = docs.dropDuplicates(["doc_id"])
    found = {r.doc_id: r.text for r in piece_lattice.decode(piece_lattice.encode(unique, pieces), pieces).collect()}
    assert found == {i: t or "" for i, t in enumerate(TEXTS)}


def test_pieces_have_the_best_score(spark):
    table = [("▁", 0, -5.0), ("a", 1, -2.0), ("b", 2, -2.0), ("ab", 3, -3.5), ("▁a", 4, -2.5), ("ba", 5, -1.0), ("▁ab", 6, -9.0)]
    pieces = spark.createDataFrame([(*p, "", False) for p in table] + [("<0x00>", 9, 0.0, "00", True)],
                                   "piece string, id int, score double, bytes string, is_byte boolean")
    score = {p: (i, s) for p, i, s in table}

    def best(word):
        if not word:
            return 0.0, []
        options = [(score[word[:n]][1] + best(word[n:])[0], [score[word[:n]][0], *best(word[n:])[1]])
                   for n in range(1, len(word) + 1) if word[:n] in score]
        return max(options)

    words = ["▁ab", "▁aba", "▁babab", "▁abba"]
    rows = piece_lattice.encode_words(spark.createDataFrame([(w,) for w in words], "word string"), pieces).collect()
    assert {r.word: r.ids for r in rows} == {w: best(w)[1] for w in words}


def test_pieces_are_found_without_shuffling_words(spark):
    pieces = piece_lattice.piece_table(spark, tokenizer("piece_bpe_32k.model"))
    rows = [(1, "harbour boats " * 50), (2, "ab" * 50_000), (3, None)]
    encoded = piece_lattice.encode(spark.createDataFrame(rows, "doc_id long, text string"), pieces)
    assert "Exchange" not in encoded._jdf.queryExecution().executedPlan().toString()
    found = {r.doc_id: r.text for r in piece_lattice.decode(encoded, pieces).collect()}
    assert found == {i: t or "" for i, t in rows}


def test_repeated_rows_have_pieces_of_their_own(spark):
    pieces = piece_lattice.piece_table(spark, tokenizer("piece_bpe_32k.model"))
    rows = [(1, "two boats"), (1, "two boats"), (2, "two boats")]
    found = [r.ids for r in piece_lattice.encode(spark.createDataFrame(rows, "doc_id long, text string"), pieces).collect()]
    assert found[0] and found == [found[0]] * 3


def test_repeated_passages_go_and_short_phrases_stay(spark):
    passage = " ".join(f"Sentence number {i} tells of harbour {i} and its {i} boats." for i in range(8))
    rows = [(1, "Good day. " + passage), (2, "Another start here. " + passage + " And a new end."), (3, "Good day. Fine."), (4, None)]
    found = {r.doc_id: r for r in line_dedup.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[1].text == rows[0][1] and found[3].text == rows[2][1] and found[4].text is None
    assert found[2].text == "Another start here. And a new end."
    (span,) = found[2].removed
    assert rows[1][1][span.start:span.end].strip() == passage


def test_repeated_short_lines_go_whatever_stands_before_them(spark):
    rows = [(i, f"Guide {i} opens with words of its own.\nSubscribe to our weekly letter.\nYes.\nGuide {i} ends.") for i in range(3)]
    found = {r.doc_id: r.text for r in line_dedup.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {0: rows[0][1], **{i: rows[i][1].replace("Subscribe to our weekly letter.\n", "") for i in (1, 2)}}


def test_repeated_passages_go_whole_wherever_they_begin(spark):
    # Made-up words; the passages lie inside sentences, the second has no sentence end, the third no spaces.
    sentences = "harbour boats leave at dawn. They return with the tide and sell their catch to the inns"
    endless = " ".join(f"word{i}" for i in range(80))
    unspaced = "港口的船在黎明离开并随着潮水返回来"
    rows = [(1, f"We saw that {sentences} nearby."), (2, f"Some say {sentences} of town."), (3, f"First {endless} then."),
            (4, f"Second {endless} after."), (5, f"甲{unspaced}乙"), (6, f"丙{unspaced}丁"), (7, "no " * 40)]
    found = {r.doc_id: r.text for r in line_dedup.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {**dict(rows), 2: "Some say of town.", 4: "Second after.", 6: "丙丁", 7: "no " * 14}


def test_language_of_made_up_texts(spark):
    syllables = {"en": "the th ing and er wh", "de": "der sch ung ein ich ö", "fr": "le eau é que oi è", "es": "el ción ñ os ado que"}
    rng, rows = np.random.default_rng(3), []
    for i in range(240):
        lang = sorted(syllables)[i % 4]
        words = ["".join(rng.choice(syllables[lang].split(), 2)) for _ in range(30)]
        rows.append((i, " ".join(words), lang))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.fit(docs.where("doc_id < 160"))
    odd = spark.createDataFrame([(900, None), (901, "12 !?")], "doc_id long, text string")
    found = {r.doc_id: r.lang_pred for r in language_id.identify(docs.select("doc_id", "text").union(odd), model).collect()}
    assert sum(found[i] == rows[i][2] for i in range(160, 240)) >= 76
    assert found[900] == found[901] == "und"


def test_near_duplicates_keep_documents_without_id_and_drop_copied_rows(spark):
    other = "Visitors who come in winter find quiet streets, warm kitchens and plenty of time to talk."
    rows = [(1, PROSE), (1, PROSE), (2, PROSE), (3, other), (None, "No id was given to this text about the ferry.")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = [tuple(r) for r in queries.drop_similar(spark, docs, "").collect()]
    assert sorted(found, key=str) == sorted([rows[0], rows[3], rows[4]], key=str)


def test_long_words_count_whole():
    word = "".join(np.random.default_rng(4).choice(list("港口船aéß7-"), 120_000))
    for w in (word, word[:101], word[:language_id.PIECE // 2], "a" * (language_id.PIECE - 2), "a" * (language_id.PIECE - 1), "7" * 200):
        plain = np.bincount(np.array(language_id.ngram_buckets(w), np.int64), minlength=language_id.BUCKETS)
        assert (language_id.ngram_counts(w) == plain).all()
    sums = language_id.WordSums(np.ones((language_id.BUCKETS, 1)), size=100_000)
    letters = "港口" * 500
    assert sums.total("-" * 150 + letters).tolist() == [3 * 3002 - 3] * 2 and not sums


def test_misspelt_terms_and_quotations():
    lexicon = toxicity.Lexicon({"scoundrel": 4.0, "oaf": 3.0}, frozenset({"scoundrels"}))
    found = {w: lexicon.weight(w) for w in ("Scoundrel!", "scoundrl", "scoumdrel", "sscoundrel", "scoundrels", "oaf", "oak", "harbour", "")}
    assert found == {"Scoundrel!": 4.0, "scoundrl": 2.0, "scoumdrel": 2.0, "sscoundrel": 2.0, "scoundrels": 0.0, "oaf": 3.0,
                     "oak": 0.0, "harbour": 0.0, "": 0.0}
    weight_of = collections.defaultdict(float, {"oaf": 3.0, "“oaf”": 3.0})
    assert toxicity.features("you oaf", weight_of)[0] > 0 == toxicity.features("you “oaf”", weight_of)[0]


def test_toxicity_without_labels_or_documents(spark):
    docs = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    model = toxicity.fit(docs, labels)
    assert all(0 <= r.score <= 1 for r in toxicity.score(docs, model).collect())
    assert toxicity.score(docs.limit(0), model).select(F.count("*")).first()[0] == 0


def test_words_of_plain_letters_skip_normalising():
    with open(tokenizer("word_bpe_49k.json"), encoding="utf-8") as file:
        encoder = encoding.Encoder(file.read(), encoding.WITHOUT_SPACE)
    library, encoder._together = encoder.tokenizer, None  # which normalises
    rng, letters = random.Random(6), [chr(c) for c in range(256) if encoding.PLAIN(chr(c))]
    words = ["Harbour", "école", "Straße", "ÀÉÞ", *["".join(rng.choices(letters, k=rng.randrange(1, 12))) for _ in range(3000)]]
    (found,) = encoder.encode_all([" ".join(words)])
    assert np.frombuffer(found, "<u4").tolist() == library.encode(" ".join(words), add_special_tokens=False).ids


def test_texts_are_cut_once_when_the_result_is_filtered(spark):
    docs = spark.createDataFrame([(1, PROSE, 92)], "doc_id long, text string, n_chars int")
    plan = queries.drop_repeats(spark, docs, "")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


@pytest.mark.parametrize("name, chunks", [("byte_bpe_50k.json", encoding.WITH_SPACE), ("word_bpe_49k.json", encoding.WITHOUT_SPACE)])
def test_ids_of_random_texts_equal_the_library(monkeypatch, name, chunks):
    """Capitals that change when lowered, combining marks, white space of all kinds, and marks between chunks."""
    monkeypatch.setattr(encoding, "PORTION", 200)
    monkeypatch.setattr(encoding, "REMEMBERED", 20_000)
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        encoder = encoding.Encoder(file.read(), chunks)
    rng, parts = random.Random(5), ["a", "B", "İ", "i", "̇", "́", " ", "  ", "\n", "\t", ".", ",", "'s", "ß", "1", "#", "\0", "é", "Σ", "\x1c",
                                    "\x85", "　", "日本", "<|endoftext|>", "<|endof", "word"]
    texts = ["", " ", "YENİ BİLGİ.", *["".join(rng.choice(parts) for _ in range(rng.randrange(1, 25))) for _ in range(4000)]]
    for text, found in zip(texts, encoder.encode_all(iter(texts)), strict=True):
        ids = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert found == b"".join(i.to_bytes(4, "little") for i in ids), text


def test_a_tiny_share_is_not_nothing(spark):
    """A language with ten billion documents still gives some to learn from."""
    kept = spark.range(40_000_000).where(texts.in_share(F.col("id"), F.lit(2000 / 10**10))).count()
    assert 1 <= kept <= 30
