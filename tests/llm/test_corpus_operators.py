"""Corpus operators against plain versions of the same rules, on small rows made up for these tests."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

from corpus_pipeline import drop_near_duplicates, drop_repeated_lines, mix_sources
from tradeflow.llm.components import connected_components
from tradeflow.llm.host_quality import judge_documents
from tradeflow.llm.language_spans import best_labels, label_languages, learn_languages
from tradeflow.llm.line_dedup import MIN_WORDS, MIN_WORDS_NEAR, remove_repeated_lines
from tradeflow.llm.near_duplicates import group_documents
from tradeflow.llm.page_text import extract_text, main_text
from tradeflow.llm.sentencepiece_codec import Codec, encode_texts, read_model
from tradeflow.llm.source_mixing import apportion, mix_documents, with_word_counts
from tradeflow.llm.token_counts import PieceCounter, count_tokens
from tradeflow.llm.toxicity import toxicity_of, train_model
from tradeflow.llm.vector_search import build_index, search_index
from tradeflow.llm.words import cut_texts, find_words, text_bytes


def one_word_apart(a: list[str], b: list[str]) -> bool:
    """True if at most one word must be inserted, deleted or replaced to turn ``a`` into ``b``."""
    same = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))
    return a[same + (len(a) >= len(b)) :] == b[same + (len(b) >= len(a)) :]


ODD_TEXTS = [None, "", "  ", " a  b ", "\n\n a\n", "é ﬁ①\x00 x▁y", "<s> </s>", "𝔘nicode 🤖🤖", "word " * 3000, "same", "same"]


@pytest.fixture(scope="module")
def model():
    return read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


@pytest.fixture(scope="module")
def odd(spark):
    """Nulls, empty and long texts, repeated rows, and columns whose names the operators use inside."""
    rows = [(i, t, None if i % 3 else "s", "x") for i, t in enumerate(ODD_TEXTS)] + [(10, "same", "s", "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, id string")


def test_encoding_equals_the_library_and_spans_cover_the_text(model):
    rng = random.Random(1)
    texts = [t or "" for t in ODD_TEXTS] + ["".join(rng.choice(" \n\tab▁é字🤖.THE the") for _ in range(rng.randint(0, 30))) for _ in range(500)]
    codec, library = Codec(model), sentencepiece.SentencePieceProcessor(model_proto=model)
    ids, starts, ends, counts = codec.encode(pa.array(texts))
    at = 0
    for text, n in zip(texts, counts, strict=True):
        own = ids[at : at + n].tolist()
        assert own == library.encode(text)
        assert codec.decode([*own, 2]) == library.decode([*own, 2])
        source = text.encode()
        assert b"".join(source[a:b] for a, b in zip(starts[at : at + n], ends[at : at + n], strict=True)) == source
        at += n


def test_compiled_character_map(model):
    rules = sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_model_proto()
    mapped = model + rules  # the later message's normaliser settings replace the earlier ones
    try:
        library = sentencepiece.SentencePieceProcessor(model_proto=mapped)
    except RuntimeError:
        pytest.skip("this release does not load joined models")
    for text in ("ﬁne ① ｆｕｌｌ", "a　b", "plain"):
        assert Codec(mapped).encode(pa.array([text]))[0].tolist() == library.encode(text)


def test_greedy_piece_counts():
    rng = random.Random(2)
    for _ in range(100):
        pieces = {"".join(rng.choice("abc▁") for _ in range(rng.randint(1, 5))) for _ in range(12)}
        counter = PieceCounter(pieces)
        for _ in range(30):
            word = "".join(rng.choice("abcdé") for _ in range(rng.randint(0, 12)))
            text, at, n = "▁" + word, 0, 0
            while at < len(text):
                size = next((k for k in range(len(text) - at, 0, -1) if text[at : at + k] in pieces), 0)
                n += 1 if size else len(text[at].encode())
                at += size or 1
            assert counter.count(word) == n


def test_words_behind_leading_empty_texts():
    for texts in (["", None, "ab cd", "", "e"], ["", ""], ["ab"], [None, "é"]):
        data, offsets = text_bytes(pa.array(texts, pa.string()))
        starts, ends, first = find_words(data, offsets)
        assert cut_texts(data, starts, ends) == " ".join(t for t in texts if t).split()
        assert np.diff(first).tolist() == [len((t or "").split()) for t in texts]


def test_quality_measures(spark, odd):
    rng = random.Random(3)
    texts = [" ".join(rng.choice("ab#c") for _ in range(rng.randint(0, 40))).replace("c b", "\n") for _ in range(80)]
    df = odd.select("doc_id", "text", "source").unionByName(spark.createDataFrame([(100 + i, t, "s") for i, t in enumerate(texts)], "doc_id long, text string, source string"))
    found = {r.doc_id: r for r in judge_documents(df).collect()}
    assert len(found) == len(ODD_TEXTS) + len(texts)
    for i, text in [*enumerate(ODD_TEXTS), *((100 + i, t) for i, t in enumerate(texts))]:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        times = Counter(zip(words, words[1:], words[2:], strict=False))
        repeated = {j + k for j in range(len(words) - 2) if times[tuple(words[j : j + 3])] > 1 for k in range(3)}
        assert (found[i].n_words, found[i].word_chars, found[i].n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))


def test_seats_go_to_the_highest_quotients():
    rng = random.Random(4)
    for _ in range(200):
        claims, seats = [rng.choice([0, 1, 5, rng.random() * 100]) for _ in range(rng.randint(1, 8))], rng.randint(0, 60)
        expected = [0] * len(claims)
        for _ in range(seats if sum(claims) else 0):
            expected[max(range(len(claims)), key=lambda i: (claims[i] / (2 * expected[i] + 1), -i))] += 1
        assert apportion(np.array(claims), seats).tolist() == expected


def test_mix_is_near_its_targets_and_repeatable(spark):
    rows = [(i, "w " * (i % 90), "s" * (i % 5) or None) for i in range(2000)]
    sized = with_word_counts(spark.createDataFrame(rows, "doc_id long, text string, source string"), "doc_id", "text", "source")
    mixed = mix_documents(sized, "doc_id", "source", "size")
    assert mixed.where("taken > 3 * size or taken < 0").count() == 0
    for r in mixed.groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target")).collect():
        assert abs(r.taken - r.target) <= 64
    assert sorted(map(str, mixed.collect())) == sorted(map(str, mix_documents(sized.repartition(7), "doc_id", "source", "size").collect()))


def test_lines_are_removed_as_by_comparing_all(spark):
    rng = random.Random(5)
    base = [[rng.choice("abcdefg") for _ in range(rng.randint(2, 14))] for _ in range(12)]

    def line():
        words = list(rng.choice(base))
        if rng.random() < 0.5:
            words[rng.randrange(len(words))] = rng.choice("abcdefg")
        return " ".join(words)

    texts = ["\n".join(line() for _ in range(rng.randint(0, 6))) for _ in range(60)] + [None, ""]
    seen, expected = [], {}
    for i, text in enumerate(texts):
        kept = []
        for part in (text or "").split("\n"):
            words = part.split()
            near = lambda other: len(words) >= MIN_WORDS_NEAR <= len(other) and one_word_apart(words, other)
            if len(words) < MIN_WORDS or not any(words == other or near(other) for other in seen):
                kept.append(part)
            if len(words) >= MIN_WORDS:
                seen.append(words)
        expected[i] = None if text is None else "\n".join(kept)
    rows = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    assert {r.id: r.text for r in remove_repeated_lines(rows, "id", "text").collect()} == expected


def test_repeated_lines_are_cut_once_for_all_uses_of_the_text(spark):
    rows = spark.createDataFrame([(1, "a b c d\ne", "en", "web", 9), (2, "a b c d\nf", "en", "web", 9), (3, "a b c d", None, None, 7)], "doc_id long, text string, lang string, source string, n_chars long")
    shorter = drop_repeated_lines(spark, rows, "")
    assert shorter._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython") == 1
    assert {(r.doc_id, r.text, r.n_chars) for r in shorter.collect()} == {(1, "a b c d\ne", 9), (2, "f", 1)}


def test_long_lines_may_have_more_words_changed(spark):
    rng = random.Random(11)

    def apart(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row = row, [i]
            for j, y in enumerate(b, 1):
                row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
        return row[-1]

    base, lines = [[f"w{rng.randrange(50)}" for _ in range(n)] for n in (39, 40, 59, 60, 85, 120)], []
    for _ in range(90):
        words = list(rng.choice(base))
        for _ in range(rng.randint(0, 5)):
            at = rng.randrange(len(words))
            words[at : at + rng.randint(0, 1)] = rng.choice(([], ["new"], [f"w{rng.randrange(50)}"]))
        lines.append(words)
    kept = [i for i, x in enumerate(lines) if not any(apart(x, y) <= max(1, len(x) // 20) for y in lines[:i])]
    rows = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(lines)], "id long, text string")
    assert sorted(r.id for r in remove_repeated_lines(rows, "id", "text").where("lines_removed = 0").collect()) == kept


def test_near_duplicates_form_groups(spark):
    rng = random.Random(6)
    first = [f"w{rng.randrange(900)}" for _ in range(300)]
    other = [f"v{rng.randrange(900)}" for _ in range(300)]
    near = [*first[:100], "changed", *first[101:]]
    rows = [(1, first), (2, near), (3, first), (4, other), (5, [*first[:150], *other[150:]])]
    df = spark.createDataFrame([(i, " ".join(w)) for i, w in rows] + [(6, None), (7, ""), (8, "")], "id long, text string")
    assert {r.id: r.group_id for r in group_documents(df, "id", "text").collect()} == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 6, 7: 7, 8: 8}


def test_near_duplicates_in_a_large_family_are_found_as_by_comparing_all(spark):
    """Texts from one template, in pairs: about 0.74 alike across the family and 0.82 within a pair."""
    rng = random.Random(7)
    template, texts = [f"w{i}" for i in range(400)], []
    for pair in range(300):
        places = rng.sample(range(5, 395), 10)
        for own in (places[2:6], places[6:]):
            changed = {at: f"p{pair}_{at}" for at in places[:2]} | {at: f"x{len(texts)}_{at}" for at in own}
            texts.append([changed.get(i, word) for i, word in enumerate(template)])
    runs = [{tuple(t[i : i + 5]) for i in range(len(t) - 4)} for t in texts]
    group = list(range(len(texts)))
    for i, x in enumerate(runs):
        for j in range(i):
            if group[i] != group[j] and len(x & runs[j]) >= 0.8 * len(x | runs[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    df = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "id long, text string")
    assert {r.id: r.group_id for r in group_documents(df, "id", "text").collect()} == dict(enumerate(group))
    assert len(set(group)) > 100


def test_documents_without_an_id_are_kept(spark):
    texts = [(None, "one two three four five six"), (None, "seven eight nine ten eleven twelve"), (3, "one two three four five six"), (4, "a b c d e f")]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in texts], "doc_id long, text string, lang string, source string, n_chars long")
    kept = drop_near_duplicates(spark, docs, "")
    assert {(r.doc_id, r.text) for r in kept.collect()} == set(texts[1:])
    assert {(r.doc_id, r.text) for r in mix_sources(spark, kept, "").collect()} == set(texts[1:])


def test_components(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 90), (90, 95), (7, 7)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == dict.fromkeys(range(41), 0) | dict.fromkeys((90, 95, 100), 90)


def test_main_text(spark):
    page = (
        "<body><div class='menu'><a href=x>Home</a></div><article><h1>A title</h1><p>Some text is here and\n goes on.<div class=ad>Buy now</div>"
        "<p>More &lt;text&gt;</article><div class='comments'><p>nice post this was really good</div><form>Name</form></body>"
    )
    rows = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "u", ""), (4, "u", "<script>x")], "page_id long, url string, html string")
    found = {r.page_id: r.text for r in extract_text(rows, "page_id", "url", "html").collect()}
    assert found == {1: "A title\nSome text is here and goes on.\nMore <text>", 2: "", 3: "", 4: ""}


def test_an_article_keeps_its_header():
    page = "<body><article><header class='entry-header'><h1>A title</h1></header><p>Some text is here and goes on.</article></body>"
    assert main_text(page, WEIGHTS) == "A title\nSome text is here and goes on."


WEIGHTS = {"main": 1.0, "plain": 1.0, "linked": -1.0, "beside": -1.0, "tag": 0.5}
PARTS = ["A title", "Some text is here and goes on.", "And then it comes to its end after more words."]
ARTICLE = f"<h1>{PARTS[0]}</h1><p>{PARTS[1]}</p><aside>{'Read this too. ' * 9}</aside><p>{PARTS[2]}</p>"
COMMENTS = f"<div class='comments'><article><p>{'nice post ' * 30}</p></article></div>"


@pytest.mark.parametrize(
    "page",
    [
        f"<article>{ARTICLE}</article>{COMMENTS}",
        f"<div><div><div><div class='content'>{ARTICLE}</div></div></div></div>{COMMENTS}",
        f"<div class='has-sidebar'><article>{ARTICLE}</article></div>",
        f"<div class='sidebar-layout'><div class='widget'><article>{ARTICLE}</article></div></div>",
        f"<article class='post comments-open'>{ARTICLE}{COMMENTS}</article>",
        f"<main><article><h1>{PARTS[0]}</h1><p>{PARTS[1]}</article><div class='menu'>{'<a href=x>go</a> ' * 40}</div><article><p>{PARTS[2]}</article></main>",
    ],
)
def test_articles_come_back_whole(page):
    """Page layouts made up for this test."""
    assert main_text(f"<html><body><nav>Home</nav>{page}<footer>The end</footer></body></html>", WEIGHTS).split("\n") == PARTS


def test_mixed_languages_are_told_apart(spark):
    texts = {"en": "the house and the garden were quiet that morning while she was reading", "de": "das Haus und der Garten waren still als sie am Morgen noch gelesen hat"}
    known = spark.createDataFrame([(k, v) for k, v in texts.items() for _ in range(3)], "lang string, text string")
    rows = spark.createDataFrame([(1, texts["en"]), (2, texts["en"] + " " + texts["de"]), (3, None), (4, "12 .")], "id long, text string")
    found = {r.id: r for r in label_languages(rows, "id", "text", learn_languages(known, "text", "lang")).collect()}
    assert [found[i].lang_pred for i in (1, 3, 4)] == ["en", "und", "und"]
    assert [s.language for s in found[2].spans] == ["en", "de"]
    assert best_labels(np.array([[1.0, 0], [0, 1.5], [1, 0]]), 1.0).tolist() == [0, 0, 0]


def test_disguised_insults_are_found(spark):
    rng = random.Random(8)
    words = [f"{a}{b}{c}" for a in "bdkm" for b in "aeo" for c in ("lan", "rit", "sum", "ton")]
    toxic = [i % 4 == 0 for i in range(400)]
    texts = [" ".join([*rng.choices(words, k=30), *(["numpty"] if t else [])]) for t in toxic]
    model = train_model(pa.array(texts), np.array(toxic))
    rows = spark.createDataFrame([(1, "balan numpty"), (2, "balan n.u.m.p.t.y"), (3, "balan nummpty"), (4, "balan derit"), (5, None)], "id long, text string")
    found = {r.id: r.t.score >= 0.5 for r in rows.select("id", toxicity_of(F.col("text"), model).alias("t")).collect()}
    assert found == {1: True, 2: True, 3: True, 4: False, 5: False}


def test_nearest_vectors(spark):
    data = np.random.default_rng(9).normal(size=(600, 8)).astype(np.float32)
    data[5] = data[6] = data[7]
    rows = [(i, v.tolist()) for i, v in enumerate(data)] + [(600, None), (601, [0.0] * 8), (602, [float("nan")] * 8)]
    df = spark.createDataFrame(rows, "id long, v array<float>")
    found = search_index(build_index(df, "id", "v", 11), df.where("id % 50 = 0 or id = 5"), "id", "v").collect()
    hits = 0
    for query in {r.query_id for r in found}:
        apart = np.sqrt(((data.astype(float) - data[query]) ** 2).sum(axis=1))
        near = [int(i) for i in np.lexsort((np.arange(600), apart)) if i != query][:10]
        hits += len(set(near) & {r.vec_id for r in found if r.query_id == query})
    assert len(found) == 130 and hits >= 117
    assert [r.vec_id for r in sorted(found, key=lambda r: r.rank) if r.query_id == 5][:2] == [6, 7]


def test_empty_tables(spark, model):
    df = spark.createDataFrame([], "doc_id long, text string, source string")
    results = [encode_texts(df, "doc_id", "text", model), count_tokens(df, "doc_id", "text", ["▁a"]), judge_documents(df), group_documents(df, "doc_id", "text"), remove_repeated_lines(df, "doc_id", "text")]
    assert [r.count() for r in results] == [0] * len(results)
    assert mix_documents(with_word_counts(df, "doc_id", "text", "source"), "doc_id", "source", "size").count() == 0


def test_languages_without_any_label(spark):
    df = spark.createDataFrame([(1, "some words", None), (2, None, None)], "doc_id long, text string, lang string")
    found = label_languages(df, "doc_id", "text", learn_languages(df.where("lang is not null"), "text", "lang")).collect()
    assert {(r.doc_id, r.lang_pred, r.score) for r in found} == {(1, "und", 0.0), (2, "und", 0.0)}
