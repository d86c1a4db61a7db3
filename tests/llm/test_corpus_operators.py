"""Corpus operators against brute force, exact expectations and odd rows.

All texts, credentials and personal data here are made up for the tests.
"""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetwatch.llm import (decontamination, language_id, language_model, main_text, mixing,
                            near_duplicates, nearest_neighbours, personal_data, quality, secret_scan)

DOCS = "doc_id long, text string, lang string, source string, n_chars long, score string"


def documents(spark, texts, lang="en", source="s"):
    """Rows of a documents table with one extra column whose name clashes with results."""
    return spark.createDataFrame([(i, text, lang, source, len(text or ""), "extra")
                                  for i, text in enumerate(texts)], DOCS)


def prose(rng, words, vocabulary="amber birch cedar delta ember fjord grove haven inlet jetty".split()):
    return " ".join(rng.choice(vocabulary) + str(rng.randrange(40)) for _ in range(words))


ODD_TEXTS = [None, "", "  \n ", "one", "one", "word " * 30_000]


@pytest.mark.parametrize("width,percent", [(5, 80), (3, 90)])
def test_near_duplicates_equal_brute_force(spark, width, percent):
    rng = random.Random(5)
    texts = list(ODD_TEXTS)
    for _ in range(12):
        original = prose(rng, rng.randrange(20, 120)).split()
        for _ in range(rng.randrange(1, 5)):
            copy = list(original)
            for _ in range(rng.randrange(0, 4)):
                copy[rng.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    similarity = near_duplicates.Similarity(width, percent)
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set())
    lowest = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and similarity.linked(len(a & b), len(a), len(b)):
                    lowest[i] = min(lowest[i], lowest[j])
    groups = near_duplicates.group_near_duplicates(documents(spark, texts), similarity).collect()
    assert {r.doc_id: r.component_id for r in groups} == dict(enumerate(lowest))
    assert {r.doc_id: r.n_shingles for r in groups} == {i: len(s) for i, s in enumerate(sets)}


def test_one_document_of_each_group_stays(spark):
    docs = documents(spark, ["a", "b", "a", None])
    groups = spark.createDataFrame([(0, 0), (1, 1), (1, 1), (2, 0), (3, 3)],
                                   "doc_id long, component_id long")
    kept = near_duplicates.keep_one_per_group(docs.union(docs.where("doc_id = 1")), groups)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 3]


def test_contained_items(spark):
    rng = random.Random(3)
    item, other = prose(rng, 40), prose(rng, 40)
    changed = item.split()
    changed[5] = changed[30] = "x"                       # breaks 10 of 36 shingles
    near = item.split()
    near[0] = near[39] = "x"                             # breaks 2 of 36
    texts = [None, "", prose(rng, 9000) + " " + item.upper() + " " + prose(rng, 500),
             " ".join(changed), " ".join(near), "tiny item", "not a Tiny  item at all", "item tiny"]
    benchmark = spark.createDataFrame([(1, item), (2, other), (3, "tiny item"), (4, None), (5, "")],
                                      "item_id long, text string")
    docs = documents(spark, texts)
    found = decontamination.contained_items(docs, benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(2, 1), (4, 1), (5, 3), (6, 3)]
    kept = decontamination.remove_contaminated(docs, benchmark)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {0, 1, 3, 7}
    assert decontamination.contained_items(docs.limit(0), benchmark).count() == 0


def test_contained_items_equal_brute_force(spark):
    rng = random.Random(6)
    few = [f"w{i}" for i in range(6)]
    items = [" ".join(rng.choice(few) for _ in range(n)) for n in (1, 2, 3, 3, 4, 4, 5, 6, 7, 9, 12, 15)]
    texts = [" ".join(rng.choice(few) for _ in range(rng.randrange(40))) for _ in range(60)]
    texts += [f"{texts[i]} {items[-1 - i % 5]} end" for i in range(20)]

    def shingles(words, width):
        return {tuple(words[i:i + width]) for i in range(len(words) - width + 1)}

    wanted = set()
    for d, text in enumerate(texts):
        for i, item in enumerate(items):
            width = min(5, len(item.split()))
            needed = shingles(item.split(), width)
            if 100 * len(needed & shingles(text.split(), width)) >= 80 * len(needed):
                wanted.add((d, i))
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = decontamination.contained_items(documents(spark, texts), benchmark).collect()
    assert {(row.doc_id, row.item_id) for row in found} == wanted and len(found) == len(wanted)


def test_secrets_and_redaction(spark):
    key = "AKIA" + "Q7" * 8                                   # made up
    texts = ["x Password = 'abcdefgh12345' y", f"é {key}.", "deadbeefdeadbeef0 token=short",
             "q9X2mB7vL4pZ8kT1wR6sN3yH5c", "550e8400-e29b-41d4-a716-446655440000",
             "internationalisation2 of zzzzzzzzzzzzzzzzzzzzzzzz1", None, ""]
    docs = documents(spark, texts)
    found = {r.doc_id: r for r in secret_scan.span_digest(secret_scan.find_secrets(docs)).collect()}
    assert found[0].spans == "assign:2:27" and found[1].spans == "access:2:22"
    assert found[2].spans == "hex:0:17" and found[3].spans == "entropy:0:26"
    assert [found[i].spans for i in (4, 5, 6, 7)] == [""] * 4
    clean = {r.doc_id: r for r in secret_scan.redact_secrets(docs).collect()}
    assert clean[0].text == "x <secret>' y" and clean[0].n_chars == len(clean[0].text)
    assert clean[6].text is None and clean[4].text == texts[4]


def test_peak_entropy_equals_direct_counting(spark):
    string = "aab1c2d3e4f5g6h7aaaaaaaaaaaaaaaaaaaaxyz0123456789"
    windows = [string[i:i + 20] for i in range(len(string) - 19)]
    want = max(-sum(n / 20 * math.log2(n / 20) for n in Counter(w).values()) for w in windows)
    got = spark.createDataFrame([(string,)], "s string").select(
        secret_scan.peak_entropy(F.col("s")).alias("h")).first().h
    assert got == pytest.approx(want)


def test_personal_data_spans():
    # Made-up addresses; the card and account numbers are published test numbers.
    text = ("é mail a.b@c.example.org or @d.e@f.gh, host 10.0.0.255 not 10.0.0.256, "
            "card 4111 1111 1111 1111, call +1 (202) 555-0143, IBAN DE89 3704 0044 0532 0130 00 NOW")
    found = [(kind, text[start:end]) for kind, start, end, _ in personal_data.find_spans(text)]
    assert found == [("email", "a.b@c.example.org"), ("email", "d.e@f.gh"), ("ip", "10.0.0.255"),
                     ("card", "4111 1111 1111 1111"), ("phone", "+1 (202) 555-0143"),
                     ("iban", "DE89 3704 0044 0532 0130 00")]
    assert personal_data.find_spans(None) == personal_data.find_spans("") == []
    assert personal_data.find_spans("a" * 200_000 + "1" * 200_000) == []


def test_mix_meets_every_budget(spark):
    rng = random.Random(1)
    rows = [(i, "w " * rng.randrange(50), "en", source, 0, "")
            for i, source in enumerate(["a"] * 300 + ["b"] * 40 + ["c"] * 100 + [None] * 60)]
    docs = spark.createDataFrame(rows + [(900, None, "en", "d", 0, "")], DOCS)
    mixed = mixing.mix_sources(docs)
    got = mixed.groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target"),
                                      F.first("source_size").alias("size")).collect()
    total = sum(r["size"] for r in got)
    for row in got:
        assert abs(row.taken - row.target) <= 1 and row.target <= 3 * row["size"] + 1e-6
    assert sum(r.target for r in got) == pytest.approx(total)
    assert mixed.where("taken > 3 * size").count() == 0
    assert sorted(map(tuple, mixed.collect()), key=repr) == sorted(
        map(tuple, mixing.mix_sources(docs.repartition(3)).collect()), key=repr)
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_neighbours_reach_the_promised_recall(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(800, 16))
    vectors[100:140] = vectors[100]
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)]
    rows += [(1000, None, 1), (1001, [0.0] * 16, 1), (1002, [float("nan")] * 16, 1), (1003, [None] * 16, 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, rank int")
    found = nearest_neighbours.nearest_neighbours(table, F.col("id") % 20 == 0).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for query in range(0, 800, 20):
        scores = np.round(unit @ unit[query], 12)
        scores[query] = -2
        best = np.lexsort((np.arange(800), -scores))[:5]
        got = sorted((r.rank, r.vec_id) for r in found if r.query_id == query)
        assert [rank for rank, _ in got] == [1, 2, 3, 4, 5]
        hits += len({vec for _, vec in got} & set(best.tolist()))
    assert hits >= 0.9 * 5 * 40
    assert [r.vec_id for r in sorted((r for r in found if r.query_id == 100), key=lambda r: r.rank)] == [
        101, 102, 103, 104, 105]
    assert nearest_neighbours.nearest_neighbours(table.limit(0), F.col("id") % 20 == 0).count() == 0


def test_main_text():
    page = """<html><head><title>T</title><style>p{}</style></head><body><header>Site</header>
        <ul class="menu"><li><a href=/>Home</a></ul><div id="cookie-notice">We use cookies</div>
        <article><h1>Tea &amp; cake</h1><p>First  <b>bold</b>
        line.<p>Second one, which is longer than the first by far.<script>var t="</p>";</script>
        <aside>More</aside><form>Name <input></form><section class="comments"><p>Nice!</p></section>
        </article><footer>Imprint</footer>"""
    assert main_text.main_text(page) == (
        "Tea & cake\nFirst bold line.\nSecond one, which is longer than the first by far.")
    plain = "<div><p>One long paragraph of text.</p><p>Another paragraph of text.</p></div>"
    assert main_text.main_text(f"<body><nav>Menu</nav>{plain}</body>") == (
        "One long paragraph of text.\nAnother paragraph of text.")
    assert [main_text.main_text(x) for x in (None, "", "<p>", "</div></p>")] == [""] * 4
    assert main_text.main_text("<div>" * 5000 + "deep") == "deep"


def test_main_text_keeps_all_of_the_pages_own_article():
    links = "".join(f"<li><a href={i}>Source {i}</a>" for i in range(3))
    article = (f"<article><h1>Biscuits</h1><p>A text of a few words.</p><h2 id='cookie-recipes'>Recipes</h2>"
               f"<section id='related-work'><h2>Related work</h2><ul>{links}</ul></section></article>")
    assert main_text.main_text(f"<body><div id='cookie-notice'>We use them</div>{article}</body>") == (
        "Biscuits\nA text of a few words.\nRecipes\nRelated work\nSource 0\nSource 1\nSource 2")
    beside = "<div><p>A long text beside the article, longer than all that it holds.</p></div>"
    assert main_text.main_text(f"<body>{beside}<article><p>One paragraph.</p></article>{beside}</body>") == (
        "One paragraph.")


def test_every_language_is_learned(spark):
    """Languages of long documents only, and of copies of one text, get a dictionary."""
    rng = random.Random(2)
    long = [prose(rng, 9000) for _ in range(3)]
    for text in ("one text that was copied", "another one", "and a third", "a fourth text"):
        docs = documents(spark, [text] * 4000, "copied").union(documents(spark, long, "long"))
        learned = dict(language_id.learn_dictionaries(docs))
        assert learned["copied"].decode() == text and len(learned["long"]) > 40_000


def test_languages_are_told_apart(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    held = docs.where("doc_id % 3 = 0")
    learned = language_id.learn_dictionaries(docs.where("doc_id % 3 <> 0"))
    found = language_id.identify_language(held, learned).join(held.select("doc_id", "lang"), "doc_id").collect()
    assert sum(r.lang == r.lang_pred for r in found) >= 0.95 * len(found)
    odd = documents(spark, [None, "", "12 34 !", "the"])
    got = language_id.identify_language(odd, learned).orderBy("doc_id").collect()
    assert [r.lang_pred == "und" for r in got] == [True, True, True, False]
    assert {r.lang_pred for r in language_id.identify_language(odd, []).collect()} == {"und"}
    assert language_id.learn_dictionaries(odd.limit(0)) == []


def long_text(docs, lang, size):
    """Text of ``size`` characters put together from runs of twelve words of one language."""
    rng = random.Random(5)
    spoken = " ".join(r.text for r in docs.where(F.col("lang") == lang).orderBy("doc_id").collect()).split()
    starts = (rng.randrange(len(spoken)) for _ in range(size // 40))
    return " ".join(" ".join(spoken[i:i + 12]) for i in starts)[:size]


def test_long_texts_are_judged_as_a_whole(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    learned, held = language_id.learn_dictionaries(docs.where("doc_id % 3 <> 0")), docs.where("doc_id % 3 = 0")
    mixed = documents(spark, [long_text(held, "en", 400_000) + " " + long_text(held, "fr", 700_000)])
    assert language_id.identify_language(mixed, learned).first().lang_pred == "fr"


def test_clean_long_documents_are_kept(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    learned, held = language_id.learn_dictionaries(docs.where("doc_id % 3 <> 0")), docs.where("doc_id % 3 = 0")
    long = documents(spark, [long_text(held, "en", 4_000_000)])
    found = language_id.identify_language(long, learned)
    assert found.first().lang_pred == "en"
    assert language_id.keep_identified(long, found).count() == 1


def test_language_model_is_normalised_and_beats_word_counts(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text")
    docs = docs.union(spark.createDataFrame([(-1, None), (-2, "")], "doc_id long, text string"))
    rows = language_model.fit_and_score(docs, ["doc_id"], docs.where("doc_id % 5 <> 0")).collect()
    held = [r for r in rows if r.doc_id % 5 == 0]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)
    assert {r.n_tokens for r in rows if r.doc_id < 0} == {1}
    training = docs.where("doc_id % 5 <> 0")
    vocabulary = language_model.summarise_words(language_model.count_words(training))
    model = language_model.train(language_model.number_texts(training, vocabulary), vocabulary)
    predict, units = language_model.Predictor(model, vocabulary), np.arange(len(vocabulary.unit_mass))
    for far, near in ((0, 0), (0, 5), (3, 120), (len(units) - 1, len(units) - 2)):
        shares = 10.0 ** predict(np.full(len(units), far), np.full(len(units), near), units)
        assert np.isclose(shares.sum(), 1, atol=1e-3)


def test_language_model_learns_what_follows_less_frequent_words(spark):
    rng = random.Random(8)
    # Made-up words of one ending; each of an even number is always followed by the next.
    made_up = [f"{i}xa" for i in range(200)]
    pairs = [made_up[i:i + 2] for i in range(0, 200, 2)]
    texts = [" ".join(" ".join(rng.choice(pairs)) for _ in range(100)) for _ in range(200)]
    turned = [" ".join(reversed(text.split())) for text in texts[:20]]
    docs = documents(spark, texts + turned)
    rows = language_model.fit_and_score(docs, ["doc_id"], docs.where("doc_id < 200")).collect()
    scores = {r.doc_id: r.score for r in rows}
    assert all(scores[i] > scores[200 + i] + 50 for i in range(20))


def test_language_model_sums_large_and_small_scores():
    rng = np.random.default_rng(3)
    mass = np.ones(language_model.CLASSES + 40)
    classes = np.concatenate([np.arange(language_model.CLASSES), np.full(40, language_model.SINGLES)])
    none = np.zeros(0, dtype=np.int64)
    vocabulary = language_model.Vocabulary(1, 1, none, none, none, none, classes, mass)
    model = language_model.untrained(vocabulary)
    # Every other unit has scores beyond the range of single exponentials.
    model["context"][::2] *= 3000
    predict, units = language_model.Predictor(model, vocabulary), np.arange(len(mass))
    for far, near in rng.integers(0, len(mass), (20, 2)):
        shares = 10.0 ** predict(np.full(len(mass), far), np.full(len(mass), near), units)
        assert np.isclose(shares.sum(), 1, atol=1e-2)


def test_language_model_learns_from_chosen_rows_of_the_scored_table(spark, monkeypatch):
    monkeypatch.setattr(language_model, "LEAST_TOKENS", 1000)
    texts = {"A b\tC": ["a", "b", "c"], " b  b ": ["b", "b"], None: [], "": [], "b zz \x1cÉ": ["b", "zz", "\x1cÉ"]}
    docs = documents(spark, texts).withColumn("chosen", F.col("doc_id") < 4)
    rows = language_model.fit_and_score(docs, ["doc_id", "chosen"], F.col("chosen")).orderBy("doc_id").collect()
    # An empty word stands for the end of each text.
    counts = {"a": 1, "b": 3, "c": 1, "": 4}
    for row, words in zip(rows, texts.values(), strict=True):
        base = sum(np.log10((counts.get(word, 0) + 0.5) / (9 + 0.5 * 5)) for word in [*words, ""])
        known = sum(word in counts for word in [*words, ""])
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(words) + 1, known, 9)
        assert np.isclose(row.base_score, base)


def test_language_model_numbers_texts_alike_in_slices(spark, monkeypatch):
    docs = documents(spark, ["a b a", None, "", "b  zz", "a"]).coalesce(1)
    vocabulary = language_model.summarise_words(language_model.count_words(docs))
    monkeypatch.setattr(language_model, "PIECE_TOKENS", 2)
    whole = language_model.number_texts(docs, vocabulary, ["doc_id"]).orderBy("doc_id").collect()
    monkeypatch.setattr(language_model, "SPLIT_TEXTS", 2)
    assert language_model.number_texts(docs, vocabulary, ["doc_id"]).orderBy("doc_id").collect() == whole


def test_language_model_versions_of_one_task_are_averaged_before_the_shuffle(spark, monkeypatch):
    for name, value in {"LEAST_TOKENS": 1000, "SHARE_TOKENS": 50, "PIECE_TOKENS": 50}.items():
        monkeypatch.setattr(language_model, name, value)
    rng = random.Random(2)
    docs = documents(spark, [None, "", *(prose(rng, 60) for _ in range(118))]).repartition(6, "doc_id")
    vocabulary = language_model.summarise_words(language_model.count_words(docs))
    pieces = language_model.number_texts(docs, vocabulary)
    sent, by_group = [], language_model.by_group
    monkeypatch.setattr(language_model, "by_group", lambda df, *rest: sent.append(df.count()) or by_group(df, *rest))
    models = []
    for tokens_per_unit in (1, 1000):
        monkeypatch.setattr(language_model, "TOKENS_PER_UNIT", tokens_per_unit)
        models.append(language_model.train(pieces, vocabulary))
    apart, together = sent[:language_model.ROUNDS], sent[language_model.ROUNDS:]
    assert min(apart) > 1 and set(together) == {1}
    assert all(np.allclose(models[0][name], models[1][name], rtol=1e-3, atol=1e-4) for name in models[0])


def test_quality_model_is_normalised_and_drops_junk(spark):
    rng = random.Random(4)
    symbols = [ord(c) for c in "abcdefghijklmnopqrstuvwxyzжязй中文. "]
    gram = lambda run: int(np.array(run) @ (1 << 16 * np.arange(quality.ORDER)[::-1]))
    grams = {gram(rng.choices(symbols, k=quality.ORDER)) for _ in range(5000)}
    counts = spark.createDataFrame([(run, rng.randrange(1, 7)) for run in grams], "gram long, n long")
    seen = [row.gram >> 16 for row in counts.limit(40).collect()]
    contexts = {*seen, *(gram([0, *rng.choices(symbols, k=3)]) for _ in range(40)), gram([0, 1, 2, 3])}
    # The last symbol stands for all unknown ones.
    wanted = spark.createDataFrame([(c, c << 16 | s) for c in contexts for s in [*symbols, 0x3B1]],
                                   "context long, gram long")
    sums = (quality.kneser_ney(counts, wanted).groupBy("context")
            .agg(F.sum(F.pow(F.lit(10.0), "log_p")).alias("p")).collect())
    assert len(sums) == len(contexts) and np.allclose([row.p for row in sums], 1, atol=1e-4)
    good = [prose(rng, 80) for _ in range(60)]
    docs = documents(spark, good + ["#$%^ @@!! ~~ <<>> " * 30, None, ""])
    trusted = spark.createDataFrame([(i,) for i in range(40)], "doc_id long")
    kept = {r.doc_id: r.keep for r in quality.score_quality(docs, trusted).collect()}
    assert sum(kept[i] for i in range(60)) >= 58 and not any(kept[i] for i in (60, 61, 62))


def test_quality_tells_texts_of_any_script_apart(spark):
    """Shuffled letters are made up for the test."""
    rng = random.Random(8)
    words = "берег ветер город дорога земля камень листва молоко небо остров".split()
    good = [" ".join(rng.choices(words, k=80)) for _ in range(60)]
    junk = ["".join(rng.sample(text, len(text))) for text in good[:10]]
    trusted = spark.createDataFrame([(i,) for i in range(40)], "doc_id long")
    docs = documents(spark, good + junk, "ru")
    kept = {r.doc_id: r.keep for r in quality.score_quality(docs, trusted).collect()}
    assert sum(kept[i] for i in range(60)) >= 58 and not any(kept[i] for i in range(60, 70))


def test_rare_grams_are_joined(spark):
    docs = documents(spark, ["abcd" * 3, "abcd" * 3, "xy", None])
    grams = quality.count_grams(docs)
    # As if the text were so long that only one gram is common.
    model = grams.withColumn("log_p", F.lit(-0.5)).withColumn(
        "n", F.when(F.col("gram") == grams.agg(F.min("gram")).first()[0], 10_000_000).otherwise(F.col("n")))
    found = quality.text_probabilities(docs, model).orderBy("doc_id").collect()
    assert [(r.log_probability, r.chars) for r in found] == [(-6, 12), (-6, 12), (-1, 2), (0, 0)]
