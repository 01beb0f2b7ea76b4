"""The text operators against brute-force versions, on texts made up here."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from slotwise.llm import domain_mix, html_text, ngram_join, personal_data, quality_outliers, secret_scan, site_templates, toxicity, url_rules, words


def _texts(count: int, seed: int) -> list[str]:
    """Prose with groups of copies that differ in a few words, chained so that only neighbours are alike."""
    draw = random.Random(seed)
    texts = []
    while len(texts) < count:
        words = [f"w{draw.randrange(5000)}" for _ in range(draw.randint(1, 120))]
        for _ in range(draw.choice([1, 1, 2, 12])):
            texts.append(draw.choice([" ", "\n"]).join(words))
            if draw.random() < 0.7:
                words[draw.randrange(len(words))] = f"W{draw.randrange(5000)}"
    return texts


@pytest.mark.parametrize("every", [100, 2])
def test_join_equals_all_pairs(spark, monkeypatch, every):
    monkeypatch.setattr(ngram_join, "SAMPLE_EVERY", every)
    texts = [text + " and so they all lived happily" * (k % 3 == 0) for k, text in enumerate(_texts(250, 3))]
    words = [re.findall(r"\S+", text.lower()) for text in texts]
    sets = [{tuple(x[k : k + 4]) for k in range(max(1, len(x) - 3))} for x in words]
    label = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) and label[a] != label[b]:
            low, high = sorted((label[a], label[b]))
            label = [low if x == high else x for x in label]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.similar_groups(docs, 4, 85).collect()}
    assert found == {k: (len(sets[k]), label[k]) for k in range(len(texts))}


def test_phrases_of_many_texts_reach_no_fragment(spark):
    phrase = "all rights reserved by the owner"
    docs = spark.createDataFrame([(k, f"{phrase} w{k} x{k} y{k} z{k}") for k in range(400)], "doc_id long, text string")
    common = ngram_join.common_ngrams(docs, 4, every=4)
    assert len(common) == 3
    dealt = docs.coalesce(1).mapInArrow(ngram_join._spread(4, 1, common), "fragment long, prints binary, counts binary, grams binary").collect()
    grams = np.concatenate([np.frombuffer(row.grams, np.uint32) for row in dealt])
    assert len(grams) == len(np.unique(grams)) == 400 * 4


def test_statistics_equal_plain_counts(spark):
    texts = [*_texts(60, 5), "a b a b a b", "x\nx\n\n y\nx ", "é| #é\n", "A a A a A"]
    docs = spark.createDataFrame([(k, t, "en", "s") for k, t in enumerate(texts)], "doc_id long, text string, lang string, source string")
    for r in quality_outliers.text_statistics(docs).collect():
        text = texts[r.doc_id]
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        again = {k + j for k, x in enumerate(windows) if windows.count(x) > 1 for j in range(3)}
        lines = [line for line in text.split("\n") if line.strip()]
        assert (r.n_words, r.word_chars, r.n_symbols) == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)))
        assert (r.n_dup_lines, r.n_repeat_words) == (len(lines) - len(set(lines)), len(again)), text


def test_outliers_go_and_others_stay(spark):
    draw = random.Random(1)
    prose = lambda: " ".join(draw.choice(["river", "over", "the", "stone", "walks", "a", "quietly"]) + str(draw.randrange(99)) for _ in range(150))
    rows = [(k, prose(), "en", "s") for k in range(300)] + [(900 + k, prose().replace(" ", "*** "), "en", "s") for k in range(20)]
    judged = quality_outliers.judge(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    assert {r.doc_id for r in judged.filter("not kept").collect()} == set(range(900, 920))


def test_small_sources_are_judged_by_their_own_style(spark):
    draw = random.Random(1)
    prose = lambda mark: " ".join(draw.choice(["river", "stone", "walks", "quietly"]) + str(draw.randrange(99)) + mark * draw.randrange(2) for _ in range(150))
    rows = [(k, prose("!" * (k >= 150)), "en", "plain" if k < 150 else "lively") for k in range(250)]
    judged = quality_outliers.judge(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    assert judged.filter("kept").count() == 250


def test_random_tokens_are_found_and_words_are_not(spark):
    draw = random.Random(2)
    keys = ["".join(draw.choice("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789") for _ in range(48)) for _ in range(40)]
    names = [f"aaaa-bbbb-aaaa-bbbb-aaaa-bbbb-aaaa-{k:04}-bbbb" for k in range(40)]
    docs = spark.createDataFrame(list(enumerate(f"see {x} é" for x in keys + names)), "doc_id long, text string")
    found = {r.doc_id: r.spans for r in secret_scan.find_secrets(docs).collect()}
    assert sum(found[k] == "random:4:52" for k in range(40)) >= 36
    assert all(found[k] == "" for k in range(40, 80))


def test_keys_of_letters_and_short_keys_are_found(spark):
    # Keys made up for the test.
    draw = random.Random(6)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
    keys = ["".join(draw.choice(letters + "0123456789" * (k % 2)) for _ in range(20 - 4 * (k % 2))) for k in range(60)]
    words = "internationalization responsibilities Geschwindigkeitsbegrenzung constitutionnellement desafortunadamente 4857528076036215".split()
    docs = spark.createDataFrame(list(enumerate(f"see {x} there" for x in keys + words)), "doc_id long, text string")
    found = {r.doc_id: r.spans for r in secret_scan.find_secrets(docs).collect()}
    assert sum(found[k] == f"random:4:{4 + len(key)}" for k, key in enumerate(keys)) >= 57
    assert all(found[60 + k] == "" for k in range(len(words)))


def test_clause_contexts():
    assert toxicity.read_clause([("insult", 0.9)]) == ("insult", 0.9)
    assert toxicity.read_clause([("negation", 0.6), ("insult", 0.9)]) == ("negated insult", 0.45)
    assert toxicity.read_clause([("target", 0.6), ("report", 0.6)]) == ("", 0.0)


@pytest.mark.parametrize(("clause", "context"), [
    # Clauses made up for the test.
    ("kill you", "targeted threat"),
    ("you get killed", "targeted threat"),
    ("I will kill you", "targeted intended threat"),
    ("I'll never hurt you", "negated targeted intended threat"),
    ("idiot, he said", "reported targeted insult"),
    ("an idiot, not a friend", "insult"),
    ("not an idiot", "negated insult"),
    ("a skilled friend", None),
])
def test_clauses_are_read_to_their_end(clause, context):
    part = next(words.slices(pa.array([f"Fine words. {clause}. More of them"])))
    found = toxicity.clause_matches(part, toxicity.Stems({"idiot": 0.9}))
    assert [name for name, _ in found.get(0, [])] == ([context] if context else [])


def test_threats_are_learned_from_labelled_texts(spark):
    texts, labels = _insulting_texts("gronk you")
    training = spark.createDataFrame([(k, text, dict(labels)[k]) for k, text in texts], "doc_id long, text string, toxic int")
    stems = toxicity.learn_stems(training)
    assert stems.read("gronking")[0] == "threat" and stems.read("bridge") is None


def _insulting_texts(insult: str) -> tuple[list[tuple[int, str]], list[tuple[int, int]]]:
    """Texts and toxic labels made up for the tests: 160 insults, 4 denials and 600 harmless texts."""
    draw = random.Random(4)
    words = lambda: " ".join(f"{draw.choice(['river', 'stone', 'quiet', 'walks'])}{draw.choice('abcdefghijklmn')}" for _ in range(12))
    texts = [f"{words()}. What a {words()} {insult} that was. {words()}" for _ in range(160)]
    texts += [f"{words()}. This was never a {words()} {insult} at all. {words()}" for _ in range(4)]
    texts += [f"{words()}. What a {words()} bridge that was. {words()}" for _ in range(600)]
    return list(enumerate(texts)), [(k, int(k < 160)) for k in range(len(texts))]


def test_insults_that_clean_texts_deny_are_learned(spark):
    texts, labels = _insulting_texts("blockhead")
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    scored = toxicity.score_texts(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
    assert {r.doc_id for r in scored.filter("predicted = 1").collect()} == set(range(160))


def test_insults_next_to_any_punctuation_are_found():
    stems = toxicity.Stems({"idiot": 0.9, "sot": 0.9})
    texts = ["¡idiota!", "“idiot”", "«idiot»", "—idiot", "l’idiot", "l'idiot", "c’est un sot", "çidiot", "sottise", "éidiot 😀idiot"]
    found = {}
    for part in words.slices(pa.array(texts)):
        found |= toxicity.clause_matches(part, stems)
    assert sorted(found) == [0, 1, 2, 3, 4, 5, 6, 9]


def test_other_notations_of_phone_numbers():
    model = personal_data.trained_model()
    assert personal_data.masked("call (784) 555-9263 in room 12, version 4.0.", model) == "call <phone> in room 12, version 4.0."


def test_every_number_of_a_long_list_is_found():
    model = personal_data.trained_model()
    for ahead in ("", "7 "):
        # Phone numbers made up for the test.
        listed = "\n".join(f"(555) {k}-4567" for k in range(123, 173))
        # The 7 may be left or taken for a country code.
        assert personal_data.masked(ahead + listed, model).removeprefix(ahead) == "\n".join(["<phone>"] * 50)


def test_repeated_subtrees_are_deleted(spark):
    shared = "<div><p>Subscribe for daily stories</p></div>"
    rows = [(k, "http://a.example/x", f"<body>{shared}<div><p>Story {k} with its own long text of many words</p></div>") for k in range(12)]
    texts = site_templates.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.text for r in texts} == {f"Story {k} with its own long text of many words" for k in range(12)}


def test_parts_of_copied_or_few_articles_stay(spark):
    story = lambda k: f"<p>Story {k} with its own long text of many words</p>"
    copied = [("http://a.example/x", f"<body>{story(0)}<ul><li>First point</li></ul>")] * 12 + [("http://a.example/x", f"<body>{story(k)}") for k in range(1, 4)]
    shared = [("http://b.example/x", f"<body>{story(k)}" + "<ul><li>Shared point</li></ul>" * (k < 10)) for k in range(150)]
    pages = spark.createDataFrame([(k, *row) for k, row in enumerate(copied + shared)], "page_id long, url string, html string")
    texts = {r.page_id: r.text for r in site_templates.extract_main_text(pages).collect()}
    assert all(texts[k].endswith("\nFirst point") for k in range(12))
    assert [k for k in range(150) if texts[15 + k].endswith("\nShared point")] == list(range(10))


def test_names_do_not_hide_the_article():
    story = "<p>The story</p>"
    for html in (
        f'<body class="has-sidebar">{story}', f'<body class="sidebar">{story}', f'<div id="content-with-sidebar">{story}</div>',
        f'<article class="post comments-open">{story}</article>', f'<article class="promo">{story}</article>', f'<div class="widget"><main>{story}</main></div>',
        f'<div class="widget"><div class="ad">Buy</div><article>{story}<div class="ad">Buy</div></article></div>',
        f'<article>{story}</article><div id="comments"><article class="comment">Nice</article></div>',
        f'<main>{story}<article class="comment">Nice</article><section class="related-posts"><article>More</article></section></main>',
        f'<div class="cookie-banner">Accept</div><ul class="share-buttons"><li>Send</ul>{story}',
    ):
        assert html_text.read_page(html).blocks == ["The story"], html


def test_rates_without_labels_cover_every_document(spark):
    docs = spark.createDataFrame([(1, "a river"), (2, "two quiet stones"), (3, None)], "doc_id long, text string")
    for labels in ([], [(9, "clean")]):
        rates = domain_mix.mix_to_targets(docs, spark.createDataFrame(labels, "doc_id long, domain string")).collect()
        assert sorted((r.doc_id, r.n_tokens, round(r.rate, 6)) for r in rates) == [(1, 2, 1.0), (2, 3, 1.0), (3, 0, 1.0)]
        assert all(abs(p - 1 / 3) < 1e-9 for r in rates for p in r.domains.values())


def test_longest_rule_wins(spark):
    rows = [(1, "http://www.Example.com/en/x"), (2, "http://m.example.com/en/x?y"), (3, "http://a.net/es/"), (4, "http://a.net/es"), (5, "http://b.com")]
    found = url_rules.judge_urls(spark.createDataFrame(rows, "page_id long, url string"), url_rules.SITE_RULES).collect()
    assert {r.page_id: r.rule for r in found} == {1: "www.example.com/en/", 2: "example.com/en/", 3: "net/es/", 4: None, 5: None}


def _domain_texts() -> tuple[list[tuple[int, str]], list[tuple[int, str]]]:
    """Texts of three domains made up here, each with a few words of its own; every second one is labelled."""
    draw = random.Random(9)
    own = {"clean": ["river", "stone"], "low_quality": ["click###", "buy$$$"], "toxic": ["blockhead", "nitwit"]}
    rows, labels = [], []
    for k in range(600):
        domain = draw.choices(list(own), [8, 1, 1])[0]
        words = [f"w{draw.randrange(400)}" for _ in range(draw.randint(10, 60))] + draw.choices(own[domain], k=2)
        rows.append((k, " ".join(draw.sample(words, len(words)))))
        if k % 2:
            labels.append((k, domain))
    return rows, labels


def test_rates_meet_the_targets(spark):
    rows, labels = _domain_texts()
    docs, labelled = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, domain string")
    rates = domain_mix.mix_to_targets(docs, labelled).collect()
    assert len(rates) == len(rows) and all(r.rate >= 0 for r in rates)
    total = sum(r.n_tokens for r in rates)
    assert total == sum(len(text.split()) for _, text in rows)
    for domain, target in domain_mix.TARGETS.items():
        assert abs(sum(r.n_tokens * r.rate * r.domains[domain] for r in rates) / total - target) < 1e-3
    known = dict(labels)
    assert sum(max(r.domains, key=r.domains.get) == known[r.doc_id] for r in rates if r.doc_id in known) >= 0.97 * len(known)


def test_missed_targets_are_told(spark):
    members = spark.createDataFrame([(k, 10, 0.5, 0.5) for k in range(5)], "doc_id long, n_tokens long, p0 double, p1 double")
    with pytest.warns(UserWarning, match="miss"):
        domain_mix.fit_rates(members, [0.9, 0.1])
