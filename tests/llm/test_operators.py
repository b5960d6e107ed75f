"""Each corpus operator against a plain version of itself, on small made-up rows and odd ones."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

from fareline.llm import class_model, main_text, mixing, near_copies, passages, quality_rules, subwords, surrogates, top_vectors
from fareline.llm.words import word_hashes

SCHEMA = "doc_id long, text string, lang string, source string, copy string, place long, n_words string"


def words(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Made-up documents: copies, near copies, a shared passage, long runs, nulls, repeated rows."""
    draw = random.Random(5)
    vocabulary = ["".join(draw.choices("abcdeéß", k=draw.randint(1, 6))) for _ in range(300)]
    texts: list[str | None] = [" ".join(draw.choices(vocabulary, k=draw.randint(1, 120))) for _ in range(80)]
    passage = " ".join(draw.choices(vocabulary, k=30))
    texts += [f"{texts[i]} {passage}\n{texts[i + 1]}" for i in range(0, 30, 2)]
    for text in texts[:20]:
        changed = text.split()
        changed[len(changed) // 2] = "changed"
        texts += [text, " ".join(changed), text.upper()]
    texts += [None, "", " \t\n", "a", "same " * 400, "same\x0bsame\x0csame\x1csame same", "x" * 50_000, "the word a  b   c\n\nd 😀"]
    made = [(i, t, ("en", "de", None)[i % 3], ("s1", "s2", "", None)[i % 4 if i % 5 else 0], "c", 1, "n") for i, t in enumerate(texts)]
    return [*made, made[3], made[3], (7, "another text with a known id", "en", "s1", None, None, None), (None, texts[0], None, None, None, None, None)]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_word_hashes_tell_words_apart(rows):
    import pyarrow as pa

    hashes, first = word_hashes(pa.array([r[1] for r in rows], pa.string()))
    expected = [w for r in rows for w in words(r[1])]
    assert np.diff(first).tolist() == [len(words(r[1])) for r in rows]
    assert len(set(zip(hashes.tolist(), expected, strict=True))) == len(set(expected)) == len(set(hashes.tolist()))


def test_repeated_passages_match_all_windows(documents, rows):
    last = float("inf")
    held: dict[tuple, float] = {}
    for doc_id, text, *_ in rows:
        w = words(text)
        for i in range(len(w) - 12):
            run = tuple(w[i : i + 13])
            held[run] = min(held.get(run, last), last if doc_id is None else doc_id)
    expected = []
    for doc_id, text, *_ in rows:
        w, own = words(text), last if doc_id is None else doc_id
        gone = {k for i in range(len(w) - 12) if held[tuple(w[i : i + 13])] < own for k in range(i, i + 13)}
        expected.append((doc_id, len(w), len(gone), b" ".join(x for k, x in enumerate(w) if k not in gone).decode()))
    found = [tuple(r) for r in passages.remove_repeated_passages(documents).collect()]
    assert Counter(found) == Counter(expected)
    assert passages.remove_repeated_passages(documents.limit(0)).count() == 0


@pytest.mark.parametrize(("length", "similarity"), [(3, 0.85), (5, 0.8)])
def test_near_copies_match_all_pairs(spark, rows, length, similarity):
    rows = [r for r in rows if r[0] is not None and r[0] != 7]
    folded = [words(re.sub("[A-Z]", lambda m: m[0].lower(), r[1] or "")) for r in rows]
    sets = [{tuple(w)} if 0 < len(w) < length else {tuple(w[i : i + length]) for i in range(len(w) - length + 1)} for w in folded]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and group[i] != group[j] and len(sets[i] & sets[j]) >= similarity * len(sets[i] | sets[j]):
                group = [group[j] if g == group[i] else g for g in group]
    smallest = {g: min(r[0] for r, h in zip(rows, group, strict=True) if h == g) for g in group}
    expected = [(r[0], len(s), smallest[g], r[0] == smallest[g]) for r, s, g in zip(rows, sets, group, strict=True)]
    found = near_copies.link_near_copies(spark.createDataFrame(rows, SCHEMA), length, similarity)
    assert Counter(map(tuple, found.collect())) == Counter(expected)


def test_chains_are_connected(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 101), (100, 102), (7, 3)]
    found = dict(map(tuple, near_copies.connect(spark.createDataFrame(links, "class long, other long")).collect()))
    assert found == {i: 0 for i in range(41)} | {100: 100, 101: 100, 102: 100}


def test_sketches_agree_as_often_as_sets_do():
    draw = np.random.default_rng(1)
    items = draw.integers(0, 2**63, 1100, dtype=np.uint64)
    sets = np.concatenate([items[:1000], items[100:]])
    table = near_copies.fast_sketches(sets, np.repeat([0, 1], 1000), 3)
    assert abs((table[0] == table[1]).mean() - 900 / 1100) < 0.1
    small = near_copies.fast_sketches(items[:3], np.zeros(3, int), 1)
    assert len(set(small[0].tolist())) > 3 and (small < 2**63).all()


def test_quality_counts_match_the_texts(documents, rows):
    judged = quality_rules.judge_quality(documents, documents.where("lang = 'en'")).collect()
    expected = []
    for doc_id, text, *_ in rows:
        found = re.findall("[^\x20\x09-\x0d]+", text or "")
        lines = [line for line in (text or "").split("\n") if re.search("[^\x20\x09-\x0d]", line)]
        runs = Counter(tuple(found[i : i + 5]) for i in range(len(found) - 4))
        inside = {k for i in range(len(found) - 4) if runs[tuple(found[i : i + 5])] > 1 for k in range(i, i + 5)}
        symbols = len(re.findall("[#*$%&|<>]", text or ""))
        failed = len(found) < 10 or 100 * len(inside) > 20 * len(found)
        expected.append((doc_id, len(found), sum(map(len, found)), symbols, len(lines) - len(set(lines)), len(inside), failed))
    assert Counter(tuple(r)[:7] for r in judged) == Counter(expected)
    assert not any(r.kept and r.base_failed for r in judged)


def plain_surprise(training: list[list[str]], text: list[str]) -> float:
    """Interpolated modified Kneser-Ney trigrams with plain dictionaries."""
    levels, grams = [], Counter()
    pad = lambda t: ["<2>", "<1>", *t]
    for t in training:
        w = pad(t)
        grams.update(tuple(w[i : i + 3]) for i in range(len(t)))
    for _ in range(3):
        n1, n2, n3, n4 = (max(sum(c == k for c in grams.values()), 1) for k in (1, 2, 3, 4))
        base = n1 / (n1 + 2 * n2)
        discounts = [min(max(k - (k + 1) * base * b / a, 0.1), k - 0.1) for k, (a, b) in enumerate([(n1, n2), (n2, n3), (n3, n4)], 1)]
        total, left = Counter(), Counter()
        for g, c in grams.items():
            total[g[:-1]] += c
            left[g[:-1]] += discounts[min(c, 3) - 1]
        levels.append({g: (c - discounts[min(c, 3) - 1]) / total[g[:-1]] for g, c in grams.items()})
        levels.append({g: left[g] / total[g] for g in total})
        grams = Counter(g[1:] for g in grams)
    cost, w = 0.0, pad(text)
    for i in range(len(text)):
        likely = 1 / (len(levels[4]) + 1)
        for n in (1, 2, 3):
            gram = tuple(w[i + 3 - n : i + 3])
            likely = levels[6 - 2 * n].get(gram, 0.0) + levels[7 - 2 * n].get(gram[:-1], 1.0) * likely
        cost -= math.log10(likely)
    return cost / len(text)


#: Names that the operators use themselves or add.
CLASHING = "n_words cost kept surprise surprise_limit name range draw whole extra last end first more number size source_size target times taken pii_text pii_draws row".split()


def test_equal_rows_reach_their_target(spark):
    rows = [(1, "five words in every text", "a")] * 1000 + [(i, "ten words " * 5, "b") for i in range(100)]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(4))
    taken = {r.source: (r.taken, r.target) for r in mixed.groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target")).collect()}
    assert all(abs(words - target) <= 10 for words, target in taken.values())


def test_class_model_beats_single_words_on_held_out_text(spark):
    draw = random.Random(3)
    # Nouns follow verbs and verbs follow nouns in this made-up language.
    pair = lambda: f"{draw.choice('abcdefgh')}run {draw.choice('abcdefgh')}dog"
    rows = [(i, " ".join(pair() for _ in range(20))) for i in range(200)] + [(900, None), (901, "unseen Run")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r for r in class_model.score_texts(docs, F.col("doc_id") < 150).collect()}
    assert all(found[i].score > found[i].base_score for i in range(150, 200))
    counts = Counter(w for i, t in rows[:150] for w in [*t.split(), None])
    total = sum(counts.values())
    base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in ["unseen", "run", None])
    assert found[901].base_score == pytest.approx(base) and found[901].n_known == 1 and found[900].n_tokens == 1


def test_every_word_joins_the_class_of_words_used_alike(spark):
    draw = random.Random(8)
    # A made-up language of 400 rare verbs and nouns in turn; only a few words lead.
    text = lambda: " ".join(f"the {draw.randrange(200)}v a {draw.randrange(200)}n" for _ in range(15))
    docs = spark.createDataFrame([(i, text()) for i in range(300)] + [(301, "new words, all new"), (302, None)], "doc_id long, text string")
    found = {known: {r.doc_id: r for r in class_model.score_texts(docs, F.col("doc_id") < 200, 3, known).collect()} for known in (0, 50, 1000)}
    for few in (0, 50):
        for doc, r in found[1000].items():
            assert tuple(found[few][doc]) == pytest.approx(tuple(r))
    # Only which verb or noun comes next is left open.
    held_out = [found[0][i] for i in range(200, 300)]
    assert sum(r.score - r.base_score for r in held_out) / sum(r.n_tokens for r in held_out) > 0.4


def test_classes_of_rare_words_follow_each_other_as_counted(spark):
    draw = random.Random(4)
    # A made-up language: verbs come before nouns and numbers before units; half of each kind are one word, the rest are rare.
    some = lambda kind: f"{draw.choice((0, draw.randrange(1, 99)))}{kind}"
    text = lambda: " ".join(f"the {some('v')} {some('n')} a one {some('x')} {some('y')} two" for _ in range(10))
    rows = [(i, text()) for i in range(300)] + [(900, "the 1v 1n"), (901, "the 1v 1y"), (902, "one 1x 1y"), (903, "one 1x 1n")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for known in (0, 1000):
        r = {r.doc_id: r.score for r in class_model.score_texts(docs, F.col("doc_id") < 300, 9, known).collect()}
        assert r[900] > r[901] + 2 and r[902] > r[903] + 2


def test_no_single_move_betters_the_classes():
    together = np.random.default_rng(2).poisson(0.4, (24, 24)) ** 3 * 7

    def likelihood(of):
        table = np.zeros((4, 4))
        np.add.at(table, (of[:, None], of[None]), together)
        log = lambda x: (x * np.log(np.maximum(x, 1))).sum()
        return log(table) - log(table.sum(axis=0)) - log(table.sum(axis=1))

    of = class_model.exchange(together, together.sum(axis=0), 4)
    best = likelihood(of)
    for word in range(24):
        for other in range(4):
            moved = of.copy()
            moved[word] = other
            assert likelihood(moved) <= best + 1e-4


def test_class_model_probabilities_add_up_to_one():
    draw = np.random.default_rng(1)
    classes, n = draw.integers(0, class_model.CLASSES, 500), draw.integers(1, 50, 500)
    table = np.zeros((class_model.CLASSES, class_model.CLASSES))
    np.add.at(table, (np.roll(classes, 1), classes), n)
    types = np.bincount(classes, minlength=class_model.CLASSES)
    moves, sizes = class_model._class_costs(table, types)
    assert np.allclose((10**-moves).sum(axis=1), 1)
    words = np.bincount(classes, n + 0.5, class_model.CLASSES)
    words[np.argmax(types)] += 0.5
    assert np.allclose(words / 10**sizes, 1)


def test_encoding_is_varied_and_lossless(documents, rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    plain = subwords.encode_documents(documents.select("text"), dropout=0.0).collect()
    assert all(r.piece_ids == model.encode(r.text or "") for r in plain if len(r.text or "") < 9000)
    varied = subwords.encode_documents(documents)
    assert Counter(r.decoded_text for r in subwords.decode_documents(varied).collect()) == Counter(r[1] or "" for r in rows)
    assert varied.columns == [*documents.columns, "piece_ids"]
    assert sum(len(r.piece_ids) for r in varied.collect()) > sum(len(r.piece_ids) for r in plain)


def test_many_and_single_merges_agree():
    model = subwords.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    chunks = ["▁internationalisation", "▁the", "▁▁▁a😀bc", "éauxtionement,", "aaaaaaaaaaaa"]
    encoder = subwords.Encoder(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), 0.3)
    for key in range(5):
        pieces, sizes = encoder.segment(chunks, np.full(len(chunks), key, np.uint64))
        found = [part.tolist() for part in np.split(pieces, np.cumsum(sizes)[:-1])]
        assert found == [subwords.merge_long(model, c, key, 0.3) for c in chunks]


def test_pieces_are_joined_in_parts_of_a_column():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    texts = ["", "éa 😀\n\nb", None, " two  spaces ", "", "end"]
    pieces, ends = subwords.Encoder(path, 0.5).encode([t or "" for t in texts], np.arange(len(texts)))
    lists = [None if t is None else part.tolist() for t, part in zip(texts, np.split(pieces, ends[1:-1]), strict=True)]
    column = pa.array(lists, pa.list_(pa.int32()))
    for start in range(len(texts)):
        for end in range(start, len(texts) + 1):
            found = subwords.joined_pieces(subwords.load(path), column.slice(start, end - start))
            assert found.to_pylist() == [t or "" for t in texts[start:end]]


def test_query_gives_back_the_exact_text(spark, scratch):
    # Made-up texts with the character that pieces use for a space.
    texts = ["bars ▁▂▃ and ▁the piece", "▁", " ▁ ", "", None]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    found = {r.doc_id: r for r in subwords.subwords_job(spark, scratch).collect()}
    assert [found[i].decoded_text for i in range(5)] == [t or "" for t in texts]
    assert all(r.n_pieces == len(r.piece_ids) for r in found.values())


def test_every_occurrence_is_cut_anew(spark):
    text = " ".join(["internationalisation"] * 200)
    docs = spark.createDataFrame([(1, 1, text), (1, 2, text)], "doc_id long, copy int, text string")
    one, two = (r.piece_ids for r in subwords.encode_documents(docs).collect())
    model = subwords.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    cut = "|".join(model.bytes_of[i].decode() for i in one).replace("| ", "\n").split("\n")
    assert one != two and len(set(cut)) > 4


def test_private_data_gets_consistent_replacements(spark):
    # All persons, addresses and numbers are made up.
    texts = [
        "Write to anna.b@mail.example.com or ANNA.B@MAIL.EXAMPLE.COM, call +1 (555) 010-9999.",
        "anna.b@mail.example.com from 10.20.30.40, card 4111 1111 1111 1111, key 0123456789abcdef0123456789abcdef",
        "Herr Müller und Frau Anna Schmidt; Госпожа Анна Иванова. Version 1.2.3 of 2024",
        "nothing here", "", None,
    ]
    docs = spark.createDataFrame(list(enumerate(texts)) + [(0, texts[0])], "doc_id long, text string")
    found = {r.doc_id: r.text for r in surrogates.replace_private_data(docs, "key").collect()}
    mail = re.compile(r"[\w.]+@[\w.]+\w")
    lower, upper = mail.findall(found[0])
    assert lower.upper() == upper and mail.findall(found[1]) == [lower] and "anna" not in found[0].lower()
    assert re.search(r"call \+1 \(\d{3}\) \d{3}-\d{4}\.$", found[0]) and "010-9999" not in found[0]
    assert re.search(r"card \d{4} \d{4} \d{4} \d{4}, key [0-9a-f]{32}$", found[1]) and "10.20.30.40" not in found[1]
    assert re.fullmatch(r"Herr \w+ und Frau \w+ \w+; Госпожа [а-яА-Яё]+ [а-яА-Яё]+\. Version 1\.2\.3 of 2024", found[2])
    assert not re.search("Müller|Schmidt|Иванова", found[2])
    assert [found[i] for i in (3, 4, 5)] == texts[3:]


def test_one_entity_has_one_replacement_however_it_is_written(spark):
    # All persons and numbers are made up.
    text = "Mr John Smith, Mr Smith, Mr. Smith, Mrs Smith, Mr John Miller; (555) 010-9999, 555-010-9999, +1 555 010 9999"
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    people, numbers = surrogates.replace_private_data(docs, "key").first().text.split("; ")
    full, *others, miller = people.split(", ")
    title, given, family = full.split(" ")
    assert others == [f"Mr {family}", f"Mr. {family}", f"Mrs {family}"] and miller.startswith(f"Mr {given} ") and family not in miller
    first, *rest = (re.sub(r"^\+1|\D", "", n) for n in numbers.split(", "))
    assert len(first) == 10 and rest == [first, first] and first != "5550109999"


def test_names_with_other_titles_hyphens_and_apostrophes(spark):
    # All persons are made up.
    texts = ["Dr Anna Smith", "Mr O'Brien", "Ms Lee-Wong", "Prof. Ivan Berg"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.text for r in surrogates.replace_private_data(docs, "key").collect()}
    assert not re.search("Anna|Smith|Brien|Lee|Wong|Ivan|Berg", " ".join(found.values()))
    assert re.fullmatch(r"Dr \w+ \w+", found[0]) and re.fullmatch(r"Mr \w+", found[1]) and found[0].split()[1].lower() in {n.lower() for n in surrogates._GIVEN["female", "latin"]}


def test_replacements_stay_distinct(spark):
    # Made-up short addresses, many more than the first draw can keep apart.
    docs = spark.createDataFrame([(i, f"a{i}@x.example") for i in range(3000)] + [(9999, "Mr Bo, Mr Li")], "doc_id long, text string")
    found = {r.text for r in surrogates.replace_private_data(docs, "key").collect()}
    assert len(found) == 3001


def test_main_text_leaves_out_what_stands_beside():
    # A made-up page.
    page = """<html><head><title>T</title><script>var a = "<p>no</p>";</script></head><body><header><a href=/>Home</a></header>
      <div class="cookie-notice">We use cookies</div><div id="content"><h1>Title &amp; more</h1><p>Long text with <a href=x>a link</a>
      and m<b>or</b>e.<p>Next<br>line</div><aside>Side</aside><form>Name</form><section id="comments"><p>I agree</p></section><footer>F</footer>"""
    assert main_text.main_text(page) == "Title & more Long text with a link and more. Next line"
    assert [main_text.main_text(x) for x in (None, "", "<p></p>", "plain &lt;text")] == ["", "", "", "plain <text"]
    assert main_text.main_text("<div>" * 3000 + "deep") == "deep"


def test_article_is_found_by_density_alone():
    # Made-up pages.
    part = "".join(f"<p>Paragraph {i} of a made-up article that is long enough to be dense.</p>" for i in range(3))
    links = "<div>" + "".join(f"<a href=/{i}>Link {i}</a> " for i in range(9)) + "</div>"
    text = " ".join(re.findall("<p>(.*?)</p>", part))
    row = f"<div><div>{part}</div></div>"
    assert main_text.main_text(f"<body>{links}<div>{row}{row}</div></body>") == f"{text} {text}"
    assert main_text.main_text(f"<body>{links}<div><h1>Title</h1><div>{part}</div></div></body>") == f"Title {text}"
    assert main_text.main_text(f"<body><main>{links}<div>{part}</div></main></body>") == text


def test_forms_that_frame_the_page_and_images_within_words():
    # Made-up pages.
    text = "A made-up article whose only paragraph is long enough to be a passage of running text."
    page = f"<body><form id=aspnetForm><input value=x><div><nav><a href=/>Home</a></nav><p>{text}</p><select><option>One</select></div></form></body>"
    assert main_text.main_text(page) == text
    assert main_text.main_text("<form>Your name <input> Your mail <input></form>") == ""
    assert main_text.main_text("<p>smi<img src=x>ley and <b>bo</b>ld") == "smiley and bold"


def test_stray_end_tags_take_linear_time():
    import time

    def seconds(n: int) -> float:
        start = time.thread_time()
        main_text.main_text("<div>" * n + "</span></p>" * n + "deep")
        return time.thread_time() - start

    seconds(1000)
    assert seconds(24_000) < 12 * max(seconds(6_000), 0.01)


def test_names_made_of_headlines_drop_no_text():
    # A made-up page.
    page = """<article><h2 id="related-work">Related work</h2><p>First text.</p><section id="market-share"><h2 id="comments">Comments</h2><p>Second text.</p></section>
      <section id="social-history"><p>Third text with <a href=/>a link</a>.</p></section><div class="post-share"><a href=/a>Share</a> <a href=/b>Send</a></div>
      <div class="big sidebar">Beside</div><p>Last text.</p></article>"""
    assert main_text.main_text(page) == "Related work First text. Comments Second text. Third text with a link. Last text."


def test_best_vectors_match_all_products(spark):
    draw = np.random.default_rng(4)
    x = draw.normal(size=(700, 8)) * 0.3
    x[5] = x[6] = x[7]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(None, rows[0][1]), (800, None), (801, [float("nan")] * 8), (802, [None] * 8), (803, [float("inf")] * 8), rows[9]]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = top_vectors.top_vectors(vectors, vectors.where("vec_id % 50 = 0"))
    numbers = np.floor(x.astype(np.float32).astype(float) * 256)
    expected = []
    for i in range(0, 700, 50):
        scores = numbers @ numbers[i]
        best = [j for j in np.lexsort((np.arange(700), -scores)) if j != i][:5]
        expected += [(i, k + 1, j, int(scores[j])) for k, j in enumerate(best)]
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    assert top_vectors.top_vectors(vectors.limit(0), vectors).count() == 0


def test_bounds_settle_queries_before_the_lists_end(monkeypatch):
    x = np.random.default_rng(5).integers(-99, 99, (4000, 16))
    read, bounds = [], top_vectors._bounds
    monkeypatch.setattr(top_vectors, "_bounds", lambda *given: read.append(given[3]) or bounds(*given))
    found = top_vectors.search_lists(np.arange(4000), x, np.arange(20), x[:20], 5)
    assert len(found) == 20 and max(read) < 4000


def test_large_scores_are_exact():
    x = np.array([[2**30 + k, 2**30 - 1] for k in range(200)])
    (query, best, score), = top_vectors.search_lists(np.arange(200), x, np.array([7]), x[7:8], 3)
    assert best.tolist() == [199, 198, 197]
    assert score.tolist() == [int(x[7, 0]) * int(x[k, 0]) + int(x[7, 1]) * int(x[k, 1]) for k in best]


def test_mix_reaches_its_targets(spark, documents, rows):
    mixed = mixing.mix_sources(documents).collect()
    assert len(mixed) == len(rows)
    for source in {r.source for r in mixed}:
        mine = [r for r in mixed if r.source == source]
        assert sum(r.size for r in mine) == mine[0].source_size
        assert abs(sum(r.taken for r in mine) - mine[0].target) <= 50
    assert all(0 <= r.taken <= 3 * r.size for r in mixed)
    again = mixing.mix_sources(documents.repartition(7)).collect()
    assert Counter(map(tuple, again)) == Counter(map(tuple, mixed))
    assert mixing.mix_sources(documents.limit(0)).count() == 0


def test_targets_stop_at_three_times_the_source():
    assert mixing.targets([100, 100, 1], [1, 2, 3]) == pytest.approx([66, 132, 3])
    assert mixing.targets([0, 0], [1, 2]) == [0, 0]


def test_budget_is_filled_exactly_where_it_can_be():
    assert sum(n * s for n, s in zip(mixing.fit_budget(17, [5, 3, 2], [2, 1, 2]), [5, 3, 2], strict=True)) == 17
    assert mixing.fit_budget(4, [5], [3]) == [0]
