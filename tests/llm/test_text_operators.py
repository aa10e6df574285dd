"""Text operators against brute force, round trips and hand-worked rows, odd rows included."""

import hashlib
import os
import random
from array import array

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from loadlens.llm import byte_pairs, copies, domain_scores, main_text, mixing, nearest, quality, repeated_lines, similar, toxicity

DOCS = "doc_id long, text string, kept string, lang string, source string"
# Made-up sentences for the tests.
WORDS = "river stone window garden paper silver morning letter bridge winter market candle forest harbour music engine".split()


def sentence(seed, n=60):
    random.seed(seed)
    return " ".join(random.choice(WORDS) + random.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    base = sentence(1)
    rows = [
        (1, base), (2, base.replace(" ", "  ")), (3, base + " one more"), (4, sentence(2)), (5, None), (6, ""), (7, " \n"),
        (8, "short text"), (9, "Short  text"), (10, sentence(3, 5000)), (11, base.upper()), (12, "é" * 3000),
    ]
    return spark.createDataFrame([(i, t, "x", None if i == 4 else "en", "a1" if i % 2 else None) for i, t in rows], DOCS)


def test_copies_match_sql(docs):
    found = copies.find_copies(docs).toPandas().sort_values("doc_id").reset_index(drop=True)
    con = duckdb.connect()
    con.register("documents", docs.select("doc_id", "text").toPandas())
    expected = con.sql(copies.DOCUMENT_COPIES_SQL).df().sort_values("doc_id").reset_index(drop=True)
    assert found.astype(str).equals(expected.astype(str))
    assert copies.find_copies(docs.limit(0)).count() == 0


def test_repeated_lines_keep_the_first_passage(spark):
    passage = "first line\nsecond line\nthird line\n"
    rows = [(1, passage + "own end"), (2, "own start\n" + passage), (3, "first line\nsecond line"), (4, None), (5, "")]
    found = {r["doc_id"]: r for r in repeated_lines.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[1]["text"] == rows[0][1] and found[1]["n_removed_lines"] == 0
    assert found[2]["text"] == "own start\n" and found[2]["n_removed_lines"] == 3
    assert [found[k]["text"] for k in (3, 4, 5)] == ["first line\nsecond line", None, ""]


def test_repeated_passages_are_found_wherever_they_begin(spark):
    passages = [sentence(k, 50) for k in range(20)]
    later = [sentence(300 + k, 5 + k) + " " + passages[k] + " " + sentence(400 + k, 33) for k in range(20)]
    table = spark.createDataFrame(list(enumerate(passages + later)), "doc_id long, text string")
    found = {r["doc_id"]: r for r in repeated_lines.remove_repeated_lines(table).collect()}
    for k in range(20):
        left = found[20 + k]["text"].split()
        own = sentence(300 + k, 5 + k).split(), sentence(400 + k, 33).split()
        assert found[k]["n_removed_lines"] == 0 and found[20 + k]["n_removed_lines"] == 1
        assert len(left) <= 5 + k + 33 + 25 and left[: 5 + k] == own[0] and left[-33:] == own[1]


def test_byte_pairs_match_the_tokenizers_library():
    definition = byte_pairs.read_definition()
    library = Tokenizer.from_str(definition)
    pairs = byte_pairs.BytePairs(definition)
    encoder = byte_pairs.Encoder(pairs)
    random.seed(5)
    for letters in ("ab", "theina ", "=-_", " \n\t", "éß漢🙂a1 ", "0123"):
        for n in (0, 1, 40, 6000):
            text = "".join(random.choice(letters) for _ in range(n)) + "<|endoftext|>" * (n == 40)
            ids = library.encode(text, add_special_tokens=False).ids
            packed = encoder.encode(text)
            assert list(array("I", packed)) == ids
            assert byte_pairs.decode(pairs, packed) == library.decode(ids, skip_special_tokens=False) == text


def test_encoding_round_trip(docs):
    found = {r["doc_id"]: r for r in byte_pairs.round_trip(docs, byte_pairs.read_definition()).collect()}
    assert found[5]["n_tokens"] == 0
    for row in docs.collect():
        assert found[row["doc_id"]]["decoded_sha256"] == hashlib.sha256((row["text"] or "").encode()).hexdigest()


def test_checked_ids_are_those_of_the_library(docs):
    definition = byte_pairs.read_definition()
    library = Tokenizer.from_str(definition)
    checked = {r["doc_id"]: r for r in byte_pairs.encode_and_check(docs, definition).collect()}
    decoded = {r["doc_id"]: r for r in byte_pairs.decode_tokens(byte_pairs.encode_texts(docs, definition), definition).collect()}
    for row in docs.collect():
        text, found = row["text"] or "", checked[row["doc_id"]]
        assert list(array("I", found["token_ids"])) == library.encode(text, add_special_tokens=False).ids
        assert decoded[row["doc_id"]]["text"] == text and decoded[row["doc_id"]]["token_ids"] == found["token_ids"]
        assert found["text_sha256"] == hashlib.sha256(text.encode()).hexdigest()


def test_main_text_leaves_out_everything_around_it(spark):
    # A made-up page.
    page = """<html><script>var t="</p>";</script><header>Site</header><nav><a href=x>Home</a></nav>
      <div class="cookie-notice">We use cookies, yes.</div><div id=main><h2>Title &eacute;</h2><p>One,  two;
      <b>three</b>. Four, five.<p>Short<br></div><div class=comments><p>I disagree, totally.</p></div><a>More</a><footer>End.</footer>"""
    pages = spark.createDataFrame([(1, page), (2, None), (3, ""), (4, "<p>broken <b")], "page_id long, html string")
    found = {r["page_id"]: r for r in main_text.extract_pages(pages.withColumn("text", F.lit("old"))).collect()}
    assert found[1]["text"] == "Title é\nOne, two; three. Four, five.\nShort"
    assert [found[k]["n_chars"] for k in (2, 3)] == [0, 0] and found[4]["text"].startswith("broken")


@pytest.mark.parametrize("region", ["article", "div"])
def test_main_text_keeps_short_lists_and_tables(region):
    # A made-up page.
    long = "A long sentence, with marks, that goes on; and on, until it ends. " * 8
    page = f"""<body><div><ul><li>Elsewhere</ul></div><{region}><h1>Title</h1><p>{long}<p>{long}<ul><li>Two eggs<li>Flour</ul>
      <table><tr><td>Oven<td>180</table><ul class=menu><li>Home</ul></{region}></body>"""
    assert main_text.main_text(page).split("\n") == ["Title", long.strip(), long.strip(), "Two eggs", "Flour", "Oven", "180"]


def shingle_set(text):
    words = (text or "").encode().lower().split()
    return frozenset(tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))) if words else frozenset()


def test_similar_documents_match_brute_force(spark):
    rows, number = [(0, None), (1, ""), (2, "two words"), (3, "TWO words")], 4
    for group in range(12):
        words = sentence(group, 80).split()
        for _ in range(6):
            random.seed(number)
            changed = [random.choice(WORDS) if random.random() < 0.03 else w for w in words]
            rows.append((number, " ".join(changed[random.randrange(12) :])))
            number += 1
    found = {r["doc_id"]: r for r in similar.find_similar(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    sets = {i: shingle_set(t) for i, t in rows}
    reach = {i: i for i in sets}
    for _ in range(len(rows)):
        before = dict(reach)
        for a in sets:
            for b in sets:
                if sets[a] and 4 * len(sets[a] & sets[b]) >= 3 * len(sets[a] | sets[b]):
                    reach[a] = min(reach[a], reach[b])
        if before == reach:
            break
    assert {i: r["component_id"] for i, r in found.items()} == reach
    assert {i: r["n_shingles"] for i, r in found.items()} == {i: len(s) for i, s in sets.items()}


def test_nearest_vectors_match_brute_force(spark):
    random_numbers = np.random.default_rng(3)
    vectors = random_numbers.normal(size=(400, 16)).astype(np.float32)
    vectors[50:80] = vectors[3]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)] + [(400, None, "x"), (401, [0.0] * 16, "x"), (402, [float("nan")] * 16, "x")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, rank string")
    found = nearest.search(table, "id % 20 = 0").toPandas()
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    hits = 0
    for query in range(0, 400, 20):
        score = np.round(unit @ unit[query], 9)
        score[query] = -9
        best = np.lexsort((np.arange(400), -score))[:5]
        own = found[found.query_id == query].sort_values("rank")
        assert len(own) == 5
        hits += len(set(own.vec_id) & set(best))
    assert hits >= 0.9 * 5 * 20 and set(found.query_id) == set(range(0, 400, 20))


def test_mix_follows_weights_and_fills_shortages(spark):
    rows = [(i, "w " * 10, "en" if i < 800 else "de" if i < 950 else None, f"s{i % 2}") for i in range(1000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    chosen = mixing.mix(table, {"lang": {"en": 0.5, "de": 0.5}}, ["lang", "source"], total=6000, max_epochs=1).toPandas()
    counts = chosen.groupby("lang").size()
    assert counts["de"] == 150 and abs(counts["en"] - 450) <= 2 and not chosen.lang.isna().any()
    twice = mixing.mix(table, {"lang": {"de": 1.0}}, ["lang", "source"], total=2250, max_epochs=2).toPandas()
    assert abs(len(twice) - 225) <= 2 and set(twice.doc_id) == set(range(800, 950)) and twice.epoch.max() == 1


def test_disguised_words_are_restored():
    words = ["idiot", "stupid", "window"] * 50 + WORDS * 50
    counts = np.zeros(toxicity.LETTERS**3)
    costs = toxicity.letter_costs(counts, [(w, 5.0) for w in words])
    for written, plain in {"1d10t": "idiot", "stuuupid": "stupid", "iddiot": "idiot", "stuupid": "stupid", "i d i o t": "idiot", "$tup!d": "stupid", "w1nd0w": "window"}.items():
        assert plain in toxicity.plain_words(written, costs)
    assert toxicity.plain_words("Garden,", costs) == ["garden"]


def test_readings_of_a_character_are_worked_out_once(monkeypatch):
    looked_up = []
    code = toxicity.letter_code
    monkeypatch.setattr(toxicity, "letter_code", lambda c: looked_up.append(c) or code(c))
    costs = toxicity.letter_costs(np.zeros(toxicity.LETTERS**3), [("pebble", 5.0), ("tree", 5.0)])
    toxicity.plain_words("pebble", costs)
    del looked_up[:]
    # Disguised spellings made up for this test; all their letters are known by now.
    assert [toxicity.plain_words(w, costs)[0] for w in ("pebble", "pebbbble", "PEBBLE!!!")] == ["pebble"] * 3
    assert len(looked_up) <= 4
    # Odd words: none at all, signs only, and letters without a code of their own.
    assert [toxicity.plain_words(w, costs) for w in ("", "!!!", "ßß")] == [[], [], ["ß", "ßß"]]


@pytest.mark.parametrize("job, label", [(quality.document_quality, "quality"), (toxicity.document_toxicity, "toxic")])
def test_held_out_accuracy(spark, data_root, job, label):
    folder = os.path.join(data_root, "sf0.01")
    scored = job(spark, folder).where("held_out").toPandas()
    labels = spark.read.parquet(f"{folder}/labels.parquet").toPandas()
    both = scored.merge(labels, on="doc_id")
    assert (both.predicted == both[label]).mean() > 0.85 and both.score.between(0, 1).all()


def test_domain_scores_prefer_the_target(spark):
    rows = [(i, sentence(i)) for i in range(30)] + [(i, "0123 4567 " * 30) for i in range(30, 60)] + [(60, None), (61, "")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = domain_scores.score_domain(table, table.where("doc_id < 20")).toPandas().set_index("doc_id")
    assert found.score[20:29].min() > found.score[30:59].max()
    assert found.score[60] == found.score[61] == 0 and np.isnan(found.target_loss[61])


def test_groups_are_linked_across_blocks(spark, monkeypatch):
    """Whichever block holds the only linked member, its group is found."""
    monkeypatch.setattr(similar, "BLOCK_SETS", 2)
    base = [f"w{k}" for k in range(60)]
    texts = [" ".join(base[:n]) for n in range(30, 45)] + [" ".join(f"v{k}" for k in range(40))]
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    groups = spark.createDataFrame([(k, len(t.split()) - 4, 0 if k < 14 else k) for k, t in enumerate(texts)], "id long, n long, group long")
    opened = spark.createDataFrame([(0, 14), (0, 15)], "group_a long, group_b long")
    links = {tuple(sorted(r)) for r in similar.links_between(docs, groups, opened).collect()}
    sets = [shingle_set(t) for t in texts]
    assert links and all(b == 14 and 4 * len(sets[a] & sets[b]) >= 3 * len(sets[a] | sets[b]) for a, b in links)


def test_neighbour_graph_settles_from_a_poor_start(spark, monkeypatch):
    """Neighbours are found however far the descent has to go, not only within the first blocks."""
    monkeypatch.setattr(nearest, "START_ROUNDS", 2)
    monkeypatch.setattr(nearest, "BLOCK_NODES", 30)
    vectors = np.random.default_rng(4).normal(size=(6000, 24))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    index = nearest.build_index(nearest.usable(table, "vec_id", "embedding"), 5)
    edges = index.edges.toPandas().groupby("node").near.apply(set)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    score = unit[::60] @ unit.T
    score[np.arange(100), np.arange(0, 6000, 60)] = -9
    best = np.argsort(-score, axis=1)[:, :5]
    assert sum(len(edges[60 * k] & set(b)) for k, b in enumerate(best)) >= 0.9 * 500


def test_documents_stay_without_a_quality_model(spark, docs, scratch):
    docs.where("doc_id < 4").select("doc_id", F.lit(1).alias("quality")).write.parquet(f"{scratch}/labels.parquet")
    assert corpus_pipeline.keep_good_texts(spark, docs, scratch).count() == docs.count()
