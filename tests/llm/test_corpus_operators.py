"""Corpus operators on small made-up tables, against brute force, round trips and held-out labels."""

import hashlib
import math
import os
import random
import re
import uuid

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from quotelake.llm import (archives, chunk_recipes, components, isolation_forest, language, lsh_forest, mixing, packing,
                           queries, shuffling, url_screen, weak_labels)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, kept string, part int"
WORDS = {"en": "the of and with river stone walks green house paper morning light water under", "de": "der und nicht ein haus wasser grün stein morgen licht unter papier geht fluss"}


def sentence(rng, lang, n):
    return " ".join(rng.choice(WORDS[lang].split()) + rng.choice(["", "s", "er", "ly", "ten"]) for _ in range(n)) + "."


@pytest.fixture(scope="module")
def rows():
    """Invented documents: plain ones, copies, near copies, and odd rows."""
    rng = random.Random(5)
    texts = [(sentence(rng, lang, rng.randint(30, 90)), lang) for lang in ("en", "de") for _ in range(60)]
    near = []
    for text, lang in texts[:8]:
        words = text.split()
        words[len(words) // 2] = "changed"
        near.append((" ".join(words), lang))
    odd = [(None, None), ("", "en"), (" \t\n", "en"), ("word", None), ("12 34", "en"), (texts[0][0].replace(" ", "\n"), "en"),
           ("€% " * 40_000, "de"), (texts[3][0], "en"), (texts[3][0], "en")]
    made = [(i, text, lang, "big" if i % 3 else None, 1, "x", "y", 0) for i, (text, lang) in enumerate(texts + near + odd)]
    return made + [made[5], (None, "no id here", "en", "small", None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def shingles(text, width):
    words = re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + width]) for i in range(max(len(words) - width + 1, 1))} if words else set()


def test_near_duplicates_equal_brute_force(docs, rows, nothing):
    sets = [(row[0], shingles(row[1], 2)) for row in rows if row[0] is not None]
    root = {doc_id: doc_id for doc_id, _ in sets}
    for _ in rows:
        before = dict(root)
        for a, x in sets:
            for b, y in sets:
                if x and y and 100 * len(x & y) >= 80 * len(x | y):
                    root[a] = root[b] = min(root[a], root[b])
        if root == before:
            break
    got = lsh_forest.near_duplicates(docs, shingle_words=2).collect()
    assert len(got) == len(rows)
    for row in got:
        assert row["component_id"] == (None if row["doc_id"] is None else root[row["doc_id"]])
        assert row["kept"] == (row["doc_id"] is None or row["doc_id"] == root[row["doc_id"]])
    assert lsh_forest.near_duplicates(nothing).count() == 0


def test_near_duplicates_in_a_crowded_region(spark):
    """Made-up edits of one template: more documents share their signatures' beginnings than a region compares at once."""
    rng = random.Random(21)
    template, sets = [f"w{i}" for i in range(120)], []
    for number in range(3 * lsh_forest.CROWDED):
        words = list(template)
        for at in range(rng.randint(0, 12)) if number % 3 else range(number % 60, number % 60 + 9):
            words[rng.randrange(120) if number % 3 else at] = f"x{rng.randint(0, 30)}"
        sets.append((number, " ".join(words), set(zip(words, words[1:]))))
    root = list(range(len(sets)))
    links = [(a, b) for a, _, x in sets for b, _, y in sets[:a] if 100 * len(x & y) >= 80 * len(x | y)]
    for _ in range(len(sets)):
        before = list(root)
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
        if root == before:
            break
    docs = spark.createDataFrame([row[:2] for row in sets], "doc_id long, text string")
    got = {row["doc_id"]: row["component_id"] for row in lsh_forest.near_duplicates(docs, shingle_words=2).collect()}
    # A document with a single link, just similar enough, may miss it among hundreds that are nearly so.
    linked = [sum(number in link for link in links) for number in range(len(sets))]
    missed = [number for number, own in enumerate(root) if got[number] != own]
    assert len(missed) <= len(sets) // 100 and all(linked[number] == 1 and got[number] == number for number in missed)
    assert 1 < len(set(root)) < len(sets) / 2


def test_similar_documents_far_apart_in_a_region_meet():
    """Of 300 groups that share a whole prefix, the similar ones are connected, wherever they lie and however many they are."""
    rng = np.random.default_rng(8)
    bits = rng.integers(0, 1 << 63, (300, 2))
    alike = [0, *range(100, 140), 299]
    bits[alike] = bits[0] ^ (1 << np.arange(len(alike)))[:, None]
    same = np.zeros(300, np.int64)
    region = pa.record_batch([same.astype(np.int32), same, same, *map(np.ascontiguousarray, bits.T), np.arange(300), np.arange(300)],
                             ["tree", "high", "low", "bits_a", "bits_b", "node", "root"])
    pairs = [pair for batch in lsh_forest._to_other_groups(26)([region]) for pair in zip(*batch.to_pydict().values())]
    met = {0}
    for _ in pairs:
        met |= {group for pair in pairs if met & set(pair) for group in pair}
    assert met == set(alike)
    assert len(pairs) < len(alike)


def test_links_between_groups_in_several_blocks(spark, monkeypatch):
    """Made-up edits of one template, compared in blocks that hold a few documents each."""
    monkeypatch.setattr(lsh_forest, "BLOCK", 500)
    texts = [[f"w{i}" if i >= 4 * number or i < 4 * number - 40 else f"x{i}" for i in range(120)] for number in range(40)]
    sets = [set(zip(words, words[1:])) for words in texts]
    links = {(a, b) for a, x in enumerate(sets) for b, y in enumerate(sets) if a > b and 100 * len(x & y) >= 80 * len(x | y)}
    docs = spark.createDataFrame([(number, " ".join(words)) for number, words in enumerate(texts)], "doc_id long, text string")
    grouped = spark.createDataFrame([(number, 119, number) for number in range(40)], "node long, n_shingles long, root long")
    near = spark.createDataFrame([(number, number - 1) for number in range(1, 40)], "node long, hub long")
    found = {(max(row), min(row)) for row in lsh_forest._links_between_groups(docs, grouped, near, 2, 80).collect()}
    assert found <= links
    root = {row["node"]: row["root"] for row in components.components(spark.createDataFrame(list(links), "a long, b long")).collect()}
    assert {row["node"]: row["root"] for row in components.components(spark.createDataFrame(list(found), "a long, b long")).collect()} == root


def test_similar_signatures_share_a_whole_prefix_in_some_order():
    """Crowded regions are divided down to whole prefixes, so these must find the pairs of a table of any size."""
    rng = np.random.default_rng(4)
    one = rng.integers(0, 1 << 16, (20_000, lsh_forest.POSITIONS), dtype=np.uint16)
    other = np.where(rng.random(one.shape) < 0.8, one, ~one)
    met = np.zeros(len(one), bool)
    batches = [[pa.record_batch([pa.array(range(len(rows))), pa.array([row.tobytes() for row in rows])], ["node", "signature"])]
               for rows in (one, other)]
    for a, b in zip(*map(lsh_forest._sorted_keys, batches)):
        met |= (a["high"].to_numpy() == b["high"].to_numpy()) & (a["low"].to_numpy() == b["low"].to_numpy())
    assert (~met).sum() <= 2


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(90, 80), (80, 80)], "a long, b long")
    got = {row["node"]: row["root"] for row in components.components(links).collect()}
    assert got == {i: 0 for i in range(1, 41)} | {90: 80}


def test_exact_duplicates_equal_brute_force(docs, rows, nothing):
    groups = {}
    for row in rows:
        key = re.sub("[\x20\x09-\x0D]", "", row[1] or "")
        groups.setdefault(key, []).append((-len(row[1] or ""), row[0] is None, row[0]))
    want = {hashlib.sha256(key.encode()).hexdigest(): (min(group)[2], len(group)) for key, group in groups.items()}
    got = chunk_recipes.exact_duplicates(docs).collect()
    assert len(got) == len(rows)
    assert all((row["keep_id"], row["group_size"]) == want[row["text_sha256"]] for row in got)
    left = chunk_recipes.without_copies(docs)
    assert left.columns == docs.columns and left.count() == len(groups)
    assert chunk_recipes.exact_duplicates(nothing).count() == 0


def test_long_texts_that_share_chunks(spark):
    """Invented long texts: one order of passages, other orders, one letter changed, other white space."""
    rng = random.Random(8)
    a, b, c = (" ".join(sentence(rng, "en", 40) for _ in range(120)) for _ in range(3))
    texts = [a + b + c, b + a + c, a + b, a + b + c, (a + b + c).replace(" ", "\n "), a + b + c[:-2] + "X.", a + a + b, a + b]
    docs = spark.createDataFrame([(i, text, i, str(i)) for i, text in enumerate(texts)], "doc_id long, text string, _id long, digest string")
    got = {row["doc_id"]: row for row in chunk_recipes.exact_duplicates(docs).collect()}
    assert [got[i]["keep_id"] for i in range(8)] == [4, 1, 2, 4, 4, 5, 6, 2]
    assert min(row["n_chunks"] for row in got.values()) > 5
    numbers = {row["doc_id"]: row["recipe"] for row in chunk_recipes.recipes(docs).collect()}
    assert len(set(numbers[0]) & set(numbers[1])) > len(numbers[0]) / 2 and numbers[0] == numbers[4] != numbers[5]
    left = chunk_recipes.without_copies(docs)
    assert left.columns == docs.columns and sorted((r["_id"], r["digest"]) for r in left.collect()) == [(i, str(i)) for i in (1, 2, 4, 5, 6)]


def test_only_listed_documents_are_moved_to_drop_copies(spark):
    """Even if the list of copies is too long to be sent to every task, all other documents stay in their partition."""
    docs = spark.range(0, 400, 1, 4).selectExpr("id AS doc_id", "concat('text ', if(id = 8, 7, id)) AS text", "spark_partition_id() AS part")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        left = chunk_recipes.without_copies(docs).withColumn("now", F.spark_partition_id()).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert sorted(row["doc_id"] for row in left) == [i for i in range(400) if i != 8]
    assert sum(row["now"] != row["part"] for row in left) <= 4


def test_chunk_cuts_follow_the_content():
    data = random.Random(1).randbytes(200_000)
    ends = chunk_recipes.cuts(data)
    moved = chunk_recipes.cuts(b"some bytes in front" + data)
    assert ends[-1] == len(data) and ends == sorted(set(ends))
    assert len({end + 19 for end in ends} & set(moved)) > 0.8 * len(ends)
    assert max(np.diff(chunk_recipes.cuts(b"a" * 300_000))) <= chunk_recipes.MOST


def test_languages_of_unseen_documents(docs, nothing):
    seen = language.learn_dictionaries(docs.where("doc_id % 2 = 0"))
    found = language.identify_languages(docs, seen).where("doc_id % 2 = 1 AND doc_id < 128").collect()
    assert sum(row["lang"] == row["lang_pred"] for row in found) >= 0.95 * len(found)
    assert {row["lang_pred"] for row in language.identify_languages(docs.where("text IS NULL OR text = '' OR text = '12 34'"), seen).collect()} == {"und"}
    assert language.learn_dictionaries(nothing) == {}
    assert language.identify_languages(docs, {}).where("NOT rejected").count() == 0


def test_scarce_languages_leave_the_others_whole(spark, docs):
    """One label is mistyped on a short text, one has an empty text, and one language has a single longer text."""
    rng = random.Random(3)
    finnish = "ja talo vesi kivi aamu joki vihreä kävelee paperi valo alla yö metsä lumi".split()
    one, other = (" ".join(rng.choice(finnish) + rng.choice(["", "ssa", "lla", "n"]) for _ in range(300)) for _ in range(2))
    few = spark.createDataFrame([("the river", "En"), ("", "xx"), (one, "fi")], "text string, lang string")
    common = docs.where("doc_id % 2 = 0 AND doc_id < 120").select("text", "lang")
    more = common.union(common.selectExpr("reverse(text)", "lang"))
    seen = language.learn_dictionaries(more.union(few))
    assert {lang: seen[lang] for lang in ("de", "en")} == language.learn_dictionaries(more)
    found = language.identify_languages(docs, seen).where("doc_id % 2 = 1 AND doc_id < 120").collect()
    assert sum(row["lang"] == row["lang_pred"] and not row["rejected"] for row in found) >= 0.95 * len(found)
    assert language.identify(other, seen)[0] == "fi"


def test_rule_statistics_and_forest(spark, docs, nothing):
    labels = spark.createDataFrame([(i, 1) for i in range(0, 110, 2)], "doc_id long, quality int")
    got = {row["doc_id"]: row for row in isolation_forest.filter_by_rules(docs, labels).collect()}
    assert sum(got[i]["kept"] for i in range(120)) >= 110
    symbols = got[134]
    assert (symbols["n_words"], symbols["word_chars"], symbols["n_symbols"], symbols["n_repeat_words"]) == (40_000, 80_000, 40_000, 40_000)
    assert symbols["base_failed"] and not symbols["kept"]
    assert got[128]["n_words"] == 0 and got[128]["base_failed"]
    assert isolation_forest.filter_by_rules(nothing, labels).count() == 0
    assert isolation_forest.filter_by_rules(docs, labels.limit(0)).where("kept = base_failed").count() == 0


def test_every_token_is_packed_once(docs, rows, nothing):
    path = os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER)
    tokenizer = packing.Tokenizer.from_file(path)
    pieces = packing.pack_documents(docs.where("doc_id <> 5"), path).toPandas()
    for row in rows:
        if row[0] not in (None, 5):
            own = pieces[pieces.doc_id == row[0]].sort_values("start")
            want = np.array(tokenizer.encode(row[1] or "", add_special_tokens=False).ids + [0], "<u4")
            assert b"".join(own.ids) == want.tobytes() and set(own.doc_tokens) == {len(want)}
    filled = pieces.groupby("sequence_id").agg(length=("length", "sum"), window=("window", "first"))
    assert (filled.length == filled.window).all() and filled.window.max() == 1024
    for _, group in pieces.sort_values("offset").groupby("sequence_id"):
        assert group.offset.tolist() == [0, *np.cumsum(group.length)[:-1]]
    assert packing.pack_documents(nothing, path).count() == 0


@pytest.mark.parametrize("text", ["a  b", "a\n\n b", "a\x1c b", "x   \n  y", "  ", "　é 　 b <|endoftext|> ok", "don't  'll\t\tz", "a" * 3000,
                                  pytest.param(" " * 2_000_000 + "word", id="very long white space")])
def test_token_ids_equal_the_tokenizer(text):
    path = os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER)
    want = packing.Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert packing.encode(text, packing.load_encoder(path)).tolist() == [*want, 0]


@pytest.mark.parametrize("total", [1, 2, 3, 17, 1000])
def test_the_permutation_hits_every_place(spark, total):
    places = spark.range(total).select(shuffling.permuted(F.col("id"), F.lit(total), 3)).collect()
    assert sorted(row[0] for row in places) == list(range(total))


def test_shards_are_even_and_reproducible(docs, rows, nothing):
    def placed(df):
        return sorted(tuple(row) for row in shuffling.assign_shards(df, ["doc_id", "text"], 7).select("shard", "slot", "doc_id").fillna(-1).collect())
    got = placed(docs)
    assert got == placed(docs.repartition(5))
    for shard in range(7):
        slots = [slot for s, slot, _ in got if s == shard]
        assert slots == list(range(len(slots))) and len(slots) in (len(rows) // 7, len(rows) // 7 + 1)
    assert shuffling.assign_shards(nothing, ["doc_id"], 7).count() == 0


def test_mixing_reaches_the_target_shares(spark, nothing):
    docs = spark.range(6000).selectExpr("id AS doc_id", "repeat('x', 50) AS text", "CASE WHEN id % 6 = 0 THEN 'a' WHEN id % 6 < 5 THEN 'b' END AS source")
    got = mixing.mix_sources(docs, {"a": 2, "b": 1, "absent": 5}, rest=1, epochs=2).toPandas()
    shares = got.source.fillna("rest").value_counts(normalize=True)
    assert abs(shares["a"] - 0.5) < 0.03 and abs(shares["b"] - 0.25) < 0.03 and abs(len(got) - 12_000) < 400
    counts = got[got.source == "a"].doc_id.value_counts().reindex(range(0, 6000, 6), fill_value=0)
    assert abs((counts == 6).mean() - math.exp(-6) * 6 ** 6 / 720) < 0.04 and abs(counts.var() - 6) < 1
    assert got.doc_id.tolist() == mixing.mix_sources(docs.repartition(3), {"a": 2, "b": 1, "absent": 5}, rest=1, epochs=2).toPandas().doc_id.tolist()
    assert mixing.mix_sources(nothing, {"a": 1}).count() == 0
    named = docs.selectExpr("*", *[f"'own' AS {name}" for name in ("group", "hash", "count", "block", "task", "doc", "place")])
    assert mixing.mix_sources(named).columns == [*named.columns, "copy"]


def test_mixing_weighs_every_source_by_its_size(spark):
    """One source of any name has nine times the text of each other; another has no name."""
    docs = spark.range(6500).selectExpr("id AS doc_id", "repeat('x', 50) AS text",
                                        "CASE WHEN id < 4500 THEN 'hot' WHEN id < 5000 THEN 'src0' WHEN id < 5500 THEN 'b' WHEN id < 6000 THEN 'c' END AS source")
    got = mixing.mix_sources(docs, epochs=queries.EPOCHS).toPandas()
    shares = got.source.fillna("none").value_counts(normalize=True)
    assert abs(shares["hot"] - 3 / 7) < 0.03 and all(abs(shares[name] - 1 / 7) < 0.02 for name in ("src0", "b", "c", "none"))
    assert mixing.mix_sources(docs.where("doc_id >= 4500"), epochs=queries.EPOCHS).select("doc_id").distinct().count() > 0.96 * 2000


def test_copies_of_a_document_lie_far_apart(spark):
    docs = spark.range(3000).selectExpr("id AS doc_id", "repeat('x', 50) AS text", "'a' AS source")
    got = mixing.mix_sources(docs, epochs=queries.EPOCHS).toPandas()
    places = got.reset_index().groupby("doc_id")["index"]
    few = places.size().between(2, mixing.PASSES)
    assert places.agg(lambda at: at.sort_values().diff().min())[few].median() > len(got) / 20
    assert (places.max() - places.min())[few].median() > len(got) / 3


def test_classifier_learns_from_rules_alone(spark, docs, nothing):
    junk = docs.where("doc_id < 40").selectExpr("doc_id + 1000 AS doc_id", "replace(text, ' ', '&&& #') AS text")
    got = weak_labels.classify_quality(docs.where("doc_id < 120").select("doc_id", "text").union(junk)).toPandas()
    assert got[got.doc_id < 1000].kept.mean() > 0.95 and got[got.doc_id >= 1000].kept.mean() < 0.1
    assert weak_labels.classify_quality(docs).count() == docs.count()
    repeated = docs.union(docs.where("doc_id = 3")).union(docs.where("doc_id = 3"))
    assert weak_labels.classify_quality(repeated).count() == repeated.count()
    assert weak_labels.classify_quality(nothing).count() == 0


def test_one_glaring_fault_outweighs_rules_that_see_none(spark):
    """Held against labels that the classifier never reads; all texts are made up for the test."""
    draw = random.Random(5)
    words = ["river", "stone", "market", "letter", "garden", "winter", "signal", "bridge", "copper", "candle"]

    def prose(n: int) -> list[str]:
        return [draw.choice(words) + ("." if at % 9 == 8 else "") for at in range(n)]

    good = [" ".join(prose(draw.randint(60, 200))) for _ in range(400)] + [" ".join(prose(8)) for _ in range(10)]
    bad = [" ".join(word + draw.choice(["###", "&&&", "%%%"]) for word in prose(120)) for _ in range(30)]
    bad += [" | ".join(prose(120)) for _ in range(20)] + [" ".join(prose(30) + ["copper"] * 90) for _ in range(20)]
    docs = spark.createDataFrame(list(enumerate(good + bad)), "doc_id long, text string")
    got = weak_labels.classify_quality(docs).toPandas().set_index("doc_id").kept
    assert got.loc[:len(good) - 1].mean() >= 0.98
    assert got.loc[len(good):].mean() <= 0.05


def test_urls_are_judged_by_rules_then_by_the_list(spark):
    urls = {"https://WWW.Example.com/en/1?x#y": "www.example.com/en/ allow", "http://a.example.com/en/": "example.com/en/ block",
            "http://b.net/es/x": "net/es/ block", "http://b.net/de/x": " allow", "http://bad.org/p/?utm_source=z": " block",
            "http://bad.org/p?q=1": " allow", "http://notexample.com/en": "com/ allow", "http://com": " allow", "no scheme": " allow", None: " allow"}
    rules = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block"}
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    listed = spark.createDataFrame([("https://bad.org/p#top",), (None,)], "url string")
    got = {row["page_id"]: f"{row['rule'] or ''} {row['verdict']}" for row in url_screen.screen_urls(pages, listed, rules).collect()}
    assert list(map(got.get, range(len(urls)))) == list(urls.values())
    assert url_screen.screen_urls(pages.limit(0), listed.limit(0), {}).count() == 0


def test_archives_round_trip(spark, scratch):
    pages = [(i, f"http://h/{i}", html) for i, html in enumerate(["<p>ä</p>", "b" * 5000, None, "", "<p>ä</p>", "b" * 5000, "<p>ä</p>", "\r\n\r\nx"])]
    pages += [pages[3], (None, None, "alone")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    root = f"{scratch}/{uuid.uuid4().hex}"
    archives.write_archives(df, root, roll_bytes=600)
    got = archives.read_archives(spark, root).collect()
    assert len(got) == len(pages)
    last = {}
    for page_id, _, html in pages:
        last[html or ""] = max(last.get(html or "", -1), -1 if page_id is None else page_id)
    source = {page_id: html or "" for page_id, _, html in pages}
    for row in got:
        html = source[row["page_id"]]
        revisit = row["page_id"] is not None and row["page_id"] < last[html]
        assert (row["record_type"], row["refers_to"]) == (("revisit", last[html]) if revisit else ("response", None))
        assert row["payload_bytes"] == len(html.encode()) and row["payload_digest"] == archives.payload_digest(html.encode())
        assert revisit or row["html"] == html
    archives.write_archives(df.limit(0), f"{root}-none")
    assert archives.read_archives(spark, f"{root}-none").count() == 0


def test_pipeline_stages_keep_columns_and_good_documents(spark, docs):
    docs = docs.withColumns({"copy": F.lit("own"), "_rate": F.lit("own")})
    for name, stage in corpus_pipeline.STAGES:
        after = stage(spark, docs, "").cache()
        if name != "packing":
            assert after.columns == docs.columns
            assert after.where("score <> 'x' OR kept <> 'y' OR copy <> 'own' OR _rate <> 'own'").count() == 0
        if name == "near copies":
            assert after.where("doc_id < 120").count() == 120
        docs = after
    assert docs.count() > 0


def test_pipeline_stages_take_an_empty_table(spark, nothing):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, nothing, "").count() == 0
