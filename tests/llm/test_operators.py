"""Training-data operators on small tables with odd rows, against brute force or exact round trips.

All texts are made up for the tests.
"""

import hashlib
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from tests.test_plan_shape import plan_of
from tidewater.llm import embeddings, grammar, mixing, packing, repeats, simhash, sketches, toxicity, url_filter, warc
from tidewater.llm.tokens import WordIds, default_tokenizer, encode

RNG = np.random.default_rng(4)
WORDS = ["stone", "river", "Élan", "straße", "blue", "it's", "7", "don't.", "ночь", "fin,"]
LONG = " ".join(RNG.choice(WORDS, 6000))
TEXTS = [None, "", "  \n", "one", "one", LONG, LONG[:9000] + " changed " + LONG[9000:], "A b c D e f g", "a B c d e f g", "x\x1cy <|endoftext|> İ. Σς."]
SCHEMA = "doc_id long, text string, lang string, source string, document string, slot int, fp string"


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts, with extra columns whose names the operators use themselves."""
    rows = [(7 * i, t, None if i % 3 else "en", f"s{i % 2}", "extra", i, "fp") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def texts_by_id():
    return {7 * i: t or "" for i, t in enumerate(TEXTS)}


def test_words_encode_as_whole_texts():
    tokenizer = Tokenizer.from_file(default_tokenizer())
    words = WordIds(default_tokenizer(), 5)
    for text in [*TEXTS, "é ́a ﬁ ½ ²a ..., a.b,", "日本語。 🙂ok a b c", "It'll 'S we've"]:
        want = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(encode(words, text), "<u4").tolist() == want
    assert len(words) <= 5


def test_packing_keeps_every_token_within_all_capacities(docs, empty):
    capacity = packing.Capacity(tokens=64, documents=3, attention=64**2, score="dot")
    rows = packing.pack(docs, default_tokenizer(), capacity=capacity, group_size=50).toPandas()
    words = WordIds(default_tokenizer(), 10**6)
    for doc_id, text in texts_by_id().items():
        ids = encode(words, text) + b"\1\0\0\0"
        own = rows[rows.doc_id == doc_id].sort_values("piece")
        assert own.length.sum() == len(ids) // 4
        assert own.ids_crc32.tolist() == [zlib.crc32(ids[4 * s : 4 * (s + n)]) for s, n in zip(own.start, own.length)]
    for _, own in rows.sort_values("offset").groupby("sequence_id"):
        assert own.length.sum() <= 64 and len(own) <= 3 and (own.length**2).sum() <= 64**2
        assert own.offset.tolist() == (own.length.cumsum() - own.length).tolist()
    assert packing.pack(empty, default_tokenizer()).count() == 0


def test_best_fit_fills_sequences():
    lengths = np.array([60, 50, 40, 30, 24, 14, 4, 34])
    sequence, _ = packing.best_fit(lengths, packing.Capacity(tokens=64))
    assert len(set(sequence)) == 4 and np.bincount(sequence, lengths).max() <= 64


def test_short_documents_share_a_sequence_up_to_a_limit(spark):
    from corpus_pipeline import pack_sequences

    rows = pack_sequences(spark, spark.range(100).selectExpr("id AS doc_id", "'short' AS text"), "").toPandas()
    assert len(rows) == 100 and rows.groupby("sequence_id").size().max() == 32


def test_grammar_round_trip_and_random_access():
    ids = np.tile(RNG.integers(0, 40, 500), 30).astype(np.int64)
    symbols, rules, spans = grammar.compress(ids, 1 << 20, min_count=4)
    assert len(symbols) + 2 * len(rules) < len(ids) / 4
    assert (grammar.expand(symbols, 1 << 20, rules, spans) == ids).all()
    raw = lambda a: a.astype("<u4").tobytes()
    row = {"lengths": np.array([1, 0, 7000, 7999]), "base": 1 << 20, "symbols": raw(symbols), "rules": raw(rules), "spans": raw(spans)}
    bounds = np.cumsum([0, 1, 0, 7000, 7999])
    for k in (0, 2, 3):
        assert grammar.read_document(row, k).tolist() == ids[bounds[k] : bounds[k + 1]].tolist()
    same = np.zeros(101, np.int64)
    assert (grammar.expand(*(lambda s, r, n: (s, 1 << 20, r, n))(*grammar.compress(same, 1 << 20, 2))) == same).all()


def test_grammar_goes_on_while_a_round_saves_a_few_per_cent():
    ids = RNG.integers(10, 1 << 19, 100_000)
    for at in range(0, len(ids), 100):
        ids[at : at + 4] = [1, 2, 3, 4]
    symbols, rules, spans = grammar.compress(ids, 1 << 20)
    assert len(symbols) == len(ids) - 3 * 1000 and (grammar.expand(symbols, 1 << 20, rules, spans) == ids).all()


def test_stored_ids_follow_document_order(spark, docs, tmp_path):
    grammar.write_ids(docs, str(tmp_path / "ids"), default_tokenizer(), shard_ids=100)
    rows = grammar.read_ids(spark, str(tmp_path / "ids")).orderBy("doc_id").collect()
    words, start = WordIds(default_tokenizer(), 10**6), 0
    for row, (doc_id, text) in zip(rows, texts_by_id().items(), strict=True):
        ids = encode(words, text) + b"\2\0\0\0"
        assert (row.doc_id, row.start, row.n_tokens, row.ids_crc32) == (doc_id, start, len(ids) // 4, zlib.crc32(ids))
        start += row.n_tokens


def test_simhash_groups_by_reachable_fingerprints(docs, empty):
    def reference(text):
        words = text.encode().lower().split()
        shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {d: reference(t) for d, t in texts_by_id().items()}
    got = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    assert {d: int(r.fingerprint, 16) for d, r in got.items()} == prints
    group = {d: min(e for e in prints if (prints[d] ^ prints[e]).bit_count() <= 4) for d in prints}
    assert {d: r.component_id for d, r in got.items()} == group
    kept = simhash.keep_one(docs.union(docs))
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == sorted(set(group.values()))
    assert simhash.near_duplicates(empty).count() == 0


def test_one_row_stays_of_each_group_whatever_its_id(spark):
    texts = ["red stone by the river", "blue stone by the sea", "two birds in a tree", "nine boats on a lake"]
    rows = [(None, texts[0]), (None, texts[1]), (None, texts[1]), (5, texts[2]), (5, texts[3]), (6, texts[2]), (None, texts[3]), (4, None), (3, "")]
    kept = simhash.keep_one(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {tuple(r) for r in kept} == {(None, texts[0]), (None, texts[1]), (5, texts[2]), (5, texts[3]), (3, "")} and len(kept) == 5


def test_fingerprints_in_a_chain_share_a_group(spark):
    prints = [0b0, 0b1111, 0b11111111, (1 << 63) | 0b1111, 0xFFFF_0000_0000_0000]
    table = spark.createDataFrame([(p - (1 << 64) if p >> 63 else p,) for p in prints], "fp long")
    for tile_size in (1, 4096):
        links = simhash.links(table, 4, tile_size).collect()
        assert {frozenset((r.a, r.b)) for r in links}
        from tidewater.llm.groups import components

        groups = Counter(r.component for r in components(simhash.links(table, 4, tile_size)).collect())
        assert sorted(groups.values()) == [4]


@pytest.mark.parametrize("length", [24, 60])
def test_repeated_bytes_as_by_brute_force(spark, length):
    shared = "".join(RNG.choice(list("abcdefg é"), 90))
    noise = lambda n: "".join(RNG.choice(list("hijklmnop"), n))
    texts = [noise(80) + shared + noise(9), shared[10:], "é" * 70, "ab" * 60, noise(200), None, "", shared[:length], noise(30) + shared[5:70] + shared[:65]]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    raw = [(t or "").encode() for t in texts]
    seen = Counter(r[i : i + length] for r in raw for i in range(len(r) - length + 1))
    want = {}
    for k, r in enumerate(raw):
        keep = np.ones(len(r), bool)
        for i in range(len(r) - length + 1):
            if seen[r[i : i + length]] > 1:
                keep[i : i + length] = False
        want[k] = np.frombuffer(r, np.uint8)[keep].tobytes()
    got = {r.document.doc_id: bytes(r.kept) for r in repeats.remove_repeats(table, length).collect()}
    assert got == want
    assert repeats.remove_repeats(table.where("doc_id < 0"), length).count() == 0


def test_key_ranges_of_the_repeat_search_are_equally_full():
    data = np.random.default_rng(8).integers(97, 123, 1 << 18).astype(np.uint8)
    start, strings, anchor, whole = repeats.stretches(data, np.ones(len(data) - 399, bool), 400, 250)
    rows = repeats._runs(0, [(np.zeros(len(start), np.int64), start, strings, anchor, whole)], 8, False)
    keys = [len(shared) for shared in rows["shared"][1:]]
    assert len(keys) == 8 and max(keys) < 1.5 * sum(keys) / 8


def test_planted_passages_go_if_they_are_long_enough(spark):
    """Passages of over 50 words, each in two documents of its own: those of 400 bytes or more go, all of the rest stays."""
    words = lambda n: " ".join("".join(RNG.choice(list("abcdefghijklmnop"), RNG.integers(2, 12))) for _ in range(n))
    passages = [words(int(RNG.integers(51, 90))) for _ in range(60)]
    texts = [f"{words(20)} | {p} | {words(30)}" for p in passages for _ in range(2)]
    rows = repeats.deduplicated_spans(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    sizes = [len(p) + 6 for p in passages]  # with the marks around it
    assert min(sizes) < 400 < max(sizes)
    for r in rows:
        size = sizes[r.doc_id // 2]
        # A letter beside the passage can be the same by chance.
        assert (r.n_removed == 0) if size < 398 else size <= r.n_removed <= size + 6 if size >= 400 else True
        assert len(r.text) == r.n_bytes - r.n_removed


def test_repeats_across_rows_of_one_id(spark, docs):
    done = repeats.without_repeats(docs.union(docs), 40)
    assert done.columns == docs.columns
    assert {r.text for r in done.collect()} == {t for t in TEXTS if not t or len(t.encode()) < 40}


def test_repeats_among_many_rows_with_repeated_and_null_ids(spark):
    noise = lambda n: "".join(RNG.choice(list("hijklmnop"), n))
    shared = [noise(50) for _ in range(20)]
    texts = [noise(30) + shared[i % 20] + noise(i % 7) for i in range(300)]
    rows = [(None if i % 5 == 0 else i // 2, t) for i, t in enumerate(texts)]
    seen = Counter(t[i : i + 40] for t in texts for i in range(len(t) - 39))
    want = []
    for doc_id, t in rows:
        gone = {j for i in range(len(t) - 39) if seen[t[i : i + 40]] > 1 for j in range(i, i + 40)}
        want.append((doc_id or -1, "".join(c for j, c in enumerate(t) if j not in gone)))
    table = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    got = [(r.document.doc_id or -1, bytes(r.kept).decode()) for r in repeats.remove_repeats(table, 40).collect()]
    assert sorted(got) == sorted(want)


def test_passages_count_by_words(spark):
    from corpus_pipeline import remove_repeated_passages

    short, long_ = [" ".join(f"{chr(97 + i % 26)}{'' if i % 3 else i}{tail}" for i in range(n)) for n, tail in ((51, ""), (50, "longer"))]
    signs = "".join(chr(0x4E00 + 7 * i) for i in range(60))
    texts = [f"One {short}\ntwo é", f"three  {short.replace(' ', '  ')}", f"four {long_} five", f"six {long_} seven", f"eight{signs}nine {short}\n", f"ten {signs}", signs, None, " \n"]
    want = ["One two é", "three  ", "four " + long_ + " five", "six " + long_ + " seven", "eightnine ", "ten ", None, " \n"]
    table = spark.createDataFrame([(i, t, len(t or "")) for i, t in enumerate(texts)], "doc_id long, text string, n_chars int")
    for docs in (table, table.withColumn("doc_id", (table.doc_id / 2).cast("long"))):
        got = remove_repeated_passages(spark, docs, "").collect()
        assert sorted(str(r.text) for r in got) == sorted(map(str, want))
        assert all(r.n_chars == len(r.text or "") for r in got)


def test_archives_keep_each_payload_once(spark, tmp_path):
    page = "<p>" + "é\r\n\r\nWARC/1.1\r\n" * 20
    rows = [(5, "http://a/x y\r\n", page), (3, None, page), (9, "http://b", page), (1, "u", "short"), (2, "u", "short"), (4, "u", None)]
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), str(tmp_path / "w"), records_per_file=2)
    got = {r.page_id: r for r in warc.read_archives(spark, str(tmp_path / "w")).collect()}
    for page_id, _, html in rows:
        payload = (html or "").encode()
        r = got[page_id]
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        again = page_id in (5, 9)
        assert (r.record_type, r.refers_to, bytes(r.payload)) == (("revisit", 3, b"") if again else ("response", None, payload))


def test_vectors_link_as_by_brute_force(spark):
    base = RNG.normal(size=(12, 8))
    vectors = [(b + RNG.normal(size=8) * s).tolist() for b in base for s in (0, 0.1, 0.2, 0.3)]
    odd = [None, [], [0.0] * 8, [float("nan")] * 8, [None] * 8, [1.0, 2.0]]
    rows = [(i, v, i % 2) for i, v in enumerate(vectors)] + [(100 + i, v, 0) for i, v in enumerate(odd)]
    rows += [(200, vectors[0], 0), (201, vectors[0], None)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    good = {i: (np.array(v) / np.linalg.norm(v), l) for i, v, l in rows if l is not None and (i < 100 or i == 200)}
    linked = {i: {j for j, (w, m) in good.items() if i != j and l == m and v @ w >= 0.93} for i, (v, l) in good.items()}
    for tile_size in (5, 2048):
        got = {r.vec_id: r for r in embeddings.near_vectors(table, tile_size=tile_size).collect()}
        assert len(got) == len(rows)
        for i in got:
            reach, new = {i}, {i}
            while new:
                new = set().union(*(linked.get(j, set()) for j in new)) - reach
                reach |= new
            assert (got[i].n_links, got[i].component_id, got[i].kept) == (len(linked.get(i, ())), min(reach), i == min(reach))


def test_sketches_estimate_containment():
    words = [f"w{i}" for i in range(6000)]
    small, large = " ".join(words[:1500]), " ".join(words)
    a, b, other, same, none = sketches.sketch([small, large, " ".join(reversed(words)), large.upper(), " "])
    assert sketches.containment(a, b) > 0.95 and sketches.containment(b, other) == 0 and len(none) == 0
    assert (b == same).all() and 600 < len(b) < 900
    assert set(sketches.merge(a, b)) == set(a) | set(b)


def test_different_short_texts_have_different_sketches():
    texts = [f"word{i}" for i in range(200)] + [f"five words with number {i}" for i in range(200)]
    found = sketches.sketch(texts)
    assert all(len(s) == 1 for s in found) and len({int(s[0]) for s in found}) == len(texts)
    assert sketches.containment(found[0], found[1]) == 0 and sketches.containment(found[0], sketches.sketch(["WORD0"])[0]) == 1


def test_edited_texts_wrap_around(docs, empty):
    ids = sorted(texts_by_id(), reverse=True)
    texts = [texts_by_id()[i] for i in ids]
    got = {r.doc_id: r for r in sketches.compare_edited(docs).collect()}
    for i, t, u in zip(ids, texts, texts[1:] + texts[:1], strict=True):
        edited = t[: len(t) - len(t) // 2] + u[: len(t) // 2]
        assert (got[i].n_chars, got[i].edited_sha256) == (len(t), hashlib.sha256(edited.encode()).hexdigest())
        assert 0 <= got[i].near_edited <= 1 and (got[i].near_next == 1 or t != u)
    assert sketches.compare_edited(empty).count() == 0


def test_toxicity_of_held_out_texts(spark):
    bad = ["grumbold", "snarkle", "vexwort"]
    text = lambda i: " ".join([*RNG.choice([f"word{k}" for k in range(300)], 30), *([f"{bad[i % 3]}{i % 7}"] if i % 4 == 0 else [])])
    docs = spark.createDataFrame([(i, text(i), "en") for i in range(800)] + [(900, None, None), (901, "", "xx")], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(800)] + [(901, None), (None, 1)], "doc_id long, toxic int")
    model = toxicity.fit(docs, labels)
    rows = docs.select("doc_id", toxicity.held_out().alias("held"), toxicity.score(model).alias("score")).collect()
    held = [r for r in rows if r.held and r.doc_id < 800]
    assert len(held) > 100 and np.mean([(r.score >= 0.3) == (r.doc_id % 4 == 0) for r in held]) > 0.95
    assert all(0 <= r.score < 0.3 for r in rows if r.doc_id >= 900)
    assert set(model.by_language) == {"en"} and not toxicity.fit(docs, labels, min_per_language=200).by_language
    assert toxicity.fit(docs, labels.where("toxic = 0")).threshold == 0.3
    assert toxicity.drop_toxic(docs, labels).columns == docs.columns


def test_toxicity_learns_from_every_labelled_document(spark):
    docs = spark.range(30_000).select(F.col("id").alias("doc_id"), F.lit("a stone").alias("text"), F.lit("en").alias("lang"))
    labels = docs.select("doc_id", (F.col("doc_id") % 20 == 0).cast("int").alias("toxic"))
    seen = []
    train = toxicity.train

    def counted(shares, totals):
        seen.append((shares.count(), totals.tolist()))
        return train(shares, totals, min_steps=1, epochs=1)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(toxicity, "train", counted)
        toxicity.fit(docs, labels, min_per_language=10_000)
    usable = docs.where(~toxicity.held_out()).count()
    assert seen[0][0] == sum(seen[0][1]) == usable > 20_000


def test_toxicity_exchanges_a_text_once(spark):
    docs = spark.range(400).select(F.col("id").alias("doc_id"), F.concat(F.lit("a stone "), F.col("id")).alias("text"), F.lit("en").alias("lang"))
    labels = docs.select("doc_id", (F.col("doc_id") % 20 == 0).cast("int").alias("toxic"))
    plans = []

    def planned(shares, totals):
        plans.append((plan_of(shares), shares.rdd.getNumPartitions()))
        return toxicity.ToxicityModel(*[np.zeros(1)] * 4, 0.0)

    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for labels too many to copy to each task
    try:
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(toxicity, "train", planned)
            toxicity.fit(docs, labels, min_per_language=10_000)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert len(re.findall(r"\) Exchange\s+Input \[\d+\]: \[[^\]]*text#", plans[0][0])) == 1 and plans[0][1] == 1


def test_shortage_goes_to_siblings_first():
    tokens = {("a", "x"): 10, ("a", "y"): 1000, ("b", "x"): 1000}
    got = mixing.budgets(tokens, mixing.Mixture(weights={p: 1.0 for p in [("a",), ("b",), *tokens]}, share=0.5, epochs=1))
    assert got == {("a", "x"): 10, ("a", "y"): pytest.approx(492.5), ("b", "x"): pytest.approx(502.5)}
    short = mixing.budgets({("a", "x"): 10, ("b", "x"): 1000}, mixing.Mixture(weights={("a",): 1.0, ("b",): 1.0}, share=0.5, epochs=2))
    assert short == {("a", "x"): 20, ("b", "x"): pytest.approx(485)}


def test_mixture_meets_its_budget(spark, docs, empty):
    from pyspark.sql import functions as F

    table = spark.range(4000).selectExpr("id AS doc_id", "if(id % 4 = 0, null, 'en') AS lang", "repeat('w ', int(id % 9)) AS text", "1 AS __leaf_")
    levels = {"lang": F.col("lang")}
    mixture = mixing.Mixture(weights={(None,): 1.0, ("en",): 1.0})
    rows = mixing.mix(table, levels, mixture).collect()
    used, held = Counter(), Counter()
    for r in rows:
        used[r.document.lang] += r.copies * len(r.document.text.split())
    for r in table.collect():
        held[(r.lang,)] += len(r.text.split())
    for path, budget in mixing.budgets(dict(held), mixture).items():
        assert budget <= used[path[0]] < budget + 9
    assert sorted(rows) == sorted(mixing.mix(table, levels, mixture).collect())
    assert mixing.mix(docs, mixing.corpus_tree()).count() > 0 and mixing.mix(empty, mixing.corpus_tree()).count() == 0


def test_lists_apply_when_the_page_was_fetched(spark):
    entries = [("bad.org", "block", "2025-01-10"), ("bad.org", "allow", "2025-03-01"), (".News.bad.org.", "block", "2025-02-01"), (None, "block", "2025-01-01"), ("tie.org", "allow", "2025-01-01"), ("tie.org", "block", "2025-01-01")]
    cases = [
        ("http://bad.org/x", "2025-01-09", "allow"), ("http://bad.org/x", "2025-01-10", "block"), ("HTTPS://u@www.BAD.org:80?q", "2025-02-28", "block"),
        ("http://bad.org", "2025-03-01", "allow"), ("http://news.bad.org.", "2025-06-01", "block"), ("http://notbad.org", "2025-02-01", "allow"),
        ("http://tie.org", "2025-05-05", "block"), ("no url", "2025-05-05", "allow"), (None, "2025-05-05", "allow"), ("http://bad.org", None, "allow"),
    ]
    listed = spark.createDataFrame(entries, "host string, action string, day string").selectExpr("host", "action", "timestamp(day) AS since")
    pages = spark.createDataFrame([(i, u, d) for i, (u, d, _) in enumerate(cases)], "page_id long, url string, day string").selectExpr("page_id", "url", "timestamp(day) AS fetched_at")
    got = url_filter.judge(pages.union(pages), listed).collect()
    assert sorted((r.page_id, r.verdict) for r in got) == sorted(2 * [(i, v) for i, (_, _, v) in enumerate(cases)])
    assert url_filter.judge(pages.where("page_id < 0"), listed).count() == 0
