"""The corpus operators on small tables built here, against plain versions of what they compute.

All texts, ids and personal data are made up for the tests.
"""

import gzip
import hashlib
import os
import random
import re
import tempfile
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from churnmart.llm import language_model, lines, mixing, neighbours, passages, personal_data, similar_sets, token_files, toxicity, warc
from churnmart.llm.token_files import Encoder, WaveletMatrix
from churnmart.llm.components import connected_components
from helpers import plan_of

WORDS = [a + b for a in "ba ke li mo nu pe ra so tu vi".split() for b in "den for gat hil jor kun".split()]


def text(draw, n):
    return " ".join(draw.choice(WORDS) for _ in range(n))


def documents(spark, rows):
    """Rows with an extra column whose name clashes with one that operators add."""
    return spark.createDataFrame([(i, t, "x", -1) for i, t in rows], "doc_id long, text string, source string, tokens int")


def test_archives_store_repeated_payloads_once(spark):
    big, small = "é" * 600, "short"
    rows = [(1, "http://a/1", big), (2, None, big), (3, "http://a/\r\nx", small), (4, "u", small), (5, "u", None), (6, "u", ""),
            (None, "u", big), (7, "u", "a\r\n\r\nWARC/1.1\r\n\r\nb")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    path = tempfile.mkdtemp(prefix="warc-") + "/out"
    warc.write_archives(pages, path)
    found = {r["page_id"]: r for r in warc.read_archives(spark, path, payloads=True).collect()}
    assert len(found) == len(rows)
    for page, _, html in rows:
        data, row = (html or "").encode(), found[page]
        assert (row["payload_bytes"], row["payload_digest"]) == (len(data), hashlib.sha1(data).hexdigest())
        revisit = html == big and page != 2
        assert (row["record_type"], row["refers_to"]) == (("revisit", 2) if revisit else ("response", None))
        assert row["payload"] is None if revisit else bytes(row["payload"]) == data
    warc.write_archives(pages.limit(0), path + "-empty")
    assert warc.read_archives(spark, path + "-empty").count() == 0


def test_every_compressed_record_ends_with_a_zero():
    for size in (0, 1, warc.MEMBER_BYTES, warc.MEMBER_BYTES + 1, 40_000_000):
        record = b"x" * size + b"\r\n\r\n"
        packed = warc.compress_record(record)
        assert packed[-1] == 0 and gzip.decompress(packed * 2) == record * 2


def plain_lines(rows):
    blanks, owner, count = " \t\n\v\f\r", {}, Counter()
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(blanks))
    for i, t in rows:
        for k in {key(x) for x in (t or "").split("\n")}:
            owner[k], count[k] = min(i, owner.get(k, i)), count[k] + 1
    for i, t in rows:
        split = (t or "").split("\n")
        kept = [x for x in split if len(key(x)) < 10 or count[key(x)] < 2 or owner[key(x)] == i]
        yield i, len(split), len(split) - len(kept), "\n".join(kept)


def test_repeated_lines_stay_in_the_first_document_only(spark):
    draw = random.Random(1)
    pool = [text(draw, 3) for _ in range(12)] + ["short", "", "\tPADDED Line of text \r", "padded line of text"]
    rows = [(i, "\n".join(draw.choice(pool) for _ in range(draw.randint(1, 6)))) for i in range(60)] + [(60, None), (61, "")]
    runs = lines.LineRuns(spark, tempfile.mkdtemp(prefix="runs-"))
    found = lines.drop_repeated_lines(documents(spark, rows), runs, batches=5)
    assert sorted(tuple(r) for r in found.select("doc_id", "n_lines", "n_dropped", "kept").collect()) == sorted(plain_lines(rows))
    assert max(level for level, _ in runs.runs) > 0  # runs were merged
    later = lines.drop_repeated_lines(documents(spark, [(-5, pool[0] + "\nnew line of text")]), runs).first()
    assert later["kept"] == "new line of text"  # an earlier batch has it


def test_mixture_keeps_every_document_and_its_limits(spark):
    draw = random.Random(2)
    sizes = {"large": 200, "middle": 60, "small": 10, None: 5}
    rows = [(i, text(draw, 20), s) for i, s in enumerate(s for s, n in sizes.items() for _ in range(n))] + [(999, None, "large")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mixing.mix_sources(docs, repeat_limit=2.0, block_tokens=500).collect()
    times = Counter(r["doc_id"] for r in found)
    assert set(times) == {r[0] for r in rows} and max(times.values()) <= 2
    assert all(times[r[0]] == 1 for r in rows if r[2] == "large")
    blocks = Counter((r["block"], r["source"]) for r in found for _ in range(r["tokens"]))
    share = {r["source"]: r["weight"] for r in found}
    assert abs(sum(share.values()) - 1) < 1e-9
    assert all(abs(blocks[1, s] - w * 500) <= 40 for s, w in share.items())  # up to a document at either end
    even = mixing.find_exponent(spark.createDataFrame([(1000,), (10,)], "tokens long"), entropy=0.5)
    weights = np.array([1000.0, 10.0]) ** even
    weights /= weights.sum()
    assert abs(-(weights * np.log(weights)).sum() - 0.5) < 1e-3


def test_mixture_without_blocks_leaves_texts_in_place(spark):
    docs = spark.range(50).selectExpr("id AS doc_id", "repeat('some words ', 9) AS text", "string(id % 3) AS source")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        mixed = mixing.mix_sources(docs).select(*docs.columns)
        plan = mixed._jdf.queryExecution().executedPlan().toString()
        assert mixed.distinct().count() == 50
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert not [line for line in plan.splitlines() if "SortMergeJoin" in line and "_range" in line]


def plain_groups(rows, size=3, percent=90):
    sets = []
    for _, t in rows:
        w = re.sub("[A-Z]", lambda m: m[0].lower(), t or "").split()
        sets.append({tuple(w[j:j + size]) for j in range(max(1, len(w) - size + 1))} if w else set())
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if sets[a] and sets[b] and 100 * both >= percent * len(sets[a] | sets[b]):
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    first = {g: min(r[0] for r, h in zip(rows, group) if h == g) for g in group}
    return sorted((r[0], len(s), first[g]) for r, s, g in zip(rows, sets, group))


@pytest.mark.parametrize("block", [2000, 15])  # the second splits the large group over parts
def test_similar_texts_are_grouped_exactly(spark, monkeypatch, block):
    monkeypatch.setattr(similar_sets, "BLOCK_SETS", block)
    draw = random.Random(3)
    base, texts = [text(draw, 150) for _ in range(4)], []
    for i in range(110):
        words = (base[0] if i < 70 else draw.choice(base)).split()
        for _ in range(draw.randint(0, 5)):
            words[draw.randrange(len(words))] = draw.choice(WORDS)
        texts.append(" ".join(words))
    texts += [None, "", "  ", "one", "ONE", "one two", base[1], base[1].upper(), text(draw, 4000)]
    rows = list(enumerate(texts))
    found = similar_sets.join_similar(documents(spark, rows))
    assert sorted(tuple(r) for r in found.collect()) == plain_groups(rows)


def test_long_texts_are_grouped_exactly(spark):
    """Around the size from which sets are indexed by sections, with overlaps on both sides of the limit."""
    draw, texts = random.Random(9), []
    for length in (1_200, 1_330, 1_400, 1_480, 1_560, 2_500, 6_000):
        base = text(draw, length).split()
        for changes in (0, 0.005, 0.012, 0.016, 0.018, 0.02, 0.03):
            words = list(base)
            for at in draw.sample(range(length), int(changes * length)):
                words[at] = draw.choice(WORDS) + "x"
            texts.append(" ".join(words))
        texts += [" ".join(base[:int(length * part)]) for part in (0.895, 0.905, 0.95)]
        texts.append(" ".join(base[:length // 2] + text(draw, length // 2).split()))
    rows = list(enumerate(texts))
    found = similar_sets.join_similar(documents(spark, rows))
    assert sorted(tuple(r) for r in found.collect()) == plain_groups(rows)


def test_long_texts_with_the_same_quotes_are_no_candidates(spark):
    """Unrelated texts share passages; near copies of some of them are still found, on both sides of the limit."""
    draw = random.Random(4)
    quotes, texts = [text(draw, 60).split() for _ in range(4)], []
    for i in range(24):
        words = [f"{word}{i}" for word in text(draw, 1_500 + 60 * i).split()] + sum(quotes, [])
        texts.append(" ".join(words))
        for share in (0.02, 0.04, 0.045, 0.06) if i % 4 == 0 else ():
            changed = set(draw.sample(range(len(words)), int(share * len(words) / 2)))
            texts.append(" ".join(word + "x" if at in changed else word for at, word in enumerate(words)))
    rows = list(enumerate(texts))
    found = similar_sets.join_similar(documents(spark, rows), 5, 80)
    assert sorted(tuple(r) for r in found.collect()) == plain_groups(rows, 5, 80)


def test_components_of_long_chains(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    found = {r["node"]: r["component"] for r in connected_components(chain).collect()}
    assert found == {i: 0 for i in range(41)} | {100: 100, 101: 100}


def test_edited_passages_are_found_and_clean_texts_left_alone(spark):
    draw = random.Random(4)
    items, rows, planted = [(i, text(draw, draw.randint(15, 60))) for i in range(20)], [], 0
    for i in range(200):
        words = items[i % 20][1].split()
        for _ in range(len(words) // 15):  # changed, added and left out words
            at = draw.randrange(len(words))
            words[at:at + 1] = draw.choice([[], [draw.choice(WORDS)], [words[at], draw.choice(WORDS)]])
        rows.append((i, f"{text(draw, 50)} {' '.join(words)} {text(draw, 50)}"))
    rows += [(500 + i, f"{text(draw, 9)}. {t.upper()}! {text(draw, 5)}") for i, t in items]
    rows += [(900 + i, text(draw, 300)) for i in range(50)] + [(998, None), (999, "")]
    docs, benchmark = documents(spark, rows), spark.createDataFrame([*items, (77, None)], "item_id long, text string")
    found = {(r["doc_id"], p["item_id"]) for r in passages.mark_passages(docs, benchmark).collect() for p in r["passages"]}
    assert all((500 + i, i) in found for i, _ in items)
    assert sum((i, i % 20) in found for i in range(200)) >= 180
    assert not [d for d, _ in found if d >= 900]
    assert passages.mark_passages(docs, benchmark.limit(0)).where(F.size("passages") > 0).count() == 0


def test_disguised_insults_are_scored(spark):
    draw = random.Random(5)
    rows = [(i, text(draw, 30) + (" zorblat " if i % 4 == 0 else " ") + text(draw, 30)) for i in range(1200)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(1200)] + [(3, None)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(documents(spark, rows), labels)
    tests = {"you zorblat": 1, "you Z0RBL4T ok": 1, "you zoooorblat": 1, "you z o r b l a t ok": 1, "you ok": 0, "": 0, None: 0}
    docs = documents(spark, [(i, t if t is None else text(draw, 20) + " " + t if t else t) for i, t in enumerate(tests)])
    scores = [r["score"] for r in toxicity.score_toxicity(docs, model).orderBy("doc_id").collect()]
    assert [int(s >= 0.5) for s in scores] == list(tests.values())


def test_markov_model_is_exact_and_beats_word_frequencies(spark):
    draw = random.Random(6)
    half = [WORDS[:30], WORDS[30:]]
    rows = [(i, " ".join(draw.choice(half[i % 2]) for _ in range(60))) for i in range(300)] + [(300, None), (301, "  ")]
    found = language_model.score_texts(documents(spark, rows)).collect()
    assert len(found) == len(rows)
    unseen = [r for r in found if r["held_out"] and r["n_tokens"] > 1]
    assert sum(r["score"] for r in unseen) > sum(r["base_score"] for r in unseen) + 5 * len(unseen)
    model = language_model.MarkovModel(np.full(8, 1 / 8), np.full((8, 8), 1 / 8), np.random.default_rng(0).random((5, 8)))
    classes = np.array([0, 3, 2, 1, 4])
    plain = np.log10(np.array([model.emit[c].mean() for c in classes]))
    assert np.allclose(model.log_likelihood(classes, np.array([0, 3, 5])), [plain[:3].sum(), plain[3:].sum()])


def test_markov_model_learns_from_all_texts(spark):
    draw = random.Random(16)
    half = [WORDS[:30], WORDS[30:]]
    docs = spark.createDataFrame([(" ".join(draw.choice(half[i % 2]) for _ in range(60)),) for i in range(200)], "text string")
    # Without ids there is nothing to draw a sample by.
    model = language_model.fit_markov(docs, language_model.count_words(docs)[1])
    assert np.allclose(model.move.sum(axis=1), 1) and np.allclose(model.emit[:-1].sum(axis=0), 1)


def test_only_one_copy_stays_and_texts_are_shuffled_once(spark):
    draw = random.Random(17)
    a, b = text(draw, 40), text(draw, 40)
    rows = [(1, a), (1, a), (2, a), (3, b), (None, b), (None, None), (None, " "), (4, None)]
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with many groups of similar texts
    try:
        kept = similar_sets.keep_one_of_each(documents(spark, rows))
        plan = plan_of(kept)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == sorted(
        [(1, a), (3, b), (None, None), (None, " "), (4, None)], key=str)
    assert not [line for line in plan.splitlines() if "Exchange hashpartitioning" in line and "_name" in line]


def test_nearest_vectors_match_brute_force(spark):
    draw = np.random.default_rng(7)
    x = draw.standard_normal((900, 16)).astype("f4")
    x[100:160] = x[100]  # one vector many times
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(2000, None), (2020, [0.0] * 16), (2040, [None] + [1.0] * 15),
                                                        (2060, [float("nan")] * 16), (None, x[5].tolist())]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = {}
    for r in neighbours.nearest_vectors(vectors, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append(r["vec_id"])
    near = x.astype(float) @ x.astype(float).T
    hits = 0
    for i in range(0, 900, 20):
        best = [j for j in np.lexsort((np.arange(900), -np.round(near[i], 9))) if j != i][:20]
        hits += len(set(best) & set(found[i]))
    assert set(found) == set(range(0, 900, 20)) and hits >= 0.95 * 45 * 20


def test_vectors_are_linked_and_searched_block_by_block(spark, monkeypatch):
    x = np.random.default_rng(11).standard_normal((1500, 16))
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    # Each vector goes to one block, and its links stay there.
    graphs = neighbours.block_graphs(vectors.toDF("node", "vec"), 5).toPandas()
    sizes = graphs.groupby("block")["node"].transform("size")
    assert sorted(graphs["node"]) == list(range(1500)) and graphs["block"].nunique() == 5
    assert all(0 <= min(links) and max(links) < size for links, size in zip(graphs["links"], sizes))
    monkeypatch.setattr(neighbours, "BLOCK_VECTORS", 300)
    monkeypatch.setattr(neighbours, "BLOCK_QUERIES", 20)
    found = neighbours.nearest_vectors(vectors, F.col("vec_id") % 20 == 0).toPandas()
    assert len(found) == 75 * 20 and np.allclose(found["score"], (x[found["query_id"]] * x[found["vec_id"]]).sum(axis=1))
    near = x @ x.T
    np.fill_diagonal(near, -np.inf)
    best = np.argsort(-near, axis=1)[:, :20]
    assert np.mean([v in best[q] for q, v in zip(found["query_id"], found["vec_id"])]) >= 0.95


def test_equally_near_vectors_are_answered_by_the_smallest_ids(spark):
    angles = np.random.default_rng(9).permutation(300) / 50
    rows = [(1000 - i, [1.0, float(np.cos(a)), float(np.sin(a))]) for i, a in enumerate(angles)]
    rows += [(5000, [2.0, 0.0, 0.0]), (5001, [9.0] * 4), (5002, [])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest_vectors(vectors, F.col("vec_id") == 5000).orderBy("rank").collect()
    assert [(r["vec_id"], r["score"]) for r in found] == [(i, 2.0) for i in range(701, 721)]


def test_personal_data_in_strict_and_other_forms(spark):
    rows = [(0, "é ann.lee@mail.example.com, +1 (202) 555-0143 and 10.0.0.256"), (1, "4539 1488 0343 6467 at 10.1.2.3."),
            (2, "write to bob.ray(at)example[dot]org"), (3, "version 2024-10-11, total 1234567"), (4, None), (5, "a" * 200_000)]
    found = {r["doc_id"]: r for r in personal_data.find_personal_data(documents(spark, rows)).collect()}
    strict = {i: [(s["kind"], rows[i][1][s["start"]:s["stop"]]) for s in r["strict"]] for i, r in found.items()}
    assert strict == {0: [("email", "ann.lee@mail.example.com"), ("phone", "+1 (202) 555-0143")],
                      1: [("card", "4539 1488 0343 6467"), ("ip", "10.1.2.3")], 2: [], 3: [], 4: [], 5: []}
    assert [s["kind"] for s in found[2]["added"]] == ["email"] and not found[3]["added"] and not found[5]["added"]


def test_token_files_hold_the_ids_of_the_library(spark):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library, draw = Tokenizer.from_file(file), random.Random(10)
    signs = ["a", "Be", "é", "'", "'s", "'ll", " ", "  ", "\n", "\n\n", "\t", "1", "23", "²", "<|endoftext|>", "<|", ".", "!?", "\u00a0", "\u3000", "日", "_", "\0"]
    rows = [(i, "".join(draw.choices(signs, k=draw.randint(0, 15)))) for i in range(2000)] + [(-5, None), (5000, "a b " * 50_000)]
    found, start = token_files.tokenize_documents(documents(spark, rows), file).orderBy("doc_id").collect(), 0
    assert len(found) == len(rows)
    for (doc, text), row in zip(sorted(rows), found):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        assert tuple(row) == (doc, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert token_files.tokenize_documents(documents(spark, rows).limit(0), file).count() == 0


def test_wavelet_matrix_answers_like_the_ids():
    ids = np.random.default_rng(8).integers(0, 40, 5000).astype(np.uint16)
    matrix = WaveletMatrix.build(ids, 6)
    assert (matrix.decode() == ids).all() and matrix.access(4321) == ids[4321]
    places = np.flatnonzero(ids == 17)
    assert matrix.count(17) == len(places) and matrix.count(17, 100, 900) == ((places >= 100) & (places < 900)).sum()
    assert [matrix.select(17, k) for k in (0, 5, len(places) - 1)] == places[[0, 5, -1]].tolist()
    assert matrix.count(63) == 0 and WaveletMatrix.build(ids[:0], 6).decode().size == 0


def test_word_by_word_ids_are_those_of_whole_texts():
    import os
    from tokenizers import Tokenizer
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        model = file.read()
    plain = Tokenizer.from_str(model)
    texts = ["", "It's  two\n\n lines \t x", " a b 　 c à d", "don 't 1,234 ok!!! <b> x", "  ", "Été à la mer " * 50, "\x00 \x1f y", "日本 語"]
    data = [t.encode() for t in texts]
    ids, counts = Encoder(model).encode(np.frombuffer(b"".join(data), np.uint8), np.cumsum([0] + [len(d) for d in data]))
    parts = np.split(ids, np.cumsum(counts)[:-1])
    assert [p.tolist() for p in parts] == [plain.encode(t, add_special_tokens=False).ids + [0] for t in texts]


def test_empty_tables(spark):
    docs = documents(spark, [])
    assert similar_sets.join_similar(docs).count() == mixing.mix_sources(docs).count() == 0
    assert language_model.score_texts(docs).count() == personal_data.find_personal_data(docs).count() == 0
    assert lines.drop_repeated_lines(docs, lines.LineRuns(spark, tempfile.mkdtemp(prefix="runs-"))).count() == 0
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels)).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert neighbours.nearest_vectors(vectors, F.lit(True)).count() == 0


def found_passages(spark, rows, items):
    marked = passages.mark_passages(documents(spark, rows), spark.createDataFrame(items, "item_id long, text string"))
    return {(r["doc_id"], p["item_id"]): (p["edits"], p["first_word"]) for r in marked.collect() for p in r["passages"]}


def test_passages_without_their_opening_or_end_are_found(spark):
    draw = random.Random(10)
    items, rows = [(i, text(draw, 15 + 3 * i)) for i in range(15)], []
    for i, t in items:
        words = t.split()
        cut = len(words) // 5
        for j, part in enumerate((words[cut:], ["new"] * cut + words[cut:], words[:-cut], words)):
            rows.append((10 * i + j, f"{text(draw, 30)} {' '.join(part)} {text(draw, 30)}"))
    found = found_passages(spark, rows, items)
    assert set(found) == {(10 * i + j, i) for i, _ in items for j in range(4)}
    assert all(found[10 * i + 3, i] == (0, 30) for i, _ in items)


def test_every_passage_with_as_many_edits_as_allowed_is_found(spark):
    draw = random.Random(11)
    items, rows = [(i, text(draw, draw.randint(8, 90))) for i in range(40)], []
    for i in range(400):
        words = items[i % 40][1].split()
        for at in sorted(draw.sample(range(len(words)), len(words) // 5), reverse=True):
            words[at:at + 1] = draw.choice([[], ["new"], [words[at], "new"]])
        rows.append((i, f"{text(draw, 40)} {' '.join(words)} {text(draw, 40)}"))
    found = found_passages(spark, rows, items)
    assert set(found) == {(i, i % 40) for i in range(400)}


def test_long_index_lists_link_sets_on_both_sides_of_a_cut(spark, monkeypatch):
    monkeypatch.setattr(similar_sets, "LIST_ROWS", 6)
    batch = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(batch)
    spark.conf.set(batch, 4)
    try:
        # Twenty families of two sets share one shingle; the smaller sets all come before the larger ones.
        rows = [(family + 100 * (n - 20), n, [7], bytes(n * (i == family) for i in range(32)))
                for family in range(20) for n in (20, 21)]
        sets = spark.createDataFrame(rows, "name long, n long, prefix array<long>, buckets binary")
        links = similar_sets.candidate_links(sets, 90).collect()
    finally:
        spark.conf.set(batch, before)
    assert {(r["a"], r["b"]) for r in links} == {(i, i + 100) for i in range(20)}


def test_short_items_are_found_verbatim_only(spark):
    items = [(1, "Who wrote den-for gat?"), (2, "zorblat"), (3, "one two three four five six seven"), (4, "?!")]
    rows = [(1, "so: who wrote DEN for gat"), (2, "who wrote den gat"), (3, "a zorblat, zorblat"), (4, "zorblats"),
            (5, "one two three four five six eight"), (6, "0 one two three four five six seven"), (7, "?!"), (8, None)]
    assert found_passages(spark, rows, items) == {(1, 1): (0, 1), (3, 2): (0, 1), (6, 3): (0, 1)}
