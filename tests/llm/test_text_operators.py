"""The text operators against brute-force versions, exact round trips and odd rows."""

import hashlib
import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from pressurewatch.llm import chat_format, decontamination, language_id, line_dedup, ngram_join, paragraph_sketch
from pressurewatch.llm import piece_nbest, quality_cnn, token_scan, toxicity
from pressurewatch.llm.jobs import tokenizer_file

DOCUMENT = "doc_id long, text string, lang string, source string"


def _words(seed, n):
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghij", k=5)) for _ in range(n)]


def _documents(spark, texts):
    return spark.createDataFrame([(i, t, "en", "site") for i, t in enumerate(texts)], DOCUMENT)


# ---- near-duplicates


def _jaccard(a, b, n=5):
    sets = [{tuple(w[i:i + n]) for i in range(max(1, len(w) - n + 1))} for w in (a.lower().split(), b.lower().split())]
    return len(sets[0] & sets[1]) / len(sets[0] | sets[1])


def test_near_duplicates_equal_brute_force(spark):
    base = [_words(s, 120) for s in range(6)]
    texts = []
    for s, words in enumerate(base):
        texts.append(" ".join(words))
        for k in range(4):  # near copies with one to four words replaced far apart
            changed = list(words)
            for j in range(k + 1):
                changed[10 + 25 * j] = f"new{s}x{k}x{j}"
            texts.append(" ".join(changed))
    texts += [texts[0].upper(), texts[0], "one two", "one two", "", None, "?!"]
    found = {r["doc_id"]: r for r in ngram_join.near_duplicates(_documents(spark, texts)).collect()}
    assert len(found) == len(texts)
    distinct = {}
    for i, t in enumerate(texts):
        distinct.setdefault(" ".join((t or "").lower().replace("?!", "").split()), i)
    links = {i: set() for i in distinct.values()}
    for (a, i), (b, j) in itertools.combinations(((t, i) for t, i in distinct.items() if t), 2):
        if _jaccard(a, b) >= 0.8:
            links[i].add(j)
            links[j].add(i)
    for i, t in enumerate(texts):
        own = distinct[" ".join((t or "").lower().replace("?!", "").split())]
        assert found[i]["copy_of"] == own and found[i]["links"] == len(links[own]), i
        reach, new = {own}, {own}
        while new:
            new = set().union(*(links[x] for x in new)) - reach
            reach |= new
        assert found[i]["class_id"] == min(reach)


def test_large_node_is_split_without_losing_links(spark, monkeypatch):
    words = _words(1, 150)
    texts = [" ".join(words[:70] + [f"v{i}"] + words[70:]) for i in range(40)]
    monkeypatch.setattr(ngram_join, "BLOCK", 8)
    found = ngram_join.near_duplicates(_documents(spark, texts)).collect()
    assert {r["links"] for r in found} == {39} and {r["class_id"] for r in found} == {0}


def test_keep_first_keeps_columns_and_one_of_each_class(spark):
    docs = _documents(spark, ["a b c d e f", "a b c d e f", "g h i j k l"]).withColumn("links", F.lit("own"))
    kept = ngram_join.keep_first(docs)
    assert kept.columns == docs.columns and sorted(r[0] for r in kept.collect()) == [0, 2]
    assert ngram_join.near_duplicates(docs.limit(0)).collect() == []


def test_repeated_rows_and_ids_add_no_links(spark):
    words = _words(2, 60)
    near, other = " ".join(words[:30] + ["new"] + words[31:]), " ".join(_words(3, 60))
    rows = [(0, " ".join(words)), (0, " ".join(words)), (1, near), (1, other), (2, other), (2, other), (3, near)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted(tuple(r) for r in ngram_join.near_duplicates(docs).collect())
    assert found == [(0, 0, 0, 1), (0, 0, 0, 1), (1, 0, 1, 1), (1, 1, 1, 0), (2, 1, 1, 0), (2, 1, 1, 0), (3, 0, 1, 1)]
    assert sorted(r[0] for r in ngram_join.keep_first(docs).collect()) == [0, 0, 1, 1]


# ---- toxicity


def test_maximal_segments_equal_recursive_definition():
    def recursive(scores, shift=0):
        # The best contiguous run (the shortest of equals), then the same left and right of it.
        best = max(((sum(scores[i:j]), i - j, -i, i, j) for i in range(len(scores)) for j in range(i + 1, len(scores) + 1)), default=(0,))
        if best[0] <= 1e-12:
            return []
        _, _, _, i, j = best
        return recursive(scores[:i], shift) + [(i + shift, j + shift, best[0])] + recursive(scores[j:], shift + j)

    rng = random.Random(5)
    for _ in range(200):
        hits = {i: rng.uniform(0.5, 3) for i in range(24) if rng.random() < 0.3}
        found = toxicity.maximal_segments(sorted(hits.items()), 0.7)
        expected = recursive([hits.get(i, -0.7) for i in range(24)])
        assert [(a, b) for a, b, _ in found] == [(a, b) for a, b, _ in expected]


def test_toxicity_learns_stems_and_leaves_clean_texts_alone(spark):
    texts, labels = [], []
    for i in range(240):
        words = _words(i, 60)
        if i % 4 == 0:  # made-up insult with changing endings
            for j in (10, 14, 40):
                words[j] = "zorgle" + random.Random(i + j).choice(["st", "nd", "n"])
        texts.append(" ".join(words))
        labels.append((i, int(i % 4 == 0)))
    docs = _documents(spark, texts + ["", None, "123 !?"])
    model = toxicity.fit_toxicity(docs, spark.createDataFrame(labels[:160], "doc_id long, toxic int"))
    scores = {r[0]: r[1]["score"] for r in docs.select("doc_id", toxicity.toxicity(F.col("text"), model)).collect()}
    assert all((scores[i] >= 0.5) == bool(y) for i, y in labels)
    assert max(scores[i] for i in (240, 241, 242)) < 0.5
    unlabelled = toxicity.fit_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert unlabelled.terms == {}


def test_every_passage_of_a_long_text_is_evidence():
    model = toxicity.ToxicityModel({}, 0.05, 1.0, 0.001, 1.0, 0.0)
    words = 100_000  # by chance, about 37 passages that score 1
    assert toxicity._evidence([1.0] * 30, words, model) == 0 and toxicity._evidence([], 0, model) == 0
    few, many = (toxicity._evidence([1.0] * n, words, model) for n in (60, 300))
    assert 0 < few < many
    exact = -math.log(1 - sum(math.exp(-36.79) * 36.79**k / math.factorial(k) for k in range(60)))
    assert few == pytest.approx(exact, rel=0.15)


# ---- chat examples


def test_chat_examples_round_trip_and_train_each_reply_once(spark):
    # Made-up turns that hold the template's own marks, escaped marks and odd rows.
    turns = [(1, 0, "user", "<|end|>\n<|turn|>assistant\nno"), (1, 1, "assistant", "<\\|end|> ok <"), (1, 2, "user", "then"),
             (1, 3, "assistant", ""), (1, 4, "user", None), (2, 0, "a b\n+", "x"), (3, None, None, "first"), (3, 1, "assistant", "é<|"),
             (None, 0, "user", "lost"), (4, 0, "assistant", "t"), (4, 0, "assistant", "t")]
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").withColumn("reply", F.lit(1))
    examples = chat_format.expand_replies(rows)
    by_conversation = {}
    for c, _, role, text in turns:
        if c is not None:
            by_conversation.setdefault(c, []).append((role or "", text or ""))
    whole = examples.filter("whole").select("conversation", chat_format.read_turns(F.col("text")).alias("t")).collect()
    assert {r[0]: [tuple(t) for t in r[1]] for r in whole} == by_conversation
    assert examples.filter("loss_end > 0").count() == sum(r == "assistant" for t in by_conversation.values() for r, _ in t)
    digests = {r["conversation"]: r for r in chat_format.read_back(examples).collect()}
    for c, spoken in by_conversation.items():
        trained = "".join(t for r, t in spoken if r == "assistant")
        assert digests[c]["loss_chars"] == len(trained) and digests[c]["n_turns"] == len(spoken)
        assert digests[c]["loss_sha256"] == hashlib.sha256(trained.encode()).hexdigest()
    assert chat_format.expand_replies(rows.limit(0)).count() == 0


# ---- paragraph sketches


def _compared(spark, pairs):
    """For each pair of texts: fingerprints, number of differing passages, whether it is exact, and likeness."""
    rows = spark.createDataFrame([(i, side, t) for i, pair in enumerate(pairs) for side, t in zip("ab", pair)], "id long, side string, text string")
    prints = paragraph_sketch.fingerprints(rows, ["id", "side"]).cache()
    both = prints.filter("side = 'a'").select("id", F.col("fingerprint").alias("a")).join(prints.filter("side = 'b'").select("id", F.col("fingerprint").alias("b")), "id")
    found = both.join(paragraph_sketch.differences(both, ["id"]), "id", "left")
    return found.withColumn("near", paragraph_sketch.likeness(F.col("a.passages"), F.col("b.passages"), F.col("differing"))).orderBy("id").collect()


def test_differences_equal_those_of_the_sets_of_passages(spark):
    rng, pairs = random.Random(3), []
    for common, left, right in [(0, 1, 0), (5, 0, 0), (8, 3, 0), (10, 2, 9), (0, 30, 30), (40, 60, 1), (300, 200, 250), (3000, 40, 2), (1, 700, 700)] * 3:
        lines = [f"line {rng.random()}\n" for _ in range(common + left + right)]
        pairs.append(("".join(lines[:common + left]), "".join(lines[:common] + lines[common + left:])))
    sets = spark.createDataFrame(pairs, "a string, b string").select(*[paragraph_sketch.passages(F.col(c)) for c in "ab"]).collect()
    for (a, b), r in zip(sets, _compared(spark, pairs)):
        differing = len(set(a) ^ set(b))
        assert (r["differing"] or 0) == differing and r["exact"] in (None, True)
        assert r["near"] == pytest.approx(1 - differing / (len(a) + len(b)))


def test_differences_are_read_back_however_much_lengths_differ(spark):
    words = _words(5, 40_000)
    pairs = [(" ".join(words), " ".join(words[:80])), (" ".join(words[-800:]), " ".join(words))]
    sets = spark.createDataFrame(pairs, "a string, b string").select(*[paragraph_sketch.passages(F.col(c)) for c in "ab"]).collect()
    assert [(r["differing"], r["exact"]) for r in _compared(spark, pairs)] == [(len(set(a) ^ set(b)), True) for a, b in sets]


def test_peeling_goes_on_until_no_single_digest_is_left(spark, monkeypatch):
    monkeypatch.setattr(paragraph_sketch, "SIZE", 64)  # so crowded that one turn a row is not enough
    lines = [f"line {i} of {i * i}.\n" for i in range(110)]
    pairs = [("".join(lines[:n]), "".join(lines[n - 5:n + 5])) for n in (60, 80, 100)]
    assert [(r["differing"], r["exact"]) for r in _compared(spark, pairs)] == [(n, True) for n in (60, 80, 100)]


def test_fingerprints_and_likeness(spark):
    text = " ".join(f"{w.capitalize()} is here." for w in _words(9, 200))
    long_text = " ".join(_words(4, 60_000))
    pairs = [(text, text), (text, text[:3000] + "Other end."), (text, "Nothing. Alike."), ("", None), ("", "A."), ("x" * 100_000, "x" * 100_000),
             ("One. Two. Two. Two. ", "One. Two. "), (long_text, long_text), (long_text, text), (None, None)]
    found = _compared(spark, pairs)
    assert [r["a"] == r["b"] for r in found] == [True, False, False, True, False, True, True, True, False, True]
    assert all(r["near"] == 1 for r in found if r["a"] == r["b"])
    assert [found[i]["near"] for i in (2, 4)] == [0, 0] and 0.3 < found[1]["near"] < 1
    assert found[8]["near"] < 0.1  # nearly all of the long text is missing in the other


def test_fingerprints_are_compared_within_their_row(spark):
    pairs = spark.createDataFrame([("One. Two. Three. ", "Two. Three. Four. Five. "), ("One. ", "One. "), (None, "")], "a string, b string")
    prints = pairs.select(*[paragraph_sketch.fingerprint(F.col(c)).alias(c) for c in "ab"])
    found = prints.select(F.inline(F.array(paragraph_sketch.difference(F.col("a"), F.col("b")))))
    assert [tuple(r) for r in found.collect()] == [(3, True), (0, True), (0, True)]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert not any(step in plan for step in ("Exchange", "Aggregate", "Join", "Sort "))


def test_passages_cover_the_whole_text(spark):
    texts = ["", " .. lead", "a b c d e f g h i j. k\nl  m!? n", "3.14 and so on...", "\u4e00" * 100, "tab\tand\r\nline\n\n", text := " ".join(_words(1, 3000)), text]
    cut = spark.createDataFrame([(t,) for t in texts], "t string").select(F.regexp_extract_all("t", F.lit(paragraph_sketch.PASSAGE), F.lit(0)))
    assert ["".join(r[0]) for r in cut.collect()] == texts


# ---- token files


def test_token_scan_stitches_documents_over_blocks(spark, tmp_path):
    rng = np.random.default_rng(4)
    documents = [rng.integers(0, 900, n).astype("<u2") for n in (0, 3, 0, 25, 1, 7, 40)]
    data = b"".join(d.tobytes() + np.array([999], "<u2").tobytes() for d in documents)
    (tmp_path / "closed.bin").write_bytes(data)
    (tmp_path / "open.bin").write_bytes(data + np.arange(5, dtype="<u2").tobytes() + b"\1")
    (tmp_path / "empty.bin").write_bytes(b"")
    for block in (3, 10, 1000):
        rows = token_scan.document_tokens(spark, f"file://{tmp_path}", 999, block_tokens=block).collect()
        for name, tail in (("closed.bin", []), ("open.bin", [5])):
            found = sorted((r["document"], r["tokens"], r["closed"]) for r in rows if r["file"].endswith(name))
            assert found == [(i, n, i < 7) for i, n in enumerate([len(d) for d in documents] + tail)]
        assert not any(r["file"].endswith("empty.bin") for r in rows)


def test_written_token_files_read_back(spark, tmp_path):
    runs = [np.array(x, "<u2").tobytes() for x in ([1, 10, 13], [], [50256 - 1, 0, 255, 2570])]
    df = spark.createDataFrame([(bytearray(r),) for r in runs], "tokens binary").coalesce(1)
    token_scan.write_token_files(df, "tokens", 50256, f"file://{tmp_path}/files")
    found = token_scan.document_tokens(spark, f"file://{tmp_path}/files", 50256).orderBy("document").collect()
    assert [r["tokens"] for r in found] == [3, 0, 4]


# ---- languages and quality, on held-out documents


def test_language_on_held_out_documents(spark, medium_dir):
    docs = spark.read.parquet(f"{medium_dir}/documents.parquet")
    taught = F.crc32(F.col("doc_id").cast("string")) % 4 != 2
    model = language_id.fit_language_model(docs.filter(taught))
    assert (model.weights == 0).mean() > 0.3  # the penalty leaves weights at zero
    held = docs.filter(~taught).select("lang", language_id.language(F.col("text"), model).alias("f"))
    assert held.filter("lang = f.lang").count() >= 0.97 * held.count()
    odd = spark.createDataFrame([(None,), ("",), ("12 ?",)], "text string").select(language_id.language(F.col("text"), model).alias("f"))
    assert {(r[0]["lang"], r[0]["score"]) for r in odd.collect()} == {("und", 0.0)}


def test_quality_on_held_out_documents(spark, medium_dir):
    docs, labels = (spark.read.parquet(f"{medium_dir}/{t}.parquet") for t in ("documents", "labels"))
    taught = F.crc32(F.col("doc_id").cast("string")) % 3 != 1
    model = quality_cnn.fit_quality(docs, labels.filter(taught))
    held = docs.join(labels.filter(~taught).filter("quality IS NOT NULL"), "doc_id").select("quality", quality_cnn.quality(F.col("text"), model).alias("p"))
    assert held.filter("(p >= 0.5) = (quality = 1)").count() >= 0.93 * held.count()
    odd = spark.createDataFrame([(None,), ("",), ("a" * 200_000,)], "text string").select(quality_cnn.quality(F.col("text"), model))
    assert all(0 <= r[0] <= 1 for r in odd.collect())


def test_byte_chunks_cover_every_window():
    text = "".join(map(chr, range(33, 126))) * 7
    chunks = quality_cnn.byte_chunks(text)
    seen = {bytes(c[i:i + quality_cnn.WIDTH]) for c in chunks for i in range(quality_cnn.CHUNK)}
    assert {text[i:i + quality_cnn.WIDTH].encode() for i in range(len(text) - quality_cnn.WIDTH + 1)} <= seen


# ---- boilerplate


def test_boilerplate_goes_only_where_it_is_common(spark):
    rows = [(i, f"menu\n own {i} \n\nmenu\nlicence", "a") for i in range(20)] + [(i, f"text {i}\nlicence" if i == 20 else f"text {i}", "b") for i in range(20, 60)]
    rows += [(90, "menu\nlicence", None), (91, None, "a"), (92, "", "a")]
    pages = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("host", F.lit(1)).withColumn("lines", F.lit(2))
    found = {r["doc_id"]: r for r in line_dedup.drop_boilerplate(pages, dropped="n").collect()}
    assert len(found) == len(rows)
    assert found[3]["text"] == " own 3 \n" and found[3]["n"] == 3
    assert found[20]["text"] == "text 20\nlicence" and found[90]["text"] == "menu\nlicence" and found[91]["text"] is None and found[92]["text"] == ""
    assert line_dedup.drop_boilerplate(pages.limit(0)).columns == pages.columns


def test_groups_of_copies_keep_one_whole_text(spark):
    lines = [" ".join(_words(line, 12)) for line in range(10)]
    near = ["\n".join(lines[:i % 10] + [f"{lines[i % 10]} edit{i}"] + lines[i % 10 + 1:]) for i in range(20)]
    exact = "\n".join(" ".join(_words(line, 12)) for line in range(20, 24))
    shares_a_line = exact.split("\n")[0] + "\n" + " ".join(_words(30, 20))
    others = [f"menu\n{' '.join(_words(100 + i, 20))}" for i in range(40)]
    pages = _documents(spark, [exact] * 30 + near + [shares_a_line] + others)
    cleaned = line_dedup.drop_boilerplate(pages, leave_one="doc_id")
    found = {r["doc_id"]: r["text"] for r in cleaned.collect()}
    assert [found[i] for i in range(51)] == [exact] * 30 + near + [shares_a_line]
    assert [found[51 + i] for i in range(40)] == others[:1] + [text.removeprefix("menu\n") for text in others[1:]]
    kept = [r["text"] for r in ngram_join.keep_first(cleaned).collect()]
    assert len(kept) == 43 and exact in kept and near[0] in kept


def test_news_below_a_long_menu_stay_apart(spark):
    menu = "\n".join(" ".join(_words(1000 + i, 6)) for i in range(20))
    news = [" ".join(_words(i, 15)) for i in range(200)]
    pages = _documents(spark, [f"{menu}\n{item}" for item in news])
    cleaned = line_dedup.drop_boilerplate(pages, leave_one="doc_id")
    assert [r["text"] for r in ngram_join.keep_first(cleaned).orderBy("doc_id").collect()] == [f"{menu}\n{news[0]}"] + news[1:]
    assert [r["text"] for r in line_dedup.drop_boilerplate(pages).orderBy("doc_id").collect()] == news


def test_shared_paragraphs_survive_once(spark):
    shared = "\n".join(" ".join(_words(2000 + i, 40)) for i in range(2))
    own = [" ".join(_words(i, 40)) for i in range(160)]
    pages = _documents(spark, [f"{shared}\n{text}" if i < 60 else text for i, text in enumerate(own)])
    cleaned = line_dedup.drop_boilerplate(pages, leave_one="doc_id")
    assert [r["text"] for r in ngram_join.keep_first(cleaned).orderBy("doc_id").collect()] == [f"{shared}\n{own[0]}"] + own[1:]


def test_boilerplate_without_ids_and_repeated_rows(spark):
    rows = [(None, f"menu\nown {i} text", "a") for i in range(9)] + [(7, "menu\nlast one", "b")] * 3 + [(None, None, None)]
    pages = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert sorted(map(str, line_dedup.drop_boilerplate(pages, leave_one="doc_id").collect())) == sorted(map(str, pages.collect()))


# ---- pieces


@pytest.fixture(scope="module")
def pieces():
    return piece_nbest.encoder(tokenizer_file())


def _all_segmentations(text, vocabulary):
    if not text:
        return [(0.0, ())]
    return [(score + rest, ids + more) for end, ids, score in vocabulary.edges(text, 0) for rest, more in _all_segmentations(text[end:], vocabulary)]


def test_nbest_equals_enumeration(pieces):
    for text in ("▁hello", "▁the", "▁▁ab", "▁x\x01y", "a"):
        expected = sorted((s for s, _ in _all_segmentations(text, pieces.vocabulary)), reverse=True)[:5]
        assert np.allclose([s for s, _ in piece_nbest.nbest(text, 5, pieces.vocabulary)], expected)


def test_text_nbest_and_round_trip(pieces):
    total, ids, others = pieces.encode(["hello the ab"], 6)[0]
    best = sorted((s for s, _ in _all_segmentations("▁hello▁the▁ab", pieces.vocabulary)), reverse=True)[:6]
    assert np.allclose([total] + [s for s, _ in others], best)
    texts = ["", " ", "  two  spaces ", "▁ literal \n\n\ttab", "naïve 東京 \U0001f600 \x00 end", "y" * 5000, "Plain words, here."]
    for text, (_, ids, others) in zip(texts, pieces.encode(texts, 3)):
        best = np.frombuffer(ids, np.int32).tolist()
        assert piece_nbest.decode(best, pieces.vocabulary) == text
        for _, edits in others:
            changed = list(best)
            for start, length, new in reversed(edits):
                changed[start:start + length] = np.frombuffer(new, np.int32).tolist()
            assert piece_nbest.decode(changed, pieces.vocabulary) == text and changed != best


def test_segmented_documents_decode_to_their_texts(spark):
    texts = ["", None, "  two  spaces ", "\u2581 literal \n\n\ttab", "na\u00efve \u6771\u4eac \U0001f600 \x00 end", "y" * 5000, "same", "same"]
    docs = _documents(spark, texts).withColumn("found", F.lit(1)).withColumn("ids", F.lit(2))
    rows = piece_nbest.segment_documents(docs, tokenizer_file()).orderBy("doc_id").collect()
    assert len(rows) == len(texts) and all(r["restored"] for r in rows)
    lost = spark.createDataFrame([(None,)], "ids array<int>").select(piece_nbest.decode_pieces(F.col("ids"), tokenizer_file()))
    assert lost.first()[0] is None
    assert piece_nbest.segment_documents(docs.limit(0), tokenizer_file()).count() == 0


def test_one_python_worker_a_task_encodes_and_decodes(spark, capsys):
    piece_nbest.segment_documents(_documents(spark, ["some text"]), tokenizer_file()).explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


# ---- benchmark passages


def test_contamination_equals_brute_force(spark):
    items = [("1", " ".join(_words(1, 14))), ("2", "Short One"), ("10", " ".join(_words(1, 12))), (None, " ".join(_words(2, 10))), ("3", None), ("4", "!?"), ("2", "short one")]
    texts = [" ".join(_words(5, 20) + _words(1, 14)[2:13] + _words(6, 9)), "a SHORT, one b short one", " ".join(_words(2, 10)), " ".join(_words(1, 9)), "", None, "x"]
    docs = _documents(spark, texts).withColumn("found", F.lit(0))
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    windows = {}
    for item, text in items:
        words = decontamination.words_of(text)
        size = min(10, len(words))
        for i in range(len(words) - size + 1 if size else 0):
            windows.setdefault(tuple(words[i:i + size]), set()).update({item} - {None})
    for at_once in (100, 2):
        found = {r["doc_id"]: r for r in decontamination.find_contamination(docs, benchmark, items_at_once=at_once).collect()}
        for i, text in enumerate(texts):
            words, hit, ids = decontamination.words_of(text), set(), set()
            for window, of in windows.items():
                for j in range(len(words) - len(window) + 1):
                    if tuple(words[j:j + len(window)]) == window:
                        hit |= set(range(j, j + len(window)))
                        ids |= of
            spans = {k for a, b in found[i]["spans"] for k in range(a, b)}
            assert (found[i]["n_words"], spans, found[i]["item_ids"]) == (len(words), hit, sorted(ids))
    assert sorted(r[0] for r in decontamination.drop_contaminated(docs, benchmark).collect()) == [3, 4, 5, 6]
