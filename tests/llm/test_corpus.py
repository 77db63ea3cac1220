"""Each corpus operator against a plain version, an exact round trip or held-out labels. All texts are made up."""

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from costlens.llm import chat, lines, packing, passages, pieces, quality, simhash, topk, toxicity, url_lists
from costlens.llm.textblock import text_blocks

DOCS = "doc_id long, text string, lang string"
ODD = [None, "", " \n\t ", "one", "two words", "Ünï cödé 世界 😀", "a\nb\nc\nd", "x " * 3000]


def prose(rnd: random.Random, words: int) -> str:
    return "".join(rnd.choice("abcdefghij") + rnd.choice(["a", "eo", "un"]) + str(rnd.randrange(40)) + rnd.choice([" ", " ", "\n", ". "]) for _ in range(words))


@pytest.fixture(scope="module")
def texts():
    rnd = random.Random(3)
    shared, own = prose(rnd, 80), [prose(rnd, 150) for _ in range(12)]
    rows = [*ODD, *own, own[0], own[1] + "end", own[2] + shared, own[3] + shared + own[4][:200], shared]
    return [(i, text, "en") for i, text in enumerate(rows)] + [(None, "no id at all", None), (3, "one", "en")]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(texts, DOCS)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_near_copies_equal_a_comparison_of_all_pairs(docs, texts):
    def fingerprint(text):
        found = words("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
        shingles = [" ".join(found[i : i + 3]) for i in range(max(1, len(found) - 2))] if found else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [fingerprint(text) for _, text, _ in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(prints):
        for j, b in enumerate(prints[:i]):
            if (a ^ b).bit_count() <= 2:
                group = [group[j] if g == group[i] else g for g in group]
    lowest = {g: min((t[0] for t, h in zip(texts, group) if h == g and t[0] is not None), default=None) for g in group}
    want = Counter((t[0], p, lowest[g]) for t, p, g in zip(texts, prints, group))
    got = simhash.near_duplicates(docs).collect()
    assert Counter((r["doc_id"], r["simhash"] & 2**64 - 1, r["component_id"]) for r in got) == want
    kept = [r["doc_id"] for r in simhash.first_of_each(docs).collect()]
    assert sorted(k for k in kept if k is not None) == sorted({v for v in lowest.values() if v is not None})


def test_trie_finds_all_near_fingerprints_also_when_subtrees_are_split(spark):
    rnd = random.Random(1)
    base = [rnd.getrandbits(64) for _ in range(30)]
    values = sorted({b ^ sum(1 << bit for bit in rnd.sample(range(64), n)) for b in base for n in (0, 1, 2, 3)})
    table = spark.createDataFrame([(int(np.uint64(v).astype(np.int64)),) for v in values], "simhash long")

    def groups(links):
        root = {v: v for v in values}
        for a, b in links:
            old, new = root[a], root[b]
            root = {k: new if r == old else r for k, r in root.items()}
        return {frozenset(k for k in root if root[k] == r) for r in root.values()}

    want = groups((a, b) for a in values for b in values if a < b and (a ^ b).bit_count() <= 2)
    for size in (1, 50_000):
        found = simhash.near_links(table, 2, split_rows=size).collect()
        assert groups((r["a"] & 2**64 - 1, r["b"] & 2**64 - 1) for r in found) == want


def test_repeated_passages_and_their_removal(docs, texts):
    found = passages.repeated_passages(docs)
    first, covered = {}, defaultdict(set)
    for i, text, _ in sorted((t for t in texts if t[0] is not None), key=lambda t: t[0]):
        w = words(text)
        for at in range(len(w) - 49):
            if first.setdefault(tuple(w[at : at + 50]), i) != i:
                covered[i].update(range(at, at + 50))
    got = {r["doc_id"]: set() for r in found.collect()}
    for r in found.collect():
        got[r["doc_id"]].update(range(r["start_word"], r["start_word"] + r["n_words"]))
    assert got == dict(covered) and covered
    left = {r["doc_id"]: words(r["text"]) for r in passages.without_passages(docs, found).collect()}
    assert all(left[i] == [w for at, w in enumerate(words(text)) if at not in covered[i]] for i, text, _ in texts)


def test_passages_are_found_whatever_else_their_neighbours_share(spark):
    # Made-up notices that many documents have, each time with one of a few endings.
    rnd = random.Random(8)
    notices, endings = [prose(rnd, 45).split() for _ in range(8)], [prose(rnd, 8).split() for _ in range(8)]
    rows = [(i, " ".join(prose(rnd, 20).split() + notices[i % 8] + rnd.choice(endings) + prose(rnd, 20).split()), "en") for i in range(240)]
    first, covered = {}, set()
    for i, text, _ in rows:
        w = words(text)
        for at in range(len(w) - 49):
            if first.setdefault(tuple(w[at : at + 50]), i) != i:
                covered.update((i, n) for n in range(at, at + 50))
    found = passages.repeated_passages(spark.createDataFrame(rows, DOCS)).collect()
    assert {(r["doc_id"], r["start_word"] + n) for r in found for n in range(r["n_words"])} == covered


def test_neighbours_tell_how_much_suffixes_share_at_most():
    rnd = np.random.default_rng(13)
    rows = sorted((tuple(rnd.integers(0, 3, 8).tolist()), int(rnd.integers(0, 40))) for _ in range(400))
    codes, document = np.array([r[0] for r in rows], dtype=np.uint8), np.array([r[1] for r in rows])
    found = passages.most_shared(codes, document)
    for i, (own, doc) in enumerate(rows):
        shared = max(next((n for n in range(8) if own[n] != other[n]), 8) for other, d in rows if d != doc)
        alone = 0 < i < len(rows) - 1 and document[i - 1] != doc != document[i + 1]
        assert found[i] == shared if alone else found[i] >= shared


def test_passages_name_the_document_that_keeps_them(spark):
    w = prose(random.Random(9), 300).split()
    rows = [(1, " ".join(w[:60]), "en"), (2, " ".join(w[60:130]), "en"), (3, " ".join(w[:130]), "en"),
            (4, " ".join(w[200:260]), "en"), (5, " ".join(w[210:300]), "en"), (6, " ".join(w[200:]), "en")]
    docs = spark.createDataFrame(rows, DOCS)
    found = passages.repeated_passages(docs)
    assert sorted((r["doc_id"], r["start_word"], r["n_words"], r["kept_in"]) for r in found.collect()) == [
        (3, 0, 60, 1), (3, 60, 70, 2), (5, 0, 50, 4), (6, 0, 60, 4), (6, 11, 89, 5)]
    left = {r["doc_id"]: r["text"] for r in passages.without_passages(docs, found).collect()}
    assert left == {1: rows[0][1], 2: rows[1][1], 3: "", 4: rows[3][1], 5: " ".join(w[260:]), 6: ""}


def test_repeated_lines_keep_their_first_place(spark):
    block = "first line\nsecond line\nthird line\nfourth line"
    rows = [(1, block, "a"), (2, "own\n" + block + "\nlast", "b"), (3, "first line\nsecond line", "c"), (4, None, "d"), (5, "\n\n\n\n", "e"), (None, block, "f")]
    got = {r["doc_id"]: (r["text"], r["n_removed"]) for r in lines.without_repeated_lines(
        spark.createDataFrame(rows, DOCS).withColumn("n_removed", F.lit("clash"))).collect()}
    assert got == {1: (block, 0), 2: ("own\nlast", 4), 3: (rows[2][1], 0), 4: (None, 0), 5: ("\n\n\n\n", 0), None: (block, 0)}


def test_blank_lines_neither_make_nor_hide_a_repeated_window(spark):
    rows = [(1, "alpha\n\nNotes\n\nbeta", "en"), (2, "gamma\n\nNotes\n\ndelta", "en"),
            (3, "one\n\ntwo\nthree\nfour", "en"), (4, "own\n\none\ntwo\n \n\nthree\n\nlast", "en")]
    got = {r["doc_id"]: (r["text"], r["n_removed"]) for r in lines.without_repeated_lines(spark.createDataFrame(rows, DOCS)).collect()}
    assert got == {1: (rows[0][1], 0), 2: (rows[1][1], 0), 3: (rows[2][1], 0), 4: ("own\n\n\nlast", 5)}


def test_packing_fills_sequences_and_keeps_every_token(docs, texts):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    rows = packing.packed_sequences(docs, os.path.join(folder, "byte_bpe_50k.tiktoken"), length=256, special_ids={"<|endoftext|>": 50256}).toPandas()
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    assert rows["length"].sum() == sum(len(tokenizer.encode(t or "", add_special_tokens=False).ids) + 1 for _, t, _ in texts)
    rows = rows.sort_values(["sequence_id", "offset"])
    ends = rows.groupby("sequence_id")["length"].cumsum()
    assert (ends - rows["length"] == rows["offset"]).all() and ends.max() <= 256
    fullness = np.sort(rows.groupby("sequence_id")["length"].sum().to_numpy())
    assert fullness[0] + fullness[1] > 256  # no two sequences would fit into one


def test_a_plan_uses_no_sequence_more_than_needed():
    counts = np.zeros(513, dtype=np.int64)
    counts[1:400] = np.random.default_rng(6).integers(0, 50, 399)
    plan = packing.plan_sequences(counts)
    used = Counter()
    for mix, times in plan:
        assert sum(mix) <= 512
        for length in mix:
            used[length] += times
    assert used == Counter({i: n for i, n in enumerate(counts.tolist()) if n})
    assert sum(times for _, times in plan) == -(-int(counts @ np.arange(513)) // 512)


def test_token_ids_equal_the_tokenizer_on_odd_strings():
    from tokenizers import Tokenizer

    folder, rnd = os.environ["TOKENIZER_DIR"], random.Random(4)
    parts = ["a", "b", " ", "  ", "\n", "\t", "'s", "1", "é", "!", "<|endoftext|>", "世", "\x1c", "\x85", "\xa0", "\0"]
    samples = ["".join(rnd.choices(parts, k=rnd.randrange(14))) for _ in range(3000)]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    encode, got = packing.bpe_encoder(packing.read_ranks(os.path.join(folder, "byte_bpe_50k.tiktoken")), {"<|endoftext|>": 50256}), []
    for block in text_blocks(pa.array(samples), 500):
        ids, bounds = encode(block)
        got += [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])]
    assert got == [e.ids for e in tokenizer.encode_batch(samples, add_special_tokens=False)]


def test_piece_ids_equal_the_library_and_read_back(docs, texts):
    from sentencepiece import SentencePieceProcessor

    file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=file)
    rows = pieces.with_decoded_text(pieces.with_piece_ids(docs, file), file).collect()
    assert all(r["piece_ids"] == library.encode(r["text"] or "") and r["decoded"] == (r["text"] or "") for r in rows)


def test_toxicity_on_held_out_labels_and_without_any(spark):
    rnd = random.Random(8)
    rows = [(i, prose(rnd, 60) + (" you idiot, " + rnd.choice(["scum", "grobol"]) + " " + prose(rnd, 20) if i % 4 == 0 else ""), "en") for i in range(400)]
    table = spark.createDataFrame(rows + [(900, None, None), (901, "", None)], DOCS).withColumn("score", F.lit("clash"))
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)] + [(None, 1), (5, None)], "doc_id long, toxic int")
    scored = {r["doc_id"]: r for r in toxicity.fit_toxicity(table, labels).score(table).collect()}
    assert len(scored) == 402 and all(0 <= r["score"] <= 1 for r in scored.values())
    assert sum(scored[i]["predicted"] == (i % 4 == 0) for i in range(300, 400)) >= 97
    assert toxicity.fit_toxicity(table, labels.limit(0)).score(table).where("predicted = 0").count() == 402


def test_toxicity_features_equal_a_count_by_hand(spark):
    rows = [(1, "You IDIOT! sc.um friend", "en"), (2, "a fine day", "en"), (3, None, "en")]  # made-up insults
    got = {r["doc_id"]: r["features"] for r in toxicity.with_features(spark.createDataFrame(rows, DOCS), frozenset(["idiot", "scum"])).collect()}
    assert got[1] == pytest.approx([np.log(3), 500, 2, 500, 6 / 23, 1 / 23, 1 / 4])
    assert got[2] == got[3] == [0] * 7


def test_words_that_only_toxic_texts_repeat_are_learned(spark):
    # Made-up word: every other clean text has a form of it once, toxic texts have two.
    rows = [("so blorpa and blorpe it is", 1)] * 40 + [("so blorpi it is", 0)] * 200 + [("so it is", 0)] * 200
    assert "blorp*" in toxicity.abusive_stems(spark.createDataFrame(rows, "text string, toxic int"))


def test_text_statistics_equal_a_plain_count(docs, texts):
    def counted(text):
        w, seen, repeated = words(text), set(), 0
        for line in (text or "").split("\n"):
            if words(line):
                repeated += line in seen
                seen.add(line)
        windows = [tuple(w[i : i + 5]) for i in range(len(w) - 4)]
        often = Counter(windows)
        covered = {j for i, k in enumerate(windows) if often[k] > 1 for j in range(i, i + 5)}
        return len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), repeated, len(covered)

    got = quality.judged(docs, []).collect()
    assert Counter((r["doc_id"], *r[1:6]) for r in got) == Counter((i, *counted(t)) for i, t, _ in texts)


def test_learned_rules_find_the_threshold():
    rnd = np.random.default_rng(2)
    table = {"symbols": rnd.random(900), "length": rnd.random(900)}
    low = (table["symbols"] > 0.7) & (table["length"] < 0.5)
    rules = quality.learned_rules(table, low, np.arange(900) % 3 == 0)
    found = np.zeros(900, dtype=bool)
    for rule in rules:
        found |= np.logical_and.reduce([c.met(table[c.name]) for c in rule])
    assert (found == low).mean() > 0.97


@pytest.mark.parametrize("held", [topk.HELD_VALUES, 12])
def test_nearest_vectors_equal_a_full_comparison(spark, monkeypatch, held):
    monkeypatch.setattr(topk, "HELD_VALUES", held)  # the small one makes several groups of queries
    rnd = np.random.default_rng(5)
    values = rnd.integers(-3, 4, (300, 6)) / 256
    rows = [(i, v.tolist()) for i, v in enumerate(values)]
    odd = [(500, None), (501, [None] * 6), (502, [float("nan")] * 6), (None, [1.0] * 6), (0, rows[0][1]),
           (550, [1e20] * 6), (600, [1.0] * 2), (601, [2.0] * 2)]
    got = topk.nearest(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")).collect()
    scores = np.floor(256 * values).astype(int) @ np.floor(256 * values).astype(int).T
    want = {(q, rank, i, scores[q][i]) for q in range(0, 300, 50) for rank, i in enumerate(
        sorted((i for i in range(300) if i != q), key=lambda i: (-scores[q][i], i))[:5], 1)} | {(600, 1, 601, 2 * 256 * 512)}
    assert {tuple(r) for r in got} == want


def test_chats_read_back_whatever_they_say(spark):
    says = ["<|im_start|>", "<<|im_end|>", "\\<|im_sep|>\\", "<\\|im_end|>", "\\\\", "", " <", "$1\n\\n", None]
    rows = [(i, j, role, says[i]) for i in range(len(says)) for j, role in enumerate(("user", "assistant"))] + [(99, 0, "assistant", "early"), (99, 1, None, "x")]
    got = {r["conv_id"]: r for r in chat.read_back(chat.formatted_chats(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))).collect()}
    for i, said in enumerate(says):
        assert [tuple(t) for t in got[i]["turns"]] == [("user", said or ""), ("assistant", said or "")]
        assert got[i]["learned"] == (said or "") and got[i]["valid"]
    assert not got[99]["valid"] and [tuple(t) for t in got[99]["turns"]] == [("assistant", "early"), ("", "x")]


def test_captures_meet_the_lists_of_their_time(spark):
    entries = spark.sql("""SELECT 'bad' list, domain, listed, timestamp(dated) dated FROM VALUES ('Shop.example', true, '2024-01-02'),
        ('shop.example', false, '2024-01-05'), ('shop.example', true, '2024-01-09'), (null, true, '2024-01-01') AS t(domain, listed, dated)""")
    captures = spark.sql("""SELECT url, timestamp(at) fetched_at, 'clash' host FROM VALUES ('https://a.SHOP.example:80/x', '2024-01-01'),
        ('https://a.shop.example/x', '2024-01-02'), ('//shop.example', '2024-01-05'), ('http://u:p@shop.example/', '2024-02-01'),
        ('http://myshop.example/', '2024-01-03'), (null, '2024-01-03'), ('http://shop.example', null) AS t(url, at)""")
    got = url_lists.filtered_captures(captures, entries).collect()
    assert Counter((r["url"], r["blocked"]) for r in got) == Counter({
        ("https://a.SHOP.example:80/x", False): 1, ("https://a.shop.example/x", True): 1, ("//shop.example", False): 1,
        ("http://u:p@shop.example/", True): 1, ("http://myshop.example/", False): 1, (None, False): 1, ("http://shop.example", False): 1})


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], DOCS)
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    for result in (simhash.near_duplicates(none), passages.repeated_passages(none), lines.without_repeated_lines(none),
                   packing.packed_sequences(none, ranks), quality.judged(none, []),
                   topk.nearest(spark.createDataFrame([], "vec_id long, embedding array<float>"))):
        assert result.count() == 0


def test_different_texts_under_one_doc_id_all_stay(spark):
    rnd = random.Random(11)
    a, b, c, d = (prose(rnd, 80) for _ in range(4))
    rows = [(1, a, "en"), (1, b, "en"), (2, a, "en"), (2, c, "en"), (3, d, "en"), (3, d, "en"), (4, None, "en"), (5, "", "en"), (None, a, "en")]
    docs = spark.createDataFrame(rows, DOCS).withColumns({"root": F.lit(1), "text_crc": F.lit(2), "row": F.lit(3)})
    left = simhash.first_of_each(docs)
    assert left.columns == docs.columns
    assert Counter((r["doc_id"], r["text"]) for r in left.collect()) == Counter([(1, a), (1, b), (2, c), (3, d), (4, None), (None, a)])


def test_columns_of_any_name_pass_through(spark):
    block = prose(random.Random(12), 90).replace(" ", "\n")
    extra = {c: F.lit(c) for c in ("text_crc", "repeated", "spans", "row", "host", "capture", "intervals", "_id")}
    docs = spark.createDataFrame([(1, block, "en"), (2, block, "en")], DOCS).withColumns(extra)
    for result in (lines.without_repeated_lines(docs), passages.without_passages(docs, passages.repeated_passages(docs))):
        rows = {r["doc_id"]: r for r in result.collect()}
        assert rows[1]["text"] == block and rows[2]["text"] == ""
        assert all(rows[2][c] == c for c in extra)
    entries = spark.sql("SELECT 'bad' list, 'a.org' domain, true listed, timestamp('2024-01-01') dated")
    captures = docs.withColumns({"url": F.lit("http://a.org/"), "fetched_at": F.lit("2024-02-01").cast("timestamp")})
    found = url_lists.filtered_captures(captures, entries).collect()
    assert all(r["blocked"] and r["host"] == "a.org" and r["capture"] == "capture" and r["_id"] == "_id" for r in found) and len(found) == 2
