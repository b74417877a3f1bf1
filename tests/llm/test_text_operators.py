"""Deduplication, repeats and token stores against brute force, on small made-up documents."""

import hashlib
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quarry.llm import exact_dedup, near_dedup, packing, repeats, token_files
from quarry.llm.run_index import RunIndex
from quarry.llm.shingles import Shingler, weighted
from quarry.llm.store import default_tokenizer
from quarry.llm.tokens import ChunkEncoder
from quarry.session import new_path

SCHEMA = "doc_id long, text string, digest string, start string"  # the last two clash with working names


def documents(spark, rows):
    return spark.createDataFrame([(i, t, "x", "y") for i, t in rows], SCHEMA)


def prose(seed, words):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    # Made-up texts: copies, near copies, nulls, empty and wordless texts, odd spaces, one very long.
    base, long_text = prose(1, 200), prose(2, 30_000)
    near = base.split(" ")
    near[100] = "changed"
    texts = [base, base.replace(" ", " \n ", 3), " ".join(near), None, "", "!!!", "???", "!!!", "a  b   c \t", "é 中 x",
             long_text, long_text + " end", prose(3, 40), prose(3, 40) + " " + prose(4, 40), "one", "one", "ab " * 120]
    return list(enumerate(texts))


def test_exact_copies_keep_the_smallest_id(spark, rows):
    import re

    got = {r["doc_id"]: r for r in exact_dedup.mark_copies(documents(spark, rows)).collect()}
    plain = {i: re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for i, t in rows}
    for i, text in plain.items():
        same = [j for j, other in plain.items() if other == text]
        assert (got[i]["keep_id"], got[i]["group_size"], got[i]["kept"]) == (min(same), len(same), i == min(same))
        assert got[i]["text_sha256"] == hashlib.sha256(text.encode()).hexdigest()
    left = exact_dedup.drop_copies(documents(spark, rows))
    assert left.count() == len(set(plain.values())) and left.columns == ["doc_id", "text", "digest", "start"]


def test_exact_copies_of_repeated_rows_and_null_ids(spark):
    got = exact_dedup.mark_copies(documents(spark, [(1, "a"), (1, "a"), (None, "a"), (None, "b")])).collect()
    assert sorted((r["doc_id"] or 0, r["keep_id"] or 0, r["group_size"], r["kept"]) for r in got) == [
        (0, 0, 1, True), (0, 1, 3, False), (1, 1, 3, True), (1, 1, 3, True)]


@pytest.mark.parametrize("drop", [exact_dedup.drop_copies, near_dedup.drop_near_copies])
@pytest.mark.parametrize("last", [9, 2**63 - 1])
def test_one_row_of_each_text_stays_whatever_its_id(spark, drop, last):
    # Made-up rows: stored twice, without ids, and different texts under one id.
    a, b, c, d = (prose(30 + i, 30) for i in range(4))
    docs = documents(spark, [(1, a), (1, a), (None, b), (None, b), (2, c), (3, c), (3, d), (last, a), (None, c)])
    left = drop(docs)
    assert left.columns == docs.columns
    assert sorted(r["text"] for r in left.collect()) == sorted([a, b, c, d])


def groups_of_all_pairs(rows):
    """The smallest id of each row's group, by comparing the weighted shingles of all pairs."""
    import re
    from collections import Counter
    from math import log

    shingles = {}
    for i, text in rows:
        w = re.findall(r"[0-9a-z\u0080-\U0010ffff]+", (text or "").lower())
        found = Counter(tuple(w[j : j + 5]) for j in range(max(1, len(w) - 4))) if w else {text or "": 1}
        shingles[i] = {s: 1 + log(n) for s, n in found.items()}
    group = {i: i for i in shingles}
    for i, a in shingles.items():
        for j in range(i):
            both = sum(min(x, shingles[j][s]) for s, x in a.items() if s in shingles[j])
            if both >= 0.8 * (sum(a.values()) + sum(shingles[j].values()) - both) - 1e-9:
                old, new = sorted((group[i], group[j]), reverse=True)
                group = {k: new if g == old else g for k, g in group.items()}
    return group


def test_near_copies_match_all_pairs(spark, rows):
    got = {r["doc_id"]: r["keep_id"] for r in near_dedup.mark_near_copies(documents(spark, rows)).collect()}
    assert got == groups_of_all_pairs(rows)


def test_pairs_whose_differing_part_repeats_are_found(spark):
    # Made-up texts: pairs that share their prose but repeat a line of their own 5, 20 or 100 times.
    rows = []
    for turn in range(90):
        base, times = prose(1000 + turn, 150), (5, 20, 100)[turn % 3]
        rows += [(2 * turn + side, " ".join([base] + [prose(5000 + 2 * turn + side, 3 + turn % 5)] * times)) for side in (0, 1)]
    want = groups_of_all_pairs(rows)
    got = {r["doc_id"]: r["keep_id"] for r in near_dedup.mark_near_copies(documents(spark, rows)).collect()}
    pairs = {i for i, g in want.items() if g != i}
    assert 10 < len(pairs) < 90
    assert not {i for i, g in got.items() if g != i} - pairs
    assert sum(got[i] == want[i] for i in pairs) >= 0.9 * len(pairs)


def test_pages_of_one_template_are_not_all_paired(spark):
    # Made-up pages: the same 260 words, and 40 of their own, so that no two are near copies.
    template = prose(77, 260)
    rows = [(i, f"{template} {prose(10_000 + i, 40)}") for i in range(400)]
    docs = documents(spark, rows)
    texts = docs.select("doc_id", "text")
    followers = docs.where("doc_id > 0").selectExpr("doc_id a", "0L b", "296D shingles", "doc_id component", "0L own")
    # Only a few pages begin their own part with the same word.
    assert near_dedup.pairs_by_rare_shingles(followers, texts).count() < 100
    assert all(r["kept"] for r in near_dedup.mark_near_copies(docs).collect())


def test_texts_without_spaces_have_many_words():
    # Made-up strings of Han, kana and Thai characters; one character in the middle differs.
    shingler, rng = Shingler(), random.Random(9)
    for first, last in [(0x4E00, 0x9FA5), (0x3041, 0x3096), (0x0E01, 0x0E2E), (0x20000, 0x2A6D6)]:
        text = "".join(chr(rng.randint(first, last)) for _ in range(200))
        changed = text[:100] + chr(first + (text[100] == chr(first))) + text[101:]
        assert near_dedup.jaccard(shingler, pa.array([text]), pa.array([changed]))[0] > 0.9
    same = pa.array(["one two three four five six", "été à la plage"]), pa.array(["one，two。three “four”—five\u3000six", "été… à «la» plage！"])
    assert near_dedup.jaccard(shingler, *same).tolist() == [1, 1]


def test_similar_followers_share_an_early_rare_shingle():
    # Made-up edits of one text: the leader and pairs of followers of any similarity.
    rng, shingler, similar = random.Random(8), Shingler(), 0
    for turn in range(300):
        leader = prose(turn, 120).split(" ")
        edited = lambda words, n: [rng.choice("xyz") * 3 + str(rng.random()) if i in rng.sample(range(120), n) else w
                                   for i, w in enumerate(words)]
        left = edited(leader, 1)
        texts = pa.array([" ".join(left), " ".join(edited(left, rng.randrange(2))[rng.randrange(9):])])
        row, shingles, place = near_dedup.rare_shingles(shingler, texts, pa.array([" ".join(leader)] * 2))
        if near_dedup.jaccard(shingler, texts[:1], texts[1:])[0] < near_dedup.SIMILARITY:
            continue
        similar += 1
        text_of, _, weights = weighted(*shingler.hashes(texts))
        sizes = np.bincount(text_of, weights)
        bound = [near_dedup.BEFORE_IN_LARGER] * 2
        bound[sizes.argmin()] = near_dedup.BEFORE_IN_SMALLER
        early = [set(shingles[(row == i) & (place <= bound[i] * sizes[i] + near_dedup.ROUNDING)].tolist()) for i in (0, 1)]
        assert early[0] & early[1]
    assert similar > 50


def test_run_index_finds_every_repeat():
    rng = random.Random(5)
    for _ in range(100):
        text = np.array([rng.choice([0, 1, 2, 2, 3]) for _ in range(rng.randrange(1, 150))], np.int16)
        length, seen = rng.randrange(1, 9), set()
        found = RunIndex(text).repeated(length)
        for i in range(len(text) - length + 1):
            if text[i : i + length].all():
                string = text[i : i + length].tobytes()
                assert found[i] == (string in seen)
                seen.add(string)


def check_repeats(spark, rows, length=100):
    seen = set()
    got = {r["doc_id"]: r for r in repeats.without_repeats(documents(spark, rows), length).collect()}
    for i, text in rows:
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for at in range(len(data) - length + 1):
            string = data[at : at + length]
            if string in seen:
                gone[at : at + length] = True
            seen.add(string)
        kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
        spans = int((np.diff(np.concatenate([[0], gone.astype(int)])) == 1).sum())
        assert (bytes(got[i]["kept"]), got[i]["n_bytes"], got[i]["n_removed"], got[i]["n_spans"]) == (
            kept, len(data), int(gone.sum()), spans)


def test_repeated_passages_match_brute_force(spark, rows):
    check_repeats(spark, rows)


def test_no_task_gets_all_that_surrounds_a_common_passage(spark, monkeypatch):
    # Made-up texts: one passage stands in all of them, each time between other words.
    monkeypatch.setattr(repeats, "SAMPLED", 1, raising=False)
    monkeypatch.setattr(repeats, "COMMON", 50, raising=False)
    largest, spans = [], repeats.repeated_spans

    def watched(found, *rest):
        sizes = found.where("stretch IS NOT NULL").groupBy("anchor").agg(F.sum(F.length("stretch")).alias("n"))
        largest.append(sizes.agg(F.max("n")).first()[0])
        return spans(found, *rest)

    monkeypatch.setattr(repeats, "repeated_spans", watched)
    passage = prose(20, 60)
    check_repeats(spark, [(i, f"{prose(100 + i, 150)} {passage} {prose(900 + i, 150)}") for i in range(400)])
    assert largest[0] < 10_000


def test_repeated_rows_keep_one_text(spark):
    # Made-up texts: a row stored three times, another text with the same id, and a later copy.
    text, other = prose(6, 60), prose(7, 60)
    docs = documents(spark, [(1, text), (1, text), (1, other), (1, text), (2, other), (3, "short"), (3, "short")])
    got = sorted((r["doc_id"], bytes(r["kept"]).decode()) for r in repeats.without_repeats(docs).collect())
    assert got == sorted([(1, ""), (1, ""), (1, text), (1, other), (2, ""), (3, "short"), (3, "short")])


def test_chunk_encoder_equals_the_tokenizer():
    import pyarrow as pa

    encoder, rng = ChunkEncoder(default_tokenizer()), random.Random(3)
    pieces = [" ", " ", "  ", "\n", "\t", "a", "I'm", "x1", "é", "中", "\x1c", "'s", "!!", "\r\n", "<|endoftext|>"]
    texts = ["".join(rng.choices(pieces, k=rng.randrange(14))) for _ in range(3000)]
    flat, counts = encoder.encode(pa.array(texts))
    whole = encoder.tokenizer.encode_batch(texts, add_special_tokens=False)
    assert [x.tolist() for x in np.split(flat, np.cumsum(counts)[:-1])] == [e.ids for e in whole]


def test_variable_length_coding_round_trips():
    values = np.array([0, 255, 256, 65_535, 65_536, 2**24 - 1, 2**24, 2**32 - 1, 7], np.uint32)
    for n in range(len(values) + 1):
        control, data = token_files.encode_ranks(values[:n])
        assert token_files.decode_ranks(control, data, n).tolist() == values[:n].tolist()


def token_ids(rows, end_id):
    tokenizer = ChunkEncoder(default_tokenizer()).tokenizer
    return {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, end_id] for i, t in rows}


def test_token_store_round_trips_in_order(spark, rows):
    path = new_path(spark, "test-tokens")
    token_files.write_tokens(documents(spark, rows[::-1]), default_tokenizer(), path)
    start = 0
    got = {r["doc_id"]: r for r in token_files.read_tokens(spark, path).collect()}
    for i, ids in sorted(token_ids(rows, 0).items()):
        assert np.frombuffer(got[i]["ids"], "<u4").tolist() == ids and got[i]["start"] == start
        start += len(ids)


def test_packing_places_every_id_once(spark, rows):
    pieces = packing.pack(documents(spark, rows).coalesce(1), default_tokenizer(), length=256).collect()
    for i, ids in token_ids(rows, 1).items():
        own = sorted((p["start"], np.frombuffer(p["ids"], "<u4").tolist()) for p in pieces if p["doc_id"] == i)
        assert sum((x for _, x in own), []) == ids
    sequences = {}
    for p in sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"])):
        assert p["offset"] == sequences.get(p["sequence_id"], 0)
        sequences[p["sequence_id"]] = p["offset"] + p["length"]
    assert max(sequences.values()) <= 256
    assert sum(sequences.values()) > 0.85 * 256 * len(sequences)


def test_empty_tables_give_empty_results(spark):
    none = documents(spark, [])
    path = new_path(spark, "test-no-tokens")
    token_files.write_tokens(none, default_tokenizer(), path)
    results = [exact_dedup.mark_copies(none), near_dedup.mark_near_copies(none), repeats.without_repeats(none),
               token_files.read_tokens(spark, path), packing.pack(none, default_tokenizer())]
    assert [r.count() for r in results] == [0] * 5


def test_shingling_takes_little_memory_however_much_text_arrives_at_once():
    text = pa.array([" ".join(f"word{i * 997 + j}" for j in range(400)) for i in range(2000)])
    ids = pa.array(range(len(text)))
    texts = pa.RecordBatch.from_arrays([ids, text], ["doc_id", "text"])
    pairs = pa.RecordBatch.from_arrays([ids, ids, text, text], ["a", "b", "text_a", "text_b"])
    for run, batch in ((near_dedup.text_bands, texts), (near_dedup.similar_pairs, pairs)):
        next(run(iter([batch.slice(0, 1)])))  # fills tables that are kept
        tracemalloc.start()
        rows = sum(out.num_rows for out in run(iter([batch])))
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert rows == len(text)
        assert peak < 60e6
