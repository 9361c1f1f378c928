"""Document operators against plain versions of what they compute."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

import corpus_pipeline
from stowage.llm import balanced_shards, decontamination, language_model, length_buckets, near_duplicates, quality_rules, repeated_passages, token_codes
from stowage.llm.token_ids import read_tokenizer

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lowered(text: str | None) -> list[str]:
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def by_id(df) -> dict:
    return {r["doc_id"]: r for r in df.collect()}


def test_quality_measures(docs, texts, no_docs):
    found = by_id(quality_rules.ledger(docs, ["doc_id"]))
    for i, text in enumerate(texts):
        words = WORD.findall(text or "")
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {k + j for k, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for j in range(3)}
        row = found[i]
        assert (row["n_words"], row["word_chars"]) == (len(words), sum(map(len, words)))
        assert (row["n_dup_lines"], row["n_repeat_words"]) == (len(lines) - len(set(lines)), len(repeated))
        assert bool(row["failed"] & quality_rules.rule_bit("few_words")) == (len(words) < 50)
    assert quality_rules.keep_passing(docs).columns == docs.columns
    assert quality_rules.keep_passing(no_docs).count() == 0


def test_ablations_count_what_each_rule_removes(docs):
    rows = quality_rules.ledger(docs, ["doc_id"])
    few = quality_rules.rule_bit("few_words")
    failed = [r["failed"] & quality_rules.WEB_TEXT.mask for r in rows.collect()]
    found = {r["rule"]: r for r in quality_rules.ablations(rows, quality_rules.WEB_TEXT).collect()}
    assert set(found) == set(quality_rules.RULES)
    assert (found["few_words"]["failed"], found["few_words"]["only"]) == (sum(bool(f & few) for f in failed), failed.count(few))


def test_near_duplicates(docs, texts, no_docs):
    found = by_id(near_duplicates.near_duplicate_groups(docs))
    sets = []
    for text in texts:
        words = lowered(text)
        sets.append({tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    assert [found[i]["component_id"] for i in range(len(texts))] == group
    assert [found[i]["n_shingles"] for i in range(len(texts))] == [len(s) for s in sets]
    assert near_duplicates.keep_one_of_each(docs).count() == len(set(group))
    assert near_duplicates.keep_one_of_each(no_docs).count() == 0


def test_pipeline_drops_copies_from_four_fifths_on(spark):
    words = [f"w{i}" for i in range(504)]
    edited = [f"x{i}" if i % 50 == 25 else w for i, w in enumerate(words)]
    pairs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(edited))], "doc_id long, text string")
    assert near_duplicates.keep_one_of_each(pairs).count() == 2
    assert corpus_pipeline.drop_near_copies(spark, pairs, "").count() == 1
    for percent in (80, 85, 95):
        width = near_duplicates.band_width(percent)
        assert (1 - (percent / 100) ** width) ** (near_duplicates.BINS // width) < 0.0001


def test_leftover_pairs_meet_in_the_first_bucket_they_share():
    # Both signatures keep the same bytes everywhere, yet only the fourth bucket is shared.
    shingles = pa.array([list(range(100))] * 2, pa.list_(pa.int64()))
    buckets = [[10 * b + (i if b != 3 else 0) for b in range(32)] for i in range(2)]
    rows = {"side": [2, 2], "id": [1, 2], "component": [1, 2], "size": [100, 100], "band": [3, 3], "signature": [bytes(256)] * 2, "bands": buckets, "shingles": shingles}
    links = near_duplicates._linked_blocks(85)(pa.table(rows)).to_pylist()
    assert {frozenset(r.values()) for r in links} == {frozenset((1, 2))}


def test_repeated_passages(docs, texts, no_docs):
    data = [(t or "").encode() for t in texts]
    seen = Counter(t[i : i + 200] for t in data for i in range(len(t) - 199))
    for crowd in (5_000, 1):
        found = by_id(repeated_passages.repeated_bytes(docs, ["doc_id"], crowd=crowd))
        for i, text in enumerate(data):
            gone = np.zeros(len(text), bool)
            for k in range(len(text) - 199):
                if seen[text[k : k + 200]] > 1:
                    gone[k : k + 200] = True
            left = np.frombuffer(text, np.uint8)[~gone].tobytes()
            row = found[i]
            assert (row["n_bytes"], row["n_removed"], row["kept_sha256"]) == (len(text), gone.sum(), hashlib.sha256(left).hexdigest())
    assert repeated_passages.without_repeats(docs).columns == docs.columns
    assert repeated_passages.without_repeats(no_docs).count() == 0


def test_token_codes(docs, texts, no_docs):
    tokenizer, at = Tokenizer.from_str(read_tokenizer()), 0
    found = by_id(token_codes.stored_documents(docs, end=2))
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert tuple(found[i])[1:] == (at, len(ids), zlib.crc32(ids.tobytes()))
        at += len(ids)
    assert token_codes.stored_documents(no_docs, end=2).count() == 0


def test_a_segment_gives_any_id():
    ids = np.random.default_rng(3).choice([0, 255, 256, 65_535, 65_536, 2**24, 2**32 - 1], 3000).astype(np.uint32)
    segment = token_codes.Segment(token_codes.pack(ids))
    assert (segment.ids() == ids).all()
    assert [segment[i] for i in range(len(ids))] == ids.tolist()


def test_language_model(docs, texts):
    found = by_id(language_model.held_out_scores(docs))
    tokens = {i: [*lowered(t), None] for i, t in enumerate(texts)}
    held = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i in tokens}
    counts = Counter(w for i, words in tokens.items() if not held[i] for w in words)
    total = sum(counts.values())
    for i, words in tokens.items():
        row = found[i]
        assert (row["held_out"], row["n_tokens"], row["train_tokens"]) == (held[i], len(words), total)
        assert math.isclose(row["base_score"], sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words), rel_tol=1e-9)
    assert sum(r["score"] for r in found.values()) > sum(r["base_score"] for r in found.values())


def test_language_model_knows_pairs_seen_once(docs, texts):
    tokens = {i: [None, *lowered(t), None] for i, t in enumerate(texts)}
    trained = [words for i, words in tokens.items() if zlib.crc32(str(i).encode()) % 7 != 2]
    counts = Counter(w for words in trained for w in words[1:])
    pairs = Counter(p for words in trained for p in zip(words, words[1:]))
    once, twice = (sum(n == k for n in pairs.values()) for k in (1, 2))
    discount = once / (once + 2 * twice)
    shares = {p: (n - discount) / counts[p[0]] for p, n in pairs.items()}
    used = Counter()
    for (word, _), share in shares.items():
        used[word] += share
    total = sum(counts.values()) + len(counts) + 1
    for i, row in by_id(language_model.held_out_scores(docs)).items():
        exact = [math.log10(max(1e-4, 1 - used[a]) * (counts[b] + 1) / total + shares.get((a, b), 0)) for a, b in zip(tokens[i], tokens[i][1:])]
        # Probabilities are kept in steps of a thirty-second of a power of ten.
        assert abs(row["score"] - sum(exact)) <= len(exact) / 60


def test_shards(docs, texts, no_docs):
    rows = balanced_shards.assign_shards(docs, shards=5).collect()
    slots: dict[int, list[int]] = {}
    for row in rows:
        slots.setdefault(row["shard"], []).append(row["slot"])
    assert sorted(r["doc_id"] for r in rows) == list(range(len(texts)))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert balanced_shards.assign_shards(no_docs, shards=5).count() == 0


def test_copies_share_as_few_shards_as_possible(spark):
    texts = ["large"] * 150 + ["middle"] * 60 + ["small"] * 30 + [f"pair {i // 2}" for i in range(40)] + [f"single {i}" for i in range(120)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found: dict[str, set[int]] = {}
    rows = balanced_shards.assign_shards(docs, shards=4).collect()
    for row in rows:
        found.setdefault(texts[row["doc_id"]], set()).add(row["shard"])
    assert len(found.pop("large")) == 2
    assert all(len(shards) == 1 for shards in found.values())
    assert sorted((r["shard"], r["slot"]) for r in rows) == [(s, i) for s in range(4) for i in range(100)]


def test_packing(docs, texts, no_docs):
    rows = length_buckets.packed_batches(docs, longest=256, buckets=4, budget=1024).collect()
    assert {r["doc_id"] for r in rows} == set(range(len(texts)))
    widths: dict[int, list[int]] = {}
    for row in rows:
        assert row["n_tokens"] <= row["width"]
        widths.setdefault(row["batch"], []).append(row["width"])
    assert all(sum(w) <= 1024 and len(set(w)) == 1 for w in widths.values())
    assert length_buckets.packed_batches(no_docs).count() == 0


def test_packed_pieces_hold_the_tokens(docs, texts):
    tokenizer = Tokenizer.from_str(read_tokenizer())
    rows = length_buckets.packed_batches(docs, longest=256, buckets=4, budget=1024).collect()
    found: dict[int, list[int]] = {i: [] for i in range(len(texts))}
    for row in sorted(rows, key=lambda r: (r["doc_id"], r["piece"])):
        assert (row["first_token"], row["n_tokens"]) == (len(found[row["doc_id"]]), len(row["ids"]))
        found[row["doc_id"]] += row["ids"]
    assert found == {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for i, t in enumerate(texts)}
    assert len({(r["batch"], r["place"]) for r in rows}) == len(rows)
    assert length_buckets.packed_batches(docs, with_ids=False).columns == [c for c in rows[0].asDict() if c != "ids"]


def test_best_bounds_waste_least():
    lengths, counts = [1, 2, 3, 7, 8, 20], [5, 1, 4, 2, 9, 1]

    def padding(bounds: list[int]) -> int:
        return sum(n * (min(b for b in bounds if b >= x) - x) for x, n in zip(lengths, counts))

    options = [[a, b, 20] for a in lengths for b in lengths if a < b < 20]
    assert padding(length_buckets.best_bounds(lengths, counts, 3)) == min(map(padding, options))


def test_benchmark_leaks(spark, docs, texts, no_docs):
    item = " ".join(texts[3].split()[80:110])
    edited = item.replace(item[60:63], "zz", 1)
    benchmark = spark.createDataFrame([(1, edited), (2, "a text that no document holds, made up"), (3, None), (4, "short")], "item_id long, text string")
    found = decontamination.leaked_passages(docs, benchmark, ["doc_id"], percent=10).collect()
    assert {r["item_id"] for r in found} == {1}
    assert {r["doc_id"] for r in found} == {i for i, t in enumerate(texts) if item in " ".join((t or "").split())}
    assert decontamination.without_leaks(docs, benchmark, percent=10).columns == docs.columns
    assert decontamination.leaked_passages(no_docs, benchmark, ["doc_id"]).count() == 0


def test_leaks_match_plain_edit_distance(spark):
    """Random items with random edits, against the smallest edit distance to any part of the text."""

    def distance(item: bytes, text: bytes) -> int:
        row = np.zeros(len(text) + 1, int)
        for i, byte in enumerate(item, 1):
            step = np.minimum(row[:-1] + (np.frombuffer(text, np.uint8) != byte), row[1:] + 1)
            reach = np.minimum.accumulate(np.append(i, step) - np.arange(len(row)))
            row = reach + np.arange(len(row))
        return int(row.min())

    rng = random.Random(4)
    letters = "abcdefgh "
    items = ["".join(rng.choices(letters, k=n)).strip() for n in (24, 41, 60, 61, 75, 100, 130, 240) for _ in range(3)]
    texts = []
    for item in items:
        for edits in range(0, len(item) // 7, 2):
            copy = list(item)
            for _ in range(edits):
                at = rng.randrange(len(copy))
                copy[at : at + 1] = rng.choice(["", "x", copy[at] + "y"])
            texts.append("".join(rng.choices(letters, k=50)) + "".join(copy) + "".join(rng.choices(letters, k=50)))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    for percent in (5, 10):
        found = {(r["doc_id"], r["item_id"]): r for r in decontamination.leaked_passages(docs, benchmark, ["doc_id"], percent=percent).collect()}
        expected = {(d, i) for d, t in enumerate(texts) for i, item in enumerate(items) if distance(item.encode(), t.encode()) <= len(item) * percent // 100}
        assert set(found) == expected
        assert all(r["edits"] == distance(items[i].encode(), texts[d][r["start_byte"] : r["end_byte"]].encode()) for (d, i), r in found.items())


def test_short_items_are_found_as_whole_words(spark):
    docs = spark.createDataFrame([(1, "So: YES, it is"), (2, "yesterday, eyes"), (3, "éyes"), (4, "no\tway at all")], "doc_id long, text string")
    benchmark = spark.createDataFrame([("a", "yes"), ("b", "Yes"), ("c", "no way"), ("d", " ")], "item_id string, text string")
    found = decontamination.leaked_passages(docs, benchmark, ["doc_id"], block_bytes=4).collect()
    assert {tuple(r)[:4] for r in found} == {(1, "a", 4, 7), (1, "b", 4, 7), (4, "c", 0, 6)}


def test_equal_rows_leave_one_document(spark, texts):
    """A document that the table holds twice stays once, with its whole text."""
    rows = [(1, texts[3]), (1, texts[3]), (2, texts[11]), (2, texts[0]), (None, texts[4])]
    kept = near_duplicates.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string"), percent=80)
    assert sorted((r["doc_id"] or 0, r["text"]) for r in kept.collect()) == sorted((i or 0, t) for i, t in set(rows))
    assert corpus_pipeline.cut_repeated_passages(spark, kept.where("doc_id = 1"), "").first()["text"] == texts[3]


def test_labels_spread_until_copies_are_together(spark):
    """Groups of 2 to 40 copies in shards with little room: each round leaves fewer links between shards."""
    rows = [(g, g * 1000 + i) for g in range(120) for i in range(2 + g % 39)]
    shards, total = 6, len(rows)
    table = spark.createDataFrame(rows, "copy_of long, id long").selectExpr("copy_of", "cast(pmod(xxhash64(id), 6) as int) as shard")

    def cut(rounds: int) -> int:
        found = balanced_shards.spread_labels(table, ["copy_of"], [total // shards + 40] * shards, rounds)
        placed = found.groupBy("copy_of", "shard").agg({"n": "sum"}).collect()
        assert sum(r["sum(n)"] for r in placed) == total
        sizes = Counter()
        for r in placed:
            sizes[r["copy_of"]] += r["sum(n)"]
        return sum(n * n for n in sizes.values()) - sum(r["sum(n)"] ** 2 for r in placed)

    by_hash, one, many = cut(0), cut(1), cut(8)
    assert by_hash > 3 * one and one > many
