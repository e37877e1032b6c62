"""Operators on documents against brute-force versions over small made-up rows."""

import hashlib
import re
import time
from collections import Counter

import numpy as np
import xxhash
from pyspark.sql import functions as F

from sensorlake.llm.decontaminate import mark_contaminated
from sensorlake.llm.host_quality import judge_documents
from sensorlake.llm.line_chunks import line_chunks, remove_repeated_chunks
from sensorlake.llm.simhash import drop_near_duplicates, near_duplicate_groups, tile_links, with_component
from sensorlake.llm.suffix_dedup import packed_texts, remove_repeated_strings, unpacked

ASCII_LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def measures(text):
    w = words(text)
    windows = Counter(zip(w, w[1:], w[2:]))
    hit = {i + k for i in range(len(w) - 2) if windows[tuple(w[i : i + 3])] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if words(x)]
    return (
        len(w),
        sum(map(len, w)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(hit),
    )


def test_quality_measures_and_verdicts(documents):
    rows = judge_documents(documents, into="quality").collect()
    assert len(rows) == documents.count()
    for r in rows:
        q = r["quality"]
        got = (q["n_words"], q["word_chars"], q["n_symbols"], q["n_dup_lines"], q["n_repeat_words"])
        assert got == measures(r["text"]), r["doc_id"]
        assert q["base_failed"] == (got[0] < 50 or 100 * got[4] > 50 * got[0])
        assert not (q["base_failed"] and q["kept"])


def test_a_bad_host_loses_its_passing_documents(spark):
    good, bad = " ".join(f"w{i}" for i in range(60)), "short"
    rows = [(i, good, f"good{i % 5}") for i in range(200)] + [(1000 + i, bad if i else good, "bad") for i in range(300)]
    judged = judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    kept = {r["doc_id"] for r in judged.where("quality.kept").select("doc_id").collect()}
    assert kept == set(range(200))


def test_long_lines_and_many_lines_take_little_time(spark):
    one_line, many_lines = "word " * 60_000, "\n".join(f"line {i}" for i in range(30_000))
    rows = [(1, one_line), (2, " \n" + one_line), (3, many_lines), (4, many_lines)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    began = time.monotonic()
    left = {r["doc_id"]: r["text"] for r in remove_repeated_chunks(docs).collect()}
    assert time.monotonic() - began < 30
    assert left == dict(rows[:3]) | {4: ""}


def test_chunks_join_to_the_text_and_repeats_go(documents):
    whole = documents.select("text", F.array_join(line_chunks(F.col("text")), "\n").alias("again")).collect()
    assert all((r["text"] or "") == r["again"] for r in whole)
    got = remove_repeated_chunks(documents)
    assert got.columns == [*documents.columns, "chunks"]
    rows = got.collect()
    before = {(r["doc_id"], r["text"]) for r in documents.collect()}
    assert len(rows) == documents.count()
    by_id = {r["doc_id"]: r for r in rows}
    assert by_id[90]["text"] is None and by_id[93]["text"] == "only three Words"
    # Seven later holders of the passage lose lines; what is left is a part of what they had.
    assert all(by_id[i]["chunks"]["n_removed"] > 0 for i in range(61, 68))
    texts = dict(before)
    for i in range(61, 68):
        assert len(by_id[i]["text"]) < len(texts[i])
        assert set(by_id[i]["text"].split("\n")) <= set(texts[i].split("\n"))
    # No line is lost from the corpus.
    lines = lambda found: {line for _, t in found for line in (t or "").split("\n") if line.strip()}
    assert lines(before) == lines((r["doc_id"], r["text"]) for r in rows)


def test_shared_passages_of_any_length_go_whole(spark):
    # Made-up lines; every passage stands between other lines in each of its three documents.
    rows, expected = [], {}
    for n in range(2, 11):
        for spaced in (0, 1):
            passage = "\n\n".join(f"passage {n} {spaced} line {i}" for i in range(n))
            passage = passage if spaced else passage.replace("\n\n", "\n")
            for copy in range(3):
                i = 100 * n + 10 * spaced + copy
                before, after = (f"{side} {i} a\n{side} {i} b\n{side} {i} c" for side in ("before", "after"))
                rows.append((i, f"{before}\n{passage}\n{after}"))
                expected[i] = f"{before}\n{after}" if copy else rows[-1][1]
    # A single shared line is no passage, nor is a heading between empty lines.
    rows += [(1, "one\nshared line\ntwo"), (2, "three\nshared line\nfour")]
    rows += [(3 + i, f"text {i}\n\nShared heading\n\n{i} more\n{i} end") for i in range(40)]
    expected |= dict(rows[-42:])
    got = remove_repeated_chunks(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["text"] for r in got} == expected
    assert all((r["chunks"]["n_removed"] > 0) == (r["text"] != dict(rows)[r["doc_id"]]) for r in got)


def simhash(text):
    w = words((text or "").translate(ASCII_LOWER))
    shingles = [" ".join(w[i : i + 4]) for i in range(max(len(w) - 3, 1))] if w else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_groups(documents):
    rows = with_component(near_duplicate_groups(documents)).collect()
    prints = {}
    for r in documents.collect():
        prints.setdefault((r["doc_id"], simhash(r["text"])), None)
    assert {(r["doc_id"], r["print"] % 2**64) for r in rows} == set(prints)
    values = sorted({p for _, p in prints})
    group = {v: v for v in values}
    for _ in values:
        for a in values:
            for b in values:
                if (a ^ b).bit_count() <= 4:
                    group[a] = group[b] = min(group[a], group[b])
    lowest = {}
    for i, p in prints:
        if i is not None:
            lowest[group[p]] = min(i, lowest.get(group[p], i))
    assert all(r["component_id"] == lowest[group[r["print"] % 2**64]] for r in rows)
    kept = drop_near_duplicates(documents)
    assert kept.columns == documents.columns
    assert kept.count() == len({group[p] for _, p in prints})


def test_tiles_lose_no_link():
    draw = np.random.default_rng(1)
    base = draw.integers(-(2**63), 2**63, 300)
    flips = (np.int64(1) << draw.integers(0, 63, (3, 300))).astype(np.int64)
    values = np.unique(np.concatenate([base, base ^ flips[0], base ^ flips[0] ^ flips[1] ^ flips[2]]))
    left, right = values[::2], values[1::2]
    parent = {int(v): int(v) for v in values}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in tile_links(left, right):
        assert int(np.bitwise_count(a ^ b)) <= 4
        parent[root(int(a))] = root(int(b))
    for a in left:
        for b in right[np.bitwise_count(right ^ a) <= 4]:
            assert root(int(a)) == root(int(b))


def test_only_a_to_z_lose_their_case_in_benchmark_words(spark):
    texts = {1: "ΟΔΟΣ ΑΒ", 2: "ΟΔΟΣ.ΑΒ", 3: "xΟΔΟΣ", 4: "οδος"}
    docs = spark.createDataFrame([*texts.items()], "doc_id long, text string")
    rows = mark_contaminated(docs, spark.createDataFrame([(1, "ΟΔΟΣ")], "item_id long, text string")).collect()
    assert {r["doc_id"]: r["benchmark"]["n_hit"] for r in rows} == {1: 1, 2: 1, 3: 0, 4: 0}


def test_benchmark_overlap(spark, documents):
    texts = {r["doc_id"]: r["text"] for r in documents.collect() if r["text"]}
    tokens = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(ASCII_LOWER))
    passage = lambda i, a, b: " , ".join(tokens(texts[i])[a:b]).upper().replace("É", "é")
    items = [(1, passage(60, 30, 75)), (2, passage(80, 0, 13)), (3, "Only: THREE words"), (4, None), (5, "..."), (10, "same " * 20)]
    items += [(1, items[0][1]), (6, "nothing of this is in any text at all, not even one window of it")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    windows = {}
    for item, text in items:
        w = tokens(text)
        for i in range(max(len(w) - 12, 1) if w else 0):
            windows.setdefault(tuple(w[i : i + 13]), set()).add(str(item))
    rows = mark_contaminated(documents, benchmark).collect()
    assert len(rows) == documents.count()
    found = 0
    for r in rows:
        w, hit, held = tokens(r["text"]), set(), set()
        for window, ids in windows.items():
            for i in range(len(w) - len(window) + 1):
                if tuple(w[i : i + len(window)]) == window:
                    hit.update(range(i, i + len(window)))
                    held |= ids
        b = r["benchmark"]
        assert (b["n_words"], b["n_hit"], b["items"]) == (len(w), len(hit), sorted(held)), r["doc_id"]
        assert b["contaminated"] == (len(hit) > 0 and 20 * len(hit) >= len(w))
        found += bool(hit)
    assert found > 8


def test_repeated_strings(documents):
    size = 200
    texts = [(r["doc_id"], (r["text"] or "").encode()) for r in documents.collect()]
    counts = Counter(t[i : i + size] for _, t in texts for i in range(len(t) - size + 1))
    expected = []
    for doc_id, t in texts:
        gone = bytearray(len(t))
        for i in range(len(t) - size + 1):
            if counts[t[i : i + size]] > 1:
                gone[i : i + size] = b"\1" * size
        spans = len(re.findall(b"\1+", bytes(gone)))
        expected.append((doc_id, len(t), hashlib.sha256(bytes(c for c, g in zip(t, gone) if not g)).hexdigest(), spans))
    got = remove_repeated_strings(documents).collect()
    got = [(r["doc_id"], r["n_bytes"], hashlib.sha256(r["kept"]).hexdigest(), r["n_spans"]) for r in got]
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_texts_travel_packed(spark):
    texts = ["", None, "é" * 3, "the pump was checked and the valve was closed " * 40]
    rows = packed_texts(spark.createDataFrame(list(enumerate(texts)), "row long, text string")).orderBy("row").collect()
    assert [unpacked(bytes(r["packed"]), r["size"]).decode() for r in rows] == [text or "" for text in texts]
    assert len(rows[3]["packed"]) < len(texts[3]) / 10


def test_repeated_strings_keep_ids_of_any_kind(spark):
    # Made-up texts: a hot passage in most documents, over several tasks.
    hot = "".join(chr(97 + i * i % 23) for i in range(260))
    for kind, ids in (("long", [None, 2**53 + 1, *range(40)]), ("string", [None, "9007199254740993", *map(str, range(40))])):
        rows = [(i, chr(48 + n) + hot + chr(48 + n)) for n, i in enumerate(ids)]
        docs = spark.createDataFrame(rows, f"doc_id {kind}, text string").repartition(5)
        got = {r["doc_id"]: (bytes(r["kept"]).decode(), r["n_spans"]) for r in remove_repeated_strings(docs).collect()}
        assert got == {i: (2 * chr(48 + n), 1) for n, i in enumerate(ids)}


def test_empty_tables(spark, documents):
    none = documents.limit(0)
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert judge_documents(none).count() == 0
    assert remove_repeated_chunks(none).count() == 0
    assert drop_near_duplicates(none).count() == 0
    assert remove_repeated_strings(none).count() == 0
    assert mark_contaminated(none, benchmark).count() == 0
    assert mark_contaminated(documents, benchmark).where("benchmark.n_hit > 0").count() == 0
