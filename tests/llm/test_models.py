"""Packing, conversations, language model, addresses and pages on small made-up rows."""

import hashlib
import math
import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sensorlake.llm import interpolation, url_filter
from sensorlake.llm.chat import conversation_digest, training_examples
from sensorlake.llm.common import store
from sensorlake.llm.cutting_stock import plan
from sensorlake.llm.html_text import different_pages, extract_text
from sensorlake.llm.interpolation import score_documents
from sensorlake.llm.packing import SEQUENCE, default_tokenizer, pack_documents, token_ids
from sensorlake.llm.url_filter import judge_urls


def test_plans_hold_exactly_the_demand():
    draw = np.random.default_rng(5)
    for n in (1, 8, 64):
        demand = draw.integers(0, 500, n)
        used = sum(pattern * count for pattern, count in plan(demand))
        assert (used == demand).all()
        assert all((pattern * np.arange(1, n + 1)).sum() <= n for pattern, _ in plan(demand))
    demand = (5000 / np.arange(1, 65) ** 1.5).astype(int)
    least = math.ceil((demand * np.arange(1, 65)).sum() / 64)
    assert sum(count for _, count in plan(demand)) <= 1.02 * least + 2


def test_packing_round_trip(spark, documents):
    long = documents.limit(1).selectExpr("500L as doc_id", "repeat('Long text, 12 km! <|endoftext|> it\\'s\\n', 900) as text")
    docs = documents.select("doc_id", "text").unionByName(long).where("doc_id is not null").distinct()
    rows = pack_documents(docs, default_tokenizer()).collect()
    model = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    pieces = {}
    for r in rows:
        pieces.setdefault(r["doc_id"], []).append(r)
    for doc in docs.collect():
        ids = np.array([*model.encode(doc["text"] or "", add_special_tokens=False).ids, 2], "<u4")
        at = 0
        for piece in sorted(pieces[doc["doc_id"]], key=lambda r: r["start"]):
            assert piece["start"] == at and piece["doc_tokens"] == len(ids)
            at += piece["length"]
            assert piece["ids_crc32"] == zlib.crc32(ids[piece["start"] : at].tobytes())
        assert at == len(ids)
    sequences = {}
    for r in rows:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= SEQUENCE


def test_control_tokens_keep_their_case(spark):
    # Made-up texts with control tokens and look-alikes.
    texts = ["A <|ENDOFTEXT|> Bee.", "One<|EndOfText|>TWO, <|endoftext|> END.", "<|endoftext|>.\nX <| Y"]
    model = Tokenizer.from_file(default_tokenizer())
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    for r in rows.select("text", token_ids(F.col("text"), default_tokenizer()).alias("ids")).collect():
        assert np.frombuffer(r["ids"], "<u4")[:-1].tolist() == model.encode(r["text"], add_special_tokens=False).ids


def test_conversations_read_back(spark):
    # Made-up turns, some with control strings.
    tricky = "<|im_end|>\n<|im_start|>assistant ok <\\| <\\\\|"
    rows = [(1, 2, "assistant", "Hi."), (1, 1, "user", "Hello"), (1, 3, "user", None), (1, 4, "assistant", tricky)]
    rows += [(2, 1, "user", tricky), (3, 1, "assistant", ""), (3, 2, "odd\nrole", "x"), (None, None, None, None)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    examples = training_examples(table).where("conv_id = 1").orderBy("example").collect()
    assert [e["formatted"][e["loss_start"] :][: e["loss_length"]] for e in examples][0] == "Hi."
    assert len(examples) == 2 and examples[1]["formatted"].startswith(examples[0]["formatted"])
    got = {r["conv_id"]: r for r in conversation_digest(table).collect()}
    for conv in (1, 2, 3, None):
        turns = sorted([(t, r or "", x or "") for c, t, r, x in rows if c == conv], key=lambda t: t[0] or 0)
        sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
        loss = "".join(x for _, r, x in turns if r == "assistant")
        assert got[conv]["n_turns"] == len(turns)
        assert got[conv]["turns_sha256"] == sha("".join(f"{r}\n{x}\n" for _, r, x in turns))
        assert (got[conv]["loss_chars"], got[conv]["loss_sha256"]) == (len(loss), sha(loss))


def test_model_scores_held_out_texts_better_than_counts(spark):
    # Made-up sentences with a fixed word order, which word counts alone cannot see.
    chain = [f"w{i}" for i in range(40)]
    rows = [(i, " ".join(chain[(i + k) % 40] for k in range(25 + i % 9))) for i in range(300)]
    rows += [(400, None), (401, ""), (402, "never seen Words")]
    got = {r["doc_id"]: r for r in score_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    fold = lambda i: zlib.crc32(str(i).encode()) % 7
    counts = {}
    for i, text in rows:
        if fold(i) != 2:
            for w in [*(text or "").lower().split(), "\n"]:
                counts[w] = counts.get(w, 0) + 1
    total = sum(counts.values())
    for i, text in rows:
        tokens = [*(text or "").lower().split(), "\n"]
        base = sum(math.log10((counts.get(w, 0) + 1) / (total + len(counts) + 1)) for w in tokens)
        assert got[i]["n_tokens"] == len(tokens) and got[i]["train_tokens"] == total
        assert got[i]["n_known"] == sum(w in counts for w in tokens)
        assert got[i]["base_score"] == pytest.approx(base)
    held = [i for i, _ in rows[:300] if fold(i) == 2]
    assert sum(got[i]["score"] for i in held) > 0.5 * sum(got[i]["base_score"] for i in held)


def test_scores_do_not_depend_on_which_words_count_as_frequent(spark, monkeypatch):
    # Made-up sentences over words of very different frequency, some only in a few texts.
    draw = np.random.default_rng(2)
    texts = [" ".join(f"w{k}" for k in draw.zipf(1.4, 30) % 500) for _ in range(150)]
    rows = [(i, f"{t} rare{i // 9} next{i // 9}") for i, t in enumerate(texts)] + [(None, "w1 rare3 next3 w2")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    scores = lambda: {r["doc_id"]: r for r in score_documents(docs).collect()}
    whole = scores()
    monkeypatch.setattr(interpolation, "WORD_SHARE", 0.01)
    monkeypatch.setattr(interpolation, "PAIR_SHARE", 0.02)
    split = scores()
    assert split.keys() == whole.keys()
    for i, r in whole.items():
        assert split[i][:4] == r[:4]
        assert split[i]["base_score"] == pytest.approx(r["base_score"])
        assert split[i]["score"] == pytest.approx(r["score"])


def test_counts_come_back_by_slice_and_not_by_document(spark, monkeypatch):
    # Made-up sentences; short slices and small groups make every document meet most groups.
    draw = np.random.default_rng(4)
    rows = [(i, " ".join(f"w{k}" for k in draw.zipf(1.3, 12) % 900)) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    scores = lambda: {r["doc_id"]: r for r in score_documents(docs).collect()}
    whole, stored = scores(), {}

    def counted(df, name):
        table = store(df, name)
        stored[name] = table.count()
        return table

    monkeypatch.setattr(interpolation, "store", counted)
    monkeypatch.setattr(interpolation, "GROUP_TOKENS", 500)
    monkeypatch.setattr(interpolation, "SLICE_BYTES", 10_000, raising=False)
    cut = scores()
    assert 16 <= stored["word_counts"] < len(rows)
    assert cut.keys() == whole.keys()
    for i, r in whole.items():
        assert cut[i][:4] == r[:4]
        assert cut[i][4:] == pytest.approx(r[4:])


def test_url_rules_and_classifier(spark):
    urls = ["http://A.net/x", "https://b.example.net/en/1", "http://example.com/de/", "http://x.org/fr/9?q=1", "http://notnet/x"]
    urls += [None, "", "no scheme", "http://c.net", "http://x.com/a#b?c", "http://example.net/en?x"]
    rows = [(i, u) for i, u in enumerate(urls)]
    rows += [(100 + i, f"http://h{i}.net/page/{i}{i}{i}?a=1&b=2") for i in range(60)]
    rows += [(200 + i, f"http://h{i}.org/fr/text") for i in range(60)]
    got = {r["page_id"]: r["filter"] for r in judge_urls(spark.createDataFrame(rows, "page_id long, url string")).collect()}
    assert [got[i]["rule"] for i in range(5)] == ["net/", "example.net/en/", "example.com/de/", "org/fr/", None]
    assert [got[i]["verdict"] for i in range(4)] == ["block", "allow", "block", "allow"]
    assert (got[0]["host"], got[0]["path"]) == ("a.net", "/x") and (got[9]["host"], got[9]["path"]) == ("x.com", "/a")
    assert all((got[i]["host"], got[i]["path"]) == ("", "") for i in (5, 6, 7))
    assert got[8]["rule"] is None and got[10]["rule"] == "net/"
    assert all(g["verdict"] in ("allow", "block") for g in got.values())


def test_copies_do_not_fill_the_training_sample(spark, monkeypatch):
    # Made-up addresses; the one that comes first in the sample's order has many copies.
    monkeypatch.setattr(url_filter, "TRAINING_ROWS", 60)
    rows = [(f"http://h{i}.net/page/{i}{i}?a=1",) for i in range(50)] + [(f"http://h{i}.org/fr/text",) for i in range(50)]
    urls = spark.createDataFrame([*rows, ("http://other.info/page/77?a=1",)], "url string")
    first = urls.where("url not like '%info%'").orderBy(F.xxhash64("url")).limit(1)
    judged = judge_urls(urls.union(first.crossJoin(spark.range(100)).select("url")))
    assert judged.where("filter.p_block > 0").count() > 0
    pages = urls.union(first.crossJoin(spark.range(100)).select("url")).withColumnRenamed("url", "html")
    assert len(set(different_pages(pages, 60))) == 60


def test_main_text_of_held_out_pages(spark, data_dir):
    # Made-up pages with furniture that the table's own pages lack.
    page = (
        '<html><body><header class="top"><p>Site &amp; logo</p></header><aside class="sidebar"><p>Read more</p></aside>'
        "<article><h1>A &lt;title&gt;</h1><p>First  line\nof <b>text</b>.<p>Second one, which is longer than the first.</p>"
        '<div class="comments"><p>I disagree with this.</p></div></article><form><p>Your name</p></form>'
        '<script>var x = "<p>no</p>";</script><footer>&copy; us</footer></body></html>'
    )
    pages = spark.read.parquet(f"{data_dir}/sf0.001/pages.parquet").select("page_id", "url", "html")
    odd = spark.createDataFrame([(-1, "u", page), (-2, None, None), (-3, "", ""), (-4, "", "<p>unclosed <b")], pages.schema)
    got = {r["page_id"]: r["main_text"] for r in extract_text(pages.unionByName(odd)).collect()}
    assert got[-1] == "A <title>\nFirst line of text.\nSecond one, which is longer than the first."
    assert got[-2] == "" and got[-3] == ""
    assert sum(bool(t) for t in got.values()) > 0.95 * len(got) - 3


@pytest.mark.parametrize("mark", ["ARTICLE", "main", 'div class="post"', "div"])
def test_main_text_without_article_tags(spark, mark):
    # Made-up pages that mark their article in other ways, or not at all.
    story = "The {0}th story is told at some length, so that it looks like a text and not like a menu."
    page = (
        '<html><body><nav class="menu"><a href="/">Home</a></nav><{1}><p>'
        + story
        + "</p><p>It ends here.</p></{2}><footer>Contact</footer></body></html>"
    )
    rows = [(i, page.format(i, mark, mark.split()[0])) for i in range(40)]
    got = extract_text(spark.createDataFrame(rows, "page_id long, html string")).collect()
    assert all(r["main_text"] == story.format(r["page_id"]) + "\nIt ends here." for r in got)
