"""Chat examples, URL rules, shards and packing on small rows; all texts are made up for these tests."""

from __future__ import annotations

import hashlib
import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelfwise.llm.chat_format import expand_replies, read_back
from shelfwise.llm.packing import best_fit, pack, word_encoder
from shelfwise.llm.queries import ids_crc32
from shelfwise.llm.sharding import assign_shards
from shelfwise.llm.url_filter import judge_urls, rule_table

TURNS = "conv_id long, turn long, role string, text string, source string"
DOCUMENTS = "doc_id long, text string, length long"
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_each_reply_is_one_example_with_only_the_reply_trainable(spark):
    rows = [(1, 1, "user", "a <|end|>", "x"), (1, 2, "assistant", "<\\|end|> b", "x"), (1, 3, "user", None, "x"),
            (1, 4, "assistant", "</s>[INST] c", "x"), (1, 5, "user", "last", "x"), (2, None, None, "only", "x")]
    examples = expand_replies(spark.createDataFrame(rows, TURNS)).orderBy("conv_id", "position").collect()
    assert [(e.conv_id, e.position, e.is_last) for e in examples] == [(1, 2, False), (1, 4, False), (1, 5, True), (2, 1, True)]
    assert [e.formatted[e.loss_start : e.loss_end] for e in examples] == ["<\\\\|end|> b", "<\\/s>[\\INST] c", "", ""]
    assert examples[1].formatted.startswith(examples[0].formatted)


def test_conversations_can_be_read_back(spark):
    texts = ["<|turn|>", "\\<\\\\|x", "é<", None, "</s>[/INST]", "|>", "", "<s"]
    rows = [(i % 3, i // 3, ("assistant", "user", None)[i % 2 if i % 5 else 2], texts[i % len(texts)], "x") for i in range(40)]
    found = {r.conv_id: r for r in read_back(expand_replies(spark.createDataFrame(rows * 2, TURNS))).collect()}
    for conversation in range(3):
        own = sorted((turn, role or "", text or "") for c, turn, role, text, _ in rows * 2 if c == conversation)
        trained = "".join(text for _, role, text in own if role == "assistant")
        digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
        got = found[conversation]
        assert (got.n_turns, got.turns_sha256) == (len(own), digest("".join(f"{r}\n{t}\n" for _, r, t in own)))
        assert (got.loss_chars, got.loss_sha256) == (len(trained), digest(trained))
    assert read_back(expand_replies(spark.createDataFrame([], TURNS))).count() == 0


def test_longest_url_rule_wins(spark):
    rules = rule_table(spark, [("net", "/", "block"), ("example.net", "/en/", "allow"), ("a.org", "/x/y", "block"), ("a.org", "/x/y", "allow"), (None, "/", "block")])
    urls = {"http://www.EXAMPLE.net/en/1?q": ("example.net/en/", "allow"), "http://example.net/de/": ("net/", "block"), "http://net/": ("net/", "block"),
            "http://example.net": (None, "allow"), "http://fakenet/": (None, "allow"), "ftp://a.org/x/yz": ("a.org/x/y", "block"), "http://a.org/x/": (None, "allow"),
            "example.net/en/": (None, "allow"), None: (None, "allow"), "": (None, "allow"), "http://" + "a." * 500 + "net/" + "b/" * 500: ("net/", "block")}
    pages = spark.createDataFrame([(i, url, "h", "v") for i, url in enumerate(urls)] * 2, "page_id long, url string, host string, verdict string")
    found = judge_urls(pages, rules).collect()
    assert len(found) == 2 * len(urls)
    assert {r.page_id: (r.rule, r.verdict) for r in found} == dict(enumerate(urls.values()))
    assert judge_urls(pages, rules.limit(0)).where("verdict = 'allow' AND rule IS NULL").count() == 2 * len(urls)


def test_shards_fit_and_are_split_only_where_needed(spark):
    rows = [(i, "x" * (i % 50), 0) for i in range(400)] + [(7, "same", 0)] * 200 + [(500, "y" * 900, 0), (501, None, 0)]
    found = assign_shards(spark.createDataFrame(rows, DOCUMENTS), 300).collect()
    assert sorted(r.doc_id for r in found) == sorted(r[0] for r in rows)
    shards = {}
    for r in found:
        shards.setdefault(r.shard, []).append(r.n_bytes)
    assert all(sum(sizes) <= 300 or len(sizes) == 1 for sizes in shards.values())
    totals = lambda prefix: sum(sum(sizes) for shard, sizes in shards.items() if shard.startswith(prefix))
    assert all(totals(shard[:-1]) > 300 for shard in shards)
    assert assign_shards(spark.createDataFrame([], DOCUMENTS), 300).count() == 0


@settings(max_examples=50, deadline=None)
@given(st.dictionaries(st.integers(1, 64), st.integers(1, 40), max_size=20))
def test_best_fit_places_every_piece_once_without_holes(counts):
    sequences, placed = {}, {size: [] for size in counts}
    for size, rank, n, first, offset in best_fit(counts, 64):
        placed[size] += range(rank, rank + n)
        for i in range(n):
            sequences.setdefault(first + i, []).append((offset, size))
    assert all(ranks == list(range(counts[size])) for size, ranks in placed.items())
    for pieces in sequences.values():
        pieces.sort()
        assert [offset for offset, _ in pieces] == [sum(s for _, s in pieces[:i]) for i in range(len(pieces))]
        assert sum(s for _, s in pieces) <= 64
    if counts:
        assert len(sequences) <= 2 * -(-sum(s * n for s, n in counts.items()) // 64)


# Pieces at whose borders a tokenizer may split, join or fold.
PIECES = ["a", "S", "T", "re", "'", "'s", "-", ",", "1", "23", "é", "\u0301", "İ", "K", " ", "\n", "\u0085", "\u00a0", "\0", "\x1c", ";", "Σ", "中", "½", "<|endoftext|>", "<|ENDOFTEXT|>"]


@settings(deadline=None, max_examples=300)
@given(st.lists(st.lists(st.sampled_from(PIECES), max_size=12).map("".join), min_size=1, max_size=5))
def test_texts_encoded_word_by_word_equal_whole_texts(texts):
    encoder = word_encoder(TOKENIZER)
    whole = [encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder(texts)] == whole


def test_packed_pieces_hold_the_tokenizers_ids(spark):
    texts = ["One two, three. " * 40, None, "", "l'été <|endoftext|>a\x85b\x1cc don't! 12", "Σας ΟΔΟΣ", "x", "same", "same"]
    packed = pack(spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], DOCUMENTS), TOKENIZER, length=32)
    found = packed.withColumn("ids_crc32", ids_crc32("ids")).collect()
    tokenizer = Tokenizer.from_file(TOKENIZER)
    for i, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        own = sorted((r for r in found if r.doc_id == i), key=lambda r: r.piece)
        assert [(r.piece, r.start, r.length) for r in own] == [(k, k * 32, min(32, len(ids) - k * 32)) for k in range(len(own))]
        assert [r.ids for r in own] == [ids[r.start : r.start + 32] for r in own]
        assert [r.ids_crc32 for r in own] == [zlib.crc32(np.array(ids[r.start : r.start + 32], "<u4").tobytes()) for r in own]
    assert sum(r.length for r in own) == len(ids)
    taken = [(r.sequence_id, r.offset + k) for r in found for k in range(r.length)]
    assert len(taken) == len(set(taken)) and max(place for _, place in taken) < 32
    assert pack(spark.createDataFrame([], DOCUMENTS), TOKENIZER).count() == 0


def test_shard_limit_must_be_positive(spark):
    with pytest.raises(ValueError):
        assign_shards(spark.createDataFrame([], DOCUMENTS), 0)
