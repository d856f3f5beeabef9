"""Token operators: exact ids, round trips, full sequences and edits."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from hearthcast.llm import huffman, packing, token_counts, token_files
from hearthcast.llm.tokens import tokenizer_json, word_ids
from hearthcast.session import new_run_dir


@pytest.fixture(scope="module")
def words():
    return word_ids(tokenizer_json())


def ids_of(words, text):
    return words.tokenizer.encode(text or "", add_special_tokens=False).ids


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_word_memory_gives_the_tokenizers_ids(words, texts):
    rng = random.Random(1)
    parts = ["a", "B", "é", "É", "e\u0301", "ß", "Σ", "ς", "İ", "'s", "'T", ".", ",", "1", "٣", "<|endoftext|>",
             "<|ENDOFTEXT|>", " ", "\n", "\x1c", "\x85", "\xa0", "漢", "😀", "\x00", "re"]
    odd = ["".join(rng.choices(parts, k=rng.randint(0, 9))) for _ in range(5000)]
    for text in [*texts, *odd]:
        assert np.frombuffer(words.encode((text or "").encode()), "<u4").tolist() == ids_of(words, text), text


@pytest.mark.parametrize("n", [0, 1, 2, 300, 70_000])
def test_huffman_round_trip(n):
    ids = np.minimum(np.random.default_rng(n).zipf(1.3, n), 40_000).astype(np.uint32)
    lengths = huffman.code_lengths(np.bincount(ids, minlength=3))
    data, checkpoints = huffman.encode(ids, lengths, huffman.canonical_codes(lengths))
    assert lengths.max() <= huffman.MAX_BITS
    assert (huffman.decode(data, checkpoints, n, huffman.decoding_table(lengths)) == ids).all()


def test_code_lengths_are_limited():
    counts = np.array([1 << i for i in range(40)])
    lengths = huffman.code_lengths(counts, 8).astype(int)
    assert lengths.max() == 8 and sum(2.0 ** -lengths) == 1


def test_token_files_round_trip(spark, docs, no_docs, words):
    path = new_run_dir(spark, "test-tokens")
    token_files.write(docs, path, block_ids=500)
    rows = sorted(((r["doc_id"], r["text"]) for r in docs.collect()),
                  key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, (r[1] or "").encode()))
    want, start = Counter(), 0
    for doc_id, text in rows:
        ids = (*ids_of(words, text), 1)
        want[(doc_id, start, len(ids), crc(ids), ids)] += 1
        start += len(ids)
    got = Counter((*r[:4], tuple(r["ids"])) for r in token_files.read(spark, path, with_ids=True).collect())
    assert got == want
    token_files.write(no_docs, f"{path}-empty")
    assert token_files.read(spark, f"{path}-empty").count() == 0


def test_packed_pieces(docs, no_docs, words):
    size = 100
    rows = packing.pack(docs, size).collect()
    want = Counter()
    for r in docs.collect():
        ids = [*ids_of(words, r["text"]), 1]
        want.update((r["doc_id"], i // size, i, len(ids[i:i + size]), crc(ids[i:i + size]))
                    for i in range(0, len(ids), size))
    assert Counter(tuple(r)[:5] for r in rows) == want
    sequences = defaultdict(list)
    for r in rows:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for places in sequences.values():
        ends = [0] + [offset + length for offset, length in sorted(places)]
        assert [offset for offset, _ in sorted(places)] == ends[:-1] and ends[-1] <= size
    assert len(sequences) <= -(-sum(r["length"] for r in rows) // size) + 1
    assert packing.pack(no_docs).count() == 0


def test_plan_is_close_to_the_bound():
    lengths = np.clip(np.random.default_rng(2).lognormal(6.6, 1.1, 40_000), 1, 4096).astype(int)
    patterns = packing.plan(Counter(lengths.tolist()))
    assert sum(p.copies for p in patterns) <= -(-int(lengths.sum()) // 4096) + 1
    assert sum(p.copies * len(p.lengths) for p in patterns) == len(lengths)


def test_edited_trees_count_like_a_new_text(words):
    rng = random.Random(5)
    parts = ["a", "b ", "é", ". ", " ", "\n", "word ", "'s", "1", "😀"]
    for _ in range(1500):
        text = "".join(rng.choices(parts, k=rng.choice((0, 1, 5, 300))))
        tree = token_counts.TokenTree.of(text, words)
        for _ in range(2):
            cuts = sorted(rng.randint(0, len(text)) for _ in range(2 * rng.randint(0, 3)))
            edits = [(a, b, "".join(rng.choices(parts, k=rng.choice((0, 2, 60))))) for a, b in zip(cuts[::2], cuts[1::2])]
            want = text
            for start, stop, new in reversed(edits):
                want = want[:start] + new + want[stop:]
            text, _ = tree.edit(text, edits, words)
            assert text == want and tree.total == len(ids_of(words, text))


def test_edits_of_a_table(spark, docs, words):
    counted = token_counts.with_token_trees(docs)
    edits = "case when doc_id % 2 = 0 then array(named_struct('start', 2, 'stop', 9, 'text', 'new words')) end"
    after = token_counts.apply_edits(counted.selectExpr("*", f"{edits} as edits"))
    assert set(after.columns) == {*docs.columns, "token_tree", "n_chars_encoded"}
    for r in after.collect():
        assert r["token_tree"]["sums"][1] == len(ids_of(words, r["text"]))
        assert r["n_chars_encoded"] < 600
