"""Token alignment, against whole texts encoded at once and ranges compared one by one."""

import os
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from hearthcast.llm.alignment import BYTE_BPE, PIECE_BPE, align, with_link_counts
from hearthcast.llm.tokens import BYTE_LETTERS

# Made-up texts that the two tokenizers cut in different ways, or that one of them changes.
ODD = ["a  b", "  lead", "trail  ", " ", "a\n\nb \t c\r\n", "naïve café 北京市 🙂🙂", "don't we'll", "<|endoftext|> </s> <unk> <0x41>",
       "x▁y", "a b　c ́e", "12345 678,90", "." * 300, "ab" * 2000, "\x00 \x01", "tab\t\ttab  \n  x", "é ﬁ"]


@pytest.fixture(scope="module")
def encode():
    """Both tokenizers' (id, start, end) of a whole text; nothing where they change it."""
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, BYTE_BPE))
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=os.path.join(folder, PIECE_BPE))
    byte = {c: i for i, c in enumerate(BYTE_LETTERS)}

    def tokens(text):
        if not text:
            return [], []
        sides = []
        for ids, token_bytes in (
                (a.encode(" " + text, add_special_tokens=False).ids, lambda t: bytes(byte[c] for c in a.id_to_token(t))),
                (b.encode(text), lambda t: bytes([int(b.id_to_piece(t)[3:5], 16)]) if b.is_byte(t)
                 else b.id_to_piece(t).replace("▁", " ").encode())):
            parts, side, at = [token_bytes(t) for t in ids], [], 0
            if b"".join(parts) != (" " + text).encode():
                return [], []
            for t, part in zip(ids, parts):
                side.append((t, at, at + len(part)))
                at += len(part)
            sides.append(side)
        return sides
    return tokens


def by_hand(encode, texts):
    """The expected row of every text, from comparing all ranges."""
    links, counts, rows = [], Counter(), []
    for text in texts:
        a, b = encode(text)
        linked = [(t, u) for t, s, e in a for u, v, w in b if s < w and v < e] if len(a) < 3000 else None
        links.append(linked)
        counts.update(set(linked))
    for text, linked in zip(texts, links):
        a, b = encode(text)
        cuts = sorted({e for _, _, e in a} & {e for _, _, e in b})
        groups, start = [], 0
        for end in cuts:
            groups.append("|".join(",".join(str(t) for t, s, e in side if start <= s and e <= end) for side in (a, b)))
            start = end
        best = {t: max(n for (v, _), n in counts.items() if v == t) for t in {t for t, _ in linked}}
        rows.append((len(a), len(b), len(groups), len(linked), sum(counts[p] == best[p[0]] for p in linked),
                     sum(counts[p] for p in linked), ";".join(groups)))
    return rows


def test_alignment_equals_comparing_all_ranges(spark, encode, texts):
    cases = ODD + [text for text in texts if len(text or "") < 3000] + ["a  b", None]
    docs = spark.createDataFrame([(None if i == 3 else i % 40, t, "x", 1, 2) for i, t in enumerate(cases)],
                                 "doc_id long, text string, row string, pair int, groups int").repartition(3)
    found = with_link_counts(align(docs, ["doc_id", "row"]), ["doc", "n_a", "n_b", "n_groups", "n_links", "groups"]).collect()
    columns = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"]
    expected = [(None if i == 3 else i % 40, *row) for i, row in enumerate(by_hand(encode, cases))]
    assert sorted((str(r["doc"]["doc_id"]), *[r[c] for c in columns]) for r in found) == sorted(
        (str(i), *row) for i, *row in expected)
    changed = cases.index("x▁y")
    assert expected[changed][1:] == (0, 0, 0, 0, 0, 0, "") and expected[0][1] > 0


def test_very_long_text_and_no_documents(spark, no_docs):
    text = "some words, and more. " * 50_000
    row, = with_link_counts(align(spark.createDataFrame([(1, text)], "doc_id long, text string"), ["doc_id"]),
                            ["n_a", "n_groups", "groups"]).collect()
    assert row["n_groups"] == row["groups"].count(";") + 1 > 250_000 and row["count_sum"] >= row["n_best"] > 0
    assert with_link_counts(align(no_docs, ["doc_id"]), ["doc"]).collect() == []
