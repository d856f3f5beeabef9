"""Token counts that follow edits without encoding a document anew.

A document keeps a segment tree over its text: the leaves are stretches of up to
``LEAF_WORDS`` words with their length and token count, the inner nodes sum the
counts below them, and the root is the document's count. An edit encodes only
the leaves that it touches and updates the sums above them. Leaves end in white
space, over which no token reaches; where an edit ends at a leaf's edge, the
next leaf is encoded with it.

Edits are ``array<struct<start, stop, text>>``: characters ``start`` to ``stop``
are replaced by ``text``. Positions refer to the text before all edits.

Defined results for odd rows: a null text is empty and has no tokens; null edits
change nothing; positions beyond the text mean its end; where edits overlap, the
later one begins where the earlier one stops.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthcast.llm.tokens import WordIds, tokenizer_json, word_ids

LEAF_WORDS = 16
_WORD = re.compile(r"[^ \t-\r]*+[ \t-\r]++|[^ \t-\r]++")
_LEAF = re.compile(r"(?:[^ \t-\r]*+[ \t-\r]++){1,%d}+|[^ \t-\r]++" % LEAF_WORDS)
TREE = "struct<chars:array<int>,sums:array<int>>"


class TokenTree:
    """Length of every leaf, and the sums: node i has the children 2i and 2i + 1, the root is node 1."""

    def __init__(self, chars: list[int], sums: list[int]):
        self.chars, self.sums = chars, sums

    @classmethod
    def of(cls, text: str, words: WordIds) -> TokenTree:
        leaves = _LEAF.findall(text) or [""]
        sums = [0] * len(leaves) + [_count(leaf, words) for leaf in leaves]
        for i in range(len(leaves) - 1, 0, -1):
            sums[i] = sums[2 * i] + sums[2 * i + 1]
        return cls([len(leaf) for leaf in leaves], sums)

    @property
    def total(self) -> int:
        return self.sums[1]

    def _set(self, leaf: int, text: str, words: WordIds) -> None:
        self.chars[leaf] = len(text)
        node = len(self.chars) + leaf
        change = _count(text, words) - self.sums[node]
        while node and change:
            self.sums[node] += change
            node //= 2

    def edit(self, text: str, edits: list[tuple[int, int, str]], words: WordIds) -> tuple[str, int]:
        """Apply edits; returns the new text and how many characters were encoded."""
        starts = [0, *accumulate(self.chars)]
        last = max(len(text) - 1, 0)

        def leaf_at(position: int) -> int:
            return min(bisect_right(starts, min(position, last)), len(self.chars)) - 1

        regions: list[list] = []  # first and last leaf, and the edits within
        done = 0
        for start, stop, new in sorted(edits, key=lambda e: e[:2]):
            start = min(max(start, done), len(text))
            done = stop = min(max(stop, start), len(text))
            first, final = leaf_at(start), leaf_at(stop)
            if regions and first <= regions[-1][1]:
                regions[-1][1] = max(final, regions[-1][1])
                regions[-1][2].append((start, stop, new))
            else:
                regions.append([first, final, [(start, stop, new)]])

        out, at, encoded = [], 0, 0
        for first, final, inside in regions:
            out.append(text[at:starts[first]])
            at, parts = starts[first], []
            for start, stop, new in inside:
                parts += [text[at:start], new]
                at = stop
            region = "".join([*parts, text[at:starts[final + 1]]])
            at = starts[final + 1]
            pieces, n = _WORD.findall(region), final - first + 1
            for i in range(n):  # the tree keeps its shape
                self._set(first + i, "".join(pieces[i * len(pieces) // n:(i + 1) * len(pieces) // n]), words)
            out.append(region)
            encoded += len(region)
        return "".join([*out, text[at:]]), encoded


def _count(text: str, words: WordIds) -> int:
    return len(words.encode(text.encode())) // 4


def _packed(trees: list[TokenTree]) -> pa.Array:
    kind = pa.list_(pa.int32())
    return pa.StructArray.from_arrays([pa.array([t.chars for t in trees], kind),
                                       pa.array([t.sums for t in trees], kind)], ["chars", "sums"])


def with_token_trees(docs: DataFrame, text_col: str = "text", tree_col: str = "token_tree",
                     tokenizer: str | None = None) -> DataFrame:
    """The documents with a column for their token trees; a column of that name is replaced."""
    file = docs.sparkSession.sparkContext.broadcast(tokenizer or tokenizer_json())
    columns = [c for c in docs.columns if c != tree_col]

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_ids(file.value)
        for batch in batches:
            trees = [TokenTree.of(text.as_py() or "", words) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc"], _packed(trees)], ["doc", "tree"])

    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("doc"), F.col(text_col).alias("text"))
    kind = rows.schema["doc"].dataType.simpleString()
    return rows.mapInArrow(of_batches, f"doc {kind}, tree {TREE}").select("doc.*", F.col("tree").alias(tree_col))


def n_tokens(tree_col: str = "token_tree"):
    """The token count at the root of a document's tree."""
    return F.col(tree_col)["sums"][1]


def apply_edits(docs: DataFrame, edits_col: str = "edits", text_col: str = "text", tree_col: str = "token_tree",
                encoded_col: str = "n_chars_encoded", tokenizer: str | None = None) -> DataFrame:
    """The documents after their edits, with updated trees.

    ``encoded_col`` tells how many characters had to be encoded.
    """
    file = docs.sparkSession.sparkContext.broadcast(tokenizer or tokenizer_json())
    columns = [c for c in docs.columns if c not in (edits_col, text_col, tree_col, encoded_col)]

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_ids(file.value)
        for batch in batches:
            texts, trees, encoded = [], [], []
            for text, tree, edits in zip(*(batch[c].to_pylist() for c in ("text", "tree", "edits"))):
                changes = [(e["start"], e["stop"], e["text"] or "") for e in edits or ()]
                trees.append(TokenTree(tree["chars"], tree["sums"]))
                new, n = trees[-1].edit(text or "", changes, words)
                texts.append(new if changes else text)
                encoded.append(n)
            yield pa.RecordBatch.from_arrays(
                [batch["doc"], pa.array(texts, pa.string()), _packed(trees), pa.array(encoded, pa.int64())],
                ["doc", "text", "tree", "encoded"])

    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("doc"), F.col(text_col).alias("text"),
                       F.col(tree_col).alias("tree"), F.col(edits_col).alias("edits"))
    kind = rows.schema["doc"].dataType.simpleString()
    return (rows.mapInArrow(of_batches, f"doc {kind}, text string, tree {TREE}, encoded long")
            .select("doc.*", F.col("text").alias(text_col), F.col("tree").alias(tree_col),
                    F.col("encoded").alias(encoded_col)))
