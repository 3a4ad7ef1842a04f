"""Byte-level BPE encoding and decoding of whole documents.

Each distinct piece of text is merged with a segment tree over its byte
positions: a leaf holds the rank of the pair that starts there, an inner node
the leftmost smallest rank below it. The root names the next merge; the merge
changes two leaves and their ancestors. The trees of all new pieces of a batch
are kept in one array, so that each step updates all of them at once. A long
piece has a tree of its own, in which pairs of the smallest rank merge in one
step, as far as that equals merging them from left to right.
"""

from __future__ import annotations

import base64
import hashlib

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from bizlens.llm import arrays

#: How texts are split before merging; merges never cross these pieces.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pieces remembered by a task; when full, the memory starts anew.
REMEMBERED_PIECES = 300_000
#: Tree leaves merged at once.
_LEAVES = 1 << 20
#: Bytes from which a piece is merged by itself.
LONG_PIECE = 1 << 10
_NONE = np.int64(1 << 62)


def read_tokens(path: str) -> list[bytes]:
    """The tokens of a rank file (one ``base64 rank`` per line), by rank."""
    with open(path, "rb") as lines:
        ranks = [line.split() for line in lines]
    return [base64.b64decode(token) for token, _ in sorted(ranks, key=lambda pair: int(pair[1]))]


class Tokenizer:
    """Encodes and decodes with a table of tokens ordered by merge rank."""

    def __init__(self, tokens: list[bytes], pattern: str = SPLIT_PATTERN):
        self.tokens = tokens
        self.ranks = {token: rank for rank, token in enumerate(tokens)}
        self.pattern = regex.compile(pattern)
        self.of_byte = np.array([self.ranks[bytes([b])] for b in range(256)], np.int64)
        pairs = {}
        for rank, token in enumerate(tokens):
            for cut in range(1, len(token)):
                left, right = self.ranks.get(token[:cut]), self.ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank
        self.pair_keys = np.array(sorted(pairs), np.int64)
        self.pair_ranks = np.array([pairs[key] for key in sorted(pairs)], np.int64)
        self.known: dict[str, bytes] = {}

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each adjacent pair; ``_NONE`` where the two never merge."""
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where((self.pair_keys[at] == keys) & (left >= 0) & (right >= 0), self.pair_ranks[at], _NONE)

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """Token ids (little-endian 32-bit) of pieces whose lengths round up to one power of two."""
        width = 1 << max(1, (max(map(len, pieces)) - 1).bit_length())
        count, rows = len(pieces), np.arange(len(pieces))
        ids = np.full((count, width + 1), -1, np.int64)
        lengths = np.fromiter(map(len, pieces), np.int64, count)
        ids[:, :width][np.arange(width) < lengths[:, None]] = self.of_byte[np.frombuffer(b"".join(pieces), np.uint8)]
        after = np.tile(np.arange(1, width + 2), (count, 1))  # next live position
        before = np.tile(np.arange(-1, width), (count, 1))
        # Leaves stand at width..2*width-1; a value is rank * 2^32 + position, so ties go left.
        tree = np.full((count, 2 * width), _NONE)
        tree[:, width:] = self._leaf(ids[:, :width], ids[:, 1:], np.arange(width))
        level = width
        while level > 1:
            level //= 2
            tree[:, level : 2 * level] = np.minimum(tree[:, 2 * level : 4 * level : 2], tree[:, 2 * level + 1 : 4 * level : 2])
        while len(rows := rows[tree[rows, 1] < _NONE]):
            best = tree[rows, 1]
            at = best & 0xFFFFFFFF
            gone = after[rows, at]
            ids[rows, at] = best >> 32
            ids[rows, gone] = -1
            follow = after[rows, gone]
            after[rows, at] = follow
            inner = follow <= width
            before[rows[inner], follow[inner]] = at[inner]
            right = np.where(inner, ids[rows, np.minimum(follow, width)], -1)
            self._update(tree, rows, gone, np.full(len(rows), _NONE))
            self._update(tree, rows, at, self._leaf(ids[rows, at], right, at))
            has = before[rows, at] >= 0
            some, left = rows[has], before[rows, at][has]
            self._update(tree, some, left, self._leaf(ids[some, left], ids[some, at[has]], left))
        live = ids >= 0
        packed, ends = ids[live].astype("<u4").tobytes(), np.cumsum(live.sum(1)).tolist()
        return [packed[4 * a : 4 * b] for a, b in zip([0, *ends], ends)]

    def merge_long(self, piece: bytes) -> bytes:
        """Token ids (little-endian 32-bit) of one piece, whose tree holds the smallest rank below each node."""
        size = len(piece)
        width = 1 << max(1, (size - 1).bit_length())
        ids = np.append(self.of_byte[np.frombuffer(piece, np.uint8)], -1)
        after, before = np.arange(1, size + 2), np.arange(-1, size)  # next and previous live position
        tree = np.full(2 * width, _NONE)
        tree[width : width + size] = self._rank(ids[:-1], ids[1:])
        level = width
        while level > 1:
            level //= 2
            tree[level : 2 * level] = np.minimum(tree[2 * level : 4 * level : 2], tree[2 * level + 1 : 4 * level : 2])
        while (rank := tree[1]) < _NONE:
            nodes = np.ones(1, np.int64)
            while nodes[0] < width:
                nodes = np.repeat(2 * nodes, 2)
                nodes[1::2] += 1
                nodes = nodes[tree[nodes] == rank]
            at = nodes - width
            # Of pairs that overlap in a chain, the first, third, fifth and so on merge.
            place = np.arange(len(at))
            opens = np.append(True, after[at[:-1]] != at[1:])
            at = at[(place - np.maximum.accumulate(np.where(opens, place, 0))) % 2 == 0]
            # A merge that brings about a smaller rank is the last of this step.
            follow, merged = after[after[at]], np.full(len(at), rank)
            left = np.where(np.append(False, follow[:-1] == at[1:]), rank, ids[before[at]])
            smaller = (self._rank(left, merged) < rank) | (self._rank(merged, ids[follow]) < rank)
            if smaller.any():
                at = at[: np.argmax(smaller) + 1]
            gone = after[at]
            ids[at], ids[gone] = rank, -1
            after[at] = after[gone]
            before[after[at]] = at
            left = before[at]
            changed = np.unique(np.concatenate([left[left >= 0], at, gone]))
            nodes = changed + width
            tree[nodes] = self._rank(ids[changed], ids[after[changed]])
            while nodes[0] > 1:
                nodes = nodes >> 1
                nodes = nodes[np.append(True, nodes[1:] != nodes[:-1])]
                tree[nodes] = np.minimum(tree[2 * nodes], tree[2 * nodes + 1])
        return ids[ids >= 0].astype("<u4").tobytes()

    def _leaf(self, left, right, position):
        rank = self._rank(left, right)
        return np.where(rank < _NONE, rank << 32 | position, _NONE)

    @staticmethod
    def _update(tree, rows, position, value) -> None:
        """Set one leaf per tree and refresh its ancestors."""
        node = position + tree.shape[1] // 2
        tree[rows, node] = value
        while len(node) and node[0] > 1:
            node = node >> 1
            tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])

    def _learn(self, pieces: set[str]) -> None:
        """Encode pieces not met before, grouped by tree size."""
        groups: dict[int, list[str]] = {}
        for piece in pieces:
            raw = piece.encode()
            if (whole := self.ranks.get(raw)) is not None:
                self.known[piece] = whole.to_bytes(4, "little")
            elif len(raw) >= LONG_PIECE:
                self.known[piece] = self.merge_long(raw)
            else:
                groups.setdefault((len(raw) - 1).bit_length(), []).append(piece)
        for bits, group in groups.items():
            step = max(1, _LEAVES >> bits)
            for start in range(0, len(group), step):
                part = group[start : start + step]
                self.known.update(zip(part, self.merge([piece.encode() for piece in part])))

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text as little-endian 32-bit integers."""
        split = [self.pattern.findall(text) for text in texts]
        if len(self.known) > REMEMBERED_PIECES:
            self.known.clear()
        self._learn(set().union(*split) - self.known.keys())
        return [b"".join(map(self.known.__getitem__, pieces)) for pieces in split]

    def decode(self, ids: bytes) -> bytes:
        """The bytes that the ids stand for."""
        return b"".join(map(self.tokens.__getitem__, memoryview(ids).cast("I").tolist()))


def _tokenize(docs: DataFrame, tokens: list[bytes], pattern: str, columns: str, digest) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(tokens)  # one vocabulary file: a fixed size

    def run(batches):
        tokenizer = Tokenizer(shared.value, pattern)
        for batch in batches:
            for part in arrays.slices(batch):
                texts = [text or "" for text in part.column("text").to_pylist()]
                rows = [digest(tokenizer, ids) for ids in tokenizer.encode_all(texts)]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *map(pa.array, zip(*rows))], names=names)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", *(column.split()[0] for column in columns.split(", "))]
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, {columns}")


def encode_documents(docs: DataFrame, tokens: list[bytes], pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Token ids of every document: ``doc_id``, ``n_tokens`` and ``ids`` (little-endian 32-bit).

    NULL and empty texts have no tokens. Repeated rows are encoded one by one;
    columns other than ``doc_id`` and ``text`` are ignored.
    """
    return _tokenize(docs, tokens, pattern, "n_tokens bigint, ids binary", lambda _, ids: (len(ids) // 4, ids))


def token_digests(docs: DataFrame, tokens: list[bytes], pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Encode every document, decode its ids again, and return digests of both.

    ``decoded_sha256`` equals the digest of the text's own UTF-8 bytes if and
    only if the round trip is exact. NULL counts as the empty text.
    """

    def digest(tokenizer: Tokenizer, ids: bytes):
        decoded = tokenizer.decode(ids)
        return len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(decoded).hexdigest()

    return _tokenize(docs, tokens, pattern, "n_tokens bigint, ids_sha256 string, decoded_sha256 string", digest)
