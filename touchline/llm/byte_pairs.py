"""Byte-pair encoding and decoding with the vocabulary file of a public tokenizer.

A text is cut into pieces (words with their leading space, numbers, signs, white
space). The bytes of a piece form a doubly linked list of symbols; a priority queue
holds the merge ranks of neighbours, and the best merge is applied until none is
left. Entries whose symbols changed meanwhile are stale and are skipped.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain, pairwise
from pathlib import Path

import pandas as pd
import regex
from pyspark.sql import DataFrame

_PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Encoded words that a Python worker keeps; it starts anew beyond.
_KEPT_WORDS = 700_000
_UNSAFE = -1


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in vocabulary files: printable bytes
    stand for themselves, the others are numbered from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(hidden)}


class BytePairs(dict):
    """Encoder and decoder of one vocabulary. As a mapping it gives the ids of a
    word with a space before it."""

    def __init__(self, vocabulary_json: str) -> None:
        super().__init__()
        file = json.loads(vocabulary_json)
        letters = _byte_letters()
        ids = file["model"]["vocab"]
        self._bytes = {i: bytes(map(letters.__getitem__, token)) for token, i in ids.items()}
        self._special = {t["content"]: t["id"] for t in file["added_tokens"]}
        self._bytes |= {i: text.encode() for text, i in self._special.items()}
        self._split = regex.compile("(" + "|".join(map(regex.escape, self._special)) + ")") if self._special else None
        self._single = [ids[letter] for letter, _ in sorted(letters.items(), key=lambda x: x[1])]
        self.numerals = {i: str(i) for i in self._bytes}
        # Per left neighbour, the merge rank of each right one; and the id that each merge makes.
        no_merge: dict[int, int] = {}
        self._ranks = [no_merge] * (max(ids.values()) + 1)
        self._made = []
        for rank, pair in enumerate(file["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            if self._ranks[ids[left]] is no_merge:
                self._ranks[ids[left]] = {}
            self._ranks[ids[left]].setdefault(ids[right], rank)
            self._made.append(ids[left + right])

    def merge(self, piece: bytes) -> list[int]:
        """Ids of one piece."""
        symbols = [self._single[b] for b in piece]
        count, ranks, made = len(symbols), self._ranks, self._made
        if count == 1:
            return symbols
        # An entry of the queue is its merge rank times the number of symbols, plus its place.
        queue = [rank * count + i for i, (left, right) in enumerate(pairwise(symbols))
                 if (rank := ranks[left].get(right)) is not None]
        heapify(queue)
        after, before = list(range(1, count + 1)), list(range(-1, count - 1))
        while queue:
            entry = heappop(queue)
            i = entry % count
            j, left = after[i], symbols[i]
            if left < 0 or j == count or ranks[left].get(symbols[j]) != (rank := entry // count):
                continue
            merged = symbols[i] = made[rank]
            symbols[j] = -1
            after[i] = k = after[j]
            if k < count:
                before[k] = i
                if (rank := ranks[merged].get(symbols[k])) is not None:
                    heappush(queue, rank * count + i)
            h = before[i]
            if h >= 0 and (rank := ranks[symbols[h]].get(merged)) is not None:
                heappush(queue, rank * count + h)
        return [s for s in symbols if s >= 0]

    def _encode_pieces(self, text: str) -> list[int]:
        return [i for piece in _PIECES.findall(text) for i in self.merge(piece.encode())]

    def __missing__(self, word: str) -> tuple[int, ...]:
        if not word or word[0].isspace():
            # This white space could belong to a run that began earlier.
            return (_UNSAFE,)
        plain = word.isascii() and word.isalpha()
        first, *signs = [" " + word] if plain else _PIECES.findall(" " + word)
        ids = self[first[1:]] if signs else self.merge(first.encode())
        ids = (*ids, *[i for piece in signs for i in self.merge(piece.encode())])
        if len(self) >= _KEPT_WORDS:
            self.clear()
        if len(word) <= 100:
            self[word] = ids
        return ids

    def _encode_plain(self, text: str) -> list[int]:
        first, *words = text.split(" ")
        ids = self._encode_pieces(first)
        ids.extend(chain.from_iterable(map(self.__getitem__, words)))
        return self._encode_pieces(text) if _UNSAFE in ids else ids

    def encode(self, text: str) -> list[int]:
        """Ids of a text; special tokens written out in it become their own ids."""
        if not self._split or not any(token in text for token in self._special):
            return self._encode_plain(text)
        return [i for part in self._split.split(text) if part
                for i in ([self._special[part]] if part in self._special else self._encode_plain(part))]

    def decode(self, ids: list[int]) -> str:
        """Text of a list of ids, special tokens included."""
        return b"".join(map(self._bytes.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def _codec(vocabulary_json: str) -> BytePairs:
    return BytePairs(vocabulary_json)


def _vocabulary(documents: DataFrame, path: str | None):
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return documents.sparkSession.sparkContext.broadcast(Path(path).read_text("utf-8"))


def encode_documents(documents: DataFrame, vocabulary_path: str | None = None) -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``token_ids`` of every whole text.

    The vocabulary file defaults to ``byte_bpe_50k.json`` in the folder that
    TOKENIZER_DIR names; the Spark driver reads it. Null and empty texts give no
    ids. Repeated rows are encoded one by one, other columns are ignored and an
    empty table gives an empty result.
    """
    vocabulary = _vocabulary(documents, vocabulary_path)

    def encode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codec = _codec(vocabulary.value)
        for frame in frames:
            ids = [codec.encode(text or "") for text in frame["text"]]
            yield pd.DataFrame({"doc_id": frame["doc_id"], "n_tokens": list(map(len, ids)), "token_ids": ids})

    return documents.select("doc_id", "text").mapInPandas(encode, "doc_id long, n_tokens long, token_ids array<int>")


def decode_documents(encoded: DataFrame, vocabulary_path: str | None = None) -> DataFrame:
    """``doc_id`` and ``text`` of rows with ``token_ids``; null ids give an empty text."""
    vocabulary = _vocabulary(encoded, vocabulary_path)

    def decode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codec = _codec(vocabulary.value)
        for frame in frames:
            yield pd.DataFrame({"doc_id": frame["doc_id"], "text": [
                codec.decode([] if ids is None else list(ids)) for ids in frame["token_ids"]]})

    return encoded.select("doc_id", "token_ids").mapInPandas(decode, "doc_id long, text string")


def round_trip_digests(documents: DataFrame, vocabulary_path: str | None = None) -> DataFrame:
    """Encode every text, decode the ids, and return the number of tokens with
    hashes of the ids and of the decoded text, to verify a tokenised corpus.
    Odd rows are treated as ``encode_documents`` states."""
    vocabulary = _vocabulary(documents, vocabulary_path)

    def digest(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codec = _codec(vocabulary.value)
        for frame in frames:
            rows = []
            for text in frame["text"]:
                ids = codec.encode(text or "")
                rows.append((len(ids), hashlib.sha256(",".join(map(codec.numerals.__getitem__, ids)).encode()).hexdigest(),
                             hashlib.sha256(codec.decode(ids).encode()).hexdigest()))
            out = pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])
            out.insert(0, "doc_id", frame["doc_id"].to_numpy())
            yield out

    return documents.select("doc_id", "text").mapInPandas(
        digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def tokenized_corpus_digests(spark, folder: str) -> DataFrame:
    """Encode and decode all documents of a corpus."""
    return round_trip_digests(spark.read.parquet(f"{folder}/documents.parquet"))
