"""Secret scans: patterns, and a character network for what patterns miss.

Patterns find assignments to secret-like names, access keys and hexadecimal runs.
Every other long token is a candidate; a small convolutional network, written in
numpy, reads it with the text around it. The network learns from labelled findings or,
without them, from confirmed secrets whose name is taken away, made-up keys and
ordinary tokens. The threshold is the highest one that still recalls the wanted share
of secrets kept apart from training.
"""

from __future__ import annotations

import random
import re
import string
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.session import stored

ASSIGN, ACCESS, HEX, LEARNED = "assign", "access", "hex", "learned"
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.IGNORECASE | re.ASCII)
_NAMES = ("password", "passwd", "secret", "token", "api")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{16,}")
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{12,}")
_WORD = re.compile(r"[A-Za-z]{2,}")
_PLAIN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_KEY_LETTERS = (string.ascii_letters + string.digits, string.ascii_letters + string.digits + "+/",
                string.ascii_letters + string.digits + "_-", string.ascii_lowercase + string.digits,
                string.ascii_uppercase + string.digits)

BEFORE, LENGTH = 16, 64
FILTERS, WIDTH, SYMBOLS = 24, 5, 40
Span = tuple[int, int, str]


def pattern_spans(text: str) -> list[Span]:
    """(start, end, kind) of all pattern matches, by start, then kind as listed."""
    found = []
    lowered = text.lower()
    if any(name in lowered for name in _NAMES):
        found += [(m.start(), m.end(), ASSIGN) for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        found += [(m.start(), m.end(), ACCESS) for m in _ACCESS.finditer(text) if len(m[0]) >= 18]
    found += [(m.start(), m.end(), HEX) for m in _HEX.finditer(text)]
    return sorted(found, key=lambda span: span[0])


def candidates(text: str) -> list[tuple[int, int]]:
    """Long tokens."""
    return [m.span() for m in _CANDIDATE.finditer(text)]


def _windows(text: str, start: int, end: int, low: int, high: int) -> list[str]:
    """A candidate with the text around it, which is read from ``low`` to ``high``
    only: other candidates nearby say nothing about this one. A long candidate gives
    several windows, the last of which holds its end and the text after it."""
    after, step = LENGTH - BEFORE, LENGTH - 2 * BEFORE
    return [text[max(at - BEFORE, low):at].rjust(BEFORE) + text[at:min(at + after, high)].ljust(after)
            for at in range(start, max(end - step, start) + step, step)]


def _symbol(code: int) -> int:
    """Letters by group, digits and signs by themselves: what a secret looks like
    depends on the mix of characters more than on which letters they are."""
    c = chr(code)
    if c.isdigit():
        return 1
    if c in "abcdef":
        return 2
    if c.isalpha():
        return 3 if c.islower() else 4
    return 5 + "+/_=-.:\"' \n,;()[]{}<>@#$%&*|!?~^`\\\t".find(c) % 35 if code > 31 or c in "\n\t" else 0


_SYMBOL_OF = np.array([_symbol(code) for code in range(128)])


def _encode(windows: list[str]) -> np.ndarray:
    codes = np.frombuffer("".join(windows).encode("utf-32-le", "surrogatepass"), dtype=np.uint32).reshape(-1, LENGTH)
    return np.where(codes < 128, _SYMBOL_OF[np.minimum(codes, 127)], 0)


@dataclass
class CharacterNetwork:
    """Convolution over characters, maximum over places, and a logistic output."""

    kernel: np.ndarray
    bias: np.ndarray
    output: np.ndarray
    offset: float
    threshold: float = 1.0

    def _forward(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        places = symbols.shape[1] - WIDTH + 1
        maps = self.bias + sum(self.kernel[k][symbols[:, k:k + places]] for k in range(WIDTH))
        peak = maps.argmax(axis=1)
        top = np.maximum(np.take_along_axis(maps, peak[:, None, :], 1)[:, 0], 0)
        return top, peak, 1 / (1 + np.exp(-(top @ self.output + self.offset)))

    def score(self, windows: list[str]) -> np.ndarray:
        parts = [self._forward(_encode(windows[i:i + 1000]))[2] for i in range(0, len(windows), 1000)]
        return np.concatenate(parts) if parts else np.zeros(0)


def train(windows: list[str], labels: list[int], recall: float = 0.95, rounds: int = 15) -> CharacterNetwork | None:
    """Fit the network to labelled findings; None if they are all of one label.

    Every fourth finding is kept apart: it calibrates the output, and the threshold
    is the highest that recalls ``recall`` of its secrets, one half at least.
    """
    truth = np.array(labels, dtype=float)
    apart = np.arange(len(truth)) % 4 == 3
    if len(set(truth[~apart])) < 2:
        return None
    random, symbols = np.random.default_rng(2), _encode(windows)
    net = CharacterNetwork(random.normal(0, 0.3, (WIDTH, SYMBOLS, FILTERS)), np.zeros(FILTERS),
                           random.normal(0, 0.3, FILTERS), 0.0)
    rows = np.flatnonzero(~apart)
    # Both labels weigh the same, however rare secrets are.
    weight = np.where(truth == 1, 0.5 / truth[rows].mean(), 0.5 / (1 - truth[rows].mean()))
    for epoch in range(rounds):
        rate = 0.1 * (1 - epoch / rounds)
        for batch in np.array_split(random.permutation(rows), len(rows) // 32 + 1):
            if len(batch) == 0:
                continue
            top, peak, chance = net._forward(symbols[batch])
            error = (chance - truth[batch]) * weight[batch] / len(batch)
            down = error[:, None] * net.output * (top > 0)
            net.output -= rate * (top.T @ error)
            net.offset -= rate * float(error.sum())
            net.bias -= rate * down.sum(axis=0)
            for k in range(WIDTH):
                at = np.take_along_axis(symbols[batch], peak + k, 1)
                np.add.at(net.kernel[k], (at, np.arange(FILTERS)), -rate * down)
    held, kept = net._forward(symbols[apart])[2], truth[apart]
    if kept.any():
        margins = np.log(held + 1e-9) - np.log(1 - held + 1e-9)
        loss = lambda s: -np.mean(np.log(np.where(kept == 1, 1 / (1 + np.exp(-s * margins)), 1 / (1 + np.exp(s * margins))) + 1e-9))
        scale = min(np.geomspace(0.2, 3, 25), key=loss)
        net.output, net.offset = net.output * scale, net.offset * scale
        secrets = np.sort(1 / (1 + np.exp(-scale * margins[kept == 1])))
        net.threshold = max(0.5, float(secrets[int((1 - recall) * len(secrets))]))
    return net


def _made_up_key(draw: random.Random) -> str:
    """A random run of letters and digits, now and then after a short prefix."""
    letters, length = draw.choice(_KEY_LETTERS), draw.choice([draw.randint(12, 24), draw.randint(20, 64)])
    key = draw.choices(letters, k=length)
    # Without digits, a key of small letters only would look like a word.
    for place in draw.sample(range(length), 2):
        key[place] = draw.choice(string.digits)
    key = "".join(key)
    prefix = "".join(draw.choices(string.ascii_lowercase, k=draw.randint(2, 4)))
    return draw.choice([key, key, f"{prefix}_{key}", f"{prefix}-{key}", f"{prefix}_{prefix[::-1]}_{key}"])


def _ordinary_token(draw: random.Random, words: list[str]) -> str:
    """Joined words, a name in code, part of an address, a date, a number or an id."""
    some = draw.choices(words, k=4)
    day = f"{draw.randint(1950, 2049)}-{draw.randint(1, 12):02}-{draw.randint(1, 28):02}"
    return draw.choice([
        lambda: draw.choice("-_/").join(some),
        lambda: "".join(some),
        lambda: some[0].lower() + "".join(word.capitalize() for word in some[1:]),
        lambda: f"/{some[0]}/{day.replace('-', '/')}/{some[1]}-{some[2]}".lower(),
        lambda: f"/{some[0]}/{some[1]}_{draw.randint(1, 99_999)}/{some[2]}={draw.randint(1, 99)}".lower(),
        lambda: f"{day}T{draw.randint(0, 23):02}",
        lambda: f"{day}-{some[0]}-{some[1]}",
        lambda: str(draw.randint(10 ** 11, 10 ** draw.randint(12, 20))),
        lambda: f"{some[0].upper()}-{day[:4]}-{draw.randint(1, 999_999):06}",
        lambda: str(uuid.UUID(int=draw.getrandbits(128))),
        lambda: draw.choice("-=_") * draw.randint(12, 60),
    ])()


def _examples(text: str, each: int) -> Iterator[tuple[str, int]]:
    """Labelled windows of one text: its confirmed secrets without the names before
    them, and ``each`` made-up keys, ordinary tokens and long words put into it."""
    for start, end, kind in pattern_spans(text):
        value = _ASSIGN.match(text, start)[2] if kind == ASSIGN else text[start:end]
        # Patterns take long numbers too, which look like any other number.
        if not value.isdigit():
            put = text[max(start - BEFORE, 0):start] + value + text[end:end + LENGTH]
            at = min(start, BEFORE)
            yield from ((window, 1) for window in _windows(put, at, at + len(value), 0, len(put)))
    words = _WORD.findall(text)
    if not words:
        return
    draw = random.Random(zlib.crc32(text.encode("utf-8", "surrogatepass")))
    long = [word for word in words if len(word) >= 12 and _PLAIN.fullmatch(word)]
    for _ in range(each):
        for token, label in ((_made_up_key(draw), 1), (_ordinary_token(draw, words), 0),
                             (draw.choice(long) if long else "".join(draw.choices(words, k=3)).lower(), 0)):
            before, after = draw.choice(words), draw.choice(words)
            sign = draw.choice([" ", " ", " ", ' "', ": ", "\n", " ("])
            put = f"{before}{sign}{token}{draw.choice([' ', ' ', '. ', ', ', chr(10)])}{after}"
            at = len(before) + len(sign)
            yield _windows(put, at, at + len(token), 0, len(put))[0], label


def findings(documents: DataFrame, training_rows: int = 4_000) -> DataFrame:
    """Labelled findings to learn from, as ``window`` and ``label`` (1 for secrets).

    Candidates that no pattern confirms are not labelled: they may well be secrets.
    Examples are made from about ``training_rows`` different texts, picked by hash, each
    once in a task; the fewer texts there are, the more examples each one gives.
    """
    texts = documents.select("text", F.xxhash64("text").alias("hash"))
    different = max(texts.select(F.approx_count_distinct("hash", 0.02)).first()[0], 1)
    each = -(-training_rows // different)
    picked = texts.where((F.col("hash") / 2.0 ** 64 + 0.5) * different < 1.2 * training_rows + 20)

    def label(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = set()
        for frame in frames:
            fresh = ~frame["hash"].isin(seen) & ~frame["hash"].duplicated()
            seen.update(frame["hash"])
            yield pd.DataFrame([row for text in frame["text"][fresh] for row in _examples(text or "", each)],
                               columns=["window", "label"])

    return picked.mapInPandas(label, "window string, label int")


def _learn(documents: DataFrame, labelled: DataFrame | None, training_rows: int):
    """Broadcast network, or None where there is nothing to learn from."""
    found = stored(findings(documents, training_rows) if labelled is None else labelled, "findings")
    sample = pd.concat([
        found.where(F.col("label") == value).select("window", "label").distinct()
        .orderBy(F.xxhash64("window"), "window").limit(training_rows).toPandas() for value in (0, 1)])
    sample = sample.iloc[np.random.default_rng(1).permutation(len(sample))]
    return documents.sparkSession.sparkContext.broadcast(
        train(sample["window"].tolist(), sample["label"].tolist()) if len(sample) else None)


def all_spans(text: str, network: CharacterNetwork | None) -> list[Span]:
    """Pattern matches of a text and the other candidates that the network confirms."""
    spans = pattern_spans(text)
    if network is None:
        return spans
    tokens = candidates(text)
    lows, highs = [0, *(end for _, end in tokens)], [*(start for start, _ in tokens[1:]), len(text)]
    others, windows, firsts = [], [], []
    for (start, end), low, high in zip(tokens, lows, highs):
        if not any(a < end and start < b for a, b, _ in spans):
            others.append((start, end))
            firsts.append(len(windows))
            windows += _windows(text, start, end, low, high)
    if not others:
        return spans
    scores = np.maximum.reduceat(network.score(windows), firsts)
    learned = [(*span, LEARNED) for span, score in zip(others, scores) if score >= network.threshold]
    return sorted(spans + learned, key=lambda span: span[0])


def scan_secrets(documents: DataFrame, labelled: DataFrame | None = None, training_rows: int = 4_000) -> DataFrame:
    """Find secrets in every whole text.

    ``labelled`` has findings as ``window`` and ``label``; without it, they are
    derived from the documents themselves (see ``findings``). At most ``training_rows``
    different ones of each label are learned from, picked by hash. Returns per input
    row ``doc_id`` and ``spans``, an array of start, end and kind (in characters, end
    exclusive; patterns first where starts are equal). Null text has no spans.
    Repeated rows get equal results, other columns are ignored and an empty table
    gives an empty result.
    """
    network = _learn(documents, labelled, training_rows)

    def scan(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"doc_id": frame["doc_id"], "spans": [
                [{"start": a, "end": b, "kind": kind} for a, b, kind in all_spans(text or "", network.value)]
                for text in frame["text"]]})

    return documents.select("doc_id", "text").mapInPandas(
        scan, "doc_id long, spans array<struct<start: int, end: int, kind: string>>")


def _redact(text: str, spans: list[Span]) -> str:
    parts, done = [], 0
    for start, end, _ in spans:
        if start >= done:
            parts += [text[done:start], "[secret]"]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def redact_secrets(documents: DataFrame, labelled: DataFrame | None = None, training_rows: int = 4_000) -> DataFrame:
    """All rows and columns of the documents, with every secret that ``scan_secrets``
    finds replaced by ``[secret]``. ``n_chars``, where there is such a column, follows
    a changed text; null texts stay null."""
    network = _learn(documents, labelled, training_rows)

    def redact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            spans = [all_spans(text or "", network.value) for text in texts]
            clean = [_redact(text, own) if own else text for text, own in zip(texts, spans)]
            batch = batch.set_column(batch.schema.get_field_index("text"), "text", pa.array(clean, pa.string()))
            if "n_chars" in batch.schema.names:
                chars = [len(text) if own else n for text, own, n in zip(clean, spans, batch.column("n_chars").to_pylist())]
                place = batch.schema.get_field_index("n_chars")
                batch = batch.set_column(place, "n_chars", pa.array(chars, batch.schema.field(place).type))
            yield batch

    return documents.mapInArrow(redact, documents.schema)


def secret_digests(documents: DataFrame) -> DataFrame:
    """Number of pattern matches by kind, a hash of their spans, and all spans as text."""
    written = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("spans", lambda s: s["kind"] != LEARNED)
    return scan_secrets(documents).select(
        "doc_id", count(ASSIGN).alias("n_assign"), count(ACCESS).alias("n_access"), count(HEX).alias("n_hex"),
        F.sha2(written(base), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))


def scanned_documents(spark, folder: str) -> DataFrame:
    """Scan all documents of a corpus for secrets."""
    return secret_digests(spark.read.parquet(f"{folder}/documents.parquet"))
