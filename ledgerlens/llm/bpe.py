"""Byte-pair encoding and decoding of whole texts with a published tokenizer file.

The merge list alone tells how far ahead a token can still be changed by text
that follows it. :class:`Transducer` works out that distance once and then reads
a word of any length in short windows, passing on each token as soon as nothing
to its right can alter it, so its memory does not grow with the word.
"""

from __future__ import annotations

import codecs
import json
import os
import re
import sys
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

ID_TYPE = np.dtype("<u4")
KEPT_WORDS = 800_000
LONGEST_KEPT = 64
#: Controls that Python's str.split takes for white space and Unicode does not.
_SEPARATORS = re.compile("[\x1c-\x1f]")
_NEVER = 1 << 60


def sufficient_lookahead(merges: list[tuple[str, str]]) -> int:
    """Symbols to the right of a token after which its merges can no longer change.

    A difference in later text moves left only when a merge (left, right) applies
    on one side of it alone, which shifts it by the length of ``left``; the next
    shift needs a later merge whose right part begins with that ``left``. The
    longest such chain bounds the distance. One symbol more covers the end of the
    word, which marks the last symbol.
    """
    reach: dict[str, int] = {}
    longest = 0
    for left, right in merges:
        before = max((reach.get(right[:i], 0) for i in range(1, len(right) + 1)), default=0)
        moved = before + len(left)
        longest = max(longest, moved)
        if moved > reach.get(left, 0):
            reach[left] = moved
    return longest + 1


def _packed(ids: Iterable[int]) -> bytes:
    found = array("I", ids)
    if sys.byteorder == "big":
        found.byteswap()
    return found.tobytes()


class Transducer(dict):
    """Packed token ids by chunk of text without white space; a bounded cache of short chunks."""

    def __init__(self, spec: str):
        super().__init__()
        self.pieces: dict[str, bytes] = {}
        model = json.loads(spec)
        added, bpe = model["added_tokens"], model["model"]
        if bpe["type"] != "BPE" or bpe.get("byte_fallback") or bpe.get("continuing_subword_prefix") or bpe.get("ignore_merges"):
            raise ValueError("the tokenizer file must hold a plain byte-pair model")
        if any(t["normalized"] or t["lstrip"] or t["rstrip"] or t["single_word"] for t in added):
            raise ValueError("added tokens must match the text exactly")
        if model["decoder"] is not None and model["decoder"]["type"] != "ByteLevel":
            raise ValueError("only plain and byte-level decoders are supported")
        tokenizer = Tokenizer.from_str(spec)
        self.normalize = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        self.split = tokenizer.pre_tokenizer.pre_tokenize_str
        self.ids, self.end = bpe["vocab"], bpe.get("end_of_word_suffix") or ""
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in bpe["merges"]]
        self.rank = {(self.ids[a], self.ids[b]): i for i, (a, b) in enumerate(merges)}
        self.made = [self.ids[a + b] for a, b in merges]
        self.lookahead = sufficient_lookahead([(a, b.removesuffix(self.end) if self.end else b) for a, b in merges])
        self.window = 4 * self.lookahead + 64
        self.added = {t["content"]: t["id"] for t in added}
        self.added_pattern = re.compile("(" + "|".join(map(re.escape, sorted(self.added, key=len, reverse=True))) + ")") if added else None
        self.width = {i: len(t.removesuffix(self.end) if self.end else t) for t, i in self.ids.items()}
        tokens = self.ids | self.added
        self.joint = b" " if model["decoder"] is None else b""
        self.bytes_of = [b""] * (max(tokens.values()) + 1)
        byte_of = _byte_symbols()
        for token, i in tokens.items():
            self.bytes_of[i] = token.encode() if self.joint or token in self.added else bytes(byte_of[c] for c in token)

    def __missing__(self, chunk: str) -> bytes:
        packed = b"".join([self.pieces.get(piece) or self._piece(piece) for piece, _ in self.split(self.normalize(chunk))])
        if len(chunk) <= LONGEST_KEPT:
            if len(self) >= KEPT_WORDS:
                self.clear()
            self[chunk] = packed
        return packed

    def _piece(self, piece: str) -> bytes:
        """Packed ids of one word or mark, which chunks with other marks around it share."""
        packed = _packed(self.word(piece))
        if len(piece) <= LONGEST_KEPT:
            if len(self.pieces) >= KEPT_WORDS:
                self.pieces.clear()
            self.pieces[piece] = packed
        return packed

    def forget(self) -> None:
        """Empty the cache, so that a worker holds the words of one task at most."""
        self.clear()
        self.pieces.clear()

    def merged(self, symbols: list[int]) -> list[int]:
        """Apply the merges to one window, earliest merge first, leftmost pair first."""
        rank = self.rank.get
        ranks = [rank(pair, _NEVER) for pair in pairwise(symbols)]
        while ranks:
            best = min(ranks)
            if best == _NEVER:
                break
            i = ranks.index(best)
            symbols[i:i + 2] = [self.made[best]]
            del ranks[i]
            if i:
                ranks[i - 1] = rank((symbols[i - 1], symbols[i]), _NEVER)
            if i < len(ranks):
                ranks[i] = rank((symbols[i], symbols[i + 1]), _NEVER)
        return symbols

    def word(self, word: str) -> Iterable[int]:
        """Token ids of one word, each passed on once no later symbol can change it."""
        if len(word) > self.window:
            return self._streamed(word)
        return self.merged([*map(self.ids.__getitem__, word[:-1]), self.ids[word[-1] + self.end]])

    def _streamed(self, word: str) -> Iterator[int]:
        at = 0
        while at < len(word):
            part = word[at:at + self.window]
            last = at + len(part) == len(word)
            symbols = [self.ids[c] for c in part]
            if last:
                symbols[-1] = self.ids[part[-1] + self.end]
            stable = len(part) if last else len(part) - self.lookahead
            done = 0
            for token in self.merged(symbols):
                if done + self.width[token] > stable:
                    break
                done += self.width[token]
                yield token
            at += done

    def encode(self, text: str) -> bytes:
        """Packed ids of a whole text."""
        if self.added_pattern and any(t in text for t in self.added):
            parts = self.added_pattern.split(text)
            return b"".join(_packed([self.added[p]]) if i % 2 else self._plain(p) for i, p in enumerate(parts))
        return self._plain(text)

    def _plain(self, text: str) -> bytes:
        chunks = re.split("[ \t\r\n]+", text) if _SEPARATORS.search(text) else text.split()
        return b"".join(map(self.__getitem__, chunks))

    def decode(self, ids: Iterable[int], step: int = 1 << 16) -> str:
        """The text of a token sequence, read through a state machine that carries unfinished characters over."""
        reader = codecs.getincrementaldecoder("utf-8")("replace")
        ids = list(ids)
        out, gap = [], b""
        for i in range(0, len(ids), step):
            out.append(reader.decode(gap + self.joint.join(map(self.bytes_of.__getitem__, ids[i:i + step]))))
            gap = self.joint
        return "".join(out) + reader.decode(b"", final=True)


def _byte_symbols() -> dict[str, int]:
    """The printable character that byte-level vocabularies write for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


@lru_cache(maxsize=2)
def transducer(spec: str) -> Transducer:
    """One transducer per worker process, kept between tasks."""
    return Transducer(spec)


def read_tokenizer(path: str | None = None) -> str:
    """The tokenizer file's JSON text; by default ``word_bpe_49k.json`` in the folder ``TOKENIZER_DIR`` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def encode_documents(docs: DataFrame, spec: str, text: str = "text", decode: bool = True, chunk_chars: int = 1 << 20) -> DataFrame:
    """``docs`` without ``text``, with ``token_ids``, ``n_tokens`` and, if asked, the ``decoded`` text.

    ``token_ids`` holds the ids as little-endian unsigned 32-bit integers. A null or
    empty text has no tokens. Columns of ``docs`` named like an output are replaced.
    Rows are handled one by one, so order, repeats and skew do not matter.
    """
    new = ["token_ids", "n_tokens"] + ["decoded"] * decode
    kept = [c for c in docs.columns if c not in (text, *new)]
    shared = docs.sparkSession.sparkContext.broadcast(spec)

    def run(batches):
        coder = transducer(shared.value)
        for batch in batches:
            texts, first, size = batch.column(len(kept)), 0, 0
            packed, plain = [], []
            for row in range(len(texts)):
                ids = coder.encode(texts[row].as_py() or "")
                packed.append(ids)
                size += len(ids)
                if decode:
                    plain.append(coder.decode(np.frombuffer(ids, ID_TYPE).tolist()))
                if size >= 4 * chunk_chars or row == len(texts) - 1:
                    counts = pa.array([len(p) // ID_TYPE.itemsize for p in packed], pa.int64())
                    columns = [c.slice(first, len(packed)) for c in batch.columns[:len(kept)]]
                    yield pa.RecordBatch.from_arrays(
                        [*columns, pa.array(packed, pa.binary()), counts] + [pa.array(plain, pa.string())] * decode, names=[*kept, *new])
                    first, size, packed, plain = row + 1, 0, [], []
        coder.forget()

    schema = docs.select(*kept).schema.add("token_ids", "binary").add("n_tokens", "long")
    return docs.select(*kept, F.col(text)).mapInArrow(run, schema.add("decoded", "string") if decode else schema)


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text, for every document."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    coded = encode_documents(docs, read_tokenizer())
    return coded.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
                        F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"))
