"""Byte-level BPE on Spark, with texts cut where no token can reach across.

A vocabulary of byte strings settles which two bytes ever stand next to each
other inside a token. Wherever a text has another pair, every encoding has a
boundary. Texts are cut at such pairs before white space, where the cut leaves
the tokenizer's word pattern as it is, too; each fragment is encoded by itself,
and the fragments' ids are concatenated. Most fragments are words that a worker
has met before, so they are looked up. Merges within a new fragment run on the
still smaller pieces between its own certain cuts.

Ids travel as binary columns of little-endian unsigned 32-bit integers, the form
in which token files are stored.
"""

from __future__ import annotations

import heapq
import json
import re
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freqboard.llm.tables import vocabulary_path
from freqboard.llm.text_arrays import WHITE_SPACE
from freqboard.sources.tables import read_table

#: Fragments that a worker remembers; the memory starts anew when it is full.
REMEMBERED = 600_000
#: Longer pieces are merged with a heap, in time that grows little faster than their length.
LONG_PIECE = 128

#: Byte-level word pattern: contractions, letters, digits, other signs, white space.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary file."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class BytePairVocabulary:
    """Tokens, merge ranks and certain cuts of a ``tokenizer.json`` with a byte-level BPE model."""

    def __init__(self, definition: str):
        parts = json.loads(definition)
        model, before = parts["model"], parts["pre_tokenizer"]
        added = parts.get("added_tokens") or []
        if (model["type"], before["type"], before["add_prefix_space"], parts["normalizer"]) != (
            "BPE", "ByteLevel", False, None
        ) or any(token["single_word"] or token["lstrip"] or token["rstrip"] for token in added):
            raise ValueError("only byte-level BPE without normalizer, prefix space or stripping tokens is supported")
        letters = byte_letters()
        plain = {text: bytes(letters[c] for c in text) for text in model["vocab"]}
        self.ids = {plain[text]: number for text, number in model["vocab"].items()}
        self.special = {token["content"].encode(): token["id"] for token in added}
        self.tokens = {number: text for text, number in (self.ids | self.special).items()}
        pairs = (merge if isinstance(merge, list) else merge.split(" ") for merge in model["merges"])
        ids = self.ids
        self.merges = {
            ids[plain[a]] << 32 | ids[plain[b]]: rank << 32 | ids[plain[a] + plain[b]] for rank, (a, b) in enumerate(pairs)
        }
        self.byte_ids = [ids[bytes([b])] for b in range(256)]
        self.inside = np.zeros((256, 256), bool)
        for token in self.ids:
            for a, b in zip(token, token[1:], strict=False):
                self.inside[a, b] = True
        self.cut_before_space = ~self.inside & WHITE_SPACE
        self.joined = self.inside.tobytes()
        self.words = regex.compile(WORD_PATTERN)
        self.specials = re.compile(b"(" + b"|".join(map(re.escape, self.special)) + b")") if self.special else None
        self.known: dict[bytes, bytes] = {}

    def merged(self, piece: bytes) -> list[int]:
        """Ids of a piece: the neighbours of lowest rank are merged, leftmost first, until none is listed."""
        if len(piece) > LONG_PIECE:
            return self.merged_long(piece)
        merge, last = self.merges.get, 1 << 62
        parts = [self.byte_ids[b] for b in piece]
        # rank and merged id of each part with its right neighbour
        ranked = [merge(a << 32 | b, last) for a, b in zip(parts, parts[1:], strict=False)]
        while ranked and (best := min(ranked)) != last:
            i = ranked.index(best)
            parts[i] = best & 0xFFFFFFFF
            del parts[i + 1], ranked[i]
            if i:
                ranked[i - 1] = merge(parts[i - 1] << 32 | parts[i], last)
            if i < len(ranked):
                ranked[i] = merge(parts[i] << 32 | parts[i + 1], last)
        return parts

    def merged_long(self, piece: bytes) -> list[int]:
        """The same ids, with the listed pairs in a heap and the parts linked to their neighbours."""
        parts = [self.byte_ids[b] for b in piece]
        end = len(parts)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))

        def ranked(i: int) -> int | None:
            return self.merges.get(parts[i] << 32 | parts[after[i]]) if i >= 0 and after[i] < end else None

        heap = [(rank, i) for i in range(end) if (rank := ranked(i)) is not None]
        heapq.heapify(heap)
        while heap:
            rank, i = heapq.heappop(heap)
            if parts[i] < 0 or ranked(i) != rank:
                continue  # one of the two has been merged since
            taken = after[i]
            parts[i], parts[taken], after[i] = rank & 0xFFFFFFFF, -1, after[taken]
            if after[i] < end:
                before[after[i]] = i
            for j in (before[i], i):
                if (rank := ranked(j)) is not None:
                    heapq.heappush(heap, (rank, j))
        return [part for part in parts if part >= 0]

    def encode_word(self, word: str) -> bytes:
        """Packed ids of one match of the word pattern, merged between its certain cuts."""
        data, joined = word.encode(), self.joined
        cuts = [i for i in range(1, len(data)) if not joined[data[i - 1] << 8 | data[i]]]
        found = [] if cuts else self.merged(data)
        for low, high in zip([0, *cuts], [*cuts, len(data)], strict=True) if cuts else ():
            found += self.merged(data[low:high])
        return struct.pack(f"<{len(found)}I", *found)

    def encode_fragment(self, fragment: bytes) -> bytes:
        """Packed ids of a fragment; it and its words are remembered for their next use."""
        known, packed = self.known, []
        if len(known) >= REMEMBERED:
            known.clear()
        for word in self.words.findall(fragment.decode("utf-8", "replace")):
            key = word.encode()
            if (ids := known.get(key)) is None:
                ids = self.encode_word(word)
                if len(key) <= 64:
                    known[key] = ids
            packed.append(ids)
        if len(packed) > 1 and len(fragment) <= 64:
            known[fragment] = b"".join(packed)
        return b"".join(packed)

    def fragments(self, text: bytes) -> list[bytes]:
        """The text cut before white space at pairs that no token holds."""
        data = np.frombuffer(text, np.uint8)
        cuts = [0, *(np.flatnonzero(self.cut_before_space[data[:-1], data[1:]]) + 1).tolist(), len(text)]
        return [text[a:b] for a, b in zip(cuts, cuts[1:], strict=False)]

    def encode(self, text: bytes) -> bytes:
        """Packed ids of a UTF-8 text; the strings of added tokens stand for those tokens."""
        parts = self.specials.split(text) if self.specials else [text]
        packed = []
        for i, part in enumerate(parts):
            if i % 2:
                packed.append(self.special[part].to_bytes(4, "little"))
            elif part:
                known = self.known.get
                packed += [known(f) or self.encode_fragment(f) for f in self.fragments(part)]
        return b"".join(packed)

    def decode(self, packed: bytes) -> str:
        """The text of packed ids; bytes that form no character become U+FFFD."""
        tokens = self.tokens
        return b"".join([tokens[i] for i in np.frombuffer(packed, "<u4").tolist()]).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def _vocabulary(definition: str) -> BytePairVocabulary:
    return BytePairVocabulary(definition)


def _mapped(df: DataFrame, source: str, target: str, kind: str, definition: str, method: str) -> DataFrame:
    """``df`` with ``target`` computed from ``source``; a null stays null."""
    shared = df.sparkSession.sparkContext.broadcast(definition)
    arrow = pa.binary() if kind == "binary" else pa.string()

    def convert(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        apply = getattr(_vocabulary(shared.value), method)
        for batch in rows:
            step = 512
            for low in range(0, batch.num_rows, step):
                part = batch.slice(low, step)
                values = part.column(source).cast(pa.binary()).to_pylist()
                made = pa.array([None if value is None else apply(value) for value in values], arrow)
                yield pa.RecordBatch.from_arrays([*part.columns, made], [*part.schema.names, target])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)
    return df.mapInArrow(convert, f"{fields}, `{target}` {kind}")


def encode_texts(df: DataFrame, definition: str, text_column: str = "text", ids_column: str = "token_ids") -> DataFrame:
    """``df`` with the packed token ids of ``text_column`` in a new column ``ids_column``.

    ``definition`` is the content of the vocabulary's JSON file. A null text has
    null ids, an empty one empty ids. Every other column is kept as it is;
    ``ids_column`` must be a new name.
    """
    if ids_column in df.columns:
        raise ValueError(f"column {ids_column} exists")
    return _mapped(df, text_column, ids_column, "binary", definition, "encode")


def decode_ids(df: DataFrame, definition: str, ids_column: str = "token_ids", text_column: str = "decoded") -> DataFrame:
    """``df`` with the text of ``ids_column`` in a new column ``text_column``; null ids have a null text."""
    if text_column in df.columns:
        raise ValueError(f"column {text_column} exists")
    return _mapped(df, ids_column, text_column, "string", definition, "decode")


def read_definition(tokenizer_file: str | None = None) -> str:
    """The content of a vocabulary file on the machine that plans the job."""
    with open(vocabulary_path(tokenizer_file, "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def encoded_documents(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Token counts and digests of every text of ``documents``, encoded and decoded again.

    ``doc_id, n_tokens, ids_sha256, decoded_sha256``; a null text counts as empty.
    """
    definition = read_definition(tokenizer_file)
    texts = read_table(spark, tables_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    encoded = encode_texts(texts, definition).drop("text")
    return decode_ids(encoded, definition).select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
