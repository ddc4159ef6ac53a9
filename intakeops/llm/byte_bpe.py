"""Byte-level BPE: texts to token ids with their places in the text, and back.

Every byte is written as one printable character, so that any text, broken
characters included, becomes a string that the tokenizers library can merge.
Decoding turns the characters of all tokens back into bytes before it reads
them as text, because one character may lie across several tokens.
"""

from __future__ import annotations

import base64
import os
import re
from array import array
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from intakeops.llm.frames import packed, table, unpacked

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
#: A word with the white space before it.  No token crosses from other characters into white space, which leaves out U+001C to U+001F.
WORD = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+")
#: Different words that a task keeps in each generation, and words encoded at once.
MOST_KNOWN, CHUNK = 1 << 17, 1 << 12
COLUMNS = ["ids", "starts", "ends"]


def byte_characters() -> list[str]:
    """The character for each byte: printable Latin-1 stands for itself, the rest takes the characters from 256 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in plain else next(spare)) for b in range(256)]


def last_merge(token: bytes, ranks: dict[bytes, int]) -> list[bytes] | None:
    """The two parts that a token is merged from at last, or None if merging its bytes never makes it."""
    parts = [token[i:i + 1] for i in range(len(token))]
    while len(parts) > 2:
        rank, i = min((ranks.get(a + b, len(ranks) * 2), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
        if rank > len(ranks):
            return None
        parts[i:i + 2] = [parts[i] + parts[i + 1]]
    return parts


def tokenizer_of(ranks: dict[bytes, int]) -> Tokenizer:
    """A tokenizer that merges by rank, as far as a word goes; a word that is a token stays whole.

    A rank file lists tokens only.  Whatever surrounds a token, its bytes merge in
    the same order, so each has one last merge, found by merging it on its own.
    """
    char = byte_characters()
    written = {token: "".join(char[b] for b in token) for token in ranks}
    merges = []
    for token in sorted(ranks, key=ranks.get):
        parts = last_merge(token, ranks) if len(token) > 1 else None
        if parts:
            merges.append((written[parts[0]], written[parts[1]]))
    made = Tokenizer(models.BPE({written[token]: rank for token, rank in ranks.items()}, merges, ignore_merges=True))
    made.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    return made


def read_tokenizer(path: str) -> Tokenizer:
    """The tokenizer for a rank file: a token in base64 and its rank on each line."""
    with open(path, "rb") as lines:
        return tokenizer_of({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})


def token_bytes(tokenizer: Tokenizer) -> dict[int, bytes]:
    """The bytes of every token."""
    byte = {c: b for b, c in enumerate(byte_characters())}
    return {number: bytes(byte[c] for c in written) for written, number in tokenizer.get_vocab().items()}


class Encoder:
    """Encodes texts word by word; what a word was encoded to is kept for its next occurrence.

    Words are kept in two generations.  When the younger one is full, it takes the
    place of the older, so only words not met for long are encoded again.
    """

    def __init__(self, tokenizer: Tokenizer, places: bool = True):
        self.tokenizer = tokenizer
        self.width = 3 if places else 1
        self.young: dict[str, bytes] = {}
        self.old: dict[str, bytes] = {}

    def learn(self, words: list[str]) -> None:
        """Keep the tokens of these words: id and, if wanted, first character and end of each, as 32-bit numbers."""
        encode = self.tokenizer.encode_batch if self.width > 1 else self.tokenizer.encode_batch_fast
        for at in range(0, len(words), CHUNK):
            some = words[at:at + CHUNK]
            for word, found in zip(some, encode(some, add_special_tokens=False)):
                row = found.ids if self.width == 1 else chain.from_iterable((i, *place) for i, place in zip(found.ids, found.offsets))
                self.young[word] = array("i", row).tobytes()

    def tokens(self, text: str) -> np.ndarray:
        """One row per token of the text: its id and, if wanted, its first character and end."""
        words, found = WORD.findall(text), []
        for at in range(0, len(words), MOST_KNOWN):
            if len(self.young) > MOST_KNOWN:
                self.young, self.old = {}, self.young
            some = words[at:at + MOST_KNOWN]
            unseen = {word: self.old.get(word) for word in some if word not in self.young}
            self.young.update(unseen)
            self.learn([word for word, tokens in unseen.items() if tokens is None])
            found += map(self.young.__getitem__, some)
        rows = np.frombuffer(b"".join(found), np.int32).reshape(-1, self.width)
        if self.width == 1:
            return rows
        starts = np.cumsum([0, *map(len, words)][:-1], dtype=np.int32)
        starts = np.repeat(starts, np.fromiter(map(len, found), np.int64, len(found)) // (4 * self.width))
        return rows + starts[:, None] * np.array([0, 1, 1], np.int32)


def encoded(encoder: Encoder, texts: pa.Array) -> pa.StructArray:
    """Ids of each text's tokens and, if wanted, the characters where they start and end; null counts as empty."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already keeps every core busy
    found = [encoder.tokens(text.as_py() or "") for text in texts]
    offsets = pa.array(np.cumsum([0, *map(len, found)]), pa.int32())
    rows = np.concatenate([np.zeros((0, encoder.width), np.int32), *found])
    return pa.StructArray.from_arrays([pa.ListArray.from_arrays(offsets, pa.array(column)) for column in rows.T], COLUMNS[:encoder.width])


def encode_texts(docs: DataFrame, tokenizer: Tokenizer, text: str = "text", carry: list[str] | None = None,
                 places: bool = True) -> DataFrame:
    """``docs`` (or its columns ``carry``) with ids and, unless ``places`` is false, starts and ends.

    ``starts[i]`` and ``ends[i]`` are the characters of the text that token i
    covers; tokens that hold parts of one character all cover it.  Null and
    empty texts have no tokens, strings that look like special tokens are
    ordinary text, and input columns named like the added ones are replaced.
    """
    encoder = Encoder(tokenizer, places)
    names = COLUMNS[:encoder.width]

    @F.arrow_udf(f"struct<{', '.join(f'{name}: array<int>' for name in names)}>")
    def encode(texts: pa.Array) -> pa.Array:
        return encoded(encoder, texts)

    # Told apart from a plain function so that each text is encoded once, however often its ids are used.
    rows = docs.select(packed(docs, carry).alias("row"), encode.asNondeterministic()(docs[text]).alias("tokens"))
    return unpacked(rows.select("row", *[F.col("tokens")[name].alias(name) for name in names]), "row", names)


def decoder(tokenizer: Tokenizer) -> callable:
    """A function from a column of id lists to the bytes they stand for.

    Null lists give no bytes, and neither do null ids and ids that no token has.
    """
    of = token_bytes(tokenizer)
    table = pa.array([of.get(i, b"") for i in range(max(of, default=0) + 1)], pa.binary())

    @F.arrow_udf("binary")
    def decode(lists: pa.Array) -> pa.Array:
        ends = np.cumsum([0, *pc.fill_null(pc.list_value_length(lists), 0).to_numpy()])
        ids = lists.flatten()
        known = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(table)))
        data = table.take(pc.if_else(known, ids, None)).fill_null(b"")
        # The bytes of all tokens lie one after the other; only the ends of the texts are needed.
        _, offsets, joined = data.buffers()
        at = np.frombuffer(offsets, np.int32)[data.offset:data.offset + len(data) + 1] if len(data) else np.zeros(1, np.int32)
        return pa.Array.from_buffers(pa.binary(), len(lists), [None, pa.py_buffer(at[ends]), joined])

    return decode


def decode_tokens(df: DataFrame, tokenizer: Tokenizer, ids: str = "ids", text: str = "text") -> DataFrame:
    """``df`` with the text of its token ids in column ``text``.

    Characters that lie across several tokens come out whole.  Where a list
    starts or ends within a character, the missing one shows as U+FFFD.
    """
    @F.arrow_udf("string")
    def read(data: pa.Array) -> pa.Array:
        return pa.array([b.decode("utf-8", "replace") for b in data.to_pylist()], pa.string())

    return df.withColumn(text, read(decoder(tokenizer)(df[ids])))


def hex_digest(value: Column) -> Column:
    """SHA-256 as lower-case hex digits."""
    return F.sha2(value, 256)


def document_tokens(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Token count of every document, with checksums of its ids and of the bytes they decode to."""
    tokenizer = read_tokenizer(os.path.join(tokenizer_folder or os.environ["TOKENIZER_DIR"], RANKS_FILE))
    rows = encode_texts(table(spark, folder, "documents"), tokenizer, carry=["doc_id"], places=False)
    return rows.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       hex_digest(F.array_join(F.col("ids").cast("array<string>"), ",")).alias("ids_sha256"),
                       hex_digest(decoder(tokenizer)(F.col("ids"))).alias("decoded_sha256"))
