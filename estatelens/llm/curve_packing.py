"""Pack documents into fixed-length sequences along a space-filling curve.

Each document becomes a vector of hashed token counts, projected to three
dimensions. Sorted by their place on a Hilbert curve through that space,
similar documents are neighbours. They are laid end to end in this order and
cut at every sequence length, so only the last sequence needs padding.
"""

from __future__ import annotations

import functools
import os
import string
from array import array

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from estatelens.llm.staging import staged

#: Buckets of the hashed vectors, dimensions and bits of each coordinate.
BUCKETS, DIMENSIONS, BITS = 4096, 3, 10
#: Different words whose ids a worker remembers.
REMEMBERED = 500_000


class WordEncoder(dict):
    """Token ids of texts, word by word.

    Where the tokenizer splits texts at white space and punctuation, the ids of
    a text are those of its words in a row. Each word is encoded when it is
    first looked up here.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = False
        self.dtype = "<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4"
        ids = self._encode(["ab.", "ab", ".", "AB .\nab"])
        self.by_word = self._split("ab., c") == ["ab", ".,", "c"] and ids[3] == ids[1] + ids[2] + ids[1] and ids[0] == ids[1] + ids[2]
        if self.by_word:
            # Marks that end a word of letters without changing its ids, and letters as the model spells them.
            self.marks = "".join(x for x in string.punctuation if self._split(f"ab{x}") == ["ab", x])
            self.spelling = {i: self._split(chr(i))[0] for i in range(128, ord("ɐ")) if chr(i).isalpha()}

    def _split(self, text: str) -> list[str]:
        return [x for x, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)] if self.tokenizer.pre_tokenizer else [text]

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [self._packed(x.ids) for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _packed(self, ids: list[int]) -> bytes:
        return array("H" if self.dtype == "<u2" else "I", ids).tobytes()

    def __missing__(self, word: str) -> bytes:
        low = word.lower()
        stem = low.rstrip(self.marks)
        if not stem.isalpha() or not stem.isascii() and max(stem) >= "ɐ":
            ids = self._encode([word])[0]
        elif stem == word:  # Latin letters, for which the model alone decides
            spelt = stem if stem.isascii() else stem.translate(self.spelling)
            ids = self._packed([x.id for x in self.tokenizer.model.tokenize(spelt)])
        else:
            ids = self[stem] + self[low[len(stem):]]
        self[word] = ids
        return ids

    def __call__(self, texts: list[str]) -> list[bytes]:
        if not self.by_word:
            return self._encode(texts)
        out = []
        for text in texts:
            if len(self) > REMEMBERED:
                self.clear()
            out.append(b"".join(map(self.__getitem__, text.replace("\n", " ").split(" "))))
        return out


@functools.cache
def encoder(path: str) -> WordEncoder:
    """The encoder of a tokenizer file, one in each process."""
    return WordEncoder(path)


@functools.cache
def _projection(ids: int) -> np.ndarray:
    """What each token id adds to the projected vector: the row of its hash bucket."""
    rows = np.random.default_rng(0).normal(size=(BUCKETS, DIMENSIONS)).astype(np.float32)
    return rows[np.arange(ids) * 40503 % BUCKETS]


def hilbert_key(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Place on the Hilbert curve of points with ``bits`` bits a coordinate.

    Follows the descent through the cube: at each level the halves that a
    point lies in give the next bits, in the orientation reached so far.
    """
    x = points.astype(np.int64).T.copy()
    n = len(x)
    for level in reversed(range(1, bits)):
        low = (1 << level) - 1
        for i in range(n):
            high = (x[i] >> level & 1).astype(bool)
            swap = np.where(high, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(high, low, swap)
            if i:
                x[i] ^= swap
    for i in range(1, n):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for level in range(1, bits):
        turn ^= np.where(x[-1] >> level & 1, (1 << level) - 1, 0)
    x ^= turn
    key = np.zeros_like(x[0])
    for level in reversed(range(bits)):
        for i in range(n):
            key = key << 1 | x[i] >> level & 1
    return key


def curve_places(ids: list[np.ndarray]) -> np.ndarray:
    """Curve key of each document from its token ids."""
    rows = _projection(1 << 16 if all(x.dtype.itemsize == 2 for x in ids) else 1 + max(int(x.max()) for x in ids))
    means = np.array([np.add.reduce(rows.take(x, axis=0)) / len(x) for x in ids]).reshape(-1, DIMENSIONS)
    return hilbert_key(((np.tanh(4 * means) + 1) / 2 * ((1 << BITS) - 1)).astype(np.int64))


def tokenized(path: str, end_id: int):
    """Arrow UDF: a text's ids with the end id, their number and curve key."""
    def run(texts: pa.Array) -> pa.Array:
        encode = encoder(path)
        end = np.array([end_id], encode.dtype).tobytes()
        ids = [x + end for x in encode([t or "" for t in texts.to_pylist()])]
        each = [np.frombuffer(x, encode.dtype) for x in ids]
        return pa.StructArray.from_arrays(
            [pa.array(ids, pa.binary()), pa.array([len(x) for x in each], pa.int64()), pa.array(curve_places(each), pa.int64())],
            names=["ids", "n", "curve"])

    return F.arrow_udf(run, "struct<ids:binary,n:bigint,curve:bigint>")


def widened(width: int):
    """Arrow UDF: ids of ``width`` bytes as little-endian unsigned 32-bit ids."""
    return F.arrow_udf(lambda ids: pa.array(
        [np.frombuffer(x, f"<u{width}").astype("<u4").tobytes() for x in ids.to_pylist()], pa.binary()), "binary")


def pack_documents(docs: DataFrame, text: str, keep: list[str], tokenizer: str, end_id: int, length: int = 4096) -> DataFrame:
    """One row for each piece of a document in a sequence.

    Returns the columns ``keep`` in the struct ``document``, and ``start``
    (ids of the document before the piece), ``n`` ids, the ``ids`` themselves
    (little-endian, 32 bits each), ``doc_tokens``, ``sequence_id`` and
    ``offset``. A null or empty text is its end id alone. Repeated rows are
    packed as often as they occur. ``tokenizer`` is a file that every executor
    can read.
    """
    width = np.dtype(encoder(tokenizer).dtype).itemsize
    rows = staged(docs.select(F.struct(*keep).alias("document"), F.monotonically_increasing_id().alias("row"),
                              tokenized(tokenizer, end_id)(docs[text]).alias("t")).select("document", "row", "t.*"))
    order = ["curve", "row"]
    ranges = staged(rows.select(*order, "n").repartitionByRange(*order).withColumn("range", F.spark_partition_id()))
    totals = ranges.groupBy("range").agg(F.sum("n").alias("total"))
    base = totals.select("range", (F.sum("total").over(Window.orderBy("range")) - F.col("total")).alias("base"))
    before = F.sum("n").over(Window.partitionBy("range").orderBy(*order)) - F.col("n")
    places = ranges.withColumn("before", before).join(base, "range").select("row", (F.col("base") + F.col("before")).alias("place"))
    first, last = F.floor(F.col("place") / length), F.floor((F.col("place") + F.col("n") - 1) / length)
    pieces = (rows.drop("curve").join(places, "row").withColumn("sequence_id", F.explode(F.sequence(first, last)))
              .withColumn("start", F.greatest(F.lit(0), F.col("sequence_id") * length - F.col("place")))
              .withColumn("end", F.least("n", (F.col("sequence_id") + 1) * length - F.col("place"))))
    cut = F.substring("ids", (F.col("start") * width + 1).cast("int"), ((F.col("end") - F.col("start")) * width).cast("int"))
    return pieces.select("document", "start", (F.col("end") - F.col("start")).alias("n"), widened(width)(cut).alias("ids"),
                         F.col("n").alias("doc_tokens"), "sequence_id",
                         (F.col("place") + F.col("start") - F.col("sequence_id") * length).alias("offset"))
