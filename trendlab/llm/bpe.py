"""Byte-pair encoding and decoding of whole texts with a public vocabulary file.

Each task keeps the distinct white-space pieces it has met.  New pieces of a
slice of texts are encoded together: their symbols lie in one flat array, every
round looks up the rank of each neighbouring pair by binary search over the sorted
pair keys and merges the lowest-ranked pair of every word at once.  Texts are then
put together from the pieces' ids, so a frequent word costs one lookup.

Serves vocabularies whose split pattern never joins text across white space, with
byte-level symbols and an end-of-word suffix.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendlab.llm.words import cut_by_size, pieces, slices
from trendlab.sources.tables import read_table

_NO_PAIR = np.iinfo(np.int64).max


def read_vocabulary(path: str | None = None) -> str:
    """The text of a tokenizer file; by default ``word_bpe_49k.json`` in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def _byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies:
    printable Latin-1 stands for itself, the rest follows from U+0100 on."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in plain else next(spare)) for b in range(256)]


class Vocabulary:
    """Merge table, symbols and split rule of one tokenizer file."""

    def __init__(self, text: str):
        from tokenizers import Tokenizer

        spec = json.loads(text)
        model, added = spec["model"], spec["added_tokens"]
        splits = spec["pre_tokenizer"]["pretokenizers"]
        if model["type"] != "BPE" or not model["end_of_word_suffix"] or splits[0]["behavior"] != "Removed":
            raise ValueError("a byte-level BPE vocabulary with word ends and white space removed is needed")
        if spec["decoder"] or any(a["normalized"] or a["single_word"] or a["lstrip"] or a["rstrip"] for a in added):
            raise ValueError("only plain added tokens and no decoder are served")
        ids, suffix = model["vocab"], model["end_of_word_suffix"]
        self.normalize = Tokenizer.from_str(text).normalizer.normalize_str
        self.words = regex.compile(splits[0]["pattern"]["Regex"]).findall
        self.added = {a["content"]: a["id"] for a in added}
        self.split_added = regex.compile("(" + "|".join(map(regex.escape, self.added)) + ")").split if added else None
        letters = _byte_letters()
        self.inner = np.array([ids[c] for c in letters], np.int64)
        self.final = np.array([ids[c + suffix] for c in letters], np.int64)
        self.base = max([*ids.values(), *self.added.values()]) + 1
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        keys = np.array([ids[a] * self.base + ids[b] for a, b in pairs], np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks = keys[order], order
        self.merged = np.array([ids[a + b] for a, b in pairs], np.int64)[order]
        tokens = [""] * self.base
        for token, i in [*ids.items(), *self.added.items()]:
            tokens[i] = token
        self.tokens = tokens

    def _pairs(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank of each pair, and its place in the sorted table."""
        key = left * self.base + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], _NO_PAIR), at

    def encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of many non-empty words, one after the other, and the n + 1 offsets of the words."""
        if not words:
            return np.zeros(0, np.int64), np.zeros(1, np.int64)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        flat = np.frombuffer(b"".join(words), np.uint8)
        symbols = self.inner[flat]
        ends = np.cumsum(sizes) - 1
        symbols[ends] = self.final[flat[ends]]
        word = np.repeat(np.arange(len(words)), sizes)
        ranks, at = self._ranks_of(symbols, word)
        done_words, done_symbols = [], []
        while len(symbols):
            starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            sizes = np.diff(np.r_[starts, len(word)])
            lowest = np.repeat(np.minimum.reduceat(ranks, starts), sizes)
            live = lowest != _NO_PAIR
            if not live.all():
                done_words.append(word[~live])
                done_symbols.append(symbols[~live])
                symbols, word, ranks, at, lowest = (x[live] for x in (symbols, word, ranks, at, lowest))
                if not len(symbols):
                    break
            hits = np.flatnonzero(ranks == lowest)
            # in a run of one repeated symbol, every other pair merges, from the left
            new_run = np.r_[True, np.diff(hits) > 1]
            place = np.arange(len(hits))
            hits = hits[(place - np.maximum.accumulate(np.where(new_run, place, 0))) % 2 == 0]
            symbols[hits] = self.merged[at[hits]]
            keep = np.ones(len(symbols), bool)
            keep[hits + 1] = False
            changed = np.zeros(len(symbols), bool)
            changed[hits] = True
            symbols, word, ranks, at, changed = (x[keep] for x in (symbols, word, ranks, at, changed))
            again = np.flatnonzero(changed | np.r_[changed[1:], False])
            ranks[again] = _NO_PAIR
            again = again[again < len(symbols) - 1]
            again = again[word[again] == word[again + 1]]
            ranks[again], at[again] = self._pairs(symbols[again], symbols[again + 1])
        word, symbols = np.concatenate(done_words), np.concatenate(done_symbols)
        order = np.argsort(word, kind="stable")
        counts = np.bincount(word, minlength=len(words))
        return symbols[order], np.r_[0, np.cumsum(counts)]

    def _ranks_of(self, symbols: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        ranks, at = np.full(len(symbols), _NO_PAIR), np.zeros(len(symbols), np.int64)
        if len(symbols) > 1:
            found, place = self._pairs(symbols[:-1], symbols[1:])
            ranks[:-1] = np.where(word[:-1] == word[1:], found, _NO_PAIR)
            at[:-1] = place
        return ranks, at


class PieceEncoder:
    """Ids of white-space pieces, each distinct piece encoded once.

    ``max_pieces`` bounds the memory: a full store is emptied and filled anew.
    """

    def __init__(self, vocabulary: Vocabulary, max_pieces: int = 500_000):
        self.vocabulary, self.max_pieces = vocabulary, max_pieces
        self._clear()

    def _clear(self) -> None:
        self.place: dict[str, int] = {}
        self.ids, self.offsets = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def _one_by_one(self, new: list[str]) -> None:
        """Learn pieces that hold added tokens or white space beyond ASCII."""
        v = self.vocabulary
        ids: list[int] = []
        offsets = [0]
        for piece in new:
            for part in v.split_added(piece) if v.split_added else [piece]:
                if part in v.added:
                    ids.append(v.added[part])
                elif part:
                    ids += v.encode_words([word.encode() for word in v.words(v.normalize(part))])[0].tolist()
            offsets.append(len(ids))
        self._keep(new, np.array(ids, np.int32), np.array(offsets))

    def _learn(self, new: list[str]) -> None:
        v = self.vocabulary
        joined = " ".join(new)
        if any(a in joined for a in v.added) or not joined.isascii():
            odd = {piece for piece in new if any(a in piece for a in v.added) or piece.split() != [piece]}
            self._one_by_one(list(odd))
            new = [piece for piece in new if piece not in odd]
            joined = " ".join(new)
        joined = v.normalize(joined)
        words = v.words(joined)
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)))
        lengths = np.fromiter(map(len, joined.split(" ")), np.int64) if new else np.zeros(0, np.int64)
        if len(lengths) != len(new) or lengths.sum() != (ends[-1] if len(ends) else 0):
            raise ValueError("the vocabulary's split pattern must keep all text but white space")
        # the words cover every piece, so a piece's words end where the piece does
        ids, offsets = v.encode_words([word.encode() for word in words])
        self._keep(new, ids.astype(np.int32), offsets[np.r_[0, np.searchsorted(ends, np.cumsum(lengths)) + 1]])

    def _keep(self, new: list[str], ids: np.ndarray, offsets: np.ndarray) -> None:
        self.place.update(zip(new, range(len(self.place), len(self.place) + len(new))))
        self.offsets = np.r_[self.offsets, len(self.ids) + offsets[1:]]
        self.ids = np.r_[self.ids, ids]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one after the other, and the n + 1 offsets of the texts."""
        if len(self.place) > self.max_pieces:
            self._clear()
        which, distinct, edges = pieces(texts)
        new = [piece for piece in distinct if piece not in self.place]
        if new:
            self._learn(new)
        at = np.fromiter(map(self.place.__getitem__, distinct), np.int64, len(distinct))[which]
        starts, sizes = self.offsets[at], self.offsets[at + 1] - self.offsets[at]
        before = np.r_[0, np.cumsum(sizes)]
        ids = self.ids[np.repeat(starts - before[:-1], sizes) + np.arange(before[-1])]
        return ids, before[edges]


def encode_texts(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(``id_col``, ``token_ids`` array<int>) for every row of ``docs``.

    ``vocabulary`` is the text of the tokenizer file.  Whole texts are encoded, added tokens
    inside them included, without tokens around them.  A null or empty text has no ids;
    repeated rows stay repeated; other columns are dropped.
    """
    schema = T.StructType([docs.schema[id_col], T.StructField("token_ids", T.ArrayType(T.IntegerType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(Vocabulary(vocabulary))
        for batch in slices(batches, text_col):
            ids, offsets = encoder.encode(batch[text_col])
            lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32()))
            yield pa.RecordBatch.from_arrays([batch[id_col], lists], names=[id_col, "token_ids"])

    return docs.select(id_col, text_col).mapInArrow(run, schema)


def decode_ids(encoded: DataFrame, vocabulary: str, ids_col: str = "token_ids") -> DataFrame:
    """``encoded`` with column ``decoded``: the tokens of ``ids_col`` joined by one space, word ends
    and added tokens shown, as vocabularies without a decoder give them.  Null ids give an empty text."""
    columns = [c for c in encoded.columns if c != "decoded"]
    schema = T.StructType([*(encoded.schema[c] for c in columns), T.StructField("decoded", T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = [(token + " ").encode() for token in Vocabulary(vocabulary).tokens]
        pool = np.frombuffer(b"".join(tokens), np.uint8)
        sizes = np.fromiter(map(len, tokens), np.int64, len(tokens))
        starts = np.cumsum(sizes) - sizes
        for whole in batches:
            lengths = np.asarray(pa.compute.fill_null(pa.compute.list_value_length(whole[ids_col]), 0), np.int64)
            for batch in cut_by_size(whole, lengths, 500_000):
                lists = batch[ids_col]
                ids = np.asarray(lists.flatten(), np.int64)
                counts = np.asarray(pa.compute.fill_null(pa.compute.list_value_length(lists), 0), np.int64)
                length = sizes[ids]
                before = np.r_[0, np.cumsum(length)]
                data = pool[np.repeat(starts[ids] - before[:-1], length) + np.arange(before[-1])]
                edges = before[np.r_[0, np.cumsum(counts)]]
                keep = np.ones(len(data), bool)
                keep[edges[1:][counts > 0] - 1] = False  # the space after each text's last token
                offsets = edges - np.r_[0, np.cumsum(counts > 0)]
                text = pa.Array.from_buffers(pa.string(), len(batch), [
                    None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data[keep]))])
                yield pa.RecordBatch.from_arrays([*(batch[c] for c in columns), text], names=[*columns, "decoded"])

    return encoded.select(*columns).mapInArrow(run, schema)


def encode_and_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of ids and decoded text for every document."""
    vocabulary = read_vocabulary()
    tokens = decode_ids(encode_texts(read_table(spark, tables_dir, "documents"), vocabulary), vocabulary)
    return tokens.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
