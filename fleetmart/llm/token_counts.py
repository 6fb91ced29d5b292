"""Count tokens per section while encoding each whole document only once.

A section's tokens can't be counted on its own text, because tokens form across
its borders. So the document is encoded as it is, every token is mapped to the
characters it covers, and these spans are joined with the sections' intervals.
"""

from __future__ import annotations

import base64
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetmart.llm.textarrays import text_chunks

#: How byte-level BPE vocabularies of this kind cut text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_encodings: dict[str, tuple] = {}


def _encoding(path: str):
    """The encoding of a rank file and the number of bytes of each token."""
    if path not in _encodings:
        import tiktoken

        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        sizes[list(ranks.values())] = [len(token) for token in ranks]
        _encodings[path] = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}), sizes
    return _encodings[path]


def line_starts(data: np.ndarray) -> np.ndarray:
    """Sections of a text: its lines, each with the line break that ends it."""
    breaks = np.flatnonzero(data[:-1] == 10) + 1 if len(data) else np.zeros(0, np.int64)
    return np.concatenate([[0], breaks])


def attribute_tokens(ends: np.ndarray, starts: np.ndarray, rule: str) -> np.ndarray:
    """Tokens per section, given where tokens end and where sections start.

    Tokens and sections each cover the text without gaps. A token that crosses
    a border goes to the section of its first byte (``first``), of its last
    byte (``last``), or to the one that holds more of it (``most``; the earlier
    of two equal shares, counting from the token's middle).
    """
    begins = np.concatenate([[0], ends[:-1]])
    at = {"first": begins, "last": ends - 1, "most": (begins + ends - 1) // 2}[rule]
    return np.bincount(np.searchsorted(starts, at, "right") - 1, minlength=len(starts))


def section_tokens(docs: DataFrame, ranks: str, rule: str = "first", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokens of every line of every document.

    Columns: doc_id, section (from 0), start_char, end_char, n_tokens and
    doc_tokens, the sum over the document. A null or empty text has one empty
    section without tokens; repeated rows are counted each on its own.
    """
    names = ["doc_id", "section", "start_char", "end_char", "n_tokens", "doc_tokens"]

    def count(batches):
        encoding, sizes = _encoding(ranks)
        for batch in batches:
            texts = batch.column(1)
            for first, data, offsets in text_chunks(texts):
                parts = []
                for i, (a, b) in enumerate(zip(offsets, offsets[1:])):
                    own = data[a:b]
                    ids = encoding.encode_to_numpy(texts[first + i].as_py() or "", disallowed_special=())
                    starts = line_starts(own)
                    tokens = attribute_tokens(np.cumsum(sizes[ids]), starts, rule) if len(ids) else np.zeros(len(starts), np.int64)
                    chars = np.concatenate([[0], np.cumsum((own & 0xC0) != 0x80)])
                    begin = chars[starts]
                    parts.append((np.full(len(starts), i), np.arange(len(starts)), begin, np.append(begin[1:], chars[-1]), tokens, np.full(len(starts), len(ids))))
                columns = [np.concatenate(c) for c in zip(*parts)]
                keys = batch.column(0).slice(first, len(offsets) - 1).take(pa.array(columns[0]))
                yield pa.RecordBatch.from_arrays([keys, *(pa.array(c, pa.int64()) for c in columns[1:])], names)

    chosen = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return chosen.mapInArrow(count, ", ".join(f"{n} long" for n in names))


def document_section_tokens(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens per line of all documents."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return section_tokens(spark.read.parquet(f"{sf_dir}/documents.parquet"), os.path.join(folder, "byte_bpe_50k.tiktoken"))
