"""Find stretches of text that repeat one phrase over and over, and collapse them.

A run is a stretch of words with a smallest period q (words q apart are equal) that
is at least four periods and six words long and can't be extended. Runs are found in
a grammar instead of the text: adjacent symbols that occur often are replaced by a new
symbol until each text is one symbol (Re-Pair, with many pairs per round). Every run
crosses the boundary between the two halves of some symbol, and that boundary is
searched once, however often the symbol occurs. What was found is then copied to all
places of the symbol, and stretches that lie in longer ones are merged into them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetmart.llm.textarrays import WHITE_SPACE, join_words, mix, prefix_hashes, running_hashes, span_hashes, text_chunks, word_spans

#: A run has at least this many words and this many periods.
MIN_WORDS = 6
MIN_PERIODS = 4

#: Boundaries and periods compared at once, which bounds the temporary arrays.
BLOCK = 1_000_000


def _rank_pairs(pairs: np.ndarray) -> np.ndarray:
    """A rank for each adjacent pair, equal only for equal pairs; 0 for pairs seen once.

    Frequent pairs come first, by powers of two; within a power the order is random,
    so that a constant share of the pairs is replaced in every round.
    """
    names, index, counts = np.unique(pairs, return_inverse=True, return_counts=True)
    often = np.flatnonzero(counts > 1)
    order = np.lexsort((mix(names[often].view(np.uint64)), np.frexp(counts[often])[1]))
    rank = np.zeros(len(names), np.int64)
    rank[often[order]] = np.arange(1, len(often) + 1)
    return rank[index]


def _choose_pairs(rank: np.ndarray) -> np.ndarray:
    """Places of pairs to replace: those that outrank both neighbours, no two overlapping."""
    n = len(rank)
    new = np.ones(n, bool)
    new[1:] = rank[1:] != rank[:-1]
    start = np.flatnonzero(new)
    end = np.append(start[1:], n) - 1
    stretch = np.cumsum(new) - 1
    place = np.arange(n)
    # In a stretch of equal pairs (x x x x) every other one can be replaced.
    chosen = (rank > 0) & ((place - start[stretch]) % 2 == 0)
    before, after = np.concatenate([[0], rank[:-1]]), np.append(rank[1:], 0)
    chosen &= (place != start[stretch]) | (before < rank)
    chosen &= (place != end[stretch]) | (after < rank)
    return np.flatnonzero(chosen)


def build_grammar(words: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Replace pairs of symbols until every text is one symbol.

    Returns each symbol's first place as (start, middle, end) in words, then all
    places: (symbol, start) for every symbol and every position it derives.
    """
    _, symbols = np.unique(words, return_inverse=True)
    symbols = symbols.astype(np.int64)
    starts, text = np.arange(len(words)), np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    ends = starts + 1
    next_symbol, found, places = int(symbols.max(initial=-1)) + 1, [np.zeros((0, 3), np.int64)], [np.zeros((0, 2), np.int64)]
    rules = 0
    while True:
        inside = text[1:] == text[:-1]
        if not inside.any():
            break
        pairs = np.where(inside, symbols[:-1] * next_symbol + symbols[1:], -1)
        rank = _rank_pairs(pairs)
        rank[~inside] = 0
        at = _choose_pairs(rank)
        if not len(at):
            # No pair occurs twice: halve each text's symbols.
            first = np.flatnonzero(np.concatenate([[True], ~inside]))
            place = np.arange(len(text)) - np.repeat(first, np.diff(np.append(first, len(text))))
            at = np.flatnonzero(inside & (place[:-1] % 2 == 0))
        names, index, made = np.unique(pairs[at], return_index=True, return_inverse=True)
        found.append(np.stack([starts[at[index]], ends[at[index]], ends[at[index] + 1]], axis=1))
        places.append(np.stack([made + rules, starts[at]], axis=1))
        symbols[at], ends[at] = made + next_symbol, ends[at + 1]
        next_symbol, rules = next_symbol + len(names), rules + len(names)
        left = np.ones(len(symbols), bool)
        left[at + 1] = False
        symbols, starts, ends, text = symbols[left], starts[left], ends[left], text[left]
    found, places = np.concatenate(found), np.concatenate(places)
    return found[:, 0], found[:, 1], found[:, 2], places


def _equal_words(hashes: np.ndarray, a: np.ndarray, b: np.ndarray, limit: np.ndarray, forward: bool) -> np.ndarray:
    """How many words from a and b onwards (or before them, backwards) are equal, up to limit."""
    equal = np.zeros(len(a), np.int64)
    step = 1 << int(limit.max(initial=0)).bit_length()
    while step := step >> 1:
        within = np.flatnonzero(equal + step <= limit)
        i, j = (x[within] + equal[within] if forward else x[within] - equal[within] - step for x in (a, b))
        equal[within] += step * (span_hashes(hashes, i, i + step) == span_hashes(hashes, j, j + step))
    return equal


def boundary_runs(words: np.ndarray, start: np.ndarray, middle: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Runs that cross each symbol's middle, within the symbol: rows of (symbol,
    words before the run, length, period)."""
    hashes = running_hashes(words)
    after = np.append(words[1:], np.uint64(0)) * np.uint64(0xD6E8FEB86659FD93) + words
    # Half a run lies on one side of the middle: at least two periods and three words.
    periods = np.where(end - start >= MIN_WORDS, (end - start) // MIN_PERIODS, 0)
    total = np.concatenate([[0], np.cumsum(periods)])
    found = [np.zeros((0, 4), np.int64)]
    for block in range(0, int(total[-1]), BLOCK):
        task = np.arange(block, min(block + BLOCK, total[-1]))
        symbol = np.searchsorted(total, task, "right") - 1
        period, c = task - total[symbol] + 1, middle[symbol]
        right = np.flatnonzero(c + period + 1 < end[symbol])
        right = right[after[c[right]] == after[c[right] + period[right]]]
        left = np.flatnonzero(c - period - 2 >= start[symbol])
        left = left[after[c[left] - 2] == after[c[left] - 2 - period[left]]]
        anchor = np.concatenate([c[right], c[left] - period[left]])
        symbol, period = (np.concatenate([x[right], x[left]]) for x in (symbol, period))
        first = anchor - _equal_words(hashes, anchor, anchor + period, anchor - start[symbol], forward=False)
        last = anchor + period + _equal_words(hashes, anchor, anchor + period, end[symbol] - anchor - period, forward=True)
        enough = last - first >= np.maximum(MIN_WORDS, MIN_PERIODS * period)
        found.append(np.stack([symbol, first - start[symbol], last - first, period], axis=1)[enough])
    runs = np.concatenate(found)
    # Multiples of the smallest period give the same stretch again.
    runs = runs[np.lexsort(runs.T[::-1])]
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:, :3] != runs[:-1, :3]).any(axis=1)
    return runs[new]


def word_runs(words: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All runs of the texts' words (64-bit hashes): first words, ends and periods,
    in the order of first word and period."""
    start, middle, end, places = build_grammar(words, offsets)
    runs = boundary_runs(words, start, middle, end)
    # Copy each symbol's runs to every place of the symbol.
    places = places[np.argsort(places[:, 0], kind="stable")]
    first, last = (np.searchsorted(places[:, 0], runs[:, 0], side) for side in ("left", "right"))
    run = np.repeat(np.arange(len(runs)), last - first)
    place = np.arange(len(run)) - np.repeat(np.cumsum(last - first) - last, last - first)
    begin = places[place, 1] + runs[run, 1]
    stop, period = begin + runs[run, 2], runs[run, 3]
    # A stretch cut off at its symbol's end lies within the whole run.
    order = np.lexsort((-stop, begin, period))
    begin, stop, period = begin[order], stop[order], period[order]
    reach = np.maximum.accumulate(period * (len(words) + 1) + stop)
    new = np.ones(len(begin), bool)
    new[1:] = period[1:] * (len(words) + 1) + stop[1:] > reach[:-1]
    order = np.lexsort((period[new], begin[new]))
    return begin[new][order], stop[new][order], period[new][order]


def find_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each row's runs and its text without the repetitions.

    Words are the longest stretches without ASCII white space. Columns: doc_id,
    n_words, runs (start, length and period in words, by start, then period) and
    collapsed, the words that no run holds after its first period, joined by spaces.
    A null or empty text has no runs and collapses to an empty text; repeated rows
    are searched each on their own; a text may have any length.
    """

    def search(batches):
        for batch in batches:
            for row, data, offsets in text_chunks(batch.column(1)):
                n = len(offsets) - 1
                starts, ends, rows = word_spans(~WHITE_SPACE[data], offsets) if len(data) else (np.zeros(0, np.int64),) * 3
                bounds = np.searchsorted(rows, np.arange(n + 1))
                begin, stop, period = word_runs(span_hashes(prefix_hashes(data), starts, ends), bounds)
                dropped = np.zeros(len(rows) + 1, np.int64)
                np.add.at(dropped, begin + period, 1)
                np.add.at(dropped, stop, -1)
                kept = np.cumsum(dropped)[:-1] == 0
                text = np.searchsorted(bounds, begin, "right") - 1
                runs = pa.StructArray.from_arrays([pa.array(begin - bounds[text]), pa.array(stop - begin), pa.array(period)], ["start", "length", "period"])
                lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(n + 1)).astype(np.int32)), runs)
                collapsed = join_words(data, starts[kept], ends[kept], rows[kept], n)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, n), pa.array(np.diff(bounds)), lists, collapsed.cast(pa.string())], ["doc_id", "n_words", "runs", "collapsed"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(search, "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def summarize_runs(found: DataFrame) -> DataFrame:
    """Per document the number of runs, the longest one, and checksums of all runs and
    of the collapsed text. Of equally long runs the first counts, then that with the
    smallest period; without runs the four values of the longest one are null."""
    by_length = F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("back"), (-r["period"]).alias("short")))
    lines = F.transform("runs", lambda r: F.concat(r["start"], F.lit(","), r["length"], F.lit(","), r["period"], F.lit("\n")))
    return found.withColumn("longest", F.array_max(by_length)).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.back")).alias("start"), F.col("longest.length").alias("length"), (-F.col("longest.short")).alias("period"),
        F.expr("1000 * longest.length div -longest.short").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"), F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
