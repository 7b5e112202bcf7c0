"""Removal of every byte that lies in a long string which occurs twice in the corpus, found by a suffix array.

A *window* is a string of ``min_bytes`` bytes at some place in a text. A suffix array of all bytes would shuffle the
corpus a hundred times over, so the problem is first made smaller in two ways that lose no repeat:

1. Every window holds an anchor, a part chosen by the window's content alone. Windows whose anchor occurs once cannot
   repeat. The others form *regions*, and only those go on.
2. Regions are cut into *phrases*, also by content alone, so that equal windows hold equal whole phrases. Each phrase
   becomes one symbol.

The suffixes of these symbols are sorted, and adjacent ones compared. A window repeats if a neighbour shares all the
phrases that it touches, and does not if no neighbour shares those that it holds whole. That leaves the windows at the
two ends of a match, which are settled byte by byte.

Phrases are told apart by 63-bit digests and the windows at the ends by 128-bit ones.

Runs of words are found in the same way, in texts whose words are replaced by digests of one length.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_digest, xxh3_64_intdigest, xxh3_128_digest

from tillwatch.llm.arrays import in_portions, is_run_start
from tillwatch.llm.difference_cover import adjacent_prefixes
from tillwatch.llm.rows import carry, fields_of, restore, whole_text
from tillwatch.llm.staging import Staging, stored
from tillwatch.operators.joins import probably_with_keys_of, surely_without_keys_of

# Longer texts and regions are worked on in overlapping parts of this many windows.
_WINDOWS_PER_PART = 1 << 17
_PORTION_BYTES = 1 << 20
_GRAM_BYTES = 8
_WORD_DIGEST_BYTES = 8
_IS_SPACE = np.array([bytes([code]).isspace() for code in range(256)])
_MIXER = np.uint64(0x9E3779B97F4A7C15)
# Rows are known by their text, so ids may be null or repeat, and by their id, so copies spread over the cluster.
_KEY = ("id_hash", "text_hash")
_RESULTS = ("spans", "kept_bytes", "kept_text")
_SPANS = "array<struct<start: bigint, stop: bigint>>"
_SPANS_IN_ARROW = pa.list_(pa.struct({"start": pa.int64(), "stop": pa.int64()}))


def remove_repeated_spans(
    docs: DataFrame, min_bytes: int = 400, min_words: int | None = None
) -> DataFrame:
    """Cut from each text all UTF-8 bytes covered by a string of ``min_bytes`` that also starts anywhere else.

    Adds ``spans``, the maximal removed runs as byte offsets ``start`` and ``stop``; ``kept_bytes``, all that remains;
    and ``kept_text``, the same without the parts of characters that a cut has broken. Matches may overlap and may lie
    in one document, but never cross documents. Every occurrence goes, so there are no ties to break, and repeated rows
    remove each other. A null text is empty, and texts shorter than ``min_bytes`` stay whole. The length of a text and
    a null id make no difference, and an empty table gives no rows. Other columns stay, unless a result has their name.

    With ``min_words``, every run of so many words that also starts anywhere else is cut too, however few its bytes
    and whatever white space parts its words. Both kinds of repeat are judged on the input.
    """
    if min_bytes < 2 * _GRAM_BYTES:
        raise ValueError(f"min_bytes must be at least {2 * _GRAM_BYTES}")
    if min_words is not None and min_words < 2:
        raise ValueError("min_words must be at least 2")
    rows = carry(docs, id_hash=F.xxhash64("doc_id"), text_hash=F.xxhash64(whole_text()))
    text = F.coalesce("carried.text", F.lit("")).cast("binary")
    texts = rows.select(*_KEY, text.alias("text"))
    spans = _repeats(texts, _Windows(min_bytes))
    if min_words:
        runs = _repeats(texts, _Windows(min_words * _WORD_DIGEST_BYTES, of_words=True))
        spans = stored(
            spans.join(
                runs.withColumnRenamed("spans", "word_runs"), list(_KEY), "full"
            ),
            "repeated-spans",
        )
    # Most texts have nothing to cut. They are neither shuffled again nor handed to Python.
    no_spans = F.array().cast(_SPANS)
    whole = surely_without_keys_of(rows, spans, _KEY).select(
        "carried", no_spans, text, text.cast("string")
    )
    spanned = probably_with_keys_of(rows, spans, _KEY).join(spans, list(_KEY), "left")
    kept = "kept_bytes binary, kept_text string"
    if min_words:
        results = [
            fields_of(
                F.arrow_udf(_cut_with_word_runs, f"spans {_SPANS}, {kept}")(
                    text, "spans", "word_runs"
                )
            )
        ]
    else:
        remainder = F.arrow_udf(_remainders, kept)(text, "spans")
        results = [F.coalesce("spans", no_spans).alias("spans"), fields_of(remainder)]
    return restore(spanned.select("carried", *results).union(whole), *_RESULTS)


@dataclass(frozen=True)
class _Windows:
    """How anchors and phrases are laid over the windows of one text."""

    size: int
    of_words: bool = False

    @property
    def shortest_text(self) -> int:
        """No text of fewer bytes holds a window."""
        return self.size // _WORD_DIGEST_BYTES * 2 - 1 if self.of_words else self.size

    @property
    def radius(self) -> int:
        """A phrase begins at a *border*: bytes whose middle has a lower hash than all others within this distance."""
        return self.size // 11

    @property
    def border_bytes(self) -> int:
        """The length of a border. It belongs to the phrases on both of its sides."""
        return 2 * self.radius + _GRAM_BYTES

    @property
    def depth(self) -> int:
        """One more than the number of whole phrases that a window can hold."""
        return (self.size - self.border_bytes) // (self.radius + 1) + 1

    def spelled(self, text: bytes) -> bytes:
        """The bytes over which the windows lie: the text, or the digests of its words."""
        return b"".join(map(xxh3_64_digest, text.split())) if self.of_words else text

    def count(self, text: bytes) -> int:
        """The number of windows in the text."""
        return len(text) - self.size + 1

    def parts(self, text: bytes, start: int, stop: int) -> Iterator[tuple[int, bytes]]:
        """The bytes of the windows from ``start`` to ``stop``, in bounded parts with their offsets."""
        for offset in range(start, stop, _WINDOWS_PER_PART):
            yield offset, text[
                offset : min(offset + _WINDOWS_PER_PART, stop) + self.size - 1
            ]

    def anchors(self, text: bytes) -> Iterator[np.ndarray]:
        """Three rows per part: the anchors' digests, and the start and stop of the windows that chose each."""
        choices = self.size // 2
        for offset, part in self.parts(text, 0, self.count(text)):
            hashes = _gram_hashes(part)
            placed = hashes.astype(np.int64) << 31 | np.arange(len(hashes))
            lowest = _sliding_minimum(placed, choices)[: self.count(part)]
            starts = np.flatnonzero(is_run_start([lowest]))
            places = lowest[starts] & (1 << 31) - 1
            stops = np.append(starts[1:], len(lowest))
            yield np.array(
                [
                    _digests(part, places, places + self.size - choices + 1),
                    offset + starts,
                    offset + stops,
                ]
            )

    def borders(self, text: bytes) -> np.ndarray:
        """Where the borders start."""
        hashes, radius = _gram_hashes(text), self.radius
        beside = _sliding_minimum(hashes, radius)
        return np.flatnonzero(
            hashes[radius:-radius]
            < np.minimum(beside[: -radius - 1], beside[radius + 1 :])
        )

    def symbols(self, text: bytes) -> np.ndarray:
        """The digests of the phrases."""
        borders = self.borders(text)
        return _digests(
            text,
            np.append(0, borders),
            np.append(borders + self.border_bytes, len(text)),
        )

    def judge(
        self, text: bytes, neighbours: pa.StructArray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Which windows surely repeat, and which lie at the end of a match. A window can be both.

        Suffixes that share a window's whole phrases are adjacent. Wherever the phrases around those change from one
        suffix to the next, both count as ends. So every variant is among the ends, and no other window need be.
        """
        borders = self.borders(text)
        starts = np.arange(self.count(text))
        first = np.searchsorted(borders, starts) + 1
        whole = (
            np.searchsorted(borders + self.border_bytes, starts + self.size, "right")
            - first
        )
        first = np.minimum(first, len(borders))
        sure = np.zeros(len(starts), bool)
        at_end = whole <= 0
        for side in ("below", "above"):
            common = neighbours.field(f"common_{side}").to_numpy()[first]
            extends = neighbours.field(f"extends_{side}").to_numpy(
                zero_copy_only=False
            )[first]
            is_covered = extends & (common > whole) & (whole > 0)
            sure |= is_covered
            at_end |= (common >= whole) & ~is_covered
        return sure, at_end


def _repeats(texts: DataFrame, windows: _Windows) -> DataFrame:
    """The ``spans`` that repeated windows cover. Most texts without any have no row."""
    with Staging(texts.sparkSession, "suffix-array") as staging:
        regions = staging.store(_regions(texts, windows))
        judged = staging.store(
            _judged(
                regions, adjacent_prefixes(regions, windows.depth, staging), windows
            )
        )
        return stored(_spans(judged, windows), "repeated-spans")


def _cut_with_word_runs(
    texts: pa.Array, spans: pa.Array, word_runs: pa.Array
) -> pa.Array:
    """The joined spans and what they leave. As two chained functions, they would take two Python workers per core."""
    joined = _with_word_runs(texts, spans, word_runs)
    return pa.StructArray.from_arrays(
        [joined, *_remainders(texts, joined).flatten()], list(_RESULTS)
    )


def _with_word_runs(texts: pa.Array, spans: pa.Array, word_runs: pa.Array) -> pa.Array:
    """Each text's spans, joined with the bytes of the words whose digests lie whole in one of its runs."""
    joined = []
    for text, in_bytes, in_digests in zip(
        texts, spans.to_pylist(), word_runs.to_pylist()
    ):
        is_space = _IS_SPACE[np.frombuffer(text.as_py(), np.uint8)]
        words = np.flatnonzero(np.diff(is_space, prepend=True, append=True)).reshape(
            -1, 2
        )
        covered = np.zeros(len(is_space), bool)
        for span in in_bytes or ():
            covered[span["start"] : span["stop"]] = True
        for run in in_digests or ():
            whole = words[
                -(-run["start"] // _WORD_DIGEST_BYTES) : run["stop"]
                // _WORD_DIGEST_BYTES
            ]
            covered[whole[0, 0] : whole[-1, 1]] = True
        joined.append(_runs(covered))
    return pa.array(joined, _SPANS_IN_ARROW)


def _regions(texts: DataFrame, windows: _Windows) -> DataFrame:
    """The stretches of text whose windows all have a repeated anchor, each as a numbered sequence of symbols."""

    def spelled(batch: pa.RecordBatch) -> Iterator[bytes]:
        return map(windows.spelled, batch["text"].to_pylist())

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_portions(batches, _PORTION_BYTES):
            found = [
                np.hstack([np.empty((3, 0), np.int64), *windows.anchors(text)])
                for text in spelled(batch)
            ]
            owners = np.repeat(np.arange(len(found)), [each.shape[1] for each in found])
            yield _with_keys(
                batch, owners, dict(zip(("anchor", "start", "stop"), np.hstack(found)))
            )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_portions(batches, _PORTION_BYTES):
            found = [
                (row, offset, part, windows.symbols(part))
                for row, (text, settled) in enumerate(
                    zip(spelled(batch), batch["settled"])
                )
                for start, stop in _gaps(settled, windows.count(text))
                for offset, part in windows.parts(text, start, stop)
            ]
            if found:
                owners, *columns = map(pa.array, zip(*found))
                yield _with_keys(
                    batch, owners, dict(zip(("offset", "text", "symbols"), columns))
                )

    texts = texts.filter(F.length("text") >= windows.shortest_text)
    found = texts.mapInArrow(
        anchors,
        "id_hash bigint, text_hash bigint, anchor bigint, start bigint, stop bigint",
    )
    lone = _occurring_once(found, ["anchor"], F.count("*"), ["start", "stop"])
    settled = lone.groupBy(*_KEY).agg(
        F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("settled")
    )
    regions = texts.join(settled, list(_KEY), "left").mapInArrow(
        cut,
        "id_hash bigint, text_hash bigint, offset bigint, text binary, symbols array<bigint>",
    )
    return regions.withColumn("sequence", F.monotonically_increasing_id())


def _judged(regions: DataFrame, neighbours: DataFrame, windows: _Windows) -> DataFrame:
    """Per region, the runs of windows that ``may_repeat``, and the digests of the windows at the ``ends``."""
    end_type = pa.struct(
        {
            "high": pa.int64(),
            "low": pa.int64(),
            "start": pa.int64(),
            "copies": pa.int64(),
        }
    )

    def judge_region(
        offset: int, text: bytes, compared: pa.StructArray
    ) -> tuple[list, np.ndarray]:
        sure, at_end = windows.judge(text, compared)
        starts = np.flatnonzero(at_end).tolist()
        digests = [
            xxh3_128_digest(text[start : start + windows.size]) for start in starts
        ]
        copies = Counter(digests)
        start_of = dict(zip(digests, starts))
        starts, counts = (
            np.fromiter(each.values(), np.int64) for each in (start_of, copies)
        )
        halves = np.frombuffer(b"".join(copies), np.int64).reshape(-1, 2).T
        return _runs(sure | at_end, offset), np.array(
            [*halves, offset + starts, counts + sure[starts]]
        )

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_portions(batches, _PORTION_BYTES):
            compared = [each.values for each in batch["neighbours"]]
            runs, ends = zip(
                *map(
                    judge_region,
                    batch["offset"].to_pylist(),
                    batch["text"].to_pylist(),
                    compared,
                )
            )
            bounds = np.cumsum([0, *(each.shape[1] for each in ends)])
            ends = pa.ListArray.from_arrays(
                bounds, pa.StructArray.from_arrays(list(np.hstack(ends)), type=end_type)
            )
            yield _with_keys(
                batch,
                np.arange(len(runs)),
                {"may_repeat": pa.array(runs, _SPANS_IN_ARROW), "ends": ends},
            )

    in_order = F.sort_array(F.collect_list(F.struct(*neighbours.columns[1:]))).alias(
        "neighbours"
    )
    compared = regions.drop("symbols").join(
        neighbours.groupBy("sequence").agg(in_order), "sequence"
    )
    ends = "array<struct<high: bigint, low: bigint, start: bigint, copies: bigint>>"
    return compared.mapInArrow(
        judge, f"id_hash bigint, text_hash bigint, may_repeat {_SPANS}, ends {ends}"
    )


def _spans(judged: DataFrame, windows: _Windows) -> DataFrame:
    """Per text, the bytes under the windows that may repeat, except for the ends that turn out to occur once."""

    @F.arrow_udf(_SPANS)
    def cover(runs: pa.Array, lone_starts: pa.Array) -> pa.Array:
        return pa.array(
            [_covered(*text, windows.size) for text in zip(runs, lone_starts)],
            _SPANS_IN_ARROW,
        )

    lone = _occurring_once(
        judged.select(*_KEY, F.inline("ends")),
        ["high", "low"],
        F.sum("copies"),
        ["start"],
    )
    lone = lone.groupBy(*_KEY).agg(F.collect_list("start").alias("lone"))
    runs = judged.select(*_KEY, F.explode("may_repeat").alias("run"))
    runs = runs.groupBy(*_KEY).agg(F.collect_set("run").alias("runs"))
    return runs.join(lone, list(_KEY), "left").select(
        *_KEY, cover("runs", "lone").alias("spans")
    )


def _occurring_once(
    rows: DataFrame, digest: list[str], copies: Column, values: list[str]
) -> DataFrame:
    """The rows that are alone with their digest. Asking for these needs no join, and hot digests collapse early."""
    own = [F.min(name).alias(name) for name in (*_KEY, *values)]
    return (
        rows.groupBy(*digest)
        .agg(copies.alias("copies"), *own)
        .filter(F.col("copies") == 1)
    )


def _covered(
    runs: pa.ListScalar, lone_starts: pa.ListScalar, size: int
) -> list[tuple[int, int]]:
    starts, stops = (bounds.to_pylist() for bounds in runs.values.flatten())
    repeats = np.zeros(max(stops), bool)
    for start, stop in zip(starts, stops):
        repeats[start:stop] = True
    if lone_starts.is_valid:
        repeats[lone_starts.values.to_numpy()] = False
    covered = np.zeros(len(repeats) + size, bool)
    for start, stop in _runs(repeats):
        covered[start : stop + size - 1] = True
    return _runs(covered)


def _remainders(texts: pa.Array, spans: pa.Array) -> pa.Array:
    kept_bytes, kept_texts = [], []
    for text, removed in zip(texts, spans):
        text = text.as_py()
        pieces = [text[start:stop] for start, stop in _gaps(removed, len(text))]
        kept_bytes.append(b"".join(pieces))
        kept_texts.append(
            "".join(piece.decode(errors="ignore") for piece in pieces).encode()
        )
    columns = [pa.array(kept_bytes, pa.binary()), pa.array(kept_texts, pa.string())]
    return pa.StructArray.from_arrays(columns, ["kept_bytes", "kept_text"])


def _with_keys(
    batch: pa.RecordBatch, owners: np.ndarray | pa.Array, columns: dict
) -> pa.RecordBatch:
    return pa.record_batch({name: batch[name].take(owners) for name in _KEY} | columns)


def _runs(marked: np.ndarray, offset: int = 0) -> list[tuple[int, int]]:
    edges = (
        offset + np.flatnonzero(np.diff(marked, prepend=False, append=False))
    ).tolist()
    return list(zip(edges[::2], edges[1::2]))


def _gaps(spans: pa.ListScalar, length: int) -> list[tuple[int, int]]:
    """What ordered spans leave of the range from 0 to ``length``."""
    starts, stops = (
        (bounds.to_numpy().tolist() for bounds in spans.values.flatten())
        if spans.is_valid
        else ([], [])
    )
    return [
        (start, stop)
        for start, stop in zip([0, *stops], [*starts, length])
        if start < stop
    ]


def _gram_hashes(text: bytes) -> np.ndarray:
    """A hash of the eight bytes at every place."""
    grams = np.ndarray(len(text) - _GRAM_BYTES + 1, "<u8", text, strides=(1,))
    return (grams * _MIXER >> np.uint64(32)).astype(np.uint32)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while step := min(covered, width - covered):
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _digests(text: bytes, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    bounds = zip(starts.tolist(), stops.tolist())
    return np.array(
        [xxh3_64_intdigest(text[start:stop]) >> 1 or 1 for start, stop in bounds],
        np.int64,
    )
