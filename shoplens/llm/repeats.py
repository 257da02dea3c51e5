"""Remove passages that an earlier document already has, by merging sorted suffixes.

A byte goes if some string of ``least`` (50) bytes that covers it also starts in a document with a smaller
id.  Texts are taken as UTF-8, matches never cross documents, and strings are judged on the input.

Sorting every suffix would move fifty times the corpus.  Instead, each string of 50 bytes points at one
place inside it, its anchor: the 24 bytes with the smallest hash.  Equal strings have equal anchors, and
neighbouring strings mostly share one, so it is enough to sort the suffixes that start at anchors:

1. Documents are dealt to runs of about 16 MB.  Each run tells the hashes of its anchors; those of one document only are dropped.
2. Each run sorts the suffixes at its remaining anchors, every one with the bytes before it that belong to the same
   strings, keeps the smallest document of equal ones, and sends them front-coded: only the bytes that
   differ from the suffix before.
3. Each range of suffixes is merged by a loser tree.  It knows how many bytes each contender shares with the
   last suffix put out, so most matches are decided by two numbers, and known prefixes are never compared again.
4. Suffixes that differ but share enough bytes with a neighbour may still have single strings in common.  Only these
   strings are sorted and merged again, in the same way.
5. Each run learns which of its suffixes and strings have a smaller document elsewhere, and cuts its texts.

Hashes only select what to compare; whether strings are equal is decided on their bytes.  A passage that a
third of all documents share is sent once a run.

Null texts count as empty.  Documents without an id come after all others.  Rows with equal ids are one document when
matches are judged, but each gets its own result.  Other columns are not used; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

GRAM = 24  # bytes of an anchor
RUN_BYTES = 16 << 20
MOST_RUNS = 100_000  # every run has something for every range, so beyond 1.6 TB the runs grow instead
SEGMENT = 1 << 20  # positions hashed at a time
LAST_ID = (1 << 63) - 1
WHOLE = 255  # stands for all strings of a suffix

#: Where an entry comes from: its document, its run, its number there and, for single strings, the bytes before the anchor.
ORIGIN = np.dtype([("owner", "<i8"), ("run", "<i4"), ("entry", "<i4"), ("before", "u1")])
SORTED = "part int, shared binary, sizes binary, rest binary, origins binary"


def pack(values: np.ndarray) -> bytes:
    """Compressed with all first bytes first, then all second ones: sorted numbers share most of their high bytes."""
    planes = np.ascontiguousarray(values).view("u1").reshape(-1, values.dtype.itemsize).T
    return zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def unpack(data: bytes, kind: str | np.dtype) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), "u1")
    return np.ascontiguousarray(planes.reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def _hashes(text: np.ndarray) -> np.ndarray:
    """A hash of the ``GRAM`` bytes from each position on, in the upper 48 of 64 bits."""
    eight = np.ndarray(len(text) - 7, "<u8", buffer=text, strides=(1,))
    h, n = np.uint64(0x9E3779B97F4A7C15) * eight[: len(text) - GRAM + 1], len(text) - GRAM + 1
    for k in range(8, GRAM, 8):
        h ^= h >> np.uint64(29)
        h += eight[k : k + n]
        h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(32)
    return h * np.uint64(0x94D049BB133111EB) & ~np.uint64(0xFFFF)


def anchors(text: np.ndarray, ends: np.ndarray, least: int) -> tuple[np.ndarray, ...]:
    """Stretches of neighbouring strings with one anchor: their first and last start, the anchor, and its hash.

    ``text`` holds documents one after the other, which end at ``ends``; strings lie within one.
    """
    outside = np.zeros(len(text) + 1, dtype="i4")
    starts = np.concatenate([[0], ends[:-1]])
    np.add.at(outside, np.maximum(ends - least + 1, starts), 1)
    np.add.at(outside, ends, -1)
    inside = np.cumsum(outside[:-1]) == 0
    found = [[np.zeros(0, "i8")] * 3 + [np.zeros(0, "u8")]]
    for start in range(0, len(text) - least + 1, SEGMENT):
        part = text[start : start + SEGMENT + least - 1]
        hashes = _hashes(part)
        low = (hashes & ~np.uint64(0xFFFFFF)) | np.arange(len(hashes), dtype="u8")
        width, left = 1, least - GRAM + 1
        while 2 * width <= left:
            low, width = np.minimum(low[:-width], low[width:]), 2 * width
        if left > width:
            low = np.minimum(low[: width - left], low[left - width :])
        place = (low & np.uint64(0xFFFFFF)).astype("i8")
        valid = inside[start : start + len(place)]
        turn = np.append(True, place[1:] != place[:-1])
        begins = valid & (turn | np.append(True, ~valid[:-1]))
        stops = valid & np.append(turn[1:] | ~valid[1:], True)
        first = np.flatnonzero(begins)
        found.append([first + start, np.flatnonzero(stops) + start, place[first] + start, hashes[place[first]]])
    return tuple(map(np.concatenate, zip(*found, strict=True)))


def front_code(strings: np.ndarray, origins: np.ndarray, bounds: np.ndarray) -> Iterator[dict]:
    """Sorted ``strings`` cut at ``bounds`` into ranges, each coded by what differs from the string before."""
    width = strings.dtype.itemsize
    cells = strings.view("u1").reshape(-1, width)
    lengths = width - (cells[:, ::-1] != 0).argmax(axis=1)
    differ = cells[1:] != cells[:-1]
    shared = np.append(0, np.where(differ.any(axis=1), differ.argmax(axis=1), lengths[1:]))[: len(strings)]
    cuts = [0, *np.searchsorted(strings, bounds), len(strings)]
    for part, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
        if a < b:
            same = shared[a:b].copy()
            same[0] = 0
            columns = np.arange(width)
            rest = cells[a:b][(columns >= same[:, None]) & (columns < lengths[a:b, None])]
            sizes = (lengths[a:b] - same).astype("u1")
            coded = {"shared": same.astype("u1"), "sizes": sizes, "rest": rest, "origins": origins[a:b]}
            yield {"part": part} | {name: pack(values) for name, values in coded.items()}


def _shared_length(a: bytes, b: bytes, known: int) -> int:
    if a == b:
        return len(a)
    while a[known : known + 8] == b[known : known + 8]:
        known += 8
    while a[known : known + 1] == b[known : known + 1]:
        known += 1
    return known


def merge_runs(runs: list[tuple[bytes, bytes, bytes]]) -> Iterator[tuple[int, bytes, int]]:
    """Merge front-coded runs ``(shared, sizes, rest)``: yields how many bytes each string shares with the
    one before it, the string, and its run."""
    leaves = 1 << max(len(runs) - 1, 0).bit_length()
    streams = [zip(shared, sizes, strict=True) for shared, sizes, _ in runs] + [iter(())] * (leaves - len(runs))
    rests, places = [rest for *_, rest in runs] + [b""] * (leaves - len(runs)), [0] * leaves
    strings = [b""] * leaves

    def advance(run: int) -> int:
        """Load the run's next string; returns what it shares with its last one, or -1 at the end."""
        known, size = next(streams[run], (-1, 0))
        if known >= 0:
            place = places[run]
            places[run] = place + size
            strings[run] = strings[run][:known] + rests[run][place : place + size]
        return known

    losers, known_of = [0] * leaves, [0] * leaves

    def play(node: int, run: int, known: int) -> tuple[int, int]:
        """``run`` meets the loser kept at ``node``; the winner goes on."""
        other, held = losers[node], known_of[node]
        if held < known or known < 0:
            if known >= 0 or held < 0:
                return run, known
        elif held == known:
            mine, its = strings[run], strings[other]
            both = _shared_length(mine, its, known)
            if mine <= its:
                known_of[node] = both
                return run, known
            losers[node], known_of[node] = run, both
            return other, held
        losers[node], known_of[node] = run, known
        return other, held

    winners = [(run, advance(run)) for run in range(leaves)]
    node = leaves
    while len(winners) > 1:
        node //= 2
        for i in range(node):
            losers[node + i], known_of[node + i] = winners[2 * i + 1]
        winners = [play(node + i, *winners[2 * i]) for i in range(node)]
    run, known = winners[0]
    while known >= 0:
        yield known, strings[run], run
        known = advance(run)
        node = (run + leaves) >> 1
        while node:
            run, known = play(node, run, known)
            node >>= 1


def _collapse(strings: np.ndarray, origins: np.ndarray) -> tuple[np.ndarray, ...]:
    """Sort by string and owner: the order, the number of each place's group of equal strings, and its least owner."""
    order = np.lexsort((origins["owner"], strings)) if len(strings) else np.zeros(0, "i8")
    sorted_strings = strings[order]
    starts = np.append(True, sorted_strings[1:] != sorted_strings[:-1])[: len(order)]
    group = np.cumsum(starts) - 1
    return order, group, origins["owner"][order][starts]


class _Run:
    """The texts of one run, and the suffixes at anchors that another document has too."""

    def __init__(self, docs: pa.Table, shared: np.ndarray | None, least: int):
        docs = docs.sort_by([("doc_id", "ascending"), ("text", "ascending")]).combine_chunks()
        texts = pc.fill_null(docs["text"].combine_chunks().cast(pa.binary()), b"") if len(docs) else pa.array([], pa.binary())
        self.ids, self.sizes = docs["doc_id"], pc.binary_length(texts).to_numpy()
        self.text = np.frombuffer(b"".join(texts.to_pylist()), "u1")
        self.ends = np.cumsum(self.sizes, dtype="i8")
        owners = pc.fill_null(docs["doc_id"], LAST_ID).to_numpy()
        self.first, self.last, self.place, self.marks = anchors(self.text, self.ends, least)
        if shared is not None:
            held = np.isin(self.marks | np.uint64(1), shared)
            self.first, self.last, self.place = self.first[held], self.last[held], self.place[held]
        self.owner = owners[np.searchsorted(self.ends, self.first, side="right")]

    def suffixes(self, least: int) -> np.ndarray:
        """Each anchor's suffix as far as its strings reach, the bytes before it that belong to them, and both lengths."""
        after, before = self.last + least - self.place, self.place - self.first
        columns = np.arange(2 * least - GRAM + 2)
        out = np.zeros((len(after), len(columns)), "u1")
        for rows in (slice(i, i + 50_000) for i in range(0, len(after), 50_000)):
            a, b = after[rows, None], before[rows, None]
            source = np.where(columns < a, self.place[rows, None] + columns, self.first[rows, None] + columns - a)
            cells = np.where(columns < a + b, self.text[np.minimum(source, len(self.text) - 1)], 0)
            cells = np.where(columns == a + b, a, np.where(columns == a + b + 1, b + 1, cells))
            out[rows] = cells
        return out.view(f"S{len(columns)}").ravel()


def _marks(buckets: int, least: int):
    """Tell a run's anchors, dealt by hash; the lowest bit says whether two documents of the run have it."""

    def marks(key: tuple, docs: pa.Table) -> pa.Table:
        run = _Run(docs, None, least)
        order = np.argsort(run.marks | np.uint64(1), kind="stable")
        marks, owner = (run.marks | np.uint64(1))[order], run.owner[order]
        starts = np.flatnonzero(np.append(True, marks[1:] != marks[:-1])[: len(marks)])
        several = np.zeros(0, bool)
        if len(marks):
            several = np.minimum.reduceat(owner, starts) < np.maximum.reduceat(owner, starts)
        told = marks[starts] - np.uint64(1) + several.astype("u8")
        cuts = np.searchsorted(told, np.arange(buckets + 1, dtype=object) * (1 << 64) // buckets) if len(told) else [0]
        return pa.table(
            {
                "bucket": pa.array(range(len(cuts) - 1), pa.int32()),
                "run": pa.array([key[0].as_py()] * (len(cuts) - 1), pa.int32()),
                "marks": pa.array([pack(told[a:b]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)], pa.binary()),
            }
        )

    return marks


def _shared_marks(told: pa.Table) -> pa.Table:
    """The anchors of a bucket that several documents have, for each run that has them."""
    runs = [unpack(m, "<u8") for m in told["marks"].to_pylist()]
    every = np.sort(np.concatenate(runs))
    plain = every | np.uint64(1)
    again = np.append(plain[1:] == plain[:-1], False)[: len(plain)]
    shared = np.unique(plain[again | (every == plain)])
    found = [pack(np.intersect1d(run | np.uint64(1), shared, assume_unique=True)) for run in runs]
    return pa.table({"run": told["run"], "marks": pa.array(found, pa.binary())})


def _told(replies: pa.Table, column: str, kind: str | np.dtype) -> np.ndarray:
    return np.concatenate([np.zeros(0, kind), *(unpack(m, kind) for m in replies[column].to_pylist() if m)])


def _coded_rows(rows: list[dict]) -> pa.Table:
    kinds = {"part": pa.int32(), "shared": pa.binary(), "sizes": pa.binary(), "rest": pa.binary(), "origins": pa.binary()}
    return pa.Table.from_pylist(rows, schema=pa.schema(list(kinds.items())))


def _sorted_suffixes(bounds: np.ndarray, least: int):
    def suffixes(key: tuple, docs: pa.Table, replies: pa.Table) -> pa.Table:
        run = _Run(docs, _told(replies, "marks", "<u8"), least)
        strings = run.suffixes(least)
        origins = np.zeros(len(strings), ORIGIN)
        origins["owner"], origins["run"], origins["before"] = run.owner, key[0].as_py(), WHOLE
        order, group, _ = _collapse(strings, origins)
        starts = np.flatnonzero(np.append(True, group[1:] != group[:-1])[: len(group)])
        kept = order[starts]
        origins = origins[kept]
        origins["entry"] = np.arange(len(kept))
        return _coded_rows(list(front_code(strings[kept], origins, bounds)))

    return suffixes


def _answers(origins: np.ndarray) -> list[dict]:
    """Rows that carry what was found to its run; they have no strings."""
    return [{"part": int(run), "origins": pack(origins[origins["run"] == run])} for run in np.unique(origins["run"])]


def _merged(bounds: np.ndarray, least: int, again: bool):
    """Merge the sorted runs of a range, and tell which entries have a smaller document elsewhere.

    With ``again``, the strings that a suffix may share with a differing neighbour are sent on, sorted.
    """

    def merged(coded: pa.Table) -> pa.Table:
        rows = coded.to_pylist()
        passed = [row for row in rows if row["rest"] is None]
        rows = [row for row in rows if row["rest"] is not None]
        origins = [unpack(row["origins"], ORIGIN) for row in rows]
        base = np.cumsum([0, *map(len, origins)])
        taken, order, starts, strings, known = base[:-1].tolist(), [], [], [], []
        last = b""
        for shared, string, run in merge_runs([tuple(unpack(row[c], "u1").tobytes() for c in ("shared", "sizes", "rest")) for row in rows]):
            if shared < len(string) or len(string) != len(last) or not order:
                starts.append(len(order))
                if again:
                    strings.append(string)
                    known.append(shared)
                last = string
            order.append(taken[run])
            taken[run] += 1
        if not order:
            return _coded_rows(passed)
        every = np.concatenate(origins)[order]
        least_owner = np.minimum.reduceat(every["owner"], starts)
        counts = np.diff(np.append(starts, len(order)))
        found = [every[every["owner"] > np.repeat(least_owner, counts)]]
        if again:
            # What lies beyond the ends of this range is not known, so it may share everything.
            known = np.array([least, *known[1:], least])
            near = np.maximum(known[:-1], known[1:])
            parts, sources = [], []
            firsts = np.lexsort((every["owner"], np.repeat(np.arange(len(starts)), counts)))[starts]
            for i in np.flatnonzero(near >= GRAM).tolist():
                string = strings[i]
                after, before = string[-2], string[-1] - 1
                for b in range(max(least - min(int(near[i]), after), 0), before + 1):
                    parts.append(string[after + before - b : after + before] + string[: least - b] + b"\1")
                    sources.append((firsts[i], b))
            if parts:
                strings = np.array(parts, dtype=f"S{least + 1}")
                sources = np.array(sources)
                origin = every[sources[:, 0]]
                origin["before"] = sources[:, 1]
                order, group, owners = _collapse(strings, origin)
                origin = origin[order]
                repeated = origin["owner"] > owners[group]
                found.append(origin[repeated])
                passed += front_code(strings[order][~repeated], origin[~repeated], bounds)
        return _coded_rows(passed + _answers(np.concatenate(found)))

    return merged


def _cut(least: int):
    """Cut a run's texts by what the merges found."""

    def cut(docs: pa.Table, replies: pa.Table) -> pa.Table:
        run = _Run(docs, _told(replies, "marks", "<u8"), least)
        origins = np.zeros(len(run.owner), ORIGIN)
        origins["owner"] = run.owner
        order, group, owners = _collapse(run.suffixes(least), origins)
        entry = np.empty(len(order), "i8")
        entry[order] = group
        found = _told(replies, "found", ORIGIN)
        gone = np.zeros(len(owners), bool)
        gone[found["entry"][found["before"] == WHOLE]] = True
        whole = gone[entry] | (run.owner > owners[entry]) if len(entry) else np.zeros(0, bool)
        covered = np.zeros(len(run.text) + 1, "i4")
        np.add.at(covered, run.first[whole], 1)
        np.add.at(covered, run.last[whole] + least, -1)
        single = np.sort(found[found["before"] != WHOLE], order="entry")
        a, b = (np.searchsorted(single["entry"], entry, side) for side in ("left", "right"))
        for i in np.flatnonzero((b > a) & ~whole):
            starts = run.place[i] - single["before"][a[i] : b[i]]
            np.add.at(covered, starts, 1)
            np.add.at(covered, starts + least, -1)
        gone = np.cumsum(covered[:-1]) > 0
        spans, kept = [], []
        for start, end in zip(run.ends - run.sizes, run.ends, strict=True):
            mine = gone[start:end]
            if mine.any():
                edges = np.flatnonzero(np.diff(np.concatenate([[False], mine, [False]]).view("i1")))
                spans.append([{"start": s, "end": e} for s, e in edges.reshape(-1, 2).tolist()])
                kept.append(run.text[start:end][~mine].tobytes())
            else:
                spans.append([])
                kept.append(run.text[start:end].tobytes())
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        sizes = pa.array(run.sizes, pa.int64())
        return pa.table({"doc_id": run.ids, "n_bytes": sizes, "removed": pa.array(spans, kind), "kept": pa.array(kept, pa.binary())})

    return cut


def _bounds(docs: DataFrame, parts: int, share: float) -> np.ndarray:
    """Strings that cut the sorted suffixes into ``parts`` ranges of like size, from places in a ``share`` of the texts.

    They only balance the work, so it is enough to look at 4,000 characters of each."""
    place = (F.rand(2) * F.greatest(F.char_length("text") - 4000, F.lit(1))).cast("int") + 1
    drawn = docs.sample(share, 1).select(F.substring("text", place, F.lit(4000)).alias("text")).where("text <> ''").collect()
    texts = [row.text.encode() for row in drawn]
    suffixes = sorted(text[i : i + GRAM] for text in texts for i in range(0, len(text), 61))
    chosen = sorted({suffixes[len(suffixes) * i // parts] for i in range(1, parts)}) if suffixes else []
    return np.array(chosen, dtype=f"S{GRAM}")


def remove_repeats(docs: DataFrame, least: int = 50, sample: int = 1000) -> DataFrame:
    """``(doc_id, n_bytes, removed, kept)``: each text's length in bytes, the spans that go, and the bytes that stay.

    About ``sample`` texts are looked at to cut the suffixes into even ranges.
    """
    size = docs.agg(F.sum(F.octet_length("text")).alias("bytes"), F.count("*").alias("rows")).first()
    parts = min((size["bytes"] or 0) // RUN_BYTES + 1, MOST_RUNS)
    bounds = _bounds(docs, parts, min(1.0, sample / max(size["rows"], 1)))
    run = F.pmod(F.xxhash64("doc_id"), F.lit(parts)).cast("int").alias("run")
    texts = docs.select(run, F.col("doc_id").cast("long"), "text").repartition(parts, "run")
    told = texts.groupBy("run").applyInArrow(_marks(parts, least), "bucket int, run int, marks binary")
    marks = told.groupBy("bucket").applyInArrow(_shared_marks, "run int, marks binary")
    coded = texts.groupBy("run").cogroup(marks.groupBy("run")).applyInArrow(_sorted_suffixes(bounds, least), SORTED)
    once = coded.groupBy("part").applyInArrow(_merged(bounds, least, again=True), SORTED)
    found = once.groupBy("part").applyInArrow(_merged(bounds, least, again=False), SORTED)
    nothing = F.lit(None).cast("binary")
    replies = marks.select("run", "marks", nothing.alias("found")).union(
        found.select(F.col("part").alias("run"), nothing.alias("marks"), F.col("origins").alias("found"))
    )
    schema = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
    return texts.groupBy("run").cogroup(replies.groupBy("run")).applyInArrow(_cut(least), schema)


def run_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many bytes and spans earlier documents have already, and a digest of what is left."""
    found = remove_repeats(spark.read.parquet(f"{folder}/documents.parquet"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return found.select(
        "doc_id",
        "n_bytes",
        removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
