"""Detect and remove documents that contain benchmark items.

SimHash fingerprints are computed over sliding word windows of each document and joined to the items' fingerprints
on Hamming block keys. Each document with a window close to an item's is then verified by shingle overlap.

A few edited words can push a long window outside any useful radius, so items are indexed at two window sizes:
close to the item length, and the shingle length. At shingle length, only an item's anchors generate candidates.
Anchors are its highest-weight shingles, chosen so that the rest cannot reach the similarity threshold on their own
(prefix filtering). No match above the threshold is missed, even if the item was truncated, edited or split up.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from queuecast.llm.decontamination.windows import (
    MIN_WINDOW,
    block_keys,
    window_fingerprints,
    window_size,
    with_fingerprint,
)
from queuecast.llm.shards import broadcast_if_small, exclude_documents
from queuecast.operators.partitions import prepare_for_skew_join
from queuecast.storage.scratch import materialize, temporary

WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
# Different texts with the same doc_id are searched separately.
TEXT_KEY_COLUMNS = ["doc_id", "text_hash"]
# Item windows are at least this many words shorter than the item, so each item has several windows.
WINDOW_SLACK = 3
# A full copy at any offset then has one of those windows starting at a multiple of this stride.
STRIDE = WINDOW_SLACK + 1
# Fingerprints within this radius share one of two blocks. A larger radius would match short windows by chance.
SHINGLE_RADIUS = 1
# Relative tolerance for floating-point error when the same weights are summed in a different order.
ROUNDING_TOLERANCE = 1e-9
POSITION_SENTINEL = 2**62


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    radius: int | None = 9,
    shingle_words: int = 5,
    min_similarity: float = 0.8,
    max_index_rows: int = 2_000_000,
) -> DataFrame:
    """Return one row per matching `doc_id` and `item_id`, with `similarity`, `distance`, `word_start`, `word_end`.

    Words are case-insensitive runs of letters and digits, compared by 64-bit hash. `similarity` is the weighted
    fraction of the item's distinct shingles found in the document. Every pair that reaches a positive
    `min_similarity` is reported. A shingle's weight is the inverse of the number of distinct items containing it,
    which down-weights shared instructions. The reported span is the shortest one covering all matched shingles,
    with ties going to the earliest. Positions are zero-based word offsets, end exclusive. `distance` is the minimum
    Hamming distance between a window overlapping that span and an item window, or null if it exceeds `radius`.
    If `radius` is None, only shingle-length windows are searched and `distance` is always null.

    Null texts, rows with a null id and items shorter than a shingle never match. Duplicate rows are reported
    once and extra columns are ignored. The index is broadcast sequentially in chunks of at most roughly
    `max_index_rows`, with one scan of the documents per chunk. A final scan fetches the matched passages. Text
    is only shuffled if the matches are too large to broadcast.
    """
    if shingle_words < MIN_WINDOW:
        raise ValueError(f"shingles need at least {MIN_WINDOW} words")
    valid_items = benchmark.filter(F.col("item_id").isNotNull()).select(
        "item_id", _hash_words()
    )
    valid_items = valid_items.filter(F.size("words") >= shingle_words)
    items = materialize(
        valid_items.withColumn("wording", F.xxhash64("words")).distinct(),
        "benchmark-items",
    )
    item_words = items.select("wording", "words").distinct()
    shingles = materialize(
        _add_shingle_weights(item_words, shingle_words), "benchmark-shingles"
    )

    texts = docs.filter(F.col("doc_id").isNotNull()).select(
        "doc_id", "text", F.xxhash64("text").alias("text_hash")
    )
    doc_words = texts.select(*TEXT_KEY_COLUMNS, _hash_words())
    hits = _find_shingle_matches(
        doc_words,
        item_words,
        _build_shingle_index(shingles, min_similarity),
        shingle_words,
        max_index_rows,
    )
    candidates = hits.filter(F.col("wording").isNotNull()).select(
        *TEXT_KEY_COLUMNS, "wording"
    )
    if radius is not None:
        candidates = candidates.union(
            _find_item_matches(doc_words, item_words, radius, max_index_rows)
        )
    matches = materialize(
        _verify_candidates(candidates, hits, shingles, shingle_words, min_similarity),
        "copies",
    )
    if radius is None:
        with_distance = matches.withColumn("distance", F.lit(None).cast("int"))
    else:
        with_distance = matches.join(
            _distances(matches, texts, item_words, radius, max_index_rows),
            [*TEXT_KEY_COLUMNS, "wording"],
            "left",
        )

    match_struct = F.struct(
        "similarity",
        (-F.col("word_start")).alias("earliness"),
        "distance",
        "word_start",
        "word_end",
    )
    best_matches = with_distance.groupBy("doc_id", "wording").agg(
        F.max(match_struct).alias("best")
    )
    return (
        best_matches.join(items.drop("words"), "wording")
        .select("doc_id", "item_id", "best.*")
        .drop("earliness")
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **kwargs) -> DataFrame:
    """Drop the rows of `docs` that contain a benchmark item, keeping all columns. `kwargs` go to `find_leaks`."""
    return exclude_documents(docs, find_leaks(docs, benchmark, **kwargs))


def _hash_words() -> Column:
    # Unlike lowercasing, uppercasing also normalizes "ß" and "SS" to the same string.
    words = F.regexp_extract_all(
        F.upper(F.coalesce("text", F.lit(""))), F.lit(WORD_PATTERN), 0
    )
    return F.transform(words, lambda word: F.xxhash64(word)).alias("words")


def _explode_shingles(df: DataFrame, width: int) -> DataFrame:
    """Explode `words` into one row per `shingle`, with its `start` offset."""
    starts = df.withColumn(
        "start",
        F.explode(F.sequence(F.lit(0), F.greatest(F.size("words") - width, F.lit(0)))),
    )
    shingle = F.xxhash64(
        *(F.get("words", F.col("start") + offset) for offset in range(width))
    )
    return starts.filter(F.col("start") + width <= F.size("words")).withColumn(
        "shingle", shingle
    )


def _add_shingle_weights(item_words: DataFrame, shingle_words: int) -> DataFrame:
    shingles = (
        _explode_shingles(item_words, shingle_words)
        .select("wording", "shingle")
        .distinct()
    )
    weights = shingles.groupBy("shingle").agg((1 / F.count("*")).alias("weight"))
    return shingles.join(prepare_for_skew_join(weights), "shingle")


def _build_shingle_index(shingles: DataFrame, min_similarity: float) -> DataFrame:
    """Pair every `shingle` with each `wording` it anchors. Its non-anchor uses collapse into one null `wording`."""
    item_window = Window.partitionBy("wording")
    cumulative_share = F.sum("weight").over(
        item_window.orderBy("weight", "shingle")
    ) / F.sum("weight").over(item_window)
    anchored_item = F.when(
        cumulative_share >= min_similarity - ROUNDING_TOLERANCE, F.col("wording")
    )
    return shingles.select("shingle", anchored_item.alias("wording")).distinct()


def _with_item_window_size(item_words: DataFrame) -> DataFrame:
    return item_words.withColumn(
        "own_size",
        window_size(F.greatest(F.size("words") - WINDOW_SLACK, F.lit(MIN_WINDOW))),
    )


def _collect_item_window_sizes(sized_items: DataFrame) -> list[int]:
    return sized_items.agg(F.collect_set("own_size")).first()[0] or [MIN_WINDOW]


def _hamming_distance() -> Column:
    return F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("item_fingerprint")))


def _build_index_entries(
    item_windows: DataFrame, radius: int, *keep_cols: str
) -> DataFrame:
    """Index each `item_fingerprint` under the join keys needed to match any fingerprint within `radius`."""
    key = F.explode(block_keys(radius, with_neighbours=radius > 1)).alias("key")
    return item_windows.select(
        *keep_cols, F.col("fingerprint").alias("item_fingerprint"), key
    )


def _join_within_radius(
    text_windows: DataFrame, entries: DataFrame, radius: int
) -> DataFrame:
    """Join windows to the index entries within `radius`, producing one row per shared Hamming block key."""
    probes = text_windows.withColumn("key", F.explode(block_keys(radius)))
    return probes.join(entries, "key").filter(_hamming_distance() <= radius)


def _find_shingle_matches(
    doc_words: DataFrame,
    item_words: DataFrame,
    index: DataFrame,
    width: int,
    max_rows: int,
) -> DataFrame:
    """Find document windows that match an item `shingle` by fingerprint and exact hash, with any anchored `wording`."""
    text_windows, item_windows = (
        with_fingerprint(_explode_shingles(df, width), width)
        for df in (doc_words, item_words)
    )
    indexed = (
        item_windows.select("shingle", "size", "fingerprint")
        .distinct()
        .join(index, "shingle")
    )
    entries = _build_index_entries(
        indexed.withColumnRenamed("shingle", "item_shingle"),
        SHINGLE_RADIUS,
        "wording",
        "item_shingle",
    )

    def probe_chunk(index_chunk: DataFrame) -> DataFrame:
        exact_matches = _join_within_radius(
            text_windows, index_chunk, SHINGLE_RADIUS
        ).filter("shingle = item_shingle")
        return exact_matches.select(
            *TEXT_KEY_COLUMNS, "shingle", "start", "wording"
        ).distinct()

    return _lookup_in_broadcast_chunks(entries, probe_chunk, max_rows)


def _find_item_matches(
    doc_words: DataFrame, item_words: DataFrame, radius: int, max_rows: int
) -> DataFrame:
    """Find text and `wording` pairs that have roughly item-length windows within `radius` of each other."""
    sized_items = _with_item_window_size(item_words)
    sizes = _collect_item_window_sizes(sized_items)
    text_windows = window_fingerprints(doc_words, sizes, STRIDE)
    entries = _build_index_entries(
        window_fingerprints(sized_items, sizes, 1).filter("size = own_size"),
        radius,
        "wording",
    )

    def probe_chunk(index_chunk: DataFrame) -> DataFrame:
        return (
            _join_within_radius(text_windows, index_chunk, radius)
            .select(*TEXT_KEY_COLUMNS, "wording")
            .distinct()
        )

    return _lookup_in_broadcast_chunks(entries, probe_chunk, max_rows)


def _lookup_in_broadcast_chunks(
    entries: DataFrame,
    probe_chunk: Callable[[DataFrame], DataFrame],
    max_index_rows: int,
) -> DataFrame:
    """Broadcast `entries` one chunk at a time, apply `probe_chunk` to each and union the results."""
    with temporary(entries, "benchmark-index") as index:
        num_chunks = max(1, -(-index.count() // max_index_rows))
        chunk_id = F.pmod(F.xxhash64(*index.columns), F.lit(num_chunks))
        # Materialize each pass before planning the next. A single plan would hold all broadcasts at once.
        results = [
            materialize(probe_chunk(F.broadcast(index.filter(chunk_id == i))), "hits")
            for i in range(num_chunks)
        ]
    return reduce(DataFrame.union, results)


def _verify_candidates(
    candidates: DataFrame,
    hits: DataFrame,
    shingles: DataFrame,
    shingle_words: int,
    min_similarity: float,
) -> DataFrame:
    """Return the candidates that reach `min_similarity`, with `similarity`, `word_start` and `word_end`."""
    weights = shingles.groupBy("wording").agg(
        _collect_sorted_structs("shingle", "weight").alias("weighted")
    )
    weights = weights.withColumn("total", _sum_weights(F.col("weighted")))
    pairs_with_hits = candidates.join(hits, TEXT_KEY_COLUMNS, "left_semi").distinct()
    item_shingles = pairs_with_hits.join(
        prepare_for_skew_join(weights), "wording"
    ).select(*TEXT_KEY_COLUMNS, "wording", "total", F.inline("weighted"))
    positions = hits.groupBy(*TEXT_KEY_COLUMNS, "shingle").agg(
        F.sort_array(F.collect_set("start")).alias("starts")
    )
    by_pair = item_shingles.join(positions, [*TEXT_KEY_COLUMNS, "shingle"]).groupBy(
        *TEXT_KEY_COLUMNS, "wording", "total"
    )
    overlaps = by_pair.agg(
        _collect_sorted_structs("shingle", "weight", "starts").alias("held")
    )
    scored = overlaps.withColumn(
        "similarity", _sum_weights(F.col("held")) / F.col("total")
    )
    verified = scored.filter(F.col("similarity") >= min_similarity)
    with_span = verified.withColumn(
        "cover", _shortest_covering_range(F.col("held.starts"))
    )
    start = F.col("cover.start")
    end = (F.col("cover.start") + F.col("cover.reach") + shingle_words).cast("int")
    return with_span.select(
        *TEXT_KEY_COLUMNS,
        "wording",
        "similarity",
        start.alias("word_start"),
        end.alias("word_end"),
    )


def _shortest_covering_range(positions: Column) -> Column:
    """Find the earliest shortest range [`start`, `start` + `reach`] containing a value from each sorted array."""

    def with_successors(starts: Column) -> Column:
        return F.transform(
            starts,
            lambda start, i: F.struct(
                start.alias("start"), F.get(starts, i + 1).alias("next")
            ),
        )

    def make_range(last: Column, start: Column) -> Column:
        return F.struct((last - start).alias("reach"), start.alias("start"))

    def advance(state: Column, position: Column) -> Column:
        # A range starting after this position must extend to the next position in the same array.
        last = F.greatest(
            state["last"], F.coalesce(position["next"], F.lit(POSITION_SENTINEL))
        )
        return F.struct(
            last.alias("last"),
            F.least(state["best"], make_range(state["last"], position["start"])).alias(
                "best"
            ),
        )

    initial_end = F.array_max(F.transform(positions, lambda starts: starts[0])).cast(
        "long"
    )
    initial_state = F.struct(
        initial_end.alias("last"),
        make_range(F.lit(POSITION_SENTINEL), F.lit(0)).alias("best"),
    )
    return F.aggregate(
        F.sort_array(F.flatten(F.transform(positions, with_successors))),
        initial_state,
        advance,
    )["best"]


def _distances(
    matches: DataFrame,
    texts: DataFrame,
    item_words: DataFrame,
    radius: int,
    max_index_rows: int,
) -> DataFrame:
    """Compute the minimum `distance`, up to `radius`, between windows overlapping each match and its item's windows."""
    sized_items = materialize(
        _with_item_window_size(item_words).join(
            matches.select("wording").distinct(), "wording"
        ),
        "copied-items",
    )
    sizes = _collect_item_window_sizes(sized_items)

    def build_keyed_windows(df: DataFrame, with_neighbours: bool) -> DataFrame:
        windows = window_fingerprints(df, sizes, 1).filter("size = own_size")
        blocks = windows.withColumn(
            "block", F.explode(block_keys(radius, with_neighbours))
        )
        return blocks.withColumn("key", F.xxhash64("wording", "block"))

    def aggregate_min_distance(pairs: DataFrame) -> DataFrame:
        within_radius = pairs.filter(F.col("distance") <= radius)
        return within_radius.groupBy(*TEXT_KEY_COLUMNS, "wording").agg(
            F.min("distance").alias("distance")
        )

    spans = matches.drop("similarity").join(sized_items.drop("words"), "wording")
    passage_start = F.greatest(F.col("word_start") - F.col("own_size") + 1, F.lit(0))
    passage = F.slice(
        _hash_words(),
        passage_start + 1,
        F.col("word_end") + F.col("own_size") - 1 - passage_start,
    )
    matched_texts = texts.join(
        broadcast_if_small(spans, len(spans.columns) * matches.count()),
        TEXT_KEY_COLUMNS,
    )
    passages = materialize(
        matched_texts.select(
            *TEXT_KEY_COLUMNS, "wording", "own_size", passage.alias("words")
        ),
        "passages",
    )
    probes = build_keyed_windows(passages, with_neighbours=False)
    entries = build_keyed_windows(sized_items, with_neighbours=True).select(
        "key", F.col("fingerprint").alias("item_fingerprint")
    )

    def probe_chunk(index_chunk: DataFrame) -> DataFrame:
        return aggregate_min_distance(
            probes.join(index_chunk, "key").withColumn("distance", _hamming_distance())
        )

    return aggregate_min_distance(
        _lookup_in_broadcast_chunks(entries, probe_chunk, max_index_rows)
    )


def _collect_sorted_structs(*fields: str) -> Column:
    return F.sort_array(F.collect_list(F.struct(*fields)))


def _sum_weights(weighted_shingles: Column) -> Column:
    return F.aggregate(weighted_shingles, F.lit(0.0), lambda acc, x: acc + x["weight"])
