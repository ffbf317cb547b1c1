"""SimHash fingerprints of word windows, and their Hamming blocks, as plain column expressions.

The 64 bit counts of a window are kept sliced: plane k is a long that holds bit k of every count. Adding a
word's hash to all counts then takes a few bitwise operations, and a longer window goes on from a shorter
one. All of it stays inside generated code, with no shuffle and no row per word.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The sizes that item lengths are rounded down to: 3, 7, 11 and so on. They are odd, so that no vote is tied.
MIN_WINDOW, SIZE_STEP = 3, 4
WINDOW_SIZES = range(MIN_WINDOW, 64, SIZE_STEP)


def window_size(room: Column) -> Column:
    """The largest window that fits into `room` words."""
    return F.array_max(F.filter(F.lit(list(WINDOW_SIZES)), lambda size: size <= room))


def window_fingerprints(
    texts: DataFrame, sizes: Sequence[int], stride: int
) -> DataFrame:
    """Each row, whose `words` are hashes, once per window: with `start` (from 0), `size` and `fingerprint`."""
    kept = [*texts.columns, "start"]
    sizes = sorted(sizes)
    last_start = F.greatest(F.size("words") - sizes[0], F.lit(0))
    rows = texts.withColumn(
        "start", F.explode(F.sequence(F.lit(0), last_start, F.lit(stride)))
    )

    planes, finished = [], []
    for size in range(MIN_WINDOW, sizes[-1] + 1, SIZE_STEP):
        offsets = range(max(size - SIZE_STEP, 0), size)
        hashes = [
            F.expr(f"coalesce(get(words, start + {offset}), 0L)") for offset in offsets
        ]
        # Naming the first sum and its carries keeps the expressions of the higher planes small.
        lowest = {
            f"sum_{size}_{index}": bits
            for index, bits in enumerate(_carry_save_add([*planes[:1], *hashes]))
        }
        rows = rows.withColumns(lowest)
        first, *carries = map(F.col, lowest)
        counts = [first]
        for bit in range(1, size.bit_length()):
            count, *carries = _carry_save_add([*planes[bit : bit + 1], *carries])
            counts.append(count)

        named = {f"plane_{size}_{bit}": count for bit, count in enumerate(counts)}
        planes = list(map(F.col, named))
        if size in sizes:
            named[f"fingerprint_{size}"] = _threshold_bitmask(counts, size // 2 + 1)
        rows = rows.select(
            *kept, *finished, *(bits.alias(name) for name, bits in named.items())
        )
        finished += [f"fingerprint_{size}"] if size in sizes else []

    windows = rows.select(
        *kept, F.posexplode(F.array(*finished)).alias("rung", "fingerprint")
    )
    sized = windows.select(
        *kept, F.lit(sizes)[F.col("rung")].alias("size"), "fingerprint"
    )
    return sized.filter(F.col("start") + F.col("size") <= F.size("words"))


def with_fingerprint(windows: DataFrame, size: int) -> DataFrame:
    """Add `size` and the `fingerprint` of that many `words` from `start` on. The size may be any; ties give 0."""
    counts, addends = [], [
        F.expr(f"coalesce(get(words, start + {offset}), 0L)") for offset in range(size)
    ]
    rows = windows
    while addends:
        sums = {
            f"sum_{len(counts)}_{index}": bits
            for index, bits in enumerate(_carry_save_add(addends))
        }
        rows = rows.withColumns(sums)
        count, *addends = map(F.col, sums)
        counts.append(count)
    fingerprint = _threshold_bitmask(counts, size // 2 + 1)
    return rows.select(
        *windows.columns, F.lit(size).alias("size"), fingerprint.alias("fingerprint")
    )


def block_keys(radius: int, with_neighbours: bool = False) -> Column:
    """An array of join keys made of a window's `size`, a block's number and the `fingerprint`'s bits in it.

    There are over `radius` / 2 blocks, so fingerprints within the radius differ by at most one bit in some
    block (Norouzi et al., 2012). They share a key if one side adds the neighbours of its blocks.
    """
    count = max(radius // 2 + 1, 2)
    keys = []
    for number, (low, high) in enumerate(
        pairwise(64 * index // count for index in range(count + 1))
    ):
        bits = f"(shiftrightunsigned(fingerprint, {low}) & {(1 << high - low) - 1}L)"
        key = f"(shiftleft(bigint(size), 40) | {number << 32}L | {bits})"
        keys += [
            key,
            *(f"{key} ^ {1 << bit}L" for bit in range(high - low) if with_neighbours),
        ]
    return F.array(*map(F.expr, keys))


def _carry_save_add(addends: Sequence[Column]) -> list[Column]:
    """Add longs bit by bit with carry-save adders: the sum, followed by the carries into the next plane."""
    total, carries = addends[0], []
    for index in range(1, len(addends), 2):
        first, second = [*addends[index : index + 2], F.lit(0)][:2]
        either = first.bitwiseXOR(second)
        carries.append(first.bitwiseAND(second).bitwiseOR(either.bitwiseAND(total)))
        total = either.bitwiseXOR(total)
    return [total, *carries]


def _threshold_bitmask(planes: Sequence[Column], threshold: int) -> Column:
    """The bits whose count reaches `threshold`."""
    reached = F.lit(-1)
    for bit, plane in enumerate(planes):
        reached = (
            plane.bitwiseAND(reached)
            if threshold >> bit & 1
            else plane.bitwiseOR(reached)
        )
    return reached
