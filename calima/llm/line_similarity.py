"""Line similarity based on character shingles: MinHash bands, a bitmap filter and the exact Jaccard index."""

import random
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from calima.functions.columns import prevent_inlining

_CODE_UNIT_BYTES = 2

# Number of shingles batched into each row to amortize the per-row cost of the signature aggregation.
_RUN = 4

# Number of bins an empty bin probes before falling back to the signature's minimum value.
_DENSIFICATION_PROBES = 12

_BITMAP_WORDS = 64


@dataclass(frozen=True)
class LineSimilarity:
    """Treats lines as similar if the Jaccard index of their shingle sets is at least ``threshold``.

    Shingles are ``shingle_chars`` characters long, and a shorter line is a single shingle. Matching is case- and
    whitespace-sensitive, and a character above U+FFFF counts as two. With the default bands, two lines share a band
    with probability 0.995 at a Jaccard index of 0.8, and 0.9994 at 0.85.
    """

    shingle_chars: int = 8
    threshold: float = 0.8
    bands: int = 10
    band_rows: int = 4

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")
        if not 0 < self.bands * self.band_rows <= 64:
            raise ValueError("a signature has from 1 to 64 values")

    def sketches(self, lines: DataFrame) -> DataFrame:
        """Aggregate ``(key, line)`` rows to each distinct ``key``, its count (``copies``) and one column per band.

        One-permutation MinHash (Li, Owen and Zhang, NIPS 2012) hashes each shingle once: part of the hash selects a
        bin, and each bin keeps the minimum of the rest. Densification fills empty bins (Shrivastava, ICML 2017).
        """
        num_bins = self.bands * self.band_rows

        def build_bin_min_sql(bin_id: int) -> str:
            """Build SQL for a bin's minimum, skipping rows outside it. XOR with its id makes its hashes smallest."""
            values = ", ".join(f"d{slot} ^ {bin_id << 16}L" for slot in range(_RUN))
            return (
                f"min(least({values})) FILTER (WHERE touched & (1L << {bin_id}) != 0)"
            )

        bin_mask = F.expr(
            " | ".join(f"(1L << int(d{slot} >> 16))" for slot in range(_RUN))
        )
        batches = self._draws(lines, num_bins, _RUN).withColumn("touched", bin_mask)
        signature = F.expr(
            f"array({', '.join(map(build_bin_min_sql, range(num_bins)))}) AS signature"
        )
        sparse = batches.groupBy("key").agg(
            F.count_if(F.col("start") == 1).alias("copies"), signature
        )
        dense = sparse.withColumn(
            "signature", _densify_signature(F.col("signature"), num_bins)
        )
        starts = range(1, num_bins + 1, self.band_rows)
        bands = (
            f"xxhash64({start}, slice(signature, {start}, {self.band_rows})) AS band{start}"
            for start in starts
        )
        return dense.selectExpr("key", "copies", *bands)

    def compared(self, pairs: DataFrame, texts: DataFrame) -> DataFrame:
        """Compare ``pairs`` of keys from ``texts`` by exact Jaccard index.

        Returns ``(key, other, shingles, similar)``, where ``shingles`` is the size of the first line's shingle set.
        """
        joined = (
            pairs.toDF("key", "other")
            .join(texts.toDF("key", "a"), "key")
            .join(texts.toDF("other", "b"), "other")
        )
        shingle_sets = joined.select(
            "key", "other", self.shingles("a").alias("a"), self.shingles("b").alias("b")
        )
        sizes = F.expr(
            "struct(size(a) AS a, size(b) AS b, size(array_union(a, b)) AS either)"
        )
        with_sizes = shingle_sets.select(
            "key", "other", prevent_inlining(sizes).alias("n")
        )
        is_similar = F.expr("(n.a + n.b - n.either) / n.either") >= self.threshold
        return with_sizes.select(
            "key", "other", F.col("n.a").alias("shingles"), is_similar.alias("similar")
        )

    def bitmaps(self, texts: DataFrame) -> DataFrame:
        """Build a ``bitmap`` for each ``(key, line)``, in which each shingle sets one bit."""
        bits = self._draws(texts, _BITMAP_WORDS, 1).selectExpr(
            "key", "d0 >> 16 AS word", "1L << int(d0 & 63) AS bit"
        )
        words = (
            f"coalesce(bit_or(bit) FILTER (WHERE word = {word}), 0L)"
            for word in range(_BITMAP_WORDS)
        )
        return bits.groupBy("key").agg(F.expr(f"array({', '.join(words)}) AS bitmap"))

    def possible(self, left: str, right: str) -> Column:
        """Check whether two lines can be similar, given table aliases with ``bitmap`` and ``shingles`` count columns.

        Each differing bit implies a shingle unique to one line, so there are no false negatives (Sandes et al., 2020).
        """
        word_distances = F.zip_with(
            f"{left}.bitmap",
            f"{right}.bitmap",
            lambda a, b: F.bit_count(a.bitwiseXOR(b)),
        )
        hamming_distance = F.aggregate(word_distances, F.lit(0), lambda acc, x: acc + x)
        return hamming_distance <= self.max_difference(
            F.expr(f"{left}.shingles + {right}.shingles")
        )

    def max_difference(self, total_size: Column) -> Column:
        """Return the maximum symmetric difference size of two similar sets whose sizes sum to ``total_size``."""
        return total_size * ((1 - self.threshold) / (1 + self.threshold) + 1e-9)

    def shingles(self, line_col: str) -> Column:
        """Return the 64-bit hashes of a line's distinct shingles."""
        width = self.shingle_chars * _CODE_UNIT_BYTES

        def hash_shingles(encoded: Column) -> Column:
            num_shingles = F.greatest(
                ((F.length(encoded) - width) / _CODE_UNIT_BYTES + 1).cast("int"),
                F.lit(1),
            )
            placeholders = F.array_repeat(F.lit(0), num_shingles)
            return F.transform(
                placeholders,
                lambda _, i: F.xxhash64(
                    F.substring(encoded, i * _CODE_UNIT_BYTES + 1, width)
                ),
            )

        # Pass the bytes as a lambda argument so they are read once. A column would be copied for every shingle.
        return F.array_distinct(
            F.transform(F.array(_encode_utf16(line_col)), hash_shingles)[0]
        )

    def _draws(self, lines: DataFrame, num_bins: int, batch_size: int) -> DataFrame:
        """Return ``batch_size`` shingle hashes per row, each a bin id followed by 16 more hash bits."""
        width = self.shingle_chars * _CODE_UNIT_BYTES
        last_start = F.greatest(F.length("units") - width + 1, F.lit(1))
        encoded = lines.select("key", _encode_utf16("line")).withColumn(
            "last", last_start
        )
        batches = encoded.selectExpr(
            "*", f"explode(sequence(1, last, {batch_size * _CODE_UNIT_BYTES})) AS start"
        )
        shingles = (
            f"substring(units, least(start + {i * _CODE_UNIT_BYTES}, last), {width})"
            for i in range(batch_size)
        )
        hashes = (
            f"((xxhash64({shingle}) >>> 32) * {num_bins}) >> 16 AS d{i}"
            for i, shingle in enumerate(shingles)
        )
        return batches.selectExpr("key", "start", *hashes)


def _densify_signature(signature: Column, num_bins: int) -> Column:
    """Fill each empty bin from the first non-empty bin in its fixed pseudorandom probe sequence."""
    rng = random.Random(0)
    probes = [
        rng.choices(range(num_bins), k=_DENSIFICATION_PROBES) for _ in range(num_bins)
    ]
    probes_by_bin = F.from_json(F.lit(str(probes)), "array<array<int>>")

    def fill_bin(value: Column, bin_id: Column) -> Column:
        probed_value = F.aggregate(
            probes_by_bin[bin_id],
            value,
            lambda acc, probe: F.coalesce(acc, signature[probe]),
        )
        return F.coalesce(value, probed_value, F.array_min(signature))

    return F.transform(signature, fill_bin)


def _encode_utf16(line_col: str) -> Column:
    """Encode a line as UTF-16, whose fixed-width code units allow random access."""
    return F.encode(line_col, "UTF-16LE").alias("units")
