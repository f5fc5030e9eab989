"""An exact Jaccard self-join of documents, computed as a blocked sparse product of their document-by-shingle matrix.

Multiplying that matrix by its transpose gives the overlap of every document pair. Bounds derived from row sizes prune
the product down to small blocks:

1. A match requires an overlap of at least `threshold` times the size of each row. Rows with fewer entries in shared
   columns are dropped, and identical texts are deduplicated into one row.
2. With columns ordered by ascending frequency, matching rows have similar sizes and share a column in their prefixes
   (length and prefix filtering). Such rows are grouped into a *block*. Boilerplate sorts last, so it forms no blocks.
3. Blocks are split into tiles. Tasks multiply tiles, sum the overlaps, and discard pairs below the threshold.

Words are split on ASCII whitespace, with A to Z lowercased. A document's set holds its distinct shingles of `width`
words, as 64-bit hashes. A shorter document uses its whole word sequence as a single shingle. Null and blank texts have
empty sets and match nothing, not even each other. The threshold is inclusive.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changeflow.llm.arrays import (
    changes,
    factorize,
    list_array,
    splitmix64,
    lengths_to_offsets,
    lengths_to_segment_ids,
    spread,
    segment_sums,
)
from changeflow.llm.documents import (
    annotate,
    iter_groups,
    with_doc_key,
    map_texts,
    alias_passthrough_columns,
    restore_passthrough_columns,
)
from changeflow.llm.exchange import (
    MESSAGE_SCHEMA,
    Exchange,
    ShardReader,
    create_exchange,
)
from changeflow.llm.incidence import count_overlaps, spanning_stars
from changeflow.llm.steps import StepStore, keep
from changeflow.llm.words import TextBatch
from changeflow.operators.identity import connected_components
from changeflow.session import session_settings
from changeflow.sizes import get_shuffle_parallelism

SHINGLE_WORDS = 5
THRESHOLD = 0.75

# Approximate maximum rows per tile. Tiles hold fewer when rows have more than `_ROW_ENTRIES` entries.
TILE_ROWS_SETTING = "spark.changeflow.llm.tileRows"
TILE_ROWS = 512
_ROW_ENTRIES = 1024
_SMALLEST_TILE_PART = 8

_LOW_32_MASK = 0xFFFFFFFF

# Spark's fixed-size runtime Bloom filter drops most non-candidate texts before the join's shuffle. Spark only builds
# one from a filtered scan.
_BLOOM_FILTER_SETTINGS = {
    "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "0",
    "spark.sql.optimizer.runtime.bloomFilter.creationSideThreshold": "128m",
}


def similarity_groups(
    docs: DataFrame, threshold: float = THRESHOLD, width: int = SHINGLE_WORDS
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id`, the smallest id in its connected component.

    Repeated rows are exact duplicates. A row with a null id still connects other rows, and gets a null `component_id`
    only if every id in its component is null. Rows with the same id but different texts are separate documents.
    """
    with StepStore(docs.sparkSession) as steps:
        return keep(
            _IncidenceMatrix(docs, threshold, width, steps)
            .groups()
            .select("doc_id", "n_shingles", "component_id")
        )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = THRESHOLD, width: int = SHINGLE_WORDS
) -> DataFrame:
    """Deduplicate `docs`, keeping the row with the smallest id, unchanged, from each of the `similarity_groups`."""
    with StepStore(docs.sparkSession) as steps:
        grouped = (
            _IncidenceMatrix(docs, threshold, width, steps)
            .groups()
            .filter("component IS NOT NULL")
        )
        grouped = steps.stage(
            grouped.select("component", "doc_id", "id", "digest").distinct()
        )
        representative = F.min(
            F.struct(F.isnull("doc_id").alias("has_no_id"), "id", "digest")
        ).alias("first")
        keep_flags = grouped.join(
            steps.stage(grouped.groupBy("component").agg(representative)), "component"
        )
        keep_flags = keep(
            keep_flags.selectExpr(
                "id", "digest", "id = first.id AND digest = first.digest AS stays"
            )
        )
    rows = (
        alias_passthrough_columns(docs)
        .withColumn("digest", _text_digest())
        .join(keep_flags, ["id", "digest"], "left")
    )
    rows = rows.withColumn(
        "copy",
        F.row_number().over(
            Window.partitionBy("id", "digest").orderBy(F.isnull("doc_id"))
        ),
    )
    return restore_passthrough_columns(
        rows.filter("stays IS NULL OR (stays AND copy = 1)"), docs
    )


def similar_pairs(
    docs: DataFrame, threshold: float = THRESHOLD, width: int = SHINGLE_WORDS
) -> DataFrame:
    """Return `doc_id`, `other_id`, `overlap` and `jaccard` for every matching pair of distinct texts.

    Each text is represented by its smallest id; use `text_representatives` to map rows to that id.
    """
    with StepStore(docs.sparkSession) as steps:
        return keep(_IncidenceMatrix(docs, threshold, width, steps).pairs())


def text_representatives(docs: DataFrame) -> DataFrame:
    """Map each row's `doc_id` to the `representative_id` that identifies its text in `similar_pairs`.

    Rows with the same representative are exact duplicates, so they match each other and share all other matches. The
    representative is null if no duplicate has an id. A null or blank text matches nothing, so its row represents itself.
    """
    digest = F.when(F.col("text").rlike(r"[^\x20\x09-\x0D]"), _text_digest()).alias(
        "digest"
    )
    with StepStore(docs.sparkSession) as steps:
        doc_digests = steps.stage(with_doc_key(docs).select("doc_id", digest))
        digest_stats = doc_digests.groupBy("digest").agg(
            F.min("doc_id").alias("first_id"), F.count("digest").alias("copies")
        )
        joined = doc_digests.join(
            steps.stage(digest_stats.filter("copies > 1")), "digest", "left"
        )
        return keep(
            joined.select(
                "doc_id", F.coalesce("first_id", "doc_id").alias("representative_id")
            )
        )


class _IncidenceMatrix:
    """The candidate rows of the document-by-shingle incidence matrix, and their block assignments."""

    def __init__(self, docs: DataFrame, threshold: float, width: int, steps: StepStore):
        if not 0 < threshold <= 1 or width < 1:
            raise ValueError(
                "the threshold must be above 0 and at most 1, and a shingle has at least one word"
            )
        self._threshold = Fraction(threshold).limit_denominator(10_000)
        self._stage = steps.stage
        self._tile_rows = int(
            docs.sparkSession.conf.get(TILE_ROWS_SETTING, str(TILE_ROWS))
        )
        texts = steps.repeatable(with_doc_key(docs)).select(
            "id", "doc_id", "text", _text_digest().alias("digest")
        )
        shingle_counts = annotate(
            texts,
            lambda batch: _shingle_sets(batch["text"], width)[:1],
            "n_shingles long",
        )
        self._docs = self._stage(shingle_counts)
        self._rows = self._hopeful_rows(texts, width)
        self._entries = self._shared_entries()
        self._members = self._block_members()

    def groups(self) -> DataFrame:
        """Return the documents with their `component_id`, plus a `component` number for match candidates.

        Two passes avoid comparing all pairs in a large cluster of near duplicates. The first multiplies each block by
        a one-tile sample of its rows, which is the whole block unless it is large. Rows that end up in the block's
        largest component need no further comparison with each other, so the second pass multiplies only the remaining
        rows by the whole block.
        """
        block_weights = self._stage(
            self._members.groupBy("block").agg(F.sum("weight").alias("block_weight"))
        )
        in_sample = (
            F.pmod(
                F.xxhash64("row", "block"),
                F.ceil(F.col("block_weight") / self._tile_rows),
            )
            == 0
        )
        members = self._stage(
            self._members.join(block_weights, "block").withColumn("is_open", in_sample)
        )
        star_edges = connected_components(self._multiply(members, spanning=True))

        unsampled = members.filter("NOT is_open").drop("is_open")
        if not unsampled.isEmpty():
            labelled = self._stage(_with_component(unsampled, star_edges))
            largest_components = (
                labelled.groupBy("block", "component").count().groupBy("block")
            )
            largest_components = self._stage(
                largest_components.agg(F.max_by("component", "count").alias("main"))
            )
            second_pass_members = labelled.join(largest_components, "block").withColumn(
                "is_open", F.col("component") != F.col("main")
            )
            star_edges = connected_components(
                star_edges.unionByName(
                    self._multiply(self._stage(second_pass_members), spanning=True)
                )
            )

        row_components = self._stage(
            _with_component(self._rows.select("row", "digest", "first_id"), star_edges)
        )
        min_ids = self._stage(
            row_components.groupBy("component").agg(F.min("first_id").alias("least_id"))
        )
        digest_components = self._stage(
            row_components.join(min_ids, "component").select(
                "digest", "component", "least_id"
            )
        )
        return self._docs.join(digest_components, "digest", "left").withColumn(
            "component_id", F.coalesce("least_id", "doc_id")
        )

    def pairs(self) -> DataFrame:
        edges = self._multiply(
            self._members.withColumn("is_open", F.lit(True)), spanning=False
        ).distinct()
        for endpoint in ("high", "low"):
            nodes = self._rows.selectExpr(
                f"row AS {endpoint}",
                f"first_id AS {endpoint}_id",
                f"size AS {endpoint}_size",
            )
            edges = edges.join(nodes, endpoint)
        sorted_ids = F.sort_array(F.array("low_id", "high_id"))
        jaccard = F.expr("overlap / (high_size + low_size - overlap)").alias("jaccard")
        return edges.select(
            sorted_ids[0].alias("doc_id"),
            sorted_ids[1].alias("other_id"),
            "overlap",
            jaccard,
        )

    def _hopeful_rows(self, texts: DataFrame, width: int) -> DataFrame:
        """Return a `row` id and `shingles` for each distinct text that shares enough shingles to be a candidate."""
        exchange = create_exchange(texts)
        messages = map_texts(
            texts.select("id", "text"),
            partial(_send_entries, exchange, width),
            MESSAGE_SCHEMA,
        )
        partial_counts = exchange.per_shard(
            partial(_count_shared_shingles, exchange),
            MESSAGE_SCHEMA,
            exchange.deliver(messages),
        )
        shared_counts = self._stage(
            exchange.totals(partial_counts).toDF("id", "shared")
        )

        is_candidate = F.col("shared") >= _ceil_fraction(
            F.col("n_shingles"), self._threshold
        )
        candidates = (
            self._docs.join(shared_counts, "id")
            .filter(is_candidate)
            .groupBy("digest", "n_shingles")
        )
        representatives = self._stage(
            candidates.agg(F.min("doc_id").alias("first_id"), F.min("id").alias("id"))
        )

        def compute_shingles(batch: pa.RecordBatch) -> list:
            sizes, hashes = _shingle_sets(batch["text"], width)
            return [sizes, list_array(sizes, hashes)]

        candidate_texts = texts.drop("doc_id").join(
            representatives.filter("n_shingles > 0"), ["id", "digest"]
        )
        rows = annotate(
            candidate_texts.dropDuplicates(["id", "digest"]),
            compute_shingles,
            "size long, shingles array<long>",
        )
        with session_settings(texts.sparkSession, _BLOOM_FILTER_SETTINGS):
            return self._stage(rows.withColumn("row", F.monotonically_increasing_id()))

    def _shared_entries(self) -> DataFrame:
        """Return each row's shared shingles, rarest first, dropping rows that have too few to reach the threshold."""
        entries = self._rows.select(
            "row", "size", F.explode("shingles").alias("shingle")
        )
        shared_shingles = self._stage(
            entries.groupBy("shingle").count().filter("count > 1")
        )
        rarest_first = F.sort_array(
            F.collect_list(F.struct("count", "shingle"))
        ).getField("shingle")
        rows = (
            entries.join(shared_shingles, "shingle")
            .groupBy("row", "size")
            .agg(rarest_first.alias("shingles"))
        )
        return self._stage(
            rows.filter(
                F.size("shingles") >= _ceil_fraction(F.col("size"), self._threshold)
            )
        )

    def _block_members(self) -> DataFrame:
        """Return the rows of each `block` with their `weight`. Any two matching rows share at least one block.

        The overlap must cover a larger fraction of the smaller row in a match, so that row needs a shorter prefix, and
        the larger row is at most one size class above it. A block's id is the smallest row with the given shingle in
        its short prefix. Near duplicates get the same id for most shingles, so each row belongs to few blocks.
        """
        size, threshold = F.col("size"), self._threshold
        min_overlap_ratios = threshold, 2 * threshold / (1 + threshold)
        probe_prefix_len, index_prefix_len = (
            F.size("shingles") - _ceil_fraction(size, ratio) + 1
            for ratio in min_overlap_ratios
        )
        prefixes = self._entries.select(
            "row",
            F.least(
                F.ceil(F.size("shingles") / _ROW_ENTRIES), F.lit(self._tile_rows)
            ).alias("weight"),
            F.floor(F.log(1.5 / threshold, size)).alias("own_class"),
            index_prefix_len.alias("short"),
            F.posexplode(F.slice("shingles", 1, probe_prefix_len.cast("int"))).alias(
                "place", "shingle"
            ),
        )
        prefix_index = prefixes.filter("place < short").groupBy(
            "shingle", F.col("own_class").alias("size_class")
        )
        prefix_index = self._stage(prefix_index.agg(F.min("row").alias("block")))
        probes = prefixes.withColumn(
            "size_class", F.explode(F.array("own_class", F.col("own_class") - 1))
        )
        return self._stage(
            probes.join(prefix_index, ["shingle", "size_class"])
            .select("block", "row", "weight")
            .distinct()
        )

    def _multiply(self, members: DataFrame, spanning: bool) -> DataFrame:
        """Match each block's `is_open` rows against all its rows, returning every (`high`, `low`) edge or a spanning set.

        Open rows fill a block's first tiles and the other rows fill the rest. Each tile pair with at least one open
        tile is multiplied independently. A block's tile pairs are assigned to tasks round-robin, and tiles are made
        smaller than the limit when that improves parallelism.
        """
        num_tasks = get_shuffle_parallelism(members.sparkSession)

        def count_tiles(condition: Column) -> Column:
            min_tiles = F.sum(F.col("weight") * condition.cast("int")) / self._tile_rows
            return F.ceil(
                F.greatest(
                    min_tiles,
                    F.least(
                        min_tiles * _SMALLEST_TILE_PART,
                        F.lit(math.isqrt(2 * num_tasks)),
                    ),
                )
            )

        tile_counts = members.groupBy("block").agg(
            count_tiles(F.col("is_open")).alias("open_tiles"),
            count_tiles(~F.col("is_open")).alias("other_tiles"),
            F.count("*").alias("rows"),
        )
        tiled = members.join(
            self._stage(tile_counts.filter("rows > 1 AND open_tiles > 0")), "block"
        ).selectExpr(
            "block",
            "row",
            "IF(is_open, pmod(xxhash64(row), open_tiles), open_tiles + pmod(xxhash64(row), other_tiles)) AS tile",
            "IF(is_open, open_tiles + other_tiles, open_tiles) AS partners",
        )
        paired = tiled.join(self._entries, "row").selectExpr(
            "*", "explode(sequence(0, partners - 1)) AS partner"
        )
        tile_pair_key = (
            "block",
            "least(tile, partner) AS one",
            "greatest(tile, partner) AS other",
        )
        paired = paired.selectExpr(*tile_pair_key, "tile", "row", "size", "shingles")
        partition_key = F.expr("hash(block) + other * (other + 1) DIV 2 + one")
        partitioned_df = paired.repartitionById(
            num_tasks, F.pmod(partition_key, F.lit(num_tasks)).cast("int")
        )
        return partitioned_df.sortWithinPartitions(
            "block", "one", "other", "tile"
        ).mapInArrow(
            partial(_multiply_tiles, self._threshold, spanning),
            "high long, low long" if spanning else "high long, low long, overlap long",
        )


def _text_digest() -> Column:
    return F.unhex(F.sha2(F.coalesce("text", F.lit("")), 224))


def _ceil_fraction(size: Column, fraction: Fraction) -> Column:
    """Compute `ceil(size * fraction)` using only integer arithmetic."""
    return F.call_function(
        "div",
        size * fraction.numerator + (fraction.denominator - 1),
        F.lit(fraction.denominator),
    )


def _with_component(df: DataFrame, star_edges: DataFrame) -> DataFrame:
    joined = df.join(
        star_edges.selectExpr("high AS row", "low AS component"), "row", "left"
    )
    return joined.withColumn("component", F.coalesce("component", "row"))


def _shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the size of each text's shingle set, and the sets' hashes concatenated in text order."""
    words = TextBatch.of(texts).lower().words()
    doc_indices, window_starts = words.windows(width)
    short_docs = np.flatnonzero((words.counts > 0) & (words.counts < width))
    lengths = words.counts[short_docs]
    positional_hashes = splitmix64(
        words.hashes[spread(words.offsets[short_docs], lengths)] + spread(0, lengths)
    )
    insert_at = np.searchsorted(doc_indices, short_docs)
    hashes = np.insert(
        words.window_hashes(window_starts, width),
        insert_at,
        segment_sums(positional_hashes, lengths_to_offsets(lengths)),
    )
    doc_indices = np.insert(doc_indices, insert_at, short_docs)
    for doc_hashes in np.split(hashes, np.flatnonzero(changes(doc_indices))[1:]):
        doc_hashes.sort()
    is_first = changes(doc_indices, hashes)
    return [np.bincount(doc_indices[is_first], minlength=len(texts)), hashes[is_first]]


def _send_entries(
    exchange: Exchange, width: int, batch: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    sizes, hashes = _shingle_sets(batch["text"], width)
    shard, is_hot_key = exchange.spread_crowds(hashes)
    yield exchange.send(
        shard,
        hashes & _LOW_32_MASK,
        is_hot_key,
        batch["id"].to_numpy()[lengths_to_segment_ids(sizes)],
    )


def _count_shared_shingles(
    exchange: Exchange, inbox: ShardReader
) -> Iterator[pa.RecordBatch]:
    """Count each id's shared shingles in this shard. Collisions between truncated hashes can only overcount."""
    truncated_hashes, is_hot_key, doc_ids = inbox.columns()
    _, codes = factorize(truncated_hashes)
    ids, counts = np.unique(
        doc_ids[(np.bincount(codes)[codes] > 1) | (is_hot_key > 0)], return_counts=True
    )
    yield exchange.send(exchange.shard_of(ids), ids, counts)


def _multiply_tiles(
    threshold: Fraction, spanning: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows in iter_groups(batches, ["block", "one", "other"]):
        split = int(np.searchsorted(rows["tile"].to_numpy(), rows["other"][0].as_py()))
        left, right = (
            (rows, rows)
            if rows["one"][0] == rows["other"][0]
            else (rows[:split], rows[split:])
        )
        overlaps = count_overlaps(*_tile_to_arrays(left), *_tile_to_arrays(right))
        union_sizes = (
            left["size"].to_numpy()[:, None] + right["size"].to_numpy() - overlaps
        )
        matches = np.nonzero(
            overlaps * threshold.denominator >= union_sizes * threshold.numerator
        )
        src, dst = (
            left["row"].to_numpy()[matches[0]],
            right["row"].to_numpy()[matches[1]],
        )
        if spanning:
            yield pa.record_batch(list(spanning_stars(src, dst)), ["high", "low"])
        else:
            edge_columns = [
                np.maximum(src, dst),
                np.minimum(src, dst),
                overlaps[matches],
            ]
            yield pa.record_batch(
                [column[src != dst] for column in edge_columns],
                ["high", "low", "overlap"],
            )


def _tile_to_arrays(tile: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    return (
        np.diff(tile["shingles"].offsets.to_numpy()),
        tile["shingles"].flatten().to_numpy(),
    )
