"""Finding benchmark items inside documents, by size-partitioned MinHash containment search.

A document contains an item if it holds at least a share ``threshold`` of the item's different word shingles. The two
may differ in size a thousandfold, so their resemblance says nothing, and signatures of one length would rarely meet.

1. Items are partitioned by size, in powers of two. An item's signature is its k smallest shingle hashes (bottom-k
   MinHash), where k is set per partition to exceed the number of shingles that its largest item may lack.
2. A document's sketch for a partition is all its shingle hashes up to the largest in that partition's signatures, so
   it scales with the document. A document too small to hold a partition's items has no sketch for it.
3. A pair is a candidate if the sketch lacks no more of the signature than the document may lack of the item. That
   loses no pair.
4. Only the candidates' documents are shingled again, and compared with the items word for word.

Everything runs in built-in functions, and no document's text is shuffled.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_remove,
    arrays_zip,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_distinct,
    explode,
    greatest,
    inline_outer,
    lit,
    log2,
    lower,
    octet_length,
    sort_array,
    split,
    struct,
    xxhash64,
)

from tillcast.llm.sieve import row_hash, flag_possible_matches, drop_rejected_docs
from tillcast.operators.joins import lookup_join
from tillcast.sources.workspace import materialize

WORD_SEPARATOR_PATTERN = r"[^\p{L}\p{M}\p{N}]+"

# Signature length beyond the least that finds every pair. It keeps chance overlaps from becoming candidates.
EXTRA_SIGNATURE_HASHES = 3


@dataclass(frozen=True)
class ContainmentSettings:
    """What counts as contained. A benchmark of more than ``broadcast_bytes`` of text is joined by shuffling."""

    shingle_words: int = 5
    threshold: float = 0.8
    broadcast_bytes: int = 16 << 20

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "A shingle needs at least one word, and the threshold must lie in (0, 1]."
            )

    def needed(self, size: Column) -> Column:
        """How many of an item's ``size`` shingles a document must hold."""
        return ceil(size * lit(self.threshold).cast("decimal(10, 9)"))


def find_contamination(
    docs: DataFrame, items: DataFrame, rule: ContainmentSettings = ContainmentSettings()
) -> DataFrame:
    """Every document and item that it contains: ``doc_id``, ``row_hash``, ``item_id`` and the exact ``containment``.

    Words are runs of letters and digits, in lower case. A text with fewer words than a shingle has one shingle of
    them all, so so short an item matches only a document of just those words. Null and wordless texts match nothing.
    Rows that share an id, or have none, are judged by their own texts; repeated rows give their pairs once. If either
    table is empty, so is the result.
    """
    items = items.select(
        "item_id", xxhash64("item_id", "text").alias("item_hash"), "text"
    )
    (item_bytes,) = items.agg(F.sum(octet_length("text"))).first()
    small = (item_bytes or 0) <= rule.broadcast_bytes
    item_shingles = materialize(
        _explode_shingles(items, rule).drop("positions").distinct(), "item_shingles"
    )
    docs = docs.select("doc_id", row_hash(), "text")
    candidates = materialize(
        _find_candidate_pairs(
            docs, _compute_signatures(item_shingles, rule), rule, small
        ),
        "candidates",
    )

    suspects = flag_possible_matches(
        docs, col("row_hash"), candidates.select("row_hash")
    ).filter("may_match")
    shared = (
        _explode_shingles(suspects, rule)
        .join(broadcast(item_shingles) if small else item_shingles, ["hash", "shingle"])
        .groupBy("doc_id", "row_hash", "item_id", "item_hash")
        .agg(count_distinct("shingle").alias("shared"))
    )
    return (
        shared.join(candidates, ["row_hash", "item_hash"])
        .filter(col("shared") >= rule.needed(col("size")))
        .select(
            "doc_id",
            "row_hash",
            "item_id",
            (col("shared") / col("size")).alias("containment"),
        )
    )


def contamination_report(
    docs: DataFrame, items: DataFrame, rule: ContainmentSettings = ContainmentSettings()
) -> DataFrame:
    """For every row: ``doc_id``, ``contaminated``, the highest ``containment`` (0 if clean) and the ``items`` found."""
    found = (
        find_contamination(docs, items, rule)
        .groupBy("row_hash", struct("doc_id").alias("identity"))
        .agg(
            F.max("containment").alias("containment"),
            sort_array(collect_list(struct("item_id", "containment"))).alias("items"),
        )
    )
    rows = docs.select(row_hash(), struct("doc_id").alias("identity"))
    return lookup_join(rows, found, ["row_hash", "identity"]).select(
        "identity.doc_id",
        col("items").isNotNull().alias("contaminated"),
        coalesce("containment", lit(0.0)).alias("containment"),
        coalesce("items", array()).alias("items"),
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, rule: ContainmentSettings = ContainmentSettings()
) -> DataFrame:
    """The rows that contain no item, with all their columns."""
    return drop_rejected_docs(docs, find_contamination(docs, items, rule))


def _explode_shingles(texts: DataFrame, rule: ContainmentSettings) -> DataFrame:
    """Replace ``text`` by a row for each ``shingle``, with its ``hash`` and the text's number of ``positions``."""
    keys = [name for name in texts.columns if name != "text"]
    # Exploding a single array keeps the optimizer from repeating the split wherever the words are used.
    words = explode(
        array(array_remove(split(lower("text"), WORD_SEPARATOR_PATTERN), ""))
    ).alias("words")
    positions = greatest(F.size("words") - rule.shingle_words + 1, lit(1))
    names = [f"word_{place}" for place in range(rule.shingle_words)]
    shifted = [
        F.slice("words", place + 1, positions).alias(name)
        for place, name in enumerate(names)
    ]
    return (
        texts.select(*keys, words)
        .select(
            *keys, positions.alias("positions"), arrays_zip(*shifted).alias("shingles")
        )
        .select(*keys, "positions", inline_outer("shingles"))
        .filter(col(names[0]).isNotNull())
        .select(
            *keys,
            "positions",
            xxhash64(*names).alias("hash"),
            concat_ws(" ", *names).alias("shingle"),
        )
    )


def _compute_signatures(
    item_shingles: DataFrame, rule: ContainmentSettings
) -> DataFrame:
    """Each item's ``size``, the largest size in its ``partition``, and its ``signature``."""
    hashes = item_shingles.groupBy("item_hash").agg(
        sort_array(collect_list("hash")).alias("hashes")
    )
    partition = F.pow(lit(2), ceil(log2(F.size("hashes")))).cast("long")
    length = (partition - rule.needed(partition) + 1 + EXTRA_SIGNATURE_HASHES).cast(
        "int"
    )
    return hashes.select(
        "item_hash",
        F.size("hashes").alias("size"),
        partition.alias("partition"),
        F.slice("hashes", 1, length).alias("signature"),
    )


def _find_candidate_pairs(
    docs: DataFrame, signatures: DataFrame, rule: ContainmentSettings, small: bool
) -> DataFrame:
    """The pairs of ``row_hash`` and ``item_hash`` whose sketch and signature meet often enough, with ``size``."""
    # Sizes double from one partition to the next, so there are at most 32 of them.
    partitions = (
        signatures.groupBy("partition")
        .agg(rule.needed(F.min("size")), F.max(array_max("signature")))
        .collect()
    )
    in_a_sketch = lit(False)
    for _, least_positions, ceiling in partitions:
        in_a_sketch |= (col("positions") >= least_positions) & (col("hash") <= ceiling)
    may_lack = col("size") - rule.needed(col("size"))
    index = signatures.select(
        "item_hash",
        "size",
        (F.size("signature") - may_lack).alias("least_hits"),
        explode("signature").alias("hash"),
    )
    return (
        _explode_shingles(docs, rule)
        .filter(in_a_sketch)
        .join(broadcast(index) if small else index, "hash")
        .groupBy("row_hash", "item_hash", "size", "least_hits")
        .agg(count_distinct("hash").alias("hits"))
        .filter(col("hits") >= col("least_hits"))
        .select("row_hash", "item_hash", "size")
    )
