"""Jobs that run each corpus operator on a full table in a data directory and return a compact report.

Training jobs save their model when given a ``model_dir``, so ``saved_model_scores`` can apply it to other corpora.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
)

from tillcast.llm import warc
from tillcast.llm.decontamination import ContainmentSettings, contamination_report
from tillcast.llm.exact_dedup import exact_duplicates, normalised
from tillcast.llm.language_id import (
    LanguageModel,
    LanguageSettings,
    train_language_model,
)
from tillcast.llm.license_scan import scan_licenses
from tillcast.llm.model_store import load_model, save_model
from tillcast.llm.packing import assemble_sequences, pack_pieces
from tillcast.llm.quality import QualitySettings, train_quality_model
from tillcast.llm.simhash import SimHashSettings, near_duplicates
from tillcast.llm.substring_dedup import (
    SubstringDedupSettings,
    remove_repeated_passages,
)
from tillcast.llm.tokens import default_tokenizer_file, tokenize_documents
from tillcast.llm.toxicity import ChainSettings, train_toxicity_chain
from tillcast.llm.training import fold
from tillcast.sources.tables import read_table
from tillcast.sources.workspace import new_scratch_path

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2

# License labels whose exact matches are counted.
BASE_LICENSES = ("cc-by", "gpl", "reserved")


def repeated_passages(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: SubstringDedupSettings = SubstringDedupSettings(),
) -> DataFrame:
    """Count each document's words that duplicate an earlier document, and hash the remaining text."""
    deduplicated = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), settings
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's exact base license matches, all licenses found, and the best similarity as ``score``."""

    def join_labels(notices: Column) -> Column:
        return array_join(sort_array(array_distinct(notices["label"])), ",")

    base_notices = F.filter(
        "notices",
        lambda notice: (notice["edits"] == 0) & notice["label"].isin(*BASE_LICENSES),
    )
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        size(base_notices).cast("long").alias("n_base"),
        array_min(base_notices["first_word"]).alias("first_word"),
        array_max(base_notices["first_word"]).alias("last_word"),
        join_labels(base_notices).alias("base_labels"),
        join_labels(col("notices")).alias("labels"),
        coalesce(array_max("notices.similarity"), lit(0.0)).alias("score"),
        "notices",
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, *, tokenizer_file: str | None = None
) -> DataFrame:
    """Assign each document piece to a training sequence using best-fit bin packing."""
    return build_packing_plan(read_table(spark, data_dir, "documents"), tokenizer_file)


def build_packing_plan(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Tokenize and pack documents, replacing each piece's token ids with a checksum."""
    pieces = tokenize_documents(
        docs,
        tokenizer_file or default_tokenizer_file(),
        SEQUENCE_TOKENS,
        END_OF_DOCUMENT,
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def training_sequences(
    spark: SparkSession,
    data_dir: str,
    *,
    tokenizer_file: str | None = None,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = END_OF_DOCUMENT,
) -> DataFrame:
    """Build the packed training sequences, each with its token ids and source document pieces."""
    docs = read_table(spark, data_dir, "documents")
    pieces = tokenize_documents(
        docs, tokenizer_file or default_tokenizer_file(), capacity, end_id
    )
    return assemble_sequences(pack_pieces(pieces, capacity))


def quality_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: float = 0.7,
    settings: QualitySettings = QualitySettings(),
    model_dir: str | None = None,
) -> DataFrame:
    """Train a quality model and score every document, holding out 25% of documents for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    held_out = fold(4).eqNullSafe(2)
    model = train_quality_model(
        docs,
        read_table(spark, data_dir, "labels").filter(~held_out),
        "quality",
        settings,
    )
    if model_dir:
        save_model(spark, model, model_dir)
    predicted = (col("score") >= threshold).cast("int")
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def toxicity_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    categories: Sequence[str] = ("toxic",),
    threshold: float = 0.5,
    settings: ChainSettings = ChainSettings(),
    model_dir: str | None = None,
) -> DataFrame:
    """Score document toxicity. ``categories`` are 0/1 columns of ``labels`` in chain order, the overall label last."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    return toxicity_report(docs, labels, categories, threshold, settings, model_dir)


def toxicity_report(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    threshold: float = 0.5,
    settings: ChainSettings = ChainSettings(),
    model_dir: str | None = None,
) -> DataFrame:
    """Return per-category probabilities, with the last as ``score``. Holds out 25% of documents from training."""
    held_out = fold(4).eqNullSafe(2)
    chain = train_toxicity_chain(docs, labels.filter(~held_out), categories, settings)
    if model_dir:
        save_model(docs.sparkSession, chain, model_dir)
    score = col("probabilities")[categories[-1]]
    return chain.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        score.alias("score"),
        (score >= threshold).cast("int").alias("predicted"),
        *[col("probabilities")[name].alias(name) for name in categories[:-1]],
    )


def near_duplicate_groups(
    spark: SparkSession, data_dir: str, *, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its connected component of near duplicates."""
    groups = near_duplicates(read_table(spark, data_dir, "documents"), settings)
    fingerprint = lpad(lower(F.hex("fingerprint")), 16, "0")
    return groups.select("doc_id", fingerprint.alias("fingerprint"), "component_id")


def benchmark_contamination(
    spark: SparkSession,
    data_dir: str,
    *,
    rule: ContainmentSettings = ContainmentSettings(),
) -> DataFrame:
    """Report which benchmark items, if any, each document contains."""
    docs = read_table(spark, data_dir, "documents")
    items = read_table(spark, data_dir, "benchmark")
    return contamination_report(docs, items, rule)


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's canonical id, duplicate group size and normalised text hash."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "text_sha256", sha2(normalised(col("text")), 256)
    )
    return exact_duplicates(docs, carry=["text_sha256"])


def archive_pages(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write pages to a new directory as seekable, indexed WARC files, then read them back to build an inventory."""
    staging_dir = new_scratch_path(spark, "gzip_streams")
    archive_dir = output_dir or new_scratch_path(spark, "archives")
    warc.write_archives(read_table(spark, data_dir, "pages"), staging_dir)
    corrupt_archive = (
        warc.normalise_archives(spark, staging_dir, archive_dir)
        .filter("damage IS NOT NULL")
        .first()
    )
    if corrupt_archive:
        raise warc.CorruptArchiveError(
            f"{corrupt_archive.source}: {corrupt_archive.damage}"
        )
    return warc.build_page_inventory(
        warc.read_records(warc.read_index(spark, archive_dir))
    ).drop("url")


def document_languages(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: LanguageSettings = LanguageSettings(),
    model_dir: str | None = None,
) -> DataFrame:
    """Train a language identifier and apply it to every document, holding out 20% of documents for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    held_out = fold(5).eqNullSafe(0)
    model = train_language_model(docs.filter(~held_out), settings)
    if model_dir:
        save_model(spark, model, model_dir)
    return model.predict(docs).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "languages"
    )


def saved_model_scores(
    spark: SparkSession, data_dir: str, *, model_dir: str
) -> DataFrame:
    """Apply a saved language, quality or toxicity model to every document in a single scan. Requires no labels."""
    docs = read_table(spark, data_dir, "documents")
    model = load_model(spark, model_dir)
    return (
        model.predict(docs).drop("row_hash")
        if isinstance(model, LanguageModel)
        else model.score(docs)
    )
