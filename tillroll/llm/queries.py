"""Queries that run the operators with production settings on a folder of corpus tables.

The folder contains the Parquet tables `documents` (doc_id, text, lang, source), `labels` (doc_id,
quality), `benchmark` (item_id, text), `pages` (page_id, url, html) and `embeddings` (vec_id,
embedding). Models are trained on all but one fold of the documents. The `held_out` column flags
that fold, so the results can also be used to evaluate the models.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    count,
    crc32,
    floor,
    lit,
    lower,
    lpad,
    octet_length,
    posexplode,
    sha2,
    size,
    struct,
    transform,
    try_add,
    try_multiply,
    zeroifnull,
    zip_with,
)

from tillroll.llm.bpe import Tokenizer
from tillroll.llm.columns import is_in_fold, sanitize_text
from tillroll.llm.decontamination import find_leaks
from tillroll.llm.inner_product import quantize, top_inner_products
from tillroll.llm.language import train_language_profiles
from tillroll.llm.lexical_search import search_top_documents
from tillroll.llm.likelihood import score_texts
from tillroll.llm.page_archives import read_archived_pages, page_id, write_pages_as_arc
from tillroll.llm.quality import QualityClassifier, train_classifier
from tillroll.llm.repeats import remove_duplicate_substrings
from tillroll.llm.secret_examples import generate_synthetic_findings
from tillroll.llm.secret_scan import SecretScanner, frequent_words, train_scanner
from tillroll.llm.shards import assign_shards
from tillroll.llm.simhash import find_near_duplicate_groups
from tillroll.llm.warc import convert_arc_to_warc
from tillroll.llm.whitening import fit_whitening, identity_error, is_finite_vector
from tillroll.sources.folder import ParquetFolder
from tillroll.sources.scratch import materialize, new_scratch_path

QUALITY_THRESHOLD = 0.7
SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 3
VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
NUM_SHARDS = 40
MIN_REPEAT_BYTES = 100

_LANGUAGE_FOLD = (3, 1)
_QUALITY_FOLD = (4, 2)
_LIKELIHOOD_FOLD = (7, 2)
_BYTES_PER_RECORD = 16

# DuckDB reference query for `embedding_neighbours`, using brute-force comparison.
EMBEDDING_NEIGHBOURS_SQL = """
    WITH vectors AS (
        SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
        FROM embeddings
        WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
    ),
    scores AS (
        SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
        FROM vectors q JOIN vectors c ON q.vec_id % 50 = 0 AND c.vec_id <> q.vec_id
    )
    SELECT
        query_id,
        row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
        vec_id,
        score
    FROM scores
    QUALIFY rank <= 5"""

# DuckDB reference query for `benchmark_matches`, using a join on terms.
BENCHMARK_MATCHES_SQL = r"""
    WITH texts AS (
        SELECT doc_id, NULL AS item_id, text FROM documents
        UNION ALL
        SELECT NULL, item_id, text FROM benchmark
    ),
    terms AS (
        SELECT doc_id, item_id, unnest(regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
        FROM texts
    ),
    uses AS (SELECT doc_id, term, count(*) AS tf FROM terms WHERE doc_id IS NOT NULL GROUP BY ALL),
    lengths AS (SELECT doc_id, sum(tf) AS n FROM uses GROUP BY ALL),
    norms AS (SELECT doc_id, 50 + 50 * n * count(*) OVER () // sum(n) OVER () AS m FROM lengths),
    weights AS (
        SELECT term, floor(1000 * ln(
            (SELECT 2 * count(*) + 2 FROM lengths) / (2 * count(*) + 1)))::BIGINT AS w
        FROM uses
        GROUP BY term
    ),
    scores AS (
        SELECT item_id, doc_id, sum(w * (1000000000 * tf // (1000 * tf + 20 * m)))::BIGINT AS score
        FROM (SELECT DISTINCT item_id, term FROM terms WHERE doc_id IS NULL)
        JOIN weights USING (term) JOIN uses USING (term) JOIN norms USING (doc_id)
        GROUP BY ALL
    )
    SELECT
        item_id,
        row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank,
        doc_id,
        score
    FROM scores
    WHERE score > 0
    QUALIFY rank <= 50"""


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a corpus table by name."""
    return ParquetFolder(spark, str(folder)).read(name)


def build_quality_classifier(docs: DataFrame, labels: DataFrame) -> QualityClassifier:
    """Train a classifier on `labels.quality`, excluding the held-out fold."""
    return train_classifier(
        docs, labels.where(~is_in_fold(col("doc_id"), *_QUALITY_FOLD))
    )


def build_secret_scanner(docs: DataFrame) -> SecretScanner:
    """Train a secret scanner on synthetic findings, using a dictionary of frequent corpus words."""
    dictionary = frequent_words(docs)
    return train_scanner(
        generate_synthetic_findings(docs.sparkSession, dictionary), dictionary
    )


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Return the credential spans and the redacted text of each document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "source")
    scanned = build_secret_scanner(docs).scan(docs, path=col("source"))
    secret_count = size("secrets").alias("n_secrets")
    return scanned.select("doc_id", "n_candidates", secret_count, "secrets", "redacted")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language using profiles trained on two thirds of the corpus."""
    docs = read_table(spark, folder, "documents")
    held_out = is_in_fold(col("doc_id"), *_LANGUAGE_FOLD)
    prediction = train_language_profiles(docs.where(~held_out)).identify("text")
    predictions = docs.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("nearest")
    )
    return predictions.select("doc_id", "held_out", "nearest.*").withColumnRenamed(
        "lang", "lang_pred"
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality probability and whether it meets `QUALITY_THRESHOLD`."""
    docs = read_table(spark, folder, "documents")
    score = build_quality_classifier(docs, read_table(spark, folder, "labels")).score(
        "text"
    )
    held_out = is_in_fold(col("doc_id"), *_QUALITY_FOLD)
    scored = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn(
        "predicted", (col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the minimum id of its near-duplicates."""
    docs = read_table(spark, folder, "documents")
    groups = find_near_duplicate_groups(docs, SHINGLE_WORDS, MAX_HAMMING_DISTANCE)
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's likelihood under models trained on six sevenths of the corpus."""
    docs = read_table(spark, folder, "documents")
    docs = docs.withColumn("held_out", is_in_fold(col("doc_id"), *_LIKELIHOOD_FOLD))
    return score_texts(docs, ~col("held_out"), keep=("doc_id", "held_out"))


def page_archive_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the pages in both ARC versions, convert them to WARC and read back their metadata.

    Pages are deduplicated by html, with null treated as empty. The page with the largest id stores
    the payload; the others, including duplicates of that row, become revisit records. An empty
    table returns no rows.
    """
    arc_path = new_scratch_path(spark, "arc")
    warc_path = new_scratch_path(spark, "warc")
    write_pages_as_arc(read_table(spark, folder, "pages"), arc_path, versions=(1, 2))
    convert_arc_to_warc(
        spark, arc_path, warc_path, preference=page_id(), fewest_revisit_bytes=0
    )
    return read_archived_pages(spark, warc_path)


def document_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document id's benchmark contamination flag, leak count and strongest match."""
    docs = read_table(spark, folder, "documents")
    leaks = find_leaks(docs, read_table(spark, folder, "benchmark"))
    best_match = F.max(struct("lcs_share", "cosine", "answer_found", "item_id"))
    combined = docs.select("doc_id").unionByName(leaks, allowMissingColumns=True)
    leak_count = count("lcs_share")
    return (
        combined.groupBy("doc_id")
        .agg(
            (leak_count > 0).alias("contaminated"),
            leak_count.alias("n_leaks"),
            best_match.alias("clearest"),
        )
        .select("doc_id", "contaminated", "n_leaks", "clearest.*")
    )


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    tokens = Tokenizer.load(VOCABULARY_FILE).round_trip("text", packed=True)
    encoded = read_table(spark, folder, "documents").select(
        "doc_id", tokens.alias("tokens")
    )
    return encoded.select(
        "doc_id",
        (octet_length("tokens.ids") / 4).cast("long").alias("n_tokens"),
        sha2("tokens.ids", 256).alias("ids_sha256"),
        sha2("tokens.decoded", 256).alias("decoded_sha256"),
    )


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 5 neighbours of every 50th vector, ranked by quantised inner product."""
    vector = quantize(col("embedding"), 256).alias("vector")
    vectors = read_table(spark, folder, "embeddings").select("vec_id", vector)
    return top_inner_products(vectors.where(col("vec_id") % 50 == 0), vectors, k=5)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document a shard and slot by a uniform shuffle, with equal rows per shard."""
    content = coalesce(col("text"), lit("")).cast("binary")
    record_size = (octet_length(content).cast("long") + _BYTES_PER_RECORD).alias("size")
    docs = read_table(spark, folder, "documents")
    manifest = materialize(
        docs.select("doc_id", record_size, crc32(content).alias("text_crc32"))
    )
    return assign_shards(manifest, NUM_SHARDS).select(
        *manifest.columns,
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 50 documents for each benchmark item, ranked by lexical relevance."""
    docs, items = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return search_top_documents(docs, items, k=50)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 32 whitened components of each quantised vector, one row per component.

    `deviation` is n squared times the vector's squared distance from the mean. It is exact, or null
    if it overflows a long. `identity_error` is computed from the whitened output.
    """
    valid_embeddings = read_table(spark, folder, "embeddings").where(
        is_finite_vector(col("embedding"))
    )
    shifted = transform("embedding", lambda x: floor(64 * x.cast("double")) + 1_000_000)
    vectors = materialize(valid_embeddings.select("vec_id", shifted.alias("vector")))
    model = fit_whitening(vectors, "vector", components=32)

    n = lit(model.centre.count).cast("long")
    sums = array(*(lit(total).cast("long") for total in model.centre.sums)).cast(
        "array<long>"
    )
    scaled_diffs = zip_with("vector", sums, lambda x, total: n * zeroifnull(x) - total)
    deviation = aggregate(
        scaled_diffs, n * 0, lambda acc, x: try_add(acc, try_multiply(x, x))
    )
    whitened = model.apply("vector").alias("all")
    whitened_df = materialize(
        vectors.select("vec_id", deviation.alias("deviation"), whitened)
    )
    explained = lit(model.explained.tolist()).cast("array<double>")
    return whitened_df.select("*", posexplode("all").alias("place", "whitened")).select(
        "vec_id",
        (col("place") + 1).alias("component"),
        n.alias("n"),
        "deviation",
        "whitened",
        explained[col("place")].alias("explained"),
        lit(identity_error(whitened_df, "all")).alias("identity_error"),
    )


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's duplicate substring counts and a digest of its deduplicated text."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    removed_bytes = aggregate(
        "removed",
        lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return remove_duplicate_substrings(docs, MIN_REPEAT_BYTES).select(
        "doc_id",
        octet_length(sanitize_text("text")).cast("long").alias("n_bytes"),
        removed_bytes.alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )
