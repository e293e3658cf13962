"""Queries that apply the corpus operators to the tables in a data directory.

Where a result, or its rule-based columns, can be expressed in SQL, the equivalent DuckDB statement
follows the query.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    collect_list,
    concat_ws,
    count_if,
    crc32,
    lit,
    lower,
    sha2,
    size,
    sort_array,
    struct,
    when,
)

from fleetspan.llm.bpe import round_trip
from fleetspan.llm.chat import format_conversations, compute_round_trip_digests
from fleetspan.llm.decontamination import find_contamination
from fleetspan.llm.exact_dedup import find_exact_duplicates
from fleetspan.llm.joins import join_to_documents
from fleetspan.llm.license_scan import scan_licenses
from fleetspan.llm.merkle import write_merkle_manifest
from fleetspan.llm.mixing import Mixture, explode_draws, plan_mix
from fleetspan.llm.near_dedup import find_near_duplicates
from fleetspan.llm.quality import evaluate_quality
from fleetspan.llm.search import build_index, search, store_index
from fleetspan.llm.secret_scan import (
    SECRET_KINDS,
    RANDOM_KIND,
    SECRET_PATTERNS,
    find_secrets,
)
from fleetspan.llm.token_files import read_token_files, write_token_files
from fleetspan.llm.toxicity import fit_lexicon, score_toxicity
from fleetspan.runtime import new_scratch_path

TOXICITY_THRESHOLD = 0.3
END_OF_DOCUMENT_ID = 1

# Upweights curated sources relative to the web crawl, and upsamples low-resource languages.
TRAINING_MIX = Mixture(
    weights={"web": 5, "reference": 3, "forums": 2, "*/en": 3},
    domains={
        **dict.fromkeys(("src1", "src2", "src3", "src4"), "reference"),
        **dict.fromkeys(("src5", "src6", "src7", "src8", "src9"), "forums"),
    },
    share=0.8,
    max_epochs=2,
    seed=42,
)


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark`` or ``conversations`` table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word counts, tokeniser fertility and quality filter result."""
    evaluated = evaluate_quality(
        read_corpus_table(spark, data_dir).select("doc_id", "text", "lang")
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    leading_cols = ["doc_id", *count_cols, "base_failed", "kept"]
    return evaluated.select(
        *leading_cols, *evaluated.drop(*leading_cols, "text", "lang").columns
    )


WORD_COUNTS_SQL = r"""
WITH docs AS (
    SELECT doc_id, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents),
places AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs),
windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w AS words
    FROM places WINDOW w AS (PARTITION BY doc_id ORDER BY place)),
repeated AS (
    SELECT doc_id, place FROM windows WHERE words IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY doc_id, words) > 1),
covered AS (
    SELECT doc_id, count(DISTINCT place) AS n
    FROM (SELECT doc_id, unnest([place, place + 1, place + 2]) AS place FROM repeated) GROUP BY 1),
lines AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS n
    FROM (SELECT doc_id, unnest(string_split(text, chr(10))) AS line FROM docs)
    WHERE regexp_matches(line, '[^\x20\x09-\x0D]') GROUP BY 1)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       length(regexp_replace(text, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
       coalesce(lines.n, 0) AS n_dup_lines, coalesce(covered.n, 0) AS n_repeat_words,
       len(words) < 50 OR 100 * coalesce(covered.n, 0) > 50 * len(words) AS base_failed
FROM docs LEFT JOIN lines USING (doc_id) LEFT JOIN covered USING (doc_id)
"""


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document of its exact-duplicate group."""
    duplicates = find_exact_duplicates(read_corpus_table(spark, data_dir))
    return duplicates.withColumn("text_sha256", lower(F.hex("digest"))).drop("digest")


EXACT_COPIES_SQL = r"""
SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = min(doc_id) OVER copies AS kept, sha256(content) AS text_sha256
FROM (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS content
      FROM documents)
WINDOW copies AS (PARTITION BY content)
"""


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret counts by kind, and the spans as ``kind:start:end``.

    ``base_sha256`` is the digest of the span list, excluding spans found only by randomness tests.
    """

    def format_spans(condition: Column) -> Column:
        name = concat_ws(":", "kind", "start", "end").alias("name")
        span = struct(
            "start", array_position(lit(list(SECRET_KINDS)), col("kind")), name
        )
        return array_join(sort_array(collect_list(when(condition, span)))["name"], ",")

    docs = read_corpus_table(spark, data_dir)
    findings = (
        find_secrets(docs)
        .groupBy("doc_id")
        .agg(
            *(count_if(col("kind") == kind).alias(kind) for kind in SECRET_KINDS),
            format_spans(col("kind") != RANDOM_KIND).alias("shaped"),
            format_spans(lit(True)).alias("spans"),
        )
    )
    return (
        join_to_documents(docs, findings)
        .fillna({**dict.fromkeys(SECRET_KINDS, 0), "shaped": "", "spans": ""})
        .select(
            "doc_id",
            *(col(kind).alias(f"n_{kind}") for kind in SECRET_PATTERNS),
            sha2("shaped", 256).alias("base_sha256"),
            "spans",
            col(RANDOM_KIND).alias("n_random"),
        )
    )


SECRET_COUNTS_SQL = r"""
SELECT doc_id,
       len(list_filter(regexp_extract_all(coalesce(text, ''),
           '(?i)(password|passwd|secret|token|api_?key)'
               || '["'']?\x20*[:=]\x20*["'']?([A-Za-z0-9+/_.=-]+)',
           2), lambda value: length(value) >= 8)) AS n_assign,
       len(list_filter(regexp_extract_all(coalesce(text, ''), 'AKIA[A-Z0-9]+'),
           lambda value: length(value) >= 16)) AS n_access,
       len(list_filter(regexp_extract_all(coalesce(text, ''), '[0-9a-f]+'),
           lambda value: length(value) >= 32)) AS n_hex
FROM documents
"""


def training_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample ``TRAINING_MIX``, returning one row per document and epoch with its leaf and tokens."""
    return explode_draws(plan_mix(read_corpus_table(spark, data_dir), TRAINING_MIX))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a lexicon fitted without the 25% ``held_out`` split."""
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text")
    held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    lexicon = fit_lexicon(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    return score_toxicity(docs, lexicon).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        "n_terms",
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licence families detected in each document's notices."""
    return scan_licenses(read_corpus_table(spark, data_dir))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is the canonical document."""
    return find_near_duplicates(read_corpus_table(spark, data_dir)).drop("n_rows")


def encode_with_digests(docs: DataFrame) -> DataFrame:
    """Encode each row as byte-level ``token_ids``, with digests of the ids and the decoded text."""
    return round_trip(docs.select("doc_id", "text")).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        "decoded_sha256",
        "token_ids",
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte-level token count and digests of its ids and decoded text."""
    return encode_with_digests(read_corpus_table(spark, data_dir)).drop("token_ids")


DECODED_DIGESTS_SQL = (
    "SELECT doc_id, sha256(coalesce(text, '')) AS decoded_sha256 FROM documents"
)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Return digests of each conversation, parsed back from its formatted text and loss mask."""
    return compute_round_trip_digests(format_conversations(turns))


CONVERSATION_DIGESTS_SQL = """
SELECT conv_id, n_turns, sha256(said) AS turns_sha256, length(trained) AS loss_chars,
       sha256(trained) AS loss_sha256
FROM (SELECT conv_id, count(*) AS n_turns,
             string_agg(role || chr(10) || text || chr(10), '' ORDER BY turn, role, text) AS said,
             string_agg(CASE role WHEN 'assistant' THEN text ELSE '' END, ''
                        ORDER BY turn, role, text) AS trained
      FROM (SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text
            FROM conversations)
      GROUP BY conv_id)
"""


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token files and return each document's location, length and checksum in them."""
    output_dir = new_scratch_path(spark, "tokens")
    write_token_files(
        read_corpus_table(spark, data_dir), output_dir, END_OF_DOCUMENT_ID
    )
    stored = read_token_files(spark, output_dir)
    return stored.withColumn("ids_crc32", crc32("token_ids")).drop("token_ids")


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a search index and return the top 20 documents by BM25 for each benchmark item."""
    shards = build_index(read_corpus_table(spark, data_dir))
    index = store_index(shards, new_scratch_path(spark, "index"))
    return search(index, read_corpus_table(spark, data_dir, "benchmark"), k=20)


_TERMS_SQL = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

RANKED_DOCUMENTS_SQL = f"""
WITH docs AS (SELECT doc_id, {_TERMS_SQL} AS terms FROM documents),
corpus AS (SELECT count(*) AS size, sum(len(terms)) AS total FROM docs WHERE len(terms) > 0),
postings AS (
    SELECT doc_id, term, count(*) AS tf, count(*) OVER (PARTITION BY term) AS df,
           75 + 25 * n * (SELECT size FROM corpus) // (SELECT total FROM corpus) AS m
    FROM (SELECT doc_id, len(terms) AS n, unnest(terms) AS term FROM docs)
    GROUP BY doc_id, term, n),
scores AS (
    SELECT item_id, doc_id,
           sum(floor(1000 * ln((2 * (SELECT size FROM corpus) + 2) / (2 * df + 1)))::BIGINT
               * (1000000000 * tf // (1000 * tf + 12 * m)))::BIGINT AS score
    FROM (SELECT item_id, unnest({_TERMS_SQL}) AS term FROM benchmark) JOIN postings USING (term)
    GROUP BY ALL)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank,
       doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 20
"""


def manifest_audit(docs: DataFrame, current_docs: DataFrame) -> DataFrame:
    """Write a Merkle manifest of ``docs`` and verify ``current_docs`` against it, with digests."""
    manifest = write_merkle_manifest(
        docs, new_scratch_path(docs.sparkSession, "manifest")
    )
    proof_digest = sha2("siblings", 256).alias("proof_sha256")
    return manifest.verify(current_docs).select(
        "doc_id", "leaf", "subroot", "root", proof_digest, "folded_root", "verified"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark n-grams, and the items they match."""
    contamination = find_contamination(
        read_corpus_table(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    sorted_item_ids = sort_array(col("item_ids").cast("array<string>"))
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join(sorted_item_ids, ","), 256).alias("items_sha256"),
        "contaminated",
    )


BENCHMARK_OVERLAP_SQL = f"""
WITH docs AS (SELECT doc_id, {_TERMS_SQL} AS words FROM documents),
items AS (SELECT item_id, {_TERMS_SQL} AS words, least(len(words), 10) AS size FROM benchmark),
windows AS (
    SELECT item_id, size, words[first : first + size - 1] AS run
    FROM items, unnest(generate_series(1, len(words) - size + 1)) AS starts(first) WHERE size > 0),
places AS (
    SELECT doc_id, first, list(word) OVER (
        PARTITION BY doc_id ORDER BY first ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS first FROM docs)),
runs AS (
    SELECT doc_id, first, ahead[:size] AS run FROM places, (SELECT DISTINCT size FROM windows)),
hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item_id::TEXT)) AS names
    FROM (SELECT doc_id, item_id, unnest(range(first, first + size)) AS place
          FROM runs JOIN windows USING (run))
    GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(len(names), 0) AS n_items,
       sha256(coalesce(array_to_string(names, ','), '')) AS items_sha256,
       names IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
"""
